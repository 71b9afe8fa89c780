"""Scratch space in the cluster's shared folder, so that intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallystream.filesystem import make_temporary_folder
from tallystream.session import session_conf


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by `spark.checkpoint.dir`.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="tallystream-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output: str | None = None) -> str:
    """Return `output` if given, otherwise a new temporary folder that lasts until the application exits."""
    if output is not None:
        return output
    folder = f"{get_shared_folder(spark).rstrip('/')}/tallystream-{uuid.uuid4().hex}"
    make_temporary_folder(spark, folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder and return a DataFrame with truncated lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet so that downstream reads of wide rows can prune columns."""
    spark = rows.sparkSession
    path = f"{resolve_output_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within a block and unpersist on exit. Lost partitions are recomputed."""
    # Let AQE coalesce the cached plan's shuffle partitions, or a small result is written as many files.
    with session_conf(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
