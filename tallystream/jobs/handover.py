"""Readers for the offsets and store written by a previous job or consumer, so another job can resume from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallystream.filesystem import exists, is_empty_folder
from tallystream.jobs.file_word_count import WORD_STORE
from tallystream.jobs.offset_upkeep import EXPORTED_OFFSET_FILES, REPAIRED_OFFSET_FILES
from tallystream.jobs.store_upkeep import KEYED_STORE
from tallystream.operators.keyed_store import to_store_files
from tallystream.operators.offset_folder import CHECKPOINTS_DIR, MARKERS_DIR
from tallystream.sinks.table import Table, TableSpec
from tallystream.sources.folders import read_offset_folder, read_store_folder
from tallystream.sources.records import subscribe
from tallystream.sources.tables import is_table_path, read_table_at
from tallystream.streaming.offset_folder import OFFSET_FOLDER
from tallystream.streaming.resume import STORE_COPY
from tallystream.streaming.word_count import STREAM_STORE


def read_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read offset file rows from an `offset_files` table, a raw offset folder, or a job's table or output directory.

    Any other non-empty directory raises ValueError: treating it as an offset folder with no commit
    marker would reprocess the whole topic.
    """
    if is_table_path(path):
        return read_table_at(spark, path, "offset_files")
    if job_table := _find_job_table(
        spark, path, (OFFSET_FOLDER, REPAIRED_OFFSET_FILES, EXPORTED_OFFSET_FILES)
    ):
        return (
            job_table.read()
            .filter("file_text IS NOT NULL")
            .withColumn("modified_at", lit(None).cast("timestamp"))
        )
    is_offset_folder = any(
        exists(spark, f"{path}/{name}") for name in (CHECKPOINTS_DIR, MARKERS_DIR)
    )
    if (
        exists(spark, path)
        and not is_offset_folder
        and not is_empty_folder(spark, path)
    ):
        raise ValueError(
            f"{path} is neither an offset folder nor a table of offset files."
        )
    return read_offset_folder(spark, path)


def read_store(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """Read (file_name, file_bytes) from a `store_files` table, a store folder, or a job's table or output directory."""
    if is_table_path(path):
        return read_table_at(spark, path, "store_files")
    job_table = _find_job_table(
        spark, path, (STORE_COPY, STREAM_STORE, KEYED_STORE, WORD_STORE)
    )
    if job_table is None:
        return read_store_folder(spark, path)
    df = job_table.read()
    if "file_name" in df.columns:
        return df
    return to_store_files(subscribe(df, topic) if "topic" in df.columns else df).filter(
        "file_bytes IS NOT NULL"
    )


def _find_job_table(
    spark: SparkSession, path: str, specs: Sequence[TableSpec]
) -> Table | None:
    path = path.rstrip("/")
    name_matches = [
        Table(spark, path, spec)
        for spec in specs
        if path.rpartition("/")[2] == spec.name
    ]
    existing_tables = [
        table
        for table in (*name_matches, *(spec.at(spark, path) for spec in specs))
        if table.exists()
    ]
    if len(existing_tables) > 1:
        raise ValueError(
            f"Name one of {', '.join(table.path for table in existing_tables)}."
        )
    return existing_tables[0] if existing_tables else None
