"""Repartition text data based on its uncompressed size.

Spark sizes tasks by compressed bytes, but exploding text to one row per word takes dozens of times
as much memory. These helpers scale the partition count with the text size, so each task processes a
chunk of roughly the session's `PORTION_BYTES`.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from tallystream.session import PORTION_BYTES, limit

# Column containing each row's zero-based chunk ID.
CHUNK_ID_COLUMN = "_tallystream_portion"

_BYTES_COLUMN = "_tallystream_bytes"
_ROW_OVERHEAD_BYTES = 32


def sum_text_bytes(column: str) -> Column:
    """Sum the byte size of a text or binary column, adding a fixed overhead per row, even if null or empty."""
    return F.sum(coalesce(octet_length(column), lit(0)) + _ROW_OVERHEAD_BYTES)


@dataclass(frozen=True)
class Portions:
    """Partitions rows into `count` chunks, with one task per chunk.

    Downstream aggregations need no further shuffle as long as every grouping includes `CHUNK_ID_COLUMN`.
    """

    count: int

    @classmethod
    def for_bytes(cls, spark: SparkSession, total_bytes: int) -> "Portions":
        """Create a partitioner with enough chunks for `total_bytes`, rounded up to a multiple of the core count."""
        num_cores = spark.sparkContext.defaultParallelism
        return cls(
            num_cores
            * max(math.ceil(total_bytes / (num_cores * limit(spark, PORTION_BYTES))), 1)
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition `df`, using `CHUNK_ID_COLUMN` as the partition ID."""
        return df.repartitionById(self.count, col(CHUNK_ID_COLUMN))

    def join(
        self,
        partitioned: DataFrame,
        other: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join on `CHUNK_ID_COLUMN` and `keys`, co-partitioning `other` to avoid reshuffling `partitioned`."""
        return partitioned.join(
            self.deal(other).hint("shuffle_hash"), [CHUNK_ID_COLUMN, *keys], how
        )


def split_into_chunks(
    df: DataFrame, column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Repartition `df` if the text in `column` exceeds one chunk. Measuring it takes a pass over `df`.

    If every group fits in a task, rows with the same `keys` are co-located, so grouping them needs no
    further shuffle. Streaming DataFrames can't be measured and are returned unchanged; apply this to
    their micro-batches instead.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    group_sizes = df.groupBy(*keys).agg(sum_text_bytes(column).alias(_BYTES_COLUMN))
    total_bytes, max_group_bytes = group_sizes.agg(
        F.sum(_BYTES_COLUMN), F.max(_BYTES_COLUMN)
    ).first()
    if total_bytes is None or total_bytes <= limit(spark, PORTION_BYTES):
        return df
    num_partitions = Portions.for_bytes(spark, total_bytes).count
    # Include the partition ID in the salt so that identical rows are also spread across partitions.
    salt = xxhash64(spark_partition_id(), column)
    if not keys:
        return df.repartition(num_partitions, salt)
    if max_group_bytes * num_partitions <= total_bytes:
        return df.repartition(num_partitions, *keys)
    return df.repartitionByRange(num_partitions, *keys, salt)
