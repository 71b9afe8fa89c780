"""Transformations on the log of count records written to the keyed store.

Writes to the same key are resolved by last-write-wins, ordered by batch time and then `write_id`, so
a late-arriving write for an old batch doesn't overwrite a newer one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tallystream.functions import count_records
from tallystream.operators.keyed_store import row_key
from tallystream.operators.ordered import (
    lead_value,
    lag_value,
    running_sum,
    scan_by_ranges,
)

_KEY = ["out_name", "word"]
_ORDER = ["batch_time_ms", "write_id"]


def filter_valid_writes(writes: DataFrame) -> DataFrame:
    """Return the writes that can be represented as count records."""
    return writes.filter(
        col("word").isNotNull() & col("tally").between(0, count_records.MAX_COUNT)
    )


def filter_invalid_writes(writes: DataFrame) -> DataFrame:
    """Return the writes that can't be represented as count records, each with a rejection `reason`."""
    reason = (
        when(col("word").isNull(), "null_word")
        .when(col("tally").isNull(), "null_tally")
        .when(col("tally") < 0, "negative_tally")
        .when(col("tally") > count_records.MAX_COUNT, "tally_too_large")
    )
    return writes.withColumn("reason", reason).filter(col("reason").isNotNull())


def encode_protobuf(writes: DataFrame) -> DataFrame:
    """Return (write_id, word, count, proto) for each valid write."""
    proto = count_records.to_protobuf(count="tally")
    return filter_valid_writes(writes).select(
        "write_id", "word", col("tally").alias("count"), proto.alias("proto")
    )


def encode_json(writes: DataFrame) -> DataFrame:
    """Return (write_id, json, old_json) for each valid write."""
    return filter_valid_writes(writes).select(
        "write_id",
        count_records.to_plain_json(count="tally").alias("json"),
        count_records.to_old_json(count="tally").alias("old_json"),
    )


def latest_counts(writes: DataFrame) -> DataFrame:
    """Return (out_name, word, count, batch_time_ms) from each word's latest write, even if it is invalid."""
    return (
        writes.filter(col("word").isNotNull())
        .groupBy(*_KEY)
        .agg(_latest_write("tally").alias("winner"))
        .selectExpr(*_KEY, "winner.tally AS count", "winner.batch_time_ms")
    )


def get_latest_records(writes: DataFrame) -> DataFrame:
    """Return (row_key, word, count) from the latest valid write to each key in the store."""
    return (
        filter_valid_writes(writes)
        .groupBy(row_key(col("out_name")).alias("row_key"))
        .agg(_latest_write("word", "tally").alias("winner"))
        .selectExpr("row_key", "winner.word", "winner.tally AS count")
    )


def build_version_history(writes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each word's writes, with version numbers and half-open validity intervals."""
    versions = scan_by_ranges(
        writes.filter(col("word").isNotNull())
        .select(*_KEY, *_ORDER, "tally")
        .distinct(),
        _KEY,
        _ORDER,
        version_no=running_sum(lit(1)),
        previous_count=lag_value("tally"),
        valid_until_ms=lead_value("batch_time_ms"),
    )
    return versions.selectExpr(
        "write_id",
        *_KEY,
        "version_no",
        "tally AS count",
        "previous_count",
        "batch_time_ms AS valid_from_ms",
        "valid_until_ms",
    )


def filter_up_to_batch(
    writes: DataFrame, batch_time_ms: int | None = None
) -> DataFrame:
    """Return the writes up to and including the given batch. By default, exclude only the latest batch."""
    if batch_time_ms is None:
        return writes.filter(
            col("batch_time_ms") < writes.agg(F.max("batch_time_ms")).scalar()
        )
    return writes.filter(col("batch_time_ms") <= batch_time_ms)


def _latest_write(*columns: str) -> Column:
    return F.max(struct(*_ORDER, *columns))
