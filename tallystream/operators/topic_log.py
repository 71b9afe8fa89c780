"""Partition-level analysis of `topic_records`: offset ranges and gaps, lookup by timestamp, and skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    max_by,
    octet_length,
    shiftright,
)

from tallystream.functions.clock import MINUTE_MS, interval_start_ms
from tallystream.operators.joins import Lookup
from tallystream.operators.ledger import PARTITION_KEY
from tallystream.operators.ordered import lag_value, scan, frame_through_current_row
from tallystream.scratch import materialize


def bitmask_start_offset(offset: Column) -> Column:
    """Return the first of the 64 offsets that share a bitmask with `offset`."""
    return offset.bitwiseAND(-64)


def offset_bitmask(offset_col: str) -> Column:
    """Return a bitmask with only the offset's bit set.

    Aggregating with `bit_or` deduplicates redelivered records and packs up to 64 offsets into one long
    before the shuffle, whereas `distinct` would shuffle one row per record.
    """
    return expr(f"shiftleft(1L, int({offset_col} & 63))")


def offset_block(offset_col: str) -> Column:
    """Return the offset's block index for `scan`, with 2^16 offsets per block."""
    return shiftright(offset_col, 16)


def get_contiguous_offset_ranges(records: DataFrame) -> DataFrame:
    """Return disjoint (topic, partition_id, from_offset, until_offset) ranges of contiguous offsets.

    Together the ranges cover exactly the distinct offsets. Adjacent ranges are not necessarily merged.
    """
    masks = records.groupBy(
        *PARTITION_KEY, bitmask_start_offset(col("msg_offset")).alias("start")
    ).agg(bit_or(offset_bitmask("msg_offset")).alias("mask"))
    # A range starts at a set bit whose next lower bit is clear, and spans that run of set bits.
    return (
        masks.selectExpr(
            *PARTITION_KEY, "start", "mask", "explode(sequence(0, 63)) AS bit"
        )
        .filter("bit_get(mask & ~shiftleft(mask, 1), bit) = 1")
        .selectExpr(
            *PARTITION_KEY,
            "start + bit AS from_offset",
            "start + bit + length(substring_index(bin(shiftrightunsigned(mask, bit)), '0', -1)) AS until_offset",
        )
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return (topic, partition_id, from_offset, until_offset, missing) for each offset gap."""
    ranges = scan(
        get_contiguous_offset_ranges(records),
        PARTITION_KEY,
        ["from_offset"],
        offset_block("from_offset"),
        hole_start=lag_value("until_offset"),
    )
    return ranges.filter("hole_start < from_offset").selectExpr(
        *PARTITION_KEY,
        "hole_start AS from_offset",
        "from_offset AS until_offset",
        "from_offset - hole_start AS missing",
    )


def with_idle_partitions(activity: DataFrame, time_col: str) -> DataFrame:
    """Densify (topic, partition_id, `time_col`) rows to every combination of a topic's partitions and times.

    Added rows have nulls in the other columns. A topic's times are repartitioned across all tasks
    before being joined with its partitions, so a large topic isn't expanded in a single task.
    """
    activity = materialize(activity)
    partitions = Lookup.of(activity.select(*PARTITION_KEY).distinct())
    parallelism = activity.sparkSession.sparkContext.defaultParallelism
    times = (
        activity.select("topic", time_col)
        .repartition(parallelism, "topic", time_col)
        .distinct()
    )
    return partitions.join(times, ["topic"]).join(
        activity, [*PARTITION_KEY, time_col], "left"
    )


def offsets_for_times(
    records: DataFrame, interval_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """Return (topic, partition_id, seek_ms, next_offset) for each interval with traffic in a topic.

    `next_offset` is the lowest offset that arrived at or after `seek_ms`, or the partition's end offset
    if there is none.
    """
    seek_ms = interval_start_ms(col("arrived_at"), interval_ms).alias("seek_ms")
    activity = records.groupBy(*PARTITION_KEY, seek_ms).agg(
        F.min("msg_offset").alias("least"), F.max("msg_offset").alias("greatest")
    )
    # Each window partition has one row per interval, regardless of traffic.
    latest_first_window = Window.partitionBy(*PARTITION_KEY).orderBy(desc("seek_ms"))
    unbounded_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    next_offset = coalesce(
        F.min("least").over(frame_through_current_row(latest_first_window)),
        F.max("greatest").over(unbounded_window) + 1,
    )
    dense_activity = with_idle_partitions(activity, "seek_ms")
    return dense_activity.select(
        *PARTITION_KEY, "seek_ms", next_offset.alias("next_offset")
    )


def compute_partition_load(records: DataFrame) -> DataFrame:
    """Return each partition's size, its load relative to the topic mean, and its most frequent key."""
    by_key = records.groupBy(*PARTITION_KEY, "msg_key").agg(
        count("*").alias("records"),
        F.sum(octet_length("msg_value")).alias("value_bytes"),
    )
    by_partition = by_key.groupBy(*PARTITION_KEY).agg(
        F.sum("records").alias("records"),
        coalesce(F.sum("value_bytes"), lit(0)).alias("value_bytes"),
        expr(
            "min(struct(-records, msg_key, records)) FILTER (WHERE msg_key IS NOT NULL) AS top"
        ),
    )
    return by_partition.selectExpr(
        *PARTITION_KEY,
        "records",
        "value_bytes",
        "records / avg(records) OVER (PARTITION BY topic) AS load_ratio",
        "top.msg_key AS top_key",
        "coalesce(top.records, 0) AS top_key_records",
    )


def latest_per_key(records: DataFrame) -> DataFrame:
    """Return the highest-offset record for each message key in each partition, including tombstones."""
    return (
        records.filter(col("msg_key").isNotNull())
        .groupBy(*PARTITION_KEY, "msg_key")
        .agg(
            F.max("msg_offset").alias("msg_offset"),
            max_by("msg_value", "msg_offset").alias("msg_value"),
        )
    )
