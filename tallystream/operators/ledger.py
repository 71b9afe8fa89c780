"""The offset ledger, commit markers and the consumer positions derived from them.

A consumer writes each batch's half-open offset ranges to the ledger before running the batch, and
reports the outcome afterwards. A topic's *marker* identifies its latest successful batch. A
partition's *position* is the next offset to read: the end of its last range at or before the marker.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, max_by

from tallystream.functions.clock import MINUTE_MS
from tallystream.operators.batches import BATCH_KEY
from tallystream.operators.joins import Lookup
from tallystream.operators.ordered import lag_value, scan

PARTITION_KEY = ["topic", "partition_id"]
LEDGER_COLUMNS = ["batch_time_ms", *PARTITION_KEY, "from_offset", "until_offset"]
DEFAULT_RETENTION_MS = 10 * MINUTE_MS

# Kafka's sentinel value for a partition's earliest offset.
EARLIEST = -2

_BLOCK_MS = 60 * MINUTE_MS


def offset_ranges(batched_records: DataFrame) -> DataFrame:
    """Build ledger rows from records with a `batch_time_ms`. Idle partitions produce no rows."""
    return batched_records.groupBy("batch_time_ms", *PARTITION_KEY).agg(
        F.min("msg_offset").alias("from_offset"),
        (F.max("msg_offset") + 1).alias("until_offset"),
    )


def widen_ranges(ranges: DataFrame) -> DataFrame:
    """Merge partial offset ranges into one ledger row per batch and partition."""
    return ranges.groupBy("batch_time_ms", *PARTITION_KEY).agg(
        F.min("from_offset").alias("from_offset"),
        F.max("until_offset").alias("until_offset"),
    )


def filter_successful_reports(reports: DataFrame) -> DataFrame:
    """Keep successful batch reports. Any non-null failure reason, even an empty one, is a failure."""
    return reports.filter(col("failure_reason").isNull())


def filter_ranges_by_outcome(
    ledger: DataFrame, reports: DataFrame, *, succeeded: bool
) -> DataFrame:
    """Return distinct ledger rows for batches with a successful attempt, or with none if `succeeded` is false."""
    successful_batches = (
        filter_successful_reports(reports).select(*BATCH_KEY).distinct()
    )
    return (
        ledger.select(*LEDGER_COLUMNS)
        .distinct()
        .join(successful_batches, BATCH_KEY, "semi" if succeeded else "anti")
    )


def get_commit_progress(reports: DataFrame) -> DataFrame:
    """Return each topic's marker as `batch_time_ms` (null if none) and its last reported batch time."""
    return reports.groupBy("topic").agg(
        expr(
            "max(batch_time_ms) FILTER (WHERE failure_reason IS NULL) AS batch_time_ms"
        ),
        F.max("batch_time_ms").alias("last_reported_ms"),
    )


def markers(reports: DataFrame) -> DataFrame:
    """Return (topic, marker_ms) for each topic with a successful batch."""
    return get_latest_batch_markers(filter_successful_reports(reports))


def get_latest_batch_markers(batches: DataFrame) -> DataFrame:
    """Return (topic, marker_ms), using each topic's latest batch time as its marker."""
    return batches.groupBy("topic").agg(F.max("batch_time_ms").alias("marker_ms"))


def committed_ranges(ledger: DataFrame, topic_markers: DataFrame) -> DataFrame:
    """Return the distinct ledger rows whose batch time equals their topic's marker."""
    committed = (
        Lookup.of(topic_markers)
        .join(ledger, ["topic"])
        .filter("batch_time_ms = marker_ms")
    )
    return committed.select(*LEDGER_COLUMNS).distinct()


def positions(ledger: DataFrame, topic_markers: DataFrame) -> DataFrame:
    """Return (topic, partition_id, next_offset, batch_time_ms) for partitions with a position.

    All batches up to the marker are considered, because a partition that was idle in the last
    committed batch may have no row for that batch.
    """
    last_ranges = _get_last_committed_ranges(
        Lookup.of(topic_markers).join(ledger, ["topic"])
    )
    return last_ranges.selectExpr(
        *PARTITION_KEY, "until_offset AS next_offset", "batch_time_ms"
    )


def get_resume_ranges(ledger: DataFrame, topic_markers: DataFrame) -> DataFrame:
    """Return the last committed batch's ranges, plus an empty range for any other partition with a position."""
    marker_lookup = Lookup.of(topic_markers)
    last_ranges = marker_lookup.join(
        _get_last_committed_ranges(marker_lookup.join(ledger, ["topic"])), ["topic"]
    )
    return last_ranges.selectExpr(
        "marker_ms AS batch_time_ms",
        *PARTITION_KEY,
        "if(batch_time_ms = marker_ms, from_offset, until_offset) AS from_offset",
        "until_offset",
    )


def with_next_offset(df: DataFrame, start_positions: Lookup) -> DataFrame:
    """Add each partition's `next_offset`, or null if it has no position."""
    return start_positions.select(*PARTITION_KEY, "next_offset").join(
        df, PARTITION_KEY, "left"
    )


def unread_records(records: DataFrame, start_positions: Lookup) -> DataFrame:
    """Keep records at or after their partition's position. Partitions without one keep all records."""
    unread = with_next_offset(records, start_positions).filter(
        "next_offset IS NULL OR msg_offset >= next_offset"
    )
    return unread.select(*records.columns)


def starting_offsets(records: DataFrame, start_positions: DataFrame) -> DataFrame:
    """Return (topic, partitions, offsets_json) with the Kafka `startingOffsets` value for each topic.

    The Kafka source requires every partition to be listed, so those without a position default to
    `EARLIEST`.
    """
    all_partitions = records.select(*PARTITION_KEY).unionByName(
        start_positions, allowMissingColumns=True
    )
    offset_map_expr = (
        "map_from_entries(sort_array(collect_list(struct(partition_id, next_offset))))"
    )
    return (
        all_partitions.groupBy(*PARTITION_KEY)
        .agg(coalesce(F.max("next_offset"), lit(EARLIEST)).alias("next_offset"))
        .groupBy("topic")
        .agg(
            count("*").alias("partitions"),
            expr(f"to_json(map(topic, {offset_map_expr})) AS offsets_json"),
        )
    )


def prune_expired_ranges(
    ledger: DataFrame,
    topic_markers: DataFrame,
    retention_ms: int = DEFAULT_RETENTION_MS,
) -> DataFrame:
    """Drop rows at least `retention_ms` older than the marker, unless they define a partition's position."""
    ledger_with_markers = Lookup.of(topic_markers).join(ledger, ["topic"], "left")
    is_recent = col("batch_time_ms") > col("marker_ms") - retention_ms
    retained = ledger_with_markers.filter(col("marker_ms").isNull() | is_recent)
    return (
        retained.select(*LEDGER_COLUMNS)
        .unionByName(_get_last_committed_ranges(ledger_with_markers))
        .distinct()
    )


def find_discontinuities(ledger: DataFrame) -> DataFrame:
    """Find gaps and overlaps between consecutive offset ranges in each partition."""
    with_previous = scan(
        ledger.select(*LEDGER_COLUMNS).distinct(),
        PARTITION_KEY,
        ["batch_time_ms"],
        expr(f"batch_time_ms div {_BLOCK_MS}"),
        previous_batch_ms=lag_value("batch_time_ms"),
        previous_until=lag_value("until_offset"),
    )
    return with_previous.filter("from_offset <> previous_until").selectExpr(
        *PARTITION_KEY,
        "batch_time_ms",
        "previous_batch_ms",
        "if(from_offset > previous_until, 'gap', 'overlap') AS kind",
        "abs(from_offset - previous_until) AS offsets",
    )


def _get_last_committed_ranges(ledger_with_markers: DataFrame) -> DataFrame:
    bounds = [
        max_by(name, "batch_time_ms").alias(name)
        for name in ("from_offset", "until_offset")
    ]
    return (
        ledger_with_markers.filter("batch_time_ms <= marker_ms")
        .groupBy(*PARTITION_KEY)
        .agg(F.max("batch_time_ms").alias("batch_time_ms"), *bounds)
    )
