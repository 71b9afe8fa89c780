"""End-to-end latency, from a record's arrival at the broker until its counts are stored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_millis

from tallystream.functions.clock import MINUTE_MS, floor_to
from tallystream.operators.batches import BATCH_KEY
from tallystream.operators.delivery import records_in_ranges
from tallystream.operators.joins import Lookup
from tallystream.operators.ledger import LEDGER_COLUMNS, filter_successful_reports
from tallystream.operators.messages import RECORD_KEY
from tallystream.operators.ordered import running_sum, scan
from tallystream.scratch import materialize

_INTERVAL_KEY = ["topic", "interval_start_ms"]


def latency_by_interval(
    records: DataFrame,
    ledger: DataFrame,
    reports: DataFrame,
    interval_ms: int = 10 * MINUTE_MS,
) -> DataFrame:
    """Return (topic, interval_start_ms, records, stored, p50_ms, p99_ms, max_ms) per arrival interval.

    Percentiles are exact. They are computed from cumulative counts over a histogram with 1 ms
    buckets, split into one-minute blocks, so no task has to sort an interval's records.
    """
    interval_start = floor_to(col("arrived_ms"), interval_ms).alias("interval_start_ms")
    histogram = materialize(
        _compute_record_latencies(records, ledger, reports)
        .groupBy("topic", interval_start, "latency_ms")
        .count()
    )
    totals = Lookup.of(
        histogram.groupBy(*_INTERVAL_KEY).agg(
            F.sum("count").alias("records"),
            expr("sum(if(latency_ms IS NULL, 0, count)) AS stored"),
            F.max("latency_ms").alias("max_ms"),
        )
    )
    cumulative_counts = scan(
        histogram.filter("latency_ms IS NOT NULL"),
        _INTERVAL_KEY,
        ["latency_ms"],
        floor_to(col("latency_ms"), MINUTE_MS),
        reached=running_sum(col("count")),
    )
    percentile_exprs = (
        f"min(latency_ms) FILTER (WHERE 100 * reached >= {pct} * stored) AS p{pct}_ms"
        for pct in (50, 99)
    )
    percentiles = (
        totals.join(cumulative_counts, _INTERVAL_KEY)
        .groupBy(*_INTERVAL_KEY)
        .agg(*map(expr, percentile_exprs))
    )
    return totals.rows.join(percentiles, _INTERVAL_KEY, "left").select(
        *_INTERVAL_KEY, "records", "stored", "p50_ms", "p99_ms", "max_ms"
    )


def _compute_record_latencies(
    records: DataFrame, ledger: DataFrame, reports: DataFrame
) -> DataFrame:
    """Compute each distinct record's latency until a batch containing it first succeeds (null if none does)."""
    completion_times = (
        filter_successful_reports(reports)
        .groupBy(*BATCH_KEY)
        .agg(F.min(unix_millis("finished_at")).alias("stored_ms"))
    )
    ranges = (
        ledger.select(*LEDGER_COLUMNS)
        .distinct()
        .join(completion_times.filter("stored_ms IS NOT NULL"), BATCH_KEY)
    )
    arrivals = records.select(
        *RECORD_KEY, unix_millis("arrived_at").alias("arrived_ms")
    )
    return (
        records_in_ranges(arrivals, ranges, "stored_ms")
        .unionByName(arrivals, allowMissingColumns=True)
        .groupBy(*arrivals.columns)
        .agg(expr("min(stored_ms - arrived_ms) AS latency_ms"))
    )
