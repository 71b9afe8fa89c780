"""Consumer health and performance metrics, derived from the report emitted after each batch attempt."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    every,
    expr,
    lag,
    regr_intercept,
    regr_slope,
    unix_micros,
    when,
)

from tallystream.functions.clock import BATCH_INTERVAL_MS
from tallystream.operators.batches import BATCH_KEY
from tallystream.operators.ledger import LEDGER_COLUMNS, filter_successful_reports
from tallystream.operators.ordered import merge_spans


def consumer_runs(reports: DataFrame) -> DataFrame:
    """Return each topic's runs of consecutive batches, with failed and slow batch counts and prior downtime."""
    batches = reports.groupBy(*BATCH_KEY).agg(
        every(col("failure_reason").isNotNull()).cast("int").alias("failed_batches"),
        F.max(when(_duration_ms() > BATCH_INTERVAL_MS, 1).otherwise(0)).alias(
            "slow_batches"
        ),
    )
    count_columns = ["batches", "failed_batches", "slow_batches"]
    spans = batches.selectExpr(
        "*", "batch_time_ms AS start", "batch_time_ms AS end", "1 AS batches"
    )
    previous_end = lag("end").over(Window.partitionBy("topic").orderBy("start"))
    return merge_spans(spans, ["topic"], BATCH_INTERVAL_MS, count_columns).select(
        "topic",
        col("start").alias("first_batch_ms"),
        col("end").alias("last_batch_ms"),
        *count_columns,
        (col("start") - previous_end - BATCH_INTERVAL_MS).alias("downtime_ms"),
    )


def fit_duration_model(reports: DataFrame, ledger: DataFrame) -> DataFrame:
    """Fit `duration = base_ms + ms_per_record * size` to each topic's successful batches.

    Both coefficients are null for a topic whose batches all have the same size.
    """
    durations = (
        filter_successful_reports(reports)
        .groupBy(*BATCH_KEY)
        .agg(F.max(_duration_ms()).alias("duration"))
    )
    sizes = (
        ledger.select(*LEDGER_COLUMNS)
        .distinct()
        .groupBy(*BATCH_KEY)
        .agg(expr("sum(until_offset - from_offset) AS size"))
    )
    sizes_vary = F.min("size") < F.max("size")
    return (
        durations.dropna(subset="duration")
        .join(sizes, BATCH_KEY)
        .groupBy("topic")
        .agg(
            count("*").alias("batches"),
            when(sizes_vary, regr_intercept("duration", "size")).alias("base_ms"),
            when(sizes_vary, regr_slope("duration", "size")).alias("ms_per_record"),
        )
    )


def _duration_ms() -> Column:
    return (unix_micros("finished_at") - unix_micros("started_at")) / 1000
