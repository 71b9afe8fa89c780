"""Skew-resistant running sums, lag/lead and top-k within groups of any size.

A window function sorts each group in a single task, so one skewed group can dominate the job's
runtime. `scan` splits groups into ordered blocks and evaluates the window within each block, using
a boundary row on either side to summarize the other blocks.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from tallystream.scratch import materialize

_BEFORE, _INSIDE, _AFTER = -1, 0, 1


class ScanColumn(NamedTuple):
    """Specifies how `scan` computes an output column from each row's `value`."""

    value: Column

    summarise: Callable[[str, Column], Column]
    """Aggregates a block's values, given their sort key, into the summary that other blocks need."""

    carry: Callable[[str, WindowSpec], Column]
    """Combines a group's block summaries into a boundary value representing all rows on one side."""

    side: int
    """The side of the block that the boundary value represents."""

    finish: Callable[[str, WindowSpec], Column]
    """The window function that computes the final result within a block."""


def running_sum(value: Column) -> ScanColumn:
    """Define a cumulative sum of `value` within the group, including the current row."""
    return ScanColumn(
        value,
        lambda name, order: F.sum(name),
        lambda name, window: F.sum(name).over(frame_before_current_row(window)),
        _BEFORE,
        lambda name, rows: F.sum(name).over(frame_through_current_row(rows)),
    )


def lag_value(column: str) -> ScanColumn:
    """Define a lag: the value of `column` in the group's previous row, or null for the first row."""
    return ScanColumn(col(column), max_by, _lag, _BEFORE, _lag)


def lead_value(column: str) -> ScanColumn:
    """Define a lead: the value of `column` in the group's next row, or null for the last row."""
    return ScanColumn(col(column), min_by, _lead, _AFTER, _lead)


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block_id: Column,
    **columns: ScanColumn,
) -> DataFrame:
    """Add `columns`, computed over rows partitioned by `keys` and sorted ascending by `order`.

    `block_id` must be non-decreasing with respect to `order`.
    """
    block_keys = [*keys, "_block"]
    inputs = {f"_value_{name}": column for name, column in columns.items()}
    with_blocks = rows.withColumns(
        {"_block": block_id, **{name: column.value for name, column in inputs.items()}}
    )

    sort_key = col(order[0]) if len(order) == 1 else struct(*order)
    group_window = Window.partitionBy(*keys or [lit(0)]).orderBy("_block")
    sides = explode(lit(sorted({column.side for column in columns.values()}))).alias(
        "_side"
    )
    boundary_rows = (
        with_blocks.groupBy(*block_keys)
        .agg(
            *(
                column.summarise(name, sort_key).alias(name)
                for name, column in inputs.items()
            )
        )
        .select(
            *block_keys,
            *(
                column.carry(name, group_window).alias(name)
                for name, column in inputs.items()
            ),
        )
        .dropna(how="all", subset=list(inputs))
        .select("*", sides)
    )

    block_window = Window.partitionBy(*block_keys).orderBy("_side", *order)
    return (
        with_blocks.withColumn("_side", lit(_INSIDE))
        .unionByName(boundary_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: column.finish(f"_value_{name}", block_window)
                for name, column in columns.items()
            }
        )
        .filter(col("_side") == _INSIDE)
        .select(*rows.columns, *columns)
    )


def scan_by_ranges(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **columns: ScanColumn
) -> DataFrame:
    """Run `scan` on data with no natural block key, using range partitioning to create balanced blocks."""
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_range", spark_partition_id()
    )
    # Range boundaries are sampled and can change between evaluations, so materialize before use.
    return scan(materialize(partitioned), keys, order, col("_range"), **columns).drop(
        "_range"
    )


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first `k` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so each task emits at most `k` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ranked = rows.withColumn(rank_col, row_number).filter(col(rank_col) <= k)
    return ranked.withColumn(rank_col, col(rank_col).cast("bigint"))


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each group's (`start`, `end`) intervals that are at most `max_gap` apart, summing `sum_cols`.

    Intervals that start in the same time bucket of width `max_gap` always merge, so they are
    pre-aggregated before the shuffle. This leaves at most one row per group and bucket, regardless
    of data volume.
    """
    aggregations = [F.min("start").alias("start"), F.max("end").alias("end")]
    aggregations += [F.sum(name).alias(name) for name in sum_cols]
    buckets = spans.groupBy(*keys, expr(f"start - pmod(start, {max_gap}L)")).agg(
        *aggregations
    )

    window = Window.partitionBy(*keys).orderBy("start")
    previous_max_end = F.max("end").over(frame_before_current_row(window))
    return (
        buckets.withColumn("_is_apart", col("start") - previous_max_end > max_gap)
        .withColumn(
            "_span_no", count_if("_is_apart").over(frame_through_current_row(window))
        )
        .groupBy(*keys, "_span_no")
        .agg(*aggregations)
        .drop("_span_no")
    )


def frame_through_current_row(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def frame_before_current_row(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _lag(name: str, window: WindowSpec) -> Column:
    return lag(name).over(window)


def _lead(name: str, window: WindowSpec) -> Column:
    return lead(name).over(window)
