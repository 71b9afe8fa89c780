"""Reconciliation of a consumer's offset ledger against the records in the topic.

Ledger ranges can overlap and be arbitrarily wide, so a non-equi join to the records would degrade
to a Cartesian product within each topic partition. The audits instead compute running sums in a
single scan over the offsets, split into blocks.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_set,
    expr,
    greatest,
    unix_millis,
    when,
)

from tallystream.operators.batches import BATCH_KEY
from tallystream.operators.joins import Lookup
from tallystream.operators.ledger import LEDGER_COLUMNS, PARTITION_KEY, with_next_offset
from tallystream.operators.messages import RECORD_KEY
from tallystream.operators.ordered import lead_value, lag_value, running_sum, scan
from tallystream.operators.topic_log import (
    get_contiguous_offset_ranges,
    offset_bitmask,
    bitmask_start_offset,
    offset_block,
)


def consumer_lag(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each partition's consumer position, end offset, pending record count and oldest pending arrival time."""
    is_pending = expr("next_offset IS NULL OR msg_offset >= next_offset")
    keys = [*PARTITION_KEY, "next_offset"]
    return (
        with_next_offset(records, Lookup.of(positions))
        .groupBy(*keys, bitmask_start_offset(col("msg_offset")))
        .agg(
            F.max("msg_offset").alias("greatest"),
            bit_or(when(is_pending, offset_bitmask("msg_offset")).otherwise(0)).alias(
                "pending"
            ),
            F.min(when(is_pending, col("arrived_at"))).alias("oldest"),
        )
        .groupBy(*keys)
        .agg(
            (F.max("greatest") + 1).alias("end_offset"),
            F.sum(bit_count("pending")).alias("pending_records"),
            unix_millis(F.min("oldest")).alias("oldest_pending_ms"),
        )
    )


def reconcile(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """Return each batch's `expected` offset count, `present` record count and total `value_bytes`.

    A range's totals are the difference between the prefix sums at its end and start offsets.
    """
    ranges = ledger.select(*LEDGER_COLUMNS).distinct()
    ranges = ranges.withColumn("until_offset", greatest("from_offset", "until_offset"))
    bounds = ranges.selectExpr(
        "*", "stack(2, from_offset, -1, until_offset, 1) AS (msg_offset, sign)"
    )
    # A boundary row adds zero to the sums and sorts before the record at the same offset.
    points = (
        bounds.selectExpr(*RECORD_KEY, "0 AS records", "0 AS bytes")
        .union(
            records.selectExpr(*RECORD_KEY, "1", "coalesce(octet_length(msg_value), 0)")
        )
        .distinct()
    )
    prefix_sums = scan(
        points,
        PARTITION_KEY,
        ["msg_offset", "records"],
        offset_block("msg_offset"),
        records_below=running_sum(col("records")),
        bytes_below=running_sum(col("bytes")),
    )
    return (
        Lookup.of(prefix_sums.filter("records = 0").drop("records", "bytes"))
        .join(bounds, RECORD_KEY)
        .groupBy(*BATCH_KEY)
        .agg(
            expr("sum(until_offset - from_offset) FILTER (WHERE sign = 1) AS expected"),
            expr("sum(sign * records_below) AS present"),
            expr("sum(sign * bytes_below) AS value_bytes"),
        )
        .withColumn("complete", col("present") == col("expected"))
    )


def audit_delivery(
    records: DataFrame, processed: DataFrame, positions: DataFrame
) -> DataFrame:
    """Count each partition's records by delivery status: processed once, reprocessed, lost or pending.

    `processed` contains the distinct ledger rows of successful batches. This is a sweep line over
    the boundaries of available ranges, processed ranges and consumer positions. The status is
    constant between adjacent boundaries, so each interval is classified as a whole.
    """
    deltas_sql = "stack(2, from_offset, 1, until_offset, -1)"
    bounds = [
        get_contiguous_offset_ranges(records).selectExpr(
            *PARTITION_KEY, f"{deltas_sql} AS (bound, held)"
        ),
        processed.filter("from_offset < until_offset").selectExpr(
            *PARTITION_KEY, f"{deltas_sql} AS (bound, covers)"
        ),
        positions.selectExpr(*PARTITION_KEY, "next_offset AS bound", "1 AS position"),
    ]
    deltas = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), bounds)
        .fillna(0)
        .groupBy(*PARTITION_KEY, "bound")
        .agg(*(F.sum(name).alias(name) for name in ("held", "covers", "position")))
    )
    intervals = scan(
        deltas,
        PARTITION_KEY,
        ["bound"],
        offset_block("bound"),
        is_held=running_sum(col("held")),
        batches=running_sum(col("covers")),
        is_past_position=running_sum(col("position")),
        end=lead_value("bound"),
    )

    def count_records_sql(condition: str) -> str:
        return f"sum(if(is_held = 1 AND {condition}, end - bound, 0))"

    # max(position) is 0 for a partition with no consumer position, so none of its records count as lost.
    lost_sql = (
        f"max(position) * {count_records_sql('batches = 0 AND is_past_position = 0')}"
    )
    return (
        intervals.groupBy(*PARTITION_KEY)
        .agg(
            expr(f"{count_records_sql('batches = 1')} AS processed_once"),
            expr(f"{count_records_sql('batches > 1')} AS processed_again"),
            expr(f"{lost_sql} AS lost"),
            expr(f"{count_records_sql('batches = 0')} - {lost_sql} AS pending"),
        )
        .filter("processed_once + processed_again + lost + pending > 0")
    )


def plan_catch_up(
    records: DataFrame, positions: DataFrame, records_per_chunk: int = 100
) -> DataFrame:
    """Split each partition's backlog into contiguous offset ranges of `records_per_chunk` records."""
    if records_per_chunk < 1:
        raise ValueError("A chunk holds at least one record.")
    backlog = (
        with_next_offset(get_contiguous_offset_ranges(records), Lookup.of(positions))
        .withColumn("from_offset", greatest("from_offset", "next_offset"))
        .filter("from_offset < until_offset")
    )
    ranges = scan(
        backlog,
        PARTITION_KEY,
        ["from_offset"],
        offset_block("from_offset"),
        end_rank=running_sum(col("until_offset") - col("from_offset")),
        previous_until=lag_value("until_offset"),
    ).withColumn("start_rank", expr("end_rank - (until_offset - from_offset)"))

    # A segment is the intersection of a range and a chunk. A range's first segment also covers the
    # preceding offset gap, which keeps the chunks contiguous.
    chunk_size = f"{records_per_chunk}L"
    segments = ranges.selectExpr(
        "*",
        f"explode(sequence(start_rank div {chunk_size}, (end_rank - 1) div {chunk_size})) AS chunk",
    ).selectExpr(
        "*",
        f"greatest(chunk * {chunk_size}, start_rank) - start_rank AS skipped",
        f"least((chunk + 1) * {chunk_size}, end_rank) - start_rank AS reached",
    )
    segment_start_sql = "if(skipped = 0, coalesce(previous_until, next_offset, from_offset), from_offset + skipped)"
    return segments.groupBy(*PARTITION_KEY, expr("chunk + 1 AS chunk_no")).agg(
        expr(f"min({segment_start_sql}) AS from_offset"),
        expr("max(from_offset + reached) AS until_offset"),
        expr("sum(reached - skipped) AS records"),
    )


def records_in_ranges(
    records: DataFrame, ranges: DataFrame, label_column: str = "batch_time_ms"
) -> DataFrame:
    """Join records to the offset ranges that contain them and return distinct (`label_column`, record) rows.

    This is a binned range join with one grid per power-of-16 bin size. Each range is assigned to the
    bins it overlaps in the grid that roughly matches its width. An equi-join then compares each record
    only with nearby ranges, and even a range of 2^60 offsets expands to just a few rows.
    """
    width_sql = "greatest(double(until_offset) - double(from_offset), 256)"
    binned_ranges = Lookup.of(
        ranges.filter("from_offset < until_offset")
        .withColumn("grid", expr(f"int(least(4 * ceil(log2({width_sql}) / 4), 60))"))
        .withColumn(
            "cell",
            expr("explode(sequence(from_offset >> grid, (until_offset - 1) >> grid))"),
        )
    )
    grids = binned_ranges.rows.agg(collect_set("grid")).scalar()
    probes = records.withColumn("grids", grids).selectExpr(
        "* EXCEPT (grids)", "explode(grids) AS grid"
    )
    probes = probes.withColumn("cell", expr("msg_offset >> grid"))
    return (
        binned_ranges.join(probes, [*PARTITION_KEY, "grid", "cell"])
        .filter("from_offset <= msg_offset AND msg_offset < until_offset")
        .select(label_column, *records.columns)
        .distinct()
    )
