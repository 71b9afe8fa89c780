import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, shiftright

from tallystream.operators.ordered import (
    lead_value,
    merge_spans,
    lag_value,
    running_sum,
    scan,
    scan_by_ranges,
)
from tests.support import assert_rows


@pytest.fixture
def rows(spark):
    return spark.range(-60, 240).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 11 <> 0 THEN string(id % 5) END AS key",
        "id * abs(id) AS position",
        "if(id % 4 = 0, NULL, id % 13) AS value",
    )


def columns():
    return {
        "total": running_sum(col("value")),
        "before": lag_value("value"),
        "after": lead_value("value"),
    }


def reference_window_rows(df, partition_keys):
    window = Window.partitionBy(*partition_keys).orderBy("position")
    return df.select(
        "*", *(window_fn("value").over(window) for window_fn in (F.sum, lag, lead))
    ).collect()


@pytest.mark.parametrize("block_bits", [0, 10, 40])
def test_scan_matches_native_window_for_any_block_size(rows, block_bits):
    result_df = scan(
        rows, ["key"], ["position"], shiftright("position", block_bits), **columns()
    )
    assert_rows(result_df, reference_window_rows(rows, ["key"]))


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_scan_by_ranges_matches_native_window(rows, as_if_large, keys):
    assert_rows(
        scan_by_ranges(rows, keys, ["position"], **columns()),
        reference_window_rows(rows, keys),
    )


def test_merges_spans_within_max_gap_including_nested_spans(spark):
    spans_df = spark.sql(
        "VALUES (-5, 100), (20, 30), (110, 110), (121, 125), (135, 135) AS spans(start, end)"
    )
    merged_df = merge_spans(
        spans_df.selectExpr("'k' AS key", "*", "1 AS spans"), ["key"], 10, ["spans"]
    )
    assert_rows(merged_df, [("k", -5, 110, 3), ("k", 121, 135, 2)])
