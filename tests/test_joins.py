import pytest
from pyspark.sql import functions as F

from tallystream.operators.joins import Lookup, Salting
from tallystream.session import BROADCAST_BYTES, session_conf
from tests.support import assert_rows, capture_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows are duplicates of one hot-key row."""
    return spark.range(0, 400, numPartitions=8).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 25) END AS key",
        "id % 2 * id AS payload",
    )


@pytest.fixture
def small(spark):
    return spark.sql(
        "VALUES ('hot', 1), ('hot', 2), ('3', 3), ('unused', 4), (NULL, 5) AS small(key, value)"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(skewed, small, as_if_large, how):
    assert_rows(
        Lookup.of(small).join(skewed, ["key"], how),
        skewed.join(small, "key", how).collect(),
    )


def test_salting_splits_duplicate_rows_of_hot_key(skewed, as_if_large):
    salting = Salting.plan(skewed, ["key"])
    max_group_size = (
        salting.split(skewed)
        .groupBy(*salting.join_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_group_size <= 75


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed, capsys):
    small_df, large_df = (
        spark.range(3).selectExpr("string(id) AS key", f"repeat('x', {n}) AS value")
        for n in (1, 1000)
    )
    with session_conf(
        spark, {BROADCAST_BYTES: "2000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert Lookup.of(small_df).can_broadcast
        assert "SortMergeJoin" not in capture_plan(
            Lookup.of(small_df).join(skewed, ["key"]), capsys
        )
        assert "Broadcast" not in capture_plan(
            Lookup.of(large_df).join(skewed, ["key"]), capsys
        )


def test_lookup_detects_empty_table(small):
    assert Lookup.of(small.filter("false")).is_empty
    assert Lookup.of(small.groupBy("key").count().filter("count > 5")).is_empty
    assert not Lookup.of(small).is_empty


def test_lookup_rejects_nested_columns(small):
    with pytest.raises(TypeError, match="flat columns"):
        Lookup.of(small.selectExpr("key", "array(value) AS values"))
