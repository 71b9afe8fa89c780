"""Bounded-size pushdown predicates that let a scan skip records by offset.

The predicates are conservative: they keep every required record but may allow false positives,
which the subsequent exact join removes. The limit on terms therefore only affects how much is read.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, lit

_MAX_PREDICATE_TERMS = 24


def build_unread_predicate(positions: DataFrame) -> Column:
    """Rule out records below (topic, partition_id, next_offset). Partitions without a position stay whole.

    A topic whose listed partitions adjoin gets one term for them all, which also skips files that mix
    partitions. The remaining terms go to the single partitions that are furthest on.
    """
    bounds = (
        positions.withColumn("single", explode(array("partition_id", lit(None))))
        .groupBy("topic", "single")
        .agg(
            F.min("partition_id").alias("first"),
            F.max("partition_id").alias("last"),
            count("*").alias("listed"),
            F.min("next_offset").alias("least"),
        )
        .filter("try_subtract(last, first) = listed - 1")
        .orderBy(desc("listed"), desc("least"), "topic", "first")
    )
    topic, partition, offset = map(col, ("topic", "partition_id", "msg_offset"))
    terms = (
        (offset >= row.least)
        | (topic != row.topic)
        | (partition < row.first)
        | (partition > row.last)
        for row in bounds.take(_MAX_PREDICATE_TERMS)
    )
    return reduce(and_, terms, lit(True))


def build_range_predicate(ranges: DataFrame) -> Column:
    """Build a predicate that skips records outside the global or per-topic offset bounds of `ranges`."""
    bound_aggs = [
        F.min("from_offset").alias("start"),
        F.max("until_offset").alias("end"),
    ]
    topic = col("topic")
    offset = col("msg_offset")
    topic_bounds = (
        ranges.groupBy("topic")
        .agg(*bound_aggs)
        .orderBy("topic")
        .take(_MAX_PREDICATE_TERMS + 1)
    )
    terms = [
        (topic != row.topic) | ((offset >= row.start) & (offset < row.end))
        for row in topic_bounds[:_MAX_PREDICATE_TERMS]
    ]
    if len(topic_bounds) <= _MAX_PREDICATE_TERMS:
        return reduce(and_, terms, topic.isin([row.topic for row in topic_bounds]))
    start, end = ranges.agg(*bound_aggs).first()
    return reduce(and_, terms, (offset >= start) & (offset < end))
