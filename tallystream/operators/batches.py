"""Word counts per 60-second batch of `topic_records`, and metrics computed across batches.

The time-ordered window functions here run on rows already aggregated per minute, so window
partition size depends on the time range rather than on message volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    max_by,
)

from tallystream.functions.clock import BATCH_INTERVAL_MS, batch_time_ms
from tallystream.functions.count_records import checked_count
from tallystream.functions.text import words
from tallystream.operators.ordered import top_per_group, frame_through_current_row
from tallystream.operators.portions import split_into_chunks

BATCH_KEY = ["topic", "batch_time_ms"]


def with_batch_time(records: DataFrame) -> DataFrame:
    """Add `batch_time_ms`, assigning each record to a batch by arrival time."""
    return records.withColumn("batch_time_ms", batch_time_ms(col("arrived_at")))


def count_message_words(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the words in the raw `msg_value` and return (`keys`, word, count).

    Messages are repartitioned by `keys` first, so that each task holds the counts for only one chunk.
    """
    occurrences = _repartition_messages(records, keys).select(
        *keys, explode(words(col("msg_value"))).alias("word")
    )
    return occurrences.groupBy(*keys, "word").count()


def last_batch_counts(batch_counts: DataFrame) -> DataFrame:
    """For each topic and word, return the count and time of the latest batch containing the word."""
    return batch_counts.groupBy("topic", "word").agg(
        max_by("count", "batch_time_ms").alias("count"),
        F.max("batch_time_ms").alias("batch_time_ms"),
    )


def compute_count_upserts(
    batched_records: DataFrame, stored_counts: DataFrame | None
) -> DataFrame:
    """Return the (topic, word, count, batch_time_ms) rows to upsert into `stored_counts`.

    A new count replaces a stored count from an older batch, is added to one from the same batch, and
    is dropped if the stored count is newer. A count that overflows a count record fails the job, even
    if a later batch overwrites it.
    """
    counts = count_message_words(batched_records, BATCH_KEY).withColumn(
        "count", checked_count("count")
    )
    if stored_counts is None:
        return last_batch_counts(counts)
    existing = stored_counts.selectExpr(
        "topic", "word", "count AS stored_count", "batch_time_ms AS stored_ms"
    )
    return (
        last_batch_counts(counts)
        .join(existing, ["topic", "word"], "left")
        .filter("stored_ms IS NULL OR stored_ms <= batch_time_ms")
        .selectExpr(
            "topic",
            "word",
            "count + if(stored_ms = batch_time_ms, stored_count, 0) AS count",
            "batch_time_ms",
        )
    )


def top_words(records: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most frequent words per topic and batch, breaking ties lexicographically."""
    counts = count_message_words(with_batch_time(records), BATCH_KEY)
    top_k = top_per_group(counts, BATCH_KEY, [desc("count"), "word"], k, "word_rank")
    return top_k.select(*BATCH_KEY, "word_rank", "word", "count")


def trending_words(
    records: DataFrame, min_count: int = 5, lookback_batches: int = 5
) -> DataFrame:
    """Return (batch_time_ms, word, count, prior_count) for the trending words in each batch.

    A word is trending if it occurs at least `min_count` times in a batch, across all topics, and more
    often than in the previous `lookback_batches` minutes combined. The earliest batches are excluded
    because their lookback window is incomplete.
    """
    lookback_ms = lookback_batches * BATCH_INTERVAL_MS
    batched = with_batch_time(records)
    first_batch_ms = batched.agg(F.min("batch_time_ms")).scalar()
    lookback_window = (
        Window.partitionBy("word")
        .orderBy("batch_time_ms")
        .rangeBetween(-lookback_ms, -1)
    )
    return (
        count_message_words(batched, ["batch_time_ms"])
        .withColumn(
            "prior_count", coalesce(F.sum("count").over(lookback_window), lit(0))
        )
        .filter((col("count") >= min_count) & (col("count") > col("prior_count")))
        .filter(col("batch_time_ms") >= first_batch_ms + lookback_ms)
    )


def vocabulary_growth(records: DataFrame) -> DataFrame:
    """Return total, distinct and new word counts and the cumulative vocabulary size per topic and batch."""
    # explode_outer emits a null for a record with no words, which keeps its batch in the result.
    word = explode_outer(words(col("msg_value"))).alias("word")
    grouped = (
        _repartition_messages(with_batch_time(records), BATCH_KEY)
        .select(*BATCH_KEY, word)
        .groupBy(*BATCH_KEY, "word")
    )
    # Grouping sets compute the per-batch totals and each word's first batch in a single pass.
    summaries = (
        grouped.agg(count("word").alias("count"))
        .groupingSets([BATCH_KEY, ["topic", "word"]], *BATCH_KEY, "word")
        .agg(
            expr("grouping(word) = 1 AS is_batch"),
            F.min("batch_time_ms").alias("first_ms"),
            F.sum("count").alias("words"),
            count_if(col("count") > 0).alias("distinct_words"),
        )
    )
    cumulative_window = frame_through_current_row(
        Window.partitionBy("topic").orderBy("batch_time_ms")
    )
    return (
        summaries.groupBy("topic", col("first_ms").alias("batch_time_ms"))
        .agg(
            expr("sum(words) FILTER (WHERE is_batch) AS words"),
            expr("sum(distinct_words) FILTER (WHERE is_batch) AS distinct_words"),
            count("word").alias("new_words"),
        )
        .withColumn("vocabulary", F.sum("new_words").over(cumulative_window))
    )


def _repartition_messages(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    return split_into_chunks(records.select(*keys, "msg_value"), "msg_value", keys)
