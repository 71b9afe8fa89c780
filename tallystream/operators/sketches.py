"""Mergeable summaries of `topic_records` whose size is independent of the vocabulary size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    nth_value,
    percentile_approx,
    pmod,
    posexplode,
    unix_millis,
    when,
    xxhash64,
)

from tallystream.functions.clock import MINUTE_MS, interval_start_ms
from tallystream.functions.text import ANY_WORD, words
from tallystream.operators.ordered import frame_through_current_row

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def vocabulary_sketches(
    records: DataFrame, interval_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Return (topic, interval_start_ms, sketch): a HyperLogLog sketch of each interval's words."""
    return (
        records.withColumn(
            "interval_start_ms", interval_start_ms(col("arrived_at"), interval_ms)
        )
        .select(
            "topic", "interval_start_ms", explode(words(col("msg_value"))).alias("word")
        )
        .groupBy("topic", "interval_start_ms")
        .agg(hll_sketch_agg("word", _HLL_PRECISION).alias("sketch"))
    )


def merge_vocabulary_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the sketches for each topic and interval. Merging is idempotent."""
    return sketches.groupBy("topic", "interval_start_ms").agg(
        hll_union_agg("sketch").alias("sketch")
    )


def estimate_vocabulary(sketches: DataFrame) -> DataFrame:
    """Estimate each topic's per-interval and cumulative distinct word counts."""
    cumulative_window = frame_through_current_row(
        Window.partitionBy("topic").orderBy("interval_start_ms")
    )
    return sketches.select(
        "topic",
        "interval_start_ms",
        hll_sketch_estimate("sketch").alias("interval_words"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "cumulative_words"
        ),
    )


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005) stored as a table of (lane, slot, count).

    The sketch never underestimates. With N total occurrences, the probability of overestimating by
    more than e * N is at most `(1 / (e * width)) ** depth`: by default, 0.05% for e = 1/10000.
    """

    depth: int = 4
    width: int = 2**16

    def build(self, counts: DataFrame) -> DataFrame:
        """Build a sketch from (word, count) rows. Sketches can be merged by summing their cells."""
        cells = counts.select("count", self._cells())
        return cells.groupBy("lane", "slot").agg(F.sum("count").alias("count"))

    def estimate(self, sketch: DataFrame, query_words: DataFrame) -> DataFrame:
        """Return (word, estimate) for each distinct non-null `word` in `query_words`."""
        probes = (
            query_words.select("word").dropna().distinct().select("word", self._cells())
        )
        # Safe to broadcast: the sketch has at most depth * width rows of three numbers.
        cell_counts = probes.join(broadcast(sketch), ["lane", "slot"], "left")
        min_count = F.min(coalesce("count", lit(0)))
        is_word = words(col("word")) == array("word")
        return cell_counts.groupBy("word").agg(
            when(is_word, min_count).otherwise(0).alias("estimate")
        )

    def _cells(self) -> Column:
        buckets = [
            pmod(xxhash64(lit(hash_index), "word"), lit(self.width))
            for hash_index in range(self.depth)
        ]
        return posexplode(array(*buckets)).alias("lane", "slot")


@dataclass(frozen=True)
class MisraGriesSummary:
    """A mergeable Misra-Gries summary (Agarwal et al., 2012) stored as a table of (word, counter, slack).

    Finds every word with a relative frequency of at least `1 / one_in`, using `2 * one_in` counters.
    A word's true count lies between `counter` and `counter + slack`, and the error bound `slack` stays
    below half the threshold. The `ANY_WORD` row holds the exact total number of occurrences.
    """

    one_in: int = 1000

    def absorb(self, summary: DataFrame, counts: DataFrame) -> DataFrame:
        """Merge (word, count) rows into `summary` and return the updated summary."""
        num_counters = 2 * self.one_in
        entries = counts.selectExpr(
            f"explode(array(word, '{ANY_WORD}')) AS word",
            "count AS counter",
            "0L AS slack",
        )
        # Keep the total, the retained counters and the largest evicted one; these fit in a single task.
        top_counters = (
            entries.unionByName(summary)
            .groupBy("word")
            .agg(F.sum("counter").alias("counter"), F.max("slack").alias("slack"))
            .orderBy(desc("counter"), "word")
            .limit(num_counters + 2)
        )
        global_window = Window.partitionBy(lit(0)).orderBy(desc("counter"), "word")
        global_window = global_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        decrement = coalesce(
            nth_value("counter", num_counters + 2).over(global_window), lit(0)
        )
        is_total = col("word") == ANY_WORD
        return top_counters.select(
            "word",
            (col("counter") - when(is_total, 0).otherwise(decrement)).alias("counter"),
            (F.max("slack").over(global_window) + decrement).alias("slack"),
        ).filter("counter > 0")

    def report(self, summary: DataFrame) -> DataFrame:
        """Return (word, estimate, total_words) for words whose upper bound reaches the threshold."""
        is_total = col("word") == ANY_WORD
        return (
            summary.filter(~is_total)
            .selectExpr("word", "counter + slack AS estimate")
            .withColumn(
                "total_words", summary.filter(is_total).select("counter").scalar()
            )
            .filter(col("estimate") * self.one_in >= col("total_words"))
        )


def estimate_delay_quantiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Return (topic, level_pct, records, delay_ms): approximate percentiles of the creation-to-arrival delay."""
    delay_ms = unix_millis("arrived_at") - unix_millis("created_at")
    delays = percentile_approx(
        delay_ms, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    delay_by_percentile = explode(map_from_arrays(lit(list(percentiles)), "delays"))
    return (
        records.filter(col("created_at").isNotNull())
        .groupBy("topic")
        .agg(count("*").alias("records"), delays.alias("delays"))
        .select("topic", "records", delay_by_percentile.alias("level_pct", "delay_ms"))
        .select("topic", "level_pct", "records", "delay_ms")
    )
