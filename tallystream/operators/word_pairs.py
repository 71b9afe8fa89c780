"""Bigram analysis within lines: counts, lift, word centrality and common phrases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from tallystream.functions.text import words
from tallystream.operators.graph import connected_components, page_rank
from tallystream.operators.joins import Lookup
from tallystream.scratch import materialize


def count_bigrams(lines: DataFrame) -> DataFrame:
    """Return (first_word, second_word, count); `second_word` is null at the end of a line."""
    return (
        lines.select(words(col("line")).alias("words"))
        .selectExpr(
            "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (first_word, second_word)"
        )
        .groupBy("first_word", "second_word")
        .count()
    )


def compute_bigram_lift(lines: DataFrame) -> DataFrame:
    """Count bigrams and add `lift`, the ratio of the observed count to that expected under independence."""
    bigrams = materialize(count_bigrams(lines).filter("second_word IS NOT NULL"))
    marginals = Lookup.of(
        bigrams.selectExpr(
            "stack(2, first_word, count, 0L, second_word, 0L, count) AS (word, starts, ends)"
        )
        .groupBy("word")
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    )
    total_bigrams = marginals.rows.agg(F.sum("starts").cast("double")).scalar()
    joined = bigrams
    for word_col, marginal_col in (("first_word", "starts"), ("second_word", "ends")):
        joined = marginals.select(col("word").alias(word_col), marginal_col).join(
            joined, [word_col], same_keys=bigrams
        )
    lift = col("count") * total_bigrams / (col("starts").cast("double") * col("ends"))
    return joined.select("first_word", "second_word", "count", lift.alias("lift"))


def compute_word_pagerank(lines: DataFrame) -> DataFrame:
    """Return (word, score): PageRank in the graph where each word points to its successors."""
    return page_rank(count_bigrams(lines).toDF("source", "target", "weight")).toDF(
        "word", "score"
    )


def phrase_groups(
    lines: DataFrame, min_count: int = 3, min_fraction: float = 0.25
) -> DataFrame:
    """Return (word, group_word, group_size) for the connected components of frequently adjacent words.

    Two words share an edge if they are adjacent at least `min_count` times, in either order, and in at
    least `min_fraction` of each word's occurrences. `group_word` is the group's lexicographically
    smallest word.
    """
    bigrams = materialize(count_bigrams(lines))
    occurrences = Lookup.of(
        bigrams.groupBy(col("first_word").alias("word")).agg(
            F.sum("count").alias("occurrences")
        )
        # Each occurrence has at most two neighbours, so rarer words can't reach min_count.
        .filter(2 * col("occurrences") >= min_count)
    )
    edges = (
        bigrams.filter("first_word <> second_word")
        .groupBy(
            least("first_word", "second_word").alias("source"),
            greatest("first_word", "second_word").alias("target"),
        )
        .agg(F.sum("count").alias("together"))
        .filter(col("together") >= min_count)
    )
    for endpoint in ("source", "target"):
        edges = occurrences.select(col("word").alias(endpoint), "occurrences").join(
            edges, [endpoint]
        )
        edges = edges.filter(col("together") >= min_fraction * col("occurrences")).drop(
            "occurrences"
        )

    members = connected_components(edges)
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_word"), count("*").alias("group_size")
    )
    return (
        Lookup.of(groups)
        .join(members, ["component"])
        .selectExpr("node AS word", "group_word", "group_size")
    )
