"""Apriori-style frequent itemset mining for word pairs and triples that co-occur in a line.

MLlib's FPGrowth has no limit on itemset size, so one frequently repeated line of 30 words would make
it enumerate 2^30 itemsets. Here candidates are generated only from subsets known to be frequent, and
are aggregated in the task that generates them, so only partial counts are shuffled.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
)

from tallystream.functions.text import ANY_WORD, words
from tallystream.operators.columns import with_column_once
from tallystream.operators.joins import Lookup
from tallystream.scratch import materialize

_PAIRS_PER_SPLIT = 100_000
_PAIRS_PER_TASK = 20_000_000


def frequent_word_sets(
    lines: DataFrame, min_lines: int = 5, inverse_min_support: int = 500
) -> DataFrame:
    """Return frequent itemsets as (words, set_size, line_count) from (file_path, line_no, line) rows.

    An itemset is frequent if it occurs in at least `min_lines` lines and in at least
    `1 / inverse_min_support` of the lines that contain a word.
    """
    word_sets = with_column_once(lines, "words", array_distinct(words(col("line"))))
    word_sets = word_sets.filter(size("words") > 0)
    line_counts = materialize(
        word_sets.select(explode(array_append("words", ANY_WORD)).alias("word"))
        .groupBy("word")
        .count()
    )
    total_lines = (
        line_counts.filter(col("word") == ANY_WORD).agg(F.sum("count")).first()[0] or 0
    )
    is_frequent = col("count") >= max(min_lines, -(-total_lines // inverse_min_support))

    def count_frequent_itemsets(df: DataFrame, *item_cols: str) -> DataFrame:
        return (
            df.groupBy(*item_cols)
            .agg(F.sum("lines").alias("count"))
            .filter(is_frequent)
        )

    frequent_words = Lookup.of(
        line_counts.filter(is_frequent & (col("word") != ANY_WORD))
    )
    baskets = _build_baskets(
        word_sets.withColumn("lines", lit(1)),
        ["file_path", "line_no"],
        frequent_words,
        min_size=2,
    )
    pairs = Lookup.of(
        count_frequent_itemsets(_explode_pairs(baskets), "first", "second")
    )

    def filter_by_frequent_pair(df: DataFrame, *pair_cols: str) -> DataFrame:
        aliased_pairs = pairs.select(
            col("first").alias(pair_cols[0]), col("second").alias(pair_cols[1])
        )
        return aliased_pairs.join(df, pair_cols, "semi")

    # Each word of a frequent triple must appear in at least two frequent pairs.
    multi_pair_words = (
        pairs.rows.selectExpr("explode(array(first, second)) AS word")
        .groupBy("word")
        .count()
        .filter("count > 1")
    )
    candidate_words = Lookup.of(
        frequent_words.rows.join(multi_pair_words, "word", "semi")
    )
    candidates = filter_by_frequent_pair(
        _explode_pairs(
            _build_baskets(baskets, ["basket_no"], candidate_words, min_size=3)
        ),
        "first",
        "second",
    ).selectExpr(
        "first",
        "second",
        "lines",
        "explode(slice(words, second_at + 2, size(words))) AS third",
    )
    candidates = filter_by_frequent_pair(
        filter_by_frequent_pair(candidates, "first", "third"), "second", "third"
    )
    triples = count_frequent_itemsets(candidates, "first", "second", "third")
    return _format_itemsets(pairs.rows, "first", "second").union(
        _format_itemsets(triples, "first", "second", "third")
    )


def _build_baskets(
    word_sets: DataFrame, key_cols: list[str], vocabulary: Lookup, min_size: int
) -> DataFrame:
    """Filter each word set to `vocabulary` and merge identical sets into (basket_no, words, lines).

    Words are sorted rarest first so that frequent pairs have the fewest candidate extensions.
    """
    items = word_sets.selectExpr(*key_cols, "lines", "explode(words) AS word")
    return materialize(
        vocabulary.join(items, ["word"])
        .groupBy(*key_cols, "lines")
        .agg(expr("sort_array(collect_list(struct(count, word))).word AS words"))
        .filter(size("words") >= min_size)
        .groupBy("words")
        .agg(F.sum("lines").alias("lines"))
        .withColumn("basket_no", monotonically_increasing_id())
    )


def _explode_pairs(baskets: DataFrame) -> DataFrame:
    """Explode each basket into position-ordered pairs. Large baskets are split across tasks by each pair's first word."""
    pair_count = baskets.selectExpr("sum(pow(size(words), 2)) / 2").first()[0] or 0
    num_partitions = max(
        baskets.sparkSession.sparkContext.defaultParallelism,
        math.ceil(pair_count / _PAIRS_PER_TASK),
    )
    num_splits_expr = f"int(least(ceil(pow(size(words), 2) / {2 * _PAIRS_PER_SPLIT}), size(words) - 1))"
    return (
        baskets.selectExpr(
            "words",
            "lines",
            f"{num_splits_expr} AS shares",
            f"explode(sequence(0, {num_splits_expr} - 1)) AS share",
        )
        .repartition(num_partitions)
        .selectExpr(
            "words",
            "lines",
            "explode(sequence(share, size(words) - 2, shares)) AS first_at",
        )
        .selectExpr(
            "*", "explode(sequence(first_at + 1, size(words) - 1)) AS second_at"
        )
        .selectExpr(
            "words",
            "lines",
            "second_at",
            "words[first_at] AS first",
            "words[second_at] AS second",
        )
    )


def _format_itemsets(itemsets: DataFrame, *item_cols: str) -> DataFrame:
    return itemsets.select(
        array_join(sort_array(array(*item_cols)), " ").alias("words"),
        lit(len(item_cols)).alias("set_size"),
        col("count").alias("line_count"),
    )
