"""Word, token and line counts, and statistics derived from them.

All counts use map-side partial aggregation, so a frequent word is shuffled once per task and
shuffle size scales with the vocabulary rather than the input text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    size,
    struct,
    substring,
)

from tallystream.functions.text import tokens, words
from tallystream.operators.columns import with_column_once
from tallystream.operators.lines import drop_empty
from tallystream.operators.ordered import running_sum, scan_by_ranges
from tallystream.scratch import materialize


def count_words(df: DataFrame, column: str) -> DataFrame:
    """Return (word, count) for the words in a text or binary column."""
    return df.select(explode(words(col(column))).alias("word")).groupBy("word").count()


def count_term_and_document_frequencies(
    df: DataFrame,
    column: str,
    doc_freq_column: str,
    keys: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return (`keys`, word, count), plus the number of rows containing the word as `doc_freq_column`.

    `also` takes additional min or max aggregates.

    Each row's distinct words are appended to its word array, so that a single aggregation computes
    both frequencies without shuffling (row, word) pairs.
    """
    exploded = (
        with_column_once(df, "_words", words(col(column)))
        .withColumn("_occurrences", size("_words"))
        .selectExpr(
            "*",
            "posexplode(concat(_words, array_distinct(_words))) AS (_position, word)",
        )
    )
    is_occurrence = col("_position") < col("_occurrences")
    return exploded.groupBy(*keys, "word").agg(
        count_if(is_occurrence).alias("count"),
        count_if(~is_occurrence).alias(doc_freq_column),
        *also
    )


def count_tokens(lines: DataFrame) -> DataFrame:
    """Return (word, count) for the space-separated tokens of `line`, including empty tokens."""
    return (
        lines.select(explode(tokens(col("line"))).alias("word")).groupBy("word").count()
    )


def count_lines(lines: DataFrame) -> DataFrame:
    """Return (line, count) for each distinct `line`."""
    return lines.groupBy("line").count()


def initial_stats(counts: DataFrame) -> DataFrame:
    """Group (word, count) records by first character and return the number of records and total count."""
    # Summing decimals can't overflow and, unlike summing doubles, doesn't depend on row order.
    total = F.sum(col("count").cast("decimal(28, 0)")).cast("double")
    return (
        drop_empty(counts)
        .filter(col("count").isNotNull())
        .groupBy(substring("word", 1, 1).alias("initial"))
        .agg(count("*").alias("records"), total.alias("total"))
    )


def rank_with_coverage(counts: DataFrame) -> DataFrame:
    """Rank words by descending count, then lexicographically, and add their cumulative share of occurrences.

    The ranking is global but range-partitioned, so no task sorts more than one range.
    """
    counts = materialize(counts)
    ranked = scan_by_ranges(
        counts.withColumn("rarity", -col("count")),
        keys=[],
        order=["rarity", "word"],
        word_rank=running_sum(lit(1)),
        covered=running_sum(col("count")),
    )
    coverage = col("covered") / counts.agg(F.sum("count")).scalar()
    return ranked.select("word", "count", "word_rank", coverage.alias("coverage"))


def fold_case(counts: DataFrame) -> DataFrame:
    """Aggregate word counts case-insensitively and report each word's most frequent spelling."""
    top_spelling = F.min(struct((-col("count")).alias("rarity"), "word", "count"))
    return counts.groupBy(lower("word").alias("folded")).agg(
        F.sum("count").alias("count"),
        count("*").alias("spellings"),
        top_spelling["word"].alias("top_spelling"),
        top_spelling["count"].alias("top_count"),
    )
