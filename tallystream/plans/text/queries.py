"""Queries over `text_files` and `documents`."""

from pyspark.sql import DataFrame, SparkSession

from tallystream.functions.text import DEFAULT_KEYWORD
from tallystream.jobs.file_word_count import run_file_word_count
from tallystream.jobs.word_index import build_index
from tallystream.jobs.word_totals import WordTotals
from tallystream.operators import (
    counts,
    file_words,
    lines,
    themes,
    word_pairs,
    word_sets,
)
from tallystream.operators.keyed_store import FILE_PREFIX
from tallystream.scratch import resolve_output_folder
from tallystream.sources.tables import read_table, table_path


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count the words in `documents.text`.

    A word is a case-sensitive sequence of ASCII letters and digits. One row per word.
    """
    return counts.count_words(
        read_table(spark, tables, "documents", spread=True), "text"
    )


def file_word_count_job(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    prefix: str = FILE_PREFIX,
) -> DataFrame:
    """Run the batch word count over `text_files` and return the contents of its store.

    One row per key, with the count and both serialized values. Words stored by an earlier run that are
    absent from this input are left unchanged.
    """
    store = run_file_word_count(
        spark,
        table_path(tables, "text_files"),
        resolve_output_folder(spark, output),
        prefix,
    )
    return store.selectExpr(
        "row_key", "word", "count", "hex(proto) AS proto_hex", "json"
    )


def text_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Split each file into lines, numbered from 1.

    LF, CR and CRLF are all treated as line endings, so files from any platform are handled consistently.
    Empty lines are kept.
    """
    return lines.split_into_lines(read_table(spark, tables, "text_files"))


def blank_non_alnum(spark: SparkSession, tables: str) -> DataFrame:
    """Return each line as cleaned for the word count.

    Every character other than an ASCII letter or digit is replaced with a space, preserving line length.
    """
    return lines.replace_non_alnum(text_lines(spark, tables))


def split_words(spark: SparkSession, tables: str) -> DataFrame:
    """Split each line into raw tokens.

    One row per token with its line and position. Two consecutive spaces produce an empty token;
    trailing spaces do not.
    """
    return lines.tokenize_lines(text_lines(spark, tables))


def drop_empty_words(spark: SparkSession, tables: str) -> DataFrame:
    """Return every word with its file, line and token position.

    These are the non-empty cleaned tokens, which are exactly what the word count aggregates.
    """
    tokens = lines.tokenize_lines(blank_non_alnum(spark, tables))
    return lines.drop_empty(tokens.withColumnRenamed("token", "word"))


def filter_contains(
    spark: SparkSession, tables: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Search the files for a keyword, like `grep -i -n`.

    One row per matching line. The keyword is matched as a literal substring, even inside a longer word.
    """
    return lines.filter_contains(text_lines(spark, tables), keyword)


def word_count_keep_empty(spark: SparkSession, tables: str) -> DataFrame:
    """Count cleaned tokens, including the empty token.

    Non-empty tokens match the word count; the empty token's count measures extra punctuation and spacing.
    """
    return counts.count_tokens(lines.replace_non_alnum(_read_lines(spark, tables)))


def word_count_raw(spark: SparkSession, tables: str) -> DataFrame:
    """Count raw tokens without cleaning them.

    Useful for seeing what the word count discards: accents, non-Latin scripts and attached punctuation.
    """
    return counts.count_tokens(_read_lines(spark, tables))


def count_by_value(spark: SparkSession, tables: str) -> DataFrame:
    """Count the occurrences of each line, to find boilerplate.

    One row per distinct line, including the empty line. Lines are not trimmed.
    """
    return counts.count_lines(text_lines(spark, tables))


def word_rank_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Rank words by frequency and compute their cumulative share of the text.

    One row per word with its rank and the `coverage` of all words up to that rank.
    """
    return counts.rank_with_coverage(
        counts.count_words(_read_files(spark, tables), "file_text")
    )


def word_case_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Compute case-insensitive word counts.

    One row per lowercased word, with its total, its number of case variants and the most frequent one.
    """
    return counts.fold_case(counts.count_words(_read_files(spark, tables), "file_text"))


def update_word_totals(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored word totals from `text_files`.

    Only paths not yet loaded into `output` are counted. One row per word with its occurrences, its file
    count and the timestamp of its latest file.
    """
    totals = WordTotals(spark, resolve_output_folder(spark, output))
    totals.load(_read_files(spark, tables))
    return totals.totals()


def word_file_index(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write an inverted index of the files.

    One row per word and file, with the count and the line numbers. Query the index with
    `jobs.word_index.look_up_word`.
    """
    return build_index(_read_files(spark, tables), resolve_output_folder(spark, output))


def file_keywords(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Extract the top `k` keywords of each file.

    The `score` is TF-IDF: high for a word that is frequent in the file and occurs in few other files.
    """
    return file_words.extract_keywords(_read_files(spark, tables), k)


def adjacent_word_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Count bigrams within lines.

    `lift` is the ratio of a bigram's observed frequency to its expected frequency if words were
    independent. A value far above 1 indicates a collocation.
    """
    return word_pairs.compute_bigram_lift(_read_lines(spark, tables))


def word_graph_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Compute PageRank over the word adjacency graph.

    Each word has an edge to the words that follow it in a line. One row per word; the scores sum to 1.
    """
    return word_pairs.compute_word_pagerank(_read_lines(spark, tables))


def phrase_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Detect fixed phrases, whose words inflate each other's counts.

    One row per word that mostly occurs next to one specific word, with the label and size of its
    connected component in the graph of such pairs.
    """
    return word_pairs.phrase_groups(_read_lines(spark, tables))


def frequent_word_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Mine frequent itemsets of two or three words that co-occur in a line.

    One row per itemset found in at least 5 lines and at least 0.2% of lines, with its exact support count.
    """
    return word_sets.frequent_word_sets(_read_lines(spark, tables))


def file_theme_clusters(spark: SparkSession, tables: str, k: int = 12) -> DataFrame:
    """Cluster the files into `k` themes by vocabulary.

    One row per file with at least one word. Cluster IDs are arbitrary but deterministic for the same
    input.
    """
    return themes.cluster_files(_read_files(spark, tables), k)


def _read_files(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "text_files", spread=True)


def _read_lines(spark: SparkSession, tables: str) -> DataFrame:
    return lines.split_into_lines(_read_files(spark, tables))
