"""Word statistics over files: an inverted index, TF-IDF keywords and corpus totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    explode,
    flatten,
    ln,
    rint,
    size,
    sort_array,
    struct,
    transform,
    unix_millis,
)

from tallystream.functions.text import ANY_WORD, lines, words
from tallystream.operators.columns import explode_runs, with_column_once
from tallystream.operators.counts import count_term_and_document_frequencies
from tallystream.operators.joins import Lookup
from tallystream.operators.ordered import top_per_group


def files_with_words(files: DataFrame) -> DataFrame:
    """Return (file_path, words) for the files that contain at least one word."""
    tokenized = with_column_once(files, "words", words(col("file_text")))
    return tokenized.filter(size("words") > 0).select("file_path", "words")


def word_postings(files: DataFrame) -> DataFrame:
    """Return (word, file_path, count, line_nos) postings, grouped within each file's row to avoid a shuffle."""

    def tokenize_with_line_no(line: Column, index: Column) -> Column:
        line_no = index.cast("bigint") + 1
        return transform(
            words(line),
            lambda word: struct(word.alias("word"), line_no.alias("line_no")),
        )

    occurrences = sort_array(
        flatten(transform(lines(col("file_text")), tokenize_with_line_no))
    )
    with_occurrences = with_column_once(files, "located", occurrences)
    return explode_runs(
        with_occurrences.select("file_path", "located.word", "located.line_no"), "word"
    ).selectExpr(
        "word[run_start] AS word",
        "file_path",
        "bigint(run_length) AS count",
        "array_distinct(slice(line_no, run_start + 1, run_length)) AS line_nos",
    )


def word_totals(files: DataFrame) -> DataFrame:
    """Return (word, count, files, last_seen_ms) across all files. Expects one input row per file."""
    last_seen_ms = unix_millis(F.max("modified_at")).alias("last_seen_ms")
    return count_term_and_document_frequencies(
        files, "file_text", "files", also=[last_seen_ms]
    )


def extract_keywords(files: DataFrame, k: int = 5) -> DataFrame:
    """Return each file's top `k` words by TF-IDF as (file_path, word_rank, word, count, score).

    Scores are compared to nine decimal places, so that ties don't depend on floating-point noise.
    """
    tokenized = files_with_words(files)
    terms = array_append(array_distinct("words"), ANY_WORD)
    doc_freqs = Lookup.of(
        tokenized.select(explode(terms).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("files"))
    )
    num_files = doc_freqs.rows.filter(col("word") == ANY_WORD).select("files").scalar()

    counts = explode_runs(
        tokenized.withColumn("words", sort_array("words")), "words"
    ).selectExpr("file_path", "words[run_start] AS word", "bigint(run_length) AS count")
    scored = doc_freqs.join(counts, ["word"]).withColumn(
        "score", col("count") * ln(num_files / col("files"))
    )
    top_k = top_per_group(
        scored, ["file_path"], [rint(col("score") * 1e9).desc(), "word"], k, "word_rank"
    )
    return top_k.select("file_path", "word_rank", "word", "count", "score")
