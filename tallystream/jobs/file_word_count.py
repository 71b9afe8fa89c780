"""Batch word count job that reads text files and writes the counts to a keyed store."""

from pyspark.sql import DataFrame, SparkSession

from tallystream.operators.counts import count_words
from tallystream.operators.keyed_store import (
    FILE_PREFIX,
    with_row_key,
    with_serialized_values,
)
from tallystream.sinks.merges import upsert_by_key
from tallystream.sinks.table import TableSpec
from tallystream.sources.folders import read_text_lines
from tallystream.sources.tables import is_table_path, read_table_at

WORD_STORE = TableSpec(
    "word_store",
    "row_key STRING, word STRING, count BIGINT, proto BINARY, json STRING",
    upsert_by_key("row_key"),
)


def run_file_word_count(
    spark: SparkSession,
    source: str,
    output_dir: str,
    prefix: str = FILE_PREFIX,
    *,
    old_json: bool = False
) -> DataFrame:
    """Count the words in `source`, upsert them under `<prefix>_<word>` and return the store.

    A `source` ending in `.parquet` is read as a `text_files` table, and any other as a text file or a
    directory of text files. A write error or int32 count overflow fails the job and leaves the store unchanged.
    """
    if is_table_path(source):
        counts = count_words(
            read_table_at(spark, source, "text_files", spread=True), "file_text"
        )
    else:
        counts = count_words(read_text_lines(spark, source), "line")
    store = WORD_STORE.at(spark, output_dir)
    store.append(
        with_serialized_values(with_row_key(counts, prefix), old_json=old_json)
    )
    return store.read()
