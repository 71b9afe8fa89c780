"""An inverted index from each word to the files and lines that contain it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallystream.operators.file_words import word_postings
from tallystream.sinks.table import TableSpec

WORD_INDEX = TableSpec(
    "word_index",
    "word STRING, file_path STRING, count BIGINT, line_nos ARRAY<BIGINT>, bucket INT",
    partition_by=("bucket",),
)

_BUCKETS = 32


def build_index(files: DataFrame, output_dir: str) -> DataFrame:
    """Write the inverted index for `text_files` rows and return it.

    The index is partitioned by word hash and each file is sorted by word, so a lookup reads one
    partition and skips most of it using Parquet statistics. Rebalancing splits a skewed bucket
    across tasks.
    """
    postings = word_postings(files).withColumn("bucket", _bucket(col("word")))
    index = WORD_INDEX.at(files.sparkSession, output_dir)
    index.replace(
        postings.hint("rebalance", "bucket").sortWithinPartitions("bucket", "word")
    )
    return index.read().drop("bucket")


def look_up_word(spark: SparkSession, output_dir: str, word: str) -> DataFrame:
    """Return the index rows for `word`."""
    predicate = (col("bucket") == _bucket(lit(word))) & (col("word") == word)
    return WORD_INDEX.at(spark, output_dir).read(predicate).drop("bucket")


def _bucket(word: Column) -> Column:
    return pmod(xxhash64(word), lit(_BUCKETS)).cast("int")
