"""Jobs that persist sketches of the topics' words and compute estimates from the sketches alone."""

from pyspark.sql import DataFrame, SparkSession

from tallystream.operators import sketches
from tallystream.operators.counts import count_words
from tallystream.session import session_conf
from tallystream.sinks.table import TableSpec

VOCABULARY_SKETCHES = TableSpec(
    "vocabulary_sketches",
    "topic STRING, interval_start_ms BIGINT, sketch BINARY",
    sketches.merge_vocabulary_sketches,
)
FREQUENCY_SKETCH = TableSpec("frequency_sketch", "lane INT, slot BIGINT, count BIGINT")

_COUNT_MIN = sketches.CountMinSketch()

# By default a task falls back to sort-based aggregation after 128 in-memory sketches. 4096 use at most 64 MB.
_SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}


def update_vocabulary_sketches(records: DataFrame, output_dir: str) -> None:
    """Merge the records' words into the stored sketches. Reprocessing records is idempotent."""
    with session_conf(records.sparkSession, _SKETCH_AGGREGATION_CONF):
        VOCABULARY_SKETCHES.at(records.sparkSession, output_dir).append(
            sketches.vocabulary_sketches(records)
        )


def estimate_vocabulary_sizes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Estimate each topic's distinct word count, per interval and cumulatively, from the sketches."""
    return sketches.estimate_vocabulary(
        VOCABULARY_SKETCHES.at(spark, output_dir).read()
    )


def write_frequency_sketch(records: DataFrame, output_dir: str) -> None:
    """Write a fixed-size count-min sketch of word frequencies, overwriting the previous one."""
    FREQUENCY_SKETCH.at(records.sparkSession, output_dir).replace(
        _COUNT_MIN.build(count_words(records, "msg_value"))
    )


def estimate_word_frequencies(query_words: DataFrame, output_dir: str) -> DataFrame:
    """Estimate the frequency of each `word` in `query_words` from the sketch."""
    return _COUNT_MIN.estimate(
        FREQUENCY_SKETCH.at(query_words.sparkSession, output_dir).read(), query_words
    )
