"""Batch queries over the message values in `topic_records`."""

from pyspark.sql import DataFrame, SparkSession

from tallystream.functions.text import DEFAULT_KEYWORD
from tallystream.jobs import summaries
from tallystream.operators import batches, levels, messages, sketches, templates
from tallystream.scratch import resolve_output_folder
from tallystream.sources.tables import read_table


def decode_values(spark: SparkSession, tables: str) -> DataFrame:
    """Decode message values as UTF-8 text.

    One row per input row with a value. Invalid bytes are replaced with U+FFFD and flagged in `repaired`
    instead of failing the job.
    """
    return messages.decode_values(read_table(spark, tables, "topic_records"))


def json_text_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count the words in the `text` field of JSON messages, per topic.

    Only the unescaped top-level `text` field is counted, whereas the streaming word count also includes
    field names and escape sequences.
    """
    return messages.count_text_field_words(_read_records(spark, tables))


def keyword_word_lift(
    spark: SparkSession, tables: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Find the words associated with a keyword, such as words typical of error messages.

    One row per word that co-occurs with the keyword in at least 3 messages. `lift` is how many times
    more likely the keyword is when the word is present.
    """
    return messages.compute_keyword_lift(_read_records(spark, tables), keyword)


def top_words_per_batch(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Return the top `k` words per topic and one-minute batch.

    Ranks start at 1, and ties are broken lexicographically.
    """
    return batches.top_words(_read_records(spark, tables), k)


def trending_words(spark: SparkSession, tables: str) -> DataFrame:
    """Detect spikes in word frequency across all topics.

    One row per batch and word that occurs at least 5 times, and more often than in the previous five
    minutes combined.
    """
    return batches.trending_words(_read_records(spark, tables))


def vocabulary_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the growth of each topic's store, for capacity planning.

    One row per topic and batch, with the number of words, keys written, keys added and total keys after
    the batch.
    """
    return batches.vocabulary_growth(_read_records(spark, tables))


def approx_vocabulary_size(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Estimate each topic's vocabulary size at low cost, with about 1% error.

    A HyperLogLog sketch is stored per topic and ten-minute window. One row per sketch, with the
    per-window and cumulative distinct word counts.
    """
    output = resolve_output_folder(spark, output)
    summaries.update_vocabulary_sketches(_read_records(spark, tables), output)
    return summaries.estimate_vocabulary_sizes(spark, output)


def approx_word_lookup(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Estimate how often the words in `count_writes` occur in the topics.

    Estimates come from a stored fixed-size count-min sketch, which never undercounts.
    """
    output = resolve_output_folder(spark, output)
    summaries.write_frequency_sketch(_read_records(spark, tables), output)
    return summaries.estimate_word_frequencies(
        read_table(spark, tables, "count_writes"), output
    )


def approx_delay_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate producer-to-broker latency percentiles.

    Three rows per topic, for the 50th, 95th and 99th percentiles. Useful for choosing an allowed
    lateness threshold.
    """
    return sketches.estimate_delay_quantiles(read_table(spark, tables, "topic_records"))


def level_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the log level of JSON messages that have none.

    Messages from every fifth minute are held out from training and also scored, so comparing `label`
    with `predicted` gives the accuracy.
    """
    return levels.predict_levels(_read_records(spark, tables))


def message_templates(
    spark: SparkSession, tables: str, min_messages: int = 5
) -> DataFrame:
    """Reduce the messages to their forms, like `user <*> signed in`, and chart each form over time.

    One row per form and batch. Messages whose form has fewer than `min_messages` are pooled as `<free
    text>`. Blank values, broken JSON and JSON without a text have rows of their own.
    """
    return templates.count_templates(_read_records(spark, tables), min_messages)


def service_templates(
    spark: SparkSession, tables: str, min_messages: int = 5
) -> DataFrame:
    """Count service message templates over time, to show when a template appears or disappears.

    Same as `message_templates`, but over `service_records`, whose variable parts are mostly words.
    """
    return templates.count_templates(
        read_table(spark, tables, "service_records", spread=True), min_messages
    )


def _read_records(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "topic_records", spread=True)
