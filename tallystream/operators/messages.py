"""Extract text, JSON fields and keyword statistics from the message values in `topic_records`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    when,
)

from tallystream.functions import text
from tallystream.operators.columns import with_json_fields
from tallystream.scratch import materialize

# Uniquely identifies a record. Rows with the same key are duplicates.
RECORD_KEY = ["topic", "partition_id", "msg_offset"]
MESSAGE_FIELDS = ("level", "source", "text")


def decode_values(records: DataFrame) -> DataFrame:
    """Decode each non-null value into `text`. `repaired` flags values that weren't valid UTF-8."""
    value = col("msg_value")
    return records.filter(value.isNotNull()).select(
        *RECORD_KEY,
        text.decode_utf8(value).alias("text"),
        (~text.is_utf8(value)).alias("repaired")
    )


def parse_messages(
    records: DataFrame, fields: Sequence[str] = MESSAGE_FIELDS
) -> DataFrame:
    """Parse each value as a JSON object, adding `status` and the given top-level string `fields`.

    `status` is 'null_value', 'bad_encoding', 'bad_json' or 'ok'. A field is null unless the status
    is 'ok' and the object has a string field with that name.
    """
    status = (
        when(col("fields").isNotNull(), "ok")
        .when(col("msg_value").isNull(), "null_value")
        .when(~text.is_utf8(col("msg_value")), "bad_encoding")
        .otherwise("bad_json")
    )
    return with_json_fields(records, "msg_value", fields).select(
        *records.columns, status.alias("status"), "fields.*"
    )


def count_text_field_words(records: DataFrame) -> DataFrame:
    """Return (topic, word, count) for the words in the unescaped `text` field of JSON messages."""
    messages = parse_messages(records, ["text"])
    occurrences = messages.select(
        "topic", explode(text.words(col("text"))).alias("word")
    )
    return occurrences.groupBy("topic", "word").count()


def compute_keyword_lift(
    records: DataFrame, keyword: str = text.DEFAULT_KEYWORD, min_hits: int = 3
) -> DataFrame:
    """Return (word, messages, hit_messages, lift) for words that occur in at least `min_hits` hits.

    A hit is a message that contains the keyword. A `lift` of 2 means that the hit rate of messages
    containing the word is twice the overall hit rate.
    """
    value = col("msg_value")
    words_with_sentinel = array_append(array_distinct(text.words(value)), text.ANY_WORD)
    word_stats = materialize(
        records.filter(value.isNotNull())
        .withColumn("is_hit", text.contains_ignoring_ascii_case(value, keyword))
        .select("is_hit", explode(words_with_sentinel).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("messages"), count_if("is_hit").alias("hit_messages"))
        .filter(col("hit_messages") >= max(min_hits, 1))
    )
    hit_rate = col("hit_messages") / col("messages")
    is_total = col("word") == text.ANY_WORD
    overall_hit_rate = word_stats.filter(is_total).select(hit_rate).scalar()
    return word_stats.filter(~is_total).withColumn("lift", hit_rate / overall_hit_rate)
