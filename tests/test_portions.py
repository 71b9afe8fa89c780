"""Tests for chunked text processing. All messages built here are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tallystream.operators.portions import split_into_chunks
from tallystream.plans import get_reference_sql
from tallystream.plans.streams.queries import batch_word_count, stream_new_words
from tallystream.plans.topics.queries import (
    level_classifier,
    message_templates,
    vocabulary_growth,
)
from tallystream.session import BROADCAST_BYTES, PORTION_BYTES, session_conf
from tests.support import (
    MINUTE,
    Record,
    capture_all_plans,
    assert_matches_sql,
    assert_rows,
    make_records,
    write_tables,
)

SMALL_CHUNKS_CONF = {
    PORTION_BYTES: "4000",
    BROADCAST_BYTES: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_synthetic_records(count, minutes=100):
    """Generate records in which half of the messages share a template and the rest are random words."""
    rng = random.Random(3)

    def make_payload(offset):
        words = [
            "".join(rng.choices("abcdefgh", k=4)) for _ in range(rng.randint(3, 9))
        ]
        level, text = (
            ("INFO", f"user {words[0]} signed in")
            if offset % 2
            else ("WARN", " ".join(words))
        )
        return json.dumps({"level": level, "text": text}).encode()

    return [
        Record(msg_value=make_payload(n), msg_offset=n, arrived_at=n % minutes * MINUTE)
        for n in range(count)
    ]


@pytest.fixture
def tables(tmp_path):
    return write_tables(tmp_path, topic_records=make_synthetic_records(400))


def get_shuffled_columns(plans):
    """Return the set of input column names for each shuffle."""
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plans, re.MULTILINE
    )
    assert exchange_inputs
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def get_message_partition_count(plans):
    """Return the number of partitions that the message values are repartitioned into."""
    [num_partitions] = re.findall(
        r"Exchange\nInput .*msg_value.*\nArguments: .*, (\d+)\), REPARTITION_BY_NUM",
        plans,
    )
    return int(num_partitions)


def test_template_mining_does_not_shuffle_per_message_tokens(spark, tables, capsys):
    expected = message_templates(spark, tables).collect()
    assert {(row.template, row.total_messages) for row in expected} == {
        ("user <*> signed in", 200),
        ("<free text>", 200),
    }
    with session_conf(spark, SMALL_CHUNKS_CONF):
        result_df, plans = capture_all_plans(
            lambda: message_templates(spark, tables), capsys
        )
        assert_rows(result_df, expected)
    assert not any(
        "shape_id" in columns and columns & {"token", "buf"}
        for columns in get_shuffled_columns(plans)
    )


def test_long_repeated_message_is_not_sorted_per_token(spark, tmp_path, capsys):
    text = " ".join(["again", "and"] * 10_000)
    tables = write_tables(tmp_path, topic_records=make_records(*[text.encode()] * 5))
    result_df, plans = capture_all_plans(
        lambda: message_templates(spark, tables), capsys
    )
    assert not re.search(r"lambda \w+#\w+ \* \d+\) > sort_array", plans)
    assert_rows(result_df.select("template", "messages"), [(text, 5)])


def test_empty_input_produces_no_templates(spark, tmp_path):
    assert message_templates(spark, write_tables(tmp_path, topic_records=[])).isEmpty()


def test_each_message_is_scored_in_one_task_when_model_is_too_large_to_broadcast(
    spark, tables, capsys
):
    expected = level_classifier(spark, tables).collect()
    assert len(expected) == 80
    with session_conf(spark, SMALL_CHUNKS_CONF):
        result_df, plans = capture_all_plans(
            lambda: level_classifier(spark, tables), capsys
        )
        assert_rows(result_df, expected)
    assert not any(
        "msg_offset" in columns and columns & {"word", "candidate"}
        for columns in get_shuffled_columns(plans)
    )


@pytest.mark.parametrize("broadcast_bytes", ["-1", "1000000"])
def test_new_word_detection_scales_partitions_with_text_size(
    spark, tmp_path, capsys, broadcast_bytes
):
    records = make_synthetic_records(400)
    tables = write_tables(
        tmp_path, topic_records=records, store_files=[("word_user", b"", 0)]
    )
    with session_conf(spark, {**SMALL_CHUNKS_CONF, BROADCAST_BYTES: broadcast_bytes}):
        result_df, plans = capture_all_plans(
            lambda: stream_new_words(spark, tables), capsys
        )
    assert_matches_sql(result_df, tables, get_reference_sql(stream_new_words))
    assert sum(
        len(record.msg_value) for record in records
    ) <= 4000 * get_message_partition_count(plans)


@pytest.mark.parametrize(
    ("query", "minutes"),
    [(batch_word_count, 99), (batch_word_count, 2), (vocabulary_growth, 99)],
)
def test_batch_counting_scales_partitions_with_text_size(
    spark, tmp_path, capsys, query, minutes
):
    records = [
        *make_synthetic_records(400, minutes),
        Record(msg_offset=-1, arrived_at=500 * MINUTE),
    ]
    tables = write_tables(tmp_path, topic_records=records)
    with session_conf(spark, SMALL_CHUNKS_CONF):
        result_df, plans = capture_all_plans(lambda: query(spark, tables), capsys)
    assert_matches_sql(result_df, tables, get_reference_sql(query))
    assert sum(
        len(record.msg_value or b"") for record in records
    ) <= 4000 * get_message_partition_count(plans)


@pytest.mark.parametrize("keys", [[], ["batch"]])
def test_duplicate_messages_are_spread_across_partitions(spark, keys):
    df = spark.range(0, 800, numPartitions=8).selectExpr(
        "string(NULL) AS batch", "'the same' AS text"
    )
    with session_conf(spark, SMALL_CHUNKS_CONF):
        partition_sizes = dict(
            split_into_chunks(df, "text", keys)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ).values()
    assert sum(partition_sizes) == 800
    assert max(partition_sizes) <= 300
