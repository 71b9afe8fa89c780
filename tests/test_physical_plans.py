"""Tests for the physical plan properties that queries need in order to scale."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallystream.operators import (
    batches,
    counts,
    delivery,
    file_words,
    ledger,
    lines,
    offset_dumps,
    offset_folder,
)
from tallystream.operators.joins import Lookup
from tallystream.operators.messages import parse_messages
from tallystream.plans.offsets.queries import (
    consumer_lag,
    log_offset_gaps,
    resume_offsets,
)
from tallystream.plans.streams.queries import json_topic_ingest_job
from tallystream.session import session_conf
from tallystream.sources.tables import read_table
from tallystream.streaming.landing import MESSAGES
from tests.support import capture_all_plans, capture_plan


@pytest.fixture
def table(spark, sample_tables):
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield lambda name: read_table(spark, sample_tables, name)


def parse_plan_operators(plan):
    """Return the plan's operator names in post-order (children before parents)."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_word_count_prunes_columns_and_partially_aggregates_before_single_shuffle(
    table, capsys
):
    plan = capture_plan(counts.count_words(table("text_files"), "file_text"), capsys)
    assert "ReadSchema: struct<file_text:string>" in plan
    assert parse_plan_operators(plan)[-3:] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert parse_plan_operators(plan).count("Exchange") == 1


def test_per_file_transformations_do_not_shuffle(table, capsys):
    for result_df in (
        lines.tokenize_lines(lines.split_into_lines(table("text_files"))),
        file_words.word_postings(table("text_files")),
        offset_dumps.extract_dump_positions(
            offset_dumps.validate_dumps(table("offset_dumps"))
        ),
        offset_folder.to_ledger(
            offset_folder.validate_checkpoint_files(table("offset_files"))
        ),
    ):
        assert "Exchange" not in capture_plan(result_df, capsys)


def test_filtering_parsed_messages_does_not_reparse_json(table, capsys):
    messages_df = (
        parse_messages(table("topic_records")).filter("status = 'ok'").select("status")
    )
    assert capture_plan(messages_df, capsys).count("from_json") == 1


def test_top_words_applies_group_limit_before_shuffle(table, capsys):
    operators = parse_plan_operators(
        capture_plan(batches.top_words(table("topic_records")), capsys)
    )
    assert "Exchange" in operators[operators.index("WindowGroupLimit") :]


def test_joining_records_to_resume_offsets_does_not_shuffle(
    spark, sample_tables, table, capsys
):
    unread_df = ledger.unread_records(
        table("topic_records"), Lookup.of(resume_offsets(spark, sample_tables))
    )
    assert "Exchange" not in parse_plan_operators(capture_plan(unread_df, capsys))


@pytest.mark.parametrize("query", [consumer_lag, log_offset_gaps])
def test_offset_queries_do_not_read_message_values(spark, sample_tables, capsys, query):
    assert "msg_value" not in capture_plan(query(spark, sample_tables), capsys)


def test_audits_scan_records_once(spark, sample_tables, table, capsys):
    records_df = table("topic_records")
    positions_df = resume_offsets(spark, sample_tables)
    for build_query in (
        lambda: log_offset_gaps(spark, sample_tables),
        lambda: delivery.reconcile(table("offset_ledger"), records_df),
        lambda: delivery.audit_delivery(
            records_df, table("offset_ledger"), positions_df
        ),
        lambda: delivery.plan_catch_up(records_df, positions_df),
    ):
        _, plans = capture_all_plans(build_query, capsys)
        assert len(re.findall("ReadSchema: .*msg_offset", plans)) == 1


def test_stored_timestamps_have_min_max_statistics_for_data_skipping(
    spark, sample_tables, output
):
    json_topic_ingest_job(spark, sample_tables, output)
    parquet_file = pq.ParquetFile(
        max(Path(MESSAGES.at(spark, output).path).rglob("*.parquet"))
    )
    assert (
        parquet_file.metadata.row_group(0)
        .column(parquet_file.schema.names.index("arrived_at"))
        .statistics.has_min_max
    )
