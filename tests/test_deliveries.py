"""Test that streaming results are independent of micro-batch boundaries, record order and crash points."""

import pytest

from tallystream.plans import get_queries, get_reference_sql
from tallystream.plans.streams.queries import batch_word_count, update_running_totals
from tests.awkward import generate_edge_case_rows
from tests.support import assert_matches_sql, crash_after_write, write_tables

QUERIES = get_queries("streams")

# Number of table writes each query performs per micro-batch.
WRITES_PER_MICRO_BATCH = {
    "stream_word_count_job": 3,
    "stream_recovery_job": 2,
    "stream_resume_job": 5,
    "stream_checkpoint_job": 4,
    "topic_stream": 0,
    "topic_stream_from": 1,
    "json_topic_ingest_job": 2,
    "compact_topic": 1,
    "batch_word_count": 1,
    "stream_event_time_counts": 2,
    "stream_dedup_word_count": 2,
    "stream_keyword_alerts": 1,
    "stream_new_words": 1,
    "stream_key_sessions": 1,
}


def run_with_crashes(spark, query, writes_per_batch, tables_dir, output):
    """Process out-of-order records in several micro-batches, injecting one crash after each write step."""
    rows_by_table = generate_edge_case_rows(seed=2)
    records = rows_by_table.pop("topic_records")
    tables = write_tables(tables_dir, **rows_by_table)
    num_batches = max(writes_per_batch + 1, 3)
    for batch_index in range(num_batches):
        write_tables(tables_dir, topic_records=records[batch_index::num_batches])
        if 1 <= batch_index <= writes_per_batch:
            with crash_after_write(batch_index):
                query(spark, tables, output)
        query(spark, tables, output)
    return tables


def test_running_totals_match_full_table_aggregation(spark, tmp_path, output):
    tables = run_with_crashes(spark, update_running_totals, 1, tmp_path, output)
    totals_sql = f"""
        SELECT
            topic, word, sum(count) AS count, min(batch_time_ms) AS first_batch_ms, max(batch_time_ms) AS last_batch_ms
        FROM ({get_reference_sql(batch_word_count)})
        GROUP BY topic, word
    """
    assert_matches_sql(update_running_totals(spark, tables, output), tables, totals_sql)
