"""Tests for sliding event-time windows. All records built here are synthetic."""

import re
from collections import Counter

import pytest

from tallystream.plans.streams.queries import stream_event_time_counts
from tallystream.sources.records import stream_table
from tallystream.streaming.counts import EventTimeCountsJob
from tests.support import (
    MINUTE,
    Record,
    assert_rows,
    capture_plan,
    make_records,
    extract_words,
    write_tables,
)


@pytest.mark.parametrize("deliveries", [1, 2])
def test_stored_panes_are_shuffled_once_before_exploding_into_windows(
    spark, tmp_path, output, capsys, deliveries
):
    for _ in range(deliveries):
        result_df = stream_event_time_counts(
            spark, write_tables(tmp_path, topic_records=make_records(b"a")), output
        )
    operators = re.findall(
        r"^\(\d+\) (Scan|Exchange|Generate)",
        capture_plan(result_df, capsys),
        re.MULTILINE,
    )
    assert operators == ["Scan", "Exchange", "Generate"]
    assert_rows(result_df, [(-300_000, "a", deliveries), (0, "a", deliveries)])


@pytest.mark.parametrize(
    ("slide_ms", "panes_per_window"),
    [(300_000, 2), (300_000, 1), (1, 3), (86_400_000, 30)],
)
def test_window_counts_sum_panes_across_micro_batches(
    spark, tmp_path, output, slide_ms, panes_per_window
):
    def make_pane_record(pane, value):
        return Record(
            msg_value=value,
            created_at=pane * slide_ms * 1000,
            arrived_at=pane * slide_ms * 1000,
        )

    sparse_records = [
        make_pane_record(pane, b"a b a") for pane in (-3, -1, 0, 1, 4, 40)
    ]
    edge_case_records = [
        *[make_pane_record(1, b"a c")] * 2,
        *make_records(None, b""),
        Record(msg_value=b"b", topic=None, arrived_at=None),
    ]
    late_or_undated_records = [
        Record(msg_value=b"a", created_at=None),
        Record(msg_value=b"a", arrived_at=11 * MINUTE),
    ]
    job = EventTimeCountsJob(spark, output, slide_ms, panes_per_window)
    expected = Counter()
    for on_time_records in ([], sparse_records, edge_case_records):
        job.run(
            stream_table(
                spark,
                write_tables(
                    tmp_path, topic_records=on_time_records + late_or_undated_records
                ),
            )
        )
        expected.update(
            (record.created_at // 1000 - pane_offset * slide_ms, word)
            for record in on_time_records
            for word in extract_words(record.msg_value)
            for pane_offset in range(panes_per_window)
        )
        assert_rows(
            job.window_counts(), [(*key, count) for key, count in expected.items()]
        )
    assert job.untimely.read().count() == 6


def test_empty_stream_produces_no_windows(spark, tmp_path, output):
    assert EventTimeCountsJob(spark, output).window_counts().isEmpty()
    assert stream_event_time_counts(
        spark, write_tables(tmp_path, topic_records=[]), output
    ).isEmpty()
