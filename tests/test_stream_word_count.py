import os
import time
from pathlib import Path
from unittest import mock

import pytest

from tallystream.functions import count_records
from tallystream.sources.records import DEFAULT_TOPIC, stream_files, stream_table
from tallystream.sources.tables import table_path
from tallystream.streaming.job import CATCH_UP, Schedule
from tallystream.streaming.word_count import (
    WordCountJob,
    simulate_crash_before_commit,
    run_stream_word_count,
)
from tests.support import MINUTE, Record, assert_rows, write_tables


@pytest.fixture
def land(tmp_path):
    """Provide a function that adds a single-record file to the source and returns the source path."""

    def write_record(value, offset, minute):
        record = Record(msg_value=value, msg_offset=offset, arrived_at=minute * MINUTE)
        return table_path(
            write_tables(tmp_path, topic_records=[record]), "topic_records"
        )

    return write_record


def test_batch_upserts_only_its_own_words(spark, land, output):
    run_stream_word_count(
        spark, output, source=land(b"afa faf afa", 0, 0), schedule=CATCH_UP
    )
    job = run_stream_word_count(
        spark, output, source=land(b"afa!", 1, 1), schedule=CATCH_UP
    )
    assert_rows(
        job.store.read().select("row_key", "json"),
        [
            ("word_afa", '{"word":"afa","count":1}'),
            ("word_faf", '{"word":"faf","count":1}'),
        ],
    )
    assert_rows(
        job.ledger.read(),
        [(60_000, DEFAULT_TOPIC, 0, 0, 1), (120_000, DEFAULT_TOPIC, 0, 1, 2)],
    )
    assert_rows(job.markers.read(), [(DEFAULT_TOPIC, 120_000)])


def test_crash_before_commit_leaves_ledger_and_store_ahead_of_marker(
    spark, land, output
):
    job = run_stream_word_count(
        spark, output, source=land(b"a", 0, 0), schedule=CATCH_UP
    )
    source = land(b"a a", 1, 1)
    assert simulate_crash_before_commit(stream_files(spark, source), output)
    assert job.ledger.read().count() == 2
    assert_rows(job.counts_with_markers(), [(DEFAULT_TOPIC, "a", 2, 120_000, 60_000)])

    recovered_job = WordCountJob(spark, output).run(stream_files(spark, source))
    assert_rows(
        recovered_job.counts_with_markers(), [(DEFAULT_TOPIC, "a", 2, 120_000, 120_000)]
    )
    assert not simulate_crash_before_commit(stream_files(spark, source), output)


@pytest.mark.parametrize("spread", [False, True])
def test_written_but_uncommitted_micro_batch_is_not_rescanned(
    spark, tmp_path, land, output, spread
):
    (source_file,) = Path(land(b"a a", 0, 0)).iterdir()
    assert simulate_crash_before_commit(
        stream_table(spark, str(tmp_path), spread=spread), output
    )
    # Corrupt the source file so that any scan of the records fails.
    source_file.write_bytes(bytes(source_file.stat().st_size))
    recovered_job = WordCountJob(spark, output).run(
        stream_table(spark, str(tmp_path), spread=spread)
    )
    assert_rows(
        recovered_job.counts_with_markers(), [(DEFAULT_TOPIC, "a", 2, 60_000, 60_000)]
    )


@pytest.mark.parametrize("crashes", [False, True])
def test_edge_case_records_produce_same_markers_with_and_without_crash(
    spark, tmp_path, output, crashes
):
    # Synthetic input: duplicates, nulls and empty values, then an empty batch, then an older batch.
    edge_case_records = [
        *[Record(msg_value=b"a", topic="copies", arrived_at=MINUTE)] * 2,
        Record(
            msg_value=None,
            topic="copies",
            partition_id=None,
            msg_offset=None,
            arrived_at=3 * MINUTE,
        ),
        Record(msg_value=b"", topic="wordless"),
        Record(msg_value=b"b", topic=None),
        Record(topic="timeless", arrived_at=None),
    ]
    for records in (
        edge_case_records,
        [],
        [Record(msg_value=b"a d", topic="copies", msg_offset=-1)],
    ):
        source = table_path(
            write_tables(tmp_path, topic_records=records), "topic_records"
        )
        if crashes:
            assert simulate_crash_before_commit(stream_files(spark, source), output)
        job = WordCountJob(spark, output).run(stream_files(spark, source))
    assert_rows(
        job.markers.read(),
        [("copies", 240_000), ("wordless", 60_000), (None, 60_000), ("timeless", None)],
    )
    assert_rows(
        job.counts_with_markers(),
        [
            ("copies", "a", 2, 120_000, 240_000),
            ("copies", "d", 1, 60_000, 240_000),
            (None, "b", 1, 60_000, None),
        ],
    )


def test_count_overflow_fails_micro_batch_without_committing(spark, land, output):
    job = run_stream_word_count(
        spark, output, source=land(b"a a", 0, 0), schedule=CATCH_UP
    )
    with mock.patch.object(count_records, "MAX_COUNT", 2), pytest.raises(
        Exception, match="does not fit"
    ):
        run_stream_word_count(
            spark, output, source=land(b"a a a", 1, 1), schedule=CATCH_UP
        )
    assert_rows(job.counts_with_markers(), [(DEFAULT_TOPIC, "a", 2, 60_000, 60_000)])


def test_streaming_job_runs_until_time_limit_then_stops(spark, land, output):
    source = land(b"a", 0, 0)
    start_time = time.monotonic()
    run_stream_word_count(
        spark, output, source=source, schedule=Schedule(interval_s=0.2, run_limit_s=0.7)
    )
    assert time.monotonic() - start_time >= 0.7
    assert not spark.streams.active
    job = run_stream_word_count(spark, output, source=source, schedule=CATCH_UP)
    assert_rows(job.counts_with_markers(), [(DEFAULT_TOPIC, "a", 1, 60_000, 60_000)])


def test_late_arriving_file_is_read_regardless_of_modification_time(
    spark, land, output
):
    source = land(b"a", 0, 0)
    run_stream_word_count(spark, output, source=source, schedule=CATCH_UP)
    existing_files = set(Path(source).iterdir())
    (late_file,) = set(Path(land(b"a", 1, 0)).iterdir()) - existing_files
    os.utime(late_file, (1, 1))
    job = run_stream_word_count(spark, output, source=source, schedule=CATCH_UP)
    assert_rows(job.store.read().select("word", "count"), [("a", 2)])


def test_rejects_existing_tables_with_missing_checkpoint(spark, land, output):
    job = run_stream_word_count(
        spark, output, source=land(b"a", 0, 0), schedule=CATCH_UP
    )
    job.checkpoint += "_lost"
    with pytest.raises(RuntimeError, match="new output folder"):
        job.run(stream_files(spark, land(b"b", 1, 1)))


def test_requires_exactly_one_of_source_or_endpoint(spark, output):
    for source_options in ({}, {"source": "records", "endpoint": "broker:9092"}):
        with pytest.raises(ValueError, match="either"):
            run_stream_word_count(spark, output, **source_options)


def test_count_overflow_fails_even_if_overwritten_within_same_micro_batch(
    spark, land, output
):
    land(b"a a a", 0, 0)
    with mock.patch.object(count_records, "MAX_COUNT", 2), pytest.raises(
        Exception, match="does not fit"
    ):
        run_stream_word_count(spark, output, source=land(b"a", 1, 1), schedule=CATCH_UP)


def test_rejects_topic_or_format_change_for_existing_output_folder(spark, land, output):
    source = land(b"a", 0, 0)
    run_stream_word_count(spark, output, source=source, schedule=CATCH_UP)
    for overrides in ({"topic": "other"}, {"old_json": True}):
        with pytest.raises(ValueError, match="was begun with"):
            run_stream_word_count(
                spark, output, source=source, schedule=CATCH_UP, **overrides
            )
