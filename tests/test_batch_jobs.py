"""Tests for batch job outputs. All malformed input in these tests is synthetic."""

import json

import pytest

from tallystream.jobs import offset_upkeep, store_upkeep
from tallystream.jobs.file_word_count import run_file_word_count
from tallystream.jobs.word_index import look_up_word
from tallystream.jobs.word_totals import WordTotals
from tallystream.operators import ledger, offset_folder
from tallystream.plans import get_queries, get_reference_sql
from tallystream.plans.offsets import queries as offsets
from tallystream.plans.store import queries as store
from tallystream.plans.streams import queries as streams
from tallystream.plans.text import queries as text
from tallystream.sources.tables import read_table
from tallystream.streaming.counts import OUT_OF_BOUNDS_RECORDS
from tallystream.streaming.landing import REJECTED_MESSAGES
from tests.awkward import encode_protobuf
from tests.support import (
    MINUTE,
    Record,
    assert_matches_sql,
    assert_rows,
    make_text_files,
    capture_plan,
    make_records,
    write_tables,
)


@pytest.mark.parametrize(
    "name",
    [
        "file_word_count_job",
        "offset_ranges",
        "import_checkpoint_files",
        "backfill_failed_batches",
    ],
)
def test_job_is_idempotent(spark, awkward_tables, output, name):
    query = get_queries()[name]
    query(spark, awkward_tables, output)
    assert_matches_sql(
        query(spark, awkward_tables, output), awkward_tables, get_reference_sql(query)
    )


def test_directory_word_counts_are_upserted_into_existing_store(
    spark, tmp_path, output
):
    files = {
        "old/a.txt": b"kept twice",
        "new/a b.txt": b"twice\r007",
        "new/deep/c": b"7\xfftwice",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    run_file_word_count(spark, str(tmp_path / "old" / "a.txt"), output, "p")
    store_df = run_file_word_count(spark, str(tmp_path / "new"), output, "p")
    assert_rows(
        store_df.select("row_key", "count"),
        [("p_kept", 1), ("p_twice", 2), ("p_007", 1), ("p_7", 1)],
    )


def test_word_totals_count_each_path_once(spark, tmp_path, output):
    tables = write_tables(
        tmp_path, text_files=[("one", "a a b", -1), ("unreadable", None, 0)]
    )
    text.update_word_totals(spark, tables, output)
    assert_rows(
        text.update_word_totals(spark, tables, output),
        [("a", 2, 1, -1), ("b", 1, 1, -1)],
    )
    write_tables(tmp_path, text_files=[("two", "a c", 5999), ("copy", "a c", 1000)])
    assert_rows(
        text.update_word_totals(spark, tables, output),
        [("a", 4, 3, 5), ("b", 1, 1, -1), ("c", 2, 2, 5)],
    )
    assert_rows(
        WordTotals(spark, output).loaded_files(),
        [("one",), ("unreadable",), ("two",), ("copy",)],
    )


def test_index_lookup_reads_one_bucket(spark, tmp_path, output, capsys):
    text.word_file_index(
        spark,
        write_tables(tmp_path, text_files=make_text_files("a b a\n\na", "b", "A")),
        output,
    )
    result_df = look_up_word(spark, output, "a")
    assert_rows(result_df, [("a", "file 0", 3, [1, 3])])
    plan = capture_plan(result_df, capsys)
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(word,a)" in plan


def test_upsert_replaces_proto_and_json_without_deleting_rows(spark, tmp_path, output):
    files = {
        "p_a": b"stale",
        "p_a.txt": b"stale",
        "p_cut": b"\x0a",
        "p_cut.txt": b"{",
        "p_lone.txt": b"{}",
    }
    tables = write_tables(
        tmp_path,
        store_files=[(name, data, 0) for name, data in files.items()],
        count_writes=[(1, 60, "p", "a", 5), (2, 0, "p", "a", 6), (3, 60, "p", "a", -1)],
    )
    for _ in range(2):
        store.write_keyed(spark, tables, output)
        assert_rows(
            store_upkeep.KEYED_STORE.at(spark, output)
            .read()
            .select("row_key", "proto", "json"),
            [
                ("p_a", encode_protobuf("a", 5), b'{"word":"a","count":5}'),
                ("p_cut", b"\x0a", b"{"),
                ("p_lone", None, b"{}"),
            ],
        )


@pytest.mark.parametrize(
    "query", [store.encode_protobuf, store.encode_json, store.write_keyed]
)
def test_invalid_writes_are_quarantined_with_a_reason(spark, tmp_path, output, query):
    records = [(None, 1), ("a", None), ("a", -1), ("a", 2**31), ("", 0)]
    writes = [(write_id, 0, "p", *record) for write_id, record in enumerate(records)]
    assert (
        query(
            spark, write_tables(tmp_path, count_writes=writes, store_files=[]), output
        ).count()
        == 1
    )
    rejected_df = (
        store_upkeep.REJECTED_WRITES.at(spark, output)
        .read()
        .select("write_id", "reason")
    )
    assert_rows(
        rejected_df,
        enumerate(["null_word", "null_tally", "negative_tally", "tally_too_large"]),
    )


def test_migration_writes_plain_json_and_preserves_bytes_of_rejected_files(
    spark, tmp_path, output
):
    files = [
        ("p_a.txt", b'{"count_": 2, "word_": "a", "memoizedSize": 5}', 0),
        ("p_b.txt", b'{"wo\xff', 0),
    ]
    store.migrate_json_store(spark, write_tables(tmp_path, store_files=files), output)
    migrated_df = store_upkeep.PLAIN_JSON_VALUES.at(spark, output).read()
    assert_rows(
        migrated_df.select("row_key", "json"), [("p_a", '{"word":"a","count":2}')]
    )
    assert_rows(
        store_upkeep.REJECTED_JSON_VALUES.at(spark, output).read(),
        [("p_b", "bad", b'{"wo\xff')],
    )


def test_resumes_from_end_offsets_of_committed_ranges(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        offset_ledger=[
            (100, "t", 0, 11, 22),
            (100, "t", 1, 12, 23),
            (100, "t", 2, 14, 24),
            (200, "t", 0, 22, 30),
        ],
        batch_reports=[(100, "t", None, None, None), (200, "t", None, None, "")],
        topic_records=[Record(topic="t", partition_id=10)],
    )
    assert_rows(
        offsets.starting_offsets_json(spark, tables),
        [("t", 4, '{"t":{"0":22,"1":23,"2":24,"10":-2}}')],
    )
    write_tables(tmp_path, batch_reports=[(200, "t", None, None, None)])
    assert_rows(
        offsets.resume_offsets(spark, tables),
        [("t", 0, 30, 200), ("t", 1, 23, 100), ("t", 2, 24, 100)],
    )


def test_commit_marker_is_upserted_only_for_successful_batches(spark, tmp_path, output):
    for reports in (
        [(1, "t", 0, 0, None), (1, "never", 0, 0, "")],
        [(2, "t", 0, 0, None), (3, "t", 0, 0, "lost")],
    ):
        offsets.commit_markers(
            spark, write_tables(tmp_path, batch_reports=reports), output
        )
    assert_rows(offset_upkeep.MARKERS.at(spark, output).read(), [("t", 2)])


def test_rewriting_batch_replaces_only_its_ledger_rows(spark, tmp_path, output):
    initial_records = [
        Record(topic="t"),
        Record(topic="t", partition_id=1),
        Record(topic="t", msg_offset=9, arrived_at=MINUTE),
    ]
    offsets.offset_ranges(
        spark, write_tables(tmp_path / "first", topic_records=initial_records), output
    )
    rerun_tables = write_tables(
        tmp_path / "again", topic_records=[Record(topic="t", msg_offset=4)]
    )
    assert_rows(
        offsets.offset_ranges(spark, rerun_tables, output),
        [(60_000, "t", 0, 4, 5), (120_000, "t", 0, 9, 10)],
    )


def test_backfill_overwrites_only_replayed_batches_even_when_replay_is_empty(
    spark, tmp_path, output
):
    records = [record._replace(topic="t") for record in make_records(b"a", b"b")]
    ranges = [(1, "t", 0, 0, 1), (2, "t", 0, 1, 2**63 - 1)]
    initial_tables = write_tables(
        tmp_path / "first",
        topic_records=records,
        offset_ledger=ranges,
        batch_reports=[],
    )
    assert offsets.backfill_failed_batches(spark, initial_tables, output).count() == 2
    rerun_tables = write_tables(
        tmp_path / "again", topic_records=[], offset_ledger=ranges[:1], batch_reports=[]
    )
    assert_rows(
        offsets.backfill_failed_batches(spark, rerun_tables, output), [("t", 2, "b", 1)]
    )


def test_pruning_preserves_resume_offsets_and_is_idempotent(spark, awkward_tables):
    markers_df = ledger.markers(read_table(spark, awkward_tables, "batch_reports"))
    pruned_df = offsets.prune_ledger(spark, awkward_tables, retention_ms=0)
    assert (
        pruned_df.count()
        < read_table(spark, awkward_tables, "offset_ledger").distinct().count()
    )
    assert_rows(
        ledger.positions(pruned_df, markers_df),
        offsets.resume_offsets(spark, awkward_tables).collect(),
    )
    assert_rows(
        ledger.prune_expired_ranges(pruned_df, markers_df, retention_ms=0),
        pruned_df.collect(),
    )


def test_exported_offset_files_match_ledger_resume_offsets(spark, awkward_tables):
    checkpoints_df = offset_folder.resolve_marker_checkpoints(
        offsets.export_offset_files(spark, awkward_tables)
    )
    positions_df = offsets.resume_offsets(spark, awkward_tables).drop("batch_time_ms")
    assert_rows(
        offset_folder.get_committed_positions(checkpoints_df), positions_df.collect()
    )


def test_store_as_of_batch_matches_latest_valid_version_in_history(
    spark, awkward_tables
):
    history_df = store.store_history(spark, awkward_tables)
    valid_df = history_df.filter(
        "valid_from_ms <= 0 AND count BETWEEN 0 AND 2147483647"
    ).orderBy("version_no")
    versions = valid_df.select("out_name", "word", "count", "valid_from_ms").collect()
    expected = {version[:2]: version for version in versions}.values()
    assert_rows(store.store_as_of(spark, awkward_tables, batch_time_ms=0), expected)


def test_rejected_dumps_are_quarantined_with_a_reason(spark, tmp_path, output):
    dumps = {
        None: "null_text",
        "\n": "no_lines",
        "t:0": "malformed_line",
        "t:0::1\nt:+0::1": "repeated_partition",
    }
    tables = write_tables(
        tmp_path, offset_dumps=list(enumerate([*dumps, "t:1:x:3000000000:extra"]))
    )
    assert_rows(
        offsets.parse_offset_lines(spark, tables, output), [(4, "t", 1, 3_000_000_000)]
    )
    assert_rows(
        offset_upkeep.REJECTED_DUMPS.at(spark, output)
        .read()
        .select("dump_text", "reason"),
        dumps.items(),
    )


def test_rejected_checkpoints_are_quarantined_with_a_reason(spark, tmp_path, output):
    offset_range = {"topic": "t", "partition": 0, "fromOffset": 1, "untilOffset": 2}
    files = {
        "bad_name": ("01_t", json.dumps([offset_range])),
        "unreadable": ("1_t", None),
        "not_an_array_of_objects": ("2_t", json.dumps([offset_range])[:-1]),
        "missing_or_mistyped_field": (
            "3_t",
            json.dumps([{**offset_range, "untilOffset": "2"}]),
        ),
        "other_topic": ("4_T", json.dumps([offset_range])),
        "repeated_partition": ("5_t", json.dumps([offset_range, offset_range])),
    }
    tables = write_tables(
        tmp_path,
        offset_files=[
            (f"checkpoints/{name}", body, 0) for name, body in files.values()
        ],
    )
    assert offsets.import_checkpoint_files(spark, tables, output).isEmpty()
    expected = [
        (f"checkpoints/{name}", body, reason) for reason, (name, body) in files.items()
    ]
    assert_rows(offset_upkeep.REJECTED_CHECKPOINTS.at(spark, output).read(), expected)


def test_records_quarantined_by_streams_preserve_raw_bytes(spark, tmp_path, output):
    records = [
        Record(msg_value=b"{}", msg_offset=0, arrived_at=10 * MINUTE),
        Record(msg_value=b"{\xff}", msg_offset=1, arrived_at=10 * MINUTE + 1),
        Record(msg_value=b"{", msg_offset=2, created_at=None),
    ]
    tables = write_tables(tmp_path, topic_records=records)
    streams.json_topic_ingest_job(spark, tables, output)
    streams.stream_event_time_counts(spark, tables, output)
    rejected_df, out_of_bounds_df = (
        spec.at(spark, output).read()
        for spec in (REJECTED_MESSAGES, OUT_OF_BOUNDS_RECORDS)
    )
    assert_rows(
        rejected_df.select("msg_value", "status"),
        [(b"{\xff}", "bad_encoding"), (b"{", "bad_json")],
    )
    assert_rows(
        out_of_bounds_df.select("msg_value", "reason"),
        [(b"{\xff}", "too_late"), (b"{", "no_created_at")],
    )
