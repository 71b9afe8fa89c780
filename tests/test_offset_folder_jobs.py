import json
from unittest import mock

import pytest

from tallystream.functions import count_records
from tallystream.jobs import offset_upkeep
from tallystream.jobs.handover import read_offsets
from tallystream.operators.offset_folder import (
    get_committed_positions,
    resolve_marker_checkpoints,
)
from tallystream.plans import get_reference_sql
from tallystream.plans.offsets.queries import repair_offset_folder
from tallystream.plans.streams.queries import (
    stream_checkpoint_job,
    stream_restart_job,
    stream_resume_job,
)
from tallystream.sources.records import DEFAULT_TOPIC, Subscription, stream_table
from tallystream.sources.tables import read_table, table_path
from tallystream.streaming.offset_folder import OffsetFolderJob
from tallystream.streaming.resume import restart_word_count
from tests.awkward import generate_edge_case_rows, encode_protobuf
from tests.support import (
    MINUTE,
    Record,
    assert_matches_sql,
    assert_rows,
    crash_after_write,
    fetch_rows,
    make_records,
    write_tables,
)


def checkpoint(*offset_ranges):
    fields = ("topic", "partition", "fromOffset", "untilOffset")
    return json.dumps(
        [
            dict(zip(fields, (DEFAULT_TOPIC, *offset_range)))
            for offset_range in offset_ranges
        ],
        separators=(",", ":"),
    )


def make_stopped_consumer(tables_dir, checkpoint_text):
    """Write tables for a consumer stopped after the first record, whose marker has the backlog's batch time."""
    return write_tables(
        tables_dir,
        topic_records=[
            *make_records(b"old", b"new new", None),
            Record(msg_value=b"new", partition_id=2, msg_offset=4),
        ],
        offset_files=[
            (f"markers/{DEFAULT_TOPIC}", "60000", 0),
            (f"checkpoints/60000_{DEFAULT_TOPIC}", checkpoint_text, 0),
        ],
        store_files=[
            ("word_old", encode_protobuf("old", 9), 0),
            ("word_new", encode_protobuf("new", 9), 0),
        ],
    )


def restart(spark, tables, output):
    file_dfs = (
        read_table(spark, tables, name) for name in ("offset_files", "store_files")
    )
    return restart_word_count(
        Subscription(source=table_path(tables, "topic_records")), *file_dfs, output
    )


def read_committed_positions(spark, output):
    return get_committed_positions(
        resolve_marker_checkpoints(read_offsets(spark, output))
    ).drop("topic")


@pytest.mark.parametrize("crash_after", [None, 2, 3])
def test_restart_writes_both_encodings_and_commits_offset_ranges(
    spark, tmp_path, output, crash_after
):
    tables = make_stopped_consumer(tmp_path, checkpoint((0, 0, 1), (1, 7, 8)))
    if crash_after is not None:
        with crash_after_write(crash_after):
            restart(spark, tables, output)
    result = restart(spark, tables, output)

    assert (result.status, result.batch_time_ms) == ("sound", 120_000)
    assert dict(result.folder.read().collect()) == {
        f"checkpoints/120000_{DEFAULT_TOPIC}": checkpoint(
            (0, 1, 3), (1, 8, 8), (2, 4, 5)
        ),
        f"markers/{DEFAULT_TOPIC}": "120000",
    }
    assert dict(result.store.read().select("file_name", "file_bytes").collect()) == {
        "word_old": encode_protobuf("old", 9),
        "word_new": encode_protobuf("new", 3),
        "word_new.txt": b'{"word":"new","count":3}',
    }


def test_repeated_restart_reads_only_new_records(spark, tmp_path, output):
    tables = make_stopped_consumer(tmp_path, checkpoint((0, 0, 1)))

    def restart_and_list_rewritten_files():
        return [
            row.file_name
            for row in stream_restart_job(spark, tables, output).collect()
            if row.rewritten
        ]

    assert restart_and_list_rewritten_files() == ["word_new"]
    assert restart_and_list_rewritten_files() == []
    write_tables(tmp_path, topic_records=[Record(msg_value=b"later", msg_offset=3)])
    assert restart_and_list_rewritten_files() == ["word_later"]


def test_missing_checkpoint_restarts_from_earliest_offsets(spark, tmp_path):
    store_df = stream_restart_job(spark, make_stopped_consumer(tmp_path, None))
    assert_rows(
        store_df.select("file_name", "rewritten"),
        [("word_old", True), ("word_new", True)],
    )


def test_corrupt_checkpoint_is_reported_and_leaves_state_unchanged(
    spark, tmp_path, output, caplog
):
    # The checkpoint is intentionally truncated.
    tables = make_stopped_consumer(tmp_path, checkpoint((0, 0, 1))[:-2])
    result = restart(spark, tables, output)
    assert (result.status, result.batch_time_ms, result.folder.exists()) == (
        "corrupt",
        None,
        False,
    )
    assert "corrupt" in caplog.text
    assert_matches_sql(
        stream_restart_job(spark, tables, output),
        tables,
        get_reference_sql(stream_restart_job),
    )


def test_in_order_micro_batches_commit_end_offsets_without_reading_history(
    spark, tmp_path, output
):
    records = sorted(
        generate_edge_case_rows(seed=3)["topic_records"],
        key=lambda record: record.arrived_at,
    )
    job = OffsetFolderJob(spark, output)
    for micro_batch in (records[:150], records[150:-20], records[-20:]):
        tables = write_tables(tmp_path, topic_records=micro_batch)
        with mock.patch.object(
            job._seen, "read", side_effect=AssertionError("the history was read")
        ):
            job.run(stream_table(spark, tables))
    assert_matches_sql(
        job.folder.read(), tables, get_reference_sql(stream_checkpoint_job)
    )
    end_offsets = fetch_rows(
        tables,
        "SELECT topic, partition_id, max(msg_offset) + 1 FROM topic_records GROUP BY ALL",
    )
    assert_rows(job.positions(), end_offsets)


def test_restart_processes_multi_file_backlog_as_single_batch(spark, tmp_path, output):
    tables = make_stopped_consumer(tmp_path, checkpoint((0, 0, 1)))
    for offset in (3, 4):
        write_tables(
            tmp_path, topic_records=[Record(msg_value=b"new", msg_offset=offset)]
        )
    with mock.patch("tallystream.sources.records._DELIVERY_BYTES_PER_CORE", 1):
        result = restart(spark, tables, output)
    assert_rows(
        result.store.read().filter("file_name = 'word_new'"),
        [("word_new", encode_protobuf("new", 5), 120_000)],
    )
    assert_rows(read_committed_positions(spark, output), [(0, 5), (2, 5)])


def test_resumed_stream_commits_offsets_only_after_store_write(spark, tmp_path, output):
    tables = make_stopped_consumer(tmp_path, checkpoint((0, 0, 1), (1, 7, 8)))
    stream_resume_job(spark, tables, output)
    late_record = Record(msg_value=b"new", partition_id=2, msg_offset=1)
    write_tables(
        tmp_path, topic_records=[Record(msg_value=b"new", msg_offset=3), late_record]
    )
    with crash_after_write(3):
        stream_resume_job(spark, tables, output)
    assert_rows(read_committed_positions(spark, output), [(0, 3), (1, 8), (2, 5)])

    expected = [
        ("word_old", None, encode_protobuf("old", 9)),
        ("word_new", 60_000, encode_protobuf("new", 5)),
    ]
    assert_rows(
        stream_resume_job(spark, tables, output).selectExpr(
            "row_key", "batch_time_ms", "unhex(proto_hex)"
        ),
        expected,
    )
    assert_rows(read_committed_positions(spark, output), [(0, 4), (1, 8), (2, 5)])


def test_resumed_batch_with_count_overflow_is_not_committed(spark, tmp_path, output):
    tables = make_stopped_consumer(tmp_path, checkpoint((0, 0, 1)))
    write_tables(
        tmp_path,
        topic_records=[Record(msg_value=b"new", msg_offset=3, arrived_at=MINUTE)],
    )
    with mock.patch.object(count_records, "MAX_COUNT", 2), pytest.raises(
        Exception, match="does not fit"
    ):
        stream_resume_job(spark, tables, output)
    assert_rows(
        read_offsets(spark, output).select("file_path"),
        [(f"checkpoints/120000_{DEFAULT_TOPIC}",)],
    )


def test_supports_topic_name_with_leading_underscore(spark, tmp_path):
    checkpoint_text = checkpoint((0, 0, 5)).replace(DEFAULT_TOPIC, "_audit")
    for name, content in {
        "markers/_audit": "7",
        "checkpoints/7__audit": checkpoint_text,
    }.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(content)
    assert_rows(read_committed_positions(spark, str(tmp_path)), [(0, 5)])


def test_repair_rewinds_to_last_valid_checkpoint_and_is_idempotent(
    spark, tmp_path, output
):
    # The checkpoint at batch time 3 is intentionally truncated.
    checkpoints = {1: checkpoint((0, 0, 5)), 2: "[]", 3: "[{", 4: checkpoint((0, 5, 9))}
    files = {
        f"checkpoints/{batch_time_ms}_{DEFAULT_TOPIC}": text
        for batch_time_ms, text in checkpoints.items()
    }
    files |= {f"markers/{DEFAULT_TOPIC}": "3\n", "markers/lost": "01", "notes": "x"}
    tables = write_tables(tmp_path, offset_files=[(*file, 0) for file in files.items()])

    assert_rows(
        repair_offset_folder(spark, tables, output),
        [(DEFAULT_TOPIC, 3, 1, "rewound"), ("lost", None, None, "reset")],
    )
    assert_rows(read_committed_positions(spark, output), [(0, 5)])
    second_repair_df = offset_upkeep.repair_offset_folder(
        read_offsets(spark, output), output
    )
    assert_rows(second_repair_df, [(DEFAULT_TOPIC, 1, 1, "kept")])
    assert dict(
        offset_upkeep.REJECTED_OFFSET_FILES.at(spark, output)
        .read()
        .drop("file_path")
        .collect()
    ) == {
        "[]": "no_partition",
        "[{": "not_an_array_of_objects",
        "3\n": "marker_rewound",
        "01": "marker_reset",
        "x": "stray_file",
    }
