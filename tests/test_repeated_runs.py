"""Subsequent runs preserve earlier output and read and write only the data they need."""

import re
from pathlib import Path

from tallystream.jobs.offset_upkeep import REJECTED_CHECKPOINTS
from tallystream.jobs.store_upkeep import KEYED_STORE, REJECTED_WRITES
from tallystream.plans.offsets.queries import (
    backfill_failed_batches,
    import_checkpoint_files,
)
from tallystream.plans.store.queries import store_as_of, write_keyed
from tallystream.plans.streams.queries import stream_dedup_word_count
from tallystream.sources.records import DEFAULT_TOPIC
from tallystream.sources.tables import read_table
from tallystream.streaming.landing import ConsumerMigrationJob
from tests.support import (
    MINUTE,
    Record,
    capture_all_plans,
    assert_rows,
    capture_plan,
    write_tables,
)


def test_second_upsert_writes_only_changed_keys_and_preserves_quarantine(
    spark, tmp_path, output
):
    first_writes = [(1, 0, "p", "a", 1), (2, 0, "p", "b", 1), (3, 0, "p", "bad", -1)]
    second_writes = [(4, 1, "p", "b", 2), (5, 1, "p", "c", 3)]
    for name, writes in (("first", first_writes), ("second", second_writes)):
        store_df = write_keyed(
            spark,
            write_tables(tmp_path / name, count_writes=writes, store_files=[]),
            output,
        )
    assert_rows(
        store_df,
        [
            ("p_a", "kept", "0A01611001"),
            ("p_b", "replaced", "0A01621002"),
            ("p_c", "added", "0A01631003"),
        ],
    )
    latest_part = max(Path(KEYED_STORE.at(spark, output).path).iterdir())
    assert_rows(
        spark.read.parquet(str(latest_part)).select("row_key"), [("p_b",), ("p_c",)]
    )
    assert_rows(REJECTED_WRITES.at(spark, output).read().select("write_id"), [(3,)])


def test_second_import_preserves_rejected_checkpoints(spark, tmp_path, output):
    for name in ("a", "b"):
        import_checkpoint_files(
            spark,
            write_tables(
                tmp_path / name, offset_files=[(f"checkpoints/{name}", "", 0)]
            ),
            output,
        )
    rejected_df = REJECTED_CHECKPOINTS.at(spark, output).read()
    assert_rows(
        rejected_df.select("file_path"), [("checkpoints/a",), ("checkpoints/b",)]
    )


def test_rollback_restores_latest_valid_count(spark, tmp_path):
    writes = [
        (batch, batch, "p", "a", count)
        for batch, count in enumerate([4, None, -1, 2**31, 9])
    ]
    assert_rows(
        store_as_of(spark, write_tables(tmp_path, count_writes=writes)),
        [("p", "a", 4, 0)],
    )


def test_migration_pushes_down_offset_filter_and_keeps_partitions_without_offsets(
    spark, tmp_path, output, capsys
):
    positions = [
        (topic, partition, offset)
        for topic in "tuv"
        for partition in range(3)
        for offset in (4, 5, 6)
    ]
    records = [Record(None, None, *position) for position in positions]
    start_offsets = {("t", 0): 5, ("t", 1): 6, ("u", 0): 6, ("u", 2): 6}
    rows = ", ".join(
        repr((*partition, start)) for partition, start in start_offsets.items()
    )
    job = ConsumerMigrationJob(
        spark,
        output,
        spark.sql(f"VALUES {rows} AS rows(topic, partition_id, next_offset)"),
    )
    filtered_df = job.prepare(
        read_table(
            spark, write_tables(tmp_path, topic_records=records), "topic_records"
        )
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(msg_offset",
        capture_plan(filtered_df, capsys),
    )
    unconsumed = [
        position
        for position in positions
        if position[2] >= start_offsets.get(position[:2], 0)
    ]
    assert_rows(filtered_df.select("topic", "partition_id", "msg_offset"), unconsumed)


def test_backfill_pushes_down_offset_filter(spark, sample_tables, capsys):
    _, plans = capture_all_plans(
        lambda: backfill_failed_batches(spark, sample_tables), capsys
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(msg_offset", plans)


def test_deduplication_prunes_digest_partitions_outside_micro_batch_hours(
    spark, tmp_path, output
):
    null_timestamp_record = Record(msg_value=b"a", created_at=None)
    tables = write_tables(
        tmp_path,
        topic_records=[null_timestamp_record, Record(msg_value=b"a", msg_offset=1)],
    )
    stream_dedup_word_count(spark, tables, output)
    # Corrupt the first hour's digest partition so that any attempt to read it fails.
    (old_digest_file,) = Path(output).glob("seen_messages/*/hour_ms=0/*.parquet")
    old_digest_file.write_bytes(b"spoiled")
    write_tables(
        tmp_path,
        topic_records=[
            null_timestamp_record,
            Record(msg_value=b"a", msg_offset=2, created_at=90 * MINUTE),
        ],
    )
    assert_rows(
        stream_dedup_word_count(spark, tables, output), [(DEFAULT_TOPIC, "a", 3, 3)]
    )
