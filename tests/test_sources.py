import gzip
import json
from datetime import UTC, datetime
from types import SimpleNamespace
from unittest import mock

import pytest

from tallystream.operators.lines import split_into_lines
from tallystream.scratch import resolve_output_folder, get_shared_folder
from tallystream.sources.folders import read_text_folder, read_text_lines
from tallystream.sources.records import Subscription, from_kafka, build_kafka_options
from tallystream.sources.tables import read_table
from tests.support import assert_rows, make_text_files, capture_plan, write_tables

KAFKA_SCHEMA = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"


def test_a_folder_gives_the_same_lines_read_whole_or_by_line(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"\xef\xbb\xbfa\r\nb\rc\n\nd\n")
    lines = ["a", "b", "c", "", "d"]
    assert_rows(read_text_lines(spark, str(tmp_path)), [(line,) for line in lines])
    assert_rows(
        split_into_lines(read_text_folder(spark, str(tmp_path))).select(
            "line_no", "line"
        ),
        enumerate(lines, 1),
    )


def test_only_what_writers_leave_behind_is_skipped(spark, tmp_path):
    data = [
        "a.txt",
        "_index.md",
        ".notes",
        "_posts/x.txt",
        "_k=v",
        "_metadata/y",
        "deep/_metadata",
    ]
    for name in (*data, "_SUCCESS", "_temporary/0/part", ".gone.crc"):
        (tmp_path / "_site" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "_site" / name).write_bytes(
            b"\xef\xbb\xbf" + name.encode() + b"\r\n"
        )
    folder = str(tmp_path / "_site")
    assert_rows(read_text_lines(spark, folder), zip(data))
    assert_rows(
        split_into_lines(read_text_folder(spark, folder)).select("line"), zip(data)
    )
    assert_rows(read_text_lines(spark, f"{folder}/_index.md"), [("_index.md",)])


@pytest.mark.parametrize("task_bytes", [1, 7])
def test_a_large_hidden_file_is_split_among_tasks_and_a_compressed_one_read_whole(
    spark, tmp_path, task_bytes
):
    # The invalid byte is made up for the test.
    (tmp_path / "_plain").write_bytes(
        "\ufeffa\r\né😀\rc\n\n\ufeffd\r\n".encode() + b"\xffe"
    )
    (tmp_path / "_packed.gz").write_bytes(gzip.compress(b"x\ny\n"))
    assert_rows(read_text_lines(spark, str(tmp_path / "_packed.gz")), zip("xy"))
    with mock.patch.multiple(
        "tallystream.sources.folders",
        _BYTES_PER_TASK=task_bytes,
        _BYTES_PER_BATCH=2,
        _OPENING_BYTES=1,
    ):
        rows = (
            read_text_lines(spark, str(tmp_path / "_plain"))
            .selectExpr("line", "spark_partition_id() AS task")
            .collect()
        )
    assert sorted(row.line for row in rows) == sorted(
        ["a", "é😀", "c", "", "\ufeffd", "\ufffde"]
    )
    assert len({row.task for row in rows}) > 1


def test_kafka_is_subscribed_at_the_stored_positions(spark):
    positions = spark.sql(
        "VALUES ('t', 0, 22), ('t', 2, 7), ('u', 1, 9) AS rows(topic, partition_id, next_offset)"
    )
    with mock.patch("tallystream.sources.records.stream_kafka") as stream_kafka:
        Subscription("t", endpoint="broker:9092", partitions=4).stream(spark, positions)
    assert json.loads(stream_kafka.call_args.args[3]["startingOffsets"]) == {
        "t": {"0": 22, "1": -2, "2": 7, "3": -2}
    }


def test_only_a_table_too_small_to_occupy_the_cores_is_spread(spark, tmp_path, capsys):
    cores = spark.sparkContext.defaultParallelism
    tables = write_tables(tmp_path, text_files=make_text_files("a"))
    assert (
        "Exchange"
        in capture_plan(read_table(spark, tables, "text_files", spread=True), capsys)
    ) == (cores > 1)
    for _ in range(cores):
        write_tables(tmp_path, text_files=make_text_files("a"))
    assert "Exchange" not in capture_plan(
        read_table(spark, tables, "text_files", spread=True), capsys
    )


def test_kafka_starts_at_the_earliest_offsets_unless_told_otherwise():
    expected = {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "t",
        "startingOffsets": "earliest",
    }
    assert build_kafka_options("broker:9092", "t") == expected
    take_over = {"startingOffsets": '{"t":{"0":22}}'}
    assert build_kafka_options("broker:9092", "t", take_over) == expected | take_over


def test_kafka_rows_become_topic_records(spark, sample_tables):
    stamp = datetime.fromtimestamp(1, UTC)
    records = from_kafka(
        spark.createDataFrame(
            [(b"k", b"v", "t", 0, n, stamp, n) for n in (0, 1)], KAFKA_SCHEMA
        )
    )
    assert records.dtypes == read_table(spark, sample_tables, "topic_records").dtypes
    times = records.selectExpr(
        "msg_key",
        "msg_offset",
        "unix_seconds(created_at)",
        "unix_seconds(arrived_at) = 1",
    )
    assert_rows(times, [("k", 0, 1, False), ("k", 1, None, True)])


def test_scratch_folders_are_new_and_inside_the_shared_folder(spark):
    first = resolve_output_folder(spark)
    second = resolve_output_folder(spark)
    assert first != second
    assert second.startswith(get_shared_folder(spark))


def test_a_cluster_must_name_its_shared_folder():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster)
