from unittest import mock

import pytest

from tallystream.cli import main
from tallystream.jobs.file_word_count import WORD_STORE
from tallystream.sources.tables import table_path
from tallystream.streaming.resume import STORE_COPY
from tallystream.streaming.word_count import STREAM_STORE
from tests.support import MINUTE, Record, assert_rows, make_text_files, write_tables

JSON_LAYOUTS = [([], "count"), (["--old-json"], "count_")]


@pytest.fixture
def source(tmp_path):
    records = [
        Record(msg_value=word, topic="t", msg_offset=n)
        for n, word in enumerate([b"read", b"unread"])
    ]
    return table_path(
        write_tables(tmp_path, topic_records=[*records, Record(msg_value=b"other")]),
        "topic_records",
    )


@pytest.mark.parametrize(("flags", "field"), JSON_LAYOUTS)
def test_stream_word_count(spark, source, output, flags, field):
    command = [
        "stream-word-count",
        "--source",
        source,
        "--topic",
        "t",
        "--output",
        output,
        "--catch-up",
    ]
    assert main([*command, *flags]) == 0
    stored_df = (
        STREAM_STORE.at(spark, output)
        .read()
        .selectExpr("row_key", f"get_json_object(json, '$.{field}')")
    )
    assert_rows(stored_df, [("word_read", "1"), ("word_unread", "1")])


@pytest.mark.parametrize(("flags", "field"), JSON_LAYOUTS)
def test_file_word_count(spark, tmp_path, output, flags, field):
    (tmp_path / "notes.txt").write_text("a b a")
    assert (
        main(
            [
                "file-word-count",
                "--input",
                str(tmp_path / "notes.txt"),
                "--output",
                output,
                *flags,
            ]
        )
        == 0
    )
    stored_df = (
        WORD_STORE.at(spark, output)
        .read()
        .selectExpr("row_key", f"get_json_object(json, '$.{field}')")
    )
    assert_rows(stored_df, [("readme_a", "2"), ("readme_b", "1")])


@pytest.mark.parametrize(
    ("checkpoint", "status", "added"),
    [
        (
            '[{"topic":"t","partition":0,"fromOffset":0,"untilOffset":1}]',
            0,
            ["word_unread", "word_unread.txt"],
        ),
        # Intentionally truncated JSON.
        ('[{"topic":', 1, []),
        ("", 1, []),
    ],
)
def test_restart_from_raw_file_folders(
    spark, tmp_path, source, output, checkpoint, status, added
):
    files = {
        "offsets/markers/t": "5",
        "offsets/checkpoints/5_t": checkpoint,
        "store/word_a b": "",
        "store/c+ %": "x",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    folder_args = [
        "--offsets",
        str(tmp_path / "offsets"),
        "--store",
        str(tmp_path / "store"),
    ]
    assert (
        main(
            [
                "restart",
                "--source",
                source,
                "--topic",
                "t",
                "--output",
                output,
                *folder_args,
            ]
        )
        == status
    )
    stored_df = STORE_COPY.at(spark, output).read().select("file_name")
    assert_rows(stored_df, [(name,) for name in ("word_a b", "c+ %", *added)])


@pytest.mark.parametrize(("flags", "limit_s"), [([], 3600), (["--catch-up"], None)])
def test_default_run_limit_applies_only_to_live_runs(
    spark, source, output, flags, limit_s
):
    with mock.patch("tallystream.cli.run_stream_word_count") as mock_run:
        main(["stream-word-count", "--source", source, "--output", output, *flags])
    assert mock_run.call_args.kwargs["schedule"].run_limit_s == limit_s


def test_catch_up_fails_when_run_limit_is_exceeded(spark, source, output):
    assert (
        main(
            [
                "stream-word-count",
                "--source",
                source,
                "--output",
                output,
                "--catch-up",
                "--run-limit",
                "0.002",
            ]
        )
        == 1
    )


def test_export_restart_resume_does_not_reprocess_records(spark, tmp_path, output):
    offset_ranges = [(0, 1, 22), (1, 2, 30), (2, 0, 7)]

    def append_records(word, offset_delta, minute):
        records = [
            Record(None, word, "t", partition, end + offset_delta, 0, minute * MINUTE)
            for partition, _, end in offset_ranges
        ]
        return table_path(
            write_tables(tmp_path, topic_records=records), "topic_records"
        )

    ledger = [(60_000, "t", *offset_range) for offset_range in offset_ranges]
    tables = write_tables(
        tmp_path,
        offset_ledger=ledger,
        batch_reports=[(60_000, "t", 0, 0, None)],
        text_files=make_text_files("x"),
    )
    previous_output = str(tmp_path / "earlier")
    main(
        [
            "query",
            "export_offset_files",
            "--tables",
            tables,
            "--output",
            previous_output,
        ]
    )
    main(
        [
            "file-word-count",
            "--input",
            table_path(tables, "text_files"),
            "--output",
            previous_output,
        ]
    )
    command = [
        "--source",
        append_records(b"read", -1, 0),
        "--topic",
        "t",
        "--offsets",
        previous_output,
        "--store",
        previous_output,
        "--output",
        output,
    ]
    append_records(b"backlog", 0, 1)
    assert main(["restart", *command]) == 0
    append_records(b"live", 1, 2)
    assert main(["resume", "--catch-up", *command]) == 0

    json_files_df = (
        STORE_COPY.at(spark, output).read().filter("endswith(file_name, '.txt')")
    )
    assert_rows(
        json_files_df.selectExpr(
            "file_name",
            "get_json_object(string(file_bytes), '$.count')",
            "batch_time_ms",
        ),
        [
            ("readme_x.txt", "1", None),
            ("word_backlog.txt", "3", 120_000),
            ("word_live.txt", "3", 180_000),
        ],
    )
    with pytest.raises(ValueError, match="new output folder"):
        main(["restart", *command])


def test_restart_rejects_invalid_offset_folder(spark, tmp_path, source, output):
    with pytest.raises(ValueError, match="neither an offset folder"):
        main(
            [
                "restart",
                "--source",
                source,
                "--offsets",
                str(tmp_path),
                "--store",
                str(tmp_path),
                "--output",
                output,
            ]
        )


def test_query_accepts_query_specific_options(spark, tmp_path, output):
    tables = write_tables(tmp_path, text_files=make_text_files("an error\na Warning"))
    assert (
        main(
            [
                "query",
                "filter_contains",
                "--tables",
                tables,
                "--keyword",
                "WARN",
                "--save",
                output,
            ]
        )
        == 0
    )
    assert_rows(spark.read.parquet(output), [("file 0", 2, "a Warning")])


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "consumer_lag" in capsys.readouterr().out
