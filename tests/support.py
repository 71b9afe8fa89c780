"""Helpers for building small test tables and comparing results."""

import itertools
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.classic import dataframe as classic

from tallystream.sinks.table import Table
from tallystream.sources.records import DEFAULT_TOPIC
from tallystream.sources.tables import SCHEMAS

SECOND = 1_000_000
MINUTE = 60 * SECOND

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BIGINT": pa.int64(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


class Record(NamedTuple):
    """A row of `topic_records`, with timestamps in epoch microseconds."""

    msg_key: str | None = None
    msg_value: bytes | None = None
    topic: str = DEFAULT_TOPIC
    partition_id: int = 0
    msg_offset: int = 0
    created_at: int | None = 0
    arrived_at: int = 0


def make_records(*values: bytes | None) -> list[Record]:
    return [
        Record(msg_value=value, msg_offset=offset)
        for offset, value in enumerate(values)
    ]


def make_text_files(*texts: str | None) -> list[tuple]:
    return [(f"file {number}", text, 0) for number, text in enumerate(texts)]


def write_tables(base_dir: Path | str, **tables: Sequence[tuple]) -> str:
    """Append one Parquet file to each named table in `base_dir`."""
    for name, table_rows in tables.items():
        columns = [column.split() for column in SCHEMAS[name].split(",")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        path = Path(base_dir) / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in table_rows], schema
        )
        pq.write_table(table, path / f"{uuid.uuid4().hex}.parquet")
    return str(base_dir)


def connect_duckdb(tables: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the `tables` directory."""
    connection = duckdb.connect()
    for path in Path(tables).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def fetch_rows(tables: str, sql: str) -> list[tuple]:
    with connect_duckdb(tables) as connection:
        return connection.sql(sql).fetchall()


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Sequence,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(df["value"])).collect()]


def extract_words(text: str | bytes | None) -> list[str]:
    return re.findall(
        "[a-zA-Z0-9]+",
        text.decode("latin-1") if isinstance(text, bytes) else text or "",
    )


def assert_rows(result_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance of 1e-9."""

    def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
        return sorted(
            map(tuple, rows),
            key=lambda row: repr([v for v in row if not isinstance(v, float)]),
        )

    def with_float_tolerance(row: tuple) -> tuple:
        return tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in row
        )

    assert sort_rows(result_df.collect()) == [
        with_float_tolerance(row) for row in sort_rows(expected)
    ]


def assert_matches_sql(result_df: DataFrame, tables: str, sql: str) -> None:
    with connect_duckdb(tables) as connection:
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())


def capture_plan(df: DataFrame, capsys: pytest.CaptureFixture) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def capture_all_plans(
    build_df: Callable[[], DataFrame], capsys: pytest.CaptureFixture
) -> tuple[DataFrame, str]:
    """Build a DataFrame and return it with its query plan and the plans of all intermediate checkpoints and writes."""
    original_checkpoint = classic.DataFrame.checkpoint
    original_write = Table._write

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return original_checkpoint(df)

    def explain_and_write(table, df, *args):
        df.explain("formatted")
        original_write(table, df, *args)

    capsys.readouterr()
    with (
        mock.patch.object(classic.DataFrame, "checkpoint", explain_and_checkpoint),
        mock.patch.object(Table, "_write", explain_and_write),
    ):
        result_df = build_df()
    result_df.explain("formatted")
    return result_df, capsys.readouterr().out


@contextmanager
def crash_after_write(number: int) -> Iterator[None]:
    """Simulate a crash right after the `number`-th successful table write and assert that the block raises."""
    original_write = Table._write
    write_counter = itertools.count(1)

    def write_then_crash(*args):
        original_write(*args)
        if next(write_counter) == number:
            raise OSError("simulated crash")

    with mock.patch.object(Table, "_write", write_then_crash), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield
