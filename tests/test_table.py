import shutil
from pathlib import Path
from unittest import mock

import pytest

from tallystream.sinks.merges import replace_by_group, upsert_by_key, sum_by_key
from tallystream.sinks.table import TableSpec
from tests.support import assert_rows

SCHEMA = "key STRING, value BIGINT"


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.sql(
        f"VALUES {', '.join(map(repr, pairs))} AS rows(key, value)"
    )


@pytest.mark.parametrize(
    ("merge", "expected"),
    [
        (None, [("a", 1), ("b", 2), ("a", 5)]),
        (sum_by_key("key"), [("a", 6), ("b", 2)]),
        (upsert_by_key("key"), [("a", 5), ("b", 2)]),
    ],
)
def test_writes_are_combined_by_merge_strategy(spark, output, rows, merge, expected):
    table = TableSpec("t", SCHEMA, merge).at(spark, output)
    assert not table.exists()
    assert_rows(table.read(), [])
    table.append(rows(("a", 1), ("b", 2)))
    table.append(rows(("a", 5)))
    assert_rows(table.read(), expected)


def test_replace_by_group_overwrites_entire_group(spark, output, rows):
    table = TableSpec("t", SCHEMA, replace_by_group("key"), partition_by=("key",)).at(
        spark, output
    )
    table.append(rows(("007", 1), ("007", 2), ("7", 3), ("7", 4)))
    table.append(rows(("007", 9)))
    assert_rows(table.read(), [("007", 9), ("7", 3), ("7", 4)])


def test_writes_with_same_token_are_idempotent(spark, output, rows):
    table = TableSpec("t", SCHEMA, sum_by_key("key")).at(spark, output)
    for token in ("one", "two", "one"):
        table.append(rows(("a", 1)), token)
    table.replace(rows(("b", 1)), "two")
    assert_rows(table.read(), [("a", 2)])
    with pytest.raises(ValueError, match="token"):
        table.append(rows(("a", 1)), "../elsewhere")


def test_failed_write_is_not_visible_and_can_be_retried(spark, output, rows):
    table = TableSpec("t", SCHEMA).at(spark, output)
    table.replace(rows(("a", 1)))
    failing_df = spark.range(8).selectExpr(
        "'b' AS key", "if(id = 7, raise_error('simulated error'), id) AS value"
    )
    with pytest.raises(Exception, match="simulated error"):
        table.replace(failing_df, "second")
    assert_rows(table.read(), [("a", 1)])
    table.replace(table.read().selectExpr("key", "value + 1 AS value"), "second")
    assert_rows(table.read(), [("a", 2)])


def test_data_files_without_success_marker_are_ignored(spark, output, rows):
    table = TableSpec("t", SCHEMA).at(spark, output)
    table.append(rows(("a", 1)), "cut")
    next(Path(table.path).glob("*/_SUCCESS")).unlink()
    assert_rows(table.read(), [])
    table.append(rows(("a", 1)), "cut")
    assert_rows(table.read(), [("a", 1)])


def test_writes_are_compacted_and_superseded_parts_can_be_deleted(spark, output, rows):
    table = TableSpec("t", SCHEMA, sum_by_key("key")).at(spark, output)
    with table.as_only_writer(), mock.patch(
        "tallystream.sinks.table.list_names"
    ) as list_names:
        for write_id in (*range(18), 15):
            table.append(rows(("a", write_id)), f"write-{write_id}")
    list_names.assert_not_called()
    assert len(table.superseded_paths()) == 16
    for path in table.superseded_paths():
        shutil.rmtree(path)
    table.append(rows(("a", 17)), "write-17")
    assert_rows(table.read(), [("a", sum(range(18)))])
