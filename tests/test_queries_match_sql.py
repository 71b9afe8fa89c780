"""Test that every query with an exact result matches its reference SQL in DuckDB."""

import re

import pytest

from tallystream.plans import get_queries, get_reference_sql
from tallystream.sources.tables import SCHEMAS
from tests.support import capture_all_plans, assert_matches_sql, write_tables

QUERIES = get_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_reference_sql(query) is not None
]


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables_without_python_udfs_or_cross_joins(
    spark, sample_tables, capsys, name
):
    result_df, plans = capture_all_plans(
        lambda: QUERIES[name](spark, sample_tables), capsys
    )
    assert_matches_sql(result_df, sample_tables, get_reference_sql(QUERIES[name]))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plans
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_large_data_plans(
    spark, awkward_tables, as_if_large, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_tables),
        awkward_tables,
        get_reference_sql(QUERIES[name]),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_produce_no_rows(spark, empty_tables, name):
    assert QUERIES[name](spark, empty_tables).collect() == []
