"""Merge strategies for combining rows from different writes to a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from tallystream.operators.joins import Lookup
from tallystream.sinks.table import WRITE_NO_COLUMN, Merge


def upsert_by_key(*keys: str) -> Merge:
    """Return a merge strategy that keeps the most recently written row for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(
            *(
                max_by(name, WRITE_NO_COLUMN).alias(name)
                for name in _get_value_columns(rows, keys)
            )
        )

    return merge


def replace_by_group(*keys: str) -> Merge:
    """Return a merge strategy that replaces each group with its rows from the latest write containing it."""

    def merge(rows: DataFrame) -> DataFrame:
        latest_writes = rows.groupBy(*keys).agg(
            F.max(WRITE_NO_COLUMN).alias(WRITE_NO_COLUMN)
        )
        return Lookup.of(latest_writes).join(rows, [*keys, WRITE_NO_COLUMN], "semi")

    return merge


def sum_by_key(*keys: str) -> Merge:
    """Return a merge strategy that sums every value column by key across all writes."""

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in _get_value_columns(rows, keys))
        )

    return merge


def _get_value_columns(rows: DataFrame, keys: tuple[str, ...]) -> list[str]:
    return [name for name in rows.columns if name not in (*keys, WRITE_NO_COLUMN)]
