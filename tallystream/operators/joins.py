"""Joins between a large, possibly skewed DataFrame and a lookup table with few rows per key."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

from tallystream.scratch import materialize
from tallystream.session import BROADCAST_BYTES, ROWS_PER_KEY, limit

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8
# Caps the broadcast list of hot keys. Keys beyond the cap are still joined, but without salting,
# and each accounts for at most 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 100_000
# Temporary columns, prefixed to avoid collisions with the caller's columns.
_SALT = "_tallystream_salt"
_PIECES = "_tallystream_pieces"
_KEY_HASH = "_tallystream_key_hash"


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with a measured size. Columns must be atomic or numeric arrays.

    Spark can't estimate the size of an aggregate, so by default it shuffles the large side before
    discovering that the small side could have been broadcast.
    """

    rows: DataFrame
    is_empty: bool
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame, array_columns: Sequence[str] = ()) -> "Lookup":
        """Materialize `df` in the shared scratch directory and measure its size.

        Nested columns are rejected, except for numeric arrays listed in `array_columns`.
        """
        row_bytes = _row_bytes_sql(df, array_columns)
        materialized = materialize(df)
        size_bytes = materialized.selectExpr(f"sum({row_bytes})").first()[0]
        return cls(materialized, size_bytes is None, size_bytes or 0)

    @property
    def can_broadcast(self) -> bool:
        """Whether the table is within the session's `BROADCAST_BYTES` threshold."""
        return self.size_bytes <= limit(self.rows.sparkSession, BROADCAST_BYTES)

    def select(self, *columns: Column | str) -> "Lookup":
        """Select or rename columns without recomputing the table."""
        return replace(self, rows=self.rows.select(*columns))

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        same_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Join `df` (the left side) to this table with an inner, left, semi or anti join.

        The table is broadcast if it is small enough. Otherwise a shuffle join is used, with hot keys
        salted across several tasks. Detecting hot keys requires a scan of `df`; pass `same_keys` to
        scan a cheaper DataFrame with the same join keys instead.
        """
        if self.can_broadcast:
            return df.join(broadcast(self.rows), list(keys), how)
        salting = Salting.plan(df if same_keys is None else same_keys, keys)
        joined = salting.split(df).join(
            salting.replicate(self.rows), salting.join_keys, how
        )
        return joined.drop(_SALT)


@dataclass(frozen=True)
class Salting:
    """Salts the hot keys of a shuffle join to mitigate skew. A no-op if there are no hot keys."""

    keys: list[str]
    hot_keys: Lookup

    @classmethod
    def plan(cls, df: DataFrame, keys: Sequence[str]) -> "Salting":
        """Count the rows per key in `df` to determine how many salt buckets each key needs."""
        rows_per_bucket = limit(df.sparkSession, ROWS_PER_KEY)
        hot_keys = (
            df.groupBy(xxhash64(*keys).alias(_KEY_HASH))
            .agg(ceil(count("*") / rows_per_bucket).alias(_PIECES))
            .filter(col(_PIECES) > 1)
            .orderBy(desc(_PIECES), _KEY_HASH)
            .limit(_MAX_HOT_KEYS)
        )
        return cls(list(keys), Lookup.of(hot_keys))

    @property
    def join_keys(self) -> list[str]:
        """The columns on which to join the results of `split` and `replicate`."""
        return self.keys if self.hot_keys.is_empty else [*self.keys, _SALT]

    def split(self, df: DataFrame) -> DataFrame:
        """Assign each row of the large side to one of its key's salt buckets.

        The salt includes the partition ID, so that duplicate rows are also spread across buckets.
        Unlike a random salt, it is deterministic across task retries.
        """
        if self.hot_keys.is_empty:
            return df
        atomic_columns = [
            f"`{field.name}`"
            for field in df.schema
            if isinstance(field.dataType, AtomicType)
        ]
        salt = pmod(xxhash64(spark_partition_id(), *atomic_columns), col(_PIECES))
        return self._with_pieces(df).withColumn(_SALT, salt).drop(_PIECES)

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row of the small side across all of its key's salt buckets."""
        if self.hot_keys.is_empty:
            return df
        salts = expr(f"explode(sequence(0L, {_PIECES} - 1))")
        return self._with_pieces(df).withColumn(_SALT, salts).drop(_PIECES)

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        hashed = df.withColumn(_KEY_HASH, xxhash64(*self.keys))
        joined = hashed.join(broadcast(self.hot_keys.rows), _KEY_HASH, "left")
        return joined.fillna({_PIECES: 1}).drop(_KEY_HASH)


def _row_bytes_sql(df: DataFrame, array_columns: Sequence[str]) -> str:
    """Return a SQL expression that estimates a row's in-memory size in a broadcast table."""
    terms = [f"{_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.schema)}L"]
    for field in df.schema:
        is_numeric_array = isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, NumericType
        )
        if isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif is_numeric_array and field.name in array_columns:
            terms.append(
                f"{_FIELD_BYTES}L * coalesce(array_size(`{field.name}`) + 2, 0)"
            )
        elif not isinstance(field.dataType, AtomicType):
            raise TypeError(
                f"A lookup table has only flat columns and named arrays of numbers, unlike {field.name}."
            )
    return " + ".join(terms)
