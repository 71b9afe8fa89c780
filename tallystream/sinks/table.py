"""A merge-on-read output table stored as a folder of immutable Parquet parts.

Plain Parquet has no upsert, and overwriting a folder deletes it before the new data is committed.
Instead, each write goes to a new subfolder, which is committed once Spark writes its `_SUCCESS`
marker, and reads combine the parts using the table's merge strategy. As a result, write cost is
proportional to the rows changed, failed writes are never visible, and nothing is renamed or
deleted. A table supports only one writer at a time.
"""

import math
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallystream.filesystem import is_file, list_names, total_bytes
from tallystream.session import session_conf

# Holds each row's write sequence number for use by merge strategies; later writes have higher numbers.
WRITE_NO_COLUMN = "_write_no"

# Spark's default timestamp encoding (INT96) has no statistics, so time filters could not skip files.
TIMESTAMP_PUSHDOWN_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

Merge = Callable[[DataFrame], DataFrame]

_TOKEN_PATTERN = "[A-Za-z0-9-]*"
_PART_NAME_PATTERN = re.compile(rf"(\d+)-(\d+)_({_TOKEN_PATTERN})_[0-9a-f]{{32}}")
_PARTS_PER_COMPACTION = 16
_LARGE_PART_BYTES = 1024**3


class _Part(NamedTuple):
    """A subfolder that holds the writes numbered `first` to `last`, inclusive."""

    first: int
    last: int
    token: str
    path: str


@dataclass(frozen=True)
class TableSpec:
    """A table's folder name, schema, merge strategy and partition columns.

    Without a `merge` strategy, the table is the union of its writes. With one, the rows within each
    write must already be merged.
    """

    name: str
    schema: str
    merge: Merge | None = None
    partition_by: tuple[str, ...] = ()

    def at(self, spark: SparkSession, output: str) -> "Table":
        """Open the table in a job's output folder. The table does not have to exist yet."""
        return Table(spark, f"{output.rstrip('/')}/{self.name}", self)


class Table:
    """A table defined by a `TableSpec` and stored at a given path."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.path = path
        self._spark = spark
        self._spec = spec
        self._schema = StructType.fromDDL(spec.schema)
        self._known_parts: list[_Part] | None = None

    @contextmanager
    def as_only_writer(self) -> Iterator[None]:
        """Cache the folder listing within a block, so that write cost doesn't grow with the table's history.

        Within the block, only the idempotency tokens of recent writes are recognized.
        """
        is_outermost = self._known_parts is None
        self._known_parts = self._parts()
        try:
            yield
        finally:
            if is_outermost:
                self._known_parts = None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._next_number() > 0

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return the table's rows.

        `predicate` is applied before merging, so that Parquet statistics can be used to skip old parts.
        It must not filter out a row that would replace or be aggregated with a row that it keeps.
        """
        return self._merged(list(self._live_parts()), predicate)

    def rows_of(self, token: str) -> DataFrame:
        """Return only the rows written with `token`. Call before the next write, which may compact them."""
        return self._merged(
            [part for part in self._live_parts() if part.token == token]
        )

    def append(self, rows: DataFrame, token: str = "") -> None:
        """Append `rows` as a new part. Skip the write if the optional idempotency `token` is already committed."""
        with self.as_only_writer():
            if self.was_written(token):
                return
            self._compact()
            write_no = self._next_number()
            self._write(rows, write_no, write_no, token)

    def replace(self, rows: DataFrame, token: str = "") -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself. See `append` for `token`."""
        if not self.was_written(token):
            self._write(rows, 0, self._next_number(), token)

    def superseded_paths(self) -> list[str]:
        """List the paths of parts that new readers no longer need, for a retention policy to remove."""
        live_parts = set(self._live_parts())
        latest_write_no = max((part.last for part in live_parts), default=-1)
        return [
            part.path
            for part in self._listed_parts()
            if part not in live_parts and part.last < latest_write_no
        ]

    def was_written(self, token: str) -> bool:
        """Return whether a write with `token` has been committed."""
        if not re.fullmatch(_TOKEN_PATTERN, token):
            raise ValueError(
                f"A token holds only letters, digits and hyphens: {token!r}"
            )
        return bool(token) and any(
            part.token == token and self._is_complete(part) for part in self._parts()
        )

    def _next_number(self) -> int:
        latest_part = next(self._live_parts(), None)
        return 0 if latest_part is None else latest_part.last + 1

    def _compact(self) -> None:
        """Run tiered compaction: merge the latest parts while enough of them span the same number of writes.

        After n writes, a reader merges O(log n) parts and a row has been rewritten O(log n) times.
        Without a merge strategy, compaction only reduces the file count, so large parts are skipped.
        """
        while True:
            candidates = list(islice(self._live_parts(), _PARTS_PER_COMPACTION))
            if (
                len(candidates) < _PARTS_PER_COMPACTION
                or len({part.last - part.first for part in candidates}) > 1
            ):
                return
            part_sizes = (total_bytes(self._spark, part.path) for part in candidates)
            if self._spec.merge is None and any(
                size > _LARGE_PART_BYTES for size in part_sizes
            ):
                return
            self._write(
                self._merged(candidates),
                candidates[-1].first,
                candidates[0].last,
                candidates[0].token,
            )

    def _write(
        self, rows: DataFrame, first_write_no: int, last_write_no: int, token: str
    ) -> None:
        path = f"{self.path}/{first_write_no:010d}-{last_write_no:010d}_{token}_{uuid.uuid4().hex}"
        cast_exprs = [
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self._schema
        ]
        writer = rows.selectExpr(
            *cast_exprs, f"{last_write_no}L AS {WRITE_NO_COLUMN}"
        ).write.partitionBy(*self._spec.partition_by)
        with session_conf(rows.sparkSession, TIMESTAMP_PUSHDOWN_CONF):
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).parquet(path)
        if self._known_parts is not None:
            self._known_parts.append(_Part(first_write_no, last_write_no, token, path))
            recent_parts = (
                part
                for part in self._known_parts
                if part.last > last_write_no - _PARTS_PER_COMPACTION
            )
            self._known_parts = list({*self._live_parts(), *recent_parts})

    def _merged(
        self, parts: Sequence[_Part], predicate: Column | None = None
    ) -> DataFrame:
        reader = self._spark.read.schema(
            f"{self._spec.schema}, {WRITE_NO_COLUMN} BIGINT"
        )
        if self._spec.partition_by and parts:
            # Spark's partition discovery supports only one root path at a time.
            rows = reduce(
                DataFrame.union, (reader.parquet(part.path) for part in parts)
            )
        else:
            rows = reader.parquet(*(part.path for part in parts))
        if predicate is not None:
            rows = rows.filter(predicate)
        if self._spec.merge is not None and len(parts) > 1:
            rows = self._spec.merge(rows)
        return rows.select(*self._schema.names)

    def _live_parts(self) -> Iterator[_Part]:
        """Yield the committed parts that have not been superseded, newest first."""
        min_covered_write_no = math.inf
        for part in sorted(
            self._parts(), key=lambda part: (-part.last, part.first, part.path)
        ):
            if part.last < min_covered_write_no and self._is_complete(part):
                min_covered_write_no = part.first
                yield part

    def _parts(self) -> list[_Part]:
        return self._listed_parts() if self._known_parts is None else self._known_parts

    def _listed_parts(self) -> list[_Part]:
        matches = map(_PART_NAME_PATTERN.fullmatch, list_names(self._spark, self.path))
        return [
            _Part(int(m[1]), int(m[2]), m[3], f"{self.path}/{m[0]}")
            for m in matches
            if m
        ]

    def _is_complete(self, part: _Part) -> bool:
        return is_file(self._spark, f"{part.path}/_SUCCESS")
