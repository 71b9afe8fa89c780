"""Reads WARC archives in byte ranges, so a large archive can be split across many tasks."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallystream.llm.tasks import to_record_batch, rows_of
from tallystream.llm.warc.files import resolve_filesystem
from tallystream.llm.warc.members import Archive, Record, parse_fields

DAMAGED = "damaged"

_COLUMNS = (
    "path STRING, offset BIGINT, length BIGINT, record_type STRING, "
    "headers MAP<STRING, STRING>, http_headers MAP<STRING, STRING>, payload BINARY"
)
_FIELDS = pa.map_(pa.string(), pa.string())
_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "headers": _FIELDS,
        "http_headers": _FIELDS,
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 4 * 1024 * 1024
_HEADER_BYTES = 1024


def read_warc(
    spark: SparkSession, path: str, *, split_bytes: int = 64 * 1024 * 1024
) -> DataFrame:
    """Read the `.warc.gz` files at `path` as (path, offset, length, record_type, headers, http_headers, payload).

    Each task scans its range for the gzip magic bytes, validates each candidate by decoding it, and reads
    the records that start in the range, even if they end beyond it. `split_bytes` does not affect the result.

    `offset` and `length` locate the gzip member. Header names are lowercased. For non-HTTP records the
    whole block is the payload, and HTTP bodies are returned as stored. Each corrupt byte range
    produces one row of type 'damaged'. Empty files and directories produce no rows.
    """
    if split_bytes < 1:
        raise ValueError("A range holds at least one byte.")
    # binaryFile is only used to list files; it doesn't open them unless the content column is selected.
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    range_starts = files.filter("length > 0").selectExpr(
        "path", "length", f"explode(sequence(0, length - 1, {split_bytes})) AS start"
    )
    ranges = range_starts.selectExpr(
        "path", "start", f"least(start + {split_bytes}, length) AS end"
    )
    n_ranges, total_bytes = ranges.selectExpr(
        "count(*)", "coalesce(sum(end - start), 0)"
    ).first()
    n_partitions = max(
        1,
        min(n_ranges, spark.sparkContext.defaultParallelism),
        math.ceil(total_bytes / max(split_bytes, _BATCH_BYTES)),
    )
    return ranges.repartition(n_partitions).mapInArrow(_read_ranges, _COLUMNS)


def _read_ranges(ranges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, start, end in rows_of(ranges):
        filesystem, fs_path = resolve_filesystem(path)
        with filesystem.open_input_file(fs_path) as file:
            for member in Archive(file).members(start, end):
                for record in member.records or [None]:
                    rows.append(
                        (
                            path,
                            member.start,
                            member.end - member.start,
                            *_extract_record_fields(record),
                        )
                    )
                    buffered_bytes += _HEADER_BYTES + len(rows[-1][-1] or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield to_record_batch(rows, _SCHEMA)
                        rows, buffered_bytes = [], 0
    if rows:
        yield to_record_batch(rows, _SCHEMA)


def _extract_record_fields(record: Record | None) -> tuple:
    if record is None:
        return DAMAGED, None, None, None
    http_fields, payload = None, record.block
    if record.fields.get("content-type", "").startswith("application/http"):
        header, _, payload = record.block.partition(b"\r\n\r\n")
        http_fields = parse_fields(header)
    return record.fields.get("warc-type"), record.fields, http_fields, payload
