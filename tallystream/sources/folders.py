"""Read directories of raw files into DataFrames that match the corresponding table schemas.

Spark's file sources skip empty files and names that start with a dot or an underscore. Both are
valid input here: `_audit` may be a topic, and an empty checkpoint is corrupt whereas a missing one
means starting from scratch. Tasks therefore list and open the files directly, skipping only Hadoop
writer artifacts: `_SUCCESS`, `_temporary` and `.<name>.crc`.
"""

import codecs
import io
import math
import re
import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, substring_index

from tallystream.filesystem import exists, qualify_path
from tallystream.functions.text import decode_utf8
from tallystream.scratch import materialize

# Pickle this module by value so that the package only needs to be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WRITER_ARTIFACT_PATTERN = re.compile(r"_SUCCESS|_temporary|\..*\.crc", re.DOTALL)
# File extensions that Arrow decompresses automatically on read.
_COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|gz|lz4|zst)\z"
_BYTES_PER_TASK = 128 * 1024 * 1024
_BYTES_PER_BATCH = 4 * 1024 * 1024
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPENING_BYTES = 16 * 1024
_ENTRIES_PER_BATCH = 10_000

_ENTRY_SCHEMA = "path STRING, is_folder BOOLEAN, is_hidden BOOLEAN, size BIGINT, modified_at TIMESTAMP"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "is_hidden": pa.bool_(),
        "size": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory as one `line` per row.

    Large uncompressed files are split across tasks, including files that Spark treats as hidden.
    """
    ranges_df = _split_into_byte_ranges(_list_files(spark, path).filter("is_hidden"))
    hidden_lines_df = _repartition_by_size(
        ranges_df, "path", "start", "size"
    ).mapInArrow(_read_line_batches, "line STRING")
    return hidden_lines_df.union(spark.read.text(path, recursiveFileLookup=True))


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory as `text_files`, one row per file, for jobs that need line numbers."""
    return _read_files(_list_files(spark, path)).select(
        col("path").alias("file_path"),
        decode_utf8(col("content")).alias("file_text"),
        "modified_at",
    )


def read_offset_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder holding `checkpoints/` and `markers/` as `offset_files`."""
    files_df = read_text_folder(spark, path)
    return files_df.withColumn("file_path", _path_tail(col("file_path"), 2))


def read_store_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory with a binary and a `.txt` file per key as `store_files`; raise on Parquet part files."""
    files_df = _list_files(spark, path)
    if not files_df.filter(col("path").rlike(r"/part-[^/]*\.parquet\z")).isEmpty():
        raise ValueError(f"{path} holds Parquet tables, not the files of a store.")
    return _read_files(files_df).select(
        _path_tail(col("path"), 1).alias("file_name"),
        col("content").alias("file_bytes"),
        "modified_at",
    )


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path (not percent-encoded) to an Arrow filesystem and a path within it."""
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _list_files(spark: SparkSession, root: str) -> DataFrame:
    """List files recursively, breadth-first, without collecting the paths to the driver."""
    if not exists(spark, root):
        raise FileNotFoundError(root)
    dirs_df = spark.range(0, 1, 1, 1).select(
        lit(qualify_path(spark, root)).alias("path"), lit(False).alias("is_hidden")
    )
    entries_df = level_df = materialize(
        dirs_df.mapInArrow(_list_entry_batches, _ENTRY_SCHEMA)
    )
    while not (dirs_df := level_df.filter("is_folder")).isEmpty():
        level_df = materialize(
            dirs_df.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
                _list_entry_batches, _ENTRY_SCHEMA
            )
        )
        entries_df = entries_df.union(level_df)
    return entries_df.filter("NOT is_folder")


def _split_into_byte_ranges(files_df: DataFrame) -> DataFrame:
    """Split files into (path, start, size) byte ranges. Compressed files are not splittable and get a null start."""
    starts_expr = f"if(path RLIKE r'{_COMPRESSED_SUFFIX_PATTERN}', NULL, sequence(0L, greatest(size - 1, 0), {_BYTES_PER_TASK}L))"
    ranges_df = files_df.selectExpr(
        "path", "size", f"explode_outer({starts_expr}) AS start"
    )
    return ranges_df.withColumn(
        "size", expr(f"if(start IS NULL, size, least(size - start, {_BYTES_PER_TASK}))")
    )


def _repartition_by_size(files_df: DataFrame, *columns: str) -> DataFrame:
    row_count, total_cost_bytes = files_df.selectExpr(
        "count(*)", f"coalesce(sum(size + {_OPENING_BYTES}), 0)"
    ).first()
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return files_df.select(*columns).repartition(
        max(
            1,
            min(row_count, parallelism),
            math.ceil(total_cost_bytes / _BYTES_PER_TASK),
        )
    )


def _read_files(files_df: DataFrame) -> DataFrame:
    repartitioned_df = _repartition_by_size(files_df, "path", "modified_at")
    return repartitioned_df.mapInArrow(
        _read_content_batches, "path STRING, modified_at TIMESTAMP, content BINARY"
    )


def _list_entry_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for parent in (row for batch in batches for row in batch.to_pylist()):
        filesystem, fs_path = resolve_filesystem(parent["path"])
        parent_info = filesystem.get_file_info(fs_path)
        entries = (
            [parent_info]
            if parent_info.is_file
            else filesystem.get_file_info(fs.FileSelector(fs_path))
        )
        for start in range(0, len(entries), _ENTRIES_PER_BATCH):
            rows = [
                {
                    "path": (
                        parent["path"]
                        if parent_info.is_file
                        else f"{parent['path'].rstrip('/')}/{entry.base_name}"
                    ),
                    "is_folder": not entry.is_file,
                    "is_hidden": parent["is_hidden"] or _is_hidden_from_spark(entry),
                    "size": entry.size,
                    "modified_at": entry.mtime,
                }
                for entry in entries[start : start + _ENTRIES_PER_BATCH]
                if not _WRITER_ARTIFACT_PATTERN.fullmatch(entry.base_name)
            ]
            yield pa.RecordBatch.from_pylist(rows, _ENTRY_ARROW_SCHEMA)


def _is_hidden_from_spark(entry: fs.FileInfo) -> bool:
    name = entry.base_name
    if not entry.is_file and name.startswith(("_metadata", "_common_metadata")):
        return False
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )


def _read_content_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, size = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), 1):
            filesystem, fs_path = resolve_filesystem(path)
            with filesystem.open_input_stream(fs_path, compression=None) as file:
                contents.append(file.read())
            size += len(contents[-1])
            if size >= _BYTES_PER_BATCH or end == len(batch):
                yield batch[end - len(contents) : end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, size = [], 0


def _read_line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        for lines in (
            _stream_lines(byte_range["path"])
            if byte_range["start"] is None
            else _read_lines_in_range(**byte_range)
        ):
            yield pa.record_batch({"line": pa.array(lines, pa.string())})


def _stream_lines(path: str) -> Iterator[list[str]]:
    filesystem, fs_path = resolve_filesystem(path)
    with io.TextIOWrapper(
        filesystem.open_input_stream(fs_path), "utf-8-sig", "replace"
    ) as file:
        while lines := file.readlines(_BYTES_PER_BATCH):
            yield [line.removesuffix("\n") for line in lines]


def _read_lines_in_range(path: str, start: int, size: int) -> Iterator[list[str]]:
    """Read a byte range's lines, aligning both ends to the next line boundary so each line is read exactly once."""
    filesystem, fs_path = resolve_filesystem(path)
    with filesystem.open_input_file(fs_path) as file:
        position, range_end = (
            _find_next_line_offset(file, start) if start else 0
        ), _find_next_line_offset(file, start + size)
        while position < range_end:
            block_end = (
                _find_next_line_offset(file, position + _BYTES_PER_BATCH)
                if position + _BYTES_PER_BATCH < range_end
                else range_end
            )
            block = file.read_at(block_end - position, position).removeprefix(
                b"" if position else codecs.BOM_UTF8
            )
            yield [line.decode("utf-8", "replace") for line in block.splitlines()]
            position = block_end


def _find_next_line_offset(file: pa.NativeFile, position: int) -> int:
    """Return the offset after the first line terminator at or after `position`, or the file size if there is none."""
    for offset in range(position, file.size(), _OPENING_BYTES):
        # Read one extra byte to detect a CRLF that spans two blocks.
        match = re.search(rb"\r\n?|\n", file.read_at(_OPENING_BYTES + 1, offset))
        if match and match.start() < _OPENING_BYTES:
            return offset + match.end()
    return file.size()


def _path_tail(path: Column, num_segments: int) -> Column:
    return substring_index(path, "/", -num_segments)
