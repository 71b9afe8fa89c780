"""Shared utilities for the operators' Python tasks: per-worker state and size-bounded slicing of Arrow text arrays."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle task code by value so the package only needs to be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

_SLICE_BYTES = 2 * 1024 * 1024
_SLICE_ROWS = 4096


class WorkerSingleton:
    """An object built from `source` once per Python worker and reused across tasks.

    The source is broadcast, so its size must not depend on the data.
    """

    def __init__(self, spark: SparkSession, build: Callable[[Any], Any], source: Any):
        self._build = build
        self._slot = spark.sparkContext.broadcast({"source": source})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]


def iter_with_memory_release(batches: Iterable) -> Iterator:
    """Yield a task's batches, releasing unused memory to the OS before and after each one.

    Python workers outlive their tasks. Without this, each would retain the peak memory of both the
    Arrow and libc allocators, on top of the executor heap, even during stages that don't use Python.
    """
    previous_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        for batch in batches:
            _release_memory(previous_pool)
            yield batch
    finally:
        pa.set_memory_pool(previous_pool)
        _release_memory(previous_pool)


def iter_slices(
    values: pa.Array, max_bytes: int = _SLICE_BYTES, max_rows: int = _SLICE_ROWS
) -> Iterator[slice]:
    """Yield slices of a string or binary array within the byte and row limits. An oversized value gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View a string or binary array as a contiguous byte buffer and value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View a byte buffer and offsets as a binary array; the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting them in small chunks."""
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 512).columns)
            )


def to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert a non-empty list of tuples to an Arrow record batch."""
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)],
        schema=schema,
    )


def to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert an iterator of small tuples to Arrow record batches."""
    while chunk := list(islice(rows, _SLICE_ROWS)):
        yield to_record_batch(chunk, schema)


def _release_memory(pool: pa.MemoryPool) -> None:
    pool.release_unused()
    # malloc_trim is only available in glibc.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
