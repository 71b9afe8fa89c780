"""Byte-level BPE encoding and decoding, without a shuffle.

Each row's token ids are packed into one binary value of little-endian unsigned 32-bit integers, the
layout that training jobs memory-map: `numpy.frombuffer(token_ids, "<u4")`.
"""

import base64
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from tallystream.llm.expressions import quoted, sanitize_text
from tallystream.llm.tasks import (
    WorkerSingleton,
    flatten_bytes,
    iter_with_memory_release,
    iter_slices,
)
from tallystream.llm.transducers import MergeTransducer, Utf8StreamDecoder
from tallystream.llm.word_cache import ID_TYPE, WordCache

# Pre-tokenization pattern: contractions, words, numbers, symbols and whitespace. Merges never cross matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_IDS_PER_CHUNK = 4096
# Use a large cache, because each miss runs the word through the transducer byte by byte.
_CACHE_BYTES = 64 * 1024 * 1024


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read a `.tiktoken` file. Each line holds a base64 token and its rank, which is also its id."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} lacks a token for some single byte, so it can't encode every text."
        )
    return ranks


class BytePairCodec:
    """BPE encoder and decoder backed by a ranks file, which only needs to exist on the driver.

    Each method preserves all rows, including duplicates, and overwrites existing columns that have
    an output column's name. Nulls are treated as empty, texts are never truncated, and special
    tokens are encoded as ordinary text. Empty input returns an empty DataFrame.
    """

    def __init__(self, spark: SparkSession, ranks_file: Path | str):
        self._coder = WorkerSingleton(spark, _Coder, read_ranks(ranks_file))

    def encode(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Tokenize the text into a `token_ids` column."""
        return docs.withColumn(
            "token_ids", self._apply(_Coder.encode, "binary", sanitize_text(text))
        )

    def decode(self, df: DataFrame, token_ids: str = "token_ids") -> DataFrame:
        """Add a `decoded` column. Unknown or truncated ids and invalid UTF-8 decode to U+FFFD."""
        ids = coalesce(col(quoted(token_ids)), lit(b""))
        return df.withColumn("decoded", self._apply(_Coder.decode, "string", ids))

    def round_trip(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Encode to `token_ids` and decode back to `decoded` in a single Python UDF."""
        result = self._apply(
            _Coder.round_trip, "token_ids binary, decoded string", sanitize_text(text)
        )
        fields = {name: col("decoded")[name] for name in ("token_ids", "decoded")}
        return docs.withColumn("decoded", result).withColumns(fields)

    def _apply(self, method: Callable, return_type: str, column: Column) -> Column:
        coder = self._coder

        def bpe_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for values in iter_with_memory_release(batches):
                for row_slice in iter_slices(values):
                    yield method(coder.get(), values[row_slice])

        return arrow_udf(bpe_udf, return_type)(column)


class _Coder:
    def __init__(self, ranks: dict[bytes, int]):
        transducer = MergeTransducer(ranks)
        pattern = regex.compile(SPLIT_PATTERN)

        def encode_words(words: list[str]) -> list[list[int]]:
            return [
                [
                    id_
                    for piece in pattern.findall(word)
                    for id_ in transducer.encode(piece.encode())
                ]
                for word in words
            ]

        self._words = WordCache(encode_words, _CACHE_BYTES)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._unknown_id = max(id_to_token) + 1
        self._tokens = pa.array(
            [id_to_token.get(id_, "�".encode()) for id_ in range(self._unknown_id + 1)],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._words.encode(texts).cast(pa.binary())

    def decode(self, token_ids: pa.Array) -> pa.Array:
        return pa.array(
            ["".join(self._stream(packed_ids)) for packed_ids in token_ids.to_pylist()],
            pa.string(),
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        token_ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [token_ids, self.decode(token_ids)], ["token_ids", "decoded"]
        )

    def _stream(self, packed_ids: bytes) -> Iterator[str]:
        num_ids, trailing_bytes = divmod(len(packed_ids), ID_TYPE.itemsize)
        ids = np.minimum(np.frombuffer(packed_ids, ID_TYPE, num_ids), self._unknown_id)
        decoder = Utf8StreamDecoder()
        for start in range(0, num_ids, _IDS_PER_CHUNK):
            data, _ = flatten_bytes(
                self._tokens.take(ids[start : start + _IDS_PER_CHUNK])
            )
            yield decoder.feed(data.tobytes())
        yield decoder.finish()
        if trailing_bytes:
            yield "�"
