"""Word shingle sets, their MinHash signatures, and task-local similarity checks for both."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallystream.llm.group_links import IsLinked
from tallystream.llm.tasks import (
    to_record_batch,
    iter_with_memory_release,
    lengths_to_offsets,
    iter_slices,
)

SKETCH_COLUMNS = "id BIGINT, n_shingles BIGINT, digest BINARY, signature BINARY, buckets ARRAY<BIGINT>"

_SKETCH_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "signature": pa.binary(),
        "buckets": pa.list_(pa.int64()),
    }
)
# An odd number close to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BLOCK = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection."""

    shingle_words: int = 5

    min_percent: int = 80
    """Minimum Jaccard similarity, in percent, for two shingle sets to be linked."""

    hashes: int = 192

    miss_chance: float = 1e-6
    """Maximum false negative rate for a pair exactly at the threshold, applied separately to banding and the signature check."""

    def __post_init__(self):
        if self.shingle_words < 1 or self.hashes < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                f"Words and hashes must be positive, and the percentage from 1 to 100: {self}"
            )

    @property
    def band_rows(self) -> int:
        """The largest number of rows per LSH band that `miss_chance` allows, which minimises false positives."""
        similarity = self.min_percent / 100
        miss_rates = {
            rows: (1 - similarity**rows) ** (self.hashes // rows)
            for rows in range(1, self.hashes + 1)
        }
        return max(
            (
                rows
                for rows, miss_rate in miss_rates.items()
                if miss_rate <= self.miss_chance
            ),
            default=1,
        )

    @property
    def min_agreement(self) -> int:
        """The largest number of matching MinHash values that can be required without exceeding `miss_chance`."""
        similarity = self.min_percent / 100
        n_hashes = self.hashes
        binomial_pmf = (
            math.comb(n_hashes, k) * similarity**k * (1 - similarity) ** (n_hashes - k)
            for k in range(n_hashes + 1)
        )
        return sum(
            cumulative_prob <= self.miss_chance
            for cumulative_prob in accumulate(binomial_pmf)
        )

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map (id, text) batches to SKETCH_COLUMNS. Signatures keep the low byte of each MinHash value."""
        multipliers, increments, band_multipliers = np.random.default_rng(0).integers(
            2**64, size=(3, self.hashes), dtype=np.uint64
        )
        band_rows = self.band_rows
        n_banded_hashes = self.hashes - self.hashes % band_rows

        def compute_sketch(shingles: np.ndarray) -> tuple:
            minhashes = _compute_minhash(shingles, multipliers, increments)
            buckets = (
                (minhashes * band_multipliers)[:n_banded_hashes]
                .reshape(-1, band_rows)
                .sum(axis=1)
                .view(np.int64)
            )
            return (
                len(shingles),
                xxhash.xxh3_128_digest(shingles),
                minhashes.astype(np.uint8).tobytes(),
                buckets,
            )

        for batch in iter_with_memory_release(batches):
            for row_slice in iter_slices(batch["text"]):
                ids, texts = batch[row_slice].columns
                docs = zip(ids.to_pylist(), shingle_sets(texts, self.shingle_words))
                yield to_record_batch(
                    [(id_, *compute_sketch(shingles)) for id_, shingles in docs],
                    _SKETCH_SCHEMA,
                )

    def compare_texts(self, texts: Sequence[str]) -> IsLinked:
        """Return an exact Jaccard similarity predicate, using bitsets of the shingles found in more than one text."""
        sets = list(
            shingle_sets(pa.array(texts, pa.large_string()), self.shingle_words)
        )
        sizes = np.array([len(shingles) for shingles in sets])
        _, shingle_ids, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = (counts > 1)[shingle_ids]
        bit_positions = np.cumsum(counts > 1)[shingle_ids[is_shared]]
        bitsets = np.zeros(
            (len(sets), bit_positions.max(initial=0) // 64 + 1), np.uint64
        )
        bitset_indices = (
            np.repeat(np.arange(len(sets)), sizes)[is_shared],
            bit_positions // 64,
        )
        np.bitwise_or.at(
            bitsets,
            bitset_indices,
            np.uint64(1) << (bit_positions % 64).astype(np.uint64),
        )

        def is_linked(index: int, candidates: np.ndarray) -> np.ndarray:
            n_shared = np.bitwise_count(bitsets[candidates] & bitsets[index]).sum(
                axis=1, dtype=np.int64
            )
            return (n_shared > 0) & (
                100 * n_shared
                >= self.min_percent * (sizes[candidates] + sizes[index] - n_shared)
            )

        return is_linked


def compare_signatures(min_agreement: int, signatures: Sequence[bytes]) -> IsLinked:
    """Return a predicate that links signatures with at least `min_agreement` matching MinHash values."""
    minhashes = np.frombuffer(b"".join(signatures), np.uint8).reshape(
        len(signatures), -1
    )
    return (
        lambda index, candidates: (minhashes[candidates] == minhashes[index]).sum(
            axis=1, dtype=np.int32
        )
        >= min_agreement
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles, as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A non-blank text with fewer than
    `shingle_words` words produces a single shingle.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    hashes = vocab_hashes[words.indices.to_numpy()]
    empty_hash = np.uint64(xxhash.xxh3_64_intdigest(b""))
    for start, stop in pairwise(
        lengths_to_offsets(word_lists.value_lengths().to_numpy())
    ):
        word_hashes = hashes[start:stop][hashes[start:stop] != empty_hash]
        width = max(min(shingle_words, len(word_hashes)), 1)
        shingles = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for offset in range(width):
            shingles = (
                shingles + word_hashes[offset : offset + len(shingles)]
            ) * _HASH_MULTIPLIER
            shingles ^= shingles >> 32
        shingles.sort()
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def _compute_minhash(
    shingles: np.ndarray, multipliers: np.ndarray, increments: np.ndarray
) -> np.ndarray:
    """Return the minimum of each multiply-add-shift hash, a strongly universal family on 32-bit keys."""
    keys = shingles >> 32
    minhashes = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(keys), _SHINGLES_PER_BLOCK):
        hashes = keys[start : start + _SHINGLES_PER_BLOCK, None] * multipliers
        hashes += increments
        np.minimum(minhashes, hashes.min(axis=0), out=minhashes)
    return minhashes >> 32
