"""Word-level tokenization with a cache, so that a task encodes each distinct word only once."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallystream.llm.tasks import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    iter_slices,
)

# Token IDs are packed into a single binary value as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

EncodeEach = Callable[[list[str]], list[list[int]]]

_CACHE_BYTES = 16 * 1024 * 1024

_OTHER, _SPACE, _UNSURE, _LETTER, _STOP = range(5)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE
# Bytes that may start a non-ASCII UTF-8 whitespace character or a special token.
_BYTE_CLASSES[[0xC2, 0xE1, 0xE2, 0xE3, *b"<["]] = _UNSURE
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(b'.,;:!?")#$%&*')] = _STOP


def encode_whole(encode_each: EncodeEach, texts: pa.Array) -> pa.Array:
    """Tokenize each text in full and return its packed token IDs."""
    chunks = [pa.array([], pa.large_binary())]
    for batch_slice in iter_slices(texts):
        ids = pa.array(
            encode_each(texts[batch_slice].cast(pa.large_string()).to_pylist()),
            pa.large_list(pa.uint32()),
        )
        data = ids.flatten().to_numpy().astype(ID_TYPE).view(np.uint8)
        chunks.append(
            unflatten_bytes(
                data,
                lengths_to_offsets(ids.value_lengths().to_numpy()) * ID_TYPE.itemsize,
            )
        )
    return pa.concat_arrays(chunks)


class WordCache:
    """Cached equivalent of `encode_whole` for tokenizers whose tokens never cross word boundaries.

    A word starts at the last character of a whitespace run, or at punctuation or a symbol after an ASCII letter.
    When the cache is full, the least frequently used words are evicted. Eviction does not affect the output.
    """

    def __init__(self, encode_each: EncodeEach, max_bytes: int = _CACHE_BYTES):
        self._encode_each = encode_each
        self._max_bytes = max_bytes
        self._words = self._ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token IDs of each text. `texts` must not contain nulls."""
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _word_offsets(data, text_offsets)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return unflatten_bytes(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._max_bytes
        ):
            self._forget_rarer_half()
        # Hashing the few requested words and scanning the cache is faster than hashing the cache.
        matches = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        is_miss = cache_indices < 0
        new_words = words.filter(is_miss)
        cache_indices[is_miss] = len(self._words) + np.arange(len(new_words))
        self._ids = pa.concat_arrays(
            [self._ids, encode_whole(self._encode_each, new_words)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._uses = np.pad(self._uses, (0, len(new_words)))
        self._uses[cache_indices] += 1
        return self._ids.take(cache_indices)

    def _forget_rarer_half(self) -> None:
        retained_indices = np.argsort(self._uses, kind="stable")[
            (len(self._uses) + 1) // 2 :
        ]
        self._words, self._ids = self._words.take(retained_indices), self._ids.take(
            retained_indices
        )
        # Decay the access counts so that formerly frequent words can eventually be evicted.
        self._uses = (self._uses[retained_indices] + 1) // 2


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    classes = _BYTE_CLASSES[data]
    left, right = classes[:-1], classes[1:]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = (left == _SPACE) & (right != _SPACE) & (right != _UNSURE)
    # Ignore the lookahead from each text's last byte, since it reads into the next text.
    is_start[text_offsets - 1] = False
    is_start[1:-1] |= (left == _LETTER) & (right == _STOP)
    is_start[text_offsets] = True
    return np.flatnonzero(is_start)
