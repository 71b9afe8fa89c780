import random

import pyarrow as pa
import pytest

from tallystream.llm.tasks import iter_with_memory_release
from tallystream.llm.word_cache import WordCache, encode_whole
from tests.llm.corpus import prose


def code_points(words: list[str]) -> list[list[int]]:
    return [list(map(ord, word)) for word in words]


@pytest.mark.parametrize("max_bytes", [0, 500, 10**6])
def test_cache_size_does_not_affect_results(max_bytes):
    rng = random.Random(0)
    cache = WordCache(code_points, max_bytes)
    for _ in range(20):
        texts = pa.array([prose(rng, 40, "abé"), "", prose(rng, 3)])
        assert cache.encode(texts) == encode_whole(code_points, texts)


def test_full_cache_evicts_rare_words_and_keeps_frequent_words():
    cache_misses = []

    def encode_and_record(words: list[str]) -> list[list[int]]:
        cache_misses.extend(words)
        return code_points(words)

    rng = random.Random(0)
    cache = WordCache(encode_and_record, max_bytes=2000)
    for text in ["rare", *(f"frequent {prose(rng, 10)}" for _ in range(50)), "rare"]:
        cache.encode(pa.array([text]))
    assert (cache_misses.count("frequent"), cache_misses.count("rare")) == (1, 2)


def test_iter_with_memory_release_yields_all_batches_and_restores_allocator():
    original_allocator = pa.default_memory_pool().backend_name
    assert list(iter_with_memory_release(range(3))) == [0, 1, 2]
    assert pa.default_memory_pool().backend_name == original_allocator
