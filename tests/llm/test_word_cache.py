"""Tests for the word cache, which may evict entries but must never return an incorrect value."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from nearpass.llm.word_cache import WordCache


def to_binary_array(strings) -> pa.LargeBinaryArray:
    return pa.array(list(strings), pa.large_binary())


def value_of(word: bytes) -> bytes:
    return word[::-1] * (len(word) % 3)


def populate_cache(cache: WordCache, words: list[bytes]) -> None:
    cache.put(to_binary_array(words), to_binary_array(map(value_of, words)))


@settings(deadline=None, database=None)
@given(st.integers(1, 12), st.lists(st.lists(st.binary(max_size=50), unique=True)))
def test_full_cache_returns_correct_value_or_none(max_words, batches):
    cache, seen = WordCache(max_words), []
    for words in batches:
        populate_cache(cache, words)
        seen += words
        assert all(
            value in (None, value_of(word))
            for word, value in zip(seen, cache.get(to_binary_array(seen)).to_pylist())
        )
        assert len(cache) <= max_words


def test_eviction_retains_early_entries_and_admits_new_ones():
    cache = WordCache(10_000)
    batches = [[b"%d-%d" % (batch, n) for n in range(500)] for batch in range(100)]
    for words in batches:
        populate_cache(cache, words)
    populate_cache(cache, batches[-1])
    assert cache.get(to_binary_array(batches[0])).null_count < 25
    assert cache.get(to_binary_array(batches[-1])).null_count < 200
    assert cache.get(to_binary_array(batches[50])).null_count == 500


def test_oversized_word_is_not_cached():
    cache = WordCache(10)
    populate_cache(cache, [b"x" * 1_000])
    assert cache.get(to_binary_array([b"x" * 1_000])).to_pylist() == [None]
