"""Tests for vectorized word splitting against a regex reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from nearpass.llm.arrays import slice_by_size
from nearpass.llm.words import PhraseHashes, Words
from tests.llm.corpus import words_of

_TEXTS = st.lists(
    st.none() | st.text("ab \t\n\x0b\x00é ", max_size=60) | st.text("ab", min_size=30),
    max_size=6,
)


@settings(deadline=None, database=None)
@given(_TEXTS)
def test_word_splitting_and_hashing(texts):
    words = Words(pa.array(["sliced away", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert words.single_spaced()[0] == b"".join(word + b" " for word in expected)
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_phrase_hash_is_position_independent():
    bigram_hashes = (
        PhraseHashes(Words(pa.array(["a b c a b", "b a"])).hashes())
        .of_length(2)
        .tolist()
    )
    assert [bigram_hashes.index(value) for value in bigram_hashes] == [0, 1, 2, 0, 4, 5]


def test_slices_cover_input_and_isolate_oversized_item():
    assert list(slice_by_size(np.array([2, 3, 9, 1, 4, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
