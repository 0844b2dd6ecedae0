"""Split texts into passages so that identical word windows share the same anchor.

A window's anchor is its minimizer, the smallest hash of its n-grams (Roberts et al., "Reducing Storage Requirements
for Biological Sequence Comparison", 2004). It depends only on the window's content. Adjacent windows usually
share an anchor, and the words covered by such a run of windows form a passage.
"""

from dataclasses import dataclass

import numpy as np
import xxhash

from nearpass.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    run_starts,
    mix64,
)
from nearpass.llm.words import PhraseHashes, Words


@dataclass(frozen=True)
class Passages:
    """Parallel arrays with one entry per passage. ``sightings`` counts occurrences of the anchor n-gram in each."""

    text: np.ndarray
    first_word: np.ndarray
    n_words: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray
    sightings: np.ndarray


def cut_passages(
    words: Words, window: int, anchor_words: int, crowded: np.ndarray
) -> Passages:
    """Assign every window to exactly one passage.

    ``crowded`` is a sorted array of hot anchors. A window with a hot anchor becomes its own passage, anchored by
    the hash of all its words. This avoids skew from n-grams shared by many different passages.
    """
    word_hashes = words.hashes()
    phrase_hashes = PhraseHashes(word_hashes)
    ngram_hashes = mix64(phrase_hashes.of_length(anchor_words))
    ngrams_per_window = window - anchor_words + 1
    n_windows = np.maximum(words.counts - window + 1, 0)
    window_starts = concat_ranges(words.bounds[:-1], n_windows)
    window_text_ids = sizes_to_segment_ids(n_windows)
    minimizers = _sliding_minimum(ngram_hashes, ngrams_per_window)[window_starts]

    run_offsets = np.union1d(run_starts(minimizers), run_starts(window_text_ids))
    run_sizes = np.diff(run_offsets, append=len(window_starts))
    anchors = mix64(minimizers[run_offsets]).view(np.int64)
    is_hot_run = np.searchsorted(crowded, anchors, "right") > np.searchsorted(
        crowded, anchors
    )
    # A run can only exceed ngrams_per_window windows in periodic text; such runs are split.
    max_windows = np.where(is_hot_run, 1, ngrams_per_window)
    n_passages = -(-run_sizes // max_windows)
    run_ids = sizes_to_segment_ids(n_passages)
    offsets_in_run = (
        concat_ranges(np.zeros_like(n_passages), n_passages) * max_windows[run_ids]
    )
    passage_starts = window_starts[run_offsets[run_ids]] + offsets_in_run
    n_words = (
        np.minimum(run_sizes[run_ids] - offsets_in_run, max_windows[run_ids])
        + window
        - 1
    )

    hash_bytes = word_hashes.tobytes()
    byte_slices = map(
        slice, (8 * passage_starts).tolist(), (8 * (passage_starts + n_words)).tolist()
    )
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(hash_bytes.__getitem__, byte_slices)),
        np.uint64,
    ).view(np.int64)
    n_ngrams = n_words - anchor_words + 1
    is_anchor = ngram_hashes[concat_ranges(passage_starts, n_ngrams)] == np.repeat(
        minimizers[run_offsets[run_ids]], n_ngrams
    )
    anchor_counts = np.diff(
        np.searchsorted(np.flatnonzero(is_anchor), sizes_to_offsets(n_ngrams))
    )
    text_ids = window_text_ids[run_offsets[run_ids]]
    is_hot_passage = is_hot_run[run_ids]
    return Passages(
        text=text_ids,
        first_word=passage_starts - words.bounds[text_ids],
        n_words=n_words,
        anchor=np.where(is_hot_passage, digests, anchors[run_ids]),
        digest=digests,
        sightings=np.where(is_hot_passage, 1, anchor_counts),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
