"""A compressed FM-index for computing matching statistics over passages of word ids.

See Ohlebusch, Gog and Kügel, "Computing Matching Statistics and Maximal Exact Matches on Compressed Full-Text
Indexes", 2010, and Claude, Navarro and Ordóñez, "The Wavelet Matrix", 2015.
"""

import numpy as np

from nearpass.llm.arrays import sizes_to_offsets

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A pointerless wavelet tree for rank queries on a sequence. Each level is one packed bit vector."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for level in range((alphabet_size - 1).bit_length()):
            bits = (symbols & (1 << level)) != 0
            packed = np.packbits(
                np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
            ).view("<u8")
            block_ranks = sizes_to_offsets(np.bitwise_count(packed))
            self._levels.append((packed, block_ranks, len(symbols) - block_ranks[-1]))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_position(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the total count of smaller symbols plus the count of equal ones before the position.

        Levels are ordered from the least significant bit, so the leaves are sorted by symbol.
        """
        for level, (packed, block_ranks, n_zeros) in enumerate(self._levels):
            block_idx = positions >> 6
            rank1 = block_ranks.take(block_idx) + np.bitwise_count(
                packed.take(block_idx) & _LOW_BIT_MASKS.take(positions & 63)
            )
            rank0 = positions - rank1
            positions = rank0 + ((symbols >> level) & 1) * (n_zeros + rank1 - rank0)
        return positions


class FMIndex:
    """An index of the passages ``symbols[offsets[i]:offsets[i + 1]]``, where passage ``i`` occurs ``counts[i]`` times.

    Symbols must be positive. Row ``r`` is the ``r``-th suffix in sorted order, and a pattern maps to a row interval.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, counts: np.ndarray):
        text = np.insert(symbols.astype(np.int32), offsets[1:], 0)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._n_rows = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1], int(text.max()) + 1)
        self._copies_before = sizes_to_offsets(
            np.repeat(counts, np.diff(offsets) + 1)[suffix_array]
        )
        self._common = np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))
        self._smaller_before, self._smaller_after = (
            _nearest_smaller(self._common, step) for step in (-1, 1)
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, min_count: int
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position that occurs at least ``min_count`` times.

        All passages are searched together, from right to left. Each backward search step extends a match by one
        word. If that leaves too few occurrences, the match is trimmed on the right and the step is retried.
        """
        statistics = np.zeros(len(symbols), np.int64)
        starts, positions = offsets[:-1], offsets[1:] - 1
        intervals = np.repeat([[0], [self._n_rows]], len(starts), axis=1)
        lengths = np.zeros(len(starts), np.int64)
        while (active := positions >= starts).any():
            starts = starts[active]
            positions = positions[active]
            lengths = lengths[active]
            intervals = intervals.compress(active, 1)
            extended = self._preceding.sorted_position(symbols[positions], intervals)
            can_extend = (
                self._copies_before[extended[1]] - self._copies_before[extended[0]]
                >= min_count
            )
            must_trim = ~can_extend & (lengths > 0)
            intervals = np.where(can_extend, extended, intervals)
            lengths = lengths + can_extend
            intervals[:, must_trim], lengths[must_trim] = self._enclosing(
                *intervals[:, must_trim]
            )
            statistics[positions] = lengths
            positions = positions - ~must_trim
        return statistics

    def _enclosing(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP interval and its prefix length: the pattern's longest prefix that matches more rows."""
        boundary = np.where(self._common[low] > self._common[high], low, high)
        intervals = np.stack(
            [self._smaller_before[boundary], self._smaller_after[boundary]]
        )
        lengths = self._common[boundary]
        return np.where(lengths > 0, intervals, [[0], [self._n_rows]]), lengths


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix and longest common prefix (LCP) arrays by prefix doubling. Each zero is a distinct sentinel."""
    n_sentinels = np.count_nonzero(text == 0)
    ranks = [
        np.where(text == 0, np.cumsum(text == 0), text + n_sentinels).astype(np.int32)
    ]
    while True:
        rank_pairs = (ranks[-1].astype(np.int64) << 32) | np.roll(
            ranks[-1], -(1 << (len(ranks) - 1))
        )
        suffix_array = np.argsort(rank_pairs)
        is_new_rank = np.diff(rank_pairs[suffix_array], prepend=-1) != 0
        if is_new_rank.all():
            break
        ranks.append(np.empty(len(text), np.int32))
        ranks[-1][suffix_array] = np.cumsum(is_new_rank, dtype=np.int32)

    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, lcp


def _nearest_smaller(values: np.ndarray, step: int) -> np.ndarray:
    """Return the index of each positive value's nearest smaller value in direction ``step``. Both ends must be zero."""
    nearest = np.arange(step, len(values) + step, dtype=np.int32)
    pending = np.flatnonzero(values)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest
