"""A fixed-memory cache that maps a large number of words to byte strings."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearpass.llm.words import split_bytes, flatten_bytes, hash_spans

_BYTES_PER_ENTRY = 28
_SLOTS_PER_ENTRY = 3


class WordCache:
    """Direct-mapped cache of up to ``max_words`` words and their values, stored in flat arrays at 56 bytes per word.

    Each word hashes to a single slot, and hits are verified byte by byte. A collision can therefore cause a miss,
    but never a wrong value. Entry ``e`` stores its key and value as strings ``2e`` and ``2e + 1`` of the content
    buffer. Free slots point to entry 0, a sentinel that maps the empty word to the empty value.
    """

    def __init__(self, max_words: int):
        self._entry_of_slot = np.zeros(_SLOTS_PER_ENTRY * max_words, np.int32)
        self._content = np.zeros(_BYTES_PER_ENTRY * max_words, np.uint8)
        self._bounds = np.zeros(2 * max_words + 3, np.int64)
        self._n_entries = 1

    def __len__(self) -> int:
        return self._n_entries - 1

    def get(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return the cached value for each word, or null on a miss."""
        strings = split_bytes(self._content, self._bounds[: 2 * self._n_entries + 1])
        key_indices = 2 * self._entry_of_slot[self._slots(words)]
        return strings.take(
            pc.if_else(
                pc.equal(strings.take(key_indices), words), key_indices + 1, None
            )
        )

    def put(self, words: pa.LargeBinaryArray, values: pa.LargeBinaryArray) -> None:
        """Insert the words whose slots are free. If they do not fit, skip them and evict entries for later inserts."""
        slots = self._slots(words)
        new_indices = np.flatnonzero(self._entry_of_slot[slots] == 0)
        interleaved = np.column_stack([new_indices, new_indices + len(words)]).ravel()
        content, offsets = flatten_bytes(
            pa.concat_arrays([words, values]).take(interleaved)
        )
        free_offsets = self._bounds[2 * self._n_entries :]
        free_content = self._content[free_offsets[0] :]
        if len(offsets) > len(free_offsets) or len(content) > len(free_content):
            self._forget_newest()
            return
        free_content[: len(content)] = content
        free_offsets[: len(offsets)] = free_offsets[0] + offsets
        self._entry_of_slot[slots[new_indices]] = self._n_entries + np.arange(
            len(new_indices)
        )
        self._n_entries += len(new_indices)

    def _forget_newest(self) -> None:
        """Evict the newest quarter of the entries, since frequent words tend to be cached first."""
        self._n_entries -= self._n_entries // 4
        self._entry_of_slot[self._entry_of_slot >= self._n_entries] = 0

    def _slots(self, words: pa.LargeBinaryArray) -> np.ndarray:
        data, offsets = flatten_bytes(words)
        return (
            hash_spans(data, offsets[:-1], offsets[1:]) % len(self._entry_of_slot)
        ).view(np.int64)
