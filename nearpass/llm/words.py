"""Vectorized word tokenization and hashing for batches of text, avoiding a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from nearpass.llm.arrays import sizes_to_offsets, mix64

# Words are delimited by ASCII whitespace: space and the control characters from tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def as_bytes(texts: pa.Array) -> pa.LargeBinaryArray:
    """Cast texts to UTF-8 bytes, replacing nulls with empty values."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = as_bytes(texts)
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split ``data`` into zero-copy slices between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span ``data[start:end]``, processing eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    seeds = sizes.view(np.uint64) * np.uint64(_BASE)
    hashes = mix64(seeds ^ (blocks[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")))
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = sizes[pending] - offset
        block = blocks[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining > 8]
    hashes[pending] = np.array(
        [xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]]) for i in pending],
        np.uint64,
    )
    return hashes


class Words:
    """A tokenized batch of texts, where word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` holds words ``bounds[t]`` to ``bounds[t + 1]`` (exclusive). In ``data``, it starts at
    ``text_bounds[t]`` and has a newline appended.
    """

    def __init__(self, texts: pa.Array):
        empty, newline = pa.array([b"", b"\n"], pa.large_binary())
        self.data, self.text_bounds = flatten_bytes(
            pc.binary_join_element_wise(as_bytes(texts), empty, newline)
        )
        self._in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def stretch(self, start: int, stop: int) -> bytes:
        """Return words ``start`` to ``stop`` (exclusive), preserving the whitespace between them."""
        return self.data[self.starts[start] : self.ends[stop - 1]].tobytes()

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words, each followed by one space, and the word offsets including that space."""
        mask = self._in_word.copy()
        mask[self.ends] = True
        normalized = self.data[mask]
        offsets = sizes_to_offsets(self.ends - self.starts + 1)
        normalized[offsets[1:] - 1] = 0x20
        return normalized.tobytes(), offsets

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


class PhraseHashes:
    """Polynomial rolling hashes of word n-grams, computed for any n from shared prefix sums."""

    def __init__(self, word_hashes: np.ndarray):
        powers = np.cumprod(np.full(len(word_hashes), _BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(word_hashes), pow(_BASE, -1, 1 << 64), np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(word_hashes * powers)]
        )

    def of_length(self, length: int) -> np.ndarray:
        """Return the hash of every complete n-gram of ``length`` words, indexed by start position."""
        sums = self._sums[length:] - self._sums[:-length]
        return sums * self._inverses[: len(sums)]
