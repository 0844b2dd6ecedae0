"""An adaptive context-mixing range coder for blocks of token ids.

A block is split into lanes that advance in lockstep, one id at a time, so each step takes a few vectorized
operations. Every lane has its own range coder. All lanes share one model, which is reset for every block and
updated after every step. The model uses only integer arithmetic, so encoded blocks are portable across machines.

Block layout (little-endian): the header; the zlib-compressed tables (delta-encoded distinct ids and per-lane
code lengths); the lanes' 32-bit code words; and a CRC-32 of all preceding bytes.
"""

import math
import struct
import zlib

import numpy as np

from nearpass.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, concat_ranges

MAX_DISTINCT_IDS = 1 << 18

_MAGIC = b"NPR1"
# Magic, id count, lane count, distinct id count, compressed table size in bytes, CRC-32 of the ids.
_HEADER = struct.Struct("<4sIIIII")
_MAX_LANES, _MIN_STEPS = 8192, 256

_COUNT_BITS, _WEIGHT_BITS = 18, 8
_PROBABILITY_BITS = _COUNT_BITS + _WEIGHT_BITS
_WORD_BITS, _KEPT_BITS = 32, 30
_FULL_RANGE = 1 << (_WORD_BITS + _KEPT_BITS)
_WORD_MASK = (1 << _WORD_BITS) - 1

_CONTEXT_BITS, _CONTEXT_MULTIPLIER = 17, 40503
_N_MIXER_CONTEXTS = 32
_UPDATE_INTERVAL = 16


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


class _Predictor:
    """Predicts the next symbol for each context from recent history, with a confidence from 0 to 3."""

    def __init__(self, n_contexts: int):
        self._entries = np.zeros(n_contexts, np.int32)

    def predict(self, context: np.ndarray) -> None:
        self._context, self._entry = context, self._entries.take(context, mode="wrap")
        self.symbol, self.confidence = self._entry >> 2, self._entry & 3

    def learn(self, symbols: np.ndarray) -> None:
        """Increment confidence on a hit and decrement it on a miss. A miss at zero confidence replaces the symbol."""
        is_hit = self.symbol == symbols
        is_zero_confidence = self.confidence == 0
        delta = (is_hit & (self.confidence < 3)).view(np.int8) - (
            ~(is_hit | is_zero_confidence)
        ).view(np.int8)
        self._entries[self._context] = (
            self._entry + delta + ((symbols - self.symbol) << 2) * is_zero_confidence
        )


class _Mixture:
    """``P(x) = w0 * frequency(x) + w1 * [x = order-1 prediction] + w2 * [x = order-2 prediction]``.

    The weights are selected by the mixer context: the two confidences, and whether the predictions agree. They
    adapt to each order's share of the probability assigned to the observed symbols.
    """

    def __init__(self, n_symbols: int, n_lanes: int):
        self._first = _Predictor(n_symbols)
        self._second = _Predictor(1 << _CONTEXT_BITS)
        self._last = self._before_last = np.zeros(n_lanes, np.intp)
        self._counts = np.ones(n_symbols, np.int64)
        self._uncounted = []
        self._credit = np.tile(np.array([[1024], [64], [64]]), _N_MIXER_CONTEXTS)
        self._steps = 0
        self._set_frequencies()
        self._set_weights()

    def predict(self) -> None:
        """Compute the next-symbol distribution for every lane."""
        order1, order2 = self._first, self._second
        order1.predict(self._last)
        order2.predict(
            (self._before_last * _CONTEXT_MULTIPLIER + self._last)
            & ((1 << _CONTEXT_BITS) - 1)
        )
        mixer_context = (
            (order2.confidence << 3)
            + (order1.confidence << 1)
            + (order1.symbol == order2.symbol)
        )
        self._situation = mixer_context.astype(np.intp)
        self._mass1, self._mass2 = (
            masses.take(self._situation, mode="wrap") for masses in self._masses
        )
        self._weight0 = (1 << _WEIGHT_BITS) - (
            (self._mass1 + self._mass2) >> _COUNT_BITS
        )

    def symbols_at(self, cdf_values: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each lane's CDF value (inverse CDF lookup)."""
        pred1 = self._first.symbol
        pred2 = self._second.symbol
        pred2_is_lower = pred2 < pred1
        start1 = (
            self._weight0 * self._starts.take(pred1, mode="wrap")
            + self._mass2 * pred2_is_lower
        )
        start2 = (
            self._weight0 * self._starts.take(pred2, mode="wrap")
            + self._mass1 * ~pred2_is_lower
        )
        mass1_below = np.minimum(np.maximum(cdf_values, start1) - start1, self._mass1)
        mass2_below = np.minimum(np.maximum(cdf_values, start2) - start2, self._mass2)
        if self._symbol_of_slot is None:
            self._symbol_of_slot = sizes_to_segment_ids(self._frequencies).astype(
                np.int32
            )
        return self._symbol_of_slot.take(
            (cdf_values - mass1_below - mass2_below) // self._weight0, mode="clip"
        )

    def accept(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's interval, and update the model with the symbols."""
        index = symbols.astype(np.intp)
        pred1 = self._first.symbol
        pred2 = self._second.symbol
        order0_starts = self._weight0 * self._starts.take(index, mode="wrap")
        starts = (
            order0_starts
            + self._mass1 * (pred1 < symbols)
            + self._mass2 * (pred2 < symbols)
        )
        components = (
            self._weight0 * self._frequencies.take(index, mode="wrap"),
            self._mass1 * (pred1 == symbols),
            self._mass2 * (pred2 == symbols),
        )
        sizes = components[0] + components[1] + components[2]

        self._first.learn(symbols)
        self._second.learn(symbols)
        self._before_last, self._last = self._last, index
        self._uncounted.append(index)
        self._steps += 1
        if self._steps < _UPDATE_INTERVAL or self._steps % _UPDATE_INTERVAL == 0:
            self._credit -= self._credit >> 2
            for credit, component in zip(self._credit, components):
                responsibilities = (component.astype(np.int64) << _WEIGHT_BITS) // sizes
                credit += np.bincount(
                    self._situation, responsibilities, _N_MIXER_CONTEXTS
                ).astype(np.int64)
            self._set_weights()
        if 3 * len(self._uncounted) >= self._steps:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=len(self._counts)
            )
            self._uncounted = []
            self._set_frequencies()
        return starts, sizes

    def _set_frequencies(self) -> None:
        free_slots = (1 << _COUNT_BITS) - len(self._counts)
        self._frequencies = (
            1 + self._counts * free_slots // self._counts.sum()
        ).astype(np.int32)
        self._starts = sizes_to_offsets(self._frequencies).astype(np.int32)
        self._symbol_of_slot = None

    def _set_weights(self) -> None:
        weights = (
            self._credit[1:] * ((1 << _WEIGHT_BITS) - 1) // self._credit.sum(axis=0)
        )
        self._masses = (weights << _COUNT_BITS).astype(np.int32)


def encode_block(ids: np.ndarray) -> bytes:
    """Compress token ids into a block that can be decoded and verified independently."""
    ids = np.ascontiguousarray(ids, "<u4")
    is_used = np.zeros(int(ids.max(initial=0)) + 1, bool)
    is_used[ids] = is_used[0] = True
    alphabet = np.flatnonzero(is_used)
    if len(alphabet) > MAX_DISTINCT_IDS:
        raise ValueError(
            f"a block can hold {MAX_DISTINCT_IDS} distinct ids, not {len(alphabet)}"
        )

    n_lanes = min(_MAX_LANES, max(1, len(ids) // _MIN_STEPS))
    symbols = np.zeros(n_lanes * math.ceil(len(ids) / n_lanes), np.int32)
    symbols[: len(ids)] = (np.cumsum(is_used, dtype=np.int32) - 1)[ids]
    words, lengths = _encode_lanes(
        np.ascontiguousarray(symbols.reshape(n_lanes, -1).T), len(alphabet)
    )

    tables = zlib.compress(
        np.concatenate([np.diff(alphabet, prepend=0), lengths]).astype("<u4").tobytes(),
        1,
    )
    header = _HEADER.pack(
        _MAGIC, len(ids), n_lanes, len(alphabet), len(tables), zlib.crc32(ids)
    )
    body = header + tables + words.astype("<u4").tobytes()
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises ``CorruptBlockError`` if its bytes or ids fail their checksum."""
    body = memoryview(block)[:-4]
    if block[: len(_MAGIC)] != _MAGIC or zlib.crc32(body) != int.from_bytes(
        block[-4:], "little"
    ):
        raise CorruptBlockError(
            "the bytes of a token block do not match their checksum"
        )
    _, n_ids, n_lanes, n_symbols, table_bytes, checksum = _HEADER.unpack_from(body)
    tables = np.frombuffer(
        zlib.decompress(body[_HEADER.size : _HEADER.size + table_bytes]), "<u4"
    )
    words = np.frombuffer(body, "<u4", offset=_HEADER.size + table_bytes)

    symbol_matrix = _decode_lanes(
        words, tables[n_symbols:], math.ceil(n_ids / n_lanes), n_symbols
    )
    ids = np.cumsum(tables[:n_symbols], dtype="<u4")[symbol_matrix.T.ravel()[:n_ids]]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the ids of a token block do not match their checksum")
    return ids


def _encode_lanes(
    symbol_matrix: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode an ``(n_steps, n_lanes)`` symbol matrix, returning the code words and each lane's word count."""
    n_steps, n_lanes = symbol_matrix.shape
    model = _Mixture(n_symbols, n_lanes)
    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, _FULL_RANGE)
    words = np.empty(n_lanes * (n_steps + 1), np.int64)
    cursors = np.arange(n_lanes)
    for symbols in symbol_matrix:
        model.predict()
        starts, sizes = model.accept(symbols)
        width >>= _PROBABILITY_BITS
        low += width * starts
        width *= sizes
        renorm_lanes = np.flatnonzero(width < 1 << _KEPT_BITS)
        renorm_low = low[renorm_lanes]
        positions = cursors[renorm_lanes]
        words[positions], cursors[renorm_lanes] = (
            renorm_low >> _KEPT_BITS,
            positions + n_lanes,
        )
        low[renorm_lanes] = (renorm_low & ((1 << _KEPT_BITS) - 1)) << _WORD_BITS
        width[renorm_lanes] <<= _WORD_BITS
    # Flush by rounding up to a value in the final interval that needs no further code words.
    words[cursors] = (low + (1 << _KEPT_BITS) - 1) >> _KEPT_BITS

    lengths = cursors // n_lanes + 1
    words = words[
        concat_ranges(np.zeros_like(lengths), lengths) * n_lanes
        + sizes_to_segment_ids(lengths)
    ]
    # Propagate carries into the preceding word. The first word of a lane never overflows.
    carry_indices = np.flatnonzero(words > _WORD_MASK)
    while len(carry_indices):
        words[carry_indices] &= _WORD_MASK
        words[carry_indices - 1] += 1
        carry_indices = carry_indices[words[carry_indices - 1] > _WORD_MASK] - 1
    return words, lengths


def _decode_lanes(
    words: np.ndarray, lengths: np.ndarray, n_steps: int, n_symbols: int
) -> np.ndarray:
    n_lanes = len(lengths)
    lane_offsets = sizes_to_offsets(lengths)
    words = np.insert(words, np.repeat(lane_offsets[1:], 2), 0)
    cursors = lane_offsets[:-1] + 2 * np.arange(n_lanes)
    spare_bits = _WORD_BITS - _KEPT_BITS
    code_offset = (words[cursors].astype(np.int64) << _KEPT_BITS) | (
        words[cursors + 1] >> spare_bits
    )
    refills = (words[1:-1] << _KEPT_BITS) | (words[2:] >> spare_bits)

    model = _Mixture(n_symbols, n_lanes)
    width = np.full(n_lanes, _FULL_RANGE)
    symbol_matrix = np.empty((n_steps, n_lanes), np.int32)
    for symbols in symbol_matrix:
        model.predict()
        width >>= _PROBABILITY_BITS
        symbols[:] = model.symbols_at(
            (code_offset.view(np.uint64) // width.view(np.uint64)).astype(np.int32)
        )
        starts, sizes = model.accept(symbols)
        code_offset -= width * starts
        width *= sizes
        renorm_lanes = np.flatnonzero(width < 1 << _KEPT_BITS)
        positions = cursors[renorm_lanes]
        code_offset[renorm_lanes], cursors[renorm_lanes] = (
            code_offset[renorm_lanes] << _WORD_BITS
        ) | refills[positions], positions + 1
        width[renorm_lanes] <<= _WORD_BITS
    return symbol_matrix
