"""Encode texts with the ``tokenizers`` library, caching the token ids of each word."""

import json
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from nearpass.llm.arrays import sizes_to_offsets, slice_by_size
from nearpass.llm.word_cache import WordCache
from nearpass.llm.words import as_bytes, split_bytes, flatten_bytes

MAX_CACHED_WORDS = 1_500_000

_BYTES_PER_CALL = 1 << 10

# An optional space followed by Latin or Cyrillic letters: always a single match of the pre-tokenizer regex.
_PLAIN_WORD = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"
# The representation of the zero byte in a byte-level vocabulary.
_ZERO_BYTE = "Ā"


class TextEncoder:
    """Caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Byte-level BPE never merges across pre-token boundaries. Texts are therefore split at positions that are
    boundaries regardless of context, and the token ids of each piece are cached. Any other kind of tokenizer
    receives each text unsplit.
    """

    def __init__(self, tokenizer_json: str, max_cached_words: int = MAX_CACHED_WORDS):
        self._definition = tokenizer_json
        self._remembered_words = max_cached_words
        config = json.loads(tokenizer_json)
        self._added_tokens = [
            token["content"].encode() for token in config["added_tokens"]
        ]
        self._can_cut = _is_plain_byte_bpe(config)

    @cached_property
    def _known(self) -> WordCache:
        return WordCache(self._remembered_words)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _unsplit_tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all token ids, and each text's offsets into it. Nulls are treated as empty texts."""
        data, text_offsets = flatten_bytes(texts)
        piece_offsets = np.flatnonzero(self._piece_bounds(texts, data, text_offsets))
        pieces = split_bytes(data, piece_offsets).dictionary_encode()
        encoded, encoded_offsets = flatten_bytes(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        return (
            encoded.view("<u4"),
            encoded_offsets[np.searchsorted(piece_offsets, text_offsets)] // 4,
        )

    def _piece_bounds(
        self, texts: pa.Array, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._can_cut:
            is_boundary[2:-1] = _is_pretoken_boundary(data[:-2], data[1:-1], data[2:])
            content = data.tobytes()
            for token in filter(content.__contains__, self._added_tokens):
                for text_id in pc.indices_nonzero(
                    pc.match_substring(as_bytes(texts), token)
                ).to_pylist():
                    is_boundary[text_offsets[text_id] : text_offsets[text_id + 1]] = (
                        False
                    )
        is_boundary[text_offsets] = True
        return is_boundary

    def _look_up(self, unique_pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as little-endian bytes, encoding any cache misses."""
        encoded = self._known.get(unique_pieces)
        is_plain = pc.and_(
            pc.match_substring_regex(
                _mask_cached_pieces(unique_pieces, encoded), _PLAIN_WORD
            ),
            self._can_cut,
        )
        encoded = self._fill_in(
            encoded, unique_pieces, is_plain.fill_null(False), self._encode_plain_words
        )
        return self._fill_in(
            encoded, unique_pieces, encoded.is_null(), self._encode_pieces
        )

    def _fill_in(
        self, encoded: pa.Array, pieces: pa.Array, mask: pa.Array, encode_fn: Callable
    ) -> pa.Array:
        """Encode and cache the pieces selected by ``mask``, and return ``encoded`` with their token ids filled in."""
        uncached = pieces.filter(mask)
        if not len(uncached):
            return encoded
        piece_bytes = uncached.to_numpy(zero_copy_only=False)
        lengths = pc.binary_length(uncached).to_numpy()
        ids, sizes = map(
            np.concatenate,
            zip(
                *(
                    encode_fn(piece_bytes[chunk])
                    for chunk in slice_by_size(lengths, _BYTES_PER_CALL)
                )
            ),
        )
        newly_encoded = split_bytes(ids, 4 * sizes_to_offsets(sizes))
        self._known.put(uncached, newly_encoded)
        return pc.replace_with_mask(encoded, mask, newly_encoded)

    def _encode_plain_words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words delimited by zero bytes, which BPE never merges, at a third of the cost of regex splitting."""
        text = b"\0".join(words).decode() + "\0"
        ids = np.array(
            self._unsplit_tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids,
            "<u4",
        )
        is_delimiter = ids == ids[-1]
        return ids[~is_delimiter], np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1

    def _encode_pieces(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        texts = [piece.decode(errors="replace") for piece in pieces]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4"), np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(pieces)
        )


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check that a word's token ids depend only on its bytes and the merges, and that no merge has a zero byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "ignore_merges",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and all(
            token["content"].startswith(("<", "[")) for token in config["added_tokens"]
        )
        and [token for token in model["vocab"] if _ZERO_BYTE in token] == [_ZERO_BYTE]
    )


def _mask_cached_pieces(pieces: pa.Array, encoded: pa.Array) -> pa.Array:
    """Return the pieces as strings, with cache hits replaced by null."""
    return pc.if_else(encoded.is_null(), pieces, None).view(pa.large_string())


def _is_pretoken_boundary(
    second_last: np.ndarray, last: np.ndarray, following: np.ndarray
) -> np.ndarray:
    """Mark where a space follows a definite non-whitespace character, or an ASCII non-letter follows an ASCII letter."""
    # In UTF-8, the second-to-last byte of any non-ASCII whitespace character is 0x80, 0x81, 0x9A or 0xC2.
    maybe_whitespace = (
        ((second_last | 1) == 0x81) | (second_last == 0x9A) | (second_last == 0xC2)
    )
    is_non_whitespace = (last > 0x20) & ((last < 0x80) | ~maybe_whitespace)
    return ((following == 0x20) & is_non_whitespace) | (
        _is_letter(last) & (following < 0x80) & ~_is_letter(following)
    )


def _is_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - np.uint8(ord("a")) < 26
