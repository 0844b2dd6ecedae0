"""Language-agnostic, document-level features for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa

from nearpass.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    run_starts,
    mix64,
)
from nearpass.llm.words import Words

_BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "blank": b" \t",
    "line_break": b"\n\r",
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "enclosure": b"\"'()[]-",
    "symbol": b"#$%&*+/<=>@\\^_`{|}~",
    "non_ascii": bytes(range(0x80, 0x100)),
}
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        ),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_CLASS_NAMES = (*_BYTE_CLASSES, "control")
_TEXT_INDEX_SHIFT = 48

FEATURES = (
    *(f"{name}_bytes" for name in _CLASS_NAMES),
    "n_words",
    "word_length",
    "short_words",
    "long_words",
    "capitalised_words",
    "letterless_starts",
    "echoed_words",
    "ordinary_words",
    "distinct_words",
    "commonest_word",
    "distinct_triples",
    "words_per_line",
    "finished_lines",
    "distinct_lines",
    "commonest_line",
)


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute a row of ``FEATURES`` for each of up to 65,536 texts. Most are ratios; all are 0 for null or empty text."""
    words, n_texts = Words(texts), len(texts)
    classes = np.frombuffer(words.data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    text_ids = sizes_to_segment_ids(words.counts)
    word_lengths = words.ends - words.starts
    hashes = words.hashes()

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(
            np.diff(sizes_to_offsets(values)[words.bounds]), words.counts
        )

    def is_in_classes(class_ids: np.ndarray, *names: str) -> np.ndarray:
        return np.isin(_CLASS_NAMES, names)[class_ids]

    is_line_start = np.zeros(len(hashes) + 1, bool)
    is_line_start[np.searchsorted(words.starts, np.flatnonzero(words.data == 0x0A))] = (
        is_line_start[0]
    ) = True
    line_offsets = np.flatnonzero(is_line_start)
    line_text_ids = text_ids[line_offsets[:-1]]
    n_lines = np.bincount(line_text_ids, minlength=n_texts)
    has_terminal_punct = is_in_classes(
        classes[words.ends[line_offsets[1:] - 1] - 1], "full_stop", "exclamation"
    )
    line_hashes = np.add.reduceat(hashes, line_offsets[:-1])

    within_text = text_ids[2:] == text_ids[:-2]
    trigram_hashes = mix64(hashes[2:] + 3 * hashes[1:-1] + 5 * hashes[:-2])[within_text]
    first_byte_classes = classes[words.starts]
    starts_with_letter = is_in_classes(
        first_byte_classes, "lower", "upper", "non_ascii"
    )
    has_regular_ending = is_in_classes(
        classes[words.ends - 1], "lower", "non_ascii", "full_stop", "pause"
    )
    repeats_previous = (hashes == np.roll(hashes, 1)) & (
        np.diff(text_ids, prepend=-1) == 0
    )
    columns = [
        *_byte_class_ratios(classes, words.text_bounds).T,
        words.counts,
        average_over_words(word_lengths),
        average_over_words(word_lengths <= 3),
        average_over_words(word_lengths >= 20),
        average_over_words(is_in_classes(first_byte_classes, "upper")),
        average_over_words(~starts_with_letter),
        average_over_words(repeats_previous),
        average_over_words(starts_with_letter & has_regular_ending & ~repeats_previous),
        *_repetition_ratios(hashes, text_ids, n_texts),
        _repetition_ratios(trigram_hashes, text_ids[2:][within_text], n_texts)[0],
        _safe_ratio(words.counts, n_lines),
        _safe_ratio(np.bincount(line_text_ids, has_terminal_punct, n_texts), n_lines),
        *_repetition_ratios(line_hashes, line_text_ids, n_texts),
    ]
    return np.column_stack(columns).astype(np.float32)


def _byte_class_ratios(classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sizes = np.diff(offsets)
    n_classes = len(_CLASS_NAMES)
    bins = np.repeat(np.arange(len(sizes)) * n_classes, sizes)
    bins += classes
    counts = np.bincount(bins, minlength=len(sizes) * n_classes).reshape(-1, n_classes)
    counts[:, _CLASS_NAMES.index("line_break")] -= 1
    return _safe_ratio(counts, sizes[:, None] - 1)


def _repetition_ratios(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of distinct items, and the fraction that are repeats of its most frequent item."""
    keys = np.sort(
        (text_ids.view(np.uint64) << _TEXT_INDEX_SHIFT)
        | (hashes >> (64 - _TEXT_INDEX_SHIFT))
    )
    starts = run_starts(keys)
    run_text_ids = (keys[starts] >> _TEXT_INDEX_SHIFT).view(np.int64)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, run_text_ids, np.diff(starts, append=len(keys)) - 1)
    totals = np.bincount(text_ids, minlength=n_texts)
    return _safe_ratio(
        np.bincount(run_text_ids, minlength=n_texts), totals
    ), _safe_ratio(max_repeats, totals)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
