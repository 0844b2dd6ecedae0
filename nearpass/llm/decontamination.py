"""Find benchmark items in documents, allowing for word substitutions, insertions and deletions.

If an item occurs with at most ``k`` edits and is split into ``k + 1`` pieces, at least one piece matches exactly.
Only the region around such a hit is then verified with the bit-parallel edit distance of Myers, "A Fast
Bit-Vector Algorithm for Approximate String Matching Based on Dynamic Programming", 1999. Texts are not shuffled
unless the benchmark spans several blocks and their hits are too large to broadcast.

In a large benchmark, many pieces are common phrases. Candidate regions that provably lack too many of the
item's bigrams are pruned before the distance is computed, which introduces no false negatives.
"""

import math
import string
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from nearpass.llm.arrays import (
    sizes_to_offsets,
    merge_spans,
    sizes_to_segment_ids,
    concat_ranges,
    mix64,
    slice_by_size,
)
from nearpass.llm.rows import ROW_KEY, row_key
from nearpass.llm.tasks import make_text_udf
from nearpass.llm.words import WORD_PATTERN, PhraseHashes, Words, as_bytes
from nearpass.scratch import materialize

BLOCK_BYTES = 16 << 20
EXCERPT_WORDS = 50

_HITS_AT_ONCE = 1 << 19
_PAIRS_AT_ONCE = 1 << 15
_MATCHES = "array<struct<distance int, item_id long>>"
_MATCHES_TYPE = pa.list_(pa.struct([("distance", pa.int32()), ("item_id", pa.int64())]))
_ASCII_FOLDING = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
_OTHER_SIGNS = r"[^\x00-\x7F\pL\pN\pM]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for fuzzy matching a passage to an item. Edits are counted in words.

    An item allows ``error_rate`` edits per word, provided ``min_agreeing`` of its words remain, so short items
    must match exactly. Items with fewer than ``min_words`` words are treated as common phrases and ignored.
    """

    error_rate: float = 0.25
    min_agreeing: int = 8
    min_words: int = 5

    def budgets(self, n_words: np.ndarray) -> np.ndarray:
        """Return the maximum number of edits allowed for each item length."""
        return np.clip(
            (n_words * self.error_rate).astype(np.int64),
            0,
            np.maximum(n_words - self.min_agreeing, 0),
        )


def normalize_words(texts: pa.Array) -> Words:
    """Split into case-folded NFKC words without punctuation. In scripts without spaces, each character is a word."""
    folded = [
        text.translate(_ASCII_FOLDING) if text.isascii() else _normalize_text(text)
        for text in as_bytes(texts).to_pylist()
    ]
    cleaned = pc.replace_substring_regex(
        pa.array(folded, pa.large_string()), _OTHER_SIGNS, " "
    )
    return Words(pc.replace_substring_regex(cleaned, _UNSPACED_SCRIPTS, r" \0 "))


def _normalize_text(text: bytes) -> bytes:
    return (
        unicodedata.normalize("NFKC", text.decode(errors="replace"))
        .casefold()
        .encode()
        .translate(_ASCII_FOLDING)
    )


def least_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``, using Myers' algorithm."""
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_row_bit:
            distance += 1
        elif horiz_neg & last_row_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | (horiz_pos << 1))) & full_mask
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
    return min_distance


class ItemMatcher:
    """An index of benchmark item pieces for fuzzy matching against batches of texts."""

    def __init__(self, items: pa.Table, tolerance: MatchTolerance):
        words = normalize_words(items["text"].combine_chunks())
        self._ids = items["item_id"].to_pylist()
        self._words = words.hashes()
        self._bounds = words.bounds
        self._budgets = tolerance.budgets(words.counts)
        self._pairs = _BigramBloomFilter(self._words, words.counts, self._budgets)

        n_pieces = np.where(
            words.counts >= max(tolerance.min_words, 1), self._budgets + 1, 0
        )
        item_idx = sizes_to_segment_ids(n_pieces)
        piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        start, stop = (
            boundary * words.counts[item_idx] // n_pieces[item_idx]
            for boundary in (piece_idx, piece_idx + 1)
        )
        phrase_hashes = PhraseHashes(self._words)
        self._tables = {}
        for length in np.unique(stop - start).tolist():
            mask = stop - start == length
            hashes = phrase_hashes.of_length(length)[
                words.bounds[item_idx[mask]] + start[mask]
            ]
            self._tables[length] = _PieceIndex(hashes, item_idx[mask], start[mask])

    def find(self, texts: pa.Array) -> pa.ListArray:
        """Return, for each text, the items that match within their edit budgets and their minimum distances."""
        words = normalize_words(texts)
        hashes = words.hashes()
        matches = [{} for _ in range(len(texts))]
        for text_idx, item_idx, start, stop in self._regions(words, hashes):
            pattern = self._words[self._bounds[item_idx] : self._bounds[item_idx + 1]]
            distance = least_distance(pattern.tolist(), hashes[start:stop].tolist())
            if distance <= self._budgets[item_idx]:
                matches[text_idx][item_idx] = min(
                    distance, matches[text_idx].get(item_idx, distance)
                )
        return pa.array(
            [
                [(edits, self._ids[item_idx]) for item_idx, edits in distances.items()]
                for distances in matches
            ],
            _MATCHES_TYPE,
        )

    def _regions(self, words: Words, hashes: np.ndarray) -> Iterator[list[int]]:
        """Yield the text index, item index and candidate word range for piece hits, merging overlapping ranges."""
        phrase_hashes = PhraseHashes(hashes)
        bigrams = _hash_bigrams(hashes)
        for length, table in self._tables.items():
            for position, item_idx, offset in table.hits(
                phrase_hashes.of_length(length)
            ):
                text_idx = np.searchsorted(words.bounds, position, "right") - 1
                item_length = self._bounds[item_idx + 1] - self._bounds[item_idx]
                max_edits = self._budgets[item_idx]
                start = np.maximum(
                    position - offset - max_edits, words.bounds[text_idx]
                )
                stop = np.minimum(
                    position - offset + item_length + max_edits,
                    words.bounds[text_idx + 1],
                )
                # Shift each item into a disjoint coordinate range so that only spans of the same item are merged.
                shift = item_idx * len(hashes)
                span_idx, merged_stops = merge_spans(shift + start, shift + stop)
                text_idx = text_idx[span_idx]
                item_idx = item_idx[span_idx]
                start = start[span_idx]
                stop = merged_stops - shift[span_idx]
                is_candidate = self._pairs.admits(bigrams, item_idx, start, stop)
                yield from np.column_stack([text_idx, item_idx, start, stop])[
                    is_candidate
                ].tolist()


def _hash_bigrams(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a 31-bit hash and an independent 32-bit mask with one bit set for each word bigram."""
    bigram_hashes = mix64(hashes + 3 * np.roll(hashes, -1))
    return (bigram_hashes >> 33).view(np.int64), np.uint32(1) << (
        bigram_hashes & 31
    ).astype(np.uint32)


class _BigramBloomFilter:
    """A per-item Bloom filter over word bigrams, with one 32-bit cell per word.

    An edit changes at most two bigrams, and false positives can only inflate the count. See Jokinen and Ukkonen,
    "Two Algorithms for Approximate String Matching in Static Texts", 1991.
    """

    def __init__(self, hashes: np.ndarray, sizes: np.ndarray, max_edits: np.ndarray):
        self._starts = sizes_to_offsets(sizes)
        self._sizes = sizes
        self._needed = sizes - 1 - 2 * max_edits
        self._cells = np.zeros(len(hashes), np.uint32)
        keys, bits = _hash_bigrams(hashes)
        np.bitwise_or.at(
            self._cells, self._cell_of(keys, np.arange(len(sizes)), sizes), bits
        )

    def admits(
        self,
        bigrams: tuple[np.ndarray, np.ndarray],
        item_idx: np.ndarray,
        first: np.ndarray,
        stop: np.ndarray,
    ) -> np.ndarray:
        """Check whether each word range shares enough bigrams with its item to be a candidate match."""
        (keys, bits), lengths, n_shared = (
            bigrams,
            stop - first,
            np.zeros(len(item_idx), np.int64),
        )
        for batch in slice_by_size(lengths, _PAIRS_AT_ONCE):
            positions = concat_ranges(first[batch], lengths[batch])
            cells = self._cells[
                self._cell_of(keys[positions], item_idx[batch], lengths[batch])
            ]
            hits = np.flatnonzero((cells & bits[positions]) != 0)
            n_shared[batch] = np.diff(
                np.searchsorted(hits, sizes_to_offsets(lengths[batch]))
            )
        return n_shared >= self._needed[item_idx]

    def _cell_of(
        self, keys: np.ndarray, item_idx: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Map consecutive segments of keys to cell indices in the corresponding item's filter."""
        return np.repeat(self._starts[item_idx], lengths) + (
            (keys * np.repeat(self._sizes[item_idx], lengths)) >> 31
        )


class _PieceIndex:
    """An index of equal-length pieces, sorted by hash, with a hash-prefix prefilter that rejects most phrases."""

    def __init__(self, hashes: np.ndarray, item_idx: np.ndarray, offsets: np.ndarray):
        order = np.argsort(hashes)
        self._items = item_idx[order]
        self._offsets = offsets[order]
        self._hashes, self._firsts, self._counts = np.unique(
            hashes[order], return_index=True, return_counts=True
        )
        self._shift = 64 - (32 * len(hashes)).bit_length()
        self._is_taken = np.zeros(1 << (64 - self._shift), bool)
        self._is_taken[hashes >> self._shift] = True

    def hits(
        self, phrase_hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (position, item index, offset within the item) for the phrases that match a piece."""
        positions = np.flatnonzero(
            self._is_taken.take((phrase_hashes >> self._shift).view(np.int64))
        )
        hash_idx = np.searchsorted(self._hashes[:-1], phrase_hashes[positions])
        starts = self._firsts[hash_idx]
        counts = self._counts[hash_idx] * (
            self._hashes[hash_idx] == phrase_hashes[positions]
        )
        for batch in slice_by_size(counts, _HITS_AT_ONCE):
            piece_idx = concat_ranges(starts[batch], counts[batch])
            yield np.repeat(positions[batch], counts[batch]), self._items[
                piece_idx
            ], self._offsets[piece_idx]


def with_excerpts(items: DataFrame, n_words: int = EXCERPT_WORDS) -> DataFrame:
    """Return each item's ``item_id`` and ``text``, plus ``n_words``-word excerpts of longer items under the same id.

    A document may quote a test's reading passage without its questions. Excerpts overlap by half, so any ``n_words``
    consecutive words are within ``n_words / 4`` edits of an excerpt. Null and empty texts produce no excerpts.
    """
    item_words = items.select(
        "item_id", regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words")
    )
    stride = max(n_words // 2, 1)
    last_start = size("words") - n_words + 1
    starts = sequence(lit(1), last_start + stride - 1, lit(stride))
    excerpts = transform(
        starts,
        lambda start: array_join(
            F.slice("words", least(start, last_start), n_words), " "
        ),
    )
    return items.select("item_id", "text").union(
        item_words.filter(last_start > 1).select("item_id", explode(excerpts))
    )


def mark_contamination(
    docs: DataFrame,
    items: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``matches``: the ``distance`` and ``item_id`` of every item found in the text, sorted by distance, then id.

    ``items`` has ``item_id`` and ``text`` columns and is broadcast in blocks of at most ``block_bytes``, with one pass
    over the documents per block. Null and empty texts on either side never match, items are deduplicated, and a null
    ``item_id`` is preserved. Each document row is evaluated independently, regardless of its length, id or other
    columns. Empty ``items`` produce no matches, and empty ``docs`` produce an empty result.
    """
    marked = _with_matches(docs, items, tolerance, block_bytes)
    passthrough_cols = (
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() != "matches"
    )
    return marked.select(*passthrough_cols, sort_array("matches").alias("matches"))


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows for which ``mark_contamination`` finds no matches, unchanged."""
    return (
        _with_matches(docs, items, tolerance, block_bytes)
        .filter(size("matches") == 0)
        .select("row.*")
    )


def _with_matches(
    docs: DataFrame, items: DataFrame, tolerance: MatchTolerance, block_bytes: int
) -> DataFrame:
    """Match the first block inline, and each remaining block in a separate pass that materializes only its hits."""
    spark = docs.sparkSession
    empty_matches = array().cast(_MATCHES)

    def match_block(block: pa.Table) -> Column:
        matcher = spark.sparkContext.broadcast(ItemMatcher(block, tolerance))
        return make_text_udf(spark, lambda texts: matcher.value.find(texts), _MATCHES)(
            "text"
        )

    distinct_items = (
        items.select(col("item_id").cast("long"), "text")
        .filter("text != ''")
        .distinct()
    )
    match_cols = map(match_block, _blocks(distinct_items, block_bytes))
    marked = docs.select(
        struct("*").alias("row"),
        *row_key("text"),
        next(match_cols, empty_matches).alias("matches"),
    )
    if hits := [
        materialize(docs.select(*row_key("text"), explode(match_col).alias("match")))
        for match_col in match_cols
    ]:
        extra_matches = materialize(
            reduce(DataFrame.union, hits)
            .groupBy(*ROW_KEY)
            .agg(collect_set("match").alias("more"))
        )
        all_matches = concat("matches", coalesce("more", empty_matches))
        marked = marked.join(extra_matches, ROW_KEY, "left").withColumn(
            "matches", all_matches
        )
    return marked.select("row", array_distinct("matches").alias("matches"))


def _blocks(items: DataFrame, block_bytes: int, depth: int = 0) -> Iterator[pa.Table]:
    """Recursively hash-partition distinct items until each block fits in ``block_bytes`` or holds a single item."""
    n_items, total_bytes = items.agg(count("*"), F.sum(octet_length("text"))).first()
    if n_items > 1 and total_bytes > block_bytes:
        n_buckets = math.ceil(1.1 * total_bytes / block_bytes)
        bucket = pmod(xxhash64(lit(depth), "item_id", "text"), lit(n_buckets))
        for bucket_id in range(n_buckets):
            yield from _blocks(
                items.filter(bucket == bucket_id), block_bytes, depth + 1
            )
    elif n_items:
        yield items.toArrow()
