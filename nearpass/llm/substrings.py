"""Remove word sequences that occur more than once in a corpus, using one FM-index per shard.

Streaming every document through every shard's index would take quadratic time. The corpus is therefore sharded
by content: documents are split into passages (see ``passages``), and each passage is routed to the one shard
that holds all windows that could match its own.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, desc, lit, pmod, struct

from nearpass.llm.arrays import sizes_to_offsets, merge_spans, sizes_to_segment_ids
from nearpass.llm.fm_index import FMIndex
from nearpass.llm.passages import cut_passages
from nearpass.llm.rows import ROW_KEY, row_key, get_shuffle_partitions
from nearpass.llm.tasks import ship_package, text_batches
from nearpass.llm.words import Words, split_bytes
from nearpass.scratch import materialize

_MAX_HOT_ANCHORS = 100_000
_PASSAGE_KEY = ["anchor", "digest"]
_OCCURRENCE_SCHEMA = "anchor long, digest long, row_id long, row_hash int, first_word int, n_words int, sightings int"
_SPAN_TYPE = pa.struct([("first", pa.int32()), ("stop", pa.int32())])
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<first int, stop int>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 35,
    anchor_words: int = 8,
    shard_words: int = 250_000,
    crowd: int = 200,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs elsewhere, in the same or another document.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the original ``n_words``, ``n_removed``, and
    the ``removed`` spans as zero-based word indices. All occurrences are removed, including the first, so duplicate
    rows match each other. Words are compared exactly, ignoring the whitespace between them. A null text stays null
    and has no words, a text shorter than ``window`` words is unchanged, and texts may have any length. Ids may be
    null or duplicated. Empty input produces an empty result. Other columns are dropped.

    The remaining arguments only affect performance. Anchors are phrases of ``anchor_words`` words, and each index
    holds about ``shard_words`` words. An anchor shared by more than ``crowd`` distinct passages is split.
    """
    ship_package(docs.sparkSession)
    cut = partial(cut_passages, window=window, anchor_words=min(anchor_words, window))
    texts = docs.select(*row_key("text"), col("doc_id").cast("long"), "text")

    hot_anchors = docs.sparkSession.sparkContext.broadcast(
        _find_hot_anchors(texts, cut, crowd)
    )
    all_occurrences = materialize(
        texts.mapInArrow(partial(_list_passages, cut, hot_anchors), _OCCURRENCE_SCHEMA)
    )
    shared_anchors = (
        all_occurrences.groupBy("anchor")
        .agg(F.sum("sightings").alias("total"))
        .filter("total > 1")
    )
    # Spark only splits a hot anchor's skewed partition when both sides of the join are materialized.
    occurrences = materialize(
        all_occurrences.join(materialize(shared_anchors), "anchor", "left_semi").drop(
            "sightings"
        )
    )

    # Deduplicate passages so that each is indexed and searched only once.
    first_occurrence = F.min(struct(*ROW_KEY, "first_word", "n_words")).alias("place")
    distinct = occurrences.groupBy(*_PASSAGE_KEY).agg(
        count("*").alias("copies"), first_occurrence
    )
    distinct = materialize(distinct.select(*_PASSAGE_KEY, "copies", "place.*"))
    n_shards = max(
        get_shuffle_partitions(docs),
        math.ceil((distinct.agg(F.sum("n_words")).first()[0] or 0) / shard_words),
    )

    with_passages = _attach_detail_lists(
        texts, distinct, *_PASSAGE_KEY, "copies", "first_word", "n_words"
    )
    passages = with_passages.mapInArrow(
        _extract_passages, "anchor long, digest long, copies long, text binary"
    )
    shards = passages.withColumn("shard", pmod("anchor", lit(n_shards))).groupBy(
        "shard"
    )
    duplicates = shards.applyInArrow(
        lambda shard: _find_duplicate_spans(shard, window),
        "anchor long, digest long, first int, stop int",
    )

    spans = occurrences.join(duplicates, _PASSAGE_KEY).select(
        *ROW_KEY,
        *((col("first_word") + col(bound)).alias(bound) for bound in ("first", "stop")),
    )
    return _attach_detail_lists(texts, spans, "first", "stop").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _attach_detail_lists(
    texts: DataFrame, details: DataFrame, *columns: str
) -> DataFrame:
    """Attach each text's distinct details as ``listed``, bounded by its word count even if the row is duplicated."""
    detail_lists = details.groupBy(*ROW_KEY).agg(
        collect_set(struct(*columns)).alias("listed")
    )
    return texts.join(detail_lists, ROW_KEY, "left")


def _find_hot_anchors(texts: DataFrame, cut: partial, crowd: int) -> np.ndarray:
    """Return the anchors with the most distinct passages, counting only batches where an anchor has more than one."""

    def count_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            passages = cut(Words(batch["text"]), crowded=np.zeros(0, np.int64))
            _, unique_indices = np.unique(passages.digest, return_index=True)
            anchors, n_variants = np.unique(
                passages.anchor[unique_indices], return_counts=True
            )
            yield pa.record_batch(
                {
                    "anchor": anchors[n_variants > 1],
                    "variants": n_variants[n_variants > 1],
                }
            )

    counts = texts.select("text").mapInArrow(
        count_variants, "anchor long, variants long"
    )
    totals = (
        counts.groupBy("anchor")
        .agg(F.sum("variants").alias("total"))
        .filter(col("total") > crowd)
    )
    top_anchors = totals.orderBy(desc("total"), "anchor").limit(_MAX_HOT_ANCHORS)
    return np.array(sorted(row.anchor for row in top_anchors.collect()), np.int64)


def _list_passages(
    cut: partial, crowded: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        passages = cut(Words(batch["text"]), crowded=crowded.value)
        yield pa.record_batch(
            {"anchor": passages.anchor, "digest": passages.digest}
            | {name: batch[name].take(passages.text) for name in ROW_KEY}
            | {
                name: getattr(passages, name).astype(np.int32)
                for name in ("first_word", "n_words", "sightings")
            }
        )


def _flatten_detail_lists(batch: pa.RecordBatch) -> tuple[pa.StructArray, np.ndarray]:
    """Flatten the ``listed`` column, returning its entries and the row index of each."""
    return batch["listed"].flatten(), sizes_to_segment_ids(
        batch["listed"].value_lengths().fill_null(0).to_numpy()
    )


def _deduplicate_rows_with_details(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the rows where ``listed`` is not null, deduplicated by row key within the task."""
    seen = set()
    for batch in batches:
        rows = pc.indices_nonzero(batch["listed"].is_valid())
        keys = zip(*(batch[name].take(rows).to_pylist() for name in ROW_KEY))
        if new_rows := {
            key: row for key, row in zip(keys, rows.to_pylist()) if key not in seen
        }:
            seen.update(new_rows)
            yield batch.take(list(new_rows.values()))


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(_deduplicate_rows_with_details(batches)):
        words, (passages, rows) = Words(batch["text"]), _flatten_detail_lists(batch)
        first_word = words.bounds[rows] + passages.field("first_word").to_numpy()
        last_word = first_word + passages.field("n_words").to_numpy() - 1
        spans = map(
            slice, words.starts[first_word].tolist(), words.ends[last_word].tolist()
        )
        texts = pa.array(
            list(map(words.data.tobytes().__getitem__, spans)), pa.binary()
        )
        yield pa.record_batch(
            {name: passages.field(name) for name in (*_PASSAGE_KEY, "copies")}
            | {"text": texts}
        )


def _find_duplicate_spans(shard: pa.Table, window: int) -> pa.Table:
    """Index a shard, query the index with its own passages and return the spans that occur at least twice."""
    # Deduplicate again, as several tasks may have emitted the passages of a duplicate row.
    _, unique_indices = np.unique(
        np.column_stack([shard[name] for name in _PASSAGE_KEY]),
        axis=0,
        return_index=True,
    )
    shard = shard.take(unique_indices)
    words = Words(shard["text"].combine_chunks())
    normalized, word_offsets = words.single_spaced()
    symbols = (
        split_bytes(np.frombuffer(normalized, np.uint8), word_offsets)
        .dictionary_encode()
        .indices.to_numpy()
        + 1
    )
    index = FMIndex(symbols, words.bounds, shard["copies"].to_numpy())
    match_lengths = index.matching_statistics(symbols, words.bounds, min_count=2)

    starts = np.flatnonzero(match_lengths >= window)
    passage_ids = np.searchsorted(words.bounds, starts, "right") - 1
    passage_ids, spans = _merge_spans(
        passage_ids, starts, starts + match_lengths[starts], words.bounds
    )
    return pa.table(
        {name: shard[name].take(passage_ids) for name in _PASSAGE_KEY}
        | dict(zip(_SPAN_TYPE.names, spans.flatten()))
    )


def _merge_spans(
    text_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, pa.StructArray]:
    """Merge overlapping spans and convert their positions from batch-relative to text-relative."""
    first_indices, merged_stops = merge_spans(starts, stops)
    bounds = [
        (bound - offsets[text_ids[first_indices]]).astype(np.int32)
        for bound in (starts[first_indices], merged_stops)
    ]
    return text_ids[first_indices], pa.StructArray.from_arrays(
        bounds, fields=list(_SPAN_TYPE)
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        words, (spans, rows) = Words(batch["text"]), _flatten_detail_lists(batch)
        starts, stops = (
            words.bounds[rows] + bound.to_numpy() for bound in spans.flatten()
        )
        rows, spans = _merge_spans(rows, starts, stops, words.bounds)
        starts, stops = (
            words.bounds[rows] + bound.to_numpy() for bound in spans.flatten()
        )
        span_offsets = sizes_to_offsets(np.bincount(rows, minlength=len(batch)))

        # Remove each span together with its trailing whitespace.
        text_ends = words.text_bounds[1:] - 1
        span_byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[stops], text_ends[rows]
        )
        keep_starts = np.insert(
            span_byte_ends, span_offsets[:-1], words.text_bounds[:-1]
        )
        keep_stops = np.insert(words.starts[starts], span_offsets[1:], text_ends)
        retained_bytes = b"".join(
            map(
                words.data.data.__getitem__,
                map(slice, keep_starts.tolist(), keep_stops.tolist()),
            )
        )
        text_offsets = sizes_to_offsets(keep_stops - keep_starts)[
            span_offsets + np.arange(len(span_offsets))
        ]
        cleaned_texts = (
            split_bytes(np.frombuffer(retained_bytes, np.uint8), text_offsets)
            .cast(pa.binary())
            .view(pa.string())
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": cleaned_texts.take(
                    pa.array(
                        np.arange(len(batch)), mask=np.asarray(batch["text"].is_null())
                    )
                ),
                "n_words": words.counts,
                "n_removed": np.diff(sizes_to_offsets(stops - starts)[span_offsets]),
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), spans
                ),
            }
        )
