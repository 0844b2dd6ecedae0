"""Tests for substring deduplication against brute-force n-gram counting."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearpass.llm import queries
from nearpass.llm.arrays import sizes_to_offsets
from nearpass.llm.fm_index import FMIndex
from nearpass.llm.passages import cut_passages
from nearpass.llm.substrings import remove_duplicate_substrings
from nearpass.llm.words import Words
from tests.llm.corpus import (
    make_df,
    to_sorted_tuples,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    words_of,
)

_PASSAGE_AND_COPIES = st.tuples(
    st.lists(st.integers(1, 3), min_size=1, max_size=20), st.integers(1, 2)
)


def reference_deduplicated_words(
    texts: list[str | None], window: int
) -> list[list[str]]:
    documents = list(map(words_of, texts))
    ngrams_by_doc = [
        [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in documents
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    deduplicated = []
    for words, ngrams in zip(documents, ngrams_by_doc):
        duplicate_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in duplicate_positions
            ]
        )
    return deduplicated


def assert_matches_reference(
    spark, rows: list[tuple], window: int, **options: int
) -> None:
    result = remove_duplicate_substrings(
        with_conflicting_columns(make_df(spark, rows)), window, **options
    ).collect()
    expected = [
        (
            doc_id,
            len(words_of(text)),
            len(words_of(text)) - len(retained_words),
            retained_words,
        )
        for (doc_id, text), retained_words in zip(
            rows, reference_deduplicated_words([text for _, text in rows], window)
        )
    ]
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words_of(row.text)) for row in result
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


@settings(deadline=None, database=None)
@given(st.lists(_PASSAGE_AND_COPIES, min_size=1, max_size=6), st.integers(1, 3))
def test_matching_statistics(passages, min_count):
    counts = Counter()
    for passage, copies in passages:
        for start in range(len(passage)):
            counts.update(
                {
                    tuple(passage[start:stop]): copies
                    for stop in range(start + 1, len(passage) + 1)
                }
            )
    expected = [
        sum(
            counts[tuple(passage[start:stop])] >= min_count
            for stop in range(start + 1, len(passage) + 1)
        )
        for passage, _ in passages
        for start in range(len(passage))
    ]
    sequences, copies = zip(*passages)
    symbols = np.concatenate(sequences)
    offsets = sizes_to_offsets(np.array(list(map(len, sequences))))
    index = FMIndex(symbols, offsets, np.array(copies))
    assert index.matching_statistics(symbols, offsets, min_count).tolist() == expected


def test_redistributes_passages_with_hot_anchors():
    words = Words(
        pa.array(
            [
                f"{prose(n, 20)} {prose(0, 30)} {prose(-n - 500, 20)}"
                for n in range(1, 200)
            ]
        )
    )

    def count_distinct_passages(hot_anchors: list[int]) -> Counter:
        passages = cut_passages(words, 35, 8, np.array(sorted(hot_anchors), np.int64))
        return Counter(
            anchor
            for anchor, _ in set(
                zip(passages.anchor.tolist(), passages.digest.tolist())
            )
        )

    hot_anchors = [
        anchor for anchor, count in count_distinct_passages([]).items() if count > 20
    ]
    assert hot_anchors and max(count_distinct_passages(hot_anchors).values()) <= 20


@pytest.mark.parametrize("crowd", [1, 10_000])
def test_injected_duplicates_and_edge_cases_match_reference(spark, crowd):
    rows = [
        (n, f"{prose(n, n)} {prose(100, 55)} {prose(n + 200, 40)}") for n in range(40)
    ]
    rows += [(50 + n, f"start{n} {prose(101, 34)} end{n}") for n in range(2)]
    rows += [(60, f"x {prose(102, 35)} y"), (61, prose(102, 35).replace(" ", "\n\t "))]
    rows += [
        (62, f"{prose(103, 36)} between {prose(103, 36)}"),
        (63, prose(104, 40)),
        (64, prose(104, 40).upper()),
    ]
    rows += [
        (70, "same " * 35),
        (71, "again " * 36),
        (72, "tick tock " * 18),
        (73, "one two three " * 400),
    ]
    assert_matches_reference(spark, rows + make_edge_case_documents(), 35, crowd=crowd)


def test_short_windows_with_small_vocabulary_match_reference(spark):
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randrange(60)))) for n in range(60)]
    assert_matches_reference(spark, rows, 8, anchor_words=3, shard_words=50, crowd=30)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " a\tb  c d e\n\nf "), (2, "c d e g c d e"), (3, None), (4, "")]
    result = (
        remove_duplicate_substrings(make_df(spark, rows), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [" a\tb  f ", "g ", None, ""]
    assert [list(map(tuple, row.removed)) for row in result] == [
        [(2, 5)],
        [(0, 3), (4, 7)],
        [],
        [],
    ]


def test_empty_input_returns_empty_result(spark):
    assert remove_duplicate_substrings(make_df(spark, [])).isEmpty()


def test_repeated_substrings_query_hashes_retained_words(spark, small_tables):
    docs = queries.table(spark, small_tables, "documents").orderBy("doc_id").collect()
    expected = [
        hashlib.sha256(" ".join(words).encode()).hexdigest()
        for words in reference_deduplicated_words([doc.text for doc in docs], 35)
    ]
    assert [
        row.kept_sha256
        for row in sorted(queries.repeated_substrings(spark, small_tables).collect())
    ] == expected


def test_many_duplicate_rows_get_identical_removed_spans(spark):
    docs = spark.range(30_000).selectExpr("7L AS doc_id", f"'{prose(7, 60)}' AS text")
    result_counts = (
        remove_duplicate_substrings(docs)
        .groupBy("text", "n_removed", "removed")
        .count()
    )
    assert result_counts.collect() == [("", 60, [(0, 60)], 30_000)]
