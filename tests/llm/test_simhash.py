"""Tests for SimHash near-duplicate grouping against an all-pairs reference."""

import random

import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from nearpass.llm import queries
from nearpass.llm.covering import (
    COVERING_RADIUS,
    anchor_offsets,
    find_fingerprint_components,
)
from nearpass.llm.simhash import (
    drop_near_duplicates,
    fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    make_df,
    to_sorted_tuples,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    words_of,
)


def plain_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in words_of(text)]
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(simhashes: list[int], max_distance: int) -> list[int]:
    """Return the smallest index in each fingerprint's connected component."""
    labels = list(range(len(simhashes)))
    for i, value in enumerate(simhashes):
        neighbour_labels = {
            labels[j]
            for j in range(i + 1)
            if (value ^ simhashes[j]).bit_count() <= max_distance
        }
        labels = [
            min(neighbour_labels) if label in neighbour_labels else label
            for label in labels
        ]
    return labels


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aBÉ \n ", max_size=40), min_size=1, max_size=5))
def test_fingerprints_match_reference(texts):
    actual = fingerprints(pa.array(texts, pa.string())).view(pa.uint64())
    assert actual.to_pylist() == list(map(plain_fingerprint, texts))


def test_every_bit_pattern_has_anchor_within_covering_radius():
    assert all(
        offsets[0].bit_count() <= COVERING_RADIUS for offsets in anchor_offsets(2)
    )


@pytest.mark.parametrize(
    ("max_distance", "group_rows"), [(1, 100_000), (3, 100_000), (3, 150), (4, 100_000)]
)
def test_components_match_reference_for_chains_and_dense_clusters(
    spark, max_distance, group_rows
):
    rng, simhashes = random.Random(max_distance), set()
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(12):
            simhashes.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            )
    simhashes |= {sum(1 << bit for bit in rng.sample(range(32), 4)) for _ in range(200)}
    simhashes = sorted(simhashes)
    rows = [(node, value - (value >> 63 << 64)) for node, value in enumerate(simhashes)]
    roots = find_fingerprint_components(
        make_df(spark, rows, "node long, fingerprint long"), max_distance, group_rows
    )
    expected = [
        (node, root)
        for node, root in enumerate(reference_components(simhashes, max_distance))
        if node != root
    ]
    assert expected and sorted(map(tuple, roots.collect())) == expected


def test_handles_edge_cases_and_many_exact_duplicates(spark):
    original = prose(1, 3_000)
    rows = [(5, original), (4, f"{original} more"), (None, original.replace("a", "A"))]
    rows += [
        (1_000 + n, "one of very many copies") for n in range(300)
    ] + make_edge_case_documents()
    docs = with_conflicting_columns(make_df(spark, rows))
    groups = (
        find_near_duplicate_groups(docs)
        .select("doc_id", "component_id")
        .filter("doc_id < 1002 OR doc_id IS NULL")
    )
    singletons = [
        (doc_id, doc_id)
        for doc_id in (904, 905, 906, 907, 907, 908, 908, None, -(2**63))
    ]
    grouped = [
        (5, 4),
        (4, 4),
        (None, 4),
        (1_000, 1_000),
        (1_001, 1_000),
        *((n, 901) for n in (901, 902, 903, None)),
    ]
    assert to_sorted_tuples(groups.collect()) == to_sorted_tuples(singletons + grouped)

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [4, 1_000, 901, 904, 905, 906, 907, 908, 908, None, -(2**63)]
    assert to_sorted_tuples(
        deduplicated.select("doc_id").collect()
    ) == to_sorted_tuples(zip(expected))


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicate_groups(make_df(spark, [])).isEmpty()


def test_near_duplicates_query_matches_reference(spark, small_tables):
    docs = sorted(queries.table(spark, small_tables, "documents").collect())
    simhashes = [plain_fingerprint(doc.text) for doc in docs]
    components = reference_components(simhashes, 3)
    expected = [
        (doc.doc_id, f"{value:016x}", docs[root].doc_id)
        for doc, value, root in zip(docs, simhashes, components)
    ]
    assert (
        sorted(map(tuple, queries.near_duplicates(spark, small_tables).collect()))
        == expected
    )
