"""Tests for nearest neighbour search against a brute-force reference."""

from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from nearpass.llm import queries
from nearpass.llm.hilbert import hilbert_keys
from nearpass.llm.neighbours import CurveSearchConfig, find_nearest_neighbours
from tests.llm.corpus import make_df, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def recall_at_k(rows: list, vectors: np.ndarray, query_ids: range, k: int) -> float:
    neighbours_by_query, hits = defaultdict(list), 0
    for row in sorted(rows):
        neighbours_by_query[row.query_id].append(row)
    assert list(neighbours_by_query) == list(query_ids)
    for query_id, neighbours in neighbours_by_query.items():
        scores = vectors.astype(float) @ vectors[query_id].astype(float)
        scores[query_id] = -np.inf
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert [row.score for row in neighbours] == pytest.approx(
            sorted((scores[row.vec_id] for row in neighbours), reverse=True)
        )
        hits += len(
            {row.vec_id for row in neighbours} & set(np.argsort(-scores)[:k].tolist())
        )
    return hits / (k * len(neighbours_by_query))


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_with_varying_norms_and_windows_spanning_blocks(spark, caplog):
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(60, 16))[rng.integers(0, 60, 6_000)] + rng.normal(
        0, 0.3, (6_000, 16)
    )
    vectors = (directions * rng.uniform(0.8, 1.2, (6_000, 1))).astype(np.float32)
    points = make_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    with caplog.at_level("INFO", "nearpass.llm.neighbours"):
        config = CurveSearchConfig(probe_queries=100, block_rows=500)
        rows = find_nearest_neighbours(
            points.filter("vec_id % 20 = 0"), points, 10, config
        ).collect()
    assert recall_at_k(rows, vectors, range(0, 6_000, 20), 10) >= 0.9
    window_radius, _ = caplog.records[-1].args
    assert window_radius < 300


def test_handles_edge_cases_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [3.0]),
        (3, [2.0, 9.0]),
        (3, [2.0, 9.0]),
        (3, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [
        *enumerate(invalid_vectors, 4),
        *((vec_id, [2.0, 0.0]) for vec_id in range(100, 400)),
    ]
    points = with_conflicting_columns(make_df(spark, rows, VECTORS_SCHEMA))
    result = find_nearest_neighbours(
        points.filter("vec_id IN (1, 4, 6, 100, 399)"), points, 3
    )
    assert sorted(map(tuple, result.collect())) == [
        *[(1, 1, 2, 3.0), (1, 2, 3, 2.0), (1, 3, 100, 2.0)],
        *[(100, 1, 2, 6.0), (100, 2, 3, 4.0), (100, 3, 101, 4.0)],
        *[(399, 1, 2, 6.0), (399, 2, 3, 4.0), (399, 3, 100, 4.0)],
    ]


def test_handles_fewer_than_k_candidates(spark):
    points = make_df(spark, [(1, [1.0]), (2, [-2.0])], VECTORS_SCHEMA)
    assert sorted(map(tuple, find_nearest_neighbours(points, points, 5).collect())) == [
        (1, 1, 2, -2.0),
        (2, 1, 1, -2.0),
    ]
    assert find_nearest_neighbours(points, points.limit(0), 5).isEmpty()
    assert find_nearest_neighbours(points.limit(0), points, 5).isEmpty()


def test_nearest_embeddings_query_recall(spark, medium_tables):
    vectors = np.array(
        [
            row.embedding
            for row in sorted(
                queries.table(spark, medium_tables, "embeddings").collect()
            )
        ]
    )
    rows = queries.nearest_embeddings(spark, medium_tables).collect()
    assert recall_at_k(rows, vectors, range(0, len(vectors), 20), 20) >= 0.9
