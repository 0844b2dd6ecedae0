"""Approximate maximum inner product search using multiple Hilbert curves.

Points and queries are sorted together along each curve. A query's candidates are the points within a search
radius of its position. Candidates from all curves are merged and reranked by exact inner product. The radius
is calibrated as the smallest that achieves the target recall on a sample of the queries.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    floor,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from nearpass.llm.arrays import sizes_to_segment_ids, concat_ranges
from nearpass.llm.hilbert import HilbertCurves
from nearpass.llm.tasks import ship_package
from nearpass.operators.ordered import add_row_numbers
from nearpass.scratch import materialize

log = logging.getLogger(__name__)

_SCORED_SCHEMA = "query long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_QUERIES_PER_BATCH = 64


@dataclass(frozen=True)
class CurveSearchConfig:
    """Search parameters. All points are indexed; sampling is only used to fit the curves and estimate recall."""

    n_curves: int = 16
    recall: float = 0.97
    fit_rows: int = 4_096
    probe_queries: int = 256
    block_rows: int = 8_192
    seed: int = 0


def find_nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    config: CurveSearchConfig = CurveSearchConfig(),
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Points with the query's own id are
    excluded, and ties are broken by ascending id. Rows are dropped if the id or vector is null, or if the vector is
    empty, all zeros or contains a null or non-finite value. Shorter vectors are zero-padded. Rows are deduplicated
    by id, keeping the lexicographically greatest vector. The result is empty if either input is empty.
    """
    spark = points.sparkSession
    ship_package(spark)
    # Fetch k + 1 candidates, since one of them may be the query itself.
    n_candidates = k + 1
    vector_window = Window.partitionBy("vector").orderBy("id")
    # Among duplicate vectors only the smallest ids can make the top k, and duplicate queries share their results.
    points = materialize(
        _select_valid_vectors(points)
        .withColumn("copy", row_number().over(vector_window))
        .filter(f"copy <= {n_candidates}")
    )
    valid_queries = materialize(_select_valid_vectors(queries))
    queries = materialize(valid_queries.groupBy("vector").agg(F.min("id").alias("id")))
    entries = points.selectExpr(
        "false AS is_query", "id", "vector", "norm"
    ).unionByName(
        queries.selectExpr("true AS is_query", "id", "vector"), allowMissingColumns=True
    )
    dim, max_norm, has_queries = entries.agg(
        F.max(size("vector")), F.max("norm"), F.max("is_query")
    ).first()
    if not (max_norm and has_queries):
        return spark.createDataFrame([], _RESULT_SCHEMA)

    sample = _to_matrix(_sample(points, config.fit_rows)["vector"], dim)
    positions = _index_on_curves(
        entries, HilbertCurves.fit(sample, max_norm, config.n_curves, config.seed), dim
    )
    ground_truth = _exact_neighbours(
        _sample(queries, config.probe_queries), points, dim, n_candidates
    )
    radius = max(
        4 * n_candidates,
        _calibrate_search_radius(ground_truth, positions, config.recall),
    )
    log.info(
        "searching %d places to either side on each of %d curves",
        radius,
        config.n_curves,
    )

    position = col("place")
    margin = col("is_query").cast("long") * radius
    block_bounds = (
        floor(bound / config.block_rows)
        for bound in (position - margin, position + margin)
    )
    block_entries = positions.join(entries.drop("norm"), ["is_query", "id"]).withColumn(
        "block", explode(sequence(*block_bounds))
    )
    candidates = block_entries.groupBy("curve", "block").applyInArrow(
        lambda block: _search_block(block, dim, radius, n_candidates), _SCORED_SCHEMA
    )

    query_mapping = valid_queries.selectExpr("id AS query_id", "vector").join(
        queries.withColumnRenamed("id", "query"), "vector"
    )
    neighbours = query_mapping.drop("vector").join(
        materialize(_top_k_per_query(candidates.distinct(), "query", n_candidates)),
        "query",
    )
    return _top_k_per_query(
        neighbours.filter("vec_id != query_id"), "query_id", k
    ).select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
    )
    norm = expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")
    valid = vectors.withColumn("norm", norm).filter(
        "id IS NOT NULL AND norm > 0 AND norm < double('inf')"
    )
    return (
        valid.groupBy("id")
        .agg(F.max(struct("vector", "norm")).alias("row"))
        .select("id", "row.*")
    )


def _sample(df: DataFrame, n_rows: int) -> pa.Table:
    return (
        df.select("id", "vector").orderBy(xxhash64("id"), "id").limit(n_rows).toArrow()
    )


def _top_k_per_query(scored: DataFrame, query_col: str, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(query_col).orderBy(desc("score"), "vec_id")
    )
    return scored.withColumn("rank", rank).filter(col("rank") <= k)


def _index_on_curves(entries: DataFrame, curves: HilbertCurves, dim: int) -> DataFrame:
    """Range-partition entries by curve and Hilbert key and assign row numbers, breaking ties by hash."""

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = curves.keys(
                _to_matrix(batch["vector"], dim), np.asarray(batch["is_query"])
            )
            yield batch.select(["is_query", "id"]).append_column(
                "keys", pa.array(list(keys))
            )

    keyed = materialize(
        entries.mapInArrow(add_keys, "is_query boolean, id long, keys array<long>")
    )
    by_curve = keyed.select("is_query", "id", posexplode("keys").alias("curve", "key"))
    return add_row_numbers(
        by_curve, ["curve", "key", xxhash64("curve", "id"), "id", "is_query"], "place"
    ).drop("key")


def _exact_neighbours(
    probes: pa.Table, points: DataFrame, dim: int, k: int
) -> DataFrame:
    """Compute the exact neighbours of the probe queries with one brute-force scan of all points."""
    probe_ids = probes["id"].to_numpy()
    probe_vectors = _to_matrix(probes["vector"], dim)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _rerank(
                probe_ids,
                probe_vectors,
                batch["id"].to_numpy(),
                _to_matrix(batch["vector"], dim),
                k,
            )

    return _top_k_per_query(
        points.select("id", "vector").mapInArrow(score_batches, _SCORED_SCHEMA),
        "query",
        k,
    ).filter("query != vec_id")


def _calibrate_search_radius(
    ground_truth: DataFrame, positions: DataFrame, recall: float
) -> int:
    """Return the ``recall`` quantile of each true neighbour's minimum distance to its query across curves."""
    query_positions = positions.filter("is_query").selectExpr(
        "id AS query", "curve", "place AS start"
    )
    pairs = query_positions.join(
        broadcast(ground_truth.selectExpr("query", "vec_id AS id")), "query"
    )
    pair_positions = positions.filter("NOT is_query").join(
        broadcast(pairs), ["id", "curve"]
    )
    gaps = (
        pair_positions.groupBy("query", "id")
        .agg(expr("min(abs(place - start)) AS gap"))
        .toArrow()["gap"]
        .to_numpy()
    )
    return int(np.quantile(gaps, recall, method="higher")) if len(gaps) else 0


def _search_block(block: pa.Table, dim: int, radius: int, k: int) -> pa.Table:
    """Return the block's top ``k`` points for each query whose search window overlaps it."""
    block = block.sort_by("place")
    ids = block["id"].to_numpy()
    positions = block["place"].to_numpy()
    vectors = _to_matrix(block["vector"], dim)
    query_indices = np.flatnonzero(block["is_query"].to_numpy())
    point_indices = np.flatnonzero(~block["is_query"].to_numpy())
    point_ids = ids[point_indices]
    point_positions = positions[point_indices]
    point_vectors = vectors[point_indices]
    results = []
    for batch in np.array_split(
        query_indices, len(query_indices) // _QUERIES_PER_BATCH + 1
    ):
        low, high = (
            np.searchsorted(point_positions, bound)
            for bound in (positions[batch] - radius, positions[batch] + radius + 1)
        )
        candidates = slice(low.min(initial=len(point_indices)), high.max(initial=0))
        in_window = (
            np.abs(point_positions[candidates] - positions[batch, None]) <= radius
        )
        results.append(
            _rerank(
                ids[batch],
                vectors[batch],
                point_ids[candidates],
                point_vectors[candidates],
                k,
                in_window,
            )
        )
    return pa.Table.from_batches(results)


def _rerank(
    query_ids: np.ndarray,
    queries: np.ndarray,
    point_ids: np.ndarray,
    points: np.ndarray,
    k: int,
    mask: np.ndarray | bool = True,
) -> pa.RecordBatch:
    """Return each query's top ``k`` points by inner product, among those allowed by ``mask``.

    Floating-point rounding in a matrix product depends on its shape, so it is only used to build a shortlist.
    Shortlisted pairs are rescored individually, so that a pair gets the same score in every batch.
    """
    approx_scores = np.where(mask, queries @ points.T, -np.inf)
    threshold = (
        np.partition(approx_scores, -k, axis=1)[:, -k]
        if len(points) >= k
        else np.full(len(queries), -np.inf)
    )
    tolerance = (
        1e-12
        * np.abs(queries).sum(axis=1)
        * max(points.max(initial=0), -points.min(initial=0))
    )
    rows, columns = np.nonzero(
        (approx_scores >= (threshold - tolerance)[:, None]) & mask
    )
    scores = (queries[rows] * points[columns]).sum(axis=1)
    order = np.lexsort([point_ids[columns], -scores, rows])
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return pa.record_batch(
        {
            "query": query_ids[rows[top_k]],
            "vec_id": point_ids[columns[top_k]],
            "score": scores[top_k],
        }
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = vectors.flatten().to_numpy().astype(np.float64)
    lengths = vectors.value_lengths().to_numpy()
    if len(values) == len(vectors) * dim:
        return values.reshape(-1, dim)
    matrix = np.zeros((len(vectors), dim))
    matrix[
        sizes_to_segment_ids(lengths), concat_ranges(np.zeros_like(lengths), lengths)
    ] = values
    return matrix
