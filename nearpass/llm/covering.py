"""Cluster 64-bit fingerprints by Hamming distance, by replicating them to the anchor points of a covering code.

See Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce", 2014.

The anchors are the codewords of the length-31 Hamming code plus a free bit: 2^27 points that cover all 32-bit
words with radius 1. Each half of a fingerprint is indexed at its nearest (home) anchor and probes every anchor
within the covering radius plus the threshold, so it finds all halves within the threshold at their home anchors.

The code is applied to each half because two fingerprints within ``d`` bits have a half within ``d // 2``.
For ``d = 3`` this needs 32 replicas per fingerprint, whereas radius 1 over all 64 bits would need ten thousand.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from nearpass.llm.arrays import concat_ranges, slice_by_size
from nearpass.llm.rows import get_shuffle_partitions
from nearpass.llm.tasks import ship_package
from nearpass.operators.components import find_connected_components
from nearpass.scratch import materialize

COVERING_RADIUS = 1

_HALF_BITS = 32
_EDGE_SCHEMA = "node long, root long"
_PAIRS_PER_BATCH = 1 << 20
_EDGES_PER_TASK = 1_000_000


def anchor_offsets(radius: int) -> list[list[int]]:
    """Return, per syndrome, the XOR masks of at most ``radius`` bits that map a word with that syndrome to an anchor.

    A word's syndrome is the XOR of the positions of its set bits. Anchors have syndrome 0.
    """
    offsets = [[] for _ in range(_HALF_BITS)]
    for weight in range(radius + 1):
        for positions in combinations(range(_HALF_BITS), weight):
            offsets[reduce(xor, positions, 0)].append(
                sum(1 << position for position in positions)
            )
    return offsets


def find_fingerprint_components(
    fingerprints: DataFrame, max_distance: int, rows_per_group: int
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component. Roots themselves have no row.

    ``fingerprints`` holds distinct ``fingerprint`` values, each with a unique integer ``node``. Anchors are
    hashed into buckets of about ``rows_per_group`` replicas, and skewed buckets are split into tiles.
    """
    ship_package(fingerprints.sparkSession)
    offsets = anchor_offsets(COVERING_RADIUS + max_distance // 2)
    n_replicas = 2 * max(map(len, offsets)) * fingerprints.count()
    n_buckets = max(
        4 * get_shuffle_partitions(fingerprints),
        math.ceil(2 * n_replicas / rows_per_group),
    )
    replicas = _replicate_to_anchors(fingerprints, offsets).withColumn(
        "bucket", pmod(xxhash64("anchor"), lit(n_buckets))
    )
    groups = _tile_skewed_buckets(replicas, rows_per_group).groupBy("bucket", "tile")
    edges = materialize(
        groups.applyInArrow(
            lambda group: _link_similar_fingerprints(group, max_distance), _EDGE_SCHEMA
        )
    )
    # Merge edges within each task first, so the passes that shuffle have much shorter chains to resolve.
    n_tasks = edges.count() // _EDGES_PER_TASK + 1
    return find_connected_components(
        edges.coalesce(n_tasks).mapInArrow(_merge_edges, _EDGE_SCHEMA)
    )


def _replicate_to_anchors(
    fingerprints: DataFrame, offsets: list[list[int]]
) -> DataFrame:
    """Return one row per fingerprint and ``anchor`` within the radius. ``is_home`` marks each half's nearest anchor."""
    word = expr(f"shiftrightunsigned(fingerprint, {_HALF_BITS} * half)").bitwiseAND(
        (1 << _HALF_BITS) - 1
    )
    offsets_sql = ", ".join(
        f"array({', '.join(f'{offset}L' for offset in row)})" for row in offsets
    )
    halves = fingerprints.select(
        "*", explode(array(lit(0), lit(1))).alias("half")
    ).withColumn("word", word)
    exploded = halves.select(
        "*",
        posexplode(expr(f"array({offsets_sql})")[_syndrome("word")]).alias(
            "nearness", "offset"
        ),
    )
    anchor = col("word").bitwiseXOR(col("offset")) * 2 + col("half")
    return exploded.select(
        "node",
        "fingerprint",
        anchor.alias("anchor"),
        (col("nearness") == 0).alias("is_home"),
    )


def _syndrome(word_col: str) -> Column:
    def parity(check_bit: int) -> Column:
        mask = sum(
            1 << position for position in range(_HALF_BITS) if position & check_bit
        )
        return bit_count(col(word_col).bitwiseAND(mask)) % 2 * check_bit

    return reduce(add, map(parity, (1, 2, 4, 8, 16)))


def _tile_skewed_buckets(replicas: DataFrame, rows_per_group: int) -> DataFrame:
    """Add ``tile``, splitting skewed buckets into square grids. A fingerprint is indexed in a row and probes a column."""
    grid_sizes = replicas.groupBy("bucket").agg(
        ceil(count("*") / rows_per_group).cast("int").alias("side")
    )
    with_grid_size = replicas.join(
        materialize(grid_sizes.filter("side > 1")), "bucket", "left"
    ).fillna({"side": 1})
    salted = with_grid_size.selectExpr(
        "*",
        "pmod(hash(fingerprint), side) AS own",
        "explode(sequence(0, side - 1)) AS other",
    )
    build_role = "struct(own * side + other AS tile, true AS is_home, false AS visits)"
    probe_role = "struct(other * side + own AS tile, is_home AND other = own AS is_home, true AS visits)"
    roles = f"if(is_home AND other != own, array({probe_role}, {build_role}), array({probe_role}))"
    return salted.selectExpr(
        "bucket", "anchor", "node", "fingerprint", f"inline({roles})"
    )


def _link_similar_fingerprints(group: pa.Table, max_distance: int) -> pa.Table:
    """Join probe rows to home rows on anchor. Return a forest connecting the pairs within ``max_distance``."""
    anchors = group["anchor"].to_numpy()
    fingerprints = group["fingerprint"].to_numpy().view(np.uint64)
    build_rows, probe_rows = (
        np.flatnonzero(group[role].to_numpy()) for role in ("is_home", "visits")
    )
    build_rows = build_rows[np.argsort(anchors[build_rows])]
    starts = np.searchsorted(anchors[build_rows], anchors[probe_rows])
    n_candidates = (
        np.searchsorted(anchors[build_rows], anchors[probe_rows], "right") - starts
    )

    union_find = _UnionFind(group["node"].to_numpy())
    for batch in slice_by_size(n_candidates, _PAIRS_PER_BATCH):
        left = np.repeat(probe_rows[batch], n_candidates[batch])
        right = build_rows[concat_ranges(starts[batch], n_candidates[batch])]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        union_find.join(left[is_match], right[is_match])
    return union_find.links()


def _merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge(edges: pa.Table) -> list[pa.RecordBatch]:
        union_find = _UnionFind(
            np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
        )
        union_find.join(*np.arange(2 * len(edges)).reshape(2, -1))
        return union_find.links().to_batches()

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGES_PER_TASK:
            yield from merge(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield from merge(pa.Table.from_batches(buffer))


class _UnionFind:
    """Disjoint sets of nodes, addressed by row index. Each set is rooted at its smallest node."""

    def __init__(self, node_ids: np.ndarray):
        self._nodes, self._index_of_row = np.unique(node_ids, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def join(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        endpoints = self._roots[self._index_of_row[np.stack([left_rows, right_rows])]]
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(self._roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents
            endpoints = self._roots[endpoints]

    def links(self) -> pa.Table:
        children = np.flatnonzero(self._roots != np.arange(len(self._roots)))
        return pa.table(
            {"node": self._nodes[children], "root": self._nodes[self._roots[children]]}
        )
