"""Tests for the distributed operators against brute-force references, using adversarial inputs."""

import math
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from nearpass.operators import ordered
from nearpass.operators.components import find_connected_components
from nearpass.operators.dominance import find_pareto_front
from nearpass.operators.ordered import (
    running_max,
    running_min,
    add_row_numbers,
    scan_groups,
    total,
)
from tests.rows import collect_sorted_tuples


def table(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, map(list, zip(*rows))))))


def test_row_numbers_are_contiguous_and_ordered(spark):
    unsorted_df = spark.range(400_000).select(xxhash64("id").alias("value"))
    numbered_df = add_row_numbers(unsorted_df, ["value"], "place")
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    result = numbered_df.toArrow().to_pydict()
    assert result["place"] == list(range(1, 400_001))
    assert result["value"] == sorted(result["value"])
    assert add_row_numbers(
        unsorted_df.filter("value = 0"), ["value"], "place"
    ).isEmpty()


@pytest.mark.parametrize("min_rows_to_split", [1, 10**9], ids=["split", "whole"])
def test_running_aggregates_match_brute_force(spark, monkeypatch, min_rows_to_split):
    monkeypatch.setattr(ordered, "MIN_ROWS_TO_SPLIT", min_rows_to_split)
    random = Random(2)
    rows = [
        (
            random.choice([0, random.randrange(60)]),
            step,
            random.choice([None, random.randrange(-50, 50)]),
        )
        for step in random.sample(range(900), 900)
    ]
    observed_splits = []

    def scan(df, groups):
        observed_splits.append(groups.piece)
        aggregated_df = groups.before(
            df, so_far=total("value"), best=running_max("value")
        )
        return groups.before(aggregated_df, worst=running_min("value")).select(
            "step", "so_far", "best", "worst"
        )

    def compute_expected(key, step, _):
        preceding = [
            value for k, s, value in rows if k == key and s < step and value is not None
        ]
        return (
            step,
            sum(preceding) if preceding else None,
            max(preceding, default=None),
            min(preceding, default=None),
        )

    result = scan_groups(
        table(spark, rows, "key", "step", "value"), ["key"], ["step"], scan
    )
    assert collect_sorted_tuples(result) == sorted(
        compute_expected(*row) for row in rows
    )
    assert any(observed_splits) == (min_rows_to_split == 1)


@pytest.mark.parametrize("step", ["id", "0"], ids=["versions", "copies"])
def test_hot_key_is_split_across_tasks(spark, step):
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, -1, id) AS key", f"{step} AS step"
    )

    def scan(df, groups):
        counted_df = groups.before(df, n_before=total(lit(1)))
        return counted_df.select("key", "n_before", spark_partition_id().alias("task"))

    hot_key_result = (
        scan_groups(skewed_df, ["key"], ["step"], scan)
        .filter("key = -1")
        .toArrow()
        .to_pydict()
    )
    assert sorted(n_before or 0 for n_before in hot_key_result["n_before"]) == list(
        range(100_000)
    )
    assert max(Counter(hot_key_result["task"]).values()) <= 25_000


def chain_edges(nodes):
    return list(zip(nodes, nodes[1:]))


GRAPHS = {
    "rising chain": chain_edges(range(130)),
    "shuffled chain": chain_edges(Random(3).sample(range(130), 130)),
    "hubs, cycles and loops": [
        *((99, spoke) for spoke in range(50)),
        *chain_edges([60, 61, 62, 60]),
        (70, 70),
        (5, 99),
    ],
    "random": list(
        zip(Random(4).choices(range(300), k=170), Random(5).choices(range(300), k=170))
    ),
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_match_brute_force(spark, shape):
    neighbours = defaultdict(set)
    for src, dst in GRAPHS[shape]:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {}
    for root in sorted(neighbours):
        frontier = {root} - roots.keys()
        while frontier:
            roots |= dict.fromkeys(frontier, root)
            frontier = (
                set().union(*(neighbours[node] for node in frontier)) - roots.keys()
            )
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert (
        collect_sorted_tuples(
            find_connected_components(table(spark, GRAPHS[shape], "one", "other"))
        )
        == expected
    )


def on_a_plane(random):
    """Sample a point on or near the plane x + y + z = 0, where no point dominates another, so few can be pruned early."""
    x, y = random.randrange(40), random.randrange(40)
    return x, y, random.choice([0, 0, 1, 3]) - x - y


POINT_GENERATORS = {
    "scattered": lambda random: [random.gauss(0, 1) for _ in range(3)],
    "full of ties": lambda random: random.sample([0, 1, 2, 2, 3], 3),
    "mostly unbeaten": on_a_plane,
    "extreme": lambda random: [
        random.choice([-1, 1]) * math.exp(random.uniform(-700, 700)) for _ in range(3)
    ],
}


@pytest.mark.parametrize("cloud", POINT_GENERATORS)
def test_pareto_front_matches_brute_force(spark, cloud):
    random = Random(6)
    points = [tuple(map(float, POINT_GENERATORS[cloud](random))) for _ in range(400)]

    def is_dominated(point):
        return any(
            other != point and all(map(float.__le__, other, point)) for other in points
        )

    pareto_front_df = find_pareto_front(
        table(spark, points, "x", "y", "z"), [col("x"), col("y"), col("z")]
    )
    assert collect_sorted_tuples(pareto_front_df) == sorted(
        point for point in points if not is_dominated(point)
    )
