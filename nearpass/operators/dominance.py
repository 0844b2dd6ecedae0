"""Compute the exact three-dimensional Pareto front at any scale, without pairwise row comparisons.

A point dominates another if it is no higher in any cost and lower in at least one.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit, sequence

from nearpass.functions.numbers import sql_double
from nearpass.operators.ordered import (
    OrderedGroups,
    running_min,
    add_row_numbers,
    scan_groups,
)
from nearpass.scratch import materialize

_POINT_COLUMNS = ["_x", "_y", "_z"]
_WEIGHTS = [weights for weights in product((1, 3, 9), repeat=3) if 1 in weights]


def find_pareto_front(df: DataFrame, costs: Sequence[Column]) -> DataFrame:
    """Return the non-dominated rows for three finite ``costs``. Rows with equal costs are kept or dropped together."""
    points = materialize(df.withColumns(dict(zip(_POINT_COLUMNS, costs, strict=True))))
    candidates = points.filter(~_is_dominated_by_pivot(points))
    front = materialize(
        _find_non_dominated_points(candidates.select(*_POINT_COLUMNS).distinct())
    )
    return candidates.join(front, _POINT_COLUMNS, "left_semi").select(*df.columns)


def _is_dominated_by_pivot(points: DataFrame) -> Column:
    """Build a cheap pruning predicate: pivots that minimize a few weighted scores usually dominate most points."""
    scaled = [f"signum({axis}) * log1p(abs({axis}))" for axis in _POINT_COLUMNS]
    scores = (
        " + ".join(f"{weight} * {cost}" for weight, cost in zip(weights, scaled))
        for weights in _WEIGHTS
    )
    pivots = set(
        points.selectExpr(
            *(f"min_by(struct(_x, _y, _z), {score})" for score in scores)
        ).first()
    ) - {None}
    predicates = (
        f"(_x >= {x} AND _y >= {y} AND _z >= {z} AND (_x > {x} OR _y > {y} OR _z > {z}))"
        for x, y, z in (map(sql_double, pivot) for pivot in pivots)
    )
    return expr(" OR ".join(predicates) or "false")


def _find_non_dominated_points(points: DataFrame) -> DataFrame:
    """Find the Pareto front of distinct points by divide and conquer, processing all levels in one scan.

    In lexicographic order, a point can only be dominated by an earlier one. Any two points lie in
    opposite halves of exactly one aligned block of 2, 4, 8, ... ranks. Each block is scanned in ``_y``
    order; a second-half point is dominated if its ``_z`` is at least the first half's running minimum.
    """
    ranked = add_row_numbers(points, _POINT_COLUMNS, "_rank")
    levels = sequence(lit(0), lit(max(0, ranked.count().bit_length() - 1)))
    halves = ranked.select(
        "_rank", "_y", "_z", explode(levels).alias("level")
    ).selectExpr(
        "*", "shiftright(_rank, level + 1) AS block", "getbit(_rank, level) AS half"
    )

    def find_dominated_ranks(df: DataFrame, blocks: OrderedGroups) -> DataFrame:
        scanned = blocks.before(df, best_z=running_min(expr("if(half = 0, _z, NULL)")))
        return scanned.filter("half = 1 AND best_z <= _z").select("_rank")

    dominated_ranks = scan_groups(
        halves, ["level", "block"], ["_y", "_rank"], find_dominated_ranks
    )
    return ranked.join(dominated_ranks, "_rank", "left_anti").select(*_POINT_COLUMNS)
