"""K-means clustering of approaches on standardized size, speed and distance."""

import logging
from dataclasses import astuple, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    stddev_pop,
)
from pyspark.sql.types import ArrayType, BooleanType, DoubleType

from nearpass.functions.numbers import sql_double
from nearpass.models.points import AXES, standardized
from nearpass.schemas import KEY, build_schema
from nearpass.sources.literal import create_literal_df

log = logging.getLogger(__name__)

_VECTOR = ArrayType(DoubleType())
_MODEL_SCHEMA = build_schema(
    means=_VECTOR, deviations=_VECTOR, centres=ArrayType(_VECTOR), settled=BooleanType()
)

# The centroid initialization grid has at most 41^3 cells, regardless of the input.
_CELLS_PER_DEVIATION = 5
_MAX_CELL_INDEX = 20
_GRID_PASSES = 200


@dataclass(frozen=True)
class ClusterModel:
    """A fitted k-means model: per-axis scaling, standardized centroids and a convergence flag."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]
    settled: bool = True

    def assign(self, points: DataFrame) -> DataFrame:
        """Return each point's key and the index of its nearest centroid."""
        return points.select(*KEY, self.nearest().alias("cluster_id"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet to a new directory."""
        create_literal_df(spark, [astuple(self)], _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClusterModel":
        """Load a model written by ``save``."""
        return cls(*spark.read.schema(_MODEL_SCHEMA).parquet(path).first())

    def coordinates(self) -> list[str]:
        """Return SQL expressions for a point's standardized coordinates."""
        return list(map(standardized, AXES, self.means, self.deviations))

    def distances(self) -> Column:
        """Return an array of squared distances from a point to each centroid."""

        def squared_distance(centroid: list[float]) -> str:
            return " + ".join(
                f"pow({axis} - {sql_double(x)}, 2)"
                for axis, x in zip(self.coordinates(), centroid)
            )

        return expr(f"array({', '.join(map(squared_distance, self.centres))})")

    def nearest(self) -> Column:
        """Return the index of the nearest centroid, breaking ties by lowest index."""
        distances = self.distances()
        return (array_position(distances, array_min(distances)) - 1).cast("int")


def fit_clusters(
    points: DataFrame, k: int = 5, tolerance: float = 0.005, max_passes: int = 100
) -> ClusterModel:
    """Run Lloyd's algorithm until the fraction of reassigned points is at most ``tolerance``.

    Each iteration is a full scan, so centroids are initialized from a coarse histogram, which
    usually cuts dozens of iterations to two. ``settled`` is false if the fit does not converge
    within ``max_passes``.
    """
    means, stddevs = points.agg(
        array(*map(avg, AXES)), array(*map(stddev_pop, AXES))
    ).first()
    origin = [0.0] * len(AXES)
    if None in means:
        return ClusterModel(origin, origin, [origin])
    model = ClusterModel(means, stddevs, [origin])
    previous = None
    model = replace(model, centres=_init_centres(points, model, k))
    for _ in range(max_passes):
        is_reassigned = (
            lit(True) if previous is None else previous.nearest() != col("cluster")
        )
        clusters = (
            points.withColumn("cluster", model.nearest())
            .groupBy("cluster")
            .agg(
                _mean_point(model).alias("centre"),
                count("*").alias("n"),
                count_if(is_reassigned).alias("n_moved"),
            )
            .collect()
        )
        centroids = [cluster.centre for cluster in sorted(clusters)]
        if len(centroids) < k and (
            outlier := _farthest_point(points, replace(model, centres=centroids))
        ):
            previous = None
            model = replace(model, centres=[*centroids, outlier])
        elif sum(cluster.n_moved for cluster in clusters) <= tolerance * sum(
            cluster.n for cluster in clusters
        ):
            return previous
        else:
            previous = model
            model = replace(model, centres=centroids)
    log.warning("the clusters have not settled after %d passes", max_passes)
    return replace(model, settled=False)


def _mean_point(model: ClusterModel) -> Column:
    return expr(f"array({', '.join(f'avg({axis})' for axis in model.coordinates())})")


def _farthest_point(points: DataFrame, model: ClusterModel) -> list[float] | None:
    """Return the point farthest from its nearest centroid, or None if every point lies on a centroid."""
    point = expr(f"array({', '.join(model.coordinates())})")
    distance = array_min(model.distances())
    farthest, max_distance = points.agg(
        max_by(point, distance), F.max(distance)
    ).first()
    return farthest if max_distance > 1e-20 else None


def _init_centres(points: DataFrame, model: ClusterModel, k: int) -> list[list[float]]:
    """Run weighted k-means on histogram cells, seeded by each axis's quantile bins, and return the best centroids."""
    cell_indices = (
        expr(
            f"least(greatest(rint({axis} * {_CELLS_PER_DEVIATION}), -{_MAX_CELL_INDEX}), {_MAX_CELL_INDEX})"
        )
        for axis in model.coordinates()
    )
    histogram = points.groupBy(*cell_indices).agg(
        _mean_point(model).alias("centre"), count("*").alias("n")
    )
    cells, weights = map(
        np.array, zip(*sorted(histogram.select("centre", "n").collect()))
    )

    def run_kmeans(axis: int) -> tuple[float, list[list[float]]]:
        order = np.argsort(cells[:, axis], kind="stable")
        labels = np.empty(len(cells), dtype=int)
        labels[order] = (
            (np.cumsum(weights[order]) - weights[order] / 2) * k // weights.sum()
        )
        for _ in range(_GRID_PASSES):
            cluster_sizes = np.bincount(labels, weights)
            centroids = np.column_stack(
                [np.bincount(labels, weights * column) for column in cells.T]
            )
            centroids = (
                centroids[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
            )
            costs = (centroids**2).sum(axis=1) - 2 * cells @ centroids.T
            if np.array_equal(labels, labels := costs.argmin(axis=1)):
                break
        return costs.min(axis=1) @ weights, centroids.tolist()

    return min(map(run_kmeans, range(len(AXES))))[1]
