"""Multivariate outlier detection on size, speed and distance, to find unit errors and rare approaches."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_pop, expr

from nearpass.functions.numbers import sql_double
from nearpass.models.points import AXES, MIN_STDDEV, standardized
from nearpass.schemas import KEY

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
OUTLIER_THRESHOLD = 16.27

_MIN_EIGENVALUE = 1e-12


def score_points(points: DataFrame, threshold: float = OUTLIER_THRESHOLD) -> DataFrame:
    """Score each point by squared Mahalanobis distance from the mean, or null if the covariance is singular."""
    score = expr(_build_mahalanobis_expr(points) or "double(NULL)")
    return points.select(*KEY, score.alias("score")).withColumn(
        "is_unusual", col("score") > threshold
    )


def _build_mahalanobis_expr(points: DataFrame) -> str | None:
    covariance_expr = array(*(array(*(covar_pop(x, y) for y in AXES)) for x in AXES))
    n_points, means, covariance = points.agg(
        count("*"), array(*map(avg, AXES)), covariance_expr
    ).first()
    if n_points <= len(AXES):
        return None
    stddevs = np.sqrt(np.diag(covariance))
    if stddevs.min() < MIN_STDDEV:
        return None
    # The correlation matrix is scale-invariant, so a fixed threshold can test whether it is invertible.
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.array(covariance) / np.outer(stddevs, stddevs)
    )
    if eigenvalues.min() < _MIN_EIGENVALUE:
        return None
    z_scores = list(map(standardized, AXES, means, stddevs))
    whitened = (
        " + ".join(
            f"{sql_double(weight)} * {z_score}"
            for weight, z_score in zip(direction, z_scores)
        )
        for direction in (eigenvectors / np.sqrt(eigenvalues)).T
    )
    return " + ".join(f"pow({coordinate}, 2)" for coordinate in whitened)
