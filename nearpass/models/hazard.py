"""Predict the hazard flag from size, speed and distance to detect suspect or defaulted flags."""

import logging
from dataclasses import astuple, dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, exp, expr, floor
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, StringType

from nearpass.functions.numbers import sql_double
from nearpass.models.points import AXES
from nearpass.schemas import KEY, build_schema
from nearpass.sources.literal import create_literal_df

log = logging.getLogger(__name__)

# Hazard rises sharply with size and falls with distance, so the log-odds can change slope at these knots.
_KNOTS = {
    "log_size": (0.1, 0.14, 0.2, 0.3, 0.5),
    "log_distance": (1e6, 7.5e6, 2e7),
}
_SCORE_BINS = 10_000
_MODEL_SCHEMA = build_schema(
    terms=ArrayType(StringType()),
    weights=ArrayType(DoubleType()),
    intercept=DoubleType(),
    settled=BooleanType(),
)


class ClassificationMetrics(NamedTuple):
    """Evaluation metrics for predicted probabilities. ROC AUC is None unless both classes are present."""

    n_rows: int
    area_under_roc: float | None
    mean_squared_error: float | None


@dataclass(frozen=True)
class HazardModel:
    """A logistic hazard model whose log-odds are ``intercept`` plus the weighted ``terms`` (SQL over the axes)."""

    terms: list[str]
    weights: list[float]
    intercept: float
    settled: bool = True

    def score(self, points: DataFrame) -> DataFrame:
        """Return each point's key, actual flag and predicted hazard probability."""
        weighted_sum = " + ".join(
            f"{sql_double(weight)} * {term}"
            for weight, term in zip(self.weights, self.terms)
        )
        log_odds = expr(weighted_sum or "0D") + self.intercept
        return points.select(
            *KEY, "hazardous", (1 / (1 + exp(-log_odds))).alias("probability")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet to a new directory."""
        create_literal_df(spark, [astuple(self)], _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "HazardModel":
        """Load a model written by ``save``."""
        return cls(*spark.read.schema(_MODEL_SCHEMA).parquet(path).first())


def fit_hazard_model(
    points: DataFrame, cells_per_decade: int | None = 20, max_iterations: int = 100
) -> HazardModel:
    """Fit a logistic regression of ``hazardous`` on piecewise linear features; with no points it predicts 0.5.

    Points are first aggregated by class and grid cell into weighted samples. This takes one scan, and
    the optimizer then iterates over a table that barely grows with the input. ``cells_per_decade`` sets
    the grid resolution; if None, only identical points are aggregated. ``settled`` is false if the fit
    does not converge within ``max_iterations``.
    """
    if points.isEmpty():
        return HazardModel([], [], 0.0)
    cell_keys = (
        floor(col(axis) * cells_per_decade) if cells_per_decade else col(axis) + 0
        for axis in AXES
    )
    centroid = (avg(axis).alias(axis) for axis in AXES)
    binned_df = points.groupBy("hazardous", *cell_keys).agg(
        count("*").alias("n"), *centroid
    )
    terms = [
        *AXES,
        *(
            f"greatest({axis} - log10({knot}), 0)"
            for axis, knots in _KNOTS.items()
            for knot in knots
        ),
    ]
    features = array_to_vector(expr(f"array({', '.join(terms)})"))
    training_df = binned_df.select(
        features.alias("features"), col("hazardous").cast("double").alias("label"), "n"
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="n",
        regParam=1e-4,
        maxIter=max_iterations,
        tol=1e-4,
    )
    model = regression.fit(training_df)
    converged = model.summary.totalIterations < max_iterations
    if not converged:
        log.warning(
            "the hazard model has not settled after %d iterations", max_iterations
        )
    return HazardModel(
        terms, model.coefficients.toArray().tolist(), model.intercept, converged
    )


def report_metrics(predictions: DataFrame) -> ClassificationMetrics:
    """Compute and log the metrics in one pass. ROC AUC uses probabilities binned to four decimal places."""
    squared_error = F.pow(col("probability") - col("hazardous").cast("double"), 2)
    bins = (
        predictions.groupBy(floor(col("probability") * _SCORE_BINS))
        .agg(count_if("hazardous"), count_if(~col("hazardous")), F.sum(squared_error))
        .collect()
    )
    n_positive = n_negative = 0
    concordant_pairs = total_error = 0.0
    for _, bin_positives, bin_negatives, bin_error in sorted(bins):
        concordant_pairs += bin_positives * (n_negative + bin_negatives / 2)
        n_positive += bin_positives
        n_negative += bin_negatives
        total_error += bin_error
    n_rows = n_positive + n_negative
    n_pairs = n_positive * n_negative
    metrics = ClassificationMetrics(
        n_rows,
        concordant_pairs / n_pairs if n_pairs else None,
        total_error / n_rows if n_rows else None,
    )
    log.info(
        "hazard model on %d rows: area under ROC %s, mean squared error %s", *metrics
    )
    return metrics
