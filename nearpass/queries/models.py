"""Queries that fit a model and apply it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nearpass.days import DayRange
from nearpass.models.clusters import fit_clusters
from nearpass.models.diameters import impute_diameters
from nearpass.models.forecast import forecast_counts
from nearpass.models.hazard import fit_hazard_model, report_metrics
from nearpass.models.outliers import OUTLIER_THRESHOLD, score_points
from nearpass.models.points import to_points
from nearpass.queries import dataset, sql
from nearpass.schemas import DATE
from nearpass.scratch import materialize, create_scratch_dir

FIRST_SCORED_DAY = date(2026, 7, 1)
FORECAST_DAYS = DayRange(date(2026, 8, 1), date(2026, 8, 25))


def _materialize_current_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the current rows' features so versions are resolved once, not on every model pass."""
    return materialize(to_points(dataset.approaches(spark, data_dir)))


def cluster_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a five-cluster model, then assign each approach to a cluster."""
    features_df = _materialize_current_points(spark, data_dir)
    model = fit_clusters(features_df)
    model.save(spark, f"{create_scratch_dir(spark, 'model')}/clusters")
    return model.assign(features_df)


def predict_hazard_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a hazard classifier on approaches before ``FIRST_SCORED_DAY``, save it, and score the rest."""
    features_df = _materialize_current_points(spark, data_dir)
    model = fit_hazard_model(features_df.filter(col(DATE) < FIRST_SCORED_DAY))
    model.save(spark, f"{create_scratch_dir(spark, 'model')}/hazard")
    predictions_df = model.score(features_df.filter(col(DATE) >= FIRST_SCORED_DAY))
    report_metrics(predictions_df)
    return predictions_df


def forecast_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily counts for ``FORECAST_DAYS`` from earlier days and return them with the actual counts."""
    return forecast_counts(
        dataset.read_approach_history(spark, data_dir), FORECAST_DAYS
    )


def impute_missing_diameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the missing diameters that the extract would default to 0."""
    return impute_diameters(dataset.read_responses_for_parsing(spark, data_dir))


IMPUTE_MISSING_DIAMETERS_SQL = f"""
WITH objects AS (
    SELECT *, try_cast(json_extract_string(element, '$.absolute_magnitude_h') AS DOUBLE) AS magnitude,
           log10(if(diameter_max_km > 0, diameter_max_km, NULL)) AS log_size
    FROM {sql.VALID_OBJECTS} WHERE json_type(element, '$.absolute_magnitude_h') IN ('DOUBLE', 'BIGINT', 'UBIGINT'))
SELECT response_id, pos, neo_id, magnitude,
       pow(10, regr_intercept(log_size, magnitude) OVER () + regr_slope(log_size, magnitude) OVER () * magnitude)
           AS est_diameter_max_km
FROM objects QUALIFY log_size IS NULL
"""


def score_unusual_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each approach's multivariate outlier score from its diameter, velocity and miss distance."""
    return score_points(_materialize_current_points(spark, data_dir))


# Regressing each feature on the preceding ones leaves three uncorrelated residuals, so the squared
# Mahalanobis distance is the sum of their squared z-scores.
SCORE_UNUSUAL_APPROACHES_SQL = f"""
WITH points AS (
    SELECT {sql.KEY_LIST}, log10(diameter_max_km) AS x, log10(relative_velocity_kmh) AS y, log10(miss_distance_km) AS z
    FROM {sql.CURRENT_WITH_MEASURES}),
centred AS (SELECT {sql.KEY_LIST}, x - avg(x) OVER () AS x, y - avg(y) OVER () AS y, z - avg(z) OVER () AS z FROM points),
without_x AS (
    SELECT {sql.KEY_LIST}, x, y - x * regr_slope(y, x) OVER () AS y, z - x * regr_slope(z, x) OVER () AS z FROM centred),
without_y AS (SELECT {sql.KEY_LIST}, x, y, z - y * regr_slope(z, y) OVER () AS z FROM without_x),
summed AS (
    SELECT {sql.KEY_LIST}, x * x / avg(x * x) OVER () + y * y / avg(y * y) OVER () + z * z / avg(z * z) OVER () AS total
    FROM without_y)
SELECT {sql.KEY_LIST}, if(isfinite(total), total, NULL) AS score, score > {OUTLIER_THRESHOLD} AS is_unusual FROM summed
"""
