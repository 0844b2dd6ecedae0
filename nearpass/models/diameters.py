"""Impute diameters missing from the feed using absolute magnitude."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log10, regr_intercept, regr_slope

from nearpass.operators.feed import (
    ELEMENT_KEY,
    MAGNITUDE_EXPR,
    validate_unique_responses,
    filter_valid_objects,
)
from nearpass.scratch import materialize


def impute_diameters(responses: DataFrame) -> DataFrame:
    """Return an estimated diameter for each valid object that has a magnitude but no diameter.

    Magnitude is logarithmic in brightness, so log diameter is regressed on it by least squares.
    Estimates are null if the training data has fewer than two distinct magnitudes.
    """
    objects = materialize(
        filter_valid_objects(
            validate_unique_responses(responses, magnitude=MAGNITUDE_EXPR)
        )
        .filter(col("magnitude").isNotNull())
        .select(*ELEMENT_KEY, "neo_id", "magnitude", "diameter_max_km")
    )
    has_diameter = col("diameter_max_km") > 0
    estimate = F.pow(10, _fitted_log_diameter(objects.filter(has_diameter)))
    return objects.filter(~has_diameter).select(
        *ELEMENT_KEY, "neo_id", "magnitude", estimate.alias("est_diameter_max_km")
    )


def _fitted_log_diameter(training_df: DataFrame) -> Column:
    regr_cols = (log10("diameter_max_km"), "magnitude")
    has_variance = F.min("magnitude") < F.max("magnitude")
    slope, intercept, is_fitted = training_df.agg(
        regr_slope(*regr_cols), regr_intercept(*regr_cols), has_variance
    ).first()
    return slope * col("magnitude") + intercept if is_fitted else lit(None)
