"""Model features for approaches. Size, speed and distance span orders of magnitude, so they are log-transformed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import log10

from nearpass.functions.measures import all_known, is_hazardous
from nearpass.functions.numbers import sql_double
from nearpass.schemas import KEY, SIZE_SPEED_DISTANCE

AXES = ("log_size", "log_speed", "log_distance")

# Merging partial aggregates can give a constant column a standard deviation of about 1e-16 instead of 0.
MIN_STDDEV = 1e-12


def to_points(approaches: DataFrame) -> DataFrame:
    """Return the key, ``hazardous`` label and ``AXES`` features of approaches with all three measures known."""
    log_features = (
        log10(measure).alias(axis) for measure, axis in zip(SIZE_SPEED_DISTANCE, AXES)
    )
    return approaches.filter(all_known(SIZE_SPEED_DISTANCE)).select(
        *KEY, is_hazardous().alias("hazardous"), *log_features
    )


def standardized(axis: str, mean: float, deviation: float) -> str:
    """Return a SQL expression for the z-score of an axis, or 0 if the axis is constant."""
    return (
        "0D"
        if deviation < MIN_STDDEV
        else f"(({axis} - {sql_double(mean)}) / {sql_double(deviation)})"
    )
