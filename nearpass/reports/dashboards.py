"""Snapshots, totals, leaderboards and distributions of the current rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    grouping,
    inline,
    lag,
    lead,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
)

from nearpass.days import today
from nearpass.functions.dates import month_key
from nearpass.functions.measures import (
    bucketize,
    is_hazardous,
    is_known,
    null_if_unknown,
)
from nearpass.functions.text import trim_and_lower_ascii
from nearpass.operators.versions import filter_by_approach_dates
from nearpass.schemas import DATE, KEY, MONTH, SIZE_SPEED_DISTANCE, STAMPED_COLUMNS

SIZE_BOUNDS_KM = (0.025, 0.14, 1.0)
DISTANCE_BOUNDS_KM = (1e5, 1e6, 1e7, 1e8)

# (record kind, measure column, sign); the sign makes the record value the minimum.
_RECORD_KINDS = (
    ("closest", "miss_distance_km", 1),
    ("largest", "diameter_max_km", -1),
    ("fastest", "relative_velocity_kmh", -1),
)


def snapshot(approaches: DataFrame, day: date | None = None) -> DataFrame:
    """Return the current rows for one approach date, defaulting to today."""
    return filter_by_approach_dates(approaches, [day or today()]).select(
        *STAMPED_COLUMNS
    )


def body_rollup(approaches: DataFrame) -> DataFrame:
    """Aggregate approaches over a cube of month and orbiting body; null marks a rolled-up dimension.

    Each grouping set counts an object at only one of its approaches, so all metrics roll up from (month, body) groups.
    A distinct count would hold every object in memory once for each group it belongs to.
    """
    first_flags = _first_approach_flags()
    pre_aggregated_df = (
        approaches.withColumns(
            {MONTH: month_key(), "body": trim_and_lower_ascii("orbiting_body")}
        )
        .withColumns(first_flags)
        .groupBy(MONTH, "body")
        .agg(
            count("*").alias("n_approaches"),
            *(
                count(when(col(name), col("neo_id"))).alias(name)
                for name in first_flags
            ),
            count_if(is_hazardous()).alias("n_hazardous"),
            F.min(null_if_unknown("miss_distance_km")).alias("min_miss_km"),
            F.sum(null_if_unknown("relative_velocity_kmh")).alias("velocity_sum"),
            count(null_if_unknown("relative_velocity_kmh")).alias("n_velocities"),
        )
    )
    is_all_months = grouping(MONTH) == 1
    is_all_bodies = grouping("body") == 1
    n_objects = (
        when(is_all_months & is_all_bodies, F.sum("first_overall"))
        .when(is_all_months, F.sum("first_at_body"))
        .when(is_all_bodies, F.sum("first_in_month"))
        .otherwise(F.sum("first_in_cell"))
    )
    return pre_aggregated_df.cube(MONTH, "body").agg(
        F.sum("n_approaches").alias("n_approaches"),
        n_objects.alias("n_objects"),
        F.sum("n_hazardous").alias("n_hazardous"),
        (F.sum("n_hazardous") / F.sum("n_approaches")).alias("hazardous_share"),
        F.min("min_miss_km").alias("min_miss_km"),
        try_divide(F.sum("velocity_sum"), F.sum("n_velocities")).alias(
            "avg_velocity_kmh"
        ),
    )


def _first_approach_flags() -> dict[str, Column]:
    """Build flags marking one approach per object in each grouping set: overall, body, month, and both.

    All four share one sort. An object has at most one current row per date, so the date range bounds the window size.
    """
    object_window = Window.partitionBy("neo_id").orderBy("body", MONTH)
    month = coalesce(MONTH, lit(0))  # collect_set drops nulls.
    months_seen = collect_set(month).over(
        object_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def has_changed(name: str) -> Column:
        return ~lag(name).over(object_window).eqNullSafe(col(name))

    is_first = row_number().over(object_window) == 1
    return {
        "first_overall": is_first,
        "first_at_body": is_first | has_changed("body"),
        "first_in_month": ~array_contains(months_seen, month),
        "first_in_cell": is_first | has_changed("body") | has_changed(MONTH),
    }


def monthly_leaders(approaches: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` closest approaches per month and hazard flag, excluding unknown distances."""
    rank = row_number().over(
        Window.partitionBy(MONTH, "hazardous").orderBy("miss_distance_km", *KEY)
    )
    return (
        approaches.filter(is_known("miss_distance_km"))
        .withColumns({MONTH: month_key(), "hazardous": is_hazardous()})
        .select(
            MONTH,
            "hazardous",
            rank.alias("rank_no"),
            *KEY,
            "name",
            "diameter_max_km",
            "miss_distance_km",
        )
        .filter(col("rank_no") <= top)
    )


def heat_map(approaches: DataFrame) -> DataFrame:
    """Count approaches by size bucket and distance bucket, with each pair's share of the total."""
    bucket_counts_df = approaches.groupBy(
        bucketize("diameter_max_km", SIZE_BOUNDS_KM).alias("size_band"),
        bucketize("miss_distance_km", DISTANCE_BOUNDS_KM).alias("distance_band"),
    ).agg(
        count("*").alias("n_approaches"), count_if(is_hazardous()).alias("n_hazardous")
    )
    # There are at most 30 bucket pairs, so it is safe to collect them into one row with the total.
    with_total_df = bucket_counts_df.agg(
        collect_list(struct(*bucket_counts_df.columns)).alias("cells"),
        F.sum("n_approaches").alias("n"),
    )
    return with_total_df.select(inline("cells"), "n").selectExpr(
        *bucket_counts_df.columns, "n_approaches / n AS share"
    )


def record_timeline(approaches: DataFrame) -> DataFrame:
    """Return each approach that set a closest, largest or fastest record, and how many days the record stood."""

    def build_daily_best(kind: str, measure: str, sign: int) -> Column:
        best = F.min(
            when(
                is_known(measure), struct((sign * col(measure)).alias("cost"), "neo_id")
            )
        )
        return struct(
            lit(kind).alias("kind"),
            best["cost"].alias("cost"),
            best["neo_id"].alias("neo_id"),
        )

    kind_window = Window.partitionBy("kind").orderBy(DATE)
    return (
        approaches.groupBy(DATE)
        .agg(
            array(*(build_daily_best(*spec) for spec in _RECORD_KINDS)).alias(
                "candidates"
            )
        )
        .select(DATE, inline("candidates"))
        .withColumn(
            "to_beat",
            F.min("cost").over(kind_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .filter("cost < coalesce(to_beat, double('inf'))")
        .select(
            "kind",
            DATE,
            "neo_id",
            F.abs("cost").alias("record_value"),
            F.abs("to_beat").alias("previous_value"),
            datediff(lead(DATE).over(kind_window), DATE).alias("days_held"),
        )
    )


def measure_percentiles(
    approaches: DataFrame,
    percents: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate monthly percentiles of known sizes, speeds and distances, with rank error at most ``1 / accuracy``."""

    def summarize_measure(measure: str) -> Column:
        estimates = percentile_approx(
            null_if_unknown(measure), [pct / 100 for pct in percents], accuracy
        )
        return struct(
            lit(measure).alias("measure_name"),
            count(null_if_unknown(measure)).alias("n_values"),
            map_from_arrays(lit(list(percents)), estimates).alias("estimates"),
        )

    return (
        approaches.groupBy(month_key().alias(MONTH))
        .agg(array(*map(summarize_measure, SIZE_SPEED_DISTANCE)).alias("measures"))
        .select(MONTH, inline("measures"))
        .select("*", explode("estimates").alias("pct", "estimate"))
        .select(MONTH, "measure_name", "pct", "n_values", "estimate")
    )
