"""Quality and completeness checks on the warehouse's current ``approaches`` or full ``history``."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    median,
    row_number,
    sequence,
    struct,
    trim,
    unix_date,
    when,
)

from nearpass.functions.comparisons import (
    differing_columns,
    explode_matching_names,
    business_columns_equal,
)
from nearpass.functions.dates import month_key
from nearpass.functions.measures import all_known, is_known
from nearpass.operators.calendar import build_calendar_from_rows
from nearpass.operators.cleaning import clean
from nearpass.operators.ordered import OrderedGroups, total
from nearpass.operators.versions import (
    filter_by_approach_dates,
    count_current_rows_by_date,
)
from nearpass.schemas import DATE, KEY, MONTH, VALUE_COLUMNS
from nearpass.scratch import materialize

_SECONDS_PER_DAY = 86_400


def reconcile(
    raw: DataFrame, approaches: DataFrame, days: Collection[date]
) -> DataFrame:
    """Return keys with an approach date in ``days`` that differ between the cleaned raw layer and current rows."""
    values = struct(*VALUE_COLUMNS)
    expected = filter_by_approach_dates(clean(raw), days).select(
        *KEY, "feed_date", values.alias("in_raw")
    )
    stored = filter_by_approach_dates(approaches, days).select(
        *KEY, "_version", values.alias("in_warehouse")
    )
    in_raw = col("in_raw")
    in_warehouse = col("in_warehouse")
    finding = (
        when(in_warehouse.isNull(), "not_loaded")
        .when(in_raw.isNull(), "not_in_raw")
        .otherwise("differs")
    )
    return (
        expected.join(stored, list(KEY), "full")
        .filter(~business_columns_equal(in_raw, in_warehouse))
        .withColumn("finding", finding)
        .withColumn(
            "differing_columns",
            when(col("finding") == "differs", differing_columns(in_raw, in_warehouse)),
        )
        .select(*KEY, "finding", "differing_columns", "feed_date", "_version")
    )


def implausible_rows(approaches: DataFrame) -> DataFrame:
    """Return one row per plausibility rule violation in the current rows."""
    diameters_known = all_known(["diameter_min_km", "diameter_max_km"])
    rules = {
        "blank_id": trim("neo_id") == "",
        "blank_name": trim("name") == "",
        "blank_body": trim("orbiting_body") == "",
        "unknown_diameter": ~diameters_known,
        "diameter_order": diameters_known
        & (col("diameter_min_km") > col("diameter_max_km")),
        "unknown_velocity": ~is_known("relative_velocity_kmh"),
        "unknown_distance": ~is_known("miss_distance_km"),
    }
    rule_results = approaches.select(
        *KEY, explode_matching_names(rules).alias("rule_name"), "_version"
    )
    return rule_results.filter(col("rule_name").isNotNull())


def redated_pairs(approaches: DataFrame, min_ratio: float = 0.99) -> DataFrame:
    """Find pairs of current rows that are likely duplicates caused by a date correction.

    Such rows share object and orbiting body, are one day apart, come from different versions and have nearly
    the same miss distance. An object has one current row per date, so comparing adjacent rows is sufficient.
    """
    row = struct(
        "_version",
        col(DATE).alias("day"),
        col("miss_distance_km").alias("km"),
        "orbiting_body",
    )
    date_window = Window.partitionBy("neo_id").orderBy(DATE)
    current, previous = col("this"), col("before")
    old = least(current, previous)
    new = greatest(current, previous)
    return (
        approaches.filter((col("neo_id") != "") & is_known("miss_distance_km"))
        .select("neo_id", row.alias("this"), lag(row).over(date_window).alias("before"))
        .filter(
            "datediff(this.day, before.day) = 1 AND this.orbiting_body = before.orbiting_body"
        )
        .filter("this._version != before._version")
        .filter(
            least("this.km", "before.km")
            >= min_ratio * greatest("this.km", "before.km")
        )
        .select(
            "neo_id",
            old["day"].alias("old_date"),
            new["day"].alias("new_date"),
            old["km"].alias("old_miss_km"),
            new["km"].alias("new_miss_km"),
        )
    )


def find_coverage_gaps(history: DataFrame, raw: DataFrame, end: date) -> DataFrame:
    """Find ranges of consecutive days up to ``end`` with no approaches, with raw layer counts for each range."""
    stored_days = materialize(history.select(DATE).distinct())
    raw_counts = raw.groupBy(col("feed_date").alias(DATE)).agg(
        F.count("*").alias("n_raw")
    )
    # Gaps and islands: date minus row number is constant over consecutive days. The window has at most one row per day.
    gap_id = date_sub(
        DATE, row_number().over(Window.partitionBy("is_stored").orderBy(DATE))
    )
    return (
        build_calendar_from_rows(stored_days, end)
        .join(stored_days.withColumn("is_stored", lit(True)), DATE, "left")
        .filter(col("is_stored").isNull())
        .join(raw_counts, DATE, "left")
        .withColumn("run", gap_id)
        .groupBy("run")
        .agg(
            F.min(DATE).alias("gap_start"),
            F.max(DATE).alias("gap_end"),
            F.count("*").alias("n_days"),
            F.count("n_raw").alias("n_days_in_raw"),
            F.sum(coalesce("n_raw", lit(0))).alias("n_raw_rows"),
        )
        .drop("run")
    )


def volume_anomalies(
    history: DataFrame, baseline_days: int = 28, factor: float = 2.0
) -> DataFrame:
    """Classify each day's row count as ``low``, ``high`` or ``normal`` against the median of the preceding days."""
    stored_days = materialize(count_current_rows_by_date(history))
    counts = (
        build_calendar_from_rows(stored_days)
        .join(stored_days, DATE, "left")
        .fillna({"n_current": 0})
    )
    count = col("n_current")
    baseline = col("baseline")
    status = (
        when(count * factor < baseline, "low")
        .when(count > baseline * factor, "high")
        .otherwise("normal")
    )
    return (
        counts.withColumn("age", explode(sequence(lit(0), lit(baseline_days))))
        .groupBy(date_add(DATE, "age").alias(DATE))
        .agg(
            F.max(when(col("age") == 0, count)).alias("n_current"),
            median(when(col("age") > 0, count)).alias("baseline"),
            F.count("*").alias("n_days"),
        )
        .filter(col("n_days") == baseline_days + 1)
        .select(DATE, count, baseline, status.alias("verdict"))
    )


def load_lag(
    history: DataFrame, late_after_seconds: int = 2 * _SECONDS_PER_DAY
) -> DataFrame:
    """Summarize by month the lag, in seconds, from the start of each approach's date to its first and last load.

    The percentiles are exact. They come from a cumulative count over the distinct lags, computed
    in one-day lag buckets so that no task processes a whole month.
    """
    midnight = unix_date(DATE).cast("long") * _SECONDS_PER_DAY
    per_key = history.groupBy(*KEY).agg(
        (F.min("_version") - midnight).alias("lag"),
        (F.max("_version") - midnight).alias("last_lag"),
        (F.min("_seq") != F.max("_seq")).alias("reloaded"),
    )
    per_lag = materialize(
        per_key.groupBy(month_key().alias(MONTH), "lag").agg(
            F.count("*").alias("n"),
            count_if("reloaded").alias("n_reloaded"),
            F.max("last_lag").alias("last_lag"),
        )
    )
    monthly_totals = per_lag.groupBy(MONTH).agg(F.sum("n").alias("n_keys"))
    bucketed_lags = per_lag.withColumn("lag_days", expr(f"lag DIV {_SECONDS_PER_DAY}"))

    def percentile(pct: int) -> Column:
        return expr(
            f"min(if((coalesce(n_before, 0) + n) * 100 >= n_keys * {pct}, lag, NULL))"
        )

    return (
        OrderedGroups([MONTH], ["lag"], "lag_days")
        .before(bucketed_lags, n_before=total("n"))
        .join(broadcast(monthly_totals), MONTH)
        .groupBy(MONTH, "n_keys")
        .agg(
            F.sum(when(col("lag") > late_after_seconds, col("n")).otherwise(0)).alias(
                "n_late"
            ),
            F.sum("n_reloaded").alias("n_reloaded"),
            percentile(50).alias("median_lag_s"),
            percentile(95).alias("p95_lag_s"),
            F.max("last_lag").alias("max_last_lag_s"),
        )
    )
