"""Determine from the run log which days are complete, ready, blocked or pending."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, when

from nearpass.functions.dates import is_in_days
from nearpass.operators.calendar import build_calendar

EXTRACT = "extract"
LOAD = "load"
VERIFY = "verify"
SUCCESS, FAILURE = "success", "failed"


def get_day_statuses(
    runs_df: DataFrame, days: Collection[date] | DataFrame | None = None
) -> DataFrame:
    """Return each day's latest extract, load and verify status, with null for stages that never ran.

    ``days`` may also be a DataFrame with one row per ``feed_date``. It defaults to all days in the log.

    A day ``is_ready`` if its latest extract succeeded, ``is_pending`` unless its latest load succeeded, and
    ``is_verified`` if its latest verification succeeded.
    """

    def get_latest_status(stage: str) -> Column:
        return F.max(
            when(col("stage") == stage, struct("attempt", "run_id", "status"))
        )["status"]

    stages = (EXTRACT, LOAD, VERIFY)
    status_df = runs_df.groupBy("feed_date").agg(
        *(get_latest_status(stage).alias(f"{stage}_status") for stage in stages)
    )
    if isinstance(days, DataFrame):
        status_df = days.join(status_df, "feed_date", "left")
    elif days is not None:
        logged_df = status_df.filter(is_in_days("feed_date", days))
        status_df = build_calendar(runs_df.sparkSession, days, "feed_date").join(
            logged_df, "feed_date", "left"
        )
    return (
        status_df.withColumn("is_ready", col("extract_status").eqNullSafe(SUCCESS))
        .withColumn("is_pending", ~col("load_status").eqNullSafe(SUCCESS))
        .withColumn("is_verified", col("verify_status").eqNullSafe(SUCCESS))
    )


def filter_extracted_days(raw_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Filter raw rows to the days whose latest extract succeeded."""
    ready_days_df = get_day_statuses(runs_df).filter("is_ready").select("feed_date")
    return raw_df.join(broadcast(ready_days_df), "feed_date", "left_semi").select(
        *raw_df.columns
    )
