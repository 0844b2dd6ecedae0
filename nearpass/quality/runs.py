"""Reconcile the run log with the raw layer and the warehouse."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from nearpass.functions.comparisons import explode_matching_names
from nearpass.functions.dates import is_in_days
from nearpass.operators.cleaning import cast_to_warehouse_schema
from nearpass.operators.runs import get_day_statuses
from nearpass.schemas import KEY

_COUNT_COLUMNS = ["n_raw_rows", "n_own_keys", "n_stored_keys"]


def audit_runs(
    runs: DataFrame,
    raw: DataFrame,
    history: DataFrame,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Return one row per day and ``finding`` where the data is inconsistent with the latest logged runs.

    The readiness check and catch-up rely on the log, so they cannot detect these. A load is checked against
    the keys exclusive to its feed date in the raw layer, since only that load can have stored them. Unless
    ``days`` is given, every day in the log or the raw layer is audited.
    """
    has_raw_rows = col("n_raw_rows") > 0
    is_extracted = col("is_ready")
    is_loaded = ~col("is_pending")
    findings = {
        "raw_rows_without_extract": has_raw_rows & ~is_extracted,
        "extract_without_raw_rows": is_extracted & ~has_raw_rows,
        "stored_keys_without_load": (col("n_stored_keys") > 0) & ~is_loaded,
        "load_with_missing_keys": is_loaded
        & (col("n_stored_keys") < col("n_own_keys")),
    }
    feed_dates = raw.selectExpr("feed_date", "true AS is_raw").union(
        runs.selectExpr("feed_date", "false")
    )
    audited_dates = (
        feed_dates if days is None else feed_dates.filter(is_in_days("feed_date", days))
    )
    return (
        get_day_statuses(
            runs,
            audited_dates.groupBy("feed_date").agg(
                count_if("is_raw").alias("n_raw_rows")
            ),
        )
        .join(_count_keys_by_feed_date(raw, history), "feed_date", "left")
        .fillna(0, _COUNT_COLUMNS)
        .select(
            "feed_date",
            explode_matching_names(findings).alias("finding"),
            "extract_status",
            "load_status",
            *_COUNT_COLUMNS
        )
        .filter(col("finding").isNotNull())
    )


def _count_keys_by_feed_date(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Count the keys exclusive to each feed date, and how many of them are stored.

    The layers are unioned and grouped instead of joined, so hot keys benefit from partial aggregation.
    """
    raw_keys = cast_to_warehouse_schema(raw).select(*KEY, "feed_date")
    return (
        raw_keys.unionByName(history.select(*KEY), allowMissingColumns=True)
        .groupBy(*KEY)
        .agg(
            when(F.min("feed_date") == F.max("feed_date"), F.min("feed_date")).alias(
                "only_day"
            ),
            bool_or(col("feed_date").isNull()).alias("is_stored"),
        )
        .groupBy(col("only_day").alias("feed_date"))
        .agg(
            count("*").alias("n_own_keys"), count_if("is_stored").alias("n_stored_keys")
        )
    )
