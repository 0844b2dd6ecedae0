"""Track changes across the versions of each key: what changed, when, and in which load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, count_if, explode, expr, when

from nearpass.functions.comparisons import (
    differing_columns,
    business_columns_equal,
    versioned_struct,
)
from nearpass.operators.ordered import OrderedGroups, running_max, scan_groups, total
from nearpass.schemas import BUSINESS_COLUMNS, KEY, VALUE_COLUMNS, VERSION_ORDER

_LOAD_EFFECTS = ("repeats", "new", "stale", "changed", "unchanged")


def _select_version_columns(history: DataFrame) -> DataFrame:
    return history.select(*BUSINESS_COLUMNS, *VERSION_ORDER)


def change_log(history: DataFrame) -> DataFrame:
    """Return one row per version that differs from the key's previous version, listing the changed columns."""

    def detect_changes(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        previous = col("previous")
        return (
            groups.before(df, previous=running_max(versioned_struct()))
            .filter(
                previous.isNotNull()
                & ~business_columns_equal(previous, versioned_struct())
            )
            .select(
                *KEY,
                "_seq",
                "_version",
                previous["_seq"].alias("previous_seq"),
                differing_columns(previous, versioned_struct()).alias(
                    "changed_columns"
                ),
                previous["miss_distance_km"].alias("old_miss_km"),
                col("miss_distance_km").alias("new_miss_km"),
            )
        )

    return scan_groups(
        _select_version_columns(history), KEY, VERSION_ORDER, detect_changes
    )


def validity_intervals(history: DataFrame) -> DataFrame:
    """Build SCD Type 2 intervals, with one row per run of a key's consecutive versions with equal values.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for the current values.
    If several loads share a version, only the last one is used.
    """

    def build_intervals(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        previous = col("previous")
        # A version's last load sorts first, so it is the only one that follows a lower version.
        deduplicated_df = (
            groups.before(df, previous=running_max(versioned_struct()))
            .filter(~previous["_version"].eqNullSafe(col("_version")))
            .withColumn(
                "changed",
                (
                    previous.isNotNull()
                    & ~business_columns_equal(previous, versioned_struct())
                ).cast("long"),
            )
        )
        # Each version belongs to one interval. If it changed the values, it also closes the previous interval.
        is_closing = col("ends") == 1
        value_cols = (
            when(is_closing, previous[name]).otherwise(col(name)).alias(name)
            for name in VALUE_COLUMNS
        )
        return (
            groups.before(deduplicated_df, earlier_changes=total("changed"))
            .withColumn("ends", explode(expr("if(changed = 1, array(0, 1), array(0))")))
            .groupBy(
                *KEY,
                *value_cols,
                expr("1 + coalesce(earlier_changes, 0) + changed - ends AS state_no"),
            )
            .agg(
                F.min("_version").alias("valid_from"),
                F.max(when(is_closing, col("_version"))).alias("valid_to"),
                count_if(~is_closing).alias("n_versions"),
            )
            .select(
                *BUSINESS_COLUMNS, "state_no", "valid_from", "valid_to", "n_versions"
            )
        )

    versions_df = _select_version_columns(history).withColumn(
        "last_load_first", bitwise_not("_seq")
    )
    return scan_groups(
        versions_df, KEY, ["_version", "last_load_first"], build_intervals
    )


def load_effects(history: DataFrame) -> DataFrame:
    """Count each load's rows by their effect on the rows that were current at the time of the load.

    A row is a duplicate within its load (``repeats``), has a ``new`` key, is ``stale`` (older than the
    stored version), or leaves the stored values ``changed`` or ``unchanged``.
    """

    def classify_rows(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        prior = col("prior")
        effect = (
            when(col("last_load") == col("_seq"), "repeats")
            .when(prior.isNull(), "new")
            .when(col("_version") < prior["_version"], "stale")
            .when(business_columns_equal(prior, versioned_struct()), "unchanged")
            .otherwise("changed")
        )
        with_prior_df = groups.before(
            df, prior=running_max(versioned_struct()), last_load=running_max("_seq")
        )
        return with_prior_df.select("_seq", effect.alias("effect"))

    counts = (
        count_if(col("effect") == effect).alias(f"n_{effect}")
        for effect in _LOAD_EFFECTS
    )
    classified_df = scan_groups(
        _select_version_columns(history), KEY, ["_seq"], classify_rows
    )
    return classified_df.groupBy("_seq").agg(count("*").alias("n_rows"), *counts)


def detect_hazard_alerts(loads_df: DataFrame, standing: DataFrame) -> DataFrame:
    """Return one row for each time a load set (``raised``) or unset (``cleared``) a key's hazard flag.

    ``standing`` holds the rows that were current before these loads. Loads are applied in arrival
    order, and rows that are not newer than the key's current row are ignored.
    """
    flag_col = "is_potentially_hazardous"

    def build_alerts(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        prior = col("prior")
        incoming = versioned_struct([flag_col])
        becomes_current = col("is_new") & (prior.isNull() | (incoming > prior))
        is_hazardous = col(flag_col) == 1
        was_hazardous = prior[flag_col].eqNullSafe(1)
        alert = when(is_hazardous, "raised").otherwise("cleared")
        return (
            groups.before(df, prior=running_max(incoming))
            .filter(becomes_current & (is_hazardous != was_hazardous))
            .select(
                *KEY,
                "_seq",
                alert.alias("alert"),
                "_version",
                "name",
                "miss_distance_km",
            )
        )

    state_cols = (*KEY, *VERSION_ORDER, flag_col)
    combined_df = loads_df.selectExpr(
        *state_cols, "name", "miss_distance_km", "true AS is_new"
    ).unionByName(
        standing.selectExpr(*state_cols, "false AS is_new"), allowMissingColumns=True
    )
    return scan_groups(combined_df, KEY, ["is_new", "_seq"], build_alerts)
