"""Reports aggregated by object rather than by individual approach.

An object has at most one current row per calendar day, regardless of how many versions it has. This bounds
the size of the windows partitioned by ``neo_id`` in this module.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    lag,
    lit,
    max_by,
    median,
    row_number,
    struct,
    when,
)

from nearpass.functions.measures import is_hazardous, is_known
from nearpass.functions.text import trim_and_lower_ascii
from nearpass.operators.components import find_connected_components
from nearpass.schemas import DATE
from nearpass.scratch import materialize


def _closest_approach_aggregates() -> list[Column]:
    """Build aggregates for a group's minimum known miss distance and the earliest date it occurred."""
    closest = F.min(
        when(is_known("miss_distance_km"), struct("miss_distance_km", DATE))
    )
    return [
        closest["miss_distance_km"].alias("closest_km"),
        closest[DATE].alias("closest_date"),
    ]


def catalog(approaches: DataFrame) -> DataFrame:
    """Return one row per object with its latest attributes, closest approach and median days between approaches."""
    attribute_columns = ("name", "diameter_max_km", "is_potentially_hazardous")
    gap_days = datediff(
        DATE, lag(DATE).over(Window.partitionBy("neo_id").orderBy(DATE))
    )
    return (
        approaches.withColumn("gap", gap_days)
        .groupBy("neo_id")
        .agg(
            *(max_by(name, DATE).alias(name) for name in attribute_columns),
            count("*").alias("n_approaches"),
            count_if(is_hazardous()).alias("n_hazardous"),
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
            *_closest_approach_aggregates(),
            median("gap").alias("median_gap_days"),
        )
    )


def episodes(approaches: DataFrame) -> DataFrame:
    """Return one row per object and sequence of consecutive approach dates."""
    # Gaps and islands: date minus row number is constant across consecutive dates.
    island_key = date_sub(
        DATE, row_number().over(Window.partitionBy("neo_id").orderBy(DATE))
    )
    return (
        approaches.withColumn("run", island_key)
        .groupBy("neo_id", "run")
        .agg(
            F.min(DATE).alias("start_date"),
            F.max(DATE).alias("end_date"),
            count("*").alias("n_days"),
            bool_or(is_hazardous()).alias("any_hazardous"),
            *_closest_approach_aggregates(),
        )
        .drop("run")
    )


def most_reloaded(history: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the objects that account for more than ``min_share`` of all stored rows.

    The counts are exact. Files are sorted by object, so each task partially aggregates before the shuffle;
    a frequent-items sketch would instead have to merge the summaries of all tasks in one place.
    """
    n_rows = history.count()
    counts_df = history.groupBy("neo_id").agg(count("*").alias("est_rows"))
    return counts_df.filter(col("est_rows") > min_share * n_rows).withColumn(
        "total_rows", lit(n_rows).cast("long")
    )


def identity_groups(history: DataFrame) -> DataFrame:
    """Group IDs into connected components linked by shared names. Each group is identified by its smallest ID."""
    id_names_df = (
        history.filter(col("neo_id") != "").select("neo_id", "name").distinct()
    )
    normalized_df = materialize(
        id_names_df.withColumn("name", trim_and_lower_ascii("name"))
    )
    # An edge from each ID to the smallest ID with the same name connects them all without generating every pair.
    shared_names_df = materialize(
        normalized_df.filter(col("name") != "")
        .groupBy("name")
        .agg(F.min("neo_id").alias("first_id"), F.max("neo_id").alias("last_id"))
        .filter("first_id != last_id")
    )
    edges_df = normalized_df.join(shared_names_df, "name").select("neo_id", "first_id")
    members_df = find_connected_components(edges_df).toDF("neo_id", "group_id")
    sizes_df = materialize(
        members_df.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    )
    components_df = members_df.join(sizes_df, "group_id").unionByName(
        sizes_df.withColumn("neo_id", col("group_id"))
    )
    return (
        normalized_df.select("neo_id")
        .distinct()
        .join(components_df, "neo_id", "left")
        .selectExpr(
            "neo_id",
            "coalesce(group_id, neo_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
