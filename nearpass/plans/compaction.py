"""Compact the warehouse table by removing superseded versions."""

import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, isnotnull, when

from nearpass.operators.versions import (
    get_current_rows,
    get_first_row_per_key,
    latest_first_order,
)
from nearpass.schemas import DATE, KEY, MONTH
from nearpass.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def month_inventory(stored: DataFrame, *more: Column) -> DataFrame:
    """Compute statistics for each month partition, including how many rows compaction would remove.

    Additional aggregates in ``more`` are evaluated over one row per key, where ``n`` is the key's version count.
    """
    key_stats_df = stored.groupBy(MONTH, *KEY).agg(
        count("*").alias("n"), F.max("_version").alias("_version")
    )
    return key_stats_df.groupBy(MONTH).agg(
        F.sum("n").alias("n_rows"),
        count("*").alias("n_keys"),
        F.sum(col("n") - 1).alias("n_reclaimable"),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        F.max("_version").alias("max_version"),
        *more,
    )


def current_in_ranges(
    versions: DataFrame, skewed_ids: Collection[str] = ()
) -> DataFrame:
    """Return the current rows, range-partitioned by month and key to match the table layout.

    Deduplication and partitioning share one shuffle. Range partitioning cannot split a key, so the
    objects in ``skewed_ids`` are deduplicated first, which reduces them on the map side.
    """
    if skewed_ids:
        is_skewed = isnotnull("neo_id") & col("neo_id").isin(sorted(skewed_ids))
        versions = versions.filter(~is_skewed).unionByName(
            get_current_rows(versions.filter(is_skewed))
        )
    return get_first_row_per_key(
        versions.repartitionByRange(MONTH, *KEY), (MONTH, *KEY), latest_first_order()
    )


def compact(
    warehouse: Warehouse, first_month: int, last_month: int, min_share: float = 0.0
) -> dict[int, int]:
    """Keep only the current rows in a range of months, and return the number of rows removed per month.

    A month is rewritten only if more than ``min_share`` of its rows would be removed. Months with no new rows
    since their last compaction are not read. The current state is the same before, during and after
    compaction, and an interrupted job can be resumed by rerunning it.
    """
    warehouse.finish_rewrites()
    months = {
        month for month in warehouse.months() if first_month <= month <= last_month
    }
    # Count files before listing them for the read, so that any concurrent load is detected.
    file_counts = warehouse.file_counts(months - warehouse.compacted_months(months))
    candidates_df = warehouse.read().filter(col(MONTH).isin(list(file_counts)))
    # The number of keys above this threshold is less than the number of tasks, so they are safe to collect.
    rows_per_task = candidates_df.count() / int(
        warehouse.spark.conf.get("spark.sql.shuffle.partitions")
    )
    skewed_ids_agg = collect_set(when(col("n") > rows_per_task, col("neo_id"))).alias(
        "crowded"
    )
    stats = (
        month_inventory(candidates_df, skewed_ids_agg)
        .select(MONTH, "n_rows", "n_reclaimable", "crowded")
        .collect()
    )
    warehouse.note_compacted(
        {
            month: file_counts[month]
            for month, _, n_reclaimable, _ in stats
            if not n_reclaimable
        }
    )
    if to_compact := {
        month: n_reclaimable
        for month, n_rows, n_reclaimable, _ in stats
        if n_reclaimable > min_share * n_rows
    }:
        skewed_ids = {neo_id for row in stats for neo_id in row.crowded}
        current_df = current_in_ranges(
            candidates_df.filter(col(MONTH).isin(list(to_compact))), skewed_ids
        )
        warehouse.rewrite_months(
            current_df, file_counts, compacted=True, distributed=True
        )

    removed_counts = {month: to_compact.get(month, 0) for month in sorted(months)}
    for month, n_rows in removed_counts.items():
        log.info(
            "compaction of %s, month %d: removed %d rows", warehouse.name, month, n_rows
        )
    return removed_counts
