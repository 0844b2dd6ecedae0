"""Queries that set up, read and maintain the stored tables."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nearpass.days import DayRange, epoch_seconds
from nearpass.operators.cleaning import clean, add_version_columns
from nearpass.operators.feed import get_latest_magnitudes
from nearpass.operators.versions import get_current_rows
from nearpass.plans.backfill import backfill_column
from nearpass.plans.compaction import compact, month_inventory
from nearpass.plans.current_table import CurrentTable
from nearpass.plans.daily_summary import DailySummary
from nearpass.queries import dataset, sql
from nearpass.queries.dataset import LOAD_TIME
from nearpass.schemas import DATE, STAMPED_COLUMNS
from nearpass.scratch import create_scratch_dir
from nearpass.sources.raw_tree import RawTree
from nearpass.sources.warehouse import Warehouse

TREE_DAYS = DayRange(date(2026, 6, 15), date(2026, 8, 15))
SCANNED_DAYS = DayRange(date(2025, 12, 15), date(2026, 2, 10))
FIRST_COMPACTED_MONTH = 202505
LAST_COMPACTED_MONTH = 202607
FIRST_SUMMARY_VERSION = epoch_seconds(datetime(2026, 8, 1, tzinfo=timezone.utc))


def create_warehouse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the warehouse, import the history, rerun the create step, and return per-month statistics."""
    warehouse = dataset.create_warehouse_with_history(spark, data_dir)
    return month_inventory(Warehouse.create(spark, warehouse.name).read())


CREATE_WAREHOUSE_TABLE_SQL = f"""
SELECT {sql.MONTH} AS approach_month, count(*) AS n_rows, count(DISTINCT ({sql.KEY_LIST})) AS n_keys,
       n_rows - n_keys AS n_reclaimable, min(close_approach_date) AS first_date, max(close_approach_date) AS last_date,
       max(_version) AS max_version
FROM approach_history GROUP BY approach_month
"""


def raw_tree_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all raw rows to the date-partitioned directory tree and read back a date range."""
    tree = RawTree(spark, create_scratch_dir(spark, "tree"))
    tree.replace_days(dataset.raw(spark, data_dir))
    return tree.read(TREE_DAYS)


RAW_TREE_SCAN_SQL = f"""
SELECT feed_date, strftime(feed_date, 'raw-data/asteroids/%Y/%m/%d/%Y-%m-%d.parquet') AS day_path, {sql.BUSINESS_LIST}
FROM raw_approaches WHERE {sql.between("feed_date", TREE_DAYS)}
"""


def history_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored versions for a range of approach dates, with partition pruning by month."""
    return dataset.create_warehouse_with_history(spark, data_dir).read(SCANNED_DAYS)


HISTORY_RANGE_SCAN_SQL = f"""
SELECT {sql.STAMPED_LIST}, _seq, {sql.MONTH} AS approach_month FROM approach_history WHERE {sql.between(DATE, SCANNED_DAYS)}
"""


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a range of months to remove superseded versions, then return the full warehouse table."""
    warehouse = dataset.create_warehouse_with_history(spark, data_dir)
    compact(warehouse, FIRST_COMPACTED_MONTH, LAST_COMPACTED_MONTH)
    return warehouse.read()


COMPACT_HISTORY_SQL = f"""
SELECT {sql.STAMPED_LIST}, _seq, {sql.MONTH} AS approach_month FROM approach_history
QUALIFY approach_month NOT BETWEEN {FIRST_COMPACTED_MONTH} AND {LAST_COMPACTED_MONTH}
     OR row_number() OVER (PARTITION BY {sql.KEY_LIST} ORDER BY _version DESC, _seq DESC) = 1
"""


def backfill_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new ``magnitude`` column from the saved responses and return the current rows."""
    warehouse = dataset.create_warehouse_with_history(spark, data_dir)
    backfill_column(
        warehouse,
        get_latest_magnitudes(dataset.read_responses_for_parsing(spark, data_dir)),
        "magnitude",
    )
    return warehouse.current().select(*STAMPED_COLUMNS, "magnitude")


BACKFILL_NEW_COLUMN_SQL = f"""
WITH stated AS (
    SELECT neo_id, try_cast(json_extract_string(element, '$.absolute_magnitude_h') AS DOUBLE) AS magnitude
    FROM {sql.VALID_OBJECTS}
    WHERE neo_id != '' AND json_type(element, '$.absolute_magnitude_h') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    QUALIFY row_number() OVER (PARTITION BY neo_id ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1)
SELECT {sql.STAMPED_LIST}, magnitude FROM {sql.CURRENT} LEFT JOIN stated USING (neo_id)
"""


def upsert_current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned raw rows into a current-state table and return each row with its merge action."""
    table = CurrentTable(spark, create_scratch_dir(spark, "current"))
    table.merge(get_current_rows(dataset.read_approach_history(spark, data_dir)))
    return table.actions_of(
        table.merge(add_version_columns(clean(dataset.raw(spark, data_dir)), LOAD_TIME))
    )


UPSERT_CURRENT_TABLE_SQL = f"""
SELECT {sql.STAMPED_LIST}, CASE WHEN NOT incoming THEN 'kept'
                           WHEN count(*) OVER (PARTITION BY {sql.KEY_LIST}) = 1 THEN 'inserted' ELSE 'replaced' END AS action
FROM (SELECT {sql.STAMPED_LIST}, false AS incoming FROM {sql.CURRENT}
      UNION ALL
      SELECT {sql.BUSINESS_LIST}, {sql.audit_columns(LOAD_TIME)}, true FROM {sql.clean_raw_rows()})
QUALIFY row_number() OVER (PARTITION BY {sql.KEY_LIST} ORDER BY _version DESC, incoming DESC) = 1
"""


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary as of an earlier version, then refresh it from the full history."""
    history_df = dataset.read_approach_history(spark, data_dir)
    summary = DailySummary(spark, create_scratch_dir(spark, "summary"))
    summary.refresh(history_df.filter(col("_version") <= FIRST_SUMMARY_VERSION))
    latest_refresh = summary.refresh(history_df)
    return (
        summary.read()
        .withColumn("refreshed", col("refresh_number").eqNullSafe(latest_refresh))
        .drop("refresh_number")
    )


REFRESH_DAILY_SUMMARY_SQL = f"""
SELECT close_approach_date, count(*) AS n_approaches, count(*) FILTER (is_potentially_hazardous = 1) AS n_hazardous,
       min(miss_distance_km) FILTER {sql.is_known_measure("miss_distance_km")} AS min_miss_km,
       max(diameter_max_km) FILTER {sql.is_known_measure("diameter_max_km")} AS max_diameter_km,
       avg(relative_velocity_kmh) FILTER {sql.is_known_measure("relative_velocity_kmh")} AS avg_velocity_kmh,
       max(_version) > {FIRST_SUMMARY_VERSION} AS refreshed
FROM {sql.CURRENT} GROUP BY ALL
"""
