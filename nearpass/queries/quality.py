"""Data quality queries for the raw layer and the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField

from nearpass.operators.cleaning import account_rows
from nearpass.quality import raw, runs, warehouse
from nearpass.queries import dataset, sql
from nearpass.queries.dataset import SCHEDULED_DAYS
from nearpass.schemas import DATE, FLAT_SCHEMA, VALUE_COLUMNS


def load_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that each day's load reads, rejects, drops as duplicates and writes."""
    return account_rows(dataset.raw(spark, data_dir))


LOAD_ROW_ACCOUNTING_SQL = f"""
SELECT feed_date, count(*) AS n_read, count(*) FILTER (no_key) AS n_null_key,
       count(*) FILTER (NOT no_key AND NOT usable) AS n_bad_date,
       count(*) FILTER (usable) - count(DISTINCT ({sql.KEY_LIST})) FILTER (usable) AS n_duplicate,
       count(DISTINCT ({sql.KEY_LIST})) FILTER (usable) AS n_written,
       count(DISTINCT ({sql.KEY_LIST})) FILTER (usable AND close_approach_date != feed_date::VARCHAR) AS n_other_day
FROM (SELECT *, neo_id IS NULL OR close_approach_date IS NULL AS no_key, NOT no_key AND {sql.IS_VALID_DATE} AS usable
      FROM raw_approaches)
GROUP BY feed_date
"""


def raw_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose raw rows have conflicting values."""
    return raw.key_conflicts(dataset.raw(spark, data_dir))


_CONFLICTING = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in VALUE_COLUMNS
)

RAW_KEY_CONFLICTS_SQL = f"""
SELECT {sql.KEY_LIST}, count(*) AS n_rows, count(DISTINCT ({sql.VALUE_LIST})) AS n_variants,
       count(DISTINCT feed_date) AS n_feed_dates, concat_ws(',', {_CONFLICTING}) AS conflicting_columns
FROM raw_approaches WHERE neo_id IS NOT NULL AND close_approach_date IS NOT NULL
GROUP BY {sql.KEY_LIST} HAVING n_variants > 1
"""


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column by feed date."""
    return raw.column_profile(dataset.raw(spark, data_dir))


def _profile_sql(column: StructField) -> str:
    name = column.name
    is_string = isinstance(column.dataType, StringType)
    blank_literal, range_expr = (
        ("''", f"length({name})")
        if is_string
        else ("0", f"if(isfinite({name}::DOUBLE), {name}, NULL)")
    )
    return f"""
    SELECT feed_date, '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
           count(*) FILTER ({name} = {blank_literal}) AS n_blank, count(DISTINCT {name}) AS n_distinct,
           min({range_expr})::DOUBLE AS min_value, max({range_expr})::DOUBLE AS max_value
    FROM raw_approaches GROUP BY feed_date
    """


RAW_COLUMN_PROFILE_SQL = "UNION ALL".join(map(_profile_sql, FLAT_SCHEMA))


def rejected_date_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date strings the load rejects, with a repaired date for those valid in another format."""
    return raw.date_repairs(dataset.raw(spark, data_dir))


REJECTED_DATE_REPAIRS_SQL = rf"""
WITH texts AS (
    SELECT feed_date, close_approach_date AS date_text, count(*) AS n_rows,
           CASE WHEN date_text SIMILAR TO ' *\d\d\d\d-\d\d-\d\d *' THEN 'padded'
                WHEN date_text SIMILAR TO '\d\d\d\d-\d\d-\d\d[T ]\d\d:\d\d(:\d\d)?' THEN 'with_time'
                WHEN date_text SIMILAR TO '\d\d\d\d-\d\d?-\d\d?' THEN 'no_leading_zeros'
                WHEN date_text SIMILAR TO '\d\d\d\d\d\d\d\d' THEN 'no_separators'
                WHEN date_text SIMILAR TO '\d\d\.\d\d\.\d\d\d\d' THEN 'day_first' END AS shape
    FROM raw_approaches WHERE neo_id IS NOT NULL AND close_approach_date IS NOT NULL AND NOT {sql.IS_VALID_DATE}
    GROUP BY feed_date, close_approach_date),
days AS (
    SELECT *, try_cast(CASE WHEN shape = 'no_separators' THEN regexp_replace(date_text, '(....)(..)(..)', '\1-\2-\3')
                            WHEN shape = 'day_first' THEN regexp_replace(date_text, '(..).(..).(....)', '\3-\2-\1')
                            WHEN shape IS NOT NULL THEN left(trim(date_text), 10) END AS DATE) AS day
    FROM texts)
SELECT feed_date, date_text, n_rows, if(year(day) > 0, shape, NULL) AS spelling,
       if(year(day) > 0, day, NULL) AS repaired_date
FROM days
"""


def run_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which the raw layer or the warehouse is inconsistent with the run log."""
    run_log_df = dataset.run_log(spark, data_dir).read()
    return runs.audit_runs(
        run_log_df,
        dataset.raw(spark, data_dir),
        dataset.read_approach_history(spark, data_dir),
    )


RUN_LOG_AUDIT_SQL = f"""
WITH own_keys AS (
    SELECT {sql.KEY_LIST}, any_value(feed_date) AS feed_date FROM {sql.cast_raw_rows()}
    GROUP BY ALL HAVING count(DISTINCT feed_date) = 1),
days AS (
    SELECT *, (SELECT count(*) FROM raw_approaches r WHERE r.feed_date = d.feed_date) AS n_raw_rows,
           (SELECT count(*) FROM own_keys k WHERE k.feed_date = d.feed_date) AS n_own_keys,
           (SELECT count(*) FROM own_keys k SEMI JOIN approach_history USING ({sql.KEY_LIST})
            WHERE k.feed_date = d.feed_date) AS n_stored_keys
    FROM (SELECT feed_date FROM run_log UNION SELECT feed_date FROM raw_approaches) d
    LEFT JOIN {sql.DAY_STATUSES} USING (feed_date)),
judged AS (
    SELECT *, CASE WHEN extract_status = 'success' THEN if(n_raw_rows = 0, 'extract_without_raw_rows', NULL)
                   WHEN n_raw_rows > 0 THEN 'raw_rows_without_extract' END AS finding FROM days
    UNION ALL
    SELECT *, CASE WHEN load_status = 'success' THEN if(n_stored_keys < n_own_keys, 'load_with_missing_keys', NULL)
                   WHEN n_stored_keys > 0 THEN 'stored_keys_without_load' END FROM days)
SELECT feed_date, finding, * EXCLUDE (feed_date, finding) FROM judged WHERE finding IS NOT NULL
"""


def reconcile_raw_with_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw layer with the warehouse and return the missing or mismatched keys."""
    return warehouse.reconcile(
        dataset.raw(spark, data_dir),
        dataset.approaches(spark, data_dir),
        SCHEDULED_DAYS,
    )


RECONCILE_RAW_WITH_WAREHOUSE_SQL = f"""
SELECT {sql.KEY_LIST},
       CASE WHEN w.name IS NULL THEN 'not_loaded' WHEN r.name IS NULL THEN 'not_in_raw' ELSE 'differs' END AS finding,
       nullif({sql.changed_column_names("r", "w")}, '') AS differing_columns, feed_date, _version
FROM {sql.clean_raw_rows()} r FULL JOIN {sql.CURRENT} w USING ({sql.KEY_LIST})
WHERE {sql.between(DATE, SCHEDULED_DAYS)} AND (finding != 'differs' OR differing_columns IS NOT NULL)
"""


def implausible_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current rows with defaulted or invalid values that would distort the reports."""
    return warehouse.implausible_rows(dataset.approaches(spark, data_dir))


IMPLAUSIBLE_CURRENT_ROWS_SQL = f"""
WITH judged AS (
    SELECT {sql.KEY_LIST}, _version, regexp_full_match(neo_id, ' *') AS blank_id,
           regexp_full_match(name, ' *') AS blank_name, regexp_full_match(orbiting_body, ' *') AS blank_body,
           NOT ({sql.is_known_measure("diameter_min_km")} AND {sql.is_known_measure("diameter_max_km")}) AS unknown_diameter,
           NOT unknown_diameter AND diameter_min_km > diameter_max_km AS diameter_order,
           NOT {sql.is_known_measure("relative_velocity_kmh")} AS unknown_velocity,
           NOT {sql.is_known_measure("miss_distance_km")} AS unknown_distance
    FROM {sql.CURRENT})
SELECT {sql.KEY_LIST}, rule_name, _version
FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE ({sql.KEY_LIST}, _version)) INTO NAME rule_name VALUE broken) WHERE broken
"""


def redated_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate approaches caused by a date correction."""
    return warehouse.redated_pairs(dataset.approaches(spark, data_dir))


REDATED_APPROACHES_SQL = f"""
WITH measured AS (SELECT * FROM {sql.CURRENT} WHERE neo_id != '' AND {sql.is_known_measure("miss_distance_km")})
SELECT neo_id, a.close_approach_date AS old_date, b.close_approach_date AS new_date,
       a.miss_distance_km AS old_miss_km, b.miss_distance_km AS new_miss_km
FROM (SELECT *, close_approach_date + unnest([-1, 1]) AS neighbour FROM measured) a
JOIN (SELECT *, close_approach_date AS neighbour FROM measured) b USING (neo_id, orbiting_body, neighbour)
WHERE a._version < b._version AND least(old_miss_km, new_miss_km) >= 0.99::DOUBLE * greatest(old_miss_km, new_miss_km)
"""


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges missing from the warehouse and report whether the raw layer could backfill them."""
    history_df = dataset.read_approach_history(spark, data_dir)
    raw_df = dataset.raw(spark, data_dir)
    return warehouse.find_coverage_gaps(history_df, raw_df, SCHEDULED_DAYS.end)


COVERAGE_GAPS_SQL = f"""
WITH days AS (
    SELECT close_approach_date AS feed_date, n, count(n) OVER (ORDER BY close_approach_date) AS stored_days_so_far
    FROM {sql.date_series(sql.FIRST_DATE, f"DATE '{SCHEDULED_DAYS.end}'", DATE)}
    LEFT JOIN {sql.DAY_COUNTS} USING (close_approach_date))
SELECT min(feed_date) AS gap_start, max(feed_date) AS gap_end, count(*) AS n_days, count(n_raw) AS n_days_in_raw,
       coalesce(sum(n_raw), 0)::BIGINT AS n_raw_rows
FROM days LEFT JOIN (SELECT feed_date, count(*) AS n_raw FROM raw_approaches GROUP BY ALL) USING (feed_date)
WHERE n IS NULL GROUP BY stored_days_so_far
"""


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day's row count as low, normal or high against the median of the previous four weeks."""
    return warehouse.volume_anomalies(dataset.read_approach_history(spark, data_dir))


DAILY_VOLUME_ANOMALIES_SQL = f"""
SELECT *, CASE WHEN n_current < baseline / 2 THEN 'low' WHEN n_current > baseline * 2 THEN 'high'
               ELSE 'normal' END AS verdict
FROM (SELECT close_approach_date, coalesce(n, 0) AS n_current,
             median(coalesce(n, 0)) OVER (ORDER BY close_approach_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
                 AS baseline
      FROM {sql.date_series(sql.FIRST_DATE, sql.LAST_DATE, DATE)} LEFT JOIN {sql.DAY_COUNTS} USING (close_approach_date))
WHERE close_approach_date >= {sql.FIRST_DATE} + 28
"""


def load_lag_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ingestion lag of initial loads and reloads by approach month."""
    return warehouse.load_lag(dataset.read_approach_history(spark, data_dir))


LOAD_LAG_BY_MONTH_SQL = f"""
SELECT {sql.MONTH} AS approach_month, count(*) AS n_keys, count(*) FILTER (first_lag > 172800) AS n_late,
       count(*) FILTER (n_loads > 1) AS n_reloaded,
       list(first_lag ORDER BY first_lag)[(n_keys * 50 + 99) // 100] AS median_lag_s,
       list(first_lag ORDER BY first_lag)[(n_keys * 95 + 99) // 100] AS p95_lag_s, max(last_lag) AS max_last_lag_s
FROM (SELECT close_approach_date, min(_version) - epoch(close_approach_date)::BIGINT AS first_lag,
             max(_version) - epoch(close_approach_date)::BIGINT AS last_lag, count(DISTINCT _seq) AS n_loads
      FROM approach_history GROUP BY {sql.KEY_LIST})
GROUP BY approach_month
"""
