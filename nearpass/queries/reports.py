"""Queries for reports and dashboards."""

from pyspark.sql import DataFrame, SparkSession

from nearpass.queries import dataset, sql
from nearpass.queries.dataset import AS_OF_TIME, REPORT_DAYS
from nearpass.reports import adhoc, dashboards, hazards, objects
from nearpass.reports.sketches import ObjectSketches
from nearpass.schemas import DATE
from nearpass.scratch import create_scratch_dir

_HAZARDOUS = "is_potentially_hazardous = 1"
_KNOWN_DISTANCE = sql.is_known_measure("miss_distance_km")
_CLOSEST_PASS = f"""
    min(miss_distance_km) FILTER {_KNOWN_DISTANCE} AS closest_km,
    first(close_approach_date ORDER BY miss_distance_km, close_approach_date)
        FILTER {_KNOWN_DISTANCE} AS closest_date"""


def closest_hazardous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report: all hazardous approaches in the reporting period, closest first."""
    return hazards.hazard_report(
        dataset.read_approach_history(spark, data_dir),
        REPORT_DAYS.start,
        REPORT_DAYS.end,
    )


CLOSEST_HAZARDOUS_SQL = f"""
SELECT row_number() OVER (ORDER BY miss_distance_km, {sql.KEY_LIST}) AS rank_no,
       name, diameter_max_km, miss_distance_km, relative_velocity_kmh
FROM {sql.CURRENT} WHERE {_HAZARDOUS} AND {sql.between(DATE, REPORT_DAYS)} ORDER BY rank_no
"""


def day_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all current rows for the last day of the reporting period."""
    return dashboards.snapshot(dataset.approaches(spark, data_dir), REPORT_DAYS.end)


DAY_SNAPSHOT_SQL = f"SELECT {sql.STAMPED_LIST} FROM {sql.CURRENT} WHERE close_approach_date = DATE '{REPORT_DAYS.end}'"


def hazard_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hazard report's additions, removals and miss distance changes since ``AS_OF_TIME``."""
    return hazards.changes_since(
        dataset.read_approach_history(spark, data_dir), AS_OF_TIME
    )


HAZARD_REPORT_CHANGES_SQL = f"""
SELECT {sql.KEY_LIST},
       CASE WHEN b.{_HAZARDOUS} AND a.name IS NULL THEN 'new'
            WHEN b.{_HAZARDOUS} AND NOT a.{_HAZARDOUS} THEN 'raised'
            WHEN a.{_HAZARDOUS} AND NOT b.{_HAZARDOUS} THEN 'cleared'
            WHEN a.{_HAZARDOUS} AND b.miss_distance_km < a.miss_distance_km THEN 'closer'
            WHEN a.{_HAZARDOUS} AND b.miss_distance_km > a.miss_distance_km THEN 'farther' END AS change_type,
       b.name, a.miss_distance_km AS old_miss_km, b.miss_distance_km AS new_miss_km
FROM {sql.CURRENT} b LEFT JOIN {sql.current_as_of(AS_OF_TIME)} a USING ({sql.KEY_LIST})
WHERE change_type IS NOT NULL
"""


def rolling_hazard_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hazard metrics over a trailing 30-day window for each day."""
    return hazards.rolling_trend(dataset.approaches(spark, data_dir))


ROLLING_HAZARD_TREND_SQL = f"""
SELECT window_end, count(neo_id) AS n_approaches, count(*) FILTER ({_HAZARDOUS}) AS n_hazardous,
       count(DISTINCT neo_id) FILTER ({_HAZARDOUS}) AS n_hazardous_objects,
       min(miss_distance_km) FILTER ({_HAZARDOUS} AND {_KNOWN_DISTANCE}) AS closest_hazardous_km
FROM {sql.date_series(sql.FIRST_DATE, sql.LAST_DATE, "window_end")}
LEFT JOIN (SELECT *, close_approach_date + unnest(range(30))::INTEGER AS window_end FROM {sql.CURRENT})
USING (window_end)
GROUP BY ALL
"""


def threat_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto frontier of hazardous approaches by size, proximity and velocity."""
    history_df = dataset.read_approach_history(spark, data_dir)
    return hazards.frontier(
        hazards.hazardous_approaches(history_df, columns=hazards.HAZARD_COLUMNS)
    )


THREAT_FRONTIER_SQL = f"""
WITH candidates AS (
    SELECT {sql.KEY_LIST}, name, diameter_max_km, miss_distance_km, relative_velocity_kmh
    FROM {sql.CURRENT_WITH_MEASURES} WHERE {_HAZARDOUS})
SELECT * FROM candidates a WHERE NOT EXISTS (
    SELECT 1 FROM candidates b
    WHERE b.diameter_max_km >= a.diameter_max_km AND b.miss_distance_km <= a.miss_distance_km
      AND b.relative_velocity_kmh >= a.relative_velocity_kmh
      AND (b.diameter_max_km > a.diameter_max_km OR b.miss_distance_km < a.miss_distance_km
           OR b.relative_velocity_kmh > a.relative_velocity_kmh))
"""


def monthly_body_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate approaches by month and orbiting body, with subtotals and a grand total."""
    return dashboards.body_rollup(dataset.approaches(spark, data_dir))


MONTHLY_BODY_ROLLUP_SQL = f"""
SELECT approach_month, body, count(*) AS n_approaches, count(DISTINCT neo_id) AS n_objects,
       count(*) FILTER ({_HAZARDOUS}) AS n_hazardous, n_hazardous / n_approaches AS hazardous_share,
       min(miss_distance_km) FILTER {_KNOWN_DISTANCE} AS min_miss_km,
       avg(relative_velocity_kmh) FILTER {sql.is_known_measure("relative_velocity_kmh")} AS avg_velocity_kmh
FROM (SELECT *, {sql.MONTH} AS approach_month, {sql.normalize_text("orbiting_body")} AS body FROM {sql.CURRENT})
GROUP BY CUBE (approach_month, body) HAVING n_approaches > 0
"""


def closest_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten closest hazardous and ten closest non-hazardous approaches per month."""
    return dashboards.monthly_leaders(dataset.approaches(spark, data_dir))


CLOSEST_PER_MONTH_SQL = f"""
SELECT {sql.MONTH} AS approach_month, {_HAZARDOUS} AS hazardous,
       row_number() OVER (PARTITION BY approach_month, hazardous ORDER BY miss_distance_km, {sql.KEY_LIST})::INTEGER
           AS rank_no,
       {sql.KEY_LIST}, name, diameter_max_km, miss_distance_km
FROM {sql.CURRENT} WHERE {_KNOWN_DISTANCE} QUALIFY rank_no <= 10
"""


def size_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 2D histogram of approaches by size band and miss distance band."""
    return dashboards.heat_map(dataset.approaches(spark, data_dir))


SIZE_DISTANCE_HISTOGRAM_SQL = f"""
SELECT CASE WHEN NOT {sql.is_known_measure("diameter_max_km")} THEN -1 WHEN diameter_max_km < 0.025 THEN 0
            WHEN diameter_max_km < 0.14 THEN 1 WHEN diameter_max_km < 1 THEN 2 ELSE 3 END AS size_band,
       CASE WHEN NOT {_KNOWN_DISTANCE} THEN -1 WHEN miss_distance_km < 1e5 THEN 0 WHEN miss_distance_km < 1e6 THEN 1
            WHEN miss_distance_km < 1e7 THEN 2 WHEN miss_distance_km < 1e8 THEN 3 ELSE 4 END AS distance_band,
       count(*) AS n_approaches, count(*) FILTER ({_HAZARDOUS}) AS n_hazardous,
       count(*) / sum(count(*)) OVER () AS share
FROM {sql.CURRENT} GROUP BY size_band, distance_band
"""


def record_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approaches that set a new record for closest, largest or fastest."""
    return dashboards.record_timeline(dataset.approaches(spark, data_dir))


RECORD_APPROACHES_SQL = f"""
WITH entries AS (
    SELECT *, if(kind = 'closest', -record_value, record_value) AS merit
    FROM (SELECT {sql.KEY_LIST}, unnest(['closest', 'largest', 'fastest']) AS kind,
                 unnest([miss_distance_km, diameter_max_km, relative_velocity_kmh]) AS record_value
          FROM {sql.CURRENT})
    WHERE {sql.is_known_measure("record_value")}),
records AS (
    SELECT * FROM entries
    QUALIFY merit > coalesce(max(merit) OVER (PARTITION BY kind ORDER BY close_approach_date, merit DESC, neo_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '-inf'::DOUBLE))
SELECT kind, close_approach_date, neo_id, record_value, lag(record_value) OVER timeline AS previous_value,
       (lead(close_approach_date) OVER timeline - close_approach_date)::INTEGER AS days_held
FROM records WINDOW timeline AS (PARTITION BY kind ORDER BY close_approach_date)
"""


def dashboard_ad_hoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the current and history views for hazard counts and reload frequency per orbiting body."""
    adhoc.register_views(spark, dataset.sql_table_identifier(data_dir, dataset.HISTORY))
    return adhoc.answer(spark, _DASHBOARD_QUESTION, {"near_km": _NEAR_KM})


_NEAR_KM = 7_500_000
_DASHBOARD_QUESTION = """
SELECT orbiting_body, n_approaches, n_near_hazards, n_versions, n_versions / n_approaches AS versions_per_approach
FROM (SELECT orbiting_body, count(*) AS n_approaches,
             count(*) FILTER (WHERE is_potentially_hazardous = 1 AND miss_distance_km > 0
                                AND miss_distance_km <= :near_km) AS n_near_hazards
      FROM current_approaches GROUP BY orbiting_body)
JOIN (SELECT orbiting_body, count(*) AS n_versions FROM approach_versions GROUP BY orbiting_body) USING (orbiting_body)
ORDER BY n_approaches DESC, orbiting_body
"""

DASHBOARD_AD_HOC_SQL = f"""
WITH approach_versions AS (SELECT * FROM approach_history), current_approaches AS {sql.CURRENT}
{_DASHBOARD_QUESTION.replace(":near_km", str(_NEAR_KM))}
"""


def object_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's latest attributes, closest approach and median interval between approaches."""
    return objects.catalog(dataset.approaches(spark, data_dir))


OBJECT_CATALOG_SQL = f"""
SELECT neo_id, arg_max(name, close_approach_date) AS name,
       arg_max(diameter_max_km, close_approach_date) AS diameter_max_km,
       arg_max(is_potentially_hazardous, close_approach_date) AS is_potentially_hazardous, count(*) AS n_approaches,
       count(*) FILTER ({_HAZARDOUS}) AS n_hazardous, min(close_approach_date) AS first_date,
       max(close_approach_date) AS last_date, {_CLOSEST_PASS}, median(gap) AS median_gap_days
FROM (SELECT *, close_approach_date - lag(close_approach_date)
                    OVER (PARTITION BY neo_id ORDER BY close_approach_date) AS gap
      FROM {sql.CURRENT})
GROUP BY neo_id
"""


def encounter_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each object's approaches into episodes of consecutive days."""
    return objects.episodes(dataset.approaches(spark, data_dir))


ENCOUNTER_EPISODES_SQL = f"""
WITH marked AS (
    SELECT *, lag(close_approach_date) OVER (PARTITION BY neo_id ORDER BY close_approach_date)
              IS DISTINCT FROM close_approach_date - 1 AS is_start
    FROM {sql.CURRENT})
SELECT neo_id, start_date, max(close_approach_date) AS end_date, count(*) AS n_days,
       bool_or({_HAZARDOUS}) AS any_hazardous, {_CLOSEST_PASS}
FROM (SELECT *, max(close_approach_date) FILTER (is_start)
                    OVER (PARTITION BY neo_id ORDER BY close_approach_date) AS start_date
      FROM marked)
GROUP BY neo_id, start_date
"""


def link_object_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IDs that refer to the same object, using connected components over shared names."""
    return objects.identity_groups(dataset.read_approach_history(spark, data_dir))


LINK_OBJECT_IDENTITIES_SQL = f"""
WITH RECURSIVE names AS (SELECT DISTINCT neo_id, {sql.normalize_text("name")} AS name FROM approach_history WHERE neo_id != ''),
stars AS (SELECT neo_id, min(neo_id) OVER (PARTITION BY name) AS hub FROM names WHERE name != ''),
links AS (SELECT neo_id, hub AS other FROM stars UNION SELECT hub, neo_id FROM stars),
reached AS (
    SELECT neo_id, neo_id AS origin FROM names ANTI JOIN (SELECT * FROM stars WHERE hub < neo_id) USING (neo_id)
    UNION
    SELECT other, origin FROM reached JOIN links USING (neo_id) WHERE other > origin)
SELECT neo_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY neo_id
"""


def approx_most_reloaded_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters: objects that account for the largest share of history rows."""
    return objects.most_reloaded(dataset.read_approach_history(spark, data_dir))


APPROX_MOST_RELOADED_OBJECTS_SQL = """
SELECT neo_id, count(*) AS est_rows, (SELECT count(*) FROM approach_history) AS total_rows
FROM approach_history GROUP BY neo_id HAVING count(*) > 0.001 * (SELECT count(*) FROM approach_history)
"""


def approx_distinct_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct object counts from stored sketches."""
    sketches = ObjectSketches(spark, create_scratch_dir(spark, "sketches"))
    sketches.add(dataset.read_approach_history(spark, data_dir))
    return sketches.monthly_estimates()


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly percentiles of diameter, velocity and miss distance."""
    return dashboards.measure_percentiles(dataset.approaches(spark, data_dir))
