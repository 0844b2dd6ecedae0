"""Queries that fetch, flatten, validate and extract the feed."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DateType, LongType

from nearpass.days import DayRange
from nearpass.operators.feed import (
    all_approaches,
    validate_unique_responses,
    flatten,
    violations,
)
from nearpass.operators.fetches import OK, fetch_outcomes
from nearpass.plans.extract import extract_days, stored_extracts
from nearpass.plans.fetch import fetch_days, fetch_missing_days, build_landing_report
from nearpass.quality.feed import (
    default_usage,
    fetch_differences,
    listing_audit,
    schema_census,
)
from nearpass.queries import dataset, sql
from nearpass.queries.dataset import FETCHED_DAYS, SCHEDULED_DAYS
from nearpass.schemas import BUSINESS_COLUMNS, build_schema
from nearpass.scratch import create_scratch_dir
from nearpass.sources.feed_service import URL_ENV_VAR, HttpFeed, RecordedFeed
from nearpass.sources.literal import create_literal_df
from nearpass.sources.raw_layer import quarantine_table
from nearpass.sources.responses import read_responses

log = logging.getLogger(__name__)

ALL_DAYS = DayRange(SCHEDULED_DAYS.start, FETCHED_DAYS.end)


def fetch_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch a date range by replaying recorded responses and return the landing report."""
    landing_dir = create_scratch_dir(spark, "landing")
    fetches = fetch_days(
        spark,
        RecordedFeed(dataset.responses(spark, data_dir)),
        FETCHED_DAYS,
        landing_dir,
    )
    return build_landing_report(fetches, read_responses(spark, landing_dir))


def _fetch_report_sql(days: str) -> str:
    return f"""
    WITH tries AS (
        SELECT feed_date, attempt, count(*) AS n, coalesce(sum(strlen(body)), 0) AS bytes,
               bool_and(coalesce(http_status < 400, false)) AS succeeds,
               row_number() OVER (PARTITION BY feed_date ORDER BY attempt) AS try_number
        FROM (SELECT DISTINCT * FROM feed_responses) GROUP BY feed_date, attempt),
    last_tries AS (
        SELECT * FROM tries WHERE try_number <= 4
        WINDOW same_day AS (PARTITION BY feed_date)
        QUALIFY try_number = coalesce(min(try_number) FILTER (succeeds) OVER same_day, max(try_number) OVER same_day))
    SELECT feed_date, coalesce(try_number, 0) AS n_tries,
           CASE WHEN succeeds THEN 'fetched' WHEN NOT succeeds THEN 'failed' ELSE 'no_answer' END AS outcome,
           if(succeeds, attempt, NULL) AS attempt, if(succeeds, n, 0) AS n_responses,
           if(succeeds, bytes, 0)::BIGINT AS body_bytes
    FROM {days} LEFT JOIN last_tries USING (feed_date)
    """


FETCH_WITH_RETRIES_SQL = _fetch_report_sql(sql.calendar(FETCHED_DAYS, "feed_date"))


def fetch_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every day not marked as extracted in the run log and return the landing report.

    If ``NEARPASS_FEED_URL`` is set, requests go to that URL and ``source`` is ``live_feed``. Otherwise, no HTTP
    requests are made: recorded responses are replayed and ``source`` is ``saved_responses``.
    """
    if os.environ.get(URL_ENV_VAR):
        source = "live_feed"
        service = HttpFeed.from_environment()
    else:
        log.warning(
            "%s is not set; saved responses answer in place of the feed", URL_ENV_VAR
        )
        source = "saved_responses"
        service = RecordedFeed(dataset.responses(spark, data_dir))
    landing_dir = create_scratch_dir(spark, "landing")
    fetches = fetch_missing_days(
        service, dataset.run_log(spark, data_dir), ALL_DAYS, landing_dir
    )
    return build_landing_report(fetches, read_responses(spark, landing_dir)).withColumn(
        "source", lit(source)
    )


_NOT_EXTRACTED = f"""(
    SELECT feed_date FROM {sql.calendar(ALL_DAYS, "feed_date")} LEFT JOIN {sql.DAY_STATUSES} USING (feed_date)
    WHERE extract_status IS DISTINCT FROM 'success')"""
FETCH_LIVE_FEED_SQL = (
    f"SELECT *, 'saved_responses' AS source FROM ({_fetch_report_sql(_NOT_EXTRACTED)})"
)


def extract_feed_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw layer after overwriting each day that has a usable fetch with that fetch's rows."""
    raw_layer = dataset.create_scratch_raw_layer(spark)
    raw_layer.replace_days(dataset.raw(spark, data_dir))
    extract_days(dataset.read_responses_for_parsing(spark, data_dir), raw_layer)
    return raw_layer.read().select("feed_date", *BUSINESS_COLUMNS)


EXTRACT_FEED_TO_RAW_SQL = f"""
WITH extracted AS {sql.EXTRACTED}
SELECT * FROM extracted
UNION ALL
SELECT feed_date, {sql.BUSINESS_LIST} FROM raw_approaches ANTI JOIN extracted USING (feed_date)
"""


def extract_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the feed, quarantining invalid objects instead of failing the day, and count rows in both tables."""
    raw_layer = dataset.create_scratch_raw_layer(spark)
    quarantine = quarantine_table(spark, create_scratch_dir(spark, "quarantine"))
    results = extract_days(
        dataset.read_responses_for_parsing(spark, data_dir),
        raw_layer,
        quarantine=quarantine,
    )
    successful_attempts = [
        (result.feed_date, result.attempt) for result in results if result.outcome == OK
    ]
    attempts_df = create_literal_df(
        spark,
        successful_attempts,
        build_schema(feed_date=DateType(), attempt=LongType()),
    )
    return attempts_df.join(stored_extracts(raw_layer, quarantine), "feed_date")


EXTRACT_WITH_QUARANTINE_SQL = f"""
SELECT feed_date, attempt, count(*) - count(reason) AS n_written, count(reason) AS n_quarantined,
       coalesce(string_agg(DISTINCT reason, ',' ORDER BY reason), '') AS reasons
FROM {sql.ELEMENTS}
JOIN (SELECT feed_date, max(attempt) AS attempt FROM {sql.FETCHES} WHERE n_unreadable = 0 AND n_listed > 0 GROUP BY ALL)
USING (feed_date, attempt)
GROUP BY feed_date, attempt
"""


def feed_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every valid object in every response into a typed row."""
    return flatten(dataset.read_responses_for_parsing(spark, data_dir))


FEED_FLATTEN_SQL = f"SELECT response_id, pos, feed_date, attempt, {sql.BUSINESS_LIST} FROM {sql.VALID_OBJECTS}"


def feed_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every response and object that would cause its day's extract to fail."""
    return violations(dataset.read_responses_for_parsing(spark, data_dir))


FEED_VIOLATIONS_SQL = f"""
SELECT response_id, -1 AS pos, feed_date, attempt, fault AS reason FROM {sql.RESPONSES} WHERE fault IS NOT NULL
UNION ALL
SELECT response_id, pos, feed_date, attempt, reason FROM {sql.ELEMENTS} WHERE reason IS NOT NULL
"""


def feed_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify fetches as usable, empty or failed, and flag the one each day's extract would use."""
    return fetch_outcomes(
        validate_unique_responses(dataset.read_responses_for_parsing(spark, data_dir))
    )


FEED_FETCH_OUTCOMES_SQL = f"SELECT * EXCLUDE (n_unreadable) FROM {sql.FETCHES}"


def feed_all_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every close approach in the feed, not just the first for each object."""
    return all_approaches(dataset.read_responses_for_parsing(spark, data_dir))


FEED_ALL_APPROACHES_SQL = f"""
WITH entries AS (
    SELECT response_id, pos, CAST(generate_subscripts(list, 1) - 1 AS INTEGER) AS approach_pos, neo_id,
           unnest(list) AS entry
    FROM (SELECT *, json_extract(element, '$.close_approach_data[*]') AS list FROM {sql.VALID_OBJECTS})),
approaches AS (
    SELECT * EXCLUDE (entry), json_extract_string(entry, '$.close_approach_date') AS close_approach_date,
           {sql.extract_number("entry", "$.relative_velocity.kilometers_per_hour")} AS relative_velocity_kmh,
           {sql.extract_number("entry", "$.miss_distance.kilometers")} AS miss_distance_km,
           json_extract_string(entry, '$.orbiting_body') AS orbiting_body
    FROM entries)
SELECT *, coalesce(miss_distance_km > 0, false) AND 1 = row_number() OVER (
              PARTITION BY response_id, pos, miss_distance_km > 0 ORDER BY miss_distance_km, approach_pos) AS is_closest
FROM approaches
"""


def feed_listing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare declared and actual element counts per fetch, and count elements skipped as belonging to other days."""
    return listing_audit(dataset.read_responses_for_parsing(spark, data_dir))


FEED_LISTING_AUDIT_SQL = f"""
WITH responses AS (
    SELECT feed_date, attempt, fault IS NULL AS readable, coalesce(json_array_length(listed), 0)::BIGINT AS n_own,
           coalesce(list_sum(json_array_length(document, '$.near_earth_objects.*')), 0) AS n_listed,
           if(json_type(document, '$.element_count') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
              try_cast(json_extract_string(document, '$.element_count') AS DOUBLE), -1) AS n_stated
    FROM {sql.RESPONSES})
SELECT feed_date, attempt, count(*) FILTER (readable) AS n_readable, sum(if(readable, n_own, 0))::BIGINT AS n_own_day,
       sum(if(readable, n_listed - n_own, 0))::BIGINT AS n_other_days,
       count(*) FILTER (readable AND n_stated != n_listed) AS n_miscounted
FROM responses GROUP BY feed_date, attempt
"""


def feed_default_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often flattening applies a default value, per day and column."""
    return default_usage(dataset.read_responses_for_parsing(spark, data_dir))


FEED_DEFAULT_USAGE_SQL = f"""
SELECT feed_date, column_name, count(*) AS n_objects, count(*) FILTER (NOT json_exists(element, path)) AS n_defaulted,
       count(*) FILTER (json_type(element, path) = 'NULL') AS n_null, n_defaulted / n_objects AS defaulted_share
FROM (SELECT feed_date, element, unnest({list(sql.SOURCE_PATHS)}) AS column_name,
             unnest({list(sql.SOURCE_PATHS.values())}) AS path
      FROM {sql.VALID_OBJECTS})
GROUP BY feed_date, column_name
"""


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and types in the feed's objects to detect schema drift."""
    return schema_census(dataset.responses(spark, data_dir))


FEED_SCHEMA_DRIFT_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT feed_date, NULL::VARCHAR AS path, element AS value FROM {sql.EXPLODED_ELEMENTS} WHERE json_type(element) = 'OBJECT'
    UNION ALL
    SELECT feed_date, CASE WHEN key IS NULL THEN path || '[]' ELSE concat_ws('.', path, key) END, child
    FROM (SELECT feed_date, path, unnest(json_keys(value)) AS key,
                 unnest(json_extract(value, '$.*') || json_extract(value, '$[*]')) AS child
          FROM nodes))
SELECT path, CASE WHEN json_type(value) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                  WHEN json_type(value) = 'VARCHAR' THEN 'string'
                  ELSE lower(coalesce(json_type(value), 'NULL')) END AS json_type,
       count(*) AS n_values, min(feed_date) AS first_feed_date, max(feed_date) AS last_feed_date
FROM nodes WHERE path IS NOT NULL GROUP BY ALL
"""


def refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approaches added, removed or changed between consecutive usable fetches of the same day."""
    return fetch_differences(dataset.read_responses_for_parsing(spark, data_dir))


REFETCH_CHANGES_SQL = f"""
WITH approaches AS {sql.clean_raw_rows(sql.VALID_OBJECTS, per="feed_date, attempt")},
pairs AS (
    SELECT feed_date AS day, attempt AS later, lag(attempt) OVER (PARTITION BY feed_date ORDER BY attempt) AS earlier
    FROM {sql.FETCHES} WHERE outcome = 'ok' QUALIFY earlier IS NOT NULL)
SELECT day AS feed_date, later AS attempt, {sql.KEY_LIST},
       CASE WHEN a.name IS NULL THEN 'added' WHEN b.name IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       a.miss_distance_km AS old_miss_km, b.miss_distance_km AS new_miss_km
FROM (SELECT * FROM approaches JOIN pairs ON feed_date = day AND attempt = earlier) a
FULL JOIN (SELECT * FROM approaches JOIN pairs ON feed_date = day AND attempt = later) b USING (day, later, {sql.KEY_LIST})
WHERE change_type != 'changed' OR {sql.changed_column_names("a", "b")} != ''
"""
