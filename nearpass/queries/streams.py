"""Queries that run a streaming job over all available input and return its stored result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nearpass.queries import dataset, sql
from nearpass.queries.dataset import HISTORY, RAW, RESPONSES, RUN_LOG, SCHEDULED_DAYS
from nearpass.schemas import DATE, STAMPED_COLUMNS
from nearpass.scratch import create_scratch_dir
from nearpass.streaming.feed_health import FeedHealthStream
from nearpass.streaming.feed_load import FeedLoadStream
from nearpass.streaming.gated_load import GatedLoadStream
from nearpass.streaming.versions import (
    CurrentStateStream,
    DailyVerificationStream,
    HazardAlertStream,
)


def stream_feed_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each landed response independently and return the current rows with their source response IDs."""
    warehouse = dataset.create_scratch_warehouse(spark)
    FeedLoadStream(
        dataset.path(data_dir, RESPONSES),
        warehouse,
        create_scratch_dir(spark, "stream"),
    ).run()
    return warehouse.current().select(
        *STAMPED_COLUMNS, col("_seq").alias("response_id")
    )


STREAM_FEED_TO_WAREHOUSE_SQL = f"""
WITH accepted AS (SELECT * FROM {sql.ELEMENTS} QUALIFY count(reason) OVER (PARTITION BY response_id) = 0),
versions AS (
    SELECT *, floor(epoch(fetched_at))::BIGINT AS _version, to_timestamp(_version) AS updated_at, response_id AS _seq
    FROM {sql.clean_raw_rows("accepted", per="response_id")})
SELECT {sql.STAMPED_LIST}, response_id FROM {sql.current("versions")}
"""


def stream_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows of all days with a successful extract in the run log."""
    raw_path = dataset.path(data_dir, RAW)
    run_log_path = dataset.path(data_dir, RUN_LOG)
    job = GatedLoadStream(
        spark, raw_path, run_log_path, create_scratch_dir(spark, "stream")
    )
    job.run()
    return job.approaches()


STREAM_GATED_LOAD_SQL = f"""
WITH released AS (
    SELECT * FROM raw_approaches
    WHERE feed_date IN (SELECT feed_date FROM run_log WHERE stage = 'extract' AND status = 'success'))
SELECT {sql.BUSINESS_LIST}, feed_date FROM {sql.clean_raw_rows("released")}
"""


def stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current-state table maintained from the stream of row versions."""
    job = CurrentStateStream(
        spark, dataset.path(data_dir, HISTORY), create_scratch_dir(spark, "stream")
    )
    job.run()
    return job.current()


STREAM_CURRENT_STATE_SQL = f"SELECT {sql.STAMPED_LIST}, _seq FROM {sql.CURRENT}"


def stream_daily_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row counts and verification result for each day."""
    job = DailyVerificationStream(
        spark, dataset.path(data_dir, HISTORY), create_scratch_dir(spark, "stream")
    )
    job.run()
    return job.verdicts(SCHEDULED_DAYS)


STREAM_DAILY_VERIFICATION_SQL = f"""
SELECT close_approach_date, count(neo_id) AS n_current, count(*) FILTER (is_potentially_hazardous = 1) AS n_hazardous,
       n_current >= 1 AS ok
FROM {sql.CURRENT} FULL JOIN {sql.calendar(SCHEDULED_DAYS, DATE)} USING (close_approach_date)
GROUP BY close_approach_date
"""


def stream_hazard_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of raised and cleared hazard alerts."""
    job = HazardAlertStream(
        spark, dataset.path(data_dir, HISTORY), create_scratch_dir(spark, "stream")
    )
    job.run()
    return job.alerts()


STREAM_HAZARD_ALERTS_SQL = f"""
WITH effective AS (
    SELECT *, is_potentially_hazardous = 1 AS hazardous FROM (SELECT DISTINCT * FROM approach_history)
    QUALIFY _version = max(_version) OVER (PARTITION BY {sql.KEY_LIST} ORDER BY _seq))
SELECT {sql.KEY_LIST}, _seq, if(hazardous, 'raised', 'cleared') AS alert, _version, name, miss_distance_km FROM effective
QUALIFY hazardous != lag(hazardous, 1, false) OVER (PARTITION BY {sql.KEY_LIST} ORDER BY _seq)
"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's hourly response counts, error counts and payload bytes."""
    job = FeedHealthStream(
        spark, dataset.path(data_dir, RESPONSES), create_scratch_dir(spark, "stream")
    )
    job.run()
    return job.hours()


STREAM_FEED_HEALTH_SQL = f"""
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS n_responses,
       count(*) FILTER (http_status IS NULL) AS n_timeouts, count(*) FILTER (http_status = 429) AS n_rate_limited,
       count(*) FILTER (http_status >= 400 AND http_status != 429) AS n_other_errors,
       count(*) FILTER (fault = 'bad_json') AS n_bad_json, coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM {sql.RESPONSES} GROUP BY hour_start
"""
