"""Queries for the warehouse load and related workflows."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, LongType, StringType

from nearpass.days import DayRange, epoch_seconds
from nearpass.plans.daily import catch_up, extract_load_verify, run_gated_load
from nearpass.plans.load import load, load_numbers
from nearpass.plans.replay import replay_days, classify_replay_effects
from nearpass.plans.revert import revert_loads
from nearpass.plans.verify import daily_verdicts
from nearpass.queries import dataset, sql
from nearpass.queries.dataset import FIRST_LOAD_TIME, LOAD_TIME, SCHEDULED_DAYS
from nearpass.schemas import (
    BUSINESS_COLUMNS,
    DATE,
    MONTH,
    STAMPED_COLUMNS,
    build_schema,
)
from nearpass.scratch import create_scratch_dir
from nearpass.sources.literal import create_literal_df
from nearpass.sources.run_log import RunLog

REPLAYED_DAYS = DayRange(date(2026, 8, 12), date(2026, 8, 31))
REVERTED_SINCE = datetime(2026, 7, 1, tzinfo=timezone.utc)
REVERTED_UNTIL = datetime(2026, 8, 1, tzinfo=timezone.utc)


def load_raw_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw rows into an empty warehouse in a single batch and return its contents."""
    warehouse = dataset.create_scratch_warehouse(spark)
    load(dataset.raw(spark, data_dir), warehouse, LOAD_TIME)
    return warehouse.read().select(*STAMPED_COLUMNS, MONTH)


LOAD_RAW_TO_HISTORY_SQL = f"""
SELECT {sql.BUSINESS_LIST}, {sql.audit_columns(LOAD_TIME)}, {sql.MONTH} AS approach_month FROM {sql.clean_raw_rows()}
"""


def load_changes_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only new or changed raw rows into the history and return the appended rows."""
    warehouse = dataset.create_warehouse_with_history(spark, data_dir)
    result = load(dataset.raw(spark, data_dir), warehouse, LOAD_TIME, changes_only=True)
    return (
        warehouse.read().filter(col("_seq") == result.number).select(*STAMPED_COLUMNS)
    )


LOAD_CHANGES_ONLY_SQL = f"""
SELECT *, {sql.audit_columns(LOAD_TIME)}
FROM (SELECT {sql.BUSINESS_LIST} FROM {sql.clean_raw_rows()} EXCEPT SELECT {sql.BUSINESS_LIST} FROM {sql.CURRENT})
"""


def gated_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load successfully extracted days into the history and return each scheduled day's outcome."""
    warehouse = dataset.create_warehouse_with_history(spark, data_dir)
    run_log = dataset.run_log(spark, data_dir)
    raw_layer = dataset.open_raw_layer(spark, data_dir)
    outcomes = run_gated_load(
        run_log, raw_layer, warehouse, SCHEDULED_DAYS, LOAD_TIME, record=False
    )
    count_fields = dict.fromkeys(("n_read", "n_written", "n_current"), LongType())
    return create_literal_df(
        spark,
        outcomes,
        build_schema(feed_date=DateType(), outcome=StringType(), **count_fields),
    )


GATED_DAILY_LOAD_SQL = f"""
WITH passed AS (
    SELECT * FROM raw_approaches JOIN {sql.DAY_STATUSES} USING (feed_date)
    WHERE extract_status = 'success' AND {sql.between("feed_date", SCHEDULED_DAYS)}),
written AS {sql.clean_raw_rows("passed", per="feed_date")},
stored AS (SELECT {sql.KEY_LIST} FROM approach_history UNION SELECT {sql.KEY_LIST} FROM written)
SELECT feed_date,
       CASE WHEN extract_status = 'failed' THEN 'blocked'
            WHEN extract_status IS DISTINCT FROM 'success' THEN 'waiting'
            WHEN r.n IS NULL THEN 'no_data' WHEN s.n >= 1 THEN 'verified' ELSE 'too_few' END AS outcome,
       coalesce(r.n, 0) AS n_read, coalesce(w.n, 0) AS n_written, coalesce(s.n, 0) AS n_current
FROM {sql.calendar(SCHEDULED_DAYS, "feed_date")}
LEFT JOIN {sql.DAY_STATUSES} USING (feed_date)
LEFT JOIN (SELECT feed_date, count(*) AS n FROM passed GROUP BY ALL) r USING (feed_date)
LEFT JOIN (SELECT feed_date, count(*) AS n FROM written GROUP BY ALL) w USING (feed_date)
LEFT JOIN (SELECT close_approach_date AS feed_date, count(*) AS n FROM stored GROUP BY ALL) s USING (feed_date)
"""


def feed_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, load and verify all fetched days on top of the history and return the current rows."""
    warehouse = dataset.create_warehouse_with_history(spark, data_dir)
    start, end = (
        dataset.responses(spark, data_dir)
        .agg(F.min("feed_date"), F.max("feed_date"))
        .first()
    )
    if start is not None:
        run_log = RunLog(spark, create_scratch_dir(spark, "runs"))
        raw_layer = dataset.create_scratch_raw_layer(spark)
        responses_df = dataset.read_responses_for_parsing(spark, data_dir)
        extract_load_verify(
            responses_df, run_log, raw_layer, warehouse, DayRange(start, end), LOAD_TIME
        )
    return warehouse.current().select(*STAMPED_COLUMNS)


FEED_TO_WAREHOUSE_SQL = f"""
WITH versions AS (
    SELECT {sql.STAMPED_LIST}, _seq FROM approach_history
    UNION ALL
    SELECT {sql.BUSINESS_LIST}, {sql.audit_columns(LOAD_TIME)}, (SELECT max(_seq) + 1 FROM approach_history)
    FROM {sql.clean_raw_rows(sql.EXTRACTED)})
SELECT {sql.STAMPED_LIST} FROM {sql.current("versions")}
"""


def catch_up_missed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the run log's pending days into an empty warehouse and return the rows with their feed date."""
    run_log = RunLog(spark, create_scratch_dir(spark, "runs"))
    warehouse = dataset.create_scratch_warehouse(spark)
    run_log.append(dataset.run_log(spark, data_dir).read())
    result = catch_up(
        run_log,
        dataset.open_raw_layer(spark, data_dir),
        warehouse,
        SCHEDULED_DAYS,
        LOAD_TIME,
    )
    return (
        warehouse.read()
        .join(load_numbers(spark, result.loaded), "_seq")
        .select("feed_date", *BUSINESS_COLUMNS)
    )


CATCH_UP_MISSED_DAYS_SQL = f"""
SELECT feed_date, {sql.BUSINESS_LIST} FROM {sql.clean_raw_rows(per="feed_date")} JOIN {sql.DAY_STATUSES} USING (feed_date)
WHERE extract_status = 'success' AND load_status IS DISTINCT FROM 'success'
  AND {sql.between("feed_date", SCHEDULED_DAYS)}
"""


def replay_corrected_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw rows, replay ``REPLAYED_DAYS`` from newer responses, and classify the effect on each key."""
    raw_layer = dataset.create_scratch_raw_layer(spark)
    warehouse = dataset.create_scratch_warehouse(spark)
    initial_df = dataset.raw(spark, data_dir)
    raw_layer.replace_days(initial_df)
    load(initial_df, warehouse, FIRST_LOAD_TIME)
    result = replay_days(
        dataset.read_responses_for_parsing(spark, data_dir),
        raw_layer,
        warehouse,
        REPLAYED_DAYS,
        LOAD_TIME,
    )
    return classify_replay_effects(
        warehouse.read(), raw_layer.read(), result.load.number
    )


REPLAY_CORRECTED_DAYS_SQL = f"""
WITH replaced AS (SELECT * FROM {sql.EXTRACTED} WHERE {sql.between("feed_date", REPLAYED_DAYS)}),
remaining AS (SELECT * FROM raw_approaches ANTI JOIN replaced USING (feed_date)),
a AS (SELECT {sql.BUSINESS_LIST}, {sql.audit_columns(FIRST_LOAD_TIME)} FROM {sql.clean_raw_rows()}),
b AS (SELECT {sql.BUSINESS_LIST}, {sql.audit_columns(LOAD_TIME)} FROM {sql.clean_raw_rows("replaced")})
SELECT b.* EXCLUDE (updated_at),
       CASE WHEN a.name IS NULL THEN 'added' WHEN {sql.changed_column_names("a", "b")} = '' THEN 'confirmed'
            ELSE 'revised' END AS effect
FROM b LEFT JOIN a USING ({sql.KEY_LIST})
UNION ALL
SELECT a.* EXCLUDE (updated_at), if(r.name IS NULL, 'orphaned', 'untouched')
FROM a ANTI JOIN b USING ({sql.KEY_LIST}) LEFT JOIN {sql.clean_raw_rows("remaining")} r USING ({sql.KEY_LIST})
"""


def revert_bad_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revert one month of loads and return the compensating rows appended to the history."""
    warehouse = dataset.create_warehouse_with_history(spark, data_dir)
    load_seq = revert_loads(warehouse, REVERTED_SINCE, REVERTED_UNTIL, LOAD_TIME).number
    return warehouse.read().filter(col("_seq") == load_seq).select(*STAMPED_COLUMNS)


REVERT_BAD_LOADS_SQL = f"""
WITH good AS (
    SELECT * FROM approach_history
    WHERE _version NOT BETWEEN {epoch_seconds(REVERTED_SINCE)} AND {epoch_seconds(REVERTED_UNTIL)})
SELECT *, {sql.audit_columns(LOAD_TIME)}
FROM (SELECT {sql.BUSINESS_LIST} FROM {sql.current("good")} EXCEPT SELECT {sql.BUSINESS_LIST} FROM {sql.CURRENT})
"""


def verify_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each scheduled day has at least one current row."""
    return daily_verdicts(
        dataset.read_approach_history(spark, data_dir), SCHEDULED_DAYS
    )


VERIFY_DAILY_COUNTS_SQL = f"""
SELECT close_approach_date, coalesce(n, 0) AS n_current, n_current >= 1 AS ok
FROM {sql.calendar(SCHEDULED_DAYS, DATE)} LEFT JOIN {sql.DAY_COUNTS} USING (close_approach_date)
"""
