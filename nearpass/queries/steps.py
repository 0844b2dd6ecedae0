"""Queries that expose intermediate extract and load steps, for debugging changed or dropped rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    spark_partition_id,
)

from nearpass.functions.dates import month_key
from nearpass.operators import cleaning, feed
from nearpass.operators.feed import (
    APPROACH_FIELD_MAPPINGS,
    ELEMENT_KEY,
    FETCH_KEY,
    RESPONSE_LEVEL_POS,
)
from nearpass.operators.fetches import EMPTY, fetch_outcomes
from nearpass.operators.runs import get_day_statuses, filter_extracted_days
from nearpass.operators.versions import count_current_rows_by_date
from nearpass.queries import dataset, sql
from nearpass.queries.dataset import LOAD_TIME, REPORT_DAYS, SCHEDULED_DAYS
from nearpass.reports.hazards import hazardous_approaches
from nearpass.schemas import BUSINESS_COLUMNS, DATE, MEASURES, MONTH, STAMPED_COLUMNS
from nearpass.sources.database import Database, fan_out
from nearpass.sources.raw_layer import cast_to_raw_schema
from nearpass.sources.raw_tree import day_path


def parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure reason, if any, and the object count of each parsed response."""
    parsed_df = feed.parse_responses(
        dataset.read_responses_for_parsing(spark, data_dir)
    )
    n_objects = coalesce(array_size("objects"), lit(0)).alias("n_objects")
    return parsed_df.select("response_id", *FETCH_KEY, "fault", n_objects).distinct()


PARSED_RESPONSES_SQL = f"""
SELECT response_id, feed_date, attempt, fault,
       if(fault IS NULL, coalesce(json_array_length(listed), 0), 0)::INTEGER AS n_objects
FROM {sql.RESPONSES}
"""


def _select_element_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Select the given flattened columns for every feed element, including invalid ones."""
    validated_df = feed.validate_unique_responses(
        dataset.read_responses_for_parsing(spark, data_dir)
    )
    return validated_df.filter(col("pos") != RESPONSE_LEVEL_POS).select(
        *ELEMENT_KEY, *columns
    )


def _element_columns_sql(*columns: str) -> str:
    return f"SELECT response_id, pos, {', '.join(columns)} FROM {sql.ELEMENTS}"


def listed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every element listed under its response's feed date, valid or not."""
    return _select_element_columns(
        spark, data_dir, "feed_date", "neo_id", "name", "reason"
    )


LISTED_OBJECTS_SQL = _element_columns_sql("feed_date", "neo_id", "name", "reason")


def first_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields extracted from each feed element's first approach."""
    return _select_element_columns(spark, data_dir, *APPROACH_FIELD_MAPPINGS)


FIRST_APPROACHES_SQL = _element_columns_sql(*APPROACH_FIELD_MAPPINGS)


def defaulted_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each element's date and orbiting body. Missing fields get defaults; explicit nulls stay null."""
    return _select_element_columns(spark, data_dir, DATE, "orbiting_body")


DEFAULTED_TEXTS_SQL = _element_columns_sql(DATE, "orbiting_body")


def parsed_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed element's measures, with null for any that could not be parsed."""
    return _select_element_columns(spark, data_dir, *MEASURES)


PARSED_MEASURES_SQL = _element_columns_sql(*MEASURES)


def parsed_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed element's hazard flag as 1 or 0, or null if it is not a boolean."""
    return _select_element_columns(spark, data_dir, "is_potentially_hazardous")


PARSED_FLAGS_SQL = _element_columns_sql("is_potentially_hazardous")


def skipped_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the objects the extract would write per fetched day, and flag days skipped as empty."""
    fetches_by_day = fetch_outcomes(
        feed.validate_unique_responses(
            dataset.read_responses_for_parsing(spark, data_dir)
        )
    ).groupBy("feed_date")
    is_skipped = ~bool_or("is_used") & (max_by("outcome", "attempt") == EMPTY)
    return fetches_by_day.agg(
        expr("sum(if(is_used, n_listed, 0)) AS n_objects"), is_skipped.alias("skipped")
    )


SKIPPED_DAYS_SQL = f"""
SELECT feed_date, if(is_used, n_listed, 0) AS n_objects, outcome = 'empty' AS skipped FROM {sql.FETCHES}
QUALIFY row_number() OVER (PARTITION BY feed_date ORDER BY is_used DESC, attempt DESC) = 1
"""


def flat_rows_as_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid objects from all attempts, cast to the raw layer schema."""
    return cast_to_raw_schema(
        feed.flatten(dataset.read_responses_for_parsing(spark, data_dir))
    )


FLAT_ROWS_AS_RAW_SQL = f"SELECT {sql.BUSINESS_LIST}, feed_date FROM {sql.VALID_OBJECTS}"


def raw_day_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed date's raw row count and its path in the date-partitioned directory tree."""
    daily_counts_df = (
        dataset.raw(spark, data_dir)
        .groupBy("feed_date")
        .agg(count("*").alias("n_rows"))
    )
    return daily_counts_df.withColumn("day_path", day_path("feed_date"))


RAW_DAY_PATHS_SQL = """
SELECT feed_date, count(*) AS n_rows, strftime(feed_date, 'raw-data/asteroids/%Y/%m/%d/%Y-%m-%d.parquet') AS day_path
FROM raw_approaches GROUP BY feed_date
"""


def pending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled days not yet loaded, with a readiness flag and raw row count for each."""
    pending_df = get_day_statuses(
        dataset.run_log(spark, data_dir).read(), SCHEDULED_DAYS
    ).filter("is_pending")
    raw_df = dataset.open_raw_layer(spark, data_dir).read(SCHEDULED_DAYS)
    raw_counts_df = raw_df.groupBy("feed_date").agg(count("*").alias("n_raw_rows"))
    return (
        pending_df.select("feed_date", "is_ready")
        .join(raw_counts_df, "feed_date", "left")
        .fillna({"n_raw_rows": 0})
    )


PENDING_DAYS_SQL = f"""
SELECT feed_date, extract_status IS NOT DISTINCT FROM 'success' AS is_ready, coalesce(n, 0) AS n_raw_rows
FROM {sql.calendar(SCHEDULED_DAYS, "feed_date")} LEFT JOIN {sql.DAY_STATUSES} USING (feed_date)
LEFT JOIN (SELECT feed_date, count(*) AS n FROM raw_approaches GROUP BY ALL) USING (feed_date)
WHERE load_status IS DISTINCT FROM 'success'
"""


def ready_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows of all days whose latest extract succeeded."""
    return filter_extracted_days(
        dataset.raw(spark, data_dir), dataset.run_log(spark, data_dir).read()
    )


READY_ROWS_SQL = f"""
SELECT {sql.BUSINESS_LIST}, feed_date FROM raw_approaches JOIN {sql.DAY_STATUSES} USING (feed_date)
WHERE extract_status = 'success'
"""


def keyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows whose ID and date string are both non-null."""
    return cleaning.drop_null_keys(dataset.raw(spark, data_dir))


KEYED_ROWS_SQL = f"""
SELECT {sql.BUSINESS_LIST}, feed_date FROM raw_approaches WHERE neo_id IS NOT NULL AND close_approach_date IS NOT NULL
"""


def typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with a valid key, cast to warehouse types with nulls filled."""
    return cleaning.cast_to_warehouse_schema(dataset.raw(spark, data_dir))


TYPED_ROWS_SQL = f"SELECT {sql.BUSINESS_LIST}, feed_date FROM {sql.cast_raw_rows()}"


def surviving_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all raw rows and deduplicate them by key, keeping each retained row's feed date."""
    return cleaning.clean(dataset.raw(spark, data_dir)).select(
        *BUSINESS_COLUMNS, "feed_date"
    )


SURVIVING_ROWS_SQL = (
    f"SELECT {sql.BUSINESS_LIST}, feed_date FROM {sql.clean_raw_rows()}"
)


def stamped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a load would write to a database: cleaned per feed date, with version columns added."""
    cleaned_df = cleaning.clean(dataset.raw(spark, data_dir), per=["feed_date"])
    return cleaning.add_version_columns(cleaned_df, LOAD_TIME).select(*STAMPED_COLUMNS)


STAMPED_ROWS_SQL = f"""SELECT {sql.BUSINESS_LIST}, {sql.audit_columns(LOAD_TIME)} FROM {sql.clean_raw_rows(per="feed_date")}"""


def rows_per_writer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the versioned rows that each database connection would write."""
    repartitioned_df = fan_out(stamped_rows(spark, data_dir), Database.connections)
    return (
        repartitioned_df.select(spark_partition_id().alias("writer"))
        .groupBy("writer")
        .agg(count("*").alias("n_rows"))
    )


def rows_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the history rows in each monthly partition."""
    return (
        dataset.read_approach_history(spark, data_dir)
        .groupBy(month_key().alias(MONTH))
        .agg(count("*").alias("n_rows"))
    )


ROWS_PER_MONTH_SQL = f"SELECT {sql.MONTH} AS approach_month, count(*) AS n_rows FROM approach_history GROUP BY ALL"


def current_rows_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current rows per approach date, omitting dates with no rows."""
    return count_current_rows_by_date(dataset.read_approach_history(spark, data_dir))


CURRENT_ROWS_PER_DAY_SQL = (
    f"SELECT close_approach_date, count(*) AS n_current FROM {sql.CURRENT} GROUP BY ALL"
)


def hazardous_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main report's hazardous approaches as full rows, before ranking."""
    return hazardous_approaches(
        dataset.read_approach_history(spark, data_dir), REPORT_DAYS
    )


HAZARDOUS_IN_PERIOD_SQL = f"""
SELECT {sql.STAMPED_LIST} FROM {sql.CURRENT} WHERE is_potentially_hazardous = 1 AND {sql.between(DATE, REPORT_DAYS)}
"""
