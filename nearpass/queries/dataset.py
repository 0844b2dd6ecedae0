"""Table accessors for a data directory, and the date ranges and timestamps used by the built-in queries."""

import os
import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from nearpass.days import DayRange
from nearpass.operators.versions import get_current_rows
from nearpass.schemas import HISTORY_SCHEMA
from nearpass.scratch import create_scratch_dir
from nearpass.sources.database import URL_VARIABLE, Database
from nearpass.sources.raw_layer import RawLayer
from nearpass.sources.responses import read_responses, repartition_for_parsing
from nearpass.sources.run_log import RunLog
from nearpass.sources.warehouse import Warehouse

SCHEDULED_DAYS = DayRange(date(2026, 5, 19), date(2026, 8, 31))
FETCHED_DAYS = DayRange(date(2026, 8, 12), date(2026, 9, 10))
REPORT_DAYS = DayRange(date(2025, 5, 19), date(2026, 8, 15))
FIRST_LOAD_TIME = datetime(2026, 9, 1, 5, tzinfo=timezone.utc)
LOAD_TIME = datetime(2026, 9, 15, 5, tzinfo=timezone.utc)
AS_OF_TIME = datetime(2026, 7, 1, tzinfo=timezone.utc)

RESPONSES, RAW, HISTORY, RUN_LOG = TABLES = (
    "feed_responses",
    "raw_approaches",
    "approach_history",
    "run_log",
)


def path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{table}.parquet"


def sql_table_identifier(data_dir: str, table: str) -> str:
    """Return the path-based Spark SQL identifier of a table."""
    return f"parquet.`{path(data_dir, table)}`"


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved feed responses."""
    return read_responses(spark, path(data_dir, RESPONSES))


def read_responses_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved feed responses, repartitioned for queries that parse their bodies."""
    return repartition_for_parsing(responses(spark, data_dir))


def open_raw_layer(spark: SparkSession, data_dir: str) -> RawLayer:
    """Open the raw layer. Callers must treat it as read-only."""
    return RawLayer(spark, path(data_dir, RAW))


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw rows."""
    return open_raw_layer(spark, data_dir).read()


def read_approach_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored versions."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path(data_dir, HISTORY))


def approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row for each key."""
    return get_current_rows(read_approach_history(spark, data_dir))


def run_log(spark: SparkSession, data_dir: str) -> RunLog:
    """Open the run log. Callers must treat it as read-only."""
    return RunLog(spark, path(data_dir, RUN_LOG))


def create_scratch_raw_layer(spark: SparkSession) -> RawLayer:
    """Create a raw layer in a scratch directory."""
    return RawLayer(spark, create_scratch_dir(spark, "raw"))


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create a uniquely named warehouse in a scratch directory."""
    return Warehouse.create(
        spark,
        f"nearpass_{uuid.uuid4().hex}.approaches",
        create_scratch_dir(spark, "warehouse"),
    )


def create_warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded with the history in ``data_dir``."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.import_versions(read_approach_history(spark, data_dir))
    return warehouse


def allocate_database_table(spark: SparkSession) -> tuple[Database, str]:
    """Return the database at ``NEARPASS_JDBC_URL`` (or an embedded one if unset) and an unused table name."""
    database = (
        Database.from_environment()
        if os.environ.get(URL_VARIABLE)
        else Database.embedded(spark)
    )
    return database, f"approaches_{uuid.uuid4().hex[:16]}"
