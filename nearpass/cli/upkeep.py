"""Commands for table setup, repair and maintenance, and for importing and exporting data."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from nearpass.cli.options import (
    get_day_range,
    read_selected_raw_rows,
    open_warehouse,
    command,
    get_or_create_warehouse,
)
from nearpass.operators.cleaning import clean, add_version_columns
from nearpass.operators.feed import get_latest_magnitudes
from nearpass.plans import compaction
from nearpass.plans.backfill import backfill_column
from nearpass.plans.current_table import CurrentTable
from nearpass.plans.daily_summary import DailySummary
from nearpass.plans.migration import import_from_database
from nearpass.plans.revert import revert_loads
from nearpass.schemas import HISTORY_SCHEMA
from nearpass.sources.database import Database
from nearpass.sources.raw_layer import RawLayer
from nearpass.sources.raw_tree import RawTree
from nearpass.sources.responses import land_responses, read_json_files, read_responses


@command("--table", optional=["--warehouse", "--versions"])
def create_table(spark: SparkSession, args: Namespace) -> None:
    """Create the warehouse table if it does not exist, add its current-state view and optionally import history."""
    warehouse = get_or_create_warehouse(spark, args)
    warehouse.create_current_view()
    if args.versions:
        warehouse.import_versions(
            spark.read.schema(HISTORY_SCHEMA).parquet(args.versions)
        )


@command(
    "--table", "--first-month", "--last-month", optional=["--warehouse", "--min-share"]
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a range of months by removing superseded versions."""
    compaction.compact(
        open_warehouse(spark, args), args.first_month, args.last_month, args.min_share
    )


@command(
    "--table", "--since", "--until", optional=["--warehouse", "--load-time", "--output"]
)
def revert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Revert the loads in a time range by reloading the previous values, and list keys with no previous version."""
    return revert_loads(
        open_warehouse(spark, args), args.since, args.until, args.load_time
    ).stranded


@command("--landing", "--table", optional=["--warehouse"])
def backfill_magnitude(spark: SparkSession, args: Namespace) -> None:
    """Add the magnitude column to the warehouse and backfill it from the landed responses."""
    backfill_column(
        open_warehouse(spark, args),
        get_latest_magnitudes(read_responses(spark, args.landing)),
        "magnitude",
    )


@command("--table", "--summary", optional=["--warehouse"])
def refresh_summary(spark: SparkSession, args: Namespace) -> None:
    """Refresh the materialized summary per approach date from the warehouse."""
    DailySummary(spark, args.summary).refresh(open_warehouse(spark, args).read())


@command("--raw", "--current", optional=["--start", "--end", "--load-time", "--layout"])
def merge_current(spark: SparkSession, args: Namespace) -> None:
    """Clean raw rows and upsert them into a current-state table with one row per approach."""
    versioned_df = add_version_columns(
        clean(read_selected_raw_rows(spark, args)), args.load_time
    )
    CurrentTable(spark, args.current, args.layout).merge(versioned_df)


@command("--files", "--landing")
def import_json(spark: SparkSession, args: Namespace) -> None:
    """Import feed responses saved by another tool as yyyy-MM-dd.json files into the landing zone."""
    land_responses(read_json_files(spark, args.files), args.landing)


@command(
    "--source-table",
    "--table",
    optional=["--start", "--end", "--warehouse", "--connections"],
)
def import_database(spark: SparkSession, args: Namespace) -> None:
    """Import version history from a SQL database table into the warehouse."""
    database = Database.from_environment(connections=args.connections)
    import_from_database(
        database,
        args.source_table,
        get_or_create_warehouse(spark, args),
        get_day_range(args),
    )


@command(
    "--tree", "--raw", "--start", optional=["--end", "--bucket", "--prefix", "--strict"]
)
def import_tree(spark: SparkSession, args: Namespace) -> None:
    """Import days from a date-partitioned directory tree into the raw layer."""
    raw_df = RawTree(spark, args.tree, args.bucket, args.prefix).read(
        get_day_range(args), args.strict
    )
    RawLayer(spark, args.raw).replace_days(raw_df)


@command("--raw", "--tree", optional=["--start", "--end", "--bucket", "--prefix"])
def export_tree(spark: SparkSession, args: Namespace) -> None:
    """Export days from the raw layer to a date-partitioned directory tree, overwriting matching partitions."""
    RawTree(spark, args.tree, args.bucket, args.prefix).replace_days(
        read_selected_raw_rows(spark, args)
    )
