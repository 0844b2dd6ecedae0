"""ETL commands that move data from the feed through the raw layer to the warehouse."""

from argparse import Namespace

from pyspark.sql import SparkSession

from nearpass.cli.options import (
    get_day_range,
    read_selected_raw_rows,
    open_warehouse,
    command,
    raise_if_days_failed,
    get_or_create_warehouse,
)
from nearpass.plans import daily as workflows
from nearpass.plans import load as loading
from nearpass.plans.database_chain import extract_to_database
from nearpass.plans.extract import extract_and_record, extract_days
from nearpass.plans.fetch import FETCHED, fetch_days, fetch_missing_days
from nearpass.plans.replay import replay_days
from nearpass.plans.verify import verify_days, verify_in_database
from nearpass.sources.database import Database
from nearpass.sources.feed_service import HttpFeed
from nearpass.sources.raw_layer import RawLayer, quarantine_table
from nearpass.sources.raw_tree import RawTree
from nearpass.sources.responses import read_responses
from nearpass.sources.run_log import RunLog


@command(
    "--landing",
    "--start",
    optional=[
        "--end",
        "--run-log",
        "--timeout",
        "--days-in-flight",
        "--retries",
        "--retry-delay",
    ],
)
def fetch(spark: SparkSession, args: Namespace) -> None:
    """Fetch each day's feed response into the landing zone. With a run log, skip days already extracted."""
    feed = HttpFeed.from_environment(
        timeout_seconds=args.timeout,
        days_in_flight=args.days_in_flight,
        retries=args.retries,
        retry_delay_seconds=args.retry_delay,
    )
    if args.run_log:
        results = fetch_missing_days(
            feed, RunLog(spark, args.run_log), get_day_range(args), args.landing
        )
    else:
        results = fetch_days(spark, feed, get_day_range(args), args.landing)
    raise_if_days_failed(
        [result.feed_date for result in results if result.outcome != FETCHED],
        "not fetched",
    )


@command(
    "--landing", "--raw", "--start", optional=["--end", "--quarantine", "--run-log"]
)
def extract(spark: SparkSession, args: Namespace) -> None:
    """Validate and flatten the landed responses, and overwrite each day's partition in the raw layer."""
    responses = read_responses(spark, args.landing)
    raw_layer = RawLayer(spark, args.raw)
    quarantine = quarantine_table(spark, args.quarantine) if args.quarantine else None
    if args.run_log:
        results = extract_and_record(
            responses,
            RunLog(spark, args.run_log),
            raw_layer,
            get_day_range(args),
            quarantine,
        )
    else:
        results = extract_days(responses, raw_layer, get_day_range(args), quarantine)
    raise_if_days_failed(
        [result.feed_date for result in results if not result.succeeded],
        "not extracted",
    )


@command(
    "--raw",
    "--table",
    optional=["--warehouse", "--start", "--end", "--load-time", "--changes-only"],
)
def load(spark: SparkSession, args: Namespace) -> None:
    """Clean raw rows and append them to the warehouse as a single load (all days by default)."""
    loading.load(
        read_selected_raw_rows(spark, args),
        get_or_create_warehouse(spark, args),
        args.load_time,
        args.changes_only,
    )


@command(
    "--raw",
    "--table",
    optional=["--start", "--end", "--load-time", "--connections", "--min-rows"],
)
def load_database(spark: SparkSession, args: Namespace) -> None:
    """Clean each day's raw rows and append them to a SQL database table, then verify the date range if given."""
    database = Database.from_environment(connections=args.connections)
    days = get_day_range(args)
    loading.load_to_database(
        read_selected_raw_rows(spark, args), database, args.table, args.load_time
    )
    if days:
        verify_in_database(spark, database, args.table, days, args.min_rows, gate=True)


@command("--table", "--start", optional=["--end", "--warehouse", "--min-rows"])
def verify(spark: SparkSession, args: Namespace) -> None:
    """Fail if any day has fewer than the minimum number of current rows in the warehouse."""
    verify_days(
        open_warehouse(spark, args), get_day_range(args), args.min_rows, gate=True
    )


@command(
    "--run-log",
    "--raw",
    "--table",
    "--start",
    optional=["--end", "--warehouse", "--load-time", "--min-rows"],
)
def gated_load(spark: SparkSession, args: Namespace) -> None:
    """Load and verify each day whose extract succeeded, even if it was already loaded."""
    stores = (
        RunLog(spark, args.run_log),
        RawLayer(spark, args.raw),
        get_or_create_warehouse(spark, args),
    )
    results = workflows.run_gated_load(
        *stores, get_day_range(args), args.load_time, args.min_rows
    )
    raise_if_days_failed(
        [
            result.feed_date
            for result in results
            if result.outcome != workflows.VERIFIED
        ],
        "not loaded and verified",
    )


@command(
    "--run-log",
    "--raw",
    "--table",
    "--start",
    optional=["--end", "--warehouse", "--load-time"],
)
def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Load days that have been extracted but not yet loaded."""
    stores = (
        RunLog(spark, args.run_log),
        RawLayer(spark, args.raw),
        get_or_create_warehouse(spark, args),
    )
    raise_if_days_failed(
        workflows.catch_up(*stores, get_day_range(args), args.load_time).still_pending,
        "still pending",
    )


@command(
    "--run-log",
    "--raw",
    "--table",
    "--start",
    optional=["--end", "--load-time", "--connections", "--min-rows"],
)
def catch_up_database(spark: SparkSession, args: Namespace) -> None:
    """Load pending days (extracted but not yet loaded) into a SQL database and verify them."""
    database = Database.from_environment(connections=args.connections)
    stores = (
        RunLog(spark, args.run_log),
        RawLayer(spark, args.raw),
        database,
        args.table,
    )
    failed_days = workflows.catch_up_database(
        *stores, get_day_range(args), args.load_time, args.min_rows
    )
    raise_if_days_failed(failed_days, "not loaded and verified")


@command(
    "--landing",
    "--run-log",
    "--raw",
    "--table",
    "--start",
    optional=["--end", "--warehouse", "--load-time", "--min-rows"],
)
def daily(spark: SparkSession, args: Namespace) -> None:
    """Extract, load and verify all days that have not been fully processed."""
    responses = read_responses(spark, args.landing)
    stores = (
        RunLog(spark, args.run_log),
        RawLayer(spark, args.raw),
        get_or_create_warehouse(spark, args),
    )
    failed_days = workflows.extract_load_verify(
        responses, *stores, get_day_range(args), args.load_time, args.min_rows
    )
    raise_if_days_failed(failed_days, "not loaded and verified")


@command(
    "--landing",
    "--tree",
    "--table",
    "--start",
    optional=[
        "--end",
        "--bucket",
        "--prefix",
        "--load-time",
        "--connections",
        "--min-rows",
    ],
)
def daily_database(spark: SparkSession, args: Namespace) -> None:
    """Extract days to the date-partitioned directory tree, append them to a SQL database table and verify the load."""
    responses = read_responses(spark, args.landing)
    raw_tree = RawTree(spark, args.tree, args.bucket, args.prefix)
    database = Database.from_environment(connections=args.connections)
    results = extract_to_database(
        responses,
        raw_tree,
        database,
        args.table,
        get_day_range(args),
        args.load_time,
        args.min_rows,
    )
    raise_if_days_failed(
        [
            result.feed_date
            for result in results
            if not (result.extracted and result.ok)
        ],
        "not loaded and verified",
    )


@command(
    "--landing",
    "--raw",
    "--table",
    "--start",
    optional=["--end", "--warehouse", "--load-time"],
)
def replay(spark: SparkSession, args: Namespace) -> None:
    """Re-extract days after an upstream correction and append them as a newer version."""
    stores = RawLayer(spark, args.raw), get_or_create_warehouse(spark, args)
    result = replay_days(
        read_responses(spark, args.landing),
        *stores,
        get_day_range(args),
        args.load_time
    )
    raise_if_days_failed(result.failed_days, "not replayed")
