"""Read-only commands that report job status and run data quality checks on each layer."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from nearpass.cli.options import (
    read_selected_approaches,
    get_day_range,
    read_selected_history,
    read_selected_raw_rows,
    open_warehouse,
    command,
)
from nearpass.days import yesterday
from nearpass.functions.dates import is_in_days
from nearpass.operators import cleaning, feed, revisions
from nearpass.operators.fetches import fetch_outcomes
from nearpass.operators.runs import get_day_statuses
from nearpass.plans.compaction import month_inventory
from nearpass.quality import feed as feed_quality
from nearpass.quality import raw as raw_quality
from nearpass.quality import runs as run_quality
from nearpass.quality import warehouse as warehouse_quality
from nearpass.sources.raw_layer import RawLayer
from nearpass.sources.responses import read_responses
from nearpass.sources.run_log import RunLog

FEED_CHECKS = {
    "violations": feed.violations,
    "fetches": lambda responses: fetch_outcomes(
        feed.validate_unique_responses(responses)
    ),
    "listings": feed_quality.listing_audit,
    "defaults": feed_quality.default_usage,
    "drift": feed_quality.schema_census,
    "refetches": feed_quality.fetch_differences,
    "approaches": feed.all_approaches,
}
RAW_CHECKS = {
    "accounting": cleaning.account_rows,
    "conflicts": raw_quality.key_conflicts,
    "profile": raw_quality.column_profile,
    "dates": raw_quality.date_repairs,
}
APPROACH_CHECKS = {
    "implausible": warehouse_quality.implausible_rows,
    "redated": warehouse_quality.redated_pairs,
}
HISTORY_CHECKS = {
    "inventory": month_inventory,
    "volume": warehouse_quality.volume_anomalies,
    "lag": warehouse_quality.load_lag,
    "loads": revisions.load_effects,
}


@command("--run-log", "--start", optional=["--end", "--output"])
def status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the latest extract, load and verification status for each day, most recent day first."""
    statuses = get_day_statuses(RunLog(spark, args.run_log).read(), get_day_range(args))
    return statuses.orderBy("feed_date", ascending=False)


@command("--landing", optional=["--start", "--end", "--output"], names=FEED_CHECKS)
def check_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a data quality check on the landed responses (all days by default)."""
    responses = read_responses(spark, args.landing)
    days = get_day_range(args)
    return FEED_CHECKS[args.name](
        responses if days is None else responses.filter(is_in_days("feed_date", days))
    )


@command("--raw", optional=["--start", "--end", "--output"], names=RAW_CHECKS)
def check_raw(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a data quality check on the raw layer (all days by default)."""
    return RAW_CHECKS[args.name](read_selected_raw_rows(spark, args))


@command(
    "--table",
    optional=["--start", "--end", "--warehouse", "--output"],
    names=APPROACH_CHECKS | HISTORY_CHECKS,
)
def check_warehouse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a data quality check on the warehouse (all approach dates by default)."""
    if args.name in APPROACH_CHECKS:
        return APPROACH_CHECKS[args.name](read_selected_approaches(spark, args))
    return HISTORY_CHECKS[args.name](read_selected_history(spark, args))


@command("--raw", "--table", "--start", optional=["--end", "--warehouse", "--output"])
def reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """List approaches in a date range that differ between the raw layer and the warehouse."""
    return warehouse_quality.reconcile(
        _read_all_raw_rows(spark, args),
        read_selected_approaches(spark, args),
        get_day_range(args),
    )


@command("--raw", "--table", optional=["--end", "--warehouse", "--output"])
def gaps(spark: SparkSession, args: Namespace) -> DataFrame:
    """List date ranges missing from the warehouse, along with their raw layer coverage."""
    history = open_warehouse(spark, args).read()
    return warehouse_quality.find_coverage_gaps(
        history, _read_all_raw_rows(spark, args), args.end or yesterday()
    )


@command(
    "--run-log",
    "--raw",
    "--table",
    optional=["--start", "--end", "--warehouse", "--output"],
)
def audit_runs(spark: SparkSession, args: Namespace) -> DataFrame:
    """List days where the raw layer or the warehouse is inconsistent with the run log."""
    runs = RunLog(spark, args.run_log).read()
    history = open_warehouse(spark, args).read()
    return run_quality.audit_runs(
        runs, _read_all_raw_rows(spark, args), history, get_day_range(args)
    )


def _read_all_raw_rows(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the entire raw layer, since an approach in the selected range may be in any feed date partition."""
    return RawLayer(spark, args.raw).read()
