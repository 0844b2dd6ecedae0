"""Report and query commands that return a DataFrame."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from nearpass.cli.options import (
    read_selected_approaches,
    read_selected_history,
    open_warehouse,
    command,
)
from nearpass.days import DayRange, today
from nearpass.operators import revisions
from nearpass.operators.versions import get_state_as_of
from nearpass.queries.listing import all_queries
from nearpass.reports import adhoc, dashboards, hazards, objects
from nearpass.reports.database import closest_report, day_report
from nearpass.sources.database import Database

APPROACH_REPORTS = {
    "trend": hazards.rolling_trend,
    "frontier": hazards.frontier,
    "rollup": dashboards.body_rollup,
    "leaders": dashboards.monthly_leaders,
    "heat-map": dashboards.heat_map,
    "records": dashboards.record_timeline,
    "percentiles": dashboards.measure_percentiles,
    "objects": objects.catalog,
    "episodes": objects.episodes,
}
HISTORY_REPORTS = {
    "identities": objects.identity_groups,
    "most-reloaded": objects.most_reloaded,
    "revisions": revisions.change_log,
    "intervals": revisions.validity_intervals,
}


@command(
    "--table", "--start", optional=["--end", "--warehouse", "--in-database", "--output"]
)
def closest(spark: SparkSession, args: Namespace) -> DataFrame:
    """List hazardous approaches in a date range, closest first."""
    if args.in_database:
        return closest_report(
            spark, Database.from_environment(), args.table, args.start, args.end
        )
    return hazards.closest_first(
        open_warehouse(spark, args).current(DayRange(args.start, args.end or today()))
    )


@command("--table", optional=["--day", "--warehouse", "--in-database", "--output"])
def snapshot(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the current approaches for a single day."""
    day = args.day or today()
    if args.in_database:
        return day_report(spark, Database.from_environment(), args.table, day)
    return dashboards.snapshot(open_warehouse(spark, args).current([day]), day)


@command(
    "--table",
    optional=["--start", "--end", "--warehouse", "--output"],
    names=APPROACH_REPORTS | HISTORY_REPORTS,
)
def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report by name (all approach dates by default)."""
    if args.name in APPROACH_REPORTS:
        return APPROACH_REPORTS[args.name](read_selected_approaches(spark, args))
    return HISTORY_REPORTS[args.name](read_selected_history(spark, args))


@command(
    "--table", "--moment", optional=["--start", "--end", "--warehouse", "--output"]
)
def as_of(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the rows that were current as of a given timestamp."""
    return get_state_as_of(read_selected_history(spark, args), args.moment)


@command(
    "--table", "--moment", optional=["--start", "--end", "--warehouse", "--output"]
)
def hazard_changes(spark: SparkSession, args: Namespace) -> DataFrame:
    """List approaches that entered, left or moved within the hazard report since a given timestamp."""
    return hazards.changes_since(read_selected_history(spark, args), args.moment)


@command("statement", "--table", optional=["--warehouse", "--output"])
def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer an SQL query over approach_versions, or over current_approaches: FINAL resolves no versions here."""
    adhoc.register_views(spark, open_warehouse(spark, args).name)
    return adhoc.answer(spark, args.statement)


@command("name", "--data", optional=["--output"])
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query against a directory of tables."""
    queries = all_queries()
    if args.name not in queries:
        raise ValueError(
            f"there is no query {args.name!r}; choose from {', '.join(sorted(queries))}"
        )
    return queries[args.name](spark, args.data)
