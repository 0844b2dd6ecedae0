"""Commands that run a streaming job, either continuously or until all available data is processed.

When a job stops, its command returns the table it maintains, except for ``stream_feed``, which loads the warehouse.
"""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from nearpass.cli.options import (
    get_day_range,
    command,
    raise_if_days_failed,
    get_or_create_warehouse,
)
from nearpass.streaming.feed_health import FeedHealthStream
from nearpass.streaming.feed_load import FeedLoadStream
from nearpass.streaming.gated_load import GatedLoadStream
from nearpass.streaming.versions import (
    CurrentStateStream,
    DailyVerificationStream,
    HazardAlertStream,
)

_PACE = ["--interval", "--files-per-batch"]


@command(
    "--landing", "--table", "--state", optional=["--warehouse", "--min-rows", *_PACE]
)
def stream_feed(spark: SparkSession, args: Namespace) -> None:
    """Stream landed feed responses into the warehouse. Once caught up, fail if any day has too few rows."""
    job = FeedLoadStream(
        args.landing,
        get_or_create_warehouse(spark, args),
        args.state,
        args.min_rows,
        args.files_per_batch,
    )
    job.run(args.interval)
    raise_if_days_failed(job.short_days(), "too few rows")


@command("--landing", "--state", optional=[*_PACE, "--output"])
def stream_health(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain hourly metrics on feed responses, errors and volume."""
    job = FeedHealthStream(spark, args.landing, args.state, args.files_per_batch)
    job.run(args.interval)
    return job.hours()


@command("--raw", "--run-log", "--state", optional=[*_PACE, "--output"])
def stream_gated(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load raw rows as they arrive, deferring each day until its extract has succeeded."""
    job = GatedLoadStream(
        spark, args.raw, args.run_log, args.state, args.files_per_batch
    )
    job.run(args.interval)
    return job.approaches()


@command("--versions", "--state", optional=[*_PACE, "--output"])
def stream_current(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain a table with the current row for each approach."""
    job = CurrentStateStream(spark, args.versions, args.state, args.files_per_batch)
    job.run(args.interval)
    return job.current()


@command(
    "--versions",
    "--state",
    optional=["--start", "--end", "--min-rows", *_PACE, "--output"],
)
def stream_counts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain daily counts of current rows and hazardous rows. Requested days are listed even if they have no rows."""
    job = DailyVerificationStream(
        spark, args.versions, args.state, args.files_per_batch
    )
    job.run(args.interval)
    return job.verdicts(get_day_range(args) or (), args.min_rows)


@command("--versions", "--state", optional=[*_PACE, "--output"])
def stream_alerts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Log an alert whenever an approach becomes hazardous or is no longer hazardous."""
    job = HazardAlertStream(spark, args.versions, args.state, args.files_per_batch)
    job.run(args.interval)
    return job.alerts()
