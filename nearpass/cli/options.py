"""Shared CLI options, the ``command`` decorator and error handling."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from nearpass.days import DayRange, yesterday
from nearpass.sources.database import Database
from nearpass.sources.feed_service import HttpFeed
from nearpass.sources.keyed import BY_MONTH, LAYOUTS
from nearpass.sources.raw_layer import RawLayer
from nearpass.sources.raw_tree import DEFAULT_BUCKET, DEFAULT_PREFIX
from nearpass.sources.warehouse import Warehouse

OPTIONS = {
    "--start": {"type": date.fromisoformat, "help": "first UTC day, as yyyy-MM-dd"},
    "--end": {
        "type": date.fromisoformat,
        "help": "last UTC day; by default yesterday, but today for closest",
    },
    "--day": {"type": date.fromisoformat, "help": "approach date; by default today"},
    "--load-time": {
        "type": datetime.fromisoformat,
        "help": "UTC time that versions the load; by default now",
    },
    "--moment": {"type": datetime.fromisoformat, "help": "an earlier UTC time"},
    "--since": {"type": datetime.fromisoformat, "help": "UTC time of the first load"},
    "--until": {"type": datetime.fromisoformat, "help": "UTC time of the last load"},
    "--changes-only": {
        "action": "store_true",
        "help": "skip rows whose values are current already",
    },
    "--first-month": {"type": int, "help": "first month, as yyyyMM"},
    "--last-month": {"type": int, "help": "last month, as yyyyMM"},
    "--min-share": {
        "type": float,
        "default": 0.0,
        "help": "share of superseded rows that a month may keep",
    },
    "--landing": {"help": "folder of saved feed responses"},
    "--raw": {"help": "folder of the raw layer"},
    "--run-log": {"help": "folder of the run log"},
    "--quarantine": {
        "help": "folder for faulty objects; without it, one of them fails its whole fetch"
    },
    "--table": {"help": "name of the table; in the warehouse, database.table"},
    "--warehouse": {
        "help": "folder of the warehouse; needed unless Spark has a lasting catalog"
    },
    "--in-database": {
        "action": "store_true",
        "help": "the table is in the SQL database, not in the warehouse",
    },
    "--versions": {"help": "folder of Parquet files with the columns of the history"},
    "--files": {"help": "folder of JSON files"},
    "--source-table": {"help": "name of the table in the SQL database"},
    "--summary": {"help": "folder of the summary per approach date"},
    "--current": {"help": "folder of the table of current rows"},
    "--layout": {
        "choices": LAYOUTS,
        "default": BY_MONTH,
        "help": "partitions of a new table; day suits a large one",
    },
    "--model": {"help": "folder of the stored model"},
    "--tree": {"help": "root of the dated tree: a folder, or a scheme such as s3a://"},
    "--bucket": {"default": DEFAULT_BUCKET, "help": "first level of the dated tree"},
    "--prefix": {"default": DEFAULT_PREFIX, "help": "second level of the dated tree"},
    "--strict": {"action": "store_true", "help": "fail if a day is missing"},
    "--min-rows": {
        "type": int,
        "default": 1,
        "help": "current rows that each day must hold",
    },
    "--timeout": {
        "type": float,
        "default": HttpFeed.timeout_seconds,
        "help": "seconds to wait for an answer",
    },
    "--retries": {
        "type": int,
        "default": HttpFeed.retries,
        "help": "further tries after a failure",
    },
    "--retry-delay": {
        "type": float,
        "default": HttpFeed.retry_delay_seconds,
        "help": "seconds between tries",
    },
    "--days-in-flight": {
        "type": int,
        "default": HttpFeed.days_in_flight,
        "help": "requests at a time",
    },
    "--connections": {
        "type": int,
        "default": Database.connections,
        "help": "database connections",
    },
    "--state": {"help": "folder for the stream's checkpoint and tables"},
    "--interval": {
        "help": "look for files this often, such as '1 minute'; without it, stop once caught up"
    },
    "--files-per-batch": {
        "type": int,
        "help": "most files to take into one micro-batch",
    },
    "--data": {"help": "folder that holds the input tables"},
    "--output": {
        "help": "new folder for the whole result as Parquet; without it, the first rows are printed"
    },
    "name": {"help": "name of the query"},
    "statement": {"help": "a Spark SQL query"},
}

Action = Callable[[SparkSession, Namespace], DataFrame | None]


@dataclass(frozen=True)
class Command:
    """A CLI subcommand whose name and help text come from its handler function."""

    run: Action
    required: Sequence[str]
    optional: Sequence[str]
    names: Collection[str]

    @property
    def name(self) -> str:
        """The subcommand name: the handler's name with underscores replaced by hyphens."""
        return self.run.__name__.replace("_", "-")

    def add_options(self, parser: ArgumentParser) -> None:
        """Add the command's arguments to its subparser."""
        if self.names:
            parser.add_argument("name", choices=list(self.names))
        for option in (*self.required, *self.optional):
            required_kwargs = (
                {"required": option in self.required} if option.startswith("--") else {}
            )
            parser.add_argument(option, **OPTIONS[option], **required_kwargs)


def command(
    *required: str, optional: Sequence[str] = (), names: Collection[str] = ()
) -> Callable[[Action], Command]:
    """Return a decorator that wraps a ``(spark, args)`` function in a ``Command``.

    ``required`` and ``optional`` list keys of ``OPTIONS``. If given, ``names`` lists the choices for a
    positional ``name`` argument.
    """
    return lambda handler: Command(handler, required, optional, names)


class DaysFailedError(RuntimeError):
    """Raised when a job runs to completion but one or more days failed."""


def raise_if_days_failed(failed_days: Sequence[date], reason: str) -> None:
    """Raise ``DaysFailedError`` if ``failed_days`` is not empty."""
    if failed_days:
        raise DaysFailedError(f"{reason}: {', '.join(map(str, failed_days))}")


def get_day_range(args: Namespace) -> DayRange | None:
    """Return the range from ``--start`` to ``--end``, or None (meaning all days) if neither is given."""
    if args.start is None and args.end is not None:
        raise ValueError("--end needs --start")
    return args.start and DayRange(args.start, args.end or yesterday())


def open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Open the table specified by ``--table`` and ``--warehouse``, which must already exist."""
    return Warehouse.open(spark, args.table, args.warehouse)


def get_or_create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Open the table specified by ``--table`` and ``--warehouse``, creating it if it does not exist."""
    return Warehouse.create(spark, args.table, args.warehouse)


def read_selected_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the warehouse's version history for the selected approach dates."""
    return open_warehouse(spark, args).read(get_day_range(args))


def read_selected_approaches(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the warehouse's current rows for the selected approach dates."""
    return open_warehouse(spark, args).current(get_day_range(args))


def read_selected_raw_rows(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the selected feed date partitions from the raw layer at ``--raw``."""
    return RawLayer(spark, args.raw).read(get_day_range(args))
