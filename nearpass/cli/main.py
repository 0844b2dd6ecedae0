"""CLI entry point: parse arguments, run the command and return an exit code."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from nearpass.cli import checks, jobs, models, reports, streams, upkeep
from nearpass.cli.options import Command, DaysFailedError
from nearpass.plans.verify import VerificationError
from nearpass.session import build_session

log = logging.getLogger(__name__)


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand for each ``Command`` in the command modules."""
    parser = ArgumentParser(
        prog="nearpass",
        description="Load and analyse a daily feed of asteroid close approaches.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    modules = (jobs, upkeep, streams, reports, checks, models)
    members = (member for module in modules for member in vars(module).values())
    for command in (member for member in members if isinstance(member, Command)):
        subparser = subparsers.add_parser(
            command.name, help=command.run.__doc__, description=command.run.__doc__
        )
        subparser.set_defaults(command=command)
        command.add_options(subparser)
    return parser


def execute(spark: SparkSession, args: Namespace) -> int:
    """Run a parsed command. Return exit code 1 if any day failed, so that a scheduler can retry."""
    try:
        result = args.command.run(spark, args)
    except (DaysFailedError, VerificationError) as exc:
        log.error("%s failed: %s", args.command.name, exc)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=False)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run a single command in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("nearpass").setLevel(logging.INFO)
    with build_session() as spark:
        return execute(spark, args)
