"""A persistent log of stage runs and their outcomes for each day."""

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from nearpass.days import now
from nearpass.operators.runs import FAILURE, SUCCESS, get_day_statuses
from nearpass.schemas import RUN_LOG_SCHEMA
from nearpass.sources.files import Location
from nearpass.sources.literal import create_literal_df


class _CachedCounters(NamedTuple):
    """The maximum attempt per (day, stage) and the maximum run ID, valid while the log's listing matches ``files``."""

    files: list[str]
    attempts: dict[tuple[date, str], int]
    last_id: int


class RunLog:
    """An append-only Parquet table, initially empty, with one row per stage attempt."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._tally: _CachedCounters | None = None

    def read(self) -> DataFrame:
        """Return all logged attempts."""
        if not Location(self.spark, self.path).exists():
            return create_literal_df(self.spark, [], RUN_LOG_SCHEMA)
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self.path)

    def statuses(self, days: Collection[date]) -> list[Row]:
        """Return the ``get_day_statuses`` row for each of ``days``, oldest first."""
        return sorted(
            get_day_statuses(self.read(), days).collect(),
            key=lambda status: status.feed_date,
        )

    def append(self, runs_df: DataFrame) -> None:
        """Append run records unchanged, for example when importing from another system."""
        runs_df.select(*RUN_LOG_SCHEMA.names).hint("rebalance").write.mode(
            "append"
        ).parquet(self.path)

    @contextmanager
    def trying(self, stage: str, days: Collection[date]) -> Iterator[dict[date, bool]]:
        """Run a block as one attempt of ``stage`` and log the outcome on exit.

        The block sets a success flag for each day in the yielded dictionary; omitted days are not
        logged. If the block raises, all ``days`` are logged as failed.
        """
        started_at, success_by_day = now(), {}
        try:
            yield success_by_day
        except Exception:
            self.record(stage, dict.fromkeys(days, False), started_at)
            raise
        self.record(stage, success_by_day, started_at)

    def record(
        self, stage: str, success_by_day: Mapping[date, bool], started_at: datetime
    ) -> None:
        """Log a new attempt of ``stage`` and its outcome for each day, using the current time as the end time."""
        if not success_by_day:
            return
        files_before, attempts, last_id = self._current_tally()
        attempts = attempts | {
            (day, stage): attempts.get((day, stage), 0) + 1 for day in success_by_day
        }
        ended_at = now()
        runs = [
            (
                run_id,
                day,
                stage,
                attempts[day, stage],
                SUCCESS if success_by_day[day] else FAILURE,
                started_at,
                ended_at,
            )
            for run_id, day in enumerate(sorted(success_by_day), last_id + 1)
        ]
        create_literal_df(self.spark, runs, RUN_LOG_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(self.path)
        if len(files_after := self._files()) == len(files_before) + 1:
            self._tally = _CachedCounters(files_after, attempts, last_id + len(runs))

    def _current_tally(self) -> _CachedCounters:
        """Return the counters, reading the log only if none are cached or another writer has changed its files."""
        files = self._files()
        if self._tally and self._tally.files == files:
            return self._tally
        counter_rows = (
            self.read()
            .groupBy("feed_date", "stage")
            .agg(F.max("attempt"), F.max("run_id"))
            .collect()
        )
        attempts = {(day, stage): attempt for day, stage, attempt, _ in counter_rows}
        return _CachedCounters(
            files, attempts, max((run_id for *_, run_id in counter_rows), default=0)
        )

    def _files(self) -> list[str]:
        return [
            name
            for name in Location(self.spark, self.path).names()
            if not name.startswith("_")
        ]
