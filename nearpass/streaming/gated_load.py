"""Load raw rows as they land, buffering each day until the run log shows that its extract succeeded."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, IntegerType

from nearpass.functions.dates import month_key, is_in_days
from nearpass.operators.cleaning import dedup_order, cast_to_warehouse_schema
from nearpass.operators.runs import EXTRACT, SUCCESS
from nearpass.schemas import (
    CLEAN_SCHEMA,
    KEY,
    MONTH,
    RAW_SCHEMA,
    RUN_LOG_SCHEMA,
    build_schema,
)
from nearpass.sources.partitioned import PartitionedTable
from nearpass.streaming.base import DayMarkers, StreamJob
from nearpass.streaming.state import DeduplicatedTable

log = logging.getLogger(__name__)

_TABLE_SCHEMA = build_schema(
    CLEAN_SCHEMA, feed_date=DateType(), approach_month=IntegerType()
)


class GatedLoadStream(StreamJob):
    """Maintains one cleaned row per key for released days, regardless of which stream arrives first.

    A stream-stream join would keep every raw row in state indefinitely, with each day in a single task.
    This job buffers only the rows of unreleased days, until a successful extract releases them.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: str,
        run_log: str,
        folder: str,
        files_per_batch: int | None = None,
    ):
        super().__init__(spark, folder, files_per_batch)
        self.raw = raw
        self.run_log = run_log
        self._table = DeduplicatedTable(
            spark, f"{folder}/approaches", _TABLE_SCHEMA, MONTH, KEY, dedup_order()
        )
        self._held = PartitionedTable(spark, f"{folder}/held", RAW_SCHEMA, "feed_date")
        self._releases = DayMarkers(spark, f"{folder}/releases")

    def source(self) -> DataFrame:
        runs_df = self.read_files(self.run_log, RUN_LOG_SCHEMA)
        releases_df = runs_df.filter(
            (col("stage") == EXTRACT) & (col("status") == SUCCESS)
        ).select("feed_date")
        raw_df = self.read_files(self.raw, RAW_SCHEMA).withColumn(
            "is_release", lit(False)
        )
        return raw_df.unionByName(
            releases_df.withColumn("is_release", lit(True)), allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        day_events = batch_df.select("feed_date", "is_release").distinct().collect()
        released_days = self._releases.add(
            batch_id, {day for day, is_release in day_events if is_release}
        )
        raw_df = batch_df.filter("NOT is_release").drop("is_release")
        is_released = is_in_days("feed_date", released_days)
        if any(day not in released_days for day, _ in day_events):
            self._held.append(raw_df.filter(~is_released))
        newly_released_days = [
            day
            for day, release_batch_id in released_days.items()
            if release_batch_id == batch_id
        ]
        released_df = raw_df.filter(is_released).unionByName(
            self._held.read(newly_released_days)
        )
        self._table.add(
            cast_to_warehouse_schema(released_df).withColumn(MONTH, month_key())
        )
        self._held.empty(newly_released_days)
        if pending_days := self.held_days():
            log.warning(
                "waiting for a successful extract of %s",
                ", ".join(map(str, pending_days)),
            )

    def approaches(self) -> DataFrame:
        """Return the loaded table: one row per key, with its source feed date."""
        return self._table.read().drop(MONTH)

    def held_days(self) -> list[date]:
        """Return the days whose rows are buffered pending a successful extract."""
        return sorted(
            set(map(date.fromisoformat, self._held.partitions()))
            - self._releases.read().keys()
        )
