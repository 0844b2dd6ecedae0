"""Streaming jobs that consume the row versions appended to the warehouse."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, year
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
)

from nearpass.days import month_of
from nearpass.functions.dates import month_key, is_in_days
from nearpass.functions.measures import is_hazardous
from nearpass.operators.calendar import build_calendar, collect_distinct_days
from nearpass.operators.revisions import detect_hazard_alerts
from nearpass.operators.versions import latest_first_order
from nearpass.schemas import DATE, HISTORY_SCHEMA, MONTH, build_schema
from nearpass.sources.partitioned import PartitionedTable
from nearpass.streaming.base import BatchLog, LastBatchMarker, StreamJob
from nearpass.streaming.state import DeduplicatedTable

_KEY_SCHEMA = build_schema(neo_id=StringType(), close_approach_date=DateType())
_FLAGS_SCHEMA = build_schema(
    _KEY_SCHEMA,
    _version=LongType(),
    _seq=LongType(),
    is_potentially_hazardous=ShortType(),
)
_ALERTS_SCHEMA = build_schema(
    _KEY_SCHEMA,
    _seq=LongType(),
    alert=StringType(),
    _version=LongType(),
    name=StringType(),
    miss_distance_km=DoubleType(),
)
_COUNTS_SCHEMA = build_schema(
    close_approach_date=DateType(),
    n_current=LongType(),
    n_hazardous=LongType(),
    approach_year=IntegerType(),
)


class LatestVersionTable:
    """Stores the latest version of each key across all batches, with the columns in ``schema``.

    The table is partitioned by month and sorted by date, so date filters skip most unrelated data.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        table_schema = build_schema(schema, approach_month=IntegerType())
        self._table = DeduplicatedTable(
            spark, path, table_schema, MONTH, [DATE, "neo_id"], latest_first_order()
        )

    def add(self, batch_df: DataFrame) -> None:
        """Upsert a batch of row versions, keeping the latest per key."""
        self._table.add(batch_df.withColumn(MONTH, month_key()))

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered to the approach dates in ``days``."""
        if days is None:
            return self._table.read().drop(MONTH)
        return (
            self._table.read(set(map(month_of, days)))
            .filter(is_in_days(DATE, days))
            .drop(MONTH)
        )


class VersionStream(StreamJob):
    """Base class for jobs that read history files from ``versions``, which may be the warehouse table's directory."""

    columns: Sequence[str] = HISTORY_SCHEMA.names

    def __init__(
        self,
        spark: SparkSession,
        versions: str,
        folder: str,
        files_per_batch: int | None = None,
    ):
        super().__init__(spark, folder, files_per_batch)
        self.versions = versions

    def source(self) -> DataFrame:
        # Disable partition discovery so the schema does not change when the first month directory appears.
        return self.read_files(
            self.versions, HISTORY_SCHEMA, recursiveFileLookup="true"
        ).select(*self.columns)


class CurrentStateStream(VersionStream):
    """Maintains a table with the current row for each key. Late-arriving older versions are ignored."""

    def __init__(
        self,
        spark: SparkSession,
        versions: str,
        folder: str,
        files_per_batch: int | None = None,
    ):
        super().__init__(spark, versions, folder, files_per_batch)
        self._table = LatestVersionTable(spark, f"{folder}/current", HISTORY_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.add(batch_df)

    def current(self) -> DataFrame:
        """Return the current row for each key."""
        return self._table.read()


class DailyVerificationStream(VersionStream):
    """Maintains current and hazardous row counts per approach date."""

    columns = _FLAGS_SCHEMA.names

    def __init__(
        self,
        spark: SparkSession,
        versions: str,
        folder: str,
        files_per_batch: int | None = None,
    ):
        super().__init__(spark, versions, folder, files_per_batch)
        self._flags = LatestVersionTable(spark, f"{folder}/flags", _FLAGS_SCHEMA)
        self._counts = PartitionedTable(
            spark, f"{folder}/counts", _COUNTS_SCHEMA, "approach_year"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        days = collect_distinct_days(batch_df)
        self._flags.add(batch_df)
        counts_df = (
            self._flags.read(days)
            .groupBy(DATE, year(DATE).alias("approach_year"))
            .agg(
                count("*").alias("n_current"),
                count_if(is_hazardous()).alias("n_hazardous"),
            )
        )
        self._counts.upsert(counts_df, [DATE], touched={day.year for day in days})

    def verdicts(self, expected_days: Collection[date], min_rows: int = 1) -> DataFrame:
        """Return the counts for every observed or expected date, and whether each has at least ``min_rows`` rows."""
        counts_df = self._counts.snapshot().drop("approach_year")
        all_days_df = counts_df.join(
            build_calendar(self.spark, expected_days), DATE, "full"
        ).fillna(0)
        return all_days_df.withColumn("ok", col("n_current") >= min_rows)


class HazardAlertStream(VersionStream):
    """Logs an alert whenever a key becomes or stops being hazardous. Loads must arrive in order."""

    columns = [*_FLAGS_SCHEMA.names, "name", "miss_distance_km"]

    def __init__(
        self,
        spark: SparkSession,
        versions: str,
        folder: str,
        files_per_batch: int | None = None,
    ):
        super().__init__(spark, versions, folder, files_per_batch)
        self._flags = LatestVersionTable(spark, f"{folder}/flags", _FLAGS_SCHEMA)
        self._alerts = BatchLog(spark, f"{folder}/alerts", _ALERTS_SCHEMA)
        self._alerted = LastBatchMarker(spark, f"{folder}/alerted")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch may have stored its flags already and must not recompute its alerts against them.
        if not self._alerted.is_at(batch_id):
            self._alerts.write(
                batch_id,
                detect_hazard_alerts(
                    batch_df, standing=self._flags.read(collect_distinct_days(batch_df))
                ),
            )
            self._alerted.advance_to(batch_id)
        self._flags.add(batch_df)

    def alerts(self) -> DataFrame:
        """Return all alerts logged so far."""
        return self._alerts.read()
