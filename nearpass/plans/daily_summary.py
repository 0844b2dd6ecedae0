"""A materialized summary per approach date, refreshed incrementally for the dates affected by new loads."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    concat_ws,
    count,
    count_if,
    lit,
    xxhash64,
    year,
)
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType

from nearpass.functions.measures import is_hazardous, null_if_unknown
from nearpass.operators.versions import filter_by_approach_dates, get_current_rows
from nearpass.schemas import DATE, build_schema
from nearpass.sources.literal import create_literal_df
from nearpass.sources.partitioned import PartitionedTable

log = logging.getLogger(__name__)

_METRICS_SCHEMA = build_schema(
    close_approach_date=DateType(),
    n_approaches=LongType(),
    n_hazardous=LongType(),
    min_miss_km=DoubleType(),
    max_diameter_km=DoubleType(),
    avg_velocity_kmh=DoubleType(),
    refresh_number=IntegerType(),
    applied=StringType(),
    approach_year=IntegerType(),
)


def summarize_days(history: DataFrame) -> DataFrame:
    """Aggregate the current rows into metrics per date, ignoring unknown measurements."""
    return (
        get_current_rows(history)
        .groupBy(DATE)
        .agg(
            count("*").alias("n_approaches"),
            count_if(is_hazardous()).alias("n_hazardous"),
            F.min(null_if_unknown("miss_distance_km")).alias("min_miss_km"),
            F.max(null_if_unknown("diameter_max_km")).alias("max_diameter_km"),
            avg(null_if_unknown("relative_velocity_kmh")).alias("avg_velocity_kmh"),
        )
    )


class DailySummary:
    """The summary table under ``path``. Each date stores its metrics and a checksum of the loads they include."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._figures = PartitionedTable(
            spark, f"{path}/figures", _METRICS_SCHEMA, "approach_year"
        )

    def read(self) -> DataFrame:
        """Return the metrics per date, with the number of the refresh that last computed them."""
        return self._figures.snapshot().drop("applied", "approach_year")

    def refresh(self, history: DataFrame) -> int | None:
        """Recompute dates whose load checksum changed, and return the refresh number, or None if none changed.

        Late-arriving rows are included regardless of version and load number. Checksums are stored with the
        metrics, so the next refresh picks up anything missed after an interrupted refresh or a partial load.
        """
        stored_rows = (
            self._figures.snapshot().select(DATE, "applied", "refresh_number").collect()
        )
        checksums_df = _compute_daily_load_checksums(history)
        changed_days = dict(
            set(checksums_df.collect()) - {row[:2] for row in stored_rows}
        )
        if not changed_days:
            return None
        refresh_number = max((row.refresh_number for row in stored_rows), default=0) + 1
        changed_days_df = create_literal_df(
            self._spark, changed_days.items(), checksums_df.schema
        )
        metrics_df = summarize_days(
            filter_by_approach_dates(history, changed_days) if stored_rows else history
        )
        metrics_df = metrics_df.join(broadcast(changed_days_df), DATE)
        metrics_df = metrics_df.withColumns(
            {"refresh_number": lit(refresh_number), "approach_year": year(DATE)}
        )
        self._figures.upsert(
            metrics_df, [DATE], touched={day.year for day in changed_days}
        )
        log.info(
            "refresh %d of the daily summary recomputed %d dates",
            refresh_number,
            len(changed_days),
        )
        return refresh_number


def _compute_daily_load_checksums(history: DataFrame) -> DataFrame:
    """Compute each date's row count and load checksum. Reads three columns and shuffles only partial sums."""
    checksum = F.sum(xxhash64("_version", "_seq").cast("decimal(28)"))
    return history.groupBy(DATE).agg(
        concat_ws(":", count("*"), checksum).alias("applied")
    )
