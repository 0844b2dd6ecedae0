"""Hourly feed health metrics, updated incrementally as responses arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    octet_length,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.types import DateType, LongType, StringType, TimestampType

from nearpass.functions.dates import hour_start, utc_day
from nearpass.functions.variants import (
    exceeds_parser_limits,
    is_single_object,
    parse_wrapped_json,
)
from nearpass.schemas import build_schema
from nearpass.scratch import cached
from nearpass.sources.partitioned import PartitionedTable
from nearpass.sources.responses import LANDING_SCHEMA, repartition_for_parsing
from nearpass.streaming.base import StreamJob
from nearpass.streaming.state import DeduplicatedTable

_ERROR_TYPES = ("timeouts", "rate_limited", "other_errors", "bad_json")
_RESPONSE_METRICS_SCHEMA = build_schema(
    response_id=LongType(),
    hour=LongType(),
    trouble=StringType(),
    body_bytes=LongType(),
    day=DateType(),
)
_HOURLY_HEALTH_SCHEMA = build_schema(
    hour_start=TimestampType(),
    n_responses=LongType(),
    **{f"n_{error_type}": LongType() for error_type in _ERROR_TYPES},
    body_bytes=LongType(),
    day=DateType(),
)


def extract_response_metrics(responses_df: DataFrame) -> DataFrame:
    """Extract the hour, body size and error type of each response."""
    error_type = expr(f"""
        CASE WHEN http_status IS NULL THEN 'timeouts'
             WHEN http_status = 429 THEN 'rate_limited'
             WHEN http_status >= 400 THEN 'other_errors'
             WHEN NOT {is_single_object("document", "body")} AND {exceeds_parser_limits("body")} IS NOT TRUE THEN 'bad_json'
        END""")
    return responses_df.withColumn("document", expr(parse_wrapped_json("body"))).select(
        "response_id",
        unix_seconds(hour_start("fetched_at")).alias("hour"),
        error_type.alias("trouble"),
        coalesce(octet_length("body"), lit(0)).cast("long").alias("body_bytes"),
        utc_day("fetched_at").alias("day"),
    )


def aggregate_hourly_health(metrics_df: DataFrame) -> DataFrame:
    """Aggregate metrics (one row per response) into hourly response counts, error counts and total bytes."""
    error_counts = (
        count_if(col("trouble") == error_type).alias(f"n_{error_type}")
        for error_type in _ERROR_TYPES
    )
    by_hour = metrics_df.groupBy("day", timestamp_seconds("hour").alias("hour_start"))
    return by_hour.agg(
        count("*").alias("n_responses"),
        *error_counts,
        F.sum("body_bytes").alias("body_bytes"),
    )


class FeedHealthStream(StreamJob):
    """Stores per-response metrics and re-aggregates the hours affected by each batch, however late it arrives."""

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        folder: str,
        files_per_batch: int | None = None,
    ):
        super().__init__(spark, folder, files_per_batch)
        self.landing = landing
        self._facts = DeduplicatedTable(
            spark,
            f"{folder}/facts",
            _RESPONSE_METRICS_SCHEMA,
            "day",
            ["hour", "response_id"],
            ["trouble"],
        )
        self._hours = PartitionedTable(
            spark, f"{folder}/hours", _HOURLY_HEALTH_SCHEMA, "day"
        )

    def source(self) -> DataFrame:
        return self.read_files(self.landing, LANDING_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            extract_response_metrics(repartition_for_parsing(batch_df))
        ) as metrics_df:
            self._facts.add(metrics_df)
            day_by_hour = dict(metrics_df.select("hour", "day").distinct().collect())
        days = set(day_by_hour.values())
        affected_df = self._facts.read(days).filter(
            expr(f"hour IN ({', '.join(map(str, day_by_hour)) or 'NULL'})")
        )
        self._hours.upsert(
            aggregate_hourly_health(affected_df), ["hour_start"], touched=days
        )

    def hours(self) -> DataFrame:
        """Return the stored metrics, one row per clock hour that has responses."""
        return self._hours.snapshot().drop("day")
