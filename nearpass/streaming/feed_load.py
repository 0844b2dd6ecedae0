"""Load feed responses into the warehouse as they land."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, min_by
from pyspark.sql.types import LongType, StringType

from nearpass.operators.cleaning import clean, add_version_columns
from nearpass.operators.feed import validate_responses, filter_valid_objects
from nearpass.plans.verify import verify_days
from nearpass.schemas import RESPONSE_SCHEMA, build_schema
from nearpass.scratch import cached
from nearpass.sources.responses import LANDING_SCHEMA, repartition_for_parsing
from nearpass.sources.warehouse import Warehouse
from nearpass.streaming.base import BatchLog, DayMarkers, StreamJob

MAX_BROADCAST_FAULTS = 1_000_000

_FAULTS_SCHEMA = build_schema(response_id=LongType(), reason=StringType())
_QUARANTINE_SCHEMA = build_schema(RESPONSE_SCHEMA, reason=StringType())


class FeedLoadStream(StreamJob):
    """Treats each response as a separate load, with its fetch time as the version and its ID as the sequence number.

    A response with any validation error is quarantined in full. A duplicate response or replayed batch
    appends only exact duplicates, which leave the current rows unchanged.
    """

    def __init__(
        self,
        landing: str,
        warehouse: Warehouse,
        folder: str,
        min_rows: int = 1,
        files_per_batch: int | None = None,
    ):
        super().__init__(warehouse.spark, folder, files_per_batch)
        self.landing = landing
        self.warehouse = warehouse
        self.min_rows = min_rows
        self._faults = BatchLog(self.spark, f"{folder}/faults", _FAULTS_SCHEMA)
        self._quarantine = BatchLog(
            self.spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA
        )
        self._days_seen = DayMarkers(self.spark, f"{folder}/days")
        self._days_passed = DayMarkers(
            self.spark, f"{folder}/days_with_{min_rows}_rows"
        )

    def source(self) -> DataFrame:
        return self.read_files(self.landing, LANDING_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            validate_responses(
                repartition_for_parsing(batch_df), fetched_at="fetched_at"
            )
        ) as elements_df:
            max_id_by_day = dict(
                elements_df.groupBy("feed_date").agg(F.max("response_id")).collect()
            )
            if not max_id_by_day:
                return
            errors_df = self._faults.write(batch_id, _get_first_errors(elements_df))
            self._quarantine.write(
                batch_id, _get_invalid_responses(batch_df, errors_df)
            )
            # Clean before the join, because cleaning also drops the rows of duplicate responses.
            valid_df = clean(
                filter_valid_objects(elements_df), per=["response_id"]
            ).join(errors_df, "response_id", "left_anti")
            self.warehouse.note_load_number(max(max_id_by_day.values()))
            self.warehouse.append(
                add_version_columns(valid_df, col("fetched_at")).withColumnRenamed(
                    "response_id", "_seq"
                )
            )
        self._days_seen.add(batch_id, max_id_by_day)
        self._days_passed.add(
            batch_id, max_id_by_day.keys() - self._short_among(max_id_by_day)
        )

    def quarantined(self) -> DataFrame:
        """Return the quarantined responses, each with the reason for its first validation error."""
        return self._quarantine.read().dropDuplicates(["response_id"])

    def short_days(self) -> list[date]:
        """Verify all feed dates seen so far and return those that still have fewer than ``min_rows`` rows."""
        return self._short_among(self._days_seen.read())

    def _short_among(self, days: Iterable[date]) -> list[date]:
        """Return the days below ``min_rows``. Keys are never deleted, so days that already passed are skipped."""
        unverified_days = set(days) - self._days_passed.read().keys()
        counts = (
            verify_days(self.warehouse, unverified_days, self.min_rows)
            if unverified_days
            else {}
        )
        return [day for day, count in counts.items() if count < self.min_rows]


def _get_first_errors(elements_df: DataFrame) -> DataFrame:
    """Return one row per invalid response, with the reason for its first validation error."""
    invalid_df = elements_df.filter(col("reason").isNotNull())
    return invalid_df.groupBy("response_id").agg(
        min_by("reason", "pos").alias("reason")
    )


def _get_invalid_responses(responses_df: DataFrame, errors_df: DataFrame) -> DataFrame:
    """Return the deduplicated invalid responses with their error reasons.

    When the errors are few enough to broadcast, valid response bodies are not shuffled. Otherwise,
    deduplicate before the join to avoid the skew of sending all duplicates of a response to one task.
    """
    if errors_df.count() <= MAX_BROADCAST_FAULTS:
        return responses_df.join(broadcast(errors_df), "response_id").dropDuplicates(
            ["response_id"]
        )
    return responses_df.dropDuplicates(["response_id"]).join(errors_df, "response_id")
