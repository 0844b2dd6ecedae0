"""Fetch days from the feed with retries, and write the unmodified responses to the landing zone."""

import logging
import time
from collections.abc import Collection
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length
from pyspark.sql.types import DateType, LongType, StringType

from nearpass.functions.dates import is_in_days
from nearpass.operators.feed import FETCH_KEY
from nearpass.schemas import build_schema
from nearpass.sources.feed_service import FeedService
from nearpass.sources.literal import create_literal_df
from nearpass.sources.responses import land_responses
from nearpass.sources.run_log import RunLog

log = logging.getLogger(__name__)

FETCHED = "fetched"
FAILED = "failed"
NO_ANSWER = "no_answer"

_FETCH_RESULT_SCHEMA = build_schema(
    feed_date=DateType(), n_tries=LongType(), outcome=StringType(), attempt=LongType()
)


class FetchResult(NamedTuple):
    """The outcome of fetching one day. ``attempt`` identifies the attempt that was landed, if any."""

    feed_date: date
    n_tries: int = 0
    outcome: str = NO_ANSWER
    attempt: int | None = None


def fetch_days(
    spark: SparkSession, service: FeedService, days: Collection[date], landing_path: str
) -> list[FetchResult]:
    """Request each day independently until it succeeds, retries are exhausted or there is no response.

    A try succeeds if none of its responses timed out or has an error status; bodies are not validated here.
    Successful responses are landed before each retry delay, or in a single write if there is no delay.
    """
    results = {day: FetchResult(day) for day in sorted(days)}
    pending_days, buffered_batches = set(results), []
    for try_number in range(1, service.retries + 2):
        if not pending_days:
            break
        if try_number > 1 and service.retry_delay_seconds:
            _land_batches(buffered_batches, landing_path)
            buffered_batches = []
            time.sleep(service.retry_delay_seconds)
        responses_df, attempts, pending_days = service.answer(
            spark, pending_days, try_number
        )
        if fetched := {
            day: attempt for day, attempt in attempts.items() if day not in pending_days
        }:
            buffered_batches.append(
                responses_df.filter(is_in_days("feed_date", fetched))
            )
        results |= {
            day: FetchResult(day, try_number, FETCHED, attempt)
            for day, attempt in fetched.items()
        }
        results |= {day: FetchResult(day, try_number, FAILED) for day in pending_days}
    _land_batches(buffered_batches, landing_path)
    for result in results.values():
        level = logging.INFO if result.outcome == FETCHED else logging.ERROR
        log.log(
            level,
            "fetch of %s: %s after %d tries",
            result.feed_date,
            result.outcome,
            result.n_tries,
        )
    return list(results.values())


def _land_batches(batches: Collection[DataFrame], landing_path: str) -> None:
    if batches:
        land_responses(reduce(DataFrame.unionByName, batches), landing_path)


def fetch_missing_days(
    service: FeedService, run_log: RunLog, days: Collection[date], landing_path: str
) -> list[FetchResult]:
    """Fetch the ``days`` whose latest extract did not succeed, or that were never extracted."""
    missing_days = [
        status.feed_date for status in run_log.statuses(days) if not status.is_ready
    ]
    return fetch_days(run_log.spark, service, missing_days, landing_path)


def build_landing_report(
    results: Collection[FetchResult], landed_df: DataFrame
) -> DataFrame:
    """Report each day's fetch outcome, with the count and total size in bytes of its landed responses."""
    stats_df = (
        landed_df.select("response_id", *FETCH_KEY, octet_length("body").alias("bytes"))
        .distinct()
        .groupBy(*FETCH_KEY)
        .agg(count("*").alias("n_responses"), F.sum("bytes").alias("body_bytes"))
    )
    report_df = create_literal_df(
        landed_df.sparkSession, results, _FETCH_RESULT_SCHEMA
    ).join(stats_df, list(FETCH_KEY), "left")
    return report_df.select(*FetchResult._fields, "n_responses", "body_bytes").fillna(
        0, ["n_responses", "body_bytes"]
    )
