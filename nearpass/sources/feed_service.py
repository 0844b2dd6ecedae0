"""Feed clients that fetch the requested days and return a DataFrame of responses."""

import http.client
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import bool_or, col, expr, row_number
from pyspark.sql.pandas.types import to_arrow_schema

from nearpass.days import now
from nearpass.functions.dates import is_in_days, lookup_by_date
from nearpass.operators.calendar import build_calendar, collect_distinct_days
from nearpass.operators.feed import FETCH_KEY, IS_HTTP_ERROR
from nearpass.schemas import RESPONSE_SCHEMA
from nearpass.scratch import materialize

URL_ENV_VAR = "NEARPASS_FEED_URL"
API_KEY_ENV_VAR = "NEARPASS_FEED_API_KEY"

HttpResult = tuple[int | None, str | None]


class ResponseBatch(NamedTuple):
    """The result of one request per day: the responses, each day's attempt, and the days with a failed response.

    A timeout or an error status counts as a failure. Re-evaluating ``responses`` returns the same rows.
    """

    responses: DataFrame
    attempts: dict[date, int]
    failed: set[date]


class FeedService(Protocol):
    """A source of daily feed responses, with its retry policy."""

    retries: int
    retry_delay_seconds: float

    def answer(
        self, spark: SparkSession, days: Collection[date], try_number: int
    ) -> ResponseBatch:
        """Make one request per day."""


def http_get(address: str, timeout_seconds: float) -> HttpResult:
    """Return the status and body of a GET request, or ``(None, None)`` on a timeout or connection error.

    The body is decoded with its declared charset, defaulting to UTF-8. Decoding is strict: an undecodable
    body is treated as a failed transfer.
    """
    try:
        with urllib.request.urlopen(address, timeout=timeout_seconds) as response:
            return response.status, response.read().decode(
                response.headers.get_content_charset("utf-8")
            )
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, http.client.HTTPException, UnicodeError, LookupError):
        return None, None


@dataclass(frozen=True)
class HttpFeed:
    """HTTP feed client. Executors call ``send``, with at most ``days_in_flight`` concurrent requests."""

    url: str
    api_key: str = field(repr=False)
    timeout_seconds: float = 30
    days_in_flight: int = 3
    retries: int = 3
    retry_delay_seconds: float = 300
    send: Callable[[str, float], HttpResult] = field(default=http_get, repr=False)

    @classmethod
    def from_environment(
        cls, environ: Mapping[str, str] = os.environ, **settings: float
    ) -> "HttpFeed":
        """Create a client with the URL and API key from the ``NEARPASS_FEED_*`` environment variables."""
        if not (environ.get(URL_ENV_VAR) and environ.get(API_KEY_ENV_VAR)):
            raise ValueError(f"set {URL_ENV_VAR} and {API_KEY_ENV_VAR}")
        return cls(environ[URL_ENV_VAR], environ[API_KEY_ENV_VAR], **settings)

    def address(self, day: date) -> str:
        """Build the request URL, using ``day`` as both the start and end date."""
        query = urllib.parse.urlencode(
            {"start_date": day, "end_date": day, "api_key": self.api_key}
        )
        return f"{self.url}{'&' if '?' in self.url else '?'}{query}"

    def answer(
        self, spark: SparkSession, days: Collection[date], try_number: int
    ) -> ResponseBatch:
        """Fetch ``days``. The attempt is the epoch time in milliseconds, so later fetches take precedence."""
        attempt = time.time_ns() // 1_000_000
        arrow_schema = to_arrow_schema(RESPONSE_SCHEMA)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for day in batch["feed_date"].to_pylist():
                    status, body = self.send(self.address(day), self.timeout_seconds)
                    response = (_new_response_id(), day, attempt, now(), status, body)
                    yield pa.record_batch(
                        [[value] for value in response], schema=arrow_schema
                    )

        requests_df = build_calendar(spark, days, "feed_date").coalesce(
            self.days_in_flight
        )
        # Materialize the responses so that later actions or executor loss do not resend the requests.
        responses_df = materialize(
            requests_df.mapInArrow(fetch_partition, RESPONSE_SCHEMA)
        )
        return ResponseBatch(
            responses_df,
            dict.fromkeys(days, attempt),
            collect_distinct_days(responses_df.where(IS_HTTP_ERROR), "feed_date"),
        )


def _new_response_id() -> int:
    """Generate an ID from epoch microseconds and a three-digit partition ID. IDs increase, as load numbers must."""
    return time.time_ns() // 1_000 * 1_000 + TaskContext.get().partitionId() % 1_000


@dataclass(frozen=True)
class RecordedFeed:
    """A feed that replays recorded responses. Each try returns a day's next attempt, in ascending order."""

    responses: DataFrame
    retries: int = 3
    retry_delay_seconds: float = 0

    def answer(
        self, spark: SparkSession, days: Collection[date], try_number: int
    ) -> ResponseBatch:
        """Return each day's recorded responses for ``try_number``, omitting days with no attempts left."""
        fetches = [
            fetch
            for fetch in self._first_fetches
            if fetch.try_number == try_number and fetch.feed_date in days
        ]
        attempts = {fetch.feed_date: fetch.attempt for fetch in fetches}
        matches_attempt = is_in_days("feed_date", attempts) & (
            col("attempt") == lookup_by_date("feed_date", attempts)
        )
        return ResponseBatch(
            self.responses.where(matches_attempt),
            attempts,
            {fetch.feed_date for fetch in fetches if fetch.failed},
        )

    @cached_property
    def _first_fetches(self) -> list[Row]:
        """The outcome of each try, collected in one pass without reading bodies. At most ``retries + 1`` rows per day."""
        try_number = row_number().over(
            Window.partitionBy("feed_date").orderBy("attempt")
        )
        fetches_df = self.responses.groupBy(*FETCH_KEY).agg(
            bool_or(expr(IS_HTTP_ERROR)).alias("failed")
        )
        return (
            fetches_df.withColumn("try_number", try_number)
            .where(col("try_number") <= self.retries + 1)
            .collect()
        )
