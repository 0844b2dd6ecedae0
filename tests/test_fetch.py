"""Tests for fetching the feed. No network requests are made; the URL and API key are dummy values."""

import io
import os
import urllib.error
import urllib.parse
import urllib.request
import urllib.response
from http.client import HTTPMessage

import pytest

from nearpass import DayRange, read_responses
from nearpass.plans.fetch import fetch_days, fetch_missing_days
from nearpass.queries.feed import ALL_DAYS, fetch_live_feed
from nearpass.sources.feed_service import URL_ENV_VAR, HttpFeed, RecordedFeed, http_get
from nearpass.sources.responses import read_json_files
from tests.rows import (
    DAY,
    response_body,
    list_parquet_files,
    day,
    make_df,
    feed_object,
    response,
    run,
    collect_sorted_tuples,
    write_parquet_file,
)

URL = "https://feed.example/feed"
KEY = "made-up key"


def scripted_feed(marker_dir, statuses):
    """Return a stub feed that responds with each day's ``statuses`` in order, then with 200.

    Requests are sent from executors, so attempts are counted using marker files.
    """

    def send(address, timeout_seconds):
        feed_date = urllib.parse.parse_qs(urllib.parse.urlsplit(address).query)[
            "start_date"
        ][0]
        n_tries = len(list(marker_dir.glob(f"{feed_date}.*")))
        (marker_dir / f"{feed_date}.{n_tries}").touch()
        return (
            next(iter(statuses.get(feed_date, [])[n_tries:]), 200),
            f"Ж {feed_date} {n_tries} {timeout_seconds}",
        )

    return HttpFeed(URL, KEY, retry_delay_seconds=0, send=send)


def test_request_url_uses_same_start_and_end_date():
    feed = HttpFeed.from_environment(
        {"NEARPASS_FEED_URL": URL, "NEARPASS_FEED_API_KEY": KEY}
    )
    assert (
        feed.address(DAY)
        == f"{URL}?start_date=2026-08-20&end_date=2026-08-20&api_key=made-up+key"
    )
    assert KEY not in repr(feed)


def test_from_environment_requires_api_key():
    with pytest.raises(ValueError, match="NEARPASS_FEED_API_KEY"):
        HttpFeed.from_environment({"NEARPASS_FEED_URL": URL})


@pytest.mark.parametrize(
    ("failure", "reply"),
    [
        (None, (200, "Ж")),
        (urllib.error.HTTPError(URL, 429, "slow down", None, None), (429, None)),
        (urllib.error.URLError("no route"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_maps_errors_to_statuses(monkeypatch, failure, reply):
    def urlopen(url, timeout):
        if failure:
            raise failure
        return urllib.response.addinfourl(
            io.BytesIO("Ж".encode()), HTTPMessage(), url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    assert http_get(URL, 30) == reply


@pytest.mark.parametrize(
    ("content_type", "reply"),
    [
        ("application/json; charset=ISO-8859-1", (200, "é")),
        ("application/json", (None, None)),
        ("application/json; charset=unheard-of", (None, None)),
    ],
)
def test_http_get_decodes_with_declared_charset_or_fails(
    monkeypatch, content_type, reply
):
    headers = HTTPMessage()
    headers["Content-Type"] = content_type
    http_response = urllib.response.addinfourl(io.BytesIO(b"\xe9"), headers, URL, 200)
    monkeypatch.setattr(urllib.request, "urlopen", lambda url, timeout: http_response)
    assert http_get(URL, 30) == reply


def test_query_uses_and_reports_live_feed_when_url_is_set(spark, tmp_path, monkeypatch):
    runs = [
        run(feed_date, "extract", "failed" if feed_date == DAY else "success")
        for feed_date in ALL_DAYS
    ]
    write_parquet_file(tmp_path / "run_log.parquet", runs)
    monkeypatch.setenv(URL_ENV_VAR, URL)
    monkeypatch.setattr(
        HttpFeed, "from_environment", lambda: scripted_feed(tmp_path, {str(DAY): [500]})
    )
    report = fetch_live_feed(spark, str(tmp_path))
    assert collect_sorted_tuples(
        report, "feed_date", "n_tries", "outcome", "source"
    ) == [(DAY, 2, "fetched", "live_feed")]


def test_fetch_retries_three_times_and_writes_only_successful_responses(
    spark, tmp_path
):
    feed = scripted_feed(
        tmp_path, {str(day(1)): [None, 429, 500], str(day(2)): [503] * 4}
    )
    landing_dir = str(tmp_path / "landing")
    fetches = fetch_days(spark, feed, DayRange(DAY, day(2)), landing_dir)
    assert [(fetch.n_tries, fetch.outcome) for fetch in fetches] == [
        (1, "fetched"),
        (4, "fetched"),
        (4, "failed"),
    ]
    assert len(list(tmp_path.glob("2026-*"))) == 9
    assert collect_sorted_tuples(
        read_responses(spark, landing_dir), "feed_date", "attempt", "body"
    ) == [
        (DAY, fetches[0].attempt, f"Ж {DAY} 0 30"),
        (day(1), fetches[1].attempt, f"Ж {day(1)} 3 30"),
    ]


def test_refetch_appends_with_higher_attempt_and_response_id(spark, tmp_path):
    feed = scripted_feed(tmp_path, {})
    landing_dir = str(tmp_path / "landing")
    fetch_days(spark, feed, [DAY], landing_dir)
    first_files = list_parquet_files(landing_dir)
    fetch_days(spark, feed, [DAY], landing_dir)
    assert first_files < list_parquet_files(landing_dir)
    earlier, later = read_responses(spark, landing_dir).orderBy("body").collect()
    assert earlier.attempt < later.attempt and earlier.response_id < later.response_id


def test_at_most_three_tasks_send_requests(spark, tmp_path):
    responses = (
        scripted_feed(tmp_path, {})
        .answer(spark, DayRange(DAY, day(11)), try_number=1)
        .responses
    )
    assert responses.select("response_id").distinct().count() == 12
    assert len(responses.inputFiles()) <= 3


def test_recorded_feed_replays_attempts_in_order(spark, tmp_path):
    recorded = [
        response(attempt=2),
        response(attempt=2, http_status=None),
        response(attempt=7),
        response(attempt=9),
    ]
    recorded += [
        response(on=day(1), attempt=attempt, http_status=500 if attempt < 5 else 200)
        for attempt in range(1, 6)
    ]
    recorded += [response(on=day(2), http_status=404)]
    fetches = fetch_days(
        spark,
        RecordedFeed(make_df(spark, recorded)),
        DayRange(DAY, day(3)),
        str(tmp_path),
    )
    assert [fetch[1:] for fetch in fetches] == [
        (2, "fetched", 7),
        (4, "failed", None),
        (1, "failed", None),
        (0, "no_answer", None),
    ]
    assert collect_sorted_tuples(
        read_responses(spark, str(tmp_path)), "feed_date", "attempt"
    ) == [(DAY, 7)]


def test_extracted_days_are_not_fetched_again(spark, run_log, tmp_path):
    run_log.append(
        make_df(
            spark, [run(DAY, "extract", "success"), run(day(1), "extract", "failed")]
        )
    )
    fetches = fetch_missing_days(
        scripted_feed(tmp_path, {}),
        run_log,
        DayRange(DAY, day(2)),
        str(tmp_path / "landing"),
    )
    assert [fetch.feed_date for fetch in fetches] == [day(1), day(2)]


def test_read_json_files_derives_feed_date_from_file_name(spark, tmp_path):
    bodies = {
        DAY: response_body([feed_object(name="Ж")]).replace(", ", ",\r\n"),
        day(1): "cut off for the test {",
    }
    for name, body in [*bodies.items(), ("notes", "{}")]:
        (tmp_path / f"{name}.json").write_bytes(body.encode())
        os.utime(tmp_path / f"{name}.json", (1_000, 1_000))
    responses = read_json_files(spark, str(tmp_path))
    assert responses.dtypes == make_df(spark, [response()]).dtypes
    assert collect_sorted_tuples(responses, "feed_date", "attempt", "body") == [
        (feed_date, 1_000_000, body) for feed_date, body in bodies.items()
    ]
    assert responses.select("response_id").distinct().count() == 2
