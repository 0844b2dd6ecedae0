"""Tests for cleaning raw rows and loading them into the warehouse or a SQL database."""

import logging
import math
from datetime import date, timedelta

import pytest
from nearpass.days import epoch_seconds, now
from nearpass.operators.cleaning import account_rows, clean, add_version_columns
from nearpass.quality.raw import date_repairs
from nearpass.queries.steps import rows_per_writer
from nearpass.schemas import BUSINESS_COLUMNS, MEASURES
from tests.rows import DAY, NOON, day, make_df, raw, collect_sorted_tuples

# Malformed date strings mapped to their repaired date, or None if they cannot be repaired.
BAD_DATES = {
    "": None,
    "2026": None,
    "2026-02-30": None,
    "0000-01-01": None,
    "2026-08-20\n": None,
    "２０２６-08-20": None,
    "31.04.2026": None,
    " 2026-08-20": DAY,
    "2026-08-20T11:20": DAY,
    "2026-8-20": DAY,
    "20260820": DAY,
    "20.08.2026": DAY,
}


def test_clean_drops_rows_with_null_id_or_invalid_date(spark):
    rows = [
        raw(None),
        raw("no date", None),
        *(raw("bad", date_text) for date_text in BAD_DATES),
    ]
    rows += [raw(""), raw("a"), raw("A"), raw("a "), raw("leap", "2024-02-29")]
    assert collect_sorted_tuples(clean(make_df(spark, rows)), "neo_id") == [
        ("",),
        ("A",),
        ("a",),
        ("a ",),
        ("leap",),
    ]


def test_rejected_dates_in_other_formats_can_be_repaired(spark):
    repairs = date_repairs(
        make_df(spark, [raw(), *(raw(on=date_text) for date_text in BAD_DATES)])
    )
    assert (
        dict(collect_sorted_tuples(repairs, "date_text", "repaired_date")) == BAD_DATES
    )


def test_clean_fills_nulls_with_defaults_and_preserves_nan(spark):
    nulls = dict.fromkeys(("name", "orbiting_body", *MEASURES))
    (row,) = collect_sorted_tuples(
        clean(make_df(spark, [raw(**nulls | {"miss_distance_km": math.nan})])),
        *BUSINESS_COLUMNS
    )
    assert row == (
        "a",
        "",
        0.0,
        0.0,
        0,
        DAY,
        0.0,
        pytest.approx(math.nan, nan_ok=True),
        "",
    )


def test_deduplication_prefers_latest_day_then_smallest_values(spark):
    rows = [
        raw("day", filed=day(1), name="late", diameter_min_km=1.0),
        raw("day", name="early"),
        raw("text", name="\U0001f600"),
        raw("text", name="～", diameter_min_km=2.0),
        raw("nan", diameter_min_km=math.nan),
        raw("nan", diameter_min_km=math.inf),
        raw("null", diameter_min_km=None),
        raw("null", diameter_min_km=-1.0),
    ]
    expected = [
        ("day", "late", 1.0),
        ("nan", "Rock", math.inf),
        ("null", "Rock", -1.0),
        ("text", "～", 2.0),
    ]
    for input_rows in (rows, rows[::-1] * 2):
        assert (
            collect_sorted_tuples(
                clean(make_df(spark, input_rows)), "neo_id", "name", "diameter_min_km"
            )
            == expected
        )


def test_raw_row_counts_reconcile(spark):
    rows = [
        raw(None, "2026"),
        raw(on=None),
        raw(on="2026"),
        raw(),
        raw(),
        raw(),
        raw("", day(1), filed=DAY),
    ]
    assert collect_sorted_tuples(account_rows(make_df(spark, rows))) == [
        (DAY, 7, 2, 1, 2, 2, 1)
    ]


def test_version_is_load_time_truncated_to_seconds(spark):
    df = make_df(spark, [raw()])
    versioned_df = add_version_columns(
        df, NOON.replace(tzinfo=None) + timedelta(seconds=0.9)
    )
    assert collect_sorted_tuples(
        versioned_df.selectExpr("_version", "unix_micros(updated_at) / 1e6")
    ) == [(NOON.timestamp(),) * 2]
    assert (
        epoch_seconds(now())
        <= add_version_columns(df).first()["_version"]
        <= epoch_seconds(now())
    )


def test_rows_are_distributed_evenly_across_writers(spark, medium_tables):
    row_counts = [
        n_rows
        for (n_rows,) in collect_sorted_tuples(
            rows_per_writer(spark, medium_tables), "n_rows"
        )
    ]
    assert len(row_counts) == 4 and max(row_counts) <= 1.02 * min(row_counts)
