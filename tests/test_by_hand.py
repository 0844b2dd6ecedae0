"""Test the predefined queries on small inputs against manually computed results."""

import math
from datetime import date, datetime, time

import pytest

from nearpass.days import epoch_seconds
from nearpass.queries import dataset, history, quality, reports, steps
from nearpass.schemas import DATE
from tests.rows import (
    DAY,
    day,
    raw,
    run,
    history_row,
    collect_sorted_tuples,
    write_parquet_file,
)

NAN = pytest.approx(math.nan, nan_ok=True)
SEPTEMBER = date(2026, 9, 1)


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that writes rows as Parquet tables, runs a query and collects the sorted result."""

    def run_query(query, *columns, **tables):
        for name, rows in tables.items():
            write_parquet_file(tmp_path / f"{name}.parquet", rows)
        return collect_sorted_tuples(query(spark, str(tmp_path)), *columns)

    return run_query


def test_hazard_report_changes(ask):
    as_of = epoch_seconds(dataset.AS_OF_TIME)
    flags_and_distances = {
        "cleared": [(1, 5.0), (0, 5.0)],
        "closer": [(1, 5.0), (1, 0.0)],
        "farther": [(1, 5.0), (1, math.nan)],
        "raised": [(0, 5.0), (1, 6.0)],
        "changed back": [(1, 5.0), (0, 9.0), (1, 5.0)],
        "never hazardous": [(0, 5.0), (0, 1.0)],
        "still unknown": [(1, math.nan), (1, math.nan)],
    }
    rows = [
        history_row(
            neo_id, version=as_of + step, seq=step, flag=flag, miss_distance_km=km
        )
        for neo_id, versions in flags_and_distances.items()
        for step, (flag, km) in enumerate(versions)
    ]
    rows += [
        history_row("new", version=as_of + 1, flag=1, miss_distance_km=7.0),
        history_row("harmless", version=as_of + 1),
    ]
    columns = ("neo_id", "change_type", "old_miss_km", "new_miss_km")
    assert ask(reports.hazard_report_changes, *columns, approach_history=rows) == [
        ("cleared", "cleared", 5, 5),
        ("closer", "closer", 5, 0),
        ("farther", "farther", 5, NAN),
        ("new", "new", None, 7),
        ("raised", "raised", 5, 6),
    ]


def test_monthly_body_rollup(ask):
    rows = [
        history_row("a", seq=0, orbiting_body="superseded"),
        history_row("a", flag=1, miss_distance_km=8.0, relative_velocity_kmh=10.0),
        history_row(
            "b",
            orbiting_body=" EARTH ",
            miss_distance_km=0.0,
            relative_velocity_kmh=math.inf,
        ),
        history_row("a", SEPTEMBER, miss_distance_km=4.0, relative_velocity_kmh=30.0),
        history_row(
            "c",
            SEPTEMBER,
            orbiting_body="",
            miss_distance_km=math.nan,
            relative_velocity_kmh=-1.0,
        ),
    ]
    assert ask(reports.monthly_body_rollup, approach_history=rows) == [
        (None, None, 4, 3, 1, 1 / 4, 4, 20),
        (None, "", 1, 1, 0, 0, None, None),
        (None, "earth", 3, 2, 1, 1 / 3, 4, 20),
        (202608, None, 2, 2, 1, 1 / 2, 8, 10),
        (202608, "earth", 2, 2, 1, 1 / 2, 8, 10),
        (202609, None, 2, 2, 0, 0, 4, 30),
        (202609, "", 1, 1, 0, 0, None, None),
        (202609, "earth", 1, 1, 0, 0, 4, 30),
    ]


def test_closest_per_month(ask):
    rows = [history_row(neo_id, miss_distance_km=5.0) for neo_id in "abcdefghijZ"]
    rows += [
        history_row("a", day(1), miss_distance_km=5.0),
        history_row("z", miss_distance_km=4.0),
        history_row("hazard", flag=1),
    ]
    rows += [
        history_row("unknown", miss_distance_km=0.0),
        history_row("nan", flag=1, miss_distance_km=math.nan),
    ]
    non_hazardous_keys = [
        ("z", DAY),
        ("Z", DAY),
        ("a", DAY),
        ("a", day(1)),
        *((neo_id, DAY) for neo_id in "bcdefg"),
    ]
    assert ask(
        reports.closest_per_month,
        "hazardous",
        "rank_no",
        "neo_id",
        DATE,
        approach_history=rows,
    ) == [
        *((False, rank, *key) for rank, key in enumerate(non_hazardous_keys, 1)),
        (True, 1, "hazard", DAY),
    ]


def test_size_distance_histogram(ask):
    measures = [
        (0.0, math.inf),
        (0.0249, 99_999.0),
        (0.025, 1e5),
        (0.139, 999_999.0),
        (0.14, 1e7),
        (1.0, 1e8),
    ]
    rows = [
        history_row(str(n), flag=n % 2, diameter_max_km=size, miss_distance_km=distance)
        for n, (size, distance) in enumerate(measures)
    ]
    assert ask(reports.size_distance_histogram, approach_history=rows * 2) == [
        (-1, -1, 1, 0, 1 / 6),
        (0, 0, 1, 1, 1 / 6),
        (1, 1, 2, 1, 2 / 6),
        (2, 3, 1, 0, 1 / 6),
        (3, 4, 1, 1, 1 / 6),
    ]


def test_record_approaches(ask):
    distances = [
        ("b", 0, 9.0),
        ("a", 0, 9.0),
        ("equal", 1, 9.0),
        ("unknown", 2, 0.0),
        ("c", 5, 3.0),
        ("worse", 6, 4.0),
    ]
    rows = [
        history_row(neo_id, day(offset), miss_distance_km=km, diameter_max_km=0.0)
        for neo_id, offset, km in distances
    ]
    rows += [
        history_row(
            "large", day(7), diameter_max_km=2.0, relative_velocity_kmh=math.inf
        )
    ]
    assert ask(reports.record_approaches, approach_history=rows) == [
        ("closest", DAY, "a", 9, None, 5),
        ("closest", day(5), "c", 3, 9, None),
        ("fastest", DAY, "a", 50_000, None, None),
        ("largest", day(7), "large", 2, None, None),
    ]


def test_object_catalog(ask):
    approaches = [(0, 0.0), (1, 5.0), (3, 5.0), (8, 6.0)]
    rows = [
        history_row(on=day(offset), flag=1, miss_distance_km=km)
        for offset, km in approaches
    ]
    rows += [
        history_row(on=day(30), version=1, name="Latest", diameter_max_km=0.0),
        history_row("", miss_distance_km=math.nan),
    ]
    assert ask(reports.object_catalog, approach_history=rows) == [
        ("", "Rock", 0.2, 0, 1, 0, DAY, DAY, None, None, None),
        ("a", "Latest", 0, 0, 5, 4, DAY, day(30), 5, day(1), 3.5),
    ]


def test_load_lag_by_month(ask):
    midnight = epoch_seconds(datetime.combine(DAY, time()))
    lags = [-5, *range(1, 18), 172_800, 172_801]
    rows = [history_row(str(n), version=midnight + lag) for n, lag in enumerate(lags)]
    rows += [rows[1], history_row("0", version=midnight + 900_000, seq=2)]
    assert ask(quality.load_lag_by_month, approach_history=rows) == [
        (202608, 20, 1, 1, 9, 172_800, 900_000)
    ]


def test_implausible_current_rows(ask):
    rows = [
        history_row(" ", name="", orbiting_body="  "),
        history_row("mended", miss_distance_km=0.0),
        history_row("mended", seq=2, name="\t", diameter_min_km=0.2),
        history_row("swapped", diameter_min_km=0.3),
        history_row(
            "unknown",
            diameter_max_km=0.0,
            relative_velocity_kmh=-1.0,
            miss_distance_km=math.nan,
        ),
    ]
    assert ask(
        quality.implausible_current_rows, "neo_id", "rule_name", approach_history=rows
    ) == [
        *((" ", rule) for rule in ("blank_body", "blank_id", "blank_name")),
        ("swapped", "diameter_order"),
        *(
            ("unknown", rule)
            for rule in ("unknown_diameter", "unknown_distance", "unknown_velocity")
        ),
    ]


def test_raw_column_profile(ask):
    values = [
        ("", 0.0),
        ("\U0001f600é", math.nan),
        ("a", math.nan),
        ("a", -2.0),
        ("A", math.inf),
        (None, None),
    ]
    rows = [
        raw(name=name, miss_distance_km=km, orbiting_body=None) for name, km in values
    ]
    profile = {
        column: stats
        for _, column, *stats in ask(quality.raw_column_profile, raw_approaches=rows)
    }
    assert len(profile) == 9
    assert profile["name"] == [6, 1, 1, 4, 0, 2]
    assert profile["miss_distance_km"] == [6, 1, 1, 4, -2, 0]
    assert profile["orbiting_body"] == [6, 6, 0, 0, None, None]
    assert profile[DATE] == [6, 0, 0, 1, 10, 10]


def test_raw_key_conflicts(ask):
    rows = [raw(), raw(), raw(name=None), raw(filed=day(1), orbiting_body="earth")]
    rows += [
        raw("b", "2026"),
        raw("b", "2026", miss_distance_km=1.0),
        raw(None),
        raw(None, name="Other"),
    ]
    rows += [
        raw("agreeing", filed=day(offset), miss_distance_km=math.nan)
        for offset in range(2)
    ]
    assert ask(quality.raw_key_conflicts, raw_approaches=rows) == [
        ("a", str(DAY), 4, 3, 2, "name,orbiting_body"),
        ("b", "2026", 2, 2, 1, "miss_distance_km"),
    ]


def test_most_reloaded_objects(ask):
    rows = (
        [history_row("")] * 900
        + [history_row("a", seq=n) for n in range(5)]
        + [history_row(f"a{n}") for n in range(3_095)]
    )
    assert ask(reports.approx_most_reloaded_objects, approach_history=rows) == [
        ("", 900, 4_000),
        ("a", 5, 4_000),
    ]


def test_revision_change_log(ask):
    rows = [
        history_row(version=100, seq=seq, miss_distance_km=math.nan) for seq in (1, 2)
    ]
    rows += [history_row(version=300, seq=3, miss_distance_km=2.0)] * 2
    rows += [history_row(version=200, seq=4, name="rock", flag=1, miss_distance_km=2.0)]
    assert ask(history.revision_change_log, approach_history=rows) == [
        ("a", DAY, 3, 300, 4, "name,is_potentially_hazardous", 2, 2),
        ("a", DAY, 4, 200, 2, "name,is_potentially_hazardous,miss_distance_km", NAN, 2),
    ]


def test_load_effect_audit(ask):
    rows = [
        history_row("a"),
        history_row("a"),
        history_row("b", miss_distance_km=math.nan),
    ]
    rows += [
        history_row("a", version=50, seq=2, name="Stale"),
        history_row("b", seq=2, miss_distance_km=math.nan),
    ]
    rows += [
        history_row("a", version=200, seq=5),
        history_row("b", version=200, seq=5),
        history_row("c", seq=5),
    ]
    assert ask(history.load_effect_audit, approach_history=rows) == [
        (1, 3, 1, 2, 0, 0, 0),
        (2, 2, 0, 0, 1, 0, 1),
        (5, 3, 0, 1, 0, 1, 1),
    ]


def test_readiness_check_and_audit_cover_dates_outside_schedule(ask):
    early_date = date(2001, 1, 1)
    late_date = date(2040, 1, 1)
    log_only_date = date(2041, 1, 1)
    tables = {
        "raw_approaches": [raw("early", early_date), raw("late", late_date)],
        "run_log": [
            run(early_date, "extract", "success"),
            run(log_only_date, "extract", "success"),
        ],
        "approach_history": [history_row()],
    }
    assert ask(steps.ready_rows, "neo_id", **tables) == [("early",)]
    assert ask(quality.run_log_audit, "feed_date", "finding") == [
        (late_date, "raw_rows_without_extract"),
        (log_only_date, "extract_without_raw_rows"),
    ]
