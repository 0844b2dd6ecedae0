"""Tests for error-prone report logic, using inputs small enough to verify by hand."""

import math
from datetime import date, datetime, timezone
from itertools import combinations_with_replacement, product

from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct
from nearpass.functions.dates import month_key
from nearpass.operators.revisions import validity_intervals
from nearpass.operators.versions import get_state_as_of
from nearpass.quality.warehouse import (
    find_coverage_gaps,
    redated_pairs,
    volume_anomalies,
)
from nearpass.queries import dataset
from nearpass.reports import dashboards, objects
from nearpass.schemas import MONTH
from tests.compare import get_physical_plan
from tests.rows import DAY, day, make_df, raw, history_row, collect_sorted_tuples


def test_snapshot_pushes_down_date_filter(spark, small_tables):
    plan = get_physical_plan(
        dashboards.snapshot(dataset.approaches(spark, small_tables), DAY)
    )
    (pushed_filters,) = (
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    assert f"EqualTo(close_approach_date,{DAY})" in pushed_filters


def test_snapshot_defaults_to_today(spark, monkeypatch):
    monkeypatch.setattr(dashboards, "today", lambda: DAY)
    assert collect_sorted_tuples(
        dashboards.snapshot(
            make_df(spark, [history_row("a"), history_row("b", day(1))])
        ),
        "neo_id",
    ) == [("a",)]


def test_state_as_of_timestamp_is_inclusive(spark):
    history = [
        history_row("a", version=100),
        history_row("a", version=101, seq=2),
        history_row("b", version=99),
    ]
    history += [history_row("later", version=101)]
    state = get_state_as_of(
        make_df(spark, history), datetime.fromtimestamp(100, timezone.utc)
    )
    assert collect_sorted_tuples(state, "neo_id", "_version", "superseded_later") == [
        ("a", 100, True),
        ("b", 99, False),
    ]


def test_reverted_values_start_new_validity_interval(spark):
    loads = [(10, "x"), (20, "overruled"), (20, "x"), (30, "y"), (40, "x")]
    history = [
        history_row(version=version, seq=seq, name=name)
        for seq, (version, name) in enumerate(loads)
    ]
    intervals = validity_intervals(make_df(spark, history * 2))
    assert collect_sorted_tuples(
        intervals, "state_no", "name", "valid_from", "valid_to", "n_versions"
    ) == [
        (1, "x", 10, 30, 2),
        (2, "y", 30, 40, 1),
        (3, "x", 40, None, 1),
    ]


def test_rollup_avoids_grouping_by_neo_id_and_sorts_once(spark):
    plan = get_physical_plan(
        dashboards.body_rollup(make_df(spark, [history_row("a"), history_row("b")]))
    ).splitlines()
    group_keys = [line for line in plan if line.startswith("Keys")]
    assert group_keys and not [keys for keys in group_keys if "neo_id" in keys]
    assert sum(line.endswith(") Sort") for line in plan) == 1


def test_rollup_counts_distinct_objects_in_each_grouping_set(spark):
    date_body_pairs = list(
        product([day(0), day(31), day(62), None], ["earth", "mars", "", None])
    )
    pairs_by_object = [
        *enumerate(combinations_with_replacement(date_body_pairs, 3)),
        (None, date_body_pairs),
    ]
    rows = [
        history_row(None if n is None else str(n), approach_date, orbiting_body=body)
        for n, pairs in pairs_by_object
        for approach_date, body in pairs
    ]
    approaches = make_df(spark, rows).repartition(3)
    expected = approaches.select(
        month_key().alias(MONTH), "orbiting_body", "neo_id"
    ).cube(MONTH, "orbiting_body")
    actual = collect_sorted_tuples(
        dashboards.body_rollup(approaches), MONTH, "body", "n_approaches", "n_objects"
    )
    assert len(actual) == 25
    assert actual == collect_sorted_tuples(
        expected.agg(F.count("*"), count_distinct("neo_id"))
    )


def test_episode_spans_month_boundary(spark):
    dates = [date(2026, 7, 31), date(2026, 8, 1), date(2026, 8, 3)]
    episodes = objects.episodes(
        make_df(spark, [history_row(on=approach_date) for approach_date in dates])
    )
    assert collect_sorted_tuples(episodes, "start_date", "n_days") == [
        (dates[0], 2),
        (dates[2], 1),
    ]


def test_ids_are_linked_through_renames_but_not_blank_names(spark):
    names = [
        ("1", "Eros"),
        ("2", " EROS "),
        ("2", "Ida"),
        ("3", "ida"),
        ("4", " "),
        ("5", ""),
        ("", "Eros"),
    ]
    names += [("6", "É"), ("7", "é")]
    history = [
        history_row(neo_id, seq=seq, name=name)
        for seq, (neo_id, name) in enumerate(names)
    ]
    singleton_groups = [(neo_id, neo_id, 1) for neo_id in "4567"]
    assert collect_sorted_tuples(objects.identity_groups(make_df(spark, history))) == [
        *((neo_id, "1", 3) for neo_id in "123"),
        *singleton_groups,
    ]


def test_redated_pair_takes_old_date_from_lower_version(spark):
    history = [
        history_row(on=day(1), miss_distance_km=100.0),
        history_row(on=DAY, version=200, miss_distance_km=99.0),
    ]
    history += [history_row(on=day(2), version=200, miss_distance_km=98.9)]
    assert collect_sorted_tuples(redated_pairs(make_df(spark, history))) == [
        ("a", day(1), DAY, 100.0, 99.0)
    ]


def test_coverage_gaps_include_trailing_gap(spark):
    history = [history_row(), history_row(on=day(3))]
    raw_rows = [raw(on=day(1)), raw(None, day(1))]
    gaps = find_coverage_gaps(make_df(spark, history), make_df(spark, raw_rows), day(4))
    assert collect_sorted_tuples(gaps) == [
        (day(1), day(2), 2, 1, 2),
        (day(4), day(4), 1, 0, 0),
    ]


def test_volume_anomalies_use_trailing_median_baseline(spark):
    history = [
        history_row(str(n), day(offset))
        for offset, count in enumerate([1, 3, 4, 0, 5])
        for n in range(count)
    ]
    assert collect_sorted_tuples(
        volume_anomalies(make_df(spark, history), baseline_days=2)
    ) == [
        (day(2), 4, 2.0, "normal"),
        (day(3), 0, 3.5, "low"),
        (day(4), 5, 2.0, "high"),
    ]
