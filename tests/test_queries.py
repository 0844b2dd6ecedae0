"""Every deterministic built-in query must match its DuckDB reference SQL."""

import re

import pytest

from nearpass.operators import ordered
from nearpass.quality import raw as raw_quality
from tests.compare import (
    QUERIES,
    REFERENCE_SQL,
    assert_matches_sql,
    executed_plans,
    get_physical_plan,
)


def test_only_estimates_and_models_lack_reference_sql():
    assert QUERIES.keys() - REFERENCE_SQL.keys() == {
        "approx_distinct_objects",
        "approx_measure_quantiles",
        "cluster_approaches",
        "forecast_daily_counts",
        "predict_hazard_flag",
        "rows_per_writer",
    }


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, small_tables, awkward_tables, name):
    n_rows = 0
    with executed_plans(spark) as plans:
        for data_dir in (small_tables, awkward_tables):
            n_rows += assert_matches_sql(
                QUERIES[name](spark, data_dir), REFERENCE_SQL[name], data_dir
            )
    assert n_rows, "two empty results prove nothing"
    assert plans and not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", "".join(plans)
    )


@pytest.mark.parametrize(
    "name",
    [
        "version_validity_intervals",
        "revision_change_log",
        "load_effect_audit",
        "stream_hazard_alerts",
    ],
)
def test_hot_key_splitting_does_not_change_results(
    spark, awkward_tables, monkeypatch, name
):
    monkeypatch.setattr(ordered, "MIN_ROWS_TO_SPLIT", 1)
    assert (
        assert_matches_sql(
            QUERIES[name](spark, awkward_tables), REFERENCE_SQL[name], awkward_tables
        )
        > 0
    )


def test_key_conflicts_match_reference_sql_without_broadcast(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(raw_quality, "MAX_BROADCAST_HASHES", 0)
    conflicts = QUERIES["raw_key_conflicts"](spark, awkward_tables)
    assert "Join" not in get_physical_plan(conflicts)
    assert (
        assert_matches_sql(
            conflicts, REFERENCE_SQL["raw_key_conflicts"], awkward_tables
        )
        > 0
    )
