"""Tests for the daily workflows: gating, catch-up, the full pipeline and replays, including interrupted runs."""

import pytest
from pyspark.errors import AnalysisException

from nearpass import DayRange, RunLog
from nearpass.plans import daily
from nearpass.quality.runs import audit_runs
from tests.rows import (
    DAY,
    NOON,
    day,
    make_df,
    feed_object,
    raw,
    response,
    run,
    history_row,
    collect_sorted_tuples,
)


def test_load_is_gated_on_latest_extract_status(
    spark, run_log, raw_layer, warehouse, caplog
):
    runs = [
        run(DAY, "extract", "success", attempt=2),
        run(DAY, "extract", "failed"),
        run(day(1), "extract", "success"),
        run(day(1), "extract", "failed"),
        run(day(2), "extract", "success"),
        run(day(2), "extract", None, attempt=2),
        run(day(3), "extract", "success"),
        run(day(4), "extract", "success"),
    ]
    run_log.append(make_df(spark, runs))
    raw_layer.replace_days(
        make_df(
            spark,
            [
                *(raw(on=day(offset)) for offset in (0, 0, 1, 2, 5)),
                raw("b", filed=day(4)),
            ],
        )
    )
    days = DayRange(DAY, day(5))
    assert [
        outcome[1:]
        for outcome in daily.run_gated_load(run_log, raw_layer, warehouse, days, NOON)
    ] == [
        ("verified", 2, 1, 2),
        ("blocked", 0, 0, 0),
        ("waiting", 0, 0, 0),
        ("no_data", 0, 0, 0),
        ("too_few", 1, 1, 0),
        ("waiting", 0, 0, 0),
    ]
    assert (
        f"{warehouse.name} holds 0 current rows for {day(4)}, but needs at least 1"
        in caplog.text
    )
    assert [
        status.feed_date for status in run_log.statuses(days) if not status.is_pending
    ] == [DAY, day(4)]


def test_catch_up_loads_nothing_when_start_is_after_end(
    spark, run_log, raw_layer, warehouse
):
    run_log.append(make_df(spark, [run(DAY, "extract", "success")]))
    raw_layer.replace_days(make_df(spark, [raw()]))
    assert daily.catch_up(run_log, raw_layer, warehouse, DayRange(day(1), day(-1))) == (
        {},
        [],
    )


def test_run_log_numbers_attempts_per_day_and_stage(run_log):
    run_log.record("extract", {DAY: False}, NOON)
    run_log.record("extract", {DAY: True, day(1): True}, NOON)
    run_log.record("load", {DAY: True}, NOON)
    assert collect_sorted_tuples(run_log.read().drop("started_at", "ended_at")) == [
        (1, DAY, "extract", 1, "failed"),
        (2, DAY, "extract", 2, "success"),
        (3, day(1), "extract", 1, "success"),
        (4, DAY, "load", 1, "success"),
    ]


def test_load_that_raises_is_logged_as_failed(spark, run_log, raw_layer, warehouse):
    run_log.append(
        make_df(spark, [run(DAY, "extract", "success"), run(DAY, "load", "success")])
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        daily.run_gated_load(run_log, raw_layer, warehouse, DayRange(DAY, day(1)))
    assert [status.load_status for status in run_log.statuses([DAY, day(1)])] == [
        "failed",
        None,
    ]


def test_pipeline_checks_row_counts_only_for_unverified_days(
    spark, run_log, raw_layer, warehouse
):
    responses_df = make_df(
        spark, [response([feed_object("a")]), response([feed_object("b")], day(1))]
    )
    for _ in range(2):
        assert daily.extract_load_verify(
            responses_df, run_log, raw_layer, warehouse, DayRange(DAY, day(1))
        ) == [day(1)]
    verify_runs = collect_sorted_tuples(
        run_log.read().filter("stage = 'verify'"), "feed_date", "status"
    )
    assert verify_runs == [(DAY, "success"), (day(1), "failed"), (day(1), "failed")]
    assert warehouse.read().count() == 2


@pytest.mark.parametrize("unlogged_stage", ["extract", "load", "verify"])
def test_pipeline_resumes_after_interruption_at_any_stage(
    spark, run_log, raw_layer, warehouse, monkeypatch, unlogged_stage
):
    warehouse.import_versions(
        make_df(spark, [history_row("a"), history_row("withdrawn")])
    )
    responses_df = make_df(
        spark,
        [
            response([feed_object("a", km=5)]),
            response([feed_object("b", day(1)), "junk"], day(1)),
        ],
    )
    pipeline_args = (
        responses_df,
        run_log,
        raw_layer,
        warehouse,
        DayRange(DAY, day(1)),
        NOON,
    )
    original_record = RunLog.record

    def interrupt_before_logging(log, stage, *args):
        if stage == unlogged_stage:
            raise KeyboardInterrupt
        original_record(log, stage, *args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(RunLog, "record", interrupt_before_logging)
        daily.extract_load_verify(*pipeline_args)
    assert daily.extract_load_verify(*pipeline_args) == [day(1)]
    assert collect_sorted_tuples(warehouse.current(), "neo_id", "miss_distance_km") == [
        ("a", 5.0),
        ("withdrawn", 1e6),
    ]
    successful_runs = collect_sorted_tuples(
        run_log.read().filter("status = 'success'"), "feed_date", "stage"
    )
    assert successful_runs == [(DAY, "extract"), (DAY, "load"), (DAY, "verify")]


def test_audit_detects_mismatches_between_data_and_run_log(spark):
    runs = [
        run(day(offset), stage, "success")
        for offset in range(3)
        for stage in ("extract", "load")
    ]
    raw_rows = [
        raw(),
        raw(on=day(1)),
        raw("lost", day(1)),
        raw(on=day(3)),
        raw("shared"),
        raw("shared", filed=day(4)),
    ]
    history_rows = [
        history_row(),
        history_row(on=day(1)),
        history_row(on=day(3)),
        history_row("shared"),
    ]
    audit_df = audit_runs(
        make_df(spark, runs),
        make_df(spark, raw_rows),
        make_df(spark, history_rows),
        DayRange(DAY, day(5)),
    )
    assert collect_sorted_tuples(audit_df, "feed_date", "finding") == [
        (day(1), "load_with_missing_keys"),
        (day(2), "extract_without_raw_rows"),
        (day(3), "raw_rows_without_extract"),
        (day(3), "stored_keys_without_load"),
        (day(4), "raw_rows_without_extract"),
    ]
