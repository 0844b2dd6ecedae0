"""Tests for the warehouse table, its partition layout, and the tables derived from it."""

import shutil
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ParseException, SparkRuntimeException

from nearpass import DayRange, Warehouse
from nearpass.days import epoch_seconds, now
from nearpass.operators.feed import get_latest_magnitudes
from nearpass.plans import compaction
from nearpass.plans.backfill import backfill_column
from nearpass.plans.compaction import compact, current_in_ranges
from nearpass.plans.current_table import CurrentTable
from nearpass.plans.daily_summary import DailySummary, summarize_days
from nearpass.plans.revert import revert_loads
from nearpass.reports import adhoc
from nearpass.schemas import DATE, KEY, MONTH
from nearpass.sources.partitioned import ConcurrentWriteError, PartitionedTable
from tests.compare import executed_plans, get_physical_plan
from tests.rows import (
    DAY,
    LATER,
    list_parquet_files,
    day,
    make_df,
    feed_object,
    response,
    history_row,
    collect_sorted_tuples,
    write_parquet_file,
)

JULY = date(2026, 7, 31)
SEPTEMBER = date(2026, 9, 1)
TWO_VERSIONS_PER_MONTH = [
    history_row(on=approach_date, version=seq, seq=seq)
    for approach_date in (JULY, DAY, SEPTEMBER)
    for seq in (1, 2)
]


def stop_with_august_gone(table, staging):
    """Simulate a worst-case interruption: August's old files are deleted but not yet replaced."""
    shutil.rmtree(f"{table.root.absolute().removeprefix('file:')}/{MONTH}=202608")
    raise KeyboardInterrupt


def test_create_preserves_existing_data(spark, warehouse, tmp_path):
    warehouse.import_versions(make_df(spark, TWO_VERSIONS_PER_MONTH))
    assert Warehouse.create(spark, warehouse.name).read().count() == 6
    # Simulate an application without a persistent catalog, where only the files remain.
    spark.sql(f"DROP TABLE {warehouse.name}")
    recreated = Warehouse.create(spark, warehouse.name, str(tmp_path / "warehouse"))
    assert recreated.read().count() == 6
    assert recreated.reserve_load_numbers() == range(3, 4)


def test_create_rejects_invalid_table_name(spark):
    with pytest.raises(ValueError, match="database.table"):
        Warehouse.create(spark, "a.b; DROP TABLE c")


def test_updated_at_defaults_to_insert_time(spark, warehouse):
    start_time = epoch_seconds(now())
    df = make_df(spark, [history_row()]).drop("updated_at")
    warehouse.append(df)
    insert_sql = f"INSERT INTO {warehouse.name} ({', '.join(df.columns)}, {MONTH}) SELECT *, 202608 FROM {{rows}}"
    spark.sql(insert_sql, rows=df)
    timestamps = [
        seconds
        for (seconds,) in collect_sorted_tuples(
            warehouse.read().selectExpr("unix_seconds(updated_at)")
        )
    ]
    assert len(timestamps) == 2 and start_time <= min(timestamps) <= max(
        timestamps
    ) <= epoch_seconds(now())


def test_null_value_fails_entire_append(spark, warehouse):
    with pytest.raises(SparkRuntimeException, match="takes no null in name"):
        warehouse.append(
            make_df(spark, [history_row("a"), history_row("b", name=None)])
        )
    assert warehouse.read().isEmpty()


def test_reserved_load_numbers_exceed_imported_ones(spark, warehouse):
    assert warehouse.reserve_load_numbers(2) == range(1, 3)
    warehouse.import_versions(make_df(spark, [history_row(seq=40)]))
    assert warehouse.reserve_load_numbers() == range(41, 42)


def test_date_range_prunes_month_partitions(spark, warehouse):
    warehouse.import_versions(make_df(spark, TWO_VERSIONS_PER_MONTH))
    for path in list_parquet_files(f"{warehouse.path}/{MONTH}=202609"):
        path.write_text("spoilt for the test, so that any read fails")
    assert collect_sorted_tuples(warehouse.current(DayRange(JULY, DAY)), DATE) == [
        (JULY,),
        (DAY,),
    ]
    assert collect_sorted_tuples(warehouse.current([DAY]), DATE) == [(DAY,)]
    assert warehouse.read(DayRange(DAY, JULY)).isEmpty()
    assert (
        spark.table(warehouse.create_current_view()).filter(f"{MONTH} = 202607").count()
        == 1
    )


def test_current_selects_highest_version_and_breaks_ties_by_latest_load(
    spark, warehouse
):
    view = warehouse.create_current_view()
    for version, seq, expected_seq in [(200, 1, 1), (100, 2, 1), (200, 3, 3)]:
        warehouse.append(make_df(spark, [history_row(version=version, seq=seq)] * 2))
        assert (
            collect_sorted_tuples(spark.table(view), "_seq")
            == collect_sorted_tuples(warehouse.current(), "_seq")
            == [(expected_seq,)]
        )


def test_current_partially_deduplicates_before_single_shuffle(warehouse):
    plan = get_physical_plan(warehouse.current())
    assert plan.count("hashpartitioning") == 1 and "row_number(), 1, Partial" in plan


def test_adhoc_sql_runs_queries_and_rejects_commands(spark, warehouse):
    adhoc.register_views(spark, warehouse.name)
    warehouse.append(make_df(spark, TWO_VERSIONS_PER_MONTH))
    query = f"WITH days AS (SELECT * FROM current_approaches WHERE {DATE} >= :first) SELECT count(*) FROM days;"
    assert collect_sorted_tuples(adhoc.answer(spark, query, {"first": DAY})) == [(2,)]
    assert collect_sorted_tuples(
        adhoc.answer(spark, "SELECT today() -- a comment")
    ) == [(now().date(),)]
    for command in (
        f"DROP TABLE {warehouse.name}",
        f"INSERT INTO {warehouse.name} TABLE approach_versions",
    ):
        with pytest.raises(ParseException):
            adhoc.answer(spark, command)


def test_compaction_rewrites_only_selected_months_and_is_idempotent(spark, warehouse):
    warehouse.import_versions(make_df(spark, TWO_VERSIONS_PER_MONTH * 2))
    current_rows = collect_sorted_tuples(warehouse.current())
    september_files = list_parquet_files(f"{warehouse.path}/{MONTH}=202609")
    assert compact(warehouse, 202607, 202608) == {202607: 3, 202608: 3}
    assert collect_sorted_tuples(warehouse.read().groupBy(MONTH).count()) == [
        (202607, 1),
        (202608, 1),
        (202609, 4),
    ]
    assert collect_sorted_tuples(warehouse.current()) == current_rows
    files = list_parquet_files(warehouse.path)
    assert compact(warehouse, 202607, 202608) == {202607: 0, 202608: 0}
    assert september_files < files == list_parquet_files(warehouse.path)


def test_compaction_skips_months_below_min_share(spark, warehouse):
    warehouse.import_versions(
        make_df(spark, [*TWO_VERSIONS_PER_MONTH, history_row("b"), history_row("c")])
    )
    assert compact(warehouse, 202607, 202608, min_share=0.25) == {202607: 1, 202608: 0}
    assert warehouse.compacted_months() == {202607}
    assert warehouse.current().count() == 5


@pytest.mark.parametrize("crowded_ids", [[], ["a"], ["a", "b", "absent"]])
def test_deduplication_and_range_partitioning_share_one_shuffle_except_for_skewed_keys(
    spark, warehouse, crowded_ids
):
    out_of_order_rows = [history_row("b", seq=4), history_row("b", version=9, seq=5)]
    warehouse.import_versions(
        make_df(spark, TWO_VERSIONS_PER_MONTH * 2 + out_of_order_rows)
    )
    current_df = current_in_ranges(warehouse.read(), crowded_ids)
    assert get_physical_plan(current_df).count(") Exchange") == 1 + bool(crowded_ids)
    assert collect_sorted_tuples(current_df, *KEY, "_seq") == [
        ("a", JULY, 2),
        ("a", DAY, 2),
        ("a", SEPTEMBER, 2),
        ("b", DAY, 4),
    ]


def test_compaction_treats_key_with_a_third_of_rows_as_skewed(
    spark, warehouse, monkeypatch
):
    warehouse.import_versions(
        make_df(
            spark,
            [*(history_row(str(n)) for n in range(40)), *[history_row("hot")] * 20],
        )
    )
    skewed_ids = []

    def spy(versions, crowded_ids):
        skewed_ids.extend(crowded_ids)
        return current_in_ranges(versions, crowded_ids)

    monkeypatch.setattr(compaction, "current_in_ranges", spy)
    assert compact(warehouse, 202608, 202608) == {202608: 19}
    assert skewed_ids == ["hot"] and warehouse.read().count() == 41


def test_compacted_month_is_read_without_shuffle(spark, warehouse):
    warehouse.import_versions(
        make_df(
            spark,
            [
                history_row(flag=1),
                history_row(seq=2),
                history_row("b", flag=1),
                history_row(on=day(1)),
            ],
        )
    )
    compact(warehouse, 202608, 202608)
    hazardous_df = warehouse.current([DAY]).filter("is_potentially_hazardous = 1")
    assert "Exchange" not in get_physical_plan(
        hazardous_df
    ) and "EqualTo(is_potentially_hazardous,1)" in get_physical_plan(hazardous_df)
    assert collect_sorted_tuples(hazardous_df, "neo_id") == [("b",)]


def test_compacted_month_is_deduplicated_again_after_any_write(spark, warehouse):
    warehouse.import_versions(make_df(spark, TWO_VERSIONS_PER_MONTH))
    compact(warehouse, 202607, 202609)
    warehouse.append(make_df(spark, [history_row(on=JULY, seq=3)]))
    df = make_df(spark, [history_row(seq=4)])
    spark.sql(f"INSERT INTO {warehouse.name} SELECT *, 202608 FROM {{rows}}", rows=df)
    assert warehouse.compacted_months() == {202609}
    assert collect_sorted_tuples(warehouse.current(), DATE, "_seq") == [
        (JULY, 3),
        (DAY, 4),
        (SEPTEMBER, 2),
    ]


def test_compaction_preserves_externally_appended_rows(spark, warehouse):
    warehouse.import_versions(make_df(spark, TWO_VERSIONS_PER_MONTH))
    assert warehouse.read().count() == 6
    write_parquet_file(
        Path(warehouse.path.removeprefix("file:")) / f"{MONTH}=202608/other.parquet",
        [history_row("other")],
    )
    compact(warehouse, 202608, 202608)
    assert collect_sorted_tuples(warehouse.read([DAY]), "neo_id") == [
        ("a",),
        ("other",),
    ]


def test_compaction_aborts_on_concurrent_load(spark, warehouse, monkeypatch):
    warehouse.import_versions(
        make_df(spark, [history_row(on=JULY), history_row(), history_row(seq=2)])
    )
    original_append = PartitionedTable.append_as_distributed

    def stage_with_concurrent_load(staging_table, df):
        original_append(staging_table, df)
        patch.undo()
        warehouse.append(
            make_df(spark, [history_row(on=JULY, seq=3), history_row(seq=3)])
        )

    with monkeypatch.context() as patch, pytest.raises(ConcurrentWriteError):
        patch.setattr(
            PartitionedTable, "append_as_distributed", stage_with_concurrent_load
        )
        compact(warehouse, 202607, 202608)
    assert collect_sorted_tuples(warehouse.current(), DATE, "_seq") == [
        (JULY, 3),
        (DAY, 3),
    ]
    assert compact(warehouse, 202607, 202608) == {202607: 1, 202608: 2}


@pytest.mark.parametrize("next_job", ["compaction", "load"])
def test_interrupted_compaction_preserves_current_rows(
    spark, warehouse, monkeypatch, next_job
):
    warehouse.import_versions(make_df(spark, TWO_VERSIONS_PER_MONTH))
    current_rows = collect_sorted_tuples(warehouse.current())
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(PartitionedTable, "_apply", stop_with_august_gone)
        compact(warehouse, 202607, 202609)
    assert collect_sorted_tuples(warehouse.current()) == current_rows
    if next_job == "load":
        warehouse.append(make_df(spark, [history_row("new")]))
    compact(warehouse, 202607, 202609)
    assert (
        collect_sorted_tuples(spark.table(warehouse.name).filter("neo_id != 'new'"))
        == current_rows
    )
    assert spark.table(warehouse.name).count() == len(current_rows) + (
        next_job == "load"
    )


def test_revert_restores_only_keys_whose_current_version_is_from_a_bad_load(
    spark, warehouse
):
    loads = {
        (100, "good"): ["spoilt", "spoilt twice", "corrected", "reloaded"],
        (200, "bad"): ["spoilt", "spoilt twice", "corrected", "brought"],
        (250, "good"): ["reloaded"],
        (300, "worse"): ["spoilt twice"],
        (301, "fixed"): ["corrected"],
    }
    rows = [
        history_row(neo_id, version=version, seq=version, name=name)
        for (version, name), ids in loads.items()
        for neo_id in ids
    ]
    warehouse.import_versions(make_df(spark, rows))
    since, until, revert_time = (
        datetime.fromtimestamp(seconds, timezone.utc) for seconds in (200, 300, 400)
    )
    for _ in range(2):
        revert_loads(warehouse, since, until, revert_time)
    assert warehouse.read().count() == len(rows) + 2
    assert collect_sorted_tuples(warehouse.current(), "neo_id", "name", "_version") == [
        ("brought", "bad", 200),
        ("corrected", "fixed", 301),
        ("reloaded", "good", 250),
        ("spoilt", "good", 400),
        ("spoilt twice", "good", 400),
    ]
    with pytest.raises(ValueError, match="cannot supersede"):
        revert_loads(warehouse, since, until, load_time=until)


def test_merge_upserts_rows_without_rewriting_other_months(spark, tmp_path):
    table = CurrentTable(spark, str(tmp_path))
    table.merge(
        make_df(
            spark,
            [
                history_row("july", JULY),
                history_row("absent"),
                history_row("tie"),
                history_row("newer", version=101),
            ],
        )
    )
    july_files = list_parquet_files(tmp_path / f"{MONTH}=202607")
    incoming_rows = [
        history_row(neo_id, name="incoming") for neo_id in ("tie", "newer", "unseen")
    ]
    assert collect_sorted_tuples(
        table.actions_of(table.merge(make_df(spark, incoming_rows))),
        "neo_id",
        "name",
        "action",
    ) == [
        ("absent", "Rock", "kept"),
        ("july", "Rock", "kept"),
        ("newer", "Rock", "kept"),
        ("tie", "incoming", "replaced"),
        ("unseen", "incoming", "inserted"),
    ]
    assert july_files < list_parquet_files(tmp_path)


def test_daily_partitioning_persists_and_merge_rewrites_only_affected_days(
    spark, tmp_path
):
    CurrentTable(spark, str(tmp_path), layout="day").merge(
        make_df(spark, [history_row(), history_row(on=day(1))])
    )
    unaffected_files = list_parquet_files(tmp_path / f"{DATE}={DAY}")
    reopened = CurrentTable(spark, str(tmp_path))
    reopened.merge(make_df(spark, [history_row(on=day(1), version=200)]))
    assert collect_sorted_tuples(reopened.read(), DATE, "_version") == [
        (DAY, 100),
        (day(1), 200),
    ]
    assert unaffected_files and unaffected_files < list_parquet_files(tmp_path)


def test_interrupted_merge_can_be_retried(spark, tmp_path, monkeypatch):
    table = CurrentTable(spark, str(tmp_path))
    incoming_df = make_df(spark, [history_row("b", version=200)])
    table.merge(make_df(spark, [history_row("a"), history_row("b")]))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(PartitionedTable, "_apply", stop_with_august_gone)
        table.merge(incoming_df)
    table.merge(incoming_df)
    assert collect_sorted_tuples(table.read(), "neo_id", "_version") == [
        ("a", 100),
        ("b", 200),
    ]


def test_refresh_recomputes_only_changed_dates_and_matches_full_rebuild(
    spark, tmp_path
):
    rows = [history_row(on=day(offset), flag=1) for offset in range(3)]
    assert DailySummary(spark, str(tmp_path)).refresh(make_df(spark, rows)) == 1
    rows += [
        history_row(version=200, seq=2),
        history_row("late", day(1), version=50, seq=3),
        history_row(on=day(400), seq=3),
    ]
    summary = DailySummary(spark, str(tmp_path))
    history_df = make_df(spark, rows)
    assert [summary.refresh(history_df), summary.refresh(history_df)] == [2, None]
    assert collect_sorted_tuples(summary.read(), DATE, "refresh_number") == [
        (DAY, 2),
        (day(1), 2),
        (day(2), 1),
        (day(400), 2),
    ]
    assert collect_sorted_tuples(
        summary.read().drop("refresh_number")
    ) == collect_sorted_tuples(summarize_days(history_df))


def test_summary_includes_late_arriving_rows_regardless_of_version_and_seq(
    spark, tmp_path
):
    summary = DailySummary(spark, str(tmp_path))
    rows = [history_row(version=200, seq=9), history_row(on=day(1))]
    summary.refresh(make_df(spark, rows))
    for count, late_row in enumerate(
        [
            history_row("lower in both"),
            history_row("rest of a load", version=200, seq=9),
        ],
        start=2,
    ):
        rows.append(late_row)
        summary.refresh(make_df(spark, rows))
        assert collect_sorted_tuples(
            summary.read(), DATE, "n_approaches", "refresh_number"
        ) == [(DAY, count, count), (day(1), 1, 1)]


@pytest.mark.parametrize("zone", ["Etc/GMT-14", "Etc/GMT+12"])
def test_today_returns_utc_date_in_any_session_time_zone(spark, warehouse, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    adhoc.register_views(session, warehouse.name)
    assert collect_sorted_tuples(adhoc.answer(session, "SELECT today()")) == [
        (now().date(),)
    ]


def test_readers_see_externally_appended_rows(spark, warehouse):
    warehouse.append(make_df(spark, [history_row()]))
    adhoc.register_views(spark, warehouse.name)
    readers = [
        warehouse.read,
        warehouse.current,
        lambda: adhoc.answer(spark, "TABLE current_approaches"),
    ]
    for count, read in enumerate(readers, start=1):
        assert read().count() == count
        write_parquet_file(
            Path(warehouse.path.removeprefix("file:"))
            / f"{MONTH}=202608/{count}.parquet",
            [history_row(str(count))],
        )
        assert read().count() == count + 1


@pytest.mark.parametrize("order", [1, -1], ids=["after", "before"])
def test_load_concurrent_with_file_swap_is_preserved_and_not_marked_compacted(
    spark, warehouse, monkeypatch, order
):
    warehouse.import_versions(make_df(spark, [history_row(), history_row(seq=2)]))
    original_apply = PartitionedTable._apply
    late_file = (
        Path(warehouse.path.removeprefix("file:")) / f"{MONTH}=202608/other.parquet"
    )

    def apply_with_concurrent_load(table, staging):
        for step in [
            lambda: original_apply(table, staging),
            lambda: write_parquet_file(late_file, [history_row(seq=3)]),
        ][::order]:
            step()

    with monkeypatch.context() as patch:
        patch.setattr(PartitionedTable, "_apply", apply_with_concurrent_load)
        compact(warehouse, 202608, 202608)
    assert collect_sorted_tuples(warehouse.current(), "_seq") == [(3,)]
    assert compact(warehouse, 202608, 202608) == {202608: 1}


def test_compaction_and_merge_write_rows_once(spark, warehouse, tmp_path):
    warehouse.import_versions(make_df(spark, TWO_VERSIONS_PER_MONTH))
    old_file_names = {path.name for path in list_parquet_files(warehouse.path)}
    table = CurrentTable(spark, f"{tmp_path}/current")
    table.merge(make_df(spark, [history_row()]))
    for job in (
        lambda: compact(warehouse, 202607, 202609),
        lambda: table.merge(make_df(spark, [history_row("b")])),
    ):
        with executed_plans(spark) as plans:
            job()
        assert sum("InsertIntoHadoopFsRelationCommand" in plan for plan in plans) == 1
    assert {
        path.name for path in list_parquet_files(f"{warehouse.path}_retired")
    } == old_file_names


@pytest.mark.parametrize("order", [(200, 300), (300, 200)])
def test_periods_can_be_reverted_in_any_order(spark, warehouse, order):
    def revert(version, revert_epoch):
        version_time, load_time = (
            datetime.fromtimestamp(seconds, timezone.utc)
            for seconds in (version, revert_epoch)
        )
        return collect_sorted_tuples(
            revert_loads(warehouse, version_time, version_time, load_time).stranded,
            "neo_id",
        )

    rows = [
        history_row(version=version, seq=version, name=name)
        for version, name in [(100, "good"), (200, "bad"), (300, "worse")]
    ]
    warehouse.import_versions(
        make_df(spark, [*rows, history_row("brought", version=200, seq=200)])
    )
    assert {
        version: revert(version, revert_epoch)
        for revert_epoch, version in enumerate(order, 400)
    } == {200: [("brought",)], 300: []}
    assert collect_sorted_tuples(
        warehouse.current().filter("neo_id = 'a'"), "name"
    ) == [("good",)]

    # After compaction, the restored row is the only version left to revert to.
    compact(warehouse, 202608, 202608)
    warehouse.import_versions(
        make_df(spark, [history_row(version=500, seq=500, name="bad again")])
    )
    assert revert(500, 600) == []
    assert collect_sorted_tuples(
        warehouse.current().filter("neo_id = 'a'"), "name"
    ) == [("good",)]


def test_backfill_populates_new_column_and_preserves_all_versions(
    spark, warehouse, tmp_path
):
    def make_neo(neo_id, magnitude, **fields):
        return feed_object(neo_id, absolute_magnitude_h=magnitude, **fields)

    warehouse.import_versions(
        make_df(
            spark,
            [
                history_row(),
                history_row(seq=2),
                history_row("a "),
                history_row(""),
                history_row("b", JULY),
            ],
        )
    )
    view = warehouse.create_current_view()
    july_files = list_parquet_files(f"{warehouse.path}/{MONTH}=202607")
    latest_objects = [
        make_neo("a", 1),
        make_neo("a", 2.5),
        make_neo("a", "3"),
        make_neo("a", 4, km="junk"),
        make_neo("", 5),
    ]
    responses_df = make_df(
        spark,
        [
            response(latest_objects, fetched_at=LATER),
            response([make_neo("a", 6), make_neo("unstored", 7)]),
        ],
    )
    assert [
        backfill_column(warehouse, get_latest_magnitudes(responses_df), "magnitude")
        for _ in range(2)
    ] == [[202608], []]
    assert collect_sorted_tuples(warehouse.read(), "neo_id", "magnitude") == [
        ("", None),
        *[("a", 2.5)] * 2,
        ("a ", None),
        ("b", None),
    ]
    assert (
        july_files < list_parquet_files(warehouse.path)
        and "magnitude" in spark.table(view).columns
    )

    # Without a persistent catalog, the column is recovered and preserved across a load and a compaction.
    spark.sql(f"DROP TABLE {warehouse.name}")
    recreated = Warehouse.create(spark, warehouse.name, str(tmp_path / "warehouse"))
    recreated.append(make_df(spark, [history_row("c", seq=3)]))
    compact(recreated, 202608, 202608)
    assert collect_sorted_tuples(
        recreated.current().filter("neo_id IN ('a', 'c')"), "_seq", "magnitude"
    ) == [(2, 2.5), (3, None)]
