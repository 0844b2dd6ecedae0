"""End-to-end CLI tests, from the landing zone to reports."""

import os
import shlex
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from nearpass.cli.main import build_parser, execute
from nearpass.plans.current_table import CurrentTable
from nearpass.plans.daily_summary import DailySummary
from nearpass.sources.feed_service import HttpFeed
from nearpass.streaming.versions import CurrentStateStream
from tests.rows import (
    DAY,
    response_body,
    day,
    make_df,
    feed_object,
    raw,
    response,
    history_row,
    collect_sorted_tuples,
    write_parquet_file,
)


@pytest.fixture
def nearpass(spark, tmp_path, table_name):
    """Return a CLI runner that expands ``@name`` to ``--name <tmp_path>/name``."""

    def run_command(command):
        arguments = []
        for token in shlex.split(
            command.replace("@warehouse", f"--table {table_name} @warehouse")
        ):
            arguments += (
                [f"--{token[1:]}", str(tmp_path / token[1:])]
                if token.startswith("@")
                else [token]
            )
        return execute(spark, build_parser().parse_args(arguments))

    return run_command


@pytest.fixture
def landed(tmp_path):
    hazardous_object = feed_object(
        "a", km=7, name="Near", is_potentially_hazardous_asteroid=True
    )
    write_parquet_file(
        tmp_path / "landing/1.parquet",
        [response([hazardous_object, feed_object("b")]), response(["junk"], day(1))],
    )


@pytest.mark.parametrize(
    "line",
    ["load --raw somewhere", "load --table a.b", "load-database --table t", "extract"],
)
def test_rejects_missing_required_options(line, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(line.split())
    assert "required" in capsys.readouterr().err


def test_report_fails_on_missing_table(spark, nearpass, table_name):
    with pytest.raises(FileNotFoundError, match=table_name):
        nearpass("snapshot @warehouse")
    assert nearpass("create-table @warehouse") == 0
    # Without a persistent catalog, an application finds only the table directory.
    spark.sql(f"DROP TABLE {table_name}")
    assert nearpass("snapshot @warehouse") == 0


def test_extract_in_ascii_locale_does_not_corrupt_names(tmp_path):
    write_parquet_file(
        tmp_path / "landing/1.parquet", [response([feed_object(name="Ž")])]
    )
    command = (
        f"-m nearpass extract --landing landing --raw raw --start {DAY} --end {DAY}"
    )
    environment = os.environ | {
        "LC_ALL": "C",
        "PYTHONPATH": str(Path(__file__).parents[1]),
    }
    result = subprocess.run(
        [sys.executable, *command.split()],
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        timeout=300,
        check=False,
    )
    if result.returncode == 0:
        # Since Java 18, the default charset no longer depends on the locale.
        assert pq.read_table(tmp_path / "raw")["name"].to_pylist() == ["Ž"]
    else:
        assert b"in a UTF-8 locale" in result.stderr and not (tmp_path / "raw").exists()


def test_pipeline_stages_run_individually(spark, nearpass, landed, tmp_path, capsys):
    one_day_args = f"--start {DAY} --end {DAY}"
    two_day_args = f"--start {DAY} --end {day(1)}"
    assert nearpass("create-table @warehouse") == 0
    assert nearpass(f"extract @landing @raw @run-log {two_day_args}") == 1
    assert nearpass(f"verify @warehouse {one_day_args}") == 1
    assert nearpass(f"catch-up @run-log @raw @warehouse {two_day_args}") == 1
    assert nearpass(f"gated-load @run-log @raw @warehouse {one_day_args}") == 0
    assert nearpass("load @raw @warehouse --load-time 2026-09-01T05:00") == 0
    assert nearpass(f"verify @warehouse {one_day_args} --min-rows 2") == 0
    assert nearpass("compact @warehouse --first-month 202608 --last-month 202608") == 0
    assert (
        nearpass("sql 'SELECT neo_id FROM approach_versions' @warehouse @output") == 0
    )
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "output"))) == [
        ("a",),
        ("b",),
    ]
    assert nearpass(f"closest @warehouse {one_day_args}") == 0
    report = capsys.readouterr().out
    assert "Near" in report and "Rock" not in report


def test_fetch_daily_run_and_replay(nearpass, monkeypatch, capsys):
    def stub_feed(name):
        body = response_body([feed_object(name=name)])

        def make_feed(**settings):
            # The URL and API key are dummy values.
            return HttpFeed(
                "https://feed.example",
                "made-up",
                send=lambda url, timeout: (200, body),
                **settings,
            )

        monkeypatch.setattr(HttpFeed, "from_environment", make_feed)

    date_args = f"--start {DAY} --end {DAY}"
    for name, job in [("First", "daily @run-log"), ("Corrected", "replay")]:
        stub_feed(name)
        assert nearpass(f"fetch @landing {date_args}") == 0
        assert nearpass(f"{job} @landing @raw @warehouse {date_args}") == 0
        assert nearpass(f"snapshot @warehouse --day {DAY}") == 0
        assert name in capsys.readouterr().out


def test_export_and_import_tree_round_trip(spark, nearpass, raw_layer):
    raw_layer.replace_days(make_df(spark, [raw("exported")]))
    assert nearpass("export-tree @raw @tree") == 0
    raw_layer.replace_days(make_df(spark, [raw("replaced")]))
    assert nearpass(f"import-tree @tree @raw --start {DAY} --end {DAY} --strict") == 0
    assert collect_sorted_tuples(raw_layer.read(), "neo_id") == [("exported",)]


def test_imports_json_files_and_checks_each_layer(nearpass, tmp_path, capsys):
    (tmp_path / "files").mkdir()
    (tmp_path / f"files/{DAY}.json").write_text(
        response_body([feed_object(km=0), feed_object("b", "2026-8-20")])
    )
    date_args = f"--start {DAY} --end {DAY}"
    assert nearpass("create-table @warehouse") == 0
    assert nearpass("import-json @files @landing") == 0
    assert nearpass(f"extract @landing @raw {date_args}") == 0
    expected_outputs = {
        "check-feed fetches @landing": "ok",
        f"check-raw dates @raw {date_args}": "no_leading_zeros",
        f"reconcile @raw @warehouse {date_args}": "not_loaded",
        f"audit-runs @run-log @raw @warehouse {date_args}": "raw_rows_without_extract",
        f"daily @landing @run-log @raw @warehouse {date_args}": "",
        f"status @run-log {date_args}": "success",
        "check-warehouse implausible @warehouse": "unknown_distance",
        f"gaps @raw @warehouse --end {day(1)}": str(day(1)),
        f"report rollup @warehouse {date_args}": "earth",
    }
    for command, expected_output in expected_outputs.items():
        assert nearpass(command) == 0
        assert expected_output in capsys.readouterr().out, command


def test_detects_and_reverts_bad_load(spark, nearpass, raw_layer, tmp_path, capsys):
    for flag, load_time in [(0, "2026-09-01T05:00"), (1, "2026-09-02T05:00")]:
        raw_layer.replace_days(make_df(spark, [raw(is_potentially_hazardous=flag)]))
        assert (
            nearpass(f"load @raw @warehouse --changes-only --load-time {load_time}")
            == 0
        )
        assert (
            nearpass(
                f"merge-current @raw @current --layout day --load-time {load_time}"
            )
            == 0
        )
    assert collect_sorted_tuples(
        CurrentTable(spark, str(tmp_path / "current")).read(),
        "is_potentially_hazardous",
    ) == [(1,)]
    for report, expected_output in [("hazard-changes", "raised"), ("as-of", "true")]:
        assert nearpass(f"{report} @warehouse --moment 2026-09-02") == 0
        assert expected_output in capsys.readouterr().out
    assert (
        nearpass(
            "revert @warehouse --since 2026-09-02 --until 2026-09-03 --load-time 2026-09-04"
        )
        == 0
    )
    assert nearpass("refresh-summary @warehouse @summary") == 0
    assert collect_sorted_tuples(
        DailySummary(spark, str(tmp_path / "summary")).read(),
        "n_approaches",
        "n_hazardous",
    ) == [(1, 0)]


def test_trains_models_and_scores_new_data(nearpass, tmp_path, capsys):
    train_rows = [
        history_row(str(n), flag=int(n > 5), diameter_max_km=n / 40)
        for n in range(1, 10)
    ]
    write_parquet_file(
        tmp_path / "versions/1.parquet", [*train_rows, history_row("later", day(1))]
    )
    next_day_args = f"--start {day(1)} --end {day(1)}"
    assert nearpass("create-table @warehouse @versions") == 0
    for model in ("clusters", "hazard"):
        assert (
            nearpass(
                f"train {model} @warehouse --model {tmp_path / model} --start {DAY} --end {DAY}"
            )
            == 0
        )
        assert (
            nearpass(
                f"score {model} @warehouse --model {tmp_path / model} {next_day_args}"
            )
            == 0
        )
        assert "later" in capsys.readouterr().out
    assert nearpass(f"forecast @warehouse {next_day_args}") == 0
    assert "9.0" in capsys.readouterr().out


def test_downstream_streams_consume_feed_stream_output(
    spark, nearpass, landed, tmp_path, table_name, capsys
):
    versions_path = tmp_path / "warehouse" / table_name.replace(".", "/")
    state_path = tmp_path / "current"
    assert nearpass("stream-feed @landing @warehouse @state --files-per-batch 1") == 1
    write_parquet_file(
        tmp_path / "landing/2.parquet",
        [response([feed_object("c", day(1))], day(1), attempt=2)],
    )
    assert nearpass("stream-feed @landing @warehouse @state --files-per-batch 1") == 0
    assert (
        nearpass(f"stream-current --versions {versions_path} --state {state_path}") == 0
    )
    assert collect_sorted_tuples(
        CurrentStateStream(spark, str(versions_path), str(state_path)).current(),
        "neo_id",
    ) == [("a",), ("b",), ("c",)]
    expected_day_args = f"--start {day(5)} --end {day(5)}"
    assert (
        nearpass(
            f"stream-counts --versions {versions_path} --state {tmp_path / 'counts'} {expected_day_args}"
        )
        == 0
    )
    assert f"|{day(5)}|0|0|false|" in capsys.readouterr().out.replace(" ", "")


def test_runs_predefined_query_by_name(nearpass, small_tables, capsys):
    assert nearpass(f"query verify_daily_counts --data {small_tables}") == 0
    assert "n_current" in capsys.readouterr().out
    with pytest.raises(ValueError, match="closest_hazardous"):
        nearpass(f"query nonsense --data {small_tables}")


def test_backfilled_column_can_be_queried(spark, nearpass, tmp_path):
    write_parquet_file(tmp_path / "versions/1.parquet", [history_row()])
    write_parquet_file(
        tmp_path / "landing/1.parquet",
        [response([feed_object(absolute_magnitude_h=21.5)])],
    )
    assert (
        nearpass("create-table @warehouse @versions")
        == nearpass("backfill-magnitude @landing @warehouse")
        == 0
    )
    assert (
        nearpass("sql 'SELECT magnitude FROM current_approaches' @warehouse @output")
        == 0
    )
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/output")) == [(21.5,)]
