"""Streaming jobs must match the batch result regardless of arrival order, micro-batch boundaries and restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from nearpass.queries import dataset, streams
from nearpass.queries.dataset import HISTORY, RAW, RESPONSES, RUN_LOG, SCHEDULED_DAYS
from nearpass.schemas import HISTORY_SCHEMA, STAMPED_COLUMNS
from nearpass.scratch import materialize, get_shared_root
from nearpass.sources.partitioned import PartitionedTable
from nearpass.sources.responses import land_responses
from nearpass.streaming import feed_load, state
from nearpass.streaming.feed_health import FeedHealthStream
from nearpass.streaming.feed_load import FeedLoadStream
from nearpass.streaming.gated_load import GatedLoadStream
from nearpass.streaming.versions import (
    CurrentStateStream,
    DailyVerificationStream,
    HazardAlertStream,
    LatestVersionTable,
)
from tests.compare import assert_matches_sql, executed_plans, get_physical_plan
from tests.rows import (
    DAY,
    NOON,
    list_parquet_files,
    day,
    make_df,
    feed_object,
    raw,
    response,
    history_row,
    collect_sorted_tuples,
    write_parquet_file,
)

NUM_BATCHES = 3


def count_stored_rows(directory):
    return sum(
        pq.read_metadata(path).num_rows for path in list_parquet_files(directory)
    )


@pytest.fixture
def run_roughly(awkward_tables, tmp_path):
    """Return a runner that feeds tables to a job in batches, crashing it between the second batch's write and commit."""

    def write_batch(table, batch_index, sort_by):
        rows = pq.read_table(dataset.path(awkward_tables, table))
        rows = rows.sort_by(sort_by) if sort_by else rows
        (tmp_path / table).mkdir(exist_ok=True)
        start, end = (
            len(rows) * boundary // NUM_BATCHES
            for boundary in (batch_index, batch_index + 1)
        )
        pq.write_table(rows[start:end], tmp_path / table / f"{batch_index}.parquet")

    def run_with_crash(job):
        original_process = job.process

        def process_and_crash(batch, batch_id):
            original_process(batch, batch_id)
            raise RuntimeError("crashed on purpose")

        job.process = process_and_crash
        with pytest.raises(StreamingQueryException, match="crashed on purpose"):
            job.run()

    def run(job_factory, tables, sort_by=None):
        directories = [str(tmp_path / name) for name in (*tables, "state")]
        for batch_index in range(NUM_BATCHES):
            for table in tables:
                write_batch(table, batch_index, sort_by)
            if batch_index == 1:
                run_with_crash(job_factory(*directories))
            else:
                job_factory(*directories).run()
        return job_factory(*directories)

    return run


def test_feed_load(warehouse, run_roughly, awkward_tables):
    run_roughly(
        lambda landing_dir, state_dir: FeedLoadStream(
            landing_dir, warehouse, state_dir
        ),
        [RESPONSES],
    )
    current = warehouse.current().selectExpr(*STAMPED_COLUMNS, "_seq AS response_id")
    assert assert_matches_sql(
        current, streams.STREAM_FEED_TO_WAREHOUSE_SQL, awkward_tables
    )


def test_feed_health(spark, run_roughly, awkward_tables):
    job = run_roughly(
        lambda *directories: FeedHealthStream(spark, *directories), [RESPONSES]
    )
    assert assert_matches_sql(
        job.hours(), streams.STREAM_FEED_HEALTH_SQL, awkward_tables
    )


def test_gated_load(spark, run_roughly, awkward_tables):
    job = run_roughly(
        lambda *directories: GatedLoadStream(spark, *directories), [RAW, RUN_LOG]
    )
    assert assert_matches_sql(
        job.approaches(), streams.STREAM_GATED_LOAD_SQL, awkward_tables
    )


def test_current_state(spark, run_roughly, awkward_tables):
    job = run_roughly(
        lambda *directories: CurrentStateStream(spark, *directories), [HISTORY]
    )
    assert assert_matches_sql(
        job.current(), streams.STREAM_CURRENT_STATE_SQL, awkward_tables
    )


def test_daily_verification(spark, run_roughly, awkward_tables):
    job = run_roughly(
        lambda *directories: DailyVerificationStream(spark, *directories), [HISTORY]
    )
    assert assert_matches_sql(
        job.verdicts(SCHEDULED_DAYS),
        streams.STREAM_DAILY_VERIFICATION_SQL,
        awkward_tables,
    )


def test_hazard_alerts(spark, run_roughly, awkward_tables):
    job = run_roughly(
        lambda *directories: HazardAlertStream(spark, *directories),
        [HISTORY],
        sort_by="_seq",
    )
    assert assert_matches_sql(
        job.alerts(), streams.STREAM_HAZARD_ALERTS_SQL, awkward_tables
    )


@pytest.mark.parametrize(
    "limit", [feed_load.MAX_BROADCAST_FAULTS, 0], ids=["broadcast", "shuffled"]
)
def test_invalid_response_is_fully_quarantined_and_its_day_reported(
    warehouse, tmp_path, caplog, monkeypatch, limit
):
    monkeypatch.setattr(feed_load, "MAX_BROADCAST_FAULTS", limit)
    invalid_response = response([feed_object("b", day(1)), {"id": "c"}, "junk"], day(1))
    write_parquet_file(
        tmp_path / "landing/1.parquet",
        [response([feed_object()]), invalid_response, invalid_response],
    )
    job = FeedLoadStream(str(tmp_path / "landing"), warehouse, str(tmp_path / "state"))
    job.run()
    files = list_parquet_files(warehouse.path)
    job.run()
    assert list_parquet_files(warehouse.path) == files
    assert collect_sorted_tuples(warehouse.read(), "neo_id") == [("a",)]
    assert collect_sorted_tuples(job.quarantined(), "body", "reason") == [
        (invalid_response["body"], "missing_name")
    ]
    assert f"holds 0 current rows for {day(1)}" in caplog.text
    assert job.short_days() == [day(1)]


def test_running_stream_picks_up_files_in_initially_empty_landing_dir(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    warehouse.reserve_load_numbers()
    query = FeedLoadStream(str(landing_dir), warehouse, str(tmp_path / "state")).start(
        "100 milliseconds"
    )
    try:
        land_responses(
            make_df(spark, [response([feed_object()], response_id=500)]),
            str(landing_dir),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(warehouse.read(), "neo_id", "_seq") == [("a", 500)]
    assert warehouse.reserve_load_numbers() == range(501, 502)


def test_rows_are_buffered_across_restarts_until_extract_succeeds(
    spark, raw_layer, run_log, tmp_path
):
    def restart_and_collect():
        job = GatedLoadStream(
            spark, raw_layer.path, run_log.path, str(tmp_path / "state")
        )
        job.run()
        return collect_sorted_tuples(job.approaches(), "neo_id"), job.held_days()

    raw_layer.replace_days(make_df(spark, [raw("a"), raw("b", day(1))]))
    run_log.record("extract", {DAY: True, day(1): False}, NOON)
    assert restart_and_collect() == ([("a",)], [day(1)])
    run_log.record("extract", {DAY: False, day(1): True}, NOON)
    assert restart_and_collect() == ([("a",), ("b",)], [])
    assert count_stored_rows(tmp_path / "state/held") == 0


def test_running_stream_picks_up_appends_to_initially_empty_warehouse(
    spark, warehouse, tmp_path
):
    job = HazardAlertStream(spark, warehouse.path, str(tmp_path / "state"))
    query = job.start("100 milliseconds")
    try:
        for seq, (version, flag) in enumerate([(200, 1), (100, 0), (200, 0)], start=1):
            warehouse.append(
                make_df(spark, [history_row(version=version, seq=seq, flag=flag)])
            )
            query.processAllAvailable()
    finally:
        query.stop()
    job.run()
    assert collect_sorted_tuples(job.alerts(), "_seq", "alert") == [
        (1, "raised"),
        (3, "cleared"),
    ]


def test_small_batches_do_not_rewrite_month_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state, "MAX_SMALL_FILES", 2)
    job = CurrentStateStream(spark, "unused", str(tmp_path))
    job.process(
        make_df(
            spark, [history_row(str(n), miss_distance_km=n / 7) for n in range(20_000)]
        ),
        0,
    )
    initial_files = list_parquet_files(tmp_path)
    for seq in range(2, 7):
        job.process(make_df(spark, [history_row("0", seq=seq)]), seq)
        assert (
            initial_files < list_parquet_files(tmp_path)
            and count_stored_rows(tmp_path) <= 20_002
        )
    assert collect_sorted_tuples(job.current().groupBy("_seq").count()) == [
        (1, 19_999),
        (6, 1),
    ]


def test_state_stays_bounded_over_many_batches_on_the_same_keys(spark, tmp_path):
    state_table = LatestVersionTable(spark, str(tmp_path / "state"), HISTORY_SCHEMA)
    for seq in range(20):
        state_table.add(
            make_df(spark, [history_row(str(n), seq=seq) for n in range(10)])
        )
        assert len(list_parquet_files(tmp_path)) <= 1 + state.MAX_SMALL_FILES
    assert collect_sorted_tuples(state_table.read(), "_seq") == [(19,)] * 10


def test_state_recovers_from_interrupted_compaction(spark, tmp_path, monkeypatch):
    def clear_partition_and_interrupt(table, staging):
        table.empty([202608])
        raise KeyboardInterrupt

    monkeypatch.setattr(state, "MAX_SMALL_FILES", 0)
    state_table = LatestVersionTable(spark, str(tmp_path / "state"), HISTORY_SCHEMA)
    batch = make_df(spark, [history_row(seq=2)])
    state_table.add(make_df(spark, [history_row(), history_row("b")]))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(PartitionedTable, "_apply", clear_partition_and_interrupt)
        state_table.add(batch)
    for _ in range(2):
        assert collect_sorted_tuples(state_table.read([DAY]), "neo_id", "_seq") == [
            ("a", 2),
            ("b", 1),
        ]
        state_table.add(batch)
    assert "Exchange" not in get_physical_plan(state_table.read())


def test_day_is_not_recounted_after_passing_row_count_check(spark, warehouse, tmp_path):
    job = FeedLoadStream("unused", warehouse, str(tmp_path / "state"), min_rows=2)
    for batch_id, is_counted in enumerate([True, True, False]):
        with executed_plans(spark) as plans:
            job.process(
                make_df(spark, [response([feed_object(str(batch_id))])]), batch_id
            )
        assert any("n_current" in plan for plan in plans) == is_counted


def test_batch_cleans_up_scratch_files(spark, tmp_path):
    write_parquet_file(tmp_path / "versions/1.parquet", [history_row()])
    job = CurrentStateStream(spark, str(tmp_path / "versions"), str(tmp_path / "state"))
    counts = []
    job.process = lambda batch, batch_id: counts.append(materialize(batch).count())
    initial_files = list_parquet_files(get_shared_root(spark))
    job.run()
    assert counts == [1] and list_parquet_files(get_shared_root(spark)) == initial_files
