"""Results must not change when shuffle output is lost mid-job and has to be recomputed."""

import threading
from contextlib import contextmanager

import pytest

from nearpass.operators import ordered
from tests.compare import QUERIES, REFERENCE_SQL, assert_matches_sql

# Use more tasks than cores so that some read a stage's original output and others read the recomputed output.
_SETTINGS = {
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def losing_shuffle_output(spark):
    """Simulate losing every executor by dropping all shuffle output once per partially completed stage observed."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    disrupted_stages = set()

    def inject_shuffle_loss():
        status_tracker = sc.statusTracker()
        map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
        while not stop_event.wait(0.02):
            for stage in filter(
                None,
                map(
                    status_tracker.getStageInfo,
                    set(status_tracker.getActiveStageIds()) - disrupted_stages,
                ),
            ):
                if 0 < stage.numCompletedTasks < stage.numTasks - sc.defaultParallelism:
                    disrupted_stages.add(stage.stageId)
                    map_output_tracker.removeOutputsOnExecutor(
                        sc.getConf().get("spark.executor.id")
                    )

    original_conf = {name: spark.conf.get(name) for name in _SETTINGS}
    for name, value in _SETTINGS.items():
        spark.conf.set(name, value)
    fault_injector = threading.Thread(target=inject_shuffle_loss)
    fault_injector.start()
    try:
        yield disrupted_stages
    finally:
        stop_event.set()
        fault_injector.join()
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@pytest.mark.parametrize(
    "name", ["closest_hazardous", "load_effect_audit", "compact_history"]
)
def test_shuffle_output_loss_does_not_change_results(
    spark, awkward_tables, monkeypatch, name
):
    monkeypatch.setattr(ordered, "MIN_ROWS_TO_SPLIT", 1)
    with losing_shuffle_output(spark) as disrupted_stages:
        assert (
            assert_matches_sql(
                QUERIES[name](spark, awkward_tables),
                REFERENCE_SQL[name],
                awkward_tables,
            )
            > 0
        )
    if not disrupted_stages:
        pytest.skip("every stage ended too quickly to be disturbed")
