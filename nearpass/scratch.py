"""Helpers for storing intermediate results so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from nearpass.sources.files import Location

_current_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def is_local_session(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where tasks share the driver's filesystem and memory."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not is_local_session(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="nearpass-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory, deleted when the enclosing ``scratch_scope`` (or else the application) ends."""
    if scope := _current_scope.get():
        return scope.new_folder(label).uri
    return (
        Location(spark, get_shared_root(spark))
        .temporary_folder(f"nearpass-{label}")
        .uri
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they do not accumulate in long-running jobs."""
    with Location(spark, get_shared_root(spark)).staging_folder(
        "nearpass-scope"
    ) as scope_dir:
        token = _current_scope.set(scope_dir)
        try:
            yield
        finally:
            _current_scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    Besides truncating lineage, this gives Spark accurate size statistics: a small table is broadcast, and
    a large one uses a shuffle join whose skewed partitions adaptive query execution can split.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, preserving partitioning and ordering."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_root(spark))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
