"""Shared components for streaming jobs: file sources and idempotent micro-batch processing.

These jobs accept arbitrarily late data, so a watermark could never evict their state. State is
stored in Parquet tables next to the checkpoint instead of in executor memory. After a restart, Spark
replays the last batch with the same batch ID, so every job's writes are idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from nearpass.schemas import build_schema
from nearpass.scratch import scratch_scope
from nearpass.sources.files import Location
from nearpass.sources.partitioned import PartitionedTable

# By default, Spark skips files that are more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"


class BatchLog:
    """A table partitioned by micro-batch ID. A replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._table = PartitionedTable(
            spark, path, build_schema(schema, batch_id=LongType()), "batch_id"
        )

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Overwrite the batch's partition and return its rows, read back from storage."""
        self._table.overwrite_partition(batch_id, df)
        return self._table.read([batch_id]).drop("batch_id")

    def read(self) -> DataFrame:
        """Return the rows of all batches."""
        return self._table.read().drop("batch_id")


class LastBatchMarker:
    """Tracks the last batch to complete a step, using a single marker file named after the batch ID."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)

    def is_at(self, batch_id: int) -> bool:
        """Return whether this batch completed the step in a previous attempt."""
        return (self._folder / str(batch_id)).exists()

    def advance_to(self, batch_id: int) -> None:
        """Record that a new batch completed the step."""
        if existing_markers := self._folder.names():
            (self._folder / existing_markers[0]).move_to(self._folder / str(batch_id))
        else:
            (self._folder / str(batch_id)).make_marker()


class DayMarkers:
    """An append-only set of days, with one marker file each. It grows with the number of days, not of batches."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)

    def add(self, batch_id: int, days: Iterable[date]) -> dict[date, int]:
        """Record any new ``days`` under this batch ID and return the updated mapping, as ``read`` would."""
        batch_id_by_day = self.read()
        for day in set(days) - batch_id_by_day.keys():
            (self._folder / f"{day}_{batch_id}").make_marker()
            batch_id_by_day[day] = batch_id
        return batch_id_by_day

    def read(self) -> dict[date, int]:
        """Return a mapping from each day to the ID of the batch that first added it."""
        markers = (name.split("_") for name in self._folder.names())
        return {date.fromisoformat(day): int(batch_id) for day, batch_id in markers}


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under ``folder``."""

    def __init__(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.files_per_batch = files_per_batch

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Implementations must be idempotent."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``; without one, stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.source()
            .writeStream.foreachBatch(self._process_in_scope)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def run(self, interval: str | None = None) -> None:
        """Start the job, resuming from its checkpoint, and block until it terminates."""
        self.start(interval).awaitTermination()

    def read_files(self, path: str, schema: StructType, **options: str) -> DataFrame:
        """Read a directory of Parquet files, or a single Parquet file, as a stream."""
        reader = self.spark.readStream.schema(schema).options(
            maxFileAge=_MAX_FILE_AGE, **options
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if Location(self.spark, path).is_file():
            # The file source accepts only a directory or a glob pattern.
            parent, slash, name = path.rpartition("/")
            path = f"{parent}{slash}{{{name}}}"
        return reader.parquet(path)

    def _process_in_scope(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.process(batch_df, batch_id)
