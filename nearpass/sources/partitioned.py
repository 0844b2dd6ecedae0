"""A Parquet table partitioned by one column, with append, overwrite, rewrite, merge and upsert operations.

Plain Parquet has no transactions, so a table must have only one writer at a time.
"""

import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.types import StructType

from nearpass.operators.versions import get_first_row_per_key
from nearpass.scratch import cached
from nearpass.sources.files import Location
from nearpass.sources.literal import create_literal_df

log = logging.getLogger(__name__)

_REWRITE = "_rewrite"
_PENDING = "_PENDING"
_APPLIED = "_APPLIED"
_SEALED = "_SEALED"

# Up to this many partitions are checked individually, so the cost is independent of the table's partition count.
_MAX_LOOKUPS = 8


class ConcurrentWriteError(RuntimeError):
    """Raised when two jobs try to write to the same table concurrently."""


class PartitionedTable:
    """A Snappy Parquet table at ``path``, partitioned by ``partition_col``, with files sorted by ``sort_by``.

    The partition column is a non-null day, month, year or batch number. For large tables, set ``retired`` to a
    directory for replaced partitions. Rewrites then move directories instead of copying rows, and the table
    owner is responsible for expiring the retired ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_col: str,
        sort_by: Sequence[str] = (),
        retired: str | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.schema = schema
        self.partition = partition_col
        self.sort_by = sort_by
        self.retired = retired and Location(spark, retired)

    def exists(self) -> bool:
        """Return whether the table has any partitions, including those staged by an interrupted rewrite."""
        return bool(self.snapshot_partitions())

    def partitions(self) -> set[str]:
        """Return the existing partition values as strings."""
        prefix = f"{self.partition}="
        return {
            name.removeprefix(prefix)
            for name in self.root.names()
            if name.startswith(prefix)
        }

    def partitions_of(self, df: DataFrame) -> list:
        """Return the sorted distinct partition values in ``df``."""
        return sorted(
            value for (value,) in df.select(self.partition).distinct().collect()
        )

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in any others."""
        if partitions is None:
            paths = [self.root.uri] if self.partitions() else []
        else:
            paths = [
                self._folder(value).uri for value in self._stored_among(partitions)
            ]
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root.uri)
        return reader.parquet(*paths).select(*self.schema.names)

    def snapshot(self, partitions: Collection | None = None) -> DataFrame:
        """Return the result of ``read`` as it will be once any pending rewrites are applied."""
        return self.with_pending_rewrites(self.read(partitions), partitions)

    def snapshot_partitions(self, candidates: Collection | None = None) -> set[str]:
        """Return the partition values visible to ``snapshot``, as strings."""
        tables = (self, *map(self._staged, self._pending_rewrites()))
        return set().union(
            *(
                (
                    table.partitions()
                    if candidates is None
                    else table._stored_among(candidates)
                )
                for table in tables
            )
        )

    def distribute(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to produce few, well-sized files, splitting large partitions across tasks.

        Sorted tables are range-partitioned, so lookups can skip most files.
        """
        if not self.sort_by:
            return df.hint("rebalance", self.partition)
        # Salt with the input partition ID so that even a single skewed key is split.
        return df.repartitionByRange(
            self.partition, *self.sort_by, spark_partition_id()
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files."""
        self.append_as_distributed(self.distribute(df.select(*self.schema.names)))

    def append_as_distributed(self, df: DataFrame) -> None:
        """Append ``df`` without a shuffle. Each task writes one file per table partition in its data."""
        self._write(df.select(*self.schema.names), "append")

    def overwrite(self, df: DataFrame, partitions_to_truncate: Collection = ()) -> None:
        """Overwrite the partitions present in ``df`` and truncate ``partitions_to_truncate``.

        Rerunning an interrupted call repairs the table. Use ``rewrite`` if ``df`` reads from this table.
        """
        self._write(self.distribute(df.select(*self.schema.names)), "overwrite")
        self.empty(partitions_to_truncate)

    def empty(self, partitions: Collection) -> None:
        """Truncate the given partitions."""
        for value in self._stored_among(partitions):
            empty_df = create_literal_df(self.spark, [], self.schema).drop(
                self.partition
            )
            empty_df.write.mode("overwrite").parquet(self._folder(value).uri)

    def overwrite_partition(self, value: object, df: DataFrame) -> None:
        """Overwrite partition ``value`` with ``df``, which does not include the partition column."""
        data_cols = [name for name in self.schema.names if name != self.partition]
        self._write(
            df.select(*data_cols)
            .hint("rebalance")
            .withColumn(self.partition, lit(value)),
            "overwrite",
        )

    def rewrite(
        self,
        df: DataFrame,
        expected_file_counts: Mapping[str, int] | None = None,
        seal: bool = False,
        distributed: bool = False,
    ) -> None:
        """Replace partitions with data derived from them, without risk of data loss.

        An old directory must be removed before its replacement can be moved in, so the new data is staged
        first, where ``finish_rewrites`` can recover it after an interruption. The swap is aborted if a partition
        no longer matches ``expected_file_counts``, captured at read time. ``seal`` is applied during staging, so
        it never covers another writer's files. Set ``distributed`` to skip the shuffle for pre-partitioned data.
        """
        with self.root.staging_folder(_REWRITE) as staging_dir:
            staged_table = self._staged(staging_dir)
            append = (
                staged_table.append_as_distributed
                if distributed
                else staged_table.append
            )
            append(df)
            for value, n_files in staged_table.file_counts(
                staged_table.partitions() if seal else ()
            ).items():
                staged_table.seal(value, n_files)
            files_by_partition = (
                {
                    value: self._folder(value).names()
                    for value in staged_table.partitions()
                }
                if self.retired
                else {}
            )
            has_conflict = (
                expected_file_counts is not None
                and not self.file_counts(staged_table.partitions()).items()
                <= expected_file_counts.items()
            )
            if not has_conflict:
                (staging_dir / _PENDING).make_marker()
                self._apply(staging_dir)
                self._bring_back_latecomers(staging_dir, files_by_partition)
        if has_conflict:
            raise ConcurrentWriteError(
                f"another job wrote to {self.root.uri} meanwhile; nothing was replaced"
            )

    def finish_rewrites(self) -> bool:
        """Complete interrupted rewrites and return whether there were any. Writers call this first."""
        pending_dirs = self._pending_rewrites()
        for staging_dir in pending_dirs:
            self._apply(staging_dir)
            log.warning(
                "finished a stopped rewrite of %s; %s is no longer needed",
                self.root.uri,
                staging_dir.uri,
            )
        return bool(pending_dirs)

    def with_pending_rewrites(
        self, df: DataFrame, partitions: Collection | None = None
    ) -> DataFrame:
        """Replace partitions in ``df``, read from this table, with those staged by pending rewrites."""
        for staged_table in map(self._staged, self._pending_rewrites()):
            is_replaced = (
                col(self.partition).cast("string").isin(staged_table.partitions())
            )
            df = df.filter(~is_replaced).unionByName(staged_table.read(partitions))
        return df

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        touched: Collection | None = None,
    ) -> None:
        """Replace the partitions present in ``df`` with ``merge_fn(existing_df, df)``.

        No other partition is read or written. Pass the affected partitions as ``touched`` to avoid an extra scan.
        """
        self.finish_rewrites()
        existing_partitions = self.partitions()
        if existing_partitions and touched is None:
            with cached(df):
                self.merge(df, merge_fn, self.partitions_of(df))
        elif overlap := existing_partitions.intersection(map(str, touched or ())):
            self.rewrite(merge_fn(self.read(overlap), df))
        else:
            self.overwrite(merge_fn(create_literal_df(self.spark, [], self.schema), df))

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], touched: Collection | None = None
    ) -> None:
        """Upsert one row per key from ``df``, replacing existing rows with the same key.

        The key must determine the partition. The operation is idempotent, so it is safe to retry.
        """

        def deduplicate(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            combined_df = incoming_df.withColumn("_stored", lit(False)).unionByName(
                existing_df.withColumn("_stored", lit(True))
            )
            return get_first_row_per_key(combined_df, key_cols, ["_stored"])

        self.merge(df.select(*self.schema.names), deduplicate, touched)

    def file_counts(self, partitions: Iterable) -> dict[str, int]:
        """Return the file count of each given partition that exists. Every append increases the count."""
        return {
            value: self._folder(value).count_files()
            for value in self._stored_among(partitions)
        }

    def count_data_files(self, value: object) -> int:
        """Count the Parquet files in a partition."""
        return sum(name.endswith(".parquet") for name in self._folder(value).names())

    def size(self, value: object) -> int:
        """Return the size of a partition in bytes."""
        return self._folder(value).size()

    def seal(self, value: object, n_files: int) -> None:
        """Mark a partition as sealed at ``n_files`` files. Any later write, by any writer, invalidates the marker."""
        # The count in the marker name includes the marker. An append changes the count; an overwrite deletes the marker.
        (self._folder(value) / f"{_SEALED}_{n_files + 1}").make_marker()

    def is_sealed(self, value: object) -> bool:
        """Return whether a partition was sealed and has not changed since."""
        partition_dir = self._folder(value)
        return (
            partition_dir.exists()
            and (partition_dir / f"{_SEALED}_{partition_dir.count_files()}").exists()
        )

    def _stored_among(self, partitions: Iterable) -> list[str]:
        requested = set(map(str, partitions))
        if len(requested) > _MAX_LOOKUPS:
            return sorted(requested & self.partitions())
        return sorted(value for value in requested if self._folder(value).exists())

    def _folder(self, value: object) -> Location:
        return self.root / f"{self.partition}={value}"

    def _write(self, df: DataFrame, mode: str) -> None:
        (
            df.sortWithinPartitions(self.partition, *self.sort_by)
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(
                self.root.uri,
                mode=mode,
                partitionBy=self.partition,
                compression="snappy",
            )
        )

    def _staged(self, staging_dir: Location) -> "PartitionedTable":
        return PartitionedTable(
            self.spark,
            f"{staging_dir.uri}/rows",
            self.schema,
            self.partition,
            self.sort_by,
        )

    def _pending_rewrites(self) -> list[Location]:
        staging_dirs = (
            self.root / name for name in self.root.names() if name.startswith(_REWRITE)
        )
        return [
            staging_dir
            for staging_dir in staging_dirs
            if (staging_dir / _PENDING).exists()
        ]

    def _apply(self, staging_dir: Location) -> None:
        staged_table = self._staged(staging_dir)
        if self.retired:
            self._switch_to(staged_table, self._retired_by(staging_dir))
        else:
            self._write(staged_table.read(), "overwrite")
        (staging_dir / _PENDING).move_to(staging_dir / _APPLIED)

    def _retired_by(self, staging_dir: Location) -> Location:
        return self.retired / staging_dir.name.removeprefix("_")

    def _bring_back_latecomers(
        self, staging_dir: Location, files_by_partition: Mapping[str, Collection[str]]
    ) -> None:
        """Restore files that arrived after the last listing and were retired without being read by the rewrite."""
        for value, known_files in files_by_partition.items():
            live_dir = self._folder(value)
            retired_dir = self._retired_by(staging_dir) / live_dir.name
            for name in set(retired_dir.names()).difference(known_files):
                (retired_dir / name).move_to(live_dir / name)

    def _switch_to(self, staged_table: "PartitionedTable", retired: Location) -> None:
        for value in sorted(staged_table.partitions()):
            live_dir = self._folder(value)
            if live_dir.exists():
                live_dir.move_to(retired / live_dir.name)
            staged_table._folder(value).move_to(live_dir)
        log.info(
            "the files that %s no longer needs are kept in %s",
            self.root.uri,
            retired.uri,
        )
