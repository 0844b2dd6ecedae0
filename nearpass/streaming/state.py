"""Streaming job state: one row per key, with an update cost that scales with batch size rather than table size."""

from collections.abc import Collection, Sequence
from itertools import filterfalse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from nearpass.operators.versions import get_first_row_per_key
from nearpass.scratch import cached
from nearpass.sources.partitioned import PartitionedTable

MAX_SMALL_FILES = 6

_FULL_FILE_BYTES = 32 << 20
_SHARE_WORTH_A_REWRITE = 0.25


class DeduplicatedTable:
    """A merge-on-read table that keeps the first row per ``key`` by ``order``. The key must determine ``partition``.

    Each batch is deduplicated and appended to a delta table (``_recent``), which reads merge with the base table
    (``_settled``). Small delta files are compacted together. A base partition is rewritten only once its deltas
    reach a significant fraction of its size. Adding the same rows again, e.g. after a restart, is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: str,
        key: Sequence[str],
        order: Sequence[Column | str],
    ):
        self._settled = PartitionedTable(spark, path, schema, partition, key)
        self._recent = PartitionedTable(spark, f"{path}_recent", schema, partition, key)
        self._key, self._order = [partition, *key], order

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Return deduplicated rows from ``partitions`` (default: all). Only partitions with deltas are shuffled."""
        updated_partitions = set(
            filterfalse(
                self._recent.is_sealed, self._recent.snapshot_partitions(partitions)
            )
        )
        unchanged_df = self._settled.snapshot(
            self._settled.snapshot_partitions(partitions) - updated_partitions
        )
        return (
            unchanged_df.unionByName(self._resolved(updated_partitions))
            if updated_partitions
            else unchanged_df
        )

    def add(self, rows: DataFrame) -> None:
        """Add rows to the table. The input may contain duplicate keys."""
        self._settled.finish_rewrites()
        self._recent.finish_rewrites()
        deduplicated_df = self._winners(rows.select(*self._settled.schema.names))
        if not self._settled.partitions():
            self._settled.append(deduplicated_df)
            return
        with cached(deduplicated_df):
            affected_partitions = self._recent.partitions_of(deduplicated_df)
            self._recent.append(deduplicated_df)
        self._tidy(affected_partitions)

    def _tidy(self, partitions: Collection) -> None:
        to_merge_into_base, to_compact = [], []
        for partition in partitions:
            delta_bytes = self._recent.size(partition)
            is_fragmented = (
                self._recent.count_data_files(partition)
                > MAX_SMALL_FILES + delta_bytes // _FULL_FILE_BYTES
            )
            is_large = delta_bytes >= _SHARE_WORTH_A_REWRITE * self._settled.size(
                partition
            )
            if is_large and (is_fragmented or delta_bytes >= _FULL_FILE_BYTES):
                to_merge_into_base.append(partition)
            elif is_fragmented:
                to_compact.append(partition)
        if to_merge_into_base:
            self._settled.rewrite(self._resolved(to_merge_into_base))
            self._recent.empty(to_merge_into_base)
            for partition, n_files in self._recent.file_counts(
                to_merge_into_base
            ).items():
                self._recent.seal(partition, n_files)
        if to_compact:
            self._recent.rewrite(self._winners(self._recent.read(to_compact)))

    def _resolved(self, partitions: Collection) -> DataFrame:
        return self._winners(
            self._settled.snapshot(partitions).unionByName(
                self._recent.snapshot(partitions)
            )
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        return get_first_row_per_key(rows, self._key, self._order)
