"""Assign documents to shards of nearly equal byte size using fixed virtual slots.

A document's virtual slot never changes. Only the small slot-to-shard map does, so a change in the data or
in the shard count reassigns a few whole slots and leaves all other documents in place.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    split,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from nearpass.sources.files import Location
from nearpass.sources.literal import create_literal_df

N_SLOTS = 4096

_MAP_SCHEMA = "virtual_slot int, shard int, n_shards int"
_VERSION_PREFIX = "version="


def record_bytes() -> Column:
    """Return a document's size in a shard: its UTF-8 byte length (0 if null) plus one terminator byte."""
    return zeroifnull(octet_length("text")).cast("long") + 1


def virtual_slot(n_slots: int) -> Column:
    """Hash a row to a slot by id, falling back to its text. Using the id spreads duplicate texts across slots."""
    hash_key = coalesce(col("doc_id").cast("long"), xxhash64("text"))
    return pmod(xxhash64(hash_key), lit(n_slots)).cast("int")


@dataclass(frozen=True)
class SlotLoads:
    """Row and byte counts per virtual slot."""

    rows: np.ndarray
    bytes: np.ndarray

    @classmethod
    def measure(cls, docs: DataFrame, n_slots: int) -> SlotLoads:
        """Aggregate row and byte counts over all documents. Only one row per slot and task is shuffled."""
        loads = np.zeros((2, n_slots), np.int64)
        for slot, *load in (
            docs.groupBy(virtual_slot(n_slots))
            .agg(count("*"), F.sum(record_bytes()))
            .collect()
        ):
            loads[:, slot] = load
        return cls(*loads)


@dataclass(frozen=True)
class SlotMap:
    """A versioned assignment of virtual slots to shards."""

    version: int
    n_shards: int
    shard_of_slot: tuple[int, ...]

    @classmethod
    def unassigned(cls, n_slots: int) -> SlotMap:
        """Return the initial map (version 0), with no slots assigned."""
        return cls(0, 0, (-1,) * n_slots)

    def rebalanced(
        self, slot_bytes: np.ndarray, n_shards: int, tolerance: float = 0.005
    ) -> SlotMap:
        """Return the rebalanced map as the next version, or this map if nothing changes.

        Unassigned slots go to the least-loaded shard, largest first. Slots then move from overloaded shards to the
        least-loaded one until no two differ by more than ``tolerance`` times the mean or no move improves balance.
        """
        if not 0 < n_shards <= len(self.shard_of_slot):
            raise ValueError(
                f"{len(self.shard_of_slot)} slots cannot fill {n_shards} shards"
            )
        shards = np.array(self.shard_of_slot)
        is_assigned = (shards >= 0) & (shards < n_shards)
        loads = np.bincount(shards[is_assigned], slot_bytes[is_assigned], n_shards)
        load_heap = sorted(zip(loads.tolist(), range(n_shards)))
        for slot in sorted(
            np.flatnonzero(~is_assigned), key=lambda slot: -slot_bytes[slot]
        ):
            load, shard = load_heap[0]
            heapq.heapreplace(load_heap, (load + slot_bytes[slot], shard))
            shards[slot] = shard if slot_bytes[slot] else slot % n_shards

        while move := _find_rebalancing_move(shards, slot_bytes, n_shards, tolerance):
            shards[move[0]] = move[1]
        new_map = SlotMap(self.version + 1, n_shards, tuple(shards.tolist()))
        return (
            self
            if (n_shards, new_map.shard_of_slot) == (self.n_shards, self.shard_of_slot)
            else new_map
        )


def _find_rebalancing_move(
    shards: np.ndarray, slot_bytes: np.ndarray, n_shards: int, tolerance: float
) -> tuple[int, int] | None:
    """Return the (slot, target shard) that best balances the largest eligible shard with the smallest, or None."""
    loads = np.bincount(shards, slot_bytes, n_shards)
    gaps = loads[shards] - loads.min()
    candidates = np.flatnonzero(
        (gaps > tolerance * loads.mean()) & (slot_bytes > 0) & (slot_bytes < gaps)
    )
    order = np.lexsort([np.abs(2 * slot_bytes - gaps)[candidates], -gaps[candidates]])
    return (candidates[order[0]], loads.argmin()) if len(candidates) else None


class SlotMapStore:
    """Versioned storage for slot maps, with one write-once directory per version."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Location(spark, path)

    def versions(self) -> list[int]:
        """List the stored versions, oldest first."""
        names = (
            name for name in self._root.names() if name.startswith(_VERSION_PREFIX)
        )
        return sorted(int(name.removeprefix(_VERSION_PREFIX)) for name in names)

    def load(self, version: int) -> SlotMap:
        """Load the given version of the slot map."""
        rows = sorted(
            self._spark.read.schema(_MAP_SCHEMA)
            .parquet(self._folder(version).uri)
            .collect()
        )
        return SlotMap(version, rows[0].n_shards, tuple(row.shard for row in rows))

    def save(self, slot_map: SlotMap) -> None:
        """Publish a version atomically. Raises ``FileExistsError`` if another writer already published it."""
        rows = (
            (slot, shard, slot_map.n_shards)
            for slot, shard in enumerate(slot_map.shard_of_slot)
        )
        with self._root.staging_folder("_draft") as staging:
            staged_map = staging / "map"
            create_literal_df(
                self._spark, rows, StructType.fromDDL(_MAP_SCHEMA)
            ).coalesce(1).write.parquet(staged_map.uri)
            staged_map.move_to(self._folder(slot_map.version))

    def _folder(self, version: int) -> Location:
        return self._root / f"{_VERSION_PREFIX}{version}"


def assign_shards(
    docs: DataFrame, store: SlotMapStore, n_shards: int, n_slots: int = N_SLOTS
) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``position``, a contiguous zero-based row index within each shard.

    The store's latest map is rebalanced for the byte sizes in ``docs`` and saved as a new version if it
    changed. ``n_slots`` only applies to the first version. Rows are ordered by slot, id and text; duplicate rows
    get consecutive positions. Null and empty texts count as one byte, a null id falls back to the text's hash, and
    a document larger than the target shard size skews its shard by the excess. Empty input produces an empty
    result and a valid map. All other columns are preserved.
    """
    current_map = (
        store.load(versions[-1])
        if (versions := store.versions())
        else SlotMap.unassigned(n_slots)
    )
    n_slots = len(current_map.shard_of_slot)
    loads = SlotLoads.measure(docs, n_slots)
    slot_map = current_map.rebalanced(loads.bytes, n_shards)
    if slot_map is not current_map:
        store.save(slot_map)

    # Each task gets a contiguous range of slots in shard order, so a shard is written as a few sorted files.
    shards = np.array(slot_map.shard_of_slot)
    slot_order = np.argsort(shards, kind="stable")
    row_offsets, byte_offsets = (
        _exclusive_prefix_sum(load, slot_order) for load in (loads.rows, loads.bytes)
    )
    shard_rows = np.bincount(shards, loads.rows, n_shards).astype(np.int64)
    start_positions = row_offsets - (np.cumsum(shard_rows) - shard_rows)[shards]
    n_tasks = max(
        n_shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    task_ids = (byte_offsets / (loads.bytes.sum() + 1) * n_tasks).astype(np.int64)

    with_slots = docs.select(
        struct("*").alias("row"), virtual_slot(n_slots).alias("virtual_slot")
    )
    repartitioned = with_slots.withColumn(
        "task", _lookup_by_slot(task_ids).cast("int")
    ).repartitionById(n_tasks, "task")
    index_in_slot = (
        row_number().over(
            Window.partitionBy("task", "virtual_slot").orderBy("row.doc_id", "row.text")
        )
        - 1
    )
    new_columns = {
        "virtual_slot": col("virtual_slot"),
        "shard": _lookup_by_slot(shards).cast("int"),
        "position": _lookup_by_slot(start_positions) + index_in_slot,
    }
    other_columns = (
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in new_columns
    )
    return repartitioned.select(
        *other_columns, *(value.alias(name) for name, value in new_columns.items())
    )


def write_shards(
    docs: DataFrame,
    path: str,
    store: SlotMapStore,
    n_shards: int,
    n_slots: int = N_SLOTS,
) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory, partitioned by shard, and return the written data."""
    assigned = assign_shards(docs, store, n_shards, n_slots)
    assigned.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)
    return docs.sparkSession.read.schema(assigned.schema).parquet(path)


def _exclusive_prefix_sum(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    sums = np.empty_like(values)
    sums[order] = np.cumsum(values[order]) - values[order]
    return sums


def _lookup_by_slot(values: np.ndarray) -> Column:
    """Index a constant array by the row's virtual slot."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")[
        col("virtual_slot")
    ]
