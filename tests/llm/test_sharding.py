"""Tests that shards are balanced, positions are contiguous and assignments are stable."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from nearpass.llm import queries
from nearpass.llm.sharding import SlotMap, SlotMapStore, assign_shards, write_shards
from tests.llm.corpus import (
    make_df,
    to_sorted_tuples,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)


@pytest.fixture
def store(spark, tmp_path):
    return SlotMapStore(spark, str(tmp_path / "maps"))


def assert_contiguous_positions(assignments) -> None:
    positions_by_shard = defaultdict(list)
    for shard, position in assignments:
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


@pytest.mark.parametrize("n_shards", [15, 17])
def test_resharding_limits_data_movement(n_shards):
    sizes = np.random.default_rng(0).exponential(1_000, 4_096).astype(np.int64)
    old_map = SlotMap.unassigned(4_096).rebalanced(sizes, 16)
    assert old_map.rebalanced(sizes, 16) is old_map
    new_map = old_map.rebalanced(sizes, n_shards)
    shard_sizes = np.bincount(new_map.shard_of_slot, sizes)
    assert (
        new_map.version == 2
        and len(shard_sizes) == n_shards
        and np.ptp(shard_sizes) <= 0.005 * shard_sizes.mean()
    )
    assert (
        sizes[np.not_equal(old_map.shard_of_slot, new_map.shard_of_slot)].sum()
        < 0.07 * sizes.sum()
    )


def test_slot_map_is_updated_only_when_shards_are_unbalanced(spark, store):
    docs = make_df(
        spark,
        [
            (n, "a third of all rows" if n % 3 else prose(n, n % 20))
            for n in range(2_000)
        ],
    )
    initial_rows = assign_shards(docs, store, 4).collect()
    assert sorted(assign_shards(docs.repartition(5), store, 4).collect()) == sorted(
        initial_rows
    )
    assert store.versions() == [1]

    skewed_docs = make_df(
        spark,
        [(row.doc_id, row.text * (2 if row.shard == 0 else 1)) for row in initial_rows],
    )
    new_shard_by_id = {
        row.doc_id: row.shard for row in assign_shards(skewed_docs, store, 4).collect()
    }
    assert store.versions() == [1, 2]
    assert {
        row.shard for row in initial_rows if new_shard_by_id[row.doc_id] != row.shard
    } == {0}
    old_map = store.load(1)
    assert all(
        old_map.shard_of_slot[row.virtual_slot] == row.shard for row in initial_rows
    )
    with pytest.raises(FileExistsError):
        store.save(old_map)


def test_round_trip_preserves_edge_case_rows(spark, store, tmp_path):
    docs = with_conflicting_columns(make_df(spark, make_edge_case_documents()))
    stored = write_shards(docs, str(tmp_path / "shards"), store, 3)
    assert sorted(stored.columns) == sorted(docs.columns)
    assert to_sorted_tuples(
        stored.select("doc_id", "text").collect()
    ) == to_sorted_tuples(make_edge_case_documents())
    assert_contiguous_positions(stored.select("shard", "position").collect())


def test_empty_input_creates_uniform_slot_map(spark, store, tmp_path):
    assert write_shards(
        make_df(spark, []), str(tmp_path / "shards"), store, 4
    ).isEmpty()
    assert Counter(store.load(1).shard_of_slot) == dict.fromkeys(range(4), 1_024)


def test_shard_assignment_query_balances_bytes(spark, medium_tables):
    rows = queries.shard_assignment(spark, medium_tables).collect()
    docs = queries.table(spark, medium_tables, "documents").collect()
    sizes = {row.doc_id: len(row.text.encode()) + 1 for row in docs}
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(sizes.items())
    shard_sizes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(shard_sizes) == 16 and np.ptp(shard_sizes) < 0.01 * shard_sizes.mean()
    assert_contiguous_positions((row.shard, row.slot) for row in rows)
