"""Skew-resistant row numbering and running aggregates.

A window function processes each group in a single task. That is fine for a typical key with a few
versions, but not for a hot key that holds a large share of the table, or for a global ranking.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from nearpass.scratch import checkpoint, materialize

MIN_ROWS_TO_SPLIT = 5_000

_MIN_TASKS = 32
_SLOTS_PER_TASK = 4
_ROW_BITS = 33


def add_row_numbers(
    rows: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Return the rows globally sorted, with consecutive row numbers starting at 1.

    Each sorted partition is numbered independently, then offset by the row count of the preceding partitions.
    """
    sorted_df = checkpoint(
        rows.orderBy(*order_by).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    row_index = col(name) % (1 << _ROW_BITS)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    return sorted_df.withColumn(
        name, expr(f"array({', '.join(map(str, offsets))})")[partition_id] + row_index
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results can be merged with the same function."""

    value: Column
    aggregate: Callable[[str], Column]


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum of ``value``."""
    return RunningAggregate(_to_column(value), F.max)


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum of ``value``."""
    return RunningAggregate(_to_column(value), F.min)


def total(value: Column | str) -> RunningAggregate:
    """Define a running sum of ``value``."""
    return RunningAggregate(_to_column(value), F.sum)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


@dataclass(frozen=True)
class OrderedGroups:
    """Running aggregates over rows grouped by ``key`` and sorted ascending by ``order``.

    ``piece`` names an integer range ID column that is non-decreasing in the sort order. If set, each range of a
    group is scanned independently, seeded with a carry row that aggregates the preceding ranges. If ``tasks`` is
    set, ranges are assigned round-robin to that many partitions, which adaptive execution does not coalesce.
    """

    key: Sequence[str]
    order: Sequence[str]
    piece: str | None = None
    tasks: int | None = None

    def before(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add aggregates over the preceding rows of each group, or null if there are none."""
        aggregates = {name: spec.aggregate(name) for name, spec in columns.items()}

        def aggregate_preceding(
            df: DataFrame, partition_by: Sequence[str], *order_by: Column | str
        ) -> DataFrame:
            window = (
                Window.partitionBy(*partition_by)
                .orderBy(*order_by)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return df.withColumns(
                {name: agg.over(window) for name, agg in aggregates.items()}
            )

        values_df = rows.withColumns(
            {name: spec.value for name, spec in columns.items()}
        )
        if self.piece is None:
            return aggregate_preceding(values_df, self.key, *self.order)

        group_cols = [*self.key, self.piece]
        partials_df = values_df.groupBy(*group_cols).agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        carry_df = aggregate_preceding(partials_df, self.key, self.piece).withColumn(
            "_is_carry", lit(True)
        )
        seeded_df = values_df.withColumn("_is_carry", lit(False)).unionByName(
            carry_df, allowMissingColumns=True
        )
        if self.tasks:
            seeded_df = seeded_df.repartitionById(self.tasks, self.piece)
        return (
            aggregate_preceding(seeded_df, group_cols, desc("_is_carry"), *self.order)
            .filter("NOT _is_carry")
            .drop("_is_carry")
        )


def scan_groups(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    scan_fn: Callable[[DataFrame, OrderedGroups], DataFrame],
) -> DataFrame:
    """Apply ``scan_fn`` to ordered groups of any size, splitting skewed groups across tasks.

    Skew is detected in one pass over the key columns. Without skew, the plan is a plain window with
    a single shuffle. Rows that tie on ``order_by`` must be interchangeable.
    """
    unsplit_groups = OrderedGroups(key, order_by)
    n_tasks = max(
        _MIN_TASKS, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    bucket = pmod(xxhash64(*key), lit(n_tasks * _SLOTS_PER_TASK))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    target_size = max(MIN_ROWS_TO_SPLIT, sum(bucket_sizes.values()) // n_tasks)
    skewed_buckets = {
        bucket_id: size
        for bucket_id, size in bucket_sizes.items()
        if size > target_size
    }
    if not skewed_buckets:
        return scan_fn(rows, unsplit_groups)

    is_skewed = bucket.isin(*skewed_buckets)
    n_ranges = math.ceil(sum(skewed_buckets.values()) / target_size)
    skewed_df = _split_into_ranges(rows.filter(is_skewed), [*key, *order_by], n_ranges)
    split_groups = OrderedGroups(key, order_by, "_piece", n_ranges)
    return scan_fn(rows.filter(~is_skewed), unsplit_groups).unionByName(
        scan_fn(skewed_df, split_groups)
    )


def _split_into_ranges(
    rows: DataFrame, order_by: Sequence[str], n_ranges: int
) -> DataFrame:
    """Partition the rows into ranges of roughly equal size and add the range ID as ``_piece``.

    Range boundaries are sampled, so the result is materialized to keep the IDs stable.
    """
    # Include the source partition ID so that even large runs of identical rows can be split.
    partitioned_df = rows.repartitionByRange(n_ranges, *order_by, spark_partition_id())
    return materialize(partitioned_df.withColumn("_piece", spark_partition_id()))
