"""Revert bad loads without deleting data, by appending a compensating load that restores the previous values."""

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, lit

from nearpass.days import epoch_seconds, now
from nearpass.functions.comparisons import latest_version_struct, business_columns_equal
from nearpass.operators.calendar import collect_distinct_days
from nearpass.operators.cleaning import add_version_columns
from nearpass.schemas import BUSINESS_COLUMNS, KEY
from nearpass.scratch import materialize
from nearpass.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class RevertResult(NamedTuple):
    """The compensating load for a period, and the affected keys that have no valid version to restore."""

    number: int
    n_restored: int
    stranded: DataFrame


class _RevertedPeriod(NamedTuple):
    """The inclusive version range from ``since`` to ``until`` that was reverted by load ``number``."""

    number: int
    since: int
    until: int

    def holds_row(self) -> Column:
        return col("_version").between(self.since, self.until)


def revert_loads(
    warehouse: Warehouse,
    since: datetime,
    until: datetime,
    load_time: datetime | None = None,
) -> RevertResult:
    """Revert the loads from ``since`` to ``until``, inclusive, by appending a compensating load.

    Each affected key is restored to its latest row outside all reverted periods, so periods can be reverted in
    any order. Later corrections are preserved. Keys with no valid version are left unchanged and reported.
    Rerunning the revert appends no rows.
    """
    load_time = load_time or now()
    if epoch_seconds(load_time) <= epoch_seconds(until):
        raise ValueError(
            f"a load at {load_time} cannot supersede those made until {until}"
        )
    (load_number,) = warehouse.reserve_load_numbers()
    period = _RevertedPeriod(load_number, epoch_seconds(since), epoch_seconds(until))
    (warehouse.reverts / "_".join(map(str, period))).make_marker()
    is_reverted = _is_reverted(
        sorted(
            _RevertedPeriod(*map(int, name.split("_")))
            for name in warehouse.reverts.names()
        )
    )

    history = warehouse.read(
        collect_distinct_days(warehouse.read().filter(period.holds_row()))
    )
    current = col("current")
    last_valid = col("good")
    key_states_df = history.groupBy(*KEY).agg(
        latest_version_struct().alias("current"),
        latest_version_struct(where=~is_reverted).alias("good"),
        bool_or(period.holds_row()).alias("touched"),
    )
    invalid_df = materialize(
        key_states_df.filter(
            col("touched") & ~business_columns_equal(current, last_valid)
        ).select(*KEY, last_valid)
    )
    restored_df = (
        invalid_df.filter(last_valid.isNotNull())
        .select(*KEY, "good.*")
        .select(*BUSINESS_COLUMNS)
    )
    n_restored = warehouse.append(
        add_version_columns(restored_df, load_time).withColumn("_seq", lit(load_number))
    )
    log.info(
        "load %d into %s restored the earlier values of %d keys",
        load_number,
        warehouse.name,
        n_restored,
    )

    unrestorable_df = invalid_df.filter(last_valid.isNull()).select(*KEY)
    if n_unrestorable := unrestorable_df.count():
        log.warning(
            "%d keys of %s have no good values to go back to, and stay as they are",
            n_unrestorable,
            warehouse.name,
        )
    return RevertResult(load_number, n_restored, unrestorable_df)


def _is_reverted(periods: Sequence[_RevertedPeriod]) -> Column:
    """Check whether a row is in a reverted period, or may have been restored from one that was reverted later."""
    condition = lit(False)
    for index, period in enumerate(periods):
        condition |= period.holds_row()
        if later_periods := periods[index + 1 :]:
            condition |= (col("_seq") == period.number) & (
                col("_version") >= min(other.since for other in later_periods)
            )
    return condition
