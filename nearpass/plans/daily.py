"""Daily workflows. Each processes a range of days at once, and a failed day does not block the others."""

import logging
from collections.abc import Collection
from contextlib import nullcontext
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from nearpass.operators.calendar import collect_distinct_days
from nearpass.operators.runs import FAILURE, LOAD, SUCCESS, VERIFY
from nearpass.plans.extract import extract_and_record
from nearpass.plans.load import Load, load, load_each_day, load_to_database
from nearpass.plans.verify import verify_days, verify_in_database
from nearpass.sources.database import Database
from nearpass.sources.raw_layer import RawLayer
from nearpass.sources.run_log import RunLog
from nearpass.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

VERIFIED = "verified"


class DayLoadResult(NamedTuple):
    """A day's load outcome: ``blocked``, ``waiting``, ``no_data``, ``too_few`` or ``verified``."""

    feed_date: date
    outcome: str
    n_read: int
    n_written: int
    n_current: int


class CatchUpResult(NamedTuple):
    """The load result for each loaded day, and the days that are still pending."""

    loaded: dict[date, Load]
    still_pending: list[date]


def run_gated_load(
    run_log: RunLog,
    raw_layer: RawLayer,
    warehouse: Warehouse,
    days: Collection[date],
    load_time: datetime | None = None,
    min_rows: int = 1,
    record: bool = True,
) -> list[DayLoadResult]:
    """Load every day whose latest extract succeeded, even if already loaded, then verify all days.

    A day is ``blocked`` if its extract failed, and ``waiting`` if it is unfinished or missing. Set
    ``record=False`` if the run log is managed by another system and is read-only.
    """
    statuses = run_log.statuses(days)
    ready_days = [status.feed_date for status in statuses if status.is_ready]
    with (
        run_log.trying(LOAD, ready_days) if record else nullcontext({})
    ) as load_outcomes:
        loads = load_each_day(raw_layer.read(ready_days), warehouse, load_time)
        load_outcomes.update(dict.fromkeys(loads, True))
    counts = verify_days(warehouse, days, min_rows)

    def build_result(status: Row) -> DayLoadResult:
        day = status.feed_date
        if day in loads:
            outcome = VERIFIED if counts[day] >= min_rows else "too_few"
            return DayLoadResult(
                day, outcome, loads[day].n_read, loads[day].n_written, counts[day]
            )
        outcome = {SUCCESS: "no_data", FAILURE: "blocked"}.get(
            status.extract_status, "waiting"
        )
        log.warning("%s was not loaded into %s: %s", day, warehouse.name, outcome)
        return DayLoadResult(day, outcome, 0, 0, counts[day])

    return [build_result(status) for status in statuses]


def catch_up(
    run_log: RunLog,
    raw_layer: RawLayer,
    warehouse: Warehouse,
    days: Collection[date],
    load_time: datetime | None = None,
    days_per_write: int = 31,
) -> CatchUpResult:
    """Load the days that are extracted but not yet loaded, oldest first.

    Each batch is logged as loaded after it is written, so a restart processes only the remaining days.
    If the job stops between writing and logging, that batch is reloaded, which leaves current values unchanged.
    """
    pending_statuses = [
        status for status in run_log.statuses(days) if status.is_pending
    ]
    ready_days = [status.feed_date for status in pending_statuses if status.is_ready]
    loads = {}
    for offset in range(0, len(ready_days), days_per_write):
        batch_days = ready_days[offset : offset + days_per_write]
        with run_log.trying(LOAD, batch_days) as load_outcomes:
            batch_loads = load_each_day(
                raw_layer.read(batch_days), warehouse, load_time
            )
            load_outcomes.update(dict.fromkeys(batch_loads, True))
        loads |= batch_loads
    still_pending = [
        status.feed_date for status in pending_statuses if status.feed_date not in loads
    ]
    if still_pending:
        log.warning("still pending: %s", ", ".join(map(str, still_pending)))
    return CatchUpResult(loads, still_pending)


def catch_up_database(
    run_log: RunLog,
    raw_layer: RawLayer,
    database: Database,
    table: str,
    days: Collection[date],
    load_time: datetime | None = None,
    min_rows: int = 1,
) -> list[date]:
    """Load the days that are extracted but not yet loaded into an SQL database, and verify them there.

    Returns the days that are still not loaded or have too few rows. A run log tracks one load status per
    day, so it can be used for either the database or the warehouse, but not both.
    """
    incomplete_statuses = [
        status
        for status in run_log.statuses(days)
        if status.is_pending or not status.is_verified
    ]
    if not incomplete_statuses:
        return []
    ready_days = [
        status.feed_date
        for status in incomplete_statuses
        if status.is_pending and status.is_ready
    ]
    with run_log.trying(LOAD, ready_days) as load_outcomes:
        raw_df = raw_layer.read(ready_days)
        # Use a single load: the table has no load number to break ties between rows with the same key and version.
        load_to_database(raw_df, database, table, load_time, each_day=False)
        load_outcomes.update(
            dict.fromkeys(collect_distinct_days(raw_df, "feed_date"), True)
        )

    days_to_verify = [status.feed_date for status in incomplete_statuses]
    with run_log.trying(VERIFY, days_to_verify) as verify_outcomes:
        counts = verify_in_database(
            raw_layer.spark, database, table, days_to_verify, min_rows
        )
        verify_outcomes.update(
            (day, count >= min_rows) for day, count in counts.items()
        )
    still_pending = {
        status.feed_date for status in incomplete_statuses if status.is_pending
    } - load_outcomes.keys()
    return [
        day
        for day in days_to_verify
        if day in still_pending or not verify_outcomes[day]
    ]


def extract_load_verify(
    responses_df: DataFrame,
    run_log: RunLog,
    raw_layer: RawLayer,
    warehouse: Warehouse,
    days: Collection[date],
    load_time: datetime | None = None,
    min_rows: int = 1,
) -> list[date]:
    """Extract ``days`` from saved responses, load and verify them, and return the days that did not complete.

    Each stage logs its outcome per day and skips days it has already completed, so an interrupted
    run can be resumed by rerunning it. All ready days are written as a single load.
    """
    statuses = run_log.statuses(days)
    pending_days = {
        status.feed_date: status.is_ready for status in statuses if status.is_pending
    }
    ready_days = {
        day for day, is_extracted in pending_days.items() if is_extracted
    } & raw_layer.days()
    if days_to_extract := pending_days.keys() - ready_days:
        extracts = extract_and_record(responses_df, run_log, raw_layer, days_to_extract)
        ready_days |= {
            extract.feed_date for extract in extracts if extract.succeeded
        } & raw_layer.days()

    with run_log.trying(LOAD, pending_days) as load_outcomes:
        if ready_days:
            load(raw_layer.read(ready_days), warehouse, load_time)
        load_outcomes.update((day, day in ready_days) for day in pending_days)

    # Keys are never deleted, so a day that already passed the row count check need not be counted again.
    days_to_verify = [
        status.feed_date
        for status in statuses
        if status.is_pending or not status.is_verified
    ]
    with run_log.trying(VERIFY, days_to_verify) as verify_outcomes:
        verify_outcomes.update(
            (day, count >= min_rows)
            for day, count in verify_days(warehouse, days_to_verify, min_rows).items()
        )
    return [
        day
        for day in days_to_verify
        if not (load_outcomes.get(day, True) and verify_outcomes[day])
    ]
