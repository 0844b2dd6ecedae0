"""Date expressions that are independent of the session time zone."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    month,
    pmod,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
    year,
)

from nearpass.days import DayRange
from nearpass.schemas import DATE

_ISO_DAY = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def month_key(date_col: Column | str = DATE) -> Column:
    """Return the date's month as a ``yyyyMM`` integer, such as 202608."""
    return year(date_col) * 100 + month(date_col)


def parse_strict_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if invalid. A plain cast would also accept ``2026``."""
    return when(text.rlike(_ISO_DAY), text.try_cast("date"))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(3600)))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def date_sequence(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` to ``end``, inclusive.

    If ``start`` is after ``end``, return null instead of a descending sequence.
    """
    return when(start <= end, sequence(start, end))


def is_in_days(column: str, days: Collection[date]) -> Column:
    """Check whether a date column is in ``days``, using a predicate that supports partition pruning."""
    if isinstance(days, DayRange):
        return expr(f"`{column}` BETWEEN DATE '{days.start}' AND DATE '{days.end}'")
    literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return expr(f"`{column}` IN ({literals})") if days else lit(False)


def lookup_by_date(column: str, values_by_date: Mapping[date, int]) -> Column:
    """Look up a date column in ``values_by_date``, returning null for unmapped dates."""
    entries = ", ".join(
        f"DATE '{day}', {value:d}L" for day, value in values_by_date.items()
    )
    return expr(
        f"try_element_at(map({entries}), `{column}`)"
        if values_by_date
        else "bigint(NULL)"
    )
