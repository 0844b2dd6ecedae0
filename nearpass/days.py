"""UTC date and time utilities. A day is the unit of work, and each job processes a range of days."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def now() -> datetime:
    """Return the current UTC time."""
    return datetime.now(timezone.utc)


def today() -> date:
    """Return the current UTC date."""
    return now().date()


def yesterday() -> date:
    """Return the last complete UTC day, which is the latest day a scheduled run processes."""
    return today() - timedelta(days=1)


def epoch_seconds(timestamp: datetime) -> int:
    """Return whole seconds since the Unix epoch. Naive datetimes are treated as UTC."""
    aware_timestamp = (
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    )
    return (aware_timestamp - _EPOCH) // timedelta(seconds=1)


def month_of(day: date) -> int:
    """Return the date's month as a ``yyyyMM`` integer, such as 202608."""
    return day.year * 100 + day.month


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``start`` to ``end``. Empty if ``start`` is after ``end``."""

    start: date
    end: date

    def __len__(self) -> int:
        return max(0, (self.end - self.start).days + 1)

    def __iter__(self) -> Iterator[date]:
        return (self.start + timedelta(days=offset) for offset in range(len(self)))

    def __contains__(self, day: date) -> bool:
        return self.start <= day <= self.end
