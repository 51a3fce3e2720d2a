"""Driver-side date parsing and arithmetic, used by jobs before they build a query plan."""

import re
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

REPORTING_ZONE = "Asia/Singapore"
ONE_DAY = timedelta(days=1)

Day = date | str


def run_day(day: Day) -> date:
    """Normalize a date or ``YYYYMMDD`` string to a date; raise ``ValueError`` for other input."""
    if type(day) is date:
        return day
    if not isinstance(day, str) or not re.fullmatch("[0-9]{8}", day):
        raise ValueError(f"a run day is written YYYYMMDD, got {day!r}")
    try:
        return date.fromisoformat(day)
    except ValueError as error:
        raise ValueError(f"run day {day} is not a calendar date") from error


def day_range(first: date, last: date) -> list[date]:
    """Return all dates from ``first`` to ``last``, inclusive."""
    if last < first:
        raise ValueError(f"the range ends on {last}, before it begins on {first}")
    return [first + n * ONE_DAY for n in range((last - first).days + 1)]


def day_start(day: date, zone: str) -> datetime:
    """Return the start of ``day`` in ``zone`` as a timezone-aware datetime."""
    return datetime.combine(day, time.min, ZoneInfo(zone))
