"""Date and time column expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playledger.days import REPORTING_ZONE

ISO_DAY = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def time_slot(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned time bucket containing ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def local_day(timestamp: Column, zone: str = REPORTING_ZONE) -> Column:
    """Return the calendar date of ``timestamp`` in ``zone``.

    Counts days since the epoch because casting to date would also apply the session time zone.
    """
    local_time = F.from_utc_timestamp(timestamp, zone)
    return F.date_from_unix_date(time_slot(local_time, SECONDS_PER_DAY).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def valid_day(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` string as a date, returning null if it is invalid."""
    return F.when(text.rlike(ISO_DAY), text.try_cast("date"))


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")
