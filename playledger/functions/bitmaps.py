"""Activity bitmaps: character i (0-based) is ``1`` if the user was active on ``reg_date + i``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def expected_bitmap_length(reg_date: Column, end_date: Column) -> Column:
    """Return the length of a bitmap covering ``reg_date`` to ``end_date``, inclusive."""
    return F.datediff(end_date, reg_date) + 1


def has_invalid_character(bitmap: Column) -> Column:
    """Check whether a bitmap contains characters other than ``0`` and ``1``."""
    return ~bitmap.rlike(r"^[01]*\z")


def is_valid_bitmap(bitmap: Column, reg_date: Column, end_date: Column) -> Column:
    """Check whether a bitmap starts with ``1`` and has one bit per day; false for a null bitmap."""
    return (
        bitmap.isNotNull()
        & (F.octet_length(bitmap) == expected_bitmap_length(reg_date, end_date))
        & bitmap.startswith("1")
        & ~has_invalid_character(bitmap)
    )


def append_day(bitmap: Column, active: Column) -> Column:
    """Append one day's activity bit. A null bitmap stays null."""
    return F.concat(bitmap, F.when(active, "1").otherwise("0"))


def resize_to_date(bitmap: Column, reg_date: Column, end_date: Column) -> Column:
    """Truncate or zero-pad the bitmap so that it ends on ``end_date``."""
    return F.rpad(bitmap, expected_bitmap_length(reg_date, end_date), F.lit("0"))


def mark_days_active(bitmap: Column, reg_date: Column, active_dates: Column) -> Column:
    """Set the bit for each date in the ``active_dates`` array, ignoring out-of-range dates."""
    positions = F.filter(
        F.transform(active_dates, lambda day: expected_bitmap_length(reg_date, day)),
        lambda pos: pos.between(1, F.octet_length(bitmap)),
    )
    updated = F.aggregate(
        positions, bitmap, lambda acc, pos: F.overlay(acc, F.lit("1"), pos)
    )
    return F.coalesce(updated, bitmap)


def is_active(bitmap: Column, offset: Column | int) -> Column:
    """Check whether the user was active ``offset`` days after registration."""
    return F.substring(bitmap, offset + 1, 1) == "1"


def take_last_days(bitmap: Column, num_days: int) -> Column:
    """Return the last ``num_days`` bits, or the entire bitmap if it is shorter."""
    return F.right(bitmap, F.lit(num_days))


def drop_last_days(bitmap: Column, num_days: Column | int) -> Column:
    """Remove the last ``num_days`` bits from the bitmap."""
    return F.left(bitmap, F.length(bitmap) - num_days)


def active_days(bitmap: Column) -> Column:
    """Return the number of active days."""
    return F.octet_length(F.replace(bitmap, F.lit("0")))


def trim_trailing_inactive_days(bitmap: Column) -> Column:
    """Remove trailing zeros from the bitmap."""
    return F.regexp_extract(bitmap, "^(.*1)", 1)


def lifetime(bitmap: Column) -> Column:
    """Return the number of days from registration to the last active day."""
    return F.octet_length(trim_trailing_inactive_days(bitmap)) - 1


def days_idle(bitmap: Column) -> Column:
    """Return the number of days since the last active day."""
    return F.octet_length(bitmap) - 1 - lifetime(bitmap)


def longest_run(bitmap: Column, bit: str) -> Column:
    """Return the length of the longest run of ``bit``, or 0 if there is none."""
    runs = F.regexp_extract_all(bitmap, F.lit(f"{bit}+"), 0)
    return F.coalesce(F.octet_length(F.array_max(runs)), F.lit(0))
