"""Parsing of ad metrics, which arrive as text: a number, ``''`` (zero), null (unknown) or invalid."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from playledger.schemas import AMOUNT

# Accepted number and integer formats; leading and trailing spaces are allowed.
NUMBER_PATTERN = r" *[+-]?[0-9]{1,15}(?:\.[0-9]{1,9})? *"
INTEGER_PATTERN = r" *[+-]?[0-9]{1,15} *"

# Fits every accepted number and leaves Spark enough precision to add sums without rounding.
METRIC_DECIMAL_TYPE = DecimalType(24, 9)


def has_invalid_metric(*texts: Column) -> Column:
    """Return whether any metric is not null, empty or numeric, such as ``1,234`` or ``--``."""
    concatenated = F.concat_ws("|", *[F.coalesce(text, F.lit("")) for text in texts])
    return ~_is_full_match(
        concatenated, r"\|".join([f"(?:{NUMBER_PATTERN})?"] * len(texts))
    )


def metric(text: Column) -> Column:
    """Cast an already validated metric to decimal; ``''`` becomes 0 and null stays null."""
    return F.when(text == "", F.lit(0)).otherwise(text.try_cast(METRIC_DECIMAL_TYPE))


def amount(text: Column) -> Column:
    """Cast a metric to decimal for summing, treating null and non-numeric values as 0."""
    return F.when(
        _is_full_match(text, NUMBER_PATTERN), text.try_cast(METRIC_DECIMAL_TYPE)
    ).otherwise(F.lit(0))


def usable_count(text: Column) -> Column:
    """Parse an integer string such as ``007``; return null for anything else."""
    return F.when(_is_full_match(text, INTEGER_PATTERN), text.try_cast("long"))


def total(value: Column | str) -> Column:
    """Return the exact sum as the published ``AMOUNT`` type, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(AMOUNT)


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the unrounded quotient, or null when the divisor is 0 or null."""
    numerator, denominator = (
        F.col(arg) if isinstance(arg, str) else arg for arg in (dividend, divisor)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^{pattern}\z")
