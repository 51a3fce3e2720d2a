"""Helpers for validated rows, whose ``reason`` column holds the rejection reason or null if accepted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class RejectedRowsError(ValueError):
    """Raised when a row fails validation during a strict load."""


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``reason`` column."""
    return validated.filter(F.col("reason").isNull()).drop("reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their rejection reason."""
    return validated.filter(F.col("reason").isNotNull())


def raise_if_rejected(validated: DataFrame) -> None:
    """Raise ``RejectedRowsError`` with a sample row if any row failed validation."""
    rejected_row = filter_rejected(validated).first()
    if rejected_row is not None:
        raise RejectedRowsError(
            f"rejected for {rejected_row.reason}: {rejected_row.asDict()}"
        )
