"""Registry history as validity periods (SCD Type 2), which grow per change, not per user and day.

Periods are keyed by user and registration date. Each snapshot from ``valid_from`` (inclusive) to
``valid_to`` (exclusive) has ``copies`` rows for that key. Open periods have a null ``valid_to``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.operators.registry import to_registry_snapshot
from playledger.operators.relational import repeat_rows
from playledger.schemas import USER_KEYS

PERIOD_KEYS = [*USER_KEYS, "reg_date"]


def extend_validity_periods(
    open_periods: DataFrame, snapshots: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Extend or close ``open_periods`` and add new ones over the snapshot ``days``, which must be sorted."""
    calendar = _date_array(days)
    observations = (
        snapshots.groupBy(*PERIOD_KEYS, F.col("dtstatdate").alias("valid_from"))
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "place", F.array_position(calendar, F.col("valid_from")).cast("int")
        )
        .unionByName(open_periods.drop("valid_to").withColumn("place", F.lit(0)))
    )
    # Gaps and islands: calendar position minus row number is constant over consecutive snapshots.
    row_number = F.row_number().over(
        Window.partitionBy(*PERIOD_KEYS, "copies").orderBy("place")
    )
    return (
        observations.withColumn("run", F.col("place") - row_number)
        .groupBy(*PERIOD_KEYS, "copies", "run")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.get(calendar, F.max("place")).alias("valid_to"),
        )
        .select(*PERIOD_KEYS, "valid_from", "valid_to", "copies")
    )


def get_snapshot_as_of(history: DataFrame, day: date) -> DataFrame:
    """Return the registry snapshot for an archived day, including duplicates."""
    return to_registry_snapshot(
        repeat_rows(history.filter(_is_valid_on(F.lit(day))), "copies"), day
    )


def find_mismatched_days(
    history: DataFrame, snapshots: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return each ``dtstatdate`` in ``days`` on which the history does not match the snapshot."""
    archived = history.select(
        *PERIOD_KEYS,
        F.explode(F.filter(_date_array(days), _is_valid_on)).alias("dtstatdate"),
        "copies"
    )
    return (
        archived.unionByName(snapshots.withColumn("copies", F.lit(-1)))
        .groupBy(*PERIOD_KEYS, "dtstatdate")
        .agg(F.sum("copies").alias("surplus"))
        .filter(F.col("surplus") != 0)
        .select("dtstatdate")
        .distinct()
    )


def _is_valid_on(day: Column) -> Column:
    return (F.col("valid_from") <= day) & F.coalesce(
        day < F.col("valid_to"), F.lit(True)
    )


def _date_array(days: Sequence[date]) -> Column:
    return F.lit(list(days)).cast("array<date>")
