"""Sessionize login events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.days import REPORTING_ZONE
from playledger.functions.dates import local_day, seconds_between, time_slot
from playledger.schemas import ACCOUNT_KEYS


def sessionize(
    logins: DataFrame, gap_seconds: int = 1800, zone: str = REPORTING_ZONE
) -> DataFrame:
    """Group each account's distinct login times into sessions, split at gaps over ``gap_seconds``.

    Logins in the same ``gap_seconds`` time bucket always share a session, so they are pre-aggregated
    by account and bucket before the window sort. This limits skew: a bot account contributes at
    most one row per bucket to its task, regardless of its login volume.
    """
    time_buckets = logins.groupBy(
        *ACCOUNT_KEYS, time_slot(F.col("time"), gap_seconds).alias("slot")
    ).agg(
        F.min("time").alias("first"),
        F.max("time").alias("last"),
        F.count_distinct("time").alias("logins"),
    )
    account_window = Window.partitionBy(*ACCOUNT_KEYS).orderBy("slot")
    idle_seconds = seconds_between(F.lag("last").over(account_window), F.col("first"))
    cumulative_window = account_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        time_buckets.withColumn("opens", idle_seconds > gap_seconds)
        .withColumn("session", F.count_if("opens").over(cumulative_window))
        .groupBy(*ACCOUNT_KEYS, "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            local_day(F.min("first"), zone).alias("day"),
            F.sum("logins").alias("logins"),
        )
        .drop("session")
    )
