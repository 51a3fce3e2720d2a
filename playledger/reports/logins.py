"""Exact login counts. Logins are deduplicated by account and time, so redeliveries count once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.schemas import ACCOUNT_KEYS


def count_logins_by_account_day(logins: DataFrame) -> DataFrame:
    """Count distinct logins per account and active day."""
    return logins.groupBy("game_name", "day", "uid").agg(
        F.count_distinct("time").alias("logins")
    )


def compute_daily_totals(login_counts: DataFrame) -> DataFrame:
    """Aggregate ``count_logins_by_account_day`` output to active users and logins per game and day."""
    return login_counts.groupBy("game_name", "day").agg(
        F.count("*").alias("active_users"),
        F.sum("logins").alias("logins"),
        F.max("logins").alias("max_user_logins"),
    )


def login_hour_start() -> Column:
    """Return the start of the one-hour tumbling window containing a login's ``time``."""
    return F.window("time", "1 hour").start.alias("hour_start")


def compute_hourly_totals(distinct_logins: DataFrame) -> DataFrame:
    """Count active users and logins per game and clock hour."""
    return distinct_logins.groupBy("game_name", login_hour_start()).agg(
        F.count_distinct("uid").alias("active_users"), F.count("*").alias("logins")
    )


def burst_window_start() -> Column:
    """Return the start of each of the two one-hour sliding windows containing a login's ``time``."""
    return F.window("time", "1 hour", "30 minutes").start.alias("window_start")


def detect_login_bursts(distinct_logins: DataFrame, min_logins: int = 5) -> DataFrame:
    """Find the accounts and sliding windows with at least ``min_logins`` logins."""
    return (
        distinct_logins.groupBy(*ACCOUNT_KEYS, burst_window_start())
        .agg(F.count("*").alias("logins"))
        .filter(F.col("logins") >= min_logins)
    )
