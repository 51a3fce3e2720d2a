"""Convert activity bitmaps to date intervals, which take far fewer rows than one row per day."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.schemas import ACCOUNT_KEYS, USER_KEYS


def get_player_active_intervals(players: DataFrame, as_of: date) -> DataFrame:
    """Return one row per player and streak of active days, given bitmaps ending on ``as_of``."""
    segments = F.regexp_extract_all("bitmap", F.lit(r"\G0*1+"), 0)
    cumulative_window = (
        Window.partitionBy(*USER_KEYS)
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_days = (
        F.sum(F.octet_length("stretch")).over(cumulative_window).cast("int")
    )
    gap_days = F.instr("stretch", "1") - 1
    active_days = F.octet_length("stretch") - gap_days
    return (
        players.select(
            *USER_KEYS, "reg_date", F.posexplode(segments).alias("index", "stretch")
        )
        .withColumn("last_day", F.date_add("reg_date", cumulative_days - 1))
        .select(
            *USER_KEYS,
            (F.col("index") + 1).alias("spell_no"),
            F.date_sub("last_day", active_days - 1).alias("first_day"),
            "last_day",
            active_days.alias("days"),
            F.when(F.col("index") > 0, gap_days).alias("gap_before"),
            (F.col("last_day") == as_of).alias("ongoing"),
        )
    )


def get_account_active_intervals(players: DataFrame, as_of: date) -> DataFrame:
    """Return non-overlapping intervals covering each account's active days on any OS.

    ``active_before`` is the account's last active day before the interval, or null for the first.
    """
    preceding_window = (
        Window.partitionBy(*ACCOUNT_KEYS)
        .orderBy("first_day", "last_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        get_player_active_intervals(players, as_of)
        .select(*ACCOUNT_KEYS, "first_day", "last_day")
        .withColumn("active_before", F.max("last_day").over(preceding_window))
        .withColumn(
            "first_day", F.greatest("first_day", F.date_add("active_before", 1))
        )
        .filter(F.col("first_day") <= F.col("last_day"))
    )
