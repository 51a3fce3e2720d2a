"""Player engagement reports built from activity bitmaps."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions import bitmaps
from playledger.functions.metrics import safe_divide
from playledger.operators.relational import fill_missing_days
from playledger.operators.spells import get_account_active_intervals
from playledger.schemas import ACCOUNT_KEYS, USER_KEYS

# Window length of each active-user metric, in days.
ACTIVE_PERIODS = {"dau": 1, "wau": 7, "mau": 30}


def compute_rolling_active_users(players: DataFrame, as_of: date) -> DataFrame:
    """Compute exact daily, weekly and monthly active accounts for each day of each game's history.

    An account counts from the start of an active interval until one period after its end. Each
    interval emits a +1 and a -1 delta, and the counts are running sums of those deltas. This
    avoids both exploding rows by the period length and a distinct count.
    """
    deltas = [delta for name in ACTIVE_PERIODS for delta in _interval_boundaries(name)]
    daily_deltas = (
        get_account_active_intervals(players, as_of)
        .select("game_name", F.inline(F.array(*deltas)))
        .filter(F.col("day") <= as_of)
        .groupBy("game_name", "day")
        .agg(*[F.sum(name).alias(name) for name in ACTIVE_PERIODS])
    )
    cumulative_window = Window.partitionBy("game_name").orderBy("day")
    return (
        fill_missing_days(daily_deltas, ["game_name"], "day", through=F.lit(as_of))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in ACTIVE_PERIODS}
        )
        .withColumn("stickiness", safe_divide("dau", "mau"))
    )


def build_activity_profiles(players: DataFrame, comeback_gap: int = 7) -> DataFrame:
    """Compute each player's active days, recency, streaks, longest gap and reactivations."""
    bitmap = F.col("bitmap")
    return players.select(
        *USER_KEYS,
        "reg_date",
        bitmaps.active_days(bitmap).alias("active_days"),
        F.date_add("reg_date", bitmaps.lifetime(bitmap)).alias("last_active"),
        bitmaps.longest_run(bitmap, "1").alias("longest_streak"),
        F.octet_length(F.substring_index(bitmap, "0", -1)).alias("current_streak"),
        bitmaps.longest_run(bitmap, "0").alias("longest_gap"),
        F.regexp_count(bitmap, F.lit("0" * comeback_gap + "1")).alias("comebacks"),
    )


def compute_active_days_histogram(players: DataFrame, days: int = 28) -> DataFrame:
    """Count players per game and OS by their number of active days in the last ``days`` days.

    Players with fewer than ``days`` days of history are excluded.
    """
    active_days = bitmaps.active_days(bitmaps.take_last_days(F.col("bitmap"), days))
    bin_counts = F.array(
        *[F.count_if(F.col("played") == count) for count in range(days + 1)]
    )
    game_os_window = Window.partitionBy("game_name", "os")
    total_players = F.sum("players").over(game_os_window)
    cumulative_players = F.sum("players").over(
        game_os_window.orderBy(F.desc("active_days"))
    )
    return (
        players.filter(F.octet_length("bitmap") >= days)
        .withColumn("played", active_days)
        .groupBy("game_name", "os")
        .agg(bin_counts.alias("bars"))
        .select("game_name", "os", F.posexplode("bars").alias("active_days", "players"))
        .withColumn("share", safe_divide("players", total_players))
        .withColumn("share_at_least", safe_divide(cumulative_players, total_players))
    )


def find_lapsed_accounts(
    players: DataFrame,
    as_of: date,
    min_active_days: int = 3,
    recency_range: tuple[int, int] = (7, 30),
) -> DataFrame:
    """Find previously engaged accounts whose recency is within ``recency_range``.

    Recency is the number of days from the last activity on any OS to ``as_of``.
    """
    interval_days = F.datediff("last_day", "first_day") + 1
    return (
        get_account_active_intervals(players, as_of)
        .groupBy(ACCOUNT_KEYS)
        .agg(
            F.sum(interval_days).cast("int").alias("active_days"),
            F.max("last_day").alias("last_active"),
        )
        .withColumn("days_away", F.datediff(F.lit(as_of), "last_active"))
        .filter(
            (F.col("active_days") >= min_active_days)
            & F.col("days_away").between(*recency_range)
        )
    )


def _interval_boundaries(period: str) -> list[Column]:
    """Return +1 and -1 deltas for the days an interval starts and stops counting for ``period``."""
    days = ACTIVE_PERIODS[period]
    start_day = F.greatest("first_day", F.date_add("active_before", days))
    stop_day = F.date_add("last_day", days)
    return [
        F.struct(
            day.alias("day"),
            *[
                F.lit(delta if name == period else 0).alias(name)
                for name in ACTIVE_PERIODS
            ],
        )
        for day, delta in ((start_day, 1), (stop_day, -1))
    ]
