"""Approximate metrics from mergeable sketches, which are shuffled instead of the raw events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.dates import week_start
from playledger.operators.relational import trailing_days_window
from playledger.reports.engagement import ACTIVE_PERIODS
from playledger.schemas import ACCOUNT_KEYS, string_schema

# Log2 of the sketch sizes. Both give a standard error of about 0.6 percent.
HLL_PRECISION = 15
THETA_PRECISION = 15

# Sketches are merged in two stages so that no single task receives one from every scan task.
MERGE_GROUPS = 256

DELAY_PERMILLES = (500, 900, 990, 999)
# A KLL sketch of this size has a normalized rank error below 0.0001, with 99 percent confidence.
DELAY_SKETCH_SIZE = 32_768

# With this many counters, the frequent-items sketch's error is at most 0.00022 of the row count.
MAX_TRACKED_ACCOUNTS = 10_000


def build_daily_user_sketches(logins: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of uids per game and day, each at most about 32 KB."""
    return (
        logins.groupBy("game_name", "day", _merge_group())
        .agg(F.hll_sketch_agg(_uid_hash(), HLL_PRECISION).alias("sketch"))
        .groupBy("game_name", "day")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate DAU, WAU and MAU for each game and day that has a sketch."""
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(
                trailing_days_window(["game_name"], "day", days - 1)
            )
        ).alias(name)
        for name, days in ACTIVE_PERIODS.items()
    ]
    return sketches.select("game_name", "day", *estimates)


def estimate_weekly_returning_users(logins: DataFrame) -> DataFrame:
    """Estimate each game's users in consecutive weeks and their overlap, using theta sketches."""
    weekly_sketches = (
        logins.groupBy(
            "game_name", week_start(F.col("day")).alias("week_start"), _merge_group()
        )
        .agg(F.theta_sketch_agg(_uid_hash(), THETA_PRECISION).alias("sketch"))
        .groupBy("game_name", "week_start")
        .agg(F.theta_union_agg("sketch", THETA_PRECISION).alias("sketch"))
    )
    game_window = Window.partitionBy("game_name").orderBy("week_start")
    users = F.theta_sketch_estimate("sketch")
    next_users = F.theta_sketch_estimate("next.sketch")
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch", "next.sketch")
    )
    return (
        weekly_sketches.withColumn(
            "next", F.lead(F.struct("week_start", "sketch")).over(game_window)
        )
        .filter(F.datediff("next.week_start", "week_start") == 7)
        .select(
            "game_name",
            "week_start",
            users.alias("users"),
            next_users.alias("next_users"),
            F.least(intersection_size, users, next_users).alias("returning_users"),
        )
    )


def estimate_arrival_delay_quantiles(
    logs: DataFrame, permilles: Sequence[int] = DELAY_PERMILLES
) -> DataFrame:
    """Estimate quantiles of the delay from event time to arrival, per ``log_name`` and game."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("time")
    ranks = F.lit([permille / 1000 for permille in permilles])
    quantiles = F.kll_sketch_get_quantile_bigint("sketch", ranks)
    sketch = F.kll_sketch_agg_bigint(delay_micros, DELAY_SKETCH_SIZE)
    merged_sketch = F.kll_merge_agg_bigint("sketch", DELAY_SKETCH_SIZE)
    return (
        logs.filter(delay_micros.isNotNull())
        .groupBy("log_name", "game_name", _merge_group())
        .agg(F.count("*").alias("events"), sketch.alias("sketch"))
        .groupBy("log_name", "game_name")
        .agg(F.sum("events").alias("events"), merged_sketch.alias("sketch"))
        .select("*", F.posexplode(quantiles).alias("index", "micros"))
        .withColumn("delay_seconds", F.col("micros") / 1e6)
        .withColumn("permille", F.get(F.lit(list(permilles)), "index"))
        .select("log_name", "game_name", "permille", "events", "delay_seconds")
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find accounts estimated to produce at least ``min_share`` of events with a non-null uid."""
    if min_share * MAX_TRACKED_ACCOUNTS < 5:
        raise ValueError(f"a share of {min_share} is within the error of the sketch")
    max_tracked = F.lit(MAX_TRACKED_ACCOUNTS)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.to_json(F.struct(*ACCOUNT_KEYS)), max_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    frequent_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), max_tracked
    )
    return (
        events.filter(F.col("uid").isNotNull())
        .groupBy(_merge_group())
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Group by a constant so empty input yields no group. Spark fails to combine zero sketches.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_logins"))
        .select(F.inline(frequent_items), "total_logins")
        .filter(F.col("count") >= min_share * F.col("total_logins"))
        .withColumn("account", F.from_json("item", string_schema(*ACCOUNT_KEYS)))
        .select("account.*", F.col("count").alias("logins"), "total_logins")
    )


def _uid_hash() -> Column:
    """Hash the uid, because sketches ignore empty strings and ``''`` is a valid uid."""
    return F.xxhash64("uid")


def _merge_group() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
