"""User acquisition cost reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions import bitmaps
from playledger.functions.dates import week_start
from playledger.functions.metrics import safe_divide, total
from playledger.schemas import AMOUNT


def compute_registration_costs(costs: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate spend, attributed installs and new users per day, game and OS in either input."""
    ad_spend = costs.select("day", "game_name", "os", "spend", "install")
    registrations = users.withColumnRenamed("reg_date", "day")
    return (
        ad_spend.unionByName(registrations, allowMissingColumns=True)
        .groupBy("day", "game_name", "os")
        .agg(
            total("spend").alias("spend"),
            total("install").alias("installs"),
            F.count("uid").alias("new_users"),
        )
        .withColumn("cost_per_user", safe_divide("spend", "new_users"))
        .withColumn("users_per_install", safe_divide("new_users", "installs"))
    )


def compute_retained_player_costs(
    costs: DataFrame, players: DataFrame, as_of: date
) -> DataFrame:
    """Compute the cost per day-7 retained player by weekly cohort, game and OS.

    A cohort must have a non-null game and OS, and both spend and players. Spend and registrations
    from the last seven days are excluded because their day-7 retention is not yet known.
    """
    retained = bitmaps.is_active(F.col("bitmap"), 7).alias("retained")
    ad_spend = costs.select("day", "game_name", "os", "spend")
    registrations = players.select(
        F.col("reg_date").alias("day"), "game_name", "os", retained
    )
    return (
        ad_spend.unionByName(registrations, allowMissingColumns=True)
        .dropna(subset=["game_name", "os"])
        .filter(F.col("day") <= as_of - timedelta(days=7))
        .groupBy(week_start(F.col("day")).alias("week_start"), "game_name", "os")
        .agg(
            F.sum("spend").cast(AMOUNT).alias("spend"),
            F.count("retained").alias("players"),
            F.count_if("retained").alias("retained_d7"),
        )
        .filter(F.col("spend").isNotNull() & (F.col("players") > 0))
        .withColumn("cost_per_retained", safe_divide("spend", "retained_d7"))
    )
