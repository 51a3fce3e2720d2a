"""Player retention, survival and growth accounting reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions import bitmaps
from playledger.functions.dates import week_start
from playledger.functions.metrics import safe_divide
from playledger.operators.relational import fill_missing_days

RETENTION_DAYS = (1, 3, 7, 14, 30, 60, 90)


def compute_cohort_retention(
    players: DataFrame, days: Sequence[int] = RETENTION_DAYS
) -> DataFrame:
    """Compute retention for each registration cohort and each day N it has reached.

    ``retained`` counts players active on day N, and ``rolling_retained`` those active on or after it.
    """
    bitmap, day_n = F.col("bitmap"), F.col("day_n")
    return (
        players.withColumn("lifetime", bitmaps.lifetime(bitmap))
        .withColumn("day_n", F.explode(F.lit(list(days))))
        .filter(day_n < F.octet_length(bitmap))
        .groupBy("game_name", "os", "reg_date", "day_n")
        .agg(
            F.count("*").alias("cohort_size"),
            F.count_if(bitmaps.is_active(bitmap, day_n)).alias("retained"),
            F.count_if(F.col("lifetime") >= day_n).alias("rolling_retained"),
        )
        .withColumn("retention", safe_divide("retained", "cohort_size"))
    )


def compute_survival_curve(players: DataFrame, churn_after_days: int = 14) -> DataFrame:
    """Compute each game's Kaplan-Meier survival curve.

    Players inactive for fewer than ``churn_after_days`` days are censored.
    """
    bitmap = F.col("bitmap")
    is_churned = F.octet_length(bitmap) - 1 - F.col("lifetime") >= churn_after_days
    game_window = Window.partitionBy("game_name")
    at_risk = F.sum(F.col("churned") + F.col("censored")).over(
        game_window.orderBy(F.desc("lifetime"))
    )
    survival = F.product(1 - safe_divide("churned", "at_risk")).over(
        game_window.orderBy("lifetime")
    )
    return (
        players.withColumn("lifetime", bitmaps.lifetime(bitmap))
        .groupBy("game_name", "lifetime")
        .agg(
            F.count_if(is_churned).alias("churned"),
            F.count_if(~is_churned).alias("censored"),
        )
        .select(
            "game_name", "lifetime", at_risk.alias("at_risk"), "churned", "censored"
        )
        .withColumn("survival", survival)
    )


def compute_growth_accounting(players: DataFrame, as_of: date) -> DataFrame:
    """Count active, new, retained, resurrected and churned players per game and week."""
    week_aligned_bitmap = F.concat(
        F.repeat(F.lit("0"), F.weekday("reg_date")),
        bitmaps.trim_trailing_inactive_days(F.col("bitmap")),
    )
    week_index = F.col("index")
    weekly_counts = (
        players.withColumn(
            "weeks", F.regexp_extract_all(week_aligned_bitmap, F.lit(".{1,7}"), 0)
        )
        .select("*", F.posexplode_outer("weeks").alias("index", "week"))
        .filter(F.col("week").contains("1"))
        .withColumn(
            "week_start", F.date_add(week_start(F.col("reg_date")), week_index * 7)
        )
        .groupBy("game_name", "week_start")
        .agg(
            F.count("*").alias("active"),
            F.count_if(week_index == 0).alias("new_players"),
            F.count_if(F.get("weeks", week_index - 1).contains("1")).alias("retained"),
        )
    )
    game_window = Window.partitionBy("game_name").orderBy("week_start")
    prior_week_active = F.lag("active", 1, 0).over(game_window)
    return (
        fill_missing_days(
            weekly_counts, ["game_name"], "week_start", through=F.lit(as_of), step=7
        )
        .withColumn(
            "resurrected", F.col("active") - F.col("new_players") - F.col("retained")
        )
        .withColumn("churned", prior_week_active - F.col("retained"))
    )
