"""Reports that require raw ad insights: by attribution window, action type and individual ad.

The API returns duplicate rows, so each report drops exact duplicates first.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.attribution import (
    CLICK_WINDOW,
    SKAN_WINDOW,
    VIEW_WINDOW,
    get_install_action,
    get_window_conversions,
)
from playledger.functions.dates import valid_day
from playledger.functions.metrics import amount, safe_divide, total
from playledger.functions.names import Aliases
from playledger.operators.cost import with_game_name
from playledger.schemas import AMOUNT


def compute_installs_by_window(insights: DataFrame) -> DataFrame:
    """Compute installs and cost per install by campaign for each attribution window."""
    action = F.col("action")
    click_installs = F.col("click_installs")
    view_installs = F.col("view_installs")
    return (
        insights.distinct()
        .withColumn("action", get_install_action(F.col("actions")))
        .groupBy("campaign_name")
        .agg(
            total(amount(F.col("spend"))).alias("spend"),
            F.sum(get_window_conversions(action, CLICK_WINDOW)).alias("click_installs"),
            F.sum(get_window_conversions(action, VIEW_WINDOW)).alias("view_installs"),
            F.sum(get_window_conversions(action, SKAN_WINDOW)).alias("skan_installs"),
        )
        .withColumns(
            {
                "cpi_click": safe_divide("spend", click_installs),
                "cpi_click_view": safe_divide("spend", click_installs + view_installs),
                "cpi_skan": safe_divide("spend", "skan_installs"),
            }
        )
    )


def compute_action_costs(insights: DataFrame) -> DataFrame:
    """Compute conversions and CPA per campaign and action type, using total campaign spend."""
    action = F.col("action")
    conversions = get_window_conversions(action, CLICK_WINDOW) + get_window_conversions(
        action, VIEW_WINDOW
    )
    # Count a report's spend once: on its first action, or on its only row if it has no actions.
    first_row_spend = F.when(
        F.coalesce("position", F.lit(0)) == 0, amount(F.col("spend"))
    )
    campaign_spend = (
        F.sum("spend").over(Window.partitionBy("campaign_name")).cast(AMOUNT)
    )
    return (
        insights.distinct()
        .select(
            "campaign_name",
            "spend",
            F.posexplode_outer("actions").alias("position", "action"),
        )
        .groupBy("campaign_name", action["action_type"].alias("action_type"))
        .agg(
            F.sum(conversions).alias("conversions"),
            F.sum(first_row_spend).alias("spend"),
        )
        .withColumn("campaign_spend", campaign_spend)
        .filter(F.col("action_type").isNotNull())
        .withColumn("cost_per_action", safe_divide("campaign_spend", "conversions"))
        .drop("spend")
    )


def compute_fatigue_curve(
    insights: DataFrame, aliases: Aliases | None = None
) -> DataFrame:
    """Compute each game's click-through rate by days since an ad was first reported."""
    daily_ad_metrics = (
        with_game_name(insights.distinct(), aliases)
        .withColumn("day", valid_day(F.col("date_start")))
        .filter(F.col("day").isNotNull())
        .groupBy("ad_name", "game_name", "day")
        .agg(
            *[
                F.sum(amount(F.col(name))).alias(name)
                for name in ("impressions", "clicks")
            ]
        )
    )
    launch_date = F.min("day").over(Window.partitionBy("ad_name"))
    launch_ctr = F.max(F.when(F.col("days_live") == 0, F.col("ctr")))
    return (
        daily_ad_metrics.withColumn("days_live", F.datediff("day", launch_date))
        .groupBy("game_name", "days_live")
        .agg(
            F.count("*").alias("ads"),
            total("impressions").alias("impressions"),
            total("clicks").alias("clicks"),
        )
        .withColumn("ctr", safe_divide("clicks", "impressions"))
        .withColumn(
            "relative_ctr",
            safe_divide("ctr", launch_ctr.over(Window.partitionBy("game_name"))),
        )
    )
