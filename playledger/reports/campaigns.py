"""Campaign performance reports built from the cost rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.dates import week_start
from playledger.functions.metrics import safe_divide, total
from playledger.operators.joins import join_null_safe
from playledger.operators.relational import trailing_days_window
from playledger.schemas import AMOUNT

AUDIENCE_KEYS = ["game_name", "os", "age", "gender"]


def compute_daily_kpis(costs: DataFrame) -> DataFrame:
    """Compute totals and rates per day, campaign and OS. Reach is non-additive, so it is omitted."""
    return (
        costs.groupBy("day", "campaign_name", "os", "game_name")
        .agg(
            total("spend").alias("spend"),
            total("impressions").alias("impressions"),
            total("clicks").alias("clicks"),
            total("install").alias("installs"),
        )
        .withColumns(
            {
                "ctr": safe_divide("clicks", "impressions"),
                "cpm": 1000 * safe_divide("spend", "impressions"),
                "cpi": safe_divide("spend", "installs"),
            }
        )
    )


def build_audience_cube(costs: DataFrame) -> DataFrame:
    """Aggregate totals for every grouping set of game, OS, age and gender.

    ``rolled_up`` is a bitmask of the columns outside the grouping set, from 8 for game to 1 for
    gender. The cube expands its input 16x, so the rows are pre-aggregated to its finest grain.
    """
    pre_aggregated = costs.groupBy(AUDIENCE_KEYS).agg(
        F.count("*").alias("cost_rows"),
        *[F.sum(name).alias(name) for name in ("spend", "impressions", "install")],
    )
    measures = ["cost_rows", "spend", "impressions", "installs"]
    return (
        pre_aggregated.cube(*AUDIENCE_KEYS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("cost_rows").alias("cost_rows"),
            total("spend").alias("spend"),
            total("impressions").alias("impressions"),
            total("install").alias("installs"),
        )
        .select(
            "rolled_up",
            *AUDIENCE_KEYS,
            *measures,
            safe_divide("spend", "installs").alias("cpi"),
        )
    )


def compute_rolling_install_cost(costs: DataFrame) -> DataFrame:
    """Compute CPI per campaign and day for the trailing seven days and the seven days before."""
    window_7d = trailing_days_window(["campaign_name"], "day", 6)
    prior_window_7d = trailing_days_window(["campaign_name"], "day", 13, 7)
    cumulative_window = window_7d.rangeBetween(Window.unboundedPreceding, 0)
    spend = F.sum("spend")
    installs = F.sum("installs")
    return _aggregate_by_campaign_day(costs).select(
        "campaign_name",
        "day",
        spend.over(window_7d).cast(AMOUNT).alias("spend_7d"),
        installs.over(window_7d).cast(AMOUNT).alias("installs_7d"),
        safe_divide(spend.over(window_7d), installs.over(window_7d)).alias("cpi_7d"),
        safe_divide(spend.over(prior_window_7d), installs.over(prior_window_7d)).alias(
            "cpi_prior_7d"
        ),
        spend.over(cumulative_window).cast(AMOUNT).alias("spend_to_date"),
    )


def detect_spend_anomalies(
    costs: DataFrame, factor: int = 3, lookback_days: int = 14, min_days: int = 7
) -> DataFrame:
    """Find days when a campaign's spend is over ``factor`` times above or below its trailing median.

    The median stays doubled until the final select so that all comparisons use exact decimals.
    """
    lookback_window = trailing_days_window(["campaign_name"], "day", lookback_days, 1)
    baseline_days = F.array_size("recent")
    lower, upper = (
        F.get("recent", F.shiftright(size, 1))
        for size in (baseline_days - 1, baseline_days)
    )
    twice_median = lower + upper
    twice_spend = F.col("spend") + F.col("spend")
    direction = F.when(twice_spend > twice_median * factor, "spike").when(
        twice_spend * factor < twice_median, "drop"
    )
    return (
        _aggregate_by_campaign_day(costs)
        .withColumn(
            "recent", F.sort_array(F.collect_list("spend").over(lookback_window))
        )
        .filter(
            (baseline_days >= min_days) & (twice_median > 0) & direction.isNotNull()
        )
        .select(
            "campaign_name",
            "day",
            F.col("spend").cast(AMOUNT),
            (twice_median.cast("double") / 2).alias("baseline"),
            baseline_days.alias("baseline_days"),
            direction.alias("direction"),
        )
    )


def get_weekly_top_campaigns(costs: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top campaigns by installs per week and game, breaking ties by lowest spend."""
    group_keys = ["week_start", "game_name"]
    campaigns = (
        costs.groupBy(
            week_start(F.col("day")).alias("week_start"), "game_name", "campaign_name"
        )
        .agg(total("install").alias("installs"), total("spend").alias("spend"))
        .filter(F.col("installs") > 0)
    )
    rank_window = Window.partitionBy(group_keys).orderBy(
        F.desc("installs"), "spend", "campaign_name"
    )
    # With only a ranking function in the window, Spark can apply the group limit before the shuffle.
    top_campaigns = campaigns.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n)
    totals = campaigns.groupBy(group_keys).agg(F.sum("installs").alias("all_installs"))
    install_share = safe_divide("installs", "all_installs").alias("install_share")
    return join_null_safe(top_campaigns, totals, group_keys, "inner").select(
        *group_keys, "place", "campaign_name", "installs", "spend", install_share
    )


def _aggregate_by_campaign_day(costs: DataFrame) -> DataFrame:
    return costs.groupBy("campaign_name", "day").agg(
        F.sum("spend").alias("spend"), F.sum("install").alias("installs")
    )
