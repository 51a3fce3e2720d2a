"""Campaign cost and performance reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.models.budget import backtest_curves, plan_budget
from playledger.models.install_rate import (
    aggregate_by_audience,
    predict_installs,
    train_install_rates,
)
from playledger.models.regressions import estimate_organic_registrations
from playledger.plans.publishing import publish_campaign_kpis
from playledger.queries import study
from playledger.reports import acquisition, campaigns, conversions
from playledger.sources.inputs import read_input
from playledger.sources.scratch import new_scratch_path
from playledger.sources.warehouse import Warehouse


def campaign_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return daily spend, CTR, CPM and cost per install for each campaign."""
    return publish_campaign_kpis(
        Warehouse.scratch(spark), study.costs(spark, folder)
    ).read()


def audience_cost_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate spend and installs for every combination of game, OS, age band and gender."""
    return campaigns.build_audience_cube(study.costs(spark, folder))


def rolling_cost_per_install(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each campaign's rolling seven-day cost per install with the previous week's."""
    return campaigns.compute_rolling_install_cost(study.costs(spark, folder))


def top_campaigns_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five campaigns by installs for each game and week."""
    return campaigns.get_weekly_top_campaigns(study.costs(spark, folder))


def spend_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when a campaign spent over three times, or under a third of, its baseline."""
    return campaigns.detect_spend_anomalies(study.costs(spark, folder))


def attribution_window_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each campaign's installs and cost per install across attribution windows."""
    return conversions.compute_installs_by_window(
        read_input(spark, folder, "ad_insights")
    )


def campaign_action_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cost per conversion for each campaign and reported action type."""
    return conversions.compute_action_costs(read_input(spark, folder, "ad_insights"))


def ad_fatigue_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how click-through rate decays with ad age for each game."""
    return conversions.compute_fatigue_curve(
        read_input(spark, folder, "ad_insights"), study.GAME_ALIASES
    )


def cost_per_registration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily spend and attributed installs with actual registrations."""
    return acquisition.compute_registration_costs(
        study.costs(spark, folder), study.users(spark, folder)
    )


def cost_per_retained_player(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ad cost per player retained after seven days, by weekly cohort."""
    costs = study.costs(spark, folder)
    players = study.players(spark, folder)
    return acquisition.compute_retained_player_costs(
        costs, players, study.LAST_SNAPSHOT
    )


def organic_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily organic registrations and incremental registrations per install."""
    return estimate_organic_registrations(
        study.costs(spark, folder), study.users(spark, folder)
    )


def install_rate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on earlier days and return actual and predicted holdout installs per audience."""
    costs = study.costs(spark, folder)
    model_path = new_scratch_path(spark, "install-rates")
    is_holdout = F.col("day") > study.LAST_TRAINING_DAY
    train_install_rates(costs.filter(~is_holdout), model_path)
    return predict_installs(aggregate_by_audience(costs.filter(is_holdout)), model_path)


def budget_reallocation(spark: SparkSession, folder: str) -> DataFrame:
    """Reallocate last week's budget across active campaigns to retain more players."""
    costs = study.costs(spark, folder)
    players = study.players(spark, folder)
    return plan_budget(costs, players, study.LAST_SNAPSHOT)


def second_account_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Reallocate last week's budget for the second ad account.

    Its budgets vary over time, which makes it possible to estimate returns on spend.
    """
    costs = study.costs(spark, folder, "budget_staging")
    players = study.players(spark, folder)
    return plan_budget(costs, players, study.LAST_SECOND_ACCOUNT_DAY)


def response_curve_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the second account's response curves on March after fitting on earlier data."""
    return backtest_curves(
        study.costs(spark, folder, "budget_staging"), study.LAST_SNAPSHOT
    )
