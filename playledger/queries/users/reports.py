"""Growth, retention and engagement queries, as of the latest snapshot."""

from pyspark.sql import DataFrame, SparkSession

from playledger.models.churn import score_churn, train_churn_model, add_churn_labels
from playledger.models.forecast import forecast_states
from playledger.models.regressions import fit_retention_power_law
from playledger.models.segments import fit_segments
from playledger.operators.events import filter_log_by_date_range, get_valid_events
from playledger.operators.spells import get_player_active_intervals
from playledger.plans.publishing import export_lapsed_accounts
from playledger.queries import study
from playledger.reports import engagement, registrations, retention
from playledger.sources.inputs import read_input
from playledger.sources.scratch import new_scratch_path
from playledger.sources.warehouse import Warehouse


def registration_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily, weekly and cumulative new users per game and OS."""
    return registrations.compute_daily_growth(study.users(spark, folder))


def cross_game_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the accounts shared by each pair of games, and how many joined each game first."""
    return registrations.compute_game_overlap(study.users(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute day-N and rolling retention for each registration cohort."""
    return retention.compute_cohort_retention(study.players(spark, folder))


def weekly_growth_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, retained, resurrected and churned players per game and week."""
    return retention.compute_growth_accounting(
        study.players(spark, folder), study.LAST_SNAPSHOT
    )


def player_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each game's survival curve, censoring players who have not churned."""
    return retention.compute_survival_curve(study.players(spark, folder))


def active_users_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact DAU, WAU and MAU over each game's full history."""
    return engagement.compute_rolling_active_users(
        study.players(spark, folder), study.LAST_SNAPSHOT
    )


def player_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each player's active days, recency, streaks, gaps and reactivations."""
    return engagement.build_activity_profiles(study.players(spark, folder))


def activity_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's runs of consecutive active days as date intervals."""
    return get_player_active_intervals(
        study.players(spark, folder), study.LAST_SNAPSHOT
    )


def engagement_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a histogram of active days in the last 28 days, for players with enough history."""
    return engagement.compute_active_days_histogram(study.players(spark, folder))


def lapsed_player_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export win-back audiences of recently lapsed accounts to CSV and read them back."""
    players = study.players(spark, folder)
    return export_lapsed_accounts(
        Warehouse.scratch(spark), players, study.LAST_SNAPSHOT
    )


def retention_curve_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a power-law retention curve per game and OS and project it over six months."""
    return fit_retention_power_law(study.players(spark, folder))


def active_player_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast how many current players will be active, cooling or dormant over the next 30 days."""
    return forecast_states(study.players(spark, folder), study.LAST_SNAPSHOT)


def churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each player's next-week churn probability and add labels from the login log."""
    players = study.players(spark, folder)
    model_path = new_scratch_path(spark, "churn-model")
    train_churn_model(players, model_path)
    login_log = read_input(spark, folder, "login_log")
    next_week_logins = filter_log_by_date_range(
        login_log, study.RUN_DAY, study.END_OF_WEEK
    )
    return add_churn_labels(
        score_churn(players, model_path), get_valid_events(next_week_logins)
    )


def player_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster recently active players into up to five behavioral segments."""
    players = study.players(spark, folder)
    segmentation = fit_segments(players)
    segmentation.save_means(spark, new_scratch_path(spark, "segment-means"))
    return segmentation.assign(players)
