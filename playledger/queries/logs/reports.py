"""Tables, data quality checks and estimates derived directly from the logs."""

from pyspark.sql import DataFrame, SparkSession

from playledger.audits.logs import (
    summarize_log_quality,
    count_late_arriving_accounts,
    find_unregistered_accounts,
)
from playledger.operators.events import parse_events
from playledger.operators.first_logins import get_first_and_return_logins
from playledger.operators.sessions import sessionize
from playledger.plans import publishing
from playledger.queries import study
from playledger.reports import estimates
from playledger.reports.logins import compute_daily_totals
from playledger.sources.inputs import read_input
from playledger.sources.warehouse import Warehouse


def parse_event_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Parse both logs into one typed event table, partitioned by local date."""
    return publishing.publish_events(
        Warehouse.scratch(spark), study.read_combined_logs(spark, folder)
    ).read()


def event_log_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count malformed, duplicate and late events per log, game and arrival date."""
    return summarize_log_quality(study.read_combined_logs(spark, folder))


def late_login_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the daily active users a 02:00 nightly run would miss due to late-arriving logins."""
    return count_late_arriving_accounts(study.logins(spark, folder))


def orphan_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts that logged in but never registered, and so have no activity bitmap."""
    return find_unregistered_accounts(
        study.logins(spark, folder),
        study.read_registrations(spark, folder),
        read_input(spark, folder, "user_registry"),
    )


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct users and logins per game and day from the active accounts table."""
    login_log = read_input(spark, folder, "login_log")
    active_accounts = publishing.publish_active_accounts(
        Warehouse.scratch(spark), login_log
    )
    return compute_daily_totals(active_accounts.read())


def login_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each account's logins, splitting on inactivity gaps of more than 30 minutes."""
    return sessionize(study.logins(spark, folder))


def time_to_first_login(spark: SparkSession, folder: str) -> DataFrame:
    """Find each registered account's first login and first return login on a later day."""
    return get_first_and_return_logins(
        study.read_registrations(spark, folder), study.logins(spark, folder)
    )


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users from stored daily sketches."""
    login_log = read_input(spark, folder, "login_log")
    sketches = publishing.publish_user_sketches(Warehouse.scratch(spark), login_log)
    return estimates.estimate_active_users(sketches.read())


def approx_weekly_return(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many of each week's users return the following week."""
    return estimates.estimate_weekly_returning_users(study.logins(spark, folder))


def approx_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate arrival delay quantiles, for choosing the job schedule and lookback window."""
    return estimates.estimate_arrival_delay_quantiles(
        study.read_combined_logs(spark, folder)
    )


def approx_heavy_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: automated accounts that generate a large share of all logins."""
    return estimates.find_heavy_hitters(
        parse_events(read_input(spark, folder, "login_log"))
    )
