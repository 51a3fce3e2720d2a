"""Publish derived tables and exports for downstream consumers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.days import REPORTING_ZONE, Day, run_day
from playledger.operators.events import (
    filter_log_by_date_range,
    validate_events,
    get_valid_events,
)
from playledger.operators.screening import filter_accepted, filter_rejected
from playledger.plans import layouts
from playledger.reports.campaigns import compute_daily_kpis
from playledger.reports.engagement import find_lapsed_accounts
from playledger.reports.estimates import build_daily_user_sketches
from playledger.reports.logins import count_logins_by_account_day
from playledger.sources.scratch import materialize
from playledger.sources.tables import Table
from playledger.sources.warehouse import Warehouse


def publish_events(
    warehouse: Warehouse,
    logs: DataFrame,
    day: Day | None = None,
    zone: str = REPORTING_ZONE,
) -> Table:
    """Write typed events from ``union_logs`` for one day or all days, and quarantine invalid rows.

    Rows without a timestamp have no day, so only a full refresh processes them. The logs are parsed
    once and materialized in shared storage, and both tables are written from that result.
    """
    validated = materialize(
        validate_events(_filter_log_by_day(logs, day, zone), zone), "screened-events"
    )
    events = filter_accepted(validated).withColumnsRenamed(
        {"time": "event_time", "day": "event_day"}
    )
    warehouse.replace(layouts.REJECTED_EVENTS, filter_rejected(validated), _days(day))
    return warehouse.replace(layouts.EVENTS, events, _days(day))


def publish_active_accounts(
    warehouse: Warehouse,
    login_log: DataFrame,
    day: Day | None = None,
    zone: str = REPORTING_ZONE,
) -> Table:
    """Write daily login counts per account, for one day or all days."""
    logins = get_valid_events(_filter_log_by_day(login_log, day, zone), zone)
    return warehouse.replace(
        layouts.ACTIVE_ACCOUNTS, count_logins_by_account_day(logins), _days(day)
    )


def publish_user_sketches(
    warehouse: Warehouse,
    login_log: DataFrame,
    day: Day | None = None,
    zone: str = REPORTING_ZONE,
) -> Table:
    """Write mergeable sketches of each game's daily distinct users, for one day or all days."""
    logins = get_valid_events(_filter_log_by_day(login_log, day, zone), zone)
    return warehouse.replace(
        layouts.USER_SKETCHES, build_daily_user_sketches(logins), _days(day)
    )


def publish_campaign_kpis(
    warehouse: Warehouse, costs: DataFrame, day: Day | None = None
) -> Table:
    """Write daily campaign KPIs, for one day or all days."""
    filtered_costs = (
        costs if day is None else costs.filter(F.col("day") == run_day(day))
    )
    return warehouse.replace(
        layouts.CAMPAIGN_KPIS, compute_daily_kpis(filtered_costs), _days(day)
    )


def export_lapsed_accounts(
    warehouse: Warehouse, players: DataFrame, as_of: date
) -> DataFrame:
    """Overwrite the win-back audience CSV files, partitioned by game, and read them back."""
    audiences = find_lapsed_accounts(players, as_of).withColumn(
        "game", F.url_encode("game_name")
    )
    return (
        warehouse.replace(layouts.LAPSED_AUDIENCES, audiences)
        .read()
        .drop("game")
        .fillna("")
    )


def _filter_log_by_day(log: DataFrame, day: Day | None, zone: str) -> DataFrame:
    return (
        log
        if day is None
        else filter_log_by_date_range(log, run_day(day), run_day(day), zone)
    )


def _days(day: Day | None) -> list[date] | None:
    return None if day is None else [run_day(day)]
