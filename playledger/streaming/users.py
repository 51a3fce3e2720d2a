"""Streaming updates to the user registry and activity bitmaps between nightly snapshots."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from playledger.days import REPORTING_ZONE
from playledger.functions import bitmaps
from playledger.operators.activity import PLAYER_COLUMNS
from playledger.operators.events import (
    get_first_registrations,
    collect_login_days,
    get_valid_events,
)
from playledger.operators.registry import earliest_registrations
from playledger.schemas import (
    ACCOUNT_KEYS,
    DATE,
    STRING,
    USER_KEYS,
    record,
    string_schema,
)
from playledger.sources.warehouse import Warehouse
from playledger.streaming.runner import run_stream
from playledger.streaming.sinks import MergeOnReadTable

LIVE_USER_SCHEMA = record(string_schema(*USER_KEYS), reg_date=DATE)
PLAYER_OR_LOGIN_DAYS_SCHEMA = record(
    LIVE_USER_SCHEMA, bitmap=STRING, days=ArrayType(DATE)
)


def live_registry(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the table with one row per user and their earliest known registration date."""
    return MergeOnReadTable(
        warehouse, "live_registry", LIVE_USER_SCHEMA, earliest_registrations
    )


def live_activity(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the table with one row per player and their current activity bitmap."""
    return MergeOnReadTable(
        warehouse, "live_activity", PLAYER_OR_LOGIN_DAYS_SCHEMA, _merge_login_bitmaps
    )


def follow_registrations(
    warehouse: Warehouse,
    initial_users: DataFrame,
    register_log: DataFrame,
    zone: str = REPORTING_ZONE,
    interval: str | None = None,
) -> MergeOnReadTable:
    """Upsert streamed registrations. A late event can only move a registration date earlier."""
    registry = live_registry(warehouse)
    registry.start_from(initial_users)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        registry.apply(get_first_registrations(batch_df), batch_id)

    stream = get_valid_events(register_log, zone).select(*USER_KEYS, "day")
    run_stream(warehouse, "live_registry", stream, process_batch, interval)
    registry.compact()
    return registry


def follow_logins(
    warehouse: Warehouse,
    initial_players: DataFrame,
    login_log: DataFrame,
    through: date,
    zone: str = REPORTING_ZONE,
    interval: str | None = None,
) -> MergeOnReadTable:
    """Update the initial players' bitmaps from streamed logins, for all days up to ``through``.

    The first run sets the players and the end date; a restart reuses them. Each micro-batch
    only appends login days per account, without reading player rows. The days are merged into
    the bitmaps on read and during compaction.
    """
    bitmap = F.col("bitmap")
    reg_date = F.col("reg_date")
    activity = live_activity(warehouse)
    activity.start_from(
        initial_players.withColumn(
            "bitmap", bitmaps.resize_to_date(bitmap, reg_date, F.lit(through))
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        activity.apply(collect_login_days(batch_df), batch_id)

    stream = get_valid_events(login_log, zone).select(*ACCOUNT_KEYS, "day")
    run_stream(warehouse, "live_activity", stream, process_batch, interval)
    activity.compact()
    return activity


def _merge_login_bitmaps(stored: DataFrame) -> DataFrame:
    """Merge each account's stored login days into its players' activity bitmaps.

    An interrupted compaction leaves duplicate player rows. The newer bitmap contains every bit
    set in the older one, so taking the maximum deduplicates them safely.
    """
    bitmap, days = F.col("bitmap"), F.col("days")
    grouped_players = stored.filter(days.isNull()).groupBy(*USER_KEYS, "reg_date")
    logins = stored.select(*ACCOUNT_KEYS, F.explode(days).alias("day"))
    return (
        grouped_players.agg(F.max(bitmap).alias("bitmap"))
        .join(collect_login_days(logins), ACCOUNT_KEYS, "left")
        .withColumn("bitmap", bitmaps.mark_days_active(bitmap, F.col("reg_date"), days))
        .select(PLAYER_COLUMNS)
    )
