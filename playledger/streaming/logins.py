"""Streaming jobs for login ingestion, hourly activity, burst alerts and activations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.days import REPORTING_ZONE
from playledger.operators.events import union_logs, validate_events, get_valid_events
from playledger.operators.first_logins import (
    get_logins_near_registration,
    next_login_within,
)
from playledger.operators.screening import filter_accepted, filter_rejected
from playledger.plans.layouts import DAY_PARTITION_COLUMNS
from playledger.reports.logins import detect_login_bursts, compute_hourly_totals
from playledger.schemas import (
    ACCOUNT_KEYS,
    DATE,
    EVENT_LOG,
    BOOLEAN,
    TIMESTAMP,
    LONG,
    STRING,
    record,
    string_schema,
)
from playledger.sources.scratch import cached
from playledger.sources.tables import TableLayout, Table
from playledger.sources.warehouse import Warehouse
from playledger.streaming.hours import SECONDS_PER_HOUR, Hours
from playledger.streaming.runner import run_stream
from playledger.streaming.sinks import (
    batch_partitioned_layout,
    write_batch,
    write_deduplicated_batch,
)

LOGIN_SCHEMA = record(string_schema(*ACCOUNT_KEYS), time=TIMESTAMP, day=DATE)

LOGINS = batch_partitioned_layout(
    "logins",
    record(string_schema(*ACCOUNT_KEYS), event_time=TIMESTAMP, event_day=DATE),
    day="event_day",
    sort_by="event_time",
)
REJECTED_LOGINS = batch_partitioned_layout(
    "rejected_logins", record(EVENT_LOG, reason=STRING)
)
HOURLY_ACTIVITY = TableLayout(
    "hourly_activity",
    record(
        game_name=STRING, hour_start=TIMESTAMP, active_users=LONG, logins=LONG, day=DATE
    ),
    DAY_PARTITION_COLUMNS,
)
LOGIN_BURSTS = TableLayout(
    "login_bursts",
    record(string_schema(*ACCOUNT_KEYS), window_start=TIMESTAMP, logins=LONG, day=DATE),
    DAY_PARTITION_COLUMNS,
)
ACTIVATIONS = TableLayout(
    "activations",
    record(
        string_schema(*ACCOUNT_KEYS),
        registered_at=TIMESTAMP,
        first_login=TIMESTAMP,
        activated=BOOLEAN,
        day=DATE,
    ),
    DAY_PARTITION_COLUMNS,
)


def ingest_logins(
    warehouse: Warehouse,
    login_log: DataFrame,
    zone: str = REPORTING_ZONE,
    interval: str | None = None,
) -> Table:
    """Store logins by local date, deduplicated on account and time; quarantine invalid rows."""
    logins = warehouse.table(LOGINS)
    quarantine = warehouse.table(REJECTED_LOGINS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(quarantine, filter_rejected(batch_df), batch_id)
        valid_df = (
            filter_accepted(batch_df)
            .select(LOGIN_SCHEMA.names)
            .toDF(*ACCOUNT_KEYS, "event_time", "event_day")
        )
        hours = Hours.of(filter_accepted(batch_df), zone)
        write_deduplicated_batch(
            logins,
            valid_df,
            batch_id,
            nearby=lambda table: hours.read(table, "event_time"),
        )

    run_stream(
        warehouse,
        LOGINS.name,
        validate_events(login_log, zone),
        process_batch,
        interval,
    )
    return logins


def count_hourly_activity(
    warehouse: Warehouse,
    login_log: DataFrame,
    zone: str = REPORTING_ZONE,
    interval: str | None = None,
) -> Table:
    """Maintain exact login and active user counts per game and clock hour."""
    counts = warehouse.table(HOURLY_ACTIVITY)
    seen_logins = _seen_logins_table(warehouse, HOURLY_ACTIVITY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hours = Hours.of(batch_df, zone)
        write_deduplicated_batch(seen_logins, batch_df, batch_id, nearby=hours.read)
        hours.replace(
            counts, compute_hourly_totals(hours.read(seen_logins)), "hour_start"
        )

    stream_df = get_valid_events(login_log, zone).select(LOGIN_SCHEMA.names)
    run_stream(warehouse, HOURLY_ACTIVITY.name, stream_df, process_batch, interval)
    return counts


def alert_on_bursts(
    warehouse: Warehouse,
    login_log: DataFrame,
    min_logins: int = 5,
    zone: str = REPORTING_ZONE,
    interval: str | None = None,
) -> Table:
    """Maintain one alert per account and one-hour window with at least ``min_logins`` logins."""
    alerts = warehouse.table(LOGIN_BURSTS)
    seen_logins = _seen_logins_table(warehouse, LOGIN_BURSTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hours = Hours.of(batch_df, zone)
        write_deduplicated_batch(seen_logins, batch_df, batch_id, nearby=hours.read)
        start_hours = hours.with_previous()
        start_hours.replace(
            alerts,
            detect_login_bursts(start_hours.with_next().read(seen_logins), min_logins),
            "window_start",
        )

    stream_df = get_valid_events(login_log, zone).select(LOGIN_SCHEMA.names)
    run_stream(warehouse, LOGIN_BURSTS.name, stream_df, process_batch, interval)
    return alerts


def track_activations(
    warehouse: Warehouse,
    register_log: DataFrame,
    login_log: DataFrame,
    zone: str = REPORTING_ZONE,
    interval: str | None = None,
) -> Table:
    """Upsert each registration with its first login within an hour, regardless of arrival order.

    A stored registration already has its earliest match from previous batches, so only a new login
    can change it. Stored logins are therefore read only for the hours of new registrations.
    """
    activations = warehouse.table(ACTIVATIONS)
    seen_logins = _seen_logins_table(warehouse, ACTIVATIONS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_login = F.col("log_name") == "login"
        logins_df = batch_df.filter(is_login).select(LOGIN_SCHEMA.names)
        new_registrations_df = batch_df.filter(~is_login)
        login_hours = Hours.of(logins_df, zone)
        registration_hours = Hours.of(new_registrations_df, zone)
        write_deduplicated_batch(
            seen_logins, logins_df, batch_id, nearby=login_hours.read
        )
        affected_hours = login_hours.with_previous().union(registration_hours)
        existing_df = affected_hours.read(activations, "registered_at")
        registrations_df = (
            new_registrations_df.select(
                *ACCOUNT_KEYS, "time", F.lit(None).alias("first_login")
            )
            .union(existing_df.select(*ACCOUNT_KEYS, "registered_at", "first_login"))
            .groupBy(*ACCOUNT_KEYS, "time")
            .agg(F.min("first_login").alias("first_login"))
        )
        prior_logins_df = (
            registration_hours.with_next()
            .read(seen_logins)
            .filter(F.col("batch_id") < batch_id)
        )
        candidates_df = (
            logins_df.select(*ACCOUNT_KEYS, "time")
            .union(prior_logins_df.select(*ACCOUNT_KEYS, "time"))
            .union(registrations_df.select(*ACCOUNT_KEYS, "first_login").dropna())
        )
        with (
            cached(registrations_df),
            cached(
                get_logins_near_registration(
                    registrations_df, candidates_df, SECONDS_PER_HOUR
                )
            ) as nearby_logins_df,
        ):
            activations_df = (
                next_login_within(registrations_df, nearby_logins_df, SECONDS_PER_HOUR)
                .withColumnRenamed("time", "registered_at")
                .withColumn("activated", F.col("first_login").isNotNull())
            )
            affected_hours.replace(activations, activations_df, "registered_at")

    logs_df = union_logs(register_log, login_log)
    stream_df = get_valid_events(logs_df, zone).select("log_name", *LOGIN_SCHEMA.names)
    run_stream(warehouse, ACTIVATIONS.name, stream_df, process_batch, interval)
    return activations


def _seen_logins_table(warehouse: Warehouse, output_layout: TableLayout) -> Table:
    """Open a job's deduplicated logins table. Each job has its own, as batch IDs are per job."""
    return warehouse.table(
        batch_partitioned_layout(
            f"{output_layout.name}_logins", LOGIN_SCHEMA, day="day", sort_by="time"
        )
    )
