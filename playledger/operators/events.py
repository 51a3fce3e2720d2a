"""Parse raw registration and login logs into typed events."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.days import ONE_DAY, REPORTING_ZONE, day_start
from playledger.functions.dates import local_day
from playledger.functions.json_text import is_valid_json, extract_json_scalar
from playledger.functions.names import os_from_platform
from playledger.operators.relational import union_tagged, with_column_evaluated_once
from playledger.schemas import ACCOUNT_KEYS, USER_KEYS


def union_logs(register_log: DataFrame, login_log: DataFrame) -> DataFrame:
    """Union the registration and login logs, tagging each row's source in ``log_name``."""
    return union_tagged("log_name", {"register": register_log, "login": login_log})


def filter_log_by_date_range(
    log: DataFrame, first: date | None, last: date, zone: str = REPORTING_ZONE
) -> DataFrame:
    """Filter the log to the local dates from ``first`` (unbounded if None) through ``last``.

    The predicate is a timestamp range, so it is pushed down to the scan, ahead of any parsing.
    """
    filtered = log.filter(F.col("time") < day_start(last + ONE_DAY, zone))
    return (
        filtered.filter(F.col("time") >= day_start(first, zone)) if first else filtered
    )


def parse_events(log: DataFrame, zone: str = REPORTING_ZONE) -> DataFrame:
    """Add the local ``day``, ``uid``, ``os`` and a ``readable`` flag for parseable JSON payloads."""
    data = F.col("data")
    return with_column_evaluated_once(
        log, "uid", extract_json_scalar(data, "uid")
    ).withColumns(
        {
            "day": local_day(F.col("time"), zone),
            "os": os_from_platform(extract_json_scalar(data, "platform")),
            "readable": F.col("uid").isNotNull() | is_valid_json(data),
        }
    )


def validate_events(log: DataFrame, zone: str = REPORTING_ZONE) -> DataFrame:
    """Parse events and add a rejection ``reason`` for a null timestamp, invalid JSON or a null uid.

    Only rejected events keep their payload.
    """
    reason = (
        F.when(F.col("time").isNull(), "no_time")
        .when(~F.col("readable"), "invalid_json")
        .when(F.col("uid").isNull(), "no_uid")
    )
    validated = parse_events(log, zone).withColumn("reason", reason).drop("readable")
    return validated.withColumn(
        "data", F.when(F.col("reason").isNotNull(), F.col("data"))
    )


def get_valid_events(log: DataFrame, zone: str = REPORTING_ZONE) -> DataFrame:
    """Return the parsed events that have a timestamp and a uid, including duplicates."""
    timestamped = log.filter(F.col("time").isNotNull())
    return (
        parse_events(timestamped, zone)
        .filter(F.col("uid").isNotNull())
        .drop("data", "readable")
    )


def collect_login_days(logins: DataFrame) -> DataFrame:
    """Collect each account's distinct login dates into ``days``.

    The set is aggregated map-side, and its size is bounded by the number of days, not of logins.
    """
    return logins.groupBy(*ACCOUNT_KEYS).agg(F.collect_set("day").alias("days"))


def get_first_registrations(registrations: DataFrame) -> DataFrame:
    """Return one row per user, with the earliest registration date as ``reg_date``."""
    return registrations.groupBy(*USER_KEYS).agg(F.min("day").alias("reg_date"))
