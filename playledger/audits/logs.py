"""Audits for malformed, duplicate, late-arriving and unattributable events in the server logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.days import REPORTING_ZONE
from playledger.functions.dates import local_day
from playledger.operators.events import parse_events
from playledger.schemas import ACCOUNT_KEYS


def summarize_log_quality(logs: DataFrame, zone: str = REPORTING_ZONE) -> DataFrame:
    """Count rows with each data quality issue, by ``log_name``, game and arrival day.

    Payloads are parsed map-side and duplicates are detected by hash, so no payload is shuffled.
    """
    group_keys = ["log_name", "game_name", "received_day"]
    dated_logs = logs.withColumn("received_day", local_day(F.col("received_at"), zone))
    digest = F.unhex(F.sha2("data", 256)).alias("digest")
    checks = {
        "no_time": F.col("time").isNull(),
        "bad_json": ~F.col("readable"),
        "no_uid": F.col("uid").isNull(),
        "no_os": F.col("os").isNull(),
        "late_rows": F.col("day") < F.col("received_day"),
    }
    row_count = F.col("copies")
    return (
        parse_events(dated_logs, zone)
        .groupBy(
            *group_keys,
            "time",
            digest,
            *[check.alias(name) for name, check in checks.items()],
        )
        .agg(F.count("*").alias("copies"))
        .groupBy(group_keys)
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(row_count - 1).alias("repeated_rows"),
            *[
                F.sum(F.when(F.col(name), row_count).otherwise(0)).alias(name)
                for name in checks
            ],
        )
    )


def count_late_arriving_accounts(
    logins: DataFrame, run_hour: int = 2, zone: str = REPORTING_ZONE
) -> DataFrame:
    """Count active accounts missed by the next day's run at ``run_hour``, by game and day.

    All of their logins arrived too late for that run, so their bits stay 0 until a repair.
    """
    shifted_arrival = F.timestamp_seconds(F.unix_seconds("known_at") - run_hour * 3600)
    is_late = local_day(shifted_arrival, zone) > F.col("day")
    return (
        logins.groupBy("game_name", "day", "uid")
        .agg(F.min("received_at").alias("known_at"))
        .groupBy("game_name", "day")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(is_late).alias("missed_users"),
            F.max("known_at").alias("complete_at"),
        )
    )


def find_unregistered_accounts(
    logins: DataFrame, registrations: DataFrame, registry: DataFrame
) -> DataFrame:
    """Find accounts that have logins but are in neither the registry nor the registration log.

    Logins are aggregated to one row per account before the join to avoid skew from hot keys.
    Spark pushes the join below the aggregation when the known accounts fit in a broadcast.
    """
    known_accounts = (
        registry.select(ACCOUNT_KEYS)
        .unionByName(registrations.select(ACCOUNT_KEYS))
        .distinct()
    )
    daily_logins = logins.groupBy(*ACCOUNT_KEYS, "day").agg(
        F.count_distinct("time").alias("logins"),
        F.min("time").alias("first_login"),
        F.max("time").alias("last_login"),
    )
    accounts = daily_logins.groupBy(ACCOUNT_KEYS).agg(
        F.sum("logins").alias("logins"),
        F.count("*").alias("active_days"),
        F.min("first_login").alias("first_login"),
        F.max("last_login").alias("last_login"),
    )
    return accounts.join(known_accounts, ACCOUNT_KEYS, "left_anti")
