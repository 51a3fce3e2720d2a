"""Streaming log queries. Each replays the full logs and returns the final output table."""

from pyspark.sql import DataFrame, SparkSession

from playledger.sources.warehouse import Warehouse
from playledger.streaming import logins
from playledger.streaming.runner import replay_as_stream


def stream_login_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each login exactly once into a typed table partitioned by local date."""
    table = logins.ingest_logins(
        Warehouse.scratch(spark), replay_as_stream(spark, folder, "login_log")
    )
    return table.read().drop("batch_id")


def stream_hourly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact login and active user counts per game and hour."""
    stream = replay_as_stream(spark, folder, "login_log")
    return (
        logins.count_hourly_activity(Warehouse.scratch(spark), stream)
        .read()
        .drop("day")
    )


def stream_login_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert on accounts with five or more logins within an hour, a symptom of crash loops."""
    stream = replay_as_stream(spark, folder, "login_log")
    return logins.alert_on_bursts(Warehouse.scratch(spark), stream).read().drop("day")


def stream_registration_activation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each registration and whether a login followed within an hour."""
    streams = replay_as_stream(spark, folder, "register_log"), replay_as_stream(
        spark, folder, "login_log"
    )
    return (
        logins.track_activations(Warehouse.scratch(spark), *streams).read().drop("day")
    )
