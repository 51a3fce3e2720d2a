"""Dates, game settings and input readers shared by the predefined queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playledger.operators import activity, registry
from playledger.operators.cost import build_report_costs
from playledger.operators.events import union_logs, get_valid_events
from playledger.sources.inputs import read_input
from playledger.sources.tables import TableLayout
from playledger.sources.warehouse import Warehouse
from playledger.threads import run_concurrently

LAST_SNAPSHOT = date(2024, 2, 29)
RUN_DAY = date(2024, 3, 1)
END_OF_WEEK = date(2024, 3, 7)
END_OF_MONTH = date(2024, 3, 31)
REPAIR_DAY = date(2024, 2, 27)
EXPIRY_CUTOFF = date(2024, 2, 28)
FIRST_UNSETTLED_DAY = date(2024, 2, 23)
LAST_TRAINING_DAY = date(2024, 2, 15)
LAST_SECOND_ACCOUNT_DAY = date(2024, 3, 14)

OWN_TABLE_GAMES = ["tarnwick"]
SHARED_TABLE_GAMES = ["moplings", "quibloo"]
GAME_ALIASES = {"quiblo": "quibloo"}


def create_scratch_warehouse(
    spark: SparkSession, folder: str, *layouts: TableLayout
) -> Warehouse:
    """Create a scratch warehouse with a full copy of the input table for each layout."""
    warehouse = Warehouse.scratch(spark)

    def copy_table(layout: TableLayout) -> None:
        warehouse.replace(layout, read_input(spark, folder, layout.name))

    run_concurrently(spark, copy_table, layouts)
    return warehouse


def ad_reports(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the ad reports and the ad list."""
    return read_input(spark, folder, "ad_insights"), read_input(
        spark, folder, "ad_list"
    )


def read_raw_logs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the registration log and the login log."""
    return read_input(spark, folder, "register_log"), read_input(
        spark, folder, "login_log"
    )


def read_combined_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the registration and login logs."""
    return union_logs(*read_raw_logs(spark, folder))


def logins(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid events from the login log."""
    return get_valid_events(read_input(spark, folder, "login_log"))


def read_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid events from the registration log."""
    return get_valid_events(read_input(spark, folder, "register_log"))


def costs(spark: SparkSession, folder: str, staging: str = "ads_staging") -> DataFrame:
    """Build cost rows for all days in a staging table."""
    return build_report_costs(read_input(spark, folder, staging), GAME_ALIASES)


def users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct users in the latest registry snapshot."""
    return registry.users(read_input(spark, folder, "user_registry"), LAST_SNAPSHOT)


def players(spark: SparkSession, folder: str) -> DataFrame:
    """Return the players in the latest activity snapshot."""
    return activity.players(read_input(spark, folder, "user_activity"), LAST_SNAPSHOT)
