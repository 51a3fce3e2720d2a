"""User snapshot loads and repairs. Each query runs on a scratch copy and returns what it wrote.

A scratch copy has no history to protect, so a missing base snapshot is treated as empty.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playledger.config import Config
from playledger.days import ONE_DAY, day_range
from playledger.plans import archiving, snapshot_loads, snapshot_repairs
from playledger.plans.layouts import ADS_STAGING, USER_ACTIVITY, USER_REGISTRY
from playledger.plans.nightly import run_nightly
from playledger.queries import study
from playledger.sources.inputs import Inputs, read_input
from playledger.sources.warehouse import Warehouse
from playledger.streaming.runner import replay_as_stream
from playledger.streaming.users import follow_logins, follow_registrations


def user_registry_one_game(spark: SparkSession, folder: str) -> DataFrame:
    """Load the run date's snapshot of a single-game registry."""
    return _load_next_registry_day(spark, folder, study.OWN_TABLE_GAMES)


def user_registry_multi_game(spark: SparkSession, folder: str) -> DataFrame:
    """Load the run date's snapshot of a multi-game registry."""
    return _load_next_registry_day(spark, folder, study.SHARED_TABLE_GAMES)


def user_activity_one_game(spark: SparkSession, folder: str) -> DataFrame:
    """Load the run date's snapshot of a single-game activity table."""
    return _load_next_activity_day(spark, folder, study.OWN_TABLE_GAMES)


def user_activity_multi_game(spark: SparkSession, folder: str) -> DataFrame:
    """Load the run date's snapshot of a multi-game activity table."""
    return _load_next_activity_day(spark, folder, study.SHARED_TABLE_GAMES)


def nightly_run(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a nightly run midway, restart it and return the sizes of the core tables."""
    warehouse = study.create_scratch_warehouse(
        spark, folder, ADS_STAGING, USER_REGISTRY, USER_ACTIVITY
    )
    config = Config(
        games=study.SHARED_TABLE_GAMES,
        inputs=Inputs(folder),
        warehouse=warehouse.root,
        database=warehouse.database,
        game_aliases=study.GAME_ALIASES,
    )
    run_args = (spark, f"{study.RUN_DAY:%Y%m%d}", "shared", {"shared": config})
    run_nightly(*run_args, allow_gap=True, stop_after=[USER_REGISTRY.name])
    return run_nightly(*run_args, allow_gap=True)


def user_registry_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a week of registry snapshots, with one row per day and user."""
    registry = snapshot_loads.load_registry_days(
        study.create_scratch_warehouse(spark, folder, USER_REGISTRY),
        read_input(spark, folder, "register_log"),
        base=study.LAST_SNAPSHOT,
        last=study.END_OF_WEEK,
        allow_gap=True,
    )
    return registry.read_days(day_range(study.RUN_DAY, study.END_OF_WEEK))


def user_activity_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a week of activity snapshots, with one row per day and player."""
    activity = snapshot_loads.load_activity_days(
        study.create_scratch_warehouse(spark, folder, USER_REGISTRY, USER_ACTIVITY),
        *study.read_raw_logs(spark, folder),
        base=study.LAST_SNAPSHOT,
        last=study.END_OF_WEEK,
        allow_gap=True,
    )
    return activity.read_days(day_range(study.RUN_DAY, study.END_OF_WEEK))


def user_activity_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the month-end activity snapshot using only the raw logs."""
    activity = snapshot_loads.rebuild_from_logs(
        Warehouse.scratch(spark),
        *study.read_raw_logs(spark, folder),
        study.END_OF_MONTH,
    )
    return activity.read_day(study.END_OF_MONTH)


def expire_snapshot_days(spark: SparkSession, folder: str) -> DataFrame:
    """Delete snapshots older than the cutoff and return daily row counts before and after."""
    warehouse = study.create_scratch_warehouse(
        spark, folder, USER_REGISTRY, USER_ACTIVITY
    )
    return snapshot_repairs.expire_snapshots(warehouse, study.EXPIRY_CUTOFF)


def restore_snapshot_day(spark: SparkSession, folder: str) -> DataFrame:
    """Restore a missing activity partition from the latest snapshot."""
    warehouse = study.create_scratch_warehouse(spark, folder, USER_ACTIVITY)
    day = study.REPAIR_DAY
    restore = snapshot_repairs.restore_activity_day
    return restore(warehouse, day, study.LAST_SNAPSHOT, allow_gap=True).read_day(day)


def restore_registry_day(spark: SparkSession, folder: str) -> DataFrame:
    """Restore a missing registry partition from the latest snapshot."""
    warehouse = study.create_scratch_warehouse(spark, folder, USER_REGISTRY)
    day = study.REPAIR_DAY
    restore = snapshot_repairs.restore_registry_day
    return restore(warehouse, day, study.LAST_SNAPSHOT, allow_gap=True).read_day(day)


def late_login_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Apply late-arriving logins and return all activity snapshots."""
    warehouse = study.create_scratch_warehouse(spark, folder, USER_ACTIVITY)
    return snapshot_repairs.repair_late_logins(
        warehouse, read_input(spark, folder, "login_log")
    )


def late_registration_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Apply late-arriving registrations and return all registry snapshots."""
    warehouse = study.create_scratch_warehouse(spark, folder, USER_REGISTRY)
    register_log = read_input(spark, folder, "register_log")
    return snapshot_repairs.repair_late_registrations(warehouse, register_log)


def merge_duplicate_users(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each user's duplicate rows and return all snapshots of both user tables."""
    warehouse = study.create_scratch_warehouse(
        spark, folder, USER_REGISTRY, USER_ACTIVITY
    )
    return snapshot_repairs.deduplicate_users(warehouse)


def archive_registry_history(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the registry as validity intervals, add its latest day incrementally and validate."""
    warehouse = study.create_scratch_warehouse(spark, folder, USER_REGISTRY)
    latest_day = max(warehouse.table(USER_REGISTRY).days(), default=study.LAST_SNAPSHOT)
    archiving.archive_registry(warehouse, last=latest_day - ONE_DAY)
    history = archiving.archive_registry(warehouse, first=latest_day)
    archiving.validate_archive(warehouse)
    return history.read()


def unarchive_registry_day(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the registry, drop its oldest partition and restore it from the history table."""
    warehouse = study.create_scratch_warehouse(spark, folder, USER_REGISTRY)
    registry = warehouse.table(USER_REGISTRY)
    days_to_restore = registry.days()[:1]
    archiving.archive_registry(warehouse)
    registry.drop_days(days_to_restore)
    for day in days_to_restore:
        archiving.unarchive_day(warehouse, day)
    return registry.read_days(days_to_restore)


def stream_user_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the full registration log into the live registry and return the result."""
    stream = replay_as_stream(spark, folder, "register_log")
    return follow_registrations(
        Warehouse.scratch(spark), study.users(spark, folder), stream
    ).read()


def stream_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the full login log into the known players' live bitmaps and return the result."""
    stream = replay_as_stream(spark, folder, "login_log")
    players = study.players(spark, folder)
    return follow_logins(
        Warehouse.scratch(spark), players, stream, study.END_OF_MONTH
    ).read()


def _load_next_registry_day(
    spark: SparkSession, folder: str, games: Sequence[str]
) -> DataFrame:
    warehouse = study.create_scratch_warehouse(spark, folder, USER_REGISTRY)
    day = study.RUN_DAY
    register_log = read_input(spark, folder, "register_log")
    registry = snapshot_loads.load_registry_day(
        warehouse, register_log, day, games, allow_gap=True
    )
    return registry.read_day(day)


def _load_next_activity_day(
    spark: SparkSession, folder: str, games: Sequence[str]
) -> DataFrame:
    warehouse = study.create_scratch_warehouse(
        spark, folder, USER_REGISTRY, USER_ACTIVITY
    )
    (register_log, login_log), day = study.read_raw_logs(spark, folder), study.RUN_DAY
    snapshot_loads.load_registry_day(
        warehouse, register_log, day, games, allow_gap=True
    )
    activity = snapshot_loads.load_activity_day(
        warehouse, login_log, day, games, allow_gap=True
    )
    return activity.read_day(day)
