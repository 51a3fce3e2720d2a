"""The activity table: each daily snapshot holds every user's cumulative activity bitmap."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions import bitmaps
from playledger.operators.events import get_first_registrations, collect_login_days
from playledger.operators.joins import join_null_safe, salted_join
from playledger.operators.registry import get_snapshot, explode_snapshot_days
from playledger.operators.screening import filter_accepted
from playledger.schemas import ACCOUNT_KEYS, USER_KEYS, USER_ACTIVITY

PLAYER_COLUMNS = [*USER_KEYS, "reg_date", "bitmap"]


def validate_bitmaps(activity: DataFrame, require_uid: bool = True) -> DataFrame:
    """Add a rejection ``reason`` for an invalid bitmap or, if ``require_uid`` is set, a null uid."""
    is_valid = bitmaps.is_valid_bitmap(
        F.col("bitmap"), F.col("reg_date"), F.col("dtstatdate")
    )
    missing_uid = F.lit(require_uid) & F.col("uid").isNull()
    return activity.withColumn(
        "reason", F.when(missing_uid, "no_uid").when(~is_valid, "unsound_bitmap")
    )


def players(activity: DataFrame, day: date) -> DataFrame:
    """Deduplicate a snapshot's valid rows per user, by earliest registration, then greatest bitmap."""
    # Valid bitmaps all end on the same day, so the longest has the earliest registration date.
    longest = F.max(F.struct(F.octet_length("bitmap").alias("days"), "bitmap"))
    return (
        filter_accepted(validate_bitmaps(get_snapshot(activity, day)))
        .groupBy(*USER_KEYS)
        .agg(longest.alias("best"))
        .select(
            *USER_KEYS,
            F.date_sub(F.lit(day), F.col("best.days") - 1).alias("reg_date"),
            "best.bitmap"
        )
    )


def build_next_activity_snapshot(
    previous_snapshot: DataFrame, logins: DataFrame, registry: DataFrame, day: date
) -> DataFrame:
    """Build the snapshot for ``day`` from the previous snapshot and that day's logins and registry.

    Every row is carried forward, including duplicates. A login counts for its account on every OS,
    but only within the same game. Users who registered on ``day`` start as active.
    """
    active = logins.select(ACCOUNT_KEYS).distinct().withColumn("active", F.lit(True))
    existing_players = salted_join(
        previous_snapshot, active, ACCOUNT_KEYS, "left"
    ).withColumn("bitmap", bitmaps.append_day(F.col("bitmap"), F.col("active")))
    new_players = _init_bitmaps(registry.filter(F.col("reg_date") == day))
    return _as_snapshot(
        existing_players.select(PLAYER_COLUMNS).unionByName(new_players), day
    )


def extend_bitmaps(activity: DataFrame, logins: DataFrame, through: date) -> DataFrame:
    """Extend each bitmap through the given date and mark every login day as active."""
    reg_date = F.col("reg_date")
    resized = bitmaps.resize_to_date(F.col("bitmap"), reg_date, F.lit(through))
    return (
        activity.join(collect_login_days(logins), ACCOUNT_KEYS, "left")
        .withColumn("bitmap", resized)
        .withColumn(
            "bitmap", bitmaps.mark_days_active(F.col("bitmap"), reg_date, F.col("days"))
        )
        .drop("days")
    )


def backfill_activity(
    existing_players: DataFrame,
    registry: DataFrame,
    registrations: DataFrame,
    logins: DataFrame,
    first: date,
    last: date,
) -> DataFrame:
    """Build the snapshots from ``first`` through ``last``, with one row per day and player.

    ``existing_players`` are the players on the day before ``first``, and the events cover the date
    range. A registration adds a player unless the user is in ``existing_players`` or ``registry``.
    Each bitmap is built once, for the last day, and truncated for earlier days.
    """
    candidates = get_first_registrations(registrations)
    existing_keys = (
        existing_players.select(USER_KEYS)
        .unionByName(registry.select(USER_KEYS))
        .distinct()
    )
    new_players = _init_bitmaps(
        join_null_safe(candidates, existing_keys, USER_KEYS, "left_anti")
    )
    all_players = existing_players.withColumn("joins_on", F.lit(first)).unionByName(
        new_players.withColumn("joins_on", F.col("reg_date"))
    )
    truncated = bitmaps.resize_to_date(
        F.col("bitmap"), F.col("reg_date"), F.col("dtstatdate")
    )
    return (
        extend_bitmaps(all_players, logins, last)
        .withColumn("dtstatdate", explode_snapshot_days(F.col("joins_on"), last))
        .withColumn("bitmap", truncated)
        .select(USER_ACTIVITY.names)
    )


def build_activity_from_logins(
    registry: DataFrame, logins: DataFrame, day: date
) -> DataFrame:
    """Build the snapshot for ``day`` from its registry rows and logins, with no previous snapshot."""
    return _as_snapshot(extend_bitmaps(_init_bitmaps(registry), logins, day), day)


def patch_bitmaps(activity: DataFrame, days_by_account: DataFrame) -> DataFrame:
    """Mark each account's login ``days`` as active and count the newly set bits in ``bits_set``.

    Invalid bitmaps are left unchanged because their positions cannot be mapped to dates.
    """
    bitmap = F.col("bitmap")
    reg_date = F.col("reg_date")
    patchable = F.col("days").isNotNull() & bitmaps.is_valid_bitmap(
        bitmap, reg_date, F.col("dtstatdate")
    )
    patched = bitmaps.mark_days_active(bitmap, reg_date, F.col("days"))
    bits_set = bitmaps.active_days(F.col("patched")) - bitmaps.active_days(bitmap)
    return (
        salted_join(activity, days_by_account, ACCOUNT_KEYS, "left")
        .withColumn("patched", F.when(patchable, patched))
        .withColumn("bits_set", F.coalesce(bits_set, F.lit(0)))
        .withColumn("bitmap", F.coalesce("patched", bitmap))
        .select(*USER_ACTIVITY.names, "bits_set")
    )


def reconstruct_activity_snapshot(source: DataFrame, day: date) -> DataFrame:
    """Rebuild the snapshot for ``day`` by truncating bitmaps, given a later snapshot's valid rows."""
    truncated = bitmaps.resize_to_date(F.col("bitmap"), F.col("reg_date"), F.lit(day))
    return _as_snapshot(
        source.filter(F.col("reg_date") <= day).withColumn("bitmap", truncated), day
    )


def _init_bitmaps(new_users: DataFrame) -> DataFrame:
    return new_users.withColumn("bitmap", F.lit("1")).select(PLAYER_COLUMNS)


def _as_snapshot(df: DataFrame, day: date) -> DataFrame:
    return df.withColumn("dtstatdate", F.lit(day)).select(USER_ACTIVITY.names)
