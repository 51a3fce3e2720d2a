"""The cumulative user registry: each daily snapshot holds every user seen to date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.operators.joins import join_null_safe, salted_join
from playledger.operators.relational import repeat_rows
from playledger.schemas import USER_KEYS, USER_REGISTRY


def filter_by_games(rows: DataFrame, games: Sequence[str] | None) -> DataFrame:
    """Filter rows to the given games, or return all rows if ``games`` is None."""
    if isinstance(games, str):
        raise TypeError(f"games is a list of names, got the single text {games!r}")
    return rows if games is None else rows.filter(F.col("game_name").isin(list(games)))


def get_snapshot(table: DataFrame, day: date) -> DataFrame:
    """Return the snapshot for ``day`` from the registry or activity table."""
    return table.filter(F.col("dtstatdate") == day)


def earliest_registrations(rows: DataFrame) -> DataFrame:
    """Return the earliest ``reg_date`` per user, excluding null uids."""
    rows_with_uid = rows.filter(F.col("uid").isNotNull())
    return rows_with_uid.groupBy(*USER_KEYS).agg(F.min("reg_date").alias("reg_date"))


def users(registry: DataFrame, day: date) -> DataFrame:
    """Return the distinct users in a snapshot, removing the duplicates left by the daily job."""
    return earliest_registrations(get_snapshot(registry, day))


def build_next_registry_snapshot(
    previous_snapshot: DataFrame, registrations: DataFrame, day: date
) -> DataFrame:
    """Build the snapshot for ``day`` from the previous snapshot and that day's parsed registrations.

    Equivalent to a full outer join on game, OS and uid in which the stored date takes precedence.
    Nothing is deduplicated: m stored rows and n events for one user produce m * n rows, and an
    event with a null uid or OS never matches and is appended. Use ``backfill_registry`` to get one
    row per user.

    That join keeps every stored row at least once, so the previous snapshot is copied unchanged.
    Only the additional rows are computed, from per-user counts, which avoids hot-key skew. To count
    them, the snapshot is semi-joined to the day's users: one shuffle, or none if they are broadcast.
    """
    event_counts = registrations.groupBy(USER_KEYS).agg(F.count("*").alias("events"))
    stored_counts = (
        salted_join(
            previous_snapshot.select(*USER_KEYS, "reg_date"),
            event_counts,
            USER_KEYS,
            "left_semi",
        )
        .groupBy(*USER_KEYS, "reg_date")
        .agg(F.count("*").alias("stored"))
    )
    num_copies = F.coalesce(F.col("stored") * (F.col("events") - 1), "events")
    new_rows = event_counts.join(stored_counts, USER_KEYS, "left").select(
        *USER_KEYS,
        F.coalesce("reg_date", F.lit(day)).alias("reg_date"),
        num_copies.alias("copies"),
    )
    return to_registry_snapshot(previous_snapshot, day).unionByName(
        to_registry_snapshot(repeat_rows(new_rows, "copies"), day)
    )


def to_registry_snapshot(rows: DataFrame, day: date) -> DataFrame:
    """Set the snapshot date to ``day`` and select the registry columns."""
    return rows.withColumn("dtstatdate", F.lit(day)).select(USER_REGISTRY.names)


def explode_snapshot_days(first: Column, last: date) -> Column:
    """Generate one row per snapshot day from ``first`` through ``last``."""
    offsets = F.sequence(F.lit(0), F.datediff(F.lit(last), first))
    return F.explode(F.transform(offsets, lambda offset: F.date_add(first, offset)))


def backfill_registry(
    previous_snapshot: DataFrame, registrations: DataFrame, first: date, last: date
) -> DataFrame:
    """Build the snapshots from ``first`` through ``last``, with one row per day and user.

    ``previous_snapshot`` precedes ``first``, and ``registrations`` are the valid events in the date
    range. A user's registration date never changes once set, so all days are derived from one
    aggregation instead of a chain of daily joins.
    """
    combined = previous_snapshot.select(*USER_KEYS, "reg_date").unionByName(
        registrations.select(*USER_KEYS, "day"), allowMissingColumns=True
    )
    first_snapshot_day = F.when(
        F.col("stored").isNull(), F.col("registered")
    ).otherwise(F.lit(first))
    return (
        combined.filter(F.col("uid").isNotNull())
        .groupBy(*USER_KEYS)
        .agg(F.min("reg_date").alias("stored"), F.min("day").alias("registered"))
        .withColumn("reg_date", F.coalesce("stored", "registered"))
        .withColumn("dtstatdate", explode_snapshot_days(first_snapshot_day, last))
        .select(USER_REGISTRY.names)
    )


def backdate_registry(registry: DataFrame, first_registrations: DataFrame) -> DataFrame:
    """Cap ``reg_date`` at the user's date in ``first_registrations``, added as ``first_day``.

    Snapshots before that date are unchanged. ``outcome`` records whether each row was ``kept`` or
    ``updated``.
    """
    lookup = first_registrations.withColumnRenamed("reg_date", "first_day")
    first_day = F.col("first_day")
    needs_update = (F.col("reg_date") > first_day) & (F.col("dtstatdate") >= first_day)
    return salted_join(registry, lookup, USER_KEYS, "left", null_safe=True).withColumns(
        {
            "outcome": F.when(needs_update, "updated").otherwise("kept"),
            "reg_date": F.when(needs_update, first_day).otherwise(F.col("reg_date")),
        }
    )


def build_missing_registry_rows(
    backdated: DataFrame, first_registrations: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Build an ``inserted`` row for each snapshot in ``days`` missing a user registered by then.

    The join uses one row per user, with a set of snapshot days. Only the missing days are exploded.
    """
    matched = backdated.filter(F.col("first_day").isNotNull())
    existing_days = matched.groupBy(USER_KEYS).agg(
        F.collect_set("dtstatdate").alias("present")
    )
    expected_days = F.filter(
        F.lit(list(days)).cast("array<date>"), lambda day: day >= F.col("reg_date")
    )
    missing_days = F.array_except(expected_days, F.coalesce("present", F.array()))
    return (
        join_null_safe(first_registrations, existing_days, USER_KEYS, "left")
        .withColumn("dtstatdate", F.explode(missing_days))
        .select(*USER_REGISTRY.names, F.lit("inserted").alias("outcome"))
    )


def reconstruct_registry_snapshot(source: DataFrame, day: date) -> DataFrame:
    """Rebuild the snapshot for ``day`` by filtering a later one to the users registered by then."""
    return to_registry_snapshot(source.filter(F.col("reg_date") <= day), day)
