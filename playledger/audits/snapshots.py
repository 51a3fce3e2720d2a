"""Audits for missing days in stored tables and inconsistencies within and across user snapshots."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions import bitmaps
from playledger.operators.joins import join_null_safe, salted_join
from playledger.operators.relational import fill_missing_days, union_tagged
from playledger.schemas import USER_KEYS, USER_ACTIVITY, USER_REGISTRY


def count_rows_per_day(days_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows by table and day, given each table's date column. Nulls are counted separately."""
    day_dfs = {name: df.toDF("day") for name, df in days_by_table.items()}
    counts = (
        union_tagged("table_name", day_dfs)
        .groupBy("table_name", "day")
        .agg(F.count("*").alias("row_count"))
    )
    is_undated = F.col("day").isNull()
    status = (
        F.when(is_undated, "undated")
        .when(F.col("row_count") > 0, "loaded")
        .otherwise("gap")
    )
    return fill_missing_days(counts, ["table_name"], "day").withColumn("status", status)


def diff_registry_snapshots(registry: DataFrame) -> DataFrame:
    """Find users added, removed, or changed in ``reg_date`` or row count since the prior snapshot.

    Each row is on the new side of its own snapshot's diff and the old side of the next, so one
    aggregation compares all snapshots and handles any number of duplicates.
    """
    is_new = F.col("stored_day") == F.col("dtstatdate")
    old_rows = F.col("old_rows")
    new_rows = F.col("new_rows")
    change_type = (
        F.when(old_rows == 0, "added")
        .when(new_rows == 0, "lost")
        .when(F.col("old_reg_date") != F.col("new_reg_date"), "redated")
        .when(old_rows != new_rows, "recounted")
    )
    diff_cols = ["old_reg_date", "new_reg_date", "old_rows", "new_rows"]
    return (
        registry.withColumnRenamed("dtstatdate", "stored_day")
        .join(F.broadcast(_pair_consecutive_snapshots(registry)), "stored_day")
        .groupBy("dtstatdate", "previous_day", *USER_KEYS)
        .agg(
            F.min(F.when(~is_new, F.col("reg_date"))).alias("old_reg_date"),
            F.min(F.when(is_new, F.col("reg_date"))).alias("new_reg_date"),
            F.count_if(~is_new).alias("old_rows"),
            F.count_if(is_new).alias("new_rows"),
        )
        .select(
            "dtstatdate",
            "previous_day",
            *USER_KEYS,
            change_type.alias("change_type"),
            *diff_cols
        )
        .filter(F.col("change_type").isNotNull())
    )


def reconcile_registry_with_activity(
    registry: DataFrame, activity: DataFrame
) -> DataFrame:
    """Compare records and duplicate counts in the registry and activity tables by day and game."""
    key_cols = USER_REGISTRY.names
    combined = union_tagged(
        "side", {"registry": registry, "activity": activity.select(key_cols)}
    )
    counts = combined.groupBy(key_cols).agg(
        F.count_if(F.col("side") == "registry").alias("registered"),
        F.count_if(F.col("side") == "activity").alias("tracked"),
    )
    registry_count = F.col("registered")
    activity_count = F.col("tracked")
    in_both = (registry_count > 0) & (activity_count > 0)
    has_null_key = F.col("uid").isNull() | F.col("os").isNull()
    return counts.groupBy("dtstatdate", "game_name").agg(
        F.sum(registry_count).alias("registry_rows"),
        F.sum(activity_count).alias("activity_rows"),
        F.count_if(in_both).alias("in_both"),
        F.count_if(activity_count == 0).alias("registry_only"),
        F.count_if(registry_count == 0).alias("activity_only"),
        F.count_if(in_both & (registry_count != activity_count)).alias("copies_differ"),
        (F.sum(registry_count) - F.count_if(registry_count > 0)).alias("surplus_rows"),
        F.sum(F.when(has_null_key, registry_count).otherwise(0)).alias("null_key_rows"),
    )


def find_bitmap_violations(activity: DataFrame) -> DataFrame:
    """Return one row per distinct activity row and violated rule, with its occurrence count."""
    bitmap = F.col("bitmap")
    expected_length = bitmaps.expected_bitmap_length(
        F.col("reg_date"), F.col("dtstatdate")
    )
    rules = {
        "missing": bitmap.isNull(),
        "bad_character": bitmaps.has_invalid_character(bitmap),
        "bad_start": ~bitmap.startswith("1"),
        "bad_length": F.length(bitmap) != expected_length,
        "history_changed": bitmap.isNotNull()
        & F.col("tracked")
        & F.col("continues").isNull(),
    }
    violations = F.array(
        *[F.when(condition, name) for name, condition in rules.items()]
    )

    join_keys = USER_REGISTRY.names
    previous_activity = activity.filter(F.col("uid").isNotNull()).select(
        F.date_add("dtstatdate", 1).alias("dtstatdate"),
        "reg_date",
        *USER_KEYS,
        bitmap.alias("history")
    )
    previous_keys = (
        previous_activity.select(join_keys)
        .distinct()
        .withColumn("tracked", F.lit(True))
    )
    previous_bitmaps = previous_activity.distinct().withColumn("continues", F.lit(True))
    activity_counts = (
        salted_join(activity, previous_keys, join_keys, "left", null_safe=True)
        .groupBy(*USER_ACTIVITY.names, "tracked")
        .agg(F.count("*").alias("copies"))
        .withColumn("history", bitmaps.drop_last_days(bitmap, 1))
    )
    return (
        join_null_safe(
            activity_counts, previous_bitmaps, [*join_keys, "history"], "left"
        )
        .select(*USER_ACTIVITY.names, F.explode(violations).alias("rule"), "copies")
        .filter(F.col("rule").isNotNull())
    )


def _pair_consecutive_snapshots(snapshots: DataFrame) -> DataFrame:
    """Pair consecutive snapshot dates, keyed once by each date (at most two rows per date)."""
    snapshot_dates = snapshots.select("dtstatdate").distinct()
    return (
        snapshot_dates.agg(F.sort_array(F.collect_list("dtstatdate")).alias("days"))
        .select("days", F.posexplode("days").alias("index", "dtstatdate"))
        .filter(F.col("index") > 0)
        .select("dtstatdate", F.get("days", F.col("index") - 1).alias("previous_day"))
        .withColumn("stored_day", F.explode(F.array("previous_day", "dtstatdate")))
    )
