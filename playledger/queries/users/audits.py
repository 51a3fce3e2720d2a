"""Data quality checks for the stored snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.audits import snapshots
from playledger.functions.dates import valid_day
from playledger.sources.inputs import read_input


def day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report each table's date coverage, including missing days that need a rerun."""
    date_cols = {
        "ads_staging": valid_day(F.col("imp_date")),
        "user_registry": F.col("dtstatdate"),
        "user_activity": F.col("dtstatdate"),
    }
    return snapshots.count_rows_per_day(
        {
            name: read_input(spark, folder, name).select(date_col)
            for name, date_col in date_cols.items()
        }
    )


def registry_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff consecutive registry snapshots for added, removed, re-dated or duplicated users."""
    return snapshots.diff_registry_snapshots(read_input(spark, folder, "user_registry"))


def registry_activity_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the registry with the activity table and measure inflation from duplicates."""
    registry = read_input(spark, folder, "user_registry")
    return snapshots.reconcile_registry_with_activity(
        registry, read_input(spark, folder, "user_activity")
    )


def activity_bitmap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored bitmaps that are malformed or inconsistent with the previous day's."""
    return snapshots.find_bitmap_violations(read_input(spark, folder, "user_activity"))
