"""Load and repair jobs for the ad tables. Each runs on a copy and returns the stored result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.plans import ad_loads, layouts
from playledger.queries import study
from playledger.sources.inputs import read_input
from playledger.sources.warehouse import Warehouse
from playledger.streaming.ads import ingest_exports, total_ad_spend
from playledger.streaming.costs import run_ad_cost_stream
from playledger.streaming.runner import replay_as_stream


def stage_ads_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the run day's reports with attributed installs and return that partition."""
    warehouse = study.create_scratch_warehouse(spark, folder, layouts.ADS_STAGING)
    staging = ad_loads.load_ad_day(
        warehouse, *study.ad_reports(spark, folder), study.RUN_DAY
    )
    return staging.read_day(study.RUN_DAY)


def repair_ads_check(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the repair of a past day and return the rows from the review CSV."""
    review_table = ad_loads.repair_ad_day(
        Warehouse.scratch(spark),
        *study.ad_reports(spark, folder),
        study.REPAIR_DAY,
        "check",
    )
    return review_table.read_day(study.REPAIR_DAY).fillna("")


def repair_ads_write(spark: SparkSession, folder: str) -> DataFrame:
    """Restage one past day from fresh reports and return the full staging table."""
    warehouse = study.create_scratch_warehouse(spark, folder, layouts.ADS_STAGING)
    reports = study.ad_reports(spark, folder)
    return ad_loads.repair_ad_day(warehouse, *reports, study.REPAIR_DAY, "write").read()


def reload_ads_history(spark: SparkSession, folder: str) -> DataFrame:
    """Restage every day that is not yet final and return the full staging table."""
    warehouse = study.create_scratch_warehouse(spark, folder, layouts.ADS_STAGING)
    date_range = (study.FIRST_UNSETTLED_DAY, study.END_OF_MONTH)
    return ad_loads.load_ad_days(
        warehouse, *study.ad_reports(spark, folder), *date_range
    ).read()


def backfill_ads_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Append the manual CSV exports and return the full staging table."""
    warehouse = study.create_scratch_warehouse(spark, folder, layouts.ADS_STAGING)
    return ad_loads.append_exports(
        warehouse, read_input(spark, folder, "ad_exports")
    ).read()


def upsert_ads_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the exports, keeping the latest download, and return the full staging table."""
    warehouse = study.create_scratch_warehouse(spark, folder, layouts.ADS_STAGING)
    return ad_loads.merge_exports(
        warehouse, read_input(spark, folder, "ad_exports")
    ).read()


def ads_cost_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Load the last staged day as typed cost and install rows, each mapped to its game."""
    staging = read_input(spark, folder, "ads_staging")
    day = study.LAST_SNAPSHOT
    cost_table = ad_loads.load_cost_day(
        Warehouse.scratch(spark), staging, day, study.GAME_ALIASES
    )
    return cost_table.read_day(day)


def ads_cost_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the cost table for all staged days."""
    staging = read_input(spark, folder, "ads_staging")
    return ad_loads.rebuild_cost(
        Warehouse.scratch(spark), staging, study.GAME_ALIASES
    ).read()


def read_insight_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten all parseable ads API responses into records."""
    responses = read_input(spark, folder, "ad_responses")
    return ad_loads.unpack_responses(Warehouse.scratch(spark), responses)


def upsert_restated_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert re-fetched reports by ad and day, and return the stored ad reports."""
    warehouse = Warehouse.scratch(spark)
    insights = read_input(spark, folder, "ad_insights")
    warehouse.replace(
        layouts.AD_REPORTS, insights.withColumn("response_id", F.lit(None))
    )
    reports = ad_loads.merge_restatements(
        warehouse, read_input(spark, folder, "ad_responses")
    )
    return reports.read().select(
        *("ad_name", "date_start", "campaign_name", "adset_name", "age", "gender"),
        *("spend", "impressions", "reach", "clicks"),
        F.array_size("actions").alias("action_count"),
        "response_id",
    )


def restate_ads_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate restatements through the stored reports and staging; return the cost table."""
    warehouse, (insights, ad_list) = _build_cost_warehouse(
        spark, folder
    ), study.ad_reports(spark, folder)
    warehouse.replace(
        layouts.AD_REPORTS, insights.withColumn("response_id", F.lit(None))
    )
    responses = read_input(spark, folder, "ad_responses")
    return ad_loads.restate_costs(
        warehouse, insights, ad_list, responses, study.GAME_ALIASES
    ).read()


def stream_ads_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all reports and exports into staging and return the resulting cost table."""
    streams = replay_as_stream(spark, folder, "ad_insights"), replay_as_stream(
        spark, folder, "ad_exports"
    )
    ad_list = read_input(spark, folder, "ad_list")
    return run_ad_cost_stream(
        _build_cost_warehouse(spark, folder), *streams, ad_list, study.GAME_ALIASES
    ).read()


def stream_ad_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all reports through staging and return daily spend and installs per OS."""
    insights = replay_as_stream(spark, folder, "ad_insights")
    ad_list = read_input(spark, folder, "ad_list")
    return total_ad_spend(Warehouse.scratch(spark), insights, ad_list).read()


def stream_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all exports into staging and return the audit log of loaded and rejected files."""
    exports = replay_as_stream(spark, folder, "ad_exports")
    return ingest_exports(Warehouse.scratch(spark), exports).read().drop("batch_id")


def _build_cost_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create a scratch warehouse with a copy of staging and the cost table derived from it."""
    warehouse = study.create_scratch_warehouse(spark, folder, layouts.ADS_STAGING)
    ad_loads.rebuild_cost(
        warehouse, read_input(spark, folder, "ads_staging"), study.GAME_ALIASES
    )
    return warehouse
