"""Data quality checks that reconcile the ad inputs with each other and with staging."""

from pyspark.sql import DataFrame, SparkSession

from playledger.audits import ads
from playledger.audits.spellings import find_alias_candidates
from playledger.operators.staging import stage_reports
from playledger.queries import study
from playledger.sources.inputs import read_input


def ads_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the reports that staging would reject, so names and settings can be fixed first."""
    return ads.count_rejected_reports(*study.ad_reports(spark, folder))


def ads_spend_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the daily difference between reported and staged spend by cause."""
    return ads.reconcile_spend(*study.ad_reports(spark, folder))


def ad_list_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each ad as unlisted, idle, listed with conflicting settings, or valid."""
    insights, ad_list = study.ad_reports(spark, folder)
    return ads.check_ad_list_coverage(ad_list, insights)


def ads_restatement_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days and campaigns whose stored metrics would change if restaged."""
    restaged = stage_reports(*study.ad_reports(spark, folder))
    return ads.find_restated_campaigns(
        read_input(spark, folder, "ads_staging"), restaged
    )


def export_api_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each manual export with the API reports for the same ads and days."""
    exports = read_input(spark, folder, "ad_exports")
    return ads.reconcile_exports_with_reports(
        exports, read_input(spark, folder, "ad_insights")
    )


def staging_repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Find the staged days whose spend is inflated by duplicate rows."""
    return ads.find_duplicate_staging_rows(read_input(spark, folder, "ads_staging"))


def staging_junk_report(spark: SparkSession, folder: str) -> DataFrame:
    """Find malformed dates and metrics that exclude staged spend from the cost table."""
    return ads.find_unparseable_staging_values(read_input(spark, folder, "ads_staging"))


def game_alias_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """List unmatched game names in campaigns, with their spend and a suggested correction."""
    staging = read_input(spark, folder, "ads_staging")
    return find_alias_candidates(staging, read_input(spark, folder, "user_registry"))
