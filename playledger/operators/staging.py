"""Transform ad reports into staging rows, attributing installs by each ad's setting in the ad list."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.attribution import attributed_installs, get_install_action
from playledger.functions.names import os_from_campaign
from playledger.operators.joins import salted_join
from playledger.operators.screening import filter_accepted
from playledger.schemas import AD_LIST, ADS_STAGING

COPIED_COLUMNS = [
    name for name in ADS_STAGING.names if name not in ("imp_date", "os", "install")
]


def filter_reports_by_days(insights: DataFrame, days: Collection[date]) -> DataFrame:
    """Return the reports whose ``date_start`` exactly matches one of ``days`` in ISO format."""
    return insights.filter(F.col("date_start").isin([day.isoformat() for day in days]))


def flatten_reports(insights: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select ``passthrough_columns``, the install ``action`` and staging columns except ``install``.

    Fields omitted by the API default to ``''``. The report's own attribution setting is dropped
    because the ad list is the source of truth.
    """
    return insights.select(
        *passthrough_columns,
        F.col("date_start").alias("imp_date"),
        os_from_campaign(F.col("campaign_name")).alias("os"),
        *[F.coalesce(name, F.lit("")).alias(name) for name in COPIED_COLUMNS],
        get_install_action(F.col("actions")).alias("action"),
    )


def rejection_reason(os: Column, install: Column) -> Column:
    """Return a report's rejection reason under an attribution setting, or null if it is valid."""
    return F.when(os.isNull(), "no_os").when(install.isNull(), "no_window")


def validate_reports(insights: DataFrame, ad_list: DataFrame) -> DataFrame:
    """Return one validated row per report and distinct attribution setting listed for its ad.

    Reports for unlisted ads are dropped. An ad with two settings produces two rows, each with the
    full spend. The ad list grows with the number of ads, so it is only broadcast while it is small.
    """
    ad_settings = ad_list.select(AD_LIST.names).distinct()
    return (
        salted_join(
            flatten_reports(insights, "ad_name"), ad_settings, ["ad_name"], "inner"
        )
        .withColumn(
            "install",
            attributed_installs(F.col("action"), F.col("attribution_setting")),
        )
        .withColumn("reason", rejection_reason(F.col("os"), F.col("install")))
        .select(*AD_LIST.names, *ADS_STAGING.names, "reason")
    )


def to_staging_rows(validated: DataFrame) -> DataFrame:
    """Project accepted rows onto the staging schema and deduplicate them.

    The schema has no ad name, so different ads with identical staging values are deduplicated too.
    """
    return filter_accepted(validated).select(ADS_STAGING.names).distinct()


def stage_reports(insights: DataFrame, ad_list: DataFrame) -> DataFrame:
    """Validate the reports and convert the accepted ones to staging rows."""
    return to_staging_rows(validate_reports(insights, ad_list))
