"""Upsert restated ad metrics. The ad platform keeps revising each day's figures for several days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.joins import salted_join
from playledger.operators.responses import explode_response_records
from playledger.operators.screening import filter_accepted
from playledger.schemas import ADS_STAGING

AD_DAY_KEYS = ["ad_name", "date_start"]
CAMPAIGN_DAY_KEYS = ["imp_date", "campaign_name"]


def get_latest_responses(validated: DataFrame) -> DataFrame:
    """Return the latest accepted response per ad and day, breaking ties by highest response ID."""
    latest_response = F.max_by(
        F.struct("response_id", "records"), F.struct("fetched_at", "response_id")
    )
    return (
        filter_accepted(validated)
        .groupBy("ad_name", "report_day")
        .agg(latest_response.alias("latest"))
        .select("ad_name", "report_day", "latest.*")
        .withColumn("date_start", F.col("report_day").cast("string"))
    )


def merge_responses(reports: DataFrame, latest_responses: DataFrame) -> DataFrame:
    """Replace the reports for each re-fetched ad and day. An empty response deletes them."""
    restated = explode_response_records(latest_responses).withColumn(
        "date_start", F.col("report_day").cast("string")
    )
    unchanged = salted_join(
        reports, latest_responses.select(AD_DAY_KEYS), AD_DAY_KEYS, "left_anti"
    )
    return unchanged.unionByName(restated.select(reports.columns))


def get_latest_export_records(validated: DataFrame) -> DataFrame:
    """Return all accepted records per day and ad from the latest export that has any."""
    records = filter_accepted(validated)
    latest_export_ids = records.groupBy(CAMPAIGN_DAY_KEYS).agg(
        F.max("export_id").alias("export_id")
    )
    latest_records = salted_join(
        records, latest_export_ids, [*CAMPAIGN_DAY_KEYS, "export_id"], "left_semi"
    )
    return latest_records.select(ADS_STAGING.names)


def merge_export_records(staging: DataFrame, latest_records: DataFrame) -> DataFrame:
    """Upsert export records into ``staging``, replacing all rows for each exported day and ad."""
    updated_keys = latest_records.select(CAMPAIGN_DAY_KEYS).distinct()
    return salted_join(
        staging, updated_keys, CAMPAIGN_DAY_KEYS, "left_anti"
    ).unionByName(latest_records)
