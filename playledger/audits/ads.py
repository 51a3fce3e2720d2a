"""Audits for ad spend that is dropped, duplicated or restated during staging."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.attribution import COUNTED_SETTINGS, attributed_installs
from playledger.functions.dates import valid_day
from playledger.functions.metrics import amount, has_invalid_metric, total
from playledger.operators.cost import validate_staging
from playledger.operators.exports import parse_export_records
from playledger.operators.joins import salted_join
from playledger.operators.relational import (
    compute_num_partitions,
    deduplicate_wide_rows,
    union_tagged,
)
from playledger.operators.screening import filter_accepted, filter_rejected
from playledger.operators.staging import flatten_reports, validate_reports
from playledger.schemas import AD_LIST, ADS_STAGING, METRICS

# Widest count type that Spark can multiply by a metric without rounding the product.
COPY_COUNT_TYPE = "decimal(13, 0)"


def count_rejected_reports(insights: DataFrame, ad_list: DataFrame) -> DataFrame:
    """Count the reports staging would reject, by day, ad, ad list setting and reason."""
    return (
        filter_rejected(validate_reports(insights, ad_list))
        .groupBy("date_start", "ad_name", "attribution_setting", "reason")
        .agg(F.count("*").alias("records"))
    )


def reconcile_spend(insights: DataFrame, ad_list: DataFrame) -> DataFrame:
    """Reconcile reported spend with staged spend for each day.

    ``staged = reported - unlisted - rejected + doubled - collapsed``, where ``doubled`` comes from
    ads with conflicting settings and ``collapsed`` from different ads with identical staging rows.
    """
    setting = F.col("attribution_setting")
    # Uncounted settings are equivalent, so grouping them caps each ad's set at four values.
    category = F.when(setting.isin(COUNTED_SETTINGS), setting).otherwise("uncounted")
    ad_settings = ad_list.groupBy("ad_name").agg(
        F.sort_array(F.collect_set(category)).alias("settings")
    )
    num_partitions = compute_num_partitions(insights)
    reports = salted_join(
        insights, ad_settings, ["ad_name"], "left", partitions=num_partitions
    ).distinct()

    installs = F.transform(
        "settings", lambda s: attributed_installs(F.col("action"), s)
    )
    distinct_installs = F.when(
        F.col("os").isNotNull(), F.array_distinct(F.array_compact(installs))
    )
    result_no = F.col("result_no")
    is_listed = F.col("settings").isNotNull()
    staged_count = F.least(F.count(result_no), F.lit(1))
    # Spend multiplier for each term, over the reports that map to the same staging row.
    multipliers = {
        "reported": F.count_if(F.coalesce(result_no, F.lit(0)) == 0),
        "unlisted": F.count_if(~is_listed),
        "rejected": F.count_if(is_listed & result_no.isNull()),
        "doubled": F.count_if(result_no > 0),
        "collapsed": F.count(result_no) - staged_count,
        "staged": staged_count,
    }
    return (
        flatten_reports(reports, "settings")
        .select(
            "*", F.posexplode_outer(distinct_installs).alias("result_no", "install")
        )
        .repartition(num_partitions, *ADS_STAGING.names)
        .groupBy(ADS_STAGING.names)
        .agg(
            *[
                count.cast(COPY_COUNT_TYPE).alias(name)
                for name, count in multipliers.items()
            ]
        )
        .withColumn("spend", amount(F.col("spend")))
        .groupBy("date_start")
        .agg(*[total(F.col("spend") * F.col(name)).alias(name) for name in multipliers])
    )


def check_ad_list_coverage(ad_list: DataFrame, insights: DataFrame) -> DataFrame:
    """Compare the ad list with the reports, returning a status for each ad name in either table."""
    records = deduplicate_wide_rows(insights).select(
        *AD_LIST.names, amount(F.col("spend")).alias("spend")
    )
    is_report = F.col("spend").isNotNull()
    by_setting = (
        records.unionByName(ad_list, allowMissingColumns=True)
        .groupBy(AD_LIST.names)
        .agg(
            F.bool_or(~is_report).alias("listed"),
            F.count_if(is_report).alias("records"),
            F.sum("spend").alias("spend"),
        )
    )
    status = (
        F.when(F.col("settings") == 0, "unlisted")
        .when(F.col("records") == 0, "idle")
        .when(F.col("settings") > 1, "conflicting")
        .otherwise("ok")
    )
    return (
        by_setting.groupBy("ad_name")
        .agg(
            F.count_if("listed").alias("settings"),
            F.sum("records").alias("records"),
            total("spend").alias("spend"),
            F.sum(F.when(F.col("listed"), 0).otherwise(F.col("records"))).alias(
                "mismatched"
            ),
        )
        .withColumn("status", status)
    )


def find_restated_campaigns(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Find daily campaign totals that differ between two staging versions, on days in both."""
    combined = union_tagged("side", {"stored": stored, "fresh": fresh})
    totals = combined.groupBy("imp_date", "campaign_name").agg(
        _sum_metric_for_side("stored", "spend").alias("stored_spend"),
        _sum_metric_for_side("fresh", "spend").alias("fresh_spend"),
        _sum_metric_for_side("stored", "install").alias("stored_installs"),
        _sum_metric_for_side("fresh", "install").alias("fresh_installs"),
    )
    stored_days, fresh_days = (
        df.select("imp_date").distinct() for df in (stored, fresh)
    )
    common_days = stored_days.join(fresh_days, "imp_date")
    spend_differs = F.col("stored_spend") != F.col("fresh_spend")
    installs_differ = F.col("stored_installs") != F.col("fresh_installs")
    return totals.filter(spend_differs | installs_differ).join(common_days, "imp_date")


def reconcile_exports_with_reports(
    exports: DataFrame, insights: DataFrame
) -> DataFrame:
    """Compare export totals with API totals by export, ad and day, for days the API covers."""
    join_keys = ["ad_name", "date_start"]
    export_totals = (
        filter_accepted(parse_export_records(exports))
        .withColumnRenamed("campaign_name", "ad_name")
        .filter(F.col("ad_name").isNotNull())
        .groupBy("export_id", *join_keys)
        .agg(*_sum_spend_and_impressions("export"))
    )
    api_totals = (
        deduplicate_wide_rows(insights)
        .groupBy(join_keys)
        .agg(*_sum_spend_and_impressions("api"))
    )
    totals_match = (F.col("export_spend") == F.col("api_spend")) & (
        F.col("export_impressions") == F.col("api_impressions")
    )
    is_missing = F.col("api_spend").isNull()
    status = (
        F.when(is_missing, "missing").when(totals_match, "equal").otherwise("differs")
    )
    return (
        export_totals.join(
            insights.select("date_start").distinct(), "date_start", "left_semi"
        )
        .join(api_totals, join_keys, "left")
        .select(
            *export_totals.columns,
            "api_spend",
            "api_impressions",
            status.alias("status"),
        )
    )


def find_duplicate_staging_rows(staging: DataFrame) -> DataFrame:
    """Find days with duplicate rows, and the excess spend and installs from those duplicates.

    API loads deduplicate their rows, so duplicates suggest a CSV backfill was appended twice.
    """
    duplicate_count = F.col("copies") - 1
    return (
        staging.groupBy(ADS_STAGING.names)
        .agg(F.count("*").alias("copies"))
        .groupBy("imp_date")
        .agg(
            F.sum("copies").alias("staged_rows"),
            F.sum(duplicate_count).alias("surplus_rows"),
            total(amount(F.col("spend")) * duplicate_count.cast(COPY_COUNT_TYPE)).alias(
                "surplus_spend"
            ),
            total(
                amount(F.col("install")) * duplicate_count.cast(COPY_COUNT_TYPE)
            ).alias("surplus_installs"),
        )
        .filter(F.col("surplus_rows") > 0)
    )


def find_unparseable_staging_values(staging: DataFrame) -> DataFrame:
    """Find dates and metrics that exclude rows from the cost table, with their parseable spend."""
    checks = {"imp_date": valid_day(F.col("imp_date")).isNull()}
    checks |= {name: has_invalid_metric(F.col(name)) for name in METRICS}
    findings = [
        F.struct(
            F.when(is_invalid, name).alias("column_name"), F.col(name).alias("value")
        )
        for name, is_invalid in checks.items()
    ]
    return (
        filter_rejected(validate_staging(staging))
        .select("spend", F.inline(F.array(*findings)))
        .filter(F.col("column_name").isNotNull())
        .groupBy("column_name", "value")
        .agg(
            F.count("*").alias("staged_rows"),
            total(amount(F.col("spend"))).alias("spend"),
        )
    )


def _sum_metric_for_side(side: str, metric: str) -> Column:
    return total(F.when(F.col("side") == side, amount(F.col(metric))))


def _sum_spend_and_impressions(prefix: str) -> list[Column]:
    return [
        total(amount(F.col(name))).alias(f"{prefix}_{name}")
        for name in ("spend", "impressions")
    ]
