"""Streaming ingestion of ad reports and CSV exports into staging tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.metrics import amount, total
from playledger.operators.exports import MISSING_HEADER, validate_exports
from playledger.operators.screening import filter_accepted, filter_rejected
from playledger.operators.staging import validate_reports, to_staging_rows
from playledger.plans import layouts
from playledger.schemas import ADS_STAGING, AMOUNT, LONG, STRING, record, string_schema
from playledger.sources.scratch import cached
from playledger.sources.tables import TableLayout, Table
from playledger.sources.warehouse import Warehouse
from playledger.streaming.runner import run_stream
from playledger.streaming.sinks import (
    batch_partitioned_layout,
    write_batch,
    write_deduplicated_batch,
)

LIVE_STAGING = batch_partitioned_layout(
    "live_ads_staging", ADS_STAGING, day="day", day_text="imp_date"
)
LIVE_REJECTED_REPORTS = batch_partitioned_layout(
    "live_rejected_ad_reports", layouts.REJECTED_REPORTS.schema
)
DAILY_SPEND = TableLayout(
    "daily_ad_spend",
    record(
        string_schema("imp_date", "os"), staged_rows=LONG, spend=AMOUNT, installs=AMOUNT
    ),
    layouts.DAY_PARTITION_COLUMNS,
    day_text="imp_date",
)

EXPORT_STAGING = batch_partitioned_layout(
    "export_staging", ADS_STAGING, day="day", day_text="imp_date"
)
LIVE_REJECTED_EXPORTS = batch_partitioned_layout(
    "live_rejected_ad_exports", layouts.REJECTED_EXPORTS.schema
)
EXPORT_LEDGER = batch_partitioned_layout(
    "export_ledger",
    record(
        export_id=LONG,
        file_name=STRING,
        status=STRING,
        loaded_rows=LONG,
        rejected_rows=LONG,
    ),
)


def total_ad_spend(
    warehouse: Warehouse,
    insights: DataFrame,
    ad_list: DataFrame,
    interval: str | None = None,
) -> Table:
    """Stage deduplicated report rows and maintain spend and install totals per day and OS."""
    staging = warehouse.table(LIVE_STAGING)
    totals = warehouse.table(DAILY_SPEND)
    quarantine = warehouse.table(LIVE_REJECTED_REPORTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(validate_reports(batch_df, ad_list)) as validated_df:
            write_batch(quarantine, filter_rejected(validated_df), batch_id)
            df = to_staging_rows(validated_df)
            days = staging.days_of(filter_accepted(validated_df))
            write_deduplicated_batch(
                staging, df, batch_id, nearby=lambda table: table.read_days(days)
            )
        totals.replace_days(_aggregate_daily_spend(staging.read_days(days)), days)

    run_stream(warehouse, DAILY_SPEND.name, insights, process_batch, interval)
    return totals


def ingest_exports(
    warehouse: Warehouse, exports: DataFrame, interval: str | None = None
) -> Table:
    """Stage each export once. Return the ledger, which logs a file after its rows are written."""
    staging = warehouse.table(EXPORT_STAGING)
    ledger = warehouse.table(EXPORT_LEDGER)
    quarantine = warehouse.table(LIVE_REJECTED_EXPORTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(validate_exports(batch_df)) as validated_df:
            write_batch(quarantine, filter_rejected(validated_df), batch_id)
            write_batch(staging, filter_accepted(validated_df), batch_id)
            write_batch(ledger, _build_ledger_entries(batch_df, validated_df), batch_id)

    run_stream(warehouse, EXPORT_LEDGER.name, exports, process_batch, interval)
    return ledger


def _aggregate_daily_spend(staging: DataFrame) -> DataFrame:
    return staging.groupBy("imp_date", "os").agg(
        F.count("*").alias("staged_rows"),
        total(amount(F.col("spend"))).alias("spend"),
        total(amount(F.col("install"))).alias("installs"),
    )


def _build_ledger_entries(exports: DataFrame, validated_df: DataFrame) -> DataFrame:
    reason = F.col("reason")
    counts_df = validated_df.groupBy("export_id").agg(
        F.bool_or(reason == MISSING_HEADER).alias("refused"),
        F.count_if(reason.isNull()).alias("loaded_rows"),
        F.count_if(reason != MISSING_HEADER).alias("rejected_rows"),
    )
    return (
        exports.select("export_id", "file_name")
        .join(counts_df, "export_id", "left")
        .fillna(0)
        .withColumn("status", F.when(F.col("refused"), "rejected").otherwise("loaded"))
    )
