"""Stream ad reports and CSV exports into the staging and cost tables used by the daily loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.literals import nested_literal
from playledger.functions.names import Aliases
from playledger.operators.exports import validate_exports
from playledger.operators.joins import salted_join
from playledger.operators.screening import filter_accepted, filter_rejected
from playledger.operators.staging import validate_reports, to_staging_rows
from playledger.plans import layouts
from playledger.plans.ad_loads import (
    append_costs,
    list_counted_files,
    refresh_cost_days,
    uncosted_days,
)
from playledger.schemas import ADS_STAGING, LONG, record, string_schema
from playledger.sources.scratch import cached
from playledger.sources.tables import Days, Table
from playledger.sources.warehouse import Warehouse
from playledger.streaming.runner import run_stream
from playledger.streaming.sinks import (
    batch_partitioned_layout,
    write_batch,
    write_deduplicated_batch,
)

# Staging does not track a row's source, so the job also stores its ingested rows separately.
STAGED_REPORTS = batch_partitioned_layout(
    "ads_cost_reported", ADS_STAGING, day="day", day_text="imp_date"
)
STAGED_EXPORTS = batch_partitioned_layout(
    "ads_cost_exported", ADS_STAGING, day="day", day_text="imp_date"
)
SEEN_EXPORTS = batch_partitioned_layout("ads_cost_export_ids", record(export_id=LONG))
PREEXISTING_FILES = batch_partitioned_layout(
    "ads_cost_earlier_files", string_schema("file_name")
)
REJECTED_REPORTS = batch_partitioned_layout(
    "ads_cost_rejected_reports", layouts.REJECTED_REPORTS.schema
)
REJECTED_EXPORTS = batch_partitioned_layout(
    "ads_cost_rejected_exports", layouts.REJECTED_EXPORTS.schema
)


def run_ad_cost_stream(
    warehouse: Warehouse,
    insights: DataFrame,
    exports: DataFrame,
    ad_list: DataFrame,
    aliases: Aliases | None = None,
    interval: str | None = None,
) -> Table:
    """Update the staging and cost tables from both streams, and return the cost table.

    Reports are deduplicated and replace the preexisting rows for their day, as in a daily load.
    Each export is appended once, and later reports never remove its rows.

    A run overwrites a day on its first report for that day, and otherwise only appends. An affected
    day in the cost table is rebuilt if it does not cover all its staged rows, or on a batch retry.
    Days from the previous batch are not recounted unless their files have changed.
    """
    staging, cost = warehouse.table(layouts.ADS_STAGING), warehouse.table(
        layouts.ADS_COST
    )
    staged_reports, staged_exports = warehouse.table(STAGED_REPORTS), warehouse.table(
        STAGED_EXPORTS
    )
    seen_exports, preexisting_files = warehouse.table(SEEN_EXPORTS), warehouse.table(
        PREEXISTING_FILES
    )
    rejected_reports, rejected_exports = warehouse.table(
        REJECTED_REPORTS
    ), warehouse.table(REJECTED_EXPORTS)
    # Days this run has already overwritten, and their staging files as of the previous batch.
    owned_days, owned_files = set(), set()
    # Days whose costs matched staging after the previous batch, and the compared tables' files.
    reconciled_days, reconciled_files = set(), set()

    def stage_reports(reports_df: DataFrame, days: Days, batch_id: int) -> None:
        with cached(validate_reports(reports_df, ad_list)) as validated_df:
            write_batch(rejected_reports, filter_rejected(validated_df), batch_id)
            write_deduplicated_batch(
                staged_reports,
                to_staging_rows(validated_df),
                batch_id,
                lambda t: t.read_days(days),
            )

    def stage_exports(exports_df: DataFrame, batch_id: int) -> None:
        seen_df = seen_exports.read().filter(F.col("batch_id") < batch_id)
        unseen_df = exports_df.join(seen_df, "export_id", "left_anti").dropDuplicates(
            ["export_id"]
        )
        with cached(validate_exports(unseen_df)) as validated_df:
            write_batch(rejected_exports, filter_rejected(validated_df), batch_id)
            write_batch(staged_exports, filter_accepted(validated_df), batch_id)
        write_batch(seen_exports, exports_df, batch_id)

    def append_idempotently(df: DataFrame, days: Days, batch_id: int) -> bool:
        """Append to staging; retries add only missing rows. Return True on the first attempt."""
        if (str(batch_id),) in (snapshot_partitions := preexisting_files.partitions()):
            written_df = staging.read_other_files(
                days, _read_batch(preexisting_files, batch_id)
            )
            staging.append(df.exceptAll(written_df))
            return False
        preexisting_files.drop_partitions(snapshot_partitions)
        file_names = sorted({path.rpartition("/")[2] for path in staging.files(days)})
        file_name = F.explode_outer(nested_literal(file_names, "array<string>")).alias(
            "file_name"
        )
        write_batch(
            preexisting_files,
            warehouse.spark.range(1, numPartitions=1).select(file_name),
            batch_id,
        )
        staging.append(df)
        return True

    def overwrite_staging_days(report_dates_df: DataFrame, days: Days) -> None:
        """Replace the staged rows for ``report_dates_df`` with the rows this job ingested.

        All invalid dates share the ``None`` partition, so they are matched by their raw string.
        """

        def read_ingested(target_days: Days) -> DataFrame:
            return (
                staged_reports.read_days(target_days)
                .union(staged_exports.read_days(target_days))
                .drop("batch_id")
            )

        output_df = read_ingested({*days} - {None})
        if None in days:
            retained_df = salted_join(
                staging.read_days([None]), report_dates_df, ["imp_date"], "left_anti"
            )
            replacement_df = salted_join(
                read_ingested([None]), report_dates_df, ["imp_date"], "left_semi"
            )
            output_df = output_df.unionByName(retained_df).unionByName(replacement_df)
        staging.replace_days(output_df, days)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal owned_files, reconciled_days, reconciled_files
        reports_df, exports_df = (
            batch_df.dropna(subset=source).select(f"{source}.*")
            for source in batch_df.columns
        )
        report_dates_df = reports_df.select(
            F.col("date_start").alias("imp_date")
        ).distinct()
        report_days = set(staging.days_of(report_dates_df))
        stage_reports(reports_df, report_days, batch_id)
        stage_exports(exports_df, batch_id)
        days = report_days | staged_exports.days_with("batch_id", batch_id)

        # Invalidate the tracked days if another load modified them between batches.
        if staging.files(owned_days) != owned_files:
            owned_days.clear()
        if (
            days & reconciled_days
            and list_counted_files(warehouse, reconciled_days) != reconciled_files
        ):
            reconciled_days = set()
        overwrite_days = report_days - owned_days
        append_days = days - (overwrite_days - {None})
        stale_days = {
            *overwrite_days,
            *uncosted_days(warehouse, days - overwrite_days - reconciled_days),
        }
        new_reports_df = _read_batch(staged_reports, batch_id, append_days - {None})
        with cached(
            new_reports_df.union(_read_batch(staged_exports, batch_id, append_days))
        ) as new_df:
            if append_days and not append_idempotently(new_df, append_days, batch_id):
                stale_days = days
            if overwrite_days:
                overwrite_staging_days(report_dates_df, overwrite_days)
            if stale_days:
                refresh_cost_days(warehouse, stale_days, aliases)
            if days - stale_days:
                append_costs(
                    warehouse, staging.within_days(new_df, days - stale_days), aliases
                )
        owned_days.update(report_days - {None})
        reconciled_days, reconciled_files = days, list_counted_files(warehouse, days)
        owned_files = staging.files(owned_days)

    stream_df = insights.select(F.struct("*").alias("report")).unionByName(
        exports.select(F.struct("*").alias("export")), allowMissingColumns=True
    )
    run_stream(warehouse, layouts.ADS_COST.name, stream_df, process_batch, interval)
    return cost


def _read_batch(table: Table, batch_id: int, days: Days | None = None) -> DataFrame:
    df = table.read() if days is None else table.read_days(days)
    return df.filter(F.col("batch_id") == batch_id).drop("batch_id")
