"""Load jobs for the staging and cost tables.

Each job writes its quarantine table first and its target table last, so a failure at any step
leaves the target unchanged.
"""

from pyspark.sql import DataFrame

from playledger.days import Day, day_range, run_day
from playledger.functions.names import Aliases
from playledger.operators import restatements
from playledger.operators.cost import build_cost_facts, validate_staging
from playledger.operators.exports import validate_exports
from playledger.operators.joins import join_null_safe
from playledger.operators.responses import flatten_responses, validate_responses
from playledger.operators.screening import (
    filter_accepted,
    raise_if_rejected,
    filter_rejected,
)
from playledger.operators.staging import (
    filter_reports_by_days,
    validate_reports,
    to_staging_rows,
)
from playledger.plans.layouts import (
    AD_REPORTS,
    ADS_COST,
    ADS_STAGING,
    REJECTED_EXPORTS,
    REJECTED_REPORTS,
    REJECTED_RESPONSES,
    REJECTED_STAGING,
    REVIEW_REJECTS,
    STAGING_REVIEW,
)
from playledger.sources.scratch import cached
from playledger.sources.tables import Days, Table
from playledger.sources.warehouse import Warehouse

REPAIR_MODES = ("check", "write")


def load_ad_days(
    warehouse: Warehouse,
    insights: DataFrame,
    ad_list: DataFrame,
    first: Day,
    last: Day,
    strict: bool = False,
) -> Table:
    """Reload a date range of staging partitions from the reports, overwriting manual backfills.

    All days are staged in one pass, and an interrupted load is safe to rerun. Rejected reports are
    quarantined by day; with ``strict``, any rejection fails the load before anything is written.
    """
    days = day_range(run_day(first), run_day(last))
    return _load_staging_days(
        warehouse, filter_reports_by_days(insights, days), ad_list, days, strict
    )


def load_ad_day(
    warehouse: Warehouse,
    insights: DataFrame,
    ad_list: DataFrame,
    day: Day,
    strict: bool = False,
) -> Table:
    """Load one day of ad reports into staging."""
    return load_ad_days(warehouse, insights, ad_list, day, day, strict)


def repair_ad_day(
    warehouse: Warehouse, insights: DataFrame, ad_list: DataFrame, day: Day, mode: str
) -> Table:
    """Reprocess a past day into CSV files for review (``check``) or into staging (``write``)."""
    day = run_day(day)
    if mode not in REPAIR_MODES:
        raise ValueError(f"the repair mode is one of {REPAIR_MODES}, got {mode!r}")
    if mode == "write":
        return load_ad_day(warehouse, insights, ad_list, day)
    with cached(
        validate_reports(filter_reports_by_days(insights, [day]), ad_list)
    ) as validated:
        warehouse.replace(REVIEW_REJECTS, filter_rejected(validated), [day])
        return warehouse.replace(STAGING_REVIEW, to_staging_rows(validated), [day])


def append_exports(warehouse: Warehouse, exports: DataFrame) -> Table:
    """Append accepted export records to staging. Not idempotent: a rerun creates duplicates."""
    staging = warehouse.table(ADS_STAGING)
    with cached(validate_exports(exports)) as validated:
        _quarantine_exports(warehouse, validated)
        staging.append(filter_accepted(validated))
    return staging


def merge_exports(warehouse: Warehouse, exports: DataFrame) -> Table:
    """Upsert the latest export for each day and ad into staging. The load is idempotent.

    Exports are compared within the batch, not against stored rows, so merge older batches first.
    """
    staging = warehouse.table(ADS_STAGING)
    with cached(validate_exports(exports, require_day=True)) as validated:
        _quarantine_exports(warehouse, validated)
        days = staging.days_of(filter_accepted(validated))
        latest_records = restatements.get_latest_export_records(validated)
        merged = restatements.merge_export_records(
            staging.read_days(days), latest_records
        )
        staging.replace_days(merged, days)
    return staging


def unpack_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Quarantine invalid API responses and return the flattened records of the valid ones."""
    validated = validate_responses(responses)
    _quarantine_responses(warehouse, validated)
    return flatten_responses(validated)


def merge_restatements(warehouse: Warehouse, responses: DataFrame) -> Table:
    """Upsert the latest accepted response for each ad and day into the stored reports.

    Responses are compared within the batch, not against stored rows, so merge older batches first.
    """
    _merge_reports(warehouse, responses)
    return warehouse.table(AD_REPORTS)


def restate_costs(
    warehouse: Warehouse,
    insights: DataFrame,
    ad_list: DataFrame,
    responses: DataFrame,
    aliases: Aliases | None = None,
) -> Table:
    """Propagate re-fetched ad data through the reports and staging tables to the cost table.

    Any day with an accepted response is fully restaged, overwriting manual backfills. Days with no
    stored reports are seeded from ``insights``. An interrupted job is safe to rerun.
    """
    days = _merge_reports(warehouse, responses, insights)
    _load_staging_days(
        warehouse, warehouse.table(AD_REPORTS).read_days(days), ad_list, days
    )
    return refresh_cost_days(warehouse, days, aliases)


def load_cost_day(
    warehouse: Warehouse,
    staging: DataFrame,
    day: Day,
    aliases: Aliases | None = None,
    strict: bool = False,
) -> Table:
    """Overwrite the cost partition for ``day`` with typed rows built from staging."""
    day = run_day(day)
    staged = staging.filter(staging["imp_date"] == day.isoformat())
    validated = validate_staging(staged)
    if strict:
        raise_if_rejected(validated)
    warehouse.replace(REJECTED_STAGING, filter_rejected(validated), [day])
    return warehouse.replace(ADS_COST, build_cost_facts(staged, aliases), [day])


def refresh_cost_days(
    warehouse: Warehouse, days: Days, aliases: Aliases | None = None
) -> Table:
    """Rebuild the cost partitions for ``days`` from the current staging table."""
    staged = warehouse.table(ADS_STAGING).read_days(days)
    warehouse.replace(REJECTED_STAGING, filter_rejected(validate_staging(staged)), days)
    return warehouse.replace(ADS_COST, build_cost_facts(staged, aliases), days)


def append_costs(
    warehouse: Warehouse, staged: DataFrame, aliases: Aliases | None = None
) -> None:
    """Append newly staged rows to the cost table. After a failure, use ``refresh_cost_days`` instead."""
    warehouse.table(REJECTED_STAGING).append(filter_rejected(validate_staging(staged)))
    warehouse.table(ADS_COST).append(build_cost_facts(staged, aliases))


def uncosted_days(warehouse: Warehouse, days: Days) -> Days:
    """Return the ``days`` whose cost and rejected row counts do not sum to the staging row count."""
    staging_counts, cost_counts, rejected_counts = (
        warehouse.table(layout).day_sizes(days)
        for layout in (ADS_STAGING, ADS_COST, REJECTED_STAGING)
    )
    deltas = (
        staging_counts.withColumn("row_count", -staging_counts["row_count"])
        .union(cost_counts)
        .union(rejected_counts)
    )
    return [
        day
        for day, count_diff in deltas.groupBy("day").sum("row_count").collect()
        if count_diff
    ]


def list_counted_files(warehouse: Warehouse, days: Days) -> set[str]:
    """List the files whose rows ``uncosted_days`` counts, including those added by other sessions."""
    tables = [
        warehouse.table(layout) for layout in (ADS_STAGING, ADS_COST, REJECTED_STAGING)
    ]
    for table in tables:
        warehouse.spark.catalog.refreshTable(table.name)
    return {path for table in tables for path in table.files(days)}


def rebuild_cost(
    warehouse: Warehouse, staging: DataFrame, aliases: Aliases | None = None
) -> Table:
    """Fully refresh the cost table, for example after adding a game name alias."""
    warehouse.replace(REJECTED_STAGING, filter_rejected(validate_staging(staging)))
    return warehouse.replace(ADS_COST, build_cost_facts(staging, aliases))


def _load_staging_days(
    warehouse: Warehouse,
    reports: DataFrame,
    ad_list: DataFrame,
    days: Days,
    strict: bool = False,
) -> Table:
    with cached(validate_reports(reports, ad_list)) as validated:
        if strict:
            raise_if_rejected(validated)
        warehouse.replace(REJECTED_REPORTS, filter_rejected(validated), days)
        return warehouse.replace(ADS_STAGING, to_staging_rows(validated), days)


def _merge_reports(
    warehouse: Warehouse, responses: DataFrame, insights: DataFrame | None = None
) -> Days:
    """Upsert the responses into the stored reports and return the restated days."""
    reports = warehouse.table(AD_REPORTS)
    with (
        cached(validate_responses(responses)) as validated,
        cached(restatements.get_latest_responses(validated)) as latest_responses,
    ):
        _quarantine_responses(warehouse, validated)
        days = reports.days_of(latest_responses)
        base_reports = reports.read_days(days)
        if insights is not None:
            missing_reports = filter_reports_by_days(
                insights, set(days) - {None, *reports.days()}
            )
            base_reports = base_reports.unionByName(
                missing_reports, allowMissingColumns=True
            )
        reports.replace_days(
            restatements.merge_responses(base_reports, latest_responses), days
        )
    return days


def _quarantine_exports(warehouse: Warehouse, validated: DataFrame) -> None:
    quarantine = warehouse.table(REJECTED_EXPORTS)
    _append_new_rows(quarantine, filter_rejected(validated), ["export_id", "position"])


def _quarantine_responses(warehouse: Warehouse, validated: DataFrame) -> None:
    _append_new_rows(
        warehouse.table(REJECTED_RESPONSES), filter_rejected(validated), ["response_id"]
    )


def _append_new_rows(table: Table, df: DataFrame, join_keys: list[str]) -> None:
    table.append(
        join_null_safe(df, table.read().select(join_keys), join_keys, "left_anti")
    )
