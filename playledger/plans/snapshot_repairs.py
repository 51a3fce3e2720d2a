"""Snapshot maintenance: retention, partition restores, late-arriving events and deduplication."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.days import REPORTING_ZONE, Day, run_day
from playledger.operators.activity import (
    patch_bitmaps,
    reconstruct_activity_snapshot,
    validate_bitmaps,
)
from playledger.operators.events import (
    get_first_registrations,
    filter_log_by_date_range,
    collect_login_days,
    get_valid_events,
)
from playledger.operators.merging import merge_activity, merge_registry
from playledger.operators.registry import (
    backdate_registry,
    build_missing_registry_rows,
    reconstruct_registry_snapshot,
)
from playledger.operators.relational import union_tagged
from playledger.operators.screening import filter_accepted, filter_rejected
from playledger.plans import layouts
from playledger.plans.snapshot_loads import MissingSnapshotError
from playledger.sources.scratch import cached, materialize
from playledger.sources.tables import Table
from playledger.sources.warehouse import Warehouse


def expire_snapshots(warehouse: Warehouse, cutoff: Day) -> DataFrame:
    """Drop snapshots older than ``cutoff`` and return partition row counts before and after.

    Each table's latest partition is always retained because the next load depends on it.
    """
    cutoff = run_day(cutoff)
    tables = [
        warehouse.table(layouts.USER_REGISTRY),
        warehouse.table(layouts.USER_ACTIVITY),
    ]

    def count_partition_rows(count_col: str) -> DataFrame:
        counts = union_tagged(
            "table_name", {t.layout.name: t.day_sizes() for t in tables}
        )
        return counts.toDF("table_name", "dtstatdate", count_col)

    counts_before = materialize(count_partition_rows("rows_before"), "snapshot-sizes")
    for table in tables:
        table.drop_days(day for day in table.days()[:-1] if day < cutoff)
    return counts_before.join(
        count_partition_rows("rows_after"), ["table_name", "dtstatdate"], "left"
    ).fillna(0)


def restore_day(warehouse: Warehouse, target: Day, source: Day) -> None:
    """Restore ``target`` in both user tables. Neither is written unless both have ``source``."""
    _read_source_snapshot(
        warehouse.table(layouts.USER_ACTIVITY), target, source, allow_gap=False
    )
    restore_registry_day(warehouse, target, source)
    restore_activity_day(warehouse, target, source)


def restore_activity_day(
    warehouse: Warehouse, target: Day, source: Day, allow_gap: bool = False
) -> Table:
    """Overwrite an activity partition with rows reconstructed from a later snapshot."""
    activity = warehouse.table(layouts.USER_ACTIVITY)
    target = run_day(target)
    source_snapshot = _read_source_snapshot(activity, target, source, allow_gap)
    validated = validate_bitmaps(source_snapshot, require_uid=False)
    rejected = filter_rejected(validated).withColumn("day", F.lit(target))
    warehouse.replace(layouts.UNRESTORED_ACTIVITY, rejected, [target])
    activity.replace_day(
        reconstruct_activity_snapshot(filter_accepted(validated), target), target
    )
    return activity


def restore_registry_day(
    warehouse: Warehouse, target: Day, source: Day, allow_gap: bool = False
) -> Table:
    """Overwrite a registry partition with a later snapshot's users registered by ``target``."""
    registry = warehouse.table(layouts.USER_REGISTRY)
    target = run_day(target)
    source_snapshot = _read_source_snapshot(registry, target, source, allow_gap)
    registry.replace_day(reconstruct_registry_snapshot(source_snapshot, target), target)
    return registry


def repair_late_logins(
    warehouse: Warehouse, login_log: DataFrame, zone: str = REPORTING_ZONE
) -> DataFrame:
    """Patch stored bitmaps with late-arriving logins and return all rows with ``bits_set``."""
    activity = warehouse.table(layouts.USER_ACTIVITY)
    login_days = collect_login_days(
        _get_events_through_last_snapshot(activity, login_log, zone)
    )
    with cached(patch_bitmaps(activity.read(), login_days)) as patched:
        return _rewrite_changed_days(activity, patched, "bits_set", F.lit(0))


def repair_late_registrations(
    warehouse: Warehouse, register_log: DataFrame, zone: str = REPORTING_ZONE
) -> DataFrame:
    """Apply late registrations to every affected snapshot and return all rows with ``outcome``."""
    registry = warehouse.table(layouts.USER_REGISTRY)
    with (
        cached(
            get_first_registrations(
                _get_events_through_last_snapshot(registry, register_log, zone)
            )
        ) as first_registrations,
        cached(backdate_registry(registry.read(), first_registrations)) as backdated,
    ):
        missing_rows = build_missing_registry_rows(
            backdated, first_registrations, registry.days()
        )
        repaired = missing_rows.unionByName(backdated.drop("first_day"))
        return _rewrite_changed_days(registry, repaired, "outcome", F.lit("kept"))


def deduplicate_users(warehouse: Warehouse) -> DataFrame:
    """Deduplicate both tables by user and day, and return all rows with ``source_rows``."""
    merge_specs = [
        (layouts.USER_REGISTRY, merge_registry),
        (layouts.USER_ACTIVITY, merge_activity),
    ]
    reports = []
    for layout, merge_fn in merge_specs:
        table = warehouse.table(layout)
        with cached(merge_fn(table.read())) as merged:
            report = _rewrite_changed_days(
                table, merged, "source_rows", F.lit(1).cast("long")
            )
        reports.append(report.select(F.lit(layout.name).alias("table_name"), "*"))
    combined_report = reports[0].unionByName(reports[1], allowMissingColumns=True)
    return combined_report.select(
        "table_name", *layouts.USER_ACTIVITY.schema.names, "source_rows"
    )


def _read_source_snapshot(
    table: Table, target: Day, source: Day, allow_gap: bool
) -> DataFrame:
    """Read the snapshot to restore from.

    A missing snapshot would empty the target, so it raises an error unless ``allow_gap`` is set.
    """
    target, source = run_day(target), run_day(source)
    if target > source:
        raise ValueError(
            f"{target} cannot be restored from the earlier snapshot {source}"
        )
    if not allow_gap and not table.has_day(source):
        raise MissingSnapshotError(
            f"{table.name} has no snapshot of {source} to restore from"
        )
    return table.read_day(source)


def _get_events_through_last_snapshot(
    table: Table, event_log: DataFrame, zone: str
) -> DataFrame:
    """Return valid events through the table's latest partition date.

    Later events cannot affect any stored snapshot, so they are not parsed.
    """
    stored_days = table.days()
    filtered_log = (
        filter_log_by_date_range(event_log, None, stored_days[-1], zone)
        if stored_days
        else event_log.filter(F.lit(False))
    )
    return get_valid_events(filtered_log, zone)


def _rewrite_changed_days(
    table: Table, repaired: DataFrame, status_col: str, unchanged_value: Column
) -> DataFrame:
    """Overwrite the partitions that contain changed rows and return all rows with their status.

    Expects ``repaired`` to be cached. Only changed rows are materialized, because their status
    cannot be recomputed after the overwrite. The remaining rows are read lazily from the table.
    """
    changed_rows = materialize(
        repaired.filter(F.col(status_col) != unchanged_value), "repaired-rows"
    )
    changed_days = table.days_of(changed_rows)
    unchanged_rows = repaired.filter(
        (F.col(status_col) == unchanged_value) & F.col("dtstatdate").isin(changed_days)
    )
    table.replace_days(unchanged_rows.unionByName(changed_rows), changed_days)
    reloaded_unchanged_rows = table.read_days(changed_days).exceptAll(
        changed_rows.drop(status_col)
    )
    all_unchanged_rows = reloaded_unchanged_rows.union(
        table.read_days(set(table.days()).difference(changed_days))
    )
    return changed_rows.unionByName(
        all_unchanged_rows.withColumn(status_col, unchanged_value)
    )
