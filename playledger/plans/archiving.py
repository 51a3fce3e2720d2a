"""Archive registry snapshots to a history table so they can be restored after they expire."""

from datetime import date

from pyspark.sql import functions as F

from playledger.days import Day, run_day
from playledger.operators.history import (
    find_mismatched_days,
    extend_validity_periods,
    get_snapshot_as_of,
)
from playledger.plans.layouts import ARCHIVED_DAYS, REGISTRY_HISTORY, USER_REGISTRY
from playledger.sources.scratch import cached, materialize
from playledger.sources.tables import Table
from playledger.sources.warehouse import Warehouse


class ArchiveError(RuntimeError):
    """Raised when the history does not match the snapshots or an update would lose archived days."""


def archive_registry(
    warehouse: Warehouse, first: Day | None = None, last: Day | None = None
) -> Table:
    """Archive the stored snapshots from ``first`` through ``last``, or all of them by default.

    Validity periods closed before these snapshots are neither read nor written. The rest are rolled
    back to their state before the first snapshot, so reruns are safe, even after an interruption.
    """
    registry = warehouse.table(USER_REGISTRY)
    history = warehouse.table(REGISTRY_HISTORY)
    first, last = run_day(first or date.min), run_day(last or date.max)
    days = [day for day in registry.days() if first <= day <= last]
    if not days:
        return history
    end_days = sorted({*days, *(day for day in history.days() if day >= days[0])})
    recent_periods = history.read_days([*end_days, None])
    if not recent_periods.filter(
        F.greatest("valid_from", "valid_to") > days[-1]
    ).isEmpty():
        raise ArchiveError(
            f"{history.name} goes beyond {days[-1]}; archive the later days as well"
        )

    open_periods = (
        recent_periods.filter(F.col("valid_from") < days[0]).drop("valid_to").distinct()
    )
    periods = materialize(
        extend_validity_periods(open_periods, registry.read_days(days), days), "periods"
    )
    # Write closed periods before overwriting the open ones, so an interruption cannot lose a period.
    history.replace_days(periods.filter(F.col("valid_to").isNotNull()), end_days)
    history.replace_days(periods.filter(F.col("valid_to").isNull()), [None])
    warehouse.replace(ARCHIVED_DAYS, registry.day_sizes(days), days)
    return history


def unarchive_day(warehouse: Warehouse, day: Day) -> Table:
    """Restore an expired or lost registry snapshot exactly as it was archived.

    Validity periods also span days with no snapshot, so ``day`` must be recorded as archived.
    Nothing is written unless the reconstructed snapshot matches the archived row count.
    """
    registry = warehouse.table(USER_REGISTRY)
    history = warehouse.table(REGISTRY_HISTORY)
    day = run_day(day)
    archive_entry = warehouse.table(ARCHIVED_DAYS).read_day(day).first()
    if archive_entry is None:
        raise ArchiveError(f"{day} was never archived in {history.name}")
    with cached(get_snapshot_as_of(history.read(), day)) as snapshot:
        if snapshot.count() != archive_entry.row_count:
            raise ArchiveError(
                f"{history.name} does not give back {day}; rerun a stopped archive"
            )
        registry.replace_day(snapshot, day)
    return registry


def validate_archive(warehouse: Warehouse) -> None:
    """Raise ``ArchiveError`` if any stored snapshot cannot be reconstructed from the history."""
    registry = warehouse.table(USER_REGISTRY)
    history = warehouse.table(REGISTRY_HISTORY)
    days = registry.days()
    mismatched_days = find_mismatched_days(
        history.read(), registry.read_days(days), days
    ).collect()
    if mismatched_days:
        raise ArchiveError(
            f"{history.name} does not give back {sorted(str(d) for (d,) in mismatched_days)}"
        )
