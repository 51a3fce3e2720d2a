import pytest

from playledger import schemas
from playledger.operators.history import get_snapshot_as_of
from playledger.plans import layouts
from playledger.plans.archiving import (
    ArchiveError,
    archive_registry,
    unarchive_day,
    validate_archive,
)
from playledger.sources.tables import Table
from tests.builders import row_multiset, data_files, make_df, jan

# The uids in each daily snapshot, one letter per row. Day 3 has no snapshot.
SNAPSHOTS = {1: "abc", 2: "abb", 4: "abbc", 5: "abc"}
EXPECTED_PERIODS = {
    ("a", jan(1), None, 1): 1,
    ("b", jan(1), jan(2), 1): 1,
    ("b", jan(2), jan(5), 2): 1,
    ("b", jan(5), None, 1): 1,
    ("c", jan(1), jan(2), 1): 1,
    ("c", jan(4), None, 1): 1,
}


@pytest.fixture
def registry(spark, warehouse):
    rows = [
        (jan(day), jan(1), "g", None, uid)
        for day, uids in SNAPSHOTS.items()
        for uid in uids
    ]
    return warehouse.replace(
        layouts.USER_REGISTRY, make_df(spark, schemas.USER_REGISTRY, rows)
    )


def read_validity_periods(history):
    return row_multiset(history.read(), "uid", "valid_from", "valid_to", "copies")


def test_incremental_archive_retains_history_after_snapshots_expire(
    warehouse, registry
):
    expected_snapshot = row_multiset(registry.read_day(jan(2)))
    for day in SNAPSHOTS:
        history = archive_registry(warehouse, jan(day), jan(day))
    closed_period_files = data_files(history, f"valid_to={jan(2)}")
    registry.drop_days([jan(1), jan(2)])
    assert (
        read_validity_periods(history)
        == read_validity_periods(archive_registry(warehouse))
        == EXPECTED_PERIODS
    )
    assert row_multiset(get_snapshot_as_of(history.read(), jan(2))) == expected_snapshot
    assert closed_period_files < data_files(history)


def test_unarchive_restores_expired_day_and_rejects_days_never_archived(
    warehouse, registry
):
    rows_before = row_multiset(registry.read())
    archive_registry(warehouse, last=jan(4))
    registry.drop_days([jan(2)])
    unarchive_day(warehouse, jan(2))
    for never_archived in (jan(3), jan(5)):
        with pytest.raises(ArchiveError, match="never archived"):
            unarchive_day(warehouse, never_archived)
    assert row_multiset(registry.read()) == rows_before


def test_archive_can_be_retried_after_partial_write(warehouse, registry, monkeypatch):
    archive_registry(warehouse, last=jan(1))
    original_replace_days = Table.replace_days

    def fail_after_first_write(*args):
        original_replace_days(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_days", fail_after_first_write)
        archive_registry(warehouse, first=jan(2))
    with pytest.raises(ArchiveError, match="does not give back"):
        validate_archive(warehouse)
    with pytest.raises(ArchiveError, match="does not give back"):
        unarchive_day(warehouse, jan(1))
    assert (
        read_validity_periods(archive_registry(warehouse, first=jan(2)))
        == EXPECTED_PERIODS
    )
    validate_archive(warehouse)
    with pytest.raises(ArchiveError, match="goes beyond"):
        archive_registry(warehouse, last=jan(2))
