from datetime import timedelta

import pytest

from playledger import schemas
from playledger.operators.relational import REPEAT_BLOCK_SIZE
from playledger.plans import layouts, snapshot_loads, snapshot_repairs
from playledger.plans.load_log import LoadLog
from playledger.plans.snapshot_loads import MissingSnapshotError
from tests.builders import row_multiset, data_files, event, make_df, jan

# The reporting day rolls over at 16:00 UTC.
REGISTRATIONS = [
    event("01 15:59:59", "a", "android"),
    event("01 16:00", "b"),
    event("02 03:00", "a", "android"),
    event("02 04:00", "a"),
    event("01 01:00", "c", "web"),
    event("03 01:00", "c", "web"),
    *[event(time, "d") for time in ("01 02:00", "01 03:00", "03 02:00", "03 03:00")],
]
LOGINS = [
    event("03 01:00", "a"),
    event("03 02:00", "a"),
    event("01 05:00", "b"),
    event("02 05:00", "c", "web"),
    event("02 06:00", "z"),
    event("02 06:00", "d", game="another"),
]
EXPECTED_THIRD_DAY = [
    ("a", "gp", jan(1), "101"),
    ("a", "ios", jan(2), "11"),
    ("b", "ios", jan(2), "10"),
    ("c", None, jan(1), "110"),
    ("d", "ios", jan(1), "100"),
]


@pytest.fixture
def logs(spark):
    return make_df(spark, schemas.EVENT_LOG, REGISTRATIONS), make_df(
        spark, schemas.EVENT_LOG, LOGINS
    )


def read_third_day(activity):
    return row_multiset(activity.read_day(jan(3)), "uid", "os", "reg_date", "bitmap")


def test_daily_loads_from_empty_tables(warehouse, logs):
    for day in ("20240101", "20240102", "20240103", "20240103"):
        registry = snapshot_loads.load_registry_day(warehouse, logs[0], day)
        activity = snapshot_loads.load_activity_day(warehouse, logs[1], day)
    duplicates = {("c", None, jan(3), "1"): 1, ("d", "ios", jan(1), "100"): 2}
    assert read_third_day(activity) == dict.fromkeys(EXPECTED_THIRD_DAY, 1) | duplicates
    assert row_multiset(registry.read_day(jan(3)), "uid") == {
        ("a",): 2,
        ("b",): 1,
        ("c",): 2,
        ("d",): 4,
    }


def test_duplicate_registrations_fan_out_beyond_block_size(spark, warehouse):
    num_duplicates = 2 * REPEAT_BLOCK_SIZE + 1
    events = [event("01 00:00", "a")] * 2 + [event("02 00:00", "a")] * num_duplicates
    log_df = make_df(spark, schemas.EVENT_LOG, events)
    for day in (jan(1), jan(2)):
        registry = snapshot_loads.load_registry_day(warehouse, log_df, day)
    assert registry.read_day(jan(2)).count() == 2 * num_duplicates


def test_games_argument_rejects_bare_string(warehouse, logs):
    with pytest.raises(TypeError):
        snapshot_loads.load_registry_day(warehouse, logs[0], jan(1), games="game")


def test_missing_snapshot_raises_unless_gap_is_allowed(warehouse, logs):
    snapshot_loads.load_registry_day(warehouse, logs[0], jan(1))
    with pytest.raises(MissingSnapshotError):
        snapshot_loads.load_registry_day(warehouse, logs[0], jan(3))
    with pytest.raises(MissingSnapshotError):
        snapshot_loads.load_activity_day(warehouse, logs[1], jan(2))
    restarted_registry = snapshot_loads.load_registry_day(
        warehouse, logs[0], jan(3), allow_gap=True
    )
    assert row_multiset(restarted_registry.read_day(jan(3)), "reg_date") == {
        (jan(3),): 3
    }


def test_rebuild_from_logs_writes_both_tables(warehouse, logs):
    for _ in range(2):
        activity = snapshot_loads.rebuild_from_logs(warehouse, *logs, "20240103")
    assert read_third_day(activity) == dict.fromkeys(EXPECTED_THIRD_DAY, 1)
    assert row_multiset(warehouse.table(layouts.USER_REGISTRY).read()) == row_multiset(
        activity.read().drop("bitmap")
    )


def test_backfill_resumes_after_last_logged_day(warehouse, logs, monkeypatch):
    original_record = LoadLog.record

    def fail_before_logging_second_day(load_log, days):
        if jan(2) in days:
            raise InterruptedError
        original_record(load_log, days)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(LoadLog, "record", fail_before_logging_second_day)
        snapshot_loads.load_activity_days(
            warehouse, *logs, "20231231", "20240103", days_per_step=1
        )
    activity = warehouse.table(layouts.USER_ACTIVITY)
    logged_files, unlogged_files = (
        data_files(activity, f"dtstatdate={jan(day)}") for day in (1, 2)
    )

    snapshot_loads.load_activity_days(warehouse, *logs, "20231231", "20240103")
    assert read_third_day(activity) == dict.fromkeys(EXPECTED_THIRD_DAY, 1)
    assert (
        logged_files < data_files(activity)
        and unlogged_files
        and unlogged_files.isdisjoint(data_files(activity))
    )


def test_backfill_rebuilds_partition_with_missing_rows(warehouse, logs):
    registry = snapshot_loads.load_registry_days(
        warehouse, logs[0], "20231231", "20240102"
    )
    registry.replace_day(registry.read_day(jan(2)).filter("uid = 'a'"), jan(2))
    snapshot_loads.load_registry_days(warehouse, logs[0], "20231231", "20240103")
    assert row_multiset(registry.read(), "dtstatdate") == {
        (jan(1),): 3,
        (jan(2),): 5,
        (jan(3),): 5,
    }


@pytest.fixture
def stored(spark, warehouse):
    rows = [
        (jan(1), jan(1), "g", "ios", "a", "1"),
        (jan(3), jan(1), "g", "ios", "a", "100"),
        (jan(3), jan(3), "g", "ios", "b", "1"),
        (jan(3), jan(1), "g", "gp", "a", "10"),
    ]
    rows = make_df(spark, schemas.USER_ACTIVITY, rows)
    return [
        warehouse.replace(layout, rows)
        for layout in (layouts.USER_REGISTRY, layouts.USER_ACTIVITY)
    ]


def test_backfill_quarantines_rows_with_invalid_bitmaps(warehouse, stored, logs):
    activity = snapshot_loads.load_activity_days(
        warehouse, *logs, "20240103", "20240104"
    )
    assert row_multiset(activity.read_day(jan(4)), "bitmap") == {
        ("1000",): 1,
        ("10",): 1,
    }
    quarantined_df = warehouse.table(layouts.REJECTED_ACTIVITY).read()
    assert row_multiset(quarantined_df, "bitmap", "reason") == {
        ("10", "unsound_bitmap"): 1
    }


def test_expiry_retains_latest_snapshot(warehouse, stored):
    columns = ("dtstatdate", "rows_before", "rows_after")
    first_run = row_multiset(
        snapshot_repairs.expire_snapshots(warehouse, "20240109"), *columns
    )
    assert first_run == {(jan(1), 1, 0): 2, (jan(3), 3, 3): 2}
    second_run = row_multiset(
        snapshot_repairs.expire_snapshots(warehouse, "20240109"), *columns
    )
    assert second_run == {(jan(3), 3, 3): 2}
    assert not any(data_files(table, "dtstatdate=2024-01-01") for table in stored)


def test_restores_activity_day_from_later_snapshot(warehouse, stored):
    with pytest.raises(ValueError):
        snapshot_repairs.restore_activity_day(warehouse, "20240104", "20240103")
    activity = snapshot_repairs.restore_activity_day(warehouse, "20240102", "20240103")
    assert row_multiset(activity.read_day(jan(2))) == {
        (jan(2), jan(1), "g", "ios", "a", "10"): 1
    }
    unrestored_df = warehouse.table(layouts.UNRESTORED_ACTIVITY).read()
    assert row_multiset(unrestored_df, "os", "reason") == {("gp", "unsound_bitmap"): 1}


def test_late_logins_rewrite_only_affected_partitions(spark, warehouse, stored):
    activity = stored[1]
    log_df = make_df(spark, schemas.EVENT_LOG, [event("02 00:00", "a")])
    first_day_files = data_files(activity, "dtstatdate=2024-01-01")
    first_run_df = snapshot_repairs.repair_late_logins(warehouse, log_df)
    assert row_multiset(first_run_df, "bits_set") == {(0,): 3, (1,): 1}
    assert row_multiset(activity.read_day(jan(3)), "bitmap") == {
        ("110",): 1,
        ("1",): 1,
        ("10",): 1,
    }
    files_after_repair = data_files(activity)
    assert row_multiset(
        snapshot_repairs.repair_late_logins(warehouse, log_df), "bits_set"
    ) == {(0,): 4}
    assert first_day_files < files_after_repair == data_files(activity)


def test_late_registrations_rewrite_only_affected_partitions(spark, warehouse, stored):
    registry = stored[0]
    log_df = make_df(
        spark,
        schemas.EVENT_LOG,
        [event("02 00:00", "b"), event("02 00:00", "n", "web")],
    )
    first_day_files = data_files(registry, "dtstatdate=2024-01-01")
    outcomes = row_multiset(
        snapshot_repairs.repair_late_registrations(warehouse, log_df), "outcome"
    )
    assert outcomes == {("kept",): 3, ("updated",): 1, ("inserted",): 1}
    assert row_multiset(registry.read().filter(f"reg_date = '{jan(2)}'"), "uid") == {
        ("b",): 1,
        ("n",): 1,
    }
    files_after_repair = data_files(registry)
    second_run_df = snapshot_repairs.repair_late_registrations(warehouse, log_df)
    assert row_multiset(second_run_df, "outcome") == {("kept",): 5}
    assert first_day_files < files_after_repair == data_files(registry)


def test_backfill_carries_forward_only_selected_games(spark, warehouse, logs):
    rows = [(jan(1), jan(1), game, "ios", "d", "1") for game in ("g", "another")]
    for layout in (layouts.USER_REGISTRY, layouts.USER_ACTIVITY):
        warehouse.replace(layout, make_df(spark, schemas.USER_ACTIVITY, rows))

    def backfill_second_day(games):
        registry = snapshot_loads.load_registry_days(
            warehouse, logs[0], jan(1), jan(2), games
        )
        activity = snapshot_loads.load_activity_days(
            warehouse, *logs, jan(1), jan(2), games
        )
        assert row_multiset(registry.read_day(jan(2))) == row_multiset(
            activity.read_day(jan(2)).drop("bitmap")
        )
        return row_multiset(
            activity.read_day(jan(2)).filter("uid = 'd'"), "game_name", "bitmap"
        )

    assert backfill_second_day(["g"]) == {("g", "10"): 1}
    assert backfill_second_day(["g", "another"]) == {
        ("g", "10"): 1,
        ("another", "11"): 1,
    }


def test_restore_from_missing_snapshot_leaves_tables_unchanged(warehouse, stored):
    stored[1].drop_days([jan(3)])
    files_before = list(map(data_files, stored))
    for restore, source_day in [
        (snapshot_repairs.restore_registry_day, jan(2)),
        (snapshot_repairs.restore_activity_day, jan(2)),
        (snapshot_repairs.restore_day, jan(3)),
    ]:
        with pytest.raises(MissingSnapshotError):
            restore(warehouse, jan(1), source_day)
    assert list(map(data_files, stored)) == files_before


def test_deduplicate_users_preserves_active_days_and_skips_clean_partitions(
    spark, warehouse
):
    earliest_reg_date = jan(3) - timedelta(129)
    long_bitmap = "1" + "0" * 67 + "1" + "0" * 61
    rows = [
        (jan(1), jan(1), "g", None, "a", "1"),
        (jan(3), earliest_reg_date, "g", None, "a", long_bitmap),
    ]
    rows += [(jan(3), jan(1), "g", None, uid, "101") for uid in ("a", "a", None, None)]
    rows += [(jan(3), jan(1), "g", None, "a", "11")]
    user_layouts = layouts.USER_REGISTRY, layouts.USER_ACTIVITY
    rows = make_df(spark, schemas.USER_ACTIVITY, rows)
    registry, activity = (warehouse.replace(layout, rows) for layout in user_layouts)
    clean_partition_files = data_files(activity, "dtstatdate=2024-01-01")

    report_df = snapshot_repairs.deduplicate_users(warehouse).filter("source_rows > 1")
    expected = {
        (earliest_reg_date, None, 4): 1,
        (earliest_reg_date, long_bitmap[:-3] + "101", 3): 1,
    }
    assert row_multiset(report_df, "reg_date", "bitmap", "source_rows") == expected
    assert (registry.read().count(), activity.read().count()) == (4, 5)
    files_after_repair = data_files(activity)
    assert row_multiset(
        snapshot_repairs.deduplicate_users(warehouse), "source_rows"
    ) == {(1,): 9}
    assert clean_partition_files < files_after_repair == data_files(activity)
