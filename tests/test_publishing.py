from playledger.operators.events import union_logs
from playledger.plans import layouts, publishing
from playledger.schemas import EVENT_LOG
from tests.builders import row_multiset, data_files, event, make_df, jan, local_path

PLAYER_SCHEMA = "game_name string, os string, uid string, reg_date date, bitmap string"


def test_every_log_row_is_stored_or_quarantined_once(spark, warehouse):
    truncated_event = {**event("02 00:00", "a"), "data": '{"uid": "made up and cut'}
    rows = [event("01 00:00", "a"), event("02 00:00", 7)]
    rows += [event(None, "a"), event("02 00:00", [1]), truncated_event]
    logs_df = union_logs(
        make_df(spark, EVENT_LOG, rows[:1]), make_df(spark, EVENT_LOG, rows[1:])
    )
    first_day_files = data_files(
        publishing.publish_events(warehouse, logs_df), "event_day=2024-01-01"
    )
    events = publishing.publish_events(warehouse, logs_df, day="20240102")

    assert row_multiset(events.read(), "log_name", "uid") == {
        ("register", "a"): 1,
        ("login", "7"): 1,
    }
    assert first_day_files < data_files(events)
    reasons = row_multiset(warehouse.table(layouts.REJECTED_EVENTS).read(), "reason")
    assert reasons == {("no_time",): 1, ("no_uid",): 1, ("invalid_json",): 1}


def test_export_overwrites_previous_partitions(spark, warehouse):
    lapsed_bitmap = "111" + "0" * 7
    active_bitmap = "1" + "0" * 8 + "1"
    rows = [
        ("alpha", "gp", "007", jan(1), lapsed_bitmap),
        ("alpha", "gp", "moved on", jan(1), lapsed_bitmap),
        ("alpha", "ios", "moved on", jan(1), active_bitmap),
        ("beta", "gp", "", jan(1), lapsed_bitmap),
    ]
    exported_df = publishing.export_lapsed_accounts(
        warehouse, make_df(spark, PLAYER_SCHEMA, rows), jan(10)
    )
    assert row_multiset(exported_df) == {
        ("alpha", "007", 3, jan(3), 7): 1,
        ("beta", "", 3, jan(3), 7): 1,
    }
    publishing.export_lapsed_accounts(
        warehouse, make_df(spark, PLAYER_SCHEMA, rows[:3]), jan(10)
    )
    partition_dirs = local_path(warehouse.folder(layouts.LAPSED_AUDIENCES.name)).glob(
        "game=*"
    )
    assert [path.name for path in partition_dirs] == ["game=alpha"]
