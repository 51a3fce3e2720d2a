"""Test which stored logins each micro-batch reads and the results it produces."""

import pytest

from playledger.schemas import EVENT_LOG
from playledger.sources.inputs import Inputs
from playledger.streaming import logins
from tests.builders import (
    row_multiset,
    event,
    make_df,
    session_settings,
    utc,
    watched_writes,
)

# Synthetic invalid events: missing uid, missing timestamp and malformed payload.
UNUSABLE_EVENTS = [
    event("01 03:00", None),
    event(None, "a"),
    {**event("01 03:00", "a"), "data": "{"},
]


@pytest.fixture
def land(spark, tmp_path):
    def append_log_file(name, *events):
        """Append one file to the named log and return the log as a streaming DataFrame."""
        events_df = make_df(spark, EVENT_LOG, list(events)).coalesce(1)
        events_df.write.parquet(f"{tmp_path}/{name}.parquet", "append")
        return Inputs(str(tmp_path)).stream(spark, name, files_per_batch=1)

    return append_log_file


def test_stored_logins_are_joined_only_with_new_registrations(
    warehouse, land, monkeypatch
):
    original_next_login_within = logins.next_login_within
    candidate_times = []

    def spy_next_login_within(registrations_df, candidates_df, seconds):
        candidate_times.append(
            {time for (time,) in row_multiset(candidates_df, "time")}
        )
        return original_next_login_within(registrations_df, candidates_df, seconds)

    def run(registration_events, login_events):
        streams = land("register_log", *registration_events), land(
            "login_log", *login_events
        )
        return row_multiset(
            logins.track_activations(warehouse, *streams).read().drop("day")
        )

    monkeypatch.setattr(logins, "next_login_within", spy_next_login_within)
    null_game_event = event("01 03:30", "a", game=None)
    run(
        [
            *(event("01 03:30", uid) for uid in "aabc"),
            null_game_event,
            *UNUSABLE_EVENTS,
        ],
        [event(f"01 {time}", uid) for time in ("04:10", "04:20") for uid in "ab"]
        + [
            event("20 16:30", "d"),
            event("20 16:30:00.000001", "e"),
            null_game_event,
            *UNUSABLE_EVENTS,
        ],
    )
    result = run(
        [event("20 15:30", uid) for uid in "de"],
        [event("01 04:05", "a"), event("01 04:05", "a"), event("01 04:15", "b")],
    )
    assert result == {
        ("g", "a", utc("01 03:30"), utc("01 04:05"), True): 1,
        ("g", "b", utc("01 03:30"), utc("01 04:10"), True): 1,
        ("g", "c", utc("01 03:30"), None, False): 1,
        ("g", "d", utc("20 15:30"), utc("20 16:30"), True): 1,
        ("g", "e", utc("20 15:30"), None, False): 1,
        (None, "a", utc("01 03:30"), None, False): 1,
    }
    assert run([], UNUSABLE_EVENTS) == result
    assert utc("01 04:20") in candidate_times[0] - candidate_times[1]


@pytest.mark.parametrize("broadcast_limit, batch_scans", [("-1", 1), ("10m", 2)])
def test_deduplication_scans_batch_twice_only_if_broadcastable(
    spark, warehouse, land, broadcast_limit, batch_scans
):
    def make_logins(*minutes):
        return [
            event(f"01 03:{minute}", "a", game=game)
            for minute in minutes
            for game in ("g", None)
        ]

    def record_scans(df):
        if "batch_id" in df.columns:
            leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
            scans.append([leaves.apply(i).nodeName() for i in range(leaves.size())])

    land("login_log", *make_logins(10, 10, 40), *UNUSABLE_EVENTS)
    stream = land("login_log", *make_logins(40, 50))
    scans = []
    with (
        session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
        ),
        watched_writes(record_scans),
    ):
        alerts = logins.alert_on_bursts(warehouse, stream, min_logins=3)
    # A null game_name never matches a stored login, so a redelivered event is counted again.
    assert row_multiset(alerts.read(), "game_name", "window_start", "logins") == {
        ("g", utc("01 03:00"), 3): 1,
        (None, utc("01 03:00"), 4): 1,
        (None, utc("01 03:30"), 3): 1,
    }
    assert scans[1].count("InMemoryRelation") == batch_scans
