"""Test reports and audits on small synthetic datasets with hand-computed expected results."""

from decimal import Decimal

import pytest

from playledger import schemas
from playledger.audits import ads, logs, snapshots
from playledger.operators.events import union_logs, get_valid_events
from playledger.operators.first_logins import (
    get_first_and_return_logins,
    next_login_within,
)
from playledger.operators.sessions import sessionize
from playledger.reports import (
    acquisition,
    campaigns,
    conversions,
    engagement,
    retention,
)
from playledger.reports import registrations as growth
from tests.builders import (
    row_multiset,
    event,
    make_df,
    jan,
    report,
    make_staged_row,
    utc,
)

COST_SCHEMA = """day date, campaign_name string, game_name string, os string,
    spend decimal(24,9), install decimal(24,9)"""
# 2024-01-01 is a Monday. All bitmaps end on 2024-01-09.
PLAYERS = [("a", "ios", "110000011"), ("b", "ios", "100000000"), ("a", "gp", "101")]


def collect_sorted_rows(df, *columns):
    return sorted(row_multiset(df, *columns).elements(), key=str)


@pytest.fixture
def players(spark):
    rows = [
        (jan(9), jan(10 - len(bitmap)), "g", os, uid, bitmap)
        for uid, os, bitmap in PLAYERS
    ]
    return make_df(spark, schemas.USER_ACTIVITY, rows)


def costs(spark, *records, os="ios"):
    """Build a cost DataFrame from (day, campaign, spend, installs) tuples."""
    rows = [
        (jan(day), name, "g", os, *map(Decimal, metrics))
        for day, name, *metrics in records
    ]
    return make_df(spark, COST_SCHEMA, rows)


def make_usable_events(spark, *events):
    return get_valid_events(make_df(spark, schemas.EVENT_LOG, list(events)))


def test_cohort_retention(players):
    retention_df = retention.compute_cohort_retention(players.filter("os = 'ios'"))
    actual = collect_sorted_rows(
        retention_df, "day_n", "cohort_size", "retained", "rolling_retained"
    )
    assert actual == [(1, 2, 1, 1), (3, 2, 0, 1), (7, 2, 1, 1)]


def test_survival_counts_recent_players_as_censored(players):
    curve_df = retention.compute_survival_curve(players, churn_after_days=5)
    assert collect_sorted_rows(curve_df, "lifetime", "at_risk", "churned") == [
        (0, 3, 1),
        (2, 2, 0),
        (8, 1, 0),
    ]
    assert [
        rate for (rate,) in collect_sorted_rows(curve_df, "survival")
    ] == pytest.approx([2 / 3] * 3)


def test_weekly_growth(players):
    weekly_df = retention.compute_growth_accounting(players, jan(9)).drop("game_name")
    assert collect_sorted_rows(weekly_df) == [
        (jan(1), 3, 3, 0, 0, 0),
        (jan(8), 2, 0, 2, 0, 1),
    ]


def test_active_users_are_deduplicated_across_os(players):
    daily_rows = (
        engagement.compute_rolling_active_users(players, jan(9)).sort("day").collect()
    )
    assert [row.dau for row in daily_rows] == [2, 1, 0, 0, 0, 0, 1, 1, 1]
    assert [row.wau for row in daily_rows] == [2, 2, 2, 2, 2, 2, 2, 1, 1]


def test_activity_profile_streaks_gaps_and_reactivations(players):
    profile_df = engagement.build_activity_profiles(
        players.filter("bitmap LIKE '11%'"), comeback_gap=5
    )
    assert profile_df.first()[4:] == (4, jan(9), 2, 2, 5, 1)


def test_lapsed_accounts_and_active_days_histogram(players):
    assert collect_sorted_rows(engagement.find_lapsed_accounts(players, jan(9), 1)) == [
        ("g", "b", 1, jan(1), 8)
    ]
    histogram_df = engagement.compute_active_days_histogram(players, days=4).filter(
        "players > 0"
    )
    assert collect_sorted_rows(histogram_df, "os", "active_days", "share_at_least") == [
        ("ios", 0, 1),
        ("ios", 2, 0.5),
    ]


def test_daily_growth_and_game_overlap(players):
    daily_rows = collect_sorted_rows(
        growth.compute_daily_growth(players), "os", "new_users", "second_os_users"
    )
    assert daily_rows == [("gp", 1, 1), ("ios", 2, 0)]
    two_games_df = players.selectExpr("os AS game_name", "uid", "reg_date")
    assert collect_sorted_rows(growth.compute_game_overlap(two_games_df)) == [
        ("gp", "ios", 1, 2, 1, 0, 1, 0.5)
    ]


def test_cost_per_retained_player_uses_cohort_spend(spark, players):
    cost_df = costs(spark, (1, "c", 30, 4), (2, "c", 6, 0), (3, "c", 99, 9))
    cohorts_df = acquisition.compute_retained_player_costs(cost_df, players, jan(9))
    assert collect_sorted_rows(cohorts_df) == [(jan(1), "g", "ios", 36, 2, 1, 36)]
    null_os_inputs = costs(spark, (1, "c", 5, 1), os=None), players.replace("ios", None)
    assert (
        collect_sorted_rows(
            acquisition.compute_retained_player_costs(*null_os_inputs, jan(9))
        )
        == []
    )


def test_rolling_cost_window_uses_calendar_days(spark):
    rolling_df = campaigns.compute_rolling_install_cost(
        costs(spark, (1, "c", 8, 2), (2, "c", 1, 1), (8, "c", 9, 1))
    )
    assert rolling_df.sort("day").tail(1) == [("c", jan(8), 10, 2, 5, 4, 18)]


def test_spend_anomaly_requires_more_than_threefold_change_from_median(spark):
    baseline_rows = [(day, name, 9, 0) for day in range(1, 8) for name in "abcd"]
    latest_rows = [(8, name, spend, 0) for name, spend in zip("abcd", (27, 28, 3, 2))]
    anomalies_df = campaigns.detect_spend_anomalies(
        costs(spark, *baseline_rows, *latest_rows)
    )
    assert collect_sorted_rows(
        anomalies_df, "campaign_name", "baseline", "direction"
    ) == [("b", 9, "spike"), ("d", 9, "drop")]


def test_top_campaigns_break_ties_by_lower_spend(spark):
    cost_df = costs(spark, (1, "dear", 9, 3), (7, "cheap", 1, 3), (2, "small", 1, 2))
    top_campaigns = collect_sorted_rows(
        campaigns.get_weekly_top_campaigns(cost_df, 2),
        "place",
        "campaign_name",
        "install_share",
    )
    assert top_campaigns == [(1, "cheap", 3 / 8), (2, "dear", 3 / 8)]


def test_conversion_metrics_deduplicate_reports(spark):
    insights_df = make_df(
        spark, schemas.AD_INSIGHTS, [report(1), report(1), report(2, clicks="1")]
    )
    assert conversions.compute_installs_by_window(insights_df).first()[1:] == (
        20,
        4,
        4,
        0,
        5,
        2.5,
        None,
    )
    assert conversions.compute_action_costs(insights_df).first()[2:] == (8, 20, 2.5)


def test_reconciles_reported_and_staged_spend(spark):
    reports = [report(1), report(1, ad="twin"), report(1, ad="twice", spend="100")]
    reports += [
        report(1, ad="unlisted", spend="1000"),
        report(1, campaign_name="?", spend="1"),
    ]
    ad_rows = [(ad, "1d_click") for ad in ("ad", "twin", "twice", "idle")] + [
        ("twice", "other")
    ]
    insights_df = make_df(spark, schemas.AD_INSIGHTS, reports)
    ad_list_df = make_df(spark, schemas.AD_LIST, ad_rows)
    assert ads.reconcile_spend(insights_df, ad_list_df).first()[1:] == (
        1121,
        1000,
        1,
        100,
        10,
        210,
    )
    coverage_issues = collect_sorted_rows(
        ads.check_ad_list_coverage(ad_list_df, insights_df).filter("status != 'ok'"),
        "ad_name",
        "status",
    )
    assert coverage_issues == [
        ("idle", "idle"),
        ("twice", "conflicting"),
        ("unlisted", "unlisted"),
    ]


def test_finds_duplicate_and_unparseable_staging_rows(spark):
    rows = [make_staged_row("2024-01-01", spend="2.5", install="1")] * 3
    rows += [
        make_staged_row("1/2/2024", spend="4"),
        make_staged_row("2024-01-02", spend="8", reach="1,234"),
    ]
    staging_df = make_df(spark, schemas.ADS_STAGING, rows)
    assert collect_sorted_rows(ads.find_duplicate_staging_rows(staging_df)) == [
        ("2024-01-01", 3, 2, 5, 2)
    ]
    unparseable_values = collect_sorted_rows(
        ads.find_unparseable_staging_values(staging_df)
    )
    assert unparseable_values == [
        ("imp_date", "1/2/2024", 1, 4),
        ("reach", "1,234", 1, 8),
    ]


def test_snapshot_diff_and_bitmap_violations(spark):
    records = [
        (2, 2, "lost", "1"),
        (2, 1, "edited", "10"),
        (2, 2, "moved", "1"),
        (2, 2, "twice", "1"),
    ]
    records += [(3, 3, "new", "0"), (3, 1, "edited", "110"), (3, 1, "moved", "10")]
    records += [(3, 2, "twice", "11")] * 2
    rows = [
        (jan(day), jan(reg_day), "g", None, *rest) for day, reg_day, *rest in records
    ]
    activity_df = make_df(spark, schemas.USER_ACTIVITY, rows)
    changes = dict(
        collect_sorted_rows(
            snapshots.diff_registry_snapshots(activity_df), "uid", "change_type"
        )
    )
    assert changes == {
        "lost": "lost",
        "moved": "redated",
        "new": "added",
        "twice": "recounted",
    }
    violations = collect_sorted_rows(
        snapshots.find_bitmap_violations(activity_df), "uid", "rule"
    )
    assert violations == [
        ("edited", "history_changed"),
        ("moved", "bad_length"),
        ("new", "bad_start"),
    ]


def test_log_quality_summary(spark):
    valid = event("02 00:00", "a")
    late = {**event("01 00:00", "a"), "received_at": utc("02 00:00")}
    malformed = [
        {**valid, "data": payload}
        for payload in (None, None, "", '{"uid":"a"}],"x":[1')
    ]
    log_df = make_df(
        spark,
        schemas.EVENT_LOG,
        [valid, valid, late, {**valid, "time": None}, *malformed],
    )
    assert collect_sorted_rows(
        logs.summarize_log_quality(union_logs(log_df.limit(0), log_df))
    ) == [("login", "g", jan(2), 8, 2, 1, 4, 4, 4, 1)]


def test_account_is_late_only_if_all_logins_arrive_after_daily_run(spark):
    """The daily run for January 1 is at 18:00 UTC."""
    arrivals = [("a", "01 17:59"), ("a", "03 00:00"), ("b", "01 18:01")]
    logins_df = make_usable_events(
        spark,
        *(
            {**event("01 03:00", uid), "received_at": utc(time)}
            for uid, time in arrivals
        ),
    )
    assert collect_sorted_rows(logs.count_late_arriving_accounts(logins_df)) == [
        ("g", jan(1), 2, 1, utc("01 18:01"))
    ]


def test_gap_of_exactly_30_minutes_does_not_split_session(spark):
    logins_df = make_usable_events(
        spark,
        *(event(f"01 {time}", "a") for time in ("01:10", "01:10", "01:40", "02:10:01")),
    )
    actual = row_multiset(sessionize(logins_df), "session_start", "logins")
    assert actual == {(utc("01 01:10"), 2): 1, (utc("01 02:10:01"), 1): 1}


def test_first_login_ignores_logins_before_registration(spark):
    registrations_df = make_usable_events(
        spark, event("01 01:30", "a"), event("01 01:30", "b")
    )
    login_records = [
        ("01 01:00", "a"),
        ("01 02:30", "a"),
        ("01 16:00", "a"),
        ("01 02:30:01", "b"),
    ]
    logins_df = make_usable_events(spark, *(event(*login) for login in login_records))
    first_logins = collect_sorted_rows(
        get_first_and_return_logins(registrations_df, logins_df),
        "uid",
        "delay_seconds",
        "first_return",
    )
    assert first_logins == [("a", 3600, utc("01 16:00")), ("b", 3601, None)]
    within_an_hour = collect_sorted_rows(
        next_login_within(registrations_df, logins_df, 3600), "uid", "first_login"
    )
    assert within_an_hour == [("a", utc("01 02:30")), ("b", None)]
