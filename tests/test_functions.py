from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from playledger.days import day_range, run_day
from playledger.functions import bitmaps, names
from playledger.functions.attribution import attributed_installs, get_install_action
from playledger.functions.dates import local_day, valid_day, week_start
from playledger.functions.metrics import (
    amount,
    has_invalid_metric,
    metric,
    usable_count,
)
from playledger.schemas import AD_INSIGHTS
from tests.builders import apply_column_function, make_df, jan, utc


def assert_column_results(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, list(cases), data_type)))
        == cases
    )


@pytest.mark.parametrize(
    "text", ["2024-03-01", "2024031", "20240230", "20240301\n", "", 20240301]
)
def test_run_day_rejects_invalid_dates(text):
    with pytest.raises(ValueError):
        run_day(text)


def test_run_days_and_ranges():
    assert day_range(run_day("20240130"), date(2024, 2, 1)) == [
        jan(30),
        jan(31),
        date(2024, 2, 1),
    ]
    with pytest.raises(ValueError):
        day_range(jan(2), jan(1))


def test_os_from_campaign(spark):
    cases = {
        "GP-Alpha-US": "gp",
        "É1-Café": "é1",
        "Spring Sale-Beta": None,
        "GP": None,
        None: None,
    }
    assert_column_results(spark, names.os_from_campaign, cases)


def test_os_from_ad_name(spark):
    cases = {
        "Spring promo - iOS": "ios",
        "Promo - GP - video": "gp",
        "Promo- Android phones": "android",
        "Promo -  - Écran": "écran",
        "Promo-iOS": None,
    }
    assert_column_results(spark, names.os_from_ad_name, cases)


def test_os_from_platform_requires_exact_match(spark):
    cases = {"android": "gp", "ios": "ios", "Android": None, "ios ": None, None: None}
    assert_column_results(spark, names.os_from_platform, cases)


def test_game_from_campaign_with_aliases(spark):
    cases = {
        "GP-Alpha-US": "alpha",
        "iOS-Alfa-SG-2": "alpha",
        "gp-my_game2-x": "my_game2",
        "GP-Alpha": None,
        "GP-Two Words-US-1": "us",
        "É1-Café-US-1": "us",
    }
    aliases = {"alfa": "alpha"}
    assert_column_results(
        spark,
        lambda c: names.resolve_game_alias(names.game_from_campaign(c), aliases),
        cases,
    )


def test_metrics(spark):
    assert_column_results(
        spark, metric, {"12.34": Decimal("12.34"), " -7 ": -7, "": 0, None: None}
    )
    assert_column_results(
        spark, amount, {"+1.5": Decimal("1.5"), "": 0, None: 0, "1,234": 0, "1e3": 0}
    )
    assert_column_results(
        spark,
        usable_count,
        {"007": 7, " -2": -2, "1.0": None, "": None, "1" * 16: None},
    )
    invalid = dict.fromkeys(
        ["1,234", "--", " ", "5.", "1\n", "1|2", "0.0000000001"], True
    )
    assert_column_results(
        spark,
        lambda c: has_invalid_metric(F.lit("1"), c),
        invalid | {"": False, None: False, "1.5": False},
    )


def test_attributed_installs_use_attribution_setting(spark):
    cases = [
        ("1d_view_1d_click", [{"1d_click": "3", "1d_view": "2"}], "5"),
        ("1d_view_1d_click", [{"1d_click": "3"}], "3"),
        ("1d_view_1d_click", [{"1d_click": "1.5", "1d_view": "2"}], "2"),
        ("1d_view_1d_click", [{"skan_click": "4"}], None),
        ("1d_click", [{"1d_click": "007", "1d_view": "2"}], "7"),
        ("1d_click", [{"1d_view": "2"}, {"1d_click": "9"}], ""),
        (
            "1d_click",
            [{"action_type": "link_click", "1d_click": "9"}, {"1d_click": "1"}],
            "1",
        ),
        ("skan", [{"skan_click": "4"}], "4"),
        ("skan", [{"1d_click": "3"}], None),
        ("skan", [{"action_type": "Mobile_App_Install", "skan_click": "4"}], ""),
        ("skan", None, ""),
        ("7d_click", [{"1d_click": "3"}], "0"),
        ("7d_click", [], ""),
        (None, [{"1d_click": "3"}], "0"),
    ]
    reports = [
        {
            "attribution_setting": setting,
            "actions": actions
            and [{"action_type": "mobile_app_install", **a} for a in actions],
        }
        for setting, actions, _ in cases
    ]
    installs = attributed_installs(
        get_install_action(F.col("actions")), F.col("attribution_setting")
    )
    results = make_df(spark, AD_INSIGHTS, reports).select(installs).collect()
    assert [result for (result,) in results] == [expected for _, _, expected in cases]


def test_local_day_rolls_over_at_midnight_in_reporting_timezone(spark):
    cases = {utc("01 15:59:59.999999"): jan(1), utc("01 16:00"): jan(2), None: None}
    cases[datetime(1969, 12, 31, 1, tzinfo=UTC)] = date(1969, 12, 31)
    assert_column_results(spark, local_day, cases, "timestamp")
    dst_cases = {
        datetime(2024, 7, 1, 22, tzinfo=UTC): date(2024, 7, 2),
        utc("01 22:00"): jan(1),
    }
    assert_column_results(
        spark, lambda c: local_day(c, "Europe/Berlin"), dst_cases, "timestamp"
    )


def test_valid_days_and_weeks(spark):
    invalid = dict.fromkeys(
        ["2024-1-5", "2024-02-30", "2024-01-05 ", "2024-01-05\n", "0000-01-01"]
    )
    assert_column_results(spark, valid_day, {"2024-01-05": jan(5), **invalid})
    assert_column_results(spark, week_start, {jan(7): jan(1), jan(8): jan(8)}, "date")


def test_bitmap_functions(spark):
    reg_date = F.lit(jan(1))
    snapshot_date = F.lit(jan(4))
    validity_cases = {
        "1010": True,
        "0010": False,
        "101": False,
        "10é": False,
        "101\n": False,
        None: False,
    }
    assert_column_results(
        spark,
        lambda c: bitmaps.is_valid_bitmap(c, reg_date, snapshot_date),
        validity_cases,
    )
    assert_column_results(
        spark,
        lambda c: bitmaps.resize_to_date(c, reg_date, snapshot_date),
        {"11": "1100", "10101": "1010"},
    )
    active_days = F.lit([date(2023, 12, 31), jan(3), jan(5)])
    assert_column_results(
        spark,
        lambda c: bitmaps.mark_days_active(c, reg_date, active_days),
        {"1000": "1010", "1": "1"},
    )
    assert_column_results(spark, bitmaps.days_idle, {"1": 0, "10100": 2})
    assert_column_results(
        spark, lambda c: bitmaps.longest_run(c, "0"), {"11": 0, "1001000": 3}
    )
