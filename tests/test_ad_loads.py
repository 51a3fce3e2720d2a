import json

import pytest

from playledger import schemas
from playledger.operators.screening import RejectedRowsError
from playledger.plans import ad_loads, layouts
from tests.builders import (
    row_multiset,
    data_files,
    export,
    inject_task_failure,
    make_df,
    jan,
    report,
    make_staged_row,
    utc,
)


@pytest.fixture
def staging(spark, warehouse):
    rows = [
        make_staged_row("2024-01-01"),
        make_staged_row("2024-01-02"),
        make_staged_row("1/2/2024"),
        make_staged_row(None),
    ]
    return warehouse.replace(
        layouts.ADS_STAGING, make_df(spark, schemas.ADS_STAGING, rows)
    )


@pytest.fixture
def reports(spark):
    insights = [
        report(2),
        report(2, ad="twin"),
        report(2, ad="unlisted", spend="99"),
        report(2, campaign_name="no os"),
        report(2, ad="skan ad"),
        report(3, ad="twin", spend="30"),
    ]
    ad_list = [("ad", "1d_click"), ("ad", "1d_view_1d_click"), ("twin", "1d_click")]
    ad_list += [("skan ad", "skan")] * 2
    return make_df(spark, schemas.AD_INSIGHTS, insights), make_df(
        spark, schemas.AD_LIST, ad_list
    )


def test_daily_load_overwrites_partition_and_quarantines_invalid_rows(
    warehouse, staging, reports
):
    for _ in range(2):
        ad_loads.load_ad_day(warehouse, *reports, "20240102")
    assert row_multiset(staging.read_day(jan(2)), "spend", "install") == {
        ("10", "3"): 1,
        ("10", "5"): 1,
    }
    assert staging.read().count() == 5
    quarantined_df = warehouse.table(layouts.REJECTED_REPORTS).read_day(jan(2))
    reasons = row_multiset(quarantined_df, "ad_name", "reason")
    assert reasons == {("ad", "no_os"): 2, ("skan ad", "no_window"): 1}


def test_rejected_or_failed_load_leaves_staging_unchanged(warehouse, staging, reports):
    files_before = data_files(staging)
    with pytest.raises(RejectedRowsError):
        ad_loads.load_ad_day(warehouse, *reports, "20240102", strict=True)
    with pytest.raises(Exception, match="boom"):
        ad_loads.load_ad_days(
            warehouse, inject_task_failure(reports[0]), reports[1], jan(1), jan(3)
        )
    assert data_files(staging) == files_before
    assert ad_loads.load_ad_day(warehouse, *reports, "20240103", strict=True).has_day(
        jan(3)
    )


def test_range_load_clears_partitions_without_reports(warehouse, staging, reports):
    ad_loads.load_ad_days(warehouse, *reports, "20240101", "20240102")
    assert row_multiset(staging.read(), "imp_date") == {
        ("2024-01-02",): 2,
        ("1/2/2024",): 1,
        (None,): 1,
    }


def test_repair_in_check_mode_writes_only_review_tables(warehouse, staging, reports):
    files_before = data_files(staging)
    with pytest.raises(ValueError, match="mode"):
        ad_loads.repair_ad_day(warehouse, *reports, "20240102", "Write")
    for _ in range(2):
        review_table = ad_loads.repair_ad_day(warehouse, *reports, "20240102", "check")
    [file] = data_files(review_table)
    header, *lines = file.read_text().splitlines()
    assert (
        header.replace('"', "").split(",") == schemas.ADS_STAGING.names
        and len(lines) == 2
    )
    assert warehouse.table(layouts.REVIEW_REJECTS).read().count() == 3
    assert data_files(staging) == files_before


@pytest.fixture
def exports(spark):
    files = [
        export(
            1,
            ("a - GP", "2024-01-02", "1"),
            ("b - iOS", "2024-01-02", "2"),
            ("sum", "", "3"),
        ),
        export(2, *[("a - GP", "2024-01-02", "5")] * 2, ("a - GP", "1/2/2024", "6")),
        (3, "ads.csv", "Ad name,Age\na - GP,18-24"),
    ]
    return make_df(spark, schemas.AD_EXPORTS, files)


def test_append_backfill_duplicates_rows_on_rerun(warehouse, staging, exports):
    for _ in range(2):
        ad_loads.append_exports(warehouse, exports)
    assert staging.read().count() == 4 + 2 * 5
    quarantined_df = warehouse.table(layouts.REJECTED_EXPORTS).read()
    assert row_multiset(quarantined_df, "export_id", "position", "reason") == {
        (1, 2, "no_os"): 1,
        (3, None, "missing_header"): 1,
    }


def test_merge_backfill_keeps_latest_export(warehouse, staging, exports):
    other_partition_files = data_files(staging) - data_files(staging, "day=2024-01-02")
    for _ in range(2):
        ad_loads.merge_exports(warehouse, exports)
    assert row_multiset(staging.read_day(jan(2)), "campaign_name", "spend") == {
        ("GP-Old-US", "1"): 1,
        ("a - GP", "5"): 2,
        ("b - iOS", "2"): 1,
    }
    assert (
        data_files(staging) - data_files(staging, "day=2024-01-02")
        == other_partition_files
    )


def make_response_body(*records):
    return json.dumps({"data": records})


def test_restatements_replace_only_matching_ad_and_day(spark, warehouse):
    existing_rows = [report(1), report(2), report(2, ad="other"), report(3)]
    table = warehouse.replace(
        layouts.AD_REPORTS, make_df(spark, layouts.AD_REPORTS.schema, existing_rows)
    )
    untouched_files = data_files(table, "day=2024-01-01")
    responses = [
        (1, "ad", jan(2), utc("05 00:00"), make_response_body(report(2, spend="11"))),
        (
            2,
            "ad",
            jan(2),
            utc("05 00:00"),
            make_response_body(report(2, spend="12", clicks="8")),
        ),
        (3, "ad", jan(2), utc("06 00:00"), '{"error": {"code": 429}}'),
        (4, "ad", jan(3), utc("05 00:00"), '{"data": []}'),
        (5, "ad", jan(1), utc("05 00:00"), '{"data": []'),
        (6, "ad", jan(1), utc("05 00:00"), '{"data": 1}'),
        (7, "ad", jan(1), utc("05 00:00"), None),
    ]
    for _ in range(2):
        ad_loads.merge_restatements(
            warehouse, make_df(spark, schemas.AD_RESPONSES, responses)
        )
    merged_df = table.read().selectExpr(
        "ad_name", "spend", "actions[0].`1d_click`", "response_id"
    )
    assert row_multiset(merged_df) == {
        ("ad", "10", "3", None): 1,
        ("other", "10", "3", None): 1,
        ("ad", "12", "8", 2): 1,
    }
    assert data_files(table, "day=2024-01-01") == untouched_files
    reasons = row_multiset(
        warehouse.table(layouts.REJECTED_RESPONSES).read(), "response_id", "reason"
    )
    expected = [(3, "api_error"), (5, "invalid_json"), (6, "no_data"), (7, "no_body")]
    assert reasons == dict.fromkeys(expected, 1)


def test_cost_loads(spark, warehouse):
    rows = [
        make_staged_row("2024-01-01"),
        make_staged_row("2024-01-01", reach="1,234"),
        make_staged_row("2024-01-02"),
    ]
    source_df = make_df(spark, schemas.ADS_STAGING, [*rows, make_staged_row("")])
    with pytest.raises(RejectedRowsError):
        ad_loads.load_cost_day(warehouse, source_df, "20240101", strict=True)
    cost_table = ad_loads.rebuild_cost(warehouse, source_df)
    ad_loads.load_cost_day(warehouse, source_df, "20240101", {"old": "new"})
    assert row_multiset(cost_table.read(), "dtstatdate", "game_name") == {
        (jan(1), "new"): 1,
        (jan(2), "old"): 1,
    }
    quarantined_df = warehouse.table(layouts.REJECTED_STAGING).read()
    assert row_multiset(quarantined_df, "reason") == {
        ("junk_metric",): 1,
        ("invalid_day",): 1,
    }
    ad_loads.rebuild_cost(warehouse, source_df.filter("imp_date > '2024-01-01'"))
    assert cost_table.days() == [jan(2)]
