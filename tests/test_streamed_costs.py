"""Test how micro-batches of reports and exports are written to the staging and cost tables."""

import pytest
from pyspark.errors import StreamingQueryException

from playledger.operators.cost import build_cost_facts
from playledger.plans import layouts
from playledger.plans.ad_loads import rebuild_cost
from playledger.schemas import AD_LIST, ADS_STAGING, INPUT_SCHEMAS
from playledger.sources.inputs import Inputs
from playledger.sources.tables import Table
from playledger.streaming import costs, runner
from tests.builders import (
    row_multiset,
    export,
    make_df,
    jan,
    report,
    make_staged_row,
    watched_writes,
)

RECORD = ("Promo - GP", str(jan(1)), "5")


@pytest.fixture
def staging(spark, warehouse):
    staging_df = make_df(
        spark, ADS_STAGING, [make_staged_row(str(jan(1))), make_staged_row(str(jan(2)))]
    )
    rebuild_cost(warehouse, staging_df)
    return warehouse.replace(layouts.ADS_STAGING, staging_df)


def job(warehouse, input_dir, reports, exports):
    """Write each row as its own micro-batch file and return a function that runs the stream."""
    spark, streams = warehouse.spark, []
    for name, rows in (("ad_insights", reports), ("ad_exports", exports)):
        for row in rows:
            batch_df = make_df(spark, INPUT_SCHEMAS[name], [row]).repartition(1)
            batch_df.write.parquet(f"{input_dir}/{name}.parquet", "append")
        streams.append(Inputs(str(input_dir)).stream(spark, name, files_per_batch=1))
    ad_list_df = make_df(spark, AD_LIST, [("ad", "1d_click")])
    return lambda: costs.run_ad_cost_stream(warehouse, *streams, ad_list_df)


def test_batches_append_unless_another_load_modified_partition(
    warehouse, staging, tmp_path, monkeypatch
):
    cost_table = warehouse.table(layouts.ADS_COST)
    files_after_batch = []
    first_day_files = {
        *staging.read_day(jan(1)).inputFiles(),
        *cost_table.read_day(jan(1)).inputFiles(),
    }

    def run_with_checks(warehouse, name, stream, handle, interval):
        def handle_and_check(batch_df, batch_id):
            handle(batch_df, batch_id)
            assert row_multiset(cost_table.read()) == row_multiset(
                build_cost_facts(staging.read())
            )
            files_after_batch.append(
                {*staging.read().inputFiles(), *cost_table.read().inputFiles()}
            )
            if batch_id == 1:
                external_rows = [
                    make_staged_row(str(jan(day)), spend="2") for day in (1, 2)
                ]
                staging.append(make_df(warehouse.spark, ADS_STAGING, external_rows))

        runner.run_stream(warehouse, name, stream, handle_and_check, interval)

    monkeypatch.setattr(costs, "run_stream", run_with_checks)
    reports = [report(2, spend=spend) for spend in ("10", "20", "30")]
    job(
        warehouse,
        tmp_path,
        reports,
        [export(export_id, RECORD) for export_id in range(3)],
    )()
    assert first_day_files < files_after_batch[0] < files_after_batch[1]
    expected_counts = {"1": 1, "2": 1, "5": 3, "10": 1, "20": 1, "30": 1}
    assert row_multiset(staging.read(), "spend") == {
        (spend,): count for spend, count in expected_counts.items()
    }


def test_restart_recovers_from_partial_append(
    warehouse, staging, tmp_path, monkeypatch
):
    original_append = Table.append

    def fail_after_partial_append(table, df):
        if df.count() < 3:
            return original_append(table, df)
        original_append(table, df.limit(1))
        raise InterruptedError

    run = job(
        warehouse, tmp_path, [report(2)], [export(1, RECORD), export(2, *[RECORD] * 3)]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Interrupted"
    ):
        patch.setattr(Table, "append", fail_after_partial_append)
        run()
    assert row_multiset(run().read()) == row_multiset(build_cost_facts(staging.read()))
    assert row_multiset(staging.read(), "spend") == {("1",): 1, ("5",): 4, ("10",): 1}


def test_partition_is_recounted_only_if_its_files_changed(
    warehouse, staging, tmp_path, monkeypatch
):
    cost_table = warehouse.table(layouts.ADS_COST)
    original_uncosted_days = costs.uncosted_days
    counted_days = []

    def spy_uncosted_days(warehouse, days):
        counted_days.append(days)
        return original_uncosted_days(warehouse, days)

    def run_with_partition_loss(warehouse, name, stream, handle, interval):
        def handle_and_drop_partition(batch_df, batch_id):
            handle(batch_df, batch_id)
            if batch_id == 1:
                cost_table.drop_days([jan(1)])

        runner.run_stream(warehouse, name, stream, handle_and_drop_partition, interval)

    monkeypatch.setattr(costs, "uncosted_days", spy_uncosted_days)
    monkeypatch.setattr(costs, "run_stream", run_with_partition_loss)
    job(
        warehouse,
        tmp_path,
        [report(2)],
        [export(export_id, RECORD) for export_id in range(3)],
    )()
    assert counted_days == [{jan(1)}, set(), {jan(1)}]
    assert row_multiset(cost_table.read(), "spend") == {(1,): 1, (5,): 3, (10,): 1}


def test_edge_case_rows_are_appended_once_from_single_scan(
    warehouse, staging, tmp_path
):
    # Synthetic edge cases: records with an invalid date or malformed spend, and an empty file.
    edge_case_export = export(
        1, RECORD, RECORD, ("Promo - GP", "", "6"), ("Promo - GP", str(jan(1)), "--")
    )
    reports = [report(2, date_start="soon"), report(2, date_start=None, spend="7")]
    run = job(
        warehouse,
        tmp_path,
        reports,
        [edge_case_export, edge_case_export, (2, "ads.csv", "")],
    )
    scans = []

    def record_scans(df):
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        scans.extend(leaves.apply(i).simpleString(99) for i in range(leaves.size()))

    with watched_writes(record_scans):
        cost_table = run()
    assert row_multiset(cost_table.read(), "spend") == {(1,): 2, (5,): 2}
    assert row_multiset(
        warehouse.table(layouts.REJECTED_STAGING).read(), "spend", "reason"
    ) == {
        ("6", "invalid_day"): 1,
        ("10", "invalid_day"): 1,
        ("--", "junk_metric"): 1,
    }
    # Staged exports are scanned outside the cache only when a report overwrites a day's partition.
    assert sum(costs.STAGED_EXPORTS.name in scan for scan in scans) == len(reports)
