"""Test query plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.audits import ads
from playledger.operators import relational
from playledger.operators.cost import build_cost_facts
from playledger.operators.events import filter_log_by_date_range, get_valid_events
from playledger.operators.joins import join_null_safe, salted_join
from playledger.operators.registry import build_next_registry_snapshot
from playledger.plans import layouts, snapshot_repairs
from playledger.queries import study
from playledger.queries.catalogue import QUERIES
from playledger.schemas import AD_INSIGHTS, AD_LIST
from playledger.sources.inputs import read_input
from tests.builders import (
    make_df,
    get_physical_plan,
    report,
    session_settings,
    watched_writes,
)

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_unsalted_join(spark, how, null_safe):
    key_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 2 ELSE id END AS key"
    skewed_df = spark.range(60_000).selectExpr(key_expr, "id % 7 AS value")
    lookup_df = spark.range(0, 999, 2).selectExpr(
        "nullif(id, 0) AS key", "explode(array(1, 2))"
    )
    unsalted_df = (join_null_safe if null_safe else DataFrame.join)(
        skewed_df, lookup_df, ["key"], how
    )
    salted_df = salted_join(skewed_df, lookup_df, ["key"], how, null_safe)
    assert salted_df.columns == unsalted_df.columns
    assert (
        salted_df.count() == unsalted_df.count()
        and salted_df.exceptAll(unsalted_df).isEmpty()
    )


def test_salting_spreads_identical_hot_key_rows_across_partitions(spark):
    skewed_df = spark.range(600_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        unmatched_df = salted_join(
            skewed_df, spark.range(1000).toDF("key").distinct(), ["key"], "left_anti"
        )
        matched_df = salted_join(
            skewed_df, spark.range(1).toDF("key"), ["key"], "left_semi"
        )
        partition_sizes = matched_df.groupBy(F.spark_partition_id()).count().collect()
        assert max(size for _, size in partition_sizes) < 0.1 * 600_000
        assert unmatched_df.count() == 400_000 - 666


@pytest.mark.parametrize("reports", [3_500, 7_000])
def test_partition_count_scales_with_report_count(spark, monkeypatch, reports):
    monkeypatch.setattr(relational, "TASK_ROWS", 100)
    numbered_df = spark.range(2 * reports).crossJoin(
        make_df(spark, AD_INSIGHTS, [report(1)])
    )
    insights_df = numbered_df.withColumn(
        "ad_name", F.expr(f"string(id % {reports})")
    ).drop("id")
    ad_list_df = make_df(spark, AD_LIST, [("0", "1d_click"), ("1", "1d_click")])
    reconciliation_df = ads.reconcile_spend(insights_df, ad_list_df)
    expected_shuffle = f" {reports // 50}), REPARTITION_BY_NUM"
    assert get_physical_plan(reconciliation_df).count(expected_shuffle) == 3
    assert expected_shuffle in get_physical_plan(
        ads.check_ad_list_coverage(ad_list_df, insights_df)
    )
    assert [row[1:] for row in reconciliation_df.collect()] == [
        (10 * reports, 10 * reports - 20, 0, 0, 10, 10)
    ]


def test_log_scan_pushes_down_date_filter_and_prunes_columns(spark, folder, plan):
    log_df = filter_log_by_date_range(
        read_input(spark, folder, "login_log"), study.RUN_DAY, study.RUN_DAY
    )
    plan_text = plan(get_valid_events(log_df).select("uid"))
    assert re.search(
        r"PushedFilters: .*LessThan\(time.*GreaterThanOrEqual\(time", plan_text
    )
    assert "ReadSchema: struct<time:timestamp,data:string>" in plan_text
    assert plan_text.count("regexp_extract(") == 1 and "platform" not in plan_text


def test_read_day_scans_only_requested_partition(spark, folder):
    table = study.create_scratch_warehouse(spark, folder, layouts.USER_REGISTRY).table(
        layouts.USER_REGISTRY
    )
    files = table.read_day(study.LAST_SNAPSHOT).inputFiles()
    assert files and all(f"dtstatdate={study.LAST_SNAPSHOT}" in file for file in files)


def test_build_cost_facts_does_not_shuffle(spark, folder, plan):
    assert "Exchange" not in plan(
        build_cost_facts(read_input(spark, folder, "ads_staging"))
    )


def test_weekly_top_campaigns_apply_partial_limit_before_shuffle(spark, folder, plan):
    assert "row_number(), 5, Partial" in plan(
        QUERIES["top_campaigns_weekly"](spark, folder)
    )


def test_daily_registry_shuffles_snapshot_once(spark, folder):
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        registry_df = read_input(spark, folder, "user_registry")
        events_df = study.read_registrations(spark, folder)
        plan = (
            build_next_registry_snapshot(registry_df, events_df, study.RUN_DAY)
            ._jdf.queryExecution()
            .executedPlan()
        )

    def iter_scan_ancestors(node, ancestors=()):
        if node.children().isEmpty() and "user_registry" in node.toString():
            yield ancestors
        for i in range(node.children().size()):
            yield from iter_scan_ancestors(
                node.children().apply(i), (node.nodeName(), *ancestors)
            )

    copy_branch, join_branch = iter_scan_ancestors(plan)
    pre_join_nodes = join_branch[: join_branch.index("SortMergeJoin")]
    assert (
        "Exchange" not in copy_branch
        and pre_join_nodes.count("Exchange") == 1
        and "HashAggregate" not in pre_join_nodes
    )


@pytest.mark.parametrize(
    "name",
    [
        "event_log_health",
        "parse_event_logs",
        "time_to_first_login",
        "approx_arrival_delay",
    ],
)
def test_login_log_is_scanned_once_and_payload_is_not_shuffled(
    spark, folder, monkeypatch, name
):
    """An accumulator counts scanned rows across all Spark actions."""
    rows_read = spark.sparkContext.accumulator(0)
    count_row_udf = F.udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()

    def read_and_count(session, input_dir, table):
        df = read_input(session, input_dir, table)
        return df.filter(count_row_udf()) if table == "login_log" else df

    def assert_payload_not_shuffled(df):
        plan_text = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        if "reason" not in df.columns:
            assert not re.search(r"Exchange\nInput .*\bdata#", plan_text)

    monkeypatch.setattr(study, "read_input", read_and_count)
    with watched_writes(assert_payload_not_shuffled):
        assert_payload_not_shuffled(result_df := QUERIES[name](spark, folder))
    assert (
        result_df.toArrow()
        and rows_read.value == read_input(spark, folder, "login_log").count()
    )


@pytest.mark.parametrize(
    "repair, layout, log",
    [
        (snapshot_repairs.repair_late_logins, layouts.USER_ACTIVITY, "login_log"),
        (
            snapshot_repairs.repair_late_registrations,
            layouts.USER_REGISTRY,
            "register_log",
        ),
    ],
)
def test_late_event_repair_joins_snapshots_once(spark, folder, repair, layout, log):
    """Both writes reuse one cached join, so neither plan scans the table directly."""
    warehouse = study.create_scratch_warehouse(spark, folder, layout)
    scans = []

    def record_scans(df):
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        scans.extend(leaves.apply(i).simpleString(99) for i in range(leaves.size()))

    with watched_writes(record_scans):
        repair(warehouse, read_input(spark, folder, log))
    assert scans and not any(layout.name in scan for scan in scans)
