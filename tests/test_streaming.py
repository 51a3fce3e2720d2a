"""Tests for streams restarted after a failure between a batch's last write and its commit."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from playledger.operators.screening import filter_rejected
from playledger.operators.staging import validate_reports
from playledger.plans import layouts
from playledger.plans.ad_loads import rebuild_cost
from playledger.queries import study
from playledger.queries.catalogue import QUERIES
from playledger.queries.expected_sql import expected_sql
from playledger.schemas import EVENT_LOG, USER_ACTIVITY
from playledger.sources.inputs import Inputs, read_input
from playledger.sources.warehouse import Warehouse
from playledger.streaming import ads, costs, logins, runner, sinks, users
from playledger.streaming.hours import Hours
from tests.builders import (
    row_multiset,
    data_files,
    event,
    make_df,
    jan,
    get_physical_plan,
    utc,
    watched_writes,
)
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import EdgeCaseTableGenerator, write_tables


def follow_ad_costs(warehouse, stored, *inputs):
    if not warehouse.table(layouts.ADS_STAGING).partitions():
        warehouse.replace(layouts.ADS_STAGING, stored)
        rebuild_cost(warehouse, stored, study.GAME_ALIASES)
    return costs.run_ad_cost_stream(warehouse, *inputs, study.GAME_ALIASES)


# Maps each query name to its streaming job and the job's input names.
JOBS = {
    "stream_login_ingest": (logins.ingest_logins, ["login_log"]),
    "stream_hourly_active_users": (logins.count_hourly_activity, ["login_log"]),
    "stream_login_bursts": (logins.alert_on_bursts, ["login_log"]),
    "stream_registration_activation": (
        logins.track_activations,
        ["register_log", "login_log"],
    ),
    "stream_user_registry": (users.follow_registrations, ["users", "register_log"]),
    "stream_user_activity": (users.follow_logins, ["players", "login_log", "through"]),
    "stream_ad_spend": (ads.total_ad_spend, ["ad_insights", "ad_list"]),
    "stream_export_files": (ads.ingest_exports, ["ad_exports"]),
    "stream_ads_cost": (
        follow_ad_costs,
        ["ads_staging", "ad_insights", "ad_exports", "ad_list"],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("streams"), EdgeCaseTableGenerator(2).tables()
    )


@pytest.fixture(scope="module")
def restarted(spark, folder):
    """Fail each job in its third batch, which triggers compaction, then restart it.

    Return a future of (warehouse, table) for each job.
    """
    stream_names = ("login_log", "register_log", "ad_insights", "ad_exports")
    job_args = {
        **{
            name: runner.replay_as_stream(spark, folder, name, batches=4)
            for name in stream_names
        },
        "ad_list": read_input(spark, folder, "ad_list"),
        "ads_staging": read_input(spark, folder, "ads_staging"),
        "users": study.users(spark, folder),
        "players": study.players(spark, folder),
        "through": study.END_OF_MONTH,
    }
    failed_streams = set()

    def run_and_fail_once(warehouse, name, stream, batch_handler, interval):
        def process_batch_then_fail(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            if batch_id == 2 and name not in failed_streams:
                failed_streams.add(name)
                raise InterruptedError

        runner.run_stream(warehouse, name, stream, process_batch_then_fail, interval)

    def fail_and_restart(job, inputs):
        warehouse = Warehouse.scratch(spark)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            job(warehouse, *map(job_args.get, inputs))
        return warehouse, job(warehouse, *map(job_args.get, inputs))

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(sinks, "COMPACT_EVERY", 3)
        for module in (ads, costs, logins, users):
            patch.setattr(module, "run_stream", run_and_fail_once)
        return {name: pool.submit(fail_and_restart, *job) for name, job in JOBS.items()}


@pytest.mark.parametrize("name", JOBS)
def test_reprocessing_a_batch_is_idempotent(name, folder, restarted):
    _, table = restarted[name].result()
    expected = run_sql(folder, expected_sql(QUERIES[name]))
    assert_same_rows(table.read().select(expected.column_names), expected)


def test_invalid_logins_are_quarantined_once(spark, folder, restarted):
    warehouse, _ = restarted["stream_login_ingest"].result()
    invalid_count = (
        read_input(spark, folder, "login_log").count()
        - study.logins(spark, folder).count()
    )
    assert warehouse.table(logins.REJECTED_LOGINS).read().count() == invalid_count > 0


def test_rejected_reports_are_quarantined_once(spark, folder, restarted):
    warehouse, _ = restarted["stream_ad_spend"].result()
    quarantined_df = warehouse.table(ads.LIVE_REJECTED_REPORTS).read().drop("batch_id")
    assert (
        row_multiset(quarantined_df)
        == row_multiset(
            filter_rejected(validate_reports(*study.ad_reports(spark, folder)))
        )
        != {}
    )


def test_ledger_totals_match_staged_and_quarantined_row_counts(restarted):
    warehouse, ledger = restarted["stream_export_files"].result()
    total_exprs = (
        "sum(loaded_rows)",
        "sum(rejected_rows) + count_if(status = 'rejected')",
    )
    tables = map(warehouse.table, (ads.EXPORT_STAGING, ads.LIVE_REJECTED_EXPORTS))
    assert list(ledger.read().selectExpr(*total_exprs).first()) == [
        table.read().count() for table in tables
    ]


def test_earlier_batches_are_compacted(restarted):
    _, table = restarted["stream_login_ingest"].result()
    assert {int(batch_id) for _, batch_id in table.partitions()} == {
        sinks.MERGED_BATCH_ID,
        2,
        3,
    }


def test_registry_stores_one_row_per_user_after_stream_completes(restarted):
    _, registry = restarted["stream_user_registry"].result()
    assert set(
        row_multiset(registry.versions(), "game_name", "os", "uid").values()
    ) == {1}


@pytest.mark.parametrize("files", [1, 6])
def test_replay_delivers_each_row_exactly_once_across_batches(
    spark, warehouse, tmp_path, files
):
    log_df = make_df(spark, EVENT_LOG, [event("01 00:00", uid) for uid in range(100)])
    log_df.repartition(files).write.parquet(f"{tmp_path}/login_log.parquet")
    batches = []
    stream = runner.replay_as_stream(spark, str(tmp_path), "login_log")
    runner.run_stream(
        warehouse,
        "copy",
        stream,
        lambda batch_df, _: batches.append(row_multiset(batch_df)),
    )
    assert len(batches) == 3 and sum(batches, Counter()) == row_multiset(log_df)


def test_late_arriving_file_updates_only_its_day_partition(spark, warehouse, tmp_path):
    def ingest_events(*events):
        events_df = make_df(spark, EVENT_LOG, list(events))
        events_df.write.parquet(f"{tmp_path}/login_log.parquet", "append")
        stream = Inputs(str(tmp_path)).stream(spark, "login_log", files_per_batch=10)
        return logins.count_hourly_activity(warehouse, stream)

    counts = ingest_events(
        event("01 03:10", "a"), event("01 05:00", "a"), event("20 03:10", "a")
    )
    latest_day_files = data_files(counts, f"day={jan(20)}")
    counts = ingest_events(
        event("01 03:10", "a"), event("01 03:20", "a"), event("01 03:30", "b")
    )
    assert row_multiset(counts.read(), "hour_start", "active_users", "logins") == {
        (utc("01 03:00"), 2, 3): 1,
        (utc("01 05:00"), 1, 1): 1,
        (utc("20 03:00"), 1, 1): 1,
    }
    assert latest_day_files < data_files(counts)


def test_replay_respects_max_files_per_batch(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "MAX_FILES_PER_BATCH", 2)
    log_df = make_df(spark, EVENT_LOG, [event("01 00:00", uid) for uid in range(100)])
    log_df.repartition(10).write.parquet(f"{tmp_path}/login_log.parquet")
    batch_sizes = []
    stream = runner.replay_as_stream(spark, str(tmp_path), "login_log")
    runner.run_stream(
        warehouse,
        "copy",
        stream,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    )
    assert len(batch_sizes) == 5 and sum(batch_sizes) == 100


def test_late_event_scans_only_its_own_and_adjacent_hours(spark, warehouse):
    rows_per_hour = 36_000
    midnight_ms = int(utc("01 00:00").timestamp() * 1000)
    unordered_time_expr = f"timestamp_millis({midnight_ms} + id * 7919 % {24 * rows_per_hour} * 100) AS event_time"
    day_df = spark.range(24 * rows_per_hour, numPartitions=1).selectExpr(
        "'g' AS game_name",
        "'a' AS uid",
        unordered_time_expr,
        f"DATE '{jan(1)}' AS event_day",
    )
    logins_table = warehouse.table(logins.LOGINS)
    sinks.write_batch(logins_table, day_df, 0)
    hours = Hours.of(make_df(spark, EVENT_LOG, [event("01 09:30", "a")]), "UTC")
    window_df = (
        hours.with_previous().with_next().read(logins_table, "event_time").select("uid")
    )
    assert len(window_df.collect()) == 3 * rows_per_hour
    scan = window_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 4.5 * rows_per_hour


def test_login_batch_does_not_scan_activity_table(spark, warehouse, tmp_path):
    make_df(spark, EVENT_LOG, [event("02 00:00", "a")]).write.parquet(
        f"{tmp_path}/login_log.parquet"
    )
    stream = Inputs(str(tmp_path)).stream(spark, "login_log", files_per_batch=10)
    players_df = make_df(spark, USER_ACTIVITY, [(jan(1), jan(1), "g", "ios", "a", "1")])
    plans = []
    with watched_writes(lambda df: plans.append(get_physical_plan(df))):
        activity = users.follow_logins(warehouse, players_df, stream, jan(3))
    initial_plan, batch_plan, compaction_plan = plans
    assert "live_activity" not in batch_plan and "live_activity" in compaction_plan
    assert row_multiset(activity.read(), "bitmap") == {("110",): 1}
