from dataclasses import replace

import pytest

from playledger.config import Config
from playledger.plans import layouts, nightly
from playledger.sources.inputs import Inputs
from tests.builders import row_multiset, data_files, event, local_path, report
from tests.odd_tables import write_tables

EXPECTED_RUN_SUMMARY = {
    ("ads_staging", 1, 0),
    ("ads_cost", 1, 0),
    ("user_registry", 2, 0),
    ("user_activity", 2, 0),
}


@pytest.fixture
def configs(warehouse, tmp_path):
    registrations = [event("02 00:00", "a"), event("02 00:00", "b")]
    tables = {
        "ad_insights": [report(2)],
        "ad_list": [{"ad_name": "ad", "attribution_setting": "1d_click"}],
        "register_log": [*registrations, event("02 00:00", "c", game="h")],
    }
    inputs = Inputs(write_tables(tmp_path, tables))
    return {"main": Config(["g"], inputs, warehouse.root, warehouse.database)}


def run_nightly_job(spark, configs, **options):
    return set(
        row_multiset(nightly.run_nightly(spark, "20240102", "main", configs, **options))
    )


def fail(*args, **kwargs):
    raise OSError("made-up outage")


@pytest.mark.parametrize("day, name", [("20240132", "main"), ("20240102", "missing")])
def test_rejects_invalid_arguments_before_writing(spark, warehouse, configs, day, name):
    with pytest.raises(ValueError):
        nightly.run_nightly(spark, day, name, configs)
    assert not list(local_path(warehouse.root).iterdir())


def test_restart_skips_completed_jobs(spark, warehouse, configs):
    assert ("user_activity", 0, 0) in run_nightly_job(
        spark, configs, stop_after=["user_registry"]
    )
    registry_files = data_files(warehouse.table(layouts.USER_REGISTRY))
    assert run_nightly_job(spark, configs) == EXPECTED_RUN_SUMMARY
    assert data_files(warehouse.table(layouts.USER_REGISTRY)) == registry_files


def test_failed_job_blocks_only_downstream_jobs(spark, warehouse, configs, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(nightly, "load_ad_day", fail)
        patch.setattr(
            nightly, "load_cost_day", lambda *args: pytest.fail("ran without staging")
        )
        run_nightly_job(spark, configs)
    assert warehouse.table(layouts.USER_ACTIVITY).read().count() == 2
    assert run_nightly_job(spark, configs) == EXPECTED_RUN_SUMMARY


def test_partial_rebuild_invalidates_downstream_tables(
    spark, warehouse, configs, tmp_path
):
    run_nightly_job(spark, configs)
    write_tables(tmp_path, {"register_log": [event("02 00:00", "a")]})
    run_nightly_job(
        spark, configs, rebuild=True, stop_after=["ads_staging", "user_registry"]
    )
    assert {row_count for _, row_count, _ in run_nightly_job(spark, configs)} == {0, 1}
    assert warehouse.table(layouts.ADS_COST).read().isEmpty()


def test_changing_configured_games_reprocesses_completed_day(spark, configs):
    run_nightly_job(spark, configs)
    updated_configs = {"main": replace(configs["main"], games=["g", "h"])}
    assert ("user_activity", 3, 0) in run_nightly_job(spark, updated_configs)
