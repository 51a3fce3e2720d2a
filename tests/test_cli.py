from concurrent.futures import ThreadPoolExecutor

import pytest

from playledger.cli import main
from playledger.config import read_configs
from playledger.plans import ad_loads, layouts
from playledger.plans.reporting import REPORTS, Stored
from playledger.queries import study
from playledger.schemas import AD_EXPORTS, AD_INSIGHTS, EVENT_LOG
from playledger.sources.inputs import Source
from playledger.streaming.logins import LOGINS
from playledger.streaming.users import live_activity, live_registry
from tests.builders import (
    row_multiset,
    event,
    export,
    make_df,
    jan,
    report,
    make_staged_row,
    utc,
)
from tests.odd_tables import write_tables

RESTATED_RESPONSE = {
    "response_id": 1,
    "ad_name": "ad",
    "report_day": jan(2),
    "fetched_at": utc("09 00:00"),
    "body": '{"data": [{"campaign_name": "GP-Alpha-US", "spend": 12345678.90}]}',
}


@pytest.fixture
def config_file(warehouse, tmp_path):
    tables = {
        "ad_insights": [report(1), report(2)],
        "ad_list": [{"ad_name": "ad", "attribution_setting": "1d_click"}],
        "register_log": [
            event("01 00:00", "a"),
            event("02 00:00", "x", game="unlisted"),
        ],
        "ads_staging": [make_staged_row("2023-12-31"), make_staged_row(None)],
        "login_log": [event("03 00:00", "a")],
        "ad_responses": [RESTATED_RESPONSE],
    }
    config_path = tmp_path / "playledger.toml"
    config_path.write_text(f"""
        [main]
        games = ["g"]
        inputs = "{write_tables(tmp_path, tables)}"
        warehouse = "{warehouse.root}"
        database = "{warehouse.database}"
        game_aliases = {{ alpha = "g" }}
        sources.ad_list = [{{ path = "{tmp_path}/ad_list.parquet" }}]
        """)
    return config_path


def test_configs_are_parsed_and_validated(config_file, tmp_path):
    sources = read_configs(config_file)["main"].inputs.sources
    assert sources == {"ad_list": [Source(f"{tmp_path}/ad_list.parquet")]}
    valid_config = config_file.read_text()
    invalid_configs = [
        valid_config + 'zone = "Nowhere"',
        valid_config + "gmes = 1",
        valid_config.replace('["g"]', '"g"'),
    ]
    for text in [
        *invalid_configs,
        valid_config.replace("sources.ad_list", "sources.adlist"),
    ]:
        config_file.write_text(text)
        with pytest.raises(ValueError):
            read_configs(config_file)


@pytest.mark.parametrize(
    "command",
    [
        "nightly 2024-01-01 main",
        "nightly 20240101 other",
        "repair-ads 20240101 main fix",
    ],
)
def test_invalid_arguments_exit_with_usage_error(config_file, command):
    with pytest.raises(SystemExit) as exc_info:
        main([*command.split(), "--config-file", str(config_file)])
    assert exc_info.value.code == 2


def test_adopt_rejects_already_populated_table(warehouse, config_file):
    command = ["adopt", "main", "ads_staging", "--config-file", str(config_file)]
    main(command)
    with pytest.raises(SystemExit, match="already holds rows"):
        main(command)
    assert warehouse.table(layouts.ADS_STAGING).read().count() == 2


def test_batch_commands_end_to_end(warehouse, config_file, tmp_path):
    (tmp_path / "download.csv").write_text(export(0, ("a - GP", "2024-01-05", "1"))[2])
    commands = f"""nightly 20240101 main
        registry 20240102 main
        activity 20240102 main
        catch-up 20240102 20240104 main
        expire 20240104 main
        restore 20240103 20240104 main
        repair-late main
        merge-users main
        archive main
        unarchive 20240103 main
        rebuild-users 20240105 main
        stage-ads 20240101 main --through 20240102 --strict
        repair-ads 20240102 main check
        backfill-ads main {tmp_path}/download.csv --merge
        rebuild-cost main
        ads-cost 20240102 main
        publish 20240103 main
        report 20240105 main retention"""
    for command in commands.splitlines():
        main([*command.split(), "--config-file", str(config_file)])

    activity_df = warehouse.table(layouts.USER_ACTIVITY).read()
    assert row_multiset(activity_df, "bitmap") == {
        ("101",): 1,
        ("1010",): 1,
        ("10100",): 1,
    }
    cost_df = warehouse.table(layouts.ADS_COST).read()
    games = row_multiset(cost_df, "dtstatdate", "game_name")
    assert games == {(jan(1), "g"): 1, (jan(2), "g"): 1, (jan(5), None): 1}
    assert row_multiset(warehouse.table(layouts.ACTIVE_ACCOUNTS).read()) == {
        ("g", jan(3), "a", 1): 1
    }


def test_streams_stop_after_processing_available_data(
    spark, warehouse, config_file, tmp_path
):
    landing_dir = f"{tmp_path}/landing"
    events = [event("02 00:00", uid, game="overridden") for uid in "aab"]
    make_df(spark, EVENT_LOG, events).write.parquet(landing_dir)
    main(["nightly", "20240101", "main", "--config-file", str(config_file)])
    # This game's logs are not streamed, so the live tables must not report its users as inactive.
    for table in map(warehouse.table, (layouts.USER_REGISTRY, layouts.USER_ACTIVITY)):
        table.append(table.read().replace("g", "unlisted", "game_name"))
    with config_file.open("a") as file:
        for log in ("register_log", "login_log"):
            file.write(f'sources.{log} = [{{ path = "{landing_dir}", game = "g" }}]\n')
    commands = "stream main logins", "stream-registry 20240101 main"
    for command in (*commands, "stream-activity 20240101 20240103 main"):
        main([*command.split(), "--config-file", str(config_file)])

    assert row_multiset(warehouse.table(LOGINS).read(), "game_name", "uid") == {
        ("g", "a"): 1,
        ("g", "b"): 1,
    }
    registrations = row_multiset(live_registry(warehouse).read(), "uid", "reg_date")
    assert registrations == {("a", jan(1)): 1, ("b", jan(2)): 1}
    assert row_multiset(live_activity(warehouse).read(), "bitmap") == {("110",): 1}


def test_cost_table_includes_streamed_and_restated_spend(
    spark, warehouse, config_file, tmp_path
):
    source_dfs = {
        "ad_insights": make_df(spark, AD_INSIGHTS, [report(1), report(2)]),
        "ad_exports": make_df(
            spark, AD_EXPORTS, [export(1, ("a - GP", "2023-12-31", "7"))] * 2
        ),
    }
    for name, df in source_dfs.items():
        df.write.parquet(f"{tmp_path}/{name}")
        with config_file.open("a") as file:
            file.write(f'sources.{name} = [{{ path = "{tmp_path}/{name}" }}]\n')
    for command in (
        "adopt main ads_staging",
        "stream main ads-cost",
        *["restate-ads main"] * 2,
    ):
        main([*command.split(), "--config-file", str(config_file)])

    cost_df = (
        warehouse.table(layouts.ADS_COST)
        .read()
        .selectExpr("day(dtstatdate)", "double(spend)")
    )
    assert row_multiset(cost_df) == {
        (31, 1): 1,
        (31, 7): 1,
        (1, 10): 1,
        (2, 12345678.9): 1,
    }


def test_all_reports_return_rows_from_warehouse_tables(spark, data_dir):
    tables = layouts.ADS_STAGING, layouts.USER_REGISTRY, layouts.USER_ACTIVITY
    warehouse = study.create_scratch_warehouse(spark, f"{data_dir}/sf0.01", *tables)
    ad_loads.rebuild_cost(warehouse, warehouse.table(layouts.ADS_STAGING).read())
    inputs = Stored(warehouse, study.LAST_SNAPSHOT)
    with ThreadPoolExecutor(6) as pool:
        row_counts = dict(
            zip(
                REPORTS, pool.map(lambda build: build(inputs).count(), REPORTS.values())
            )
        )
    assert all(row_counts.values()), row_counts


def test_query_writes_result_to_output_path(spark, data_dir, tmp_path):
    main(
        [
            "query",
            "cross_game_overlap",
            f"{data_dir}/sf0.001",
            "--output",
            f"{tmp_path}/overlap",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/overlap").count() > 0
