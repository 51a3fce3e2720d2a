"""The command line: ``playledger <command> [days] <configuration> [options]``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playledger.config import Config, get_config, read_configs
from playledger.days import run_day
from playledger.operators.events import union_logs
from playledger.operators.registry import filter_by_games
from playledger.plans import (
    ad_loads,
    layouts,
    publishing,
    snapshot_loads,
    snapshot_repairs,
)
from playledger.plans.archiving import archive_registry, unarchive_day, validate_archive
from playledger.plans.nightly import CORE_TABLES, run_nightly
from playledger.plans.reporting import REPORTS, Stored
from playledger.queries.catalogue import QUERIES
from playledger.schemas import INPUT_SCHEMAS
from playledger.session import build_session
from playledger.sources.inputs import read_export_files
from playledger.sources.warehouse import Warehouse
from playledger.streaming import ads, costs, logins, users
from playledger.streaming.runner import MAX_FILES_PER_BATCH

LOG_STREAMS = {
    "logins": (logins.ingest_logins, ["login_log"]),
    "hourly-activity": (logins.count_hourly_activity, ["login_log"]),
    "bursts": (logins.alert_on_bursts, ["login_log"]),
    "activations": (logins.track_activations, ["register_log", "login_log"]),
}


@dataclass(frozen=True)
class Run:
    """What a command works with."""

    args: argparse.Namespace
    config: Config
    warehouse: Warehouse

    def read(self, name: str) -> DataFrame:
        """One of the configured inputs, without the rows of other games."""
        return self._own(self.config.inputs.read(self.warehouse.spark, name))

    def follow(self, name: str) -> DataFrame:
        """One of the configured inputs as a stream of the files that land."""
        spark = self.warehouse.spark
        files_per_batch = self.args.files_per_batch
        return self._own(self.config.inputs.stream(spark, name, files_per_batch))

    def logs(self) -> tuple[DataFrame, DataFrame]:
        """The registration log and the login log."""
        return self.read("register_log"), self.read("login_log")

    def _own(self, rows: DataFrame) -> DataFrame:
        return (
            filter_by_games(rows, self.config.games)
            if "game_name" in rows.columns
            else rows
        )


def adopt(run: Run) -> None:
    """Take over a table that was kept elsewhere, from the input of the same name."""
    table = run.warehouse.table(CORE_TABLES[run.args.table])
    if table.partitions():
        raise SystemExit(f"{table.name} already holds rows")
    table.replace_all(run.config.inputs.read(table.spark, run.args.table))


def nightly(run: Run) -> None:
    """Build a day of all four core tables, picking up where an earlier attempt stopped."""
    args = run.args
    configs = {run.args.config: run.config}
    options = {"rebuild": args.rebuild, "allow_gap": args.allow_gap}
    run_nightly(run.warehouse.spark, args.day, args.config, configs, **options).show()


def stage_ads(run: Run) -> None:
    """Replace a day of staging, or a range of days, from the ad reports."""
    args = run.args
    reports = (run.read("ad_insights"), run.read("ad_list"))
    ad_loads.load_ad_days(
        run.warehouse, *reports, args.day, args.through or args.day, args.strict
    )


def repair_ads(run: Run) -> None:
    """Restage a past day, into CSV files for review or into staging."""
    reports = run.read("ad_insights"), run.read("ad_list")
    table = ad_loads.repair_ad_day(run.warehouse, *reports, run.args.day, run.args.mode)
    print(f"written to {table.location}")


def backfill_ads(run: Run) -> None:
    """Load CSV files downloaded from the ads console into staging."""
    load = ad_loads.merge_exports if run.args.merge else ad_loads.append_exports
    load(run.warehouse, read_export_files(run.warehouse.spark, run.args.files))


def restate_ads(run: Run) -> None:
    """Carry re-fetched ad days through the stored reports and staging into the cost table."""
    inputs = map(run.read, ["ad_insights", "ad_list", "ad_responses"])
    ad_loads.restate_costs(run.warehouse, *inputs, run.config.game_aliases)


def ads_cost(run: Run) -> None:
    """Replace a day of the cost table from staging."""
    args = run.args
    staged = run.warehouse.table(layouts.ADS_STAGING).read_day(args.day)
    ad_loads.load_cost_day(
        run.warehouse, staged, args.day, run.config.game_aliases, args.strict
    )


def rebuild_cost(run: Run) -> None:
    """Replace the whole cost table from staging."""
    staged = run.warehouse.table(layouts.ADS_STAGING).read()
    ad_loads.rebuild_cost(run.warehouse, staged, run.config.game_aliases)


def registry(run: Run) -> None:
    """Replace a day of the user registry."""
    scope = run.args.day, run.config.games, run.config.zone, run.args.allow_gap
    snapshot_loads.load_registry_day(run.warehouse, run.read("register_log"), *scope)


def activity(run: Run) -> None:
    """Replace a day of the activity table."""
    scope = run.args.day, run.config.games, run.config.zone, run.args.allow_gap
    snapshot_loads.load_activity_day(run.warehouse, run.read("login_log"), *scope)


def catch_up(run: Run) -> None:
    """Build both user tables for the days after a base snapshot, with one row per user."""
    register_log, login_log = run.logs()
    scope = run.args.base, run.args.last, run.config.games, run.config.zone
    snapshot_loads.load_registry_days(run.warehouse, register_log, *scope)
    snapshot_loads.load_activity_days(run.warehouse, register_log, login_log, *scope)


def rebuild_users(run: Run) -> None:
    """Build a day of both user tables from the logs alone."""
    snapshot_loads.rebuild_from_logs(
        run.warehouse, *run.logs(), run.args.day, run.config.zone
    )


def restore(run: Run) -> None:
    """Restore a day of both user tables from a later snapshot."""
    snapshot_repairs.restore_day(run.warehouse, run.args.target, run.args.source)


def repair_late(run: Run) -> None:
    """Patch all stored snapshots with the registrations and logins that came late."""
    (register_log, login_log), zone = run.logs(), run.config.zone
    entries = snapshot_repairs.repair_late_registrations(
        run.warehouse, register_log, zone
    )
    entries.filter("outcome != 'kept'").groupBy("outcome").count().show()
    bitmaps = snapshot_repairs.repair_late_logins(run.warehouse, login_log, zone)
    bitmaps.filter("bits_set > 0").groupBy("bits_set").count().show()


def merge_users(run: Run) -> None:
    """Merge each user's repeated rows, on every stored day of both user tables."""
    merged = snapshot_repairs.deduplicate_users(run.warehouse)
    merged.filter("source_rows > 1").groupBy("table_name").count().show()


def archive(run: Run) -> None:
    """Fold the registry's snapshots into its history, and check that they can be read back."""
    archive_registry(run.warehouse, first=run.args.since)
    validate_archive(run.warehouse)


def unarchive(run: Run) -> None:
    """Put an expired day back into the registry, from its history."""
    unarchive_day(run.warehouse, run.args.day)


def expire(run: Run) -> None:
    """Delete the snapshot days before a cutoff, except each table's latest."""
    snapshot_repairs.expire_snapshots(run.warehouse, run.args.cutoff).show()


def publish(run: Run) -> None:
    """Replace a day of the typed events, the active accounts and the user sketches."""
    (register_log, login_log), scope = run.logs(), (run.args.day, run.config.zone)
    publishing.publish_events(
        run.warehouse, union_logs(register_log, login_log), *scope
    )
    publishing.publish_active_accounts(run.warehouse, login_log, *scope)
    publishing.publish_user_sketches(run.warehouse, login_log, *scope)


def report(run: Run) -> None:
    """Compute a report or an audit from the stored tables, as of a snapshot day."""
    _write_or_show(
        REPORTS[run.args.name](Stored(run.warehouse, run.args.day)), run.args.output
    )


def stream(run: Run) -> None:
    """Keep a live table current from the files that land in the input folders."""
    table = run.args.table
    interval = run.args.interval
    warehouse = run.warehouse
    if table == "ad-spend":
        ads.total_ad_spend(
            warehouse, run.follow("ad_insights"), run.read("ad_list"), interval
        )
    elif table == "ads-cost":
        inputs = (
            run.follow("ad_insights"),
            run.follow("ad_exports"),
            run.read("ad_list"),
        )
        costs.run_ad_cost_stream(warehouse, *inputs, run.config.game_aliases, interval)
    elif table == "exports":
        ads.ingest_exports(warehouse, run.follow("ad_exports"), interval)
    else:
        job, logs = LOG_STREAMS[table]
        job(warehouse, *map(run.follow, logs), zone=run.config.zone, interval=interval)


def stream_registry(run: Run) -> None:
    """Keep a live registry current, starting from the users of a base snapshot."""
    start = filter_by_games(
        Stored(run.warehouse, run.args.base).users, run.config.games
    )
    log = run.follow("register_log")
    users.follow_registrations(
        run.warehouse, start, log, run.config.zone, run.args.interval
    )


def stream_activity(run: Run) -> None:
    """Keep the bitmaps of a base snapshot's players current, up to a last day."""
    args, log = run.args, run.follow("login_log")
    start = filter_by_games(Stored(run.warehouse, args.base).players, run.config.games)
    users.follow_logins(
        run.warehouse, start, log, args.through, run.config.zone, args.interval
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="playledger")
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add(
        job: Callable[[Run], None], *days: str, **flags: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(job.__name__.replace("_", "-"), help=job.__doc__)
        command.set_defaults(job=job)
        for day in days:
            command.add_argument(day, type=run_day, help="YYYYMMDD")
        command.add_argument("config", help="the name of a configuration")
        command.add_argument("--config-file", default="playledger.toml")
        for flag, meaning in flags.items():
            command.add_argument(
                f"--{flag.replace('_', '-')}", action="store_true", help=meaning
            )
        return command

    gap = "take a missing snapshot as an empty one"
    strict = "fail on a rejected row before writing"
    add(adopt).add_argument(
        "table", choices=sorted(CORE_TABLES.keys() & INPUT_SCHEMAS.keys())
    )
    add(nightly, "day", allow_gap=gap, rebuild="also redo the tables that are complete")
    add(stage_ads, "day", strict=strict).add_argument(
        "--through", type=run_day, help="YYYYMMDD"
    )
    add(repair_ads, "day").add_argument("mode", choices=ad_loads.REPAIR_MODES)
    add(backfill_ads, merge="let the latest download replace staged rows").add_argument(
        "files"
    )
    add(restate_ads)
    add(ads_cost, "day", strict=strict)
    add(rebuild_cost)
    add(registry, "day", allow_gap=gap)
    add(activity, "day", allow_gap=gap)
    add(catch_up, "base", "last")
    add(rebuild_users, "day")
    add(restore, "target", "source")
    add(repair_late)
    add(merge_users)
    add(archive).add_argument(
        "--since", type=run_day, help="YYYYMMDD; all stored days without it"
    )
    add(unarchive, "day")
    add(expire, "cutoff")
    add(publish, "day")

    streams = [
        add(stream),
        add(stream_registry, "base"),
        add(stream_activity, "base", "through"),
    ]
    streams[0].add_argument(
        "table", choices=[*LOG_STREAMS, "ads-cost", "ad-spend", "exports"]
    )
    for live in streams:
        live.add_argument(
            "--interval", help='such as "5 minutes"; without it, stop when caught up'
        )
        live.add_argument("--files-per-batch", type=int, default=MAX_FILES_PER_BATCH)

    query = commands.add_parser(
        "query", help="Run a ready-made query over a folder of tables."
    )
    query.add_argument("name", choices=sorted(QUERIES), metavar="name")
    query.add_argument("folder")
    stored = add(report, "day")
    stored.add_argument("name", choices=list(REPORTS))
    for command in (query, stored):
        command.add_argument(
            "--output", help="a new folder to write the result to as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Days and the configuration are checked before Spark starts."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("playledger").setLevel(logging.INFO)
    if args.command == "query":
        _write_or_show(
            QUERIES[args.name](_get_or_create_session(args), args.folder), args.output
        )
        return
    try:
        config = get_config(read_configs(args.config_file), args.config)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    args.job(Run(args, config, config.open_warehouse(_get_or_create_session(args))))


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _get_or_create_session(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        f"playledger {args.command}"
    )
