"""Nightly pipeline that loads one day into all four core tables."""

import logging
from collections.abc import Callable, Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.config import Config, get_config
from playledger.days import Day, run_day
from playledger.operators.relational import union_tagged
from playledger.plans.ad_loads import load_ad_day, load_cost_day
from playledger.plans.layouts import ADS_COST, ADS_STAGING, USER_ACTIVITY, USER_REGISTRY
from playledger.plans.load_log import LoadLog
from playledger.plans.snapshot_loads import load_activity_day, load_registry_day
from playledger.sources.tables import TableLayout, Table
from playledger.sources.warehouse import Warehouse
from playledger.threads import run_concurrently

logger = logging.getLogger(__name__)

# Each table depends on the previous one in its chain. The chains are independent of each other.
DEPENDENCY_CHAINS = [(ADS_STAGING, ADS_COST), (USER_REGISTRY, USER_ACTIVITY)]
CORE_TABLES = {layout.name: layout for chain in DEPENDENCY_CHAINS for layout in chain}


def run_nightly(
    spark: SparkSession,
    day: Day,
    config_name: str,
    configs: Mapping[str, Config],
    *,
    rebuild: bool = False,
    stop_after: Collection[str] = (),
    allow_gap: bool = False,
) -> DataFrame:
    """Load ``day`` and return each core table's row counts for that day and for all other days.

    Tables completed by an earlier attempt are skipped unless ``rebuild`` is set. A dependency chain
    stops after a table named in ``stop_after`` or when a job fails. On failure, the other chain
    still finishes before the exception is raised.
    """
    day, config = run_day(day), get_config(configs, config_name)
    if unknown_tables := set(stop_after).difference(CORE_TABLES):
        raise ValueError(f"cannot stop after unknown tables {sorted(unknown_tables)}")
    warehouse = config.open_warehouse(spark)
    jobs = _build_jobs(warehouse, config, day, allow_gap)
    job_name = f"nightly for {', '.join(sorted(config.games))}"

    def run_chain(chain: tuple[TableLayout, ...]) -> None:
        load_logs = [LoadLog(warehouse, layout, job_name) for layout in chain]
        is_stale = rebuild
        for index, load_log in enumerate(load_logs):
            table_name = load_log.table.layout.name
            is_stale = is_stale or not load_log.complete([day])
            if is_stale:
                for stale_log in reversed(load_logs[index:]):
                    stale_log.forget([day])
                jobs[table_name]()
                load_log.record([day])
            logger.info(
                "%s of %s: %s",
                table_name,
                day,
                "built" if is_stale else "already complete",
            )
            if table_name in stop_after:
                return

    run_concurrently(spark, run_chain, DEPENDENCY_CHAINS)
    return summarize_row_counts(warehouse, day)


def summarize_row_counts(warehouse: Warehouse, day: date) -> DataFrame:
    """Count each core table's rows in the ``day`` partition and in all other partitions."""
    is_run_day = F.col("day").eqNullSafe(day)
    count_exprs = [
        F.coalesce(F.sum(F.when(condition, F.col("row_count"))), F.lit(0)).alias(name)
        for name, condition in (("day_rows", is_run_day), ("other_rows", ~is_run_day))
    ]
    daily_counts = {
        name: warehouse.table(layout).day_sizes()
        for name, layout in CORE_TABLES.items()
    }
    return union_tagged(
        "table_name", {name: df.agg(*count_exprs) for name, df in daily_counts.items()}
    )


def _build_jobs(
    warehouse: Warehouse, config: Config, day: date, allow_gap: bool
) -> dict[str, Callable[[], Table]]:
    def read_input(name: str) -> DataFrame:
        return config.inputs.read(warehouse.spark, name)

    snapshot_kwargs = {
        "day": day,
        "games": config.games,
        "zone": config.zone,
        "allow_gap": allow_gap,
    }
    return {
        ADS_STAGING.name: lambda: load_ad_day(
            warehouse, read_input("ad_insights"), read_input("ad_list"), day
        ),
        ADS_COST.name: lambda: load_cost_day(
            warehouse,
            warehouse.table(ADS_STAGING).read_day(day),
            day,
            config.game_aliases,
        ),
        USER_REGISTRY.name: lambda: load_registry_day(
            warehouse, read_input("register_log"), **snapshot_kwargs
        ),
        USER_ACTIVITY.name: lambda: load_activity_day(
            warehouse, read_input("login_log"), **snapshot_kwargs
        ),
    }
