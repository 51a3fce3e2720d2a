"""Helpers for building small synthetic inputs for the scenario tests."""

import json
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playledger.operators.exports import REQUIRED_HEADERS
from playledger.sources.tables import Table

EXPORT_HEADER = ",".join(REQUIRED_HEADERS)


def make_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def apply_column_function(
    spark: SparkSession, function, values: list, data_type: str = "string"
) -> list:
    """Apply a column function to each value and collect the results."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(function(F.col("value"))).collect()]


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of row tuples."""
    table = df.select(*columns or ["*"]).toArrow()
    return Counter(tuple(row.values()) for row in table.to_pylist())


def local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def data_files(table: Table, folder: str = "") -> set[Path]:
    """Return the data files on disk for a table or one of its partitions."""
    return set((local_path(table.location) / folder).rglob("part-*"))


def jan(day: int) -> date:
    return date(2024, 1, day)


def utc(text: str) -> datetime:
    """Parse ``DD HH:MM`` as a UTC timestamp in January 2024."""
    return datetime.fromisoformat(f"2024-01-{text}").replace(tzinfo=UTC)


def event(time: str | None, uid, platform: str = "ios", game: str = "g") -> dict:
    return {
        "game_name": game,
        "time": time and utc(time),
        "data": json.dumps({"uid": uid, "platform": platform}),
        "received_at": utc(time or "01 00:00"),
    }


def report(day: int, ad: str = "ad", clicks: str | None = "3", **fields) -> dict:
    action = {"action_type": "mobile_app_install", "1d_click": clicks, "1d_view": "2"}
    return {
        "ad_name": ad,
        "campaign_name": "GP-Alpha-US",
        "date_start": str(jan(day)),
        "date_stop": str(jan(day)),
        "spend": "10",
        "actions": [action],
        **fields,
    }


def make_staged_row(imp_date: str | None, **fields) -> dict:
    return {
        "imp_date": imp_date,
        "campaign_name": "GP-Old-US",
        "os": "gp",
        "spend": "1",
        **fields,
    }


def export(export_id: int, *records: tuple[str, str, str]) -> tuple:
    """Build a CSV export from (ad name, day, spend) records."""
    lines = [
        f"{ad},18-24,male,{day},{day},{spend},100,90,1" for ad, day, spend in records
    ]
    return export_id, "ads.csv", "\n".join([EXPORT_HEADER, *lines])


@contextmanager
def session_settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def watched_writes(on_write: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call ``on_write`` with each DataFrame before ``insertInto`` or ``parquet`` writes it."""

    def wrap_write(write):
        def wrapper(writer, *args, **kwargs):
            on_write(writer._df)
            return write(writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("insertInto", "parquet"):
            patch.setattr(
                DataFrameWriter, name, wrap_write(getattr(DataFrameWriter, name))
            )
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, including the plans of any cached DataFrames it reads."""
    return df._jdf.queryExecution().executedPlan().toString()


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return a version of ``df`` that fails inside a Spark task when evaluated."""
    return df.repartition(2).where(
        F.assert_true(F.spark_partition_id() < 0, "boom").isNull()
    )
