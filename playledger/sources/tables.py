"""Partitioned catalog tables that support idempotent loads.

Every change is a Spark SQL insert or partition drop. Replacing uses dynamic partition overwrite:
new files are staged and committed only when the whole write has succeeded, so a failed load
keeps the old rows and a job may read the table it writes. Concurrent writers are not supported.
"""

import json
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from playledger.functions.dates import valid_day
from playledger.functions.literals import is_in_literals, sql_string_literal
from playledger.schemas import DATE, record, string_schema
from playledger.sources.locations import ensure_folder, qualify_path

# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
OVERWRITE_MODE_KEY = "partitionOverwriteMode"
# Without this setting, Spark overwrites the whole table instead of the target partitions.
MANAGE_PARTITIONS_KEY = "spark.sql.hive.manageFilesourcePartitions"

Partition = tuple[str | None, ...]
Days = Collection[date | None]


@dataclass(frozen=True)
class TableLayout:
    """The schema, partitioning and storage options of a table.

    ``day_text`` names a column of raw date strings. When it is set, the first partition column is
    hidden and holds the parsed date, or null if the string is invalid. The original string is
    stored unchanged.

    ``regroup`` rebalances rows by partition before writing to avoid small files. Disable it for
    tables whose partitions are all large. Rows in each file are sorted by ``sort_by``, so range
    filters on that column can skip most pages.
    """

    name: str
    schema: StructType
    partition_by: tuple[str, ...]
    day_text: str | None = None
    regroup: bool = True
    sort_by: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def stored_schema(self) -> StructType:
        """The schema in storage order, with the partition columns last."""
        hidden_columns = {self.partition_by[0]: DATE} if self.day_text else {}
        schema = record(self.schema, **hidden_columns)
        data_columns = [
            column for column in schema if column.name not in self.partition_by
        ]
        return StructType(data_columns + [schema[name] for name in self.partition_by])


class Table:
    """A table in the session catalog, created on initialization if it does not exist.

    The day-based methods require the first partition column to be a date. In these methods,
    ``None`` refers to the null partition, which holds rows without a valid date.
    """

    def __init__(
        self, spark: SparkSession, name: str, location: str, layout: TableLayout
    ):
        self.spark = spark
        self.name = name
        self.location = location
        self.layout = layout
        _require_partition_management(spark)
        if spark.catalog.tableExists(name):
            self._verify()
        else:
            self._create()

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._scan().select(self.layout.schema.names)

    def read_days(self, days: Days) -> DataFrame:
        """Read the rows for ``days`` without listing or scanning other partitions."""
        return self._scan(days).select(self.layout.schema.names)

    def read_day(self, day: date) -> DataFrame:
        """Read the rows for one day."""
        return self.read_days([day])

    def files(self, days: Days) -> set[str]:
        """Return the data file paths for ``days``. Every write produces new file names."""
        return set(self._scan(days).inputFiles())

    def read_other_files(self, days: Days, excluded_files_df: DataFrame) -> DataFrame:
        """Read ``days``, skipping files whose ``file_name`` is in ``excluded_files_df``."""
        df = self._scan(days).select("*", F.col("_metadata.file_name").alias("_file"))
        remaining_df = df.join(
            excluded_files_df.select(F.col("file_name").alias("_file")),
            "_file",
            "left_anti",
        )
        return remaining_df.select(self.layout.schema.names)

    def day_sizes(self, days: Days | None = None) -> DataFrame:
        """Return the ``row_count`` per stored ``day``, optionally limited to ``days``."""
        day = F.col(self.layout.partition_by[0]).alias("day")
        return self._scan(days).groupBy(day).agg(F.count("*").alias("row_count"))

    def partitions(self) -> list[Partition]:
        """Return the values of all partitions, using only catalog metadata."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [_parse_partition(row[0].split("/")) for row in partition_rows]

    def days(self) -> list[date]:
        """Return the stored days in ascending order."""
        return sorted(
            {date.fromisoformat(values[0]) for values in self.partitions() if values[0]}
        )

    def days_with(self, column: str, value: str | int) -> set[date | None]:
        """Return the days that have a ``column = value`` partition, using only catalog metadata."""
        spec = f"{column} = {sql_string_literal(str(value))}"
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.name} PARTITION ({spec})"
        ).collect()
        days = (_parse_partition(row[0].split("/"))[0] for row in partition_rows)
        return {day and date.fromisoformat(day) for day in days}

    def has_day(self, day: date) -> bool:
        """Return whether the table has data for ``day``."""
        return day in self.days()

    def days_of(self, df: DataFrame) -> list[date | None]:
        """Return the distinct partition dates that ``df`` would be written to."""
        return [day for (day,) in df.select(self._day()).distinct().collect()]

    def within_days(self, df: DataFrame, days: Days) -> DataFrame:
        """Filter ``df`` to the rows whose partition date is in ``days``."""
        return (
            df.withColumn("_day", self._day())
            .filter(_is_in_days("_day", days))
            .drop("_day")
        )

    def append(self, df: DataFrame, **fixed: str | int) -> None:
        """Append rows, matching columns by name. ``fixed`` sets constant partition values."""
        self._insert(self._arranged(df, **fixed), overwrite=False)

    def overwrite_partitions(self, df: DataFrame, **fixed: str | int) -> None:
        """Like ``append``, but overwrite the partitions present in ``df`` and keep the rest."""
        self._insert(self._arranged(df, **fixed), overwrite=True)

    def replace_days(self, df: DataFrame, days: Days) -> None:
        """Overwrite ``days`` with ``df``. Days with no rows in ``df`` are cleared.

        A row outside ``days`` fails the load, since it would overwrite another day's data.
        """
        day_col = self.layout.partition_by[0]
        range_error = F.raise_error(
            f"{self.name} was given a row outside the days being replaced"
        )
        validated_df = self._stored(df).withColumn(
            day_col,
            F.when(_is_in_days(day_col, days), F.col(day_col)).otherwise(range_error),
        )
        self._replace(
            self._regrouped(validated_df, fixed=[day_col] if len(days) == 1 else []),
            days,
        )

    def replace_day(self, df: DataFrame, day: date) -> None:
        """Overwrite one day with ``df``."""
        self.replace_days(df, [day])

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self._replace(self._arranged(df), days=None)

    def drop_days(self, days: Iterable[date]) -> None:
        """Drop the partitions for ``days``, ignoring any that do not exist."""
        days_to_drop = {day.isoformat() for day in days}
        self.drop_partitions(
            values for values in self.partitions() if values[0] in days_to_drop
        )

    def drop_partitions(self, partitions: Iterable[Partition]) -> None:
        """Empty and then drop partitions, since dropping alone leaves an external table's data."""
        keys = self.layout.partition_by
        null_values = ", ".join(["NULL"] * (len(self.layout.stored_schema) - len(keys)))
        for values in partitions:
            spec = ", ".join(
                f"{key} = {sql_string_literal(value)}"
                for key, value in zip(keys, values)
            )
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION ({spec}) SELECT {null_values} WHERE false"
            )
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({spec})")

    def _create(self) -> None:
        layout = self.layout
        location_existed = ensure_folder(self.spark, self.location)
        # Must be a table option: inserts ignore the writer option and would clear the whole table.
        options = {**layout.options, OVERWRITE_MODE_KEY: "dynamic"}
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({layout.stored_schema.toDDL()})
            USING {layout.format}
            OPTIONS ({", ".join(f"{key} {sql_string_literal(value)}" for key, value in options.items())})
            PARTITIONED BY ({", ".join(layout.partition_by)})
            LOCATION {sql_string_literal(self.location)}"""
        )
        # Without a metastore, the catalog is lost when the session ends but the files persist.
        if location_existed:
            self.spark.catalog.recoverPartitions(self.name)

    def _verify(self) -> None:
        """Validate the existing table's schema, overwrite mode and location so loads are safe."""
        describe_rows = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name} AS JSON"
        ).collect()
        details = json.loads(describe_rows[0][0])
        if (
            self._scan().schema.simpleString()
            != self.layout.stored_schema.simpleString()
        ):
            raise ValueError(f"table {self.name} exists with another schema")
        options = details.get("storage_properties", {}).items()
        if (OVERWRITE_MODE_KEY.lower(), "dynamic") not in {
            (k.lower(), v.lower()) for k, v in options
        }:
            raise ValueError(
                f"table {self.name} lacks the option {OVERWRITE_MODE_KEY} 'dynamic'"
            )
        actual_path = qualify_path(self.spark, details["location"])
        if qualify_path(self.spark, self.location) not in (
            actual_path,
            unquote(actual_path),
        ):
            raise ValueError(
                f"table {self.name} is stored in {actual_path}, not in {self.location}"
            )

    def _scan(self, days: Days | None = None) -> DataFrame:
        df = self.spark.table(self.name)
        return (
            df
            if days is None
            else df.filter(_is_in_days(self.layout.partition_by[0], days))
        )

    def _day(self) -> Column:
        raw_date_col = self.layout.day_text
        return (
            valid_day(F.col(raw_date_col))
            if raw_date_col
            else F.col(self.layout.partition_by[0])
        )

    def _stored(self, df: DataFrame) -> DataFrame:
        dated_df = df.withColumn(self.layout.partition_by[0], self._day())
        return dated_df.select(self.layout.stored_schema.names)

    def _regrouped(self, df: DataFrame, fixed: Collection[str]) -> DataFrame:
        """Rebalance to avoid write skew and small files, then sort, as the layout specifies."""
        dynamic_cols = [name for name in self.layout.partition_by if name not in fixed]
        if dynamic_cols and self.layout.regroup:
            df = df.hint("rebalance", *dynamic_cols)
        if self.layout.sort_by:
            df = df.sortWithinPartitions(*self.layout.partition_by, self.layout.sort_by)
        return df

    def _arranged(self, df: DataFrame, **fixed: str | int) -> DataFrame:
        output_df = df.withColumns(
            {name: F.lit(value) for name, value in fixed.items()}
        )
        return self._regrouped(self._stored(output_df), fixed)

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        _require_partition_management(df.sparkSession)
        df.write.insertInto(self.name, overwrite=overwrite)
        # A micro-batch writes through its own session, leaving this session's file cache stale.
        self.spark.catalog.refreshTable(self.name)

    def _replace(self, df: DataFrame, days: Days | None) -> None:
        """Overwrite ``days`` or the whole table, then drop target partitions that received no rows.

        An ``Observation`` records the written partitions, so ``df`` is computed only once.
        """
        _require_partition_management(self.spark)
        target_days = {day and day.isoformat() for day in days or ()}
        existing = {
            values
            for values in self.partitions()
            if days is None or values[0] in target_days
        }
        if not existing:
            self._insert(df, overwrite=True)
            return
        keys = self.layout.partition_by
        observation = Observation()
        partition_values = F.collect_set(F.struct(*keys)).cast(
            ArrayType(string_schema(*keys))
        )
        self._insert(
            df.observe(observation, F.to_json(partition_values).alias("filled")),
            overwrite=True,
        )
        written = json.loads(observation.get["filled"])
        self.drop_partitions(
            existing - {tuple(spec.get(k) or None for k in keys) for spec in written}
        )


def _require_partition_management(spark: SparkSession) -> None:
    if spark.conf.get(MANAGE_PARTITIONS_KEY).strip().lower() != "true":
        raise ValueError(
            f"days cannot be replaced safely unless {MANAGE_PARTITIONS_KEY} is true"
        )


def _is_in_days(column: str, days: Days) -> Column:
    matches_day = is_in_literals(
        column, [f"DATE '{day}'" for day in days if day is not None]
    )
    return matches_day | F.col(column).isNull() if None in days else matches_day


def _parse_partition(path_segments: Iterable[str]) -> Partition:
    values = (unquote(segment.partition("=")[2]) for segment in path_segments)
    return tuple(None if value == NULL_PARTITION else value for value in values)
