"""A database of tables stored under one root directory."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from playledger.functions.literals import sql_string_literal
from playledger.sources.locations import qualify_path
from playledger.sources.scratch import new_scratch_path
from playledger.sources.tables import Days, TableLayout, Table


class Warehouse:
    """The tables of one studio or project: ``<database>.<name>``, stored in ``<root>/<name>``."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        if not re.fullmatch("[A-Za-z][A-Za-z0-9_]*", database):
            raise ValueError(f"{database!r} is not a valid database name")
        self.spark = spark
        self.root = qualify_path(spark, root).rstrip("/")
        self.database = database
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_string_literal(self.root)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint directory for a trial run."""
        return cls(
            spark, new_scratch_path(spark, "warehouse"), f"trial_{uuid.uuid4().hex}"
        )

    def folder(self, name: str) -> str:
        """Return the path of the table, model or streaming checkpoint called ``name``."""
        return f"{self.root}/{name}"

    def table(self, layout: TableLayout) -> Table:
        """Open a table, creating it if it is missing."""
        return Table(
            self.spark,
            f"{self.database}.{layout.name}",
            self.folder(layout.name),
            layout,
        )

    def replace(
        self, layout: TableLayout, df: DataFrame, days: Days | None = None
    ) -> Table:
        """Overwrite ``days`` with ``df``, or the whole table if ``days`` is ``None``."""
        table = self.table(layout)
        if days is None:
            table.replace_all(df)
        else:
            table.replace_days(df, days)
        return table
