"""Track the daily partitions a job has completed so an interrupted run can resume."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import functions as F

from playledger.plans.layouts import DAY_PARTITION_COLUMNS
from playledger.schemas import DATE, TIMESTAMP, LONG, STRING, record
from playledger.sources.tables import TableLayout
from playledger.sources.warehouse import Warehouse

LOAD_LOG_SCHEMA = record(day=DATE, job=STRING, row_count=LONG, finished_at=TIMESTAMP)


class LoadLog:
    """Control table ``<name>_loads``, with one entry per day written after that day's data.

    An interrupted write can leave partial output, so files alone do not prove completion. A day is
    complete only if this job logged it and its row count still matches the logged count.
    """

    def __init__(self, warehouse: Warehouse, layout: TableLayout, job: str):
        self.job = job
        self.table = warehouse.table(layout)
        self.entries = warehouse.table(
            TableLayout(f"{layout.name}_loads", LOAD_LOG_SCHEMA, DAY_PARTITION_COLUMNS)
        )

    def record(self, days: Sequence[date]) -> None:
        """Mark ``days`` as complete and record their row counts."""
        date_spine = self.table.spark.range(1).select(
            F.explode(F.lit(list(days))).alias("day")
        )
        entries = (
            date_spine.join(self.table.day_sizes(days), "day", "left")
            .fillna(0)
            .withColumns({"job": F.lit(self.job), "finished_at": F.current_timestamp()})
        )
        self.entries.replace_days(entries, days)

    def forget(self, days: Sequence[date]) -> None:
        """Delete the log entries for days that are about to be rebuilt."""
        self.entries.drop_days(days)

    def complete(self, days: Sequence[date]) -> set[date]:
        """Return the subset of ``days`` that are complete."""
        if not set(days).intersection(self.entries.days()):
            return set()
        entries = (
            self.entries.read_days(days).filter(F.col("job") == self.job).collect()
        )
        row_counts = dict(self.table.day_sizes(days).collect())
        return {
            entry.day
            for entry in entries
            if row_counts.get(entry.day, 0) == entry.row_count
        }
