"""Idempotent micro-batch sinks that are safe to replay."""

import uuid
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playledger.operators.joins import fits_broadcast
from playledger.schemas import LONG, STRING, record
from playledger.sources.tables import TableLayout, Table
from playledger.sources.warehouse import Warehouse

CHANGES = "changes"
# Number of micro-batches between compactions of the small partitions they write.
COMPACT_EVERY = 100
MERGED_BATCH_ID = -1


def batch_partitioned_layout(
    name: str, schema: StructType, day: str | None = None, **layout_options
) -> TableLayout:
    """Return a table layout partitioned by the ``day`` column, if given, then by batch ID."""
    partition_by = (day, "batch_id") if day else ("batch_id",)
    return TableLayout(
        name, record(schema, batch_id=LONG), partition_by, **layout_options
    )


def write_batch(table: Table, df: DataFrame, batch_id: int) -> None:
    """Write to a ``batch_partitioned_layout`` table. A replay overwrites its own partitions."""
    table.overwrite_partitions(df, batch_id=batch_id)


def write_deduplicated_batch(
    table: Table, df: DataFrame, batch_id: int, nearby: Callable[[Table], DataFrame]
) -> None:
    """Write a micro-batch, deduplicated within itself and against earlier batches.

    ``nearby`` reads the subset of the table that could contain duplicates. If the batch is small
    enough to broadcast, a semi join first narrows that subset to the actual duplicates, avoiding
    a shuffle. For a larger batch, the semi join would only shuffle the batch a second time.
    """
    if _compaction_is_due(batch_id):
        _compact_earlier_batches(table, batch_id)
    distinct_df = df.distinct()
    existing_df = nearby(table).filter(F.col("batch_id") < batch_id)
    if fits_broadcast(distinct_df):
        existing_df = existing_df.join(distinct_df, df.columns, "left_semi")
    write_batch(table, distinct_df.join(existing_df, df.columns, "left_anti"), batch_id)


class MergeOnReadTable:
    """A table keyed by user, stored as a base snapshot plus an append-only change log.

    A batch touches users across the whole table, so in-place updates would require a full rewrite
    every time. Instead, changes are appended and ``fold`` merges them into the current row per
    key on read or compaction. ``fold`` must tolerate duplicate rows. Schema columns missing from
    the base or the changes are stored as null.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        fold: Callable[[DataFrame], DataFrame],
    ):
        self.stored = warehouse.table(
            TableLayout(name, record(schema, part=STRING), ("part",))
        )
        self.schema = schema
        self.fold = fold

    def versions(self) -> DataFrame:
        """Return all stored rows, including superseded versions."""
        return self.stored.read().drop("part")

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        merged_df = self.fold(self.versions())
        return (
            self.versions().select(merged_df.columns)
            if self._is_compact()
            else merged_df
        )

    def start_from(self, base_df: DataFrame) -> None:
        """Initialize the base snapshot (one row per key) unless the table already has data."""
        if not self.stored.partitions():
            self._add_base(base_df)

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Append a batch's changes and compact the table when due."""
        self.stored.append(changes_df.to(self.schema), part=CHANGES)
        if _compaction_is_due(batch_id):
            self.compact()

    def compact(self) -> None:
        """Merge all rows into a new base. Old partitions are dropped only after it is written."""
        if not self._is_compact():
            old_partitions = self.stored.partitions()
            self._add_base(self.read())
            self.stored.drop_partitions(old_partitions)

    def _is_compact(self) -> bool:
        partitions = self.stored.partitions()
        return len(partitions) <= 1 and (CHANGES,) not in partitions

    def _add_base(self, base_df: DataFrame) -> None:
        self.stored.overwrite_partitions(
            base_df.to(self.schema), part=f"base-{uuid.uuid4().hex}"
        )


def _compaction_is_due(batch_id: int) -> bool:
    """Decide from the batch ID alone, so a replayed batch completes an interrupted compaction."""
    return (batch_id + 1) % COMPACT_EVERY == 0


def _compact_earlier_batches(table: Table, batch_id: int) -> None:
    """Compact all earlier batches of a deduplicated table into one partition per day."""
    uncompacted = [
        (day, batch) for day, batch in table.partitions() if 0 <= int(batch) < batch_id
    ]
    days = {day and date.fromisoformat(day) for day, _ in uncompacted}
    existing_df = table.read_days(days).filter(F.col("batch_id") < batch_id)
    write_batch(table, existing_df.drop("batch_id").distinct(), MERGED_BATCH_ID)
    table.drop_partitions(uncompacted)
