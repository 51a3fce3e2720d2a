"""Relational helpers with no built-in Spark equivalent."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

REPEAT_BLOCK_SIZE = 10_000
TASK_ROWS = 100_000


def union_tagged(tag_col: str, parts: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, recording each one's key from ``parts`` in ``tag_col``."""
    tagged = [df.select(F.lit(name).alias(tag_col), "*") for name, df in parts.items()]
    return reduce(DataFrame.unionByName, tagged)


def compute_num_partitions(df: DataFrame) -> int:
    """Return a partition count that uses all cores, with at most about ``TASK_ROWS`` rows each.

    Triggers a count. Spark's own task sizing uses compressed bytes, and wide rows of repetitive
    text are far larger in memory.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(df.count() / TASK_ROWS))


def deduplicate_wide_rows(df: DataFrame) -> DataFrame:
    """Deduplicate wide, mostly unique rows, repartitioning first to keep task size bounded."""
    return df.repartition(compute_num_partitions(df), *df.columns).distinct()


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed exactly once per row.

    Predicate pushdown through a projection duplicates the expression inside the filter. Wrapping
    the column in a generator blocks the pushdown.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given by ``count_col``.

    Copies are generated in blocks that are first repartitioned across all cores, so a row with a
    large count does not create an oversized array or a skewed task.
    """
    block_starts = F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(REPEAT_BLOCK_SIZE))
    copy_ids = F.sequence(
        F.lit(1), F.least(F.col(count_col) - F.col("_start"), F.lit(REPEAT_BLOCK_SIZE))
    )
    return (
        df.filter(F.col(count_col) > 0)
        .withColumn("_start", F.explode(block_starts))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_start"
        )
        .withColumn("_copy", F.explode(copy_ids))
        .drop(count_col, "_start", "_copy")
    )


def trailing_days_window(
    keys: Sequence[str], day: str, first: int, last: int = 0
) -> WindowSpec:
    """Return a window partitioned by ``keys``, from ``first`` to ``last`` days before each row's day.

    Intended for data aggregated to one row per key and day, so the date range bounds partition size.
    """
    return (
        Window.partitionBy(*keys).orderBy(F.unix_date(day)).rangeBetween(-first, -last)
    )


def fill_missing_days(
    counts: DataFrame,
    keys: Sequence[str],
    day: str,
    through: Column | None = None,
    step: int = 1,
) -> DataFrame:
    """Zero-fill the days missing from ``counts``, which must have one row per key and day.

    Each group is filled from its first day to ``through`` (by default, its last day) in steps of
    ``step`` days. Rows with a null day pass through unchanged.
    """
    next_day = F.lead(day).over(Window.partitionBy(*keys).orderBy(day))
    fill_until = F.coalesce(
        F.date_sub(next_day, step), F.col(day) if through is None else through
    )
    offsets = F.sequence(
        F.lit(0), F.coalesce(F.datediff("_until", day), F.lit(0)), F.lit(step)
    )
    measures = [name for name in counts.columns if name not in (*keys, day)]
    return (
        counts.withColumn("_until", fill_until)
        .withColumn("_offset", F.explode(offsets))
        .select(
            *keys,
            F.date_add(day, "_offset").alias(day),
            *[
                F.when(F.col("_offset") == 0, F.col(m)).otherwise(0).alias(m)
                for m in measures
            ],
        )
    )
