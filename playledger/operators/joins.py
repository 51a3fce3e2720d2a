"""Equi-joins on same-named columns, with support for null keys and data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_BUCKETS = 2048
# Minimum target number of rows per salt value when splitting a hot key.
MIN_LANE_ROWS = 5_000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold. Runs no job."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return int(str(size_bytes)) <= conf.autoBroadcastJoinThreshold()


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner, left, semi and anti joins."""
    renamed = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in renamed.items()
    ]
    return left.join(right.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` with few rows per key, salting the hot keys.
    Supports inner, left, semi and anti joins.

    AQE skew join handling does not cover this case. It skips joins against an aggregate, and it
    measures compressed bytes, which hides skew caused by duplicate rows.

    Instead, the rows of ``df`` are counted eagerly in a fixed number of key hash buckets. Each
    skewed bucket is salted into groups of about average bucket size, and its lookup rows are
    replicated per salt, which at most doubles the lookup. With no skewed buckets, this is a plain
    join.

    If ``partitions`` is set, the join runs in that many tasks, regardless of the lookup's size.
    """

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if partitions:
            left, right = (side.repartition(partitions, *on) for side in (left, right))
        return (
            join_null_safe(left, right, on, how)
            if null_safe
            else left.join(right, on, how)
        )

    bucket = F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS))
    salt_counts = _salt_counts_by_bucket(df, bucket)
    if not salt_counts:
        return join(df, lookup, list(keys))

    salt_count_map = F.create_map(
        *[F.lit(value) for entry in salt_counts.items() for value in entry]
    )
    num_salts = F.coalesce(
        F.try_element_at(salt_count_map, bucket.cast("int")), F.lit(1)
    )
    # Hashing the partition id spreads identical rows and, unlike a random salt, is stable on retry.
    salt = F.pmod(F.hash(*df.columns, F.spark_partition_id()), num_salts)
    salted = df.withColumn("_lane", F.when(num_salts > 1, salt).otherwise(0))
    replicated_lookup = lookup.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join(salted, replicated_lookup, [*keys, "_lane"]).drop("_lane")


def _salt_counts_by_bucket(df: DataFrame, bucket: Column) -> dict[int, int]:
    sizes = dict(df.groupBy(bucket).count().collect())
    rows_per_salt = max(MIN_LANE_ROWS, sum(sizes.values()) // KEY_BUCKETS)
    return {
        bucket_id: size // rows_per_salt
        for bucket_id, size in sizes.items()
        if size >= 2 * rows_per_salt
    }
