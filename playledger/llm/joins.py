"""Join helpers that limit broadcast size and handle skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.sources.scratch import materialize

BROADCAST_ROWS = 1_000_000
# A hash's low bits select a Bloom filter word, and its bits at these shifts select four bits in that word.
FILTER_WORDS = 1 << 20
FILTER_SHIFTS = (32, 38, 44, 50)

_ALL_PARTITIONS = 2**31 - 1


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame, adding a broadcast hint if it has at most ``BROADCAST_ROWS`` rows."""
    materialized = materialize(df, "join-side")
    return (
        F.broadcast(materialized)
        if materialized.count() <= BROADCAST_ROWS
        else materialized
    )


def join_on_hash(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join ``df`` on a 64-bit hash key to a narrow ``lookup`` that few of its rows match.

    A lookup of up to ``BROADCAST_ROWS`` rows is broadcast. Otherwise, only the rows of ``df`` that
    pass ``bloom_prefilter`` are shuffled.
    """
    materialized = materialize(lookup, "join-side")
    if materialized.count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(materialized), key)
    return bloom_prefilter(df, materialized, key).join(materialized, key)


def bloom_prefilter(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the rows whose hash ``key`` is in ``lookup``, plus a few false positives.

    The Bloom filter is a broadcast table of at most ``FILTER_WORDS`` integer pairs, so ``df`` is
    not shuffled.
    """
    word_index = F.col(key).bitwiseAND(FILTER_WORDS - 1)
    bitmask = F.expr(
        " | ".join(f"(1L << int(({key} >> {shift}) & 63))" for shift in FILTER_SHIFTS)
    )
    bloom_filter = lookup.groupBy(word_index.alias("_place")).agg(
        F.bit_or(bitmask).alias("_marks")
    )
    might_contain = (F.col("_place") == word_index) & (
        F.col("_marks").bitwiseAND(bitmask) == bitmask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def skew_join_aggregate(
    df: DataFrame, aggregated: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate grouped by the join key, letting Spark split a hot key across tasks.

    Spark only optimizes a skewed join if both sides come directly from a shuffle, and it would not
    shuffle an aggregate that is already partitioned by the key. Coalescing to more partitions than
    exist merges nothing, but drops that partitioning from the plan.
    """
    return df.join(aggregated.coalesce(_ALL_PARTITIONS), key, how)
