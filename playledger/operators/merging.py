"""Merge the duplicate user rows that repeated registrations create in each daily snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.activity import validate_bitmaps
from playledger.operators.screening import filter_accepted, filter_rejected
from playledger.schemas import USER_KEYS, USER_ACTIVITY, USER_REGISTRY

DEDUP_KEYS = ["dtstatdate", *USER_KEYS]
DAYS_PER_WORD = 62


def merge_registry(registry: DataFrame) -> DataFrame:
    """Deduplicate by day and user, keeping the earliest ``reg_date`` and counting ``source_rows``.

    Rows with a null uid cannot be attributed to a user and pass through unchanged.
    """
    merged = (
        registry.filter(F.col("uid").isNotNull())
        .groupBy(DEDUP_KEYS)
        .agg(F.min("reg_date").alias("reg_date"), F.count("*").alias("source_rows"))
    )
    return _union_with_merged(
        registry.filter(F.col("uid").isNull()).select(USER_REGISTRY.names), merged
    )


def merge_activity(activity: DataFrame) -> DataFrame:
    """Deduplicate by day and user, merging bitmaps with bitwise OR and counting ``source_rows``.

    Rows with a null uid or an invalid bitmap pass through unchanged. Valid bitmaps all end on their
    snapshot day, so they are right-aligned, split into integer words and combined with ``bit_or``,
    whose aggregation state does not grow with a user's row count.
    """
    num_words = F.ceil(F.octet_length("bitmap") / DAYS_PER_WORD).cast("int")
    padded = F.lpad("bitmap", num_words * DAYS_PER_WORD, F.lit("0"))
    reversed_words = F.reverse(
        F.regexp_extract_all(padded, F.lit(f".{{{DAYS_PER_WORD}}}"), 0)
    )
    merged_word = F.lpad(
        F.bin(F.bit_or(F.conv("bits", 2, 10).cast("long"))), DAYS_PER_WORD, "0"
    )
    ordered_words = F.sort_array(F.collect_list(F.struct("word", "bits")), asc=False)[
        "bits"
    ]
    merged = (
        filter_accepted(validate_bitmaps(activity))
        .select(*DEDUP_KEYS, F.posexplode(reversed_words).alias("word", "bits"))
        .groupBy(*DEDUP_KEYS, "word")
        .agg(merged_word.alias("bits"), F.count("*").alias("source_rows"))
        .groupBy(DEDUP_KEYS)
        .agg(
            F.ltrim(F.array_join(ordered_words, ""), F.lit("0")).alias("bitmap"),
            F.max("source_rows").alias("source_rows"),
        )
        .withColumn("reg_date", F.date_sub("dtstatdate", F.octet_length("bitmap") - 1))
    )
    return _union_with_merged(
        filter_rejected(validate_bitmaps(activity)).select(USER_ACTIVITY.names), merged
    )


def _union_with_merged(unmerged: DataFrame, merged: DataFrame) -> DataFrame:
    return unmerged.withColumn("source_rows", F.lit(1).cast("long")).unionByName(merged)
