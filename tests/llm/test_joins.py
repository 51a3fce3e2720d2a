from pyspark.sql import functions as F

from playledger.llm import joins
from tests.builders import row_multiset, get_physical_plan, session_settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def test_skew_join_aggregate_splits_hot_key(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(60_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("value")
    )
    with session_settings(spark, NO_BROADCAST_CONF | SMALL_PARTITION_CONF):
        joined_df = joins.skew_join_aggregate(df, df.groupBy("key").count(), "key")
        assert sum(row["count"] == 20_000 for row in joined_df.collect()) == 20_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_broadcasts_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    with session_settings(spark, NO_BROADCAST_CONF):
        for count, expect_broadcast in ((10, True), (11, False)):
            joined_df = spark.range(99).join(
                joins.broadcast_if_small(spark.range(count)), "id"
            )
            assert (
                "BroadcastHashJoin" in get_physical_plan(joined_df)
            ) == expect_broadcast


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark, monkeypatch):
    """Four hashes per filter word gives the same load as four million in a full-size filter."""
    monkeypatch.setattr(joins, "FILTER_WORDS", 256)
    df = spark.range(50_000).select("id", F.xxhash64("id").alias("seed"))
    filtered_df = joins.bloom_prefilter(
        df, df.filter("id < 1024").select("seed"), "seed"
    )
    ids = sorted(row.id for row in filtered_df.collect())
    assert ids[:1024] == list(range(1024)) and len(ids) < 1024 + 500


def test_large_lookup_uses_broadcast_prefilter_and_sort_merge_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    df = spark.range(1000).select("id", F.xxhash64("id").alias("seed"))
    lookup_df = (
        spark.range(40).select(F.xxhash64(F.col("id") % 20), "id").toDF("seed", "item")
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        joined_df = joins.join_on_hash(df, lookup_df, "seed")
        assert "BroadcastHashJoin" in get_physical_plan(
            joined_df
        ) and "SortMergeJoin" in get_physical_plan(joined_df)
        assert row_multiset(joined_df, "id", "item") == {
            (item % 20, item): 1 for item in range(40)
        }
