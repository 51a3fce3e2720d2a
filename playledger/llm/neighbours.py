"""Approximate nearest neighbours by inner product.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size regardless of
the data distribution. Each task indexes one shard and searches it for one block of queries by
collision counting. The per-shard results are then merged for each query.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.llm.collision_index import LshConfig, search_shard

SHARD_COMPONENTS = 1 << 20
BLOCK_COMPONENTS = 1 << 17


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    lsh_config: LshConfig = LshConfig(),
    shard_components: int = SHARD_COMPONENTS,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's approximate top ``k``.

    Both inputs have ``vec_id`` and ``embedding``. The score is the exact inner product in double
    precision, and ties go to the smaller id. A query's candidates are all vectors with the same
    dimension and a different id. If there are at most ``k``, all of them are returned.

    Rows with a null id are ignored, as are vectors that are null, all zero, or contain a null or
    non-finite component. Duplicate ids are deduplicated, keeping the highest score.
    """
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    num_blocks = _parts(queries, block_components)
    num_shards = _parts(vectors, shard_components)

    def search_block(block: pa.Table, shard: pa.Table) -> pa.Table:
        query_ids = np.zeros(0, np.int64)
        vec_ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        if block.num_rows and shard.num_rows:
            top_k = search_shard(
                *_to_numpy_arrays(block), *_to_numpy_arrays(shard), k, lsh_config
            )
            query_idx, result_idx = np.nonzero(top_k.scores > -np.inf)
            query_ids = block["vec_id"].to_numpy()[query_idx]
            vec_ids = top_k.ids[query_idx, result_idx]
            scores = top_k.scores[query_idx, result_idx]
        return pa.table({"query_id": query_ids, "vec_id": vec_ids, "score": scores})

    group_keys = ["dimensions", "block", "shard"]
    matches = (
        _partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .groupBy(group_keys)
        .cogroup(
            _partition_and_replicate(
                vectors, "shard", num_shards, "block", num_blocks
            ).groupBy(group_keys)
        )
        .applyInArrow(search_block, "query_id long, vec_id long, score double")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        matches.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists(vector, lambda value: value != 0)
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.select(
        F.col("vec_id").cast("long"), vector, F.size(vector).alias("dimensions")
    )


def _parts(df: DataFrame, components_per_partition: int) -> int:
    return math.ceil(
        (df.agg(F.sum("dimensions")).first()[0] or 1) / components_per_partition
    )


def _partition_and_replicate(
    df: DataFrame, part_col: str, num_parts: int, replica_col: str, num_replicas: int
) -> DataFrame:
    """Hash each distinct row to a ``part_col`` value and replicate it for each ``replica_col`` value."""
    return df.distinct().select(
        "*",
        F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_parts))
        .cast("int")
        .alias(part_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
    )


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = (
        table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    )
    return table["vec_id"].to_numpy(), components.reshape(table.num_rows, -1)
