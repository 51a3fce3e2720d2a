import math

import numpy as np
import pytest

from playledger.llm.collision_index import LshConfig, search_shard
from playledger.llm.neighbours import find_nearest_neighbours
from tests.builders import row_multiset, make_df

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def sample(distribution, count, dimensions=64):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((count, dimensions))
    if distribution == "sphere":
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    if distribution == "clusters":
        return 0.2 * vectors + vectors[rng.integers(0, 40, count)]
    if distribution == "off centre":
        return vectors + 3
    return vectors * rng.lognormal(0, 1, (count, 1))


def exact_nearest_neighbours(vectors, query_ids, k):
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]


@pytest.mark.parametrize(
    "shape", ["sphere", "clusters", "off centre", "varied lengths"]
)
@pytest.mark.parametrize("dimensions", [3, 64, 300])
def test_recall_against_brute_force(shape, dimensions):
    vectors = sample(shape, 6000, dimensions)
    ids = np.arange(6000)
    top_k = search_shard(ids[::100], vectors[::100], ids, vectors, 20, LshConfig())
    ground_truth = exact_nearest_neighbours(vectors, ids[::100], 20)
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(ground_truth, top_k.ids)
            ]
        )
        >= 0.95
    )


def test_most_vectors_are_pruned_before_verification():
    vectors = sample("sphere", 16_000)
    ids = np.arange(16_000)
    top_k = search_shard(ids[:50], vectors[:50], ids, vectors, 20, LshConfig())
    assert top_k.verified < 0.2 * 50 * len(ids)


def test_merges_results_across_shards_and_blocks(spark):
    vectors = sample("sphere", 900, 16).astype(np.float32).astype(float)
    vectors_df = make_df(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    partition_sizes = {"shard_components": 5000, "block_components": 300}
    rows = find_nearest_neighbours(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 10, **partition_sizes
    ).collect()
    results = np.array(sorted(rows)).reshape(45, 10, 4)
    query_ids, ranks, ids = (results[..., column].astype(int) for column in range(3))
    assert (ranks == np.arange(1, 11)).all() and (np.diff(results[..., 3]) <= 0).all()
    assert results[..., 3] == pytest.approx(
        (vectors[query_ids] * vectors[ids]).sum(axis=2), abs=1e-14
    )
    ground_truth = exact_nearest_neighbours(vectors, query_ids[:, 0], 10)
    assert (
        np.mean(
            [np.isin(expected, actual) for expected, actual in zip(ground_truth, ids)]
        )
        >= 0.95
    )


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id():
    vectors = np.tile(sample("sphere", 2), (2500, 1))
    ids = np.arange(5000)
    top_k = search_shard(
        ids[2:4], vectors[2:4], ids[::-1], vectors[::-1], 3, LshConfig()
    )
    assert top_k.ids.tolist() == [[0, 4, 6], [1, 5, 7]]


def test_ignores_invalid_vectors(spark):
    rows = [
        (0, [1, 0]),
        (1, [2, 0]),
        (2, [2, 5]),
        (2, [2, 5]),
        (3, [-4, 1]),
        (4, [1, 1, 1]),
    ]
    rows += [(5, None), (6, []), (7, [0, 0]), (8, [1, None]), (9, [math.nan, 1])]
    rows += [(10, [math.inf, 1]), (None, [9, 9])]
    vectors_df = make_df(spark, VECTOR_SCHEMA, rows).selectExpr(
        "*", "'clash' AS score", "1 AS shard"
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id = 0 OR vec_id > 3"), vectors_df, 20
    )
    assert row_multiset(neighbours_df) == {
        (0, 1, 1, 2.0): 1,
        (0, 2, 2, 2.0): 1,
        (0, 3, 3, -4.0): 1,
    }
    assert (
        row_multiset(find_nearest_neighbours(vectors_df, vectors_df.limit(0), 20)) == {}
    )
    assert (
        row_multiset(find_nearest_neighbours(vectors_df.limit(0), vectors_df, 20)) == {}
    )
