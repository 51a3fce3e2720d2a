import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from playledger.llm.bag_minhash import compute_signatures
from playledger.llm.batches import splitmix64
from playledger.llm.components import connected_components
from playledger.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from playledger.llm.overlap_bounds import find_candidate_pairs
from playledger.llm.shingles import ShingleBags, build_shingle_bags, weighted_jaccard
from tests.builders import row_multiset, make_df
from tests.llm.samples import make_documents, make_text, row, replace_words


def plain_bag(text):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def plain_similarity(first, second):
    return (first & second).total() / (first | second).total()


def reference_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def make_bags(*weights):
    rows, shingles = np.nonzero(weights)
    return ShingleBags(
        rows, splitmix64(shingles.astype(np.uint64)), np.array(weights)[rows, shingles]
    )


@pytest.mark.parametrize(
    "first, second",
    [
        ([1], [3]),
        ([5, 0, 1000], [7, 2, 600]),
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        (list(range(50)), list(range(50, 0, -1))),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(first, second):
    similarity = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    num_hashes = 4096
    first_signature, second_signature = compute_signatures(
        make_bags(first, second), num_hashes
    )
    std_error = np.sqrt(similarity * (1 - similarity) / num_hashes)
    assert (first_signature == second_signature).mean() == pytest.approx(
        similarity, abs=3.5 * std_error
    )


def test_signature_is_independent_of_other_bags_in_batch():
    batch_signatures = compute_signatures(
        make_bags([1, 0, 0], [3, 9, 1], [900, 0, 4]), 125
    )
    assert np.array_equal(
        batch_signatures[1], compute_signatures(make_bags([3, 9, 1]), 125)[0]
    )


def test_weighted_jaccard_counts_repeated_shingles():
    left_texts = ["a b c d e " * 9, make_text(1), "one two", "", "x"]
    right_texts = [
        "a b c d e " * 3,
        replace_words(make_text(1), 7, 50),
        "One  two",
        "",
        "",
    ]
    actual = weighted_jaccard(
        *(build_shingle_bags(pa.array(texts), 5) for texts in (left_texts, right_texts))
    )
    expected = map(
        plain_similarity, map(plain_bag, left_texts), map(plain_bag, right_texts)
    )
    assert actual.tolist() == list(expected)


def test_connected_components_on_shuffled_chain_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *(rng.choices(range(60, 200), k=2) for _ in range(90)),
        (7, 7),
    ]
    roots_df = connected_components(
        make_df(spark, "a long, b long", list(map(tuple, edges)))
    )
    expected = enumerate(reference_components(200, edges))
    assert row_multiset(roots_df) == {
        (node, root): 1 for node, root in expected if node != root
    }


def test_clusters_match_all_pairs_comparison(spark):
    rng = random.Random(2)
    base = make_text(0, 150)
    passage = make_text(1, 70)
    texts = [make_text(seed) for seed in range(10, 40)] + [base] * 30
    texts += [
        replace_words(base, *rng.sample(range(150), n % 7), mark=f"m{n}")
        for n in range(70)
    ]
    texts += [
        replace_words(make_text(2, 150), *range(0, 14 * steps, 7))
        for steps in range(10)
    ]
    texts += [f"{passage} {make_text(100 + n // 2, 10 + n)}" for n in range(40)]
    texts += ["ha " * count for count in (5, 50, 59, 100)] + [
        "one",
        "ONE",
        "two",
        "",
        " ",
        None,
    ]
    rng.shuffle(texts)
    bags = list(map(plain_bag, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [(a, b) for a, b in pairs if plain_similarity(bags[a], bags[b]) >= 0.8]
    expected = enumerate(reference_components(len(texts), edges))
    clusters_df = cluster_near_duplicates(make_documents(spark, texts))
    assert row_multiset(clusters_df) == {
        (doc_id, root, doc_id != root): 1 for doc_id, root in expected
    }


def test_candidate_pairs_are_pruned_for_templated_texts_just_below_threshold(spark):
    rng = random.Random(3)
    template = make_text(0, 200)
    texts = [
        replace_words(template, *rng.sample(range(200), 4), mark=f"m{n}-")
        for n in range(200)
    ]
    bags = list(map(plain_bag, texts))
    pairs = list(combinations(range(len(texts)), 2))
    similar_pairs = {
        (a, b) for a, b in pairs if plain_similarity(bags[a], bags[b]) >= 0.8
    }
    nodes = [(n, n, 1, text) for n, text in enumerate(texts)]
    nodes = make_df(spark, "node long, root long, bulk long, text string", nodes)
    candidate_pairs = set(row_multiset(find_candidate_pairs(nodes, 0.8, 5)))
    assert set() < similar_pairs <= candidate_pairs
    assert len(candidate_pairs) < len(pairs) / 20


def test_deduplication_keeps_exactly_one_row_per_cluster(spark):
    text, other_text = make_text(1, 200), make_text(2)
    expected = [
        row(3, replace_words(text, 9)),
        row(3, other_text),
        row(None, make_text(3)),
        row(8, None),
    ]
    duplicates = [
        row(5, text),
        row(None, text),
        row(3, other_text),
        row(None, make_text(3)),
        row(9, ""),
    ]
    assert row_multiset(
        drop_near_duplicates(make_documents(spark, duplicates + expected))
    ) == Counter(expected)
