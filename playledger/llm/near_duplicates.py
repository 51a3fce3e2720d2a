"""Near-duplicate clustering and deduplication by weighted Jaccard similarity of word shingles.

1. Compute a BagMinHash signature per text and split it into LSH bands. Texts with identical shingle
   bags collapse into one node.
2. Treat nodes that share a band as candidates. Verify each against the best-connected node in its
   buckets (the pivot), which resolves even a very large cluster with one comparison per member.
3. Resolve buckets that still span several clusters exactly. Only pairs that pass the filters in
   ``overlap_bounds`` are compared, so no bucket needs a size cap or an all-pairs comparison.

Every edge is verified against the exact multiset overlap of the two full texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.llm import corpus
from playledger.llm.bag_minhash import compute_band_hashes, compute_signatures
from playledger.llm.batches import run_starts, slice_batches
from playledger.llm.components import connected_components
from playledger.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA
from playledger.llm.joins import broadcast_if_small, skew_join_aggregate
from playledger.llm.overlap_bounds import find_candidate_pairs
from playledger.llm.shingles import build_shingle_bags, weighted_jaccard
from playledger.sources.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings. The defaults miss about 1 in 20,000 pairs at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``is_duplicate`` for every input row.

    A cluster is a connected component of texts whose weighted Jaccard similarity meets the threshold.
    Its ``class_id`` is its minimum ``doc_id``, and rows whose id differs (null-safe) are duplicates.
    Texts shorter than a shingle match only texts with the same words. Null, empty and blank texts
    form one cluster.
    """
    assignments = _assign_clusters(docs, config)
    class_ids = assignments.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    is_duplicate = ~F.col("doc_id").eqNullSafe(F.col("class_id"))
    return skew_join_aggregate(assignments, class_ids, "root").select(
        "doc_id", "class_id", is_duplicate.alias("is_duplicate")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one full row per cluster: the one with the smallest id, nulls last."""
    assignments = _assign_clusters(docs, config)
    min_key = F.min(F.struct(F.col("doc_id").isNull(), *DOC_KEY)).alias("first")
    clusters = (
        assignments.groupBy("root")
        .agg(min_key, F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    clusters = materialize(clusters, "duplicate-groups")
    singletons = corpus.exclude_by_keys(
        docs, assignments.join(clusters, "root", "left_semi")
    )
    representatives = corpus.select_keyed_rows(
        corpus.filter_by_keys(docs, clusters.select("first.*"))
    )
    return singletons.union(representatives.dropDuplicates(DOC_KEY).select("row.*"))


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the document key, ``doc_id`` and cluster ``root`` for every row."""
    sketches = materialize(_compute_sketches(docs, config), "sketches")
    nodes = sketches.groupBy("bag").agg(
        F.min(F.struct(*DOC_KEY, "bands")).alias("first")
    )
    nodes = nodes.select(
        "bag", "first.*", F.monotonically_increasing_id().alias("node")
    )
    nodes = materialize(nodes, "distinct-bags")
    members = materialize(_find_shared_buckets(nodes), "buckets")

    candidates = nodes.join(members.select("node").distinct(), "node").select(
        "node", *DOC_KEY
    )
    texts = corpus.select_keyed_texts(docs).join(
        broadcast_if_small(candidates), DOC_KEY
    )
    texts = materialize(texts.select("node", "text").distinct(), "candidate-texts")

    roots = connected_components(
        _verify_pairs(_build_pivot_pairs(members), texts, config)
    )
    unresolved = texts.join(
        broadcast_if_small(_find_unresolved_nodes(members, roots)), "node"
    )
    pairs = find_candidate_pairs(unresolved, config.threshold, config.shingle_words)
    roots = connected_components(_verify_pairs(pairs, texts, config).union(roots))

    bag_roots = _with_roots(nodes.select("bag", "node"), roots)
    assignments = sketches.join(bag_roots, "bag").select(
        *DOC_KEY, corpus.doc_id(), "root"
    )
    return materialize(assignments, "classes")


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's key, shingle bag digest (``bag``) and LSH band hashes (``bands``)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            bags = build_shingle_bags(batch["text"], config.shingle_words)
            signatures = compute_signatures(bags, config.bands * config.band_rows)
            bands = compute_band_hashes(signatures, config.bands)
            bag_entries = np.column_stack([bags.shingle, bags.weight.astype(np.uint64)])
            bounds = pairwise([*run_starts(bags.row), len(bag_entries)])
            digests = [
                xxhash.xxh3_128_digest(bag_entries[start:end]) for start, end in bounds
            ]
            keys = batch.select(DOC_KEY).append_column("bag", pa.array(digests))
            yield keys.append_column("bands", pa.array(list(bands)))

    schema = f"{DOC_KEY_SCHEMA}, bag binary, bands array<long>"
    return corpus.select_keyed_texts(docs).mapInArrow(sketch_batches, schema)


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, with each node's total collisions as ``company``."""
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").count().filter("count > 1")
    collisions = F.sum(F.col("count") - 1).over(Window.partitionBy("node"))
    return (
        skew_join_aggregate(members, shared, "bucket")
        .withColumn("company", collisions)
        .drop("count")
    )


def _build_pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each node with its pivot: the member of its buckets with the most collisions."""
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("company", "node")).alias("pivot")
    )
    pairs = (
        skew_join_aggregate(members, pivots, "bucket")
        .groupBy("node")
        .agg(F.max("pivot")["node"])
    )
    return pairs.toDF("a", "b").filter("a != b")


def _find_unresolved_nodes(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return nodes in multi-cluster buckets, with their ``root`` and count per root (``bulk``)."""
    member_roots = _with_roots(members.select("bucket", "node"), roots)
    buckets = member_roots.groupBy("bucket").agg(
        (F.min("root") != F.max("root")).alias("mixed")
    )
    nodes = (
        skew_join_aggregate(member_roots, buckets.filter("mixed"), "bucket")
        .select("node", "root")
        .distinct()
    )
    return skew_join_aggregate(
        nodes, nodes.groupBy("root").agg(F.count("*").alias("bulk")), "root"
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the node pairs (``a``, ``b``) whose exact similarity meets the threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text_a", "text_b"):
            bags_a = build_shingle_bags(batch["text_a"], config.shingle_words)
            bags_b = build_shingle_bags(batch["text_b"], config.shingle_words)
            is_similar = weighted_jaccard(bags_a, bags_b) >= config.threshold
            yield batch.select(["a", "b"]).filter(is_similar)

    text_pairs = pairs.join(texts.toDF("a", "text_a"), "a").join(
        texts.toDF("b", "text_b"), "b"
    )
    return materialize(text_pairs.mapInArrow(verify_batches, "a long, b long"), "links")


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
