"""Candidate generation for a set similarity join, without an all-pairs comparison.

Two upper bounds on the overlap of two texts prune pairs, and neither causes false negatives:

- Prefix filter: with shingles ordered from rare to common, the overlap is at most the number either
  text has remaining (``left``) at their first shared shingle. Only a text's rarest shingles
  therefore need to be joined.
- Bitmap filter: a shingle found in only one of the texts flips one bit of a ``parity`` bitmap. This
  separates templated texts, which share their rarest shingles but differ in many other places.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playledger.llm.batches import concat_ranges, splitmix64, slice_batches
from playledger.llm.joins import skew_join_aggregate
from playledger.llm.shingles import build_shingle_bags
from playledger.sources.scratch import materialize

PARITY_BITMAP_WORDS = 8

_ROUNDING_TOLERANCE = 1e-6


def find_candidate_pairs(
    texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return cross-cluster node pairs (``a``, ``b``) whose similarity may meet the threshold.

    ``texts`` has each ``node`` with its ``text``, and the ``root`` and ``bulk`` (size) of its cluster.
    Members of a shingle's largest cluster are never joined with each other.
    """

    def meets_threshold(overlap: Column, total_size: Column) -> Column:
        return overlap + _ROUNDING_TOLERANCE >= threshold / (1 + threshold) * total_size

    ranked = _rank_shared_shingles(_numbered_shingles(texts, shingle_words))
    prefixes = ranked.filter(
        F.col("left") + _ROUNDING_TOLERANCE >= threshold * F.col("size")
    )
    prefixes = materialize(prefixes, "rare-shingles")
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.max(F.struct("bulk", "root"))["root"].alias("largest"),
        F.min("size").alias("shortest"),
    )
    candidates = skew_join_aggregate(prefixes, shingle_stats, "shingle").filter(
        meets_threshold(F.col("left"), F.col("size") + F.col("shortest"))
    )
    candidates = materialize(candidates, "hopeful-shingles")

    hamming_distance = sum(
        F.bit_count(F.col("a.parity")[word_idx].bitwiseXOR(F.col("b.parity")[word_idx]))
        for word_idx in range(PARITY_BITMAP_WORDS)
    )
    max_overlap = F.least(
        "a.left",
        "b.left",
        (F.col("a.shared") + F.col("b.shared") - hamming_distance) / 2,
    )
    return (
        candidates.filter("root != largest")
        .alias("a")
        .join(candidates.alias("b"), "shingle")
        .filter(F.col("a.root") != F.col("b.root"))
        .filter(meets_threshold(max_overlap, F.col("a.size") + F.col("b.size")))
        .select(
            F.least("a.node", "b.node").alias("a"),
            F.greatest("a.node", "b.node").alias("b"),
        )
        .distinct()
    )


def _numbered_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per shingle occurrence. Repeats are numbered to turn multisets into sets."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            bags = build_shingle_bags(batch["text"], shingle_words)
            row_idx = np.repeat(bags.row, bags.weight)
            occurrence_hashes = splitmix64(concat_ranges(bags.weight).astype(np.uint64))
            shingles = (np.repeat(bags.shingle, bags.weight) ^ occurrence_hashes).view(
                np.int64
            )
            nodes = batch.select(["node", "root", "bulk"])
            nodes = nodes.append_column("size", pa.array(bags.sizes()))
            yield nodes.take(row_idx).append_column("shingle", pa.array(shingles))

    return texts.mapInArrow(
        explode_shingles, "node long, root long, bulk long, size long, shingle long"
    )


def _rank_shared_shingles(shingles: DataFrame) -> DataFrame:
    """Rank each text's cross-cluster shingles by frequency, and count them as ``shared``."""
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), (F.min("root") != F.max("root")).alias("mixed")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    node_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return skew_join_aggregate(
        shingles, shingle_stats.filter("mixed"), "shingle"
    ).select(
        *shingles.columns,
        F.row_number().over(frequency_window).alias("left"),
        F.count("*").over(node_window).alias("shared"),
        _parity_bitmap(node_window).alias("parity"),
    )


def _parity_bitmap(window: WindowSpec) -> Column:
    word_idx = F.pmod(F.expr("shingle >> 6"), PARITY_BITMAP_WORDS)
    bit_mask = F.expr("1L << int(shingle & 63)")
    word_masks = [
        F.when(word_idx == i, bit_mask).otherwise(0) for i in range(PARITY_BITMAP_WORDS)
    ]
    return F.array(*(F.bit_xor(mask).over(window) for mask in word_masks))
