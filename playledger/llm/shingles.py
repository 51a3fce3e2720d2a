"""Vectorized conversion of a batch of texts into bags (multisets) of word shingles."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from playledger.llm.batches import concat_ranges, splitmix64, split_words

# The row index within the batch and the shingle hash are packed into one integer sort key.
_HASH_BITS = 48


class ShingleBags(NamedTuple):
    """Sparse shingle counts, sorted by row and shingle.

    ``weight[i]`` is the number of times ``shingle[i]`` occurs in the text at index ``row[i]``.
    """

    row: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.bincount(self.row, self.weight).astype(np.int64)

    def entries(self) -> np.ndarray:
        return self.row.astype(np.uint64) << _HASH_BITS | self.shingle


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> ShingleBags:
    """Count the shingles of ``shingle_size`` consecutive words in each text.

    A shorter text, even an empty one, produces a single shingle. Words are split on whitespace,
    ignoring case and surrounding punctuation.
    """
    words = split_words(texts)
    lowered = pc.utf8_lower(words.distinct)
    trimmed = pc.utf8_trim(lowered, string.punctuation)
    normalized = pc.if_else(pc.equal(trimmed, ""), lowered, trimmed).cast(pa.binary())
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, normalized.to_numpy(False)), np.uint64
    )

    word_counts = np.bincount(words.row, minlength=len(texts))
    padded_hashes = np.zeros(len(words.row) + shingle_size * len(texts), np.uint64)
    padded_hashes[np.arange(len(words.row)) + shingle_size * words.row] = word_hashes[
        words.index
    ]
    shingle_counts = np.maximum(word_counts - shingle_size + 1, 1)
    row_idx = np.repeat(np.arange(len(texts), dtype=np.uint64), shingle_counts)
    starts = np.repeat(
        np.cumsum(word_counts + shingle_size) - word_counts - shingle_size,
        shingle_counts,
    ) + concat_ranges(shingle_counts)
    shingle_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_size):
        shingle_hashes = splitmix64(shingle_hashes ^ padded_hashes[starts + offset])

    packed_keys = row_idx << _HASH_BITS | shingle_hashes >> (64 - _HASH_BITS)
    packed_keys, weights = np.unique(packed_keys, return_counts=True)
    return ShingleBags(
        (packed_keys >> _HASH_BITS).astype(np.int64),
        packed_keys & (2**_HASH_BITS - 1),
        weights,
    )


def weighted_jaccard(left: ShingleBags, right: ShingleBags) -> np.ndarray:
    """Compute the row-wise weighted Jaccard similarity (multiset intersection over union)."""
    left_keys = left.entries()
    right_keys = right.entries()
    match_idx = np.searchsorted(right_keys, left_keys).clip(max=len(right_keys) - 1)
    shared_weights = np.minimum(left.weight, right.weight[match_idx]) * (
        right_keys[match_idx] == left_keys
    )
    intersection = np.bincount(left.row, shared_weights)
    return intersection / (left.sizes() + right.sizes() - intersection)
