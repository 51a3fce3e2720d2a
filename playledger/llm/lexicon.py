"""The n-gram model's vocabulary: frequent words verbatim, and word shapes for all other words.

A shape keeps a word's symbols and collapses runs of letters and digits, so ``Offer42!!`` becomes
``Aa0!!``. It replaces a rare word in n-grams only. The word itself is counted and scored under a key,
a hash of its spelling, and the number of keys is unbounded.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.batches import (
    TokenizedWords,
    concat_ranges,
    run_starts,
    slice_batches,
    split_words,
)

TOKEN_BITS = 16
START, END, UNKNOWN, FIRST_TOKEN = 1, 2, 3, 4
MAX_TOKENS = 2 ** (TOKEN_BITS - 1) - FIRST_TOKEN
MIN_WORD_COUNT = 5
LONGEST_RUN = 3

# Token IDs never set their top bit, so keys cannot collide with n-grams. Bit 62 sorts keys after all bigrams.
_KEY_FLAG_BITS = 1 << TOKEN_BITS - 1 | 1 << 62
_SHAPE_RULES = [
    (r"[\p{Ll}\p{Lm}\p{Lo}\p{M}]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\p{N}+", "0"),
]


def count_words(texts: DataFrame) -> DataFrame:
    """Return each distinct ``word`` in the ``text`` column with its ``shape`` and ``count``."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = split_words(batch["text"])
            columns = [
                words.distinct,
                _word_shapes(words.distinct),
                np.bincount(words.index),
            ]
            yield pa.record_batch(columns, ["word", "shape", "count"])

    partial_counts = texts.select("text").mapInArrow(
        count_per_batch, "word string, shape string, count long"
    )
    return partial_counts.groupBy("word", "shape").agg(F.sum("count").alias("count"))


def learn_lexicon(
    word_counts: DataFrame, min_word_count: int = MIN_WORD_COUNT
) -> list[str]:
    """Return up to ``MAX_TOKENS`` of the most frequent words and rare-word shapes."""
    token = F.when(F.col("count") >= min_word_count, F.col("word")).otherwise(
        F.col("shape")
    )
    token_counts = word_counts.groupBy(token.alias("token")).agg(
        F.sum("count").alias("count")
    )
    return [
        row.token
        for row in token_counts.orderBy(F.desc("count"), "token").take(MAX_TOKENS)
    ]


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word to a positive key that can share a table with packed n-grams."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words)
    )
    return (hashes >> 1).astype(np.int64) | _KEY_FLAG_BITS


class TokenizedTexts(NamedTuple):
    """The token ID of every word in a batch of texts. ``rare`` flags the words scored by hash key."""

    n_texts: int
    words: TokenizedWords
    tokens: np.ndarray
    rare: np.ndarray

    def grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and n-gram for every word and end-of-text token, in text order.

        Each n-gram is packed into one integer, with its last token in the lowest bits.
        """
        rows, token_ids = self.words.row, self.tokens
        lengths = np.bincount(rows, minlength=self.n_texts)
        padded_ids = np.full(len(token_ids) + order * self.n_texts, START)
        padded_ids[np.arange(len(token_ids)) + order * rows + order - 1] = token_ids
        padded_ids[np.cumsum(lengths + order) - 1] = END
        ngram_ends = np.flatnonzero(padded_ids != START)
        ngrams = sum(
            padded_ids[ngram_ends - lag] << (TOKEN_BITS * lag) for lag in range(order)
        )
        return np.repeat(np.arange(self.n_texts), lengths + 1), ngrams

    def rare_words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash key of every rare word, in text order."""
        distinct, inverse = np.unique(self.words.index[self.rare], return_inverse=True)
        return (
            self.words.row[self.rare],
            hash_words(self.words.distinct.take(distinct))[inverse],
        )


class Lexicon:
    """Maps words to token IDs."""

    def __init__(self, tokens: list[str]):
        self._tokens = pa.array(tokens, pa.string())

    def read(self, texts: pa.Array) -> TokenizedTexts:
        words = split_words(texts)
        token_ids, is_rare = (
            values[words.index] for values in self.classify(words.distinct)
        )
        # N-grams cannot detect long runs of one word, so map repeats beyond LONGEST_RUN to UNKNOWN.
        run_offsets = run_starts(words.row << 32 | words.index)
        is_excess_repeat = (
            concat_ranges(np.diff(run_offsets, append=len(token_ids))) >= LONGEST_RUN
        )
        token_ids[is_excess_repeat] = UNKNOWN
        return TokenizedTexts(len(texts), words, token_ids, is_rare & ~is_excess_repeat)

    def classify(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's token ID and whether it is rare, meaning it falls back to a shared token."""
        token_ids = self._look_up(words)
        is_rare = token_ids == UNKNOWN
        token_ids[is_rare] = self._look_up(_word_shapes(words.filter(is_rare)))
        return token_ids, is_rare

    def _look_up(self, tokens: pa.Array) -> np.ndarray:
        indices = pc.index_in(tokens, self._tokens).fill_null(UNKNOWN - FIRST_TOKEN)
        return indices.to_numpy() + FIRST_TOKEN


def _word_shapes(words: pa.Array) -> pa.Array:
    """Return each word's shape, prefixed with a space so that it cannot collide with a word."""
    for pattern, replacement in _SHAPE_RULES:
        words = pc.replace_substring_regex(words, pattern, replacement)
    return pc.binary_join_element_wise("", words, " ")
