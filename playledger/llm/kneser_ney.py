"""Train an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

The model is a table of additive weights. Interpolation gives ``p(w | h) = own(h w) + backoff(h) *
p(w | shorter h)``. In log space, that is the lower-order value, plus ``log backoff(h)`` if ``h`` was
seen, plus a gain if ``h w`` was seen. The log probability of a text is therefore a sum over its
n-grams of every order, and each n-gram can be looked up independently, in any shard.

An out-of-vocabulary word has probability ``p(shape | h) * p(word | shape)``. The second factor is
discounted and interpolated in the same way, so it is a weight on the shape, plus a gain if the word
was seen.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.llm.batches import cache_per_worker, slice_batches
from playledger.llm.lexicon import (
    MIN_WORD_COUNT,
    TOKEN_BITS,
    UNKNOWN,
    Lexicon,
    count_words,
    learn_lexicon,
    hash_words,
)
from playledger.sources.scratch import (
    Store,
    materialize_in_turn,
    releasing_shuffles,
    workspace,
)

ORDER = 3
# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Above this many n-grams of one order, weights are computed in several passes with separate shuffles.
PASS_GRAMS, MAX_PASSES = 1_000_000, 3


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model, stored as additive log weights.

    ``weights`` has ``gram`` and ``weight`` columns; rows with the same ``gram`` must be summed. A
    ``gram`` is a packed n-gram or the hash key of a rare word. Every token also adds ``base``, the log
    probability of an unseen token. ``counts`` holds the ``count`` of each highest-order ``gram``.
    """

    order: int
    tokens: list[str]
    base: float
    weights: DataFrame
    counts: DataFrame


def train_language_model(
    texts: DataFrame,
    order: int = ORDER,
    min_word_count: int = MIN_WORD_COUNT,
    keep: Store = materialize_in_turn,
) -> LanguageModel:
    """Train on the full ``text`` column, which is scanned twice. Empty input gives a uniform model.

    ``keep`` materializes the model's tables. All other intermediate files are deleted before returning.
    """
    if not 2 <= order <= 64 // TOKEN_BITS:
        raise ValueError(f"the order must be from 2 to {64 // TOKEN_BITS}")
    with workspace(texts.sparkSession, "model-training") as store:
        word_counts = store(count_words(texts))
        with releasing_shuffles(texts.sparkSession):
            tokens = learn_lexicon(word_counts, min_word_count)
        uniform_prob = 1 / (len(tokens) + 2)

        highest_order_counts = _count_ngrams(texts, tokens, order).sortWithinPartitions(
            "gram"
        )
        counts = {order: keep(highest_order_counts)}
        for n in range(order - 1, 0, -1):
            # Lower orders use continuation counts: the number of distinct preceding tokens.
            counts[n] = store(
                counts[n + 1].groupBy(_ngram_suffix(n).alias("gram")).count()
            )

        weights, lower_order_probs, base = [], None, math.log(uniform_prob)
        for n in range(1, order + 1):
            level = _apply_discounts(counts[n])
            if lower_order_probs is None:
                level = level.withColumn("lower", F.lit(uniform_prob))
                base += math.log(level.agg(F.max("backoff")).first()[0] or 1)
            else:
                level = level.withColumn("suffix", _ngram_suffix(n - 1)).join(
                    lower_order_probs, "suffix"
                )
            level = level.withColumn("passed_on", F.col("backoff") * F.col("lower"))
            if n < order:
                probability = F.col("own") + F.col("passed_on")
                lower_order_probs = store(
                    level.select("gram", probability).toDF("suffix", "lower")
                )
            n_passes = min(MAX_PASSES, counts[n].count() // PASS_GRAMS + 1)
            pass_index = F.pmod(F.xxhash64("context"), F.lit(n_passes))
            weights += [
                _compute_ngram_weights(level.filter(pass_index == i))
                for i in range(n_passes)
            ]
        weights.append(_compute_rare_word_weights(word_counts, tokens, store))
        materialized_weights = keep(*weights)
    return LanguageModel(order, tokens, base, materialized_weights, counts[order])


def estimate_discounts(counts_of_counts: dict[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams seen 1 to 4 times."""
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return FALLBACK_DISCOUNTS
    scale = n[1] / (n[1] + 2 * n[2])
    estimates = tuple(
        count - (count + 1) * scale * n[count + 1] / n[count] for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _count_ngrams(texts: DataFrame, tokens: list[str], order: int) -> DataFrame:
    """Count n-grams, excluding those with the unknown token so the model never learns to predict it."""
    get_lexicon = cache_per_worker(texts.sparkSession, Lexicon, tokens)

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            _, ngrams = get_lexicon().read(batch["text"]).grams(order)
            is_known = (ngrams.view(np.uint16).reshape(len(ngrams), -1) != UNKNOWN).all(
                axis=1
            )
            yield pa.record_batch(
                [*np.unique(ngrams[is_known], return_counts=True)], ["gram", "count"]
            )

    partial_counts = texts.select("text").mapInArrow(
        count_per_batch, "gram long, count long"
    )
    return partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))


def _compute_ngram_weights(level: DataFrame) -> DataFrame:
    """Return the log gain of each n-gram and the log backoff weight of each context."""
    gain = F.struct("gram", F.log1p(F.col("own") / F.col("passed_on")).alias("weight"))
    backoff = F.struct(F.col("context").alias("gram"), F.log("backoff").alias("weight"))
    gain_and_backoff = F.when(
        F.col("leads") & (F.col("context") != 0), F.array(gain, backoff)
    )
    return level.select(F.inline(gain_and_backoff.otherwise(F.array(gain))))


def _compute_rare_word_weights(
    word_counts: DataFrame, tokens: list[str], store: Store
) -> DataFrame:
    """Return weights that sum to ``log p(word | token)`` for every out-of-vocabulary word.

    The probability mass discounted from a token's words is spread uniformly over all rare words and
    one unseen word. If the unknown token has no words, all of its mass is spread this way.
    """
    get_lexicon = cache_per_worker(word_counts.sparkSession, Lexicon, tokens)

    def encode_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids, is_rare = get_lexicon().classify(batch["word"])
            batch = batch.filter(is_rare)
            columns = [
                hash_words(batch["word"]),
                token_ids[is_rare].astype(np.int64),
                batch["count"],
            ]
            yield pa.record_batch(columns, ["gram", "token", "count"])

    counts = word_counts.select("word", "count").mapInArrow(
        encode_rare_words, "gram long, token long, count long"
    )
    counts = store(counts)
    discount = _discount_column(counts)
    uniform_prob = 1 / (counts.count() + 1)
    token_totals = counts.groupBy("token").agg(
        F.sum(discount).alias("taken"), F.sum("count").alias("total")
    )
    gain = F.log1p((F.col("count") - discount) / (F.col("taken") * uniform_prob))
    gains = counts.join(F.broadcast(token_totals), "token").select(
        "gram", gain.alias("weight")
    )
    backoffs = token_totals.select("token", F.log(F.col("taken") / F.col("total")))
    shared_tokens = (
        token_totals.select("token")
        .union(word_counts.sparkSession.range(UNKNOWN, UNKNOWN + 1))
        .distinct()
    )
    return gains.union(backoffs).union(
        shared_tokens.withColumn("weight", F.lit(math.log(uniform_prob)))
    )


def _discount_column(counts: DataFrame) -> Column:
    """Return the discount to subtract from each row's ``count``."""
    counts_of_counts = (
        counts.filter("count <= 4").groupBy(F.col("count").alias("times")).count()
    )
    discounts = F.array(
        *map(F.lit, estimate_discounts(dict(counts_of_counts.collect())))
    )
    return F.element_at(discounts, F.least(F.col("count"), F.lit(3)).cast("int"))


def _apply_discounts(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (``own``) and its context's ``backoff`` weight.

    ``leads`` flags one row per context. A context has at most one row per lexicon token, which bounds
    the size of each window partition.
    """
    discount = _discount_column(counts)
    context_window = Window.partitionBy("context")
    total = F.sum("count").over(context_window)
    return counts.withColumn("context", F.shiftright("gram", TOKEN_BITS)).select(
        "gram",
        "context",
        ((F.col("count") - discount) / total).alias("own"),
        (F.sum(discount).over(context_window) / total).alias("backoff"),
        (F.col("gram") == F.min("gram").over(context_window)).alias("leads"),
    )


def _ngram_suffix(n_tokens: int) -> Column:
    return F.col("gram").bitwiseAND((1 << TOKEN_BITS * n_tokens) - 1)
