"""Document perplexity, computed by joining n-grams with a sharded language model.

The model is sharded by a hash of an n-gram's last two tokens, so one lookup finds an n-gram and all
its suffixes. Document n-grams are shuffled to the shards as packed payloads, and each task returns
one partial sum per document. Rare-word keys are sharded, filtered and shuffled with the n-grams. To
handle skew, a hot shard's payloads are salted into stripes, each with its own replica of the shard,
so even the most frequent bigram is spread over more tasks as the corpus grows.

The payloads and partial sums together are larger than the corpus. Documents are therefore scored in
a few passes, each against the whole model, so only one pass's shuffle files are on disk at a time.

Three fixed-size arrays are broadcast, 11 MB in total. Two hold the hottest join keys: unigrams, and
bigrams of the most frequent tokens. The third is a Bloom filter over the shards, used to truncate
each n-gram to the longest suffix that its shard may contain.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm import corpus
from playledger.llm.batches import (
    coalesce_batches,
    cache_per_worker,
    run_starts,
    slice_batches,
)
from playledger.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA
from playledger.llm.kneser_ney import LanguageModel
from playledger.llm.lexicon import START, TOKEN_BITS, Lexicon
from playledger.sources.scratch import materialize_in_turn

SHARD_WEIGHTS = 250_000
STRIPE_DOCUMENTS = 100_000
REPLICAS_PER_TASK = 32
# Few n-grams pass a small model's Bloom filter, so it needs fewer scoring passes.
SHARDS_PER_PASS, MAX_PASSES = 4, 4
WEIGHT_BATCH_ROWS = 1_000_000
TASKS_PER_CORE, MAX_STRIPES_PER_TASK = 4, 32
SUM_BATCH_ROWS = 500_000
HOT_TOKENS = 512
# An n-gram sets two bits in one word of its shard's Bloom filter, selected by three prime moduli.
FILTER_WORDS, FILTER_BITS = 1_000_003, (59, 61)

_TOKEN = (1 << TOKEN_BITS) - 1
_PAIR = (1 << 2 * TOKEN_BITS) - 1
_SUM_SCHEMA = f"{DOC_KEY_SCHEMA}, log_probability double, tokens long"
_PAYLOAD_SCHEMA = "shard long, packed array<binary>"
_TABLE_SCHEMA = f"{_PAYLOAD_SCHEMA}, bloom binary"

LookupTable = tuple[np.ndarray, np.ndarray]


class _HotWeights(NamedTuple):
    """Broadcast weights for the start-of-text markers, all unigrams, and bigrams of hot tokens."""

    opening: float
    tokens: np.ndarray
    pairs: np.ndarray

    def of(self, ngrams: np.ndarray) -> np.ndarray:
        previous = ngrams >> TOKEN_BITS & _TOKEN
        last = ngrams & _TOKEN
        return (
            self.tokens[last]
            + self.pairs[previous.clip(max=HOT_TOKENS), last.clip(max=HOT_TOKENS)]
        )


class ShardedModel(NamedTuple):
    """A self-contained scoring model that does not depend on the source model's tables.

    ``tables`` has one packed row per non-empty shard; ``bloom`` and ``load`` have one per shard.
    """

    order: int
    tokens: list[str]
    hot: _HotWeights
    tables: DataFrame
    bloom: np.ndarray
    load: np.ndarray


def shard_model(
    model: LanguageModel, weights_per_shard: int = SHARD_WEIGHTS
) -> ShardedModel:
    """Materialize a model as packed shards of about ``weights_per_shard`` weights."""
    num_shards = max(1, math.ceil(model.weights.count() / weights_per_shard))
    num_cores = model.weights.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(num_cores, num_shards * weights_per_shard // WEIGHT_BATCH_ROWS)
    tables = materialize_in_turn(
        _build_shard_tables(model, num_shards, num_tasks), label="model-shards"
    )
    bloom = np.zeros((num_shards, _bloom_words_per_shard(num_shards)), np.int64)
    for shard, bloom_bytes in tables.select("shard", "bloom").collect():
        bloom[shard] = np.frombuffer(bloom_bytes, np.int64)
    hot_weights = _collect_hot_weights(model)
    load = _estimate_shard_load(model, num_shards)
    return ShardedModel(
        model.order, model.tokens, hot_weights, tables.drop("bloom"), bloom, load
    )


def document_perplexity(
    docs: DataFrame,
    model: LanguageModel | ShardedModel,
    weights_per_shard: int = SHARD_WEIGHTS,
    stripe_documents: int = STRIPE_DOCUMENTS,
) -> DataFrame:
    """Return each distinct document's key and per-token ``perplexity``, including the end token."""
    if isinstance(model, LanguageModel):
        model = shard_model(model, weights_per_shard)
    num_shards = len(model.load)
    order = model.order
    route_to_shards = _make_shard_router(model)
    num_passes = min(MAX_PASSES, math.ceil(num_shards / SHARDS_PER_PASS))
    stripe_counts = _allocate_by_load(
        docs.count() / num_passes / stripe_documents, model.load
    )
    replicas = replicate_to_stripes(model.tables, num_shards, stripe_counts)
    num_tasks = join_tasks(
        int(stripe_counts.sum()), docs.sparkSession.sparkContext.defaultParallelism
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sums in coalesce_batches(_score_partition(batches, order), SUM_BATCH_ROWS):
            by_document = pa.table(sums).group_by(DOC_KEY, use_threads=False)
            totals = by_document.aggregate(
                [("log_probability", "sum"), ("tokens", "sum")]
            )
            totals = totals.select([*DOC_KEY, "log_probability_sum", "tokens_sum"])
            yield from totals.rename_columns(sums.schema.names).to_batches()

    def score_texts(texts: DataFrame) -> DataFrame:
        stripe = F.spark_partition_id() % _value_for_shard(stripe_counts)
        payloads = texts.mapInArrow(route_to_shards, _PAYLOAD_SCHEMA).withColumn(
            "stripe", stripe
        )
        join_input = payloads.withColumn("is_parcel", F.lit(True)).unionByName(
            replicas.withColumn("is_parcel", F.lit(False))
        )
        return (
            _repartition_by_stripe(join_input, stripe_counts, num_tasks)
            .sortWithinPartitions("shard", "is_parcel")
            .mapInArrow(compute_partial_sums, _SUM_SCHEMA)
            .groupBy(DOC_KEY)
            .agg(F.exp(-F.sum("log_probability") / F.sum("tokens")).alias("perplexity"))
        )

    texts = corpus.select_keyed_texts(docs)
    pass_id = F.pmod(F.xxhash64("id_key"), F.lit(num_passes))
    scores = [score_texts(texts.filter(pass_id == i)) for i in range(num_passes)]
    return materialize_in_turn(*scores, label="document-perplexity")


def join_tasks(num_stripes: int, num_cores: int) -> int:
    """Return the number of tasks for the join.

    Every task may emit a partial sum for every document, so a larger model gets more stripes per
    task before it gets more tasks.
    """
    return max(
        min(num_stripes, TASKS_PER_CORE * num_cores),
        math.ceil(num_stripes / MAX_STRIPES_PER_TASK),
    )


def allocate_stripes(
    model: LanguageModel, num_shards: int, num_stripes: float
) -> np.ndarray:
    """Allocate stripes in proportion to each shard's n-gram count in the training texts.

    The model grows with the corpus, so replicating every shard to every stripe would scale
    quadratically. This gives at most ``num_shards + num_stripes`` replicas, and at least one per shard.
    """
    return _allocate_by_load(num_stripes, _estimate_shard_load(model, num_shards))


def _estimate_shard_load(model: LanguageModel, num_shards: int) -> np.ndarray:
    shard_col = (_pair_hash(F.col("gram")) % num_shards).alias("shard")
    load = np.zeros(num_shards)
    for shard, count in model.counts.groupBy(shard_col).agg(F.sum("count")).collect():
        load[shard] = count
    return load


def _allocate_by_load(num_stripes: float, load: np.ndarray) -> np.ndarray:
    return np.ceil(num_stripes * load / max(load.sum(), 1)).clip(min=1).astype(np.int32)


def replicate_to_stripes(
    tables: DataFrame, num_shards: int, stripe_counts: int | np.ndarray
) -> DataFrame:
    """Replicate the rows of each ``shard`` once per ``stripe``. Stripe counts may differ by shard.

    Replication fans out in rounds, so that no task writes a shard more than
    ``REPLICAS_PER_TASK`` times.
    """
    stripe_counts = np.full(num_shards, stripe_counts)
    replicas = tables.withColumn("stripe", F.lit(0))
    num_filled = 1
    while num_filled < stripe_counts.max():
        sources = (
            _repartition_by_stripe(replicas, stripe_counts.clip(max=num_filled))
            if num_filled > 1
            else replicas
        )
        next_filled = num_filled * REPLICAS_PER_TASK
        targets = F.sequence(
            "stripe",
            _value_for_shard(stripe_counts.clip(max=next_filled) - 1),
            F.lit(num_filled),
        )
        replicas = sources.withColumn("stripe", F.explode(targets))
        num_filled = next_filled
    return replicas


def _repartition_by_stripe(
    df: DataFrame, stripe_counts: np.ndarray, num_tasks: int | None = None
) -> DataFrame:
    """Give each (shard, stripe) its own partition, or assign them round-robin to ``num_tasks``."""
    partition_id = _value_for_shard(stripe_counts.cumsum() - stripe_counts) + F.col(
        "stripe"
    )
    return df.repartitionById(num_tasks or int(stripe_counts.sum()), partition_id)


def _value_for_shard(values: np.ndarray) -> Column:
    return F.get(F.lit(values.astype(np.int32)), F.col("shard").cast("int"))


def _start_marker_ngrams(order: int) -> list[int]:
    return [
        sum(START << TOKEN_BITS * n for n in range(size)) for size in range(1, order)
    ]


def _is_hot(order: int) -> Column:
    ngram = F.col("gram")
    is_hot_bigram = (ngram < HOT_TOKENS << TOKEN_BITS) & (
        ngram.bitwiseAND(_TOKEN) < HOT_TOKENS
    )
    return (ngram <= _TOKEN) | is_hot_bigram | ngram.isin(_start_marker_ngrams(order))


def _collect_hot_weights(model: LanguageModel) -> _HotWeights:
    """Collect the hot weights. Non-hot tokens map to the bigram matrix's zeroed last row and column."""
    hot_table = model.weights.filter(_is_hot(model.order)).toArrow()
    ngrams = hot_table["gram"].to_numpy()
    weights = hot_table["weight"].to_numpy()
    is_start = np.isin(ngrams, _start_marker_ngrams(model.order))
    is_unigram = ~is_start & (ngrams <= _TOKEN)
    is_bigram = ~is_start & (ngrams > _TOKEN)
    unigram_weights = model.base + np.bincount(
        ngrams[is_unigram], weights[is_unigram], _TOKEN + 1
    )
    bigram_weights = np.zeros((HOT_TOKENS + 1, HOT_TOKENS + 1))
    np.add.at(
        bigram_weights, np.divmod(ngrams[is_bigram], _TOKEN + 1), weights[is_bigram]
    )
    return _HotWeights(weights[is_start].sum(), unigram_weights, bigram_weights)


def _bloom_words_per_shard(num_shards: int) -> int:
    return math.ceil(FILTER_WORDS / num_shards)


def _build_shard_bloom_filter(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Build the Bloom filter for one shard's keys as an array of 64-bit words."""
    bloom = np.zeros(_bloom_words_per_shard(num_shards), np.int64)
    first_mask, second_mask = (1 << keys % prime for prime in FILTER_BITS)
    np.bitwise_or.at(bloom, keys % FILTER_WORDS % len(bloom), first_mask | second_mask)
    return bloom


def _longest_matching_suffixes(
    ngrams: np.ndarray, bloom: np.ndarray, order: int
) -> np.ndarray:
    """Return the longest suffix of each n-gram that passes the Bloom filter, or zero if none does."""
    longest = np.zeros_like(ngrams)
    for length in range(2, order + 1):
        suffixes = _ngram_suffix(ngrams, length)
        longest = np.maximum(longest, _apply_bloom_filter(suffixes, bloom))
    return longest


def _apply_bloom_filter(keys: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the n-gram or word keys, with zero in place of those the Bloom filter rejects."""
    num_shards, words_per_shard = bloom.shape
    bloom_words = bloom[
        _pair_hash(keys) % num_shards, keys % FILTER_WORDS % words_per_shard
    ]
    first_probe, second_probe = (bloom_words >> keys % prime for prime in FILTER_BITS)
    return keys * (first_probe & second_probe & 1)


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & ((1 << min(TOKEN_BITS * length, 63)) - 1)


def _build_shard_tables(
    model: LanguageModel, num_shards: int, num_tasks: int
) -> DataFrame:
    """Build each shard's packed lookup table and Bloom filter, shuffling weights in packed chunks."""

    def pack_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, WEIGHT_BATCH_ROWS):
            by_shard = _group_by_shard(
                batch["weight"].to_numpy(), batch["gram"].to_numpy(), num_shards
            )
            yield _payloads_to_batch(
                (
                    shard,
                    [_pack_integers(ngrams), zstandard.compress(weights.tobytes(), 1)],
                )
                for shard, (weights, ngrams) in by_shard.items()
            )

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, chunks in groupby(_iter_rows(batches), lambda row: row["shard"]):
            keys, weights = _sum_weights_by_key(chunk["packed"] for chunk in chunks)
            key_deltas = _pack_integers(np.diff(keys, prepend=0))
            table = _payloads_to_batch(
                [(shard, [key_deltas, zstandard.compress(weights.tobytes())])]
            )
            yield table.append_column(
                "bloom",
                pa.array([_build_shard_bloom_filter(keys, num_shards).tobytes()]),
            )

    return (
        model.weights.filter(~_is_hot(model.order))
        .coalesce(num_tasks)
        .mapInArrow(pack_weights, _PAYLOAD_SCHEMA)
        .repartitionById(min(num_tasks, num_shards), F.col("shard").cast("int"))
        .sortWithinPartitions("shard")
        .mapInArrow(merge_chunks, _TABLE_SCHEMA)
    )


def _make_shard_router(model: ShardedModel) -> Callable:
    """Return a ``mapInArrow`` function that emits one payload per document slice and shard.

    A payload holds document metadata, word keys and n-grams. One extra payload per slice has no
    n-grams and carries the hot-weight sums to an arbitrary shard.
    """
    spark = model.tables.sparkSession
    order = model.order
    num_shards = len(model.load)
    get_lexicon = cache_per_worker(spark, Lexicon, model.tokens)
    get_hot_weights = cache_per_worker(spark, _HotWeights, *model.hot)
    bloom = spark.sparkContext.broadcast(model.bloom)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            tokenized = get_lexicon().read(batch["text"])
            doc_keys = np.array([batch[name].to_numpy() for name in DOC_KEY], np.int64)
            rows, ngrams = tokenized.grams(order)
            hot_sums = get_hot_weights().opening + np.bincount(
                rows, get_hot_weights().of(ngrams)
            )
            metadata = _pack_doc_metadata(
                doc_keys, hot_sums.view(np.int64), np.bincount(rows), 0, 0
            )
            payloads = [(len(ngrams) % num_shards, [metadata])]

            word_rows, words = tokenized.rare_words()
            ngrams_by_shard = _group_by_shard(
                rows, _longest_matching_suffixes(ngrams, bloom.value, order), num_shards
            )
            words_by_shard = _group_by_shard(
                word_rows, _apply_bloom_filter(words, bloom.value), num_shards
            )
            empty = rows[:0], ngrams[:0]
            for shard in sorted(ngrams_by_shard.keys() | words_by_shard.keys()):
                rows, ngrams = ngrams_by_shard.get(shard, empty)
                word_rows, words = words_by_shard.get(shard, empty)
                key_counts = np.array(
                    [
                        np.bincount(idx, minlength=len(batch))
                        for idx in (rows, word_rows)
                    ]
                )
                has_keys = key_counts.any(axis=0)
                metadata = _pack_doc_metadata(
                    doc_keys[:, has_keys], 0, 0, *key_counts[:, has_keys]
                )
                payloads.append(
                    (shard, [metadata, words.tobytes(), *_pack_ngrams(ngrams, order)])
                )
            yield _payloads_to_batch(payloads)

    return route_to_shards


def _group_by_shard(
    values: np.ndarray, keys: np.ndarray, num_shards: int
) -> dict[int, tuple[np.ndarray, ...]]:
    """Group values and their keys by shard, skipping zero keys and preserving input order."""
    indices = np.flatnonzero(keys)
    shard_ids = (_pair_hash(keys[indices]) % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    sort_order = np.argsort(shard_ids, kind="stable")
    indices, shard_ids = indices[sort_order], shard_ids[sort_order]
    return {
        int(shard_ids[start]): (values[indices[start:end]], keys[indices[start:end]])
        for start, end in pairwise([*run_starts(shard_ids), len(shard_ids)])
    }


def _payloads_to_batch(payloads: Iterable[tuple[int, list[bytes]]]) -> pa.RecordBatch:
    shard_ids, packed = zip(*payloads)
    return pa.record_batch(
        {"shard": shard_ids, "packed": pa.array(packed, pa.list_(pa.binary()))}
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _score_partition(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Score payloads grouped by shard. A shard's lookup table, if any, must precede its payloads."""
    for _, rows in groupby(_iter_rows(batches), lambda row: row["shard"]):
        table = None
        for row in rows:
            if row["is_parcel"]:
                yield _score_payload(row["packed"], table, order)
            else:
                table = _unpack_lookup_table(*row["packed"])


def _unpack_lookup_table(key_deltas: bytes, weights: bytes) -> LookupTable:
    return _unpack_integers(key_deltas).cumsum(), np.frombuffer(
        zstandard.decompress(weights)
    )


def _sum_weights_by_key(chunks: Iterable[list[bytes]]) -> LookupTable:
    """Merge packed chunks into sorted distinct keys and their summed weights."""
    packed_keys, weights = zip(*chunks)
    keys = np.concatenate([*map(_unpack_integers, packed_keys)])
    weights = np.frombuffer(b"".join(map(zstandard.decompress, weights)))
    sort_order = np.argsort(keys)
    group_starts = run_starts(keys[sort_order])
    return keys[sort_order[group_starts]], np.add.reduceat(
        weights[sort_order], group_starts
    )


def _score_payload(
    payload: list[bytes], table: LookupTable | None, order: int
) -> pa.RecordBatch:
    """Return a payload's contribution to the log probability of each of its documents."""
    *doc_keys, log_probs, token_counts, ngram_counts, word_counts = (
        _unpack_doc_metadata(payload[0])
    )
    if table and len(payload) > 1:
        doc_idx = np.arange(len(token_counts))
        words = np.frombuffer(payload[1], np.int64)
        ngrams = _unpack_ngrams(payload[2:])
        log_probs = np.zeros(len(doc_idx))
        log_probs += np.bincount(
            np.repeat(doc_idx, word_counts),
            _lookup_weights(words, table),
            len(log_probs),
        )
        ngram_rows = np.repeat(doc_idx, ngram_counts)
        for length in range(2, order + 1):
            long_enough = ngrams >> TOKEN_BITS * (length - 1) > 0
            ngrams = ngrams[long_enough]
            ngram_rows = ngram_rows[long_enough]
            log_probs += np.bincount(
                ngram_rows,
                _lookup_weights(_ngram_suffix(ngrams, length), table),
                len(log_probs),
            )
    return pa.record_batch(
        [*doc_keys, log_probs, token_counts], [*DOC_KEY, "log_probability", "tokens"]
    )


def _lookup_weights(keys: np.ndarray, table: LookupTable) -> np.ndarray:
    table_keys, weights = table
    indices = table_keys.searchsorted(keys).clip(max=len(table_keys) - 1)
    return weights[indices] * (table_keys[indices] == keys)


def _pair_hash(ngram: Column | np.ndarray) -> Column | np.ndarray:
    """Compute a Lehmer hash of the last two tokens, using arithmetic common to Spark and NumPy."""
    return ngram % (_PAIR + 1) * 48_271 % 2_147_483_647


def _pack_doc_metadata(doc_keys: np.ndarray, *stats: np.ndarray | int) -> bytes:
    """Pack document keys, partial sums (as raw bits), and token, n-gram and word counts."""
    return _pack_integers(np.concatenate(np.broadcast_arrays(*doc_keys, *stats)))


def _unpack_doc_metadata(packed: bytes) -> tuple[np.ndarray, ...]:
    id_key, text_key, sums, *counts = _unpack_integers(packed).reshape(6, -1)
    return id_key, text_key.astype(np.int32), sums.view(np.float64), *counts


def _pack_integers(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 64-bit values, since bytes at the same position tend to be similar."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack_integers(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return byte_planes.T.flatten().view(np.int64)


def _pack_ngrams(ngrams: np.ndarray, order: int) -> list[bytes]:
    """Pack each token position as two compressed streams: the low 7 bits, and the high 8 if nonzero.

    Frequent tokens have the smallest ids, so most need only the first stream.
    """
    streams = []
    for position in range(order):
        tokens = ngrams >> TOKEN_BITS * position & _TOKEN
        has_high_bits = tokens >= 128
        streams += [tokens & 127 | has_high_bits << 7, tokens[has_high_bits] >> 7]
    return [
        zstandard.compress(stream.astype(np.uint8).tobytes(), 1) for stream in streams
    ]


def _unpack_ngrams(packed: list[bytes]) -> np.ndarray:
    streams = [
        np.frombuffer(zstandard.decompress(stream), np.uint8).astype(np.int64)
        for stream in packed
    ]
    ngrams = np.zeros(len(streams[0]), np.int64)
    for position, (low, high) in enumerate(zip(streams[::2], streams[1::2])):
        tokens = low & 127
        tokens[low >= 128] |= high << 7
        ngrams |= tokens << TOKEN_BITS * position
    return ngrams
