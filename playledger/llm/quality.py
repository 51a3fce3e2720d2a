"""Quality filtering by perplexity under a language model trained on trusted text."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm import corpus
from playledger.llm.corpus import DOC_KEY
from playledger.llm.joins import broadcast_if_small
from playledger.llm.kneser_ney import ORDER, train_language_model
from playledger.llm.perplexity import document_perplexity, shard_model
from playledger.operators.joins import join_null_safe
from playledger.sources.scratch import materialize, workspace


@dataclass(frozen=True)
class QualityRule:
    """Keep a document if its perplexity is at most ``margin`` times its language's ``quantile``.

    The model is trained on half of the distinct trusted texts, sampled by hash, with no size limit
    unless ``max_training_documents`` is set. The quantile is computed over the held-out trusted
    documents, since perplexity is biased low on training data. A language with fewer than
    ``min_held_out`` held-out documents falls back to the quantile over all its documents.
    """

    order: int = ORDER
    max_training_documents: int | None = None
    quantile: float = 0.95
    margin: float = 2.0
    min_held_out: int = 3


def compute_quality_scores(
    docs: DataFrame, trusted_ids: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``perplexity``, ``threshold`` and ``keep`` for every input row.

    ``trusted_ids`` lists the ``doc_id`` of known-good documents. A null language is treated as its
    own group. A text without words has null perplexity and is not kept. If there is no trusted text,
    the model cannot distinguish documents, so every text with words is kept.
    """
    return _score_and_flag(docs, trusted_ids, rule).select(
        "doc_id", "lang", "perplexity", "threshold", "keep"
    )


def drop_low_quality(
    docs: DataFrame, trusted_ids: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Return the documents that ``compute_quality_scores`` flags as ``keep``, with all columns."""
    return corpus.exclude_by_keys(
        docs, _score_and_flag(docs, trusted_ids, rule).filter(~F.col("keep"))
    )


def _score_and_flag(
    docs: DataFrame, trusted_ids: DataFrame, rule: QualityRule
) -> DataFrame:
    trusted_flags = trusted_ids.select(
        F.col("doc_id").cast("long"), F.lit(True).alias("trusted")
    ).distinct()
    metadata = docs.select(
        *corpus.key_columns(),
        F.col("doc_id").cast("long"),
        F.col("lang").cast("string"),
        F.xxhash64(corpus.text()).alias("content"),
        corpus.text().rlike(r"(?U)\S").alias("has_words"),
    )
    metadata = materialize(
        metadata.join(trusted_flags, "doc_id", "left"), "quality-facts"
    )
    sample = materialize(_sample_training_texts(metadata, rule), "training-sample")
    training_texts = (
        corpus.filter_by_keys(corpus.select_texts(docs), sample)
        .select("text")
        .distinct()
    )
    with workspace(docs.sparkSession, "quality-training") as store:
        model = shard_model(
            train_language_model(store(training_texts), rule.order, keep=store)
        )

    training_hashes = sample.select("content", F.lit(True).alias("seen"))
    scored = (
        metadata.join(document_perplexity(docs, model), DOC_KEY)
        .join(broadcast_if_small(training_hashes), "content", "left")
        .withColumn("perplexity", F.when(F.col("has_words"), F.col("perplexity")))
    )
    scored = materialize(scored, "perplexities")
    thresholds = broadcast_if_small(_compute_thresholds(scored, rule))
    within_threshold = F.coalesce(
        F.col("perplexity") <= F.col("threshold"), F.lit(False)
    )
    return join_null_safe(scored, thresholds, ["lang"], "left").withColumn(
        "keep", within_threshold
    )


def _sample_training_texts(metadata: DataFrame, rule: QualityRule) -> DataFrame:
    training_split = metadata.filter(
        F.col("trusted") & F.col("has_words") & (F.col("content") % 2 == 0)
    )
    sample = training_split.groupBy("content").agg(
        F.min(F.struct(*DOC_KEY)).alias("first")
    )
    if rule.max_training_documents is not None:
        sample = sample.orderBy("content").limit(rule.max_training_documents)
    return sample.select("content", "first.*")


def _compute_thresholds(scored: DataFrame, rule: QualityRule) -> DataFrame:
    """Compute the perplexity threshold for each language.

    Perplexities are rounded up into 1% bins, so the percentile's aggregation state stays small.
    """
    log_bin = F.ceil(F.log("perplexity") * 100) / 100
    held_out = F.when(F.col("trusted") & F.col("seen").isNull(), log_bin)
    log_quantile = F.when(
        F.count(held_out) >= rule.min_held_out, F.percentile(held_out, rule.quantile)
    ).otherwise(F.percentile(log_bin, rule.quantile))
    return scored.groupBy("lang").agg(
        (rule.margin * F.exp(log_quantile)).alias("threshold")
    )
