"""Test the sharded Kneser-Ney model against a reference, and the quality filter on synthetic text."""

import math
import random
import string
import time
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playledger.llm import kneser_ney, lexicon, perplexity, quality
from playledger.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    LanguageModel,
    estimate_discounts,
    train_language_model,
)
from playledger.llm.perplexity import (
    REPLICAS_PER_TASK,
    replicate_to_stripes,
    document_perplexity,
    allocate_stripes,
)
from playledger.llm.quality import QualityRule, compute_quality_scores
from tests.builders import session_settings
from tests.llm.samples import collect_by_id, make_documents, make_text, row, words


class ReferenceKneserNeyModel:
    """Recursive implementation of interpolated modified Kneser-Ney for lower-case text."""

    def __init__(self, texts, tokens, order):
        self.tokens = set(tokens)
        self.order = order
        self.levels = {}
        counts = Counter(
            ngram for text in texts for ngram in self.grams(text) if "?" not in ngram
        )
        for length in range(order, 0, -1):
            counts_by_context = defaultdict(dict)
            for ngram, count in counts.items():
                counts_by_context[ngram[:-1]][ngram[-1]] = count
            self.levels[length] = counts_by_context, (
                0,
                *estimate_discounts(Counter(counts.values())),
            )
            counts = Counter(ngram[1:] for ngram in counts)
        oov_counts = Counter(
            word for text in texts for word in text.split() if word not in self.tokens
        )
        self.rare = defaultdict(dict)
        self.taken = (0, *estimate_discounts(Counter(oov_counts.values())))
        for word, count in oov_counts.items():
            self.rare[self.grams(word)[0][-1]][word] = count

    def grams(self, text):
        raw_words = text.split()
        sequence = ["<"] * (self.order - 1)
        for index, word in enumerate(raw_words):
            token = word if word in self.tokens else " a" if word.isalpha() else "?"
            sequence.append(
                "?"
                if index >= 3 and set(raw_words[index - 3 : index]) == {word}
                else token
            )
        sequence.append(">")
        return list(zip(*(sequence[start:] for start in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.tokens) + 2)
        counts_by_context, discounts = self.levels[len(ngram)]
        counts = counts_by_context.get(ngram[:-1])
        backoff_prob = self.probability(ngram[1:])
        if not counts:
            return backoff_prob
        count = counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in counts.values())
        return (count - discounts[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            counts.values()
        )

    def word_probability(self, word, token):
        if word == token:
            return 1
        counts = self.rare.get(token)
        backoff_prob = 1 / (sum(map(len, self.rare.values())) + 1)
        if not counts:
            return backoff_prob
        count = counts.get(word, 0)
        backoff_mass = sum(self.taken[min(n, 3)] for n in counts.values())
        return (count - self.taken[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            counts.values()
        )

    def perplexity(self, text):
        log_probs = [math.log(self.probability(ngram)) for ngram in self.grams(text)]
        for index, (word, ngram) in enumerate(zip(text.split(), self.grams(text))):
            log_probs[index] += math.log(self.word_probability(word, ngram[-1]))
        return math.exp(-sum(log_probs) / len(log_probs))


def test_discounts_match_hand_computed_values():
    assert estimate_discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert (
        estimate_discounts({1: 9})
        == estimate_discounts({1: 9, 2: 1, 3: 50, 4: 1})
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize("order", [2, 3, 4])
def test_perplexities_match_reference_model(spark, order):
    training_texts = [make_text(seed, 150) for seed in range(40)]
    model = train_language_model(make_documents(spark, training_texts), order)
    reference = ReferenceKneserNeyModel(training_texts, model.tokens, order)
    context = reference.grams(training_texts[0])[5][:-1]
    next_tokens = [*model.tokens, ">", "?"]
    assert sum(
        reference.probability((*context, token)) for token in next_tokens
    ) == pytest.approx(1)
    oov_words = [*reference.rare[" a"], "unheardof"]
    assert sum(
        reference.word_probability(word, " a") for word in oov_words
    ) == pytest.approx(1)

    texts = [
        training_texts[0],
        make_text(99, 300),
        "",
        "ba",
        "ba " * 9,
        "ko ## mi unheardof",
    ]
    scores_df = document_perplexity(
        make_documents(spark, texts), model, 900, stripe_documents=3
    )
    actual = {record.id_key: record.perplexity for record in scores_df.collect()}
    assert actual == pytest.approx(dict(enumerate(map(reference.perplexity, texts))))


@pytest.mark.parametrize("stripes", [1, REPLICAS_PER_TASK, 3 * REPLICAS_PER_TASK + 5])
def test_replicates_shards_to_all_stripes_within_per_task_limit(spark, stripes):
    replicas_df = replicate_to_stripes(spark.range(2).toDF("shard"), 2, stripes)
    rows = replicas_df.withColumn("task", F.spark_partition_id()).collect()
    expected = [(shard, stripe) for shard in range(2) for stripe in range(stripes)]
    assert sorted((record.shard, record.stripe) for record in rows) == expected
    assert (
        max(Counter((record.task, record.shard) for record in rows).values())
        <= REPLICAS_PER_TASK
    )


def test_rejects_low_quality_text_using_per_language_thresholds(spark):
    def make_low_entropy_text(seed):
        return " ".join(f"la{len(word) % 2} di do" for word in words(seed, 30))

    rows = [row(n, make_text(n)) for n in range(100)] + [
        row(n, make_low_entropy_text(n), None) for n in range(100, 160)
    ]
    low_quality_texts = [
        " | ".join(words(1, 60)),
        "!! ".join(words(2, 60)).upper(),
        "ba " * 60,
        " ",
        None,
    ]
    rows += [row(200 + n, text) for n, text in enumerate(low_quality_texts)] + [
        row(300, make_text(300), None)
    ]
    trusted_df = spark.range(0, 160, 2).toDF("doc_id")
    rule = QualityRule(max_training_documents=30)
    scores = collect_by_id(
        compute_quality_scores(make_documents(spark, rows), trusted_df, rule)
    )
    assert {doc_id for doc_id, score in scores.items() if not score.keep} == {
        *range(200, 205),
        300,
    }
    assert scores[300].threshold < scores[300].perplexity < scores[0].threshold
    assert scores[203].perplexity is None


def test_rejects_prose_like_gibberish(spark):
    # Synthetic gibberish: random letters and reversed words.
    rng = random.Random(1)
    gibberish = [
        " ".join("".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(80))
    ]
    gibberish.append(make_text(500)[::-1])
    docs_df = make_documents(spark, [make_text(n) for n in range(100)] + gibberish)
    scores = collect_by_id(
        compute_quality_scores(docs_df, spark.range(100).toDF("doc_id"))
    )
    assert {doc_id for doc_id, score in scores.items() if not score.keep} == {100, 101}


def test_out_of_vocabulary_words_are_scored_by_frequency_when_lexicon_is_full(
    spark, monkeypatch
):
    monkeypatch.setattr(lexicon, "MAX_TOKENS", 10)
    training_texts = [f"{make_text(seed, 150)} often" for seed in range(20)] + ["once"]
    model = train_language_model(make_documents(spark, training_texts))
    assert "often" not in model.tokens
    texts = ["often", "once", "never", make_text(99)]
    scores = collect_by_id(
        document_perplexity(make_documents(spark, texts), model, 200), "id_key"
    )
    actual = [scores[n].perplexity for n in range(len(texts))]
    assert actual[0] < actual[1] < actual[2]
    reference = ReferenceKneserNeyModel(training_texts, model.tokens, model.order)
    assert actual == pytest.approx(list(map(reference.perplexity, texts)))


def test_sampling_keeps_entire_training_split(spark):
    metadata_df = spark.range(20_000).selectExpr(
        "id AS id_key",
        "1 AS text_key",
        "id AS content",
        "true AS trusted",
        "true AS has_words",
    )
    assert quality._sample_training_texts(metadata_df, QualityRule()).count() == 10_000


def test_only_hot_shards_are_replicated(spark):
    counts_df = spark.range(1).selectExpr("id AS gram", "7L AS count")
    stripes = allocate_stripes(LanguageModel(3, [], 0.0, None, counts_df), 3, 40)
    replicas = replicate_to_stripes(spark.range(3).toDF("shard"), 3, stripes).collect()
    assert sorted(map(tuple, replicas)) == [
        *((0, stripe) for stripe in range(40)),
        (1, 0),
        (2, 0),
    ]


def test_multi_pass_training_and_scoring_match_reference_model(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "PASS_GRAMS", 300)
    monkeypatch.setattr(perplexity, "join_tasks", lambda stripes, cores: 2)
    training_texts = [make_text(seed, 150) for seed in range(20)]
    model = train_language_model(make_documents(spark, training_texts))
    texts = [*training_texts[:6], *(make_text(seed) for seed in range(90, 96))]
    docs_df = make_documents(spark, texts)
    scores_df = document_perplexity(
        docs_df.union(docs_df), model, model.weights.count() // 6
    )
    reference = ReferenceKneserNeyModel(training_texts, model.tokens, model.order)
    actual = [record.perplexity for record in sorted(scores_df.collect())]
    assert actual == pytest.approx(list(map(reference.perplexity, texts)))


def test_model_cleans_up_shuffle_files_and_intermediate_tables(spark, tmp_path):
    def list_shuffle_files():
        block_manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        return {
            path
            for root in block_manager.localDirs()
            for path in Path(str(root)).rglob("shuffle*.data")
        }

    files_before = list_shuffle_files()
    docs_df = make_documents(spark, [make_text(seed, 1000) for seed in range(100)])
    (tmp_path / "unrelated").mkdir()
    settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with session_settings(spark, settings):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            model = train_language_model(docs_df)
    scores_df = document_perplexity(docs_df, model)
    assert len(scores_df.collect()) == 100
    assert len(list(tmp_path.iterdir())) == 3 and (tmp_path / "unrelated").exists()
    # Spark deletes shuffle files asynchronously. Files from a few small count aggregations remain.
    time.sleep(1)
    assert (
        sum(path.stat().st_size for path in list_shuffle_files() - files_before)
        < 20_000
    )


def test_join_task_count_plateaus_until_tasks_reach_capacity():
    assert [perplexity.join_tasks(stripes, 8) for stripes in (3, 32, 1024, 3200)] == [
        3,
        32,
        32,
        100,
    ]


def test_quality_filter_leaves_no_training_text_on_disk(spark, tmp_path):
    docs_df = make_documents(spark, [make_text(seed) for seed in range(40)] + [" "])
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            filtered_df = quality.drop_low_quality(
                docs_df, spark.range(40).toDF("doc_id")
            )
    assert set(collect_by_id(filtered_df)) == set(range(40))
    stored_columns = {
        name
        for file in tmp_path.rglob("*.parquet")
        for name in pq.read_schema(file).names
    }
    assert "perplexity" in stored_columns and not stored_columns & {
        "text",
        "word",
        "gram",
    }
