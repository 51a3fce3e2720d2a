"""Detect licence notices anywhere in a document, using only Spark built-ins and without shuffling text.

Documents and templates are split into overlapping windows of shingles (word bigrams). MinHash LSH
retrieves the template windows similar to each document window, which also gives the template's
expected start. Candidates are verified by containment: the fraction of the template's shingles that
occur in that region.

Any three consecutive shingles fall within one document window. A notice that preserves three in a
row, or is shorter and fully intact, therefore has a window with a Jaccard similarity of at least 0.5.
The number of bands keeps the false negative rate for such a window below 1 in 10,000.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm import corpus
from playledger.llm.corpus import DOC_KEY
from playledger.llm.license_notices import NOTICES
from playledger.operators.relational import with_column_evaluated_once

MIN_CONTAINMENT = 0.8
WINDOW, STRIDE = 4, 2
WINDOW_SIMILARITY, MISS_CHANCE = 0.5, 1e-4
BAND_ROWS = 3
BANDS = math.ceil(math.log(MISS_CHANCE) / math.log(1 - WINDOW_SIMILARITY**BAND_ROWS))
MAX_TEMPLATE_CHARACTERS = 100_000

_SHINGLES = [f"shingle_{i}" for i in range(WINDOW)]


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``containment`` and ``first_word`` for each licence in a document.

    ``notices`` maps each licence to templates of at least three words. They are broadcast, so their
    total length is limited. Words are case-insensitive runs of letters and digits, indexed from 0.

    A partial match is dropped if another licence matches the same words better; ties are kept. A
    licence found twice is reported at its best match, with ties going to the earliest. Null and empty
    texts produce no rows, and duplicate input rows are reported once.
    """
    templates = _build_templates(docs.sparkSession, notices)
    lsh_index = _compute_band_hashes(_build_windows(templates, 1)).select(
        "band",
        "template",
        F.col("position").alias("offset"),
        F.size("words").alias("length"),
    )
    doc_words = corpus.select_keyed_texts(docs).select(
        *DOC_KEY, corpus.word_hashes("text").alias("words")
    )
    windows = _build_windows(doc_words, STRIDE).filter(_is_candidate_window(templates))

    padding = F.floor(F.col("length") / 4).cast("int") + WINDOW
    region_start = F.greatest(F.col("position") - F.col("offset") - padding, F.lit(0))
    region = F.slice("words", region_start + 1, F.col("length") + 2 * padding)
    candidates = (
        _compute_band_hashes(windows)
        .join(F.broadcast(lsh_index), "band")
        .select(
            *DOC_KEY, "template", region_start.alias("begin"), region.alias("words")
        )
        .distinct()
    )
    matches = _verify_candidates(candidates, templates).filter(
        F.col("containment") >= min_containment
    )
    return _select_best_matches(matches)


def _build_templates(
    spark: SparkSession, notices: Mapping[str, Sequence[str]]
) -> DataFrame:
    license_texts = [(name, text) for name, texts in notices.items() for text in texts]
    if not 0 < sum(len(text) for _, text in license_texts) <= MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"notices must have 1 to {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    rows = [
        F.struct(F.lit(template_id), *map(F.lit, pair))
        for template_id, pair in enumerate(license_texts)
    ]
    templates = spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))
    templates = templates.toDF("template", "license", "text")
    return templates.select(
        "template", "license", corpus.word_hashes("text").alias("words")
    )


def _shingle_at(position: Column) -> Column:
    """Return the hash of the bigram at ``position`` in ``words``, or null past the last bigram."""
    shingle = F.xxhash64(F.col("words")[position], F.col("words")[position + 1])
    return F.when(position + 1 < F.size("words"), shingle)


def _all_shingles() -> Column:
    return F.array_compact(
        F.transform("words", lambda _, position: _shingle_at(position))
    )


def _build_windows(df: DataFrame, stride: int) -> DataFrame:
    max_start = F.greatest(F.size("words") - 1 - WINDOW + stride - 1, F.lit(0))
    windows = df.withColumn(
        "position", F.explode(F.sequence(F.lit(0), max_start, F.lit(stride)))
    )
    return windows.withColumns(
        {
            name: _shingle_at(F.col("position") + offset)
            for offset, name in enumerate(_SHINGLES)
        }
    )


def _is_candidate_window(templates: DataFrame) -> Column:
    """Check that a window has enough template shingles to be similar; others need no MinHash signature."""
    template_shingles = (
        templates.select(F.explode(_all_shingles())).distinct().collect()
    )
    in_list = ", ".join(f"{shingle}L" for (shingle,) in template_shingles) or "NULL"
    hits = sum(F.expr(f"IF({name} IN ({in_list}), 1, 0)") for name in _SHINGLES)
    return hits >= WINDOW_SIMILARITY * WINDOW


def _compute_band_hashes(windows: DataFrame) -> DataFrame:
    def min_hash(band_row: int) -> Column:
        seed = F.col("number") * BAND_ROWS + band_row
        hashes = [
            F.when(F.col(name).isNotNull(), F.xxhash64(seed, name))
            for name in _SHINGLES
        ]
        return F.least(*hashes)

    bands = windows.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    )
    return bands.withColumn("band", F.xxhash64(*map(min_hash, range(BAND_ROWS))))


def _verify_candidates(candidates: DataFrame, templates: DataFrame) -> DataFrame:
    """Compute each candidate region's containment of its template and the matching word range."""
    template_shingles = templates.select(
        "template", "license", F.array_distinct(_all_shingles()).alias("wanted")
    )
    regions = with_column_evaluated_once(candidates, "present", _all_shingles())
    regions = regions.join(F.broadcast(template_shingles), "template")
    match_positions = F.transform(
        "present",
        lambda shingle, position: F.when(F.array_contains("wanted", shingle), position),
    )
    n_matched = F.size(F.array_intersect("present", "wanted"))
    return regions.select(
        *DOC_KEY,
        "license",
        (n_matched / F.size("wanted")).alias("containment"),
        n_matched.alias("matched"),
        (F.col("begin") + F.array_min(match_positions)).alias("first_word"),
        (F.col("begin") + F.array_max(match_positions) + 1).alias("last_word"),
        F.array_intersect("present", "wanted").alias("evidence"),
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Keep the best match per document and licence, dropping partial matches superseded by a better one."""

    def supersedes(other: Column, match: Column) -> Column:
        scores = [F.struct(m["containment"], m["matched"]) for m in (other, match)]
        overlaps = (other["first_word"] < match["last_word"]) & (
            match["first_word"] < other["last_word"]
        )
        n_shared = F.size(F.array_intersect(other["evidence"], match["evidence"]))
        is_partial = match["containment"] < 1
        return (
            (scores[0] > scores[1])
            & overlaps
            & is_partial
            & (2 * n_shared > match["matched"])
        )

    tiebreaker = (-F.col("first_word")).alias("earliness")
    match = F.struct(
        "containment",
        "matched",
        tiebreaker,
        "first_word",
        "last_word",
        "evidence",
        "license",
    )
    matches_by_doc = (
        matches.groupBy(*DOC_KEY, "license")
        .agg(F.max(match).alias("match"))
        .groupBy(DOC_KEY)
        .agg(F.collect_list("match").alias("matches"))
    )
    best_matches = F.filter(
        "matches", lambda m: ~F.exists("matches", lambda other: supersedes(other, m))
    )
    return matches_by_doc.select(corpus.doc_id(), F.inline(best_matches)).select(
        "doc_id", "license", "containment", "first_word"
    )
