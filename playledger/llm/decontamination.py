"""Finding benchmark passages in training text, even where words were swapped. Built-ins only.

A spaced seed hashes the words under the ones of a mask and ignores those under its zeros. Seeds of
benchmark items are joined with the seeds at every position of every document. Each hit aligns an
item with a document, and the words around the hits are then compared one by one. An item too short
for a window has one seed, the hash of all its words.

The documents' seeds outweigh their text many times, so they are sifted where they are made: by the
benchmark's seeds, or by a Bloom filter of them if they are too many to broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm import corpus
from playledger.llm.corpus import DOC_KEY
from playledger.llm.joins import join_on_hash
from playledger.operators.relational import with_column_evaluated_once
from playledger.sources.scratch import materialize


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """An overlap is ``window`` words in a row of which at most ``substitutions`` differ.

    Masks are refused unless one of them fits between the differences wherever these fall, so no
    overlap can be missed.

    An item with fewer words than must be equal overlaps where a document holds all of them in a row.
    It needs ``min_item_words``, since a shorter phrase turns up in clean text by chance.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110111", "111101011", "11001001111")
    min_item_words: int = 4

    @property
    def equal_words(self) -> int:
        return self.window - self.substitutions

    def __post_init__(self) -> None:
        if self.min_item_words < 1:
            raise ValueError("min_item_words must be at least 1")
        placings = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(placing.isdisjoint(changed) for placing in placings):
                raise ValueError(
                    f"the masks miss a window whose words {changed} differ"
                )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """``doc_id``, ``contaminated`` and the sorted ``overlaps`` of every input row.

    ``benchmark`` has ``item_id`` and ``text``. An overlap gives the item, the ``first_word`` in the
    document, counted from 0, its ``n_words`` and the ``n_matched`` of them. Words are runs of letters
    and digits in any case. Null texts, and items under ``rule.min_item_words``, overlap nothing.
    """
    overlap = F.struct("item_id", "first_word", "n_words", "n_matched")
    found = _find_overlaps(docs, benchmark, rule).groupBy(DOC_KEY)
    found = found.agg(F.array_sort(F.collect_set(overlap)).alias("overlaps"))
    return (
        docs.select(*corpus.key_columns())
        .join(found, DOC_KEY, "left")
        .select(
            corpus.doc_id(),
            F.col("overlaps").isNotNull().alias("contaminated"),
            F.coalesce("overlaps", F.array()).alias("overlaps"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """The documents, with all their columns, that overlap no benchmark item."""
    return corpus.exclude_by_keys(
        docs, _find_overlaps(docs, benchmark, rule).select(DOC_KEY).distinct()
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    items = benchmark.select("item_id", corpus.text().alias("text")).distinct()
    items = items.select(
        "item_id",
        F.xxhash64("item_id", "text").alias("item"),
        corpus.word_hashes("text").alias("words"),
    )
    item_seeds, masks = _build_benchmark_seeds(items, rule)
    doc_words = corpus.select_keyed_texts(docs).select(
        *DOC_KEY, corpus.word_hashes("text").alias("words")
    )
    alignments = (
        join_on_hash(_build_seeds(doc_words, masks), item_seeds, "seed")
        .groupBy(*DOC_KEY, "item", (F.col("position") - F.col("offset")).alias("shift"))
        .agg(F.min("offset").alias("first_hit"), F.max("offset").alias("last_hit"))
    )
    alignments = materialize(alignments, "alignments")

    begin = F.greatest(F.col("first_hit") - rule.window, -F.col("shift"), F.lit(0))
    excerpt = F.struct(
        "item_id",
        (begin + F.col("shift")).alias("position"),
        F.slice("words", begin + 1, F.col("last_hit") + rule.window - begin).alias(
            "expected"
        ),
        F.least(F.size("words"), F.lit(rule.equal_words)).alias("needed"),
    )
    excerpts = (
        alignments.join(items, "item")
        .groupBy(DOC_KEY)
        .agg(F.collect_list(excerpt).alias("all"))
    )
    suspects = corpus.select_keyed_texts(
        corpus.filter_by_keys(corpus.select_texts(docs), alignments)
    )
    aligned = (
        suspects.join(excerpts, DOC_KEY)
        .select(*DOC_KEY, "all", corpus.word_hashes("text").alias("words"))
        .select(*DOC_KEY, "words", F.inline("all"))
    )
    return _verify_overlaps(aligned, rule)


def _build_benchmark_seeds(
    items: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, list[str]]:
    """The seeds, and their masks: the rule's, and a full one for each length of the short items."""
    size = F.size("words")
    seeds = _build_seeds(items.filter(size >= rule.equal_words), rule.masks)
    masks = list(rule.masks)
    short = items.filter(size.between(rule.min_item_words, rule.equal_words - 1))
    for (length,) in sorted(short.select(size).distinct().collect()):
        masks.append("1" * length)
        seeds = seeds.union(_build_seeds(items.filter(size == length), masks[-1:]))
    return seeds.select("seed", "item", F.col("position").alias("offset")), masks


def _build_seeds(rows: DataFrame, masks: Sequence[str]) -> DataFrame:
    """One row for each mask at each ``position`` of ``words`` where it fits."""

    def seed(mask: str) -> Column:
        read = [
            F.col("words")[F.col("position") + offset] for offset in _mask_offsets(mask)
        ]
        fits = F.col("position") + len(mask) <= F.size("words")
        return F.when(fits, F.xxhash64(F.lit(int(mask, 2) % 2**31), *read))

    last = F.greatest(F.size("words") - min(map(len, masks)), F.lit(0))
    return (
        rows.withColumn("position", F.explode(F.sequence(F.lit(0), last)))
        .withColumn("seed", F.explode(F.array(*map(seed, masks))))
        .filter(F.col("seed").isNotNull())
        .drop("words")
    )


def _verify_overlaps(aligned: DataFrame, rule: OverlapRule) -> DataFrame:
    """Compare ``expected`` with the ``words`` at ``position``; keep what the good windows span."""
    needed = F.col("needed")
    places = F.transform(
        "expected",
        lambda word, index: F.when(
            F.get("words", F.col("position") + index) == word, index
        ),
    )
    rows = with_column_evaluated_once(aligned, "equal", F.array_compact(places)).drop(
        "words", "expected"
    )
    windows = F.transform(
        "equal",
        lambda place, index: F.when(
            F.get("equal", index + needed - 1) - place < rule.window, index
        ),
    )
    rows = with_column_evaluated_once(rows, "windows", F.array_compact(windows))
    first = F.array_min("windows")
    last = F.array_max("windows") + needed - 1
    return rows.filter(F.size("windows") > 0).select(
        *DOC_KEY,
        "item_id",
        (F.col("position") + F.get("equal", first)).alias("first_word"),
        (F.get("equal", last) - F.get("equal", first) + 1).alias("n_words"),
        (last - first + 1).alias("n_matched"),
    )
