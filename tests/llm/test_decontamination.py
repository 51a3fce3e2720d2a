"""Test overlap detection on a synthetic benchmark against a brute-force sliding window."""

import random
from itertools import combinations

import pytest

from playledger.llm import joins
from playledger.llm.decontamination import (
    OverlapRule,
    contamination_report,
    drop_contaminated,
)
from tests.builders import row_multiset, make_df
from tests.llm.samples import collect_by_id, make_documents, make_text, replace_words

BENCHMARK_SCHEMA = "item_id long, text string"


def overlaps(text, item):
    doc_words, item_words = text.split(), item.split()
    if len(item_words) < 11:
        return len(item_words) >= 4 and f" {item} " in f" {text} "
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= n + offset < len(doc_words) and doc_words[n + offset] == w
            for n, w in enumerate(item_words)
        ]
        if any(sum(matches[start : start + 13]) >= 11 for start in range(len(matches))):
            return True
    return False


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("1111111",))


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_contamination_report_matches_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)
    items = [make_text(1, 13), make_text(2, 40), make_text(3, 11), make_text(4, 9)]
    leaks = [
        replace_words(items[0], *positions)
        for n in (2, 3)
        for positions in combinations(range(13), n)
    ]
    leaks += [replace_words(items[1], *rng.sample(range(40), 12)) for _ in range(60)]
    leaks += [" ".join(items[1].split()[5:end]) for end in range(12, 22)] + items
    texts = [
        f"{make_text(100 + n, n % 4)} {leak} {make_text(900 + n, n % 3)}"
        for n, leak in enumerate(leaks)
    ]
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    report = collect_by_id(
        contamination_report(make_documents(spark, texts), benchmark_df)
    )
    for doc_id, text in enumerate(texts):
        expected = {
            item_id for item_id, item in enumerate(items) if overlaps(text, item)
        }
        assert {overlap.item_id for overlap in report[doc_id].overlaps} == expected
        assert report[doc_id].contaminated == bool(expected)


def test_locates_overlap_ignoring_case_and_punctuation(spark):
    item = make_text(1, 30)
    texts = [
        f"q r s: {replace_words(item, 20).upper().replace(' ', ', ')}! t",
        make_text(2),
        "",
        None,
    ]
    benchmark_df = make_df(
        spark, BENCHMARK_SCHEMA, [(7, item), (7, item), (None, None), (8, "")]
    )
    docs_df = make_documents(spark, texts)
    report = collect_by_id(contamination_report(docs_df, benchmark_df))
    assert [report[n].overlaps for n in range(4)] == [[(7, 3, 30, 29)], [], [], []]
    assert row_multiset(drop_contaminated(docs_df, benchmark_df)) == row_multiset(
        docs_df.filter("doc_id > 0")
    )
    assert row_multiset(
        drop_contaminated(docs_df, benchmark_df.limit(0))
    ) == row_multiset(docs_df)


@pytest.mark.parametrize(
    "rule, shortest", [(OverlapRule(), 4), (OverlapRule(min_item_words=1), 1)]
)
def test_short_items_require_full_match(spark, rule, shortest):
    items = {
        size: " ".join(f"w{size}n{n}" for n in range(size)) for size in range(1, 11)
    }
    expected = {}
    for size, item in items.items():
        for text, first_word in (
            (item, 0),
            (f"q r: {item.upper().replace(' ', ', ')}? s", 2),
        ):
            expected[text] = (
                [(size, first_word, size, size)] if size >= shortest else []
            )
        expected[f"q {replace_words(item, size - 1)} r"] = expected[
            " ".join(item.split()[1:])
        ] = []
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, list(items.items()))
    report = collect_by_id(
        contamination_report(make_documents(spark, list(expected)), benchmark_df, rule)
    )
    assert {text: report[n].overlaps for n, text in enumerate(expected)} == expected
