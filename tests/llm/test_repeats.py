import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.llm.fragments import split_into_fragments
from playledger.llm.repeats import BUCKET_SYMBOLS, remove_duplicate_substrings
from playledger.llm.suffix_array import build_suffix_array
from tests.llm.samples import (
    collect_by_id,
    make_documents,
    make_text,
    row,
    replace_words,
)


def reference_repeat_removal(texts, window_size):
    """Yield each text's byte length, removed spans and retained bytes by counting every window."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [raw[n : n + window_size] for n in range(len(raw) - window_size + 1)]
        for raw in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for raw, doc_windows in zip(encoded, windows):
        removal_mask = bytearray(len(raw))
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                removal_mask[start : start + window_size] = b"\1" * window_size
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(raw)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(raw, removal_mask) if not is_removed
        )
        yield len(raw), [(run[0], len(run)) for run in runs], retained_bytes


def assert_removal_matches_reference(spark, texts, window_size, **options):
    actual = collect_by_id(
        remove_duplicate_substrings(
            make_documents(spark, texts), window_size, **options
        )
    )
    for doc_id, expected in enumerate(reference_repeat_removal(texts, window_size)):
        assert tuple(actual[doc_id])[1:] == expected, texts[doc_id]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(1, 2)) | st.lists(st.integers(1, 2**21 - 1)), st.integers(1, 9)
)
def test_suffixes_are_sorted(symbols, repetitions):
    symbols = symbols * repetitions
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_fragments_cover_each_window_once_and_identical_windows_share_an_anchor():
    texts = [
        make_text(1, 15_000).encode(),
        b"",
        b"short",
        make_text(1, 900).encode()[77:],
        b"ab" * 999,
    ]
    anchors, positions = {}, []
    for batch in split_into_fragments(pa.array(texts), 200):
        for row_index, start, size, anchor in zip(
            *map(batch.get, ("row", "start", "size", "anchor"))
        ):
            for offset in range(start, start + size - 199):
                assert (
                    anchors.setdefault(texts[row_index][offset : offset + 200], anchor)
                    == anchor
                )
                positions.append((row_index, offset))
    assert positions == [
        (row_index, n)
        for row_index, text in enumerate(texts)
        for n in range(len(text) - 199)
    ]


@pytest.mark.parametrize("bucket_symbols", [BUCKET_SYMBOLS, 700])
def test_removal_matches_brute_force(spark, bucket_symbols):
    passage = make_text(1, 90)
    other = make_text(2, 90)
    texts = [
        f"{make_text(10 + n, n)} {passage[n:]} {make_text(50 + n, 30)}"
        for n in range(25)
    ]
    texts += [
        f"<{other[:200]}>",
        f"[{other[:200]}]",
        f"({other[201:400]})",
        f"-{other[201:400]}-",
    ]
    texts += [
        make_text(3),
        make_text(3),
        make_text(4, 60) + "#" + make_text(4, 60),
        "a" * 201,
        "b" * 200,
        "hé " * 700,
    ]
    texts += [
        make_text(5, 60)[:150],
        make_text(5, 60)[150:],
        make_text(5, 60),
        "é" * 99 + "ĩ",
        "",
        None,
    ]
    assert_removal_matches_reference(spark, texts, 200, bucket_symbols=bucket_symbols)


def test_short_windows_over_binary_alphabet(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=rng.randrange(900))) for _ in range(150)]
    assert_removal_matches_reference(spark, texts, 21)


def test_long_near_duplicates_and_many_exact_duplicates(spark):
    long_text = make_text(1, 30_000)
    texts = [
        long_text,
        replace_words(long_text, *range(0, 30_000, 41)),
        long_text[5_000:90_000],
        *[make_text(2)] * 30,
    ]
    assert_removal_matches_reference(
        spark, [*texts, make_text(2)[100:350], make_text(3)], 200
    )


@pytest.mark.parametrize("times", [2, 50])
def test_removes_all_text_from_duplicate_rows(spark, times):
    result_df = remove_duplicate_substrings(
        make_documents(spark, [row(1, make_text(1))] * times + [row(2, make_text(2))])
    )
    actual = Counter(
        (record.doc_id, bytes(record.kept)) for record in result_df.collect()
    )
    assert actual == {(1, b""): times, (2, make_text(2).encode()): 1}
