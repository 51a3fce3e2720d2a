import random

import pytest

from playledger.llm import licenses
from playledger.llm.license_notices import NOTICES
from playledger.llm.licenses import scan_licenses
from tests.builders import row_multiset
from tests.llm.samples import make_documents, make_text, replace_words


def word_bigrams(text):
    return set(zip(text.split(), text.split()[1:]))


def test_lsh_bands_meet_false_negative_bound():
    band_match_probability = licenses.WINDOW_SIMILARITY**licenses.BAND_ROWS
    assert (1 - band_match_probability) ** licenses.BANDS <= licenses.MISS_CHANCE


def test_each_notice_matches_only_its_own_license_at_any_offset(spark):
    cases = [
        (name, text, n)
        for name, texts in NOTICES.items()
        for text in texts
        for n in range(4)
    ]
    texts = [
        f"{make_text(1, 5 * n)}\n{text.upper()}\n{make_text(2, 9 * (n % 3))}"
        for _, text, n in cases
    ]
    expected = {
        (doc_id, name, 1.0, 5 * n): 1 for doc_id, (name, _, n) in enumerate(cases)
    }
    assert row_multiset(scan_licenses(make_documents(spark, texts))) == expected


def test_edited_notice_detection_matches_exact_containment(spark):
    rng = random.Random(1)
    notice = " ".join(f"term{n}" for n in range(51))
    edits = [replace_words(notice, *rng.sample(range(51), n % 9)) for n in range(90)]
    edits += [
        notice.replace("term9 ", "term9 and more "),
        notice.replace("term7 term8 ", ""),
    ]
    texts = [
        f"{make_text(n, n)} {edit} {make_text(n, 20)}" for n, edit in enumerate(edits)
    ]
    containment_scores = [
        len(word_bigrams(text) & word_bigrams(notice)) / 50 for text in texts
    ]
    matches_df = scan_licenses(make_documents(spark, texts), {"made-up": [notice]})
    expected = {
        (doc_id, score): 1
        for doc_id, score in enumerate(containment_scores)
        if score >= 0.8
    }
    assert (
        row_multiset(matches_df, "doc_id", "containment") == expected
        and 40 < len(expected) < 80
    )


def test_reports_multiple_licenses_and_ignores_scattered_words(spark):
    two_licenses = f"All rights reserved. Released under the MIT License. {make_text(1)} All rights reserved."
    scattered = f"released under the {make_text(2)} the MIT license, all rights {make_text(3)} rights reserved"
    matches_df = scan_licenses(
        make_documents(spark, [two_licenses, scattered, "all", "", None])
    )
    assert row_multiset(matches_df) == {
        (0, "All-Rights-Reserved", 1.0, 0): 1,
        (0, "MIT", 1.0, 3): 1,
    }


def test_rejects_notices_too_long_to_broadcast(spark):
    with pytest.raises(ValueError, match="characters"):
        scan_licenses(make_documents(spark, []), {"long": ["word " * 30_000]})
