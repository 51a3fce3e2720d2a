import re

import pytest

from playledger.llm import joins
from playledger.llm.boilerplate import (
    boilerplate_report,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tests.builders import row_multiset, session_settings
from tests.llm.samples import make_documents, row


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_removes_only_lines_meeting_distinct_site_threshold(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rows = [
        row(1, "notice\nown\n\ntwice", source="a"),
        row(2, "twice\n\n notice\r\nnotice", source="b"),
        row(3, "notice", source="c"),
        row(4, "twice\n\nnotice", source=None),
        row(5, "twice\ntwice\n", source="a"),
        row(6, None, source="d"),
    ]
    docs_df = make_documents(spark, rows)
    expected_texts = ["own\n\ntwice", "twice\n", "", "twice\n", "twice\ntwice\n", None]
    cleaned_df = remove_boilerplate(docs_df, min_sites=3)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert row_multiset(cleaned_df) == {
        row(doc[0], text, source=doc[3]): 1 for doc, text in zip(rows, expected_texts)
    }
    expected_counts = [(1, 4, 1), (2, 4, 2), (3, 1, 1), (4, 3, 1), (5, 3, 0), (6, 0, 0)]
    report_df = boilerplate_report(docs_df, min_sites=3)
    assert row_multiset(report_df) == {
        (*counts, text): 1 for counts, text in zip(expected_counts, expected_texts)
    }


@pytest.mark.parametrize("filter_words", [joins.FILTER_WORDS, 1])
def test_threshold_is_exact_despite_sketch_error(spark, monkeypatch, filter_words):
    """Line n appears on n sites, far more than a 256-register sketch can count exactly.

    A single-word Bloom filter is saturated, so every line passes it.
    """
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    lines_df = spark.range(10, 1600, 5).selectExpr(
        "id AS line", "explode(sequence(1, id)) AS n"
    )
    lines_df = lines_df.selectExpr("line", "xxhash64(line, n) AS site")
    boilerplate_df = find_boilerplate_lines(
        lines_df.union(lines_df), min_sites=800, sketch_bits=8
    )
    assert row_multiset(boilerplate_df) == {(line,): 1 for line in range(800, 1600, 5)}


def test_counts_hot_key_at_threshold_without_shuffling_its_rows(spark, capsys):
    """A third of the rows repeat one line on exactly ten sites, and all other lines are unique."""
    lines_df = spark.range(90_000, numPartitions=4)
    lines_df = lines_df.selectExpr("if(id % 3 = 0, -1, id) AS line", "id % 10 AS site")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        boilerplate_df = find_boilerplate_lines(lines_df, min_sites=10)
        assert boilerplate_df.collect() == [(-1,)]
    boilerplate_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^)]+)", capsys.readouterr().out
    )
    assert shuffle_row_counts and max(map(float, shuffle_row_counts)) < 100
