"""Test all document operators and stages on edge-case rows, column name conflicts and empty input."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playledger.llm import corpus, joins, queries
from tests.builders import row_multiset, make_df
from tests.llm.samples import make_documents, make_text, row

LEAK = make_text(1, 20)
LONG = make_text(2, 60_000)
ROWS = [row(n, make_text(100 + n)) for n in range(10, 40)] + [
    (None, None, None, None, None),
    row(None, f"{make_text(3)} {LEAK}"),
    row(None, make_text(4)),
    row(1, ""),
    row(2, LONG, None, None),
    row(3, f"{make_text(5)}\nAll rights reserved."),
    row(3, f"{make_text(5)}\nAll rights reserved."),
    row(4, make_text(6)),
    row(4, f"{LEAK} {make_text(7)}"),
]
CONFLICTING_COLUMNS = """id_key text_key row keep perplexity threshold words removed line site count node root
    bag position seed start size anchor ids content trusted class_id item_id""".split()

ROW_PRESERVING_QUERIES = [
    queries.near_duplicates,
    queries.piece_round_trip,
    queries.document_quality,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.word_piece_counts,
    queries.boilerplate_lines,
]


def run_all_queries(spark, input_dir, rows):
    """Run the document queries and stages without broadcast joins to exercise the large-table path."""
    docs_df = make_documents(spark, rows).withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "a.b"], F.lit("x"))
    )
    labels = [(n, 1, None) for n in range(10, 40)] + [
        (None, 1, 0),
        (3, None, 0),
        (10, 1, 0),
    ]
    tables = {
        "documents": docs_df,
        "labels": make_df(
            spark, "doc_id long, quality int, toxic int", labels if rows else []
        ),
        "benchmark": make_df(
            spark, "item_id long, text string", [(1, LEAK)] if rows else []
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{input_dir}/{name}.parquet")
    jobs = {
        query: (query, input_dir)
        for query in [*ROW_PRESERVING_QUERIES, queries.license_notices]
    }
    jobs |= {
        name: (stage, docs_df, input_dir) for name, stage in corpus_pipeline.STAGES
    }

    def run_job(job, *args):
        return job(spark, *args).collect()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(joins, "BROADCAST_ROWS", -1)
        return {name: pool.submit(run_job, *job) for name, job in jobs.items()}


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return run_all_queries(spark, str(tmp_path_factory.mktemp("odd-corpus")), ROWS)


def test_empty_tables_produce_empty_results(spark, tmp_path):
    futures = run_all_queries(spark, str(tmp_path), [])
    assert {name: future.result() for name, future in futures.items()} == dict.fromkeys(
        futures, []
    )


@pytest.mark.parametrize(
    "name", [*ROW_PRESERVING_QUERIES, "line_dedup", "tokenization"]
)
def test_returns_one_output_row_per_input_row(odd, name):
    assert Counter(record.doc_id for record in odd[name].result()) == Counter(
        record[0] for record in ROWS
    )


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("quality_filter", [30, 33]),
        ("near_dedup", [30, 35]),
        ("decontamination", [31, 38]),
    ],
)
def test_stages_drop_individual_rows_and_preserve_all_columns(odd, name, dropped):
    extra_values = ("x",) * (len(CONFLICTING_COLUMNS) + 1)
    expected = Counter(
        record + extra_values
        for index, record in enumerate(ROWS)
        if index not in dropped
    )
    assert Counter(map(tuple, odd[name].result())) == expected


def test_duplicate_rows_count_as_repeated_passages_but_yield_one_license_notice(odd):
    modified_rows = [
        record for record in odd[queries.repeated_passages].result() if record.n_removed
    ]
    assert [(record.doc_id, record.n_removed) for record in modified_rows] == [
        (3, len(ROWS[35][1]))
    ] * 2
    assert [record.doc_id for record in odd[queries.license_notices].result()] == [3]


def test_invalid_utf8_decodes_to_replacement_character(spark):
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert row_multiset(corpus.select_texts(docs_df)) == {
        (1, "a\N{REPLACEMENT CHARACTER}b"): 1
    }
