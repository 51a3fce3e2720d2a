"""Test the built-in queries and the pipeline against reference implementations on the sample tables."""

import hashlib
import html
import re
from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files
from itertools import combinations

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece

import corpus_pipeline
from playledger.llm import queries
from playledger.llm.piece_model import default_model_path, read_piece_model
from playledger.llm.token_counts import build_wordpiece_vocabulary
from tests.comparison import assert_same_rows
from tests.llm.test_near_duplicates import (
    plain_bag,
    reference_components,
    plain_similarity,
)
from tests.llm.test_neighbours import exact_nearest_neighbours
from tests.llm.test_repeats import reference_repeat_removal
from tests.llm.test_token_counts import make_word_piece_tokenizer

RUNS = [
    corpus_pipeline.run,
    queries.near_duplicates,
    queries.document_quality,
    queries.repeated_passages,
    queries.piece_round_trip,
    queries.embedding_neighbours,
    queries.benchmark_contamination,
    queries.word_piece_counts,
    queries.license_notices,
    queries.page_main_text,
    queries.boilerplate_lines,
]


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def results(spark, folder):
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(lambda job: job(spark, folder).toArrow(), query)
            for query in RUNS
        }


@pytest.fixture(scope="module")
def texts(folder):
    docs = table(folder, "documents")
    assert [doc["doc_id"] for doc in docs] == list(range(len(docs)))
    return [doc["text"] for doc in docs]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model_path())


def table(input_dir, name):
    return pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()


def get_sorted_rows(results, query):
    return sorted(tuple(row.values()) for row in results[query].result().to_pylist())


def sha256_hex(content):
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def test_near_duplicates(results, texts):
    bags = list(map(plain_bag, texts))
    shingles = list(map(set, bags))
    pairs = (
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if not shingles[a].isdisjoint(shingles[b])
    )
    pairs = (
        (a, b) for a, b in pairs if 0.8 <= bags[a].total() / bags[b].total() <= 1.25
    )
    edges = [(a, b) for a, b in pairs if plain_similarity(bags[a], bags[b]) >= 0.8]
    cluster_ids = [row[1] for row in get_sorted_rows(results, queries.near_duplicates)]
    assert cluster_ids == reference_components(len(texts), edges)


def test_piece_round_trip(results, texts, library):
    assert get_sorted_rows(results, queries.piece_round_trip) == [
        (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(library.decode(ids)),
        )
        for doc_id, ids in enumerate(library.encode(texts, add_eos=True))
    ]


def test_embedding_neighbours(results, folder):
    vectors = np.array([row["embedding"] for row in table(folder, "embeddings")])
    ground_truth = exact_nearest_neighbours(vectors, np.arange(0, len(vectors), 20), 20)
    neighbour_ids = np.array(get_sorted_rows(results, queries.embedding_neighbours))[
        :, 2
    ].reshape(ground_truth.shape)
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(ground_truth, neighbour_ids)
            ]
        )
        >= 0.95
    )


def test_document_quality(results, folder):
    keep_flags = [row[-1] for row in get_sorted_rows(results, queries.document_quality)]
    for label, min_recall in ((1, 0.99), (0, 0.95)):
        labelled_ids = [
            row["doc_id"] for row in table(folder, "labels") if row["quality"] == label
        ]
        assert (
            np.mean([keep_flags[doc_id] == label for doc_id in labelled_ids])
            >= min_recall
        )


def test_repeated_passages(results, texts):
    assert get_sorted_rows(results, queries.repeated_passages) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256_hex(retained_bytes),
        )
        for doc_id, (size, spans, retained_bytes) in enumerate(
            reference_repeat_removal(texts, 200)
        )
    ]


def test_benchmark_contamination(results, texts, folder):
    benchmark_texts = [
        " ".join(row["text"].split()) for row in table(folder, "benchmark")
    ]
    expected = [
        any(map(" ".join(text.split()).__contains__, benchmark_texts)) for text in texts
    ]
    assert [
        row[1] for row in get_sorted_rows(results, queries.benchmark_contamination)
    ] == expected
    assert any(expected)


def test_word_piece_counts(results, texts):
    tokenizer = make_word_piece_tokenizer(
        build_wordpiece_vocabulary(read_piece_model())
    )
    assert get_sorted_rows(results, queries.word_piece_counts) == [
        (doc_id, len(set(encoded.word_ids)), len(encoded.ids), encoded.ids.count(0))
        for doc_id, encoded in enumerate(map(tokenizer.encode, texts))
    ]


def test_license_notices(results, texts):
    phrases = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "GNU General Public",
        "MIT": "MIT License",
    }
    expected = [
        (doc_id, name)
        for doc_id, text in enumerate(texts)
        for name in phrases
        if phrases[name] in text
    ]
    assert (
        [row[:2] for row in get_sorted_rows(results, queries.license_notices)]
        == expected
        != []
    )


def test_page_main_text(results, folder):
    def extract_article_text(page_html):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in table(folder, "pages")
    ]
    assert get_sorted_rows(results, queries.page_main_text) == [
        (*page, len(page[2])) for page in pages
    ]


def test_boilerplate_lines(results, folder):
    statement = (files("playledger.llm") / "boilerplate_lines.sql").read_text()
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'"
        )
        expected = connection.sql(statement).to_arrow_table()
    assert_same_rows(results[queries.boilerplate_lines].result(), expected)


def test_pipeline_applies_every_stage(results, library):
    output_texts = {
        doc_id: library.decode(ids)
        for doc_id, ids, _ in get_sorted_rows(results, corpus_pipeline.run)
    }
    high_quality_ids = {
        row[0] for row in get_sorted_rows(results, queries.document_quality) if row[-1]
    }
    contaminated_ids = {
        row[0]
        for row in get_sorted_rows(results, queries.benchmark_contamination)
        if row[1]
    }
    cluster_ids = [row[1] for row in get_sorted_rows(results, queries.near_duplicates)]
    cleaned_texts = [
        row[-1] for row in get_sorted_rows(results, queries.boilerplate_lines)
    ]
    assert output_texts.keys() <= high_quality_ids - contaminated_ids
    assert len(set(output_texts.values())) == len(output_texts)
    singleton_ids = {
        doc_id
        for doc_id in high_quality_ids - contaminated_ids
        if cluster_ids.count(cluster_ids[doc_id]) == 1
    }
    assert len(singleton_ids & output_texts.keys()) >= 0.98 * len(singleton_ids)
    assert (
        np.mean(
            [text == cleaned_texts[doc_id] for doc_id, text in output_texts.items()]
        )
        >= 0.9
    )
