"""Synthetic documents for tests."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba ko mi ru ten sal wo di fen ga lu pe".split()
WORDS = [
    a + b + c for c in ["", *SYLLABLES] for b in ["", *SYLLABLES] for a in SYLLABLES
]
FREQUENCIES = [1 / rank for rank in range(1, len(WORDS) + 1)]


def words(seed: int, count: int) -> list[str]:
    """Sample synthetic words from a Zipf distribution."""
    return random.Random(seed).choices(WORDS, FREQUENCIES, k=count)


def make_text(seed: int, count: int = 80) -> str:
    return " ".join(words(seed, count))


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the words at the given positions with out-of-vocabulary tokens."""
    tokens = text.split(" ")
    return " ".join(
        f"{mark}{n}" if n in positions else word for n, word in enumerate(tokens)
    )


def row(doc_id: int | None, text: str | None, lang="en", source="site") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_documents(spark: SparkSession, rows: list) -> DataFrame:
    """Create a multi-partition DataFrame from row tuples or texts, using a text's index as its ID."""
    rows = [
        doc if isinstance(doc, tuple) else row(n, doc) for n, doc in enumerate(rows)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3, "doc_id")


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    records = df.collect()
    assert len({record[key] for record in records}) == len(records)
    return {record[key]: record for record in records}
