"""Shared helpers for reading, keying and filtering documents.

Documents are rows with an integer ``doc_id`` and a ``text``. Null text is treated as empty.
Operators select only the columns they need, so other columns may have any name.

Results are joined back to documents on a composite key of id and text. Rows without an id, and
different texts with the same id, are therefore evaluated separately, while duplicates share a result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.joins import broadcast_if_small

DOC_KEY = ["id_key", "text_key"]
DOC_KEY_SCHEMA = "id_key long, text_key int"


def text() -> Column:
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def key_columns() -> list[Column]:
    """Build the document key: (id, odd text hash), or (64-bit text hash, 0) if the id is null."""
    id_col = F.col("doc_id").cast("long")
    return [
        F.coalesce(id_col, F.xxhash64(text())).alias("id_key"),
        F.when(id_col.isNull(), 0)
        .otherwise(F.hash(text()).bitwiseOR(1))
        .alias("text_key"),
    ]


def doc_id() -> Column:
    """Recover the original ``doc_id`` from the key columns."""
    return F.when(F.col("text_key") != 0, F.col("id_key")).alias("doc_id")


def select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), text().alias("text"))


def select_keyed_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    return docs.select(*key_columns(), text().alias("text"), *extra_cols)


def word_hashes(column: str) -> Column:
    """Split a text column into lowercase alphanumeric words and hash each one."""
    words = F.array_remove(F.split(F.lower(column), r"[^\p{L}\p{M}\p{N}]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def filter_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the documents whose key is in ``keys``, preserving all columns."""
    return _select_by_key(docs, keys, "left_semi")


def exclude_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the documents whose key is in ``keys``, preserving all columns."""
    return _select_by_key(docs, keys, "left_anti")


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the key columns and the full row, nested in a struct to avoid column name collisions."""
    return docs.select(*key_columns(), F.struct("*").alias("row"))


def _select_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    return (
        select_keyed_rows(docs)
        .join(broadcast_if_small(keys.select(DOC_KEY)), DOC_KEY, how)
        .select("row.*")
    )
