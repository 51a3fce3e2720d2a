"""Helpers for processing Arrow record batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 2 << 20
ROW_BYTES = 256

Tool = TypeVar("Tool")


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words of a slice: word ``i`` is ``distinct[index[i]]``, from text ``row[i]``."""

    distinct: pa.Array
    index: np.ndarray
    row: np.ndarray


def slice_batches(
    batches: Iterable[pa.RecordBatch], *columns: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``max_bytes`` to limit memory use."""
    for batch in batches:
        row_sizes = np.full(batch.num_rows, ROW_BYTES)
        for column in columns:
            row_sizes += pc.binary_length(batch[column]).to_numpy()
        starts = run_starts((np.cumsum(row_sizes) - row_sizes) // max_bytes)
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches so that all but the last have at least ``min_rows`` rows."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(buffer)


def split_words(texts: pa.Array) -> TokenizedWords:
    """Split texts on whitespace and dictionary-encode the non-empty words."""
    word_lists = pc.utf8_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.not_equal(words, "")
    encoded = words.filter(is_non_empty).dictionary_encode()
    row_indices = pc.list_parent_indices(word_lists).filter(is_non_empty)
    return TokenizedWords(
        encoded.dictionary, encoded.indices.to_numpy(), row_indices.to_numpy()
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(n)`` for each length ``n``: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, mapping arbitrary 64-bit values to pseudorandom ones."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Tool], *args
) -> Callable[[], Tool]:
    """Broadcast small, plain ``args``; return a getter that calls ``factory`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_resource() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = factory(*cache["arguments"])
        return cache["tool"]

    return get_resource
