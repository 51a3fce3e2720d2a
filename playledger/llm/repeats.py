"""Exact substring deduplication using distributed suffix arrays.

Only suffixes with a common prefix need to be compared, so no global suffix array is built. Spark
partitions the suffixes into buckets by anchor (see ``fragments``), dropping anchors that occur only
once. Each task sorts its buckets with the difference-cover algorithm and compares the prefixes of
adjacent suffixes.

Every bucket fits in a single sort, regardless of data skew:

- A rare anchor is bucketed by the first document that contains it. This colocates the anchors of a
  duplicated passage, so each copy is shuffled as one contiguous segment.
- A frequent anchor gets its own bucket. Only two fragments from each group of identical ones are
  sorted; any further copies are marked as duplicates directly.
- A hot anchor that still exceeds the size limit is split into windows, which are matched
  individually.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.llm import corpus
from playledger.llm.batches import concat_ranges, run_starts, slice_batches
from playledger.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA
from playledger.llm.fragments import (
    FRAGMENT_WINDOWS,
    flatten_binary_array,
    split_into_fragments,
)
from playledger.llm.joins import skew_join_aggregate
from playledger.llm.suffix_array import MAX_SYMBOLS, find_repeated_windows
from playledger.sources.scratch import materialize

MIN_BYTES = 200
MAX_WINDOW_BYTES = 1 << 16
MAX_RARE_OCCURRENCES = 8
BLOCK_SYMBOLS = 40_000
BUCKET_SYMBOLS = MAX_SYMBOLS // 2

_LOCATION_COLUMNS = [*DOC_KEY, "start", "size"]
_LOCATION_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, size int"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "size": pa.int32()}))


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_symbols: int = BUCKET_SYMBOLS
) -> DataFrame:
    """Remove all occurrences of every duplicate substring of at least ``min_bytes`` UTF-8 bytes.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each input row.
    Duplicates are matched within and across documents. Spans are the maximal removed byte ranges,
    sorted by offset, and may split a multi-byte character. Null text is treated as empty, and
    repeated input rows count as duplicates of each other.
    ``bucket_symbols`` lowers the maximum sort size and never affects the result.
    """
    if not 1 <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be from 1 to {MAX_WINDOW_BYTES}")
    max_symbols = min(bucket_symbols, BUCKET_SYMBOLS)
    texts = corpus.select_keyed_texts(docs).withColumn(
        "text", F.col("text").cast("binary")
    )
    shared_fragments = materialize(
        _find_shared_fragments(texts, min_bytes), "fragments"
    )
    frequent_fragments = shared_fragments.filter(~F.col("rare"))
    fragment_groups = materialize(
        _group_identical_fragments(frequent_fragments), "fragment-kinds"
    )

    bucketed = _bucket_by_first_document(
        shared_fragments.filter("rare"), min_bytes, max_symbols
    ).union(_bucket_by_anchor(fragment_groups, max_symbols))
    segments = _with_segment_bytes(
        _merge_adjacent_fragments(bucketed, min_bytes), texts
    )
    is_hot_anchor = F.col("bucket").isNull()
    duplicate_fragments = frequent_fragments.join(
        fragment_groups.filter("copies > 2"), ["anchor", "name"], "left_semi"
    )
    duplicate_spans = (
        _find_repeats_by_suffix_array(segments.filter(~is_hot_anchor), min_bytes)
        .union(_find_repeats_for_hot_anchors(segments.filter(is_hot_anchor), min_bytes))
        .union(duplicate_fragments.select(_LOCATION_COLUMNS))
    )
    spans_by_doc = duplicate_spans.groupBy(DOC_KEY).agg(
        F.collect_set(F.struct("start", "size")).alias("covered")
    )
    texts_with_spans = texts.join(spans_by_doc, DOC_KEY, "left").select(
        corpus.doc_id(), "text", "covered"
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start int, size int>>, kept binary"
    return texts_with_spans.mapInArrow(_remove_spans, schema)


def _find_shared_fragments(texts: DataFrame, window_size: int) -> DataFrame:
    """Return fragments whose anchor occurs more than once, flagging infrequent ones as ``rare``."""

    def extract_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            if fragment_batches := list(
                map(pa.record_batch, split_into_fragments(batch["text"], window_size))
            ):
                row_idx, *fragment_columns = pa.concat_batches(fragment_batches).columns
                columns = [
                    *batch.select(DOC_KEY).take(row_idx).columns,
                    *fragment_columns,
                    concat_ranges(np.bincount(row_idx)),
                ]
                yield pa.record_batch(
                    columns, [*_LOCATION_COLUMNS, "anchor", "name", "recur", "number"]
                )

    schema = f"{_LOCATION_SCHEMA}, anchor long, name long, recur boolean, number long"
    fragments = texts.mapInArrow(extract_fragments, schema)
    anchor_counts = fragments.groupBy("anchor").agg(
        F.sum(F.col("recur").cast("int") + 1).alias("places")
    )
    shared_fragments = skew_join_aggregate(
        fragments.drop("recur"), anchor_counts.filter("places > 1"), "anchor"
    )
    return shared_fragments.withColumn(
        "rare", F.col("places") <= MAX_RARE_OCCURRENCES
    ).drop("places")


def _bucket_by_first_document(
    rare_fragments: DataFrame, window_size: int, max_symbols: int
) -> DataFrame:
    """Bucket fragments by their anchor's first document. Long documents get multiple buckets."""
    anchors_per_bucket = max(
        1, max_symbols // (MAX_RARE_OCCURRENCES * (FRAGMENT_WINDOWS + window_size))
    )
    candidate_key = F.struct(*DOC_KEY, F.floor(F.col("number") / anchors_per_bucket))
    bucket_key = F.min(candidate_key).over(Window.partitionBy("anchor"))
    return rare_fragments.select(
        *_LOCATION_COLUMNS, F.xxhash64(bucket_key).alias("bucket")
    )


def _group_identical_fragments(fragments: DataFrame) -> DataFrame:
    """Return one row per distinct fragment with a count of ``copies`` and up to two ``examples``."""
    location = F.struct(*_LOCATION_COLUMNS)
    return fragments.groupBy("anchor", "name").agg(
        F.count("*").alias("copies"),
        F.array_distinct(F.array(F.min(location), F.max(location))).alias("examples"),
    )


def _bucket_by_anchor(fragment_groups: DataFrame, max_symbols: int) -> DataFrame:
    """Bucket example fragments by anchor. ``bucket`` is null if it would exceed ``max_symbols``."""
    examples = fragment_groups.select("anchor", F.inline("examples"))
    bucket = F.when(F.sum(F.col("size") + 1) <= max_symbols, F.col("anchor")).alias(
        "bucket"
    )
    buckets = examples.groupBy("anchor").agg(bucket)
    return skew_join_aggregate(examples, buckets, "anchor").select(
        *_LOCATION_COLUMNS, "bucket"
    )


def _merge_adjacent_fragments(fragments: DataFrame, window_size: int) -> DataFrame:
    """Merge fragments with consecutive windows into segments, per document and bucket."""
    window_spec = Window.partitionBy(DOC_KEY).orderBy("bucket", "start", "size")
    end = F.col("start") + F.col("size")
    is_same_bucket = F.lag("bucket").over(window_spec) == F.col("bucket")
    is_contiguous = is_same_bucket & (
        F.lag(end).over(window_spec) - window_size + 1 >= F.col("start")
    )
    return (
        fragments.withColumn(
            "opening", F.when(is_contiguous, None).otherwise(F.col("start"))
        )
        .withColumn("opening", F.last("opening", ignorenulls=True).over(window_spec))
        .groupBy(*DOC_KEY, "bucket", "opening")
        .agg(F.min("start").alias("start"), (F.max(end) - F.min("start")).alias("size"))
    )


def _with_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each segment's bytes, grouping by document first to avoid copying the text per segment."""
    segments_by_doc = segments.groupBy(DOC_KEY).agg(
        F.collect_list(F.struct("bucket", "start", "size")).alias("wanted")
    )
    content = F.substring("text", F.col("start") + 1, F.col("size")).alias("content")
    return (
        texts.join(segments_by_doc, DOC_KEY)
        .select(*DOC_KEY, "text", F.inline("wanted"))
        .select(*_LOCATION_COLUMNS, "bucket", content)
    )


def _find_repeats_by_suffix_array(segments: DataFrame, window_size: int) -> DataFrame:
    """Find the spans covered by repeated windows, using one suffix array per block of buckets."""

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _batch_buckets(batches):
            data, sizes = flatten_binary_array(block["content"])
            is_repeated = find_repeated_windows(data, sizes, window_size)
            window_counts = sizes - window_size + 1
            segment_idx = np.repeat(np.arange(len(sizes)), window_counts)
            run_offsets = run_starts(2 * segment_idx + is_repeated)
            span_sizes = (
                np.diff(run_offsets, append=len(is_repeated)) + window_size - 1
            )[is_repeated[run_offsets]]
            run_offsets = run_offsets[is_repeated[run_offsets]]
            span_starts = (
                block["start"].to_numpy()[segment_idx[run_offsets]]
                + concat_ranges(window_counts)[run_offsets]
            )
            doc_keys = block.select(DOC_KEY).take(segment_idx[run_offsets]).columns
            yield pa.record_batch(
                [*doc_keys, span_starts.astype(np.int32), span_sizes.astype(np.int32)],
                _LOCATION_COLUMNS,
            )

    # Duplicate input rows produce identical segments; two copies are enough to detect a repeat.
    dedup_window = Window.partitionBy("bucket", *DOC_KEY, "start").orderBy(
        F.desc("size")
    )
    return (
        segments.repartition("bucket")
        .withColumn("sent", F.row_number().over(dedup_window))
        .filter("sent <= 2")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_spans, _LOCATION_SCHEMA)
    )


def _batch_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by bucket into blocks sized for the CPU cache, keeping buckets whole."""
    pending = None
    for batch in slice_batches(batches, "content"):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        symbol_counts = rows["size"].to_numpy() + 1
        bucket_starts = run_starts(rows["bucket"].to_numpy())
        block_starts = bucket_starts[
            run_starts(
                (np.cumsum(symbol_counts) - symbol_counts)[bucket_starts]
                // BLOCK_SYMBOLS
            )
        ]
        yield from (
            rows.slice(start, size)
            for start, size in zip(block_starts, np.diff(block_starts))
        )
        pending = rows.slice(block_starts[-1])
    if pending is not None:
        yield pending


def _find_repeats_for_hot_anchors(segments: DataFrame, window_size: int) -> DataFrame:
    """Find repeated windows for anchors too large for one task, partitioning by content hash."""
    offset = F.explode(F.sequence(F.lit(0), F.col("size") - window_size)).alias(
        "offset"
    )
    windows = segments.select("*", offset).select(
        *DOC_KEY,
        (F.col("start") + F.col("offset")).alias("start"),
        F.lit(window_size).alias("size"),
        F.unhex(F.md5(F.substring("content", F.col("offset") + 1, window_size))).alias(
            "window"
        ),
    )
    repeated_windows = windows.groupBy("window").count().filter("count > 1")
    return skew_join_aggregate(windows, repeated_windows, "window", "left_semi").select(
        _LOCATION_COLUMNS
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        data, text_sizes = flatten_binary_array(batch["text"])
        row_idx, span_starts, span_sizes = _merge_spans(batch["covered"], text_sizes)
        text_offsets = np.cumsum(text_sizes) - text_sizes
        boundaries = np.column_stack(
            [
                text_offsets[row_idx] + span_starts,
                text_offsets[row_idx] + span_starts + span_sizes,
            ]
        ).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=len(data))
        retained_bytes = data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        retained_offsets = np.cumsum(
            [0, *(text_sizes - np.bincount(row_idx, span_sizes, len(text_sizes)))]
        ).astype(np.int32)
        spans = pa.StructArray.from_arrays([span_starts, span_sizes], ["start", "size"])
        list_offsets = row_idx.searchsorted(np.arange(len(text_sizes) + 1))
        buffers = [None, pa.py_buffer(retained_offsets), pa.py_buffer(retained_bytes)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": text_sizes,
                "spans": pa.ListArray.from_arrays(list_offsets, spans).cast(
                    _SPANS_TYPE
                ),
                "kept": pa.Array.from_buffers(pa.binary(), len(text_sizes), buffers),
            }
        )


def _merge_spans(spans: pa.ListArray, text_sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans and return their row indices, starts and sizes."""
    row_idx = spans.value_parent_indices().to_numpy()
    span_starts, span_sizes = (field.to_numpy() for field in spans.flatten().flatten())
    # Leave a one-byte gap between texts so that spans never merge across documents.
    text_offsets = (np.cumsum(text_sizes + 1) - text_sizes - 1)[row_idx]
    starts = np.sort(text_offsets + span_starts)
    ends = np.sort(text_offsets + span_starts + span_sizes)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return (
        row_idx[is_new_span],
        (starts - text_offsets)[is_new_span],
        ends[np.roll(is_new_span, -1)] - starts[is_new_span],
    )
