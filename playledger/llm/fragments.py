"""Split texts into overlapping fragments so that identical windows can be shuffled to one partition.

A window's anchor is its minimizer: the minimum hash over its fixed-length substrings. It depends
only on the window's bytes, and adjacent windows usually share it. A fragment is a run of
consecutive windows with the same anchor.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from playledger.llm.batches import concat_ranges, run_starts

FRAGMENT_WINDOWS = 256
CHUNK_WINDOWS = 1 << 16

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def flatten_binary_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the length of each string."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def split_into_fragments(
    texts: pa.Array, window_size: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield the text index (``row``), ``start``, ``size``, ``anchor`` and hash (``name``) of fragments.

    Every window of ``window_size`` bytes belongs to exactly one fragment. ``recur`` flags fragments
    that may contain the same window twice, as in periodic text.
    """
    data, text_sizes = flatten_binary_array(texts)
    text_ends = np.cumsum(text_sizes)
    text_starts = text_ends - text_sizes
    window_stops = text_ends - window_size + 1
    view = memoryview(data)
    for offset in range(0, len(data) - window_size + 1, CHUNK_WINDOWS):
        hashes, anchors = _compute_minimizers(
            data[offset : offset + CHUNK_WINDOWS + window_size - 1], window_size
        )
        chunk_end = offset + len(anchors)
        splits = np.unique(
            np.concatenate(
                [run_starts(anchors) + offset, text_starts, window_stops, [chunk_end]]
            )
        )
        splits = splits[(splits >= offset) & (splits <= chunk_end)]
        fragment_counts = -(-np.diff(splits) // FRAGMENT_WINDOWS)
        start = (
            np.repeat(splits[:-1], fragment_counts)
            + concat_ranges(fragment_counts) * FRAGMENT_WINDOWS
        )
        size = np.diff(start, append=chunk_end) + window_size - 1
        row = text_ends.searchsorted(start, "right")
        in_bounds = start < window_stops[row]
        start = start[in_bounds]
        size = size[in_bounds]
        row = row[in_bounds]
        byte_ranges = zip(start.tolist(), (start + size).tolist())
        fragment_hashes = [
            xxhash.xxh3_64_intdigest(view[begin:end]) for begin, end in byte_ranges
        ]
        yield {
            "row": row,
            "start": (start - text_starts[row]).astype(np.int32),
            "size": size.astype(np.int32),
            "anchor": anchors[start - offset].view(np.int64),
            "name": np.array(fragment_hashes, np.uint64).view(np.int64),
            "recur": np.isin(
                anchors[start - offset], _find_recurring_hashes(hashes, anchors.max())
            ),
        }


def _compute_minimizers(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all k-gram hashes and each window's minimum, where k is a quarter to half a window."""
    hashes, span = data + np.uint64(1), 1
    while 4 * span <= window_size:
        combined = hashes[:-span] * _MULTIPLIER
        combined ^= combined >> 29
        combined += hashes[span:]
        combined *= _MULTIPLIER
        hashes, span = combined, 2 * span
    minimizers = hashes
    covered = 1
    hashes_per_window = window_size - span + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    return hashes, minimizers


def _find_recurring_hashes(hashes: np.ndarray, max_hash: np.uint64) -> np.ndarray:
    """Return the hashes up to ``max_hash`` that repeat within ``FRAGMENT_WINDOWS`` positions."""
    positions = np.flatnonzero(hashes <= max_hash)
    positions = positions[np.argsort(hashes[positions], kind="stable")]
    is_repeat = (np.diff(hashes[positions]) == 0) & (
        np.diff(positions) < FRAGMENT_WINDOWS
    )
    return np.unique(hashes[positions[1:][is_repeat]])
