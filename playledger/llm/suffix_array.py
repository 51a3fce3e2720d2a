"""Vectorized DC3 (difference cover) suffix sorting (Kärkkäinen and Sanders, 2003)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from playledger.llm.batches import concat_ranges

# Three symbols must fit into one 63-bit sort key.
MAX_SYMBOLS = 2**21 - 512


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix offsets in lexicographic order. Symbols must be positive and below 2 ** 21."""
    length = len(symbols)
    if length < 2:
        return np.arange(length)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    base = int(text.max()) + 1

    # Sort the triples at positions 1 and 2 modulo 3, breaking ties by recursing on their ranks.
    mod1_positions = np.arange(1, length + (length % 3 == 1), 3)
    sample_positions = np.concatenate([mod1_positions, np.arange(2, length, 3)])
    triples = (
        text[sample_positions] * base + text[sample_positions + 1]
    ) * base + text[sample_positions + 2]
    order = _stable_argsort(triples, base**3)
    triple_ranks = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    if triple_ranks[-1] < len(sample_positions):
        reduced_text = np.empty_like(triple_ranks)
        reduced_text[order] = triple_ranks
        order = build_suffix_array(reduced_text)
    sample_suffixes = sample_positions[order]
    is_mod1 = order < len(mod1_positions)
    rank = np.zeros(length + 3, np.int64)
    rank[sample_suffixes] = np.arange(1, len(sample_suffixes) + 1)

    # Each suffix at a position 0 modulo 3 is one symbol followed by a sample suffix.
    mod0_suffixes = sample_suffixes[is_mod1] - 1
    mod0_suffixes = mod0_suffixes[_stable_argsort(text[mod0_suffixes], base)]
    non_padding = slice(int(length % 3 == 1), None)
    return _merge_suffixes(
        text,
        rank,
        base,
        sample_suffixes[non_padding],
        is_mod1[non_padding],
        mod0_suffixes,
    )


def find_repeated_windows(
    data: np.ndarray, sizes: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a boolean mask of the windows of ``window_size`` bytes that occur more than once.

    ``data`` holds concatenated strings and ``sizes`` their lengths, each at least ``window_size``.
    Windows are indexed in input order and never cross string boundaries. Identical windows are
    adjacent in the suffix array.
    """
    ends = np.cumsum(sizes)
    separators = 257 + np.arange(len(sizes))
    symbols = np.insert(data.astype(np.int64) + 1, ends, separators)
    window_counts = sizes - window_size + 1
    starts = np.repeat(ends - sizes, window_counts) + concat_ranges(window_counts)
    window_idx = np.full(len(symbols), -1)
    window_idx[starts + np.repeat(np.arange(len(sizes)), window_counts)] = np.arange(
        len(starts)
    )

    sorted_idx = window_idx[build_suffix_array(symbols)]
    sorted_idx = sorted_idx[sorted_idx >= 0]
    equals_next = _compare_adjacent_windows(data, starts[sorted_idx], window_size)
    is_repeated = np.zeros(len(starts), bool)
    is_repeated[sorted_idx[:-1][equals_next]] = is_repeated[
        sorted_idx[1:][equals_next]
    ] = True
    return is_repeated


def _merge_suffixes(
    text, rank, base: int, sample_suffixes, is_mod1, mod0_suffixes
) -> np.ndarray:
    """Merge the sorted sample and non-sample suffixes.

    Any two suffixes both reach sample positions within two symbols, where ranks break the tie.
    """
    rank_base = len(rank)

    def one_symbol_key(starts: np.ndarray) -> np.ndarray:
        return text[starts] * rank_base + rank[starts + 1]

    def two_symbol_key(starts: np.ndarray) -> np.ndarray:
        return (text[starts] * base + text[starts + 1]) * rank_base + rank[starts + 2]

    positions = np.arange(len(mod0_suffixes))
    positions += one_symbol_key(sample_suffixes[is_mod1]).searchsorted(
        one_symbol_key(mod0_suffixes)
    )
    positions += two_symbol_key(sample_suffixes[~is_mod1]).searchsorted(
        two_symbol_key(mod0_suffixes)
    )
    merged = np.full(len(sample_suffixes) + len(mod0_suffixes), -1)
    merged[positions] = mod0_suffixes
    merged[merged < 0] = sample_suffixes
    return merged


def _stable_argsort(keys: np.ndarray, upper_bound: int) -> np.ndarray:
    """Return the indices that stably sort ``keys``.

    Indices are packed into the keys when they fit, which is several times faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if upper_bound.bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def _compare_adjacent_windows(
    data: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    windows = sliding_window_view(data, window_size)
    chunk_size = max(1, 2**20 // window_size)
    equals_next = np.zeros(len(starts) - 1, bool)
    for offset in range(0, len(equals_next), chunk_size):
        chunk = windows[starts[offset : offset + chunk_size + 1]]
        equals_next[offset : offset + chunk_size] = (chunk[1:] == chunk[:-1]).all(
            axis=1
        )
    return equals_next
