"""Byte-pair encoding (BPE) by backtracking, without running merges over whole texts.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own characters. The encoder takes the longest token found by an Aho-Corasick automaton,
checks it against the previous token, and falls back to shorter ones. A bitfield of dead-end
positions keeps the search linear. The search is vectorized across all words in a batch.
"""

import sys
from itertools import chain, pairwise

import ahocorasick
import numpy as np

REMEMBERED_PAIRS = 4_000_037


class BacktrackingEncoder:
    """BPE encoder that works on token ids. The sentinel ``_none`` (max id + 1) means no token."""

    def __init__(
        self, ids: dict[str, int], scores: dict[str, float], byte_ids: list[int]
    ):
        self._scores = scores
        self._byte_ids = np.array(byte_ids)
        self._none = max(*ids.values(), *byte_ids) + 1
        self._spellings = [""] * (self._none + 1)
        self._characters = np.full(sys.maxunicode + 1, self._none, np.int32)
        self._next_shorter = np.full(self._none + 1, self._none)
        self._automaton = ahocorasick.Automaton()
        for token, token_id in ids.items():
            self._spellings[token_id] = token
            if len(token) == 1:
                self._characters[ord(token)] = token_id
            else:
                self._automaton.add_word(token, token_id)
                prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
                self._next_shorter[token_id] = next(
                    ids[prefix] for prefix in prefixes if prefix in ids
                )
        self._automaton.make_automaton()
        self._lengths = np.array(list(map(len, self._spellings)))
        self._verdicts = np.full(REMEMBERED_PAIRS, -1)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode one or more words; return the concatenated token ids and each word's end offset.

        Out-of-vocabulary characters fall back to byte tokens.
        """
        text = "".join(words)
        word_lengths = np.fromiter(map(len, words), np.int64)
        longest = self._longest_pieces(text, word_lengths)
        selected = self._backtrack(longest)

        utf8_bytes = np.frombuffer(text.encode(), np.uint8)
        is_lead_byte = utf8_bytes & 0xC0 != 0x80
        char_idx = np.cumsum(is_lead_byte) - 1
        ids = np.where(is_lead_byte, selected[char_idx], self._none)
        ids = np.where(longest[char_idx] == self._none, self._byte_ids[utf8_bytes], ids)
        token_starts = np.flatnonzero(ids != self._none)
        return ids[token_starts].astype(np.int32), char_idx[token_starts].searchsorted(
            np.cumsum(word_lengths)
        )

    def _longest_pieces(self, text: str, word_lengths: np.ndarray) -> np.ndarray:
        """Return the longest token that starts at each character and stays within its word."""
        longest = self._characters[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        matches = np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int64)
        end, token = matches[::2], matches[1::2]
        start = end - self._lengths[token] + 1
        word_idx = np.repeat(np.arange(len(word_lengths)), word_lengths)
        within_word = np.flatnonzero(word_idx[start] == word_idx[end])
        # Matches are ordered by end position, so the longest match for each start is written last.
        longest[start[within_word]] = token[within_word]
        return longest

    def _backtrack(self, longest: np.ndarray) -> np.ndarray:
        """Return the token of the final encoding that starts at each character, or ``_none``.

        Merges never cross a boundary that no token spans, so the search restarts at each of these.
        """
        no_token = self._none
        lengths = self._lengths
        offsets = np.arange(len(longest))
        is_boundary = np.append(
            True, np.maximum.accumulate(offsets + lengths[longest]) <= offsets + 1
        )
        token_by_start, token_by_end = np.full((2, len(longest)), no_token)
        dead_end_bits = np.zeros(len(longest) // 8 + 1, np.uint8)
        position = np.flatnonzero(is_boundary[:-1] & (longest != no_token))
        token = longest[position]
        while len(position):
            end = position + lengths[token]
            is_valid = dead_end_bits[end >> 3] >> (end & 7) & 1 == 0
            is_valid &= self._compatible(token_by_end[position], token)
            token_by_start[position] = np.where(is_valid, token, no_token)
            active = np.flatnonzero(~(is_valid & is_boundary[end]))
            position = np.where(is_valid, end, position)
            position = position[active]
            token = token[active]
            is_valid = is_valid[active]
            token_by_end[position[is_valid]] = token[is_valid]
            token = np.where(is_valid, longest[position], self._next_shorter[token])

            while len(exhausted := np.flatnonzero(token == no_token)):
                dead_end = position[exhausted]
                np.bitwise_or.at(
                    dead_end_bits, dead_end >> 3, (1 << (dead_end & 7)).astype(np.uint8)
                )
                position[exhausted] -= lengths[token_by_end[dead_end]]
                token[exhausted] = self._next_shorter[token_by_end[dead_end]]
                token_by_start[position[exhausted]] = no_token
        return token_by_start

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check token pairs for validity. Each cache slot holds one pair, with its result in bit 0."""
        pairs = left * (self._none + 1) + right
        entries = self._verdicts[pairs % REMEMBERED_PAIRS]
        if len(cache_misses := np.flatnonzero(entries >> 1 != pairs)):
            new_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            is_valid = [
                self._survive_merging(*divmod(pair, self._none + 1))
                for pair in new_pairs.tolist()
            ]
            self._verdicts[new_pairs % REMEMBERED_PAIRS] = new_entries = (
                new_pairs << 1 | is_valid
            )
            entries[cache_misses] = new_entries[inverse]
        return entries & 1 == 1

    def _survive_merging(self, left: int, right: int) -> bool:
        """Return whether BPE merging (highest score first, then leftmost) reproduces the token pair."""
        tokens = [
            self._spellings[token_id]
            for token_id in (left, right)
            if token_id != self._none
        ]
        symbols = list("".join(tokens))
        while merges := [
            (-self._scores[first + second], index)
            for index, (first, second) in enumerate(pairwise(symbols))
            if first + second in self._scores
        ]:
            _, index = min(merges)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == tokens
