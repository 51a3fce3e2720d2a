"""Count WordPiece tokens in linear time without materializing the tokens.

Implements LinMaxMatch (Song et al., "Fast WordPiece Tokenization", 2021). Each node of the
vocabulary trie stores a failure link, followed when the next character has no matching edge, and
the number of tokens emitted by following it. Matching never backtracks over the input.
"""

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from playledger.llm import corpus
from playledger.llm.batches import cache_per_worker, slice_batches, split_words
from playledger.llm.piece_model import PieceModel

CONTINUATION_PREFIX = "##"
SLICE_BYTES = 8 << 20

# Each Unicode punctuation mark or ASCII symbol is treated as a separate word.
_PUNCTUATION = r"\p{P}$+<=>^`|~"
_WORD = regex.compile(f"[^{_PUNCTUATION}]+|[{_PUNCTUATION}]")
_WORD_START, _WORD_REST, _NO_NODE = 0, 1, -1
_COUNT_COLUMNS = ["n_words", "n_tokens", "n_unknown"]


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each untruncated text.

    Words are split on whitespace and punctuation. Continuation pieces are prefixed with ``##`` in
    the vocabulary. A word that greedy matching cannot tokenize counts as one unknown token. There
    is no maximum word length. Each input row yields one row, with zeros for null or empty text.
    """
    get_automaton = cache_per_worker(
        docs.sparkSession, LongestMatchAutomaton, list(vocabulary)
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", max_bytes=SLICE_BYTES):
            words = split_words(batch["text"])
            counts = np.array(
                list(map(get_automaton().tally, words.distinct.to_pylist())), float
            )
            totals = [
                np.bincount(words.row, column[words.index], batch.num_rows).astype(
                    np.int64
                )
                for column in counts.reshape(-1, len(_COUNT_COLUMNS)).T
            ]
            yield pa.record_batch(
                [batch["doc_id"], *totals], ["doc_id", *_COUNT_COLUMNS]
            )

    schema = ", ".join(f"{name} long" for name in ["doc_id", *_COUNT_COLUMNS])
    return corpus.select_texts(docs).mapInArrow(count_partition_tokens, schema)


def build_wordpiece_vocabulary(model: PieceModel) -> list[str]:
    """Convert a SentencePiece vocabulary to WordPiece. Any one-character piece may start a word."""
    initial_pieces = {piece[1:] for piece in model.ids if piece[0] == " "}
    characters = {piece for piece in model.ids if len(piece) == 1}
    continuation_pieces = {CONTINUATION_PREFIX + piece for piece in model.ids}
    return sorted(
        piece
        for piece in initial_pieces | characters | continuation_pieces
        if piece.split() == [piece]
    )


class LongestMatchAutomaton:
    """A trie with failure links and separate roots for word-initial and continuation pieces."""

    def __init__(self, vocabulary: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary if piece}
        self._failure = [_NO_NODE] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_WORD_START, _WORD_REST])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                link = (
                    (_WORD_REST, 1)
                    if node in terminal_nodes
                    else self._inherit(parent, character)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    def pieces(self, word: str) -> int:
        """Return the number of tokens in ``word``, or 0 if greedy matching cannot tokenize it."""
        edges = self._edges
        failure_links = self._failure
        pop_counts = self._popped
        node, count = _WORD_START, 0
        for character in word:
            while character not in edges[node]:
                node, count = failure_links[node], count + pop_counts[node]
                if node == _NO_NODE:
                    return 0
            node = edges[node][character]
        while node != _WORD_REST:
            node, count = failure_links[node], count + pop_counts[node]
            if node == _NO_NODE:
                return 0
        return count

    def tally(self, text: str) -> tuple[int, int, int]:
        """Count the words, tokens and unknown words in a string that contains no whitespace."""
        token_counts = (
            [self.pieces(text)]
            if text.isalnum()
            else list(map(self.pieces, _WORD.findall(text)))
        )
        n_unknown = token_counts.count(0)
        return len(token_counts), sum(token_counts) + n_unknown, n_unknown

    def _insert(self, piece: str) -> int:
        node = _WORD_START
        if piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX:
            node = _WORD_REST
            piece = piece.removeprefix(CONTINUATION_PREFIX)
        for character in piece:
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _inherit(self, parent: int, character: str) -> tuple[int, int]:
        """Compute the failure link and failure pop count of a non-terminal node."""
        node = self._failure[parent]
        pop_count = self._popped[parent]
        while node != _NO_NODE and character not in self._edges[node]:
            node, pop_count = self._failure[node], pop_count + self._popped[node]
        return (
            (_NO_NODE, 0)
            if node == _NO_NODE
            else (self._edges[node][character], pop_count)
        )
