"""Test the longest-match automaton against naive greedy matching and the tokenizers library."""

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from playledger.llm.piece_model import read_piece_model
from playledger.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    build_wordpiece_vocabulary,
)
from tests.builders import row_multiset
from tests.llm.samples import collect_by_id, make_documents, make_text

pieces = st.tuples(
    st.sampled_from(["", "##"]), st.text("abc", min_size=1, max_size=4)
).map("".join)


def count_tokens_greedily(vocabulary, word):
    count, prefix = 0, ""
    while word:
        match_length = next(
            (n for n in range(len(word), 0, -1) if prefix + word[:n] in vocabulary),
            None,
        )
        if match_length is None:
            return 0
        count, prefix, word = count + 1, "##", word[match_length:]
    return count


def make_word_piece_tokenizer(vocabulary):
    token_ids = {
        piece: token_id for token_id, piece in enumerate(["[UNK]", *vocabulary])
    }
    tokenizer = Tokenizer(models.WordPiece(token_ids, max_input_chars_per_word=10_000))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.sets(pieces, max_size=40), st.lists(st.text("abc", min_size=1), min_size=10))
def test_automaton_matches_greedy_reference_for_arbitrary_vocabulary(vocabulary, words):
    automaton = LongestMatchAutomaton(vocabulary)
    assert list(map(automaton.pieces, words)) == [
        count_tokens_greedily(vocabulary, word) for word in words
    ]


def test_counts_match_hand_computed_values(spark):
    vocabulary = ["a", "abcdx", "##b", "##c", "##cdy", "##dz", ","]
    counts_df = count_tokens(
        make_documents(spark, ["abcdz, abcdx", "abcd a!", " \n", "", None]), vocabulary
    )
    zero_count_rows = {(n, 0, 0, 0): 1 for n in (2, 3, 4)}
    assert (
        row_multiset(counts_df) == {(0, 3, 6, 0): 1, (1, 3, 3, 2): 1} | zero_count_rows
    )


def test_counts_match_word_piece_tokenizer(spark):
    vocabulary = build_wordpiece_vocabulary(read_piece_model())
    tokenizer = make_word_piece_tokenizer(vocabulary)
    texts = [
        make_text(1, 500),
        "Don't «über-größe» $5+3 ##x a_b",
        "灯台\t🦊x\U00020000",
        "ab" * 400,
    ]
    actual = collect_by_id(count_tokens(make_documents(spark, texts), vocabulary))
    for doc_id, text in enumerate(texts):
        expected = tokenizer.encode(text).ids
        assert (actual[doc_id].n_tokens, actual[doc_id].n_unknown) == (
            len(expected),
            expected.count(0),
        )
