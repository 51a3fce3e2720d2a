"""Test the backtracking encoder and the decoder against the sentencepiece library."""

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.llm import backtracking, piece_codec
from playledger.llm.piece_codec import PieceCodec, decode_documents, encode_documents
from playledger.llm.piece_model import default_model_path, read_piece_model
from tests.builders import row_multiset, make_df
from tests.llm.samples import collect_by_id, make_documents, make_text

many_examples = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "▁",
    "▁a ▁ b",
    "<s></s><unk>",
    "<0x41>",
    "a\r\n\tb\0",
    "灯台 🦊 ｆｕｌｌ",
    "1234.5",
]
EDGE_CASE_TEXTS += [" " * count + "x" for count in range(40)] + [
    " " * count for count in range(70)
]
EDGE_CASE_TEXTS += [char * count for char in "a-=*.#" for count in (2, 3, 7, 33, 100)]


@pytest.fixture(scope="module")
def model():
    return read_piece_model()


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(*model)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model_path())


def assert_matches_library(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts, add_eos=True)
    assert codec.decode(ids).to_pylist() == library.decode(ids.to_pylist())


def test_edge_case_texts_match_sentencepiece(codec, library):
    assert_matches_library(codec, library, EDGE_CASE_TEXTS)


def test_single_and_concatenated_pieces_match_sentencepiece(codec, library, model):
    pieces = list(model.ids)
    assert_matches_library(
        codec, library, pieces + [a + b for a, b in zip(pieces, pieces[::-3])]
    )


def test_very_long_words_match_sentencepiece(codec, library):
    assert_matches_library(
        codec, library, [make_text(1, 20_000).replace(" ", ""), "ab" * 50_000]
    )


def test_full_caches_do_not_affect_output(model, library, monkeypatch):
    monkeypatch.setattr(piece_codec, "CACHED_WORDS", 10)
    monkeypatch.setattr(backtracking, "REMEMBERED_PAIRS", 7)
    small_cache_codec = PieceCodec(*model)
    for seed in range(3):
        assert_matches_library(
            small_cache_codec, library, [make_text(seed, 500), *EDGE_CASE_TEXTS]
        )


@many_examples
@given(st.text() | st.text("aeinrst  ▁\n-="))
def test_arbitrary_text_matches_sentencepiece(codec, library, text):
    assert_matches_library(codec, library, [text])


@many_examples
@given(
    st.lists(st.integers(3, 300) | st.integers(3, 31_999) | st.just(0)), st.booleans()
)
def test_decoding_arbitrary_ids_matches_sentencepiece(codec, library, ids, add_bos_eos):
    ids = [1, *ids, 2] if add_bos_eos else ids
    assert codec.decode(pa.array([ids], pa.list_(pa.int32())))[
        0
    ].as_py() == library.decode(ids)


def test_document_encode_decode_round_trip(spark, model, library):
    texts = [make_text(1), "  two\nlines ", "灯 🦊", "", None]
    encoded_df = encode_documents(make_documents(spark, texts), model)
    assert {n: record.ids for n, record in collect_by_id(encoded_df).items()} == {
        n: library.encode(text or "", add_eos=True) for n, text in enumerate(texts)
    }
    assert row_multiset(decode_documents(encoded_df, model)) == {
        (n, text or ""): 1 for n, text in enumerate(texts)
    }


def test_null_token_ids_decode_to_empty_string(spark, model, library):
    rows = [(1, None), (2, []), (None, [None, *library.encode("hello")])]
    decoded_df = decode_documents(
        make_df(spark, "doc_id long, ids array<int>", rows), model
    )
    assert row_multiset(decoded_df) == {(1, ""): 1, (2, ""): 1, (None, "hello"): 1}
