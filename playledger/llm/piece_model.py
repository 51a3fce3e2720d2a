"""Vocabulary loading for SentencePiece model files."""

import os
import re
from typing import NamedTuple

import sentencepiece

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# Input that normalizers alter: repeated and surrounding spaces, a tab, a ligature, a decomposed accent.
_NORMALIZER_PROBE = " A  b\t\ufb01 e\u0301 "


class PieceModel(NamedTuple):
    """A SentencePiece vocabulary. Pieces use a plain space in place of the whitespace marker."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    special: dict[int, str]
    end_id: int


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def read_piece_model(path: str | None = None) -> PieceModel:
    """Read a BPE model, which must have byte fallback and must not normalize its input.

    The path defaults to ``piece_bpe_32k.model`` in the directory given by ``TOKENIZER_DIR``. Only
    the driver reads the file.
    """
    path = path or default_model_path()
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    model = PieceModel({}, {}, [], {}, processor.eos_id())
    for token_id in range(processor.get_piece_size()):
        if processor.is_byte(token_id):
            model.byte_ids.append(token_id)
        elif processor.is_control(token_id) or processor.is_unknown(token_id):
            model.special[token_id] = processor.decode([token_id])
        else:
            piece = processor.id_to_piece(token_id).replace(SPACE_MARK, " ")
            model.ids[piece] = token_id
            model.scores[piece] = processor.get_score(token_id)

    if len(model.byte_ids) != 256:
        raise ValueError(f"{path} has no byte fallback")
    if processor.normalize(_NORMALIZER_PROBE) != f" {_NORMALIZER_PROBE}".replace(
        " ", SPACE_MARK
    ):
        raise ValueError(f"{path} normalizes its input")
    if any(re.search("[^ ] ", piece) for piece in model.ids):
        raise ValueError(f"{path} has pieces that span words")
    if not set("".join(model.ids)) <= model.ids.keys():
        raise ValueError(
            f"{path} has pieces with characters that are no pieces themselves"
        )
    return model
