"""SentencePiece encoding and decoding, as a map over documents with no shuffle.

No piece spans a word and the spaces after it, so words are encoded independently (see
``backtracking``) and cached on each worker.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm import corpus
from playledger.llm.backtracking import BacktrackingEncoder
from playledger.llm.batches import cache_per_worker, slice_batches
from playledger.llm.fragments import flatten_binary_array
from playledger.llm.piece_model import SPACE_MARK, PieceModel

SLICE_BYTES = 1 << 20
CACHED_WORDS = 300_000
MAX_CACHED_IDS = 3_000_000

_ID_BYTES = 4
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_documents(
    docs: DataFrame, model: PieceModel, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full text, terminated by the EOS id.

    ``with_decoded`` adds ``decoded``, the round-tripped text, in the same pass. Each input row
    produces one output row. A null or empty text encodes to just the EOS id.
    """
    get_codec = cache_per_worker(docs.sparkSession, PieceCodec, *model)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", max_bytes=SLICE_BYTES):
            columns = {
                "doc_id": batch["doc_id"],
                "ids": get_codec().encode(batch["text"]),
            }
            if with_decoded:
                columns["decoded"] = get_codec().decode(columns["ids"])
            yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return corpus.select_texts(docs).mapInArrow(encode_batches, schema)


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from each row's ``ids``.

    Null ids and control ids produce no text, and each invalid UTF-8 byte is replaced with
    U+FFFD. An out-of-vocabulary id raises an error.
    """
    get_codec = cache_per_worker(encoded.sparkSession, PieceCodec, *model)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": get_codec().decode(batch["ids"])}
            )

    ids = F.array_compact(F.coalesce(F.col("ids").cast("array<int>"), F.array()))
    ids_df = encoded.select(F.col("doc_id").cast("long"), ids.alias("ids"))
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")


class PieceCodec:
    """Encodes and decodes Arrow arrays. It is built from the fields of a ``PieceModel``."""

    def __init__(self, ids, scores, byte_ids, special_tokens, end_id):
        self._encoder = BacktrackingEncoder(ids, scores, byte_ids)
        self._end_id = end_id
        self._cache, self._cached_ids = {}, 0

        surfaces = {token_id: piece.encode() for piece, token_id in ids.items()}
        surfaces |= {token_id: bytes([byte]) for byte, token_id in enumerate(byte_ids)}
        surfaces |= {
            token_id: surface.encode() for token_id, surface in special_tokens.items()
        }
        self._surfaces = pa.array(
            [surfaces[token_id] for token_id in range(len(surfaces))]
        )
        self._silent = {
            token_id for token_id, surface in special_tokens.items() if not surface
        }
        self._spaced = {token_id for piece, token_id in ids.items() if piece[0] == " "}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, word_offsets = _pretokenize(texts)
        words = words.dictionary_encode()
        data, sizes = flatten_binary_array(
            self._packed_ids(words.dictionary).take(words.indices)
        )
        offsets = np.append(0, np.cumsum(sizes))[word_offsets] // _ID_BYTES
        ids = np.insert(data.view(np.int32), offsets[1:], self._end_id)
        return pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().to_numpy()
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        surfaces = pa.ListArray.from_arrays(offsets, self._surfaces.take(flat_ids))
        texts = []
        for raw, (start, end) in zip(
            pc.binary_join(surfaces, b"").to_pylist(), pairwise(offsets)
        ):
            first_id = next(
                (
                    token_id
                    for token_id in flat_ids[start:end]
                    if token_id not in self._silent
                ),
                None,
            )
            texts.append(_characters(raw[1:] if first_id in self._spaced else raw))
        return pa.array(texts, pa.string())

    def _packed_ids(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. The cache is cleared when it is full."""
        if len(self._cache) > CACHED_WORDS or self._cached_ids > MAX_CACHED_IDS:
            self._cache, self._cached_ids = {}, 0
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        if cache_misses := [word for word in words if word not in self._cache]:
            ids, end_offsets = self._encoder.encode(cache_misses)
            packed = ids.tobytes()
            bounds = pairwise([0, *(end_offsets * _ID_BYTES).tolist()])
            self._cache.update(
                zip(cache_misses, [packed[start:end] for start, end in bounds])
            )
            self._cached_ids += len(ids)
        return pa.array(list(map(self._cache.__getitem__, words)), pa.large_binary())


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words with their leading spaces, and return them with per-text offsets.

    Non-empty texts get an extra leading space, the dummy prefix that the model expects.
    """
    texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
    prefixed = pc.if_else(
        pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
    )
    data, sizes = flatten_binary_array(prefixed)
    text_offsets = np.append(0, np.cumsum(sizes))
    is_word_start = np.append(data == ord(" "), True)
    is_word_start[1:] &= data != ord(" ")
    is_word_start[text_offsets] = True
    word_starts = np.flatnonzero(is_word_start)
    buffers = [None, pa.py_buffer(word_starts), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_string(), len(word_starts) - 1, buffers)
    return words, word_starts.searchsorted(text_offsets)


def _characters(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", raw.decode(errors="surrogateescape"))
