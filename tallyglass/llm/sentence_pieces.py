"""Encode and decode a corpus with a SentencePiece model, in one pass and without a shuffle.

The `sentencepiece` package loads the model and normalizes text. Segmentation uses the streaming
search in `viterbi` for both unigram and byte-pair encoding (BPE) models.
"""

import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col

from tallyglass.llm.arrays import sizes_to_offsets, run_start_mask
from tallyglass.llm.piece_cutter import SubwordTokenizer
from tallyglass.llm.tasks import Columns, apply_text_udf, with_struct_fields
from tallyglass.llm.viterbi import MergeScorer, UnigramScorer

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's space marker, and the text that an unknown piece decodes to.
_SPACE_MARKER = "▁"
_UNKNOWN_TEXT = " ⁇ "

_WORD_PATTERN = re.compile(f"{_SPACE_MARKER}*[^{_SPACE_MARKER}]+|{_SPACE_MARKER}+")


class _Codec:
    """A per-worker encoder and decoder holding the model's vocabulary and a tokenization cache."""

    def __init__(self, serialized: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        self._normalize = model.normalize
        self._added_space = (
            model.normalize("a").removesuffix("a").replace(_SPACE_MARKER, " ")
        )
        self._unknown = model.unk_id()
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = [b""] * len(model)
        for piece_id, piece in enumerate(model.id_to_piece(list(range(len(model))))):
            if model.is_byte(piece_id):
                surfaces[piece_id] = bytes.fromhex(piece[3:5])
                self._byte_ids[surfaces[piece_id][0]] = piece_id
            elif model.is_unknown(piece_id):
                surfaces[piece_id] = _UNKNOWN_TEXT.encode()
            elif not model.is_control(piece_id):
                surfaces[piece_id] = piece.replace(_SPACE_MARKER, " ").encode()
                self._ids[piece] = piece_id
        self._surfaces = pa.array(surfaces)

        scores = {
            piece: model.get_score(piece_id) for piece, piece_id in self._ids.items()
        }
        scorer = UnigramScorer(scores) if _is_unigram(model) else MergeScorer(scores)
        self._words_stay_apart = all(_WORD_PATTERN.fullmatch(piece) for piece in scores)
        self._cutter = SubwordTokenizer(scorer, self._ids_of)

    def encode(self, texts: list[str]) -> pa.ListArray:
        normalized = [self._normalize(text) for text in texts]
        code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), np.uint32)
        text_offsets = sizes_to_offsets(np.array([len(text) for text in normalized]))
        is_boundary = np.zeros(len(code_points) + 1, dtype=bool)
        if self._words_stay_apart:
            is_boundary[1:-1] = (code_points[1:] == ord(_SPACE_MARKER)) & (
                code_points[:-1] != ord(_SPACE_MARKER)
            )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        ids, id_offsets = self._cutter.cut(code_points, word_offsets)
        offsets = id_offsets[np.searchsorted(word_offsets, text_offsets)]
        # Collapse consecutive unknown characters into a single unknown piece.
        extra_unknowns = np.setdiff1d(
            np.flatnonzero((ids == self._unknown) & ~run_start_mask(ids)), offsets
        )
        offsets -= np.searchsorted(extra_unknowns, offsets)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.delete(ids, extra_unknowns)
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        flat_ids = ids.values.fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, self._unknown
        )
        pieces = pa.ListArray.from_arrays(ids.offsets, self._surfaces.take(flat_ids))
        texts = (
            data.decode(errors="replace")
            for data in pc.binary_join(pieces, b"").to_pylist()
        )
        return [text.removeprefix(self._added_space) for text in texts]

    def _ids_of(self, pieces: list[str]) -> list[int]:
        ids = []
        for piece in pieces:
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(
                    self._byte_ids.get(byte, self._unknown) for byte in piece.encode()
                )
        return ids


class PieceModel:
    """A SentencePiece model, read once from a file and broadcast to the workers.

    The path defaults to `DEFAULT_MODEL` in the directory given by the `TOKENIZER_DIR` environment
    variable. User-defined symbols get no special treatment.
    """

    def __init__(self, path: str | None = None):
        model_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        self._serialized = model_path.read_bytes()

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each full text, adding `token_ids`, `n_tokens` and a `round_trip` flag.

        A null or empty text has no ids. Control piece names are treated as ordinary text. The round
        trip fails if normalization changes the text or if it contains U+2581, the space marker.
        """
        get_codec = self._sent_to_workers(docs)

        def encode_texts(batch: pa.Array) -> Columns:
            codec = get_codec()
            texts = batch.fill_null("").to_pylist()
            ids = codec.encode(texts)
            matches = [
                text == decoded
                for text, decoded in zip(texts, codec.decode(ids), strict=True)
            ]
            return {
                "token_ids": ids,
                "n_tokens": ids.value_lengths(),
                "round_trip": matches,
            }

        schema = "token_ids array<int>, n_tokens long, round_trip boolean"
        return with_struct_fields(docs, apply_text_udf(encode_texts, schema))

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode `token_ids` into the `text` column.

        A null list decodes to an empty string. Control ids are skipped, null and out-of-vocabulary
        ids decode as the unknown piece, and invalid UTF-8 bytes become U+FFFD.
        """
        get_codec = self._sent_to_workers(encoded)

        def decode_ids(ids: pa.Array) -> pa.Array:
            return pa.array(get_codec().decode(ids), pa.string())

        ids = coalesce(col("token_ids").try_cast("array<int>"), array())
        return encoded.withColumn("text", arrow_udf(decode_ids, "string")(ids))

    def _sent_to_workers(self, df: DataFrame) -> Callable[[], _Codec]:
        """Broadcast the model and return a function that lazily builds each worker's codec.

        Workers keep broadcast values between tasks, so the codec and its cache are reused.
        """
        broadcast = df.sparkSession.sparkContext.broadcast({"model": self._serialized})

        def get_codec() -> _Codec:
            if "codec" not in broadcast.value:
                broadcast.value["codec"] = _Codec(broadcast.value["model"])
            return broadcast.value["codec"]

        return get_codec


def _is_unigram(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best support, as the package does not expose the type."""
    try:
        model.nbest_encode_as_ids("a", 1)
    except RuntimeError:
        return False
    return True
