"""SentencePiece encoding and decoding, with a source byte span for each encoded piece.

Texts are normalized here to track their alignment. The ``sentencepiece`` library runs with normalization
disabled and only segments the text. Piece boundaries are then mapped back to source offsets.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tapemill.llm.batches import WorkerSingleton, map_text_batches
from tapemill.llm.piece_normalizer import SPACE_MARK, CharacterMap, Normalizer
from tapemill.llm.task_files import read_bytes
from tapemill.llm.word_cache import WordCache, never_cut

# Protobuf field numbers and enum values used in the model file.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BPE = 3, 24, 2
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5

# Appended to a serialized model to clear its character map and disable the dummy prefix and space removal.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

# Token IDs, spans and alignment use about 20 times as much memory as the input text.
_BATCH_BYTES = 2 * 1024 * 1024


def encode_pieces(
    docs: DataFrame, model_file: str, round_trip: bool = False
) -> DataFrame:
    """Encode each row as ``doc_id, ids, starts, ends``, preserving duplicate rows and null IDs.

    Piece ``ids[i]`` covers the text's UTF-8 byte range ``[starts[i], ends[i])``. If one character
    produces several pieces, the last gets its span and the others get empty spans. No BOS or EOS tokens
    are added, so an empty text has no pieces. ``round_trip`` adds the decoded text as ``decoded``.
    """
    codec = WorkerSingleton(
        docs.sparkSession, partial(PieceCodec, read_bytes(model_file))
    )

    def encode(texts: pa.StringArray) -> list[pa.Array]:
        columns = codec.get().encode(texts)
        return [*columns, codec.get().decode(columns[0])] if round_trip else columns

    added_schema = "ids array<int>, starts array<int>, ends array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return map_text_batches(
        docs.select("doc_id", "text"), encode, added_schema, _BATCH_BYTES
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode ``doc_id, ids`` to ``doc_id, text``, skipping null token IDs and treating null arrays as empty."""
    codec = WorkerSingleton(
        encoded.sparkSession, partial(PieceCodec, read_bytes(model_file))
    )

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.get().decode(batch["ids"])}
            )

    df = encoded.select(
        "doc_id", F.coalesce("ids", F.array()).cast("array<int>").alias("ids")
    )
    return df.mapInArrow(decode, df.select("doc_id").schema.add("text", "string"))


class PieceCodec:
    """Batch encoder and decoder for a SentencePiece model."""

    def __init__(self, model: bytes):
        fields = list(_fields(model))
        trainer_spec = _parse_submessage(fields, _TRAINER)
        normalizer_spec = _parse_submessage(fields, _NORMALIZER)
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not normalizer_spec.get(
            _ESCAPE_SPACES, True
        ):
            raise ValueError(
                "only models that mark spaces at the start of a piece are supported"
            )
        pieces = [dict(_fields(value)) for number, value in fields if number == _PIECES]
        protected = [
            piece[_PIECE_TEXT]
            for piece in pieces
            if piece.get(_PIECE_TYPE) == _USER_DEFINED
        ]
        self._normalizer = Normalizer(
            CharacterMap(normalizer_spec.get(_CHARACTER_MAP, b""), protected),
            adds_leading_space=bool(normalizer_spec.get(_ADD_DUMMY_PREFIX, True)),
            squeezes_spaces=bool(normalizer_spec.get(_REMOVE_EXTRA_SPACES, True)),
        )
        self._model = SentencePieceProcessor(model_proto=model)
        self._segmenter = SentencePieceProcessor(model_proto=model + _NO_NORMALIZATION)
        texts = [piece[_PIECE_TEXT] for piece in pieces]
        self._widths = np.array(
            [1 if self._model.is_byte(i) else len(text) for i, text in enumerate(texts)]
        )
        can_split_words = trainer_spec.get(
            _MODEL_TYPE
        ) == _BPE and _respects_word_boundaries([text.decode() for text in texts])
        segment = partial(self._segmenter.encode, num_threads=1)
        self._cache = WordCache(_word_starts if can_split_words else never_cut, segment)

    def encode(self, texts: pa.StringArray) -> list[pa.ListArray]:
        """Return the token IDs, span starts and span ends for each text."""
        normalized, alignments = zip(
            *map(self._normalizer.normalize, texts.cast(pa.binary()).to_pylist())
        )
        ids, offsets = self._cache.encode(pa.array(normalized, pa.binary()))
        starts, ends = np.empty((2, len(ids)), np.int32)
        for text, alignment, (lo, hi) in zip(normalized, alignments, pairwise(offsets)):
            boundaries = alignment[
                np.append(0, np.cumsum(self._widths_of(ids[lo:hi], text)))
            ]
            starts[lo:hi], ends[lo:hi] = boundaries[:-1], boundaries[1:]
        return [
            pa.ListArray.from_arrays(offsets, values) for values in (ids, starts, ends)
        ]

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        id_arrays = (row.values.drop_null().to_numpy() for row in ids)
        return pa.array(
            [self._model.decode(row) if len(row) else "" for row in id_arrays],
            pa.string(),
        )

    def _widths_of(self, ids: np.ndarray, normalized: bytes) -> np.ndarray:
        """Return each piece's normalized byte length. Unknown tokens vary in length, so they require re-encoding."""
        if self._model.unk_id() in ids:
            return np.array(
                [
                    len(piece.encode())
                    for piece in self._segmenter.encode_as_pieces(normalized.decode())
                ]
            )
        return self._widths[ids]


def _respects_word_boundaries(pieces: list[str]) -> bool:
    return SPACE_MARK in pieces and not any(
        SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first byte of each run of space markers."""
    first, second, third = SPACE_MARK.encode()
    mask = np.zeros(len(data), bool)
    mask[:-2] = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    mask[3:] &= ~mask[:-3]
    return mask


def _parse_submessage(
    fields: list[tuple[int, int | bytes]], field_number: int
) -> dict[int, int | bytes]:
    return dict(
        _fields(b"".join(value for number, value in fields if number == field_number))
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    if message[pos] < 0x80:
        return message[pos], pos + 1
    high_bits, end = _read_varint(message, pos + 1)
    return high_bits << 7 | message[pos] & 0x7F, end
