"""Parse SentencePiece model files and split normalized texts into segments that can be tokenized independently."""

import math
import os
import struct
from collections.abc import Callable, Iterator
from typing import Self

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from riskloom.llm.arrays import distinct
from riskloom.llm.normalization import (
    SPACE,
    SPACE_MARKER,
    AlignedTexts,
    CharacterMap,
    Normalizer,
)
from riskloom.llm.words import from_utf8_buffers, to_utf8_buffers

DEFAULT_MODEL = "piece_bpe_32k.model"

# Field numbers and enum values from the model file's protobuf schema.
PIECE, TRAINER, NORMALIZER = 1, 2, 3
TEXT, SCORE, KIND = 1, 2, 3
MODEL_TYPE = 3
SPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
CHARACTER_MAP = 2
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_SPACES = 4
ESCAPE_SPACES = 5
UNIGRAM, BPE = 1, 2
NORMAL, USER_DEFINED, BYTE = 1, 4, 6

# Path scores stay below 2**17, where float32 adds multiples of this step without rounding error.
EXACT_SCORE_STEP = 1 / 64


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
        if message[offset - 1] < 0x80:
            return value, offset


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        value, offset = (
            _read_varint(message, offset)
            if tag & 7 in (0, 2)
            else (8 if tag & 7 == 1 else 4, offset)
        )
        if tag & 7:
            value, offset = message[offset : offset + value], offset + value
        yield tag >> 3, value


def field(number: int, value: int | float | bytes) -> bytes:
    """Serialize one protobuf field. Appending it to a message overrides the field's existing value."""

    def encode_varint(n: int) -> bytes:
        return (
            bytes([n]) if n < 0x80 else bytes([n & 0x7F | 0x80]) + encode_varint(n >> 7)
        )

    if isinstance(value, bytes):
        return encode_varint(number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(number << 3) + encode_varint(value)


class PieceModel:
    """A parsed unigram or BPE model: ``pieces`` with spaces unescaped, their ``scores`` and ``kinds``, and options."""

    def __init__(self, serialized: bytes):
        self.serialized = serialized
        fields = list(_iter_protobuf_fields(serialized))
        entries = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == PIECE
        ]
        trainer_spec, normalizer_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_number)
                )
            )
            for spec_number in (TRAINER, NORMALIZER)
        )
        self.pieces = [
            entry[TEXT].decode().replace(SPACE_MARKER, " ") for entry in entries
        ]
        self.scores = np.frombuffer(
            b"".join(entry.get(SCORE, bytes(4)) for entry in entries), "<f4"
        )
        self.kinds = np.array([entry.get(KIND, NORMAL) for entry in entries], np.int8)
        self.model_type = trainer_spec.get(MODEL_TYPE, UNIGRAM)
        self.byte_fallback = bool(trainer_spec.get(BYTE_FALLBACK))
        unsupported_whitespace = trainer_spec.get(
            SPACE_AS_SUFFIX
        ) or not normalizer_spec.get(ESCAPE_SPACES, True)
        if (
            self.model_type not in (UNIGRAM, BPE)
            or unsupported_whitespace
            or USER_DEFINED in self.kinds
        ):
            raise ValueError(
                "only unigram and BPE models with leading spaces and no user-defined pieces are supported"
            )
        self.normalizer = Normalizer(
            (
                CharacterMap(normalizer_spec[CHARACTER_MAP])
                if normalizer_spec.get(CHARACTER_MAP)
                else None
            ),
            bool(normalizer_spec.get(ADD_DUMMY_PREFIX, True)),
            bool(normalizer_spec.get(REMOVE_EXTRA_SPACES, True)),
        )
        scores_sum_exactly = (
            not (self.scores % EXACT_SCORE_STEP).any()
            and np.abs(self.scores).max() < 1000
        )
        self.separable = self.model_type == BPE or scores_sum_exactly
        self._cuts = self._safe_cuts()

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a local model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
        ) as file:
            return cls(file.read())

    def with_scores(self, scores: list[float]) -> Self:
        """Return a unigram model with the same vocabulary and the given log-probabilities."""
        fields = list(_iter_protobuf_fields(self.serialized))
        score_iter = iter(scores)
        updated = (
            field(
                number,
                value + field(SCORE, next(score_iter)) if number == PIECE else value,
            )
            for number, value in fields
        )
        return type(self)(
            b"".join(updated) + field(TRAINER, field(MODEL_TYPE, UNIGRAM))
        )

    def as_unigram(self) -> Self:
        """Convert to a unigram model if needed. BPE stores only ranks, so Zipf's law supplies the log-probabilities."""
        if self.model_type == UNIGRAM:
            return self
        ranks = np.arange(1, len(self.pieces) + 1)
        return self.with_scores((-np.log(ranks) - math.log((1 / ranks).sum())).tolist())

    def processor(self, normalizing: bool = True) -> SentencePieceProcessor:
        """Create a ``SentencePieceProcessor``. Pass ``normalizing=False`` for texts that are already normalized."""
        identity_spec = (
            field(CHARACTER_MAP, b"")
            + field(ADD_DUMMY_PREFIX, 0)
            + field(REMOVE_EXTRA_SPACES, 0)
        )
        serialized = (
            self.serialized
            if normalizing
            else self.serialized + field(NORMALIZER, identity_spec)
        )
        return SentencePieceProcessor(model_proto=serialized)

    def segments(self, texts: AlignedTexts) -> tuple[pa.StringArray, np.ndarray]:
        """Return independently encodable segments from ``cut``, or whole texts if the model is not ``separable``."""
        if self.separable:
            return self.cut(texts)
        byte_offsets = distinct(texts.bounds)
        return from_utf8_buffers(texts.data, byte_offsets), np.searchsorted(
            byte_offsets, texts.bounds
        )

    def cut(self, texts: AlignedTexts) -> tuple[pa.StringArray, np.ndarray]:
        """Split texts at boundaries that no piece can span, and return the segments with per-text offsets."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[1:-1] = self._cuts[texts.data[:-1], texts.data[1:]]
        is_boundary[texts.bounds] = True
        byte_offsets = np.flatnonzero(is_boundary)
        return from_utf8_buffers(texts.data, byte_offsets), np.searchsorted(
            byte_offsets, texts.bounds
        )

    def _safe_cuts(self) -> np.ndarray:
        """Build a lookup table of adjacent byte pairs that cross a character boundary and occur in no piece."""
        can_split = np.zeros((256, 256), bool)
        if self.byte_fallback:
            can_split[:, np.arange(256) >> 6 != 2] = True
        else:
            # Consecutive unknown characters merge into one piece, so only split before an in-vocabulary space.
            can_split[:, SPACE] = " " in self.pieces
        data, offsets = to_utf8_buffers(pa.array(self.pieces))
        inner_positions = np.delete(np.arange(len(data)), offsets[:-1])
        can_split[data[inner_positions - 1], data[inner_positions]] = False
        return can_split


class SegmentCache:
    """Per-task result cache. It retains only the first ``max_bytes`` of segments, since common words appear early."""

    def __init__(self, max_bytes: int = 2 << 20):
        self._max_bytes = max_bytes
        self._segments = pa.array([], pa.string())
        self._results = []

    def resolve(
        self, segments: pa.StringArray, compute: Callable[[list[str]], pa.Array]
    ) -> pa.Array:
        """Return one result per segment, calling ``compute`` only on the deduplicated cache misses."""
        n_cached = len(self._segments)
        encoded = pa.concat_arrays([self._segments, segments]).dictionary_encode()
        misses = encoded.dictionary[n_cached:].to_numpy(zero_copy_only=False).tolist()
        results = pa.concat_arrays([*self._results, compute(misses)])
        n_retained = (
            np.searchsorted(
                to_utf8_buffers(encoded.dictionary)[1], self._max_bytes, "right"
            )
            - 1
        )
        self._segments, self._results = encoded.dictionary[:n_retained], [
            results[:n_retained]
        ]
        return results.take(encoded.indices[n_cached:])
