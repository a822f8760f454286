"""SentencePiece encoding and decoding, with each piece mapped to its byte offsets in the original text.

Normalization records an alignment from each normalized byte to its source offset. The sentencepiece library then
tokenizes the distinct normalized words, and the cumulative piece lengths are mapped back through the alignment.
"""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskloom.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    get_list_offsets,
    segment_sums,
)
from riskloom.llm.batches import Columns, sanitize_text, with_kernel_columns
from riskloom.llm.normalization import SPACE_MARKER
from riskloom.llm.piece_model import BYTE, PieceModel, SegmentCache
from riskloom.llm.words import from_utf8_buffers, to_utf8_buffers

OUTPUT_TYPES = {
    **dict.fromkeys(("ids", "starts", "ends"), "array<int>"),
    "packed_ids": "binary",
    "decoded": "string",
}


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    add_markers: bool = True,
    outputs: Sequence[str] = ("ids", "starts", "ends"),
) -> DataFrame:
    """Encode each full text exactly as sentencepiece does, and add the requested columns from ``OUTPUT_TYPES``.

    ``starts`` and ``ends`` are each piece's half-open span in the original UTF-8 bytes. When a character or
    normalization rule yields several pieces, the last one gets the span and the others get empty spans, as do the
    BOS and EOS markers. ``packed_ids`` holds the ``ids`` as little-endian 32-bit integers, the training shard format.
    ``decoded`` matches the output of ``decode_pieces`` but avoids a second Python worker per task.

    A null or empty text yields only the markers. Rows are encoded independently, so document ids may be null or
    duplicated. A very long text is encoded in full by one task, using memory proportional to its length.
    Existing output columns are overwritten and other columns are preserved. Empty input returns an empty DataFrame.
    """
    output_schema = ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)
    encoder = _PieceEncoder(model, add_markers, decodes="decoded" in outputs)
    return with_kernel_columns(docs, encoder, output_schema, sanitize_text())


def decode_pieces(df: DataFrame, model: PieceModel, column: str = "ids") -> DataFrame:
    """Decode a column of token ids with sentencepiece, and add the text as ``decoded``.

    A null list decodes to an empty string, and null or out-of-vocabulary ids map to the unknown token. Rows are
    decoded independently. An existing ``decoded`` column is overwritten and other columns are preserved.
    Empty input returns an empty DataFrame.
    """
    processor = model.processor()

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        ids = batch["ids"].flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < processor.vocab_size()), ids, processor.unk_id()
        )
        return {"decoded": _decode_ids(processor, ids, get_list_offsets(batch["ids"]))}

    return with_kernel_columns(
        df, decode_batch, "decoded string", F.col(column).alias("ids")
    )


def _decode_ids(
    processor: SentencePieceProcessor, ids: np.ndarray, offsets: np.ndarray
) -> list[str]:
    return [
        processor.decode(row_ids) if len(row_ids) else ""
        for row_ids in np.split(ids.astype(np.int32), offsets[1:-1])
    ]


class _PieceEncoder:
    def __init__(self, model: PieceModel, add_markers: bool, decodes: bool):
        self._model = model
        self._add_markers = add_markers
        self._cache = SegmentCache()
        self._processor = model.processor(normalizing=False)
        self._decoder = model.processor() if decodes else None
        self._widths = np.where(
            model.kinds == BYTE, 1, pc.binary_length(pa.array(model.pieces))
        ).astype(np.int64)
        if add_markers and min(self._processor.bos_id(), self._processor.eos_id()) < 0:
            raise ValueError("the model has no begin or end piece")

    def __call__(self, batch: pa.RecordBatch) -> Columns:
        normalized = self._model.normalizer.normalize(batch["text"])
        segments, segment_offsets = self._model.segments(normalized)
        pieces = self._cache.resolve(segments, self._segment)
        offsets = get_list_offsets(pieces)[segment_offsets]
        ids, byte_lengths = pieces.flatten().to_numpy().view("<i4").reshape(-1, 2).T

        text_starts = to_utf8_buffers(batch["text"])[1][:-1].astype(np.int32)
        piece_counts = np.diff(offsets)
        starts = normalized.source[
            np.cumsum(byte_lengths, dtype=np.int32) - byte_lengths
        ] - np.repeat(text_starts, piece_counts)
        ends = np.roll(starts, -1)
        text_ends = normalized.source_ends - text_starts
        ends[offsets[1:][piece_counts > 0] - 1] = text_ends[piece_counts > 0]
        if self._add_markers:
            marker_indices = np.column_stack([offsets[:-1], offsets[1:]]).ravel()
            marker_offsets = np.column_stack(
                [np.zeros_like(text_ends), text_ends]
            ).ravel()
            ids = np.insert(
                ids,
                marker_indices,
                [self._processor.bos_id(), self._processor.eos_id()]
                * len(piece_counts),
            )
            starts = np.insert(starts, marker_indices, marker_offsets)
            ends = np.insert(ends, marker_indices, marker_offsets)
            offsets = sizes_to_offsets(piece_counts + 2)
        return {
            "ids": to_list_array(ids, offsets),
            "starts": to_list_array(starts, offsets),
            "ends": to_list_array(ends, offsets),
            "packed_ids": from_utf8_buffers(
                ids.astype("<u4").view(np.uint8), 4 * offsets
            ).view(pa.binary()),
            "decoded": (
                _decode_ids(self._decoder, ids, offsets) if self._decoder else []
            ),
        }

    def _segment(self, segments: list[str]) -> pa.ListArray:
        """Tokenize each segment, packing each piece's id into the low 32 bits and its byte length into the high 32."""
        encoded = self._processor.encode(segments, num_threads=1) if segments else []
        ids = np.fromiter(chain.from_iterable(encoded), np.int64)
        offsets = sizes_to_offsets(list(map(len, encoded)))
        byte_lengths = self._widths[ids]
        for index in np.flatnonzero(
            segment_sums(ids == self._processor.unk_id(), offsets)
        ):
            pieces = self._processor.encode_as_pieces(segments[index])
            byte_lengths[offsets[index] : offsets[index + 1]] = [
                len(piece.replace(SPACE_MARKER, " ").encode()) for piece in pieces
            ]
        return to_list_array(byte_lengths << 32 | ids, offsets)
