"""Read and write a corpus as one sequence of token ids, in ascending ``doc_id`` order and stored in patched blocks.

The output folder contains two Parquet tables, so it works on any file system and failed tasks can be retried:

- ``frames``: one row of about a megabyte per run of complete documents, with their ids and sizes, the encoded
  ``blocks`` (see ``patched_blocks``) and the ``block_starts`` index. ``offset`` is the frame's token offset
  within its ``part``, the range partition written by one task.
- ``parts``: the global token offset of each partition. It is written last and marks the folder as complete.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sql import literal, named
from riskloom.llm import patched_blocks
from riskloom.llm.arrays import to_list_array, sizes_to_offsets, get_list_offsets
from riskloom.llm.batches import Columns, map_stream, sanitize_text
from riskloom.llm.patched_blocks import BLOCK_SIZE, PERCENTILE
from riskloom.llm.text_encoder import TextEncoder, read_tokenizer
from riskloom.llm.words import from_utf8_buffers
from riskloom.sources.folders import join_path, is_write_complete

FRAME_SCHEMA = (
    "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_sizes array<bigint>,"
    " block_starts array<int>, blocks binary"
)

# Rows are large and already compressed. Small row groups limit reader memory and enable row group skipping.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

# Maps a batch column to its flattened token ids and per-row offsets.
TokenizeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a fully written folder of token files."""

    spark: SparkSession
    folder: str

    def documents(self, packed: bool = False) -> DataFrame:
        """Return one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

        ``ids`` is an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers.
        """
        return map_stream(
            self._frames(),
            partial(_decode_documents, packed=packed),
            _document_schema(packed),
        )

    def documents_between(
        self, first_id: int, last_id: int, packed: bool = False
    ) -> DataFrame:
        """Return the ``documents`` with ``first_id <= doc_id <= last_id``.

        Scans ``doc_ids`` to locate the matching frames, then reads only the relevant row groups and decodes only
        the blocks containing those documents.
        """
        matching_frames = self._frames().where(
            f"array_max(doc_ids) >= {first_id} AND array_min(doc_ids) <= {last_id}"
        )
        decode = partial(_decode_documents, packed=packed, id_range=(first_id, last_id))
        return map_stream(
            self._frames(_frame_range_predicate(matching_frames)),
            decode,
            _document_schema(packed),
        )

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the token ids at positions ``start <= p < stop`` as ``(start, ids)`` chunks.

        Reads only the relevant row groups and decodes only the blocks that overlap the range.
        """
        overlap_predicate = f"start < {stop} AND start + n_tokens > {start}"
        first_part, last_part = map(
            literal,
            self._parts()
            .where(overlap_predicate)
            .selectExpr("min(part)", "max(part)")
            .first(),
        )
        matching_frames = self._frames(
            f"part BETWEEN {first_part} AND {last_part}"
        ).where(overlap_predicate)
        frames = self._frames(_frame_range_predicate(matching_frames)).drop(
            "doc_ids", "doc_sizes"
        )
        return map_stream(
            frames,
            partial(_pieces, start=start, stop=stop),
            "start bigint, ids array<bigint>",
        )

    def _parts(self) -> DataFrame:
        if not is_write_complete(self.spark, join_path(self.folder, "parts")):
            raise FileNotFoundError(
                f"{self.folder} holds no token files that were written to their end"
            )
        return self.spark.read.parquet(join_path(self.folder, "parts"))

    def _frames(self, predicate: str = "true") -> DataFrame:
        """Read matching frames and add their global ``start`` offset. The broadcast has one row per write task."""
        parts = F.broadcast(self._parts().drop("n_tokens"))
        frames = (
            self.spark.read.schema(FRAME_SCHEMA)
            .parquet(join_path(self.folder, "frames"))
            .where(predicate)
        )
        return frames.join(parts, "part").withColumn("start", F.expr("start + offset"))


def _document_schema(packed: bool) -> str:
    return f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<bigint>'}"


def _frame_range_predicate(frames: DataFrame) -> str:
    """Build a SQL predicate for Parquet pushdown that covers the range from the first to the last of ``frames``."""
    first, last = frames.selectExpr(
        "min(struct(part, offset))", "max(struct(part, offset))"
    ).first()
    if first is None:
        return "false"
    return (
        f"part BETWEEN {first.part} AND {last.part}"
        f" AND (part > {first.part} OR offset >= {first.offset}) AND (part < {last.part} OR offset <= {last.offset})"
    )


def write_texts(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    percentile: float = PERCENTILE,
) -> TokenFiles:
    """Encode each ``text`` with a tokenizers file, append ``end_id`` and write the token ids to a new folder.

    Texts are range-partitioned by ``doc_id`` in a single shuffle and encoded in the write tasks. Null or empty
    text produces only ``end_id``. Every row is written: null ``doc_id`` values sort first, and rows sharing a
    ``doc_id`` are adjacent and ordered deterministically by text hash. Other columns are ignored, and empty
    input produces an empty sequence. A text is never split across frames, so a task needs memory of about
    60 times the byte size of its longest text.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    def create_encoder() -> TokenizeFn:
        encoder = TextEncoder(tokenizer_json)

        def encode_with_end_id(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            ids, offsets = encoder.encode(texts)
            return np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )

        return encode_with_end_id

    return _write_token_files(docs, sanitize_text(), create_encoder, folder, percentile)


def write_ids(
    docs: DataFrame, folder: str, column: str = "ids", percentile: float = PERCENTILE
) -> TokenFiles:
    """Like ``write_texts``, but for already tokenized input, such as the output of ``encode_pieces``.

    No end id is appended, and null arrays are treated as empty. A token id that is null or outside the
    unsigned 32-bit range fails the job.
    """

    def flatten_ids(id_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return id_lists.flatten().cast(pa.uint32()).to_numpy(), get_list_offsets(
            id_lists
        )

    return _write_token_files(
        docs,
        F.col(column).cast("array<bigint>"),
        lambda: flatten_ids,
        folder,
        percentile,
    )


def _write_token_files(
    docs: DataFrame,
    content: Column,
    encoder_factory: Callable[[], TokenizeFn],
    folder: str,
    percentile: float,
) -> TokenFiles:
    if not 0 < percentile <= 100:
        raise ValueError(
            f"the percentile must be above 0 and at most 100, got {percentile}"
        )
    spark = docs.sparkSession
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), content.alias("content")
    )
    # Include the source partition in the sort key so that even identical rows spread across range partitions.
    tiebreakers = {"variant": F.xxhash64("content"), "origin": F.spark_partition_id()}
    ordered = (
        rows.withColumns(tiebreakers).orderBy("doc_id", *tiebreakers).drop(*tiebreakers)
    )
    frames = map_stream(
        ordered,
        lambda batches: _frames(batches, encoder_factory(), percentile),
        FRAME_SCHEMA,
    )
    frames.write.options(**_PARQUET_OPTIONS).parquet(join_path(folder, "frames"))

    written_frames = spark.read.schema(FRAME_SCHEMA).parquet(
        join_path(folder, "frames")
    )
    parts = written_frames.groupBy("part").agg(*named({"n_tokens": "sum(n_tokens)"}))
    start_expr = "sum(n_tokens) OVER (ORDER BY part) - n_tokens AS start"
    parts.selectExpr("*", start_expr).write.parquet(join_path(folder, "parts"))
    return TokenFiles(spark, folder)


def _frames(
    batches: Iterator[pa.RecordBatch], tokenize: TokenizeFn, percentile: float
) -> Iterator[Columns]:
    offset = 0
    for batch in batches:
        ids, doc_offsets = tokenize(batch["content"])
        blocks, block_starts = patched_blocks.encode(ids, percentile)
        yield {
            "part": [TaskContext.get().partitionId()],
            "offset": [offset],
            "n_tokens": [len(ids)],
            "doc_ids": to_list_array(batch["doc_id"], [0, batch.num_rows]),
            "doc_sizes": [np.diff(doc_offsets)],
            "block_starts": [block_starts.astype(np.int32)],
            "blocks": [blocks],
        }
        offset += len(ids)


def _iter_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _read_token_ids(frame: pa.StructScalar, start: int, stop: int) -> np.ndarray:
    """Decode a frame's token ids at positions ``[start, stop)`` using its block index."""
    block_starts = frame["block_starts"].values.to_numpy()[
        start // BLOCK_SIZE : -(-stop // BLOCK_SIZE)
    ]
    return patched_blocks.decode(frame["blocks"].as_py(), block_starts)[
        start % BLOCK_SIZE :
    ][: stop - start]


def _decode_documents(
    batches: Iterator[pa.RecordBatch],
    packed: bool,
    id_range: tuple[int, int] | None = None,
) -> Iterator[Columns]:
    for frame in _iter_frames(batches):
        doc_ids = frame["doc_ids"].values
        sizes = frame["doc_sizes"].values.to_numpy()
        skipped_tokens = 0
        if id_range:
            non_null_ids = doc_ids.drop_null().to_numpy()
            first = doc_ids.null_count + np.searchsorted(non_null_ids, id_range[0])
            stop = doc_ids.null_count + np.searchsorted(
                non_null_ids, id_range[1], "right"
            )
            if first >= stop:
                continue
            doc_ids, sizes, skipped_tokens = (
                doc_ids[first:stop],
                sizes[first:stop],
                sizes[:first].sum(),
            )
        ids = _read_token_ids(frame, skipped_tokens, skipped_tokens + sizes.sum())
        doc_offsets = sizes_to_offsets(sizes)
        yield {
            "doc_id": doc_ids,
            "start": frame["start"].as_py() + skipped_tokens + doc_offsets[:-1],
            "n_tokens": sizes,
            "ids": (
                from_utf8_buffers(ids, 4 * doc_offsets).view(pa.binary())
                if packed
                else to_list_array(ids.astype(np.int64), doc_offsets)
            ),
        }


def _pieces(
    batches: Iterator[pa.RecordBatch], start: int, stop: int
) -> Iterator[Columns]:
    for frame in _iter_frames(batches):
        frame_start = frame["start"].as_py()
        local_start = max(start - frame_start, 0)
        local_stop = min(stop - frame_start, frame["n_tokens"].as_py())
        if local_start < local_stop:
            yield {
                "start": [frame_start + local_start],
                "ids": [
                    _read_token_ids(frame, local_start, local_stop).astype(np.int64)
                ],
            }
