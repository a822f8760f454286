"""Cross-document line deduplication using a sharded minimal perfect hash index.

Lines are counted by 128-bit hash in a single aggregation. Hashes that occur more than once are partitioned into
shards, and a task writes each shard to the shared folder. A shard contains a perfect hash and, for each slot, a
16-bit tag and a record of fingerprint, count and lowest document ID. This takes about 27 bytes per line.

Tasks scanning the documents probe those arrays in place through a fixed-size page cache. Non-duplicate lines are
rejected using the hash and tags, which make up a tenth of the index. Regardless of index size, no text is
shuffled, no join or broadcast is needed, and each lookup reads at most a few pages.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    get_list_offsets,
    offsets_to_parent_indices,
    find_run_offsets,
)
from riskloom.llm.batches import (
    Columns,
    flat_map_batches,
    id_and_text_columns,
    with_kernel_columns,
)
from riskloom.llm.paged_files import (
    CACHE_BYTES,
    PagedArrayReader,
    create_array_folder,
    write_array,
)
from riskloom.llm.perfect_hash import PerfectHash, find_slots
from riskloom.llm.words import WHITE_SPACE
from riskloom.sources.checkpoints import checkpoint_with_metrics

LINES_PER_SHARD = 250_000

# A shard starts with a header containing the tag and record offsets, followed by the perfect hash.
_TAGS_AT, _RECORDS_AT, _HEADER_WORDS = range(3)
_FINGERPRINT, _COUNT, _OWNER, _RECORD_WORDS = range(4)
_TAG_BITS = 16
_TAGS_PER_WORD = 64 // _TAG_BITS


class _LineBatch:
    """A batch split into lines. Keys at ``positions`` meet ``min_chars`` and are hashed into ``high`` and ``low``."""

    def __init__(self, batch: pa.RecordBatch, min_chars: int):
        lines = pc.split_pattern(batch["text"].cast(pa.string()), "\n")
        self.lines = lines.flatten()
        self.bounds = get_list_offsets(lines)
        keys = pc.ascii_lower(pc.ascii_trim(self.lines, WHITE_SPACE))
        rows = offsets_to_parent_indices(self.bounds)
        has_id = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        self.positions = np.flatnonzero(
            (pc.utf8_length(keys).to_numpy() >= min_chars) & has_id[rows]
        )
        self.rows = rows[self.positions]
        self.doc_ids = batch["doc_id"].fill_null(0).to_numpy()[self.rows]
        eligible_keys = (
            keys.take(self.positions).cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        self.high, self.low = (
            np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, eligible_keys)), "<u8")
            .reshape(-1, 2)
            .T
        )


@dataclass(frozen=True)
class LineIndex:
    """Index of a corpus's duplicate lines, stored as one file per shard in ``folder`` and totalling ``n_bytes``."""

    folder: str
    n_shards: int
    n_bytes: int
    min_chars: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        min_chars: int = 10,
        lines_per_shard: int = LINES_PER_SHARD,
    ) -> Self:
        """Index every line key of at least ``min_chars`` code points that occurs in two or more rows.

        The shared folder must be on a filesystem Arrow supports: a mounted disk, HDFS, S3, GCS or Azure storage.
        """
        duplicates, metrics = checkpoint_with_metrics(
            _hash_lines(docs, min_chars)
            .groupBy("high", "low")
            .agg(F.count("*").alias("count"), F.min("doc_id").alias("owner"))
            .where("count > 1")
        )
        spark = docs.sparkSession
        n_shards = max(math.ceil(metrics["n"] / lines_per_shard), 1)
        folder = create_array_folder(spark, "lines")

        def write_shard(rows: pa.Table) -> pa.Table:
            shard_data = _serialize_shard(rows.drop_null())
            write_array(folder, rows["shard"][0].as_py(), shard_data)
            return pa.table({"n_bytes": [shard_data.nbytes]})

        # Write empty shards too, so a missing file is always an error rather than a lookup miss.
        shard_ids = spark.range(n_shards, numPartitions=1).toDF("shard")
        sharded_duplicates = duplicates.withColumn("shard", F.pmod("high", n_shards))
        shards = sharded_duplicates.unionByName(
            shard_ids, allowMissingColumns=True
        ).groupBy("shard")
        shard_sizes = shards.applyInArrow(write_shard, "n_bytes long")
        return cls(
            folder, n_shards, shard_sizes.agg(F.sum("n_bytes")).first()[0], min_chars
        )


def dedup_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    min_documents: int = 2,
    cache_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Remove cross-document duplicate lines from ``text``, and add ``n_lines`` (original count) and ``n_dropped``.

    Text is split on newlines. A line's deduplication key is the line with surrounding whitespace trimmed and A-Z
    lowercased. An indexed key found in at least ``min_documents`` documents is kept only in the document with the
    lowest ``doc_id``, which retains every occurrence. By default the index is built from ``docs``. Each task
    caches at most ``cache_bytes`` of it.

    Null or empty text counts as one empty line and is returned as an empty string. Each document is processed by a
    single task, with time and memory linear in its length. Rows with a null ``doc_id`` are not counted and keep all
    their lines. Duplicate rows are counted separately and produce the same result. Existing output columns are
    overwritten, other columns are preserved, and empty input gives empty output.
    """
    remover = _DuplicateLineRemover(
        index or LineIndex.build(docs), min_documents, cache_bytes
    )
    return with_kernel_columns(
        docs,
        remover,
        "text string, n_lines long, n_dropped long",
        *id_and_text_columns(),
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return a ``(doc_id, high, low)`` row for each distinct line key in each document."""

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        lines = _LineBatch(batch, min_chars)
        order = np.lexsort([lines.low, lines.rows])
        unique_indices = order[
            find_run_offsets(lines.rows[order], lines.low[order], lines.high[order])[
                :-1
            ]
        ]
        high = lines.high[unique_indices].view(np.int64)
        low = lines.low[unique_indices].view(np.int64)
        return {"doc_id": lines.doc_ids[unique_indices], "high": high, "low": low}

    return flat_map_batches(
        docs.select(*id_and_text_columns()),
        hash_batch,
        "doc_id long, high long, low long",
    )


def _fingerprint_tags(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints >> (64 - _TAG_BITS)).astype("<u2")


def _serialize_shard(lines: pa.Table) -> np.ndarray:
    high, low, count, owner = (
        lines[name].to_numpy().view(np.uint64)
        for name in ("high", "low", "count", "owner")
    )
    perfect_hash = PerfectHash.build(high, low)
    slot_order = np.argsort(perfect_hash.slots(high, low))
    tags = np.pad(
        _fingerprint_tags(low[slot_order]), (0, -len(low) % _TAGS_PER_WORD)
    ).view("<u8")
    sections = [
        perfect_hash.stored(),
        tags,
        np.column_stack([low, count, owner])[slot_order].ravel(),
    ]
    header = _HEADER_WORDS + sizes_to_offsets(list(map(len, sections)))[1:-1]
    return np.concatenate([header.view(np.uint64), *sections])


@dataclass
class _DuplicateLineRemover:
    index: LineIndex
    min_documents: int
    cache_bytes: int

    @cached_property
    def _arrays(self) -> PagedArrayReader:
        return PagedArrayReader(self.index.folder, self.cache_bytes)

    def __call__(self, batch: pa.RecordBatch) -> Columns:
        lines = _LineBatch(batch, self.index.min_chars)
        retained_indices = np.delete(np.arange(len(lines.lines)), self._dropped(lines))
        offsets = np.searchsorted(retained_indices, lines.bounds)
        n_lines = np.diff(lines.bounds)
        text = pc.binary_join(
            to_list_array(lines.lines.take(retained_indices), offsets), "\n"
        )
        return {
            "text": text,
            "n_lines": n_lines,
            "n_dropped": n_lines - np.diff(offsets),
        }

    def _dropped(self, lines: _LineBatch) -> np.ndarray:
        """Return the positions of duplicate lines owned by another document. Lookups are vectorized across shards."""
        read = self._arrays.read
        shard_ids = lines.high.view(np.int64) % self.index.n_shards

        def read_section(
            header_field: int, probes: np.ndarray, offsets: np.ndarray
        ) -> np.ndarray:
            return read(
                shard_ids[probes],
                read(shard_ids[probes], np.full_like(probes, header_field)).view(
                    np.int64
                )
                + offsets,
            )

        slots = find_slots(
            lambda probes, offsets: read(shard_ids[probes], _HEADER_WORDS + offsets),
            lines.high,
            lines.low,
        )
        slot_hits = np.flatnonzero(slots >= 0)
        word_offsets, tag_positions = np.divmod(slots[slot_hits], _TAGS_PER_WORD)
        tags = (
            read_section(_TAGS_AT, slot_hits, word_offsets)
            >> (_TAG_BITS * tag_positions).view(np.uint64)
        ).astype(np.uint16)
        candidates = slot_hits[tags == _fingerprint_tags(lines.low[slot_hits])]
        field_offsets = (
            _RECORD_WORDS * slots[candidates] + np.arange(_RECORD_WORDS)[:, None]
        )
        records = read_section(
            _RECORDS_AT, np.tile(candidates, _RECORD_WORDS), field_offsets.ravel()
        ).reshape(field_offsets.shape)
        is_duplicate = (records[_FINGERPRINT] == lines.low[candidates]) & (
            records[_COUNT] >= self.min_documents
        )
        return lines.positions[
            candidates[
                is_duplicate
                & (records[_OWNER].view(np.int64) != lines.doc_ids[candidates])
            ]
        ]
