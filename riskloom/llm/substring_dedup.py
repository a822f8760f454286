"""Cross-document substring deduplication using seed-and-extend matching.

Seeds come from winnowing (Schleimer et al., 2003): each word window selects its minimum-hash half-length
n-gram as an anchor, so identical windows select the same anchor at the same offset. Occurrences are grouped
by anchor along with their flanking words, and each is extended left and right against the earliest one.
A window that spans a mismatch can only match occurrences with the same mismatch, so those form a subgroup
with its own earliest occurrence. This finds every duplicate without all-pairs comparison within a group.

To avoid skew, an anchor too frequent for one group is replaced by the full windows that selected it. These
are deduplicated within each task, which emits one seed for the earliest document containing the window,
however often it occurs in that document.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    SortedHashes,
    to_list_array,
    sizes_to_offsets,
    span_coverage_mask,
    distinct,
    get_list_offsets,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    segment_sums,
)
from riskloom.llm.batches import (
    Columns,
    flat_map_batches,
    id_and_text_columns,
    map_groups,
    sanitize_text,
    with_kernel_columns,
)
from riskloom.llm.tables import join_results_as_struct, materialize_for_skew_join
from riskloom.llm.words import Words

MAX_GROUP_SIZE = 500

_MAX_CACHED_WINDOWS = 250_000

# A seed represents windows ``first`` through ``last``, relative to word ``origin``: the start of the leftmost
# window that could contain its anchor. ``flanks`` are 32-bit hashes of those windows' words around the anchor.
_SEED_SCHEMA = "anchor long, doc_id long, origin int, first int, last int, flanks array<int>, settled boolean"
_RESULT_SCHEMA = (
    "n_words long, n_removed long, kept_text string,"
    " repeats array<struct<word_start: int, word_end: int, byte_start: int, byte_end: int>>"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, max_group: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_words``, ``n_removed``, ``kept_text`` (the remaining words, joined by single spaces) and ``repeats``
    (the maximal removed spans, as half-open word and byte ranges). Words are split on ASCII whitespace and
    compared by hash. Windows are matched against the original input, before any removal. ``max_group`` only
    controls skew handling for frequent anchors and never affects the result.

    Null or empty text has no words. Duplicates confined to one document are kept. Rows with a null ``doc_id``
    are excluded from matching and keep all their words. Rows sharing a ``doc_id`` are treated as one document
    and have the same positions removed. Existing columns with the output names are overwritten and all others
    are preserved. Empty input returns an empty DataFrame.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    joined, result_col = join_results_as_struct(
        docs, _find_shared_anchors(docs, window, max_group)
    )
    # Null out the text instead of filtering rows, so this join and the final one reuse the same document shuffle.
    candidates = joined.selectExpr(
        "doc_id", f"if({result_col} IS NULL, NULL, text) AS text", f"{result_col}.*"
    )
    # Sort for determinism, so a retried task resolves the same windows as the original attempt.
    candidates = candidates.sortWithinPartitions("doc_id").select(
        *id_and_text_columns(), "shared", "frequent"
    )
    seeds = flat_map_batches(candidates, _SeedGenerator(window), _SEED_SCHEMA)
    spans = map_groups(
        seeds,
        "anchor",
        ["doc_id"],
        partial(_extend_seeds, window),
        "doc_id long, start int, end int",
    )
    joined, result_col = join_results_as_struct(
        docs,
        spans.groupBy("doc_id").agg(
            F.collect_list(F.struct("start", "end")).alias("spans")
        ),
    )
    inputs = [sanitize_text(), F.col(result_col)["spans"].alias("spans")]
    return with_kernel_columns(
        joined, partial(_remove_repeated_windows, window), _RESULT_SCHEMA, *inputs
    ).drop(result_col)


class _Anchors:
    """Winnowed anchors for a batch. Windows starting at words ``first`` to ``last`` share the anchor at ``position``."""

    def __init__(self, words: Words, window: int):
        ngrams = words.ngrams(window // 2)
        ngrams_per_window = window - window // 2 + 1
        rolling_min = ngrams >> 32 << 32 | np.arange(len(ngrams), dtype=np.uint64)
        width = 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        starts = words.ngram_starts(window)
        positions = (rolling_min[starts] & 0xFFFFFFFF).view(np.int64)
        runs = find_run_offsets(positions)
        self.position = positions[runs[:-1]]
        self.first = starts[runs[:-1]]
        self.last = starts[runs[1:] - 1]
        self.hashes, self.rows = ngrams[self.position].view(np.int64), words.text_of(
            self.position
        )


def _find_shared_anchors(docs: DataFrame, window: int, max_group: int) -> DataFrame:
    """Collect each document's anchors that also occur in other documents, split into ``frequent`` and ``shared``."""

    def count_anchors(batch: pa.RecordBatch) -> Columns:
        anchors = _Anchors(Words.split(batch["text"]), window)
        order = np.lexsort([anchors.hashes, anchors.rows])
        runs = find_run_offsets(anchors.rows[order], anchors.hashes[order])
        unique_idx = order[runs[:-1]]
        return {
            "anchor": anchors.hashes[unique_idx],
            "doc_id": batch["doc_id"].take(anchors.rows[unique_idx]),
            "n": np.diff(runs),
        }

    doc_anchors = flat_map_batches(
        docs.select(*id_and_text_columns()).where("doc_id IS NOT NULL"),
        count_anchors,
        "anchor long, doc_id long, n int",
    )
    totals = doc_anchors.groupBy("anchor").agg(
        F.count("*").alias("holders"), F.sum("n").alias("occurrences")
    )
    shared = totals.where("holders > 1").select(
        "anchor", (F.col("occurrences") > max_group).alias("is_frequent")
    )
    return (
        doc_anchors.join(materialize_for_skew_join(shared), "anchor")
        .groupBy("doc_id")
        .agg(
            F.expr("collect_list(anchor) FILTER (WHERE NOT is_frequent) AS shared"),
            F.expr("collect_list(anchor) FILTER (WHERE is_frequent) AS frequent"),
        )
    )


class _SeedGenerator:
    """Generates seeds for a task's documents, caching the smallest ``doc_id`` seen for each frequent window."""

    def __init__(self, window: int):
        self._window = window
        self._earliest: dict[int, int] = {}

    def __call__(self, batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"])
        doc_ids = batch["doc_id"].fill_null(0).to_numpy()
        anchors = _Anchors(words, self._window)
        is_shared, is_frequent = (
            np.isin(anchors.hashes, batch[name].flatten())
            for name in ("shared", "frequent")
        )
        starts = concat_ranges(
            anchors.first[is_frequent], (anchors.last - anchors.first + 1)[is_frequent]
        )
        anchor_seeds, flanks, sizes = self._flanked(words, anchors, is_shared)
        parts = (
            [anchor_seeds, *self._whole_windows(words, doc_ids, starts)]
            if len(starts)
            else [anchor_seeds]
        )
        anchor, rows, origin, first, last, is_resolved = (
            np.concatenate(column)
            for column in zip(
                *(np.broadcast_arrays(*part) for part in parts), strict=True
            )
        )
        return {
            "anchor": anchor,
            "doc_id": doc_ids[rows],
            "origin": origin - words.bounds[rows],
            "first": first,
            "last": last,
            "flanks": to_list_array(
                flanks, sizes_to_offsets(np.pad(sizes, (0, len(anchor) - len(sizes))))
            ),
            "settled": is_resolved,
        }

    def _flanked(
        self, words: Words, anchors: _Anchors, mask: np.ndarray
    ) -> tuple[tuple, np.ndarray, np.ndarray]:
        """Return seeds for the anchors in ``mask``, their flank hashes, and the number of hashes per seed."""
        anchor_len = self._window // 2
        flank_len = self._window - anchor_len
        origin = anchors.position[mask] - flank_len
        hashes = anchors.hashes[mask]
        first = anchors.first[mask] - origin
        last = anchors.last[mask] - origin
        sizes = last - first + flank_len
        columns = concat_ranges(first, sizes)
        word_hashes = words.hashes[
            np.repeat(origin, sizes) + columns + anchor_len * (columns >= flank_len)
        ]
        flank_hashes = np.maximum(
            mix64(word_hashes + np.repeat(hashes, sizes).view(np.uint64)) >> 32, 1
        ).astype(np.int32)
        return (
            (hashes, anchors.rows[mask], origin, first, last, False),
            flank_hashes,
            sizes,
        )

    def _whole_windows(
        self, words: Words, doc_ids: np.ndarray, starts: np.ndarray
    ) -> list[tuple]:
        """Return flankless seeds for windows new to this task, and ``settled`` seeds for runs of known duplicates."""
        if len(self._earliest) > _MAX_CACHED_WINDOWS:
            self._earliest.clear()
        rows = words.text_of(starts)
        hashes = words.ngrams(self._window)[starts].view(np.int64)
        order = np.argsort(doc_ids[rows], kind="stable")
        is_new, is_duplicate = np.zeros((2, len(starts)), bool)
        for index, key, doc_id in np.column_stack(
            [order, hashes[order], doc_ids[rows[order]]]
        ).tolist():
            earliest = self._earliest.get(key)
            if earliest is None or doc_id < earliest:
                self._earliest[key], is_new[index] = doc_id, True
            elif doc_id > earliest:
                is_duplicate[index] = True
        duplicate_starts = starts[is_duplicate]
        runs = find_run_offsets(duplicate_starts - np.arange(len(duplicate_starts)))
        run_rows = rows[is_duplicate][runs[:-1]]
        run_starts = duplicate_starts[runs[:-1]]
        word_offsets = (run_starts - words.bounds[run_rows]).view(np.uint64)
        shuffle_keys = mix64(
            mix64(doc_ids[run_rows].view(np.uint64)) + word_offsets
        ).view(np.int64)
        return [
            (hashes[is_new], rows[is_new], starts[is_new], 0, 0, False),
            (shuffle_keys, run_rows, run_starts, 0, np.diff(runs) - 1, True),
        ]


def _extend_seeds(window: int, seeds: pa.RecordBatch) -> Columns:
    """Return spans of duplicate window start positions. Expects complete anchor groups, each sorted by ``doc_id``."""
    flank_len = window - window // 2
    doc_ids, origin, first, last = (
        seeds[name].to_numpy() for name in ("doc_id", "origin", "first", "last")
    )
    is_resolved = seeds["settled"].to_numpy(zero_copy_only=False)
    offsets = get_list_offsets(seeds["flanks"])
    # Window w covers columns w through w + flank_len - 1; the anchor lies between the two halves of the matrix.
    context = np.zeros((seeds.num_rows, 2 * flank_len), np.int32)
    context[
        offsets_to_parent_indices(offsets), concat_ranges(first, np.diff(offsets))
    ] = (seeds["flanks"].flatten().to_numpy())

    duplicates = [(np.flatnonzero(is_resolved), first[is_resolved], last[is_resolved])]
    rows = np.flatnonzero(~is_resolved)
    group = seeds["anchor"].to_numpy()[rows]
    first = first[rows]
    last = last[rows]
    while len(rows):
        runs = find_run_offsets(group)
        group = offsets_to_parent_indices(runs)
        earliest = rows[runs[group]]
        mismatch_mask = context[rows] != context[earliest]
        left = (
            flank_len - 1 - _common_prefix_length(mismatch_mask[:, flank_len - 1 :: -1])
        )
        right = flank_len + _common_prefix_length(mismatch_mask[:, flank_len:])
        low = np.maximum(first, left + 1)
        high = np.minimum(last, right - flank_len)
        matched = (low <= high) & (doc_ids[rows] > doc_ids[earliest])
        duplicates.append((rows[matched], low[matched], high[matched]))

        first = np.concatenate([first, np.maximum(low, right - flank_len + 1)])
        last = np.concatenate([np.minimum(last, left), last])
        unresolved = first <= last
        rows = np.tile(rows, 2)[unresolved]
        mismatch_pos = np.concatenate([left, right])[unresolved]
        group = (
            np.tile(group, 2)[unresolved] * 2 * flank_len + mismatch_pos << 32
        ) + context[rows, mismatch_pos]
        order = np.lexsort([rows, group])
        rows = rows[order]
        group = group[order]
        first = first[unresolved][order]
        last = last[unresolved][order]

    rows, low, high = (
        np.concatenate(column) for column in zip(*duplicates, strict=True)
    )
    return {
        "doc_id": doc_ids[rows],
        "start": origin[rows] + low,
        "end": origin[rows] + high + 1,
    }


def _common_prefix_length(mismatch_mask: np.ndarray) -> np.ndarray:
    return np.where(
        mismatch_mask.any(axis=1), mismatch_mask.argmax(axis=1), mismatch_mask.shape[1]
    )


def _remove_repeated_windows(window: int, batch: pa.RecordBatch) -> Columns:
    """Remove windows that start within ``spans``, along with any identical windows in the same document."""
    words = Words.split(batch["text"])
    spans = batch["spans"].flatten()
    rows = offsets_to_parent_indices(get_list_offsets(batch["spans"]))
    span_bounds = (
        words.bounds[rows] + np.minimum(spans.field(name), words.counts[rows])
        for name in ("start", "end")
    )
    window_keys = words.ngrams(window) + offsets_to_parent_indices(words.bounds).view(
        np.uint64
    )
    starts = words.ngram_starts(window)
    duplicates, _ = SortedHashes(
        distinct(window_keys[span_coverage_mask(len(words), *span_bounds)])
    ).find(window_keys[starts])
    removed = span_coverage_mask(
        len(words), starts[duplicates], starts[duplicates] + window
    )

    runs = find_run_offsets(removed, offsets_to_parent_indices(words.bounds))
    starts = runs[:-1][removed[runs[:-1]]]
    ends = runs[1:][removed[runs[:-1]]]
    rows = words.text_of(starts)
    removed_spans = {
        "word_start": starts - words.bounds[rows],
        "word_end": ends - words.bounds[rows],
        "byte_start": words.starts[starts] - words.byte_bounds[rows],
        "byte_end": words.ends[ends - 1] - words.byte_bounds[rows],
    }
    return {
        "n_words": words.counts,
        "n_removed": segment_sums(removed, words.bounds),
        "kept_text": words.joined(np.flatnonzero(~removed)),
        "repeats": to_list_array(
            pa.record_batch(removed_spans).to_struct_array(),
            np.searchsorted(starts, words.bounds),
        ),
    }
