"""Unigram token counting without materializing the tokens.

An Aho-Corasick automaton finds vocabulary matches, and a Viterbi pass tracks only the best score and its
piece count at each position, with no backpointers. Behavior matches the sentencepiece library: scores are
summed in single precision, and ties go to the path whose last piece starts first.

Texts are split at boundaries that no piece can span, and the distinct segments are scored in a vectorized pass.
Rounding makes a segment's best path depend on the cumulative score of the preceding text, so the pass also tracks
the best score of any path with a different count. That margin gives the cumulative score up to which the count is
guaranteed. If a text exceeds it, the prefix through that segment is recomputed sequentially with the library's
own arithmetic, so every count is exact.
"""

import math
from array import array
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    segment_sums,
)
from riskloom.llm.batches import (
    SLICE_BYTES,
    Columns,
    sanitize_text,
    with_kernel_columns,
)
from riskloom.llm.piece_model import NORMAL, UNIGRAM, PieceModel, SegmentCache

# Tokenizer constants: an unknown character scores UNKNOWN_PENALTY below the rarest piece, and scores are
# rebased to zero once they exceed SCORE_LIMIT.
UNKNOWN_PENALTY = 10.0
SCORE_LIMIT = 100_000.0

# The vectorized pass takes one step per character of its longest segment, so longer ones are cheaper sequentially.
_SEGMENT_CHARS = 1024
_VECTORIZED_BATCH_CHARS = 1 << 17
_CHUNK_CHARS = 4096


def count_tokens(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``n_tokens``, the unigram token count of the full text, excluding BOS and EOS tokens.

    For a BPE file, pass ``model.as_unigram()``; counts then reflect that unigram model, not the BPE merges.

    Null or empty text has 0 tokens. A very long text is processed by a single task, in time and memory linear
    in its length, and is the most likely to need the sequential fallback, which is about ten times slower. Rows
    are counted independently, so document ids may be null or duplicated. An existing ``n_tokens`` column is
    overwritten and all others are preserved. Empty input returns an empty DataFrame.
    """
    if model.model_type != UNIGRAM:
        raise ValueError("Viterbi counts need a unigram model")
    return with_kernel_columns(
        docs,
        _UnigramTokenCounter(model),
        "n_tokens long",
        sanitize_text(),
        slice_bytes=4 * SLICE_BYTES,
    )


class _UnigramTokenCounter:
    def __init__(self, model: PieceModel):
        self._model = model
        self._cache = SegmentCache(4 << 20)
        normal_ids = np.flatnonzero(model.kinds == NORMAL)
        self._automaton = ahocorasick.Automaton()
        for piece_id in normal_ids.tolist():
            self._automaton.add_word(model.pieces[piece_id], piece_id)
        self._automaton.make_automaton()
        self._lengths = np.array(list(map(len, model.pieces)))
        self._longest = int(self._lengths[normal_ids].max())
        self._unknown_score = float(
            model.scores[normal_ids].min() - np.float32(UNKNOWN_PENALTY)
        )
        self._largest_step = max(
            abs(self._unknown_score), float(np.abs(model.scores[normal_ids]).max())
        )

    def __call__(self, batch: pa.RecordBatch) -> Columns:
        segments, offsets = self._model.cut(
            self._model.normalizer.normalize(batch["text"])
        )
        counts, abs_scores, limits = (
            field.to_numpy()
            for field in self._cache.resolve(segments, self._judge).flatten()
        )
        totals = segment_sums(counts, offsets)
        prefix_scores = np.cumsum(abs_scores, dtype=np.float64) - abs_scores
        near_ties = np.flatnonzero(limits <= SCORE_LIMIT)
        rows = np.searchsorted(offsets, near_ties, "right") - 1
        # A 1% tolerance covers the rounding error that a cumulative score accrues before it is rebased.
        needs_recount = (
            1.01 * (prefix_scores[near_ties] - prefix_scores[offsets[rows]])
            >= limits[near_ties]
        )
        for row, last in dict(
            zip(
                rows[needs_recount].tolist(),
                near_ties[needs_recount].tolist(),
                strict=True,
            )
        ).items():
            prefix_count = self._replay(
                "".join(segments[offsets[row] : last + 1].to_pylist())
            )
            totals[row] = prefix_count + counts[last + 1 : offsets[row + 1]].sum()
        return {"n_tokens": totals}

    def _judge(self, segments: list[str]) -> pa.StructArray:
        """Return each segment's token count, absolute score, and the cumulative score below which the count is exact."""
        texts = np.array(segments, object)
        sizes = np.array(list(map(len, segments)), np.int64)
        counts = np.zeros(len(texts), np.int32)
        scores = np.zeros(len(texts))
        margins = np.zeros(len(texts))
        scores[sizes > _SEGMENT_CHARS] = SCORE_LIMIT
        short_idx = np.flatnonzero(sizes <= _SEGMENT_CHARS)
        for batch_idx in np.split(
            short_idx,
            find_run_offsets(np.cumsum(sizes[short_idx]) // _VECTORIZED_BATCH_CHARS)[
                1:-1
            ],
        ):
            counts[batch_idx], scores[batch_idx], margins[batch_idx] = self._best_paths(
                texts[batch_idx], sizes[batch_idx]
            )
        # Each of the two paths accrues at most half a ULP of error per character, and a float32 spans 2**24 ULPs.
        with np.errstate(divide="ignore"):
            max_safe_ulp = 2 ** (np.ceil(np.log2(margins / sizes)) - 1)
        limits = 2**24 * max_safe_ulp - 2 * sizes * self._largest_step
        fields = [counts, np.abs(scores).astype(np.float32), limits.astype(np.float32)]
        return pa.StructArray.from_arrays(fields, ["count", "drift", "limit"])

    def _best_paths(
        self, segments: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run vectorized Viterbi and return each best path's count, score, and margin over paths with other counts.

        A path's state is twice its count, plus one if it ends in an unknown piece that the next would merge into.
        """
        text = "".join(segments)
        offsets = sizes_to_offsets(sizes)
        match_ends, piece_ids = (
            np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int64)
            .reshape(-1, 2)
            .T
        )
        unknown_pos = np.delete(
            np.arange(len(text)), match_ends[self._lengths[piece_ids] == 1]
        )
        unknown_counts = [
            len(text[pos].encode()) if self._model.byte_fallback else 1
            for pos in unknown_pos
        ]
        n_added = np.append(
            np.ones_like(match_ends), np.array(unknown_counts, np.int64)
        )
        scores = np.append(
            self._model.scores[piece_ids],
            np.full(len(unknown_pos), self._unknown_score),
        )
        lengths = np.append(self._lengths[piece_ids], np.ones_like(unknown_pos))
        match_ends = np.append(match_ends, unknown_pos)
        is_mergeable = (np.arange(len(match_ends)) >= len(piece_ids)) & (
            not self._model.byte_fallback
        )

        # A segment's lattice has a node before each character and one after the last. Edges that start at the
        # same depth never share a target node.
        depths = concat_ranges(0, sizes)[match_ends] + 1 - lengths
        targets = match_ends + offsets_to_parent_indices(offsets)[match_ends] + 1
        node_offsets = sizes_to_offsets(sizes + 1)
        best = np.full(node_offsets[-1], -np.inf)
        runner_up = np.full(node_offsets[-1], -np.inf)
        states = np.zeros(node_offsets[-1], np.int64)
        best[node_offsets[:-1]] = 0
        valid_edges = np.flatnonzero(depths >= 0)
        valid_edges = valid_edges[
            np.argsort(depths[valid_edges].astype(np.uint16), kind="stable")
        ]
        for edges in np.split(valid_edges, find_run_offsets(depths[valid_edges])[1:-1]):
            end = targets[edges]
            start = targets[edges] - lengths[edges]
            score = best[start] + scores[edges]
            prev_state = states[start]
            state = (
                2
                * (
                    prev_state // 2
                    + n_added[edges]
                    - (prev_state & is_mergeable[edges])
                )
                + is_mergeable[edges]
            )
            discarded_score = np.where(
                state == states[end], -np.inf, np.minimum(score, best[end])
            )
            runner_up[end] = np.maximum.reduce(
                [runner_up[end], runner_up[start] + scores[edges], discarded_score]
            )
            states[end], best[end] = np.where(
                score > best[end], state, states[end]
            ), np.maximum(score, best[end])
        ends = node_offsets[1:] - 1
        return states[ends] // 2, best[ends], best[ends] - runner_up[ends]

    def _matches(self, text: str) -> list[list[tuple[int, float]]]:
        """Return the length and score of the pieces starting at each position, shortest first."""
        matches_by_start = [[] for _ in text]
        for match_end, piece_id in self._automaton.iter(text):
            length = self._lengths.item(piece_id)
            matches_by_start[match_end + 1 - length].append(
                (length, self._model.scores.item(piece_id))
            )
        return matches_by_start

    def _replay(self, text: str) -> int:
        """Count tokens with a sequential Viterbi pass from the start of a text, matching the tokenizer's rounding."""
        best = array("f", [0.0]) + array("f", [-math.inf]) * len(text)
        rounded = array("f", [0.0])
        counts = array("i", [0]) * len(best)
        unknown_end = -1
        for chunk_start in range(0, len(text), _CHUNK_CHARS):
            matches = self._matches(
                text[chunk_start : chunk_start + _CHUNK_CHARS + self._longest]
            )
            for start, pieces in enumerate(matches[:_CHUNK_CHARS], chunk_start):
                prefix_score = best[start]
                count = counts[start] + 1
                if abs(prefix_score) > SCORE_LIMIT:
                    for pos in range(start, min(start + self._longest, len(best))):
                        best[pos] -= prefix_score
                    prefix_score = 0.0
                if not pieces or pieces[0][0] > 1:
                    rounded[0] = prefix_score + self._unknown_score
                    if rounded[0] > best[start + 1]:
                        # An unknown character uses byte fallback, or else merges into a directly preceding unknown piece.
                        n_added = (
                            len(text[start].encode())
                            if self._model.byte_fallback
                            else unknown_end != start
                        )
                        best[start + 1], counts[start + 1], unknown_end = (
                            rounded[0],
                            counts[start] + n_added,
                            start + 1,
                        )
                for length, score in pieces:
                    rounded[0] = prefix_score + score
                    if rounded[0] > best[start + length]:
                        best[start + length], counts[start + length] = rounded[0], count
        return counts[-1]
