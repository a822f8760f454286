"""Chosen Path trees over MinHash tokens (Christiani, Pagh and Sivertsen, 2018).

Each node uses its hash to select ``1 / similarity`` token positions on average. For each position, a document
descends to the child keyed by its token there. Two documents match at a position with probability equal to
their Jaccard similarity, so similar pairs keep sharing about one node per level while other pairs diverge.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    SortedHashes,
    get_list_offsets,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
)
from riskloom.llm.batches import Columns, flat_map_batches
from riskloom.operators.tables import union_all
from riskloom.sources.checkpoints import checkpoint, checkpoint_with_metrics

N_TOKENS = 128

# Keep batches small, because each document expands to hundreds of paths.
_SLICE_BYTES = 1 << 18

_MULTIPLIERS = mix64(np.arange(1, N_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1


def compute_minhash_tokens(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a 16-bit MinHash token for each set of shingle hashes under each of ``N_TOKENS`` permutations."""
    non_empty = np.diff(offsets) > 0
    starts = offsets[:-1][non_empty]
    hashes = shingles.astype(np.uint32)
    tokens = np.zeros((len(non_empty), N_TOKENS), np.uint16)
    tokens[non_empty] = np.column_stack(
        [
            np.minimum.reduceat(hashes * multiplier, starts)
            for multiplier in _MULTIPLIERS
        ]
    )
    return tokens


@dataclass(frozen=True)
class ForestConfig:
    """Parameters of the Chosen Path search.

    A node with more than ``leaf_size`` documents is expanded by ``stride`` more levels, down to ``max_depth``.
    ``recall`` is the probability that a pair exactly at the threshold still shares a node at that depth. Pairs
    that are more similar, or that reach a leaf earlier, are missed far less often.

    Up to ``broadcast_nodes`` oversized nodes per level are broadcast, so that a large cluster of near-duplicates
    is not shuffled once per path. Above that limit, the nodes are joined to the paths instead.
    """

    recall: float = 0.999
    leaf_size: int = 64
    stride: int = 4
    max_depth: int = 12
    broadcast_nodes: int = 500_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.recall < 1
            or self.max_depth < 1
            or self.max_depth % self.stride
        ):
            raise ValueError(
                "recall must lie between 0 and 1, and max_depth must be a multiple of stride"
            )

    def n_trees(self, similarity: float) -> int:
        """Return the minimum number of independent trees for the target recall, allowing for MinHash sampling error."""
        match_counts = np.arange(N_TOKENS + 1)
        binomial_coeffs = np.array(
            [math.comb(N_TOKENS, count) for count in match_counts], float
        )
        match_pmf = (
            binomial_coeffs
            * similarity**match_counts
            * (1 - similarity) ** (N_TOKENS - match_counts)
        )
        min_children, extra_child_prob = divmod(1 / similarity, 1)
        miss_probs = np.zeros(N_TOKENS + 1)
        for _ in range(self.max_depth):
            child_miss_probs = 1 - match_counts / N_TOKENS * (1 - miss_probs)
            miss_probs = child_miss_probs**min_children * (
                1 - extra_child_prob + extra_child_prob * child_miss_probs
            )
        for tree_count in range(1, 1000):
            if match_pmf @ miss_probs**tree_count <= 1 - self.recall:
                return tree_count
        raise ValueError(
            f"a recall of {self.recall} is out of reach at similarity {similarity}"
        )


def descend(
    tokens: np.ndarray,
    rows: np.ndarray,
    nodes: np.ndarray,
    similarity: float,
    levels: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Descend ``levels`` levels from ``nodes`` for the documents at ``rows``, returning the new row indices and nodes."""
    for _ in range(levels):
        nodes = mix64(nodes + 1)
        n_children = (1 / similarity + (nodes >> 11) / 2.0**53).astype(np.int64)
        rows = np.repeat(rows, n_children)
        branch_hashes = mix64(
            np.repeat(nodes, n_children) + concat_ranges(1, n_children).view(np.uint64)
        )
        nodes = mix64(branch_hashes + tokens[rows, branch_hashes % N_TOKENS])
    return rows, nodes


def find_leaf_members(
    sketches: DataFrame, similarity: float, config: ForestConfig
) -> DataFrame:
    """Given ``(doc_id, tokens, load)``, return the distinct ``(pivot, doc_id, load)`` of all multi-document leaves.

    A small leaf's pivot is its minimum id. A leaf that is still oversized at the maximum depth uses the document
    with the most paths through oversized nodes, since it is the most representative and will match the most members.
    """
    frontier = sketches.withColumn(
        "nodes", F.expr(f"sequence(1L, {config.n_trees(similarity)}L)")
    )
    traversal = _TreeTraversal(similarity, config.stride)
    leaf_dfs = []
    for depth in range(config.stride, config.max_depth + 1, config.stride):
        paths = flat_map_batches(
            frontier,
            traversal.paths,
            "node long, doc_id long, load long, n_paths long",
            _SLICE_BYTES,
        )
        is_max_depth = depth == config.max_depth
        pivot_expr = f"if(count(*) > {config.leaf_size}, min_by(doc_id, struct(-n_paths, doc_id)), min(doc_id))"
        agg_exprs = [
            F.count("*").alias("size"),
            F.expr(pivot_expr if is_max_depth else "min(doc_id)").alias("pivot"),
        ]
        shared_nodes = paths.groupBy("node").agg(*agg_exprs).where("size > 1")
        nodes, metrics = checkpoint_with_metrics(
            shared_nodes, crowded=f"count_if(size > {config.leaf_size})"
        )
        leaf_nodes, oversized_nodes = (
            nodes.where(f"size {op} {config.leaf_size}") for op in ("<=", ">")
        )
        leaf_dfs.append(paths.join(leaf_nodes.hint("merge"), "node"))
        if not metrics["crowded"]:
            break
        if metrics["crowded"] > config.broadcast_nodes:
            oversized_members = paths.join(oversized_nodes.hint("merge"), "node")
            if not is_max_depth:
                next_nodes = oversized_members.groupBy("doc_id").agg(
                    F.collect_set("node").alias("nodes")
                )
                frontier = checkpoint(sketches.join(next_nodes, "doc_id"))
                traversal = replace(traversal, gates=())
        else:
            oversized_table = oversized_nodes.toArrow()
            hashes = oversized_table["node"].to_numpy().view(np.uint64)
            traversal = replace(
                traversal, gates=(*traversal.gates, SortedHashes(np.sort(hashes)))
            )
            assign_pivots = partial(
                traversal.members,
                oversized_table["pivot"].to_numpy()[np.argsort(hashes)],
            )
            oversized_members = flat_map_batches(
                frontier,
                assign_pivots,
                "pivot long, doc_id long, load long",
                _SLICE_BYTES,
            )
        if is_max_depth:
            leaf_dfs.append(oversized_members)
    return union_all(df.select("pivot", "doc_id", "load") for df in leaf_dfs).distinct()


@dataclass(frozen=True)
class _TreeTraversal:
    """A traversal from each document's ``nodes``, pruned after each stride by the matching node filter in ``gates``."""

    similarity: float
    stride: int
    gates: tuple[SortedHashes, ...] = ()

    def _through_gates(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tokens = (
            batch["tokens"].flatten().to_numpy().view(np.uint16).reshape(-1, N_TOKENS)
        )
        rows = offsets_to_parent_indices(get_list_offsets(batch["nodes"]))
        nodes = batch["nodes"].flatten().to_numpy().view(np.uint64)
        for node_filter in self.gates:
            rows, nodes = descend(tokens, rows, nodes, self.similarity, self.stride)
            matched_indices, _ = node_filter.find(nodes)
            rows = rows[matched_indices]
            nodes = nodes[matched_indices]
        return tokens, rows, nodes

    def paths(self, batch: pa.RecordBatch) -> Columns:
        """Return the nodes one stride below the last filter, with each document's path count at that depth."""
        rows, nodes = descend(*self._through_gates(batch), self.similarity, self.stride)
        doc_columns = {name: batch[name].take(rows) for name in ("doc_id", "load")}
        return {
            "node": nodes.view(np.int64),
            **doc_columns,
            "n_paths": np.bincount(rows)[rows],
        }

    def members(self, pivots: np.ndarray, batch: pa.RecordBatch) -> Columns:
        """Return one row per document and distinct pivot of the nodes it reaches in the last filter."""
        _, rows, nodes = self._through_gates(batch)
        rows, pivots = np.unique([rows, pivots[self.gates[-1].find(nodes)[1]]], axis=1)
        return {
            "pivot": pivots,
            **{name: batch[name].take(rows) for name in ("doc_id", "load")},
        }
