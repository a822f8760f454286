"""Histogram-based gradient-boosted tree training, using little more than one Spark job per tree.

Each tree is the greedy least-squares fit to the residuals of the previous trees. Growing it level by level would take
one job per level. Instead, every job also builds histograms for drafts (speculative versions) of the next few trees,
each on the residuals of the preceding drafts. A draft is accepted only after all earlier trees, and only once
histograms of the exact residuals confirm all its splits. Speculation affects the number of jobs, but never the trees.

A draft caches its histograms across jobs, so only the rows below a new split are scanned. The largest subtree there is
skipped and derived from its parent by histogram subtraction. When an earlier draft changes, ``forecast`` immediately
estimates the effect on later drafts' histograms. Once the residuals are final, a full scan replaces all estimates.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from riskloom.models import histograms
from riskloom.models.forecast import BinnedSample
from riskloom.models.matrix import TrainingMatrix
from riskloom.settings import Boosting

# Maximum bins per feature and approximate number of training rows sampled for the bin edges, as in Spark ML.
MAX_BINS = 32
EDGE_SAMPLE_ROWS = 10_000

# The sample is also used to forecast histogram changes. Up to this many training rows, jobs are too short to justify
# using more than half of it.
HALF_FORECAST_ROWS = 500_000

# Extra drafts kept beyond one per tree level, so that a draft has time to recover from a mispredicted split.
SPARE_DRAFTS = 2

# Queue positions of the drafts whose histograms are rebuilt after each accepted tree: the first so that it can be
# confirmed, the other to discard accumulated forecast error.
FRESH_PLACES = (0, 3)

# Up to this many training rows per task, job overhead exceeds the scan cost, so every job rebuilds all histograms.
FRESH_DRAFT_ROWS = 30_000

# Intervals, in rounds, for re-caching the running log-odds and for checkpointing them to shared storage.
CACHE_ROUNDS = 10
CHECKPOINT_ROUNDS = 200

# With more tasks than this, histograms are partially aggregated on the executors first.
MAX_TALLIES_TO_DRIVER = 32


class Node(NamedTuple):
    """A tree node with ``n`` sampled rows and their mean residual. Feature bins up to ``last_left_bin`` go ``left``."""

    n: int = 0
    residual: float = 0.0
    gain: float = 0.0
    position: int = -1
    last_left_bin: int = -1
    threshold: float | None = None
    left: "Node | None" = None
    right: "Node | None" = None

    def listed(self, node_id: int = 0, depth: int = 0) -> list[tuple["Node", int, int]]:
        """Return the subtree's nodes in preorder, each with its depth and the ID of its right child."""
        if not self.left:
            return [(self, depth, -1)]
        left_nodes = self.left.listed(node_id + 1, depth + 1)
        right_child = node_id + 1 + len(left_nodes)
        return [
            (self, depth, right_child),
            *left_nodes,
            *self.right.listed(right_child, depth + 1),
        ]


# The path from the root to a node: each split's feature index, last left bin, and whether the right branch is taken.
type Route = tuple[tuple[int, int, bool], ...]


@dataclass
class _DraftTree:
    """A speculative tree for one round, with its cached histograms and the candidate splits their counts allow.

    The histograms correspond to the residuals when the sample rows have these ``log_odds``. ``leaves`` holds the
    leaf assigned to each sample row by the tree's ``splits``.
    """

    index: int
    log_odds: np.ndarray
    leaves: np.ndarray
    splits: Sequence[tuple[int, ...]] = ()
    tree: Node = Node()
    tallies: dict[Route, np.ndarray] = field(default_factory=dict)
    choices: dict[Route, "_Choices"] = field(default_factory=dict)


class _Choices(NamedTuple):
    """A node's valid candidate splits, with left and right row counts and the product of the two row fractions."""

    allowed: np.ndarray
    n_left: np.ndarray
    n_right: np.ndarray
    balance: np.ndarray


class _Subtree(NamedTuple):
    """A node whose descendants need no histograms, with the node IDs of its subtree."""

    route: Route
    n: int
    numbers: range


class _MissingHistograms(NamedTuple):
    """The subtrees of a node that lack a histogram. ``rest`` is derived by subtraction instead of being scanned."""

    route: Route
    swept: list[_Subtree]
    rest: _Subtree | None


def _get_child_routes(node: Node, route: Route) -> tuple[Route, Route]:
    return (*route, (node.position, node.last_left_bin, False)), (
        *route,
        (node.position, node.last_left_bin, True),
    )


def get_scale_and_weight(index: int, boosting: Boosting) -> tuple[float, float]:
    """Return the scale from mean residual to tree prediction, and the prediction's weight in half the log-odds.

    As in Spark ML, the first tree predicts the labels as -1 and 1, and the others the gradient of twice the log loss.
    """
    return (4.0, float(boosting.learning_rate)) if index else (2.0, 1.0)


def grow(matrix: TrainingMatrix, boosting: Boosting) -> Iterator[tuple[Node, float]]:
    """Yield each round's tree and validation log loss (0 with no validation rows). Close the iterator to stop early."""
    columns = [
        "split = 'train' AS is_train",
        f"xxhash64(id, {boosting.seed}L) AS token",
        "y",
        "features",
    ]
    rows = matrix.rows.where("split IN ('train', 'val')").selectExpr(*columns)
    splitter = _Splitter.of(_sample_inputs(rows, matrix), matrix.n, boosting)
    binned_df = rows.mapInArrow(
        partial(histograms.binned, thresholds=splitter.thresholds),
        histograms.BINNED_SCHEMA,
    )
    # Every job waits for its largest task, so repartition evenly. Doing so after binning keeps the shuffle small.
    chunks = binned_df.repartition(_tasks(matrix)).rdd
    yield from _run_boosting_rounds(
        chunks.mapPartitions(partial(histograms.blocks, width=matrix.width)),
        matrix,
        splitter,
    )


def _run_boosting_rounds(
    blocks: RDD, matrix: TrainingMatrix, splitter: "_Splitter"
) -> Iterator[tuple[Node, float]]:
    boosting = splitter.boosting
    cached_rdds = [_cache_blocks(blocks)]
    reuse_hists = matrix.n > FRESH_DRAFT_ROWS * blocks.getNumPartitions()
    rounds = 0
    accepted = None
    drafts = []
    settled = []
    log_odds = np.zeros(splitter.sample.n)
    try:
        while accepted or rounds < boosting.max_rounds:
            if len(drafts) < min(
                max(boosting.max_depth + SPARE_DRAFTS, 1), boosting.max_rounds - rounds
            ):
                drafts.append(
                    _DraftTree(
                        rounds + len(drafts), log_odds, np.zeros(len(log_odds), np.intp)
                    )
                )
            for draft_idx, draft in enumerate(drafts):
                if not reuse_hists or (accepted and draft_idx in FRESH_PLACES):
                    draft.tallies.clear()
            missing_by_draft = [splitter.gaps(draft) for draft in drafts]
            flat_drafts = [
                splitter.flat(draft.tree, draft.index, missing)
                for draft, missing in zip(drafts, missing_by_draft, strict=True)
            ]
            val_loss, hists_by_draft = _tally(
                cached_rdds[-1], settled, flat_drafts, splitter
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            if accepted:
                yield accepted, val_loss / histograms.LOSS_SCALE / max(matrix.n_val, 1)

            confirmed = []
            for draft_idx, (draft, missing, hists) in enumerate(
                zip(drafts, missing_by_draft, hists_by_draft, strict=True)
            ):
                # The first draft's residuals are final, so its histograms are exact and must not be forecast.
                confirmed.append(
                    splitter.revise(
                        draft, missing, hists, log_odds if draft_idx else None
                    )
                )
                log_odds = splitter.after(draft)
            if accepted := drafts.pop(0).tree if confirmed and confirmed[0] else None:
                settled, rounds = [
                    *settled,
                    splitter.flat(accepted, rounds),
                ], rounds + 1
            if len(settled) == CACHE_ROUNDS and rounds < boosting.max_rounds:
                cached_rdds.append(
                    _cache_blocks(
                        cached_rdds[-1].map(partial(histograms.advanced, trees=settled))
                    )
                )
                settled = []
                if rounds % CHECKPOINT_ROUNDS == 0:
                    cached_rdds[-1].checkpoint()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _tasks(matrix: TrainingMatrix) -> int:
    """Return the task count. A partial block costs nearly as much as a full one, and other fits may need the cores."""
    return min(
        matrix.rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(matrix.n / histograms.BLOCK_ROWS),
    )


def _cache_blocks(blocks: RDD) -> RDD:
    """Persist blocks deserialized. They are already bytes to the JVM, so serializing them would add a copy per job."""
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _tally(
    blocks: RDD,
    settled: list[histograms.FlatTree],
    drafts: list[histograms.FlatTree],
    splitter: "_Splitter",
) -> histograms.Histograms:
    """Aggregate loss and histograms in one job. The result size depends on depth and feature count, not row count."""
    block_hists = blocks.map(partial(splitter.tallied, settled=settled, drafts=drafts))
    levels = math.ceil(math.log(blocks.getNumPartitions(), MAX_TALLIES_TO_DRIVER))
    return (
        block_hists.treeReduce(histograms.added, levels)
        if levels > 1
        else block_hists.reduce(histograms.added)
    )


def _sample_inputs(rows: DataFrame, matrix: TrainingMatrix) -> np.ndarray:
    """Sample about ``EDGE_SAMPLE_ROWS`` training rows into an array of shape (features, rows)."""
    sample = (
        rows.where(f"is_train AND pmod(token, {matrix.n}) < {EDGE_SAMPLE_ROWS}")
        .select("features")
        .toArrow()
    )
    return (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), matrix.width)
        .T.astype(float)
    )


def _thresholds(features: np.ndarray) -> list[np.ndarray]:
    """Return each feature's split thresholds: midpoints of adjacent values that give roughly equal-frequency bins."""
    thresholds = []
    edge_numbers = np.arange(1, MAX_BINS)
    for column in features:
        values, counts = np.unique(column, return_counts=True)
        cut_indices = np.arange(len(values) - 1)
        if len(values) > MAX_BINS:
            nearest = (counts.cumsum() - counts / 2)[1:].searchsorted(
                edge_numbers * len(column) / MAX_BINS, "right"
            )
            # Shift edges that would coincide at a frequent value to the next cut points.
            cut_indices = np.intersect1d(
                cut_indices,
                np.maximum.accumulate(nearest - edge_numbers) + edge_numbers,
            )
        thresholds.append((values[cut_indices] + values[cut_indices + 1]) / 2)
    return thresholds


@dataclass(frozen=True)
class _Splitter:
    """Selects splits from histograms. ``starts`` holds the offset of each feature's candidates, one per threshold."""

    boosting: Boosting
    thresholds: list[np.ndarray]
    starts: np.ndarray
    positions: np.ndarray
    sample: BinnedSample

    @classmethod
    def of(cls, features: np.ndarray, n: int, boosting: Boosting) -> "_Splitter":
        thresholds = _thresholds(features)
        sizes = list(map(len, thresholds))
        starts = np.cumsum([0, *sizes])
        sample = features[:, :: 1 if n > HALF_FORECAST_ROWS else 2]
        bins = np.array(
            [
                edges.searchsorted(column)
                for edges, column in zip(thresholds, sample, strict=True)
            ],
            np.uint8,
        )
        return cls(
            boosting,
            thresholds,
            starts,
            np.arange(len(sizes)).repeat(sizes),
            BinnedSample(bins, starts),
        )

    @cached_property
    def tallied(self) -> Callable[..., histograms.Histograms]:
        fixed_kwargs = {
            "starts": self.starts,
            "row_fraction": self.boosting.row_fraction,
        }
        return histograms.PrepickledFunction(
            partial(histograms.tallied, **fixed_kwargs)
        )

    def gaps(self, draft: _DraftTree) -> list[_MissingHistograms]:
        """Find the draft's subtrees that have no histogram yet, grouped by the nearest ancestor that has one."""
        subtrees = self._parts(draft.tree)
        if not draft.tallies:
            return [_MissingHistograms((), subtrees, None)]
        by_ancestor: dict[Route, list[_Subtree]] = {}
        for subtree in subtrees:
            ancestor = subtree.route
            while ancestor not in draft.tallies:
                ancestor = ancestor[:-1]
            if ancestor != subtree.route:
                by_ancestor.setdefault(ancestor, []).append(subtree)
        sorted_groups = {
            route: sorted(group, key=lambda subtree: subtree.n)
            for route, group in by_ancestor.items()
        }
        return [
            _MissingHistograms(route, group[:-1], group[-1])
            for route, group in sorted_groups.items()
        ]

    def flat(
        self, tree: Node, index: int, missing: Sequence[_MissingHistograms] = ()
    ) -> histograms.FlatTree:
        """Flatten a round's tree for the executors, with a histogram slot for each subtree to scan in ``missing``."""
        nodes = tree.listed()
        splits = [
            (node_id, node.position, node.last_left_bin, right)
            for node_id, (node, _, right) in enumerate(nodes)
        ]
        step_size = 2 * math.prod(get_scale_and_weight(index, self.boosting))
        steps = step_size * np.array([node.residual for node, _, _ in nodes])
        slots = np.full(len(nodes), -1)
        for slot, subtree in enumerate(
            subtree for group in missing for subtree in group.swept
        ):
            slots[subtree.numbers] = slot
        return {
            "round": index,
            "splits": [split for split in splits if split[-1] >= 0],
            "steps": steps,
            "slots": slots,
        }

    def after(self, draft: _DraftTree) -> np.ndarray:
        """Return the sample's log-odds after applying a draft, and update the draft's cached leaf assignments."""
        tree = self.flat(draft.tree, draft.index)
        if tree["splits"] != draft.splits:
            draft.splits, draft.leaves = tree["splits"], self.sample.leaves(tree)
        return draft.log_odds + tree["steps"].take(draft.leaves)

    def revise(
        self,
        draft: _DraftTree,
        missing: Sequence[_MissingHistograms],
        job_hists: np.ndarray,
        log_odds: np.ndarray | None,
    ) -> bool:
        """Fill in a draft's missing histograms and reselect its best splits. Return True if the draft is confirmed.

        If given the sample's ``log_odds`` after the preceding revised drafts, first adjust the histograms to match.
        A split that changes feature loses its subtrees. One that only changes threshold keeps them provisionally.
        """
        hists, slot_hists = draft.tallies, iter(job_hists.swapaxes(0, 1))
        for group in missing:
            new_hists = {subtree.route: next(slot_hists) for subtree in group.swept}
            if group.rest:
                new_hists[group.rest.route] = hists[group.route] - sum(
                    new_hists.values()
                )
            hists |= new_hists
        if log_odds is not None and not np.array_equal(log_odds, draft.log_odds):
            subtrees = self._parts(draft.tree)
            slots = np.zeros(subtrees[-1].numbers.stop, np.intp)
            for slot, subtree in enumerate(subtrees):
                slots[subtree.numbers] = slot
            self.sample.shift(
                [hists[subtree.route] for subtree in subtrees],
                slots[draft.leaves],
                draft.log_odds,
                log_odds,
            )
            draft.log_odds = log_odds

        def sum_histograms(node: Node, route: Route) -> np.ndarray:
            if self._goes_on(node, route):
                left_route, right_route = _get_child_routes(node, route)
                hists[route] = sum_histograms(node.left, left_route) + sum_histograms(
                    node.right, right_route
                )
            return hists[route]

        def revise_node(old: Node, route: Route, heap_index: int) -> tuple[Node, bool]:
            new = self._best(draft, route, heap_index)
            if not self._goes_on(new, route):
                return new, True
            if new.position != old.position or not self._goes_on(old, route):
                return new, False
            left_route, right_route = _get_child_routes(old, route)
            left, left_confirmed = revise_node(old.left, left_route, 2 * heap_index)
            right, right_confirmed = revise_node(
                old.right, right_route, 2 * heap_index + 1
            )
            is_confirmed = (
                new.last_left_bin == old.last_left_bin
                and left_confirmed
                and right_confirmed
            )
            return new._replace(left=left, right=right), is_confirmed

        sum_histograms(draft.tree, ())
        draft.tree, is_confirmed = revise_node(draft.tree, (), 1)
        # Evict histograms of nodes no longer in the tree, since forecasts would not keep them up to date.
        active_routes = {
            subtree.route[:depth]
            for subtree in self._parts(draft.tree)
            for depth in range(len(subtree.route) + 1)
        }
        draft.tallies = {
            route: hist for route, hist in hists.items() if route in active_routes
        }
        return is_confirmed

    def _parts(self, node: Node, route: Route = (), node_id: int = 0) -> list[_Subtree]:
        if not self._goes_on(node, route):
            return [
                _Subtree(route, node.n, range(node_id, node_id + len(node.listed())))
            ]
        left_route, right_route = _get_child_routes(node, route)
        left_subtrees = self._parts(node.left, left_route, node_id + 1)
        return left_subtrees + self._parts(
            node.right, right_route, left_subtrees[-1].numbers.stop
        )

    def _goes_on(self, node: Node, route: Route) -> bool:
        """Return whether a node has a child that is eligible for splitting."""
        return bool(node.left) and self._may_split(
            max(node.left.n, node.right.n), len(route) + 1
        )

    def _may_split(self, n: int, depth: int) -> bool:
        return (
            depth < self.boosting.max_depth and n >= 2 * self.boosting.min_rows_per_leaf
        )

    def _choices(self, counts: np.ndarray, index: int, heap_index: int) -> _Choices:
        """Return the candidate splits on a node's sampled features that meet the minimum leaf size on both sides."""
        n_features = len(self.thresholds)
        rng = np.random.default_rng([self.boosting.seed % 2**64, index, heap_index])
        feature_mask = rng.permutation(n_features) < math.ceil(
            self.boosting.feature_fraction * n_features
        )
        n, n_left = counts[-1], counts[:-1]
        meets_min_rows = (
            np.minimum(n_left, n - n_left) >= self.boosting.min_rows_per_leaf
        )
        allowed = np.flatnonzero(feature_mask[self.positions] & meets_min_rows)
        n_left = n_left[allowed].astype(float)
        return _Choices(allowed, n_left, n - n_left, (n_left / n) * ((n - n_left) / n))

    def _best(self, draft: _DraftTree, route: Route, heap_index: int) -> Node:
        """Return a node with the valid split that maximizes variance reduction. Ties go to the first candidate.

        In binary, ``heap_index`` is a 1 followed by one bit for each branch taken from the root.
        """
        hist = draft.tallies[route]
        n, total = hist[:, -1].tolist()
        leaf = _make_leaf(n, total)
        if not self._may_split(n, len(route)):
            return leaf
        if route not in draft.choices:
            draft.choices[route] = self._choices(hist[0], draft.index, heap_index)
        allowed, n_left, n_right, balance = draft.choices[route]
        left_sums = hist[1].take(allowed)
        gains = (
            balance
            * (
                (left_sums / n_left - (total - left_sums) / n_right)
                / histograms.RESIDUAL_SCALE
            )
            ** 2
        )
        if not gains.any():
            return leaf
        best = gains.argmax()
        feature_idx = int(self.positions[allowed[best]])
        last_left_bin = int(allowed[best] - self.starts[feature_idx])
        children = _make_leaf(n_left[best], left_sums[best]), _make_leaf(
            n_right[best], total - left_sums[best]
        )
        threshold = float(self.thresholds[feature_idx][last_left_bin])
        return Node(
            n,
            leaf.residual,
            float(gains[best]),
            feature_idx,
            last_left_bin,
            threshold,
            *children,
        )


def _make_leaf(n: int, total: int) -> Node:
    return Node(int(n), float(total / max(n, 1) / histograms.RESIDUAL_SCALE))
