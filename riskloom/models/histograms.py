"""Executor-side code for boosted trees: bin the rows once, then sum residuals per tree node and candidate split.

Like ``operators.kernels``, these helpers are shipped with the task and process one bounded block of rows at a time.
"""

import gc
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import accumulate, batched, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from riskloom.operators.kernels import DRAWS_PER_HASH, draw_uniform

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Residuals and losses are summed as fixed-point integers with these scales, so sums are independent of row order.
RESIDUAL_SCALE = 2**20
LOSS_SCALE = 2**36

# A block's row count and residual sum can be packed together into the 53-bit significand of one double.
BLOCK_ROWS = 2**16 - 1
_COUNT_SHIFT = 37

# A row's codes for several feature bundles share a 64-bit word, so they are stored compactly and fetched together.
_CODE_BITS = 9
_CODES_PER_WORD = 63 // _CODE_BITS
_MAX_COMBINATIONS = 2**_CODE_BITS

# Packed rows are shuffled in chunks small enough to spread evenly across partitions.
_CHUNK_ROWS = 256

# Rows per scan batch, sized so that their histogram cell indices stay in the CPU cache.
_SCAN_BATCH_SIZE = 16_384

_MAX_COLLECTED_OBJECTS = 20_000

# Holds ``is_train``, the rows' ``y``, ``tokens`` and ``log_odds``, and their binned features: as bit ``planes`` for
# tree traversal and, for training rows, as ``bundles`` and their ``codes`` for building histograms.
Block = dict[str, Any]

# Holds a tree's ``round``, its internal nodes as ``splits``, and every node's log-odds increment (``steps``) and
# histogram slot (``slots``). Rows in a node with slot -1 are excluded from the histograms.
FlatTree = dict[str, Any]

# The total validation loss and, per tree, an array of row counts and residual sums by slot and candidate split.
Histograms = tuple[int, list[np.ndarray]]

BINNED_SCHEMA = "is_train boolean, rows binary"


class PrepickledFunction:
    """A function that is pickled once and reused across jobs, to avoid the serialization delay on each job."""

    def __init__(self, function: Callable):
        self._function = function
        self._pickled = cloudpickle.dumps(function)

    def __call__(self, *args: Any, **kwargs: Any) -> Any:
        return self._function(*args, **kwargs)

    def __reduce__(self) -> tuple[Callable, tuple[bytes]]:
        return pickle.loads, (self._pickled,)


def _row_dtype(width: int) -> np.dtype:
    return np.dtype(
        [("token", np.uint64), ("y", np.uint8), ("bins", np.uint8, (width,))]
    )


def binned(
    batches: Iterator[pa.RecordBatch], thresholds: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Bin and pack ``(is_train, token, y, features)`` rows. A value's bin is the number of thresholds below it."""
    for batch in batches:
        features = (
            batch["features"]
            .flatten()
            .to_numpy()
            .reshape(batch.num_rows, len(thresholds))
        )
        rows = np.empty(batch.num_rows, _row_dtype(len(thresholds)))
        rows["token"], rows["y"] = (
            batch["token"].to_numpy().view(np.uint64),
            batch["y"].to_numpy(),
        )
        columns = zip(thresholds, np.ascontiguousarray(features.T), strict=True)
        rows["bins"] = np.array(
            [edges.searchsorted(column).astype(np.uint8) for edges, column in columns]
        ).T
        train_mask = batch["is_train"].to_numpy(zero_copy_only=False)
        for is_train in np.unique(train_mask).tolist():
            subset = rows[train_mask == is_train]
            chunks = [
                subset[start : start + _CHUNK_ROWS].tobytes()
                for start in range(0, len(subset), _CHUNK_ROWS)
            ]
            yield pa.record_batch(
                {"is_train": [is_train] * len(chunks), "rows": chunks}
            )


def blocks(pieces: Iterable[tuple[bool, bytes]], width: int) -> Iterator[Block]:
    """Regroup the output of ``binned`` into separate training and validation blocks, with log-odds initialized to 0."""
    row_dtype = _row_dtype(width)
    buffers = {True: bytearray(), False: bytearray()}
    block_bytes = BLOCK_ROWS * row_dtype.itemsize

    def pop_block(is_train: bool) -> Block:
        rows = np.frombuffer(buffers[is_train][:block_bytes], row_dtype)
        del buffers[is_train][:block_bytes]
        columns = {
            "y": rows["y"].copy(),
            "tokens": rows["token"].copy(),
            "log_odds": np.zeros(len(rows)),
        }
        bins = np.ascontiguousarray(rows["bins"].T)
        bundles, codes = _bundle_features(bins) if is_train else ([], [])
        return {
            "is_train": is_train,
            "planes": _to_bit_planes(bins),
            "bundles": bundles,
            "codes": codes,
            **columns,
        }

    for is_train, chunk in pieces:
        buffers[is_train] += chunk
        while len(buffers[is_train]) >= block_bytes:
            yield pop_block(is_train)
    yield from (
        pop_block(is_train) for is_train, remaining in buffers.items() if remaining
    )


def _to_bit_planes(bins: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Return each feature's plane offset and the bins as packed bit planes, least significant bit first."""
    bit_widths = [
        max(int(max_bin).bit_length(), 1) for max_bin in bins.max(axis=1, initial=0)
    ]
    planes = [
        np.packbits(column & (1 << bit))
        for column, n_bits in zip(bins, bit_widths)
        for bit in range(n_bits)
    ]
    return [0, *accumulate(bit_widths)], np.array(planes)


def _bundle_features(
    bins: np.ndarray,
) -> tuple[list[tuple[list[int], np.ndarray]], list[np.ndarray]]:
    """Bundle features with few distinct bin combinations, so that one scan builds all of their histograms.

    Return the bundles (feature indices and their bins per combination) and the rows' codes packed into words.
    """
    bundles = []
    bins_per_feature = bins.max(axis=1).astype(int) + 1
    limit = min(bins.shape[1] // 16, _MAX_COMBINATIONS)
    for feature_idx in np.argsort(-bins_per_feature, kind="stable").tolist():
        n_bins, growth = bins_per_feature[feature_idx], {}
        # Skip rows in the feature's most frequent bin: their count per combination is derived by subtraction.
        non_mode_rows = np.flatnonzero(
            bins[feature_idx] != np.bincount(bins[feature_idx]).argmax()
        )
        non_mode_bins = bins[feature_idx].take(non_mode_rows)
        for bundle_idx, (_, _, codes, counts) in enumerate(bundles):
            joint_counts = np.bincount(
                codes.take(non_mode_rows) * n_bins + non_mode_bins,
                minlength=len(counts) * n_bins,
            )
            if (
                cardinality := np.count_nonzero(joint_counts)
                + np.count_nonzero(counts - joint_counts.reshape(-1, n_bins).sum(1))
            ) <= limit:
                growth[bundle_idx] = cardinality / len(counts)
        empty_bundle = [], np.empty((0, 1), np.uint8), 0, None
        feature_indices, combinations, codes, _ = (
            bundles.pop(min(growth, key=growth.get)) if growth else empty_bundle
        )
        joint_codes = codes * n_bins + bins[feature_idx]
        counts = np.bincount(joint_codes)
        prev_codes, feature_bins = np.divmod(np.flatnonzero(counts), n_bins)
        combinations = np.vstack(
            [combinations[:, prev_codes], feature_bins.astype(np.uint8)]
        )
        codes = ((counts > 0).cumsum() - 1).astype(np.uint16).take(joint_codes)
        bundles.append(
            ([*feature_indices, feature_idx], combinations, codes, counts[counts > 0])
        )
    words = [
        sum(
            codes.astype(np.int64) << _CODE_BITS * i
            for i, (_, _, codes, _) in enumerate(word_bundles)
        )
        for word_bundles in batched(bundles, _CODES_PER_WORD)
    ]
    return [bundle[:2] for bundle in bundles], words


def make_router(bins: np.ndarray) -> Callable[[FlatTree], np.ndarray]:
    """Return a function that maps a tree to the leaf ID of each binned row."""
    return _make_block_router(
        {"y": np.zeros(bins.shape[1]), "planes": _to_bit_planes(bins)}
    )


def _make_block_router(block: Block) -> Callable[[FlatTree], np.ndarray]:
    """Return a function that maps a tree to the leaf ID of each row in the block, routing rows with bitmasks."""

    @cache
    def get_right_mask(feature_idx: int, last_left_bin: int) -> np.ndarray:
        starts, planes = block["planes"]
        feature_planes = planes[starts[feature_idx] : starts[feature_idx + 1]]
        mask = np.zeros(planes.shape[1], np.uint8)
        if last_left_bin >> len(feature_planes) == 0:
            for bit, plane in enumerate(feature_planes):
                mask = mask & plane if last_left_bin >> bit & 1 else mask | plane
        return mask

    def assign_leaves(tree: FlatTree) -> np.ndarray:
        n = len(block["y"])
        node_ids = np.arange(len(tree["steps"]))
        node_masks = np.empty((len(node_ids), (n + 7) // 8), np.uint8)
        node_masks[0], is_leaf = 255, np.ones(len(node_ids), bool)
        for node_id, feature_idx, last_left_bin, right_child in tree["splits"]:
            np.bitwise_and(
                node_masks[node_id],
                get_right_mask(feature_idx, last_left_bin),
                out=node_masks[right_child],
            )
            np.bitwise_xor(
                node_masks[node_id],
                node_masks[right_child],
                out=node_masks[node_id + 1],
            )
            is_leaf[node_id] = False
        leaf_ids = np.zeros(n, np.min_scalar_type(len(node_ids)))
        for bit in reversed(range(int(node_ids[-1]).bit_length())):
            leaf_ids += leaf_ids
            leaf_ids += np.unpackbits(
                np.bitwise_or.reduce(node_masks[is_leaf & (node_ids >> bit & 1 == 1)]),
                count=n,
            )
        return leaf_ids.astype(np.intp)

    return assign_leaves


def _compute_log_odds(
    block: Block, trees: Sequence[FlatTree], leaves: Callable[[FlatTree], np.ndarray]
) -> np.ndarray:
    log_odds = block["log_odds"].copy()
    for tree in trees:
        log_odds += tree["steps"].take(leaves(tree), mode="wrap")
    return log_odds


def advanced(block: Block, trees: Sequence[FlatTree]) -> Block:
    """Return a copy of the block with ``trees`` applied to its log-odds."""
    return block | {
        "log_odds": _compute_log_odds(block, trees, _make_block_router(block))
    }


def _freeze_gc() -> None:
    """Exclude a worker's loaded objects from garbage collection. Too few remain tracked to trigger another freeze.

    A reused worker runs GC after every task, and traversing its libraries takes as long as aggregating a block.
    """
    if len(gc.get_objects()) > _MAX_COLLECTED_OBJECTS:
        gc.collect()
        gc.freeze()


def tallied(
    block: Block,
    settled: Sequence[FlatTree],
    drafts: Sequence[FlatTree],
    starts: np.ndarray,
    row_fraction: float,
) -> Histograms:
    """Compute the validation loss after the ``settled`` trees, and each draft's histograms of the preceding residuals.

    Each histogram column covers the rows sampled for that round that a candidate split would send left. ``starts``
    holds the offset of each feature's candidates, and an extra final column covers all sampled rows.
    """
    _freeze_gc()
    assign_leaves = _make_block_router(block)
    y = block["y"]
    log_odds = _compute_log_odds(block, settled, assign_leaves)
    if not block["is_train"]:
        losses = np.logaddexp(0, np.where(y, -log_odds, log_odds))
        return int(np.rint(losses * LOSS_SCALE).astype(np.int64).sum()), []

    get_sample_masks = cache(
        lambda hash_idx: draw_uniform(block["tokens"], hash_idx)
        <= int(row_fraction * (2**16 - 1))
    )
    # Offset each residual by 1 so that a negative value cannot borrow from the packed count bits.
    packed_labels = (y + 1.0) * RESIDUAL_SCALE + 2.0**_COUNT_SHIFT
    slot_bounds = np.cumsum([0, *(draft["slots"].max() + 1 for draft in drafts)])
    sums = np.zeros((slot_bounds[-1], starts[-1] + 1))
    scans = []
    for draft, (first_slot, end_slot) in zip(
        drafts, pairwise(slot_bounds), strict=True
    ):
        if first_slot == slot_bounds[-1]:
            break
        leaf_ids, (hash_idx, draw_idx) = assign_leaves(draft), divmod(
            draft["round"], DRAWS_PER_HASH
        )
        if first_slot < end_slot:
            sampled = np.flatnonzero(
                get_sample_masks(hash_idx)[:, draw_idx]
                & (draft["slots"] >= 0).take(leaf_ids, mode="wrap")
            )
            with np.errstate(over="ignore"):
                weights = packed_labels.take(sampled) - np.rint(
                    RESIDUAL_SCALE / (1 + np.exp(-log_odds.take(sampled)))
                )
            scans.append(
                (
                    sampled,
                    (first_slot + draft["slots"]).take(leaf_ids.take(sampled)),
                    weights,
                )
            )
        log_odds += draft["steps"].take(leaf_ids, mode="wrap")
    if scans:
        _accumulate_histograms(
            block, *map(np.concatenate, zip(*scans, strict=True)), starts, sums
        )
    packed_sums = sums.astype(np.int64)
    counts = packed_sums >> _COUNT_SHIFT
    hists = np.array(
        [counts, packed_sums - counts * (2**_COUNT_SHIFT + RESIDUAL_SCALE)]
    )
    return 0, [hists[:, start:end] for start, end in pairwise(slot_bounds)]


def _accumulate_histograms(
    block: Block,
    rows: np.ndarray,
    slots: np.ndarray,
    weights: np.ndarray,
    starts: np.ndarray,
    sums: np.ndarray,
) -> None:
    """Fill ``sums`` in place with the total row weight per slot and candidate split. ``rows`` may have duplicates."""
    sums[:, -1] = np.bincount(slots, weights, len(sums))
    stride = max(
        (combinations.shape[1] for _, combinations in block["bundles"]), default=1
    )
    sizes = np.diff(starts)
    combination_sums = np.empty((_CODES_PER_WORD, len(sums), stride))
    offsets = slots * stride
    index_buffer = np.empty(_SCAN_BATCH_SIZE, np.intp)
    for bundles, words in zip(
        batched(block["bundles"], _CODES_PER_WORD), block["codes"], strict=True
    ):
        combination_sums.fill(0)
        for start in range(0, len(rows), _SCAN_BATCH_SIZE):
            batch = slice(start, start + _SCAN_BATCH_SIZE)
            codes = words.take(rows[batch], mode="clip")
            cell_indices = index_buffer[: len(codes)]
            for bundle_sums in combination_sums[: len(bundles)]:
                np.bitwise_and(codes, 2**_CODE_BITS - 1, out=cell_indices)
                cell_indices += offsets[batch]
                np.add.at(bundle_sums.ravel(), cell_indices, weights[batch])
                codes >>= _CODE_BITS
        for (feature_indices, combinations), bundle_sums in zip(
            bundles, combination_sums, strict=False
        ):
            columns = np.concatenate(
                [np.arange(starts[i], starts[i + 1]) for i in feature_indices]
            )
            last_left_bins = (
                columns - starts[feature_indices].repeat(sizes[feature_indices])
            ).astype(np.uint8)
            goes_left = (
                (
                    combinations.repeat(sizes[feature_indices], axis=0)
                    <= last_left_bins[:, None]
                )
                .astype(float)
                .T
            )
            sums[:, columns] = bundle_sums[:, : len(goes_left)] @ goes_left


def added(first: Histograms, second: Histograms) -> Histograms:
    merged = [left + right for left, right in zip(first[1], second[1], strict=False)]
    return first[0] + second[0], merged or first[1] or second[1]
