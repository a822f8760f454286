"""NumPy kernels that run on executors and process one batch of rows at a time.

They are pickled by value and import nothing from riskloom, so executors do not need it installed.
"""

import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DRAWS_PER_HASH = 4

_DOWNSAMPLE_BATCH_SIZE = 1_000

_MAX_NEWTON_TRIALS = 200
_LOSS_RESOLUTION = 1e-11

# A kernel maps the sorted batches of one slice to its result columns.
Columns = Mapping[str, np.ndarray]
Kernel = Callable[[Iterator[pa.RecordBatch]], Columns]

# A loss with its gradient and Hessian.
Derivatives = tuple[float, np.ndarray, np.ndarray]


def _build_poisson_table() -> np.ndarray:
    """Build a lookup table that maps a uniform 16-bit integer to a Poisson(1) count."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
    return np.searchsorted(cdf, (np.arange(1 << 16) + 0.5) / (1 << 16))


def draw_uniform(seeds: np.ndarray, index: int) -> np.ndarray:
    """Return four uniform 16-bit draws per seed, taken from output ``index`` of its SplitMix64 sequence."""
    state = seeds + np.uint64((index + 1) * 0x9E3779B97F4A7C15 % 2**64)
    state ^= state >> np.uint64(30)
    state *= np.uint64(0xBF58476D1CE4E5B9)
    state ^= state >> np.uint64(27)
    state *= np.uint64(0x94D049BB133111EB)
    state ^= state >> np.uint64(31)
    return state.view(np.uint16).reshape(-1, DRAWS_PER_HASH)


def _tally(
    scores: np.ndarray,
    seeds: np.ndarray,
    is_bad: np.ndarray,
    resamples: int,
    poisson_table: np.ndarray,
) -> np.ndarray:
    """Return each class's total weight and concordant minus discordant pairs per resample. ``scores`` must be sorted."""
    n_bads = is_bad.sum()
    seeds = np.concatenate([seeds[is_bad], seeds[~is_bad]]).view(np.uint64)
    left_ranks, right_ranks = (
        np.searchsorted(scores[~is_bad], scores[is_bad], side)
        for side in ("left", "right")
    )
    good_cumsum = np.zeros((len(scores) - n_bads + 1, DRAWS_PER_HASH), dtype=np.int64)
    blocks = []
    for index in range(math.ceil(resamples / DRAWS_PER_HASH)):
        weights = poisson_table.take(draw_uniform(seeds, index))
        bad_weights = weights[:n_bads]
        np.cumsum(weights[n_bads:], axis=0, out=good_cumsum[1:])
        margins = (
            good_cumsum.take(left_ranks, axis=0)
            + good_cumsum.take(right_ranks, axis=0)
            - good_cumsum[-1]
        )
        blocks.append(
            np.array(
                [
                    bad_weights.sum(axis=0),
                    good_cumsum[-1],
                    np.einsum("ij,ij->j", bad_weights, margins),
                ]
            )
        )
    return np.hstack(blocks)[:, :resamples].astype(float)


def resample_slice(batches: Iterator[pa.RecordBatch], resamples: int) -> Columns:
    """Compute bootstrap counts separately for a slice's minimum, interior and maximum scores, as ties may span slices."""
    poisson_table = _build_poisson_table()
    lower_bounds = []
    range_counts = []
    for batch in batches:
        scores, seeds, is_bad = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("p", "token", "bad")
        )
        for start, end in pairwise(
            sorted(
                {
                    0,
                    scores.searchsorted(scores[0], "right"),
                    scores.searchsorted(scores[-1]),
                    len(scores),
                }
            )
        ):
            counts = _tally(
                scores[start:end],
                seeds[start:end],
                is_bad[start:end],
                resamples,
                poisson_table,
            )
            if lower_bounds and lower_bounds[-1] == scores[start]:
                range_counts[-1] += counts
                continue
            if len(lower_bounds) == 3:
                (bads, goods, _), upper_counts = range_counts[1], range_counts.pop()
                upper_counts[2] += upper_counts[0] * goods - upper_counts[1] * bads
                range_counts[1] += upper_counts
                lower_bounds.pop()
            lower_bounds.append(scores[start])
            range_counts.append(counts)
    bads, goods, net_concordant = np.hstack(range_counts)
    resample_ids = np.tile(np.arange(resamples, dtype=np.int32), len(lower_bounds))
    return {
        "resample": resample_ids,
        "low": np.repeat(lower_bounds, resamples),
        "bads": bads,
        "goods": goods,
        "lead": net_concordant,
    }


def pool_adjacent(batches: Iterator[pa.RecordBatch]) -> Columns:
    """Pool adjacent violators: merge score ranges ``(low, high, bads, n)`` until bad rates are strictly increasing.

    Each pass merges all non-increasing runs at once, and only the pooled ranges are kept between batches.
    """
    pooled = {
        "low": np.empty(0),
        "high": np.empty(0),
        "bads": np.empty(0, np.int64),
        "n": np.empty(0, np.int64),
    }
    for batch in batches:
        low, high, bads, n = (
            np.concatenate([previous, batch[name].to_numpy()])
            for name, previous in pooled.items()
        )
        while len(starts := np.flatnonzero(np.diff(bads / n, prepend=-1) > 0)) < len(n):
            low = low[starts]
            high = np.maximum.reduceat(high, starts)
            bads = np.add.reduceat(bads, starts)
            n = np.add.reduceat(n, starts)
        pooled = {"low": low, "high": high, "bads": bads, "n": n}
    return pooled


def logistic_curve(batches: Iterator[pa.RecordBatch]) -> Columns:
    """Fit a slope and intercept to binned moments by minimizing penalized log loss. Return no row if a class is absent.

    Each bin is approximated by two weighted points that match its first three moments.
    """
    bins = pa.Table.from_batches(batches).to_pandas()
    n, bads = bins.n.sum(), bins.bads.sum()
    if bads in (0, n):
        return dict.fromkeys(("slope", "intercept", "binned_for"), np.empty(0))

    origin = bins.center.median()
    half_skew = bins.asymmetry.to_numpy() / 2
    half_width = np.hypot(1, half_skew)
    x = np.concatenate(
        [
            bins.center - origin + bins.deviation * (half_skew + sign * half_width)
            for sign in (1, -1)
        ]
    )
    sample_weight = np.concatenate(
        [
            bins.n * (half_width - sign * half_skew) / (2 * half_width)
            for sign in (1, -1)
        ]
    )
    design = np.column_stack([x, np.ones_like(x)])
    bad_sums = np.array([(bins.bads * (bins.bad_center - origin)).sum(), bads])

    def compute_derivatives(weights: np.ndarray) -> Derivatives:
        loss, gradient, hessian = _compute_all_negative_derivatives(
            design, sample_weight, weights
        )
        return loss - bad_sums @ weights, gradient - bad_sums, hessian

    initial_weights = np.array([0.0, math.log(bads / (n - bads))])
    slope, centered_intercept = minimize_newton(
        compute_derivatives,
        initial_weights,
        penalty=np.array([1 / bins.c.iloc[0], 0.0]),
    )
    curve = {
        "slope": slope,
        "intercept": centered_intercept - slope * origin,
        "binned_for": bins.binned_for.iloc[0],
    }
    return {name: np.array([value]) for name, value in curve.items()}


def thinned_values(
    batches: Iterator[pa.RecordBatch], stride: int
) -> Iterator[pa.RecordBatch]:
    """Downsample each column to every ``stride``-th sorted value, preserving ranks. Yield ``(position, value)`` rows.

    Sparse columns are buffered across batches, because downsampling only a few values would distort their ranks.
    """
    buffers: dict[int, np.ndarray] = {}

    def flush(min_size: int) -> pa.RecordBatch:
        ready = [
            position for position, values in buffers.items() if len(values) >= min_size
        ]
        samples = [
            np.sort(buffers.pop(position))[stride // 2 :: stride] for position in ready
        ]
        positions = np.repeat(
            np.array(ready, np.int32), [len(values) for values in samples]
        )
        return pa.record_batch(
            {"position": positions, "value": np.concatenate([np.empty(0), *samples])}
        )

    for batch in batches:
        for position, column in enumerate(batch.columns):
            buffers[position] = np.append(
                buffers.get(position, ()), column.drop_null().to_numpy()
            )
        yield flush(_DOWNSAMPLE_BATCH_SIZE * stride)
    yield flush(0)


def value_runs(
    batches: Iterator[pa.RecordBatch], brackets: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch of double columns and a ``side`` column into value runs for ``tables.count_cells``."""
    for batch in batches:
        for side in batch["side"].unique().to_pylist():
            side_batch, runs = batch.filter(batch["side"].to_numpy() == side), []
            for position, (column_brackets, column) in enumerate(
                zip(brackets, side_batch.columns, strict=False)
            ):
                values = np.sort(column.drop_null().to_numpy())
                offsets = [[0, len(values)]]
                for start, end in zip(
                    values.searchsorted(column_brackets[:, 0]),
                    values.searchsorted(column_brackets[:, 1], "right"),
                ):
                    bracket_values = values[start:end]
                    offsets += [
                        [start, end],
                        start
                        + 1
                        + np.flatnonzero(bracket_values[1:] != bracket_values[:-1]),
                    ]
                offsets = np.unique(np.concatenate(offsets))
                runs.append(
                    (
                        np.full(len(offsets) - 1, position),
                        values[offsets[:-1]],
                        values[offsets[1:] - 1],
                        np.diff(offsets),
                    )
                )
            n_runs = sum(len(counts) for *_, counts in runs)
            n_nulls = np.array(
                [column.null_count for column in side_batch.columns[: len(brackets)]]
            )
            null_positions = np.flatnonzero(n_nulls)
            runs.append(
                (
                    null_positions,
                    np.zeros(len(null_positions)),
                    np.zeros(len(null_positions)),
                    n_nulls[null_positions],
                )
            )
            positions, min_values, max_values, counts = map(
                np.concatenate, zip(*runs, strict=True)
            )
            is_null = np.arange(len(counts)) >= n_runs
            key_cols = {
                "side": np.full(len(counts), side, np.int32),
                "position": positions.astype(np.int32),
            }
            bound_cols = {
                "lowest": pa.array(min_values, mask=is_null),
                "value": pa.array(max_values, mask=is_null),
            }
            yield pa.record_batch(key_cols | bound_cols | {"count": counts})


def compute_log_loss_terms(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sum log loss terms over ``(features, y)`` rows. For each weight, emit its Hessian row, its gradient and the loss."""
    n_weights = len(weights)
    terms = np.zeros((n_weights, n_weights + 2))
    for batch in batches:
        features = (
            batch["features"]
            .flatten()
            .to_numpy()
            .reshape(batch.num_rows, n_weights - 1)
        )
        design = np.column_stack([features, np.ones(batch.num_rows)])
        bad_sums = batch["y"].to_numpy() @ design
        loss, gradient, hessian = _compute_all_negative_derivatives(
            design, 1.0, weights
        )
        terms += np.column_stack(
            [
                hessian,
                gradient - bad_sums,
                np.full(n_weights, loss - bad_sums @ weights),
            ]
        )
    yield pa.record_batch({"weight": np.arange(n_weights), "terms": list(terms)})


def compute_weighted_sums(
    features: pa.Array, weights: Sequence[float], intercept: float
) -> pa.Array:
    """Return the intercept plus weighted features per row, summed in a fixed order so identical rows get identical sums."""
    inputs = (
        features.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(features), len(weights))
    )
    terms = np.empty((len(features), 1 + len(weights)))
    terms[:, 0] = intercept
    np.multiply(inputs, np.asarray(weights), out=terms[:, 1:])
    return pa.array(terms.cumsum(axis=1, out=terms)[:, -1].copy())


def _compute_all_negative_derivatives(
    design: np.ndarray, sample_weight: np.ndarray | float, weights: np.ndarray
) -> Derivatives:
    """Return the log loss and its derivatives as if all labels were 0. A bad row only subtracts its log-odds from the loss."""
    log_odds = design @ weights
    losses = np.logaddexp(0, log_odds)
    p = np.exp(log_odds - losses)
    scaled_design = design * np.sqrt(sample_weight * p * np.exp(-losses))[:, None]
    return (
        (sample_weight * losses).sum(),
        (sample_weight * p) @ design,
        scaled_design.T @ scaled_design,
    )


def minimize_newton(
    compute_derivatives: Callable[[np.ndarray], Derivatives],
    start: np.ndarray,
    penalty: np.ndarray,
) -> np.ndarray:
    """Minimize a convex loss plus ``sum(penalty * weights ** 2) / 2`` using Newton's method with step halving."""
    weights = start
    step = np.zeros_like(start)
    best_loss = math.inf
    for _ in range(_MAX_NEWTON_TRIALS):
        candidate = weights + step
        loss, gradient, hessian = compute_derivatives(candidate)
        loss = loss + penalty @ candidate**2 / 2
        gradient = gradient + penalty * candidate
        if loss > best_loss + _LOSS_RESOLUTION * max(abs(best_loss), 1):
            step = step / 2
            continue
        weights = candidate
        best_loss = loss
        step = -np.linalg.solve(hessian + np.diag(penalty), gradient)
        if -gradient @ step < _LOSS_RESOLUTION * loss:
            return weights + step
    raise ArithmeticError(
        f"Newton's method did not converge in {_MAX_NEWTON_TRIALS} trials"
    )


def make_slice_mapper(
    kernel: Kernel, keys: Sequence[str]
) -> Callable[[Iterator], Iterator]:
    """Wrap a kernel for ``mapInArrow`` on rows sorted by ``keys``, streaming each slice instead of loading it into memory."""

    def split_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [
                batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
                for key in keys
            ]
            starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
            yield from (
                batch.slice(start, end - start)
                for start, end in pairwise([*starts, batch.num_rows])
            )

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, slice_batches in groupby(
            split_by_key(batches), lambda batch: batch.select(keys).slice(0, 1)
        ):
            result = pa.record_batch(kernel(slice_batches))
            repeated_keys = key.take(np.zeros(result.num_rows, np.int64))
            yield pa.record_batch(
                repeated_keys.columns + result.columns,
                names=[*keys, *result.column_names],
            )

    return apply_kernel


def exact_ks_tail(n: int, m: int, gap: int) -> float:
    """Return the exact two-sample KS p-value ``P(D >= gap / (n * m))`` for sample sizes ``n`` and ``m`` without ties.

    Each ordering is a lattice path, which counts once it exits the band ``|i * m - j * n| < gap``. The fraction of
    paths to each point that have exited is computed from its two predecessors (Viehmann, 2021), one diagonal at a time.
    The recurrence never subtracts probabilities, so even very small p-values keep their precision.
    """
    if gap <= 0:
        return 1.0
    indices = np.arange(n + 1.0)
    # Indexed by i + 1. Entries outside the band stay at 1.
    exit_probs = np.ones(n + 2)
    exit_probs[1] = 0.0
    for steps in range(1, n + m + 1):
        start = max((steps * n - gap) // (n + m) + 1, steps - m, 0)
        end = min((steps * n + gap - 1) // (n + m), steps, n) + 1
        if start >= end:
            return 1.0
        i = indices[start:end]
        exit_probs[start + 1 : end + 1] = (
            i * exit_probs[start:end] + (steps - i) * exit_probs[start + 1 : end + 1]
        ) / steps
        exit_probs[start] = 1.0
    return float(exit_probs[n + 1])


def exact_ks_tails(n: pa.Array, m: pa.Array, gap: pa.Array) -> pa.Array:
    return pa.array(
        map(exact_ks_tail, n.to_pylist(), m.to_pylist(), gap.to_pylist()), pa.float64()
    )
