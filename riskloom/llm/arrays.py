"""NumPy utilities for ragged arrays: many short segments stored in one flat array.

``offsets`` always holds the start index of each segment, followed by the end index of the last one.
"""

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the consecutive runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    totals = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_offsets(sorted_values)[:-1]]


def segment_unique(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and their new offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        values[start:end].sort()
    run_starts = find_run_offsets(values, offsets_to_parent_indices(offsets))[:-1]
    return values[run_starts], np.searchsorted(run_starts, offsets)


def span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any half-open span."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_list_offsets(list_array: pa.ListArray) -> np.ndarray:
    """Return the offsets into ``list_array.flatten()``, treating null lists as empty."""
    return sizes_to_offsets(list_array.value_lengths().fill_null(0).to_numpy())


class SortedHashes:
    """Sorted 64-bit hashes with a bitmap prefilter that rejects most absent values before the binary search."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self._mask = (1 << min(len(hashes).bit_length() + 6, 25)) - 1
        self._occupied = np.zeros(self._mask + 1, bool)
        self._occupied[hashes.view(np.int64) & self._mask] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in ``values`` and their corresponding indices in ``hashes``."""
        value_indices = np.flatnonzero(
            self._occupied[values.view(np.int64) & self._mask]
        )
        hash_indices = np.minimum(
            np.searchsorted(self.hashes, values[value_indices]), len(self.hashes) - 1
        )
        is_match = self.hashes[hash_indices] == values[value_indices]
        return value_indices[is_match], hash_indices[is_match]
