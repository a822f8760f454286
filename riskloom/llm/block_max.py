"""Threshold retrieval from an inverted index using block-max WAND (Ding and Suel, 2011)."""

import math
from collections.abc import Iterable, Iterator
from operator import attrgetter

import numpy as np

from riskloom.llm.arrays import (
    SortedHashes,
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
)

BLOCK_POSTINGS = 64


class InvertedIndex:
    """An index of ``(term, item, impact)`` postings with the maximum impact per term and per posting list block."""

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        impacts: np.ndarray,
        block_size: int = BLOCK_POSTINGS,
    ):
        order = np.lexsort([items, terms])
        self.items = items[order]
        self.impacts = impacts[order]
        self.bounds = find_run_offsets(terms[order])
        self.terms = SortedHashes(terms[order][self.bounds[:-1]])
        self.ceilings = np.maximum.reduceat(self.impacts, self.bounds[:-1])
        block_counts = -(-np.diff(self.bounds) // block_size)
        block_offsets = np.append(
            np.repeat(self.bounds[:-1], block_counts)
            + block_size * concat_ranges(0, block_counts),
            len(order),
        )
        self.block_bounds = sizes_to_offsets(block_counts)
        self.block_ceilings = np.maximum.reduceat(self.impacts, block_offsets[:-1])
        self.block_last_items = self.items[block_offsets[1:] - 1]

    def search(
        self, term_indices: Iterable[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield ``(item, score)`` for each item whose impacts for the given terms sum to at least ``threshold``."""
        cursors = [_PostingCursor(self, term_index) for term_index in term_indices]
        while (pivot := _find_pivot(cursors, threshold)) < math.inf:
            active_cursors = [cursor for cursor in cursors if cursor.item <= pivot]
            max_impacts, last_items = zip(
                *(cursor.block_of(pivot) for cursor in active_cursors), strict=True
            )
            if sum(max_impacts) < threshold:
                next_item = min(
                    [
                        min(last_items) + 1,
                        *(cursor.item for cursor in cursors[len(active_cursors) :]),
                    ]
                )
            elif active_cursors[0].item < pivot:
                next_item = pivot
            else:
                score = sum(self.impacts[cursor.position] for cursor in active_cursors)
                next_item = pivot + 1
                if score >= threshold:
                    yield pivot, float(score)
            for cursor in active_cursors:
                cursor.advance(next_item)


class _PostingCursor:
    """A cursor over one term's posting list. ``item`` is infinity once the list is exhausted."""

    def __init__(self, index: InvertedIndex, place: int):
        self._index = index
        self._blocks = slice(*index.block_bounds[place : place + 2])
        self.position, self._end = index.bounds[place : place + 2].tolist()
        self.item = index.items.item(self.position)
        self.ceiling = index.ceilings.item(place)

    def block_of(self, item: int) -> tuple[float, float]:
        """Return the maximum impact and last item of the block that would hold ``item``, without reading its postings."""
        block = self._blocks.start + self._index.block_last_items[
            self._blocks
        ].searchsorted(item)
        if block == self._blocks.stop:
            return 0.0, math.inf
        return self._index.block_ceilings.item(
            block
        ), self._index.block_last_items.item(block)

    def advance(self, item: float) -> None:
        self.position += self._index.items[self.position : self._end].searchsorted(item)
        self.item = (
            self._index.items.item(self.position)
            if self.position < self._end
            else math.inf
        )


def _find_pivot(cursors: list[_PostingCursor], threshold: float) -> float:
    """Sort the cursors in place and return the first item whose score upper bound reaches the threshold."""
    cursors.sort(key=attrgetter("item"))
    upper_bound = 0.0
    for cursor in cursors:
        upper_bound += cursor.ceiling
        if upper_bound >= threshold:
            return cursor.item
    return math.inf
