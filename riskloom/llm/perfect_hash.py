"""A minimal perfect hash over 128-bit keys, using about 3.3 bitmap bits per key (Limasset et al., 2017).

Each level is a bitmap. A key that hashes to a position without a collision sets that bit; colliding keys move
on to the next level. A key's slot is the rank of its bit, i.e. the number of set bits before it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np

from riskloom.llm.arrays import sizes_to_offsets, mix64

_BITS_PER_KEY = 2

# Takes key indices and one offset per key, and returns the word at that offset in each key's serialized hash function.
WordReader = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _hash_positions(
    high: np.ndarray, low: np.ndarray, level: int, n_words: int | np.ndarray
) -> np.ndarray:
    return (mix64(high + mix64(low + level)) % (64 * n_words)).view(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash. ``bits`` holds all level bitmaps as 64-bit words, and ``levels`` their word counts."""

    levels: np.ndarray
    bits: np.ndarray

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> Self:
        """Build the hash function for any number of distinct keys, given as their high and low 64 bits."""
        bitmaps = []
        while len(high):
            n_words = _BITS_PER_KEY * len(high) // 64 + 1
            positions = _hash_positions(high, low, len(bitmaps), n_words)
            is_unique = np.bincount(positions, minlength=64 * n_words) == 1
            bitmaps.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            high = high[~is_unique[positions]]
            low = low[~is_unique[positions]]
        return cls(
            np.array(list(map(len, bitmaps)), np.int64),
            np.concatenate([np.zeros(0, np.uint64), *bitmaps]),
        )

    def stored(self) -> np.ndarray:
        """Serialize to one array: the level offsets, including an empty sentinel level, then (word, rank) pairs."""
        level_offsets = (
            len(self.levels) + 2 + 2 * sizes_to_offsets(np.append(self.levels, 0))
        )
        ranks = sizes_to_offsets(np.bitwise_count(self.bits))[:-1].view(np.uint64)
        return np.concatenate(
            [level_offsets.view(np.uint64), np.column_stack([self.bits, ranks]).ravel()]
        )

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return a unique zero-based slot for each key in the build set. Unknown keys get an arbitrary slot."""
        words = self.stored()
        return np.maximum(find_slots(lambda _, offsets: words[offsets], high, low), 0)


def find_slots(read_words: WordReader, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Look up each key's slot by reading a few words of its serialized hash function; -1 if it hits no set bit."""
    slots, pending, level = np.full(len(high), -1), np.arange(len(high)), 0
    starts = read_words(pending, np.zeros_like(pending))
    while len(pending):
        ends = read_words(pending, np.full_like(pending, level + 1))
        pending, starts, ends = (
            values[ends > starts] for values in (pending, starts, ends)
        )
        positions = _hash_positions(
            high[pending], low[pending], level, (ends - starts) // 2
        )
        offsets = starts.view(np.int64) + 2 * (positions // 64)
        mask = 1 << (positions % 64).view(np.uint64)
        bits = read_words(pending, offsets)
        found = bits & mask != 0
        slots[pending[found]] = (
            read_words(pending[found], offsets[found] + 1)
            + np.bitwise_count(bits & (mask - 1))[found]
        )
        pending, starts, level = pending[~found], ends[~found], level + 1
    return slots
