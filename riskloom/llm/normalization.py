"""Batched SentencePiece text normalization that tracks the source offset of every byte."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import sizes_to_offsets, concat_ranges
from riskloom.llm.words import to_utf8_buffers

SPACE = ord(" ")

# The character SentencePiece uses to represent a space inside pieces.
SPACE_MARKER = "▁"


@dataclass(frozen=True)
class AlignedTexts:
    """Normalized bytes, with per-text offsets in ``bounds``.

    ``source`` maps each byte to the offset in the batch's original bytes where its character or matched rule
    starts. ``source_ends`` holds the offset at which the consumed part of each original text ends.
    """

    data: np.ndarray
    bounds: np.ndarray
    source: np.ndarray
    source_ends: np.ndarray

    def without(self, positions: np.ndarray) -> Self:
        if not len(positions):
            return self
        offsets = self.bounds - np.searchsorted(positions, self.bounds)
        return type(self)(
            np.delete(self.data, positions),
            offsets,
            np.delete(self.source, positions),
            self.source_ends,
        )


class CharacterMap:
    """A model's precompiled normalization rules: a double-array trie over source bytes, and its replacement strings."""

    def __init__(self, charsmap: bytes):
        trie_bytes = int.from_bytes(charsmap[:4], "little")
        self._units = np.frombuffer(charsmap, "<u4", trie_bytes // 4, 4).astype(
            np.int64
        )
        self._jumps = self._units >> 10 << ((self._units & 0x200) >> 6)
        self._replacements = np.frombuffer(charsmap, np.uint8, offset=4 + trie_bytes)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def rewrite(self, texts: AlignedTexts) -> AlignedTexts:
        """Apply the replacement rules from left to right, using longest-prefix matching."""
        starts, lengths, replacement_offsets = self._longest_matches(texts)
        applied, last_match_end = [], 0
        for index, (start, length) in enumerate(
            zip(starts.tolist(), lengths.tolist(), strict=True)
        ):
            if start >= last_match_end:
                applied.append(index)
                last_match_end = start + length
        starts = starts[applied]
        lengths = lengths[applied]
        replacement_offsets = replacement_offsets[applied]
        replacement_lengths = (
            self._terminators[np.searchsorted(self._terminators, replacement_offsets)]
            - replacement_offsets
        )
        sizes = np.ones(len(texts.data), np.int64)
        sizes[concat_ranges(starts, lengths)] = 0
        sizes[starts] = replacement_lengths
        data = np.repeat(texts.data, sizes)
        output_offsets = sizes_to_offsets(sizes)
        data[concat_ranges(output_offsets[starts], replacement_lengths)] = (
            self._replacements[concat_ranges(replacement_offsets, replacement_lengths)]
        )
        return AlignedTexts(
            data,
            output_offsets[texts.bounds],
            np.repeat(texts.source, sizes),
            texts.source_ends,
        )

    def _longest_matches(
        self, texts: AlignedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Traverse the trie from all characters at once. Return each longest match's start, length and replacement offset."""
        lengths, replacement_offsets = np.zeros((2, len(texts.data)), np.int64)
        starts = np.flatnonzero(texts.data >> 6 != 2)
        max_lengths = (
            texts.bounds[np.searchsorted(texts.bounds, starts, "right")] - starts
        )
        nodes = np.full(len(starts), self._jumps[0])
        depth = 0
        while len(starts):
            byte = texts.data[starts + depth]
            units = self._units[nodes ^ byte]
            nodes = nodes ^ byte ^ self._jumps[nodes ^ byte]
            depth = depth + 1
            has_transition = units & 0x800000FF == byte
            is_match = has_transition & (units & 0x100 != 0)
            lengths[starts[is_match]], replacement_offsets[starts[is_match]] = (
                depth,
                self._units[nodes[is_match]] & 0x7FFFFFFF,
            )
            is_active = has_transition & (max_lengths > depth)
            starts = starts[is_active]
            nodes = nodes[is_active]
            max_lengths = max_lengths[is_active]
        match_starts = np.flatnonzero(lengths)
        return match_starts, lengths[match_starts], replacement_offsets[match_starts]


@dataclass(frozen=True)
class Normalizer:
    """Applies a model's optional character map and its two whitespace options."""

    character_map: CharacterMap | None
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    def normalize(self, texts: pa.Array) -> AlignedTexts:
        """Normalize texts as the model does before segmentation, but with a plain space for each ``SPACE_MARKER``."""
        data, offsets = to_utf8_buffers(texts)
        source = np.arange(len(data), dtype=np.int32)
        continuation_positions = np.flatnonzero(data >> 6 == 2)
        for _ in range(3):
            source[continuation_positions] = source[continuation_positions - 1]
        aligned = AlignedTexts(data, offsets, source, offsets[1:])
        if self.character_map:
            aligned = self.character_map.rewrite(aligned)
        if self.remove_extra_spaces:
            aligned = _strip_trailing_spaces(
                _replace_space_markers(_collapse_repeated_spaces(aligned))
            )
            needs_prefix = np.diff(aligned.bounds) > 0
            source_starts = aligned.source[aligned.bounds[:-1][needs_prefix]]
        else:
            aligned = _replace_space_markers(aligned)
            needs_prefix = np.diff(offsets) > 0
            source_starts = offsets[:-1][needs_prefix]
        if not self.add_dummy_prefix:
            return aligned
        starts = aligned.bounds[:-1][needs_prefix]
        data = np.insert(aligned.data, starts, SPACE)
        source = np.insert(aligned.source, starts, source_starts)
        return AlignedTexts(
            data,
            aligned.bounds + sizes_to_offsets(needs_prefix),
            source,
            aligned.source_ends,
        )


def _replace_space_markers(texts: AlignedTexts) -> AlignedTexts:
    first, second, third = SPACE_MARKER.encode()
    marker_starts = np.flatnonzero(texts.data == first)
    marker_starts = marker_starts[
        (texts.data[marker_starts + 1] == second)
        & (texts.data[marker_starts + 2] == third)
    ]
    result = texts.without(
        concat_ranges(marker_starts + 1, np.full(len(marker_starts), 2))
    )
    if len(marker_starts):
        result.data[marker_starts - 2 * np.arange(len(marker_starts))] = SPACE
    return result


def _collapse_repeated_spaces(texts: AlignedTexts) -> AlignedTexts:
    is_space = texts.data == SPACE
    follows_space = np.concatenate([[True], is_space])
    follows_space[texts.bounds] = True
    return texts.without(np.flatnonzero(is_space & follows_space[:-1]))


def _strip_trailing_spaces(texts: AlignedTexts) -> AlignedTexts:
    ends = texts.bounds[1:]
    non_space_ends = np.concatenate([[0], np.flatnonzero(texts.data != SPACE) + 1])
    trimmed_ends = np.maximum(
        non_space_ends[np.searchsorted(non_space_ends, ends, "right") - 1],
        texts.bounds[:-1],
    )
    source_ends = texts.source_ends.copy()
    source_ends[trimmed_ends < ends] = texts.source[trimmed_ends[trimmed_ends < ends]]
    return AlignedTexts(texts.data, texts.bounds, texts.source, source_ends).without(
        concat_ranges(trimmed_ends, ends - trimmed_ends)
    )
