"""Vectorized tokenization and n-gram hashing for batches of texts, without creating a Python object per word."""

from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    segment_sums,
)

WHITE_SPACE = " \t\n\v\f\r"

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes and the offsets that delimit each text."""
    _, offsets_buffer, data = texts.buffers()
    offset_dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offsets_buffer, offset_dtype)[
        texts.offset : texts.offset + len(texts) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 bytes and offsets. Inverse of ``to_utf8_buffers``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    windows = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    sizes = ends - starts
    hashes = mix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.view(np.uint64)
    long_spans = np.flatnonzero(sizes > 8)
    n_extra_chunks = (sizes[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra_chunks)
    offsets = 8 * concat_ranges(1, n_extra_chunks)
    chunks = (
        windows[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span_ids] - offsets, 8)]
    )
    hashes[long_spans] += segment_sums(
        mix64(mix64(chunks) + offsets.view(np.uint64)),
        sizes_to_offsets(n_extra_chunks),
        np.uint64,
    )
    return mix64(hashes)


def _compute_rolling_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Compute the polynomial hash of each window of ``n`` values by recursive doubling."""
    if n == 1:
        return hashes
    half = n // 2
    half_hashes = _compute_rolling_hashes(hashes, half)
    doubled = half_hashes[:-half] * pow(_HASH_BASE, half, 2**64) + half_hashes[half:]
    return doubled[:-1] * _HASH_BASE + hashes[n - 1 :] if n % 2 else doubled


class Words:
    """A tokenized batch: ``starts`` and ``ends`` are byte offsets into ``data``; ``bounds`` groups words by text."""

    def __init__(
        self, data: np.ndarray, byte_bounds: np.ndarray, word_mask: np.ndarray
    ):
        padded = np.concatenate([[False], word_mask, [False]])
        mid_word = padded[:-1] & padded[1:]
        mid_word[byte_bounds] = False
        self.data, self.byte_bounds = data, byte_bounds
        self.starts = np.flatnonzero(padded[1:] ^ mid_word)
        self.ends = np.flatnonzero(padded[:-1] ^ mid_word)
        self.bounds = np.searchsorted(self.starts, byte_bounds)
        self.counts = np.diff(self.bounds)
        self._hashes: np.ndarray | None = None

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Tokenize on ``WHITE_SPACE`` without normalizing the text."""
        data, offsets = to_utf8_buffers(texts)
        return cls(data, offsets, (data != ord(" ")) & (data - ord("\t") > 4))

    @classmethod
    def folded(cls, texts: pa.Array) -> Self:
        """Tokenize into lowercase alphanumeric words, ignoring punctuation and whitespace."""
        lowercased = pc.utf8_lower(
            pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
        )
        data, offsets = to_utf8_buffers(pc.replace_substring(lowercased, "ß", "ss"))
        return cls(
            data,
            offsets,
            (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 127),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def hashes(self) -> np.ndarray:
        if self._hashes is None:
            self._hashes = hash_spans(self.data, self.starts, self.ends)
        return self._hashes

    def ngrams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram starting at each word. Only the entries at ``ngram_starts`` are valid."""
        return mix64(
            _compute_rolling_hashes(
                np.concatenate([self.hashes, np.zeros(n - 1, np.uint64)]), n
            )
            + n
        )

    def ngram_counts(self, n: int) -> np.ndarray:
        return np.maximum(self.counts - n + 1, 0)

    def ngram_starts(self, n: int) -> np.ndarray:
        """Return the start positions of the n-grams that do not cross a text boundary."""
        return concat_ranges(self.bounds[:-1], self.ngram_counts(n))

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def joined(self, positions: np.ndarray) -> pa.StringArray:
        """Join the words at ``positions`` into one space-separated string per text. Positions must be ascending."""
        words_and_gaps = from_utf8_buffers(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        selected_words = to_list_array(
            words_and_gaps.take(2 * positions), np.searchsorted(positions, self.bounds)
        )
        return pc.binary_join(selected_words, " ")
