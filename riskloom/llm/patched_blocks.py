"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of ``BLOCK_SIZE``. Each block subtracts its minimum and bit-packs the deltas at
the width needed for a given percentile of them. The few wider deltas keep their low bits in place and are
patched from an exception list. The block layout in bits, least significant first, is:

    32  minimum          BLOCK_SIZE * width      low bits of every delta
     8  width            8 per exception         its position in the block
     8  exceptions       high width each         its bits above the width
     8  high width       padding to a byte

Blocks are independent, so their start offsets allow random access.
"""

import math

import numpy as np

from riskloom.llm.arrays import sizes_to_offsets, concat_ranges

BLOCK_SIZE = 128
PERCENTILE = 90.0

_HEADER_WIDTHS = np.array([32, 8, 8, 8])
_HEADER_OFFSETS = sizes_to_offsets(_HEADER_WIDTHS)
_POSITION_BITS = 8


def encode(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[bytes, np.ndarray]:
    """Return the encoded blocks and the byte offset of each. The last block is padded with its last value."""
    blocks = np.pad(
        values.astype(np.int64), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    minimum = blocks.min(axis=1)
    deltas = blocks - minimum[:, None]
    rank = math.ceil(BLOCK_SIZE * percentile / 100) - 1
    width = _bit_length(np.partition(deltas, rank, axis=1)[:, rank])
    high_bits = deltas >> width[:, None]
    block_indices, positions = np.nonzero(high_bits)
    n_exceptions = np.bincount(block_indices, minlength=len(blocks))
    high_width = _bit_length(high_bits.max(axis=1))

    n_bits = (
        _HEADER_OFFSETS[-1]
        + BLOCK_SIZE * width
        + n_exceptions * (_POSITION_BITS + high_width)
    )
    byte_offsets = sizes_to_offsets((n_bits + 7) // 8)
    starts = byte_offsets[:-1]
    low_offsets, position_offsets, high_offsets = _compute_bit_offsets(
        starts, width, n_exceptions, high_width
    )
    words = np.zeros(byte_offsets[-1] // 4 + 2, np.int64)
    _pack_bits(
        words,
        8 * starts[:, None] + _HEADER_OFFSETS[:-1],
        np.column_stack([minimum, width, n_exceptions, high_width]),
    )
    _pack_bits(words, low_offsets, deltas & ((1 << width) - 1)[:, None])
    _pack_bits(words, position_offsets, positions)
    _pack_bits(words, high_offsets, high_bits[block_indices, positions])
    words[1:] += words[:-1] >> 32
    return words.astype("<u4").tobytes()[: byte_offsets[-1]], starts


def decode(data: bytes, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the byte offsets in ``starts``, returning ``BLOCK_SIZE`` values per block."""
    unaligned_words = np.ndarray(
        len(data) + 1, "<i8", bytes(data) + bytes(8), strides=(1,)
    )
    starts = starts.astype(np.int64)
    minimum, width, n_exceptions, high_width = _unpack_bits(
        unaligned_words, 8 * starts[:, None] + _HEADER_OFFSETS[:-1], _HEADER_WIDTHS
    ).T
    low_offsets, position_offsets, high_offsets = _compute_bit_offsets(
        starts, width, n_exceptions, high_width
    )
    deltas = _unpack_bits(unaligned_words, low_offsets, width[:, None])
    block_indices = np.repeat(np.arange(len(starts)), n_exceptions)
    deltas[
        block_indices, _unpack_bits(unaligned_words, position_offsets, _POSITION_BITS)
    ] |= (
        _unpack_bits(unaligned_words, high_offsets, high_width[block_indices])
        << width[block_indices]
    )
    return (deltas + minimum[:, None]).astype("<u4").ravel()


def _compute_bit_offsets(
    starts: np.ndarray,
    width: np.ndarray,
    n_exceptions: np.ndarray,
    high_width: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bit offsets of each delta's low bits, each exception's position and each exception's high bits."""
    low_starts = 8 * starts + _HEADER_OFFSETS[-1]
    position_starts = low_starts + BLOCK_SIZE * width
    high_starts = position_starts + _POSITION_BITS * n_exceptions
    block_indices = np.repeat(np.arange(len(starts)), n_exceptions)
    exception_indices = concat_ranges(0, n_exceptions)
    low_offsets = low_starts[:, None] + np.arange(BLOCK_SIZE) * width[:, None]
    return (
        low_offsets,
        position_starts[block_indices] + _POSITION_BITS * exception_indices,
        high_starts[block_indices] + high_width[block_indices] * exception_indices,
    )


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _pack_bits(words: np.ndarray, bit_offsets: np.ndarray, values: np.ndarray) -> None:
    """Add each value in place to the 32-bit word where it starts. Overflow stays in the upper half of that word's int64."""
    np.add.at(words, (bit_offsets >> 5).ravel(), (values << (bit_offsets & 31)).ravel())


def _unpack_bits(
    unaligned_words: np.ndarray, bit_offsets: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    return (unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)) & (
        (1 << widths) - 1
    )
