"""Ragged NumPy array and 64-bit hashing utilities for use inside Spark tasks.

A ragged array is one flat array of values with ``offsets``: row i is
``values[offsets[i]:offsets[i + 1]]``. Hashes are ``int64`` to match Spark, and wrap on overflow.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The two multipliers and the increment of the SplitMix64 generator.
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB
_GOLDEN = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.promote_types(values.dtype, np.int64)
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that split ``values`` into runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices that exceed ``target_size`` by at most their last item."""
    boundaries = run_offsets(lengths_to_offsets(sizes)[:-1] // target_size)
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def get_bytes_and_offsets(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array that has no nulls."""
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offset_dtype = (
        np.int64 if array.type in (pa.large_binary(), pa.large_string()) else np.int32
    )
    offsets = np.frombuffer(offsets, offset_dtype, array.offset + len(array) + 1)
    offsets = offsets[array.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an Arrow binary array containing the raw bytes of each row."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.reshape(-1)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so every output bit depends on every input bit."""
    mixed = values.view(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(_MIX_FIRST)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(_MIX_SECOND)
    return (mixed ^ (mixed >> 31)).view(np.int64)


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash non-empty slices of a byte array in 8-byte blocks."""
    padded = np.append(data, np.zeros(8, np.uint8))
    blocks = np.ndarray(len(data), "<i8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        block = blocks[positions] << (64 - 8 * np.minimum(bytes_left, 8))
        return mix64(block + bytes_left * _to_int64(_GOLDEN))

    hashes = hash_blocks(starts, lengths)
    long_rows = np.flatnonzero(lengths > 8)
    num_tail_blocks = (lengths[long_rows] - 1) // 8
    byte_offsets = 8 * concat_ranges(np.ones_like(long_rows), num_tail_blocks)
    rows = np.repeat(long_rows, num_tail_blocks)
    tail_hashes = hash_blocks(starts[rows] + byte_offsets, lengths[rows] - byte_offsets)
    hashes[long_rows] += row_sums(tail_hashes, lengths_to_offsets(num_tail_blocks))
    return hashes


class SpanHasher:
    """Hashes any span of a hash sequence in constant time using polynomial prefix sums."""

    def __init__(self, hashes: np.ndarray):
        self._sums = lengths_to_offsets(hashes * _powers(_GOLDEN, len(hashes)))
        self._unshift = _powers(pow(_GOLDEN, -1, 1 << 64), len(hashes))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash the spans defined by ``starts`` and ``lengths``."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[starts]
        )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, _to_int64(base)))


def _to_int64(value: int) -> np.int64:
    return np.uint64(value).view(np.int64)
