"""Vectorised word splitting on the UTF-8 bytes of a batch of texts."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tablekit.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    hash_slices,
    concat_ranges,
)


@dataclass(frozen=True)
class Words:
    """Word spans: word i is ``data[starts[i]:ends[i]]``; ``offsets`` delimits each text's words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        return hash_slices(self.data, self.starts, self.ends - self.starts)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning distinct byte strings and each word's index."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_gaps = to_binary_array(self.data, boundaries)
        encoded = words_and_gaps.take(
            2 * np.arange(len(self.starts))
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def split_runs(
    data: np.ndarray,
    byte_offsets: np.ndarray,
    mask: np.ndarray,
    split_points: np.ndarray | None = None,
) -> Words:
    """Return the byte runs where ``mask`` is true, split at text boundaries and ``split_points``."""
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[byte_offsets] = False
    if split_points is not None:
        continues_run[split_points] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, byte_offsets))


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on spaces, tabs and line breaks (U+0020 and U+0009 to U+000D)."""
    data, byte_offsets = get_bytes_and_offsets(texts)
    return split_runs(data, byte_offsets, ~is_space(data))


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and row index of each sliding window of ``width`` words within a text."""
    window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], window_counts), np.repeat(
        np.arange(len(window_counts)), window_counts
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)


def is_digit(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII digits."""
    return data - ord("0") < 10


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters (A-Z or a-z)."""
    return (data | 0x20) - ord("a") < 26


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to Unicode letters or combining marks."""
    mask = is_ascii_letter(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    points = code_points(data[non_ascii].tobytes().decode())
    lookup = np.bincount(points) > 0
    lookup[lookup] = [
        unicodedata.category(chr(point))[0] in "LM" for point in np.flatnonzero(lookup)
    ]
    mask[non_ascii] = np.repeat(lookup[points], utf8_lengths(points))
    return mask


def code_points(text: str) -> np.ndarray:
    """Return the code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def utf8_lengths(points: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte length of each code point."""
    return 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
