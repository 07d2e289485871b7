"""Whole columns of text as NumPy arrays: words, their hashes and ragged ranges.

Operators that look at every word work on a few megabytes of concatenated UTF-8
at a time, so a word costs a handful of array operations instead of Python
objects, and memory stays bounded whatever the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4 << 20
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: ASCII letters, digits and every byte of a non-ASCII character.
NOT_ALPHANUMERIC = np.ones(256, bool)
NOT_ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


@dataclass
class Texts:
    """Concatenated texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Spans:
    """Byte ranges in order, with ``bounds[i]:bounds[i + 1]`` those of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def as_texts(column: pa.Array) -> Texts:
    """The column's UTF-8 without copying it; a null is an empty text."""
    column = column.cast(pa.large_binary()) if not pa.types.is_large_binary(column.type) else column
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return Texts(data, offsets - offsets[0])


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Consecutive rows ``(first, last)`` holding about ``size`` bytes; a longer
    text is a chunk of its own."""
    texts = as_texts(column)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(texts.offsets, texts.offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        lo, hi = texts.offsets[first], texts.offsets[last]
        yield first, last, Texts(texts.data[lo:hi], texts.offsets[first:last + 1] - lo)
        first = last


def split(texts: Texts, separator: np.ndarray = WHITE_SPACE) -> Spans:
    """Maximal runs of bytes that are no separators, within each text."""
    inside = np.zeros(len(texts.data) + 1, bool)
    np.logical_not(separator[texts.data], out=inside[:-1])
    starts, ends = inside.copy(), inside[:-1].copy()
    starts[1:] &= ~inside[:-1]
    ends &= ~inside[1:]
    cuts = texts.offsets[:-1]
    starts[cuts] = inside[cuts]
    inner = cuts[cuts > 0] - 1
    ends[inner] = inside[inner]
    starts = np.flatnonzero(starts)
    return Spans(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, texts.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], np.uint64)


def eight_bytes(padded: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Up to eight bytes at each start as one number; ``padded`` has 8 spare bytes."""
    view = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    return view[starts] & _MASKS[np.minimum(lengths, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each range."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    left = ends - starts
    value = mix(eight_bytes(padded, starts, left) + left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    rest = np.flatnonzero(left > 8)
    at = 8
    while len(rest):
        value[rest] = mix(value[rest] * np.uint64(0xD1342543DE82EF95)
                          ^ eight_bytes(padded, starts[rest] + at, left[rest] - at))
        at += 8
        rest = rest[left[rest] > at]
    return value


def shingles(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``n`` consecutive word hashes within each text, and their bounds.
    A text of fewer than ``n`` words, but at least one, is a single shingle."""
    counts = np.diff(bounds)
    if not len(words):
        return words, np.zeros(len(bounds), np.int64)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    value = np.zeros(len(words), np.uint64)
    left = np.repeat(bounds[1:], counts) - np.arange(len(words))
    for k in range(n):
        word = np.where(left > k, padded[k:k + len(words)], np.uint64(0))
        value = mix(value * np.uint64(0xD1342543DE82EF95) + word + np.uint64(k + 1))
    keep = (left >= n) | (np.repeat(counts < n, counts) & (np.repeat(bounds[:-1], counts) == np.arange(len(words))))
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    return value[keep], np.concatenate([[0], np.cumsum(sizes)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all ranges, one after another."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each text's values."""
    added = np.cumsum(values)
    total = np.concatenate([np.zeros(1, added.dtype), added])
    return total[bounds[1:]] - total[bounds[:-1]]


def to_signed(values: np.ndarray) -> np.ndarray:
    """Unsigned hashes as the signed 64-bit numbers that Spark stores."""
    return np.ascontiguousarray(values).view(np.int64)
