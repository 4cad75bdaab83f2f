"""Words of whole texts and hashes of word windows, computed for many texts at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Hashes have 64 bits and are equal in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20_24)
BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
IS_WORD = np.ones(256, bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False
BYTE_VALUE[~IS_WORD] = 0
BASE = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, offsets, bytes) of consecutive rows with about `max_bytes` of text each.

    A longer text comes alone, and whole. NULL counts as an empty text.
    """
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]]
        row = end


def word_hashes(offsets: np.ndarray, data: np.ndarray, values: np.ndarray = BYTE_VALUE) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and for each text the index of its first word (with a final end).

    `values` has a number for each byte, 0 for those that part words; bytes of equal number are equal.
    """
    word = values[data] != 0
    start = word.copy()
    start[1:] &= ~word[:-1]
    first = offsets[:-1][np.diff(offsets) > 0]
    start[first] = word[first]
    starts = np.flatnonzero(start)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), BASE))
    moved = values[data[starts[0] :]] * powers[place]
    return mix(np.add.reduceat(moved, starts - starts[0])), bounds


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of `size` words, by its first word; runs may cross texts."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    total, done, part, width = None, 0, words, 1
    shift, factor = np.ones(1, np.uint64), np.full(1, STEP)
    while True:
        if size & width:
            n = len(words) - size + 1
            piece = part[done : done + n] * shift
            total = piece if total is None else total + piece
            done += width
            shift = shift * factor
        if width * 2 > size:
            return mix(total)
        part = part[:-width] + part[width:] * factor
        factor = factor * factor
        width *= 2


def places(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word the row of its text and its place in that text."""
    counts = np.diff(bounds)
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - np.repeat(bounds[:-1] - bounds[0], counts)
