"""Vectorised word splitting and hashing of text columns inside Arrow batches.

Texts stay UTF-8 bytes: every separator used here is ASCII, so splitting bytes never cuts a
character. Hashes are the same in every process, so they can be shuffle keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once. Working arrays take about 40 times as much, and each Python worker keeps that memory.
SLICE_BYTES = 1 << 18

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole word."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**i modulo 2**64 for i below n or more; kept for the process."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table[:n]


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each row's offsets in them; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of whole rows with about ``size`` bytes of text (one row may be longer), with their bytes and offsets."""
    for batch in batches:
        data, offsets = utf8(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, end - at), data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
            at = end


class Words:
    """The words of several texts: maximal runs of bytes that are not separators.

    ``starts`` and ``ends`` are byte positions, ``first[i]:first[i + 1]`` are text i's words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = WHITE_SPACE):
        inside = ~separator[data]
        before, after = np.empty_like(inside), np.empty_like(inside)
        if len(data):
            before[1:], after[:-1] = inside[:-1], inside[1:]
            before[offsets[:-1][offsets[:-1] < len(data)]] = False
            after[offsets[1:][offsets[1:] > 0] - 1] = False
        self.data = data
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def owner(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, from prefix sums over the bytes.

        A word's hash doesn't depend on its place, so a long text is taken piece by piece.
        """
        out, at = np.empty(len(self), np.uint64), 0
        while at < len(out):
            low = self.starts[at]
            end = max(at + 1, int(np.searchsorted(self.ends, low + SLICE_BYTES, "right")))
            starts, ends = self.starts[at:end] - low, self.ends[at:end] - low
            n = int(ends[-1])
            sums = np.zeros(n + 1, np.uint64)
            np.cumsum(_BYTE_KEYS[self.data[low : low + n]] * _power_table(_BASE, n), out=sums[1:])
            out[at:end] = mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, n + 1)[starts])
            at = end
        return out


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive entries; entry i starts at i."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    return mix(total)


def joined(words: Words, offsets: np.ndarray, dropped: np.ndarray) -> pa.Array:
    """Each text's words joined by one space, without those that ``dropped`` marks."""
    data, first = words.data.copy(), words.first
    keep = np.zeros(len(data) + 1, np.int32)
    left = np.flatnonzero(~dropped)
    np.add.at(keep, words.starts[left], 1)
    np.add.at(keep, words.ends[left], -1)
    keep = np.cumsum(keep[:-1], dtype=np.int32).astype(bool)
    # The byte before a word is a separator, unless the word opens its text.
    opens = np.searchsorted(left, first[:-1])
    inner = np.ones(len(left), bool)
    inner[opens[opens < len(left)]] = False
    gaps = words.starts[left[inner]] - 1
    data[gaps], keep[gaps] = 0x20, True
    ends = np.concatenate(([0], np.cumsum(keep, dtype=np.int64)))[offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(ends), pa.py_buffer(data[keep])).cast(pa.string())
