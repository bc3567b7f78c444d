"""Find passages that repeat themselves over and over, and keep one round of each.

A run is a stretch of words with a smallest period q, at least ``repeats`` times as long, that no
neighbouring word extends. Periods up to a few words are found by comparing the text with itself at
each distance. For longer ones each scale covers the periods from w to 2w - 1: sequences of 2w words
recur exactly one period apart inside a run and never nearer, and so do the least hashes of w
neighbouring sequences. Two equal minima that follow each other therefore name a period, and the run
is extended from there word by word. The work grows with the text and the number of scales.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crashsift.llm.text import WHITE_SPACE, Words, joined, mix, slices

#: Periods below this are found by direct comparison; a power of two.
SHORT = 8

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _sliding(values: np.ndarray, width: int, least: np.ufunc) -> np.ndarray:
    """The least (or greatest) of every ``width`` neighbouring values; width is a power of two."""
    step = 1
    while step < width:
        values = least(values[:-step], values[step:])
        step *= 2
    return values


def _agree(x: np.ndarray, low: int, high: int, step: int) -> int:
    """How many words from ``low`` and ``high`` on are equal, going on by ``step`` (1 or -1)."""
    found, size = 0, 64
    limit = len(x) - high if step > 0 else low + 1
    while found < limit:
        size = min(size, limit - found)
        a, b = (low + found, high + found) if step > 0 else (low - found - size + 1, high - found - size + 1)
        differ = np.flatnonzero(x[a : a + size] != x[b : b + size])
        if len(differ):
            return found + int(differ[0] if step > 0 else size - 1 - differ[-1])
        found, size = found + size, size * 2
    return found


def _smallest(x: np.ndarray, start: int, period: int) -> bool:
    """Whether the run at ``start`` has no smaller period, which would divide this one."""
    shorter = (period // k for k in range(2, period + 1) if period % k == 0)
    return not any(np.array_equal(x[start : start + period], x[start + g : start + g + period]) for g in shorter)


def _short_periods(x: np.ndarray, least_words: int, repeats: int) -> Iterator[tuple[int, int, int]]:
    for period in range(1, min(SHORT, len(x))):
        same = np.flatnonzero(x[:-period] == x[period:])
        breaks = np.flatnonzero(np.diff(same) != 1)
        starts, ends = same[np.concatenate(([0], breaks + 1))] if len(same) else same, same[np.concatenate((breaks, [-1]))] if len(same) else same
        long_enough = ends - starts + 1 + period >= max(least_words, repeats * period)
        for a, b in zip(starts[long_enough].tolist(), ends[long_enough].tolist()):
            yield a, b - a + 1 + period, period


def _long_periods(x: np.ndarray, longest: int, least_words: int, repeats: int) -> Iterator[tuple[int, int, int]]:
    """``longest`` is the number of words of the longest text in ``x``."""
    width, sequences, length = SHORT, x, 1
    while repeats * width <= longest:
        while length < 2 * width:
            sequences = mix(sequences[:-length] * np.uint64(0xD1342543DE82EF95) + sequences[length:])
            length *= 2
        minima = _sliding(sequences, width, np.minimum)
        # A sequence is a minimum if the greatest minimum of the windows around it is its own.
        inner = np.flatnonzero(_sliding(minima, width, np.maximum) == sequences[width - 1 : len(minima)]) + width - 1
        at = np.concatenate((np.flatnonzero(sequences[: width - 1] == minima[0]), inner))
        at = at[np.argsort(sequences[at], kind="stable")]
        gap = np.diff(at)
        near = np.flatnonzero((gap >= width) & (gap < 2 * width) & (sequences[at[1:]] == sequences[at[:-1]]))
        seeds, last, end = at[near], 0, 0
        for i in np.lexsort((seeds, gap[near])).tolist():
            seed, period = int(seeds[i]), int(gap[near[i]])
            if period == last and seed < end:
                continue  # inside the run found before
            before = _agree(x, seed - 1, seed + period - 1, -1)
            size = before + period + _agree(x, seed, seed + period, 1)
            last, end = period, seed - before + size - period
            if size >= max(least_words, repeats * period):
                yield seed - before, size, period
        width *= 2


def find_runs(words: Words, least_words: int = 6, repeats: int = 4) -> list[list[tuple[int, int, int]]]:
    """Each text's runs as (start, length, period) in words, by start, then period."""
    texts = len(words.counts)
    # A value of its own after each text keeps runs inside it.
    x = np.insert(words.hashes(), words.first[1:], mix(np.arange(texts, dtype=np.uint64) + np.uint64(1 << 40)))
    first = words.first + np.arange(texts + 1)
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(texts)]
    longest = int(words.counts.max(initial=0))
    for search in (_short_periods(x, least_words, repeats), _long_periods(x, longest, least_words, repeats)):
        for start, length, period in search:
            if _smallest(x, start, period):
                text = int(np.searchsorted(first, start, "right")) - 1
                found[text].append((start - int(first[text]), length, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def collapse_runs(docs: DataFrame, least_words: int = 6, repeats: int = 4) -> DataFrame:
    """doc_id, runs (start, length, period) and the text with one round of each run, for every row.

    A word goes if any run holds it after that run's first period. ``kept`` joins the other words by
    one space. A null or empty text has no words and no runs. Rows are judged one by one, so repeated
    ids and further columns do not matter. One text is handled whole, in about 60 bytes of memory a
    byte of text.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            words = Words(data, offsets, WHITE_SPACE)
            runs, dropped = find_runs(words, least_words, repeats), np.zeros(len(words), bool)
            for first, text in zip(words.first.tolist(), runs):
                for start, length, period in text:
                    dropped[first + start + period : first + start + length] = True
            columns = [[run[i] for text in runs for run in text] for i in range(3)]
            ends = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(_RUN)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, joined(words, offsets, dropped)], ["doc_id", "runs", "kept"])

    return docs.select("doc_id", "text").mapInArrow(collapse, "doc_id long, runs array<struct<start:long,length:long,period:long>>, kept string")
