"""Order MinHash: fingerprints of texts that tell how far one text is from another in edits.

Plain MinHash sees which word pairs two texts share, but not their order. Here each of many hash
functions picks the least two word pairs, the n-th copy of a pair being another one than the first;
the picked pairs are put back in the order they have in the text and hashed together. Two texts agree
in a component when they share both pairs in the same order, which moved passages spoil as well as
replaced ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashsift.llm.text import Words, mix, slices

#: Neighbouring words in a k-mer.
KMER = 2
#: Hash functions, each giving four hexadecimal digits.
COMPONENTS = 64
_DIGITS = 4
_PICKED = 2
#: Hash values held at once, whatever the length of a text.
_BLOCK = 1 << 20

_FACTORS = mix(np.arange(1, COMPONENTS + 1, dtype=np.uint64) << np.uint64(20)) | np.uint64(1)


def _kmers(hashes: np.ndarray) -> np.ndarray:
    """Hashes of ``KMER`` neighbouring words; a text with fewer is one k-mer."""
    size = min(KMER, len(hashes))
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        total = mix(total + hashes[k : k + len(total)])
    return total


def _numbered(kmers: np.ndarray) -> np.ndarray:
    """The k-mers, told apart by how often each came before."""
    order = np.argsort(kmers, kind="stable")
    ranked = kmers[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    at = np.arange(len(kmers))
    number = np.empty(len(kmers), np.uint64)
    number[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return mix(kmers + number * np.uint64(0x9E3779B97F4A7C15))


def fingerprint(hashes: np.ndarray) -> str:
    """The fingerprint of a text from the hashes of its words; empty without words."""
    if not len(hashes):
        return ""
    kmers = _kmers(hashes)
    numbered, components = _numbered(kmers), []
    step = max(1, _BLOCK // len(kmers))
    for a in range(0, COMPONENTS, step):
        values = _FACTORS[a : a + step, None] * numbered
        rows, picked = np.arange(len(values)), []
        for _ in range(min(_PICKED, len(kmers))):
            picked.append(values.argmin(axis=1))
            values[rows, picked[-1]] = np.iinfo(np.uint64).max
        total = np.zeros(len(values), np.uint64)
        for at in np.sort(picked, axis=0):
            total = mix(total + kmers[at])
        components.append(total >> np.uint64(64 - 4 * _DIGITS))
    return np.concatenate(components).astype(">u2").tobytes().hex()


def with_fingerprints(rows: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """``rows`` with a fingerprint of each text column of ``names`` (column: fingerprint) in its place.

    Equal texts have equal fingerprints; white space does not count. A null text has the empty
    fingerprint of a text without words. Other columns stay as they are. A text is handled whole, in
    about 60 bytes of memory a byte.
    """
    schema = ", ".join(f"`{names.get(f.name, f.name)}` {'string' if f.name in names else f.dataType.simpleString()}" for f in rows.schema)

    def fingerprints(column: str, batch: pa.RecordBatch) -> pa.Array:
        found = []
        for _, data, offsets in slices(iter([batch]), column):
            words = Words(data, offsets)
            hashes = words.hashes()
            found += [fingerprint(hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]
        return pa.array(found, pa.string())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [fingerprints(c, batch) if c in names else batch.column(c) for c in batch.schema.names]
            yield pa.RecordBatch.from_arrays(columns, [names.get(c, c) for c in batch.schema.names])

    return rows.mapInArrow(add, schema)


def likeness(a: str, b: str) -> Column:
    """How many components two fingerprint columns share, from 0 to 1; texts without words are alike."""
    same = F.aggregate(
        F.sequence(F.lit(1), F.lit(COMPONENTS * _DIGITS), F.lit(_DIGITS)),
        F.lit(0),
        lambda count, i: count + (F.substring(F.col(a), i, F.lit(_DIGITS)) == F.substring(F.col(b), i, F.lit(_DIGITS))).cast("int"),
    )
    return F.when(F.col(a) == F.col(b), 1.0).when((F.col(a) == "") | (F.col(b) == ""), 0.0).otherwise(same / COMPONENTS)
