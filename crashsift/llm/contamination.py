"""Find benchmark passages in documents, reworded ones included, by latent semantic retrieval.

Benchmark items are cut into passages, weighted by TF-IDF with frequencies from all documents, and
reduced by a randomised singular value decomposition whose products are summed over the tasks.
Copies of a passage don't count in the frequencies: one that many documents share would make its
own words look common. Overlapping windows of every document are projected into the same space; a
window close to a passage is a candidate, as is a place with half of a passage's short runs of
words, however common they are. It counts as a leak if the passage's words stand there in the same
order for the most part, or for a good part with the words of the passage's ending, where the
answer is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashsift.llm.text import LOWER, Words, mix, sequences, slices

#: Words in a passage, and in a document's window; windows start at every half.
PASSAGE = 64
#: Directions of the latent space, and power iterations that sharpen them.
RANK = 128
ITERATIONS = 2
#: Passages compared at once; a larger benchmark takes several rounds over the documents.
ROUND = 8192
#: Least cosine of a candidate; shares of a passage's words in order that prove a leak, alone and with the answer.
COSINE = 0.35
ORDERED = 0.7
ORDERED_WITH_ANSWER = 0.5
#: Least weight of a telling word: one in seven documents or fewer have it.
RARE = 2.0
#: Telling words at a passage's end that hold the answer, and the fewest words of a passage.
ANSWER = 5
LEAST = 8
#: Words in a short run, and how many of a benchmark's runs close together show a copy of a passage.
RUN = 3
COPY_RUNS = 3

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[i for i in range(128) if not chr(i).isalnum()]] = True


class Passages(NamedTuple):
    #: Item of each passage, and hashes of its telling words: common ones prove nothing.
    items: np.ndarray
    words: list[np.ndarray]
    #: The same words as places in the vocabulary, filled up with its length, and how many there are.
    terms: np.ndarray
    lengths: np.ndarray
    #: Ascending hashes of all their words, each one's weight and direction in the latent space.
    vocabulary: np.ndarray
    weights: np.ndarray
    directions: np.ndarray
    #: Unit vectors of the passages.
    vectors: np.ndarray
    #: Weight from which a word is telling.
    rare: float
    #: Ascending hashes of all passages' short runs, with each one's passage and place in it; runs by passage.
    runs: np.ndarray
    run_passage: np.ndarray
    run_place: np.ndarray
    run_counts: np.ndarray


def _hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, Words]:
    words = Words(LOWER[data], offsets, _SEPARATOR)
    return words.hashes(), words


def _passages(benchmark: DataFrame) -> DataFrame:
    """item_id and words of overlapping passages. Items of under LEAST words are too short to tell."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            hashes, words = _hashes(data, offsets)
            items, parts = [], []
            for item, a, b in zip(batch.column("item_id").to_pylist(), words.first[:-1], words.first[1:]):
                starts = range(a, max(a + 1, b - PASSAGE // 2), PASSAGE // 2) if b - a >= LEAST and item is not None else ()
                items += [item] * len(starts)
                parts += [hashes[k : min(b, k + PASSAGE)].view(np.int64) for k in starts]
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), pa.array(parts, pa.list_(pa.int64()))], ["item_id", "words"])

    return benchmark.select("item_id", "text").mapInArrow(cut, "item_id long, words array<long>").distinct()


def _shared_runs(hashes: np.ndarray, known: np.ndarray, first: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in the texts one of the ascending ``runs`` starts, and its hash."""
    whole = known[: max(0, len(known) - RUN + 1)].copy()
    for k in range(1, RUN):
        whole &= known[k : k + len(whole)]
        # No run goes on into the next text.
        ends = first[1:] - k
        whole[ends[(ends >= 0) & (ends < len(whole))]] = False
    at = np.flatnonzero(whole)
    found = sequences(hashes, RUN)[at]
    here = runs[np.minimum(np.searchsorted(runs, found), len(runs) - 1)] == found if len(runs) else np.zeros(len(at), bool)
    return at[here], found[here]


def _frequencies(docs: DataFrame, vocabulary: np.ndarray, runs: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of documents, and of those that have each word of the vocabulary outside copies of passages."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, runs))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, runs = shared.value
        total = np.zeros(len(known) + 1, np.int64)
        for batch, data, offsets in slices(batches):
            hashes, words = _hashes(data, offsets)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            here = known[at] == hashes
            starts, _ = _shared_runs(hashes, here, words.first, runs)
            # A copy reaches half a passage around any place with enough runs.
            near = np.concatenate(([0], np.cumsum(np.bincount(starts, minlength=len(hashes)))))
            owner, place, half = words.owner(), np.flatnonzero(here), PASSAGE // 2
            begin, end = words.first[owner[place]], words.first[owner[place] + 1]
            copied = near[np.minimum(place + half, end)] - near[np.maximum(place - half, begin)] >= COPY_RUNS
            here[place[copied]] = False
            seen = np.unique(owner[here] * len(known) + at[here])
            total[:-1] += np.bincount(seen % len(known), minlength=len(known))
            total[-1] += batch.num_rows
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["at", "n"])

    out = np.zeros(len(vocabulary) + 1, np.int64)
    for r in docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        out[r["at"]] = r.n
    return int(out[-1]), out[:-1]


def _weighted(words: np.ndarray, vocabulary: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A passage's terms and their damped counts times weights, as a unit vector."""
    terms, n = np.unique(np.searchsorted(vocabulary, words), return_counts=True)
    value = (1 + np.log(n)) * weights[terms]
    return terms, value / (np.linalg.norm(value) or 1)


def _latent(passages: DataFrame, vocabulary: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The passages' main directions: an orthonormal row of numbers for every word.

    Each iteration multiplies a thin matrix by the passages and back; the tasks return sums over
    words, whose size depends on the vocabulary of one round only.
    """
    start = mix(np.arange(len(vocabulary) * RANK, dtype=np.uint64) + np.uint64(99)).astype(np.float64) / 2.0**63 - 1
    basis = np.linalg.qr(start.reshape(len(vocabulary), RANK))[0] if len(vocabulary) > RANK else np.eye(len(vocabulary))
    context = passages.sparkSession.sparkContext
    for _ in range(ITERATIONS if len(vocabulary) > RANK else 0):
        shared = context.broadcast((vocabulary, weights, basis))

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocabulary, weights, basis = shared.value
            total = np.zeros_like(basis)
            for batch in batches:
                for words in batch.column("words").to_pylist():
                    terms, value = _weighted(np.array(words).view(np.uint64), vocabulary, weights)
                    total[terms] += np.outer(value, value @ basis[terms])
            used = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(total[used]), pa.list_(pa.float64()))], ["term", "row"])

        sums = passages.mapInArrow(multiply, "term long, row array<double>").select("term", F.posexplode("row").alias("k", "x")).groupBy("term", "k").agg(F.sum("x").alias("x")).toArrow()
        product = np.zeros_like(basis)
        product[sums["term"].to_numpy(), sums["k"].to_numpy()] = sums["x"].to_numpy()
        basis = np.linalg.qr(product)[0]
    return basis


def _prepare(passages: DataFrame, docs: DataFrame) -> Passages:
    rows = passages.toArrow()
    items, words = rows["item_id"].to_numpy(), [np.array(x).view(np.uint64) for x in rows["words"].to_pylist()]
    vocabulary = np.unique(np.concatenate(words))
    found = [sequences(w, RUN) for w in words]
    run_counts = np.array([len(x) for x in found])
    runs, run_passage = np.concatenate(found), np.repeat(np.arange(len(found)), run_counts)
    run_place, order = np.concatenate([np.arange(len(x)) for x in found]), np.argsort(runs, kind="stable")
    runs = runs[order]
    n, seen = _frequencies(docs, vocabulary, np.unique(runs))
    weights = np.log((n + 1) / (seen + 1)) + 1e-3
    directions = _latent(passages, vocabulary, weights)
    vectors = np.stack([value @ directions[terms] for terms, value in (_weighted(w, vocabulary, weights) for w in words)])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    # Among a handful of documents no word is as rare as that.
    rare = min(RARE, np.log(n + 1) / 2)
    telling = [w[weights[np.searchsorted(vocabulary, w)] > rare] for w in words]
    words = [some if len(some) >= 3 else w for some, w in zip(telling, words)]
    lengths = np.array([len(w) for w in words])
    terms = np.full((len(words), PASSAGE), len(vocabulary), np.int32)
    terms[np.arange(PASSAGE) < lengths[:, None]] = np.searchsorted(vocabulary, np.concatenate(words))
    return Passages(items, words, terms, lengths, vocabulary, weights, directions.astype(np.float32), vectors.astype(np.float32), rare, runs, run_passage[order], run_place[order], run_counts)


def common_in_order(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, many places at a time."""
    places: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    row, full = (1 << len(a)) - 1, (1 << len(a)) - 1
    for x in b.tolist():
        hit = row & places.get(x, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def _copies(p: Passages, hashes: np.ndarray, known: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, slice]]:
    """Text, passage and surroundings of every place with half of a passage's short runs."""
    at, found = _shared_runs(hashes, known, first, p.runs)
    low, high = np.searchsorted(p.runs, found), np.searchsorted(p.runs, found, "right")
    n, half = high - low, PASSAGE // 2
    entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
    text = np.searchsorted(first, np.repeat(at, n), "right") - 1
    # Runs of one copy agree on where the passage starts, but for words put in or left out.
    start = np.repeat(at, n) - p.run_place[entry] + PASSAGE
    seen = set()
    for shift in (0, half // 2):
        cells = np.stack((text, p.run_passage[entry], (start + shift) // half))
        order = np.lexsort(cells)
        cells = cells[:, order]
        heads = np.flatnonzero(np.concatenate(([True], (np.diff(cells) != 0).any(axis=0)))) if len(order) else order
        counts = np.diff(np.append(heads, len(order)))
        for t, passage, cell in cells[:, heads[2 * counts >= p.run_counts[cells[1, heads]]]].T.tolist():
            begin = cell * half - shift - PASSAGE
            if (t, passage, begin // PASSAGE) not in seen:
                seen.add((t, passage, begin // PASSAGE))
                yield t, passage, slice(max(first[t], begin - half), min(first[t + 1], begin + PASSAGE + 2 * half))


def _share(p: Passages, passage: int, region: np.ndarray) -> float:
    """The part of a passage's words that stands in order in a region, or 0 if that proves no leak."""
    words = p.words[passage]
    share = common_in_order(words, region) / len(words)
    return share if share >= ORDERED or share >= ORDERED_WITH_ANSWER and np.isin(words[-ANSWER:], region).all() else 0.0


def _leaks(p: Passages, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Text, passage and share of its words in order, for every leak."""
    if not len(hashes):
        return
    at = np.minimum(np.searchsorted(p.vocabulary, hashes), len(p.vocabulary) - 1)
    known = p.vocabulary[at] == hashes
    for text, passage, region in _copies(p, hashes, known, first):
        if share := _share(p, passage, hashes[region]):
            yield text, passage, share
    weight, here = np.where(known, p.weights[at], 0.0).astype(np.float32), np.zeros(len(p.vocabulary) + 1, bool)
    half, counts = PASSAGE // 2, np.diff(first)
    # Windows over each text: starts at every half passage, so that any passage lies mostly in one.
    n = np.maximum(1, -(-counts // half) - 1) * (counts > 0)
    owner = np.repeat(np.arange(len(counts)), n)
    starts = first[owner] + half * (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n))
    ends = np.minimum(starts + PASSAGE, first[owner + 1])
    # A window whose rare words are all unknown can't come near a passage.
    rare = np.concatenate(([0], np.cumsum(weight > p.rare)))
    likely = np.flatnonzero(rare[ends] - rare[starts] >= 3)
    for some in np.array_split(likely, len(likely) // 2048 + 1):
        # Neighbouring windows share a half: each half is projected once.
        halves = np.concatenate((starts[some], starts[some] + half))
        stops = np.minimum(halves + half, np.tile(ends[some], 2))
        begins, one, which = np.unique(np.where(halves < stops, halves, len(hashes)), return_index=True, return_inverse=True)
        sums = np.zeros((len(begins), p.directions.shape[1]), np.float32)
        for k in range(half):
            place = begins + k
            inside = place < stops[one]
            inside[inside] = known[place[inside]]
            place = place[inside]
            sums[inside] += p.directions[at[place]] * weight[place, None]
        vectors = sums[which[: len(some)]] + sums[which[len(some) :]]
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        near = vectors @ p.vectors.T >= COSINE
        for row in np.flatnonzero(near.any(axis=1)):
            text, passages = owner[some[row]], np.flatnonzero(near[row])
            region = slice(max(first[text], starts[some[row]] - half), min(first[text + 1], ends[some[row]] + half))
            # No more of a passage's words can stand in order than stand there at all.
            here[at[region][known[region]]] = True
            present = here[p.terms[passages]].sum(axis=1)
            here[at[region]] = False
            for passage in passages[present >= ORDERED_WITH_ANSWER * p.lengths[passages]]:
                if share := _share(p, passage, hashes[region]):
                    yield int(text), int(passage), share


def _rounds(docs: DataFrame, benchmark: DataFrame) -> Iterator[Broadcast[Passages]]:
    """The benchmark's passages, as many at once as every task can hold."""
    passages = _passages(benchmark).cache()
    rounds = -(-passages.count() // ROUND)
    for k in range(rounds):
        some = passages.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(rounds)) == k)
        if not some.isEmpty():
            yield docs.sparkSession.sparkContext.broadcast(_prepare(some, docs))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id and share: the largest part of one of the item's passages found in order.

    One row for each document and each benchmark item it has a passage of. Null, empty and very
    short texts hold no passage. A benchmark without usable items gives no rows.
    """
    docs = docs.select("doc_id", "text")
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, share double")
    for shared in _rounds(docs, benchmark):

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            p = shared.value
            for batch, data, offsets in slices(batches):
                hashes, words = _hashes(data, offsets)
                text, passage, share = (np.array(x) for x in zip(*leaks)) if (leaks := list(_leaks(p, hashes, words.first))) else (np.zeros(0, int),) * 3
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(text)), pa.array(p.items[passage], pa.int64()), pa.array(share, pa.float64())], ["doc_id", "item_id", "share"])

        found = found.unionByName(docs.mapInArrow(search, found.schema))
    return found.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns. Each row's text decides, whatever its doc_id."""
    clean = docs
    for shared in _rounds(docs.select("text"), benchmark):

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch, data, offsets in slices(batches):
                hashes, words = _hashes(data, offsets)
                kept = np.ones(batch.num_rows, bool)
                kept[[text for text, _, _ in _leaks(shared.value, hashes, words.first)]] = False
                yield batch.filter(pa.array(kept))

        clean = clean.mapInArrow(keep, docs.schema)
    return clean
