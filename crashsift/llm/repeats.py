"""Remove passages that an earlier document has already: seed and extend.

Every run of ``length`` words holds an anchor: the least hash among its five-word seeds, so equal
runs have equal anchors. Anchors of a single document rule out most of the text. The others bring
the words around them to one place: there each document's match is extended to both sides, word
by word, as far as any document with a smaller id goes along. Extended matches overlap and join
into maximal repeats.

Exact copies of a text are settled first, so only its smallest doc_id takes part in this. An anchor with
very many places is dealt out in blocks. Runs that are the first of their block
then meet the other blocks' firsts, run by run, so no anchor gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashsift.llm.text import WHITE_SPACE, Words, joined, mix, sequences, slices

#: Words in a seed.
SEED = 5
#: Places of one anchor that are compared in one block.
BLOCK = 4096
#: Contexts in one Arrow batch.
CONTEXTS = 1 << 15

_MATCHES = "doc_id long, mark long, start int, end int, run binary"


def anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all runs of ``length`` words: their hashes, and each one's first and last run."""
    starts = np.arange(max(0, len(words) - length + 1))
    if not len(starts):
        return np.zeros(0, np.int64), starts, starts
    seeds = mix(sequences(words.hashes(), min(SEED, length)))
    best, at = seeds[: len(starts)].copy(), starts.copy()
    for k in range(1, len(seeds) - len(starts) + 1):
        other = seeds[k : k + len(starts)]
        less = np.flatnonzero(other < best)
        best[less], at[less] = other[less], less + k
    # Runs stay within one text. Their anchors never step back, so each has neighbouring runs.
    starts = starts[words.first[np.searchsorted(words.first, starts, "right")] >= starts + length]
    at, first, n = np.unique(at[starts], return_index=True, return_counts=True)
    return seeds[at].view(np.int64), starts[first], starts[first + n - 1]


def _shared_anchors(docs: DataFrame, length: int) -> DataFrame:
    """For each doc_id, its anchors with a second place, and in how many blocks each is dealt.

    That place may be in the same text; such an anchor finds no match, but counting both alike
    keeps the rows that are moved short.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(anchors(Words(data, offsets), length)[0])], ["seed"])

    def owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            words = Words(data, offsets)
            seeds, first, _ = anchors(words, length)
            owner, seeds = np.unique(np.stack((words.owner()[first], seeds)), axis=1) if len(first) else (first, seeds)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner)), pa.array(seeds)], ["doc_id", "seed"])

    docs = docs.where("not copy").select("doc_id", "text")
    shared = docs.mapInArrow(places, "seed long").groupBy("seed").count().where("count > 1")
    shared = shared.select(F.col("seed").alias("found"), F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    # The second key adds nothing to the first, but has both sides dealt anew for the join: only then
    # does Spark split a partition in which a frequent anchor makes most of the rows.
    same = (F.col("seed") == F.col("found")) & (F.col("seed") % 2 == F.col("found") % 2)
    return docs.mapInArrow(owners, "doc_id long, seed long").join(shared, same).groupBy("doc_id").agg(F.collect_set(F.struct("seed", "blocks")).alias("anchors"))


def _contexts(length: int):
    """The words of all runs around each shared anchor."""

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(b.filter(pc.and_(pc.invert(b.column("copy")), b.column("anchors").is_valid())) for b in batches):
            words = Words(data, offsets)
            seeds, low, high = anchors(words, length)
            known, blocks = (x.to_numpy() for x in batch.column("anchors").flatten().flatten())
            known, first = np.unique(known, return_index=True)
            place = np.minimum(np.searchsorted(known, seeds), len(known) - 1)
            shared = known[place] == seeds
            seeds, low, high, blocks = seeds[shared], low[shared], high[shared] + length, blocks[first][place[shared]]
            owner = words.owner()[low]
            # One space after every word, so that equal words are equal bytes.
            ends = np.concatenate(([0], np.cumsum(words.ends - words.starts + 1)))
            spaced = np.full(ends[-1], 0x20, np.uint8)
            letters = np.ones(len(spaced), bool)
            letters[ends[1:] - 1] = False
            spaced[letters] = data[~WHITE_SPACE[data]]
            spaced = spaced.tobytes()
            start = (low - words.first[owner]).astype(np.int32)
            block = (mix(low.astype(np.uint64) + batch.column("mark").to_numpy().view(np.uint64)[owner]) % blocks.astype(np.uint64)).astype(np.int32)
            for k in range(0, len(low), CONTEXTS):
                part = slice(k, k + CONTEXTS)
                rows = pa.array(owner[part])
                texts = [spaced[a:b] for a, b in zip(ends[low[part]].tolist(), (ends[high[part]] - 1).tolist())]
                columns = [pa.array(seeds[part]), pa.array(block[part]), pa.array(blocks[part] > 1), batch.column("doc_id").take(rows), batch.column("mark").take(rows), pa.array(start[part]), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["seed", "block", "dealt", "doc_id", "mark", "start", "context"])

    return cut_out, "seed long, block int, dealt boolean, doc_id long, mark long, start int, context binary"


def _copies(docs: DataFrame) -> DataFrame:
    """For each doc_id, the marks of its texts that a smaller doc_id has from end to end."""
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "mark", F.sha2("text", 256).alias("digest"))
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("digest", "low")
    return texts.join(first, "digest").where("low < doc_id").groupBy("doc_id").agg(F.collect_set("mark").alias("copies"))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)], ["doc_id", "mark", "start", "end", "run"])


def _extend(length: int):
    """Extend matches around each anchor; rows come sorted by anchor, block and doc_id.

    Gives the stretches that a smaller doc_id has too. Where an anchor is dealt out, runs that are
    the first of their block come along with their words.
    """

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, contexts, runs = None, {}, {}
        for batch in batches:
            out = []
            for seed, block, dealt, doc, mark, start, context in zip(*(c.to_pylist() for c in batch.columns)):
                if here != (seed, block):
                    here, contexts, runs = (seed, block), {}, {}
                words = context.split(b" ")
                if contexts.setdefault(context, doc) < doc:
                    out.append((doc, mark, start, start + len(words), None))
                    continue
                begin = end = -1
                for k in range(len(words) - length + 1):
                    run = b" ".join(words[k : k + length])
                    if runs.setdefault(run, doc) < doc:
                        if k > end:
                            if end >= 0:
                                out.append((doc, mark, start + begin, start + end, None))
                            begin = k
                        end = k + length
                    elif dealt:
                        out.append((doc, mark, start + k, start + k + length, run))
                if end >= 0:
                    out.append((doc, mark, start + begin, start + end, None))
            yield _batch(out)

    return extend


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of runs that were first in their blocks, those that a smaller doc_id has; sorted by run and doc_id."""
    run, first = None, None
    for batch in batches:
        out = []
        for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "mark", "start", "end", "run"))):
            if row[4] is not None:
                if row[4] != run:
                    run, first = row[4], row[0]
                if first == row[0]:
                    continue
            out.append((*row[:4], None))
        yield _batch(out)


def remove_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """doc_id, n_words, n_removed and the kept words joined by one space, for every document.

    A word goes if a run of ``length`` words over it also starts in a document with a smaller
    doc_id; runs are judged on the texts as they came. Words end at white space and are compared as
    they are. A null text has no words. Rows with the same doc_id, whether equal or not, are none
    the smaller one, so they keep what only they share; a null doc_id takes no part.
    """
    # All joins below need these rows dealt by doc_id, so Spark moves the texts once.
    docs = docs.select("doc_id", F.xxhash64("text").alias("mark"), "text")
    copy = F.coalesce(F.array_contains("copies", F.col("mark")), F.lit(False))
    docs = docs.join(_copies(docs), "doc_id", "left").select("doc_id", "mark", "text", copy.alias("copy"))
    contexts = docs.join(_shared_anchors(docs, length), "doc_id", "left").mapInArrow(*_contexts(length))
    near = contexts.repartition("seed", "block").sortWithinPartitions("seed", "block", "doc_id").mapInArrow(_extend(length), _MATCHES)
    place = F.when(F.col("run").isNull(), F.col("mark")).otherwise(F.xxhash64("run"))
    repeats = near.withColumn("place", place).repartition("place").sortWithinPartitions("run", "doc_id").mapInArrow(_meet, _MATCHES)
    found = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("mark", "start", "end")).alias("repeats"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            words, lists = Words(data, offsets), batch.column("repeats")
            change = np.zeros(len(words) + 1, np.int64)
            marks, starts, ends = (x.to_numpy() for x in lists.flatten().flatten())
            owner = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
            own = marks == batch.column("mark").to_numpy()[owner]
            base = words.first[owner[own]]
            np.add.at(change, base + starts[own], 1)
            np.add.at(change, base + ends[own], -1)
            whole = batch.column("copy").to_numpy(zero_copy_only=False) & (words.counts >= length)
            np.add.at(change, words.first[:-1][whole], 1)
            np.add.at(change, words.first[1:][whole], -1)
            covered = np.cumsum(change)[:-1] > 0
            removed = np.diff(np.concatenate(([0], np.cumsum(covered)))[words.first])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words.counts.astype(np.int64)), pa.array(removed.astype(np.int64)), joined(words, offsets, covered)], ["doc_id", "n_words", "n_removed", "kept"])

    return docs.join(found, "doc_id", "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 13-word passages that an earlier one has, as a digest."""
    found = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
