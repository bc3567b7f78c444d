"""The trie of conversation prefixes: which openings conversations share, and what sharing them saves.

A node is a distinct sequence of first turns. Totals over subtrees are found by time-forward
processing: nodes are sorted by falling depth, each passes its totals on to its parent through a
priority queue, and a parent finds all of them waiting when its turn comes. No subtree is held in
memory, and the queue spills to disk.

To spread the work, the trie is cut below its most shared nodes. There are at most ``TOPS`` of them at
any size, because the members of all nodes together are as many as the turns. Each part below them is
handled within one task, and the parts' totals then meet in the small top of the trie.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashsift.llm.storage import written

#: Most nodes that the top of the trie may have, beside the root.
TOPS = 5000
_ROOT = bytes(16)


class SpillingQueue:
    """A priority queue that keeps about ``limit`` entries in memory and the others in sorted runs.

    A run is a file private to the running task and goes with it, like the spill files of a sort.
    """

    def __init__(self, limit: int = 1 << 19):
        self.limit, self.heap, self.runs, self.fresh = limit, [], [], 0

    def push(self, entry: tuple) -> None:
        heapq.heappush(self.heap, (entry, -1))
        self.fresh += 1
        if self.fresh > self.limit:
            self._spill()

    def _spill(self) -> None:
        run = tempfile.TemporaryFile()
        entries = iter(sorted(entry for entry, at in self.heap if at < 0))
        while part := list(islice(entries, 1000)):
            pickle.dump(part, run)
        run.seek(0)
        self.heap, self.fresh = [item for item in self.heap if item[1] >= 0], 0
        heapq.heapify(self.heap)
        self.runs.append(self._read(run))
        self._refill(len(self.runs) - 1)

    @staticmethod
    def _read(run) -> Iterator[tuple]:
        with run:
            while True:
                try:
                    yield from pickle.load(run)
                except EOFError:
                    return

    def _refill(self, at: int) -> None:
        entry = next(self.runs[at], None)
        if entry is not None:
            heapq.heappush(self.heap, (entry, at))

    def take(self, key: tuple) -> Iterator[tuple]:
        """Remove and give the entries that start with ``key``, which must be the least one left."""
        while self.heap and self.heap[0][0][: len(key)] == key:
            entry, at = heapq.heappop(self.heap)
            if at >= 0:
                self._refill(at)
            else:
                self.fresh -= 1
            yield entry


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, 10000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


_PATH = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()), ("chars", pa.int64()), ("last", pa.bool_())])


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's way through the trie: conv_id, depth, node, parent, chars, last.

    ``turns`` has conv_id, turn, role and text; turns are taken in order, nulls first, and a null role
    or text is empty. ``conversations`` lists every conv_id, also those without turns. Only hashes of
    the turns are moved. ``last`` marks where the conversation ends; ``chars`` is its last text's length.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("kind"), "turn", F.unhex(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256)).alias("mark"), F.length(text).cast("long").alias("chars")
    )
    starts = conversations.where("conv_id is not null").select("conv_id").distinct().select(
        "conv_id", F.lit(0).alias("kind"), F.lit(None).cast(said.schema["turn"].dataType).alias("turn"), F.lit(None).cast("binary").alias("mark"), F.lit(0).cast("long").alias("chars")
    )

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def steps() -> Iterator[tuple]:
            held = None
            for conv_id, mark, chars in _rows(batches):
                if held:
                    yield (*held, held[0] != conv_id)
                if not held or held[0] != conv_id:
                    held = (conv_id, 0, _ROOT, None, 0)
                else:
                    held = (conv_id, held[1] + 1, hashlib.sha256(held[2] + mark).digest()[:16], held[2], chars)
            if held:
                yield (*held, True)

        return _batches(steps(), _PATH)

    ordered = said.unionByName(starts).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "mark")
    return ordered.select("conv_id", "mark", "chars").mapInArrow(follow, "conv_id long, depth long, node binary, parent binary, chars long, last boolean")


_TOTALS = pa.schema([("node", pa.binary()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved", pa.int64())])


def _subtree_totals(nodes: DataFrame, queue_limit: int) -> DataFrame:
    """node, n_children, n_leaves and saved of ``nodes``, whose parts each lie within one ``part``.

    ``nodes`` has part, depth, node, parent, own (what the node itself saves) and the totals that it
    has already from children elsewhere: children, leaves, saved.
    """

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def totals() -> Iterator[tuple]:
            for _, rows in groupby(_rows(batches), lambda row: row[0]):
                queue = SpillingQueue(queue_limit)
                for _, depth, node, parent, own, children, leaves, saved in rows:
                    for *_, more_leaves, more_saved in queue.take((-depth, node)):
                        children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
                    leaves, saved = leaves if children else 1, saved + own
                    yield node, children, leaves, saved
                    if parent is not None:
                        queue.push((1 - depth, parent, node, leaves, saved))

        return _batches(totals(), _TOTALS)

    columns = ("part", "depth", "node", "parent", "own", "children", "leaves", "saved")
    ordered = nodes.select(*columns).repartition("part").sortWithinPartitions("part", F.col("depth").desc(), "node")
    return ordered.mapInArrow(forward, "node binary, n_children long, n_leaves long, saved long")


def prefix_trie(paths: DataFrame, tops: int = TOPS, queue_limit: int = 1 << 19) -> DataFrame:
    """One row per node of the trie of ``paths`` (see ``conversation_paths``), which is read several times.

    node, conv_id (the smallest conversation through it), depth, parent_conv_id (its parent's conv_id;
    null for the root), n_convs, n_children, n_leaves (childless nodes in its subtree, itself
    included) and saved_tokens: over its subtree, the length of each node's last text times the
    conversations that need not repeat it. Without conversations there is no node.
    """
    nodes = written(
        paths.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *[F.max(c).alias(c) for c in ("depth", "parent", "chars")]
        ).withColumn("own", (F.col("n_convs") - 1) * F.col("chars")).drop("chars"),
        "trie-nodes",
    )
    shared = nodes.agg(F.sum("n_convs")).first()[0] or 0
    is_top = (F.col("n_convs") > shared / tops) | (F.col("depth") == 0)
    top = nodes.where(is_top)
    marks = F.broadcast(top.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")))  # at most ``tops`` and the root
    # Every conversation leaves the top once at most; there its part begins.
    parts = paths.join(marks, "parent").join(F.broadcast(top.select("node")), "node", "left_anti").select("conv_id", F.col("node").alias("part"))
    nothing = [F.lit(0).cast("long").alias(c) for c in ("children", "leaves", "saved")]
    below = nodes.where(~is_top).join(parts, "conv_id").select("part", "depth", "node", F.when(F.col("node") != F.col("part"), F.col("parent")).alias("parent"), "own", *nothing)
    lower = written(_subtree_totals(below, queue_limit), "trie-totals")
    passed = nodes.where(~is_top).join(marks, "parent").join(lower, "node").groupBy("parent").agg(
        F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved").alias("saved")
    )
    upper = top.join(passed.withColumnRenamed("parent", "node"), "node", "left").select(
        F.lit(0).alias("part"), "depth", "node", "parent", "own", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("children", "leaves", "saved")]
    )
    totals = lower.unionByName(_subtree_totals(upper, queue_limit))
    # Parents with many children are all in the top, so no key of the second join is a hot one.
    under_top = nodes.join(marks, "parent", "left").where("parent_conv_id is not null or depth = 0")
    under_others = nodes.join(nodes.where(~is_top).select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs"]
    named = under_top.select(*columns).unionByName(under_others.select(*columns))
    return named.join(totals, "node").select(*columns, "n_children", "n_leaves", F.col("saved").alias("saved_tokens"))


def ending_digests(paths: DataFrame) -> DataFrame:
    """node and ends_sha256, the SHA-256 of the ids of the conversations that end there.

    Ids are in rising order, as decimals joined by commas. Nodes where none ends are not listed. A
    node's ids are first joined into long pieces in all tasks, so that even one at which most
    conversations end sends few rows to the task that hashes them in order.
    """
    piece = pa.schema([("node", pa.binary()), ("first", pa.int64()), ("ids", pa.string())])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[tuple]:
            for node, rows in groupby(_rows(batches), lambda row: row[0]):
                while part := [conv_id for _, conv_id in islice(rows, 20000)]:
                    yield node, part[0], ",".join(map(str, part))

        return _batches(pieces(), piece)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for node, rows in groupby(_rows(batches), lambda row: row[0]):
                total = hashlib.sha256()
                for at, (_, _, ids) in enumerate(rows):
                    total.update((b"," if at else b"") + ids.encode())
                yield node, total.hexdigest()

        return _batches(digests(), pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))

    ends = paths.where("last").select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    joined = ends.mapInArrow(join, "node binary, first long, ids string").repartition("node").sortWithinPartitions("node", "first")
    return joined.mapInArrow(digest, "node binary, ends_sha256 string")
