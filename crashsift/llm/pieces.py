"""Encode texts with a SentencePiece BPE vocabulary, and decode them again.

Ordinary texts go through the library, many in one call. Giant texts are cut into chunks that
separate tasks encode. A sequence of pieces is the encoding exactly if every two neighbours would
stay as they are when encoded together; a step between such neighbours weighs 0, any other minus
infinity. Each chunk gives the max-plus matrix from the pieces that can lie across its first border
to those across its last. The matrices are multiplied in order, which fixes the piece at each
border, and every chunk then finds its own pieces between two known ones. Where no piece of the
vocabulary reaches over the start of a word, only the words at the borders need tracing.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters from which a text is giant, and those in one chunk of it.
GIANT = 50_000
CHUNK = 16_384
_CACHE = 1 << 18
_WORD_START = re.compile("[^▁]▁")


class Vocabulary:
    """A model's pieces, with the rule that tells which may stand side by side."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids = {p.id_to_piece(i): i for i in range(len(p)) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))}
        self.longest = max(map(len, self.ids))
        #: Whether no piece reaches over the start of a word.
        self.apart = not any(_WORD_START.search(x) for x in self.ids)
        self.scores = {x: p.get_score(i) for x, i in self.ids.items()}
        self.pairs: dict[tuple[str, str], bool] = {}

    def word_after(self, text: str, place: int, end: int) -> int | None:
        """The first start of a word after ``place`` and before ``end`` that no piece reaches over."""
        found = self.apart and _WORD_START.search(text, place, end)
        return found.end() - 1 if found else None

    def merged(self, text: str) -> list[str]:
        """Byte-pair merges from characters, best score first, then leftmost."""
        parts = list(text)
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def beside(self, a: str, b: str) -> bool:
        found = self.pairs.get((a, b))
        if found is None:
            if len(self.pairs) > 4 * _CACHE:
                self.pairs.clear()
            found = self.pairs[a, b] = a not in self.ids or b not in self.ids or self.merged(a + b) == [a, b]
        return found

    def across(self, text: str, border: int) -> list[tuple[int, int]]:
        """Where pieces can lie that begin before the border and end at it or later."""
        spans = [(a, b) for a in range(max(0, border - self.longest), border) for b in range(border, min(len(text), a + self.longest) + 1)]
        return [(a, b) for a, b in spans if text[a:b] in self.ids or b - a == 1]

    def trace(self, text: str, first: tuple[int, int] | None, end: int, known: list[int] | None = None) -> list[int]:
        """For every place up to ``end``, where the last piece of the encoding up to there begins, or -1.

        ``first`` is the piece that the encoding begins with. A trace that has agreed with a
        ``known`` one over a longest piece goes on like it.
        """
        start = first[1] if first else 0
        last, same = [-1] * (end + 1), 0
        if first:
            last[start] = first[0]
        for j in range(start + 1, end + 1):
            for k in range(max(start, j - self.longest), j):
                piece = text[k:j]
                if piece in self.ids or j - k == 1:
                    if (k == 0 and first is None) or (last[k] >= 0 and self.beside(text[last[k] : k], piece)):
                        last[j] = k
                        break
            if known:
                same = same + 1 if last[j] == known[j] else 0
                if same > 2 * self.longest:
                    return last[: j + 1] + known[j + 1 :]
        return last

    def numbers(self, piece: str) -> list[int]:
        """A piece's id; a character without one is its bytes."""
        return [self.ids[piece]] if piece in self.ids else [self.library.piece_to_id(f"<0x{x:02X}>") for x in piece.encode()]


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def chunk_matrix(v: Vocabulary, text: str, begin: int, end: int, first: bool, last: bool) -> list[tuple[list[int], list[int]]]:
    """The pairs of border pieces with weight 0: those that one encoding can join. Places count in ``text``."""
    out, known = [], None
    # Any encoding has a piece that ends before a word: it only has to get to one, and out from a later one.
    reach = end - v.longest - 1
    head = v.word_after(text, begin + v.longest, reach)
    tail = head and next((w for at in range(reach - v.longest, head, -v.longest) if (w := v.word_after(text, at, reach))), head)
    if tail:
        known = [-1] * tail + [x + tail if x >= 0 else -1 for x in v.trace(text[tail:], None, end - tail)]
    for entry in [None] if first else v.across(text, begin):
        ends = last and [(-1, end)] or v.across(text, end)
        if not tail:
            trace = known = v.trace(text, entry, end, known)
        elif v.trace(text, entry, head)[head] >= 0:
            trace = known
        else:
            continue
        for a, b in ends:
            if a == -1:
                joined = trace[end] >= 0
            elif entry and a < entry[1]:
                joined = (a, b) == entry
            else:
                joined = (a == 0 and first) or (trace[a] >= 0 and v.beside(text[trace[a] : a], text[a:b]))
            if joined:
                out.append((list(entry or (-1, -1)), [a, b]))
    return out


def combine(matrices: list[list[tuple[tuple[int, int], tuple[int, int]]]]) -> list[tuple[int, int]]:
    """The border pieces on the one path of weight 0 through all chunks, in text positions."""
    reached = [{(-1, -1): None}]
    for matrix in matrices:
        reached.append({b: a for a, b in matrix if a in reached[-1]})
    state = next(s for s in reached[-1] if s[0] == -1)
    path = [state]
    for step in reversed(reached[1:]):
        path.append(step[path[-1]])
    return path[::-1]


def encode(docs: DataFrame, model: bytes, giant: int = GIANT, size: int = CHUNK) -> DataFrame:
    """doc_id and ids, the piece numbers of each document's text, as the library gives them.

    A null or empty text has no pieces. Repeated rows are each returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    long = F.length("text") >= giant

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = _vocabulary(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(v.library.encode(part.column("text").to_pylist(), num_threads=1), pa.list_(pa.int32()))], ["doc_id", "ids"])

    # Each chunk sees as much of its neighbours as a piece can reach over.
    margin = 64
    marked = rows.where(long).withColumn("text", F.concat(F.lit("▁"), F.translate("text", " ", "▁"))).withColumn("n", F.length("text"))
    chunks = marked.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(size)))).select(
        "row", "doc_id", "n", "at", F.greatest(F.col("at") - margin, F.lit(0)).alias("offset"), F.expr(f"substring(text, greatest(at - {margin}, 0) + 1, {size + 2 * margin} - greatest({margin} - at, 0))").alias("text")
    )

    def border(r) -> tuple[int, int]:
        return r["at"] - r["offset"], min(r["at"] + size, r["n"]) - r["offset"]

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = _vocabulary(shared.value)
        for batch in batches:
            for r in batch.to_pylist():
                begin, end = border(r)
                steps = chunk_matrix(v, r["text"], begin, end, r["at"] == 0, r["at"] + size >= r["n"])
                flat = [x + r["offset"] if x >= 0 else -1 for a, b in steps for x in (*a, *b)]
                yield pa.RecordBatch.from_pylist([{"row": r["row"], "at": r["at"], "steps": flat}], pa.schema([("row", pa.int64()), ("at", pa.int32()), ("steps", pa.list_(pa.int32()))]))

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        path = combine([[((s[i], s[i + 1]), (s[i + 2], s[i + 3])) for i in range(0, len(s), 4)] for s in table["steps"].to_pylist()])
        flat = [[*a, *b] for a, b in zip(path, path[1:])]
        return pa.table({"row": table["row"], "at": table["at"], "pieces": pa.array(flat, pa.list_(pa.int32()))})

    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = _vocabulary(shared.value)
        for batch in batches:
            for r in batch.to_pylist():
                text, (_, end) = r["text"], border(r)
                a, b, c, d = (x - r["offset"] if x >= 0 else None for x in r["pieces"])
                found, stop = [], end if c is None else c
                word = v.word_after(text, b or 0, stop)
                k = max(stop, b or 0) if word is None else word
                trace = v.trace(text, None if a is None else (a, b), k)
                k = stop if word is None else word
                while k > (b or 0):
                    found.append(text[trace[k] : k])
                    k = trace[k]
                ids = [i for piece in reversed(found) for i in v.numbers(piece)]
                if word is not None:
                    # The library puts back the space that it is not given.
                    ids += v.library.encode(text[word + 1 : stop].replace("▁", " ")) if stop > word + 1 else v.numbers("▁")
                # The piece across the last border belongs to this chunk, unless it came in over the first.
                if c is not None and (c, d) != (a, b):
                    ids += v.numbers(text[c:d])
                yield pa.RecordBatch.from_pylist([{"row": r["row"], "doc_id": r["doc_id"], "at": r["at"], "ids": ids}], pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("at", pa.int32()), ("ids", pa.list_(pa.int32()))]))

    steps = chunks.repartition("row", "at").mapInArrow(matrices, "row long, at int, steps array<int>")
    path = steps.groupBy("row").applyInArrow(join, "row long, at int, pieces array<int>")
    pieces = chunks.join(path, ["row", "at"]).mapInArrow(back, "row long, doc_id long, at int, ids array<int>")
    giants = pieces.groupBy("row", "doc_id").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("at", "ids"))), lambda x: x["ids"])).alias("ids")).drop("row")
    return rows.where(~long).mapInArrow(whole, "doc_id long, ids array<int>").unionByName(giants)


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """The same rows with ``text``, what the piece numbers in ``ids`` spell; null ids spell nothing."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = _vocabulary(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = v.library.decode([x or [] for x in part.column("ids").to_pylist()], num_threads=1)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(spell, "doc_id long, ids array<int>, text string")


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A vocabulary file from ``folder``, or from the one that TOKENIZER_DIR names. A few hundred kilobytes."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece numbers of every document, and the digest of the text that they spell again."""
    model = read_model()
    spelled = decode(encode(spark.read.parquet(f"{data_dir}/documents.parquet"), model), model)
    return spelled.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", F.sha2("text", 256).alias("decoded_sha256"))
