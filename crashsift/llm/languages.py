"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit one linear classifier over hashed byte
n-grams tells the languages with a 1 from those with a 0. A text's language is the one whose
codeword loses least against the classifiers' outputs, where a bit counts by how reliably it was
told on known texts. Single wrong bits are so outvoted; a text nearly as close to a second
codeword is ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from crashsift.llm.text import LOWER, mix, slices

#: n-grams are counted in 2**BUCKET_BITS buckets.
BUCKET_BITS = 15
#: About so many labelled texts, but at most a fifth of them, weigh the bits. Their n-grams are left
#: out while they do so; the final counts cover every labelled text.
WEIGHING_ROWS = 4000
#: A text is ambiguous if its two nearest codewords' losses differ by less than this share.
AMBIGUOUS = 0.05
#: Bytes of text whose weights are held at once.
PIECE = 1 << 17
UNKNOWN = "und"

_N = 1 << BUCKET_BITS
_GRAMS = (1, 2, 3)


class Model(NamedTuple):
    languages: list[str]
    #: Languages by bits, entries -1 and 1.
    codes: np.ndarray
    #: Buckets by bits: a text's output for a bit is the mean over its n-grams.
    weights: np.ndarray
    #: How much each bit counts, and the output's scale.
    trust: np.ndarray
    scale: np.ndarray


def codewords(languages: int) -> np.ndarray:
    """Codewords as -1 and 1, any two at least a third of the bits apart.

    One bit singles out each language; as many again split the languages in halves.
    """
    single = 2 * np.eye(languages) - 1
    bits = max(4, 3 * int(np.ceil(np.log2(max(2, languages)))))
    keys = mix(np.arange(languages * bits, dtype=np.uint64) + np.uint64(17)).reshape(bits, languages)
    halves = np.where(np.argsort(np.argsort(keys, axis=1), axis=1) % 2, 1.0, -1.0).T
    return np.hstack((single, halves))


def _buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each n, the bucket of the n-gram that ends at each byte; a text begins after zeros."""
    lowered = LOWER[data].astype(np.uint32)
    gram, starts = lowered, offsets[:-1][offsets[:-1] < len(data)]
    for n in _GRAMS:
        if n > 1:
            earlier = np.zeros_like(lowered)
            earlier[n - 1 :] = lowered[: len(data) - n + 1]
            for k in range(n - 1):
                earlier[(starts + k)[starts + k < len(data)]] = 0
            gram = gram | (earlier << np.uint32(8 * (n - 1)))
        hashed = (gram + np.uint32(n)) * np.uint32(2654435761)
        yield hashed >> np.uint32(32 - BUCKET_BITS)


def _counts(labelled: DataFrame) -> dict[str, np.ndarray]:
    """n-gram counts by language over all labelled texts; one row per language and task is moved."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch, data, offsets in slices(batches):
            languages, lengths = batch.column("lang").to_pylist(), np.diff(offsets)
            names, owner = np.unique(languages, return_inverse=True)
            owner = np.repeat(owner.astype(np.int64) * _N, lengths)
            for bucket in _buckets(data, offsets):
                found = np.bincount(owner + bucket, minlength=len(names) * _N).reshape(-1, _N)
                for name, row in zip(names, found):
                    totals[name] = totals.get(name, 0) + row
        rows = [(str(k), v.astype(np.float64)) for k, v in totals.items()]
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.string()), pa.array([v for _, v in rows], pa.list_(pa.float64()))], ["lang", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, name = np.zeros(_N), None
        for batch in batches:
            name = batch.column("lang")[0]
            total += batch.column("counts").flatten().to_numpy().reshape(-1, _N).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([name.as_py()]), pa.array([total], pa.list_(pa.float64()))], ["lang", "counts"])

    schema = "lang string, counts array<double>"
    # Partial sums first, so that a common language's rows don't all meet in one task.
    partial = labelled.mapInArrow(count, schema).groupBy("lang", F.spark_partition_id() % 64).applyInArrow(add, schema)
    summed = partial.groupBy("lang").applyInArrow(add, schema)
    return {r.lang: np.array(r.counts) for r in summed.collect()}


def _outputs(weights: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each text's mean n-gram weight for every bit."""
    lengths = np.diff(offsets)
    filled = lengths > 0
    out = np.zeros((len(lengths), weights.shape[1]))
    if filled.any():
        # A long text is added up piece by piece, so memory doesn't grow with texts times languages.
        buckets, starts = list(_buckets(data, offsets)), offsets[:-1][filled]
        parts = np.unique(np.concatenate((starts, np.arange(0, len(data), PIECE))))
        owner = np.flatnonzero(filled)[np.searchsorted(starts, parts, "right") - 1]
        for at in range(0, len(data), PIECE):
            here = slice(*np.searchsorted(parts, (at, at + PIECE)))
            total = sum(weights[bucket[at : at + PIECE]] for bucket in buckets)
            np.add.at(out, owner[here], np.add.reduceat(total, parts[here] - at, axis=0))
        out[filled] /= lengths[filled, None]
    return out


def train(labelled: DataFrame) -> Model:
    """Fit to a table of ``text`` and non-null ``lang``. No rows: no language is known."""
    labelled = labelled.select("text", "lang").where("lang is not null and text is not null")
    total = sum(r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect())
    # Chosen by their text, so that copies of a weighing text are held back with it.
    share = min(0.2, WEIGHING_ROWS / max(total, 1))
    held_back = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30))
    counts = _counts(labelled.select("text", F.concat(F.when(held_back, "-").otherwise("+"), "lang").alias("lang")))
    languages = sorted({k[1:] for k in counts})
    codes = codewords(len(languages))
    if not languages:
        return Model([], codes, np.zeros((_N, codes.shape[1]), np.float32), np.ones(codes.shape[1]), np.ones(codes.shape[1]))
    learned, held = (np.array([counts.get(sign + k, np.zeros(_N)) for k in languages]) for sign in "+-")
    # How well each bit is told, on texts that its classifier has not seen.
    weighing = labelled.where(held_back).dropDuplicates() if held.any() and learned.any() else labelled.limit(WEIGHING_ROWS)
    told = weighing.mapInArrow(_score_batches(_weights(learned if learned.any() else held, codes)), "lang string, output array<float>").collect()
    outputs = np.array([r.output for r in told]).reshape(len(told), codes.shape[1])
    true = codes[np.searchsorted(languages, [r.lang for r in told])]
    right = ((outputs * true > 0).sum(axis=0) + 1) / (len(told) + 2)
    trust = np.log(np.clip(right, 0.51, 0.999) / (1 - np.clip(right, 0.51, 0.999)))
    return Model(languages, codes, _weights(learned + held, codes), trust / trust.sum(), np.abs(outputs).mean(axis=0) + 1e-9)


def _weights(counts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Every bit's classifier, from n-gram counts by language."""
    shares = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * _N)
    return np.stack([_log_odds(shares, codes[:, b]) for b in range(codes.shape[1])], axis=1).astype(np.float32)


def _log_odds(shares: np.ndarray, code: np.ndarray) -> np.ndarray:
    ones, zeros = shares[code > 0], shares[code < 0]
    if not len(ones) or not len(zeros):
        return np.full(shares.shape[1], 1.0 if len(ones) else -1.0)
    return np.log(ones.mean(axis=0)) - np.log(zeros.mean(axis=0))


def _score_batches(weights: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            outputs = _outputs(weights, data, offsets).astype(np.float32)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(list(outputs), pa.list_(pa.float32()))], ["lang", "output"])

    return score


def decode(model: Model, outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest codeword, its score (0 to 1) and whether a second one is nearly as near."""
    margins = np.clip(outputs / model.scale, -4, 4)
    losses = np.stack([(np.exp(-margins * code) * model.trust).sum(axis=1) for code in model.codes], axis=1)
    order = np.sort(losses, axis=1)
    chances = np.exp(-4 * (losses - order[:, :1]))
    ambiguous = order[:, 1] - order[:, 0] < AMBIGUOUS * order[:, 0] if losses.shape[1] > 1 else np.zeros(len(losses), bool)
    return losses.argmin(axis=1), 1 / chances.sum(axis=1), ambiguous


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """The same rows with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` appended.

    Only ``text`` is used. A text that is null or has no letter, and any text if no language is
    known, is ``und`` with score 0. Of columns that have these names already, the new ones stay.
    """
    spark = docs.sparkSession
    # A few megabytes: buckets x bits, whatever the number of documents.
    shared = spark.sparkContext.broadcast(model)
    added = ["lang_pred", "score", "ambiguous"]
    docs = docs.drop(*added)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch, data, offsets in slices(batches):
            known = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if model.languages:
                best, score, ambiguous = decode(model, _outputs(model.weights, data, offsets))
            else:
                best, score, ambiguous, known = 0, 0.0, False, known & False
            columns = [pa.array(np.where(known, names[best], UNKNOWN), pa.string()), pa.array(np.where(known, score, 0.0)), pa.array(known & ambiguous)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    schema = StructType(docs.schema.fields + [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("ambiguous", BooleanType())])
    return docs.mapInArrow(predict, schema)


def _fold(parts: int):
    return F.crc32(F.col("doc_id").cast("string")) % parts


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a known one."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = _fold(4) == 2
    found = identify(docs.select("doc_id", "text"), train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def known_language(docs: DataFrame, model: Model | None = None) -> DataFrame:
    """Keep the documents whose text has some language, with their columns; learns from ``lang`` if given no model.

    Texts without any letter, and null ones, go, also if no language is known. A missing ``lang``
    is filled in, unless the text is between two languages: it stays without one. Other columns stay
    as they are, whatever their names.
    """
    # Numbered for the while, so that no column meets one of the model's.
    names = {c: "text" if c == "text" else f"column{i}" for i, c in enumerate(docs.columns)}
    found = identify(docs.toDF(*names.values()), model or train(docs)).where(F.col("text").rlike(r"\p{L}"))
    if "lang" in names:
        sure = (F.col("lang_pred") != UNKNOWN) & ~F.col("ambiguous")
        found = found.withColumn(names["lang"], F.coalesce(names["lang"], F.when(sure, F.col("lang_pred"))))
    return found.select(*names.values()).toDF(*names)
