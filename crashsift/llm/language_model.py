"""Score texts with a context-mixing language model.

A text is a sequence of bytes, A-Z in lower case, with an end mark, a byte a sequence of bits. For
each bit, several predictors look up how often a 1 followed the last one to five bytes. A gate, the
bit's place in its byte and the number of contexts seen before, chooses the weights that mix the
predictions on the logistic scale. Weights are learned online on texts kept out of the counts, then
an adaptive map corrects what the mix gets wrong on average. The bits' costs add up to the text's
probability.

Counts come from every training text: equal six-byte sequences are counted inside each task
first, and whatever follows works on distinct sequences. Those whose last byte follows the same
three bytes meet in one group, which so has the exact counts of all longer contexts; shorter ones
are few. Costs of common sequences are held by every task, those of the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from crashsift.llm.storage import written
from crashsift.llm.text import LOWER, Words, mix, slices

#: Context lengths in bytes. Every task holds the counts of contexts up to SHORT bytes, of which an alphabet has few.
ORDERS = (1, 2, 3, 4, 5)
SHORT = 2
#: About so many distinct sequences in a group.
GROUP_SEQUENCES = 1 << 17
#: Sequences whose costs every task holds, at most; those of rarer ones are joined.
SHARED_SEQUENCES = 1 << 21
#: Words whose counts every task holds, at most; counts of rarer ones are joined.
SHARED_WORDS = 1 << 20
#: Distinct entries counted inside a task before they are passed on.
TALLY_ENTRIES = 1 << 21
#: Online learning of the weights: sequences in one step, and how far it goes.
STEP_SEQUENCES = 512
LEARNING_RATE = 0.2

_GATES = 8 * (len(ORDERS) + 1)
_STEPS = 33
#: What a row of a scanned text is about.
TEXT, WORD, SEQUENCE = range(3)
#: The hash that stands for the end of a text among its words.
END = int(mix(np.array([0xE0D], np.uint64)).view(np.int64)[0])


class Tally:
    """Sums by key, merged as they come in; holds a bounded number of keys."""

    def __init__(self, columns: int):
        self.keys, self.sums, self.columns = [], [], columns
        self.held = 0

    def add(self, keys: np.ndarray, *values: np.ndarray) -> None:
        found, at = np.unique(keys, return_inverse=True)
        self.keys.append(found)
        self.sums.append([np.bincount(at, v, len(found)) for v in values])
        self.held += len(found)
        if self.held > TALLY_ENTRIES:
            self._merge()

    def _merge(self) -> None:
        if len(self.keys) > 1:
            keys, sums = np.concatenate(self.keys), [np.concatenate(x) for x in zip(*self.sums)]
            self.keys, self.sums, self.held = [], [], 0
            found, at = np.unique(keys, return_inverse=True)
            self.keys, self.sums, self.held = [found], [[np.bincount(at, v, len(found)) for v in sums]], len(found)

    def batches(self, names: list[str], least: int = 0) -> Iterator[pa.RecordBatch]:
        """All sums so far, if there are ``least`` or more keys, and forgets them."""
        if self.held > least and self.keys:
            self._merge()
            if self.held > least:
                columns = [self.keys[0].astype(np.uint64).view(np.int64), *(x.astype(np.int64) for x in self.sums[0])]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names)
                self.keys, self.sums, self.held = [], [], 0


def _sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the five before it as one number, and where the texts start; an end mark, 0, follows every text."""
    symbols = np.insert(LOWER[data], offsets[1:], 0).astype(np.uint64)
    starts = offsets[:-1] + np.arange(len(offsets) - 1)
    key = symbols.copy()
    for k in ORDERS:
        earlier = np.zeros_like(symbols)
        earlier[k:] = symbols[:-k] if k <= len(symbols) else 0
        for j in range(k):
            inside = starts + j
            earlier[inside[inside < len(symbols)]] = 0
        key |= earlier << np.uint64(8 * k)
    return key, starts


def _log_odds(keys: np.ndarray, n: np.ndarray, length: int) -> np.ndarray:
    """For each bit of the sequences' last bytes, the log odds of a 1 after ``length`` bytes; 0 where nothing was seen."""
    ends = keys & np.uint64((1 << 8 * (length + 1)) - 1)
    order = np.argsort(ends)
    ends, n = ends[order], n[order]
    out = np.zeros((8, len(keys)), np.float32)
    for bit in range(8 if len(keys) else 0):
        heads = np.flatnonzero(np.concatenate(([True], np.diff(ends >> np.uint64(bit + 1)) != 0)))
        ones, seen = (np.add.reduceat(x, heads) for x in (np.where(ends >> np.uint64(bit) & np.uint64(1), n, 0), n))
        odds = np.log((ones + 0.4) / (seen - ones + 0.4))
        out[bit, order] = np.repeat(odds, np.diff(np.append(heads, len(ends))))
    return out


def _inputs(keys: np.ndarray, n: np.ndarray, short_keys: np.ndarray, short_n: np.ndarray) -> np.ndarray:
    """Log odds by context length, bit and sequence of a group; the short sequences count for all groups."""
    both, counts = np.concatenate((short_keys, keys)), np.concatenate((short_n, np.zeros_like(n)))
    return np.stack([_log_odds(both, counts, k)[:, len(short_keys) :] if k <= SHORT else _log_odds(keys, n, k) for k in ORDERS])


class Mixer(NamedTuple):
    #: By gate: a weight per context length, and a constant.
    weights: np.ndarray
    #: By gate and step of the mixed log odds: what to add to them.
    refine: np.ndarray


def _predict(mixer: Mixer, odds: np.ndarray, keys: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, gate, mixed log odds of a 1 and the true bit, for one bit of each sequence."""
    inputs = np.concatenate((odds[:, bit], np.ones((1, len(keys)), np.float32)))
    gate = bit * (len(ORDERS) + 1) + (inputs[:-1] != 0).sum(axis=0)
    mixed = (mixer.weights[gate].T * inputs).sum(axis=0)
    return inputs, gate, mixed, ((keys >> np.uint64(bit)) & np.uint64(1)).astype(np.float32)


def _step(mixed: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(2 * mixed) + _STEPS // 2, 0, _STEPS - 1).astype(np.int64)


def bits(mixer: Mixer, odds: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """What the last byte of each sequence costs, in bits."""
    total = np.zeros(len(keys))
    for bit in range(8):
        _, gate, mixed, true = _predict(mixer, odds, keys, bit)
        refined = np.clip(mixed + mixer.refine[gate, _step(mixed)], -16, 16)
        total += np.logaddexp(0, np.where(true > 0, -refined, refined))
    return total / np.log(2)


def _count_sequences(training: DataFrame) -> DataFrame:
    """key, n, kept_out: distinct six-byte sequences of all training texts, and how many are in texts kept out of fitting's counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally, names = Tally(2), ["key", "n", "kept_out"]
        for batch, data, offsets in slices(batches):
            keys, _ = _sequences(data, offsets)
            out = np.repeat(batch.column("kept_out").to_numpy(zero_copy_only=False), np.diff(offsets) + 1)
            tally.add(keys, np.ones(len(keys)), out)
            yield from tally.batches(names, TALLY_ENTRIES)
        yield from tally.batches(names)

    counted = training.select("text", (F.pmod(F.xxhash64("doc_id"), F.lit(8)) == 0).alias("kept_out")).mapInArrow(count, "key long, n long, kept_out long")
    return written(counted.groupBy("key").agg(F.sum("n").alias("n"), F.sum("kept_out").alias("kept_out")), "sequences")


def _short(sequences: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ends of the sequences, as long as the short contexts need, with n and kept_out."""
    end = F.col("key").bitwiseAND(F.lit((1 << 8 * (SHORT + 1)) - 1))
    found = sequences.groupBy(end.alias("key")).agg(F.sum("n").alias("n"), F.sum("kept_out").alias("kept_out")).toArrow()
    return found["key"].to_numpy().view(np.uint64), found["n"].to_numpy(), found["kept_out"].to_numpy()


def _grouped(sequences: DataFrame, total: int) -> GroupedData:
    """Sequences by the three bytes before their last one, in as many groups as ``total`` needs."""
    before = F.shiftrightunsigned("key", 8).bitwiseAND(F.lit((1 << 8 * (SHORT + 1)) - 1))
    return sequences.groupBy(F.pmod(F.xxhash64(before), F.lit(-(-total // GROUP_SEQUENCES) or 1)))


def train(sequences: DataFrame, short: tuple[np.ndarray, np.ndarray, np.ndarray], total: int) -> Mixer:
    """Learn from counted sequences. Without any, every bit is a coin toss."""
    start = Mixer(np.full((_GATES, len(ORDERS) + 1), 0.3, np.float32), np.zeros((_GATES, _STEPS), np.float32))
    start.weights[:, -1] = 0
    broadcast = sequences.sparkSession.sparkContext.broadcast
    shared = broadcast((short[0], short[1] - short[2]))

    def kept_out(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log odds from the other texts, key and times of the sequences kept out, in mixed order."""
        keys, n, out = table["key"].to_numpy().view(np.uint64), table["n"].to_numpy(), table["kept_out"].to_numpy()
        some = np.flatnonzero(out)
        some = some[np.argsort(mix(keys[some]))]
        return _inputs(keys, n - out, *shared.value)[:, :, some], keys[some], out[some].astype(np.float64)

    def learn(table: pa.Table) -> pa.Table:
        """Online updates over this group's sequences, in small steps."""
        mixer, seen = start._replace(weights=start.weights.copy()), np.zeros(_GATES)
        all_odds, all_keys, all_times = kept_out(table)
        for at in range(0, len(all_keys), STEP_SEQUENCES):
            part = slice(at, at + STEP_SEQUENCES)
            odds, keys, times = all_odds[:, :, part], all_keys[part], all_times[part]
            for bit in range(8):
                inputs, gate, mixed, true = _predict(mixer, odds, keys, bit)
                error = times * (true - 1 / (1 + np.exp(-mixed)))
                amount = np.bincount(gate, times, _GATES)
                seen += amount
                for k, row in enumerate(inputs):
                    mixer.weights[:, k] += LEARNING_RATE * np.bincount(gate, error * row, _GATES) / np.maximum(amount, 1)
        rows = np.repeat(seen, len(ORDERS) + 1)
        return pa.table({"at": np.arange(rows.size), "total": mixer.weights.reshape(-1) * rows, "amount": rows})

    def correct(table: pa.Table) -> pa.Table:
        """For each gate and step: the ones that came, those expected, and all."""
        sums = np.zeros((3, _GATES * _STEPS))
        odds, keys, times = kept_out(table)
        for bit in range(8):
            _, gate, mixed, true = _predict(learned, odds, keys, bit)
            cell = gate * _STEPS + _step(mixed)
            for row, values in zip(sums, (times * true, times / (1 + np.exp(-mixed)), times)):
                row += np.bincount(cell, values, row.size)
        return pa.table({"at": np.arange(sums.shape[1]), "ones": sums[0], "expected": sums[1], "amount": sums[2]})

    # Groups are dealt by a hash, so each sees a fair mixture; their weights are averaged.
    groups, weights = _grouped(sequences, total), start.weights.reshape(-1).copy()
    for r in groups.applyInArrow(learn, "at long, total double, amount double").groupBy("at").agg(F.try_divide(F.sum("total"), F.sum("amount")).alias("mean")).where("mean is not null").collect():
        weights[r["at"]] = r["mean"]
    learned = start._replace(weights=weights.reshape(start.weights.shape))
    refine = np.zeros(_GATES * _STEPS, np.float32)
    for r in groups.applyInArrow(correct, "at long, ones double, expected double, amount double").groupBy("at").agg(*[F.sum(x).alias(x) for x in ("ones", "expected", "amount")]).collect():
        rate = lambda x: np.log((x + 1) / (r["amount"] - x + 1))
        refine[r["at"]] = rate(r["ones"]) - rate(r["expected"])
    shared.destroy()
    return learned._replace(refine=refine.reshape(_GATES, _STEPS))


def _costs(sequences: DataFrame, short: Broadcast, mixer: Mixer, total: int) -> DataFrame:
    """key and cost in bits of the sequences that are ``asked`` for; all of them count."""

    def cost(table: pa.Table) -> pa.Table:
        keys, asked = table["key"].to_numpy().view(np.uint64), table["asked"].to_numpy()
        odds = _inputs(keys, table["n"].to_numpy(), *short.value)[:, :, asked]
        return pa.table({"key": keys[asked].view(np.int64), "cost": bits(mixer, odds, keys[asked])})

    return _grouped(sequences.select("key", "n", "asked"), total).applyInArrow(cost, "key long, cost double")


def _common_level(counts: DataFrame, most: int) -> int:
    """The least level for which at most ``most`` rows have n of 2**level or more."""
    levels, level, held = {r.level: r["count"] for r in counts.where("n > 0").groupBy(F.floor(F.log2("n")).alias("level")).count().collect()}, 64, 0
    while level and held + levels.get(level - 1, 0) <= most:
        level -= 1
        held += levels.get(level, 0)
    return level


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case word hashes and each one's text."""
    words = Words(LOWER[data], offsets)
    return words.hashes().view(np.int64), words.owner()


def count_words(training: DataFrame) -> DataFrame:
    """word (a hash) and n over all training texts; each text's end counts as a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally, names = Tally(1), ["word", "n"]
        for batch, data, offsets in slices(batches):
            words, _ = _word_hashes(data, offsets)
            tally.add(np.concatenate((words, np.full(batch.num_rows, END))).view(np.uint64), np.ones(len(words) + batch.num_rows))
            yield from tally.batches(names, TALLY_ENTRIES)
        yield from tally.batches(names)

    return written(training.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Every document's probability under the model and under plain word counts, as base 10 logarithms.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score, score, n_bytes and bits_per_byte.
    A null text is an empty one: it is still scored for ending at once. Repeated rows are each
    returned. Without training texts all words are equally likely and every bit costs one bit.
    """
    spark = docs.sparkSession
    counts = count_words(training)
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    # Words and sequences seen at least 2**level times are few enough for every task to hold.
    level = _common_level(counts, SHARED_WORDS)
    frequent = counts.where(F.col("n") >= F.lit(2.0**level)).toArrow()
    words, times = frequent["word"].to_numpy(), frequent["n"].to_numpy()
    order = np.argsort(words)
    sequences = _count_sequences(training)
    n_sequences, ends = sequences.count(), _short(sequences)
    mixer, short = train(sequences, ends, n_sequences), spark.sparkContext.broadcast(ends[:2])
    common = F.col("n") >= F.lit(2.0 ** _common_level(sequences, SHARED_SEQUENCES))
    costs = _costs(sequences.withColumn("asked", common), short, mixer, n_sequences).toArrow().sort_by("key")
    shared = spark.sparkContext.broadcast((words[order], times[order], costs["key"].to_numpy(), costs["cost"].to_numpy()))
    below = np.log10(total.tokens + 0.5 * (total.distinct + 1))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, times, common, costs = shared.value
        for batch, data, offsets in slices(batches):
            n, (found, owner) = batch.num_rows, _word_hashes(data, offsets)
            found, owner = np.concatenate((found, np.full(n, END))), np.concatenate((owner, np.arange(n)))
            at = np.minimum(np.searchsorted(words, found), max(0, len(words) - 1))
            here = words[at] == found if len(words) else np.zeros(len(found), bool)
            known, lookup = np.bincount(owner[here], minlength=n), ~here
            base = np.bincount(owner[here], np.log10(times[at[here]] + 0.5) - below, n) if len(words) else np.zeros(n)
            keys, starts = _sequences(data, offsets)
            distinct, at = np.unique(keys.view(np.int64), return_inverse=True)
            place = np.minimum(np.searchsorted(common, distinct), max(0, len(common) - 1))
            held = common[place] == distinct if len(common) else np.zeros(len(distinct), bool)
            cost = np.zeros(len(distinct))
            cost[held] = costs[place[held]]
            cost = np.add.reduceat(cost[at], starts)
            rows, ids = batch.column("row").to_numpy(), batch.column("doc_id")
            # One row for the text itself, under a key of its own, and one for each word and each distinct sequence to look up.
            rest, other = np.flatnonzero(lookup), np.flatnonzero(~held[at])
            pairs, repeats = np.unique(np.repeat(np.arange(n), np.diff(offsets) + 1)[other] * len(distinct) + at[other], return_counts=True)
            source = np.concatenate((np.arange(n), owner[rest], pairs // len(distinct)))
            none = np.zeros(len(source) - n)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(rows[source]),
                    ids.take(pa.array(source)),
                    pa.array(np.concatenate((mix(rows.view(np.uint64)).view(np.int64), found[rest], distinct[pairs % len(distinct)]))),
                    pa.array(np.repeat(np.array([TEXT, WORD, SEQUENCE], np.int32), (n, len(rest), len(pairs)))),
                    pa.array(np.concatenate((np.ones(n + len(rest), np.int64), repeats))),
                    pa.array(np.concatenate((np.bincount(owner, minlength=n), none)).astype(np.int64)),
                    pa.array(np.concatenate((known, none)).astype(np.int64)),
                    pa.array(np.concatenate((base, none))),
                    pa.array(np.concatenate((cost, none))),
                    pa.array(np.concatenate((np.diff(offsets), none)).astype(np.int64)),
                ],
                ["row", "doc_id", "key", "kind", "times", "n_tokens", "n_known", "base", "bits", "n_bytes"],
            )

    schema = "row long, doc_id long, key long, kind int, times long, n_tokens long, n_known long, base double, bits double, n_bytes long"
    scanned = written(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(scan, schema), "scanned")
    asked = written(scanned.where(F.col("kind") == SEQUENCE).select("key").distinct(), "rare-sequences")
    counted = sequences.select("key", "n", F.lit(False).alias("asked")).unionByName(asked.select("key", F.lit(0).cast("long").alias("n"), F.lit(True).alias("asked")))
    rare_words = counts.where(F.col("n") < F.lit(2.0**level)).select(F.lit(WORD).alias("kind"), F.col("word").alias("key"), F.col("n").cast("double").alias("value"))
    rare_costs = _costs(counted, short, mixer, n_sequences + asked.count()).select(F.lit(SEQUENCE).alias("kind"), "key", F.col("cost").alias("value"))
    n = F.when(F.col("kind") == WORD, F.coalesce("value", F.lit(0.0)))
    total_bits = F.sum(F.col("bits") + F.when(F.col("kind") == SEQUENCE, F.col("times") * F.col("value")).otherwise(0.0))
    return (
        scanned.join(rare_words.unionByName(rare_costs), ["kind", "key"], "left")
        .groupBy("row", "doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            (F.sum("n_known") + F.count_if(n > 0)).alias("n_known"),
            F.lit(total.tokens).cast("long").alias("train_tokens"),
            (F.sum("base") + F.coalesce(F.sum(F.log10(n + 0.5) - F.lit(float(below))), F.lit(0.0))).alias("base_score"),
            (total_bits * -float(np.log10(2))).alias("score"),
            F.sum("n_bytes").alias("n_bytes"),
            (total_bits / F.greatest(F.sum("n_bytes"), F.lit(1))).alias("bits_per_byte"),
        )
        .drop("row")
    )


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model learned from four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    found = score(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), *[c for c in found.columns if c != "doc_id"])
