"""Near-duplicate documents: MinHash banding with sequential Bayesian verification.

Documents with equal shingle sets count once. Signatures are cut into bands; documents that agree
on a whole band share a bucket and are candidates. Within a bucket, signatures are compared in
batches: after each one, candidates go whose chance of reaching the wanted similarity, given the
matches so far, has fallen below the accepted miss probability. Survivors are confirmed on their
full shingle sets. Pairs never leave the bucket: only who is linked to whom does, as one row per
document, so a group of thousands of copies gives thousands of rows, not millions.

A crowded bucket is mostly one original with its edited copies. All its members are first compared
with its centre, the member that most others share bands with. After that only those left apart
still meet the rest, so the rows moved grow with the group and not with its square.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashsift.llm.key_filter import KeyMap, key_slot
from crashsift.llm.storage import written
from crashsift.llm.text import LOWER, Words, mix, sequences, slices
from crashsift.operators.components import connected_components

#: Hashes in a band, and signature values compared between two looks at the odds.
BAND_ROWS = 5
BATCH = 20
#: Bands tried first; later ones only meet documents that these left apart.
FIRST_BANDS = 4
#: Members of a bucket held by one task; larger, crowded buckets are cut into blocks that meet in pairs.
BLOCK = 1000


def bands_needed(percent: int, miss: float) -> int:
    """Bands with which two documents of just that similarity share none with chance ``miss``."""
    return math.ceil(math.log(miss) / math.log1p(-((percent / 100) ** BAND_ROWS)))


def least_matches(percent: int, miss: float, hashes: int) -> dict[int, int]:
    """After so many compared hashes, the matches below which similarity is too unlikely.

    With a uniform prior, the similarity's posterior after m of n matches is a beta distribution;
    its tail above t is the chance that n + 1 throws at t give at most m.
    """
    t, out = percent / 100, {}
    for n in [*range(BATCH, hashes, BATCH), hashes]:
        tail, m = (1 - t) ** (n + 1), 0
        while tail < miss:
            m += 1
            tail += math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        out[n] = m
    return out


def _shingle_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Each text's distinct shingles as ascending hashes; a shorter text is one shingle."""
    for batch, data, offsets in slices(batches):
        split = Words(LOWER[data], offsets)
        hashes = split.hashes()
        runs, first = sequences(hashes, words), split.first
        sets = []
        for start, n in zip(first[:-1], split.counts):
            if n >= words or not n:
                sets.append(np.unique(runs[start : start + max(0, n - words + 1)]))
            else:
                sets.append(sequences(hashes[start : start + n], int(n)))
        yield batch, sets


def _signature(shingles: np.ndarray, hashes: int) -> np.ndarray:
    """The smallest value of the set under each of several hash functions."""
    factors = (mix(np.arange(1, hashes + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    high, out = (shingles >> np.uint64(32)).astype(np.uint32), np.full(hashes, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(high), 4096):
        np.minimum(out, np.multiply.outer(factors, high[at : at + 4096]).min(axis=1), out=out)
    return out


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    """A hash per band; the same values in another band hash differently."""
    n, hashes = signatures.shape
    parts = signatures.reshape(n, hashes // BAND_ROWS, BAND_ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, parts.shape[1] + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(BAND_ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return key.view(np.int64)


def _binary_rows(column: pa.Array | pa.ChunkedArray, kind) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in column.to_pylist()]


class _Bucket:
    """The members of one bucket, and which of them are linked so far."""

    def __init__(self, table: pa.Table, percent: int, least: dict[int, int]):
        self.ids = table["rep"].to_pylist()
        self.signatures = np.array(_binary_rows(table["signature"], np.uint32))
        self.sizes = table["n"].to_numpy()
        self.sets = _binary_rows(table["shingles"], np.uint64) if "shingles" in table.column_names else []
        self.percent, self.least = percent, least
        # Members that are linked already count as one from the start.
        _, self.group = np.unique(table["label"].to_numpy(), return_inverse=True)

    def likely(self, i: int, others: np.ndarray, band: int) -> np.ndarray:
        """Those among ``others`` that member i may resemble by its signature, likeliest first."""
        others = others[self.group[others] != self.group[i]]
        low, high = np.minimum(self.sizes[others], self.sizes[i]), np.maximum(self.sizes[others], self.sizes[i])
        others = others[100 * low >= self.percent * high]
        same = self.signatures[others] == self.signatures[i]
        # A pair that shares an earlier band is compared in that band's bucket.
        earlier = same[:, : band * BAND_ROWS].reshape(len(others), band, BAND_ROWS).all(axis=2).any(axis=1)
        others, same = others[~earlier], same[~earlier]
        for n, m in self.least.items():
            kept = same[:, :n].sum(axis=1) >= m
            others, same = others[kept], same[kept]
        return others[np.argsort(-same.sum(axis=1), kind="stable")]

    def link(self, i: int, others: np.ndarray, band: int) -> None:
        """Merge member i's group with those of all members among ``others`` that it resembles."""
        others = self.likely(i, others, band)
        while len(others):
            few, others = others[:16], others[16:]
            values = np.concatenate([self.sets[j] for j in few])
            at = np.minimum(np.searchsorted(self.sets[i], values), self.sizes[i] - 1)
            ends = np.cumsum(self.sizes[few])
            shared = np.diff(np.concatenate(([0], np.cumsum(self.sets[i][at] == values)[ends - 1])))
            for j in few[100 * shared >= self.percent * (self.sizes[few] + self.sizes[i] - shared)]:
                self.group[self.group == self.group[j]] = self.group[i]
            others = others[self.group[others] != self.group[i]]

    def links(self) -> tuple[list, list]:
        """Each member with the smallest one of its group."""
        order = np.lexsort((self.ids, self.group))
        heads = np.concatenate(([True], np.diff(self.group[order]) != 0))
        head = order[np.maximum.accumulate(np.where(heads, np.arange(len(order)), 0))]
        pairs = [(self.ids[a], self.ids[b]) for a, b in zip(order, head) if a != b]
        return [a for a, _ in pairs], [b for _, b in pairs]


def _centre_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """SRC and DST of members of crowded buckets that resemble their bucket's centre."""
    crowded = members.where(F.col("n") > BLOCK)
    # An original agrees with its copies in every band, a copy only where it was not edited.
    weight = crowded.groupBy("rep").agg(F.sum("n").alias("weight"))
    centres = crowded.join(weight, "rep").groupBy("key").agg(F.max_by("rep", F.struct("weight", "rep")).alias("centre"))
    # Written, so that Spark knows their size before it decides whether to move the sets.
    pairs = written(crowded.join(centres, "key").where("rep <> centre").select("rep", "centre").distinct(), "centres")
    near_size = F.least("n", "centre_n") * 100 >= F.greatest("n", "centre_n") * percent
    centre_sets = sets.select(F.col("rep").alias("centre"), F.col("n").alias("centre_n"), F.col("shingles").alias("centre_shingles")).join(pairs, "centre", "left_semi")
    both = pairs.join(sets.select("rep", "n", "shingles"), "rep").join(centre_sets, "centre").where(near_size)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for own, centre in zip(batch.column("shingles"), batch.column("centre_shingles")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (own, centre))
                shared = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
                alike.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("rep"), batch.column("centre")], ["SRC", "DST"]).filter(pa.array(alike, pa.bool_()))

    return both.select("rep", "centre", "shingles", "centre_shingles").mapInArrow(confirm, "SRC long, DST long")


def _tiles(members: DataFrame) -> DataFrame:
    """Members of buckets that have anything left to link, once for every pair of blocks they are in.

    A crowded bucket's largest linked group and its other members are cut into blocks of their own,
    and no two blocks of the linked group meet.
    """
    open_ = members.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("key")
    groups = members.where(F.col("n") > BLOCK).groupBy("key", "label").agg(F.count("*").alias("linked"))
    largest = groups.groupBy("key").agg(F.max_by("label", F.struct("linked", "label")).alias("main"), F.max("linked").alias("linked"))
    apart = F.ceil((F.col("n") - F.coalesce("linked", F.lit(0))) / BLOCK)
    linked = F.ceil(F.coalesce("linked", F.lit(0)) / BLOCK)
    in_main = F.coalesce(F.col("label") == F.col("main"), F.lit(False))
    own = F.when(in_main, apart + F.pmod(F.xxhash64("rep"), linked)).otherwise(F.pmod(F.xxhash64("rep"), apart))
    met = F.sequence(F.lit(0).cast("long"), F.when(in_main, apart).otherwise(apart + linked) - 1)
    return (
        members.join(open_, "key")
        .join(largest, "key", "left")
        .select("rep", "label", "band", "key", own.alias("own"), F.explode(met).alias("other"))
        .select("rep", "label", "band", "key", "own", F.least("own", "other").alias("tile_a"), F.greatest("own", "other").alias("tile_b"))
    )


def _verified_links(members: DataFrame, sets: DataFrame, percent: int, least: dict[int, int]) -> DataFrame:
    """SRC and DST of documents linked within their buckets. members: rep, label, band, key and n, the bucket's size."""
    tiled = _tiles(members)

    def sides(table: pa.Table) -> tuple[int, np.ndarray, dict[int, np.ndarray]]:
        """The band, the members to compare, and those that each block's members meet here."""
        own, a, b = table["own"].to_numpy(), table["tile_a"][0].as_py(), table["tile_b"][0].as_py()
        in_a, in_b = np.flatnonzero(own == a), np.flatnonzero(own == b)
        # Between two blocks, going through the smaller one covers every pair.
        return table["band"][0].as_py(), min(in_a, in_b, key=len), {a: in_b, b: in_a}

    def screen(table: pa.Table) -> pa.Table:
        bucket, own, (band, compared, met) = _Bucket(table, percent, least), table["own"].to_numpy(), sides(table)
        kept = np.zeros(len(table), bool)
        for i in compared:
            # Within one block, a partner not marked yet finds this member by itself.
            if (len(met) > 1 or not kept[i]) and len(found := bucket.likely(i, met[own[i]], band)):
                kept[i] = kept[found] = True
        return table.select(columns).filter(pa.array(kept))

    def compare(table: pa.Table) -> pa.Table:
        bucket, own, (band, compared, met) = _Bucket(table, percent, least), table["own"].to_numpy(), sides(table)
        # Members of the largest group need no comparison with each other: start from the rest.
        largest = np.bincount(bucket.group).argmax()
        for i in compared[np.argsort(bucket.group[compared] == largest, kind="stable")]:
            bucket.link(i, met[own[i]], band)
            if (bucket.group == bucket.group[0]).all():
                break
        src, dst = bucket.links()
        return pa.table({"SRC": pa.array(src, pa.int64()), "DST": pa.array(dst, pa.int64())})

    # Full sets are moved only for documents with a likely partner.
    tile, columns = ["key", "tile_a", "tile_b"], tiled.columns
    likely = tiled.join(sets.select("rep", "n", "signature"), "rep").groupBy(*tile).applyInArrow(screen, tiled.select(*columns).schema)
    return likely.join(sets, "rep").groupBy(*tile).applyInArrow(compare, "SRC long, DST long")


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5, miss: float = 1e-5) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id linked directly or through others.

    Two documents are linked if they share at least ``percent`` of a hundred of their distinct
    shingles: runs of ``words`` words, A-Z in lower case, words ending at white space. A shorter
    text is one shingle. ``miss`` is the chance to overlook a pair of just that similarity. A text
    that is null or has no word is linked with nothing. Repeated rows are each returned, in the
    same component.
    """
    hashes = bands_needed(percent, miss) * BAND_ROWS
    least = least_matches(percent, miss, hashes)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _shingle_sets(batches, words):
            sums = [np.array([int(f(s)) if len(s) else 0 for s in sets], np.uint64).view(np.int64) for f in (np.sum, lambda s: mix(s ^ np.uint64(0x5DEECE66D)).sum())]
            signatures = [_signature(s, hashes).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, sums), pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "sum_a", "sum_b", "signature"])

    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = _band_keys(np.array(_binary_rows(batch.column("signature"), np.uint32)))
                n, bands = keys.shape
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("rep").to_numpy(), bands)), pa.array(np.tile(np.arange(bands, dtype=np.int32), n)), pa.array(keys.reshape(-1))], ["rep", "band", "key"])

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likely = (b.filter(pa.array(wanted_map.value.has(b.column("slot").to_numpy()))) for b in batches)
        for batch, sets in _shingle_sets(likely, words):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([_signature(s, hashes).tobytes() for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())], ["rep", "n", "signature", "shingles"])

    docs = docs.select("doc_id", "text")
    signed = written(docs.mapInArrow(sign, "doc_id long, n_shingles long, sum_a long, sum_b long, signature binary"), "signatures")
    # Equal sets are one node, named by its smallest document.
    nodes = written(signed.where("n_shingles > 0").groupBy("sum_a", "sum_b").agg(F.min("doc_id").alias("rep")).where("rep is not null"), "shingle-sets")
    keys = signed.join(nodes.select(F.col("rep").alias("doc_id")), "doc_id").select(F.col("doc_id").alias("rep"), "signature").mapInArrow(band, "rep long, band int, key long")
    shared = keys.groupBy("key").agg(F.min("rep").alias("low"), F.max("rep").alias("high"), F.count("*").alias("n")).where("low < high").select("key", "n")
    members = written(keys.join(shared, "key"), "buckets")
    wanted = members.select(F.col("rep").alias("doc_id")).distinct()
    # Nearly all other texts are passed over where they are read; the join settles the rest.
    wanted_map = docs.sparkSession.sparkContext.broadcast(KeyMap(wanted, "doc_id"))
    sets = docs.select("doc_id", "text", key_slot("doc_id").alias("slot")).where("doc_id is not null").mapInArrow(full, "rep long, n long, signature binary, shingles binary")
    sets = written(sets.join(wanted.withColumnRenamed("doc_id", "rep"), "rep", "left_semi").dropDuplicates(["rep"]), "candidates")
    early = (F.col("band") < FIRST_BANDS) & (F.col("n") <= BLOCK)
    near = _verified_links(members.where(early).withColumn("label", F.col("rep")), sets, percent, least).unionByName(_centre_links(members, sets, percent))
    first = connected_components(near).select(F.col("NODE").alias("rep"), "LABEL")
    later = members.where(~early).join(first, "rep", "left").select("rep", "band", "key", "n", F.coalesce("LABEL", "rep").alias("label"))
    links = _verified_links(later, sets, percent, least).unionByName(first.select(F.col("rep").alias("SRC"), F.col("LABEL").alias("DST")))
    labels = connected_components(links).select(F.col("NODE").alias("rep"), "LABEL")
    named = written(nodes.join(labels, "rep", "left").select("sum_a", "sum_b", F.coalesce("LABEL", "rep").alias("component")), "components")
    return signed.drop("signature").join(named, ["sum_a", "sum_b"], "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their five-word shingles; one of each is kept."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns: the smallest doc_id.

    Only texts decide: rows that share a doc_id, or have none, go only if their text is a
    near-duplicate of a kept one. A row without doc_id is kept if its whole group has none.
    """
    row = "_row"
    while row in docs.columns:
        row += "_"
    # Written, so that every step below sees the same row numbers.
    rows = written(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    groups = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), percent).select(F.col("doc_id").alias(row), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row))
    kept = groups.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(first.alias("first")).select(f"first.{row}")
    return rows.join(kept, row, "left_semi").select(*docs.columns)
