"""Exact nearest neighbours by a block matrix join.

Queries and candidates are cut into blocks; each pair of blocks is one tile. A tile multiplies
8-bit copies of the vectors first. The rounding errors are known, so every product gives a lower
and an upper bound of the true cosine, and only pairs whose upper bound reaches the k-th lower
bound are computed again from the original vectors. The tiles' short lists are merged by heaps.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Vectors in a block of candidates and of queries; a tile holds one of each.
CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 4096
#: Queries multiplied at once inside a tile.
_STRIP = 128

FOUND = "query_id long, vec_ids array<long>, scores array<double>"


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids ascending and their vectors."""
    vectors = table.column("embedding").combine_chunks()
    matrix = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(table), -1)
    ids = table.column("vec_id").to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], matrix[order]


def _eight_bit(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each unit vector as integers to +-127, its step, and the length of what rounding lost."""
    step = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / step[:, None]).astype(np.int8)
    return whole, step, np.linalg.norm(unit - whole * step[:, None], axis=1)


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of rows of a with the same rows of b, summed in one fixed order so that equal vectors tie exactly."""
    dot, aa, bb = (np.zeros(len(a)) for _ in range(3))
    for k in range(a.shape[1]):
        dot += a[:, k] * b[:, k]
        aa += a[:, k] * a[:, k]
        bb += b[:, k] * b[:, k]
    return dot / (np.sqrt(aa) * np.sqrt(bb))


def nearest_in_tile(query_ids, queries, ids, vectors, k) -> Iterator[tuple[int, list[int], list[float]]]:
    """The k nearest of ``vectors`` for each query, ties to the smaller id. ``ids`` ascend."""
    unit_q = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    unit_v = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    (whole_q, step_q, lost_q), (whole_v, step_v, lost_v) = _eight_bit(unit_q), _eight_bit(unit_v)
    # Products of 8-bit numbers are whole and stay exact in single precision.
    exact = np.float32 if queries.shape[1] * 127 * 127 < 1 << 24 else np.float64
    columns = whole_v.astype(exact).T
    for at in range(0, len(query_ids), _STRIP):
        strip = slice(at, at + _STRIP)
        near = (whole_q[strip].astype(exact) @ columns) * step_q[strip, None] * step_v
        error = lost_q[strip, None] + lost_v + lost_q[strip, None] * lost_v + 1e-6
        own = np.searchsorted(ids, query_ids[strip])
        own_row = np.flatnonzero((own < len(ids)) & (ids[np.minimum(own, len(ids) - 1)] == query_ids[strip]))
        near[own_row, own[own_row]] = -np.inf
        low = near - error
        least = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(near), -np.inf)
        for i, row in enumerate(near):
            left = np.flatnonzero((row + error[i] >= least[i]) & (row > -np.inf))
            score = _cosines(np.broadcast_to(queries[at + i], (len(left), queries.shape[1])), vectors[left])
            best = np.lexsort((left, -score))[:k]
            yield int(query_ids[at + i]), ids[left[best]].tolist(), score[best].tolist()


def nearest(embeddings: DataFrame, is_query, k: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors of every query row, by cosine: query_id, rank, vec_id, score.

    ``is_query`` is a condition on the table's columns. Rows whose vector is null, empty, zero or
    holds a null or non-finite number take no part. Vectors are compared with those of their own
    length. Equal scores go to the smaller ``vec_id``. Fewer than k candidates give fewer rows.
    """
    value = F.col("embedding")
    usable = embeddings.select("vec_id", value.cast("array<double>").alias("embedding"), is_query.alias("asks")).where(
        F.col("vec_id").isNotNull()
        & (F.size(value) > 0)
        & ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists(value, lambda x: x != 0)
    )
    size = usable.agg(F.count("*").alias("n"), F.count_if("asks").alias("q")).first()
    columns, rows = -(-size.n // CANDIDATE_BLOCK) or 1, -(-size.q // QUERY_BLOCK) or 1

    def spread(df, own, blocks, other, others):
        """Puts each vector in a block of its own side and copies that block to every tile it is in."""
        return df.select("vec_id", "embedding", F.size("embedding").alias("width"), F.lit(own == "tile_row").alias("asks"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks).cast("long")).alias(own), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    queries = spread(usable.where("asks"), "tile_row", rows, "tile_column", columns)
    candidates = spread(usable, "tile_column", columns, "tile_row", rows)

    def tile(table: pa.Table) -> pa.Table:
        left, right = table.filter(table["asks"]), table.filter(pc.invert(table["asks"]))
        found = nearest_in_tile(*_matrix(left), *_matrix(right), k) if len(left) and len(right) else ()
        return pa.Table.from_pylist([{"query_id": q, "vec_ids": v, "scores": s} for q, v, s in found], pa.schema([("query_id", pa.int64()), ("vec_ids", pa.list_(pa.int64())), ("scores", pa.list_(pa.float64()))]))

    def merge(table: pa.Table) -> pa.Table:
        lists = [list(zip([-s for s in r["scores"]], r["vec_ids"])) for r in table.to_pylist()]
        best = heapq.nsmallest(k, heapq.merge(*lists))
        n = len(best)
        return pa.table({"query_id": pa.array([table["query_id"][0].as_py()] * n, pa.int64()), "rank": pa.array(range(1, n + 1), pa.int32()), "vec_id": pa.array([v for _, v in best], pa.int64()), "score": pa.array([-s for s, _ in best], pa.float64())})

    tiles = queries.unionByName(candidates).groupBy("width", "tile_row", "tile_column").applyInArrow(tile, FOUND)
    return tiles.groupBy("query_id").applyInArrow(merge, "query_id long, rank int, vec_id long, score double")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector, searched among all."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
