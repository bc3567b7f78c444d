import math

import numpy as np

from crashsift.llm import neighbours
from crashsift.llm.neighbours import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def by_hand(rows, k=5):
    good = {i: [float(x) for x in v] for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a)) / math.sqrt(sum(x * x for x in b))
    return {q: sorted((-round(cosine(good[q], v), 12), i) for i, v in good.items() if i != q)[:k] for q in good if q % 50 == 0}


def check(spark, stored, rows):
    found = {}
    for r in sorted(nearest_vectors(spark, stored(embeddings=spark.createDataFrame(rows, SCHEMA))).collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((-round(r.score, 12), r.vec_id))
        assert r.rank == len(found[r.query_id])
    assert found == {q: v for q, v in by_hand(rows).items() if v}


def test_all_neighbours_with_ties_and_unusable_vectors(spark, stored, monkeypatch):
    monkeypatch.setattr(neighbours, "CANDIDATE_BLOCK", 90)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 3)
    r = np.random.default_rng(1)
    vectors = r.normal(size=(400, 12)).astype(np.float32)
    vectors[100:160] = vectors[50]  # copies tie exactly
    vectors[200:210] = 2 * vectors[0]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(450, None, 0), (451, [], 0), (500, [0.0] * 12, 0), (501, [float("nan")] * 12, 0), (550, [None] + [1.0] * 11, 0), (551, [float("inf")] * 12, 0)]
    check(spark, stored, rows)


def test_few_and_no_vectors(spark, stored):
    check(spark, stored, [(0, [1.0, 0.0], 0), (1, [1.0, 1.0], 0), (2, [0.0, 1.0], 0)])
    check(spark, stored, [(0, [1.0, 0.0], 0)])
    check(spark, stored, [])


def test_vectors_of_each_length_are_searched_among_themselves(spark, stored):
    rows = [(0, [1.0, 0.0], 0), (1, [1.0, 1.0], 0), (2, [0.0, 1.0], 0), (3, [1.0, 0.0, 1.0], 0), (50, [1.0, 0.0, 0.0], 0)]
    found = nearest_vectors(spark, stored(embeddings=spark.createDataFrame(rows, SCHEMA))).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == [(0, 1, 1), (0, 2, 2), (50, 1, 3)]
