import random

import numpy as np
import pyarrow as pa

from crashsift.llm.periodic_runs import collapse_runs, find_runs
from crashsift.llm.text import Words, utf8


def plain_runs(words, least=6, repeats=4):
    """Every period tried at every place; a stretch counts for its smallest period."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if length >= max(least, repeats * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted(((a, n, p) for (a, n), p in found.items()), key=lambda run: (run[0], run[2]))


def random_texts(seed):
    draw = random.Random(seed)
    for _ in range(150):
        words = []
        while len(words) < draw.choice([0, 5, 30, 300]):
            block = [draw.choice("abcd" if draw.random() < 0.5 else "abcdefghijklmnopqrstuvwxyz") for _ in range(draw.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 40]))]
            words += block * draw.choice([1, 1, 2, 3, 4, 5, 9]) + block[: draw.randrange(len(block) + 1)]
        yield words


def test_runs_equal_trying_every_period():
    texts = [w for seed in range(4) for w in random_texts(seed)]
    assert find_runs(Words(*utf8(pa.array([" ".join(w) for w in texts])))) == [plain_runs(w) for w in texts]


def test_one_round_stays(spark):
    rows = [(1, "x  a b\ta b a b a b a y", 0), (1, "same id", 0), (2, None, 0), (3, "", 0), (4, " é é é é é é ", 0), (5, "a a a a a", 0)]
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    assert [(r["doc_id"], [tuple(x) for x in r["runs"]], r["kept"]) for r in got] == [
        (1, [(1, 9, 2)], "x a b y"), (1, [], "same id"), (2, [], ""), (3, [], ""), (4, [(0, 6, 1)], "é"), (5, [], "a a a a a"),
    ]


def test_a_very_long_text_repeats_with_a_long_period(spark):
    words = np.random.default_rng(1).integers(0, 50000, 90000).astype(str).tolist()
    text = " ".join(["start"] + words * 5)
    row = collapse_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(r) for r in row["runs"]] == [(1, 450000, 90000)]
    assert row["kept"] == " ".join(["start"] + words)
