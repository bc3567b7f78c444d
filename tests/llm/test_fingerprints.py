import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashsift.llm.fingerprints import COMPONENTS, fingerprint, likeness, with_fingerprints
from crashsift.llm.text import mix


def shared(a, b):
    a, b = (np.frombuffer(bytes.fromhex(fingerprint(mix(np.array(x)))), np.uint16) for x in (a, b))
    return (a == b).mean()


def test_likeness_falls_with_edits_and_with_moved_passages():
    draw = random.Random(2)
    near = {edits: [] for edits in (0, 5, 20, 60, "swapped", "other")}
    for _ in range(30):
        text = [draw.randrange(10**6) for _ in range(300)]
        for edits, found in near.items():
            if edits == "swapped":
                other = text[150:] + text[:150]
            elif edits == "other":
                other = [draw.randrange(10**6) for _ in range(300)]
            else:
                other = list(text)
                for at in draw.sample(range(300), edits):
                    other[at] = draw.randrange(10**6)
            found.append(shared(text, other))
    mean = {edits: np.mean(found) for edits, found in near.items()}
    assert mean[0] == 1 > mean[5] > 0.85 > mean[20] > mean[60] > mean["other"] == 0
    # The same words in two swapped halves: about half of all pairs change order.
    assert mean["swapped"] == pytest.approx(0.5, abs=0.1)


def test_repeated_words_are_told_apart():
    assert shared([1] * 50, [1] * 100) == 1  # both pick the same pair twice
    assert shared([1, 2] * 50, [2, 1] * 50) < 1


def test_rows_with_odd_texts_and_clashing_columns(spark):
    texts = ["one two three four", " one  two three\nfour ", "one", "", None, " \t", "é ü"]
    rows = spark.createDataFrame([(1, t, "one two three", 5) for t in texts], "doc_id long, text string, other string, words int")
    found = with_fingerprints(rows, {"text": "mark", "other": "other_mark"}).withColumn("near", likeness("mark", "other_mark"))
    got = found.collect()
    assert found.columns == ["doc_id", "mark", "other_mark", "words", "near"]
    assert [len(r["mark"]) for r in got] == [4 * COMPONENTS] * 3 + [0] * 3 + [4 * COMPONENTS]
    assert got[0]["mark"] == got[1]["mark"] and {r["words"] for r in got} == {5}
    assert 0 < got[0]["near"] < 1 and [r["near"] for r in got[2:]] == [0.0] * 5
    assert found.withColumn("self", likeness("mark", "mark")).agg(F.min("self")).first()[0] == 1.0
    assert with_fingerprints(rows.limit(0), {"text": "mark"}).count() == 0
