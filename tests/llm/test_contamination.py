import random

import numpy as np

from crashsift.llm.contamination import common_in_order, find_leaks, without_leaks

R = random.Random(8)
VOCABULARY = [f"w{i}" for i in range(4000)] + ["the", "of", "and"] * 700


def words(n):
    return R.choices(VOCABULARY, k=n)


def test_leaks_are_found_also_when_reworded(spark, documents):
    items = [words(R.choice([15, 40, 150])) for _ in range(60)]
    reworded = lambda w: [f"other{i}" if i % 8 == 3 else x for i, x in enumerate(w)]
    texts, truth = [None, "", "a"], set()
    for i, item in enumerate(items):
        for version in (item, reworded(item)):
            truth.add((len(texts), i))
            texts.append(" ".join(words(R.choice([0, 90])) + version + words(70)).upper() + ".")
    clean = range(len(texts), len(texts) + 150)
    texts += [" ".join(words(R.choice([5, 60, 900]))) for _ in clean]
    benchmark = spark.createDataFrame([*((i, ", ".join(x)) for i, x in enumerate(items)), (90, None), (91, ""), (92, "the of and"), (None, "x " * 20)], "item_id long, text string")
    docs = documents(texts)
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == truth
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, *clean]


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(documents(["some text"]), none).count() == 0
    some = spark.createDataFrame([(1, " ".join(words(20)))], "item_id long, text string")
    assert find_leaks(documents([]), some).count() == 0


def test_longest_common_subsequence():
    r = np.random.default_rng(3)
    for _ in range(50):
        a, b = r.integers(0, 5, r.integers(1, 30)), r.integers(0, 5, r.integers(0, 30))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert common_in_order(a, b) == table[-1, -1]


def test_a_passage_in_many_documents_is_still_found(spark, documents):
    item, page = words(40), words(120)
    common = "the of and the and of of the the and and of".split()
    texts = [" ".join(page + item + page)] * 60
    texts += [" ".join(words(80) + [f"x{k}_{i}" if i % 7 == k % 7 else w for i, w in enumerate(item)] + words(50)) for k in range(60)]
    texts += [" ".join([f"y{i}" for i in range(20)] + common)]
    leaks = len(texts)
    texts += [" ".join(f"z{k}_{i}" for i in range(60)) for k in range(100)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(common))], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents(texts), benchmark).collect()}
    assert {(i, 1) for i in range(120)} | {(120, 2)} <= found and all(i < leaks for i, _ in found)


def test_each_row_is_judged_by_its_own_text(spark, documents):
    item = " ".join(words(30))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = documents([(None, item), (None, "clean"), (5, item), (5, "clean too")])
    assert sorted(r.text for r in without_leaks(docs, benchmark).collect()) == ["clean", "clean too"]
