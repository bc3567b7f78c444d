import random
import re

import pytest

from crashsift.llm import near_duplicates as module
from crashsift.llm.near_duplicates import near_dedup, near_duplicates, without_near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components_by_hand(texts, percent):
    sets = {i: shingles(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((label[i], label[j]))
                label = {k: a if v == b else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in texts}


def edited(words, r, edits):
    words = list(words)
    for _ in range(edits):
        words[r.randrange(len(words))] = f"new{r.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture()
def texts():
    r = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    out = {0: None, 1: "", 2: " \t", 3: "One two", 4: "one  TWO", 5: "one two three", 6: "é É", 7: "é é"}
    for group in range(6):
        base = r.choices(vocabulary, k=150)
        for _ in range(25):
            out[len(out)] = edited(base, r, r.choice([0, 1, 2, 3, 4]))
    for _ in range(60):
        out[len(out)] = " ".join(r.choices(vocabulary, k=r.choice([4, 30, 200])))
    return out


@pytest.mark.parametrize("block", [1000, 9])
def test_components_match_all_pairs(spark, documents, stored, texts, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK", block)
    rows = near_dedup(spark, stored(documents=documents(list(texts.items())))).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == components_by_hand(texts, 85)
    assert len(rows) == len(texts) and all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_rows_moved_grow_with_a_group_of_copies_and_not_its_square(documents, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 20)
    tiles, moved = module._tiles, []

    def counted(members):
        found = tiles(members)
        moved[-1] += found.count()
        return found

    monkeypatch.setattr(module, "_tiles", counted)
    r = random.Random(4)
    original = [f"w{i}" for i in range(200)]
    for copies in (100, 400):
        moved.append(0)
        # Three edits each: alike to the original, but not to each other. A few are alike to none.
        texts = [" ".join(original), *(edited(original, r, 3) for _ in range(copies)), *(edited(original, r, 9) for _ in range(5))]
        found = {x.doc_id: x.component_id for x in near_duplicates(documents(texts), 85).collect()}
        assert found == {i: label for i, (_, label) in components_by_hand(dict(enumerate(texts)), 85).items()}
        assert sum(x == 0 for x in found.values()) > copies
    assert moved[1] < 5 * moved[0]


def test_one_document_of_each_group_stays(documents):
    docs = documents(["a b c d e f", "A b c d e f", None, None, "other words"])
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]


def test_no_documents(documents):
    assert near_duplicates(documents([])).count() == 0


def test_rows_without_or_with_the_same_doc_id_are_judged_by_their_texts(documents):
    docs = documents([(None, "a b c d e f"), (None, "other words"), (None, "Other words"), (3, "a b c d e f"), (4, "first text"), (4, "second text"), (4, "first text")])
    kept = [(r.doc_id, r.text.lower()) for r in without_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == [(3, "a b c d e f"), (4, "first text"), (4, "second text"), (None, "other words")]
