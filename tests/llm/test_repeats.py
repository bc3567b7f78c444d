import hashlib
import random
import re

from crashsift.llm.repeats import remove_repeats, substring_dedup


def by_hand(texts, length=13):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first, out = {}, {}
    for i in sorted(words):
        w, gone = words[i], set()
        for k in range(len(w) - length + 1):
            if first.setdefault(tuple(w[k : k + length]), i) < i:
                gone |= {*range(k, k + length)}
        out[i] = (len(w), len(gone), hashlib.sha256(" ".join(x for k, x in enumerate(w) if k not in gone).encode()).hexdigest())
    return out


def test_matches_a_search_of_every_window(spark, documents, stored):
    r = random.Random(2)
    word = lambda n: r.choices([f"w{i}é" for i in range(500)], k=n)
    passages = [word(n) for n in (12, 13, 14, 40, 200)]
    texts = {1: None, 2: "", 3: "a b c", 4: " ".join("x" * 1 for _ in range(60)), 5: " ".join("x" for _ in range(20))}
    for i in range(6, 150):
        parts = [p for _ in range(3) for p in (word(r.choice([0, 1, 5, 30])), r.choice(passages)[r.choice([0, 0, 1, 7]) :])]
        texts[i * 7] = r.choice([" ", "\n", "  "]).join(x for p in parts for x in p)
    texts[3000], texts[0] = texts[42], texts[700]
    rows = substring_dedup(spark, stored(documents=documents(list(texts.items())))).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == by_hand(texts)


def test_an_anchor_on_many_documents_is_dealt_out(spark, documents, stored, monkeypatch):
    monkeypatch.setattr("crashsift.llm.repeats.BLOCK", 3)
    r = random.Random(5)
    passage = [f"p{i}" for i in range(30)]
    texts = {i: " ".join([f"a{r.randrange(3)}" for _ in range(6)] + passage[r.randrange(9) :] + [f"z{r.randrange(3)}" for _ in range(6)]) for i in range(80)}
    rows = substring_dedup(spark, stored(documents=documents(list(texts.items())))).collect()
    assert {x.doc_id: (x.n_words, x.n_removed, x.kept_sha256) for x in rows} == by_hand(texts)


def test_rows_of_one_id_keep_what_only_they_share(documents):
    passage, other = " ".join(f"p{i}" for i in range(20)), " ".join(f"q{i}" for i in range(15))
    rows = [(4, f"one {passage}"), (4, f"{passage} two {other}"), (4, f"{passage} two {other}"), (7, f"{other} last"), (None, passage), (1, None)]
    found = sorted((x.doc_id or 0, x.n_words, x.n_removed, x.kept) for x in remove_repeats(documents(rows)).collect())
    assert found == [(0, 20, 0, passage), (1, 0, 0, ""), (4, 21, 0, f"one {passage}"), (4, 36, 0, f"{passage} two {other}"), (4, 36, 0, f"{passage} two {other}"), (7, 16, 15, "last")]


def test_no_documents(documents):
    assert remove_repeats(documents([])).count() == 0
