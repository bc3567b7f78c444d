import math
import random
import re
import zlib
from collections import Counter

import pytest

from crashsift.llm import language_model
from crashsift.llm.language_model import score_texts

R = random.Random(5)
SYLLABLES = "tion er the and ing re st on ble".split()


def words(n):
    return " ".join("".join(R.choices(SYLLABLES, k=R.choice([1, 2, 3, 4, 5]))) for _ in range(n))


TEXTS = [None, "", " ", "The THE the é É"] + [words(R.choice([5, 60])) for _ in range(250)] + ["".join(map(chr, R.choices(range(33, 999), k=300))) for _ in range(12)]


@pytest.mark.parametrize("shared_words", [1 << 20, 40])
def test_scores(spark, documents, stored, monkeypatch, shared_words):
    monkeypatch.setattr(language_model, "SHARED_WORDS", shared_words)
    rows = {r.doc_id: r for r in score_texts(spark, stored(documents=documents(TEXTS))).collect()}
    assert len(rows) == len(TEXTS)
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for i, t in enumerate(TEXTS)}
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in tokens}
    counts = Counter(w for i, x in tokens.items() if not held_out[i] for w in x)
    n, v = sum(counts.values()), len(counts)
    for i, x in tokens.items():
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[i], len(x), sum(w in counts for w in x), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in x), rel_tol=1e-9)
        assert r.score < 0
    # Held-out texts like those learned from compress well, random characters don't.
    known = [rows[i] for i in range(4, 254) if held_out[i]]
    assert sum(-r.score / math.log10(2) for r in known) / sum(r.n_bytes for r in known) < 3
    assert all(r.bits_per_byte > 4 for i, r in rows.items() if i >= 254 and held_out[i])


def test_no_documents_and_no_training_texts(spark, documents, stored):
    assert score_texts(spark, stored(documents=documents([]))).count() == 0
    only = [i for i in range(200) if zlib.crc32(str(i).encode()) % 5 == 1][0]
    row = score_texts(spark, stored(documents=documents([(only, "abc")]))).first()
    assert row.base_score == pytest.approx(0) and row.bits_per_byte == pytest.approx(8 * 4 / 3)


def test_costs_of_rare_sequences_are_joined(spark, documents, stored, monkeypatch):
    folder = stored(documents=documents(TEXTS))
    scores = []
    for shared in (1 << 21, 300):
        monkeypatch.setattr(language_model, "SHARED_SEQUENCES", shared)
        scores.append({r.doc_id: r.score for r in score_texts(spark, folder).collect()})
    assert scores[0] == pytest.approx(scores[1], rel=1e-9)


def test_millions_of_sequences_keep_their_own_counts(spark, documents, stored):
    """Random texts, each there four times: only long contexts can tell what comes next."""
    texts = ["".join(R.choices("abcdefghijklmnopqrstuvwxyz0123456789!?;:+-*/", k=50_000)) for _ in range(60)]
    rows = score_texts(spark, stored(documents=documents(texts * 4))).collect()
    assert sum(r.bits_per_byte for r in rows) / len(rows) < 1
