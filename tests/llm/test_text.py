import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from crashsift.llm import text
from crashsift.llm.near_duplicates import _shingle_sets
from crashsift.llm.repeats import anchors

TEXTS = ["", None, "one", "é " * 40 + "x" * 90 + "  two\n", " ", "a b c d e f g", "one two é"]


def split(texts):
    data, offsets = text.utf8(pa.array(texts, pa.string()))
    return text.Words(data, offsets)


@pytest.mark.parametrize("size", [1, 7, 64])
def test_words_hash_alike_however_a_text_is_cut(monkeypatch, size):
    whole = split(TEXTS).hashes()
    monkeypatch.setattr(text, "SLICE_BYTES", size)
    assert np.array_equal(split(TEXTS).hashes(), whole)
    # The same word has the same hash in every text and place.
    assert whole[0] == whole[-3] and whole[1] == whole[-1] and len(set(whole.tolist())) == 11


@pytest.fixture(scope="module")
def long_text():
    """One text of 30 MB."""
    words = [f"w{i}" for i in range(50_000)]
    return pa.RecordBatch.from_pydict({"doc_id": [1], "text": [" ".join(random.Random(3).choices(words, k=5_200_000))[:30_000_000]]})


def test_a_very_long_text_takes_little_memory(long_text):
    split(["warm up"]).hashes()
    steps = {
        "shingles": lambda: list(_shingle_sets(iter([long_text]), 5)),
        "anchors": lambda: [anchors(text.Words(d, o), 13) for _, d, o in text.slices(iter([long_text]))],
    }
    for name, step in steps.items():
        tracemalloc.start()
        step()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 500_000_000, name


def test_many_short_texts_take_little_memory(monkeypatch):
    monkeypatch.setattr(text, "_powers", {})
    texts = pa.RecordBatch.from_pydict({"doc_id": range(4000), "text": [f"w{i} and some more words " * 80 for i in range(4000)]})
    tracemalloc.start()
    found = sum(len(sets) for _, sets in _shingle_sets(iter([texts]), 5))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 4000 and peak < 40_000_000
