import hashlib
import random

from crashsift.llm.pieces import Vocabulary, encode, piece_ids, read_model

R = random.Random(4)
WORDS = "the tokenization of International straße été 東京 zażółć don't x=1; 12345 ... \n \t <s> aaaaaaaaaaaa 🎉 Thnterononshth".split(" ")


def text(n):
    return "".join(R.choice(WORDS) + R.choice([" ", " ", " ", "  ", "   ", ""]) for _ in range(n))


def test_same_numbers_as_the_library_whole_and_in_chunks(documents):
    model = read_model()
    library = Vocabulary(model).library
    texts = [None, "", " ", "  a", "a  "] + [text(R.choice([1, 5, 80])) for _ in range(60)] + ["東京" * 90, "ab" * 200, " " * 150]
    for giant, size in ((10**6, 100), (1, 70)):
        found = {r.doc_id: list(r.ids or []) for r in encode(documents(texts), model, giant, size).collect()}
        assert len(found) == len(texts)
        for i, t in enumerate(texts):
            assert found[i] == library.encode(t or ""), (giant, t)


def test_round_trip(spark, documents, stored):
    texts = [None, "", "  a  b "] + [text(50) for _ in range(20)]
    for r in piece_ids(spark, stored(documents=documents(texts))).collect():
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest() and r.n_pieces == len(r.ids)


def test_no_documents(documents):
    assert encode(documents([]), read_model()).count() == 0
