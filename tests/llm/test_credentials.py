"""Secret scanning. All credentials here are made up for the tests."""

import hashlib
import re

from pyspark.sql import functions as F

from crashsift.llm.credentials import credential_spans, find_credentials, mask_credentials, secret_scan

ACCESS = "AKIA" + "ABCDEFGH12345678"
BARE = "wJa7rXUt9FEM1iK7MD3bPx8RfiC9yEX2"
TEXTS = [
    None,
    "",
    "no secrets here",
    f"é password = 'hunter-22' and {ACCESS} then 0123456789abcdef01234567",
    "token=abc secret: short",
    "TOKEN: token:abcdefgh, PassWd=\"abcdef\"",
    f"{BARE} alone",
    f"login: alice\nkey {BARE} here",
    f"user=bob and nothing else",
    "api_key=deadbeefdeadbeefdeadbeefdeadbeef " * 50,
    "ſecret=abcdefgh",
]


def certain_by_hand(text):
    """The certain kinds, straight from their definition."""
    found = []
    for i, (kind, pattern, least, group) in enumerate([
        ("assign", r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
        ("access", "AKIA[A-Z0-9]+", 20, 0),
        ("hex", "[0-9a-f]+", 24, 0),
    ]):
        found += [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [x for *_, x in sorted(found)]


def test_every_document_is_scanned_and_certain_spans_match_their_definition(spark, documents, stored):
    rows = {r.doc_id: r for r in secret_scan(spark, stored(documents=documents(TEXTS))).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        wanted, row = certain_by_hand(text), rows[i]
        assert row.base_sha256 == hashlib.sha256(",".join(wanted).encode()).hexdigest()
        assert [x for x in row.spans.split(",") if x[:4] not in ("", "bare", "logi")] == wanted
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(x.startswith(k) for x in wanted) for k in ("assign", "access", "hex"))
    assert rows[9].n_hex == rows[9].n_assign == 50


def test_weak_candidates_need_a_complementary_part():
    kinds = lambda text: [k for k, *_ in credential_spans(text)]
    assert kinds(TEXTS[6]) == []
    assert kinds(TEXTS[7]) == ["login", "bare"]
    assert kinds(TEXTS[8]) == []
    assert kinds(f"login: alice {'x ' * 400} {BARE}") == []
    assert kinds(f"postgres://db.example.com/x {BARE}") == ["bare"]


def test_masking_keeps_all_rows_and_columns(documents):
    docs = documents(TEXTS).withColumn("spans", F.lit(1))
    masked = mask_credentials(docs)
    assert masked.columns == docs.columns
    rows = {r.doc_id: r for r in masked.collect()}
    assert rows[0].text is None and rows[2].text == TEXTS[2]
    assert rows[3].text == "é [SECRET]' and [SECRET] then [SECRET]"
    assert rows[3].n_chars == len(rows[3].text)
    assert all(not certain_by_hand(r.text) for r in rows.values())


def test_no_documents(documents):
    assert find_credentials(documents([])).count() == 0
