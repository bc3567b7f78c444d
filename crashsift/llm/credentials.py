"""Find secrets in texts, linking credentials whose parts stand apart.

Certain forms (keyword assignments, cloud access keys, long hexadecimal runs) are always
reported. A weak candidate alone proves nothing: a bare random-looking token may be any
identifier, a user name is no secret. Such parts are reported only when a complementary part
lies within the same scope: a token beside an identifier or an endpoint, an identifier beside a
secret.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashsift.llm.text import slices

#: Kinds that need no partner, in report order.
CERTAIN = ("assign", "access", "hex")
#: Kinds reported only beside a complementary part.
LINKED = ("login", "bare")
#: Largest distance, in code points, between parts of one credential.
SCOPE = 300

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LOGIN = re.compile(r"""\b(?:user(?:_?name|_?id)?|login|client_?id|account_?id|access_?key_?id|tenant_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@+/_.-]{3,})""", re.I | re.A)
BARE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])")
ENDPOINT = re.compile(r"""\b(?:https?|ftp|ssh|s3|jdbc|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\s"'<>]+|\b(?:host|hostname|server|endpoint)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.-]+\.[A-Za-z0-9.:-]+""", re.I | re.A)

#: Lower-case bytes without which a text has no keyword assignment.
_KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_TOKEN_BYTE = np.zeros(256, bool)
_TOKEN_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *b"+/_=-"]] = True
_SHORTEST_TOKEN = 20

SPANS = "array<struct<kind:string,start:int,end:int>>"


def _random_looking(token: str) -> bool:
    """Letters of both cases and digits, mixed rather than in a few runs, as in generated keys."""
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "" for c in token]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    return {"d", "u", "l"} <= set(kinds) and 4 * changes >= len(token)


def credential_spans(text: str, scope: int = SCOPE) -> list[tuple[str, int, int]]:
    """Every reported span of one text as (kind, start, end), by start, then kind."""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text) if m.end() - m.start() >= 24]
    certain = _Intervals((s, e) for _, s, e in found)
    bare = [m.span() for m in BARE.finditer(text) if _random_looking(m[0]) and not certain.near(*m.span(), 0)]
    secrets = _Intervals([(s, e) for k, s, e in found if k != "access"] + bare)
    if not secrets and not bare:
        return _ordered(found)
    logins = [m.span() for m in LOGIN.finditer(text) if not certain.near(*m.span(), 0)]
    partners = _Intervals([(s, e) for k, s, e in found if k == "access"] + logins + [m.span() for m in ENDPOINT.finditer(text)])
    found += [("bare", *x) for x in bare if partners.near(*x, scope)]
    found += [("login", *x) for x in logins if secrets.near(*x, scope)]
    return _ordered(found)


def _ordered(found: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    order = {k: i for i, k in enumerate(CERTAIN + LINKED)}
    return sorted(found, key=lambda x: (x[1], order[x[0]]))


class _Intervals:
    """Intervals sorted by start, joined with others by distance without comparing all pairs."""

    def __init__(self, spans):
        self.spans = sorted(spans)
        self.starts = [s for s, _ in self.spans]
        self.reach = np.maximum.accumulate([e for _, e in self.spans]).tolist() if self.spans else []

    def __bool__(self) -> bool:
        return bool(self.spans)

    def near(self, start: int, end: int, distance: int) -> bool:
        """Whether any interval lies within ``distance`` of [start, end), or overlaps it at 0."""
        k = bisect.bisect_left(self.starts, end + distance)
        return k > 0 and self.reach[k - 1] > start - distance


def _suspects(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Indexes of the texts that can hold a reported span: all others have none."""
    blob, at = data.tobytes().lower(), []
    for word in _KEYWORDS:
        k = blob.find(word)
        while k >= 0:
            at.append(k)
            # Once is enough for a text: go on with the next one.
            k = blob.find(word, int(offsets[np.searchsorted(offsets, k, "right")]))
    edges = np.flatnonzero(np.diff(np.concatenate(([0], _TOKEN_BYTE[data].view(np.int8), [0]))))
    starts, ends = edges[::2], edges[1::2]
    at = np.concatenate((np.array(at, np.int64), starts[ends - starts >= _SHORTEST_TOKEN]))
    return np.unique(np.searchsorted(offsets, at, "right") - 1)


def find_credentials(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points, end exclusive) of every document.

    A null or empty text has no spans. Other columns are not read. Repeated rows are each
    reported. Linking happens inside a document, so nothing is shuffled.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            counts, found = np.zeros(batch.num_rows + 1, np.int32), []
            for i in _suspects(data, offsets):
                spans = credential_spans(batch.column("text")[int(i)].as_py() or "", scope)
                counts[i + 1] = len(spans)
                found += spans
            kinds, starts, ends = zip(*found) if found else ((), (), ())
            values = pa.StructArray.from_arrays([pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], ["kind", "start", "end"])
            spans = pa.ListArray.from_arrays(pa.array(np.cumsum(counts, dtype=np.int32)), values)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), spans], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, spans {SPANS}")


def mask_credentials(docs: DataFrame, mask: str = "[SECRET]", scope: int = SCOPE) -> DataFrame:
    """The same rows and columns, with every reported span of ``text`` replaced by ``mask``.

    Overlapping spans become one mask. ``n_chars``, if present, is the new length of a changed
    text. A null text stays null.
    """

    def replaced(text: str) -> str:
        out, at = [], 0
        for _, start, end in credential_spans(text, scope):
            if start >= at:
                out += [text[at:start], mask]
            at = max(at, end)
        return "".join(out) + text[at:]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            suspects = _suspects(data, offsets)
            if len(suspects):
                texts = batch.column("text").to_pylist()
                for i in suspects:
                    texts[i] = replaced(texts[i])
                names = batch.schema.names
                columns = {n: batch.column(n) for n in names} | {"text": pa.array(texts, pa.string())}
                if "n_chars" in columns:
                    lengths = columns["n_chars"].to_pylist()
                    for i in suspects:
                        lengths[i] = len(texts[i])
                    columns["n_chars"] = pa.array(lengths, columns["n_chars"].type)
                batch = pa.RecordBatch.from_arrays(list(columns.values()), names)
            yield batch

    return docs.mapInArrow(scan, docs.schema)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and fingerprint the secrets of every document.

    ``n_assign``, ``n_access`` and ``n_hex`` count the certain kinds; ``base_sha256`` is a digest
    of their places; ``spans`` lists all places, linked ones included, as kind:start:end.
    """
    found = find_credentials(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def certain(x):
        return x["kind"].isin(*CERTAIN)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in CERTAIN],
        F.sha2(listed(F.filter("spans", certain)), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
