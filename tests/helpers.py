"""Helpers shared by the tests: DuckDB reference runs and multiset comparison."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

RAW_TABLES = (
    "crash", "gv", "crash_event", "cdc", "edrcollect", "edrevent",
    "make_labels", "model_labels", "format_text",
)


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table of ``folder`` as a view of its name."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, dict):  # a nested record
        v = tuple(v.values())
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, folder: str, sql: str) -> int:
    """The Spark result equals the DuckDB result as a multiset, same column names."""
    cols, expected = duck_rows(folder, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert [c.upper() for c in spark_df.columns] == [c.upper() for c in cols], (spark_df.columns, cols)
    a, b = as_multiset(got), as_multiset(expected)
    if a != b:
        only_spark = list((a - b).items())[:5]
        only_duck = list((b - a).items())[:5]
        raise AssertionError(
            f"{sum(a.values())} vs {sum(b.values())} rows; only in Spark: {only_spark}; only in DuckDB: {only_duck}"
        )
    return len(got)
