"""Small raw release tables built by hand for tests.

Rows are dicts; missing columns are null. Text columns are stored as bytes and
numeric codes as doubles, as in the release files. ``SRC_ROW`` follows list
order within each year unless given.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from crashsift.sources.tables import CATALOG_SCHEMAS, RAW_SCHEMAS

_ARROW = {
    "LongType()": pa.int64(),
    "DoubleType()": pa.float64(),
    "BinaryType()": pa.binary(),
    "IntegerType()": pa.int32(),
    "StringType()": pa.string(),
}


def _arrow_schema(spark_schema) -> pa.Schema:
    return pa.schema([(f.name, _ARROW[repr(f.dataType)]) for f in spark_schema.fields])


def _value(v, typ):
    if v is None:
        return None
    if typ == pa.binary() and isinstance(v, str):
        return v.encode("utf-8")
    if typ == pa.float64():
        return float(v)
    return v


def write_table(folder: str, name: str, rows: list[dict], default_year: int = 2023) -> None:
    schema = RAW_SCHEMAS.get(name) or CATALOG_SCHEMAS[name]
    arrow = _arrow_schema(schema)
    yearly = "YEAR" in schema.fieldNames()
    counters: dict[int, int] = {}
    out = []
    for r in rows:
        r = dict(r)
        if yearly:
            r.setdefault("YEAR", default_year)
            if "SRC_ROW" not in r:
                counters[r["YEAR"]] = counters.get(r["YEAR"], 0) + 1
                r["SRC_ROW"] = counters[r["YEAR"]]
        out.append({f.name: _value(r.get(f.name), f.type) for f in arrow})
    table = pa.Table.from_pylist(out, schema=arrow)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def write_release(folder: str, **tables: list[dict]) -> str:
    """Write every release and catalogue table (absent ones empty) into ``folder``."""
    for name in list(RAW_SCHEMAS) + list(CATALOG_SCHEMAS):
        write_table(folder, name, tables.get(name, []))
    return folder
