"""Release tables: explicit schemas, readers and the typed (cleaned) view.

Every yearly table carries ``YEAR`` (its release) and ``SRC_ROW`` (the row's
position in that year's file, which breaks ties in several rules). Tables are
always read with an explicit superset schema: a column missing from some files
is null-filled instead of being dropped by schema inference.

The *typed* view turns byte text into clean strings, double-stored codes into
bigint and NaN measurements into null, and renames the event table's
``VEHNUM`` to ``VEHNO``. It is idempotent, so the same operators run over raw
files and over tables already written by the ingest job.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from typing import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from crashsift.functions.numeric import as_code, as_measure
from crashsift.functions.text import clean_text


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


_L, _D, _B, _I, _S = LongType(), DoubleType(), BinaryType(), IntegerType(), StringType()

# Raw layout of the six yearly tables, as decoded from the release files.
RAW_SCHEMAS: dict[str, StructType] = {
    "crash": _schema(
        ("CASEID", _L), ("CRASHYEAR", _D), ("PSU", _D), ("CASENO", _D),
        ("CASENUMBER", _B), ("VEHICLES", _D), ("YEAR", _I), ("SRC_ROW", _L),
    ),
    "gv": _schema(
        ("CASEID", _L), ("VEHNO", _L), ("MAKE", _D), ("MODEL", _D), ("MODELYR", _D),
        ("VIN", _B), ("VPICMAKE", _D), ("VPICMODEL", _D), ("DAMPLANE", _B),
        ("DVTOTAL", _D), ("DVLONG", _D), ("DVLAT", _D), ("DVBASIS", _D), ("DVCONF", _D),
        ("YEAR", _I), ("SRC_ROW", _L),
    ),
    "crash_event": _schema(
        ("CASEID", _L), ("VEHNUM", _L), ("EVENTNO", _L), ("CLASS1", _D), ("GAD1", _B),
        ("OBJCLASS", _D), ("OBJCONT", _D), ("CLASS2", _D), ("GAD2", _B),
        ("YEAR", _I), ("SRC_ROW", _L),
    ),
    "cdc": _schema(
        ("CASEID", _L), ("VEHNO", _L), ("EVENTNO", _L), ("DVTOTAL", _D), ("DVBASIS", _D),
        ("CDCPLANE", _B), ("YEAR", _I), ("SRC_ROW", _L),
    ),
    "edrcollect": _schema(
        ("CASEID", _L), ("VEHNO", _L), ("EDROBTAINED", _D), ("EDRMETHOD", _D),
        ("YEAR", _I), ("SRC_ROW", _L),
    ),
    "edrevent": _schema(
        ("CASEID", _L), ("VEHNO", _L), ("EDRSUMMNO", _L), ("EDREVENTNO", _L),
        ("MAXDVLONG", _D), ("MAXDVLAT", _D), ("CDCEVENT", _D), ("YEAR", _I), ("SRC_ROW", _L),
    ),
}

RELEASE_TABLES = tuple(RAW_SCHEMAS)

# Fixed catalogues that ship beside the releases.
CATALOG_SCHEMAS: dict[str, StructType] = {
    "make_labels": _schema(("MAKE", _L), ("LABEL", _S)),
    "model_labels": _schema(("MAKE", _L), ("MODEL", _L), ("LABEL", _S)),
    "format_text": _schema(("FILE_NAME", _S), ("CONTENT", _B)),
}

# Double columns that are measurements, not codes: they stay double.
MEASUREMENTS = frozenset({"DVTOTAL", "DVLONG", "DVLAT", "MAXDVLONG", "MAXDVLAT"})


def _typed_field(field: StructField) -> StructField:
    n, t = field.name, field.dataType
    if n in ("YEAR", "SRC_ROW"):
        return field
    out = "VEHNO" if n == "VEHNUM" else n
    if isinstance(t, BinaryType):
        return StructField(out, StringType(), True)
    if isinstance(t, DoubleType) and n not in MEASUREMENTS:
        return StructField(out, LongType(), True)
    return StructField(out, t, True)


# Layout of the typed tables written by the ingest jobs.
TYPED_SCHEMAS: dict[str, StructType] = {
    name: StructType([_typed_field(f) for f in schema.fields]) for name, schema in RAW_SCHEMAS.items()
}

# Columns that are never coerced (identity and position columns).
_PASS_THROUGH = frozenset({"YEAR", "SRC_ROW"})


def _missing(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds a file or folder at ``path``, on any storage. Nothing in it is read."""
    try:
        spark.read.option("recursiveFileLookup", "true").text(path)
    except AnalysisException as error:
        if _missing(error):
            return False
        raise
    return True


def read_or_none(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet files at ``path``, or None if there is nothing yet. Any other fault is raised."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        # A folder without data files has no schema of its own.
        if _missing(error) or error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def stored_table(spark: SparkSession, data_dir: str, name: str) -> tuple[str, DataFrame] | None:
    """Where table ``name`` is stored, ``name.parquet`` or ``name/``, and its rows with one file's columns."""
    for path in (os.path.join(data_dir, f"{name}.parquet"), os.path.join(data_dir, name)):
        table = read_or_none(spark, path)
        if table is not None:
            return path, table
    return None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its explicit schema: columns absent from a file are null.

    A table that has not arrived in ``data_dir`` reads as an
    empty table; a missing ``data_dir`` is an error.
    """
    schema = RAW_SCHEMAS.get(name) or CATALOG_SCHEMAS.get(name)
    stored = stored_table(spark, data_dir, name)
    if stored is None:
        if schema is None or not path_exists(spark, data_dir):
            raise FileNotFoundError(f"no table {name} in {data_dir}" if schema is None else f"no data folder at {data_dir}")
        return spark.createDataFrame([], schema)
    path, table = stored
    if schema is None:
        return table
    if name in TYPED_SCHEMAS and _is_typed(table, name):
        schema = TYPED_SCHEMAS[name]
    return spark.read.schema(schema).parquet(path)


def _is_typed(table: DataFrame, name: str) -> bool:
    """True when a table, read with the schema of one of its files, has the typed layout."""
    stored = {f.name: f.dataType for f in table.schema.fields}
    for raw, typed in zip(RAW_SCHEMAS[name].fields, TYPED_SCHEMAS[name].fields):
        if raw.name != typed.name:
            if typed.name in stored and raw.name not in stored:
                return True
        elif raw.dataType != typed.dataType and stored.get(raw.name) == typed.dataType:
            return True
    return False


def typed_table(df: DataFrame, name: str | None = None) -> DataFrame:
    """Clean and type a yearly table: text from bytes, bigint codes, NaN-free measures.

    ``VEHNUM`` becomes ``VEHNO``. Columns already typed pass through unchanged.
    """
    cols = []
    for field in df.schema.fields:
        n, t = field.name, field.dataType
        out = "VEHNO" if n == "VEHNUM" else n
        if n in _PASS_THROUGH:
            cols.append(F.col(n))
        elif isinstance(t, BinaryType):
            cols.append(clean_text(F.col(n)).alias(out))
        elif isinstance(t, (DoubleType, FloatType)):
            cols.append((as_measure(n) if n in MEASUREMENTS else as_code(n)).alias(out))
        elif isinstance(t, IntegerType) and n not in _PASS_THROUGH:
            cols.append(F.col(n).cast("bigint").alias(out))
        else:
            cols.append(F.col(n).alias(out))
    return df.select(*cols)


@dataclass(frozen=True)
class Release:
    """Lazy handles on the release tables of one data folder, as it is when a table is first used.

    A table is looked up once and its files are listed then; take a new ``Release`` to see files
    that arrived later. ``raw(name)`` gives the table as stored, so that filters on stored columns
    reach the Parquet scan; ``typed(name)`` gives the cleaned view.
    """

    spark: SparkSession
    data_dir: str
    _tables: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False, compare=False)

    def raw(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    def typed(self, name: str, years: Iterable[int] | None = None) -> DataFrame:
        df = self.raw(name)
        if years is not None:
            df = df.where(F.col("YEAR").isin(sorted(set(years))))
        return typed_table(df, name)

    def catalog(self, name: str) -> DataFrame:
        return self.raw(name)
