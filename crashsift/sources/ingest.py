"""Batch ingest: raw yearly release tables into typed tables partitioned by YEAR.

Each table is read with its explicit schema, typed (clean text, bigint codes,
NaN-free measurements, ``VEHNUM`` renamed ``VEHNO``) and written with dynamic
partition overwrite, so a rerun replaces exactly the release years it loads
and a rerun after an interrupted run yields the same tables as one clean run
(each year's files are committed by the job commit; nothing is appended).
"""

from __future__ import annotations

import os
from functools import reduce
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashsift.constants import RELEASE_YEARS
from crashsift.operators.filters import filter_years
from crashsift.sources.tables import RELEASE_TABLES, read_or_none, read_table, typed_table


# Columns each written file is sorted by, so that Parquet row-group statistics
# let searches skip row groups: vehicles by make and model, child tables by
# vehicle key, the published search table by search.
CLUSTER_COLUMNS = {
    "gv": ("MAKE", "MODEL", "CASEID", "VEHNO"),
    "crash_event": ("CASEID", "VEHNO"),
    "cdc": ("CASEID", "VEHNO"),
    "edrcollect": ("CASEID", "VEHNO"),
    "edrevent": ("CASEID", "VEHNO"),
    "crash": ("CASEID",),
    "search": ("DAMAGE_PLANE", "MAKE", "MODEL", "CASEID"),
}


def ingest_table(df: DataFrame, path: str, name: str | None = None) -> None:
    """Write one typed table partitioned by YEAR, replacing only the years present in ``df``.

    Rows are brought together by YEAR, a large year in several tasks, so that a year gets few
    files, and sorted by the table's cluster columns, so that each file holds narrow ranges.
    """
    write_years(df.hint("rebalance", F.col("YEAR")), path, name)


def write_years(df: DataFrame, path: str, name: str | None = None) -> None:
    """``ingest_table`` for rows that are together by YEAR already."""
    cluster = [c for c in CLUSTER_COLUMNS.get(name or "", ()) if c in df.columns]
    if cluster:
        df = df.sortWithinPartitions("YEAR", *cluster)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("YEAR")
        .parquet(path)
    )


def _clear_emptied_years(loaded: DataFrame, path: str, years: Iterable[int] | None) -> None:
    """Leave no rows in the stored years that ``loaded`` no longer has (of ``years``, if given)."""
    spark = loaded.sparkSession
    stored = read_or_none(spark, path)
    if stored is None:
        return
    gone = filter_years(stored, years) if years is not None else stored
    gone = gone.select(F.col("YEAR").cast("int").alias("YEAR")).distinct().join(loaded.select("YEAR").distinct(), "YEAR", "left_anti")
    empty = spark.createDataFrame([], stored.drop("YEAR").schema)
    for row in gone.where(F.col("YEAR").isNotNull()).collect():  # a few release years
        empty.write.mode("overwrite").parquet(os.path.join(path, f"YEAR={row['YEAR']}"))


def ingest_release(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    years: Iterable[int] | None = None,
    tables: Iterable[str] = RELEASE_TABLES,
) -> DataFrame:
    """Load the yearly tables of ``source_dir`` into typed tables under ``target_dir``.

    With ``years``, only these years are replaced; without, every row is loaded, whatever its
    year, and the target then holds what ``source_dir`` holds and nothing else. Returns one row
    per table and release year (the chosen ones, or all known releases): TABLE_NAME, YEAR,
    ROWS_LOADED (the input rows of that year, all of which are written) and STATUS ('loaded' or
    'missing'). A year without rows is reported as missing, not as an error, and is empty in the
    target as well.
    """
    chosen = tuple(sorted(set(years))) if years is not None else RELEASE_YEARS
    reports = []
    for name in tables:
        path = os.path.join(target_dir, name)
        raw = read_table(spark, source_dir, name)
        if years is not None:
            raw = filter_years(raw, chosen)
        ingest_table(typed_table(raw, name), path, name)
        _clear_emptied_years(raw, path, None if years is None else chosen)
        reports.append(
            raw.groupBy(F.col("YEAR").cast("int").alias("YEAR")).agg(F.count(F.lit(1)).alias("ROWS_LOADED"))
            .select(F.lit(name).alias("TABLE_NAME"), "YEAR", "ROWS_LOADED")
        )
    loaded = reduce(DataFrame.unionByName, reports)
    grid_rows = [(t, int(y)) for t in tables for y in chosen]
    grid = spark.createDataFrame(grid_rows, "TABLE_NAME string, YEAR int")
    out = grid.join(loaded, ["TABLE_NAME", "YEAR"], "left").select(
        "TABLE_NAME",
        "YEAR",
        F.coalesce(F.col("ROWS_LOADED"), F.lit(0)).cast("bigint").alias("ROWS_LOADED"),
    )
    return out.withColumn(
        "STATUS", F.when(F.col("ROWS_LOADED") > 0, F.lit("loaded")).otherwise(F.lit("missing"))
    )
