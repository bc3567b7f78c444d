"""Table profiles, previews and key checks over the yearly release tables."""

from __future__ import annotations

from functools import reduce
from typing import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashsift.constants import VEHICLE_KEY

K = list(VEHICLE_KEY)


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and release year with rows: ROW_COUNT, COLUMN_COUNT and COLUMN_NAMES.

    Column facts come from each table's stored schema; the rows of all tables
    are counted by one grouped count over their union (aggregated map-side).
    """
    spark = next(iter(tables.values())).sparkSession
    years = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias("TABLE_NAME"), F.col("YEAR").cast("int").alias("YEAR")) for name, df in tables.items()],
    )
    counts = years.groupBy("TABLE_NAME", "YEAR").agg(F.count(F.lit(1)).alias("ROW_COUNT"))
    facts = spark.createDataFrame(
        [(name, len(df.columns), ", ".join(df.columns)) for name, df in tables.items()],
        "TABLE_NAME string, COLUMN_COUNT int, COLUMN_NAMES string",
    )
    # One row per table.
    return counts.join(F.broadcast(facts), "TABLE_NAME").select(
        "TABLE_NAME", "YEAR", "ROW_COUNT", "COLUMN_COUNT", "COLUMN_NAMES"
    )


def first_rows_per_year(df: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows of each YEAR with the smallest SRC_ROW, with POSITION 1..n.

    Spark applies the limit per partition before the shuffle (a partial
    window group limit), so a year's rows are never gathered in one task.
    """
    pos = F.row_number().over(Window.partitionBy("YEAR").orderBy("SRC_ROW"))
    return df.withColumn("POSITION", pos.cast("int")).where(F.col("POSITION") <= n)


def key_quality(tables: Mapping[str, DataFrame], gv: DataFrame) -> DataFrame:
    """Per table and year: ROWS, NULL_KEYS, REPEATED_KEY_ROWS and ORPHAN_ROWS.

    The rows of all tables are counted per vehicle key in one aggregation (map-side first), which
    also tells whether gv has the key, and summed per table and year: no join, no sort.
    """
    names = list(tables)
    keys = [df.select(*K, F.lit(i).alias("OF")) for i, df in enumerate(tables.values())]
    rows = reduce(DataFrame.unionByName, keys, gv.select(*K, F.lit(-1).alias("OF")))
    counts = rows.groupBy(*K).agg(
        F.count(F.when(F.col("OF") == -1, 1)).alias("IN_GV"),
        *[F.count(F.when(F.col("OF") == i, 1)).alias(f"N{i}") for i in range(len(names))],
    )
    per_table = F.array(*[F.struct(F.lit(name).alias("TABLE_NAME"), F.col(f"N{i}").alias("N")) for i, name in enumerate(names)])
    counted = counts.select(*K, "IN_GV", F.inline(per_table)).where("N > 0")
    null_key = F.col("CASEID").isNull() | F.col("VEHNO").isNull()
    orphan = F.col("YEAR").isNull() | (F.col("IN_GV") == 0)
    sums = counted.groupBy("TABLE_NAME", "YEAR").agg(
        F.sum("N").alias("ROWS"),
        F.sum(F.when(null_key, F.col("N")).otherwise(0)).alias("NULL_KEYS"),
        F.sum(F.when(~null_key & (F.col("N") >= 2), F.col("N")).otherwise(0)).alias("REPEATED_KEY_ROWS"),
        F.sum(F.when(~null_key & orphan, F.col("N")).otherwise(0)).alias("ORPHAN_ROWS"),
    )
    return sums.select(
        "TABLE_NAME",
        F.col("YEAR").cast("int").alias("YEAR"),
        *[F.col(c).cast("bigint").alias(c) for c in ("ROWS", "NULL_KEYS", "REPEATED_KEY_ROWS", "ORPHAN_ROWS")],
    )
