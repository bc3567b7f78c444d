"""How codes are used from release to release, and how two coding systems' labels correspond."""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The coded columns of each yearly table.
CODED_COLUMNS = {
    "gv": ("MAKE", "MODEL", "VPICMAKE", "VPICMODEL", "DAMPLANE"),
    "crash_event": ("CLASS1", "CLASS2", "GAD1", "GAD2", "OBJCONT", "OBJCLASS"),
    "cdc": ("CDCPLANE", "DVBASIS"),
    "edrcollect": ("EDROBTAINED", "EDRMETHOD"),
    "edrevent": ("CDCEVENT",),
}


def release_coding_changes(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]] = CODED_COLUMNS) -> DataFrame:
    """Per coded column and release year, how its use differs from the year before that has rows.

    MISSING_SHARE and PREV_MISSING_SHARE: share of rows without a value. NEW_CODES and GONE_CODES:
    distinct values only one of the years has. SHIFT: 0 when both years use all values alike, 1 when
    they have nothing in common. Each table is read once and counted per value before rows move.
    """
    counts = []
    for name, names in columns.items():
        values = F.array(*[F.struct(F.lit(c).alias("COLUMN_NAME"), F.col(c).cast("string").alias("CODE")) for c in names])
        counts.append(tables[name].select(F.lit(name).alias("TABLE_NAME"), "YEAR", F.inline(values)))
    column = ["TABLE_NAME", "COLUMN_NAME"]
    used = reduce(DataFrame.unionByName, counts).groupBy(*column, "YEAR", "CODE").agg(F.count(F.lit(1)).alias("N"))
    totals = used.groupBy(*column, "YEAR").agg(F.sum("N").alias("TOTAL"))
    # One row per column and release year.
    order = Window.partitionBy(*column).orderBy("YEAR")
    years = totals.select(*column, "YEAR", "TOTAL", F.lag("YEAR").over(order).alias("PREV_YEAR"), F.lead("YEAR").over(order).alias("NEXT_YEAR"))
    shares = used.join(years, [*column, "YEAR"]).withColumn("SHARE", F.col("N") / F.col("TOTAL"))
    zero = F.lit(0.0)
    now = shares.where("PREV_YEAR is not null").select(*column, "YEAR", "CODE", "SHARE", zero.alias("PREV_SHARE"))
    before = shares.where("NEXT_YEAR is not null").select(*column, F.col("NEXT_YEAR").alias("YEAR"), "CODE", zero.alias("SHARE"), F.col("SHARE").alias("PREV_SHARE"))
    both = now.unionByName(before).groupBy(*column, "YEAR", "CODE").agg(F.sum("SHARE").alias("SHARE"), F.sum("PREV_SHARE").alias("PREV_SHARE"))
    missing, coded = F.col("CODE").isNull(), F.col("CODE").isNotNull()
    changes = both.groupBy(*column, "YEAR").agg(
        F.coalesce(F.sum(F.when(missing, F.col("SHARE"))), zero).alias("MISSING_SHARE"),
        F.coalesce(F.sum(F.when(missing, F.col("PREV_SHARE"))), zero).alias("PREV_MISSING_SHARE"),
        F.count_if(coded & (F.col("PREV_SHARE") == 0)).alias("NEW_CODES"),
        F.count_if(coded & (F.col("SHARE") == 0)).alias("GONE_CODES"),
        (F.sum(F.abs(F.col("SHARE") - F.col("PREV_SHARE"))) / 2).alias("SHIFT"),
    )
    return changes.join(years.select(*column, "YEAR", "PREV_YEAR"), [*column, "YEAR"]).select(
        *column, "YEAR", "PREV_YEAR", "MISSING_SHARE", "PREV_MISSING_SHARE", "NEW_CODES", "GONE_CODES", "SHIFT"
    )


def label_parts(label):
    """A label's distinct runs of three letters or digits, or the whole of a shorter one."""
    text = F.regexp_replace(F.lower(label), r"[^\p{L}\p{N}]", "")
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1))), lambda i: F.substring(text, i, F.lit(3)))
    return F.when(F.length(text) > 0, F.array_distinct(runs)).otherwise(F.array().cast("array<string>"))


def label_crosswalk(legacy: DataFrame, vpic: DataFrame, minimum: float = 0.5) -> DataFrame:
    """The most similar VPIC label or labels for each legacy model label, and what stays unmatched.

    ``legacy`` has MAKE, MODEL, LABEL; ``vpic`` has VPICMODEL, VPIC_LABEL. SCORE is the share of parts
    that two labels have in common; the greatest score counts, if it reaches ``minimum``, and ties
    all stay. Entries without a match, of either side, give one row with nulls for the other.
    """
    left = legacy.select("MAKE", "MODEL", "LABEL", label_parts(F.col("LABEL")).alias("PARTS"))
    right = vpic.select("VPICMODEL", "VPIC_LABEL", label_parts(F.col("VPIC_LABEL")).alias("VPIC_PARTS"))
    shared = (
        left.select("MAKE", "MODEL", F.size("PARTS").alias("N"), F.explode("PARTS").alias("PART"))
        .join(right.select("VPICMODEL", F.size("VPIC_PARTS").alias("M"), F.explode("VPIC_PARTS").alias("PART")), "PART")
        .groupBy("MAKE", "MODEL", "VPICMODEL")
        .agg((F.count(F.lit(1)) / (F.first("N") + F.first("M") - F.count(F.lit(1)))).alias("SCORE"))
        .where(F.col("SCORE") >= minimum)
    )
    best = shared.withColumn("BEST", F.max("SCORE").over(Window.partitionBy("MAKE", "MODEL"))).where("SCORE = BEST")
    matches = best.select("MAKE", "MODEL", "VPICMODEL", "SCORE")
    return (
        left.drop("PARTS").join(matches, ["MAKE", "MODEL"], "left")
        .join(right.drop("VPIC_PARTS"), "VPICMODEL", "full")
        .select("MAKE", "MODEL", "LABEL", "VPICMODEL", "VPIC_LABEL", "SCORE")
    )
