"""CSV export of an ordered search result with display headers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crashsift.operators.ordering import with_position

# Result columns shown to users, with their display headers, in order.
DISPLAY_COLUMNS = (
    ("CASEID", "Case ID"),
    ("VEHNO", "Veh #"),
    ("MODELYR", "Model Year"),
    ("CDC_DV_MPH", "CDC ΔV (mph)"),
    ("EDR_DV_MPH", "EDR ΔV (mph)"),
    ("EDR_NOTE", "EDR Note"),
    ("CRASHVIEWER_URL", "CrashViewer"),
)

_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "lineSep": "\n"}


def export_csv(ordered: DataFrame, path: str, position_col: str = "POSITION", overwrite: bool = False) -> str:
    """Write ``ordered`` (with a position column) as one CSV file in folder ``path``.

    An existing folder is an error unless ``overwrite`` is set.

    Seven display columns with their headers, rows in position order, nulls as
    empty fields, fields with commas, quotes or line breaks quoted with inner
    quotes doubled. Integers print without a decimal point and mph values as
    their shortest decimal text. Returns the written file's path.

    A single file needs one writer task; it sorts the rows itself, spilling to disk, so that
    their order rests on no other step.
    """
    cols = [F.col(src).cast("string").alias(header) for src, header in DISPLAY_COLUMNS]
    out = ordered.repartition(1).sortWithinPartitions(position_col).select(*cols)
    out.write.mode("overwrite" if overwrite else "errorifexists").options(**_CSV_OPTIONS).csv(path)
    spark = ordered.sparkSession
    written = spark.read.format("binaryFile").load(os.path.join(path, "part-*.csv")).select("path").collect()
    if not written:
        return path
    first = sorted(r["path"] for r in written)[0]
    # Local files come back as file: URIs; give them as plain paths.
    for scheme in ("file://", "file:"):
        if first.startswith(scheme):
            return first[len(scheme):]
    return first


def read_export(spark: SparkSession, file_path: str) -> DataFrame:
    """Read an exported CSV file back: LINE_NO (file order) and the seven fields as text."""
    names = ["CASE_ID", "VEH_NO", "MODEL_YEAR", "CDC_DV_MPH", "EDR_DV_MPH", "EDR_NOTE", "CRASHVIEWER"]
    schema = StructType([StructField(n, StringType(), True) for n in names])
    rows = spark.read.schema(schema).options(**_CSV_OPTIONS).option("multiLine", "true").csv(file_path)
    tagged = rows.withColumn("_FILE_ORDER", F.monotonically_increasing_id())
    numbered = with_position(tagged, [F.col("_FILE_ORDER").asc()], "LINE_NO")
    return numbered.select("LINE_NO", *names)
