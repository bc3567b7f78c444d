"""Code-to-label catalogues parsed from the releases' statistical-package format files.

A format file holds ``VALUE name`` blocks of ``code='label'`` lines ended by
``;``. Parsing is a Spark job over the ``format_text`` table (FILE_NAME,
CONTENT): each file's text is split into blocks and each block into lines with
``posexplode``, so every block and line keeps its position for "the later line
wins" without any per-file window.

Rules: the text is UTF-8 with invalid bytes dropped. A block starts at a line
``VALUE NAME`` and runs to the next line starting with ``VALUE `` or to the end
of the file. An entry is a line that starts, without indent, with digits
directly followed by ``='``; its label is the text up to the last ``'`` on the
line (at least one character), stripped. Indented, negative, range and
character codes are skipped; doubled quotes stay doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashsift.constants import CATALOG_YEARS

# Lookups built from the newest file: (kind, block name prefix). The block
# name is the prefix followed by the file's two-digit year and "F".
LOOKUP_BLOCKS = (
    ("make", "MAKE"),
    ("vpic_make", "VPICMAKE"),
    ("vpic_model", "VPICMODEL"),
)

_FILE_NAME = r"^release_([0-9]{4})/FORMAT([0-9]{2})\.sas$"
_RELEASE_YEAR = r"release_([0-9]{4})"
_BLOCK_START = r"(?md)^VALUE "  # a line starts after \n only
_ENTRY = r"(?s)^([0-9]+)='(.+)'"
_ESCAPES = (("\x01", "\x01a"), ("\ufffd", "\x01b"))
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def format_text_content(col: Column | str = "CONTENT") -> Column:
    """File bytes as text: UTF-8 with invalid byte sequences dropped."""
    c = F.col(col) if isinstance(col, str) else col
    # Invalid bytes become U+FFFD. One that the file itself holds is written as two others meanwhile.
    text = c.cast("string")
    for plain, escaped in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    text = F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit(""))
    for plain, escaped in reversed(_ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def _entries(format_text: DataFrame) -> DataFrame:
    """Every numeric entry line with its FILE_NAME, FORMAT, CODE, LABEL and POS (block, line)."""
    blocks = format_text.select(
        "FILE_NAME",
        F.posexplode(F.split(format_text_content("CONTENT"), _BLOCK_START)).alias("BLOCK_POS", "BLOCK"),
    ).where(F.col("BLOCK_POS") > 0)  # the text before the first block is no block
    lines = blocks.select(
        "FILE_NAME",
        "BLOCK_POS",
        _strip(F.split(F.col("BLOCK"), "\n", 2)[0]).alias("FORMAT"),
        F.posexplode(F.split(F.col("BLOCK"), "\n")).alias("LINE_POS", "LINE"),
    ).where(F.col("LINE_POS") > 0)
    return lines.where(F.col("LINE").rlike(_ENTRY)).select(
        "FILE_NAME",
        "FORMAT",
        F.regexp_extract("LINE", _ENTRY, 1).try_cast("bigint").alias("CODE"),
        _strip(F.regexp_extract("LINE", _ENTRY, 2)).alias("LABEL"),
        F.struct("BLOCK_POS", "LINE_POS").alias("POS"),
    ).where(F.col("CODE").isNotNull())


def parse_format_files(format_text: DataFrame) -> DataFrame:
    """Every numeric entry of every block of every file.

    Returns YEAR (from ``release_YYYY`` in FILE_NAME, null without it),
    FILE_NAME, FORMAT, CODE, LABEL; one row per file, FORMAT and CODE, the
    later line winning a repeated code.
    """
    entries = _entries(format_text)
    latest = entries.groupBy("FILE_NAME", "FORMAT", "CODE").agg(
        F.max_by("LABEL", "POS").alias("LABEL")
    )
    year = F.regexp_extract("FILE_NAME", _RELEASE_YEAR, 1)
    return latest.select(
        F.when(year != "", year.try_cast("int")).alias("YEAR"),
        "FILE_NAME",
        "FORMAT",
        "CODE",
        "LABEL",
    )


def latest_format_file(format_text: DataFrame, years=CATALOG_YEARS) -> DataFrame:
    """The newest format file: one row, FILE_NAME and YEAR.

    Only names exactly ``release_YYYY/FORMATyy.sas`` (yy the last two digits of
    YYYY, YYYY within ``years``) qualify. The job fails with an error when no
    file qualifies.
    """
    year = F.regexp_extract("FILE_NAME", _FILE_NAME, 1)
    yy = F.regexp_extract("FILE_NAME", _FILE_NAME, 2)
    ok = (year != "") & (F.substring(year, 3, 2) == yy) & year.try_cast("int").isin(list(years))
    chosen = format_text.where(ok).select("FILE_NAME", year.try_cast("int").alias("YEAR"))
    best = chosen.agg(F.max_by("FILE_NAME", "YEAR").alias("FILE_NAME"), F.max("YEAR").alias("YEAR"))
    missing = F.raise_error(F.lit("no format catalogue file found for the release years"))
    # In a filter, so that even a count of the result fails.
    return best.where(F.when(F.col("YEAR").isNull(), missing.cast("boolean")).otherwise(F.lit(True)))


def build_lookups(format_text: DataFrame) -> DataFrame:
    """The make, VPIC make and VPIC model lookups of the newest format file.

    Returns FORMAT ('make', 'vpic_make', 'vpic_model'), CODE, LABEL. A missing
    block gives no rows.
    """
    latest = latest_format_file(format_text)
    chosen = format_text.join(F.broadcast(latest.select("FILE_NAME")), "FILE_NAME", "left_semi")  # one row
    yy = F.substring(F.col("YEAR").cast("string"), 3, 2)
    kinds = F.inline(
        F.array(
            *[
                F.struct(F.lit(kind).alias("KIND"), F.concat(F.lit(prefix), yy, F.lit("F")).alias("BLOCK"))
                for kind, prefix in LOOKUP_BLOCKS
            ]
        )
    )
    wanted = latest.select(kinds)
    entries = parse_format_files(chosen)
    return entries.join(F.broadcast(wanted), entries["FORMAT"] == wanted["BLOCK"]).select(
        F.col("KIND").alias("FORMAT"), "CODE", "LABEL"
    )


def lookup_preview(format_text: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` entries of each lookup of the newest format file, in file order.

    Returns FORMAT ('make', 'vpic_make', 'vpic_model'), POSITION 1..n, CODE,
    LABEL, for checking a new release's catalogue by eye. Repeated codes show
    where they first appear.
    """
    latest = latest_format_file(format_text)
    chosen = format_text.join(F.broadcast(latest.select("FILE_NAME")), "FILE_NAME", "left_semi")  # one row
    yy = F.substring(F.col("YEAR").cast("string"), 3, 2)
    kinds = F.inline(
        F.array(
            *[
                F.struct(F.lit(kind).alias("KIND"), F.concat(F.lit(prefix), yy, F.lit("F")).alias("BLOCK"))
                for kind, prefix in LOOKUP_BLOCKS
            ]
        )
    )
    wanted = latest.select(kinds)
    entries = _entries(chosen).join(F.broadcast(wanted), F.col("FORMAT") == F.col("BLOCK"))
    position = F.row_number().over(Window.partitionBy("KIND").orderBy("POS"))
    return (
        entries.withColumn("POSITION", position.cast("int"))
        .where(F.col("POSITION") <= n)
        .select(F.col("KIND").alias("FORMAT"), "POSITION", "CODE", "LABEL")
    )


def catalog_sizes(lookups: DataFrame, plane_entries: int) -> DataFrame:
    """Entries per lookup (0 for a missing block), plus the fixed plane lookup."""
    spark = lookups.sparkSession
    kinds = spark.createDataFrame([(k,) for k, _ in LOOKUP_BLOCKS], "FORMAT string")
    counts = lookups.groupBy("FORMAT").agg(F.count(F.lit(1)).alias("ENTRIES"))
    sized = kinds.join(counts, "FORMAT", "left").select(
        "FORMAT", F.coalesce(F.col("ENTRIES"), F.lit(0)).cast("bigint").alias("ENTRIES")
    )
    planes = spark.createDataFrame([("damage_plane", int(plane_entries))], "FORMAT string, ENTRIES bigint")
    return sized.unionByName(planes)


def format_family(col: Column | str = "FORMAT") -> Column:
    """A block name without its trailing two-digit year and letter (MAKE24F -> MAKE)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"[0-9]{2}[A-Za-z]$", "")


def catalog_year_changes(catalog: DataFrame) -> DataFrame:
    """How each catalogue family changed between consecutive release years.

    ``catalog`` holds parsed entries (YEAR, FILE_NAME, FORMAT, CODE, LABEL).
    Returns YEAR, PREV_YEAR, FAMILY, CODE, CHANGE ('added', 'removed',
    'relabelled'), OLD_LABEL, NEW_LABEL. When several files share a year, the
    greater FILE_NAME wins a repeated (FAMILY, CODE).
    """
    entries = (
        catalog.where(F.col("YEAR").isNotNull())
        .withColumn("FAMILY", format_family("FORMAT"))
        .groupBy("YEAR", "FAMILY", "CODE")
        .agg(F.max_by("LABEL", F.struct("FILE_NAME", "FORMAT")).alias("LABEL"))
    )
    # One row per release year present: a handful, ordered in one small window.
    years = entries.select("YEAR").distinct()
    pairs = years.select(
        "YEAR", F.lag("YEAR").over(Window.orderBy("YEAR")).alias("PREV_YEAR")
    ).where(F.col("PREV_YEAR").isNotNull())
    pairs = F.broadcast(pairs)
    new = entries.join(pairs, "YEAR").select(
        "YEAR", "PREV_YEAR", "FAMILY", "CODE", F.col("LABEL").alias("NEW_LABEL")
    )
    old = entries.join(pairs.withColumnRenamed("YEAR", "NEXT_YEAR"), entries["YEAR"] == F.col("PREV_YEAR")).select(
        F.col("NEXT_YEAR").alias("YEAR"), "PREV_YEAR", "FAMILY", "CODE", F.col("LABEL").alias("OLD_LABEL")
    )
    both = new.join(old, ["YEAR", "PREV_YEAR", "FAMILY", "CODE"], "full_outer")
    change = (
        F.when(F.col("OLD_LABEL").isNull(), F.lit("added"))
        .when(F.col("NEW_LABEL").isNull(), F.lit("removed"))
        .when(F.col("OLD_LABEL") != F.col("NEW_LABEL"), F.lit("relabelled"))
    )
    return both.select(
        F.col("YEAR").cast("int").alias("YEAR"),
        F.col("PREV_YEAR").cast("int").alias("PREV_YEAR"),
        "FAMILY",
        "CODE",
        change.alias("CHANGE"),
        "OLD_LABEL",
        "NEW_LABEL",
    ).where(F.col("CHANGE").isNotNull())

