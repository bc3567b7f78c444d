"""Label catalogues: decoding codes, search choices and label coverage.

The make and model label tables and the format-file lookups are fixed
catalogues: their size is bounded by their code lists (the lookups by one
format file) and does not grow with the release tables. Vehicle rows are
small enough for Spark to broadcast, so a make holding a large share of the rows never
meets a shuffle keyed by make; ranked choice lists are bounded by the same
catalogues.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashsift.constants import PLANE_LABELS


def _default_label(prefix: str, code: Column) -> Column:
    return F.when(code.isNotNull(), F.concat(F.lit(prefix), code.cast("bigint").cast("string")))


def plane_labels(spark) -> DataFrame:
    """The nine damage-plane codes and their labels: PLANE, LABEL."""
    return spark.createDataFrame(list(PLANE_LABELS), "PLANE string, LABEL string")


def label_dimensions(make_labels: DataFrame, model_labels: DataFrame) -> DataFrame:
    """One table of every label entry: KIND ('make', 'model', 'plane'), MAKE, MODEL, PLANE, LABEL."""
    spark = make_labels.sparkSession
    makes = make_labels.select(
        F.lit("make").alias("KIND"), F.col("MAKE").cast("bigint").alias("MAKE"),
        F.lit(None).cast("bigint").alias("MODEL"), F.lit(None).cast("string").alias("PLANE"), "LABEL",
    )
    models = model_labels.select(
        F.lit("model").alias("KIND"), F.col("MAKE").cast("bigint").alias("MAKE"),
        F.col("MODEL").cast("bigint").alias("MODEL"), F.lit(None).cast("string").alias("PLANE"), "LABEL",
    )
    planes = plane_labels(spark).select(
        F.lit("plane").alias("KIND"), F.lit(None).cast("bigint").alias("MAKE"),
        F.lit(None).cast("bigint").alias("MODEL"), "PLANE", "LABEL",
    )
    return makes.unionByName(models).unionByName(planes)


def decode_labels(
    gv: DataFrame, make_labels: DataFrame, model_labels: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Each typed gv row with its make, model and VPIC labels, defaults for unknown codes.

    MAKE_LABEL falls back to 'Make <code>', VPICMAKE_LABEL to 'Make Code
    <code>', VPICMODEL_LABEL to 'Model Code <code>'; MODEL_LABEL has no
    default. A null code gives a null label.
    """
    makes = make_labels.select(F.col("MAKE").cast("bigint").alias("MAKE"), F.col("LABEL").alias("_MAKE_LABEL"))
    models = model_labels.groupBy(
        F.col("MAKE").cast("bigint").alias("MAKE"), F.col("MODEL").cast("bigint").alias("MODEL")
    ).agg(F.max("LABEL").alias("_MODEL_LABEL"))
    vmake = lookups.where(F.col("FORMAT") == "vpic_make").select(
        F.col("CODE").alias("VPICMAKE"), F.col("LABEL").alias("_VMAKE_LABEL")
    )
    vmodel = lookups.where(F.col("FORMAT") == "vpic_model").select(
        F.col("CODE").alias("VPICMODEL"), F.col("LABEL").alias("_VMODEL_LABEL")
    )
    rows = gv.select("YEAR", "SRC_ROW", "MAKE", "MODEL", "VPICMAKE", "VPICMODEL")
    joined = (
        rows.join(makes, "MAKE", "left")
        .join(models, ["MAKE", "MODEL"], "left")
        .join(vmake, "VPICMAKE", "left")
        .join(vmodel, "VPICMODEL", "left")
    )
    return joined.select(
        "YEAR", "SRC_ROW", "MAKE", "MODEL", "VPICMAKE", "VPICMODEL",
        F.coalesce("_MAKE_LABEL", _default_label("Make ", F.col("MAKE"))).alias("MAKE_LABEL"),
        F.when(F.col("MAKE").isNotNull() & F.col("MODEL").isNotNull(), F.col("_MODEL_LABEL")).alias("MODEL_LABEL"),
        F.coalesce("_VMAKE_LABEL", _default_label("Make Code ", F.col("VPICMAKE"))).alias("VPICMAKE_LABEL"),
        F.coalesce("_VMODEL_LABEL", _default_label("Model Code ", F.col("VPICMODEL"))).alias("VPICMODEL_LABEL"),
    )


def _ranked(df: DataFrame, order: list[Column], first: int = 1) -> Column:
    """1-based position in a catalogue-bounded choice list (one small window)."""
    return (F.row_number().over(Window.orderBy(*order)) + F.lit(first - 1)).cast("int")


def codes_in_data(
    codes: DataFrame, code_col: str, lookup: DataFrame, default_prefix: str
) -> DataFrame:
    """Distinct observed codes, labelled, without 'unknown' placeholders, ranked by label.

    ``codes`` holds the observed (typed) codes in ``code_col``; ``lookup`` is
    (CODE, LABEL). Returns POSITION, ``code_col``, LABEL.
    """
    distinct = codes.select(code_col).where(F.col(code_col).isNotNull()).distinct()
    labelled = distinct.join(
        lookup.select(F.col("CODE").alias(code_col), F.col("LABEL").alias("_LABEL")), code_col, "left"
    ).select(code_col, F.coalesce("_LABEL", _default_label(default_prefix, F.col(code_col))).alias("LABEL"))
    kept = labelled.where(~F.lower(F.col("LABEL")).contains("unknown"))
    return kept.select(
        _ranked(kept, [F.col("LABEL"), F.col(code_col)]).alias("POSITION"), code_col, "LABEL"
    )


def makes_in_data(gv: DataFrame, lookups: DataFrame) -> DataFrame:
    """VPIC makes observed in the vehicle rows, labelled and sorted by label."""
    lookup = lookups.where(F.col("FORMAT") == "vpic_make")
    return codes_in_data(gv.select("VPICMAKE"), "VPICMAKE", lookup, "Make Code ")


def models_in_data(gv: DataFrame, lookups: DataFrame, vpic_make: int) -> DataFrame:
    """VPIC models observed for one VPIC make, labelled and sorted by label."""
    lookup = lookups.where(F.col("FORMAT") == "vpic_model")
    rows = gv.where(F.col("VPICMAKE") == int(vpic_make)).select("VPICMODEL")
    return codes_in_data(rows, "VPICMODEL", lookup, "Model Code ")


def make_options(make_labels: DataFrame, model_labels: DataFrame) -> DataFrame:
    """Makes that have models, labelled ('Make <code>' without a label), by label: POSITION, MAKE, LABEL."""
    makes = model_labels.select(F.col("MAKE").cast("bigint").alias("MAKE")).distinct()
    labelled = makes.join(
        make_labels.select(F.col("MAKE").cast("bigint").alias("MAKE"), F.col("LABEL").alias("_LABEL")),
        "MAKE",
        "left",
    ).select("MAKE", F.coalesce("_LABEL", _default_label("Make ", F.col("MAKE"))).alias("LABEL"))
    return labelled.select(_ranked(labelled, [F.col("LABEL"), F.col("MAKE")]).alias("POSITION"), "MAKE", "LABEL")


def model_sort_key(label: Column) -> Column:
    """Labels starting with 'other' or 'unknown' (any case) sort last, behind a 'zzz' prefix."""
    low = F.lower(label)
    return F.when(low.startswith("other") | low.startswith("unknown"), F.concat(F.lit("zzz"), label)).otherwise(label)


ALL_MODELS = "All Models"


def model_options(model_labels: DataFrame, make: int) -> DataFrame:
    """One make's model choices: 'All Models' first, then every code by sort key and code."""
    spark = model_labels.sparkSession
    models = model_labels.where(F.col("MAKE") == int(make)).select(
        F.col("MODEL").cast("bigint").alias("MODEL"), "LABEL"
    )
    ranked = models.select(
        _ranked(models, [model_sort_key(F.col("LABEL")), F.col("MODEL"), F.col("LABEL")], first=2).alias("POSITION"),
        "MODEL",
        "LABEL",
    )
    first = spark.createDataFrame([(1, None, ALL_MODELS)], "POSITION int, MODEL bigint, LABEL string")
    return first.unionByName(ranked)


def resolve_labels(model_labels: DataFrame) -> DataFrame:
    """Each (MAKE, LABEL) of the model catalogue with the ascending array of its MODEL codes."""
    return model_labels.groupBy(F.col("MAKE").cast("bigint").alias("MAKE"), "LABEL").agg(
        F.array_sort(F.collect_set(F.col("MODEL").cast("bigint"))).alias("MODELS")
    )


def label_coverage(gv: DataFrame, make_labels: DataFrame, model_labels: DataFrame) -> DataFrame:
    """Per release year: vehicle rows, rows without make, and rows whose make or model has no label."""
    makes = make_labels.select(F.col("MAKE").cast("bigint").alias("MAKE")).distinct().withColumn("_MK", F.lit(True))
    models = (
        model_labels.select(F.col("MAKE").cast("bigint").alias("MAKE"), F.col("MODEL").cast("bigint").alias("MODEL"))
        .distinct()
        .withColumn("_MD", F.lit(True))
    )
    rows = (
        gv.select("YEAR", "MAKE", "MODEL")
        .join(makes, "MAKE", "left")
        .join(models, ["MAKE", "MODEL"], "left")
    )
    has_make = F.col("MAKE").isNotNull()
    return rows.groupBy("YEAR").agg(
        F.count(F.lit(1)).alias("VEHICLE_ROWS"),
        F.count(F.when(~has_make, 1)).alias("NO_MAKE"),
        F.count(F.when(has_make & F.col("_MK").isNull(), 1)).alias("MAKE_UNLABELLED"),
        F.count(F.when(has_make & F.col("MODEL").isNotNull() & F.col("_MD").isNull(), 1)).alias("MODEL_UNLABELLED"),
    )


def resolve_search_codes(
    make_labels: DataFrame, model_labels: DataFrame, make_label: str, model_label: str | None
) -> DataFrame:
    """(MAKE, MODEL) pairs a form's make and model labels stand for.

    The make label resolves to every make code carrying it; the model label to
    every model code carrying it within those makes. Without a model label,
    every model of the makes (a null MODEL means any model).
    """
    makes = make_labels.where(F.col("LABEL") == make_label).select(F.col("MAKE").cast("bigint").alias("MAKE"))
    if model_label is None:
        return makes.select("MAKE", F.lit(None).cast("bigint").alias("MODEL"))
    models = model_labels.where(F.col("LABEL") == model_label).select(
        F.col("MAKE").cast("bigint").alias("MAKE"), F.col("MODEL").cast("bigint").alias("MODEL")
    )
    return models.join(makes, "MAKE", "left_semi").distinct()
