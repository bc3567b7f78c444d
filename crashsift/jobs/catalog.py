"""Catalogue jobs: format-file lookups, label tables, search choices, label coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashsift.constants import PLANE_LABELS
from crashsift.operators import coding, labels
from crashsift.sources import format_catalog as fc
from crashsift.sources.tables import Release


def latest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest format catalogue file of release years 2017-2025 (fails when there is none)."""
    return fc.latest_format_file(Release(spark, data_dir).catalog("format_text"))


def build_format_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make, VPIC make and VPIC model code-to-label lookups from the newest format file."""
    return fc.build_lookups(Release(spark, data_dir).catalog("format_text"))


def format_catalog_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every code-to-label block of every release's format file."""
    return fc.parse_format_files(Release(spark, data_dir).catalog("format_text"))


def catalog_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per lookup of the newest format file, plus the nine plane codes."""
    lookups = fc.build_lookups(Release(spark, data_dir).catalog("format_text"))
    return fc.catalog_sizes(lookups, len(PLANE_LABELS))


def lookup_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five entries of each lookup of the newest format file, in file order."""
    return fc.lookup_preview(Release(spark, data_dir).catalog("format_text"), 5)


def catalog_year_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes added, removed or relabelled between consecutive release years' catalogues."""
    entries = fc.parse_format_files(Release(spark, data_dir).catalog("format_text"))
    return fc.catalog_year_changes(entries)


def label_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make, model and damage-plane label tables in one table keyed by KIND."""
    rel = Release(spark, data_dir)
    return labels.label_dimensions(rel.catalog("make_labels"), rel.catalog("model_labels"))


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vehicle row with make, model and VPIC labels (defaults for unknown codes)."""
    rel = Release(spark, data_dir)
    lookups = fc.build_lookups(rel.catalog("format_text"))
    return labels.decode_labels(rel.typed("gv"), rel.catalog("make_labels"), rel.catalog("model_labels"), lookups)


def makes_in_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """VPIC makes that occur in the vehicle rows, labelled, without unknowns, by label."""
    rel = Release(spark, data_dir)
    return labels.makes_in_data(rel.typed("gv"), fc.build_lookups(rel.catalog("format_text")))


def models_in_data(spark: SparkSession, data_dir: str, vpic_make: int = 580) -> DataFrame:
    """VPIC models that occur for VPIC make 580, labelled, without unknowns, by label."""
    rel = Release(spark, data_dir)
    return labels.models_in_data(rel.typed("gv"), fc.build_lookups(rel.catalog("format_text")), vpic_make)


def make_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makes that have models, as search choices sorted by label."""
    rel = Release(spark, data_dir)
    return labels.make_options(rel.catalog("make_labels"), rel.catalog("model_labels"))


def model_options(spark: SparkSession, data_dir: str, make: int = 20) -> DataFrame:
    """Model choices of make 20: All Models, then models by label, other/unknown last."""
    return labels.model_options(Release(spark, data_dir).catalog("model_labels"), make)


def resolve_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each make's model labels with every model code they stand for."""
    return labels.resolve_labels(Release(spark, data_dir).catalog("model_labels"))


def label_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year: vehicle rows whose make or model code has no label."""
    rel = Release(spark, data_dir)
    out = labels.label_coverage(rel.typed("gv"), rel.catalog("make_labels"), rel.catalog("model_labels"))
    return out.select(F.col("YEAR").cast("int").alias("YEAR"), "VEHICLE_ROWS", "NO_MAKE", "MAKE_UNLABELLED", "MODEL_UNLABELLED")


def release_coding_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded columns that one release uses differently from the one before."""
    rel = Release(spark, data_dir)
    return coding.release_coding_changes({name: rel.typed(name) for name in coding.CODED_COLUMNS})


def label_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most similar VPIC model labels for each legacy model label, and what stays unmatched."""
    rel = Release(spark, data_dir)
    lookups = fc.build_lookups(rel.catalog("format_text")).where(F.col("FORMAT") == "vpic_model")
    vpic = lookups.select(F.col("CODE").alias("VPICMODEL"), F.col("LABEL").alias("VPIC_LABEL"))
    return coding.label_crosswalk(rel.catalog("model_labels"), vpic)
