"""Jobs over the raw release tables: cleaning, typing, filters, profiles, key checks, ingest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashsift.constants import CASE_VIEWER_PREFIX, VEHICLE_KEY
from crashsift.functions.numeric import as_code
from crashsift.functions.numeric import case_url as url_expr
from crashsift.functions.text import clean_text as clean_expr
from crashsift.operators import contacts, filters, quality
from crashsift.session import work_dir
from crashsift.sources.ingest import ingest_release
from crashsift.sources.tables import RELEASE_TABLES, Release, stored_table, typed_table

K = list(VEHICLE_KEY)
CODE_COLUMNS = ("MAKE", "MODEL", "MODELYR", "VPICMAKE", "VPICMODEL")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """VIN and DAMPLANE of every vehicle row as trimmed UTF-8 text."""
    gv = Release(spark, data_dir).raw("gv")
    return gv.select("YEAR", "SRC_ROW", clean_expr("VIN").alias("VIN"), clean_expr("DAMPLANE").alias("DAMPLANE"))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The double-stored codes of every vehicle row as bigint, missing values as null."""
    gv = Release(spark, data_dir).raw("gv")
    return gv.select("YEAR", "SRC_ROW", *[as_code(c).alias(c) for c in CODE_COLUMNS])


def filter_years(spark: SparkSession, data_dir: str, years=(2018, 2024)) -> DataFrame:
    """Event rows of the chosen release years (a set; None means all, empty means none)."""
    ev = filters.filter_years(Release(spark, data_dir).raw("crash_event"), years)
    return ev.select("YEAR", "SRC_ROW", "CASEID", "EVENTNO")


def union_years(spark: SparkSession, data_dir: str, years=(2019, 2021, 2024)) -> DataFrame:
    """Vehicle rows of several release years, each loaded on its own, appended with repeats kept."""
    rel = Release(spark, data_dir)
    parts = [rel.typed("gv", [y]).select("YEAR", "SRC_ROW", "CASEID", "VEHNO", "VIN") for y in years]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and column names (as stored, in stored order) of each yearly table per release year."""
    found = {t: stored_table(spark, data_dir, t) for t in RELEASE_TABLES}
    stored = {t: table for t, (_, table) in found.items()}
    return quality.table_profile(stored)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first three vehicle rows of each release year in file order."""
    gv = Release(spark, data_dir).typed("gv")
    return quality.first_rows_per_year(gv, n).select(
        "YEAR", "POSITION", "SRC_ROW", "CASEID", "VEHNO", "MAKE", "MODEL", "VIN"
    )


def vehicle_key_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, repeated and orphan vehicle keys per table and release year."""
    rel = Release(spark, data_dir)
    names = ("gv", "crash_event", "cdc", "edrcollect", "edrevent")
    tables = {t: rel.typed(t).select(*K) for t in names}
    return quality.key_quality(tables, tables["gv"])


def event_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year and plane: whether events and vehicle contacts exist (fail-open flags)."""
    return contacts.event_coverage(Release(spark, data_dir).typed("crash_event"))


def _vehicle_rows(gv: DataFrame) -> DataFrame:
    return typed_table(gv.select("YEAR", "SRC_ROW", "CASEID", "VEHNO", "MODELYR"))


def filter_make_model(spark: SparkSession, data_dir: str, make: int = 20, model: int | None = 402) -> DataFrame:
    """Vehicle rows of make 20 and model 402 (codes compared as numbers at the scan)."""
    gv = filters.filter_make_model(Release(spark, data_dir).raw("gv"), make, model)
    return _vehicle_rows(gv)


def filter_model_year(spark: SparkSession, data_dir: str, minimum: int | None = 2020, maximum: int | None = None) -> DataFrame:
    """Vehicle rows with model year 2020 or later (null and NaN fail)."""
    gv = filters.filter_model_year(Release(spark, data_dir).raw("gv"), minimum, maximum)
    return _vehicle_rows(gv)


def damaged_vehicles(spark: SparkSession, data_dir: str, plane: str = "f") -> DataFrame:
    """Distinct vehicle keys damaged on the plane (typed 'f', matched as 'F') in either role."""
    return contacts.damaged_vehicles(Release(spark, data_dir).typed("crash_event"), plane)


def _plane_rows(rel: Release) -> DataFrame:
    return rel.typed("gv").select("YEAR", "SRC_ROW", "CASEID", "VEHNO")


def damage_plane_match(spark: SparkSession, data_dir: str, plane: str = "F") -> DataFrame:
    """Vehicle rows damaged on the front; years without events pass whole."""
    rel = Release(spark, data_dir)
    return contacts.damage_plane_match(_plane_rows(rel), rel.typed("crash_event"), plane)


def vehicle_contact_match(spark: SparkSession, data_dir: str, plane: str = "F") -> DataFrame:
    """Front-damaged vehicle rows whose damage came from another vehicle, failing open per year."""
    rel = Release(spark, data_dir)
    return contacts.vehicle_contact_match(_plane_rows(rel), rel.typed("crash_event"), plane)


def case_url(spark: SparkSession, data_dir: str, prefix: str = CASE_VIEWER_PREFIX) -> DataFrame:
    """The case-viewer link of every distinct case."""
    crash = Release(spark, data_dir).raw("crash").select("CASEID").distinct()
    return crash.select("CASEID", url_expr("CASEID", prefix).alias("CRASHVIEWER_URL"))


def ingest_release_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six yearly tables into typed tables partitioned by YEAR; report rows per table and year."""
    return ingest_release(spark, data_dir, work_dir(spark, "ingest_release_tables"))
