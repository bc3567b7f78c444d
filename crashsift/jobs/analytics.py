"""Analysis jobs over reconciled delta-V: note counts, disagreement, quantiles, calibration, groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashsift.constants import SEARCH_PLANES, VEHICLE_KEY
from crashsift.operators import analytics, delta_v, groups
from crashsift.plans import by_plane
from crashsift.sources.tables import Release

K = list(VEHICLE_KEY)

# Planes whose damage the recorder's longitudinal and lateral components describe.
CALIBRATION_PLANES = ("F", "B", "L", "R")


def _by_plane(rel: Release) -> DataFrame:
    return by_plane.delta_v_by_plane(
        rel.typed("gv"), rel.typed("crash_event"), rel.typed("cdc"), rel.typed("edrcollect"),
        rel.typed("edrevent"), SEARCH_PLANES,
    )


def edr_note_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per release year and recorder note, and how many of them carry a value."""
    rel = Release(spark, data_dir)
    keys = rel.typed("gv").select(*K).distinct()
    edr = delta_v.edr_delta_v(keys, rel.typed("edrcollect"), rel.typed("edrevent"))
    return analytics.note_counts(edr)


def cdc_edr_difference_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per make: how far CDC and recorder delta-V disagree for front-damaged vehicles with both."""
    rel = Release(spark, data_dir)
    front = _by_plane(rel).where(F.col("PLANE") == "F")
    return analytics.difference_by_make(front, analytics.vehicle_make(rel.typed("gv")))


def delta_v_quantiles_by_make_plane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of CDC delta-V per make and plane."""
    rel = Release(spark, data_dir)
    rows = _by_plane(rel).join(analytics.vehicle_make(rel.typed("gv")), K)
    return analytics.quantiles_by(rows, ["MAKE", "PLANE"], "CDC_DV_MPH")


def approx_distinct_cases_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct cases per make (a case number in two years counts twice)."""
    return analytics.approx_cases_by_make(Release(spark, data_dir).typed("gv"))


def edr_to_cdc_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plane: least-squares line predicting CDC delta-V from trusted recorder delta-V."""
    rows = _by_plane(Release(spark, data_dir)).where(
        F.col("PLANE").isin(list(CALIBRATION_PLANES))
        & F.col("CDC_DV_MPH").isNotNull()
        & F.col("EDR_DV_MPH").isNotNull()
        & F.col("EDR_NOTE").isin(list(analytics.TRUSTED_NOTES))
    )
    return analytics.linear_fit(rows, "PLANE", "CDC_DV_MPH", "EDR_DV_MPH")


def collision_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each case's vehicles grouped into chains linked by vehicle-to-vehicle events."""
    rel = Release(spark, data_dir)
    nodes = rel.typed("gv").select(*K)
    edges = groups.vehicle_edges(rel.typed("crash_event"))
    return groups.connected_groups(nodes, edges)
