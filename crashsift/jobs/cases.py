"""Jobs about single crashes: partners in a collision, whole case records, similar crashes, contradictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashsift.constants import VEHICLE_KEY
from crashsift.jobs.delta_v import delta_v_by_plane
from crashsift.operators import analytics, comparables, dossiers, impacts, intervals, vpic
from crashsift.operators.vehicles import first_vehicle_rows
from crashsift.sources.tables import Release


def collision_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both vehicles of every vehicle-to-vehicle impact with damaged plane and delta-V in that event."""
    rel = Release(spark, data_dir)
    return impacts.collision_partners(rel.typed("crash_event"), rel.typed("gv"), rel.typed("cdc"))


def complete_vpic_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """VPIC codes for every vehicle row, filled in from vehicles of the same legacy make and model."""
    return vpic.complete_vpic_codes(Release(spark, data_dir).typed("gv"))


def case_dossiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each case's vehicles, events, damage and recorder readings in one record."""
    rel = Release(spark, data_dir)
    return dossiers.case_dossiers(
        rel.typed("crash"), rel.typed("gv"), rel.typed("crash_event"), rel.typed("cdc"),
        rel.typed("edrcollect"), rel.typed("edrevent"),
    )


def damage_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles whose event and damage records name different sides for the same event."""
    rel = Release(spark, data_dir)
    return impacts.damage_conflicts(rel.typed("crash_event"), rel.typed("cdc"))


def comparable_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every damaged vehicle, the five most similar crashes of the same model."""
    vehicles = first_vehicle_rows(Release(spark, data_dir).typed("gv"), "MAKE", "MODEL", "MODELYR")
    return comparables.comparable_crashes(delta_v_by_plane(spark, data_dir), vehicles)


def delta_v_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median damage-based delta-V per make and plane with a 95% interval over whole cases."""
    makes = analytics.vehicle_make(Release(spark, data_dir).typed("gv"))
    rows = delta_v_by_plane(spark, data_dir).join(makes, list(VEHICLE_KEY))
    return intervals.median_intervals(rows, ["MAKE", "PLANE"], ["YEAR", "CASEID"], "CDC_DV_MPH")
