"""Vehicle-to-vehicle impacts and contradictions between event and damage records.

An event row names two vehicles: the striking one (VEHNO, damaged on GAD1) and the struck one
(OBJCONT, damaged on GAD2). Both roles are looked up as rows of one table, so the vehicle and damage
tables are read and joined once, not once per role.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashsift.constants import SEARCH_PLANES, VEHICLE_KEY
from crashsift.functions.numeric import kmh_to_mph, valid_cdc_dv
from crashsift.operators.contacts import vehicle_test
from crashsift.operators.vehicles import first_vehicle_rows

K = list(VEHICLE_KEY)
_ROLES = ("STRIKING", "STRUCK")
_FACTS = ("VEHNO", "PLANE", "MAKE", "MODEL", "MODELYR", "DV_MPH")


def _event_roles(event: DataFrame, *columns: str) -> DataFrame:
    """Two rows per event row: ``columns``, ROLE, VEHNO and the PLANE it was damaged on."""
    roles = F.array(
        F.struct(F.lit("STRIKING").alias("ROLE"), F.col("VEHNO").alias("ROLE_VEHNO"), F.col("GAD1").alias("PLANE")),
        F.struct(F.lit("STRUCK").alias("ROLE"), F.col("OBJCONT").alias("ROLE_VEHNO"), F.col("GAD2").alias("PLANE")),
    )
    return event.select(*columns, F.inline(roles)).withColumnRenamed("ROLE_VEHNO", "VEHNO")


def collision_partners(event: DataFrame, gv: DataFrame, cdc: DataFrame) -> DataFrame:
    """Both vehicles of every vehicle-to-vehicle event row side by side, one row per event row.

    Columns STRIKING_ and STRUCK_ VEHNO, PLANE, MAKE, MODEL, MODELYR (from the vehicle's first row
    in file order) and DV_MPH (its largest valid damage-based delta-V in that very event, on any
    plane). A vehicle missing from ``gv`` or ``cdc`` leaves nulls. The tables are typed.
    """
    impacts = event.where(F.col("VEHNO").isNotNull() & F.col("OBJCONT").isNotNull() & vehicle_test())
    roles = _event_roles(impacts, "YEAR", "SRC_ROW", "CASEID", "EVENTNO")
    vehicles = first_vehicle_rows(gv, "MAKE", "MODEL", "MODELYR")
    damage = (
        cdc.where(valid_cdc_dv("DVTOTAL")).groupBy(*K, "EVENTNO").agg(kmh_to_mph(F.max("DVTOTAL")).alias("DV_MPH"))
    )
    facts = F.struct(*_FACTS)
    return (
        roles.join(vehicles, K, "left")
        .join(damage, [*K, "EVENTNO"], "left")
        .groupBy("YEAR", "SRC_ROW")
        .agg(
            F.first("CASEID").alias("CASEID"),
            F.first("EVENTNO").alias("EVENTNO"),
            *[F.max(F.when(F.col("ROLE") == role, facts)).alias(role) for role in _ROLES],
        )
        .select(
            "YEAR", "SRC_ROW", "CASEID", "EVENTNO",
            *[F.col(f"{role}.{fact}").alias(f"{role}_{fact}") for role in _ROLES for fact in _FACTS],
        )
    )


def damage_conflicts(event: DataFrame, cdc: DataFrame) -> DataFrame:
    """Vehicles whose event rows and damage rows of one event name different planes.

    One row per vehicle and event where both records name searchable planes but share none:
    EVENT_PLANES and DAMAGE_PLANES in order, and SWAPPED when another such vehicle of the same event
    could have been mixed up with it, each one's damage lying on planes the event gives the other.
    Repeated rows change nothing. The tables are typed.
    """
    event_key = ["YEAR", "CASEID", "EVENTNO"]
    planes = list(SEARCH_PLANES)

    def named(rows: DataFrame, name: str) -> DataFrame:
        # At most six planes per set.
        rows = rows.where(F.col("PLANE").isin(planes) & F.col("VEHNO").isNotNull())
        return rows.groupBy(*event_key, "VEHNO").agg(F.array_sort(F.collect_set("PLANE")).alias(name))

    by_event = named(_event_roles(event, *event_key), "EVENT_PLANES")
    by_damage = named(cdc.withColumnRenamed("CDCPLANE", "PLANE"), "DAMAGE_PLANES")
    conflicts = by_event.join(by_damage, [*event_key, "VEHNO"]).where(~F.arrays_overlap("EVENT_PLANES", "DAMAGE_PLANES"))
    # A vehicle never swaps with itself: its own two sets share no plane. The distinct pairs of
    # plane sets are few however many vehicles an event has.
    kinds = conflicts.groupBy(*event_key).agg(F.collect_set(F.struct("EVENT_PLANES", "DAMAGE_PLANES")).alias("KINDS"))

    def within(inner, outer):
        return F.size(F.array_except(inner, outer)) == 0

    swapped = F.exists(
        "KINDS",
        lambda other: within(F.col("DAMAGE_PLANES"), other["EVENT_PLANES"]) & within(other["DAMAGE_PLANES"], F.col("EVENT_PLANES")),
    )
    return conflicts.join(kinds, event_key).select(*event_key, "VEHNO", "EVENT_PLANES", "DAMAGE_PLANES", swapped.alias("SWAPPED")).select(
        "YEAR", "CASEID", "EVENTNO", "VEHNO", "EVENT_PLANES", "DAMAGE_PLANES", "SWAPPED"
    )
