"""Damage planes, event roles and vehicle contacts from the event table.

An event row names two vehicles: the primary one (``VEHNO``, damaged on
``GAD1``) and the struck object (``OBJCONT``, damaged on ``GAD2``). A vehicle
was damaged on a plane when it holds either role on a row with that plane.

Both event filters of the search *fail open per release year*: a year without
any event row skips the plane filter, and a year without any vehicle contact on
the plane skips the contact filter. The per-year flags are aggregated from the
whole year's events (one row per year) and broadcast; the per-vehicle keys are
aggregated on the vehicle key, so both the keys and the vehicles they are
joined with are hash-partitioned on that key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashsift.constants import (
    OBJCLASS_FIRST_YEAR,
    OBJCLASS_VEHICLE,
    RELEASE_YEARS,
    SEARCH_PLANES,
    VEHICLE_OBJCONT_RANGE,
    VEHICLE_KEY,
)

K = list(VEHICLE_KEY)


def search_plane(plane: str) -> str:
    """The plane argument as matched: upper-cased (event codes are not)."""
    return plane.upper()


def vehicle_test() -> Column:
    """True when an event row's struck object is a vehicle, under its year's coding.

    OBJCONT 1-30 through 2023; OBJCLASS = 1 from 2024. Null counts as false.
    """
    lo, hi = VEHICLE_OBJCONT_RANGE
    test = (
        F.when(F.col("YEAR") >= OBJCLASS_FIRST_YEAR, F.col("OBJCLASS") == OBJCLASS_VEHICLE)
        .otherwise(F.col("OBJCONT").between(lo, hi))
    )
    return F.coalesce(test, F.lit(False))


def _primary_on(plane: str) -> Column:
    return F.coalesce(F.col("GAD1") == plane, F.lit(False))


def _struck_on(plane: str) -> Column:
    return F.coalesce((F.col("GAD2") == plane) & F.col("OBJCONT").isNotNull(), F.lit(False))


def is_contact_row(plane: str) -> Column:
    """An event row that damaged a vehicle on ``plane`` in a vehicle-to-vehicle contact."""
    return (_primary_on(plane) | _struck_on(plane)) & vehicle_test()


def plane_roles(event: DataFrame, plane: str) -> DataFrame:
    """One row per (event row, role) damaged on ``plane``: YEAR, CASEID, VEHNO, CONTACT.

    ``event`` is the typed event table. The primary role keys on VEHNO, the
    struck role on OBJCONT; OBJCONT is not limited to 1-30 here. One pass over
    the events feeds both roles.
    """
    p = search_plane(plane)
    rows = event.where(_primary_on(p) | _struck_on(p))
    roles = F.array(
        F.struct(F.col("VEHNO").alias("ROLE_VEHNO"), _primary_on(p).alias("ON_PLANE")),
        F.struct(F.col("OBJCONT").alias("ROLE_VEHNO"), _struck_on(p).alias("ON_PLANE")),
    )
    return (
        rows.select("YEAR", "CASEID", vehicle_test().alias("CONTACT"), F.inline(roles))
        .where(F.col("ON_PLANE") & F.col("ROLE_VEHNO").isNotNull())
        .select("YEAR", "CASEID", F.col("ROLE_VEHNO").alias("VEHNO"), "CONTACT")
    )


def plane_keys(event: DataFrame, plane: str) -> DataFrame:
    """Distinct vehicle keys damaged on ``plane``, with CONTACT when any such row was a contact."""
    return plane_roles(event, plane).groupBy(*K).agg(F.bool_or("CONTACT").alias("CONTACT"))


def damaged_vehicles(event: DataFrame, plane: str) -> DataFrame:
    """Distinct vehicle keys damaged on ``plane`` in either role."""
    return plane_roles(event, plane).select(*K).distinct()


def contact_keys(event: DataFrame, plane: str) -> DataFrame:
    """Distinct vehicle keys whose damage on ``plane`` came from another vehicle."""
    return plane_keys(event, plane).where("CONTACT").select(*K)


def event_year_flags(event: DataFrame, plane: str) -> DataFrame:
    """Per release year with events: HAS_EVENTS and HAS_CONTACTS for ``plane``.

    One row per year present in ``event`` (a handful of rows, aggregated
    map-side). A primary-role row counts even when its VEHNO is null.
    """
    p = search_plane(plane)
    return event.groupBy("YEAR").agg(
        F.lit(True).alias("HAS_EVENTS"),
        F.bool_or(is_contact_row(p)).alias("HAS_CONTACTS"),
    )


def event_coverage(event: DataFrame, years=RELEASE_YEARS, planes=SEARCH_PLANES) -> DataFrame:
    """Per release year and plane: HAS_EVENTS and HAS_CONTACTS, years without events included.

    These are the flags behind the search's fail-open rules. One aggregation
    over the events computes all planes at once.
    """
    spark = event.sparkSession
    per_year = event.groupBy("YEAR").agg(
        *[F.bool_or(is_contact_row(p)).alias(f"C_{p}") for p in planes]
    )
    grid = spark.createDataFrame([(int(y),) for y in years], "YEAR int")
    joined = grid.join(F.broadcast(per_year), "YEAR", "left")
    stacked = F.inline(
        F.array(*[F.struct(F.lit(p).alias("PLANE"), F.col(f"C_{p}").alias("C")) for p in planes])
    )
    return joined.select(
        "YEAR",
        stacked,
    ).select(
        F.col("YEAR").cast("int").alias("YEAR"),
        "PLANE",
        F.col("C").isNotNull().alias("HAS_EVENTS"),
        F.coalesce(F.col("C"), F.lit(False)).alias("HAS_CONTACTS"),
    )


def match_plane(
    vehicles: DataFrame,
    event: DataFrame,
    plane: str,
    contacts_only: bool = False,
) -> DataFrame:
    """Keep vehicle rows damaged on ``plane`` (and, if asked, by another vehicle).

    Both filters fail open per year. Repeated vehicle rows stay repeated: the
    key table is distinct, so the left join never multiplies rows.
    """
    p = search_plane(plane)
    flags = F.broadcast(event_year_flags(event, p))  # one row per release year
    keys = plane_keys(event, p).withColumn("KEY_HIT", F.lit(True))
    joined = vehicles.join(flags, "YEAR", "left").join(keys, K, "left")
    keep = F.col("HAS_EVENTS").isNull() | F.col("KEY_HIT").isNotNull()
    if contacts_only:
        skip_contacts = ~F.coalesce(F.col("HAS_CONTACTS"), F.lit(False))
        keep &= skip_contacts | F.coalesce(F.col("CONTACT"), F.lit(False))
    return joined.where(keep).select(*vehicles.columns)


def damage_plane_match(vehicles: DataFrame, event: DataFrame, plane: str) -> DataFrame:
    """Keep vehicle rows damaged on ``plane``; years without events pass whole."""
    return match_plane(vehicles, event, plane, contacts_only=False)


def vehicle_contact_match(vehicles: DataFrame, event: DataFrame, plane: str) -> DataFrame:
    """Keep plane-matched vehicle rows whose damage came from another vehicle.

    Years without any contact on the plane skip the contact test.
    """
    return match_plane(vehicles, event, plane, contacts_only=True)
