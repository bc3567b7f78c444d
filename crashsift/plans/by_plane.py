"""All plane searches at once: delta-V per (vehicle, plane) and search-count catalogues.

Instead of running one search per plane, the event roles of every plane are
gathered in one pass over the events, CDC rows are aggregated once per
(vehicle, CDC plane), and recorded events once per (vehicle, CDCEVENT), so the
plane-scoped values of any (vehicle, plane) pair come from equi-joins on the
vehicle key. Per-year fail-open flags are one row per (year, plane) and are
broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashsift.constants import ANY_PLANE, SEARCH_PLANES, VEHICLE_KEY
from crashsift.functions.numeric import kmh_to_mph
from crashsift.operators.contacts import is_contact_row, vehicle_test
from crashsift.operators.delta_v import (
    best_cdc_row,
    edr_decision,
    edr_event_facts,
    edr_event_summary,
    edr_status,
)
from crashsift.operators.filters import filter_years

K = list(VEHICLE_KEY)


def plane_roles_all(event: DataFrame, planes: Sequence[str] = SEARCH_PLANES) -> DataFrame:
    """Every (event row, role) with its plane: YEAR, CASEID, VEHNO, PLANE, CONTACT.

    Primary role: VEHNO on GAD1; struck role: OBJCONT on GAD2. Rows without a
    vehicle number are dropped; only ``planes`` are kept (exact, clean codes).
    """
    roles = F.array(
        F.struct(F.col("VEHNO").alias("ROLE_VEHNO"), F.col("GAD1").alias("PLANE")),
        F.struct(F.col("OBJCONT").alias("ROLE_VEHNO"), F.col("GAD2").alias("PLANE")),
    )
    return (
        event.select("YEAR", "CASEID", vehicle_test().alias("CONTACT"), F.inline(roles))
        .where(F.col("ROLE_VEHNO").isNotNull() & F.col("PLANE").isin(list(planes)))
        .select("YEAR", "CASEID", F.col("ROLE_VEHNO").alias("VEHNO"), "PLANE", "CONTACT")
    )


def plane_key_table(event: DataFrame, planes: Sequence[str] = SEARCH_PLANES) -> DataFrame:
    """Distinct (vehicle key, PLANE) damaged on that plane, with CONTACT."""
    return plane_roles_all(event, planes).groupBy(*K, "PLANE").agg(F.bool_or("CONTACT").alias("CONTACT"))


def year_contacts(event: DataFrame, planes: Sequence[str] = SEARCH_PLANES) -> DataFrame:
    """Per YEAR with events: CONTACTS, telling for each plane whether any row was a contact on it.

    One row per release year. A primary-role contact row counts even without a vehicle number.
    """
    flags = [c for p in planes for c in (F.lit(p), F.bool_or(is_contact_row(p)))]
    return event.groupBy("YEAR").agg(F.create_map(*flags).alias("CONTACTS"))


@dataclass(frozen=True)
class VehicleAggregates:
    """Per-vehicle aggregates from which any plane's delta-V follows by joins on the key.

    ``per_plane``: best CDC row per (key, CDC plane); ``overall``: best CDC
    row per key over all planes; ``status``: first collection status per
    key; ``summary``: recorded-event summary per key; ``by_event``: largest
    resultant per (key, CDCEVENT).
    """

    per_plane: DataFrame
    overall: DataFrame
    status: DataFrame
    summary: DataFrame
    by_event: DataFrame


def vehicle_aggregates(
    cdc: DataFrame, edrcollect: DataFrame, edrevent: DataFrame, keys: DataFrame | None = None
) -> VehicleAggregates:
    """Aggregate each child table once per vehicle (and plane or event); ``keys`` restricts them first."""
    if keys is not None:
        keys = keys.select(*K)
        cdc = cdc.join(keys, K, "left_semi")
        edrcollect = edrcollect.join(keys, K, "left_semi")
        edrevent = edrevent.join(keys, K, "left_semi")
    per_plane = (
        cdc.where(F.col("CDCPLANE").isNotNull())
        .groupBy(*K, F.col("CDCPLANE").alias("PLANE"))
        .agg(best_cdc_row().alias("BEST_ON"))
        .withColumn("HAS_ON", F.lit(True))
    )
    overall = cdc.groupBy(*K).agg(best_cdc_row().alias("BEST_ALL"))
    by_event = (
        edr_event_facts(edrevent)
        .where(F.col("CDCEVENT").isNotNull())
        .groupBy(*K, F.col("CDCEVENT").alias("CDC_EVENTNO"))
        .agg(F.max("RESULTANT_KMH").alias("MATCHED_MAX_KMH"))
    )
    return VehicleAggregates(per_plane, overall, edr_status(edrcollect), edr_event_summary(edrevent), by_event)


def _cdc_columns(best: str) -> list[Column]:
    return [
        kmh_to_mph(-F.col(f"{best}.NEG_DV")).alias("CDC_DV_MPH"),
        F.col(f"{best}.EVENTNO").alias("CDC_EVENTNO"),
    ]


def pair_values(pairs: DataFrame, aggs: VehicleAggregates) -> DataFrame:
    """Plane-scoped CDC and EDR delta-V for each distinct (vehicle key, PLANE) of ``pairs``, whose columns stay."""
    scoped = (
        pairs.join(aggs.per_plane, [*K, "PLANE"], "left")
        .join(aggs.overall, K, "left")
        .select(
            *pairs.columns,
            F.when(F.col("HAS_ON").isNotNull(), F.col("BEST_ON")).otherwise(F.col("BEST_ALL")).alias("BEST"),
        )
        .select(*pairs.columns, *_cdc_columns("BEST"))
    )
    joined = (
        scoped.join(aggs.status, K, "left")
        .join(aggs.summary, K, "left")
        .join(aggs.by_event, [*K, "CDC_EVENTNO"], "left")
    )
    value, note = edr_decision(plane_given=True)
    return joined.select(*pairs.columns, "CDC_DV_MPH", "CDC_EVENTNO", value, note)


def any_plane_values(keys: DataFrame, aggs: VehicleAggregates) -> DataFrame:
    """CDC and EDR delta-V with no plane for each distinct vehicle key of ``keys``."""
    joined = (
        keys.select(*K)
        .join(aggs.overall, K, "left")
        .join(aggs.status, K, "left")
        .join(aggs.summary, K, "left")
    )
    value, note = edr_decision(plane_given=False)
    return joined.select(*K, *_cdc_columns("BEST_ALL"), value, note)


def pair_delta_v(
    pairs: DataFrame, cdc: DataFrame, edrcollect: DataFrame, edrevent: DataFrame
) -> DataFrame:
    """Plane-scoped CDC and EDR delta-V for each distinct (vehicle key, PLANE) of ``pairs``.

    Returns key, PLANE, CDC_DV_MPH, CDC_EVENTNO, EDR_DV_MPH, EDR_NOTE. The
    child tables are restricted to the pairs' vehicles first.
    """
    keys = pairs.select(*K).distinct()
    return pair_values(pairs, vehicle_aggregates(cdc, edrcollect, edrevent, keys))


def delta_v_by_plane(
    gv: DataFrame,
    event: DataFrame,
    cdc: DataFrame,
    edrcollect: DataFrame,
    edrevent: DataFrame,
    planes: Sequence[str] = SEARCH_PLANES,
) -> DataFrame:
    """For each gv vehicle and each plane it was damaged on: plane-scoped delta-V and CONTACT.

    No fail-open here: a year without events gives no rows.
    """
    gv_keys = gv.select(*K).distinct()
    damaged = plane_key_table(event, planes).join(gv_keys, K, "left_semi")
    # Nearly every vehicle is damaged on some plane: aggregate the child tables
    # whole instead of semi-joining them to the pairs first.
    values = pair_values(damaged, vehicle_aggregates(cdc, edrcollect, edrevent))
    return values.select(
        *K, "PLANE", "CDC_DV_MPH", "CDC_EVENTNO", "EDR_DV_MPH", "EDR_NOTE", "CONTACT"
    )


def search_pairs(gv_keys: DataFrame, event: DataFrame, planes: Sequence[str]) -> DataFrame:
    """(vehicle key, PLANE) pairs passing each plane's filter, fail-open per year.

    Returns key, PLANE, PASS_CONTACT: whether the pair also passes the contact
    filter (itself failing open for years without contacts on the plane).
    Only the damaged pairs are built, plus every vehicle and plane of the
    release years without any event row; the full key-by-plane grid is never
    materialised.
    """
    years = F.broadcast(year_contacts(event, planes))  # one row per release year with events
    hits = plane_key_table(event, planes).join(gv_keys, K, "left_semi")
    contact_ok = ~F.coalesce(F.element_at("CONTACTS", F.col("PLANE")), F.lit(False)) | F.coalesce(F.col("CONTACT"), F.lit(False))
    hit_pairs = hits.join(years, "YEAR", "left").select(*K, "PLANE", contact_ok.alias("PASS_CONTACT"))
    open_keys = gv_keys.join(years, "YEAR", "left").where(F.col("CONTACTS").isNull())
    open_pairs = open_keys.select(
        *K, F.explode(F.array(*[F.lit(p) for p in planes])).alias("PLANE"), F.lit(True).alias("PASS_CONTACT")
    )
    return hit_pairs.unionByName(open_pairs)


def with_searches(
    rows: DataFrame, event: DataFrame, cdc: DataFrame, edrcollect: DataFrame, edrevent: DataFrame, planes: Sequence[str]
) -> DataFrame:
    """``rows`` (carrying the vehicle key) with the searches, 'Any' and one per plane, that their vehicle passes.

    SEARCHES has PLANE, CONTACT (as PASS_CONTACT in ``search_pairs``), NEG_DV and MATCHED_MAX_KMH of
    each; EDROBTAINED and the event summary hold for all. ``search_values`` makes delta-V values of
    them. Every step meets on the vehicle key alone, so each table is moved once.
    """
    years = F.broadcast(year_contacts(event, planes))  # one row per release year with events
    hits = plane_roles_all(event, planes).groupBy(*K).agg(
        *[F.bool_or(F.when(F.col("PLANE") == p, F.col("CONTACT"))).alias(f"HIT_{p}") for p in planes]
    )
    on = {p: F.coalesce(F.col("CDCPLANE") == p, F.lit(False)) for p in planes}
    best = cdc.groupBy(*K).agg(
        best_cdc_row().alias("BEST_ALL"),
        *[F.bool_or(on[p]).alias(f"HAS_{p}") for p in planes],
        *[best_cdc_row(on[p]).alias(f"ON_{p}") for p in planes],
    )
    scoped = {p: F.when(F.col(f"HAS_{p}"), F.col(f"ON_{p}")).otherwise(F.col("BEST_ALL")) for p in planes}
    best = best.select(
        *K,
        F.col("BEST_ALL.NEG_DV").alias("NEG_DV"),
        *[scoped[p]["NEG_DV"].alias(f"NEG_DV_{p}") for p in planes],
        *[scoped[p]["EVENTNO"].alias(f"EVENTNO_{p}") for p in planes],
    )
    summary = edr_event_summary(edrevent, best, {f"MATCHED_{p}": f"EVENTNO_{p}" for p in planes})
    joined = rows.join(years, "YEAR", "left")
    for facts in (hits, best, edr_status(edrcollect), summary):
        joined = joined.join(facts, K, "left")

    def search(plane: str, contact: Column, neg_dv: Column, matched: Column) -> Column:
        return F.struct(F.lit(plane).alias("PLANE"), contact.alias("CONTACT"), neg_dv.alias("NEG_DV"), matched.alias("MATCHED_MAX_KMH"))

    found = [search(ANY_PLANE, F.lit(True), F.col("NEG_DV"), F.lit(None).cast("double"))]
    for p in planes:
        contact = ~F.coalesce(F.element_at("CONTACTS", F.lit(p)), F.lit(False)) | F.coalesce(F.col(f"HIT_{p}"), F.lit(False))
        passes = F.col("CONTACTS").isNull() | F.col(f"HIT_{p}").isNotNull()
        found.append(F.when(passes, search(p, contact, F.col(f"NEG_DV_{p}"), F.col(f"MATCHED_{p}"))))
    summed = ("EDROBTAINED", "EVENTS", "MAX_RESULTANT_KMH", "ANY_RELATED", "SINGLE_BOTH_SENTINEL")
    return joined.select(*rows.columns, *summed, F.array_compact(F.array(*found)).alias("SEARCHES"))


def search_values(rows: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each row of ``with_searches`` once per search: PLANE, CONTACT, CDC_DV_MPH, EDR_DV_MPH, EDR_NOTE."""
    each = rows.select("*", F.inline("SEARCHES")).drop("SEARCHES")
    (any_value, any_note), (value, note) = edr_decision(plane_given=False), edr_decision(plane_given=True)
    anywhere = F.col("PLANE") == ANY_PLANE
    return each.select(
        *columns, "PLANE", "CONTACT", kmh_to_mph(-F.col("NEG_DV")).alias("CDC_DV_MPH"),
        F.when(anywhere, any_value).otherwise(value).alias("EDR_DV_MPH"),
        F.when(anywhere, any_note).otherwise(note).alias("EDR_NOTE"),
    )


def search_counts(
    gv: DataFrame,
    event: DataFrame,
    cdc: DataFrame,
    edrcollect: DataFrame,
    edrevent: DataFrame,
    group_cols: Sequence[str],
    planes: Sequence[str] = SEARCH_PLANES,
    with_any: bool = True,
    with_contacts: bool = True,
) -> DataFrame:
    """Result-row counts of every search over the groups of ``group_cols`` (e.g. MAKE).

    One row per group and setting: PLANE ('Any' when ``with_any``, and each
    of ``planes``), CONTACTS_ONLY, RESULT_ROWS. Groups are the distinct
    non-null values of ``group_cols`` among ``gv`` rows; zero counts are kept.
    Counts are of gv rows of the known release years, which a search covers; repeated rows count
    each time.
    """
    group_cols = list(group_cols)
    present = F.lit(True)
    for c in group_cols:
        present &= F.col(c).isNotNull()
    rows = gv.where(present)
    per_key = filter_years(rows, None).groupBy(*K, *group_cols).agg(F.count(F.lit(1)).alias("ROWS"))
    gv_keys = per_key.select(*K).distinct()

    # Every vehicle is counted, so the child tables are aggregated whole, once,
    # and both the per-plane and the any-plane values come from the same aggregates.
    aggs = vehicle_aggregates(cdc, edrcollect, edrevent)
    pairs = search_pairs(gv_keys, event, planes)
    values = pair_values(pairs, aggs)
    has_value = F.col("CDC_DV_MPH").isNotNull() | F.col("EDR_DV_MPH").isNotNull()
    counted = values.where(has_value).join(per_key, K).groupBy(*group_cols, "PLANE").agg(
        F.sum("ROWS").alias("ALL_ROWS"),
        F.sum(F.when(F.col("PASS_CONTACT"), F.col("ROWS")).otherwise(F.lit(0))).alias("CONTACT_ROWS"),
    )
    settings = [F.struct(F.lit(False).alias("CONTACTS_ONLY"), F.col("ALL_ROWS").alias("N"))]
    if with_contacts:
        settings.append(F.struct(F.lit(True).alias("CONTACTS_ONLY"), F.col("CONTACT_ROWS").alias("N")))
    plane_counts = counted.select(*group_cols, "PLANE", F.inline(F.array(*settings)))

    if with_any:
        any_values = any_plane_values(gv_keys, aggs)
        any_hits = any_values.where(has_value).select(*K)
        any_counts = (
            per_key.join(any_hits, K, "left_semi")
            .groupBy(*group_cols)
            .agg(F.sum("ROWS").alias("N"))
            .select(*group_cols, F.lit(ANY_PLANE).alias("PLANE"), F.lit(False).alias("CONTACTS_ONLY"), "N")
        )
        plane_counts = plane_counts.unionByName(any_counts)

    setting_rows = [(p, False) for p in planes]
    if with_contacts:
        setting_rows += [(p, True) for p in planes]
    if with_any:
        setting_rows = [(ANY_PLANE, False)] + setting_rows
    settings_array = F.array(
        *[F.struct(F.lit(p).alias("PLANE"), F.lit(c).alias("CONTACTS_ONLY")) for p, c in setting_rows]
    )
    grid = rows.select(*group_cols).distinct().select(*group_cols, F.inline(settings_array))
    out = grid.join(plane_counts, [*group_cols, "PLANE", "CONTACTS_ONLY"], "left")
    return out.select(
        *group_cols, "PLANE", "CONTACTS_ONLY", F.coalesce(F.col("N"), F.lit(0)).cast("bigint").alias("RESULT_ROWS")
    )
