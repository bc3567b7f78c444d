"""Damage-based (CDC) and recorder (EDR) delta-V per vehicle.

Every per-vehicle value is an aggregation on the vehicle key
(YEAR, CASEID, VEHNO) followed by equi-joins on that key, so one hash
partitioning on the key serves all steps and no vehicle's rows are ever
scanned more than once. File order (``SRC_ROW``) breaks ties.

Rules, in order of use:

* CDC rows are first scoped to the searched plane; a vehicle without any row on
  it keeps all its rows. Validity (not null, not 999) is checked afterwards, so
  a vehicle whose only front row is 999 gets no CDC value.
* The CDC value is the largest valid DVTOTAL, converted and rounded once; its
  event number comes from the first such row in file order.
* The recorder status is the vehicle's first collection row, even when null.
* Recorded events are counted across summaries, unusable ones included. A
  single event is reported as is; several events are matched against the CDC
  event number only when a plane is searched.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashsift.constants import (
    EDR_NO_EVENT_MPH,
    EDR_NO_EVENT_RECORDED,
    EDR_OBTAINED,
    NOTE_CONFIRMED,
    NOTE_MATCHED,
    NOTE_MULTIPLE,
    NOTE_NO_EVENT,
    NOTE_NO_MATCH,
    NOTE_SINGLE_UNCERTAIN,
    VEHICLE_KEY,
)
from crashsift.functions.numeric import (
    edr_component,
    edr_resultant,
    is_edr_sentinel,
    is_related_event,
    kmh_to_mph,
    valid_cdc_dv,
)

K = list(VEHICLE_KEY)


def _on_plane(plane: str) -> Column:
    return F.coalesce(F.col("CDCPLANE") == plane.upper(), F.lit(False))


def cdc_plane_scope(cdc: DataFrame, plane: str) -> DataFrame:
    """Keep a vehicle's CDC rows on ``plane``, or all its rows when none is on it.

    Adds ON_PLANE. The comparison is exact on clean text: 'f' and null are off
    the plane. DVTOTAL is kept as stored.

    The per-vehicle flag is aggregated map-side and joined back, so even a
    vehicle key holding a large share of the rows is split across tasks.
    """
    on = _on_plane(plane)
    flagged = cdc.withColumn("ON_PLANE", on)
    any_on = flagged.groupBy(*K).agg(F.bool_or("ON_PLANE").alias("_ANY_ON"))
    return flagged.join(any_on, K).where(F.col("ON_PLANE") | ~F.col("_ANY_ON")).drop("_ANY_ON")


def best_cdc_row(cond: Column | None = None) -> Column:
    """Aggregate: the largest valid DVTOTAL with its first row in file order, as one struct.

    Ordering by (-DVTOTAL, SRC_ROW) makes the minimum the wanted row; fields
    NEG_DV, SRC_ROW and EVENTNO. ``cond`` limits the rows considered.
    """
    valid = valid_cdc_dv("DVTOTAL") if cond is None else cond & valid_cdc_dv("DVTOTAL")
    return F.min(
        F.when(
            valid,
            F.struct(
                (-F.col("DVTOTAL")).alias("NEG_DV"),
                F.col("SRC_ROW").alias("SRC_ROW"),
                F.col("EVENTNO").alias("EVENTNO"),
            ),
        )
    )


def cdc_delta_v(cdc: DataFrame, plane: str | None = None) -> DataFrame:
    """Per vehicle of ``cdc``: CDC_DV_MPH and CDC_EVENTNO, optionally plane-scoped.

    One grouped aggregation computes the plane-scoped and the unscoped best row
    together; the scoped one is used when the vehicle has any row on the plane.
    """
    if plane is None:
        agg = cdc.groupBy(*K).agg(best_cdc_row().alias("BEST"))
    else:
        on = _on_plane(plane)
        agg = cdc.groupBy(*K).agg(
            F.bool_or(on).alias("HAS_ON"),
            best_cdc_row(on).alias("BEST_ON"),
            best_cdc_row().alias("BEST_ALL"),
        ).select(
            *K,
            F.when(F.col("HAS_ON"), F.col("BEST_ON")).otherwise(F.col("BEST_ALL")).alias("BEST"),
        )
    return agg.select(
        *K,
        kmh_to_mph(-F.col("BEST.NEG_DV")).alias("CDC_DV_MPH"),
        F.col("BEST.EVENTNO").alias("CDC_EVENTNO"),
    )


def edr_status(edrcollect: DataFrame) -> DataFrame:
    """Per vehicle: EDROBTAINED of its first collection row (null kept) and COLLECT_ROWS."""
    return edrcollect.groupBy(*K).agg(
        F.min_by("EDROBTAINED", "SRC_ROW").alias("EDROBTAINED"),
        F.count(F.lit(1)).alias("COLLECT_ROWS"),
    )


def mask_sentinels(edrevent: DataFrame) -> DataFrame:
    """Recorder components with invalid codes as null, and BOTH_SENTINEL per row."""
    return edrevent.select(
        "YEAR",
        "SRC_ROW",
        edr_component("MAXDVLONG").alias("MAXDVLONG"),
        edr_component("MAXDVLAT").alias("MAXDVLAT"),
        (is_edr_sentinel("MAXDVLONG") & is_edr_sentinel("MAXDVLAT")).alias("BOTH_SENTINEL"),
    )


def edr_event_facts(edrevent: DataFrame) -> DataFrame:
    """Per recorded event: key, SRC_ROW, CDCEVENT, RESULTANT_KMH, BOTH_SENTINEL, RELATED."""
    return edrevent.select(
        *K,
        "SRC_ROW",
        "CDCEVENT",
        edr_resultant("MAXDVLONG", "MAXDVLAT").alias("RESULTANT_KMH"),
        (is_edr_sentinel("MAXDVLONG") & is_edr_sentinel("MAXDVLAT")).alias("BOTH_SENTINEL"),
        is_related_event("CDCEVENT").alias("RELATED"),
    )


def edr_event_match(edrevent: DataFrame, cdc_events: DataFrame) -> DataFrame:
    """Each recorded event with its vehicle's CDC_EVENTNO and MATCHED (exact equality)."""
    facts = edrevent.select(*K, "SRC_ROW", "CDCEVENT")
    chosen = cdc_events.select(*K, "CDC_EVENTNO")
    return facts.join(chosen, K, "left").select(
        "YEAR", "SRC_ROW", "CASEID", "VEHNO", "CDCEVENT", "CDC_EVENTNO",
        F.coalesce(F.col("CDCEVENT") == F.col("CDC_EVENTNO"), F.lit(False)).alias("MATCHED"),
    )


def edr_event_summary(
    edrevent: DataFrame, cdc_events: DataFrame | None = None, matched: Mapping[str, str] = {"MATCHED_MAX_KMH": "CDC_EVENTNO"}
) -> DataFrame:
    """Per vehicle: EVENTS, USABLE_EVENTS, MAX_RESULTANT_KMH, ANY_RELATED, SINGLE_BOTH_SENTINEL.

    With ``cdc_events`` (key, CDC_EVENTNO) also MATCHED_MAX_KMH, the largest
    resultant among events whose CDCEVENT equals the vehicle's CDC event.
    ``matched`` names these columns, for vehicles with several CDC events.
    """
    facts = edr_event_facts(edrevent)
    aggs = [
        F.count(F.lit(1)).alias("EVENTS"),
        F.count("RESULTANT_KMH").alias("USABLE_EVENTS"),
        F.max("RESULTANT_KMH").alias("MAX_RESULTANT_KMH"),
        F.bool_or("RELATED").alias("ANY_RELATED"),
        F.bool_or("BOTH_SENTINEL").alias("_ANY_BOTH"),
    ]
    if cdc_events is not None:
        facts = facts.join(cdc_events.select(*K, *matched.values()), K, "left")
        aggs += [F.max(F.when(F.col("CDCEVENT") == F.col(number), F.col("RESULTANT_KMH"))).alias(name) for name, number in matched.items()]
    out = facts.groupBy(*K).agg(*aggs)
    return out.withColumn(
        "SINGLE_BOTH_SENTINEL", (F.col("EVENTS") == 1) & F.col("_ANY_BOTH")
    ).drop("_ANY_BOTH")


def edr_decision(plane_given: bool) -> tuple[Column, Column]:
    """EDR_DV_MPH and EDR_NOTE from a vehicle's status and event summary columns.

    Expects EDROBTAINED, EVENTS, MAX_RESULTANT_KMH, ANY_RELATED,
    SINGLE_BOTH_SENTINEL and, when ``plane_given``, MATCHED_MAX_KMH.
    The first rule that holds decides.
    """
    status = F.col("EDROBTAINED")
    n = F.coalesce(F.col("EVENTS"), F.lit(0))
    no_value = F.lit(None).cast("double")
    no_note = F.lit(None).cast("string")
    unusable = status.isNull()
    recorded_none = status == EDR_NO_EVENT_RECORDED
    no_result = (status != EDR_OBTAINED) | (n == 0)
    single = n == 1
    single_void = single & F.coalesce(F.col("SINGLE_BOTH_SENTINEL"), F.lit(False))
    if plane_given:
        many_value = kmh_to_mph(F.col("MATCHED_MAX_KMH"))
        many_note = F.when(F.col("MATCHED_MAX_KMH").isNotNull(), F.lit(NOTE_MATCHED)).otherwise(
            F.lit(NOTE_NO_MATCH)
        )
    else:
        many_value = no_value
        many_note = F.lit(NOTE_MULTIPLE)
    value = (
        F.when(unusable, no_value)
        .when(recorded_none, F.lit(EDR_NO_EVENT_MPH))
        .when(no_result | single_void, no_value)
        .when(single, kmh_to_mph(F.col("MAX_RESULTANT_KMH")))
        .otherwise(many_value)
    )
    note = (
        F.when(unusable, no_note)
        .when(recorded_none, F.lit(NOTE_NO_EVENT))
        .when(no_result | single_void, no_note)
        .when(single & F.coalesce(F.col("ANY_RELATED"), F.lit(False)), F.lit(NOTE_CONFIRMED))
        .when(single, F.lit(NOTE_SINGLE_UNCERTAIN))
        .otherwise(many_note)
    )
    return value.alias("EDR_DV_MPH"), note.alias("EDR_NOTE")


def edr_delta_v(
    keys: DataFrame,
    edrcollect: DataFrame,
    edrevent: DataFrame,
    cdc_events: DataFrame | None = None,
) -> DataFrame:
    """Recorder delta-V and note for each distinct vehicle key of ``keys``.

    Without ``cdc_events`` several recorded events give the "multiple events"
    note; with it (key, CDC_EVENTNO of the searched plane) they are matched to
    the damage event.
    """
    keys = keys.select(*K)
    status = edr_status(edrcollect)
    summary = edr_event_summary(edrevent, cdc_events)
    joined = keys.join(status, K, "left").join(summary, K, "left")
    value, note = edr_decision(cdc_events is not None)
    return joined.select(*K, value, note)


def _vehicle_facts(cdc: DataFrame, edrcollect: DataFrame, edrevent: DataFrame, plane: str | None) -> DataFrame:
    """The rows of the three tables under each other; EVENT is the crash event that a row belongs to."""
    on = F.lit(False) if plane is None else _on_plane(plane)
    neg_dv = F.when(valid_cdc_dv("DVTOTAL"), -F.col("DVTOTAL"))
    damage = cdc.select(*K, F.col("EVENTNO").alias("EVENT"), on.alias("ON_PLANE"), neg_dv.alias("NEG_DV"), F.col("SRC_ROW").alias("CDC_ROW"))
    collected = edrcollect.select(*K, "EDROBTAINED", F.col("SRC_ROW").alias("COLLECT_ROW"))
    recorded = edr_event_facts(edrevent).withColumnRenamed("CDCEVENT", "EVENT").withColumnRenamed("SRC_ROW", "EDR_ROW")
    recorded = recorded.withColumn("RECORDED", F.lit(1))
    return damage.unionByName(collected, allowMissingColumns=True).unionByName(recorded, allowMissingColumns=True)


def _summed_facts(facts: DataFrame) -> DataFrame:
    """Per vehicle of ``_vehicle_facts``: its CDC value and event, recorder status and event summary.

    Rows are first put together per event, so that each damage row knows the recorder value of its
    event when the best one is chosen. Both steps meet on the vehicle key.
    """
    damage = F.when(F.col("NEG_DV").isNotNull(), F.struct("NEG_DV", "CDC_ROW"))
    per_event = facts.groupBy(*K, "EVENT").agg(
        F.bool_or("ON_PLANE").alias("HAS_ON"),
        F.min(F.when(F.col("ON_PLANE"), damage)).alias("BEST_ON"),
        F.min(damage).alias("BEST_ALL"),
        F.min_by("EDROBTAINED", "COLLECT_ROW").alias("EDROBTAINED"),
        F.count("RECORDED").alias("EVENTS"),
        F.max("RESULTANT_KMH").alias("MAX_KMH"),
        F.bool_or("RELATED").alias("RELATED"),
        F.bool_or("BOTH_SENTINEL").alias("BOTH_SENTINEL"),
    )
    matched = F.when(F.col("EVENT").isNotNull(), F.col("MAX_KMH")).alias("MATCHED")

    def best(name: str) -> Column:
        row = F.struct(F.col(f"{name}.NEG_DV"), F.col(f"{name}.CDC_ROW"), F.col("EVENT"), matched)
        return F.min(F.when(F.col(name).isNotNull(), row))

    summed = per_event.groupBy(*K).agg(
        F.when(F.bool_or("HAS_ON"), best("BEST_ON")).otherwise(best("BEST_ALL")).alias("BEST"),
        # Collection rows have no event, so one row at most holds a status.
        F.max("EDROBTAINED").alias("EDROBTAINED"),
        F.sum("EVENTS").alias("EVENTS"),
        F.max("MAX_KMH").alias("MAX_RESULTANT_KMH"),
        F.bool_or("RELATED").alias("ANY_RELATED"),
        F.bool_or("BOTH_SENTINEL").alias("_ANY_BOTH"),
    )
    return summed.select(
        *K,
        kmh_to_mph(-F.col("BEST.NEG_DV")).alias("CDC_DV_MPH"),
        F.col("BEST.EVENT").alias("CDC_EVENTNO"),
        F.col("BEST.MATCHED").alias("MATCHED_MAX_KMH"),
        "EDROBTAINED", "EVENTS", "MAX_RESULTANT_KMH", "ANY_RELATED",
        ((F.col("EVENTS") == 1) & F.col("_ANY_BOTH")).alias("SINGLE_BOTH_SENTINEL"),
    )


def attach_vehicle_delta_v(
    rows: DataFrame,
    cdc: DataFrame,
    edrcollect: DataFrame,
    edrevent: DataFrame,
    plane: str | None = None,
    restrict_to: DataFrame | None = None,
) -> DataFrame:
    """``rows`` (carrying the vehicle key) with CDC_DV_MPH, CDC_EVENTNO, EDR_DV_MPH and EDR_NOTE.

    The child tables are aggregated together per vehicle and left-joined on
    the key, so repeated rows get equal values and vehicles without child rows
    get nulls. Taking them together needs one sort where each table and join
    would need its own, all held in memory at once. ``restrict_to`` (vehicle
    keys) selects the child rows first, so that only those vehicles are
    aggregated; it must cover every key of ``rows``.
    """
    # Moved before they are summed up: the few rows that a vehicle has in one file seldom add up to fewer.
    facts = _vehicle_facts(cdc, edrcollect, edrevent, plane).repartition(*K)
    if restrict_to is not None:
        # Not a semi-join: Spark would push that below the union, into one join for each table.
        # Only the keys are held in memory; a sort-merge join would hold all child rows.
        facts = facts.join(restrict_to.select(*K).distinct().hint("shuffle_hash"), K)
    joined = rows.join(_summed_facts(facts), K, "left")
    value, note = edr_decision(plane is not None)
    return joined.select(*rows.columns, "CDC_DV_MPH", "CDC_EVENTNO", value, note)


def vehicle_delta_v(
    keys: DataFrame,
    cdc: DataFrame,
    edrcollect: DataFrame,
    edrevent: DataFrame,
    plane: str | None = None,
    restrict: bool = True,
) -> DataFrame:
    """CDC and EDR delta-V for each distinct vehicle key of ``keys``.

    Returns key, CDC_DV_MPH, CDC_EVENTNO, EDR_DV_MPH, EDR_NOTE. With
    ``restrict`` the child tables are first semi-joined to ``keys``.
    """
    keys = keys.select(*K)
    return attach_vehicle_delta_v(keys, cdc, edrcollect, edrevent, plane, keys if restrict else None)
