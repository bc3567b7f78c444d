"""One nested record per case, for checking reported delta-V values against all that is known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashsift.functions.numeric import edr_resultant, kmh_to_mph, valid_cdc_dv
from crashsift.operators.delta_v import attach_vehicle_delta_v
from crashsift.operators.vehicles import first_vehicle_rows

CASE = ["YEAR", "CASEID"]

_VEHICLES = "array<struct<VEHNO:bigint,MAKE:bigint,MODEL:bigint,MODELYR:bigint,VIN:string,CDC_DV_MPH:double,EDR_DV_MPH:double,EDR_NOTE:string>>"
_EVENTS = "array<struct<EVENTNO:bigint,VEHNUM:bigint,GAD1:string,OBJCONT:bigint,OBJCLASS:bigint,GAD2:string>>"
_DAMAGE = "array<struct<VEHNO:bigint,EVENTNO:bigint,CDCPLANE:string,DV_MPH:double>>"
_RECORDED = "array<struct<VEHNO:bigint,EDRSUMMNO:bigint,EDREVENTNO:bigint,CDCEVENT:bigint,DV_MPH:double>>"


def _per_case(rows: DataFrame, name: str, order: str, *fields: Column | str) -> DataFrame:
    """Each case's rows as one list of ``fields``, ordered by ``order``."""
    entries = F.array_sort(F.collect_list(F.struct(F.col(order).alias("_AT"), F.struct(*fields).alias("ENTRY"))))
    return rows.groupBy(*CASE).agg(entries.alias(name)).withColumn(name, F.transform(name, lambda e: e["ENTRY"]))


def case_dossiers(
    crash: DataFrame, gv: DataFrame, event: DataFrame, cdc: DataFrame, edrcollect: DataFrame, edrevent: DataFrame
) -> DataFrame:
    """One row per case of ``crash``: its vehicles, events, damage and recorder readings.

    VEHICLES has one entry per vehicle number, with its first row's codes and its delta-V values over
    all planes; EVENTS, DAMAGE and RECORDED keep every row in file order, also those of vehicles
    missing from ``gv``. A list without entries is empty, never null. The tables are typed.

    A record holds one case, which has as many entries as its crash had vehicles and events: tens,
    not a share of the table. All lists are grouped on the case, so the joins move nothing again.
    """
    cases = crash.groupBy(*CASE).agg(
        F.min_by("CASENUMBER", "SRC_ROW").alias("CASENUMBER"), F.min_by("CRASHYEAR", "SRC_ROW").alias("CRASHYEAR")
    )
    vehicles = attach_vehicle_delta_v(
        first_vehicle_rows(gv, "MAKE", "MODEL", "MODELYR", "VIN"), cdc, edrcollect, edrevent
    )
    lists = (
        (_VEHICLES, _per_case(vehicles, "VEHICLES", "VEHNO", "VEHNO", "MAKE", "MODEL", "MODELYR", "VIN", "CDC_DV_MPH", "EDR_DV_MPH", "EDR_NOTE")),
        (_EVENTS, _per_case(event, "EVENTS", "SRC_ROW", "EVENTNO", F.col("VEHNO").alias("VEHNUM"), "GAD1", "OBJCONT", "OBJCLASS", "GAD2")),
        (_DAMAGE, _per_case(cdc, "DAMAGE", "SRC_ROW", "VEHNO", "EVENTNO", "CDCPLANE",
                            F.when(valid_cdc_dv("DVTOTAL"), kmh_to_mph("DVTOTAL")).alias("DV_MPH"))),
        (_RECORDED, _per_case(edrevent, "RECORDED", "SRC_ROW", "VEHNO", "EDRSUMMNO", "EDREVENTNO", "CDCEVENT",
                              kmh_to_mph(edr_resultant("MAXDVLONG", "MAXDVLAT")).alias("DV_MPH"))),
    )
    for kind, entries in lists:
        name = entries.columns[-1]
        cases = cases.join(entries, CASE, "left").withColumn(name, F.coalesce(F.col(name), F.array()).cast(kind))
    return cases
