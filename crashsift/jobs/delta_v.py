"""Delta-V jobs: recorder components, CDC values, recorder notes, per-vehicle tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashsift.constants import SEARCH_PLANES, VEHICLE_KEY
from crashsift.functions.numeric import edr_resultant as resultant_expr
from crashsift.functions.numeric import kmh_to_mph as mph_expr
from crashsift.functions.numeric import valid_cdc_dv
from crashsift.functions.text import clean_text
from crashsift.operators import delta_v as dv
from crashsift.operators.filters import filter_delta_v_range as range_filter
from crashsift.operators.filters import filter_has_delta_v as has_value_filter
from crashsift.plans import by_plane
from crashsift.plans.search import project_result
from crashsift.session import work_dir
from crashsift.sources.ingest import ingest_table
from crashsift.sources.tables import Release

K = list(VEHICLE_KEY)

# The plane the per-vehicle front-plane jobs scope to.
FRONT = "F"


def mask_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorder components with 888/997/missing as null, and rows whose two components are both invalid codes."""
    return dv.mask_sentinels(Release(spark, data_dir).typed("edrevent"))


def edr_resultant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Magnitude of each recorded event's delta-V (km/h) from its two components."""
    ev = Release(spark, data_dir).typed("edrevent")
    return ev.select("YEAR", "SRC_ROW", resultant_expr("MAXDVLONG", "MAXDVLAT").alias("RESULTANT_KMH"))


def kmh_to_mph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid damage-based delta-V values converted to mph, rounded to one decimal."""
    cdc = Release(spark, data_dir).raw("cdc")
    return cdc.where(valid_cdc_dv("DVTOTAL")).select(
        "YEAR", "SRC_ROW", "DVTOTAL", mph_expr("DVTOTAL").alias("DV_MPH")
    )


def cdc_plane_scope(spark: SparkSession, data_dir: str, plane: str = FRONT) -> DataFrame:
    """Each vehicle's CDC rows on the front plane, or all its rows when none is on it."""
    cdc = Release(spark, data_dir).raw("cdc").select(
        "YEAR", "SRC_ROW", "CASEID", "VEHNO", "EVENTNO", "DVTOTAL", clean_text("CDCPLANE").alias("CDCPLANE")
    )
    return dv.cdc_plane_scope(cdc, plane).select(
        "YEAR", "SRC_ROW", "CASEID", "VEHNO", "EVENTNO", "DVTOTAL", "ON_PLANE"
    )


def cdc_delta_v(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: the highest valid CDC delta-V in mph and its event, over all planes."""
    return dv.cdc_delta_v(Release(spark, data_dir).typed("cdc"))


def cdc_delta_v_front(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: the highest valid CDC delta-V in mph and its event, scoped to front damage."""
    return dv.cdc_delta_v(Release(spark, data_dir).typed("cdc"), FRONT)


def edr_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: the recorder collection status of its first collection row, and its row count."""
    return dv.edr_status(Release(spark, data_dir).typed("edrcollect"))


def edr_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: recorded events, usable events, largest resultant, relatedness."""
    return dv.edr_event_summary(Release(spark, data_dir).typed("edrevent")).select(
        *K, "EVENTS", "USABLE_EVENTS", "MAX_RESULTANT_KMH", "ANY_RELATED", "SINGLE_BOTH_SENTINEL"
    )


def edr_event_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recorded event flagged when it points to its vehicle's front-plane CDC event."""
    rel = Release(spark, data_dir)
    chosen = dv.cdc_delta_v(rel.typed("cdc"), FRONT)
    return dv.edr_event_match(rel.typed("edrevent"), chosen)


def _gv_keys(rel: Release) -> DataFrame:
    return rel.typed("gv").select(*K).distinct()


def edr_delta_v(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gv vehicle: the recorder delta-V in mph and its trust note, no plane."""
    rel = Release(spark, data_dir)
    return dv.edr_delta_v(_gv_keys(rel), rel.typed("edrcollect"), rel.typed("edrevent"))


def edr_delta_v_front(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gv vehicle: the recorder delta-V and note with events matched to the front CDC event."""
    rel = Release(spark, data_dir)
    chosen = dv.cdc_delta_v(rel.typed("cdc"), FRONT)
    return dv.edr_delta_v(_gv_keys(rel), rel.typed("edrcollect"), rel.typed("edrevent"), chosen)


def _attached(rel: Release) -> DataFrame:
    gv = rel.typed("gv").select("YEAR", "SRC_ROW", "CASEID", "VEHNO", "MAKE", "MODEL", "MODELYR", "VIN")
    return dv.attach_vehicle_delta_v(gv, rel.typed("cdc"), rel.typed("edrcollect"), rel.typed("edrevent"), FRONT)


_ATTACHED = ("YEAR", "SRC_ROW", "CASEID", "VEHNO", "CDC_DV_MPH", "EDR_DV_MPH", "EDR_NOTE")


def attach_delta_v(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gv row with its front-plane CDC delta-V, recorder delta-V and note."""
    return _attached(Release(spark, data_dir)).select(*_ATTACHED)


def filter_has_delta_v(spark: SparkSession, data_dir: str) -> DataFrame:
    """Front-plane vehicle rows that have a CDC or a recorder delta-V."""
    return has_value_filter(_attached(Release(spark, data_dir))).select(*_ATTACHED)


def filter_delta_v_range(
    spark: SparkSession, data_dir: str, minimum: float = 12.4, maximum: float = 18.6
) -> DataFrame:
    """Front-plane vehicle rows whose preferred delta-V (CDC, else EDR) lies within the bounds."""
    rows = has_value_filter(_attached(Release(spark, data_dir)))
    return range_filter(rows, minimum, maximum).select(*_ATTACHED)


def project_result_front(spark: SparkSession, data_dir: str) -> DataFrame:
    """Front-plane vehicle rows with a value, shaped as the eleven-column search result."""
    rows = has_value_filter(_attached(Release(spark, data_dir)))
    return project_result(rows, FRONT)


def delta_v_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gv vehicle of every release: CDC and recorder delta-V with no plane (not written)."""
    rel = Release(spark, data_dir)
    return dv.vehicle_delta_v(
        _gv_keys(rel), rel.typed("cdc"), rel.typed("edrcollect"), rel.typed("edrevent"), None, restrict=False
    )


def write_delta_v_table(df: DataFrame, path: str) -> None:
    """Write the per-vehicle delta-V table partitioned by YEAR (years in ``df`` are replaced)."""
    ingest_table(df, path)


def delta_v_all_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile CDC and recorder delta-V for every vehicle, write it by YEAR, return the written table."""
    path = work_dir(spark, "delta_v_all_vehicles")
    write_delta_v_table(delta_v_table(spark, data_dir), path)
    return spark.read.parquet(path).select(
        F.col("YEAR").cast("int").alias("YEAR"), "CASEID", "VEHNO", "CDC_DV_MPH", "CDC_EVENTNO", "EDR_DV_MPH", "EDR_NOTE"
    )


def delta_v_by_plane(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vehicle and each plane it was damaged on: plane-scoped delta-V, note and CONTACT."""
    rel = Release(spark, data_dir)
    return by_plane.delta_v_by_plane(
        rel.typed("gv"), rel.typed("crash_event"), rel.typed("cdc"), rel.typed("edrcollect"),
        rel.typed("edrevent"), SEARCH_PLANES,
    )
