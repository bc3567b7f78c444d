"""The vehicle search: one lazy plan from release tables to the result table.

Which crashed vehicles of this make, model and model-year range were damaged on
this side, optionally by another vehicle, and what was their delta-V according
to the damage classification and to the event data recorder?

Plan: filter vehicles at the scan (year partitions, make, model, model year) ->
match the damage plane and contacts (fail open per year) -> aggregate delta-V
for the surviving vehicle keys only -> drop vehicles without any value ->
delta-V bounds -> project the eleven result columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashsift.constants import ANY_PLANE, CASE_VIEWER_PREFIX, RESULT_COLUMNS, VEHICLE_KEY
from crashsift.functions.numeric import case_url
from crashsift.operators.contacts import match_plane
from crashsift.operators.delta_v import attach_vehicle_delta_v
from crashsift.operators.filters import (
    filter_delta_v_range,
    filter_has_delta_v,
    filter_make_model,
    filter_model_year,
    filter_years,
    year_set,
)
from crashsift.sources.tables import Release, typed_table

K = list(VEHICLE_KEY)

VEHICLE_COLUMNS = ("YEAR", "SRC_ROW", "CASEID", "VEHNO", "MAKE", "MODEL", "MODELYR", "VIN")


@dataclass(frozen=True)
class SearchParams:
    """Arguments of one search.

    ``make`` is required (one code or several); ``model`` optional. Model-year
    and delta-V bounds are inclusive and optional; zero is a real bound.
    ``plane`` is matched upper-cased but shown as typed; without it the
    contact flag is ignored. ``years`` is a set; ``None`` means all releases.
    With ``vpic``, make and model are codes of the VPIC coding system, which newer releases have
    beside the older codes.
    """

    make: int | tuple[int, ...] | None
    model: int | tuple[int, ...] | None = None
    modelyr_min: int | None = None
    modelyr_max: int | None = None
    plane: str | None = None
    dv_min: float | None = None
    dv_max: float | None = None
    contacts_only: bool = False
    years: tuple[int, ...] | None = None
    vpic: bool = False
    viewer_prefix: str = field(default=CASE_VIEWER_PREFIX)

    def validate(self) -> "SearchParams":
        """Reject a missing make or a minimum above its maximum, before any data is read."""
        if self.make is None or (not isinstance(self.make, int) and len(self.make) == 0):
            raise ValueError("a make is required")
        for lo, hi, what in (
            (self.modelyr_min, self.modelyr_max, "model year"),
            (self.dv_min, self.dv_max, "delta-V"),
        ):
            if lo is not None and hi is not None and lo > hi:
                raise ValueError(f"minimum {what} {lo} is above the maximum {hi}")
        return self

    @property
    def year_list(self) -> tuple[int, ...]:
        return year_set(self.years)


def search_vehicles(
    release: Release, params: SearchParams, vehicle_codes: DataFrame | None = None
) -> DataFrame:
    """Matching vehicle rows with their delta-V values, before projection.

    Returns YEAR, SRC_ROW, the vehicle columns, CDC_DV_MPH, EDR_DV_MPH and
    EDR_NOTE; one row per matching gv row, repeats kept. ``vehicle_codes``
    optionally restricts (MAKE, MODEL) pairs, e.g. resolved from labels.
    """
    params.validate()
    years = params.year_list
    gv = filter_years(release.raw("gv"), years)
    coding = ("VPICMAKE", "VPICMODEL") if params.vpic else ("MAKE", "MODEL")
    gv = filter_make_model(gv, params.make, params.model, coding)
    gv = filter_model_year(gv, params.modelyr_min, params.modelyr_max)
    vehicles = typed_table(gv.select(*VEHICLE_COLUMNS))
    if vehicle_codes is not None:
        # The resolved pairs come from the fixed label catalogue.
        vehicles = vehicles.join(vehicle_codes.select("MAKE", "MODEL"), ["MAKE", "MODEL"], "left_semi")
    # Vehicle keys of the make/model/year filter: a pruned gv scan that
    # restricts the child tables before they are aggregated.
    candidates = vehicles.select(*K).distinct()
    plane = params.plane
    if plane is not None:
        event = release.typed("crash_event", years)
        vehicles = match_plane(vehicles, event, plane, params.contacts_only)
    rows = attach_vehicle_delta_v(
        vehicles,
        release.typed("cdc", years),
        release.typed("edrcollect", years),
        release.typed("edrevent", years),
        plane,
        restrict_to=candidates,
    )
    rows = filter_has_delta_v(rows)
    rows = filter_delta_v_range(rows, params.dv_min, params.dv_max)
    return rows.select(*VEHICLE_COLUMNS, "CDC_DV_MPH", "EDR_DV_MPH", "EDR_NOTE")


def project_result(
    rows: DataFrame, plane: str | None, viewer_prefix: str = CASE_VIEWER_PREFIX, keep: tuple[str, ...] = ()
) -> DataFrame:
    """The eleven-column search result: typed codes, plane as typed (or 'Any'), case link.

    ``keep`` names extra columns of ``rows`` to carry after the eleven.
    """
    return rows.select(
        F.col("CASEID").cast("bigint").alias("CASEID"),
        F.col("VEHNO").cast("bigint").alias("VEHNO"),
        F.col("MAKE").cast("bigint").alias("MAKE"),
        F.col("MODEL").cast("bigint").alias("MODEL"),
        F.col("MODELYR").cast("bigint").alias("MODELYR"),
        F.col("VIN").cast("string").alias("VIN"),
        F.lit(plane if plane else ANY_PLANE).alias("DAMAGE_PLANE"),
        F.col("CDC_DV_MPH").cast("double").alias("CDC_DV_MPH"),
        F.col("EDR_DV_MPH").cast("double").alias("EDR_DV_MPH"),
        F.col("EDR_NOTE").cast("string").alias("EDR_NOTE"),
        case_url("CASEID", viewer_prefix).alias("CRASHVIEWER_URL"),
        *keep,
    )


def vehicle_search(
    release: Release, params: SearchParams, vehicle_codes: DataFrame | None = None
) -> DataFrame:
    """The search result: one row per matching vehicle row, columns as ``RESULT_COLUMNS``."""
    rows = search_vehicles(release, params, vehicle_codes)
    out = project_result(rows, params.plane, params.viewer_prefix)
    assert tuple(out.columns) == RESULT_COLUMNS
    return out


def form_search(
    release: Release,
    make_label: str | None,
    model_label: str | None = None,
    plane_label: str | None = None,
    **bounds,
) -> DataFrame:
    """The search run from labels chosen in a form.

    The make label resolves to every make code carrying it and the model label
    to every model code carrying it within those makes (repeated labels stand
    for several codes); the plane label resolves to its code. The resolved
    codes are a handful of catalogue entries and become search arguments.
    """
    from crashsift.constants import PLANE_LABELS
    from crashsift.operators.labels import resolve_search_codes

    if make_label is None:
        raise ValueError("a make is required")
    plane = None
    if plane_label is not None:
        by_label = {label: code for code, label in PLANE_LABELS}
        if plane_label not in by_label:
            raise ValueError(f"unknown damage plane {plane_label!r}")
        plane = by_label[plane_label]
    pairs = resolve_search_codes(
        release.catalog("make_labels"), release.catalog("model_labels"), make_label, model_label
    )
    makes = tuple(sorted({r["MAKE"] for r in pairs.select("MAKE").distinct().collect()}))
    if not makes:
        wanted = repr(make_label) if model_label is None else f"{make_label!r} with a model {model_label!r}"
        raise ValueError(f"no make is labelled {wanted}")
    params = SearchParams(make=makes, plane=plane, **bounds).validate()
    codes = pairs if model_label is not None else None
    return vehicle_search(release, params, vehicle_codes=codes)
