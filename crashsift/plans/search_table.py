"""One published table from which every search is a plain filter, and what is derived from it.

The table holds each vehicle row once per damage plane (and once for 'Any') whose search returns it,
with that search's delta-V values. It is partitioned by release year; each file is sorted by plane,
make and model, so a search reads few row groups. Rebuilding a year leaves the others alone.
"""

from __future__ import annotations

import os
from typing import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from crashsift.constants import ANY_PLANE, CASE_VIEWER_PREFIX, RESULT_COLUMNS, SEARCH_PLANES
from crashsift.operators.filters import (
    filter_delta_v_range,
    filter_has_delta_v,
    filter_make_model,
    filter_model_year,
    filter_years,
    preferred_delta_v,
    year_set,
)
from crashsift.plans.by_plane import search_values, with_searches
from crashsift.plans.search import VEHICLE_COLUMNS, SearchParams, project_result
from crashsift.sources.ingest import write_years
from crashsift.sources.tables import Release, path_exists

TABLE_COLUMNS = ("YEAR", "SRC_ROW", *RESULT_COLUMNS, "DV_MPH", "CONTACT")


def search_table(release: Release, years: Iterable[int] | None = None, planes: Sequence[str] = SEARCH_PLANES) -> DataFrame:
    """Every row that a search of its make returns, once per plane and for 'Any'.

    CONTACT says whether the row also passes the plane's contact filter; always true for 'Any', where
    searches ignore it. Vehicles without a make are in no search. Rows of a year are together.
    """
    chosen = year_set(years)
    vehicles = filter_years(release.typed("gv"), chosen).where(F.col("MAKE").isNotNull()).select(*VEHICLE_COLUMNS)
    event, cdc, edrcollect, edrevent = (release.typed(t, chosen) for t in ("crash_event", "cdc", "edrcollect", "edrevent"))
    searches = with_searches(vehicles, event, cdc, edrcollect, edrevent, planes)
    # A year's rows are brought together while each vehicle is still one row.
    found = filter_has_delta_v(search_values(searches.hint("rebalance", F.col("YEAR")), *VEHICLE_COLUMNS))
    rows = project_result(found, None, CASE_VIEWER_PREFIX, keep=("YEAR", "SRC_ROW", "PLANE", "CONTACT"))
    return rows.withColumns({"DAMAGE_PLANE": F.col("PLANE"), "DV_MPH": preferred_delta_v()}).select(*TABLE_COLUMNS)


def publish_search_table(release: Release, path: str, years: Iterable[int] | None = None) -> DataFrame:
    """Write the search table of ``years`` (all releases without) to ``path`` and return the whole table.

    The given years are replaced, also by nothing if they have no rows any more; others stay.
    """
    chosen = year_set(years)
    seen = Observation()
    rows = search_table(release, chosen)
    write_years(rows.observe(seen, *[F.max(F.col("YEAR") == year).alias(str(year)) for year in chosen]), path, "search")
    for year in chosen:
        folder = os.path.join(path, f"YEAR={year}")
        if not seen.get.get(str(year)) and path_exists(release.spark, folder):
            release.spark.createDataFrame([], rows.drop("YEAR").schema).write.mode("overwrite").parquet(folder)
    return release.spark.read.schema(rows.schema).parquet(path).select(*TABLE_COLUMNS)


def search_published(table: DataFrame, params: SearchParams) -> DataFrame:
    """The result of a search, by filtering the published table only."""
    params.validate()
    if params.vpic:
        raise ValueError("the published table holds searches by legacy make and model codes")
    rows = filter_make_model(filter_years(table, params.year_list), params.make, params.model)
    rows = filter_model_year(rows, params.modelyr_min, params.modelyr_max)
    rows = rows.where(F.col("DAMAGE_PLANE") == (params.plane.upper() if params.plane else ANY_PLANE))
    if params.contacts_only:
        rows = rows.where("CONTACT")
    return project_result(filter_delta_v_range(rows, params.dv_min, params.dv_max), params.plane, params.viewer_prefix)


def range_count_index(table: DataFrame) -> DataFrame:
    """How many results each make's search has up to any model year and delta-V.

    ``table`` is the search table. Per MAKE, PLANE and CONTACTS_ONLY: one row for each of the search's
    model years (and null: no bound) and each of its delta-V values, with the number of rows up to
    both. A range's count is then at most four rows added and subtracted. Rows without a model year
    count only where there is no bound.

    The index grows with the different model years and delta-V values, not with the vehicles: rows are
    counted per value first, and only these counts are spread and summed up.
    """
    search = ["MAKE", "PLANE", "CONTACTS_ONLY"]
    settings = F.filter(F.array(F.lit(False), F.lit(True)), lambda only: ~only | (F.col("CONTACT") & (F.col("DAMAGE_PLANE") != ANY_PLANE)))
    counted = (
        table.groupBy("MAKE", F.col("DAMAGE_PLANE"), "CONTACT", "MODELYR", "DV_MPH").agg(F.count(F.lit(1)).alias("N"))
        .select("MAKE", F.col("DAMAGE_PLANE").alias("PLANE"), F.explode(settings).alias("CONTACTS_ONLY"), "MODELYR", "DV_MPH", "N")
        .groupBy(*search, "MODELYR", "DV_MPH").agg(F.sum("N").alias("N"))
    )
    # A model's years and values, each a short list; an open end stands for 'no bound'.
    years = F.array_sort(F.collect_set("MODELYR"))
    grid = counted.groupBy(*search).agg(years.alias("YEARS"), F.collect_set("DV_MPH").alias("VALUES"))
    grid = grid.select(*search, "VALUES", F.explode(F.concat("YEARS", F.array(F.lit(None).cast("bigint")))).alias("MODELYR"))
    grid = grid.select(*search, "MODELYR", F.explode("VALUES").alias("DV_MPH"))
    cells = counted.unionByName(grid.withColumn("N", F.lit(0).cast("bigint"))).groupBy(*search, "MODELYR", "DV_MPH").agg(F.sum("N").alias("N"))
    up_to_value = F.sum("N").over(Window.partitionBy(*search, "MODELYR").orderBy("DV_MPH"))
    up_to_both = F.sum("N").over(Window.partitionBy(*search, "DV_MPH").orderBy(F.col("MODELYR").asc_nulls_last()))
    return cells.withColumn("N", up_to_value).withColumn("N", up_to_both).select(
        *search, F.col("MODELYR").alias("MODELYR_UPTO"), F.col("DV_MPH").alias("DV_UPTO"), F.col("N").alias("RESULT_ROWS")
    )


def result_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What changed between two results of one search: rows 'added', 'removed' or 'changed'.

    Both hold YEAR and SRC_ROW, which identify a row even when a vehicle is listed repeatedly, the
    vehicle key and the delta-V columns. Rows that are equal in both give no row. OLD_ and NEW_
    columns are null where the row is absent.
    """
    row = ["YEAR", "SRC_ROW"]
    values = ("CDC_DV_MPH", "EDR_DV_MPH", "EDR_NOTE")

    def side(result: DataFrame, name: str) -> DataFrame:
        return result.select(*row, F.struct("CASEID", "VEHNO", *values).alias(name))

    both = side(old, "OLD").join(side(new, "NEW"), row, "full").where(~F.col("OLD").eqNullSafe(F.col("NEW")))
    change = F.when(F.col("OLD").isNull(), "added").when(F.col("NEW").isNull(), "removed").otherwise("changed")
    key = [F.coalesce(f"NEW.{c}", f"OLD.{c}").alias(c) for c in ("CASEID", "VEHNO")]
    pairs = [F.col(f"{side}.{v}").alias(f"{side}_{v}") for v in values for side in ("OLD", "NEW")]
    return both.select(*row, *key, change.alias("CHANGE"), *pairs)
