"""Plan shapes and hot keys: pruning, no all-pairs joins, and whole results for heavily repeated keys."""

import os
import re

import pytest
from pyspark.sql import functions as F

from crashsift.jobs import delta_v, search
from crashsift.operators.ordering import display_order, with_position
from crashsift.plans.search import SearchParams, vehicle_search
from crashsift.plans.search_table import search_table
from crashsift.sources.ingest import ingest_release
from crashsift.sources.tables import Release
from tests.builders import write_release
from tests.helpers import data_dir

ALL_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_all_plane_jobs_have_no_all_pairs_join(spark):
    folder = data_dir("sf0.001")
    for df in (delta_v.delta_v_by_plane(spark, folder), search.search_counts_by_make_plane(spark, folder)):
        plan = _plan(df)
        assert not any(p in plan for p in ALL_PAIRS)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_typed_tables_prune_year_partitions(spark, scratch):
    folder = data_dir("sf0.001")
    typed = os.path.join(scratch, "typed")
    ingest_release(spark, folder, typed)
    df = vehicle_search(Release(spark, typed), SearchParams(make=20, model=402, plane="F", years=[2024]))
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(YEAR" in plan and "(YEAR" in plan
    assert "EqualTo(MAKE,20)" in plan


def test_hot_vehicle_key_stays_whole(spark, scratch):
    # Made-up rows: one vehicle repeated many times beside a few ordinary ones.
    copies = 400
    gv = [dict(CASEID=1, VEHNO=1, MAKE=20, MODEL=402, MODELYR=2019, VIN="HOT") for _ in range(copies)]
    gv += [dict(CASEID=c, VEHNO=1, MAKE=20, MODEL=402, MODELYR=2019, VIN=f"V{c}") for c in range(2, 12)]
    event = [dict(CASEID=c, VEHNUM=1, EVENTNO=1, GAD1="F", OBJCONT=2, GAD2="B") for c in range(1, 12)]
    cdc = [dict(CASEID=1, VEHNO=1, EVENTNO=e % 3 + 1, CDCPLANE="F", DVTOTAL=float(e % 50)) for e in range(300)]
    cdc += [dict(CASEID=c, VEHNO=1, EVENTNO=1, CDCPLANE="F", DVTOTAL=20.0) for c in range(2, 12)]
    folder = write_release(scratch, gv=gv, crash_event=event, cdc=cdc)
    result = vehicle_search(Release(spark, folder), SearchParams(make=20, plane="F"))
    rows = result.collect()
    assert len(rows) == copies + 10
    hot = [r for r in rows if r["CASEID"] == 1]
    assert len(hot) == copies and {r["CDC_DV_MPH"] for r in hot} == {round(49 * 0.621371, 1)}
    ordered = with_position(result, display_order())
    positions = sorted(r["POSITION"] for r in ordered.select("POSITION").collect())
    assert positions == list(range(1, copies + 11))
    assert ordered.where(F.col("CASEID") == 1).count() == copies


def test_vehicle_keys_are_checked_in_one_aggregation(spark):
    from crashsift.operators.quality import key_quality

    schema = "YEAR int, CASEID long, VEHNO long"
    gv = spark.createDataFrame([(2020, 1, 1), (2020, 1, 1), (2020, None, 2)], schema)
    cdc = spark.createDataFrame([(2020, 1, 1), (2020, 1, 3), (2020, None, 2), (None, 1, 1)], schema)
    found = key_quality({"gv": gv, "cdc": cdc}, gv)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Sort" not in plan
    assert {tuple(r) for r in found.collect()} == {("gv", 2020, 3, 1, 2, 0), ("cdc", 2020, 3, 1, 0, 1), ("cdc", None, 1, 0, 0, 1)}


def test_search_table_moves_rows_by_vehicle_or_year_only(spark):
    plan = _plan(search_table(Release(spark, data_dir("sf0.001"))))
    keys = {re.sub(r"#\d+L?", "", k) for k in re.findall(r"hashpartitioning\((.*?), \d+\)", plan)}
    assert keys == {"YEAR, CASEID, VEHNO", "YEAR"}


@pytest.mark.parametrize(
    "job, sorts",
    [
        (search.form_search_by_labels, 20),
        (search.search_by_vpic_codes, 8),
        (search.search_hot_make_front_contacts, 8),
        (search.search_hot_make_front, 8),
        (search.search_lowercase_plane_contacts, 8),
    ],
)
def test_search_sorts_the_child_tables_together(spark, job, sorts):
    # Every sort and hash table of a task holds memory until the task ends.
    broadcasts = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(job(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcasts)
    assert len(re.findall(r"\bSort \[", plan)) <= sorts


def _one_sort_for_child_rows(spark, build):
    """Whether a search, without broadcasts, sorts nothing but vehicles, damaged planes and the chosen vehicles' facts."""
    broadcasts = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(build())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcasts)
    # The year flags are broadcast by a hint.
    return "ShuffledHashJoin" in plan and len(re.findall(r"\bSort \[", plan)) <= 3


@pytest.mark.parametrize(
    "job",
    [
        search.search_by_vpic_codes,
        search.search_hot_make_front_contacts,
        search.export_search_csv,
        search.order_results,
        search.search_hot_make_front,
        search.search_lowercase_plane_contacts,
        search.result_count,
    ],
)
def test_search_sorts_only_rows_of_chosen_vehicles(spark, monkeypatch, job):
    # The ordered search and its export run at once; here they hand on the plan of the search instead.
    monkeypatch.setattr(search, "with_position", lambda rows, order: rows.withColumn("POSITION", F.lit(1)))
    monkeypatch.setattr(search, "export_csv", lambda rows, path: rows)
    monkeypatch.setattr(search, "read_export", lambda spark, rows: rows)
    assert _one_sort_for_child_rows(spark, lambda: job(spark, data_dir("sf0.001")))
