"""Properties and brute-force checks of the jobs that have no exact reference SQL."""

import csv
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashsift.constants import SEARCH_PLANES, VEHICLE_KEY
from crashsift.jobs import analytics, catalog, delta_v, release, search
from crashsift.operators import contacts
from crashsift.operators.delta_v import vehicle_delta_v
from crashsift.plans.search import SearchParams, vehicle_search
from crashsift.plans.search_sql import vehicle_search_sql
from crashsift.sources.ingest import ingest_release
from crashsift.sources.tables import Release
from tests.helpers import as_multiset, data_dir, duck_rows

K = list(VEHICLE_KEY)
SMALL = "sf0.001"


@pytest.fixture(scope="module")
def small():
    return data_dir(SMALL)


def test_search_counts_by_make_match_single_searches(spark, small):
    counts = {
        (r["MAKE"], r["PLANE"], r["CONTACTS_ONLY"]): r["RESULT_ROWS"]
        for r in search.search_counts_by_make_plane(spark, small).collect()
    }
    makes = sorted({m for m, _, _ in counts})
    assert 20 in makes
    chosen = [20, makes[0], makes[-1], makes[len(makes) // 2]]
    for make in chosen:
        for plane in ["Any", *SEARCH_PLANES]:
            for contacts_only in ([False] if plane == "Any" else [False, True]):
                sql = vehicle_search_sql(make=make, plane=None if plane == "Any" else plane, contacts_only=contacts_only)
                expected = len(duck_rows(small, sql)[1])
                assert counts[(make, plane, contacts_only)] == expected, (make, plane, contacts_only)
    assert len(counts) == 13 * len(makes)


def test_search_counts_by_model_match_single_searches(spark, small):
    rows = search.search_counts_by_model_plane(spark, small).collect()
    counts = {(r["MAKE"], r["MODEL"], r["PLANE"]): r["RESULT_ROWS"] for r in rows}
    pairs = sorted({(m, d) for m, d, _ in counts})
    for make, model in [pairs[0], pairs[-1], (20, 402)]:
        for plane in SEARCH_PLANES:
            expected = len(duck_rows(small, vehicle_search_sql(make=make, model=model, plane=plane))[1])
            assert counts.get((make, model, plane), 0) == expected


def test_by_plane_matches_single_plane_values(spark, small):
    rel = Release(spark, small)
    got = delta_v.delta_v_by_plane(spark, small)
    gv_keys = rel.typed("gv").select(*K).distinct()
    event = rel.typed("crash_event")
    for plane in ["F", "R", "T"]:
        keys = contacts.plane_keys(event, plane).join(gv_keys, K, "left_semi")
        values = vehicle_delta_v(keys, rel.typed("cdc"), rel.typed("edrcollect"), rel.typed("edrevent"), plane)
        expected = values.join(keys, K).select(
            *K, F.lit(plane).alias("PLANE"), "CDC_DV_MPH", "CDC_EVENTNO", "EDR_DV_MPH", "EDR_NOTE", "CONTACT"
        )
        assert as_multiset(got.where(F.col("PLANE") == plane).collect()) == as_multiset(expected.collect())


def test_multi_year_search_is_union_of_single_years(spark, small):
    rel = Release(spark, small)
    both = vehicle_search(rel, SearchParams(make=20, plane="F", years=[2019, 2024, 2024])).collect()
    parts = vehicle_search(rel, SearchParams(make=20, plane="F", years=[2019])).collect()
    parts += vehicle_search(rel, SearchParams(make=20, plane="F", years=[2024])).collect()
    assert as_multiset(both) == as_multiset(parts)
    assert vehicle_search(rel, SearchParams(make=20, years=[])).count() == 0


def test_narrower_bounds_keep_fewer_rows(spark, small):
    rel = Release(spark, small)
    wide = as_multiset(vehicle_search(rel, SearchParams(make=20, plane="B", dv_min=5, dv_max=40)).collect())
    narrow = as_multiset(vehicle_search(rel, SearchParams(make=20, plane="B", dv_min=10, dv_max=20)).collect())
    assert not (narrow - wide)
    rows = vehicle_search(rel, SearchParams(make=20, plane="B", dv_min=10, dv_max=20)).collect()
    for r in rows:
        v = r["CDC_DV_MPH"] if r["CDC_DV_MPH"] is not None else r["EDR_DV_MPH"]
        assert 10 <= v <= 20


def test_partitioning_does_not_change_results(spark, small, scratch):
    for name in ("gv", "crash_event", "cdc", "edrcollect", "edrevent"):
        Release(spark, small).raw(name).repartition(7).write.parquet(os.path.join(scratch, name))
    a = vehicle_search(Release(spark, small), SearchParams(make=20, plane="F", contacts_only=True)).collect()
    b = vehicle_search(Release(spark, scratch), SearchParams(make=20, plane="F", contacts_only=True)).collect()
    assert as_multiset(a) == as_multiset(b)


def test_no_result_row_without_values(spark, small):
    rows = search.search_hot_make_front(spark, small).collect()
    assert rows and all(r["CDC_DV_MPH"] is not None or r["EDR_DV_MPH"] is not None for r in rows)


def test_approx_distinct_cases_within_five_percent(spark, small):
    got = {r["MAKE"]: r["CASES"] for r in analytics.approx_distinct_cases_by_make(spark, small).collect()}
    _, exact = duck_rows(
        small,
        "SELECT TRY_CAST(MAKE AS BIGINT) AS MAKE, count(DISTINCT (YEAR, CASEID)) FROM gv "
        "WHERE MAKE IS NOT NULL AND NOT isnan(MAKE) GROUP BY 1",
    )
    assert set(got) == {m for m, _ in exact}
    for make, n in exact:
        assert abs(got[make] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, small):
    rel = Release(spark, small)
    by_plane = delta_v.delta_v_by_plane(spark, small).where(F.col("CDC_DV_MPH").isNotNull())
    makes = analytics_make(rel)
    values = defaultdict(list)
    for r in by_plane.join(makes, K).collect():
        values[(r["MAKE"], r["PLANE"])].append(r["CDC_DV_MPH"])
    got = analytics.delta_v_quantiles_by_make_plane(spark, small).collect()
    assert {(r["MAKE"], r["PLANE"]) for r in got} == set(values)
    for r in got:
        vals = sorted(values[(r["MAKE"], r["PLANE"])])
        n = len(vals)
        assert r["N"] == n
        for q, v in ((0.5, r["P50"]), (0.9, r["P90"])):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vals[lo - 1] <= v <= vals[hi - 1]


def analytics_make(rel):
    from crashsift.operators.analytics import vehicle_make

    return vehicle_make(rel.typed("gv"))


def test_calibration_matches_least_squares(spark, small):
    rows = (
        delta_v.delta_v_by_plane(spark, small)
        .where(F.col("PLANE").isin("F", "B", "L", "R") & F.col("CDC_DV_MPH").isNotNull() & F.col("EDR_DV_MPH").isNotNull())
        .where(F.col("EDR_NOTE").isin("EDR: Confirmed event", "EDR: Matched to CDC event"))
        .collect()
    )
    points = defaultdict(list)
    for r in rows:
        points[r["PLANE"]].append((r["EDR_DV_MPH"], r["CDC_DV_MPH"]))
    got = {r["PLANE"]: r for r in analytics.edr_to_cdc_calibration(spark, small).collect()}
    assert set(got) == set(points)
    for plane, pts in points.items():
        x, y = np.array(pts).T
        fit = got[plane]
        assert fit["N"] == len(pts)
        if len(pts) < 2 or np.all(x == x[0]):
            assert fit["SLOPE"] is None
            continue
        slope, intercept = np.polyfit(x, y, 1)
        r2 = 1 - np.sum((y - (intercept + slope * x)) ** 2) / np.sum((y - y.mean()) ** 2)
        assert fit["SLOPE"] == pytest.approx(slope, rel=1e-9, abs=1e-9)
        assert fit["INTERCEPT"] == pytest.approx(intercept, rel=1e-9, abs=1e-9)
        assert fit["R2"] == pytest.approx(r2, rel=1e-9, abs=1e-9)


def test_difference_by_make_matches_direct_computation(spark, small):
    rel = Release(spark, small)
    front = delta_v.delta_v_by_plane(spark, small).where(
        (F.col("PLANE") == "F") & F.col("CDC_DV_MPH").isNotNull() & F.col("EDR_DV_MPH").isNotNull()
    )
    diffs = defaultdict(list)
    for r in front.join(analytics_make(rel), K).collect():
        diffs[r["MAKE"]].append(r["CDC_DV_MPH"] - r["EDR_DV_MPH"])
    got = {r["MAKE"]: r for r in analytics.cdc_edr_difference_by_make(spark, small).collect()}
    assert set(got) == set(diffs)
    for make, d in diffs.items():
        d = np.array(d)
        assert got[make]["VEHICLES"] == len(d)
        assert got[make]["MEAN_DIFF"] == pytest.approx(d.mean(), abs=1e-9)
        assert got[make]["MEAN_ABS_DIFF"] == pytest.approx(np.abs(d).mean(), abs=1e-9)
        assert got[make]["MAX_ABS_DIFF"] == pytest.approx(np.abs(d).max(), abs=1e-9)


def test_collision_groups_match_union_find(spark, small):
    import pyarrow.parquet as pq

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for g in pq.read_table(os.path.join(small, "gv.parquet"), columns=["YEAR", "CASEID", "VEHNO"]).to_pylist():
        find((g["YEAR"], g["CASEID"], g["VEHNO"]))
    for e in pq.read_table(os.path.join(small, "crash_event.parquet")).to_pylist():
        oc, ocl = e["OBJCONT"], e["OBJCLASS"]
        if e["VEHNUM"] is None or oc is None or math.isnan(oc):
            continue
        vehicle = (ocl is not None and not math.isnan(ocl) and ocl == 1) if e["YEAR"] >= 2024 else 1 <= oc <= 30
        if vehicle:
            a, b = find((e["YEAR"], e["CASEID"], e["VEHNUM"])), find((e["YEAR"], e["CASEID"], int(oc)))
            if a != b:
                parent[max(a, b)] = min(a, b)
    roots = {n: find(n) for n in list(parent)}
    sizes = Counter(roots.values())
    expected = {n: (r[2], sizes[r]) for n, r in roots.items()}
    got = {
        (r["YEAR"], r["CASEID"], r["VEHNO"]): (r["GROUP_VEHNO"], r["GROUP_SIZE"])
        for r in analytics.collision_groups(spark, small).collect()
    }
    assert got == expected


def test_export_csv_round_trip(spark, small):
    ordered = search.order_results(spark, small).orderBy("POSITION").collect()
    back = search.export_search_csv(spark, small).orderBy("LINE_NO").collect()
    assert [r["LINE_NO"] for r in back] == list(range(1, len(ordered) + 1))

    def text(v):
        return "" if v is None else str(v)

    for o, b in zip(ordered, back):
        assert (b["CASE_ID"], b["VEH_NO"], b["MODEL_YEAR"]) == (str(o["CASEID"]), str(o["VEHNO"]), text(o["MODELYR"]) or None)
        assert (b["CDC_DV_MPH"] or "") == text(o["CDC_DV_MPH"])
        assert (b["EDR_DV_MPH"] or "") == text(o["EDR_DV_MPH"])
        assert (b["EDR_NOTE"] or "") == text(o["EDR_NOTE"])
        assert b["CRASHVIEWER"] == o["CRASHVIEWER_URL"]


def test_export_file_layout(spark, small, scratch):
    from crashsift.sources.export import export_csv

    ordered = search.order_results(spark, small)
    path = export_csv(ordered, os.path.join(scratch, "out"))
    with open(path, encoding="utf-8", newline="") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == ["Case ID", "Veh #", "Model Year", "CDC ΔV (mph)", "EDR ΔV (mph)", "EDR Note", "CrashViewer"]
    assert len(lines) == ordered.count() + 1
    assert all("." not in line[0] for line in lines[1:])


def test_ingest_rerun_replaces_only_its_years(spark, small, scratch):
    target = os.path.join(scratch, "typed")
    first = {(r["TABLE_NAME"], r["YEAR"]): r for r in ingest_release(spark, small, target).collect()}
    assert len(first) == 48
    assert first[("crash_event", 2018)]["STATUS"] == "missing"
    ingest_release(spark, small, target, years=[2019, 2019])
    ingest_release(spark, small, target, years=[2024])
    for name in ("gv", "cdc", "crash_event"):
        stored = spark.read.parquet(os.path.join(target, name))
        assert stored.count() == Release(spark, small).raw(name).count()
        per_year = {r["YEAR"]: r["count"] for r in stored.groupBy("YEAR").count().collect()}
        for (t, y), r in first.items():
            if t == name:
                assert per_year.get(y, 0) == r["ROWS_LOADED"]
    typed = Release(spark, target)
    a = vehicle_search(typed, SearchParams(make=20, plane="F")).collect()
    b = vehicle_search(Release(spark, small), SearchParams(make=20, plane="F")).collect()
    assert as_multiset(a) == as_multiset(b)


def test_search_plan_pushes_filters_and_stays_in_the_jvm(spark, small):
    df = vehicle_search(Release(spark, small), SearchParams(make=20, model=402, plane="F", years=[2024]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(MAKE,20.0)" in plan and "EqualTo(MODEL,402.0)" in plan
    for slow in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert slow not in plan


def test_catalogue_jobs_agree(spark, small):
    sizes = {r["FORMAT"]: r["ENTRIES"] for r in catalog.catalog_sizes(spark, small).collect()}
    lookups = Counter(r["FORMAT"] for r in catalog.build_format_catalog(spark, small).collect())
    assert sizes["damage_plane"] == 9
    for kind in ("make", "vpic_make", "vpic_model"):
        assert sizes[kind] == lookups.get(kind, 0)


def test_union_years_keeps_repeats(spark, small):
    rows = release.union_years(spark, small).collect()
    assert {r["YEAR"] for r in rows} <= {2019, 2021, 2024}
    assert len(rows) == Release(spark, small).raw("gv").where(F.col("YEAR").isin(2019, 2021, 2024)).count()


def test_ingest_after_an_interrupted_run_equals_a_clean_run(spark, small, scratch):
    clean, resumed = os.path.join(scratch, "clean"), os.path.join(scratch, "resumed")
    ingest_release(spark, small, clean)
    # A run stopped after loading two tables for two years only.
    ingest_release(spark, small, resumed, years=[2019, 2020], tables=("gv", "cdc"))
    ingest_release(spark, small, resumed)
    for name in ("gv", "cdc", "crash_event", "edrevent"):
        a = spark.read.parquet(os.path.join(clean, name))
        b = spark.read.parquet(os.path.join(resumed, name)).select(*a.columns)
        assert a.count() == b.count()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
