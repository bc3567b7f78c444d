"""Case jobs: hand-made crashes, and comparisons with plain searches over all rows."""

import os
import random
from collections import Counter, defaultdict

import pytest

from crashsift.jobs import cases, delta_v
from crashsift.operators.intervals import median_intervals
from crashsift.operators.vin_links import repeat_vehicles
from crashsift.plans.search import SearchParams, vehicle_search
from crashsift.plans.search_table import publish_search_table, range_count_index, result_changes, search_published
from crashsift.sources.tables import Release
from tests.builders import write_release, write_table
from tests.helpers import as_multiset, data_dir


def test_partners_with_a_struck_vehicle_missing_from_gv(spark, scratch):
    folder = write_release(
        scratch,
        gv=[dict(CASEID=1, VEHNO=1, MAKE=20, MODEL=402, MODELYR=2015), dict(CASEID=1, VEHNO=1, MAKE=30)],
        crash_event=[
            dict(CASEID=1, VEHNUM=1, EVENTNO=1, GAD1="F ", OBJCONT=2, GAD2="B"),
            dict(CASEID=1, VEHNUM=1, EVENTNO=2, GAD1="L", OBJCONT=45, GAD2="0"),  # a fixed object
            dict(CASEID=1, VEHNUM=None, EVENTNO=3, GAD1="L", OBJCONT=2, GAD2="L"),
        ],
        cdc=[
            dict(CASEID=1, VEHNO=1, EVENTNO=1, DVTOTAL=20), dict(CASEID=1, VEHNO=1, EVENTNO=1, DVTOTAL=999),
            dict(CASEID=1, VEHNO=1, EVENTNO=2, DVTOTAL=50), dict(CASEID=1, VEHNO=2, EVENTNO=1, DVTOTAL=30),
        ],
    )
    assert [tuple(r) for r in cases.collision_partners(spark, folder).collect()] == [
        (2023, 1, 1, 1, 1, "F", 20, 402, 2015, 12.4, 2, "B", None, None, None, 18.6)
    ]


def test_vpic_codes_by_majority_of_vehicles_not_rows(spark, scratch):
    nan = float("nan")
    rows = [
        dict(CASEID=1, VEHNO=1, MAKE=20, MODEL=1, VPICMAKE=500, VPICMODEL=7),
        dict(CASEID=2, VEHNO=1, MAKE=20, MODEL=1, VPICMAKE=400, VPICMODEL=8),
        dict(CASEID=3, VEHNO=1, MAKE=20, MODEL=1, VPICMAKE=nan, VPICMODEL=nan),
        dict(CASEID=4, VEHNO=1, MAKE=20, MODEL=1, VPICMODEL=9),
        dict(CASEID=5, VEHNO=1, MAKE=20),
    ]

    def codes(rows):
        return [tuple(r)[2:] for r in cases.complete_vpic_codes(spark, write_release(scratch, gv=rows)).orderBy("SRC_ROW").collect()]

    expected = [(500, 7, "recorded"), (400, 8, "recorded"), (400, 8, "inferred"), (None, 9, "recorded"), (None, None, "none")]
    assert codes(rows) == expected
    assert codes(rows + rows[:1] * 3)[:5] == expected


def test_dossier_of_a_case_without_anything(spark, scratch):
    folder = write_release(scratch, crash=[dict(CASEID=1, CASENUMBER="A "), dict(CASEID=2)], edrevent=[dict(CASEID=2, VEHNO=9, EDRSUMMNO=1, EDREVENTNO=1, MAXDVLONG=-30, MAXDVLAT=888)])
    found = {r["CASEID"]: r for r in cases.case_dossiers(spark, folder).collect()}
    assert tuple(found[1])[2:] == ("A", None, [], [], [], [])
    assert [tuple(r) for r in found[2]["RECORDED"]] == [(9, 1, 1, None, 18.6)]


def _nearest(rows, count=5):
    """All comparable vehicles of each vehicle, sorted, by looking at every pair."""
    groups = defaultdict(list)
    for r in rows:
        groups[r[3:6]].append(r)
    for group in groups.values():
        for year, case, vehicle, make, model, plane, modelyr, tenths in group:
            near = sorted(
                (abs(o[7] - tenths) + 10 * abs(o[6] - modelyr), *o[:3], o[6], o[7]) for o in group if o[:2] != (year, case)
            )[:count]
            for rank, (distance, *other, other_year, other_tenths) in enumerate(near, 1):
                yield (year, case, vehicle, plane, rank, *other, other_year, other_tenths / 10, distance / 10)


def _crowded(scratch):
    """One model, many equal values, and pile-ups with more vehicles of it than are asked for."""
    draw = random.Random(5)
    vehicles = [(case, number) for case in range(60) for number in range(1, 10 if case < 4 else 2)]
    return write_release(
        scratch,
        gv=[dict(CASEID=c, VEHNO=v, MAKE=20, MODEL=402, MODELYR=draw.choice([2010, 2011, 2015, 9999])) for c, v in vehicles],
        crash_event=[dict(CASEID=c, VEHNUM=v, EVENTNO=1, GAD1="F", OBJCONT=50) for c, v in vehicles],
        cdc=[dict(CASEID=c, VEHNO=v, EVENTNO=1, CDCPLANE="F", DVTOTAL=draw.choice([10, 11, 30, 999])) for c, v in vehicles],
    )


@pytest.mark.parametrize("folder", ["crowded", "odd", "sf0.001"])
def test_comparable_crashes_equal_looking_at_every_pair(spark, scratch, folder):
    path = _crowded(scratch) if folder == "crowded" else data_dir(folder)
    first = {}
    for r in sorted(Release(spark, path).typed("gv").collect(), key=lambda r: r["SRC_ROW"]):
        first.setdefault((r["YEAR"], r["CASEID"], r["VEHNO"]), (r["MAKE"], r["MODEL"], r["MODELYR"]))
    rows = []
    for r in delta_v.delta_v_by_plane(spark, path).collect():
        value = r["CDC_DV_MPH"] if r["CDC_DV_MPH"] is not None else r["EDR_DV_MPH"]
        make, model, modelyr = first[tuple(r)[:3]]
        if None not in (value, make, model, modelyr):
            rows.append((*tuple(r)[:3], make, model, r["PLANE"], modelyr, round(value * 10)))
    assert as_multiset(cases.comparable_crashes(spark, path).collect()) == as_multiset(_nearest(rows)) != Counter()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def published(request, spark, tmp_path_factory):
    release = Release(spark, data_dir(request.param))
    return release, publish_search_table(release, str(tmp_path_factory.mktemp("published"))).cache()


SEARCHES = [
    dict(make=20), dict(make=20, contacts_only=True), dict(make=20, plane="f"), dict(make=20, plane="B", contacts_only=True),
    dict(make=20, plane="L", years=(2018, 2024), contacts_only=True), dict(make=37, plane="R", modelyr_min=2012, dv_max=15.5),
    dict(make=20, model=402, plane="F", modelyr_max=2018, dv_min=0.0),
]


@pytest.mark.parametrize("search", SEARCHES)
def test_published_table_answers_searches_by_filters(published, search):
    release, table = published
    params = SearchParams(**search)
    assert as_multiset(search_published(table, params).collect()) == as_multiset(vehicle_search(release, params).collect())


def test_range_counts_equal_searches(published):
    _, table = published
    index = {tuple(r)[:5]: r["RESULT_ROWS"] for r in range_count_index(table).where("MAKE in (20, 37)").collect()}
    assert index
    rows = table.where("MAKE in (20, 37)").collect()
    for (make, plane, contacts, modelyr, value), count in random.Random(1).sample(sorted(index.items(), key=str), 300):
        assert count == sum(
            r["MAKE"] == make and r["DAMAGE_PLANE"] == plane and (r["CONTACT"] or not contacts) and r["DV_MPH"] <= value
            and (modelyr is None or (r["MODELYR"] is not None and r["MODELYR"] <= modelyr))
            for r in rows
        )
    assert not [k for k in index if k[1] == "Any" and k[2]]


def test_rebuilding_a_year_leaves_the_others(spark, scratch):
    source, path = os.path.join(scratch, "source"), os.path.join(scratch, "table")
    os.makedirs(source)
    damage = [dict(CASEID=1, VEHNO=1, EVENTNO=1, DVTOTAL=30, YEAR=y) for y in (2022, 2023)]
    write_release(source, gv=[dict(CASEID=1, VEHNO=1, MAKE=20, YEAR=y) for y in (2022, 2023)], cdc=damage)
    rows = lambda table: Counter(r["YEAR"] for r in table.collect())
    assert rows(publish_search_table(Release(spark, source), path)) == {2022: 7, 2023: 7}
    write_table(source, "gv", [dict(CASEID=c, VEHNO=1, MAKE=20, YEAR=2023) for c in (1, 2)])
    write_table(source, "cdc", [dict(CASEID=c, VEHNO=1, EVENTNO=1, DVTOTAL=30, YEAR=2023) for c in (1, 2)])
    assert rows(publish_search_table(Release(spark, source), path, years=[2023])) == {2022: 7, 2023: 14}
    assert rows(publish_search_table(Release(spark, source), path, years=[2022])) == {2023: 14}


def test_changes_between_results_with_repeated_vehicles(spark):
    columns = "YEAR int, SRC_ROW long, CASEID long, VEHNO long, CDC_DV_MPH double, EDR_DV_MPH double, EDR_NOTE string"
    old = spark.createDataFrame([(2023, 1, 1, 1, 5.0, None, None), (2023, 2, 1, 1, 5.0, None, None), (2023, 3, 2, 1, 7.0, None, None)], columns)
    new = spark.createDataFrame([(2023, 1, 1, 1, 5.0, None, None), (2023, 2, 1, 1, 6.0, None, None), (2023, 4, 3, 1, 7.0, 1.0, "n")], columns)
    assert [tuple(r) for r in result_changes(old, new).orderBy("SRC_ROW").collect()] == [
        (2023, 2, 1, 1, "changed", 5.0, 6.0, None, None, None, None),
        (2023, 3, 2, 1, "removed", 7.0, None, None, None, None, None),
        (2023, 4, 3, 1, "added", None, 7.0, None, 1.0, None, "n"),
    ]


def test_intervals_match_drawing_cases_again_and_again(spark):
    draw = random.Random(3)
    groups = {"ones": lambda: 1, "pairs": lambda: 2, "mixed": lambda: draw.choice([1, 1, 1, 2, 5])}
    clusters = {g: [[round(draw.gauss(middle, 6), 1) for _ in range(size())] for middle in [draw.gauss(20, 4) for _ in range(150)]] for g, size in groups.items()}
    rows = [(g, c, v) for g, cs in clusters.items() for c, values in enumerate(cs) for v in values]
    found = {r["G"]: r for r in median_intervals(spark.createDataFrame(rows, "G string, C long, V double"), ["G"], ["C"], "V").collect()}
    for group, cases_ in clusters.items():
        values = sorted(v for c in cases_ for v in c)
        medians = []
        for _ in range(4000):
            drawn = sorted(v for c in draw.choices(cases_, k=len(cases_)) for v in c)
            medians.append(drawn[(len(drawn) + 1) // 2 - 1])
        medians.sort()
        r = found[group]
        assert (r["VEHICLES"], r["CASES"], r["MEDIAN"]) == (len(values), 150, values[(len(values) + 1) // 2 - 1])
        assert medians[int(0.01 * 4000)] <= r["LOW"] <= medians[int(0.04 * 4000)]
        assert medians[int(0.96 * 4000)] <= r["HIGH"] <= medians[int(0.99 * 4000)]


def test_vins_link_through_others(spark):
    # Made up for the test.
    vins = ["AAAAAAAAAAAAAAAA0", "aaaaaaaaaaaaaaaa1 ", "AAAAAAAAAAAAAAAB1", "BBBBBBBBBBBBBBBB0", "BBBBBBBBBBBBBBB00", "CCCCCCCCCCCCCCCC0", "SHORT", None]
    rows = repeat_vehicles(spark.createDataFrame(list(enumerate(vins)), "ID long, VIN string")).orderBy("ID").collect()
    assert [(r["ID"], r["GROUP_VIN"], r["GROUP_SIZE"]) for r in rows] == [
        (0, vins[0], 3), (1, vins[0], 3), (2, vins[0], 3), (3, vins[4], 2), (4, vins[4], 2),
    ]
