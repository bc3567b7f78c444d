"""Single operators on small releases, with the expected rows worked out by hand."""

import math

from crashsift.jobs import catalog, delta_v, release, search
from tests.builders import write_release

# Made up for the test: one block of each lookup.
FORMAT24 = """VALUE MAKE24F
20='Alpha'
7='Beta'
20='Alpha again'
;
VALUE VPICMAKE24F
580='Vega'
;
VALUE VPICMODEL24F
11='Star'
;
"""
FORMAT23 = """VALUE MAKE23F
20='Alpha'
8='Gamma'
;
"""
FORMATS = [
    dict(FILE_NAME="release_2024/FORMAT24.sas", CONTENT=FORMAT24),
    dict(FILE_NAME="release_2023/FORMAT23.sas", CONTENT=FORMAT23),
]
MAKES = [dict(MAKE=20, LABEL="Alpha"), dict(MAKE=7, LABEL="Beta")]
MODELS = [dict(MAKE=20, MODEL=402, LABEL="One"), dict(MAKE=9, MODEL=1, LABEL="Two")]


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_filter_model_year(spark, tmp_path):
    years = [2019, 2020, 9999, None, math.nan]
    folder = write_release(str(tmp_path), gv=[dict(CASEID=i, VEHNO=1, MODELYR=y) for i, y in enumerate(years)])
    assert rows(release.filter_model_year(spark, folder), "CASEID") == [(1,), (2,)]
    assert rows(release.filter_model_year(spark, folder, 2019, 2020), "CASEID") == [(0,), (1,)]


def test_mask_sentinels(spark, tmp_path):
    parts = [(888, 997), (888, -5), (999, 0), (None, 888)]
    folder = write_release(str(tmp_path), edrevent=[dict(CASEID=1, VEHNO=1, MAXDVLONG=a, MAXDVLAT=b) for a, b in parts])
    got = delta_v.mask_sentinels(spark, folder).orderBy("SRC_ROW").collect()
    assert [(r["MAXDVLONG"], r["MAXDVLAT"]) for r in got] == [(None, None), (None, -5.0), (999.0, 0.0), (None, None)]
    assert [bool(r["BOTH_SENTINEL"]) for r in got[:3]] == [True, False, False]


def test_cdc_plane_scope(spark, tmp_path):
    cdc = [
        dict(CASEID=1, VEHNO=1, EVENTNO=1, CDCPLANE="F"),
        dict(CASEID=1, VEHNO=1, EVENTNO=2, CDCPLANE="B"),
        dict(CASEID=2, VEHNO=1, EVENTNO=3, CDCPLANE="f"),
        dict(CASEID=2, VEHNO=1, EVENTNO=4),
    ]
    folder = write_release(str(tmp_path), cdc=cdc)
    # Vehicle 2 has no row on the front, so all of its rows stay.
    assert rows(delta_v.cdc_plane_scope(spark, folder), "EVENTNO", "ON_PLANE") == [(1, True), (3, False), (4, False)]


def test_edr_event_match(spark, tmp_path):
    cdc = [dict(CASEID=1, VEHNO=1, EVENTNO=2, DVTOTAL=40), dict(CASEID=1, VEHNO=1, EVENTNO=3, DVTOTAL=20)]
    events = [dict(CASEID=1, VEHNO=1, CDCEVENT=e) for e in (2, 3, 95, None)] + [dict(CASEID=2, VEHNO=1, CDCEVENT=2)]
    folder = write_release(str(tmp_path), gv=[dict(CASEID=c, VEHNO=1) for c in (1, 2)], cdc=cdc, edrevent=events)
    got = delta_v.edr_event_match(spark, folder).orderBy("SRC_ROW").collect()
    assert [r["MATCHED"] for r in got] == [True, False, False, False, False]


def test_result_count_counts_vehicles_and_cases(spark, tmp_path):
    vehicles = [dict(CASEID=1, VEHNO=1, MAKE=20), dict(CASEID=1, VEHNO=2, MAKE=20), dict(CASEID=2, VEHNO=1, MAKE=20), dict(CASEID=3, VEHNO=1, MAKE=20)]
    cdc = [dict(CASEID=c, VEHNO=v, EVENTNO=1, DVTOTAL=30) for c, v in ((1, 1), (1, 2), (2, 1))]
    folder = write_release(str(tmp_path), gv=vehicles, cdc=cdc)
    # Case 3 has no delta-V; a release without events passes the plane filter whole.
    assert rows(search.result_count(spark, folder), "RESULT_ROWS", "DISTINCT_CASES") == [(3, 2)]


def test_table_profile_and_preview(spark, tmp_path):
    vehicles = [dict(CASEID=c, VEHNO=1, SRC_ROW=s) for c, s in ((1, 9), (2, 3), (3, 5), (4, 7))]
    folder = write_release(str(tmp_path), gv=vehicles, crash=[dict(CASEID=1, YEAR=2024)])
    assert rows(release.table_profile(spark, folder), "TABLE_NAME", "YEAR", "ROW_COUNT", "COLUMN_COUNT") == [("crash", 2024, 1, 8), ("gv", 2023, 4, 16)]
    assert rows(release.preview_rows(spark, folder), "POSITION", "CASEID") == [(1, 2), (2, 3), (3, 4)]


def test_vehicle_key_quality(spark, tmp_path):
    cdc = [dict(CASEID=1, VEHNO=1), dict(CASEID=1, VEHNO=1), dict(CASEID=9, VEHNO=1), dict(CASEID=None, VEHNO=1)]
    folder = write_release(str(tmp_path), gv=[dict(CASEID=1, VEHNO=1)], cdc=cdc)
    got = {r["TABLE_NAME"]: r.asDict() for r in release.vehicle_key_quality(spark, folder).collect() if r["YEAR"] == 2023}
    assert (got["cdc"]["NULL_KEYS"], got["cdc"]["ORPHAN_ROWS"]) == (1, 1)
    assert (got["gv"]["NULL_KEYS"], got["gv"]["ORPHAN_ROWS"]) == (0, 0)


def test_label_tables_and_choices(spark, tmp_path):
    folder = write_release(str(tmp_path), make_labels=MAKES, model_labels=MODELS)
    # Make 7 has no models; make 9 has no label.
    assert rows(catalog.make_options(spark, folder), "POSITION", "MAKE", "LABEL") == [(1, 20, "Alpha"), (2, 9, "Make 9")]
    labels = {r["LABEL"] for r in catalog.label_dimensions(spark, folder).collect()}
    assert {"Alpha", "Beta", "One", "Two", "Front"} <= labels


def test_label_coverage_by_year(spark, tmp_path):
    vehicles = [dict(CASEID=1, VEHNO=v, MAKE=make, MODEL=model) for v, (make, model) in enumerate([(20, 402), (20, 5), (96, 402), (None, 402)])]
    folder = write_release(str(tmp_path), gv=vehicles, make_labels=MAKES, model_labels=MODELS)
    assert rows(catalog.label_coverage_by_year(spark, folder), "YEAR", "VEHICLE_ROWS", "NO_MAKE", "MAKE_UNLABELLED") == [(2023, 4, 1, 1)]


def test_decode_labels_keeps_every_row(spark, tmp_path):
    vehicles = [dict(CASEID=1, VEHNO=1, MAKE=20, MODEL=402, VPICMAKE=580, VPICMODEL=11), dict(CASEID=2, VEHNO=1)]
    folder = write_release(str(tmp_path), gv=vehicles, make_labels=MAKES, model_labels=MODELS, format_text=FORMATS)
    got = catalog.decode_labels(spark, folder).orderBy("SRC_ROW").collect()
    assert len(got) == 2
    assert {"Alpha", "One", "Vega", "Star"} <= set(got[0].asDict().values())


def test_lookup_preview_and_year_changes(spark, tmp_path):
    folder = write_release(str(tmp_path), format_text=FORMATS)
    make = [r for r in rows(catalog.lookup_preview(spark, folder), "FORMAT", "POSITION", "CODE", "LABEL") if r[0] == "make"]
    assert make == [("make", 1, 20, "Alpha"), ("make", 2, 7, "Beta"), ("make", 3, 20, "Alpha again")]
    changes = [r for r in rows(catalog.catalog_year_changes(spark, folder), "FAMILY", "CODE", "CHANGE", "OLD_LABEL", "NEW_LABEL") if r[0] == "MAKE"]
    assert changes == [("MAKE", 20, "relabelled", "Alpha", "Alpha again"), ("MAKE", 7, "added", None, "Beta"), ("MAKE", 8, "removed", "Gamma", None)]
