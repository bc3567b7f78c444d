"""Hand-derived delta-V cases: plane scoping, tie-breaks, sentinels and every recorder note."""

import pytest

from crashsift.constants import (
    NOTE_CONFIRMED,
    NOTE_MATCHED,
    NOTE_MULTIPLE,
    NOTE_NO_EVENT,
    NOTE_NO_MATCH,
    NOTE_SINGLE_UNCERTAIN,
)
from crashsift.operators.ordering import display_order, with_position
from crashsift.plans.search import SearchParams, vehicle_search
from crashsift.sources.tables import Release
from tests.builders import write_release

N2, N5, N6, N7, N8, N9 = NOTE_NO_EVENT, NOTE_CONFIRMED, NOTE_SINGLE_UNCERTAIN, NOTE_MULTIPLE, NOTE_MATCHED, NOTE_NO_MATCH

# case: (cdc rows (EVENTNO, CDCPLANE, DVTOTAL), statuses, edrevent rows (LONG, LAT, CDCEVENT))
CASES = {
    1: ([(1, "F", 40)], [1], [(-30, 40, 1)]),
    2: ([(1, "F", 20), (2, "L", 60)], [1], [(-10, 0, 1), (-12, 5, 1), (0, 50, 2)]),
    3: ([(1, "L", 30)], [], []),
    4: ([(1, "F", 999), (2, "L", 30)], [], []),
    5: ([], [2], []),
    6: ([], [1], [(888, -20, 97)]),
    7: ([(1, "F", 10)], [1], [(888, 997, 1)]),
    8: ([(1, "F", 10)], [1], [(None, 20, 95)]),
    9: ([(1, "F", 25)], [1], [(10, 0, 2), (20, 0, 99)]),
    10: ([(2, "F", 30), (1, "F", 30)], [1], [(10, 0, 1), (20, 0, 2)]),
    11: ([], [1], [(10, 0, 1), (20, 0, 2)]),
    12: ([(1, "F", 0)], [3, 1], [(10, 0, 1)]),
    13: ([(1, "F", 50)], [1], [(None, 5, 1), (16, 888, 1)]),
    14: ([], [1], [(999, 0, None)]),
}

FRONT = {
    1: (24.9, 31.1, N5), 2: (12.4, 8.1, N8), 3: (18.6, None, None), 5: (None, 5.0, N2),
    6: (None, 12.4, N6), 7: (6.2, None, None), 8: (6.2, None, N5), 9: (15.5, None, N9),
    10: (18.6, 12.4, N8), 12: (0.0, None, None), 13: (31.1, 9.9, N8), 14: (None, 620.7, N6),
}

ANY = dict(FRONT)
ANY.update({2: (37.3, None, N7), 4: (18.6, None, None), 9: (15.5, None, N7), 10: (18.6, None, N7), 13: (31.1, None, N7)})


@pytest.fixture(scope="module")
def release(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("dv_cases"))
    gv, event, cdc, col, edr = [], [], [], [], []
    for case, (cdc_rows, statuses, edr_rows) in CASES.items():
        gv.append(dict(CASEID=case, VEHNO=1, MAKE=49, MODEL=402, MODELYR=2018, VIN=f"VIN{case:014d}"))
        event.append(dict(CASEID=case, VEHNUM=1, EVENTNO=1, GAD1="F", OBJCONT=2, GAD2="B"))
        cdc += [dict(CASEID=case, VEHNO=1, EVENTNO=e, CDCPLANE=p, DVTOTAL=d) for e, p, d in cdc_rows]
        col += [dict(CASEID=case, VEHNO=1, EDROBTAINED=s) for s in statuses]
        edr += [
            dict(CASEID=case, VEHNO=1, EDRSUMMNO=1, EDREVENTNO=i + 1, MAXDVLONG=lo, MAXDVLAT=la, CDCEVENT=ce)
            for i, (lo, la, ce) in enumerate(edr_rows)
        ]
    write_release(folder, gv=gv, crash_event=event, cdc=cdc, edrcollect=col, edrevent=edr)
    return Release(spark, folder)


def _by_case(df):
    return {r["CASEID"]: (r["CDC_DV_MPH"], r["EDR_DV_MPH"], r["EDR_NOTE"]) for r in df.collect()}


def test_front_plane_values(release):
    got = _by_case(vehicle_search(release, SearchParams(make=49, plane="F")))
    assert got == FRONT


def test_no_plane_values(release):
    got = _by_case(vehicle_search(release, SearchParams(make=49)))
    assert got == ANY


def test_delta_v_bounds_prefer_cdc(release):
    mid = vehicle_search(release, SearchParams(make=49, plane="F", dv_min=12.4, dv_max=18.6))
    assert sorted(r["CASEID"] for r in mid.collect()) == [2, 3, 6, 9, 10]
    high = vehicle_search(release, SearchParams(make=49, plane="F", dv_min=30, dv_max=32))
    assert [r["CASEID"] for r in high.collect()] == [13]


def test_display_order(release):
    ordered = with_position(vehicle_search(release, SearchParams(make=49, plane="F")), display_order())
    got = [r["CASEID"] for r in ordered.orderBy("POSITION").collect()]
    assert got == [5, 2, 13, 6, 10, 1, 14, 12, 7, 8, 9, 3]
    positions = sorted(r["POSITION"] for r in ordered.collect())
    assert positions == list(range(1, 13))


def test_result_columns_and_plane_label(release):
    out = vehicle_search(release, SearchParams(make=49, plane="f"))
    assert out.columns == [
        "CASEID", "VEHNO", "MAKE", "MODEL", "MODELYR", "VIN", "DAMAGE_PLANE",
        "CDC_DV_MPH", "EDR_DV_MPH", "EDR_NOTE", "CRASHVIEWER_URL",
    ]
    rows = out.collect()
    assert {r["DAMAGE_PLANE"] for r in rows} == {"f"}
    assert all(r["CRASHVIEWER_URL"].endswith(f"/{r['CASEID']}") for r in rows)


def test_arguments_rejected_before_reading(spark):
    missing = Release(spark, "/nonexistent/folder")
    with pytest.raises(ValueError):
        vehicle_search(missing, SearchParams(make=None))
    with pytest.raises(ValueError):
        vehicle_search(missing, SearchParams(make=49, modelyr_min=2020, modelyr_max=2010))
    with pytest.raises(ValueError):
        vehicle_search(missing, SearchParams(make=49, dv_min=5, dv_max=1))
