"""Generated release tables: the Spark search equals the reference SQL for random arguments."""

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crashsift.plans.search import SearchParams, vehicle_search
from crashsift.plans.search_sql import vehicle_search_sql
from crashsift.sources.tables import Release
from tests.builders import write_release
from tests.helpers import as_multiset, duck_rows

YEARS = [2022, 2023, 2024]
PLANE_TEXT = ["F", "B", "L", "R", "T", "U", "f", "F ", " B", "0", None]
NUMBER = st.one_of(st.none(), st.just(float("nan")), st.integers(0, 60).map(float))
DV = st.one_of(st.none(), st.just(float("nan")), st.just(999.0), st.integers(0, 90).map(float))
COMPONENT = st.one_of(
    st.none(), st.just(float("nan")), st.sampled_from([888.0, 997.0, 999.0]), st.integers(-60, 60).map(float)
)


@st.composite
def releases(draw):
    cases = [(y, c) for y in YEARS for c in range(1, draw(st.integers(1, 3)) + 1)]
    gv, event, cdc, col, edr = [], [], [], [], []
    for year, case in cases:
        for veh in range(1, draw(st.integers(1, 3)) + 1):
            copies = draw(st.integers(1, 2))  # repeated gv rows stay repeated
            row = dict(YEAR=year, CASEID=case, VEHNO=veh, MAKE=draw(st.sampled_from([20.0, 20.0, 49.0, None])),
                       MODEL=draw(st.sampled_from([402.0, 403.0, float("nan")])),
                       MODELYR=draw(st.sampled_from([2015.0, 2019.0, 9999.0, float("nan"), None])), VIN="V" * 17)
            gv += [dict(row) for _ in range(copies)]
            for e in range(draw(st.integers(0, 3))):
                cdc.append(dict(YEAR=year, CASEID=case, VEHNO=veh, EVENTNO=draw(st.integers(1, 3)),
                                CDCPLANE=draw(st.sampled_from(PLANE_TEXT)), DVTOTAL=draw(DV)))
            for _ in range(draw(st.integers(0, 2))):
                col.append(dict(YEAR=year, CASEID=case, VEHNO=veh, EDROBTAINED=draw(st.sampled_from([1.0, 1.0, 2.0, 3.0, None]))))
            for i in range(draw(st.integers(0, 3))):
                edr.append(dict(YEAR=year, CASEID=case, VEHNO=veh, EDRSUMMNO=1, EDREVENTNO=i + 1,
                                MAXDVLONG=draw(COMPONENT), MAXDVLAT=draw(COMPONENT),
                                CDCEVENT=draw(st.sampled_from([1.0, 2.0, 3.0, 95.0, 97.0, None]))))
        if year != 2022 or draw(st.booleans()):  # sometimes a year without any event row
            for e in range(draw(st.integers(0, 3))):
                event.append(dict(YEAR=year, CASEID=case, EVENTNO=e + 1, VEHNUM=draw(st.sampled_from([1, 2, 3, None])),
                                  GAD1=draw(st.sampled_from(PLANE_TEXT)), GAD2=draw(st.sampled_from(PLANE_TEXT)),
                                  OBJCONT=draw(st.sampled_from([1.0, 2.0, 3.0, 45.0, float("nan"), None])),
                                  OBJCLASS=draw(st.sampled_from([1.0, 2.0, None])) if year >= 2024 else None))
    return dict(gv=gv, crash_event=event, cdc=cdc, edrcollect=col, edrevent=edr)


ARGS = st.fixed_dictionaries(
    {
        "make": st.sampled_from([20, 49]),
        "model": st.sampled_from([None, 402]),
        "plane": st.sampled_from([None, "F", "b", "U"]),
        "contacts_only": st.booleans(),
        "modelyr_min": st.sampled_from([None, 2016]),
        "dv_min": st.sampled_from([None, 0.0, 10.0]),
        "dv_max": st.sampled_from([None, 30.0]),
        "years": st.sampled_from([None, [2023], [2022, 2024]]),
    }
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(tables=releases(), args=ARGS)
def test_search_equals_reference(spark, tables, args):
    # The tables are made up for the test.
    folder = write_release(tempfile.mkdtemp(prefix="crashsift-gen-"), **tables)
    got = vehicle_search(Release(spark, folder), SearchParams(**args)).collect()
    _, expected = duck_rows(folder, vehicle_search_sql(**args))
    assert as_multiset(got) == as_multiset(expected), args


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(tables=releases())
def test_search_counts_equal_single_searches(spark, tables):
    from crashsift.constants import SEARCH_PLANES
    from crashsift.plans.by_plane import search_counts

    # The tables are made up for the test.
    folder = write_release(tempfile.mkdtemp(prefix="crashsift-gen-"), **tables)
    rel = Release(spark, folder)
    counts = search_counts(
        rel.typed("gv"), rel.typed("crash_event"), rel.typed("cdc"), rel.typed("edrcollect"),
        rel.typed("edrevent"), ["MAKE"], SEARCH_PLANES,
    ).collect()
    got = {(r["MAKE"], r["PLANE"], r["CONTACTS_ONLY"]): r["RESULT_ROWS"] for r in counts}
    for make in {m for m, _, _ in got}:
        for plane in ["Any", *SEARCH_PLANES]:
            for contacts_only in ([False] if plane == "Any" else [False, True]):
                sql = vehicle_search_sql(make=make, plane=None if plane == "Any" else plane, contacts_only=contacts_only)
                assert got[(make, plane, contacts_only)] == len(duck_rows(folder, sql)[1]), (make, plane, contacts_only)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(tables=releases())
def test_all_plane_values_equal_single_plane_values(spark, tables):
    from pyspark.sql import functions as F

    from crashsift.constants import SEARCH_PLANES, VEHICLE_KEY
    from crashsift.operators.contacts import plane_keys
    from crashsift.operators.delta_v import vehicle_delta_v
    from crashsift.plans.by_plane import delta_v_by_plane

    key = list(VEHICLE_KEY)
    # The tables are made up for the test.
    folder = write_release(tempfile.mkdtemp(prefix="crashsift-gen-"), **tables)
    rel = Release(spark, folder)
    gv, event = rel.typed("gv"), rel.typed("crash_event")
    cdc, col, edr = rel.typed("cdc"), rel.typed("edrcollect"), rel.typed("edrevent")
    got = delta_v_by_plane(gv, event, cdc, col, edr, SEARCH_PLANES).collect()
    expected = []
    gv_keys = gv.select(*key).distinct()
    for plane in SEARCH_PLANES:
        keys = plane_keys(event, plane).join(gv_keys, key, "left_semi")
        values = vehicle_delta_v(keys, cdc, col, edr, plane).join(keys, key)
        expected += values.select(
            *key, F.lit(plane).alias("PLANE"), "CDC_DV_MPH", "CDC_EVENTNO", "EDR_DV_MPH", "EDR_NOTE", "CONTACT"
        ).collect()
    assert as_multiset(got) == as_multiset(expected)
