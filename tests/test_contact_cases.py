"""Hand-derived plane and contact cases: roles, same-row rule, per-year fail-open, year keys."""

import pytest

from crashsift.plans.search import SearchParams, search_vehicles, vehicle_search
from crashsift.sources.tables import Release
from tests.builders import write_release

# (YEAR, CASEID, events as (VEHNO, GAD1, OBJCONT, GAD2, OBJCLASS)); the events
# listed are all the events of their year. 2021 has no event rows at all.
CASES = [
    (2023, 21, [(1, "F", 2, "B", None)]),
    (2023, 22, [(1, "L", 2, "F", None)]),
    (2023, 23, [(1, "F", 41, "0", None)]),
    (2023, 24, [(1, "F", 41, "0", None), (1, "L", 2, "R", None)]),
    (2023, 25, [(1, "F", 2, "F", None), (1, "F", 2, "F", None)]),
    (2024, 26, [(1, "F", 2, "F", 1)]),
    (2024, 27, [(1, "F", 2, "0", 2)]),
    (2022, 28, [(1, "F", 41, "0", None)]),
    (2021, 29, []),
    (2020, 21, [(1, "L", 2, "B", None)]),
]

KEPT = {
    (2023, 21): {1}, (2023, 22): {2}, (2023, 23): {1}, (2023, 24): {1}, (2023, 25): {1, 2},
    (2024, 26): {1, 2}, (2024, 27): {1}, (2022, 28): {1}, (2021, 29): {1, 2}, (2020, 21): set(),
}
CONTACTS = {
    (2023, 21): {1}, (2023, 22): {2}, (2023, 23): set(), (2023, 24): set(), (2023, 25): {1, 2},
    (2024, 26): {1, 2}, (2024, 27): set(), (2022, 28): {1}, (2021, 29): {1, 2}, (2020, 21): set(),
}


@pytest.fixture(scope="module")
def release(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("contact_cases"))
    gv, event, cdc = [], [], []
    for year, case, events in CASES:
        for v in (1, 2):
            gv.append(dict(YEAR=year, CASEID=case, VEHNO=v, MAKE=49, MODEL=402, MODELYR=2018))
            cdc.append(dict(YEAR=year, CASEID=case, VEHNO=v, EVENTNO=1, CDCPLANE="F", DVTOTAL=30))
        for i, (veh, g1, oc, g2, ocl) in enumerate(events):
            event.append(dict(YEAR=year, CASEID=case, VEHNUM=veh, EVENTNO=i + 1, GAD1=g1, OBJCONT=oc, GAD2=g2, OBJCLASS=ocl))
    write_release(folder, gv=gv, crash_event=event, cdc=cdc)
    return Release(spark, folder)


def _grouped(spark, release, contacts_only):
    rows = search_vehicles(release, SearchParams(make=49, plane="F", contacts_only=contacts_only)).collect()
    out = {(y, c): set() for y, c, _ in CASES}
    for r in rows:
        out[(r["YEAR"], r["CASEID"])].add(r["VEHNO"])
    return out


def test_plane_roles_and_fail_open(spark, release):
    assert _grouped(spark, release, False) == KEPT


def test_contacts_same_row_and_fail_open(spark, release):
    assert _grouped(spark, release, True) == CONTACTS


def test_contacts_are_subset_of_plane_matches(spark, release):
    plane = _grouped(spark, release, False)
    contact = _grouped(spark, release, True)
    assert all(contact[k] <= plane[k] for k in plane)


def test_repeated_event_rows_do_not_repeat_vehicles(spark, release):
    rows = vehicle_search(release, SearchParams(make=49, plane="F", years=[2023])).collect()
    keys = [(r["CASEID"], r["VEHNO"]) for r in rows]
    assert len(keys) == len(set(keys))


def test_year_flags_behind_fail_open(release):
    from crashsift.operators.contacts import event_coverage

    rows = event_coverage(release.typed("crash_event"), years=(2020, 2021, 2022, 2023, 2024), planes=("F", "R")).collect()
    flags = {(r["YEAR"], r["PLANE"]): (r["HAS_EVENTS"], r["HAS_CONTACTS"]) for r in rows}
    assert flags[(2021, "F")] == (False, False)  # no event rows at all
    assert flags[(2022, "F")] == (True, False)  # events, but no vehicle contact on the front
    assert flags[(2023, "F")] == (True, True)
    assert flags[(2024, "F")] == (True, True)  # object-class coding
    assert flags[(2020, "F")] == (True, False)
    assert flags[(2023, "R")] == (True, True)  # struck on the right by vehicle 1 in case 24
