"""Form search: labels resolve to every code they stand for, within the resolved makes."""

import pytest

from crashsift.plans.search import form_search
from crashsift.sources.tables import Release
from tests.builders import write_release


@pytest.fixture(scope="module")
def release(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("form"))
    makes = [dict(MAKE=1, LABEL="Twin"), dict(MAKE=2, LABEL="Twin"), dict(MAKE=3, LABEL="Other Co")]
    models = [
        dict(MAKE=1, MODEL=10, LABEL="M1"), dict(MAKE=1, MODEL=11, LABEL="M1"), dict(MAKE=1, MODEL=12, LABEL="M2"),
        dict(MAKE=2, MODEL=20, LABEL="M1"), dict(MAKE=3, MODEL=30, LABEL="M1"),
    ]
    pairs = [(1, 10), (1, 11), (1, 12), (2, 20), (3, 30), (2, 10)]
    gv = [dict(CASEID=i, VEHNO=1, MAKE=m, MODEL=d) for i, (m, d) in enumerate(pairs, 1)]
    event = [dict(CASEID=i, VEHNUM=1, EVENTNO=1, GAD1="F", OBJCONT=2, GAD2="B") for i in range(1, len(pairs) + 1)]
    cdc = [dict(CASEID=i, VEHNO=1, EVENTNO=1, CDCPLANE="F", DVTOTAL=20) for i in range(1, len(pairs) + 1)]
    write_release(folder, gv=gv, crash_event=event, cdc=cdc, make_labels=makes, model_labels=models)
    return Release(spark, folder)


def _pairs(df):
    return sorted((r["MAKE"], r["MODEL"]) for r in df.collect())


def test_labels_resolve_to_every_code(release):
    got = _pairs(form_search(release, "Twin", "M1", "Front"))
    assert got == [(1, 10), (1, 11), (2, 20)]


def test_make_label_alone_keeps_every_model(release):
    got = _pairs(form_search(release, "Twin", None, "Front"))
    assert got == [(1, 10), (1, 11), (1, 12), (2, 10), (2, 20)]


def test_plane_label_and_missing_make(release):
    rows = form_search(release, "Other Co", "M1", "Front").collect()
    assert [r["DAMAGE_PLANE"] for r in rows] == ["F"]
    with pytest.raises(ValueError):
        form_search(release, None, "M1", "Front")
    with pytest.raises(ValueError):
        form_search(release, "Twin", "M1", "Sideways")
