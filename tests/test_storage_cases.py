"""Tables on any storage, and loading every row: cases built by hand."""

import os

import pytest

from crashsift.jobs import catalog, search
from crashsift.plans.search import SearchParams, vehicle_search
from crashsift.sources.format_catalog import format_text_content
from crashsift.sources.ingest import ingest_release
from crashsift.sources.tables import Release, read_table
from crashsift.streaming.sources import read_table_stream
from crashsift.streaming.standing import StandingSearch
from tests.builders import write_release, write_table


def test_table_by_uri_equals_table_by_path(spark, tmp_path):
    folder = write_release(str(tmp_path), gv=[dict(CASEID=1, VEHNO=1, MAKE=20)])
    assert read_table(spark, f"file://{folder}", "gv").collect() == read_table(spark, folder, "gv").collect() != []


def test_absent_table_is_empty_but_absent_folder_is_an_error(spark, tmp_path):
    write_table(str(tmp_path), "gv", [dict(CASEID=1, VEHNO=1)])
    assert read_table(spark, str(tmp_path), "cdc").count() == 0
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "mistyped"), "gv")


@pytest.mark.parametrize("prefix", ["", "file://"])
def test_stream_reads_folders_and_files_of_its_own_table(spark, tmp_path, prefix):
    write_table(str(tmp_path), "crash", [dict(CASEID=1)])
    write_table(str(tmp_path), "crash_event", [dict(CASEID=2), dict(CASEID=3)])
    os.makedirs(tmp_path / "gv")
    write_table(str(tmp_path / "gv"), "gv", [dict(CASEID=4, VEHNO=1)])

    def landed(table):
        rows = []
        stream = read_table_stream(spark, f"{prefix}{tmp_path}", table).writeStream
        stream.foreachBatch(lambda batch, _: rows.extend(r["CASEID"] for r in batch.collect())).trigger(availableNow=True).start().awaitTermination()
        return sorted(rows)

    assert (landed("crash"), landed("crash_event"), landed("gv")) == ([1], [2, 3], [4])


def test_ingest_loads_every_year_and_clears_an_emptied_one(spark, tmp_path):
    source, target = str(tmp_path), str(tmp_path / "typed")
    write_release(source, gv=[dict(CASEID=y, VEHNO=1, YEAR=y) for y in (2016, 2023, 2024, 2025)])
    ingest_release(spark, source, target, tables=["gv"])
    years = lambda: sorted(r["YEAR"] for r in read_table(spark, target, "gv").collect())
    assert years() == [2016, 2023, 2024, 2025]
    write_table(source, "gv", [dict(CASEID=1, VEHNO=1, YEAR=2016)])
    report = ingest_release(spark, source, target, years=[2023], tables=["gv"]).collect()
    assert [(r["YEAR"], r["ROWS_LOADED"], r["STATUS"]) for r in report] == [(2023, 0, "missing")]
    assert years() == [2016, 2024, 2025]
    ingest_release(spark, source, target, tables=["gv"])
    assert years() == [2016]


def test_search_counts_cover_the_years_of_a_search(spark, tmp_path):
    vehicles = [dict(CASEID=1, VEHNO=1, MAKE=20, YEAR=y) for y in (2016, 2023, 2025)] + [dict(CASEID=2, VEHNO=1, MAKE=30, YEAR=2016)]
    folder = write_release(str(tmp_path), gv=vehicles, cdc=[dict(CASEID=1, VEHNO=1, EVENTNO=1, DVTOTAL=30, YEAR=y) for y in (2016, 2023, 2025)])
    counts = {(r["MAKE"], r["PLANE"], r["CONTACTS_ONLY"]): r["RESULT_ROWS"] for r in search.search_counts_by_make_plane(spark, folder).collect()}
    assert len(counts) == 26
    # No release has events: every plane's search passes whole.
    assert {n for (make, _, _), n in counts.items() if make == 20} == {1}
    assert {n for (make, _, _), n in counts.items() if make == 30} == {0}


def test_search_by_vpic_codes(spark, tmp_path):
    vehicles = [
        dict(CASEID=1, VEHNO=1, MAKE=20, VPICMAKE=580, VPICMODEL=7),
        dict(CASEID=2, VEHNO=1, VPICMAKE=580, VPICMODEL=8),
        dict(CASEID=3, VEHNO=1, MAKE=580),
        dict(CASEID=4, VEHNO=1, MAKE=20, VPICMAKE=float("nan")),
    ]
    cdc = [dict(CASEID=c, VEHNO=1, EVENTNO=1, DVTOTAL=30) for c in range(1, 5)]
    folder = write_release(str(tmp_path), gv=vehicles, cdc=cdc)
    assert sorted((r["CASEID"], r["MAKE"]) for r in search.search_by_vpic_codes(spark, folder).collect()) == [(1, 20), (2, None)]
    one = vehicle_search(Release(spark, folder), SearchParams(make=580, model=8, vpic=True))
    assert [r["CASEID"] for r in one.collect()] == [2]


def test_missing_label_does_not_widen_the_search(spark, tmp_path):
    folder = write_release(str(tmp_path), make_labels=[dict(MAKE=20, LABEL="Make")])
    with pytest.raises(ValueError, match="no label"):
        search.form_search_by_labels(spark, folder)


def test_format_text_drops_only_invalid_bytes(spark):
    # Made up for the test: a valid replacement character, control bytes and broken UTF-8.
    content = "a�b\x01a\x01bé".encode() + b"\xff\xe2\x82c"
    df = spark.createDataFrame([(bytearray(content),)], "CONTENT binary")
    assert df.select(format_text_content("CONTENT")).first()[0] == "a�b\x01a\x01béc"


def test_count_fails_without_a_format_file(spark, tmp_path):
    folder = write_release(str(tmp_path))
    with pytest.raises(Exception, match="no format catalogue file"):
        catalog.latest_catalog(spark, folder).count()


def test_standing_search_raises_on_an_unreadable_manifest(spark, tmp_path):
    standing = StandingSearch(spark, str(tmp_path), str(tmp_path / "state"), SearchParams(make=20))
    assert standing.result().count() == 0  # nothing published yet
    os.makedirs(tmp_path / "state/manifest/1")
    # Deliberately not a Parquet file.
    (tmp_path / "state/manifest/1/part-0.parquet").write_bytes(b"broken")
    with pytest.raises(Exception):
        standing.result().collect()
