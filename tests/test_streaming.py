"""Streaming jobs: rows arriving in batches (late rows included) and restarts between batches."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from crashsift.plans.search import SearchParams, vehicle_search
from crashsift.sources.tables import Release, typed_table
from crashsift.streaming.ingest import read_vehicle_table, start_vehicle_ingest
from crashsift.streaming.standing import STREAM_TABLES, StandingSearch
from tests.builders import write_release
from tests.helpers import as_multiset, data_dir


def _arrivals(table):
    """Three arrivals: the late half of 2019 first, then other years, then early 2019 rows and 2018."""
    years = table.column("YEAR")
    rows = table.column("SRC_ROW")
    y2019 = pc.equal(years, 2019)
    cut = pc.quantile(pc.filter(rows, y2019), q=0.5)[0].as_py() if pc.any(y2019).as_py() else 0
    late_2019 = pc.and_(y2019, pc.greater(rows, cut))
    early_2019 = pc.and_(y2019, pc.less_equal(rows, cut))
    others = pc.and_(pc.invert(y2019), pc.not_equal(years, 2018))
    return [pc.filter(table, late_2019), pc.filter(table, others), pc.filter(table, pc.or_(early_2019, pc.equal(years, 2018)))]


def _land(source, landing, tables, step, files=1):
    for name in tables:
        folder = os.path.join(landing, name)
        os.makedirs(folder, exist_ok=True)
        part = _arrivals(pq.read_table(os.path.join(source, f"{name}.parquet")))[step]
        size = -(-part.num_rows // files) if part.num_rows else 0
        for i in range(files):
            piece = part.slice(i * size, size)
            if piece.num_rows:
                pq.write_table(piece, os.path.join(folder, f"part-{step}-{i}.parquet"))


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_vehicle_ingest_survives_restarts(spark, scratch, folder):
    source = data_dir(folder)
    landing, table, ck = (os.path.join(scratch, p) for p in ("landing", "table", "ck"))
    for step in range(3):
        _land(source, landing, ["gv"], step)
        # A new query each time: a restart from the checkpoint.
        start_vehicle_ingest(spark, landing, table, ck).awaitTermination()
    start_vehicle_ingest(spark, landing, table, ck).awaitTermination()
    got = read_vehicle_table(spark, table).collect()
    cols = ["YEAR", "SRC_ROW", "CASEID", "VEHNO", "MAKE", "MODEL", "MODELYR", "VIN"]
    expected = typed_table(Release(spark, source).raw("gv").select(*cols), "gv").collect()
    assert as_multiset(got) == as_multiset(expected)
    keys = [(r["YEAR"], r["SRC_ROW"]) for r in got]
    assert len(keys) == len(set(keys))


def test_standing_search_matches_batch_search(spark, scratch):
    source = data_dir("sf0.001")
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    params = SearchParams(make=20, plane="F")
    touched = []
    for step in range(3):
        _land(source, landing, STREAM_TABLES, step)
        standing = StandingSearch(spark, landing, state, params)
        standing.ingest_available()
        touched.append(standing.pending_years())
        standing.refresh()
        assert standing.pending_years() == []
    # Only the years that received rows are recomputed.
    assert touched[0] == [2019]
    assert 2019 not in touched[1] and 2018 not in touched[1]
    assert touched[2] == [2018, 2019]
    # A restart with nothing new changes nothing.
    again = StandingSearch(spark, landing, state, params)
    final = again.run().collect()
    expected = vehicle_search(Release(spark, source), params).collect()
    assert as_multiset(final) == as_multiset(expected)


def test_standing_search_with_many_micro_batches(spark, scratch):
    source = data_dir("sf0.001")
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    params = SearchParams(make=20, plane="B", contacts_only=True)
    for step in range(3):
        _land(source, landing, STREAM_TABLES, step, files=2)
        StandingSearch(spark, landing, state, params, max_files_per_trigger=1).run()
    final = StandingSearch(spark, landing, state, params).result().collect()
    expected = vehicle_search(Release(spark, source), params).collect()
    assert as_multiset(final) == as_multiset(expected)


def _write_folders(source, target):
    """The tables of ``source`` as Spark writes them: folders named ``name.parquet``."""
    for name in STREAM_TABLES:
        os.makedirs(os.path.join(target, f"{name}.parquet"))
        pq.write_table(pq.read_table(os.path.join(source, f"{name}.parquet")), os.path.join(target, f"{name}.parquet", "part-0.parquet"))


def test_streams_read_tables_stored_as_folders(spark, scratch):
    source, folders = data_dir("sf0.001"), os.path.join(scratch, "release")
    _write_folders(source, folders)
    params = SearchParams(make=20, plane="F")
    got = StandingSearch(spark, folders, os.path.join(scratch, "state"), params).run().collect()
    assert got and as_multiset(got) == as_multiset(vehicle_search(Release(spark, source), params).collect())
    start_vehicle_ingest(spark, folders, os.path.join(scratch, "table"), os.path.join(scratch, "ck")).awaitTermination()
    assert read_vehicle_table(spark, os.path.join(scratch, "table")).count() == Release(spark, source).raw("gv").count()


def test_ingest_of_an_empty_stream_gives_an_empty_table(spark, scratch):
    os.makedirs(os.path.join(scratch, "landing", "gv"))
    table = os.path.join(scratch, "table")
    start_vehicle_ingest(spark, os.path.join(scratch, "landing"), table, os.path.join(scratch, "ck")).awaitTermination()
    assert read_vehicle_table(spark, table).collect() == []


def _front_hit(year):
    """A make-20 vehicle with a front damage value in ``year``; without events every search plane passes."""
    return dict(CASEID=year, VEHNO=1, MAKE=20, YEAR=year), dict(CASEID=year, VEHNO=1, EVENTNO=1, DVTOTAL=30, YEAR=year)


def test_refresh_redone_after_a_break_keeps_no_old_rows(spark, scratch, monkeypatch):
    vehicle, damage = _front_hit(2023)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    write_release(landing, gv=[vehicle], cdc=[damage])
    standing = StandingSearch(spark, landing, os.path.join(scratch, "state"), SearchParams(make=20, plane="F"))
    standing.ingest_available()

    real = spark.createDataFrame

    def broken(rows, schema):
        if rows:  # the manifest of the written results
            raise RuntimeError("stopped before publishing")
        return real(rows, schema)

    with monkeypatch.context() as patch:
        patch.setattr(spark, "createDataFrame", broken)
        with pytest.raises(RuntimeError):
            standing.refresh()
    assert os.listdir(os.path.join(scratch, "state", "results"))
    # An event on another side arrives before the refresh is redone: the vehicle no longer matches.
    os.makedirs(os.path.join(scratch, "later"))
    write_release(os.path.join(scratch, "later"), crash_event=[dict(CASEID=2023, VEHNUM=1, EVENTNO=1, GAD1="B", OBJCONT=50)])
    os.replace(os.path.join(scratch, "later", "crash_event.parquet"), os.path.join(landing, "crash_event-2.parquet"))
    assert standing.run().collect() == []


def test_deleted_results_are_an_error(spark, scratch):
    vehicle, damage = _front_hit(2023)
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    os.makedirs(landing)
    write_release(landing, gv=[vehicle], cdc=[damage])
    standing = StandingSearch(spark, landing, state, SearchParams(make=20, plane="F"))
    assert standing.run().count() == 1
    os.rename(os.path.join(state, "results"), os.path.join(scratch, "moved"))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        standing.result()
