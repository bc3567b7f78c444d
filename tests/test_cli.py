"""The command line lists the jobs and runs one over a data folder."""

from crashsift.__main__ import main
from crashsift.jobs.registry import JOBS
from tests.helpers import data_dir


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)


def test_unknown_job_is_refused(capsys):
    assert main(["run", "no_such_job", "/nowhere"]) == 2


def test_run_writes_parquet(spark, scratch):
    out = f"{scratch}/result.parquet"
    assert main(["run", "search_hot_model_front_2024", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns[:2] == ["CASEID", "VEHNO"]
