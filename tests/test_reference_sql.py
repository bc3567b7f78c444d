"""Every job with reference SQL returns exactly what the SQL returns (DuckDB over the same files)."""

import pytest

from crashsift.jobs.reference_sql import REFERENCE_SQL
from crashsift.jobs.registry import JOBS
from tests.helpers import assert_same_rows, data_dir

NAMES = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference(spark, name, folder):
    path = data_dir(folder)
    assert_same_rows(JOBS[name](spark, path), path, REFERENCE_SQL[name])


def test_every_reference_has_a_job():
    assert set(REFERENCE_SQL) <= set(JOBS)
