"""Streaming jobs: a typed vehicle table and a saved search kept current as rows arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from crashsift.plans.search import SearchParams
from crashsift.session import work_dir
from crashsift.streaming.ingest import read_vehicle_table, start_vehicle_ingest
from crashsift.streaming.standing import StandingSearch

# The saved search kept current by the standing job: make 20, front damage.
SAVED_SEARCH = SearchParams(make=20, plane="F")


def incremental_year_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the gv rows that have landed into a typed, YEAR-partitioned table; return the table."""
    state = work_dir(spark, "incremental_year_ingest")
    table_dir = os.path.join(state, "table")
    query = start_vehicle_ingest(spark, data_dir, table_dir, os.path.join(state, "checkpoint"))
    query.awaitTermination()
    return read_vehicle_table(spark, table_dir)


def standing_search_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the saved make-20 front search current from the landed release rows; return its result."""
    standing = StandingSearch(spark, data_dir, work_dir(spark, "standing_search_refresh"), SAVED_SEARCH)
    return standing.run()
