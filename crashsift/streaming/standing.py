"""A saved search kept current while release rows arrive.

The five tables the search reads (gv, crash_event, cdc, edrcollect,
edrevent) are read as streams. Each micro-batch is stored under
``raw/<table>/BATCH=<id>/YEAR=<y>`` and the release years it touched are
logged under ``dirty/``; both writes overwrite a folder named by the batch id,
so replaying a batch after a failure rewrites the same files. Stream
progress lives in per-table checkpoints.

A refresh recomputes the search for the years with unapplied batches only,
from the stored rows of those years, and writes the rows under
``results/REFRESH=<id>/YEAR=<y>``. A manifest row (YEAR, REFRESH) per
recomputed year then publishes them, and the applied batches are logged.
The current result of a year is the one named by its latest manifest row, so
a refresh that stops half-way publishes nothing and is simply redone, and a
year whose result becomes empty reads as empty. Rows of one year never change
another year's result.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from crashsift.constants import RESULT_COLUMNS
from crashsift.plans.search import SearchParams, project_result, search_vehicles
from crashsift.sources.tables import Release, read_or_none
from crashsift.streaming.sources import read_table_stream

STREAM_TABLES = ("gv", "crash_event", "cdc", "edrcollect", "edrevent")

_DIRTY = StructType(
    [StructField("TABLE_NAME", StringType()), StructField("BATCH", LongType()), StructField("YEAR", IntegerType())]
)
_MANIFEST = StructType([StructField("YEAR", IntegerType()), StructField("REFRESH", LongType())])
_RESULT_TYPES = {
    "CASEID": LongType(), "VEHNO": LongType(), "MAKE": LongType(), "MODEL": LongType(),
    "MODELYR": LongType(), "CDC_DV_MPH": DoubleType(), "EDR_DV_MPH": DoubleType(),
}
_RESULT = StructType(
    [StructField(c, _RESULT_TYPES.get(c, StringType())) for c in RESULT_COLUMNS] + list(_MANIFEST.fields)
)


@dataclass
class StandingSearch:
    """A saved search over release files landing in ``source_dir``, with state in ``state_dir``."""

    spark: SparkSession
    source_dir: str
    state_dir: str
    params: SearchParams
    max_files_per_trigger: int | None = None

    def _path(self, *parts: str) -> str:
        return os.path.join(self.state_dir, *parts)

    def _store(self, table: str):
        def store(batch: DataFrame, batch_id: int) -> None:
            rows = self._path("raw", table, f"BATCH={batch_id}")
            batch.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("YEAR").parquet(rows)
            years = batch.select(
                F.lit(table).alias("TABLE_NAME"), F.lit(batch_id).cast("bigint").alias("BATCH"), "YEAR"
            ).distinct()
            years.write.mode("overwrite").parquet(self._path("dirty", f"{table}-{batch_id}"))

        return store

    def ingest_available(self) -> None:
        """Store every row that has landed so far (one availableNow run per table stream)."""
        queries = []
        for table in STREAM_TABLES:
            stream = read_table_stream(self.spark, self.source_dir, table, self.max_files_per_trigger)
            queries.append(
                stream.writeStream.foreachBatch(self._store(table))
                .option("checkpointLocation", self._path("checkpoints", table))
                .trigger(availableNow=True)
                .start()
            )
        for q in queries:
            q.awaitTermination()

    def _read(self, folder: str, schema: StructType) -> DataFrame:
        """A state folder's Parquet files (one subfolder each), or an empty table before the first write."""
        stored = read_or_none(self.spark, os.path.join(self._path(folder), "*"), schema)
        return self.spark.createDataFrame([], schema) if stored is None else stored

    def pending_years(self) -> list[int]:
        """Release years with stored batches not yet applied to the result."""
        dirty = self._read("dirty", _DIRTY)
        applied = self._read("applied", _DIRTY).select("TABLE_NAME", "BATCH")
        pending = dirty.join(applied, ["TABLE_NAME", "BATCH"], "left_anti")
        return sorted({r["YEAR"] for r in pending.select("YEAR").distinct().collect() if r["YEAR"] is not None})

    def refresh(self) -> list[int]:
        """Recompute the result of the years with new rows; returns those years."""
        dirty = self._read("dirty", _DIRTY)
        applied = self._read("applied", _DIRTY).select("TABLE_NAME", "BATCH")
        pending = dirty.join(applied, ["TABLE_NAME", "BATCH"], "left_anti").cache()
        years = sorted({r["YEAR"] for r in pending.select("YEAR").distinct().collect() if r["YEAR"] is not None})
        if years:
            newest = self._read("manifest", _MANIFEST).agg(F.max("REFRESH")).first()[0]
            refresh_id = (newest or 0) + 1
            stored = Release(self.spark, self._path("raw"))
            rows = search_vehicles(stored, replace(self.params, years=tuple(years)))
            result = project_result(rows, self.params.plane, self.params.viewer_prefix, keep=("YEAR",))
            # Static: a refresh that broke off leaves no rows behind in years that are empty now.
            result.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("YEAR").parquet(
                self._path("results", f"REFRESH={refresh_id}")
            )
            manifest = self.spark.createDataFrame([(y, refresh_id) for y in years], _MANIFEST)
            manifest.write.mode("overwrite").parquet(self._path("manifest", str(refresh_id)))
        pending.select("TABLE_NAME", "BATCH", "YEAR").write.mode("append").parquet(
            self._path("applied", "log")
        )
        pending.unpersist()
        return years

    def result(self) -> DataFrame:
        """The current result: each year's rows from its latest published refresh.

        Empty before the first refresh. Published results that are no longer there are an error.
        """
        manifest = self._read("manifest", _MANIFEST)
        current = manifest.groupBy("YEAR").agg(F.max("REFRESH").alias("REFRESH"))
        # At most one refresh per release year.
        refreshes = sorted({r["REFRESH"] for r in current.collect()})
        if not refreshes:
            return self.spark.createDataFrame([], _RESULT).select(*RESULT_COLUMNS)
        folders = [self._path("results", f"REFRESH={r}") for r in refreshes]
        results = self.spark.read.schema(_RESULT).option("basePath", self._path("results")).parquet(*folders)
        return results.join(F.broadcast(current), ["YEAR", "REFRESH"]).select(*RESULT_COLUMNS)

    def run(self) -> DataFrame:
        """Store what has landed, refresh the touched years and return the current result."""
        self.params.validate()
        self.ingest_available()
        self.refresh()
        return self.result()
