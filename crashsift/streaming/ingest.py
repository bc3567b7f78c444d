"""Keep a typed vehicle table current as gv release rows arrive.

The stream reads gv files as they land, types every row (bigint codes, clean
VIN) and appends it to a YEAR-partitioned Parquet table with Spark's file
sink. Progress lives in the checkpoint folder, and the sink's commit log makes
each micro-batch visible exactly once, so a job stopped and restarted between
(or during) batches neither loses nor doubles rows. Late rows (an older
SRC_ROW or another year after newer ones) are appended like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from crashsift.sources.tables import TYPED_SCHEMAS, typed_table
from crashsift.streaming.sources import read_table_stream

VEHICLE_TABLE_COLUMNS = ("YEAR", "SRC_ROW", "CASEID", "VEHNO", "MAKE", "MODEL", "MODELYR", "VIN")


def typed_vehicles(stream: DataFrame) -> DataFrame:
    """The typed vehicle columns of a raw gv stream."""
    return typed_table(stream.select(*VEHICLE_TABLE_COLUMNS), "gv")


def start_vehicle_ingest(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest stream; ``available_now`` processes what has landed and stops."""
    stream = typed_vehicles(read_table_stream(spark, source_dir, "gv", max_files_per_trigger))
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("YEAR")
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(table_dir)


def read_vehicle_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested vehicle table (only committed micro-batches are visible), empty before the first row."""
    typed = TYPED_SCHEMAS["gv"]
    return spark.read.schema(StructType([typed[c] for c in VEHICLE_TABLE_COLUMNS])).parquet(table_dir).select(*VEHICLE_TABLE_COLUMNS)
