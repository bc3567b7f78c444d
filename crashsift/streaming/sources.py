"""Streaming reads of release tables that arrive as Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from crashsift.sources.tables import RAW_SCHEMAS, path_exists


def read_table_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of table ``name`` as a stream of appended files.

    Files arrive either in a folder of their own (``source_dir/name.parquet/`` or
    ``source_dir/name/``) or beside other tables, named ``name.parquet``, or ``name`` with a
    number or a suffix after a dash or dot (``name-3.parquet``, ``name_2024.parquet``). The explicit schema keeps columns stable across files.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    folder = os.path.join(source_dir, name)
    # Only a folder has entries below its name; a single file of that name is picked up by the pattern.
    if path_exists(spark, f"{folder}.parquet/*"):
        return reader.parquet(f"{folder}.parquet")
    if path_exists(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}{{,-*,.*,[0-9]*,_[0-9]*}}.parquet").parquet(source_dir)
