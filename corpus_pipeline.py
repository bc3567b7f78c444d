"""Prepare a corpus for training: five stages, each on what the one before it kept.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last return the
columns of ``documents``. ``run`` writes each stage's result and reads it back for the next.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from crashsift.llm import contamination, credentials, languages, near_duplicates, pieces
from crashsift.llm.storage import written


#: Most bytes of text that reach a Python worker at once. Workers keep the memory of their largest batch.
BATCH_BYTES = 4 << 20


def in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The stage with the session set to batches of ``BATCH_BYTES``, also for when its result is read."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        return stage(spark, docs, data_dir)

    return run_stage


@in_small_batches
def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in any language."""
    return languages.known_language(docs)


@in_small_batches
def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return near_duplicates.without_near_duplicates(docs)


@in_small_batches
def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return contamination.without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


@in_small_batches
def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return credentials.mask_credentials(docs)


@in_small_batches
def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id and piece numbers of every document."""
    return pieces.encode(docs, pieces.read_model())


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("mask_secrets", mask_secrets),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece numbers of what is left of ``documents`` after all stages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
