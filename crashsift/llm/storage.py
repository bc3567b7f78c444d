"""Written intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from crashsift.session import checkpoint_root


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: a later failure rereads these files instead of recomputing. The files stay
    as long as the session may read them; the shared folder's own clean-up removes them.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/llm/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
