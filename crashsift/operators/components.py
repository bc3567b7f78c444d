"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashsift.session import checkpoint_root


def _smallest_reachable(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """The smallest number that each of ``size`` numbers reaches over the links left[i]-right[i]."""
    label = np.arange(size)
    while True:
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            return label
        left, right = left[apart], right[apart]
        np.minimum.at(label, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (label[label] != label).any():
            label = label[label]


def _linked_in_batch(batch: pa.RecordBatch, scope: list[str]) -> pa.RecordBatch:
    """Every node of the batch's edges with the smallest node that it reaches over these edges alone."""
    n = batch.num_rows
    nodes = pa.concat_arrays([batch.column("SRC"), batch.column("DST")])
    distinct = nodes.unique()
    distinct = distinct.take(pc.array_sort_indices(distinct))
    key = np.zeros(n, np.int64)
    for name in scope:
        codes = batch.column(name).dictionary_encode("encode").indices.to_numpy()
        key = np.unique(key * n + codes, return_inverse=True)[1]
    # Nodes are numbered by scope and then in their own order.
    numbers = np.tile(key, 2) * len(distinct) + pc.index_in(nodes, distinct).to_numpy()
    _, first, number = np.unique(numbers, return_index=True, return_inverse=True)
    label = _smallest_reachable(number[:n], number[n:], len(first))
    columns = [batch.column(name).take(pa.array(first % n)) for name in scope]
    return pa.RecordBatch.from_arrays([*columns, nodes.take(pa.array(first)), nodes.take(pa.array(first[label]))], [*scope, "NODE", "LABEL"])


def connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """The smallest node that each edge end can reach: scope columns, NODE, LABEL.

    ``edges`` has SRC and DST and the ``scope`` columns, within which nodes are told apart and
    linked. Nodes without edges are not listed. Edges that are read together are settled at once;
    with a scope, its edges are brought together first. Only where a node got several labels that
    way do these labels have to be linked in rounds over the whole table.
    """
    spark, scope = edges.sparkSession, list(scope)
    linked = edges.where(F.col("SRC") != F.col("DST")).select(*scope, "SRC", "DST")
    if scope:
        linked = linked.repartition(*scope).sortWithinPartitions(*scope)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _linked_in_batch(batch, scope)

    kinds = linked.schema
    schema = StructType([*(kinds[name] for name in scope), *StructType().add("NODE", kinds["SRC"].dataType).add("LABEL", kinds["SRC"].dataType)])
    of_node = Window.partitionBy(*scope, "NODE").orderBy("LABEL")
    found = linked.mapInArrow(settle, schema).withColumn("BEFORE", F.lag("LABEL").over(of_node))
    # Written once, as the labels and the links between them are both read from it.
    path = f"{checkpoint_root(spark).rstrip('/')}/components-{uuid.uuid4().hex}"
    found.where("BEFORE IS NULL OR BEFORE < LABEL").write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)
    labels = found.where("BEFORE IS NULL").drop("BEFORE")
    apart = found.where("BEFORE IS NOT NULL").select(*scope, F.col("BEFORE").alias("SRC"), F.col("LABEL").alias("DST"))
    if apart.isEmpty():
        return labels
    further = _linked_in_rounds(apart, scope).select(*scope, F.col("NODE").alias("LABEL"), F.col("LABEL").alias("FURTHER"))
    return labels.join(further, [*scope, "LABEL"], "left").select(*scope, "NODE", F.coalesce("FURTHER", "LABEL").alias("LABEL"))


def _linked_in_rounds(linked: DataFrame, scope: list[str]) -> DataFrame:
    """The smallest node that each edge end can reach, by joins.

    Each round takes the smallest label among a node and its neighbours, then that label's own
    label, so that even long chains settle in about as many rounds as their length has binary
    digits. Rounds go on until nothing changes; each is checkpointed, which cuts the lineage.
    """
    # Both directions, once: every round joins them again.
    edges = linked.select(*scope, F.col("SRC").alias("NODE"), F.col("DST").alias("TO"))
    edges = edges.unionByName(linked.select(*scope, F.col("DST").alias("NODE"), F.col("SRC").alias("TO"))).distinct().checkpoint()
    labels = edges.groupBy(*scope, "NODE").agg(F.least("NODE", F.min("TO")).alias("LABEL")).checkpoint()
    while True:
        offered = edges.join(labels, [*scope, "NODE"]).select(*scope, F.col("TO").alias("NODE"), "LABEL", F.lit(None).cast(labels.schema["LABEL"].dataType).alias("OLD"))
        nearest = labels.withColumn("OLD", F.col("LABEL")).unionByName(offered).groupBy(*scope, "NODE").agg(F.min("LABEL").alias("LABEL"), F.max("OLD").alias("OLD"))
        jump = labels.select(*scope, F.col("NODE").alias("LABEL"), F.col("LABEL").alias("FURTHER"))
        updated = nearest.join(jump, [*scope, "LABEL"], "left").select(*scope, "NODE", F.least("LABEL", "FURTHER").alias("LABEL"), "OLD").checkpoint()
        labels = updated.drop("OLD")
        if updated.where(F.col("LABEL") < F.col("OLD")).isEmpty():
            return labels
