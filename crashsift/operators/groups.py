"""Connected groups of vehicles within a case (chains of vehicle-to-vehicle events).

Groups are connected components of an undirected graph whose nodes are
vehicle keys and whose edges are vehicle-to-vehicle event rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashsift.constants import VEHICLE_KEY
from crashsift.operators.contacts import vehicle_test
from crashsift.operators.components import connected_components

K = list(VEHICLE_KEY)


def vehicle_edges(event: DataFrame) -> DataFrame:
    """Undirected vehicle-to-vehicle edges: YEAR, CASEID, SRC (VEHNO), DST (VEHNO), both directions."""
    rows = event.where(F.col("VEHNO").isNotNull() & F.col("OBJCONT").isNotNull() & vehicle_test())
    pairs = rows.select(
        "YEAR",
        "CASEID",
        F.inline(
            F.array(
                F.struct(F.col("VEHNO").alias("SRC"), F.col("OBJCONT").alias("DST")),
                F.struct(F.col("OBJCONT").alias("SRC"), F.col("VEHNO").alias("DST")),
            )
        ),
    )
    return pairs.distinct()


def connected_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every node: key, GROUP_VEHNO (smallest VEHNO in the group), GROUP_SIZE.

    ``nodes`` holds vehicle keys; edge ends are added as nodes. Only linked vehicles take part in
    the rounds; a vehicle without edges is a group of its own.
    """
    case = ["YEAR", "CASEID"]
    linked = connected_components(edges, case).select(*case, F.col("NODE").alias("VEHNO"), "LABEL")
    # Ends linked with another vehicle are in ``linked``; these are linked with themselves alone.
    ends = edges.where("SRC = DST").select(*case, F.col("SRC").alias("VEHNO"))
    alone = nodes.select(*K).unionByName(ends).withColumn("LABEL", F.lit(None).cast(linked.schema["LABEL"].dataType))
    # One exchange by case serves both the vehicles and their groups.
    labels = (
        alone.unionByName(linked).dropna(subset=K).repartition(*case)
        .groupBy(*K).agg(F.coalesce(F.min("LABEL"), "VEHNO").alias("GROUP_VEHNO"))
    )
    size = F.count(F.lit(1)).over(Window.partitionBy(*case, "GROUP_VEHNO"))
    return labels.select(*K, "GROUP_VEHNO", size.alias("GROUP_SIZE"))
