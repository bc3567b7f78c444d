import pytest
from pyspark.sql import functions as F

from crashsift.operators.components import connected_components
from crashsift.operators.groups import connected_groups
from crashsift.operators.vin_links import near_vins


def test_a_long_chain_and_a_star_within_their_scopes(spark):
    chain = spark.range(1, 400).select(F.lit(1).alias("S"), F.col("id").alias("SRC"), (F.col("id") + 1).alias("DST"))
    star = spark.range(2, 50).select(F.lit(2).alias("S"), F.col("id").alias("SRC"), F.lit(50).cast("long").alias("DST"))
    rows = connected_components(chain.unionByName(star), ["S"]).collect()
    assert {(r.S, r.NODE): r.LABEL for r in rows} == {(1, i): 1 for i in range(1, 401)} | {(2, i): 2 for i in range(2, 51)}


def test_vehicles_without_edges_are_groups_of_one(spark):
    nodes = spark.createDataFrame([(2020, 1, 1), (2020, 1, 2), (2020, 1, 3)], "YEAR int, CASEID long, VEHNO long")
    edges = spark.createDataFrame([(2020, 1, 2, 9), (2020, 1, 9, 2), (2020, 1, 3, 3)], "YEAR int, CASEID long, SRC long, DST long")
    rows = connected_groups(nodes, edges).collect()
    assert sorted((r.VEHNO, r.GROUP_VEHNO, r.GROUP_SIZE) for r in rows) == [(1, 1, 1), (2, 2, 2), (3, 3, 1), (9, 2, 2)]


@pytest.mark.parametrize("scope", [[], ["S"]])
def test_edges_read_apart_are_linked(spark, scope):
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        names = [f"n{i:02}" for i in range(12)]
        edges = spark.createDataFrame([(1, b, a) for a, b in zip(names, names[1:]) if a != "n05"], "S int, SRC string, DST string")
        rows = connected_components(edges.repartition(3), scope).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    assert sorted((r.NODE, r.LABEL) for r in rows) == [(n, "n00" if n <= "n05" else "n06") for n in names]


def test_only_vins_that_share_a_half_are_looked_up_by_position(spark):
    vins = ["ABCDEFGHJKLMNPRST", "ABCDEFGHJKLMNPRS0", "0BCDEFGHJKLMNPRST", "ABCDEFGHJKLMNP00T", "A0CDEFGHJKLMNPRST"]
    rows = near_vins(spark.createDataFrame([(v,) for v in vins], "VIN string"))
    # One exchange for each half: what is looked up by position stays where it is.
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert {(r.SRC, r.DST) for r in rows.collect()} == {(vins[1], vins[0]), (vins[2], vins[0]), (vins[4], vins[0])}


def test_a_case_is_settled_without_rounds_over_the_table(spark, monkeypatch):
    monkeypatch.setattr("crashsift.operators.components._linked_in_rounds", None)
    pairs = spark.range(300).select((F.col("id") % 100).alias("S"), (F.col("id") % 3 + 1).alias("SRC"), (F.col("id") % 3 + 2).alias("DST"))
    rows = connected_components(pairs.repartition(7), ["S"]).collect()
    assert len(rows) == 400 and {r.LABEL for r in rows} == {1}
