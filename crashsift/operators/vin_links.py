"""Link vehicles whose VINs differ by at most one mistyped character."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashsift.functions.text import clean_text
from crashsift.operators.components import connected_components

VIN_LENGTH = 17


def normalised_vin(vin):
    """A VIN without outer white space and with a-z in upper case."""
    lower = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(clean_text(vin), lower, lower.upper())


def near_vins(vins: DataFrame) -> DataFrame:
    """SRC and DST: links that join VINs differing in one position, directly or through others.

    Two such VINs agree in all odd or in all even positions. So VINs meet once by each half, and
    only those that share it with another are looked up once more for every position of the other
    half, with that position left out. Every second position is taken, as neighbouring ones name
    maker and model, which a great many vehicles share.
    """

    def characters(positions):
        return F.concat(*(F.substring("VIN", i, 1) for i in positions))

    def alike(half, others):
        sharing = vins.select("VIN", characters(half).alias("HALF")).withColumn("VINS", F.count(F.lit(1)).over(Window.partitionBy("HALF"))).where("VINS > 1")
        without_one = F.array(*(F.struct(F.lit(i).alias("AT"), characters(j for j in others if j != i).alias("REST")) for i in others))
        first = F.min("VIN").over(Window.partitionBy("HALF", "AT", "REST"))
        return sharing.select("VIN", "HALF", F.inline(without_one)).select(first.alias("SRC"), F.col("VIN").alias("DST")).where("SRC < DST")

    odd, even = range(1, VIN_LENGTH + 1, 2), range(2, VIN_LENGTH + 1, 2)
    return alike(odd, even).unionByName(alike(even, odd))


def repeat_vehicles(sightings: DataFrame) -> DataFrame:
    """The ``sightings`` whose VIN matches another one's, with GROUP_VIN and GROUP_SIZE.

    VINs match when they differ in at most one of their 17 positions; matches link into groups,
    named by their smallest VIN. Only VINs of exactly 17 characters take part; letter case and outer
    white space don't matter. ``VIN`` is returned as compared.
    """
    sightings = sightings.withColumn("VIN", normalised_vin("VIN")).where(F.length("VIN") == VIN_LENGTH)
    counts = sightings.groupBy("VIN").agg(F.count(F.lit(1)).alias("SIGHTINGS"))
    linked = connected_components(near_vins(counts)).select(F.col("NODE").alias("VIN"), "LABEL")
    named = counts.join(linked, "VIN", "left").where("LABEL IS NOT NULL OR SIGHTINGS > 1").withColumn("GROUP_VIN", F.coalesce("LABEL", "VIN"))
    groups = named.select("VIN", "GROUP_VIN", F.sum("SIGHTINGS").over(Window.partitionBy("GROUP_VIN")).alias("GROUP_SIZE"))
    return sightings.join(groups, "VIN").select(*sightings.columns, "GROUP_VIN", "GROUP_SIZE")
