"""Medians with intervals that respect that vehicles of one case belong together."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Standard normal quantile of a two-sided 95% interval.
Z_95 = 1.959964


def median_intervals(values: DataFrame, group: Sequence[str], cluster: Sequence[str], value: str) -> DataFrame:
    """Per group: VEHICLES, CASES, MEDIAN (the lower one) and its 95% interval LOW to HIGH.

    The interval is that of drawing whole clusters with replacement, as many as there are, and taking
    each draw's median. No draws are made: such a median is at most x when, over the drawn clusters,
    the values up to x make up at least half. The sum of 'up to x' minus 'above x' over independent
    draws is nearly normal, and its mean and variance follow from one pass over the values. Below
    about a hundred clusters the interval is a rough one; it always spans the median.
    """
    group, cluster = list(group), list(cluster)
    counts = values.where(F.col(value).isNotNull()).groupBy(*group, *cluster, F.col(value).alias("X")).agg(F.count(F.lit(1)).alias("N"))
    case = Window.partitionBy(*group, *cluster)
    steps = counts.select(
        *group,
        "X",
        "N",
        F.sum("N").over(case).alias("SIZE"),
        F.sum("N").over(case.orderBy("X")).alias("UP_TO"),
    ).select(
        *group,
        "X",
        "N",
        # Each cluster adds itself once, at its largest value.
        F.when(F.col("UP_TO") == F.col("SIZE"), F.col("SIZE")).alias("SIZE"),
        # By how much the square of the cluster's 'up to x' minus 'above x' grows at x.
        (4 * F.col("N") * (2 * F.col("UP_TO") - F.col("N") - F.col("SIZE"))).alias("SQUARE_STEP"),
    )
    # One row per different value: few, however many vehicles a group has.
    by_value = steps.groupBy(*group, "X").agg(
        F.sum("N").alias("N"), F.sum("SQUARE_STEP").alias("SQUARE_STEP"),
        F.count("SIZE").alias("CASES"), F.sum(F.col("SIZE") * F.col("SIZE")).alias("SQUARES"), F.sum(F.col("SIZE") % 2).alias("ODD"),
    )
    whole, so_far = Window.partitionBy(*group), Window.partitionBy(*group).orderBy("X")
    sums = by_value.select(
        *group,
        "X",
        F.sum("N").over(whole).alias("VEHICLES"),
        F.sum("CASES").over(whole).alias("CASES"),
        F.sum("ODD").over(whole).alias("ODD"),
        (2 * F.sum("N").over(so_far) - F.sum("N").over(whole)).alias("BALANCE"),
        (F.sum("SQUARES").over(whole) + F.sum("SQUARE_STEP").over(so_far)).alias("SQUARES"),
    )
    # The sum moves in steps of two when all sizes are odd or all even; its border with the next
    # value below zero lies half a step down.
    border = F.when((F.col("ODD") == F.col("CASES")) & (F.col("CASES") % 2 == 1), 0.0).when(
        (F.col("ODD") == F.col("CASES")) | (F.col("ODD") == 0), 1.0
    ).otherwise(0.5)
    spread = F.sqrt(F.greatest(F.lit(0.0), F.col("SQUARES") - F.col("BALANCE") * F.col("BALANCE") / F.col("CASES")))

    def first_where(condition):
        return F.min(F.when(condition, F.col("X")))

    return sums.groupBy(*group).agg(
        F.first("VEHICLES").alias("VEHICLES"),
        F.first("CASES").alias("CASES"),
        first_where(F.col("BALANCE") >= 0).alias("MEDIAN"),
        first_where(F.col("BALANCE") + border >= -Z_95 * spread).alias("LOW"),
        F.coalesce(first_where((F.col("BALANCE") >= 0) & (F.col("BALANCE") + border >= Z_95 * spread)), F.max("X")).alias("HIGH"),
    )
