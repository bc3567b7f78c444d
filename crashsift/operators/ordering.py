"""Display order: consecutive positions 1..n over a sorted result, computed in parallel.

A global ``row_number()`` window would move the whole result into one task.
Instead the rows are range-partitioned and sorted on the order keys, the
sorted partitions are checkpointed (so every later read sees the same rows in
the same partitions), each partition's row count is taken, and a row's
position is its partition's offset plus its index within the partition. Only
the per-partition counts (one row per partition) meet in one place.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashsift.session import checkpoint_root

_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def display_order() -> list[Column]:
    """Search display order: recorder values first by value, then the rest by CDC value.

    Rows with an EDR value come first, ascending by it; the others follow
    ascending by CDC value with nulls last; ties break on CASEID, VEHNO.
    """
    edr, cdc = F.col("EDR_DV_MPH"), F.col("CDC_DV_MPH")
    return [
        edr.isNull().asc(),
        F.when(edr.isNotNull(), edr).otherwise(cdc).asc_nulls_last(),
        F.col("CASEID").asc_nulls_last(),
        F.col("VEHNO").asc_nulls_last(),
    ]


def with_position(df: DataFrame, order: Sequence[Column], name: str = "POSITION") -> DataFrame:
    """``df`` with a 1-based bigint column ``name`` following ``order`` (ties in any order).

    A random last sort key spreads rows tied on every key (such as repeated
    copies of one row) over several ranges instead of one task.
    """
    checkpoint_root(df.sparkSession)
    keys = [*order, F.col("_TIE").asc()]
    tied = df.withColumn("_TIE", F.rand(17))
    ordered = tied.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_TIE").checkpoint(eager=True)
    tagged = ordered.withColumn("_ROW_ID", F.monotonically_increasing_id()).withColumn(
        "_PART", F.shiftright(F.col("_ROW_ID"), _SHIFT)
    )
    counts = tagged.groupBy("_PART").agg(F.count(F.lit(1)).alias("_N"))
    offsets = counts.select(
        "_PART",
        (F.sum("_N").over(Window.orderBy("_PART").rowsBetween(Window.unboundedPreceding, -1))).alias("_OFFSET"),
    )
    # One row per partition of the sorted result.
    placed = tagged.join(F.broadcast(offsets), "_PART")
    index = F.col("_ROW_ID") - F.shiftleft(F.col("_PART"), _SHIFT)
    position = (F.coalesce(F.col("_OFFSET"), F.lit(0)) + index + 1).cast("bigint")
    return placed.withColumn(name, position).drop("_ROW_ID", "_PART", "_OFFSET")
