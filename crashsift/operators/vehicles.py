"""One row per vehicle, taken from its first row in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashsift.constants import VEHICLE_KEY

K = list(VEHICLE_KEY)


def first_vehicle_rows(gv: DataFrame, *columns: str) -> DataFrame:
    """Each vehicle key of ``gv`` with ``columns`` from its row with the least SRC_ROW, nulls kept."""
    return gv.groupBy(*K).agg(*[F.min_by(c, "SRC_ROW").alias(c) for c in columns])
