"""Fill in VPIC codes for releases that have only the legacy make and model codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashsift.constants import VEHICLE_KEY

_LEGACY = ["MAKE", "MODEL"]
_VPIC = ["VPICMAKE", "VPICMODEL"]


def vpic_equivalents(gv: DataFrame) -> DataFrame:
    """For each legacy (MAKE, MODEL), the VPIC pair that most distinct vehicles carry with it.

    Ties go to the smaller VPICMAKE, then the smaller VPICMODEL. Repeated rows count once.
    """
    votes = gv.dropna(subset=_LEGACY + _VPIC).select(*VEHICLE_KEY, *_LEGACY, *_VPIC).distinct()
    counts = votes.groupBy(*_LEGACY, *_VPIC).agg(F.count(F.lit(1)).alias("VEHICLES"))
    best = F.min(F.struct((-F.col("VEHICLES")).alias("RANK"), *_VPIC))
    return counts.groupBy(*_LEGACY).agg(best.alias("BEST")).select(*_LEGACY, *[f"BEST.{c}" for c in _VPIC])


def complete_vpic_codes(gv: DataFrame) -> DataFrame:
    """Every row of typed ``gv`` with VPIC codes and where they come from.

    'recorded': the row has at least one code and keeps what it has. 'inferred': it has neither and
    takes the pair its legacy codes stand for. 'none': there is nothing to infer from.
    """
    inferred = vpic_equivalents(gv).select(*_LEGACY, *[F.col(c).alias(f"INFERRED_{c}") for c in _VPIC])
    recorded = F.col("VPICMAKE").isNotNull() | F.col("VPICMODEL").isNotNull()
    source = F.when(recorded, "recorded").when(F.col("INFERRED_VPICMAKE").isNotNull(), "inferred").otherwise("none")
    return gv.join(inferred, _LEGACY, "left").select(
        "YEAR",
        "SRC_ROW",
        *[F.when(recorded, F.col(c)).otherwise(F.col(f"INFERRED_{c}")).alias(c) for c in _VPIC],
        source.alias("VPIC_SOURCE"),
    )
