"""Summaries over reconciled delta-V tables: notes, disagreements, quantiles, calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashsift.constants import NOTE_CONFIRMED, NOTE_MATCHED, VEHICLE_KEY

K = list(VEHICLE_KEY)

# Notes under which a recorder value is trusted enough to calibrate against.
TRUSTED_NOTES = (NOTE_CONFIRMED, NOTE_MATCHED)


def vehicle_make(gv: DataFrame) -> DataFrame:
    """Each vehicle key's MAKE from its first gv row in file order among rows with a make."""
    return gv.where(F.col("MAKE").isNotNull()).groupBy(*K).agg(F.min_by("MAKE", "SRC_ROW").alias("MAKE"))


def note_counts(edr: DataFrame) -> DataFrame:
    """Per YEAR and EDR_NOTE (null included): VEHICLES and WITH_VALUE."""
    return edr.groupBy("YEAR", "EDR_NOTE").agg(
        F.count(F.lit(1)).alias("VEHICLES"), F.count("EDR_DV_MPH").alias("WITH_VALUE")
    )


def difference_by_make(values: DataFrame, makes: DataFrame) -> DataFrame:
    """Per MAKE: VEHICLES with both values, MEAN_DIFF, MEAN_ABS_DIFF, MAX_ABS_DIFF (CDC - EDR)."""
    both = values.where(F.col("CDC_DV_MPH").isNotNull() & F.col("EDR_DV_MPH").isNotNull())
    diff = F.col("CDC_DV_MPH") - F.col("EDR_DV_MPH")
    return both.join(makes, K).groupBy("MAKE").agg(
        F.count(F.lit(1)).alias("VEHICLES"),
        F.avg(diff).alias("MEAN_DIFF"),
        F.avg(F.abs(diff)).alias("MEAN_ABS_DIFF"),
        F.max(F.abs(diff)).alias("MAX_ABS_DIFF"),
    )


def quantiles_by(values: DataFrame, group_cols, value_col: str, accuracy: int = 10000) -> DataFrame:
    """Per group: N (exact) and approximate P50 and P90 of ``value_col``.

    ``percentile_approx`` keeps a mergeable sketch per group, so a large group
    is summarised map-side; rank error is about 1/``accuracy``.
    """
    v = F.col(value_col)
    q = F.percentile_approx(v, [0.5, 0.9], accuracy)
    return (
        values.where(v.isNotNull())
        .groupBy(*group_cols)
        .agg(F.count(F.lit(1)).alias("N"), q.alias("_Q"))
        .select(*group_cols, "N", F.col("_Q")[0].alias("P50"), F.col("_Q")[1].alias("P90"))
    )


def approx_cases_by_make(gv: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per MAKE: approximate count of distinct cases (YEAR, CASEID) with a vehicle of that make."""
    case = F.struct("YEAR", "CASEID")
    return gv.where(F.col("MAKE").isNotNull()).groupBy("MAKE").agg(
        F.approx_count_distinct(case, rsd).alias("CASES")
    )


def linear_fit(points: DataFrame, group_col: str, y: str, x: str) -> DataFrame:
    """Per group: N, INTERCEPT, SLOPE, R2 of the least-squares line y = INTERCEPT + SLOPE * x.

    Null coefficients when N < 2 or all x are equal. Built from mergeable
    regression aggregates, computed map-side.
    """
    fit = points.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("N"),
        F.regr_intercept(F.col(y), F.col(x)).alias("_B0"),
        F.regr_slope(F.col(y), F.col(x)).alias("_B1"),
        F.regr_r2(F.col(y), F.col(x)).alias("_R2"),
        (F.min(x) == F.max(x)).alias("_FLAT"),
    )
    ok = (F.col("N") >= 2) & ~F.col("_FLAT")
    return fit.select(
        group_col,
        "N",
        F.when(ok, F.col("_B0")).alias("INTERCEPT"),
        F.when(ok, F.col("_B1")).alias("SLOPE"),
        F.when(ok, F.col("_R2")).alias("R2"),
    )
