"""Row filters of the vehicle search.

Filters compare stored numbers "as numbers", so they work on the raw double
columns (where they reach the Parquet scan as pushed filters) and on typed
bigint columns alike. NaN never passes: Spark treats NaN as larger than every
number, so bounds on a double column also test ``isnan``.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from crashsift.constants import RELEASE_YEARS


def year_set(years: Iterable[int] | None) -> tuple[int, ...]:
    """Release years to search: ``None`` means all, a list counts as a set."""
    if years is None:
        return RELEASE_YEARS
    return tuple(sorted({int(y) for y in years}))


def filter_years(df: DataFrame, years: Iterable[int] | None) -> DataFrame:
    """Keep rows of the chosen release years (partition-pruned on YEAR)."""
    chosen = year_set(years)
    if not chosen:
        return df.where(F.lit(False))
    return df.where(F.col("YEAR").isin(list(chosen)))


def _not_nan(df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return ~F.isnan(F.col(name))
    return F.lit(True)


def _codes(value: int | Iterable[int]) -> list[int]:
    if isinstance(value, (int, float)):
        return [int(value)]
    return sorted({int(v) for v in value})


def filter_make_model(
    df: DataFrame,
    make: int | Iterable[int],
    model: int | Iterable[int] | None = None,
    columns: tuple[str, str] = ("MAKE", "MODEL"),
) -> DataFrame:
    """Keep vehicle rows of one make (or several) and optionally one model.

    ``columns`` name the make and model codes, for example those of the VPIC coding system.
    Null and NaN never match. Repeated rows are kept.
    """
    makes = _codes(make)
    cond = F.col(columns[0]).isin(makes)
    if model is not None:
        models = _codes(model)
        cond &= F.col(columns[1]).isin(models)
    return df.where(cond)


def filter_model_year(
    df: DataFrame, minimum: int | None = None, maximum: int | None = None
) -> DataFrame:
    """Keep vehicle rows whose MODELYR lies within optional inclusive bounds.

    A null or NaN model year fails every bound; no code is treated as unknown.
    """
    if minimum is None and maximum is None:
        return df
    cond = _not_nan(df, "MODELYR")
    if minimum is not None:
        cond = (F.col("MODELYR") >= minimum) & cond
    if maximum is not None:
        cond = (F.col("MODELYR") <= maximum) & cond
    return df.where(cond)


def filter_has_delta_v(df: DataFrame) -> DataFrame:
    """Drop rows with neither a damage-based nor a recorder delta-V (0.0 counts)."""
    return df.where(F.col("CDC_DV_MPH").isNotNull() | F.col("EDR_DV_MPH").isNotNull())


def preferred_delta_v() -> Column:
    """The value delta-V bounds apply to: CDC when present, else EDR."""
    return F.coalesce(F.col("CDC_DV_MPH"), F.col("EDR_DV_MPH"))


def filter_delta_v_range(
    df: DataFrame, minimum: float | None = None, maximum: float | None = None
) -> DataFrame:
    """Keep rows whose preferred delta-V lies within inclusive mph bounds.

    An in-range recorder value does not rescue an out-of-range CDC value.
    Zero is a real bound.
    """
    if minimum is None and maximum is None:
        return df
    v = preferred_delta_v()
    cond = v.isNotNull()
    if minimum is not None:
        cond &= v >= F.lit(float(minimum))
    if maximum is not None:
        cond &= v <= F.lit(float(maximum))
    return df.where(cond)
