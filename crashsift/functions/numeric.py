"""Numeric codes, measurements and delta-V arithmetic as Spark column expressions.

The release files store every number as a double in which NaN and null both mean
"missing". Codes are turned into whole numbers and measurements keep their
double values with NaN as null, so that later comparisons never meet a NaN
(Spark orders NaN above every number, so ``NaN >= 5`` would hold).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashsift.constants import (
    CDC_UNKNOWN_DV,
    EDR_SENTINELS,
    KMH_TO_MPH,
    RELATED_EVENT_EXTRA,
    RELATED_EVENT_RANGE,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_code(col: Column | str) -> Column:
    """A whole-number code: null and NaN give null, whole numbers their integer.

    Codes meaning "unknown" (99, 999, 9999, ...) stay numbers. A value too large
    for a long gives null instead of failing the job. Such values and NaN, which sorts above every
    number, are left out before the cast, as each failed cast costs many times a good one.
    """
    c = _col(col)
    return F.when(c.between(F.lit(-(2.0**63)), F.lit(2.0**63)), c).try_cast("bigint")


def as_measure(col: Column | str) -> Column:
    """A measurement as a double with NaN turned into null."""
    c = _col(col).cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))


def valid_cdc_dv(col: Column | str) -> Column:
    """True when a damage-based delta-V is usable: not null, not NaN, not 999."""
    c = _col(col)
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(CDC_UNKNOWN_DV))


def kmh_to_mph(col: Column | str) -> Column:
    """km/h to mph, rounded once to one decimal, halves away from zero."""
    return F.round(_col(col) * F.lit(KMH_TO_MPH).cast("double"), 1)


def is_edr_sentinel(col: Column | str) -> Column:
    """True when a recorder component holds an invalid-reading code (888, 997).

    A missing component is not a sentinel, so null and NaN give false.
    """
    return F.coalesce(_col(col).isin(*EDR_SENTINELS), F.lit(False))


def edr_component(col: Column | str) -> Column:
    """A recorder component with sentinels, null and NaN turned into null."""
    c = as_measure(col)
    return F.when(~c.isin(*EDR_SENTINELS), c)


def edr_resultant(long_col: Column | str, lat_col: Column | str) -> Column:
    """Magnitude of a recorded delta-V from its two components, in km/h.

    Both valid: sqrt(long^2 + lat^2). One sentinel and one valid: the absolute
    value of the valid one. Both sentinels, or any component missing: null.
    Missing differs from a sentinel: (888, null) is null, not |null|.
    """
    lo, la = as_measure(long_col), as_measure(lat_col)
    lo_sent, la_sent = is_edr_sentinel(lo), is_edr_sentinel(la)
    return (
        F.when(lo.isNull() | la.isNull(), F.lit(None).cast("double"))
        .when(lo_sent & la_sent, F.lit(None).cast("double"))
        .when(lo_sent, F.abs(la))
        .when(la_sent, F.abs(lo))
        .otherwise(F.sqrt(lo * lo + la * la))
    )


def is_related_event(col: Column | str) -> Column:
    """True when a CDCEVENT code ties a recorded event to the crash (1-30, 95)."""
    c = _col(col)
    lo, hi = RELATED_EVENT_RANGE
    return F.coalesce(c.between(lo, hi) | (c == RELATED_EVENT_EXTRA), F.lit(False))


def case_url(caseid: Column | str, prefix: str) -> Column:
    """Viewer link: ``prefix`` followed by the case id in plain decimal digits."""
    return F.concat(F.lit(prefix), _col(caseid).cast("bigint").cast("string"))
