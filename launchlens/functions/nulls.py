"""Aggregates and scalars with the missing-value rules of the analysis.

Spark's ``sum``/``avg``/``min``/``max`` skip NULLs. The analysis instead treats a total as unknown as
soon as one input is unknown, and reads NaN as unknown. These helpers express that with built-in
aggregates only, so partial (map-side) aggregation still applies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.when(~F.isnan(c), c)


def _all_known(c: Column) -> Column:
    return F.count(F.lit(1)) == F.count(c)


def strict_sum(c: Column) -> Column:
    """Sum that is NULL when any input is NULL; 0 over rows that only contribute zeros."""
    return F.when(_all_known(c), F.sum(c))


def strict_avg(c: Column) -> Column:
    return F.when(_all_known(c), F.avg(c))


def strict_min(c: Column) -> Column:
    return F.when(_all_known(c), F.min(c))


def strict_max(c: Column) -> Column:
    return F.when(_all_known(c), F.max(c))


def ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when the denominator is 0 or either side is NULL."""
    return F.when(den != 0, num / den)


def larger_of(a: Column, b: Column) -> Column:
    """The larger of two values; NULL when either is NULL (unlike ``greatest``)."""
    return F.when(a >= b, a).when(a < b, b)


def round_half_even(c: Column, digits: int = 0) -> Column:
    return F.bround(c, digits)
