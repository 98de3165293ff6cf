"""Categorical columns: folding levels, level order, and report output sorted by level.

A category stays a string column; its level order is data, computed with distributed operators (a
global row number over the distinct values), never by collecting values on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .numbering import exact_quantiles, global_row_number


def collapse_levels(c: Column, other: str, drop: list[str] | None = None, keep: list[str] | None = None) -> Column:
    """Fold the ``drop`` levels (or every level not in ``keep``) into ``other``; NULL stays NULL."""
    if (drop is None) == (keep is None):
        raise ValueError("give exactly one of drop and keep")
    folded = c.isin(drop) if drop is not None else ~c.isin(keep)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(folded, F.lit(other)).otherwise(c)


def fixed_order_key(c: Column, levels: list[str]) -> Column:
    """Sort key: the listed levels first in their order, then other values by text, NULL last."""
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), c)
    return F.struct(F.when(c.isNull(), 2).when(pos > 0, 0).otherwise(1).alias("tier"),
                    F.when(pos > 0, pos).alias("pos"), c.alias("value"))


def level_numbers(df: DataFrame, col: str, key: Column, out: str = "level") -> DataFrame:
    """Number the distinct values of ``col`` 1..k in the order of ``key`` (an expression of ``col``)."""
    values = df.select(col).distinct().withColumn("_key", key)
    return global_row_number(values, ["_key"], out).drop("_key").withColumn(out, F.col(out).cast("int"))


def reorder_by_median(df: DataFrame, col: str, value: str, out: str = "level") -> DataFrame:
    """Levels of ``col`` ordered by the median of ``value`` (NULLs ignored; NULL medians last, ties by
    text), with that median as ``median_<value>``."""
    levels = df.select(col).distinct()
    med = exact_quantiles(df, [col], value, {"_median": 0.5}).drop("n")
    with_med = levels.join(med, levels[col].eqNullSafe(med[col]), "left").select(levels[col], "_median")
    key = F.struct(F.col("_median").isNull().alias("nulls_last"), F.col("_median").alias("m"), F.col(col).alias("v"))
    ranked = global_row_number(with_med.withColumn("_key", key), ["_key"], out).drop("_key")
    return ranked.withColumnRenamed("_median", f"median_{value}").withColumn(out, F.col(out).cast("int"))


def first_appearance_levels(df: DataFrame, col: str, order_col: str, out: str = "level") -> DataFrame:
    """Levels of ``col`` numbered by the position of their first row in ``order_col`` order."""
    firsts = df.groupBy(col).agg(F.min(order_col).alias("_first"))
    return global_row_number(firsts, ["_first"], out).drop("_first").withColumn(out, F.col(out).cast("int"))


def sort_groups(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Report output in key order, NULL keys last (the order summaries are read in)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return df.orderBy(*[c.asc_nulls_last() for c in cols])


def reverse_levels(levels: DataFrame, level_col: str = "level") -> DataFrame:
    """The same levels numbered from the other end (k of n becomes n + 1 - k)."""
    n = levels.agg(F.max(level_col)).first()[0] or 0
    return levels.withColumn(level_col, (F.lit(n + 1) - F.col(level_col)).cast("int"))
