"""How parking spaces per unit relate to the price per square metre, other things held fixed.

The fit has a separate constant for each launch year and zone group. Those constants drop out when every value is taken
relative to the mean of its group, so the slopes follow from the centred second moments within groups. Spark merges such
moments exactly as it merges sums: the fit takes one aggregation, whatever the number of developments or constants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.nulls import nan_to_null, ratio
from .reports import FIRST_YEAR, developments_once

# A slope counts as determined if its variable varies within groups by more than rounding, relative to its size, and
# if the other variable explains less than all but this share of it.
ROUNDING = 1e-12
LEAST_OWN_SHARE = 1e-10


def within_group_moments(rows: DataFrame, groups: list[str], variables: list[str]) -> DataFrame:
    """One row: ``n``, ``groups``, the centred products ``m_<a>_<b>`` summed over groups, and ``size_<a>``, the plain
    sum of squares of each variable."""
    pairs = [(a, b) for i, a in enumerate(variables) for b in variables[i:]]
    centred = rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), *[(F.covar_pop(a, b) * F.count(F.lit(1))).alias(f"m_{a}_{b}") for a, b in pairs],
                                        *[F.sum(F.col(a) * F.col(a)).alias(f"size_{a}") for a in variables])
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in centred.columns if c not in groups]
    return centred.agg(F.count(F.lit(1)).alias("groups"), *totals)


def two_slopes(moments: DataFrame, y: str, first: str, second: str, terms: tuple[str, str]) -> DataFrame:
    """(term, coefficient, std_error, n) of the least-squares fit of ``y`` on two variables with a constant per group."""
    m = lambda a, b: F.col(f"m_{a}_{b}")
    aa, ss, as_, ay, sy, yy = m(first, first), m(second, second), m(first, second), m(first, y), m(second, y), m(y, y)
    det = aa * ss - as_ * as_
    varies = (aa > ROUNDING ** 2 * F.col(f"size_{first}")) & (ss > ROUNDING ** 2 * F.col(f"size_{second}"))
    solved = moments.select("n", "groups", F.when(varies & (det > LEAST_OWN_SHARE * aa * ss), det).alias("det"),
                                                aa.alias("aa"), ss.alias("ss"), as_.alias("as_"), ay.alias("ay"), sy.alias("sy"), yy.alias("yy"))
    slopes = solved.withColumns({"b1": (F.col("ss") * F.col("ay") - F.col("as_") * F.col("sy")) / F.col("det"),
                                 "b2": (F.col("aa") * F.col("sy") - F.col("as_") * F.col("ay")) / F.col("det")})
    rest = F.greatest(F.col("yy") - F.col("b1") * F.col("ay") - F.col("b2") * F.col("sy"), F.lit(0.0))
    freedom = F.col("n") - 2 - F.col("groups")
    variance = F.when(freedom > 0, rest / freedom)

    def row(term: str, slope: str, other: str) -> Column:
        return F.struct(F.lit(term).alias("term"), F.col(slope).alias("coefficient"), F.sqrt(variance * F.col(other) / F.col("det")).alias("std_error"), "n")

    return slopes.select(F.inline(F.array(row(terms[0], "b1", "ss"), row(terms[1], "b2", "aa"))))


def parking_price_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slopes of the log real price per square metre on log unit area and on parking spaces per unit since 2009.

    Developments with an unknown or undefined value are left out. Both slopes are NULL if the data don't determine them.
    """
    dev = developments_once(spark, base_dir).filter(F.col("ano") >= FIRST_YEAR)
    rows = dev.select("ano", "zoneamento_grupo", F.ln(nan_to_null(F.col("preco_m2_deflacionado"))).alias("y"),
                      F.ln(nan_to_null(ratio(F.col("area_util"), F.col("n_unidades")))).alias("a"), ratio(F.col("vagas"), F.col("n_unidades")).alias("s"))
    for c in ("y", "a", "s"):
        rows = rows.filter(F.abs(c) < float("inf"))
    return two_slopes(within_group_moments(rows, ["ano", "zoneamento_grupo"], ["a", "s", "y"]), "y", "a", "s", ("ln_area", "spaces_per_unit"))
