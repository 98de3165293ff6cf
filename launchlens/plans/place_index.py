"""Real prices over the years at the same places.

The fit gives every location and every year a constant. Taken relative to the mean of their location, log prices no
longer depend on its constant, and what remains is one equation for each year. Spark sums these equations over all
locations; the driver solves them, which takes one row for each pair of years.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .developments import RESIDENTIAL
from .inputs import current, table
from .launches import deflate, located
from .reports import FIRST_YEAR


def repeated_places(rows: DataFrame) -> DataFrame:
    """Locations with prices in two or more years: for each an array ``years`` of (ano, n, mean log price)."""
    yearly = rows.groupBy("x", "y", "ano").agg(F.count(F.lit(1)).alias("n"), F.avg("log_price").alias("mean"))
    return yearly.groupBy("x", "y").agg(F.collect_list(F.struct("ano", "n", "mean")).alias("years")).filter(F.size("years") > 1)


def year_equations(places: DataFrame) -> DataFrame:
    """(ano, other, weight, gain, n_launches, n_locations): the normal equations of the year constants.

    ``weight`` belongs to the constant of ``other`` in the equation of ``ano``. The rest stands where both are equal.
    """
    total = F.aggregate("years", F.lit(0).cast("long"), lambda a, v: a + v["n"])
    level = F.aggregate("years", F.lit(0.0), lambda a, v: a + v["n"] * v["mean"]) / F.col("total")
    rows = places.withColumn("total", total).withColumn("level", level)
    rows = rows.select("years", "total", "level", F.explode("years").alias("a")).select("total", "level", "a", F.explode("years").alias("b"))
    same = F.col("a.ano") == F.col("b.ano")
    own = F.when(same, F.col("a.n")).otherwise(0)
    return rows.groupBy(F.col("a.ano").alias("ano"), F.col("b.ano").alias("other")).agg(
        F.sum(own - F.col("a.n") * F.col("b.n") / F.col("total")).alias("weight"),
        F.sum(own * (F.col("a.mean") - F.col("level"))).alias("gain"),
        F.sum(own).cast("long").alias("n_launches"), F.count_if(same).alias("n_locations"))


def solve_index(equations: list) -> list[tuple[int, float | None, int, int]]:
    """(ano, index, n_launches, n_locations) by year; the least year is 100, and years that no chain of locations links
    to it have no index."""
    years = sorted({r["ano"] for r in equations})
    at = {year: i for i, year in enumerate(years)}
    weights, gains, counts = np.zeros((len(years), len(years))), np.zeros(len(years)), {}
    for r in equations:
        weights[at[r["ano"]], at[r["other"]]] = r["weight"]
        if r["ano"] == r["other"]:
            gains[at[r["ano"]]] = r["gain"]
            counts[r["ano"]] = r["n_launches"], r["n_locations"]
    linked, new = set(), {0} if years else set()
    while new:
        linked |= new
        new = {int(j) for i in new for j in np.flatnonzero(weights[i])} - linked
    free = sorted(linked - {0})
    constants = dict(zip(free, np.linalg.solve(weights[np.ix_(free, free)], gains[free]).tolist(), strict=True)) | {0: 0.0}
    return [(year, 100 * float(np.exp(constants[i])) if i in linked else None, *counts[year]) for i, year in enumerate(years)]


def same_place_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index of real residential prices per square metre since 2009 from locations with launches in several years."""
    rows = located(current(spark, base_dir).filter(F.col("origem") == RESIDENTIAL)).withColumn("ano", F.year("data_lanca"))
    priced = deflate(rows.filter(F.col("ano") >= FIRST_YEAR), table(spark, base_dir, "price_index"))
    price = F.when(F.col("area_util") != 0, F.col("preco_deflacionado") / F.col("area_util"))
    known = priced.withColumn("price", price).filter((F.col("price") > 0) & (F.col("price") < float("inf")))
    equations = year_equations(repeated_places(known.select("x", "y", "ano", F.ln("price").alias("log_price"))))
    return spark.createDataFrame(solve_index(equations.collect()), "ano int, index double, n_launches long, n_locations long")
