"""Each development's real price beside those of its nearest neighbours of the same year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.neighbours import nearest_points
from .developments import development_measures

COMPARABLES = 10


def against_neighbours(developments: DataFrame, k: int = COMPARABLES) -> DataFrame:
    """Rows of (id, ano, x, y, price) with the number of their comparables, the distance to the farthest, their median
    price, and the row's own price relative to it.

    A price counts if it is known, finite and above 0; a row without one has comparables but isn't one.
    """
    usable = F.when((F.col("price") > 0) & (F.col("price") < float("inf")), F.col("price"))
    rows = developments.withColumn("price", usable)
    others = rows.filter(F.col("price").isNotNull()).withColumnRenamed("price", "value")
    prices = F.sort_array(F.transform("nearest", lambda n: n["value"]))
    found = nearest_points(rows, others, k, "ano").withColumns({"prices": prices, "n": F.size("nearest")})
    middle = (F.get("prices", F.floor((F.col("n") - 1) / 2).cast("int")) + F.get("prices", F.floor(F.col("n") / 2).cast("int"))) / 2
    return found.withColumn("median_price", F.when(F.col("n") > 0, middle)).select(
        F.col("id").alias("id_empreendimento"), "ano", F.col("n").cast("long").alias("n_comparables"),
        F.get("nearest", F.col("n") - 1)["distance"].alias("max_distance"), "median_price", (F.col("price") / F.col("median_price")).alias("price_ratio"))


def comparable_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every residential development with a known year against its ten nearest neighbours of that year."""
    dev = development_measures(spark, base_dir).filter(F.col("ano").isNotNull())
    return against_neighbours(dev.select(F.col("id_empreendimento").alias("id"), "ano", "x", "y", F.col("preco_m2_deflacionado").alias("price")))
