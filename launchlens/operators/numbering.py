"""Global row numbers and exact quantiles without gathering data into one partition.

``Window.orderBy`` without ``partitionBy`` moves every row into a single task. Here rows are instead
range-partitioned and sorted on the ordering columns, numbered where they lie, and shifted by the
totals of the earlier partitions; that table has one row per partition only. The ranged frame is
checkpointed first so that partition assignment cannot change if a task is re-run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import broadcast_if_small, checkpoint

#: ``monotonically_increasing_id`` holds the partition above this bit and the row's place below it.
PLACE_BITS = 33


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def _ranged(df: DataFrame, order_cols: list[str], partitions: int | None) -> DataFrame:
    """``df`` in order, with ``_part`` and the row's place ``_local`` (from 1) in it; one shuffle."""
    placed = (df.repartitionByRange(_partitions(df, partitions), *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_id", F.monotonically_increasing_id()))
    return checkpoint(placed.select(*df.columns, F.shiftright("_id", PLACE_BITS).alias("_part"),
                                    (F.col("_id").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) + 1).alias("_local")))


def _offsets(ranged: DataFrame, amount: Column) -> DataFrame:
    """``_part`` and ``_offset``: the sum of ``amount`` over all earlier partitions."""
    sums = ranged.groupBy("_part").agg(F.sum(amount).alias("_n"))
    return sums.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))


def global_row_number(df: DataFrame, order_cols: list[str], out: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1..N in the order of ``order_cols`` (ascending, NULLs first), ties broken arbitrarily."""
    ranged = _ranged(df, order_cols, partitions)
    numbered = ranged.join(F.broadcast(_offsets(ranged, F.lit(1))), "_part")
    return numbered.withColumn(out, (F.col("_local") + F.col("_offset")).cast("long")).drop("_part", "_local", "_offset")


def exact_quantiles(df: DataFrame, group_cols: list[str], value: str, probs: dict[str, float],
                    partitions: int | None = None) -> DataFrame:
    """Quantiles by linear interpolation between order statistics (position 1 + p(n - 1)).

    NULL and NaN values are ignored. One row per group with one column per entry of ``probs`` plus ``n``.
    Equal values are counted before anything is ordered, so a value that fills most of a group is one row,
    and no group is ever buffered whole.
    """
    vals = df.filter(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    counts = vals.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_c"))
    ranged = _ranged(counts, [*group_cols, value], partitions)
    upto = F.sum("_c").over(Window.partitionBy("_part").orderBy("_local"))
    ranked = ranged.withColumn("_upto", upto).join(F.broadcast(_offsets(ranged, F.col("_c"))), "_part")
    ranked = ranked.withColumn("_last", F.col("_upto") + F.col("_offset"))
    groups = ranked.groupBy(*group_cols).agg(F.min(F.col("_last") - F.col("_c")).alias("_before"), F.sum("_c").alias("n"))
    groups = broadcast_if_small(checkpoint(groups.withColumnsRenamed({c: f"_{c}" for c in group_cols})))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group_cols]
    ranked = ranked.join(groups, same)
    last = F.col("_last") - F.col("_before")

    def holds(rank: Column) -> Column:
        return (rank <= last) & (rank > last - F.col("_c"))

    wanted = []
    for name, p in probs.items():
        pos: Column = F.lit(1.0) + F.lit(float(p)) * (F.col("n") - 1)
        lo = F.floor(pos).cast("long")
        frac = pos - lo
        # Positions that land exactly on an order statistic use only that value, so no inf*0 appears.
        low, high = holds(lo), holds(lo + 1) & (frac > 0)
        weight = F.when(low & high, 1.0).when(low, 1 - frac).when(high, frac)
        wanted.append(F.sum(F.col(value) * weight).alias(name))
    return ranked.groupBy(*group_cols).agg(F.max("n").alias("n"), *wanted)
