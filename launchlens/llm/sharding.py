"""Assigning records to weighted shards by rendezvous hashing.

Every record scores every shard with a hash of its key and the shard's number, and goes to the best one.
A shard's weight sets its share of the records. Adding a shard leaves all other scores alone, so only the
records that the new shard wins move; removing one moves only its own. Built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Records that share one run of slots; a run is ordered in one task.
RUN_RECORDS = 10_000


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) that wins ``key``; a null key is a key like any other.

    The score -ln(u) / weight, with u from 0 to 1, is least for shard i with probability weight_i / sum.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    known = F.coalesce(key.cast("string"), F.lit(""))
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights)])

    def score(s: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(known, s["shard"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.ln(u) / s["weight"]).alias("score"), s["shard"].alias("shard"))

    return F.array_min(F.transform(shards, score))["shard"]


def assign_shards(records: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """``records`` with ``shard`` and ``slot``, the record's place in its shard, from 0 without gaps.

    Slots follow runs of records drawn by a hash of the key, and the key within a run, so no task orders a
    whole shard. Rows with equal keys, null ones included, share a shard and take slots of their own. Columns named ``shard`` and
    ``slot`` are replaced. Only keys are read to count the runs.
    """
    shard = shard_of(F.col(key), weights).cast("int").alias("shard")
    runs = max(1, records.select(key).count() // (len(weights) * RUN_RECORDS) + 1)
    run = F.pmod(F.xxhash64(F.col(key), F.lit("run")), F.lit(runs)).alias("_run")
    sizes = records.select(shard, run).groupBy("shard", "_run").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("shard", "_run", (F.sum("_n").over(Window.partitionBy("shard").orderBy("_run")) - F.col("_n")).alias("_before"))
    placed = records.drop("shard", "slot").select("*", shard, run)
    place = F.row_number().over(Window.partitionBy("shard", "_run").orderBy(key))
    # One row per run of about RUN_RECORDS records.
    return placed.withColumn("_place", place).join(before, ["shard", "_run"]).withColumn(
        "slot", F.col("_before") + F.col("_place") - 1).drop("_run", "_before", "_place")
