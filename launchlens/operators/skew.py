"""Joining fact rows to a one-row-per-key table when a few keys hold a large share of the rows.

A plain shuffle join sends every row of a key to one task, so one location holding a third of the
feed would stall a stage. Hot keys are read off an aggregate that already counts rows per key: a key
is hot when it holds more than ``fraction`` of all rows, so there are at most ``1 / fraction`` of
them and their list is safe to broadcast. Each hot key is split into as many sub-keys as it needs for
every sub-key to hold no more than that share, so the largest task stays near ``fraction`` of the
rows however large the hot key is; the matching small-side row is copied once per sub-key, at most
about ``2 / fraction`` copies in all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import checkpoint

DEFAULT_FRACTION = 1.0 / 1024
DEFAULT_SALTS = 64


def hot_keys(counts: DataFrame, keys: list[str], count_col: str, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Keys holding more than ``fraction`` of all rows, with ``salts``: the sub-keys each needs so that
    none holds more than ``fraction`` of all rows."""
    total = counts.agg(F.sum(count_col)).first()[0] or 0
    limit = max(1.0, total * fraction)
    hot = counts.filter(F.col(count_col) > F.lit(limit))
    return checkpoint(hot.select(*keys, F.ceil(F.col(count_col) / F.lit(limit)).cast("long").alias("salts")))


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], hot: DataFrame, salt_source: str,
                how: str = "inner", salts: int = DEFAULT_SALTS) -> DataFrame:
    """``big`` joined to ``small`` (one row per key) on ``keys``, hot keys split into sub-keys.

    ``hot`` lists the hot keys, with a ``salts`` column giving each key's number of sub-keys (as
    :func:`hot_keys` returns it); without that column every hot key gets ``salts`` sub-keys.
    ``salt_source`` is a column of ``big`` that varies within a key (a row id), hashed to pick the sub-key.
    """
    per_key = F.col("salts") if "salts" in hot.columns else F.lit(salts).cast("long")
    flag = F.broadcast(hot.select(*keys, per_key.alias("_salts")))
    # Rows without a key match nothing, so they may go to any task.
    no_key = reduce(Column.__or__, [F.col(k).isNull() for k in keys])
    b = big.join(flag, keys, "left").withColumn(
        "_salt", F.when(F.col("_salts").isNotNull(), F.pmod(F.xxhash64(F.col(salt_source)), F.col("_salts")))
        .when(no_key, F.xxhash64(F.col(salt_source))).otherwise(F.lit(0).cast("long")))
    s = small.join(flag, keys, "left").withColumn(
        "_salt", F.explode(F.when(F.col("_salts").isNotNull(), F.sequence(F.lit(0).cast("long"), F.col("_salts") - 1))
                           .otherwise(F.array(F.lit(0).cast("long")))))
    out = b.drop("_salts").join(s.drop("_salts"), [*keys, "_salt"], how)
    return out.drop("_salt")
