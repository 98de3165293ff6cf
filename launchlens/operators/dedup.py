"""Keeping one current version per key.

A feed re-delivers rows: exact copies, and corrected versions of an id with a later delivery time.
The current version is found with one aggregation by key, which Spark aggregates partially on the map
side, so a key delivered millions of times never lands whole in one task. Each row travels once; a digest
of it tells whether another row of the same delivery time differs. Most launches are delivered only once:
their rows stay where they are read, and only ids travel to find the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

#: Bits in which repeated keys are marked: 8 MB, however many keys there are.
SLOTS = 1 << 26


def null_marks(value: Column, kind: DataType) -> Column:
    """Which parts of a value are NULL; Spark's hashes skip NULLs, so (NULL, 1) and (1, NULL) hash alike."""
    marks = [value.isNull()]
    if isinstance(kind, StructType):
        marks += [null_marks(value[f.name], f.dataType) for f in kind]
    elif isinstance(kind, ArrayType):
        marks.append(F.transform(value, lambda x: null_marks(x, kind.elementType)))
    return F.struct(*marks)


def row_digest(df: DataFrame, cols: list[str]) -> Column:
    """64-bit digest of ``cols``; equal rows share it, where NaN equals NaN and -0.0 equals 0.0."""
    return F.xxhash64(*[F.col(c) for c in cols], *[null_marks(F.col(c), df.schema[c].dataType) for c in cols])


def latest_versions(df: DataFrame, key: str = "id", order: str = "received_at",
                    with_conflicts: bool = False) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``; exact repeats count once.

    When two different rows share a key and its greatest ``order`` value the key is ambiguous: it is
    left out, or returned with ``conflict = true`` when ``with_conflicts`` is set.
    """
    cols = [c for c in df.columns if c not in (key, order)]
    rows = df.withColumn("_digest", row_digest(df, cols))
    hi = F.max(F.struct(F.col(order).alias("t"), F.col("_digest").alias("d"), F.struct(*[F.col(c) for c in cols]).alias("r")))
    lo = F.min(F.struct((-F.unix_micros(F.col(order))).alias("t"), F.col("_digest").alias("d")))
    agg = rows.groupBy(key).agg(hi.alias("_hi"), lo.alias("_lo"))
    out = agg.select(F.col(key), *[F.col("_hi.r")[c].alias(c) for c in cols], F.col("_hi.t").alias(order),
                     (F.col("_hi.d") != F.col("_lo.d")).alias("conflict"))
    out = out.select(*df.columns, "conflict")
    if with_conflicts:
        return out
    return out.filter(~F.col("conflict")).drop("conflict")


def may_repeat(df: DataFrame, key: str) -> DataFrame:
    """``df`` with ``_repeats``, true for every row whose ``key`` comes more than once, and for a few others.

    The repeated keys set bits of a table with 2^26 of them, which is small enough to go to every task.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS))
    word, bit = F.shiftright(slot, 6), slot.bitwiseAND(F.lit(63)).cast("int")
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    words = repeated.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    found = df.withColumn("_word", word).join(F.broadcast(words), "_word", "left")
    return found.withColumn("_repeats", F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))).select(*df.columns, "_repeats")


def current_launches(raw: DataFrame) -> DataFrame:
    """Current launch rows: per id the latest delivery, exact repeats once, ambiguous ids left out."""
    rows = may_repeat(raw, "id")
    return rows.filter(~F.col("_repeats")).drop("_repeats").unionByName(latest_versions(rows.filter("_repeats").drop("_repeats"), "id", "received_at"))
