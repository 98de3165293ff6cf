"""Streaming jobs over the launch feed: current versions, monthly totals and per-location totals.

The feed is read with ``readStream`` and a declared schema. No watermark drops anything: a correction that arrives years
late still replaces the older version. Per launch id the rows of the latest delivery time count, exact repeats once, and
two different ones hold the id back until a later delivery settles it.

Every table is plain Parquet, and Spark's writer replaces just the partitions that a micro-batch has rows for:

* ``changes`` has one partition for each batch, so a batch repeated after a failure replaces itself;
* ``quarantine`` lists the ids that are held back;
* ``totals`` has one row a month or location. A batch recomputes the partitions in which its launches are or were, from
  the changes that concern these partitions, so a write that was cut off is made good when the batch is repeated.

With the stream checkpoint holding offsets and state, a stopped job resumes without loss or double counting.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ..config import settings, shared_folder
from ..functions.nulls import nan_to_null, strict_sum
from ..operators.dedup import current_launches, latest_versions, row_digest
from ..sources.readers import check_schema, table_path
from ..sources.schemas import LAUNCH_RECORDS

RESIDENTIAL = "RESIDENCIAL"
#: Partitions of a table of totals; a batch recomputes those that it touches. Each is one bit of a long.
PARTS = 64
#: Goes up when state or tables change their columns.
LAYOUT = 2
#: State on disk, as it has a row for every launch. Counting these rows would cost one more look-up for each.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_root(spark: SparkSession, base_dir: str, name: str) -> str:
    """A stable folder per job and input, so a rerun resumes from the same checkpoint.

    It also names the layout of what is stored, as state of another layout can't be resumed.
    """
    digest = hashlib.sha1(base_dir.encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/launchlens-stream-v{LAYOUT}-{name}-{digest}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def feed_stream(spark: SparkSession, source: str) -> DataFrame:
    """The launch feed as a stream, read with its declared schema (checked against the files).

    One batch takes all files that wait: the cost of a batch grows with the tables it renews, so a batch for each
    file would cost the square of their number.

    ``source`` is a folder of feed files, or a single file, which is streamed from its folder with a
    file-name filter.
    """
    check_schema(spark.read.parquet(source).schema, LAUNCH_RECORDS, "launch_records")
    reader = spark.readStream.schema(LAUNCH_RECORDS)
    jpath, fs = _fs(spark, source)
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(source)
    folder, name = source.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _replace(rows: DataFrame, path: str, *parts: str) -> None:
    """Write ``rows``, replacing the partitions that they fall into and no others."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def _run(rows: DataFrame, root: str, mode: str, write: Callable[[DataFrame, int], None]) -> None:
    """Pass all rows that the feed has to offer to ``write``, batch by batch."""
    spark = rows.sparkSession
    with settings(spark, STATE_SETTINGS):
        query = (rows.writeStream.option("checkpointLocation", f"{root}/checkpoint").outputMode(mode)
                 .foreachBatch(write).trigger(availableNow=True).start())
    query.awaitTermination()


# ---- current launches ------------------------------------------------------------------------------

def ingest_launch_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the feed into the launch table, renew its quarantine, and return the current row of every other id."""
    root = stream_root(spark, base_dir, "current")
    _run(feed_stream(spark, table_path(base_dir, "launch_records")), root, "append", lambda rows, batch: _replace(
        rows.select("*", row_digest(rows, rows.columns).alias("digest"), F.lit(batch).alias("batch")), f"{root}/changes", "batch"))
    stored = StructType([*LAUNCH_RECORDS, StructField("digest", LongType()), StructField("batch", LongType())])
    changes = spark.read.schema(stored).parquet(f"{root}/changes")
    versions = latest_versions(changes.select("id", "received_at", "digest"), with_conflicts=True)
    versions.filter("conflict").select("id", "received_at").write.mode("overwrite").parquet(f"{root}/quarantine")
    return current_launches(changes.select(*LAUNCH_RECORDS.names))


def launch_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids that the last ingest held back, because two different rows share their latest delivery."""
    return spark.read.schema("id long, received_at timestamp").parquet(f"{stream_root(spark, base_dir, 'current')}/quarantine")


# ---- totals ----------------------------------------------------------------------------------------

def part_of(key: list[str]) -> Column:
    """The partition of the totals table that holds ``key``; NULL where a part of the key is missing."""
    known = reduce(Column.__and__, (F.col(c).isNotNull() for c in key))
    return F.when(known, F.pmod(F.xxhash64(*key), F.lit(PARTS)).cast("int"))


def latest_per_id(stream: DataFrame, key: dict[str, Column], values: dict[str, Column]) -> DataFrame:
    """``id``, ``received_at``, ``key`` and ``values`` of each id's latest delivery, as a streaming aggregation.

    ``conflict`` marks ids of which different rows share the latest delivery, also where they differ only in other
    columns. The bits of ``parts`` stand for the partitions of all keys that the id has had: one number is far cheaper
    to keep for every id than a list.
    """
    rows = stream.select("id", "received_at", row_digest(stream, stream.columns).alias("digest"),
                         *[c.alias(name) for name, c in (key | values).items()])
    found = rows.groupBy("id").agg(
        F.max(F.struct("received_at", "digest", *key, *values)).alias("hi"),
        F.min(F.struct((-F.unix_micros("received_at")).alias("t"), "digest")).alias("lo"),
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), part_of(list(key)))).alias("parts"))
    return found.select("id", "parts", (F.col("hi.digest") != F.col("lo.digest")).alias("conflict"), "hi.received_at",
                        *[F.col("hi")[c].alias(c) for c in key | values])


def _kept_totals(spark: SparkSession, base_dir: str, name: str, key: dict[str, Column], values: dict[str, Column],
                 totals: list[Column]) -> DataFrame:
    """The table of ``totals`` by ``key`` over current launches, after the stream has caught up with the feed."""
    root = stream_root(spark, base_dir, name)
    latest = latest_per_id(feed_stream(spark, table_path(base_dir, "launch_records")), key, values)
    stored = StructType([*latest.drop("parts").schema, StructField("part", IntegerType()), StructField("batch", LongType())])

    def upsert(rows: DataFrame, batch: int) -> None:
        session = rows.sparkSession
        parts_of_id = F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda p: F.getbit("parts", p) == 1)
        changed = rows.select("*", F.explode(parts_of_id).alias("part"), F.lit(batch).alias("batch")).drop("parts")
        # Gathered by partition, as otherwise every task writes a file into each of them.
        _replace(changed.repartition("part"), f"{root}/changes", "part", "batch")
        changes = session.read.schema(stored).parquet(f"{root}/changes")
        touched = changes.filter(F.col("batch") == batch).select("part").distinct().collect()  # at most PARTS rows
        parts = [r["part"] for r in touched]
        # A change holds all that the stream knows of an id, so the last one counts.
        last = F.max(F.struct("batch", "conflict", "received_at", *key, *values)).alias("last")
        current = changes.filter(F.col("part").isin(parts)).groupBy("id").agg(last).select("last.*").filter("not conflict")
        renewed = current.withColumn("part", part_of(list(key))).filter(F.col("part").isin(parts)).groupBy("part", *key).agg(*totals)
        # A row without a key for each partition, so that one whose launches have all gone is replaced as well.
        marks = session.createDataFrame([(p,) for p in parts], "part int")
        _replace(renewed.unionByName(marks, allowMissingColumns=True).repartition("part"), f"{root}/totals", "part")

    _run(latest, root, "update", upsert)
    layout = latest.drop("parts").groupBy(*key).agg(*totals).schema
    return spark.read.schema(layout).parquet(f"{root}/totals").dropna(subset=list(key)).select(*layout.names)


def _if_residential(value: Column) -> Column:
    return F.when(F.col("origem") == RESIDENTIAL, value)


def stream_monthly_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly residential launches and units, kept current as the feed streams in."""
    return _kept_totals(
        spark, base_dir, "months", {"month": _if_residential(F.trunc("data_lanca", "month"))}, {"units": F.col("num_total_")},
        [F.count(F.lit(1)).alias("launches"), F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("n_unidades"),
         F.count_if(F.col("units").isNull()).alias("n_unknown_units")])


def upsert_location_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-location residential totals, updated in place as new and corrected rows stream in."""
    return _kept_totals(
        spark, base_dir, "locations", {c: _if_residential(F.col(f"geometry.{c}")) for c in ("x", "y")},
        {"units": F.col("num_total_"), "spaces": nan_to_null(F.col("vagas"))},
        [F.count(F.lit(1)).alias("n_rows"), strict_sum(F.col("units")).alias("n_unidades"),
         strict_sum(F.col("spaces") * F.col("units")).alias("vagas"), F.max("received_at").alias("last_received")])
