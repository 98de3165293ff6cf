"""Session settings, shared storage for materialised stages, and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows above which a "small" side is no longer broadcast but shuffled instead.
DEFAULT_BROADCAST_ROWS = 2_000_000

# Input bytes for each shuffle partition of a prepared stage, and the most that one task reads from files.
PARTITION_BYTES = 8 << 20
SCAN_BYTES = 32 << 20

_RUN_ID = uuid.uuid4().hex[:12]
_LOCK = threading.Lock()
_MEMO: dict[tuple, DataFrame] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "launchlens",
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    AQE stays on so that shuffle partitions are coalesced and skewed join partitions are split at
    run time; the session time zone is UTC so that delivery timestamps fall into UTC calendar years.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    The setting is read from the session. Only a local-mode session without it gets a private
    folder of its own, because a machine-local folder would not survive a lost executor on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="launchlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_folder(spark: SparkSession) -> str:
    """The configured shared folder itself, which is the same in every session.

    Spark keeps its own checkpoints in a folder below it that each session names anew.
    """
    own = ensure_checkpoint_dir(spark).rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return (configured or own.rsplit("/", 1)[0]).rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, unique to this process run."""
    return "/".join([shared_folder(spark), "launchlens-" + _RUN_ID, *parts])


class InputFiles(NamedTuple):
    """An input table's fingerprint and its bytes."""

    signature: str
    size: int


def input_files(spark: SparkSession, path: str) -> InputFiles:
    """A cheap fingerprint of an input table (names, sizes and times of its files), so that prepared stages
    notice replaced files in any store that Spark reads, and how large the table is."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(target)
    if not files:
        return InputFiles(path, 0)
    if files[0].isDirectory():
        files = target.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(target)
    found = sorted(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}" for f in files)
    return InputFiles(f"{path}:{hashlib.sha1(repr(found).encode()).hexdigest()}", sum(f.getLen() for f in files))


def input_signature(spark: SparkSession, path: str) -> str:
    """The fingerprint of an input table alone."""
    return input_files(spark, path).signature


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for the jobs started inside; what held before comes back afterwards."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def sized_for(spark: SparkSession, inputs: tuple[InputFiles, ...]) -> AbstractContextManager[None]:
    """Settings under which jobs over ``inputs`` get more tasks, not larger ones, as the input grows.

    With a fixed number of shuffle partitions, sorts and joins of whole launch rows outgrow a task's memory and spill.
    Adaptive execution merges partitions that turn out small.
    """
    needed = -(-sum(files.size for files in inputs) // PARTITION_BYTES)
    values = {"spark.sql.shuffle.partitions": str(max(needed, int(spark.conf.get("spark.sql.shuffle.partitions"))))}
    if spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None:
        values["spark.sql.files.maxPartitionBytes"] = str(SCAN_BYTES)
    return settings(spark, values)


def memoised(spark: SparkSession, key: tuple, build, partition_by: list[str] | None = None) -> DataFrame:
    """Materialise ``build()`` once per session and key as a Parquet table in the shared folder.

    Prepared stages (current launches, locations, nearest zones, developments) feed many reports.
    Writing them once cuts the lineage, so a lost executor re-reads files instead of recomputing the
    spatial joins, and reading them back as Parquet lets each report prune columns and push filters.
    With ``partition_by`` the table is written in one folder per value, so filters on those columns
    skip whole folders. Input files named in ``key`` decide the number of tasks.
    """
    full_key = (spark.sparkContext.applicationId, *key)
    with _LOCK:
        hit = _MEMO.get(full_key)
    if hit is not None:
        return hit
    digest = hashlib.sha1(repr(full_key).encode()).hexdigest()[:16]
    path = work_path(spark, "stages", f"{key[0]}-{digest}")
    inputs = tuple(files for part in key if isinstance(part, tuple) for files in part if isinstance(files, InputFiles))
    with sized_for(spark, inputs):
        writer = build().write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    df = spark.read.parquet(path)
    with _LOCK:
        _MEMO[full_key] = df
    return df


def adopt(spark: SparkSession, key: tuple, df: DataFrame) -> DataFrame:
    """Use ``df``, a written table, wherever this session asks :func:`memoised` for ``key``."""
    with _LOCK:
        _MEMO[(spark.sparkContext.applicationId, *key)] = df
    return df


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (never a local checkpoint)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after counting it; above ``max_rows`` it is left to a shuffle join.

    Used for map layers and lookups, whose size does not grow with the launch feed. The count is an
    action, so callers pass DataFrames that are already materialised.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
