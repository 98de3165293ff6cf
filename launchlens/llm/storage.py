"""Tables that a job writes on the way, in the folder that every executor shares.

A written table cuts the lineage: an executor lost later costs a re-read of files, not the work before
them. Each call uses a folder of its own, so concurrent jobs never meet, and :func:`discard` removes
only folders that :func:`saved` made in this process.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..config import work_path

_made: set[str] = set()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that nothing else uses."""
    path = work_path(spark, "corpus", f"{name}-{uuid.uuid4().hex}")
    _made.add(path)
    return path


def saved(df: DataFrame, name: str, codec: str = "snappy") -> tuple[DataFrame, str]:
    """``df`` written as Parquet and read back, with its path."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def discard(spark: SparkSession, path: str) -> None:
    """Remove a table written by :func:`saved` once nothing reads it any more."""
    if path not in _made:
        raise ValueError(f"not written by this process: {path}")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
    _made.discard(path)
