"""Input tables and the prepared stages that many jobs share.

Jobs take the folder holding the input tables. Stages used by several jobs (current launches,
locations, nearest zones) are materialised once per session through :func:`memoised`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import InputFiles, input_files, memoised
from ..operators.dedup import current_launches
from ..sources.readers import read_table, table_path


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def signature(spark: SparkSession, base_dir: str, *names: str) -> tuple[InputFiles, ...]:
    return tuple(input_files(spark, table_path(base_dir, n)) for n in names)


def current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current launch rows (latest delivery per id, exact repeats once)."""
    return memoised(spark, ("current", signature(spark, base_dir, "launch_records")),
                    lambda: current_launches(table(spark, base_dir, "launch_records")))
