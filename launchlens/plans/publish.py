"""The whole study, saved where later sessions and other tools find it.

The launch and development tables are written first, and the reports are computed from what was written. Each table
has a marker with a fingerprint of the input files, so a rerun on the same inputs reads the tables back, also in a new
session or after a stop half-way, and changed inputs are computed anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ..config import adopt, sized_for
from ..functions.projection import utm_to_lonlat
from ..sources.exports import replace_export, with_features, write_labels, write_point_layer
from ..sources.geoparquet import read_points, write_points
from . import reports
from .developments import ALL_INPUTS, development_rows, development_rows_key, development_table
from .inputs import signature
from .launches import launch_table, launch_table_key
from .prepare import completed, default_output, mark_completed

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {report.__name__: report for report in (
    reports.report_city_spaces_per_unit, reports.report_corridor_mean_units, reports.report_corridor_area_spread,
    reports.report_corridor_units_by_band, reports.report_corridor_mean_area, reports.report_corridor_spaces,
    reports.report_corridor_spaces_per_unit, reports.report_scenarios_by_year, reports.report_city_units_by_band,
    reports.report_price_per_m2, reports.report_corridor_area_boxplot, reports.report_corridor_land_area,
    reports.report_corridor_spaces_by_band, reports.report_scenarios_period)}
# Key columns of the reports beside the year.
GROUPS = ("fx_area_util", "name", "grupo")


def _fingerprint(spark: SparkSession, base_dir: str) -> str:
    return hashlib.sha1(repr(signature(spark, base_dir, *ALL_INPUTS)).encode()).hexdigest()


def _written(spark: SparkSession, out: str, name: str, inputs: str, build: Callable[[], DataFrame], *partition_by: str) -> DataFrame:
    """The table ``name`` below ``out``, built only if it isn't there for these inputs."""
    path = f"{out}/{name}"
    if completed(spark, out, name, inputs) is None:
        build().write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        mark_completed(spark, out, name, spark.read.parquet(path).count(), inputs)
    return spark.read.parquet(path)


def long_form(name: str, report: DataFrame) -> DataFrame:
    """(report, ano, grupo, measure, value): one row for each report row and numeric column."""
    group = next((F.col(c) for c in GROUPS if c in report.columns), F.lit(None).cast("string"))
    measures = [f.name for f in report.schema if isinstance(f.dataType, NumericType) and f.name != "ano"]
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    return report.select(F.lit(name).alias("report"), F.col("ano").cast("string").alias("ano"), group.alias("grupo"), F.inline(values))


def read_report_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The saved reports by name; reads nothing else."""
    return {name: spark.read.parquet(f"{out_dir}/{name}") for name in REPORTS}


def publish_report_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the launch and development tables and the fourteen reports below ``out_dir``; return the reports in one
    long table."""
    out, inputs = out_dir or default_output(spark, base_dir, "reports"), _fingerprint(spark, base_dir)
    if any(completed(spark, out, name, inputs) is None for name in REPORTS):
        # The reports find the written tables where they look for the session's own.
        adopt(spark, launch_table_key(spark, base_dir), _written(spark, out, "launches", inputs, lambda: launch_table(spark, base_dir), "ano"))
        adopt(spark, development_rows_key(spark, base_dir), _written(spark, out, "developments", inputs, lambda: development_rows(spark, base_dir), "ano"))
        for name, report in REPORTS.items():
            _written(spark, out, name, inputs, lambda: report(spark, base_dir).coalesce(1))
    return reduce(DataFrame.unionByName, (long_form(name, saved) for name, saved in read_report_tables(spark, out).items()))


def in_degrees(table: DataFrame) -> DataFrame:
    """A table with its UTM point replaced by ``lon`` and ``lat``, both NULL unless both coordinates are known."""
    placed = utm_to_lonlat(table.withColumns({"_x": F.col("geometry.x"), "_y": F.col("geometry.y")}), "_x", "_y")
    known = F.col("_x").isNotNull() & F.col("_y").isNotNull()
    return placed.withColumns({c: F.when(known, F.col(c)) for c in ("lon", "lat")}).drop("_x", "_y", "geometry")


def publish_geoparquet(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the launch and development tables as GeoParquet in SIRGAS 2000 degrees; return the launches' points as a
    reader finds them."""
    out = out_dir or default_output(spark, base_dir, "geoparquet")
    with sized_for(spark, signature(spark, base_dir, *ALL_INPUTS)):
        write_points(in_degrees(launch_table(spark, base_dir).drop("x", "y")), f"{out}/launches")
        write_points(in_degrees(development_table(spark, base_dir)), f"{out}/developments")
    return read_points(spark, f"{out}/launches").select("id", F.col("ano").cast("int"), "lon", "lat", "geometry")


def export_development_map(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the development table as GeoJSON features in degrees, with its full column names beside them, in place of an
    earlier export; return each development row's point and feature."""
    table = development_table(spark, base_dir)

    def write(folder: str) -> None:
        write_labels(spark, write_point_layer(table, f"{folder}/developments"), f"{folder}/labels")

    replace_export(spark, out_dir or default_output(spark, base_dir, "map"), write)
    return with_features(table).select("id_empreendimento", "id_Eixo", "NomeTransp", "TipoTransp", "lon", "lat", "feature")
