"""Areas along planned transit lines: brought into the coordinate system of the other map layers, and their effect.

Every publisher delivers its areas in a system of its own, named on each feature. Until they are converted, the layer
declares no common system, and joins with other layers refuse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import memoised, work_path
from ..functions import geometry as G
from ..functions.crs import MIXED, UTM_23S, crs_of, with_crs
from ..functions.projection import lonlat_to_utm, map_points
from ..operators import spatial
from ..sources.readers import read_table
from ..sources.schemas import PLANNED_CORRIDORS
from .developments import ALL_INPUTS
from .inputs import signature, table
from .reports import CORRIDOR_GROUP, SCENARIO_YEAR, developments_once, scenario_columns

# Supported systems. The two planar ones differ by less than the layers' accuracy, so their coordinates pass unchanged.
DEGREES = "EPSG:4674"
PLANAR = ("EPSG:31983", "EPSG:32723")
# What a feature without a stated system is in.
UNSTATED = "EPSG:32723"


def to_common_system(layer: DataFrame) -> DataFrame:
    """The layer with ``crs_used``, the system applied to each feature (NULL if unsupported), and its geometry in UTM
    zone 23 south metres; unsupported features lose their geometry."""
    stated = F.coalesce(F.regexp_replace(F.upper("crs"), r"(?U)^\s+|\s+$", ""), F.lit(UNSTATED))
    used = F.when(stated.isin(DEGREES, *PLANAR), stated)
    converted = F.when(used == DEGREES, map_points(F.col("geometry"), lonlat_to_utm)).when(used.isNotNull(), F.col("geometry"))
    return with_crs(layer.withColumns({"crs_used": used, "geometry": converted}), "geometry", UTM_23S)


def planned_corridors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The layer as delivered; its geometry declares mixed systems, so it joins nothing."""
    return read_table(spark, base_dir, "planned_corridors", PLANNED_CORRIDORS, crs=MIXED)


def converted_corridors(spark: SparkSession, base_dir: str) -> DataFrame:
    """All features after conversion, written once per session."""
    return memoised(spark, ("planned", signature(spark, base_dir, "planned_corridors")),
                    lambda: to_common_system(planned_corridors(spark, base_dir)))


def import_planned_corridors(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the converted layer, which keeps its coordinate system as column metadata, and beside it the features in
    an unsupported system as delivered. Returns each feature's system and converted extent."""
    out = out_dir or work_path(spark, "tables", "planned")
    features = converted_corridors(spark, base_dir)
    features.filter("crs_used is not null").write.mode("overwrite").parquet(f"{out}/planned_corridors")
    refused = features.filter("crs_used is null").select("feature_id")
    planned_corridors(spark, base_dir).join(refused, "feature_id", "left_semi").write.mode("overwrite").parquet(f"{out}/planned_corridors_quarantine")
    box = G.bbox(F.col("geometry"))
    return features.select("feature_id", "crs_used", box["minx"].alias("x_min"), box["miny"].alias("y_min"), box["maxx"].alias("x_max"), box["maxy"].alias("y_max"))


def planned_corridor_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parking limits since 2019 that would newly count as transit-corridor limits if each planned line were built.

    One row per area. A development outside today's corridor zones counts in every area that it lies in or on;
    developments with an unknown limit are counted apart and left out of the sums. The result is written, so that its
    joins of all developments get as many tasks as the input needs.
    """
    def build():
        areas = with_crs(converted_corridors(spark, base_dir).filter("crs_used is not null"), "geometry", UTM_23S)
        index = spatial.polygon_table(areas)
        spatial.check_crs(index.boxes, index, crs_of(table(spark, base_dir, "launch_records"), "geometry"))
        outside = ~F.col("zoneamento_grupo").eqNullSafe(CORRIDOR_GROUP)
        rules = ["cenario_1", "cenario_2", "cenario_3"]
        dev = scenario_columns(developments_once(spark, base_dir).filter((F.col("ano") >= SCENARIO_YEAR) & outside)).select("x", "y", *rules)
        inside = spatial.matches(dev.select("x", "y"), index, "intersects").join(dev, ["x", "y"])
        known = F.col("cenario_1").isNotNull() & F.col("cenario_2").isNotNull() & F.col("cenario_3").isNotNull()
        sums = inside.groupBy("feature_id").agg(F.count(F.lit(1)).alias("n_empreendimentos"), F.count(F.when(~known, 1)).alias("n_unknown"),
                                                *[F.sum(F.when(known, F.col(r))).alias(r) for r in rules])
        counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_empreendimentos", "n_unknown")]
        return areas.select("feature_id", "nome").join(sums, "feature_id", "left").select("feature_id", "nome", *counts, *[F.coalesce(r, F.lit(0.0)).alias(r) for r in rules])
    key = ("planned_limits", signature(spark, base_dir, *ALL_INPUTS, "planned_corridors"))
    return memoised(spark, key, build)
