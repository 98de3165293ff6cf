"""Zoning layer: validity checks, cleaning and classification into report groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import broadcast_if_small, memoised, work_path
from ..functions.text import number_text
from ..operators import spatial
from ..operators.categories import collapse_levels, fixed_order_key, level_numbers
from .inputs import signature, table

# Zone groups in report order; any other group follows in text order, NULL last.
ZONE_GROUP_ORDER = ["ZCs&ZMs", "EETU", "EETU Futuros", "ZEIS Aglomerado", "ZEIS Vazio", "Outros"]
# Groups folded into "Outros".
OTHER_ZONE_GROUPS = ["ZPI&DE", "ZE&P", "ZE&PR", "ZCOR"]
# Land-use labels of the lookup and their report names.
LAND_USE = {"mixed use": "misto", "unique use": "único"}


def zoning_validity(zoning: DataFrame) -> DataFrame:
    """(feature_id, valid, reason, null_zone) for every zoning polygon."""
    checks = spatial.validity(zoning)
    return (zoning.select("feature_id", F.col("Zone").isNull().alias("null_zone"))
            .join(checks, "feature_id", "left")
            .select("feature_id", "valid", "reason", "null_zone"))


def classify_zones(zoning: DataFrame, zone_classes: DataFrame) -> DataFrame:
    """Attach group, land use and floor-area ratio to each polygon by exact zone code."""
    lookup = (zone_classes.groupBy("Zone")
              .agg(F.min(F.struct("ZoneGroup", "Use", "FARmax")).alias("c"))
              .select("Zone", "c.ZoneGroup", "c.Use", "c.FARmax"))
    group = F.col("ZoneGroup")
    use = F.col("Use")
    land_use = None
    for source, label in LAND_USE.items():
        land_use = F.when(use == source, label) if land_use is None else land_use.when(use == source, label)
    return (zoning.join(broadcast_if_small(lookup), "Zone", "left")
            .select("feature_id",
                    F.col("Zone").alias("zoneamento_ajust"),
                    collapse_levels(group, "Outros", drop=OTHER_ZONE_GROUPS).alias("zoneamento_grupo"),
                    land_use.alias("solo_uso"),
                    number_text(F.col("FARmax")).alias("ca_maximo"),
                    "geometry"))


def zoning_kept(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid, labelled zoning polygons with their classification and geometry (materialised)."""
    def build():
        zoning = table(spark, base_dir, "zoning_areas")
        valid = zoning_validity(zoning).filter(F.col("valid") & ~F.col("null_zone")).select("feature_id")
        kept = zoning.join(valid, "feature_id", "left_semi")
        return classify_zones(kept, table(spark, base_dir, "zone_classes"))
    return memoised(spark, ("zoning", signature(spark, base_dir, "zoning_areas", "zone_classes")), build)


ZONE_COLUMNS = ["zoneamento_ajust", "zoneamento_grupo", "solo_uso", "ca_maximo"]


def validate_zoning_polygons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every zoning polygon with whether it is valid, the first failing check, and a NULL-zone flag."""
    return zoning_validity(table(spark, base_dir, "zoning_areas"))


def prepare_zoning(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned, classified zoning layer and return its attribute columns."""
    out = out_dir or work_path(spark, "tables", "zoning")
    zoning_kept(spark, base_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("feature_id", *ZONE_COLUMNS)


def zone_group_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zone groups present among kept polygons, in report order, with polygon counts."""
    kept = zoning_kept(spark, base_dir)
    counts = kept.groupBy("zoneamento_grupo").agg(F.count(F.lit(1)).alias("polygons"))
    levels = level_numbers(kept, "zoneamento_grupo", fixed_order_key(F.col("zoneamento_grupo"), ZONE_GROUP_ORDER))
    joined = counts.join(levels, counts["zoneamento_grupo"].eqNullSafe(levels["zoneamento_grupo"]))
    return joined.select(counts["zoneamento_grupo"], "level", "polygons")
