"""Development roll-up: residential launches grouped by exact location, then joined to the map layers.

All per-development measures come out of one ``groupBy(x, y)``, whose partial aggregation keeps a
location with millions of rows from loading one task. Only the unit-weighted spread of unit area needs
the development mean first; that second pass joins rows to their mean with hot locations salted.
The map layers are attached to the (far fewer) distinct development points, never to launch rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import broadcast_if_small, checkpoint, memoised
from ..functions import bands
from ..functions.crs import crs_of
from ..functions.nulls import nan_to_null, ratio, strict_avg, strict_max, strict_min, strict_sum
from ..operators import spatial
from ..operators.skew import hot_keys, salted_join
from .inputs import current, signature, table
from .launches import deflate, located, location_points, locations, nearest_zones
from .zoning import ZONE_COLUMNS

# Use type of the rows that make up developments; matched exactly (case and spaces count).
RESIDENTIAL = "RESIDENCIAL"
# A launch row counts as "small units" when DISCOUNT * area_util < SMALL_AREA.
SMALL_AREA = 35.0
DISCOUNT = 0.95

ALL_INPUTS = ("launch_records", "price_index", "zoning_areas", "zone_classes", "district_areas",
              "subprefecture_areas", "macro_areas", "transit_corridors", "corridor_labels")


def residential_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current residential rows with a point, NaN read as NULL, with the real price per unit."""
    rows = located(current(spark, base_dir)).filter(F.col("origem") == RESIDENTIAL)
    return unit_rows(deflate(rows, table(spark, base_dir, "price_index")))


def unit_rows(rows: DataFrame, *more: str) -> DataFrame:
    """The columns that :func:`rollup` reads from located launches with a real price, and the columns ``more``."""
    return rows.select(
        *more,
        "id", "x", "y", "received_at", "nome_empre", "endereco", "agente", "data_lanca",
        F.col("num_total_").alias("w"),
        nan_to_null(F.col("vagas")).alias("vagas"),
        nan_to_null(F.col("area_util")).alias("area"),
        nan_to_null(F.col("area_total")).alias("area_total"),
        nan_to_null(F.col("area_terre")).alias("land"),
        nan_to_null(F.col("preco_unid")).alias("price"),
        nan_to_null(F.col("preco_deflacionado")).alias("real_price"),
    )


def rollup(rows: DataFrame, small_area: float = SMALL_AREA, discount: float = DISCOUNT,
           keys: tuple[str, ...] = ("x", "y")) -> DataFrame:
    """One row per location (or per ``keys``) with every summed measure, NULL-propagating as the analysis requires."""
    w = F.col("w")
    area = F.col("area")
    small = F.coalesce(F.lit(discount) * area < F.lit(small_area), F.lit(False))
    large = F.coalesce(F.lit(discount) * area >= F.lit(small_area), F.lit(False))
    complete = area.isNotNull() & w.isNotNull()
    first = F.min(F.struct("received_at", "id", "nome_empre", F.upper(F.col("endereco")).alias("endereco")))
    first_agent = F.min(F.when(F.col("agente").isNotNull(), F.struct("received_at", "id", "agente")))
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        first.alias("_first"),
        first_agent.alias("_agent"),
        strict_min(F.col("data_lanca")).alias("data_lancamento"),
        strict_max(F.col("data_lanca")).alias("data_lancamento_ult"),
        strict_sum(w).alias("n_unidades"),
        strict_sum(F.when(small, w).otherwise(F.lit(0))).alias("n_unidades_menos_35m2"),
        strict_avg(w).alias("n_unidades_media"),
        strict_sum(F.col("vagas") * w).alias("vagas"),
        strict_sum(F.when(small, F.col("vagas") * w).otherwise(F.lit(0.0))).alias("vagas_menos_35m2"),
        strict_sum(F.col("land")).alias("area_terreno"),
        strict_sum(area * w).alias("area_util"),
        strict_sum(F.col("area_total") * w).alias("area_total"),
        strict_sum(F.when(small, area * w).otherwise(F.lit(0.0))).alias("area_util_acima_35m2"),
        strict_sum(F.when(large, area * w).otherwise(F.lit(0.0))).alias("area_util_large"),
        strict_sum(w * F.col("price")).alias("vgv"),
        strict_sum(w * F.col("real_price")).alias("vgv_deflacionado"),
        F.sum(F.when(complete, w)).alias("_sw"),
        F.sum(F.when(complete, w * area)).alias("_swa"),
    )


def weighted_spread(rows: DataFrame, sums: DataFrame) -> DataFrame:
    """(x, y, area_util_dp): sqrt(sum w (a - m)^2 / (sum w - 1)) over rows with area and w known.

    Uses centred squares against the development mean, which stays exact where the one-pass formula
    can turn slightly negative for equal areas.
    """
    means = sums.select("x", "y", "_sw", (F.col("_swa") / F.col("_sw")).alias("_m")).filter(F.col("_sw") > 1)
    hot = hot_keys(sums, ["x", "y"], "n_rows")
    pairs = rows.filter(F.col("area").isNotNull() & F.col("w").isNotNull()).select("id", "x", "y", "w", "area")
    joined = salted_join(pairs, means, ["x", "y"], hot, "id")
    ss = joined.groupBy("x", "y").agg(F.sum(F.col("w") * (F.col("area") - F.col("_m")) ** 2).alias("_ss"),
                                      F.max("_sw").alias("_sw"))
    return ss.select("x", "y", F.sqrt(F.col("_ss") / (F.col("_sw") - 1)).alias("area_util_dp"))


def development_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """What :func:`with_ratios` derives the other columns of a development from, keyed by id_empreendimento and (x, y)."""
    def build():
        rows = residential_rows(spark, base_dir)
        # Read three times (hot-key scan, spread, final columns), so computed once.
        sums = checkpoint(rollup(rows).withColumns({
            "_first": F.struct("_first.nome_empre", "_first.endereco"), "_agent": F.col("_agent.agente")}))
        spread = weighted_spread(rows, sums)
        ids = locations(spark, base_dir).select("x", "y", "id_empreendimento")
        dev = sums.join(ids, ["x", "y"]).join(spread, ["x", "y"], "left")
        return dev.select(
            "id_empreendimento", "x", "y", "n_rows",
            F.col("_first.nome_empre").alias("empreendimento"), F.col("_first.endereco").alias("endereco"), F.col("_agent").alias("agente"),
            "data_lancamento", "data_lancamento_ult", "n_unidades", "n_unidades_menos_35m2", "n_unidades_media", "vagas_menos_35m2",
            "vagas", "area_terreno", "area_util_dp", "area_util_acima_35m2", "area_util_large", "area_util", "area_total", "vgv",
            "vgv_deflacionado")
    key = ("development_sums", signature(spark, base_dir, "launch_records", "price_index"))
    return memoised(spark, key, build)


def with_ratios(sums: DataFrame) -> DataFrame:
    """``sums`` with the columns that follow from them: year, agent class, means, prices per area and bands.

    They are cheaper to compute than to store or to carry through a join.
    """
    return sums.withColumns({
        "agente_ajust": bands.agent_class(F.col("agente")),
        "ano": F.year("data_lancamento_ult"),
        "area_util_media": ratio(F.col("area_util"), F.col("n_unidades")),
        "cota_parte": ratio(F.col("area_terreno"), F.col("n_unidades")),
        "preco_m2": ratio(F.col("vgv"), F.col("area_util")),
        "preco_m2_deflacionado": ratio(F.col("vgv_deflacionado"), F.col("area_util")),
    }).withColumns({
        "porte": bands.band(F.col("n_unidades"), bands.PROJECT_SIZE_BANDS),
        "fx_area_terreno": bands.band(F.col("area_terreno"), bands.LAND_AREA_BANDS),
        "fx_cota_parte": bands.band(F.col("cota_parte"), bands.LAND_SHARE_BANDS),
    })


def development_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every per-development column except the map layers, keyed by id_empreendimento and (x, y)."""
    return with_ratios(development_sums(spark, base_dir))


# ---- map layers -----------------------------------------------------------------------------------

def corridor_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transit corridors with their full column names, taken by position from the label list."""
    corridors = table(spark, base_dir, "transit_corridors")
    labels = [r["labels"] for r in table(spark, base_dir, "corridor_labels").orderBy("position").collect()]
    attribute_cols = corridors.columns[1:]
    if len(labels) != len(attribute_cols):
        raise ValueError(f"corridor label list has {len(labels)} names for {len(attribute_cols)} columns")
    return corridors.toDF(corridors.columns[0], *labels)


def rename_corridor_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corridor layer renamed from its label list, keeping the three attributes the analysis uses."""
    return corridor_layer(spark, base_dir).select("feature_id", "id_Eixo", "NomeTransp", "TipoTransp")


# Map layers tested together against every location, and the layer names used in the combined key.
AREA_LAYERS = {"transit_corridors": "corridor", "district_areas": "district",
               "subprefecture_areas": "subprefecture", "macro_areas": "macroarea"}


def layer_relations(spark: SparkSession, base_dir: str) -> DataFrame:
    """(x, y, layer, feature_id, inside, on_boundary) for every location and every polygon of the
    corridor, district, subprefecture and macro-area layers that contains or touches it.

    The four layers are indexed together under a (layer, feature_id) key, so one pass over the locations
    serves all of them.
    """
    def build():
        parts = [table(spark, base_dir, name).select(
                     F.struct(F.lit(short).alias("layer"), F.col("feature_id")).alias("key"), "geometry")
                 for name, short in AREA_LAYERS.items()]
        layers = parts[0]
        for p in parts[1:]:
            layers = layers.unionByName(p)
        index = spatial.polygon_table(layers, id_col="key")
        spatial.check_crs(index.boxes, index, crs_of(table(spark, base_dir, "launch_records"), "geometry"))
        rel = spatial.relations(location_points(spark, base_dir), index)
        return rel.select("x", "y", F.col("feature_id.layer").alias("layer"),
                          F.col("feature_id.feature_id").alias("feature_id"), "inside", "on_boundary")
    key = ("layer_relations", signature(spark, base_dir, "launch_records", *AREA_LAYERS))
    return memoised(spark, key, build)


def corridor_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """(x, y, feature_id, id_Eixo, NomeTransp, TipoTransp) for every corridor polygon containing or
    touching each location."""
    rel = layer_relations(spark, base_dir)
    hits = rel.filter((F.col("layer") == "corridor") & (F.col("inside") | F.col("on_boundary")))
    attrs = broadcast_if_small(rename_corridor_columns(spark, base_dir))
    return hits.select("x", "y", "feature_id").join(attrs, "feature_id")


def interior_layer(spark: SparkSession, base_dir: str, name: str, attrs: list[str]) -> DataFrame:
    """Per location: the lowest-id polygon of ``name`` holding it strictly inside, its attributes and
    the number of such polygons; locations in none are absent."""
    rel = layer_relations(spark, base_dir)
    inner = rel.filter((F.col("layer") == AREA_LAYERS[name]) & F.col("inside") & ~F.col("on_boundary"))
    first = inner.groupBy("x", "y").agg(F.min("feature_id").alias("feature_id"), F.count(F.lit(1)).alias("n_matches"))
    layer = broadcast_if_small(table(spark, base_dir, name).select("feature_id", *attrs))
    return first.join(layer, "feature_id", "left")


def interior_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location: district, subprefecture and macro-area attributes from the lowest-id polygon of
    each layer holding it strictly inside; locations in none of them are absent.

    One aggregation over the combined layer relations serves all three layers, and the attribute
    tables (map layers, size-checked) are broadcast, so only one shuffle keyed by location is needed.
    """
    rel = layer_relations(spark, base_dir)
    strict = F.col("inside") & ~F.col("on_boundary")
    short = {name: AREA_LAYERS[name] for name in ("district_areas", "subprefecture_areas", "macro_areas")}
    ids = rel.filter(strict & F.col("layer").isin(*short.values())).groupBy("x", "y").agg(
        *[F.min(F.when(F.col("layer") == s, F.col("feature_id"))).alias(f"_{s}") for s in short.values()])
    district = broadcast_if_small(table(spark, base_dir, "district_areas").select(
        F.col("feature_id").alias("_district"), F.col("ds_codigo").alias("id_distrito"),
        F.col("ds_nome").alias("distrito")))
    sub = broadcast_if_small(table(spark, base_dir, "subprefecture_areas").select(
        F.col("feature_id").alias("_subprefecture"), F.col("sp_id").alias("id_regional"),
        F.col("sp_nome").alias("regional")))
    macro = broadcast_if_small(table(spark, base_dir, "macro_areas").select(
        F.col("feature_id").alias("_macroarea"), F.col("mc_sigla").alias("macroarea")))
    out = (ids.join(district, "_district", "left").join(sub, "_subprefecture", "left")
           .join(macro, "_macroarea", "left"))
    return out.select("x", "y", "id_distrito", "distrito", "id_regional", "regional", "macroarea")


def corridor_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (location, corridor polygon) pair where the polygon contains or touches the location."""
    return corridor_hits(spark, base_dir).select("x", "y", "feature_id", "id_Eixo")


def corridor_distance_of_developments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each residential development's planar distance to the nearest transit-corridor polygon.

    The distance is 0 inside or on a corridor's edge, else the least distance to any of its ring edges
    (a hole counts as outside); ties go to the lowest feature_id and there is no distance limit. It
    supports buffer-based variants of the corridor reports, such as developments within 300 m of an
    axis. The search runs once per distinct development point, never per launch row.
    """
    def build():
        corridors = table(spark, base_dir, "transit_corridors")
        index = spatial.polygon_table(corridors)
        spatial.check_crs(index.boxes, index, crs_of(table(spark, base_dir, "launch_records"), "geometry"))
        dev = development_measures(spark, base_dir).select("id_empreendimento", "x", "y")
        near = spatial.nearest(dev.select("x", "y"), index)
        attrs = broadcast_if_small(rename_corridor_columns(spark, base_dir))
        return (dev.join(near, ["x", "y"], "left").join(attrs, "feature_id", "left")
                .select("id_empreendimento", "feature_id", "id_Eixo", "NomeTransp", "distance"))
    key = ("corridor_distance", signature(spark, base_dir, "launch_records", "price_index", "transit_corridors",
                                          "corridor_labels"))
    return memoised(spark, key, build)


def district_of_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each location with the district strictly containing it (NULLs on borders and outside)."""
    d = interior_layer(spark, base_dir, "district_areas", ["ds_codigo", "ds_nome"])
    return location_points(spark, base_dir).join(d, ["x", "y"], "left").select("x", "y", "ds_codigo", "ds_nome")


def subprefecture_of_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each location with the subprefecture strictly containing it."""
    d = interior_layer(spark, base_dir, "subprefecture_areas", ["sp_id", "sp_nome"])
    return location_points(spark, base_dir).join(d, ["x", "y"], "left").select("x", "y", "sp_id", "sp_nome")


def macroarea_of_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each location with one macro area (lowest feature_id where they overlap) and the match count."""
    d = interior_layer(spark, base_dir, "macro_areas", ["mc_sigla"])
    return (location_points(spark, base_dir).join(d, ["x", "y"], "left")
            .select("x", "y", F.col("mc_sigla").alias("macroarea"),
                    F.coalesce(F.col("n_matches"), F.lit(0)).cast("long").alias("n_matches")))


LAYER_COLUMNS = ["id_Eixo", "NomeTransp", "TipoTransp", *ZONE_COLUMNS,
                 "id_distrito", "distrito", "id_regional", "regional", "macroarea"]


def development_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per development: one row per distinct corridor (id_Eixo, NomeTransp, TipoTransp) it lies in or on,
    or one row of NULL corridor columns, with nearest zone, district, subprefecture and macro area."""
    def build():
        dev = development_measures(spark, base_dir).select("id_empreendimento", "x", "y")
        corridors = corridor_hits(spark, base_dir).select("x", "y", "id_Eixo", "NomeTransp", "TipoTransp").distinct()
        zones = nearest_zones(spark, base_dir).select("x", "y", *ZONE_COLUMNS)
        areas = interior_layers(spark, base_dir)
        out = dev
        for part in (corridors, zones, areas):
            out = out.join(part, ["x", "y"], "left")
        return out.select("id_empreendimento", "x", "y", *LAYER_COLUMNS)
    return memoised(spark, ("development_layers", signature(spark, base_dir, *ALL_INPUTS)), build)


def development_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Development measures with their layer attributes and point: the rows the yearly reports sum over.

    Written once per session partitioned by year, so the reports' year filters skip whole folders;
    this is also the written development table.
    """
    def build():
        layers = development_layers(spark, base_dir).drop("x", "y")
        rows = with_ratios(development_sums(spark, base_dir).join(layers, "id_empreendimento"))
        return rows.withColumns({"geometry": F.struct("x", "y"), "ano": F.col("ano").cast("int")})
    return memoised(spark, development_rows_key(spark, base_dir), build, partition_by=["ano"])


def development_rows_key(spark: SparkSession, base_dir: str) -> tuple:
    """What the session keeps the development rows under; changes with their input files."""
    return "development_rows", signature(spark, base_dir, *ALL_INPUTS)


# ---- per-development jobs ---------------------------------------------------------------------------

def development_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name, address, financing agent and class, first and last launch date, and year per development."""
    return development_measures(spark, base_dir).select(
        "id_empreendimento", "empreendimento", "endereco", "agente", "agente_ajust",
        "data_lancamento", "data_lancamento_ult", F.col("ano").cast("int"))


def development_unit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, small units, mean units per launch row and parking spaces per development."""
    return development_measures(spark, base_dir).select(
        "id_empreendimento", "n_unidades", "n_unidades_menos_35m2", "n_unidades_media", "vagas", "vagas_menos_35m2")


def development_area_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land, usable and total area, weighted mean and spread of unit area, small-unit area, land per unit."""
    return development_measures(spark, base_dir).select(
        "id_empreendimento", "area_terreno", "area_util", "area_total", "area_util_acima_35m2",
        "area_util_media", "area_util_dp", "cota_parte")


def development_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales value and price per square metre, nominal and in December 2021 money."""
    return development_measures(spark, base_dir).select(
        "id_empreendimento", "vgv", "preco_m2", "vgv_deflacionado", "preco_m2_deflacionado")


def development_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, land-area and land-per-unit bands per development."""
    return development_measures(spark, base_dir).select("id_empreendimento", "porte", "fx_area_terreno", "fx_cota_parte")


def band_mean_unit_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each development's discounted mean unit area (0.95 * area / units) is under 35 m²."""
    dev = development_measures(spark, base_dir)
    v = F.when(F.col("n_unidades") != 0, F.col("area_util") * F.lit(DISCOUNT) / F.col("n_unidades"))
    return dev.select("id_empreendimento", bands.mean_unit_area_band(v, SMALL_AREA).alias("fx_area_util_media"))


def development_layer_attributes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Layer attributes per development and distinct corridor match; writes the development table."""
    write_developments(spark, base_dir, out_dir)
    return development_layers(spark, base_dir).drop("x", "y")


DEVELOPMENT_COLUMNS = [
    "id_empreendimento", "empreendimento", "endereco", "agente", "agente_ajust", "data_lancamento",
    "data_lancamento_ult", "ano", "n_unidades", "n_unidades_menos_35m2", "n_unidades_media", "vagas_menos_35m2",
    "vagas", "area_terreno", "area_util_dp", "area_util_media", "area_util_acima_35m2", "area_util", "area_total",
    "cota_parte", "vgv", "preco_m2", "vgv_deflacionado", "preco_m2_deflacionado", "porte", "fx_area_terreno",
    "fx_cota_parte", "id_Eixo", "NomeTransp", "TipoTransp", "zoneamento_ajust", "zoneamento_grupo", "solo_uso",
    "ca_maximo", "id_distrito", "distrito", "id_regional", "regional", "macroarea", "geometry",
]


def development_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 40-column development table, one row per development and distinct corridor match."""
    rows = development_rows(spark, base_dir)
    return rows.select(*[F.col(c).cast("int") if c == "ano" else F.col(c) for c in DEVELOPMENT_COLUMNS])


def write_developments(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The development table as written, partitioned by year with its point.

    Without ``out_dir`` it is the session's development stage in the shared folder, written once.
    """
    if out_dir is None:
        return development_table(spark, base_dir)
    development_table(spark, base_dir).write.mode("overwrite").partitionBy("ano").parquet(out_dir)
    return spark.read.parquet(out_dir).select(*DEVELOPMENT_COLUMNS)


def build_developments(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the development table partitioned by year (with its point) and return it as written."""
    return write_developments(spark, base_dir, out_dir)
