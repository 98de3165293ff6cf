"""Yearly report tables of the parking-limit study.

Each report returns the table behind one chart. "Development rows" are the rows of the development
table: one per development and distinct corridor match, so a development lying in k corridors counts
k times in sums, while counts of developments are distinct. Reports on launches use the launch table.
Every aggregation groups by a handful of keys (year, band, group), so Spark aggregates partially on the
map side and only small partial results are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import broadcast_if_small, checkpoint, memoised
from ..functions.nulls import larger_of, nan_to_null, ratio, strict_avg, strict_sum
from ..functions.text import brl_label
from ..operators.categories import collapse_levels, reorder_by_median, sort_groups
from ..operators.numbering import exact_quantiles
from .developments import (ALL_INPUTS, DISCOUNT, corridor_distance_of_developments, development_measures, development_rows,
                           corridor_hits, interior_layer)
from .inputs import signature
from .launches import launch_table, nearest_zones

CORRIDOR_GROUP = "EETU"
FIRST_YEAR = 2009
SCENARIO_YEAR = 2019
BAND_YEAR_LATE = 2018
# Usable area per parking space in the proposed rules, and the per-unit discount of usable area.
AREA_PER_SPACE = 70.0
# Output names of the three parking rules.
SCENARIO_NAMES = [
    "Cenário 1 (regra atual)",
    "Cenário 2 (regra proposta)",
    "Cenário 3 (regra proposta com mercado adaptado)",
]
PERIOD_LABEL = "2019-2021"
# Divisors tried by the sensitivity report.
SENSITIVITY_DIVISORS = [50, 60, 70, 80, 90]
BOXPLOT_RANGE = (0.0, 200.0)


def _since(df: DataFrame, year: int) -> DataFrame:
    return df.filter(F.col("ano") >= year)


def _corridor(df: DataFrame) -> DataFrame:
    return df.filter(F.col("zoneamento_grupo") == CORRIDOR_GROUP)


def _ano(df: DataFrame) -> DataFrame:
    return df.withColumn("ano", F.col("ano").cast("int"))


def dev_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return development_rows(spark, base_dir)


def developments_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """Developments, one row each, with the nearest-zone columns."""
    dev = development_measures(spark, base_dir)
    zones = nearest_zones(spark, base_dir).select("x", "y", "zoneamento_grupo")
    return dev.join(zones, ["x", "y"], "left")


def spaces_per_unit(df: DataFrame, keys: list[str], distinct_devs: bool = True) -> DataFrame:
    count = F.count_distinct("id_empreendimento") if distinct_devs else F.count(F.lit(1))
    out = df.groupBy(*keys).agg(count.alias("n_empreendimentos"),
                                strict_sum(F.col("n_unidades")).alias("n_unidades"),
                                strict_sum(F.col("vagas")).alias("vagas"))
    return sort_groups(_ano(out.withColumn("vagas_por_unidade", ratio(F.col("vagas"), F.col("n_unidades")))), *keys)


# ---- development-row reports ----------------------------------------------------------------------

def report_city_spaces_per_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly parking spaces per unit across the city since 2009."""
    out = spaces_per_unit(_since(dev_rows(spark, base_dir), FIRST_YEAR), ["ano"])
    return out.select("ano", F.lit("SP").alias("local"), "n_empreendimentos", "n_unidades", "vagas",
                      "vagas_por_unidade")


def report_city_spaces_per_unit_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """As the city report, but each development counted once whatever its corridor matches."""
    out = spaces_per_unit(_since(development_measures(spark, base_dir), FIRST_YEAR), ["ano"], distinct_devs=False)
    return out.select("ano", F.lit("SP").alias("local"), "n_empreendimentos", "n_unidades", "vagas",
                      "vagas_por_unidade")


def report_corridor_spaces_per_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly parking spaces per unit in transit-corridor zones since 2009."""
    out = spaces_per_unit(_corridor(_since(dev_rows(spark, base_dir), FIRST_YEAR)), ["ano"])
    return out.select("ano", "n_empreendimentos", "n_unidades", "vagas", "vagas_por_unidade")


def _corridor_yearly(spark: SparkSession, base_dir: str, **aggs: Column) -> DataFrame:
    rows = _corridor(_since(dev_rows(spark, base_dir), FIRST_YEAR))
    return sort_groups(_ano(rows.groupBy("ano").agg(*[c.alias(n) for n, c in aggs.items()])), "ano")


def report_corridor_mean_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly mean units per launch row of corridor-zone developments since 2009."""
    return _corridor_yearly(spark, base_dir, n_empreendimentos=F.count_distinct("id_empreendimento"),
                            n_unidades_media=strict_avg(F.col("n_unidades_media")))


def report_corridor_area_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly mean of the within-development spread of unit area in corridor zones since 2009."""
    return _corridor_yearly(spark, base_dir, area_util_dp=strict_avg(F.col("area_util_dp")))


def report_corridor_mean_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly mean of developments' unit-weighted mean unit area in corridor zones since 2009."""
    return _corridor_yearly(spark, base_dir, area_util_media=strict_avg(F.col("area_util_media")))


def report_corridor_spaces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly total parking spaces launched in corridor zones since 2009."""
    return _corridor_yearly(spark, base_dir, vagas=strict_sum(F.col("vagas")))


def report_corridor_land_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly mean land area of corridor-zone developments since 2009."""
    return _corridor_yearly(spark, base_dir, area_terreno=strict_avg(F.col("area_terreno")))


def price_series(rows: DataFrame, t0: int, by: str) -> DataFrame:
    """Yearly development count, row count and unweighted mean prices per m², grouped by ``by``."""
    out = _since(rows, t0).groupBy("ano", by).agg(
        F.count_distinct("id_empreendimento").alias("n_empreendimentos"),
        F.count(F.lit(1)).alias("n_unidades"),
        strict_avg(F.col("preco_m2")).alias("preco_m2"),
        strict_avg(F.col("preco_m2_deflacionado")).alias("preco_m2_deflacionado"))
    return sort_groups(_ano(out), "ano", by)


def report_price_per_m2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly mean price per m², nominal and real, corridor zones against all others since 2009."""
    rows = dev_rows(spark, base_dir).withColumn(
        "grupo", collapse_levels(F.col("zoneamento_grupo"), "Outro", keep=[CORRIDOR_GROUP]))
    return price_series(rows, FIRST_YEAR, "grupo").select(
        "ano", "grupo", "n_empreendimentos", "n_unidades", "preco_m2", "preco_m2_deflacionado")


def price_series_by_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly development count and mean price per m² by development size band since 2009."""
    return price_series(dev_rows(spark, base_dir), FIRST_YEAR, "porte").select(
        "ano", "porte", "n_empreendimentos", "n_unidades", "preco_m2", "preco_m2_deflacionado")


def price_label_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The yearly real price per m² in corridor zones as local-currency text."""
    prices = report_price_per_m2(spark, base_dir)
    return (prices.filter((F.col("grupo") == CORRIDOR_GROUP) & F.col("preco_m2_deflacionado").isNotNull())
            .select("ano", brl_label(F.col("preco_m2_deflacionado")).alias("label")))


def boxplot_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Box-plot statistics per group: quartiles by linear interpolation, whiskers at the extreme values
    within 1.5 IQR of the quartiles, and the number of values beyond them."""
    q = exact_quantiles(df, [group], value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    fences = broadcast_if_small(checkpoint(q.select(group, "n", "q1", "median", "q3", (F.col("q1") - 1.5 * iqr).alias("_lo"),
                                                    (F.col("q3") + 1.5 * iqr).alias("_hi"))))
    joined = df.join(fences, group)
    v = F.col(value)
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    return joined.groupBy(group).agg(
        F.first("n").alias("n"),
        F.min(F.when(inside, v)).alias("whisker_low"),
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.max(F.when(inside, v)).alias("whisker_high"),
        F.count(F.when(~inside, F.lit(1))).alias("n_outliers"))


def report_corridor_area_boxplot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly box-plot statistics of mean unit area per development in corridor zones since 2009."""
    rows = _corridor(_since(dev_rows(spark, base_dir), FIRST_YEAR))
    low, high = BOXPLOT_RANGE
    vals = rows.select("ano", ratio(F.col("area_util"), F.col("n_unidades")).alias("v"))
    vals = vals.filter(F.col("v").between(low, high))
    out = boxplot_stats(vals, "ano", "v")
    return sort_groups(_ano(out).select("ano", "n", "whisker_low", "q1", "median", "q3", "whisker_high", "n_outliers"),
                       "ano")


# ---- parking scenarios ----------------------------------------------------------------------------

def scenario_columns(df: DataFrame, divisor: float | Column = AREA_PER_SPACE) -> DataFrame:
    """Add cenario_1..3 and cenario_2_corrigido: the parking limit of each development under the
    current rule (one space per unit) and the two proposed rules, rounded half to even."""
    d = divisor if isinstance(divisor, Column) else F.lit(float(divisor))
    units = F.col("n_unidades").cast("double")
    not_small = (F.col("n_unidades") - F.col("n_unidades_menos_35m2")).cast("double")
    return df.withColumns({
        "cenario_1": units,
        "cenario_2": larger_of(F.bround(F.col("area_util_acima_35m2") / d, 0), not_small),
        "cenario_3": larger_of(F.bround(F.lit(DISCOUNT) * F.col("area_util") / d, 0), units),
        "cenario_2_corrigido": larger_of(F.bround(F.col("area_util_large") / d, 0), not_small),
    })


def scenario_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per development, the parking limit under the current rule and the two proposed rules."""
    dev = scenario_columns(developments_once(spark, base_dir))
    return _ano(dev).select("id_empreendimento", "ano", "zoneamento_grupo", "cenario_1", "cenario_2", "cenario_3",
                            "cenario_2_corrigido")


def _scenario_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return scenario_columns(_corridor(_since(dev_rows(spark, base_dir), SCENARIO_YEAR)))


def _unpivot_scenarios(sums: DataFrame, key: str) -> DataFrame:
    return sort_groups(sums.unpivot([key], SCENARIO_NAMES, "name", "n"), key, "name")


def _scenario_sums(rows: DataFrame, keys: list[Column], second: str = "cenario_2") -> DataFrame:
    return rows.groupBy(*keys).agg(
        strict_sum(F.col("cenario_1")).alias(SCENARIO_NAMES[0]),
        strict_sum(F.col(second)).alias(SCENARIO_NAMES[1]),
        strict_sum(F.col("cenario_3")).alias(SCENARIO_NAMES[2]))


def report_scenarios_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly parking limits in corridor zones since 2019 under the current and two proposed rules."""
    sums = _scenario_sums(_scenario_rows(spark, base_dir), [F.col("ano").cast("int").alias("ano")])
    return _unpivot_scenarios(sums, "ano")


def report_scenarios_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    """As the yearly scenarios, with the second rule's small-unit area test corrected."""
    sums = _scenario_sums(_scenario_rows(spark, base_dir), [F.col("ano").cast("int").alias("ano")],
                          second="cenario_2_corrigido")
    return _unpivot_scenarios(sums, "ano")


def report_scenarios_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parking limits in corridor zones under the three rules, summed over the whole period from 2019."""
    sums = _scenario_sums(_scenario_rows(spark, base_dir), [F.lit(PERIOD_LABEL).alias("ano")])
    return _unpivot_scenarios(sums, "ano")


def scenario_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corridor-zone parking limits since 2019 for several usable-area-per-space divisors."""
    rows = _corridor(_since(dev_rows(spark, base_dir), SCENARIO_YEAR))
    rows = rows.withColumn("divisor", F.explode(F.array(*[F.lit(d) for d in SENSITIVITY_DIVISORS])))
    rows = scenario_columns(rows, F.col("divisor").cast("double"))
    out = rows.groupBy("divisor", "ano").agg(strict_sum(F.col("cenario_1")).alias("cenario_1"),
                                             strict_sum(F.col("cenario_2")).alias("cenario_2"),
                                             strict_sum(F.col("cenario_3")).alias("cenario_3"))
    return _ano(out).select(F.col("divisor").cast("int"), "ano", "cenario_1", "cenario_2", "cenario_3")


def scenarios_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parking limits under the three rules by district and year for corridor zones since 2019."""
    rows = _scenario_rows(spark, base_dir)
    out = rows.groupBy("distrito", "ano").agg(
        F.count_distinct("id_empreendimento").alias("n_empreendimentos"),
        strict_sum(F.col("cenario_1")).alias("cenario_1"),
        strict_sum(F.col("cenario_2")).alias("cenario_2"),
        strict_sum(F.col("cenario_3")).alias("cenario_3"))
    return _ano(out).select("distrito", "ano", "n_empreendimentos", "cenario_1", "cenario_2", "cenario_3")


# ---- launch-row reports ---------------------------------------------------------------------------

def units_by_band(rows: DataFrame) -> DataFrame:
    w = F.col("num_total_")
    out = rows.groupBy("fx_area_util", "ano").agg(
        F.count_distinct(F.struct("id_empreendimento")).alias("n_empreendimentos"),
        strict_sum(w).alias("n_unidades"),
        strict_sum(nan_to_null(F.col("vagas")) * w).alias("vagas"))
    out = out.withColumn("vagas_por_unidade", ratio(F.col("vagas"), F.col("n_unidades")))
    return sort_groups(_ano(out).select("fx_area_util", "ano", "n_empreendimentos", "n_unidades", "vagas",
                                        "vagas_por_unidade"), "fx_area_util", "ano")


def report_corridor_units_by_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and spaces by unit-area band and launch year in corridor zones since 2009."""
    return units_by_band(_corridor(_since(launch_table(spark, base_dir), FIRST_YEAR)))


def report_city_units_by_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and spaces by unit-area band and launch year across the city since 2009."""
    return units_by_band(_since(launch_table(spark, base_dir), FIRST_YEAR))


def report_corridor_spaces_by_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spaces per unit by unit-area band and launch year in corridor zones since 2018."""
    return units_by_band(_corridor(_since(launch_table(spark, base_dir), BAND_YEAR_LATE)))


# ---- one row per development ----------------------------------------------------------------------

def units_by_agent_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly residential units and real sales value by financing-agent class since 2009."""
    dev = _since(development_measures(spark, base_dir), FIRST_YEAR)
    out = dev.groupBy("agente_ajust", "ano").agg(
        F.count(F.lit(1)).alias("n_empreendimentos"),
        strict_sum(F.col("n_unidades")).alias("n_unidades"),
        strict_sum(F.col("vgv_deflacionado")).alias("vgv_deflacionado"))
    return _ano(out).select("agente_ajust", "ano", "n_empreendimentos", "n_unidades", "vgv_deflacionado")


def units_by_zone_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly developments, units and spaces per unit by zone group since 2009."""
    out = spaces_per_unit(_since(developments_once(spark, base_dir), FIRST_YEAR), ["zoneamento_grupo", "ano"],
                          distinct_devs=False)
    return out.select("zoneamento_grupo", "ano", "n_empreendimentos", "n_unidades", "vagas", "vagas_por_unidade")


def spaces_per_unit_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly spaces per unit by subprefecture since 2009, each development once."""
    dev = _since(development_measures(spark, base_dir), FIRST_YEAR)
    sub = interior_layer(spark, base_dir, "subprefecture_areas", ["sp_id", "sp_nome"]).select(
        "x", "y", F.col("sp_nome").alias("regional"))
    out = spaces_per_unit(dev.join(sub, ["x", "y"], "left"), ["regional", "ano"], distinct_devs=False)
    return out.select("regional", "ano", "n_empreendimentos", "n_unidades", "vagas", "vagas_por_unidade")


# Bands of distance to the nearest transit-corridor polygon: inside or on it, then upper bounds in
# metres (inclusive) with their labels, then everything farther.
CORRIDOR_INSIDE_LABEL = "Dentro do eixo"
CORRIDOR_DISTANCE_BANDS = [(300.0, "Até 300 m"), (600.0, "300 a 600 m")]
CORRIDOR_BEYOND_LABEL = "Mais que 600 m"
NO_INFORMATION = "Sem informação"


def corridor_distance_band(distance: Column) -> Column:
    d = nan_to_null(distance)
    band = F.when(d.isNull(), F.lit(NO_INFORMATION)).when(d == 0, F.lit(CORRIDOR_INSIDE_LABEL))
    for upper, label in CORRIDOR_DISTANCE_BANDS:
        band = band.when(d <= upper, F.lit(label))
    return band.otherwise(F.lit(CORRIDOR_BEYOND_LABEL))


def spaces_per_unit_by_corridor_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly developments, units and spaces per unit since 2009 by distance band to the nearest
    transit-corridor polygon, each development once.

    A buffer view of the corridor reports: it shows whether parking ratios change just outside the
    corridor polygons, where the proposed rules would not apply.
    """
    def build():
        dev = _since(development_measures(spark, base_dir), FIRST_YEAR).select("id_empreendimento", "ano", "n_unidades",
                                                                              "vagas")
        dist = corridor_distance_of_developments(spark, base_dir).select(
            "id_empreendimento", corridor_distance_band(F.col("distance")).alias("faixa_distancia"))
        return dev.join(dist, "id_empreendimento", "left")
    # Written, so that the join of all developments gets as many tasks as the input needs.
    rows = memoised(spark, ("spaces_by_distance", signature(spark, base_dir, *ALL_INPUTS)), build)
    out = spaces_per_unit(rows, ["faixa_distancia", "ano"], distinct_devs=False)
    return out.select("faixa_distancia", "ano", "n_empreendimentos", "n_unidades", "vagas", "vagas_por_unidade")


def corridor_axis_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per transit axis and year since 2009: developments in its corridor polygons, units and spaces."""
    dev = _since(development_measures(spark, base_dir), FIRST_YEAR)
    axes = corridor_hits(spark, base_dir).select("x", "y", "id_Eixo", "NomeTransp", "TipoTransp").distinct()
    per_axis = dev.join(axes, ["x", "y"]).dropDuplicates(["id_empreendimento", "id_Eixo"])
    out = per_axis.groupBy("id_Eixo", "ano").agg(
        F.min("NomeTransp").alias("NomeTransp"), F.min("TipoTransp").alias("TipoTransp"),
        F.count(F.lit(1)).alias("n_empreendimentos"),
        strict_sum(F.col("n_unidades")).alias("n_unidades"),
        strict_sum(F.col("vagas")).alias("vagas"))
    return _ano(out).select("id_Eixo", "ano", "NomeTransp", "TipoTransp", "n_empreendimentos", "n_unidades", "vagas")


def development_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Development rows the corridor join repeats before de-duplication, with the number of copies."""
    dev = development_measures(spark, base_dir).select("id_empreendimento", "x", "y")
    hits = corridor_hits(spark, base_dir).select("x", "y", "feature_id", "id_Eixo", "NomeTransp", "TipoTransp")
    out = dev.join(hits, ["x", "y"]).groupBy("id_empreendimento", "id_Eixo", "NomeTransp", "TipoTransp").agg(
        F.count(F.lit(1)).alias("copies"))
    return out.filter(F.col("copies") > 1)


def development_points_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year since 2009, the sorted points of corridor-zone developments and their number.

    The output holds every point of a year in one array by definition, so it is built from distinct
    points only; the array is as large as the year's corridor developments.
    """
    dev = _corridor(_since(developments_once(spark, base_dir), FIRST_YEAR)).select("ano", "x", "y").distinct()
    out = dev.groupBy("ano").agg(F.sort_array(F.collect_list(F.struct("x", "y"))).alias("points"),
                                 F.count(F.lit(1)).alias("n_points"))
    return _ano(out)


def land_band_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land-area bands ranked by the median land area of their developments."""
    dev = development_measures(spark, base_dir).select("fx_area_terreno", "area_terreno")
    ranked = reorder_by_median(dev, "fx_area_terreno", "area_terreno")
    return ranked.select("fx_area_terreno", F.col("median_area_terreno").alias("median_area"), "level")


def land_per_unit_band_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land-per-unit bands ranked by the median land per unit of their developments."""
    dev = development_measures(spark, base_dir).select("fx_cota_parte", "cota_parte")
    ranked = reorder_by_median(dev, "fx_cota_parte", "cota_parte")
    return ranked.select("fx_cota_parte", F.col("median_cota_parte").alias("median_cota"), "level")


def scenarios_by_zone_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parking limits under the three rules by zone group and year since 2019, each development once.

    Shows where the proposed rules bind beyond the transit-corridor group; a development's group is
    that of its nearest valid zoning polygon, NULL its own group.
    """
    dev = scenario_columns(_since(developments_once(spark, base_dir), SCENARIO_YEAR))
    out = dev.groupBy("zoneamento_grupo", "ano").agg(
        F.count(F.lit(1)).alias("n_empreendimentos"),
        strict_sum(F.col("cenario_1")).alias("cenario_1"),
        strict_sum(F.col("cenario_2")).alias("cenario_2"),
        strict_sum(F.col("cenario_3")).alias("cenario_3"))
    return _ano(out).select("zoneamento_grupo", "ano", "n_empreendimentos", "cenario_1", "cenario_2", "cenario_3")


UNIT_AREA_CLASS = 5.0


def unit_area_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Residential launch rows and units per 5 m² class of usable unit area and launch year since 2009.

    The distribution behind the 35 m² threshold of both proposed rules: ``area_class`` is the lower end
    of the class; rows with unknown area or units are counted in ``rows`` but add no units.
    """
    rows = launch_table(spark, base_dir).filter((F.col("origem") == "RESIDENCIAL") & (F.col("ano") >= FIRST_YEAR))
    area = nan_to_null(F.col("area_util"))
    rows = rows.filter(area.isNotNull() & (area >= 0)).withColumn(
        "area_class", F.floor(area / F.lit(UNIT_AREA_CLASS)) * F.lit(UNIT_AREA_CLASS))
    out = rows.groupBy("ano", "area_class").agg(F.count(F.lit(1)).alias("rows"),
                                                F.coalesce(F.sum("num_total_"), F.lit(0)).alias("n_unidades"))
    return _ano(out).select("ano", F.col("area_class").cast("double"), "rows", F.col("n_unidades").cast("long"))
