"""Worked examples of the missing-value, rounding, band and label rules."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from launchlens.functions import bands
from launchlens.functions.nulls import larger_of, nan_to_null, ratio, strict_avg, strict_sum
from launchlens.functions.text import brl_label, number_text
from launchlens.operators.dedup import current_launches, latest_versions, may_repeat
from launchlens.plans.reports import corridor_distance_band


def test_strict_sum_is_null_when_any_input_is_null(spark):
    df = spark.createDataFrame([(1, 1.0), (1, None), (2, 2.0), (2, 3.0)], "k int, v double")
    got = dict(df.groupBy("k").agg(strict_sum(F.col("v")).alias("s")).collect())
    assert got == {1: None, 2: 5.0}


def test_nan_reads_as_null_before_summing(spark):
    df = spark.createDataFrame([(1, float("nan")), (1, 2.0)], "k int, v double")
    got = df.groupBy("k").agg(strict_sum(nan_to_null(F.col("v"))).alias("s")).first()["s"]
    assert got is None


def test_strict_avg_and_ratio(spark):
    df = spark.createDataFrame([(1, 2.0, 0.0), (1, 4.0, 0.0)], "k int, v double, z double")
    row = df.groupBy("k").agg(strict_avg(F.col("v")).alias("a"), ratio(F.sum("v"), F.sum("z")).alias("r")).first()
    assert row["a"] == 3.0 and row["r"] is None


def test_round_half_even_and_larger_of(spark):
    df = spark.createDataFrame([(2.5, 1.0), (3.5, None), (0.5, 0.0)], "a double, b double")
    rows = df.select(F.bround("a", 0).alias("r"), larger_of(F.col("a"), F.col("b")).alias("m")).collect()
    assert [r["r"] for r in rows] == [2.0, 4.0, 0.0]
    assert [r["m"] for r in rows] == [2.5, None, 0.5]


@pytest.mark.parametrize("value,label", [
    (0, "Até 50 UH's"), (49, "Até 50 UH's"), (50, "Entre 50 e 200 UH's"), (199, "Entre 50 e 200 UH's"),
    (200, "Mais que 200 UH's"), (-1, bands.NO_INFO), (None, bands.NO_INFO)])
def test_project_size_band(spark, value, label):
    df = spark.createDataFrame([(value,)], "n long")
    assert df.select(bands.band(F.col("n"), bands.PROJECT_SIZE_BANDS)).first()[0] == label


@pytest.mark.parametrize("value,label", [
    (4999.999, "0 a 5000 m²"), (4999.9995, bands.NO_INFO), (5000.0, "5000 a 10000 m²"),
    (20000.0, "Mais que 20000 m2"), (-3.0, bands.NO_INFO)])
def test_land_band_gaps_are_unknown(spark, value, label):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(bands.band(F.col("v"), bands.LAND_AREA_BANDS)).first()[0] == label


def test_unit_area_band_and_agent_class(spark):
    df = spark.createDataFrame([(34.99, "CEF - PMCMV"), (35.0, "cef"), (float("nan"), None), (None, "BANCO")],
                               "a double, g string")
    rows = df.select(bands.unit_area_band(F.col("a")).alias("b"), bands.agent_class(F.col("g")).alias("c")).collect()
    assert [r["b"] for r in rows] == ["Menos que 35m²", "Mais que 35m²", None, None]
    assert [r["c"] for r in rows] == ["CEF", "SFH/SBPE", None, "SFH/SBPE"]


def test_currency_and_number_text(spark):
    df = spark.createDataFrame([(12345.678, 4.0), (950.0, 2.5), (0.125, None)], "p double, f double")
    rows = df.select(brl_label(F.col("p")).alias("l"), number_text(F.col("f")).alias("t")).collect()
    assert [r["l"] for r in rows] == ["R$12.345,68", "R$950,00", "R$0,12"]
    assert [r["t"] for r in rows] == ["4", "2.5", None]


def test_latest_version_per_id(spark):
    # Made-up deliveries: an exact repeat, a later correction, and an ambiguous id.
    rows = [
        (1, "a", 10.0, "2020-01-01 00:00:00"), (1, "a", 10.0, "2020-01-01 00:00:00"),
        (2, "b", 1.0, "2020-01-01 00:00:00"), (2, "b", 2.0, "2021-06-01 00:00:00"),
        (3, "c", 1.0, "2020-01-01 00:00:00"), (3, "c", 5.0, "2020-01-01 00:00:00"),
        (4, None, float("nan"), "2020-01-01 00:00:00"), (4, None, float("nan"), "2020-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "id long, name string, price double, t string").withColumn(
        "received_at", F.to_timestamp("t")).drop("t")
    got = {r["id"]: r["price"] for r in latest_versions(df).collect()}
    assert set(got) == {1, 2, 4}
    assert got[1] == 10.0 and got[2] == 2.0 and math.isnan(got[4])
    conflicts = latest_versions(df, with_conflicts=True).filter("conflict").collect()
    assert [r["id"] for r in conflicts] == [3]


def test_level_helpers(spark):
    from launchlens.operators.categories import (collapse_levels, first_appearance_levels, fixed_order_key,
                                                 level_numbers, reorder_by_median, reverse_levels)
    df = spark.createDataFrame([(1, "ZCOR", 5.0), (2, "EETU", 1.0), (3, None, 2.0), (4, "Novo", 3.0),
                                (5, "EETU", None), (6, "ZCs&ZMs", 9.0)], "i int, g string, v double")
    folded = [r[0] for r in df.orderBy("i").select(collapse_levels(F.col("g"), "Outros", drop=["ZCOR"])).collect()]
    assert folded == ["Outros", "EETU", None, "Novo", "EETU", "ZCs&ZMs"]
    kept = [r[0] for r in df.orderBy("i").select(collapse_levels(F.col("g"), "Outro", keep=["EETU"])).collect()]
    assert kept == ["Outro", "EETU", None, "Outro", "EETU", "Outro"]
    order = {r.g: r.level for r in level_numbers(df, "g", fixed_order_key(F.col("g"), ["ZCs&ZMs", "EETU"])).collect()}
    assert order == {"ZCs&ZMs": 1, "EETU": 2, "Novo": 3, "ZCOR": 4, None: 5}
    first = {r.g: r.level for r in first_appearance_levels(df, "g", "i").collect()}
    assert first == {"ZCOR": 1, "EETU": 2, None: 3, "Novo": 4, "ZCs&ZMs": 5}
    backwards = {r.g: r.level for r in reverse_levels(first_appearance_levels(df, "g", "i")).collect()}
    assert backwards == {"ZCOR": 5, "EETU": 4, None: 3, "Novo": 2, "ZCs&ZMs": 1}
    by_median = {r.g: (r.level, r.median_v) for r in reorder_by_median(df, "g", "v").collect()}
    assert by_median["EETU"] == (1, 1.0) and by_median["ZCs&ZMs"] == (5, 9.0)


def test_corridor_distance_bands_close_at_their_upper_bound(spark):
    values = [0.0, 1e-9, 300.0, 300.5, 600.0, 600.01, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r[0] for r in df.select(corridor_distance_band(F.col("d"))).collect()]
    assert got == ["Dentro do eixo", "Até 300 m", "Até 300 m", "300 a 600 m", "300 a 600 m", "Mais que 600 m",
                   "Sem informação", "Sem informação"]


def test_versions_conflict_only_where_values_differ(spark):
    at = dt.datetime(2021, 1, 1)
    rows = [(1, at, 0.0, None), (1, at, -0.0, None), (2, at, float("nan"), 1.0), (2, at, float("nan"), 1.0),
            (3, at, 5.0, None), (3, at, None, 5.0)]
    found = latest_versions(spark.createDataFrame(rows, "id int, received_at timestamp, a double, b double"), with_conflicts=True)
    assert {r.id: r.conflict for r in found.collect()} == {1: False, 2: False, 3: True}


def test_launches_delivered_once_stay_where_they_are_read(spark):
    rows = spark.range(20_000).select((F.col("id") % 19_900).alias("id"), F.when(F.col("id") != 19_950, F.col("id") * 0.5).alias("price"),
                                      F.timestamp_seconds(F.col("id")).alias("received_at"))
    marked = may_repeat(rows, "id")
    assert marked.filter("id < 100 and not _repeats").count() == 0
    assert marked.filter("id >= 100 and _repeats").count() < 20
    assert sorted(map(str, current_launches(rows).collect())) == sorted(map(str, latest_versions(rows).collect()))
