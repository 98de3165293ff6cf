"""The roll-up, the parking rules and every report on five launches, with results worked out by hand.

The launches, zones and transit lines are made up. Location A lies in a transit-corridor zone and on two lines, so its
development counts twice in sums over development rows; B lies in the same zone and on no line; C lies in another zone.
"""

import datetime as dt

import pytest

from launchlens.plans import developments, reports
from launchlens.sources.schemas import SCHEMAS

A, B, C = (100.0, 100.0), (200.0, 100.0), (1000.0, 100.0)


def launch(id_, place, day, units, spaces, area, total, land, price, use="RESIDENCIAL"):
    return (id_, f"Casa {id_}", "Rua A, 1", use, None, dt.date.fromisoformat(day), units, spaces, area, total, land, price,
            {"x": place[0], "y": place[1]}, dt.datetime(2021, 1, 1))


def square(x1, y1, x2, y2):
    return [[[{"x": float(x), "y": float(y)} for x, y in ((x1, y1), (x2, y1), (x2, y2), (x1, y2), (x1, y1))]]]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("example"))
    corridors = SCHEMAS["transit_corridors"].names
    names = {"ID_EIXO": "id_Eixo", "NOMETRANSP": "NomeTransp", "TIPOTRANSP": "TipoTransp"}

    def line(k):
        known = {"feature_id": k, "ID_EIXO": k, "NOMETRANSP": f"Linha {k}", "TIPOTRANSP": "Metrô", "geometry": square(50, 50, 150, 150)}
        return tuple(known.get(c) for c in corridors)

    rows = {
        "launch_records": [
            launch(1, A, "2019-03-01", 10, 1.0, 30.0, 40.0, 500.0, 200_000.0), launch(2, A, "2020-05-01", 20, 2.0, 70.0, 90.0, 500.0, 500_000.0),
            launch(3, B, "2020-01-10", 100, 0.0, 34.0, 50.0, 100.0, 100_000.0), launch(4, C, "2020-02-01", 4, 3.0, 150.0, 200.0, 80.0, 1_000_000.0),
            launch(5, A, "2020-06-01", 7, 1.0, 30.0, 40.0, 500.0, 1.0, "COMERCIAL")],
        "zoning_areas": [(1, "ZE", square(0, 0, 500, 500)), (2, "ZM", square(600, 0, 2000, 500))],
        "zone_classes": [("ZE", "EETU", "mixed use", 4.0), ("ZM", "ZCs&ZMs", "mixed use", 2.0)],
        "district_areas": [(1, "1", "CENTRO", square(0, 0, 3000, 3000))],
        "subprefecture_areas": [(1, "1", "NORTE", square(0, 0, 3000, 3000))],
        "macro_areas": [(1, "MEM", square(0, 0, 3000, 3000))],
        "transit_corridors": [line(1), line(2)],
        "corridor_labels": [(k, names.get(c, c.lower())) for k, c in enumerate(corridors[1:], 1)],
        # The index doubles twice: prices of May 2020 double in December 2021 money, earlier ones grow fourfold.
        "price_index": [("igpm", dt.date.fromisoformat(f"{m}-01"), v) for m, v in
                        (("2019-02", 100.0), ("2019-12", 100.0), ("2020-01", 100.0), ("2020-04", 200.0), ("2020-05", 200.0), ("2021-12", 400.0))],
    }
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def result(spark, tables, report):
    return [tuple(r) for r in report(spark, tables).collect()]


def close(*values):
    return tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in values)


def test_developments(spark, tables):
    rows = {(r.x, r.y): r for r in developments.development_measures(spark, tables).collect()}
    a = rows[A]
    assert (a.ano, a.n_unidades, a.n_unidades_menos_35m2, a.n_unidades_media, a.vagas, a.vagas_menos_35m2) == (2020, 30, 10, 15.0, 50.0, 10.0)
    assert (a.area_terreno, a.area_util, a.area_total, a.area_util_acima_35m2) == (1000.0, 1700.0, 2200.0, 300.0)
    # Mean 170/3; 10 units lie 80/3 below it and 20 units 40/3 above it.
    assert (a.area_util_media, a.area_util_dp, a.cota_parte) == close(170 / 3, ((10 * (80 / 3) ** 2 + 20 * (40 / 3) ** 2) / 29) ** 0.5, 100 / 3)
    assert (a.vgv, a.preco_m2, a.vgv_deflacionado, a.preco_m2_deflacionado) == close(12e6, 12e6 / 1700, 28e6, 28e6 / 1700)
    assert len(rows) == 3 and rows[B].area_util_dp == 0


def test_stored_developments_leave_out_what_follows_from_the_rest(spark, tables):
    stored = developments.development_sums(spark, tables)
    derived = {"ano", "agente_ajust", "area_util_media", "cota_parte", "preco_m2", "preco_m2_deflacionado", "porte", "fx_area_terreno", "fx_cota_parte"}
    assert not derived & set(stored.columns)
    assert {*developments.development_measures(spark, tables).columns} == derived | {*stored.columns}


def test_parking_rules(spark, tables):
    limits = {(r.cenario_1, r.cenario_2, r.cenario_3) for r in reports.scenario_limits(spark, tables).collect()}
    # A: 300 / 70 rounds to 4, less than its 20 larger units; 0.95 * 1700 / 70 to 23, less than its 30 units.
    # B: 3400 / 70 rounds to 49, and it has no larger units. C: 0.95 * 600 / 70 rounds to 8.
    assert limits == {(30.0, 20.0, 30.0), (100.0, 49.0, 100.0), (4.0, 4.0, 8.0)}
    by_year = result(spark, tables, reports.report_scenarios_by_year)
    assert by_year == [(2020, name, n) for name, n in zip(reports.SCENARIO_NAMES, (160.0, 89.0, 160.0))]
    assert result(spark, tables, reports.report_scenarios_period) == [("2019-2021", *r[1:]) for r in by_year]


def test_yearly_reports(spark, tables):
    expected = {
        reports.report_city_spaces_per_unit: [(2020, "SP", 3, 164, 112.0, 112 / 164)],
        reports.report_corridor_spaces_per_unit: [(2020, 2, 160, 100.0, 0.625)],
        reports.report_corridor_spaces: [(2020, 100.0)],
        reports.report_corridor_mean_units: [(2020, 2, 130 / 3)],
        reports.report_corridor_area_spread: [(2020, 2 * (32000 / 3 / 29) ** 0.5 / 3)],
        reports.report_corridor_mean_area: [(2020, (2 * 170 / 3 + 34) / 3)],
        reports.report_corridor_land_area: [(2020, 700.0)],
        reports.report_price_per_m2: [(2020, "EETU", 2, 3, (2 * 12e6 / 1700 + 1e7 / 3400) / 3, (2 * 28e6 / 1700 + 4e7 / 3400) / 3),
                                      (2020, "Outro", 1, 1, 4e6 / 600, 16e6 / 600)],
        # Values 34, 170/3 and 170/3: the first quartile lies half-way between the first two.
        reports.report_corridor_area_boxplot: [(2020, 3, 34.0, (34 + 170 / 3) / 2, 170 / 3, 170 / 3, 170 / 3, 0)],
    }
    for report, rows in expected.items():
        assert result(spark, tables, report) == [close(*r) for r in rows], report.__name__


def test_launch_reports(spark, tables):
    # Every use counts here: the shop at A adds 7 units of 30 m² and 7 spaces in 2020.
    small, large = "Menos que 35m²", "Mais que 35m²"
    corridor = {(small, 2019): (1, 10, 10.0), (small, 2020): (2, 107, 7.0), (large, 2020): (1, 20, 40.0)}
    for report, groups in ((reports.report_corridor_units_by_band, corridor), (reports.report_corridor_spaces_by_band, corridor),
                           (reports.report_city_units_by_band, corridor | {(large, 2020): (2, 24, 52.0)})):
        assert {r[:2]: r[2:] for r in result(spark, tables, report)} == {k: close(*v, v[2] / v[1]) for k, v in groups.items()}, report.__name__
