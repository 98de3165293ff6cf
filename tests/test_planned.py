"""Planned corridors: conversion to metres, unsupported systems, and developments inside. Areas are made up."""

import math
import os

import pytest

from launchlens.functions.crs import CrsMismatch, crs_of
from launchlens.operators import spatial
from launchlens.plans import planned, reports
from launchlens.plans.developments import development_measures
from launchlens.sources.schemas import PLANNED_CORRIDORS


def ring(*points):
    return [{"x": float(x), "y": float(y)} for x, y in points]


def test_systems_are_told_apart(spark, tmp_path):
    square = [[ring((0, 0), (2, 0), (2, 3), (0, 0))], [ring((5, 5), (6, 5), (6, 9), (5, 5))]]
    degrees = [[ring((-46.6, -23.5), (-46.5, -23.5), (-46.5, -23.4), (-46.6, -23.5))]]
    systems = [None, " epsg:31983\n", "EPSG:32723", " Epsg:4674 ", "EPSG:29193", ""]
    rows = [(k, None, "p", s, degrees if s and "4674" in s else square) for k, s in enumerate(systems)]
    spark.createDataFrame(rows, PLANNED_CORRIDORS).write.parquet(f"{tmp_path}/planned_corridors.parquet")
    got = {r.feature_id: tuple(r)[1:] for r in planned.import_planned_corridors(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert got[0] == ("EPSG:32723", 0, 0, 6, 9) and got[1] == ("EPSG:31983", 0, 0, 6, 9) and got[2] == got[0]
    assert got[3][0] == "EPSG:4674" and 330000 < got[3][1] < got[3][3] < 360000
    assert got[4] == got[5] == (None,) * 5
    written = spark.read.parquet(f"{tmp_path}/out/planned_corridors")
    assert crs_of(written, "geometry") == "EPSG:31983" and written.count() == 4
    kept_back = spark.read.parquet(f"{tmp_path}/out/planned_corridors_quarantine")
    assert {r.feature_id: (r.crs, r.geometry) for r in kept_back.collect()} == {r[0]: (r[3], r[4]) for r in spark.createDataFrame(rows[4:], PLANNED_CORRIDORS).collect()}
    with pytest.raises(CrsMismatch):
        spatial.check_crs(written, spatial.polygon_table(planned.planned_corridors(spark, str(tmp_path))), crs_of(written, "geometry"))


def inside(x, y, polygon):
    """Even number of ring edges to the right of the point or not, part by part."""
    for part in polygon:
        odd = False
        for points in part:
            for a, b in zip(points, points[1:] + points[:1]):
                if (a.y > y) != (b.y > y) and x < a.x + (y - a.y) / (b.y - a.y) * (b.x - a.x):
                    odd = not odd
        if odd:
            return True
    return False


def test_limits_count_developments_inside(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    places = {r.id_empreendimento: (r.x, r.y) for r in development_measures(spark, base).select("id_empreendimento", "x", "y").collect()}
    developments = [(places[r.id_empreendimento], (r.cenario_1, r.cenario_2, r.cenario_3)) for r in reports.scenario_limits(spark, base).collect()
                    if (r.ano or 0) >= 2019 and r.zoneamento_grupo != "EETU"]
    expected = {}
    for area in planned.converted_corridors(spark, base).filter("crs_used is not null").collect():
        limits = [v for (x, y), v in developments if inside(x, y, area.geometry)]
        known = [v for v in limits if None not in v]
        expected[area.feature_id] = (area.nome, len(limits), len(limits) - len(known), *(float(sum(v[k] for v in known)) for k in range(3)))
    assert sum(v[1] for v in expected.values()) > 20
    assert {r.feature_id: tuple(r)[1:] for r in planned.planned_corridor_limits(spark, base).collect()} == expected
