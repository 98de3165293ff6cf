"""Comparable prices against a search through all pairs. Developments are made up."""

import math
import random
import statistics

import pytest

from launchlens.operators import neighbours
from launchlens.plans.comparables import against_neighbours

SCHEMA = "id long, ano int, x double, y double, price double"


def all_pairs(rows, k):
    def usable(p):
        return p is not None and 0 < p < math.inf

    out = {}
    for i, year, x, y, price in rows:
        near = sorted((math.sqrt((x - r[2]) ** 2 + (y - r[3]) ** 2), r[0], r[4]) for r in rows if r[1] == year and r[0] != i and usable(r[4]))[:k]
        median = statistics.median(p for _, _, p in near) if near else None
        out[i] = (year, len(near), near[-1][0] if near else None, median, price / median if near and usable(price) else None)
    return out


def test_equals_all_pairs(spark):
    rng = random.Random(3)
    # A dense quarter, a grid with many equal distances, scattered places, a far one, and a year with few developments.
    places = [(rng.gauss(0, 30), rng.gauss(0, 30)) for _ in range(150)] + [(500.0 + 10 * a, 10.0 * b) for a in range(10) for b in range(10)]
    places += [(rng.uniform(-9e3, 9e3), rng.uniform(-9e3, 9e3)) for _ in range(80)] + [(4e6, -4e6)]
    odd = [None, 0.0, -1.0, math.nan, math.inf]
    rows = [(i, 2010 if i % 60 else 2011, x, y, odd[i % 5] if i % 17 == 0 else rng.uniform(1, 9)) for i, (x, y) in enumerate(places)]
    rows.append((9999, 2015, 1.0, 1.0, 5.0))
    got = {r[0]: tuple(r)[1:] for r in against_neighbours(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = all_pairs(rows, 10)
    assert got.keys() == expected.keys()
    for i, want in expected.items():
        assert got[i] == tuple(v if v is None else pytest.approx(v, rel=1e-12) for v in want), i


def test_pairs_never_become_rows(spark, monkeypatch):
    plans, keep = [], neighbours.checkpoint
    monkeypatch.setattr(neighbours, "checkpoint", lambda df: plans.append(df._jdf.queryExecution().toString()) or keep(df))
    rows = [(i, 2010, float(i % 20), float(i // 20), 2.0) for i in range(400)]
    assert against_neighbours(spark.createDataFrame(rows, SCHEMA)).filter("n_comparables = 10").count() == 400
    assert plans and not any("Window" in plan for plan in plans)


def test_odd_points_and_empty_tables(spark):
    assert against_neighbours(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, 2010, math.nan, 0.0, 2.0), (2, 2010, 0.0, 0.0, 2.0), (3, 2010, 3.0, 4.0, 4.0)]
    got = sorted(tuple(r) for r in against_neighbours(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(1, 2010, 0, None, None, None), (2, 2010, 1, 5.0, 4.0, 0.5), (3, 2010, 1, 5.0, 2.0, 2.0)]
