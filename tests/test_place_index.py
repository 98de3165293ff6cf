"""The same-place index against a dense least-squares solve with a column for every location and year. Prices are made up."""

import math

import numpy as np
import pytest

from launchlens.plans.place_index import repeated_places, solve_index, year_equations


def index(spark, rows):
    prices = spark.createDataFrame(rows, "x double, y double, ano int, log_price double").repartition(3)
    return solve_index(year_equations(repeated_places(prices)).collect())


def made_up_prices():
    rng = np.random.default_rng(5)
    return [(float(k), 1.0, int(year), float(8 + k / 10 + year % 5 / 7 + rng.normal(0, .2)))
            for k in range(30) for year in rng.integers(2009, 2016, rng.integers(1, 7))]


def test_equals_dense_solve(spark):
    rows = made_up_prices()
    counted = [r for r in rows if len({s[2] for s in rows if s[0] == r[0]}) > 1]
    places, years = sorted({r[0] for r in counted}), sorted({r[2] for r in counted})
    x = np.array([[*(float(r[0] == p) for p in places), *(float(r[2] == y) for y in years[1:])] for r in counted])
    constants = np.append(0, np.linalg.lstsq(x, np.array([r[3] for r in counted]))[0][len(places):])
    assert index(spark, rows) == [
        (year, pytest.approx(100 * np.exp(c), rel=1e-9), sum(r[2] == year for r in counted), len({r[0] for r in counted if r[2] == year}))
        for year, c in zip(years, constants)]


def test_a_dearer_place_changes_nothing(spark):
    rows = made_up_prices()
    dearer = [(x, y, year, p + 3 * (x == 4)) for x, y, year, p in rows]
    assert [r[1] for r in index(spark, dearer)] == pytest.approx([r[1] for r in index(spark, rows)], rel=1e-9)


def test_years_without_a_link(spark):
    rows = [(0.0, 0.0, 2010, 1.0), (0.0, 0.0, 2011, 1.0 + math.log(2)), (1.0, 0.0, 2012, 1.0), (1.0, 0.0, 2013, 2.0), (2.0, 0.0, 2014, 2.0)]
    assert index(spark, rows) == [(2010, 100.0, 1, 1), (2011, pytest.approx(200), 1, 1), (2012, None, 1, 1), (2013, None, 1, 1)]
    assert index(spark, []) == []
