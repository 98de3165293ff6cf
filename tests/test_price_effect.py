"""The price fit against a dense least-squares solve with one column per constant. All values are made up."""

import numpy as np
import pytest

from launchlens.plans.price_effect import two_slopes, within_group_moments

SCHEMA = "year int, zone string, a double, s double, y double"


def fit(spark, rows):
    moments = within_group_moments(spark.createDataFrame(rows, SCHEMA).repartition(3), ["year", "zone"], ["a", "s", "y"])
    return {r.term: (r.coefficient, r.std_error, r.n) for r in two_slopes(moments, "y", "a", "s", ("area", "spaces")).collect()}


def test_equals_dense_solve(spark):
    rng = np.random.default_rng(8)
    groups = [(2010 + k % 4, [None, "EETU", "Outros"][k % 3]) for k in range(12)]
    rows = []
    for k in range(200):
        year, zone = groups[rng.integers(12)]
        a, s = rng.normal(4, .3) + year / 1000, float(rng.integers(0, 4))
        rows.append((year, zone, a, s, 8 + .4 * a - .2 * s + year % 7 + rng.normal(0, .1)))
    rows.append((1999, "alone", 1.0, 2.0, 3.0))
    names = sorted({r[:2] for r in rows}, key=str)
    x = np.array([[r[2], r[3], *(float(r[:2] == g) for g in names)] for r in rows])
    y = np.array([r[4] for r in rows])
    slopes, residual, _, _ = np.linalg.lstsq(x, y)
    variance = residual[0] / (len(rows) - 2 - len(names))
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * variance)
    got = fit(spark, rows)
    assert got["area"] == (pytest.approx(slopes[0], rel=1e-8), pytest.approx(errors[0], rel=1e-8), 201)
    assert got["spaces"] == (pytest.approx(slopes[1], rel=1e-8), pytest.approx(errors[1], rel=1e-8), 201)


@pytest.mark.parametrize("rows", [
    [],
    [(2010, "a", 1.0, 1.0, 5.0)],
    [(2010, "a", float(k), 2.0 * k, float(k % 3)) for k in range(9)],  # one variable is twice the other
    [(2010, "a", 0.1 + 0.2 if k % 2 else 0.3, float(k), float(k % 3)) for k in range(9)],  # equal but for rounding
    [(2010 + k, "a", float(k), float(k * k), 1.0) for k in range(9)],  # every development has its own constant
])
def test_undetermined_slopes_are_unknown(spark, rows):
    assert fit(spark, rows) == {"area": (None, None, len(rows)), "spaces": (None, None, len(rows))}


def test_no_degrees_of_freedom_left(spark):
    got = fit(spark, [(2010, "a", 0.0, 0.0, 1.0), (2010, "a", 1.0, 0.0, 3.0), (2010, "a", 0.0, 1.0, 0.0)])
    assert got == {"area": (pytest.approx(2), None, 3), "spaces": (pytest.approx(-1), None, 3)}
