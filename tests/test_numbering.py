"""Global numbering, exact quantiles, box-plot statistics and near-point groups."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from launchlens.operators.components import near_point_groups
from launchlens.operators.numbering import exact_quantiles, global_row_number
from launchlens.plans.reports import boxplot_stats


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_row_numbers_follow_sort_order(spark, partitions):
    rng = random.Random(partitions)
    rows = [(float(rng.randint(0, 40)), float(rng.randint(0, 5))) for _ in range(500)]
    df = spark.createDataFrame(rows, "x double, y double")
    got = {(r.x, r.y): r.id for r in global_row_number(df.distinct(), ["x", "y"], "id", partitions).collect()}
    expected = {k: i + 1 for i, k in enumerate(sorted(set(rows)))}
    assert got == expected


def test_row_numbers_are_a_permutation(spark):
    df = spark.range(1000).select((F.col("id") % 37).alias("k"))
    got = sorted(r.n for r in global_row_number(df, ["k"], "n", 5).collect())
    assert got == list(range(1, 1001))


def test_exact_quantiles_match_linear_interpolation(spark):
    rng = np.random.default_rng(7)
    rows = [(int(g), float(v)) for g, v in zip(rng.integers(0, 4, 400), rng.normal(50, 20, 400))]
    rows += [(9, 1.0)]  # a group of one value
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}).collect()}
    for g in {g for g, _ in rows}:
        vals = np.array([v for gg, v in rows if gg == g])
        assert got[g].n == len(vals)
        for name, p in (("q1", 0.25), ("med", 0.5), ("q3", 0.75)):
            assert got[g][name] == pytest.approx(np.quantile(vals, p), rel=1e-12)


def test_quantiles_where_one_value_fills_most_of_a_group(spark):
    values = [7.0] * 900 + [float(v) for v in range(100)]
    df = spark.createDataFrame([(None, v) for v in values] + [(1, None), (1, float("nan")), (1, 3.0)], "g int, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", {"low": 0.004, "med": 0.5, "high": 0.95}).collect()}
    assert (got[1].n, got[1].med) == (1, 3.0)
    assert got[None].n == 1000
    for name, p in (("low", 0.004), ("med", 0.5), ("high", 0.95)):
        assert got[None][name] == pytest.approx(np.quantile(values, p), rel=1e-12)


def test_numbering_shuffles_once(spark, capsys):
    global_row_number(spark.range(100), ["id"]).explain()
    assert "Window [row_number" not in capsys.readouterr().out


def test_boxplot_worked_example(spark):
    df = spark.createDataFrame([(2020, float(v)) for v in (30, 40, 50, 60, 70, 190)], "ano int, v double")
    r = boxplot_stats(df, "ano", "v").first()
    assert (r.n, r.q1, r.median, r.q3) == (6, 42.5, 55.0, 67.5)
    assert (r.whisker_low, r.whisker_high, r.n_outliers) == (30.0, 70.0, 1)


def test_near_point_groups_chain_transitively(spark):
    pts = [(0.0, 0.0), (0.006, 0.0), (0.012, 0.0), (0.018, 0.0), (5.0, 5.0), (5.0, 5.02), (9.0, 9.0), (9.0, 9.01)]
    got = {(r.x, r.y): (r.group_x, r.group_y, r.group_size)
           for r in near_point_groups(spark.createDataFrame(pts, "x double, y double"), 0.01).collect()}
    for p in pts[:4]:
        assert got[p] == (0.0, 0.0, 4)
    assert got[(5.0, 5.0)] == (5.0, 5.0, 1) and got[(5.0, 5.02)] == (5.0, 5.02, 1)
    assert got[(9.0, 9.01)] == (9.0, 9.0, 2)


def _brute_groups(pts, tol):
    """Union-find over every pair: the exact groups, for comparison."""
    parent = list(range(len(pts)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(len(pts)):
        for j in range(i + 1, len(pts)):
            if ((pts[i][0] - pts[j][0]) ** 2 + (pts[i][1] - pts[j][1]) ** 2) ** 0.5 <= tol:
                parent[find(i)] = find(j)
    members = {}
    for i, p in enumerate(pts):
        members.setdefault(find(i), []).append(p)
    return {p: (min(m), len(m)) for m in members.values() for p in m}


def test_near_point_groups_match_brute_force(spark):
    rng = random.Random(11)
    # A long zig-zag chain, so plain label propagation would need hundreds of rounds.
    pts = [(i * 0.007, (i % 2) * 0.003) for i in range(400)]
    # Random clusters and loose points, with repeated points.
    for _ in range(300):
        cx, cy = rng.uniform(100, 101), rng.uniform(100, 101)
        pts += [(cx + rng.uniform(0, 0.02), cy + rng.uniform(0, 0.02)) for _ in range(rng.randint(1, 4))]
    pts += pts[:5]
    got = {(r.x, r.y): ((r.group_x, r.group_y), r.group_size)
           for r in near_point_groups(spark.createDataFrame(pts, "x double, y double"), 0.01).collect()}
    distinct = sorted(set(pts))
    assert got == _brute_groups(distinct, 0.01)
