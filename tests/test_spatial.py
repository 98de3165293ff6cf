"""Grid point-in-polygon and nearest-polygon joins against brute force, plus geometry edge cases."""

import math
import random

import pytest
from pyspark.sql import functions as F

from launchlens.operators import spatial
from launchlens.operators.components import near_point_groups
from launchlens.plans.zoning import zoning_validity

SQUARE_WITH_HOLE = [[[(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0), (0.0, 0.0)],
                     [(4.0, 4.0), (6.0, 4.0), (6.0, 6.0), (4.0, 6.0), (4.0, 4.0)]]]
CONCAVE = [[[(20.0, 0.0), (30.0, 0.0), (30.0, 10.0), (25.0, 3.0), (20.0, 10.0), (20.0, 0.0)]]]
TWO_PARTS = [[[(40.0, 0.0), (42.0, 0.0), (42.0, 2.0), (40.0, 2.0), (40.0, 0.0)]],
             [[(44.0, 0.0), (46.0, 0.0), (46.0, 2.0), (44.0, 2.0), (44.0, 0.0)]]]


def layer(spark, polygons):
    rows = [(fid, [[[{"x": x, "y": y} for x, y in ring] for ring in part] for part in poly])
            for fid, poly in polygons]
    return spark.createDataFrame(rows, "feature_id long, geometry array<array<array<struct<x:double,y:double>>>>")


def points(spark, pts):
    return spark.createDataFrame(pts, "x double, y double")


def _inside_ring(px, py, ring):
    n = len(ring)
    c = False
    for i in range(n):
        (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
        if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
            c = not c
    return c


def _on_ring(px, py, ring):
    n = len(ring)
    for i in range(n):
        (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
        cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
        if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
            return True
    return False


def _seg_dist(px, py, x1, y1, x2, y2):
    dx, dy = x2 - x1, y2 - y1
    l2 = dx * dx + dy * dy
    if l2 == 0:
        return math.hypot(px - x1, py - y1)
    t = max(0.0, min(1.0, ((px - x1) * dx + (py - y1) * dy) / l2))
    return math.hypot(x1 + t * dx - px, y1 + t * dy - py)


def brute(px, py, poly):
    """(inside, on_boundary, distance) by looking at every edge."""
    rings = [ring for part in poly for ring in part]
    inside = any(sum(_inside_ring(px, py, r) for r in part) % 2 == 1 for part in poly)
    on = any(_on_ring(px, py, r) for r in rings)
    dist = 0.0 if inside or on else min(
        _seg_dist(px, py, *r[i], *r[(i + 1) % len(r)]) for r in rings for i in range(len(r)))
    return inside, on, dist


def test_hole_concavity_parts_and_boundaries(spark):
    polys = [(1, SQUARE_WITH_HOLE), (2, CONCAVE), (3, TWO_PARTS)]
    index = spatial.polygon_table(layer(spark, polys))
    pts = points(spark, [(5.0, 5.0), (2.0, 2.0), (10.0, 5.0), (0.0, 0.0), (4.0, 5.0), (25.0, 5.0),
                         (22.0, 2.0), (45.0, 1.0), (43.0, 1.0)])
    inter = {(r.x, r.y, r.feature_id) for r in spatial.matches(pts, index, "intersects", 3.0).collect()}
    strict = {(r.x, r.y, r.feature_id) for r in spatial.matches(pts, index, "interior", 3.0).collect()}
    assert (5.0, 5.0, 1) not in inter          # in the hole
    assert (2.0, 2.0, 1) in strict
    assert (10.0, 5.0, 1) in inter and (10.0, 5.0, 1) not in strict   # on an edge
    assert (0.0, 0.0, 1) in inter and (0.0, 0.0, 1) not in strict     # on a vertex
    assert (4.0, 5.0, 1) in inter and (4.0, 5.0, 1) not in strict     # on the hole's edge
    assert (25.0, 5.0, 2) not in inter         # in the notch of the concave polygon
    assert (22.0, 2.0, 2) in strict
    assert (45.0, 1.0, 3) in strict            # second part
    assert (43.0, 1.0, 3) not in inter         # between the parts


def test_candidate_pairs_stay_one_row(spark):
    """Neither a row per edge nor an aggregation, whose memory would grow with the points."""
    index = spatial.polygon_table(layer(spark, [(1, SQUARE_WITH_HOLE), (2, CONCAVE)]))
    found = spatial.relations(points(spark, [(2.0, 2.0), (25.0, 5.0), (10.0, 5.0)]), index, 3.0)
    assert {(r.x, r.inside or r.on_boundary) for r in found.collect()} == {(2.0, True), (10.0, True)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Generate" not in plan


def test_nearest_ties_go_to_lowest_id(spark):
    left = [[[(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0), (0.0, 0.0)]]]
    right = [[[(3.0, 0.0), (4.0, 0.0), (4.0, 1.0), (3.0, 1.0), (3.0, 0.0)]]]
    index = spatial.polygon_table(layer(spark, [(7, right), (5, left)]))
    got = spatial.nearest(points(spark, [(2.0, 0.5), (100.0, 0.5)]), index, 0.5).collect()
    by_point = {(r.x, r.y): (r.feature_id, r.distance) for r in got}
    assert by_point[(2.0, 0.5)] == (5, 1.0)
    assert by_point[(100.0, 0.5)] == (7, 96.0)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_grid_joins_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    polys = []
    for fid in range(1, 25):
        cx, cy, r = rng.uniform(0, 100), rng.uniform(0, 100), rng.uniform(2, 12)
        k = rng.randint(3, 9)
        angles = sorted(rng.uniform(0, 2 * math.pi) for _ in range(k))
        ring = [(round(cx + r * math.cos(a), 3), round(cy + r * math.sin(a), 3)) for a in angles]
        polys.append((fid, [[ring + [ring[0]]]]))
    vertices = [pt for _, poly in polys for pt in poly[0][0]]
    pts = [(round(rng.uniform(-30, 130), 3), round(rng.uniform(-30, 130), 3)) for _ in range(300)]
    pts += rng.sample(vertices, 20)
    pts = sorted(set(pts))
    index = spatial.polygon_table(layer(spark, polys))
    df = points(spark, pts)
    for cell in (4.0, 25.0):
        inter = {(r.x, r.y, r.feature_id) for r in spatial.matches(df, index, "intersects", cell).collect()}
        strict = {(r.x, r.y, r.feature_id) for r in spatial.matches(df, index, "interior", cell).collect()}
        near = {(r.x, r.y): (r.feature_id, r.distance) for r in spatial.nearest(df, index, cell).collect()}
        for px, py in pts:
            results = [(fid, *brute(px, py, poly)) for fid, poly in polys]
            for fid, inside, on, _ in results:
                assert ((px, py, fid) in inter) == (inside or on)
                assert ((px, py, fid) in strict) == (inside and not on)
            best = min(results, key=lambda r: (r[3], r[0]))
            fid, dist = near[(px, py)]
            assert dist == pytest.approx(best[3], abs=1e-9)
            assert fid == best[0] or abs(dict((r[0], r[3]) for r in results)[fid] - best[3]) < 1e-9


def test_ring_checks(spark):
    bowtie = [[[(0.0, 0.0), (2.0, 2.0), (2.0, 0.0), (0.0, 2.0), (0.0, 0.0)]]]
    open_ring = [[[(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0)]]]
    short = [[[(0.0, 0.0), (1.0, 0.0), (0.0, 0.0)]]]
    hole_crossing = [[[(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)],
                      [(3.0, 1.0), (5.0, 1.0), (5.0, 2.0), (3.0, 2.0), (3.0, 1.0)]]]
    good = SQUARE_WITH_HOLE
    df = layer(spark, [(1, bowtie), (2, open_ring), (3, short), (4, hole_crossing), (5, good)]).withColumn(
        "Zone", F.when(F.col("feature_id") == 5, F.lit(None)).otherwise(F.lit("Z01")))
    got = {r.feature_id: (r.valid, r.reason, r.null_zone) for r in zoning_validity(df).collect()}
    assert got == {1: (False, "self_crossing", False), 2: (False, "not_closed", False),
                   3: (False, "too_few_points", False), 4: (False, "self_crossing", False),
                   5: (True, None, True)}


def test_rings_of_different_parts(spark):
    def square(x, y, side):
        return [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]
    crossing = [[square(0.0, 0.0, 4.0)], [square(3.0, 3.0, 4.0)]]
    touching_hole = [[square(0.0, 0.0, 4.0), [(0.0, 2.0), (2.0, 1.0), (2.0, 3.0), (0.0, 2.0)]]]
    # The second part enters and leaves the first one at its own corners.
    through_corners = [[square(0.0, 0.0, 4.0)], [[(4.0, 1.0), (6.0, 0.0), (6.0, 4.0), (4.0, 3.0), (2.0, 2.0), (4.0, 1.0)]]]
    neighbours = [[square(0.0, 0.0, 4.0)], [square(4.0, 4.0, 2.0)]]
    df = layer(spark, [(1, crossing), (2, touching_hole), (3, through_corners), (4, neighbours)])
    assert {r.feature_id: r.self_crossing for r in spatial.ring_checks(df).collect()} == {1: True, 2: False, 3: True, 4: False}


def test_nearest_has_no_distance_limit(spark):
    index = spatial.polygon_table(layer(spark, [(5, SQUARE_WITH_HOLE), (6, CONCAVE)]))
    far = [(1e6 + 30.0, 0.0), (-1e15, 5.0), (5.0, -1e13)]
    got = {(r.x, r.y): (r.feature_id, r.distance) for r in spatial.nearest(points(spark, far), index, 0.5).collect()}
    assert got == {far[0]: (6, 1e6), far[1]: (5, 1e15), far[2]: (5, 1e13)}


def _orient(ax, ay, bx, by, cx, cy):
    v = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
    return (v > 0) - (v < 0)


def _touch(a, b):
    (ax1, ay1), (ax2, ay2) = a
    (bx1, by1), (bx2, by2) = b

    def within(p, q, r):
        return min(p[0], q[0]) <= r[0] <= max(p[0], q[0]) and min(p[1], q[1]) <= r[1] <= max(p[1], q[1])
    o1, o2 = _orient(ax1, ay1, ax2, ay2, bx1, by1), _orient(ax1, ay1, ax2, ay2, bx2, by2)
    o3, o4 = _orient(bx1, by1, bx2, by2, ax1, ay1), _orient(bx1, by1, bx2, by2, ax2, ay2)
    if o1 * o2 < 0 and o3 * o4 < 0:
        return True
    return ((o1 == 0 and within(a[0], a[1], b[0])) or (o2 == 0 and within(a[0], a[1], b[1]))
            or (o3 == 0 and within(b[0], b[1], a[0])) or (o4 == 0 and within(b[0], b[1], a[1])))


@pytest.mark.parametrize("cell", [0.5, 3.0, 50.0])
def test_self_crossing_equals_brute_force(spark, cell):
    rng = random.Random(int(cell * 10))
    polys, expected_cross = [], {}
    for fid in range(1, 40):
        k = rng.randint(3, 7)
        ring = [(float(rng.randint(0, 20)), float(rng.randint(0, 20))) for _ in range(k)]
        ring = [p for i, p in enumerate(ring) if i == 0 or p != ring[i - 1]]
        if len(ring) < 3 or ring[-1] == ring[0]:
            continue
        closed = ring + [ring[0]]
        edges = list(zip(closed[:-1], closed[1:]))
        m = len(edges)
        crossing = any(_touch(edges[i], edges[j]) for i in range(m) for j in range(i + 2, m)
                       if not (i == 0 and j == m - 1))
        polys.append((fid, [[closed]]))
        expected_cross[fid] = crossing
    checks = spatial.ring_checks(layer(spark, polys), cell_size=cell).collect()
    got = {r.feature_id: r.self_crossing for r in checks}
    assert got == expected_cross


def test_points_without_usable_position_are_kept_with_nulls(spark):
    square = [[[(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0), (0.0, 0.0)]]]
    index = spatial.polygon_table(layer(spark, [(5, square)]))
    # Made-up broken coordinates.
    odd = [(float("inf"), 0.5), (float("nan"), 1.0), (2.0, float("-inf"))]
    df = points(spark, [(2.0, 0.5), *odd])
    near = {(r.x, r.y): (r.feature_id, r.distance) for r in spatial.nearest(df, index, 0.5).collect()}
    assert len(near) == 4 and near[(2.0, 0.5)] == (5, 1.0)
    assert [near[p] for p in [(float("inf"), 0.5), (2.0, float("-inf"))]] == [(None, None), (None, None)]
    assert spatial.matches(df, index, "intersects", 0.5).count() == 0
    groups = near_point_groups(df, 0.01).collect()
    assert len(groups) == 4 and all(r.group_size == 1 for r in groups)
