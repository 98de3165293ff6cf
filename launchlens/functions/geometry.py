"""Planar geometry as Spark column expressions.

Polygons arrive as ``array<array<array<struct<x, y>>>>`` (parts, rings, points). For the spatial joins
each polygon is turned once into edges ``struct<x1, y1, x2, y2>`` with the two end points in a canonical
order, so two polygons sharing an edge measure exactly the same distance to it. The per-edge tests below
are plain column expressions, so once edges are exploded into rows they run in generated code.

Point-in-polygon counts crossings of a ray towards +x with the half-open rule; rings of one part are
counted together, so a point in a hole is outside. A point exactly on an edge or vertex is detected
separately with an exact cross-product test, which decides "boundary included" and "interior only".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def point_xy(point: Column) -> tuple[Column, Column]:
    return point.getField("x"), point.getField("y")


def _edge(a: Column, b: Column) -> Column:
    swap = (a["x"] > b["x"]) | ((a["x"] == b["x"]) & (a["y"] > b["y"]))
    first = F.when(swap, b).otherwise(a)
    second = F.when(swap, a).otherwise(b)
    return F.struct(first["x"].alias("x1"), first["y"].alias("y1"), second["x"].alias("x2"), second["y"].alias("y2"))


def _ring_edges(ring: Column) -> Column:
    n = F.size(ring)
    # Edge i joins point i to point i+1, wrapping round; a closed ring adds one zero-length edge,
    # which neither crosses a ray nor changes a distance.
    edges = F.transform(F.sequence(F.lit(0), n - 1), lambda i: _edge(ring[i], ring[(i + 1) % n]))
    return F.when(n >= 1, edges).otherwise(F.array().cast(
        "array<struct<x1:double,y1:double,x2:double,y2:double>>"))


def polygon_edges(geometry: Column) -> Column:
    """Array of parts, each an array of canonical edges of all its rings."""
    return F.transform(geometry, lambda part: F.flatten(F.transform(part, _ring_edges)))


def _cross(e: Column, px: Column, py: Column) -> Column:
    return (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])


def crosses_ray(e: Column, px: Column, py: Column) -> Column:
    c = _cross(e, px, py)
    up = (e["y1"] <= py) & (py < e["y2"])
    down = (e["y2"] <= py) & (py < e["y1"])
    return (up & (c > 0)) | (down & (c < 0))


def on_edge(e: Column, px: Column, py: Column) -> Column:
    return ((_cross(e, px, py) == 0)
            & (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
            & (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"])))


def edge_distance(e: Column, px: Column, py: Column) -> Column:
    dx = e["x2"] - e["x1"]
    dy = e["y2"] - e["y1"]
    l2 = dx * dx + dy * dy
    r = F.try_divide((px - e["x1"]) * dx + (py - e["y1"]) * dy, l2)
    to_first = F.sqrt((px - e["x1"]) * (px - e["x1"]) + (py - e["y1"]) * (py - e["y1"]))
    to_second = F.sqrt((px - e["x2"]) * (px - e["x2"]) + (py - e["y2"]) * (py - e["y2"]))
    s = F.try_divide((e["y1"] - py) * dx - (e["x1"] - px) * dy, l2)
    return (F.when(l2 == 0, to_first).when(r <= 0, to_first).when(r >= 1, to_second)
            .otherwise(F.abs(s) * F.sqrt(l2)))


def bbox(geometry: Column) -> Column:
    """struct<minx, miny, maxx, maxy> over every point of every ring."""
    pts = F.flatten(F.flatten(geometry))
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return F.struct(F.array_min(xs).alias("minx"), F.array_min(ys).alias("miny"),
                    F.array_max(xs).alias("maxx"), F.array_max(ys).alias("maxy"))


# Cell numbers stay within this, so that the numbers of neighbouring cells fit in a long as well. Farther
# points share the outermost cells, which costs comparisons but changes no result.
OUTERMOST_CELL = 4e18


def finite_point(px: Column, py: Column) -> Column:
    """True for a point whose coordinates are real numbers, neither NaN nor infinite."""
    return (F.abs(px) < F.lit(float("inf"))) & (F.abs(py) < F.lit(float("inf")))


def cell_index(v: Column, cell_size: float) -> Column:
    cell = v / F.lit(float(cell_size))
    return F.floor(F.greatest(F.least(cell, F.lit(OUTERMOST_CELL)), F.lit(-OUTERMOST_CELL))).cast("long")


def bbox_cells(box: Column, cell_size: float) -> Column:
    """Every grid cell (cx, cy) a bounding box touches."""
    xs = F.sequence(cell_index(box["minx"], cell_size), cell_index(box["maxx"], cell_size))
    ys = F.sequence(cell_index(box["miny"], cell_size), cell_index(box["maxy"], cell_size))
    return F.flatten(F.transform(xs, lambda cx: F.transform(ys, lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")))))


def segment_cells(e: Column, cell_size: float) -> Column:
    """The grid cells a segment passes through (its supercover), plus neighbours where it runs within
    a hair of a cell border, so two touching segments always share a cell.

    Per column of cells the segment's y-range inside that column gives the rows, so the cell count
    grows with the segment's length, not with the area of its bounding box.
    """
    s = float(cell_size)
    eps = F.lit(s * 1e-9)
    minx, maxx = F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"])
    dx = e["x2"] - e["x1"]
    dy = e["y2"] - e["y1"]

    def y_at(x: Column) -> Column:
        return F.when(dx == 0, e["y1"]).otherwise(e["y1"] + (x - e["x1"]) * dy / F.when(dx == 0, 1.0).otherwise(dx))

    def column_cells(cx: Column) -> Column:
        lo = F.greatest(minx, cx * F.lit(s))
        hi = F.least(maxx, (cx + 1) * F.lit(s))
        ya, yb = y_at(lo), y_at(hi)
        ylo = F.when(dx == 0, F.least(e["y1"], e["y2"])).otherwise(F.least(ya, yb)) - eps
        yhi = F.when(dx == 0, F.greatest(e["y1"], e["y2"])).otherwise(F.greatest(ya, yb)) + eps
        return F.transform(F.sequence(cell_index(ylo, s), cell_index(yhi, s)),
                           lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")))

    xs = F.sequence(cell_index(minx - eps, s), cell_index(maxx + eps, s))
    return F.flatten(F.transform(xs, column_cells))


def neighbour_cells(px: Column, py: Column, cell_size: float) -> Column:
    """The 3x3 block of cells around the point's cell."""
    cx = cell_index(px, cell_size)
    cy = cell_index(py, cell_size)
    offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
    return F.flatten(F.transform(offsets, lambda dx: F.transform(
        offsets, lambda dy: F.struct((cx + dx).alias("cx"), (cy + dy).alias("cy")))))


def _orient(p1x: Column, p1y: Column, p2x: Column, p2y: Column, qx: Column, qy: Column) -> Column:
    return F.signum((p2x - p1x) * (qy - p1y) - (p2y - p1y) * (qx - p1x))


def _proper(a: Column, b: Column) -> Column:
    """Each segment has its ends on either side of the other."""
    return ((_orient(a["x1"], a["y1"], a["x2"], a["y2"], b["x1"], b["y1"])
             * _orient(a["x1"], a["y1"], a["x2"], a["y2"], b["x2"], b["y2"]) < 0)
            & (_orient(b["x1"], b["y1"], b["x2"], b["y2"], a["x1"], a["y1"])
               * _orient(b["x1"], b["y1"], b["x2"], b["y2"], a["x2"], a["y2"]) < 0))


def _holds(e: Column, qx: Column, qy: Column) -> Column:
    """The point lies on the segment, ends included."""
    return ((_orient(e["x1"], e["y1"], e["x2"], e["y2"], qx, qy) == 0)
            & (qx >= F.least(e["x1"], e["x2"])) & (qx <= F.greatest(e["x1"], e["x2"]))
            & (qy >= F.least(e["y1"], e["y2"])) & (qy <= F.greatest(e["y1"], e["y2"])))


def segments_intersect(a: Column, b: Column) -> Column:
    """Closed segments a and b (edge structs) share at least one point."""
    return (_proper(a, b) | _holds(a, b["x1"], b["y1"]) | _holds(a, b["x2"], b["y2"])
            | _holds(b, a["x1"], a["y1"]) | _holds(b, a["x2"], a["y2"]))


def rings_cross(a: Column, b: Column) -> Column:
    """The rings of edges a and b pass through each other here; touching is no crossing.

    The edges cross properly, or the ring of one has a corner on the other edge and leaves it on the side
    it did not come from. Edges carry the corner before them as ``x0``, ``y0``.
    """
    def through(e: Column, f: Column) -> Column:
        at_end = (((f["x1"] == e["x1"]) & (f["y1"] == e["y1"])) | ((f["x1"] == e["x2"]) & (f["y1"] == e["y2"])))
        sides = (_orient(e["x1"], e["y1"], e["x2"], e["y2"], f["x0"], f["y0"])
                 * _orient(e["x1"], e["y1"], e["x2"], e["y2"], f["x2"], f["y2"]))
        return _holds(e, f["x1"], f["y1"]) & ~at_end & (sides < 0)

    return _proper(a, b) | through(a, b) | through(b, a)
