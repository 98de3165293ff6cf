"""Distributed point-to-polygon joins on a uniform grid.

Each polygon is listed once per grid cell its bounding box touches; each point maps to exactly one
cell (or, when searching for the nearest polygon, to the 3x3 block around it). An equi-join on the
cell replaces a spatial index and yields candidate (point, polygon) pairs. The exact test then looks up
the few edges that lie in the same row of cells as the point, as one array per polygon, and folds them at
once: crossing parity per part for containment and an exact on-edge test for the boundary. The nearest
polygon comes in the same way from the edges around the point's cell. A pair thus stays one row, and
nothing has to be held or sorted for the edges, however many points there are.

Layers are small and fixed, so their cell and edge tables are broadcast after a size check; the point
side is never broadcast and may grow without bound. The points passed in should already be distinct
locations: many launches share one location, and testing it once keeps a crowded location from
becoming a hot key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_BROADCAST_ROWS, broadcast_if_small, checkpoint
from ..functions import geometry as G
from ..functions.crs import CrsMismatch, crs_of

DEFAULT_CELL = 500.0


def _edge():
    return F.struct("x1", "y1", "x2", "y2")


@dataclass(frozen=True)
class PolygonIndex:
    """A polygon layer prepared for joins: bounding boxes and canonical edges, both materialised, and
    the coordinate system the layer declares (None when it declares none)."""

    boxes: DataFrame
    edges: DataFrame
    crs: str | None = None

    def is_empty(self) -> bool:
        return self.boxes.limit(1).count() == 0


def polygon_table(layer: DataFrame, id_col: str = "feature_id", geometry: str = "geometry") -> PolygonIndex:
    """Bounding boxes and exploded edges (feature_id, part, x1, y1, x2, y2) of every polygon."""
    base = layer.select(F.col(id_col).alias("feature_id"), F.col(geometry).alias("g"))
    boxes = checkpoint(base.select("feature_id", G.bbox(F.col("g")).alias("box")).filter(F.col("box.minx").isNotNull()))
    parts = base.select("feature_id", F.posexplode(G.polygon_edges(F.col("g"))).alias("part", "es"))
    edges = parts.select("feature_id", "part", F.explode("es").alias("e")).select(
        "feature_id", "part", "e.x1", "e.y1", "e.x2", "e.y2")
    return PolygonIndex(boxes, broadcast_if_small(checkpoint(edges)), crs_of(layer, geometry))


def _cell_rows(index: PolygonIndex, cell_size: float) -> DataFrame:
    cells = index.boxes.select("feature_id", "box", F.explode(G.bbox_cells(F.col("box"), cell_size)).alias("c"))
    return checkpoint(cells.select("c.cx", "c.cy", "feature_id", "box.minx", "box.miny", "box.maxx", "box.maxy"))


def polygon_cells(index: PolygonIndex, cell_size: float) -> DataFrame:
    """One row per (cell, polygon) for every cell the polygon's bounding box touches, with the box."""
    return broadcast_if_small(_cell_rows(index, cell_size))


def _in_box(px, py) -> F.Column:
    return ((px >= F.col("minx")) & (px <= F.col("maxx")) & (py >= F.col("miny")) & (py <= F.col("maxy")))


def _with_cell(points: DataFrame, cell_size: float) -> DataFrame:
    """Points with their grid cell; points without a usable position match nothing and are left out."""
    return points.filter(G.finite_point(F.col("x"), F.col("y"))).select(
        "x", "y", G.cell_index(F.col("x"), cell_size).alias("cx"), G.cell_index(F.col("y"), cell_size).alias("cy"))


def edge_rows(index: PolygonIndex, cell_size: float) -> DataFrame:
    """(feature_id, cy, parts): the edges of each polygon that reach into a row of cells, as an array for each part.

    No other edge can hold a point of that row or cross the ray from it.
    """
    rows = F.sequence(*[G.cell_index(end("y1", "y2"), cell_size) for end in (F.least, F.greatest)])
    edges = index.edges.select("feature_id", "part", _edge().alias("e"), F.explode(rows).alias("cy"))
    parts = edges.groupBy("feature_id", "cy", "part").agg(F.collect_list("e").alias("es"))
    return broadcast_if_small(checkpoint(parts.groupBy("feature_id", "cy").agg(F.collect_list("es").alias("parts"))))


def check_crs(points: DataFrame, index: PolygonIndex, crs: str | None) -> None:
    """Fail when the points' declared coordinate system ``crs`` differs from the layer's."""
    if crs is not None and index.crs is not None and crs != index.crs:
        raise CrsMismatch(f"points are in {crs} but the polygon layer is in {index.crs}")


def relations(points: DataFrame, index: PolygonIndex, cell_size: float = DEFAULT_CELL) -> DataFrame:
    """(x, y, feature_id, inside, on_boundary) for every polygon that the point lies inside or on the boundary of."""
    px, py = F.col("x"), F.col("y")
    pairs = (_with_cell(points, cell_size).join(polygon_cells(index, cell_size), ["cx", "cy"])
             .filter(_in_box(px, py)).join(edge_rows(index, cell_size), ["feature_id", "cy"]))
    odd = F.exists("parts", lambda es: F.size(F.filter(es, lambda e: G.crosses_ray(e, px, py))) % 2 == 1)
    on = F.exists("parts", lambda es: F.exists(es, lambda e: F.coalesce(G.on_edge(e, px, py), F.lit(False))))
    return pairs.select("x", "y", "feature_id", odd.alias("inside"), on.alias("on_boundary")).filter("inside or on_boundary")


def matches(points: DataFrame, index: PolygonIndex, predicate: str = "intersects",
            cell_size: float = DEFAULT_CELL) -> DataFrame:
    """(x, y, feature_id) for every polygon that ``intersects`` the point (boundary included) or has
    it in its ``interior`` (boundary, vertices and holes excluded)."""
    keep = {"intersects": F.lit(True), "interior": ~F.col("on_boundary")}[predicate]
    return relations(points, index, cell_size).filter(keep).select("x", "y", "feature_id")


def first_match(points: DataFrame, index: PolygonIndex, predicate: str = "interior",
                cell_size: float = DEFAULT_CELL) -> DataFrame:
    """(x, y, feature_id, n_matches): the lowest matching feature_id and how many polygons match."""
    m = matches(points, index, predicate, cell_size)
    return m.groupBy("x", "y").agg(F.min("feature_id").alias("feature_id"), F.count(F.lit(1)).alias("n_matches"))


def edge_blocks(index: PolygonIndex, cell_size: float) -> DataFrame:
    """(cx, cy, edges): all edges, with their feature_id, that may reach into the 3x3 block around a cell."""
    def around(a: str, b: str) -> F.Column:
        return F.sequence(G.cell_index(F.least(a, b), cell_size) - 1, G.cell_index(F.greatest(a, b), cell_size) + 1)

    columns = index.edges.select(F.struct("feature_id", "x1", "y1", "x2", "y2").alias("e"), F.explode(around("x1", "x2")).alias("cx"), around("y1", "y2").alias("rows"))
    cells = checkpoint(columns.select("cx", F.explode("rows").alias("cy"), "e"))
    blocks = cells.groupBy("cx", "cy").agg(F.collect_list("e").alias("edges"))
    return F.broadcast(blocks) if cells.count() <= DEFAULT_BROADCAST_ROWS else blocks


def nearest(points: DataFrame, index: PolygonIndex, cell_size: float = DEFAULT_CELL,
            near_levels: int = 6, growth: int = 4) -> DataFrame:
    """(x, y, feature_id, distance) of the nearest polygon, ties to the lowest feature_id, no distance limit.

    Points inside or on a polygon are settled first with distance 0. The rest search the 3x3 block of
    cells around them; a best distance of at most one cell width is final, because any closer polygon
    would have to touch the block. Unsettled points retry with cells ``growth`` times as wide; they are
    few (farther than a cell from every polygon), so a fast growth saves rounds at little cost. After
    ``near_levels`` rounds one more settles all that is left, with cells so wide that the block holds every
    polygon. Each round writes one checkpoint holding every point it searched, settled or not, and only
    unsettled points go on. Points with a NaN or infinite coordinate are returned with NULL polygon and
    distance rather than left out.
    """
    pts = points.select("x", "y")
    if index.is_empty():
        return pts.select("x", "y", F.lit(None).cast("long").alias("feature_id"),
                          F.lit(None).cast("double").alias("distance"))
    inside = (matches(pts, index, "intersects", cell_size)
              .groupBy("x", "y").agg(F.min("feature_id").alias("feature_id")))
    first = checkpoint(pts.join(inside, ["x", "y"], "left")
                       .withColumn("_usable", G.finite_point(F.col("x"), F.col("y"))))
    found = [first.filter(F.col("feature_id").isNotNull()).select("x", "y", "feature_id")
             .withColumn("distance", F.lit(0.0)),
             first.filter(~F.col("_usable")).select("x", "y", "feature_id",
                                                    F.lit(None).cast("double").alias("distance"))]
    pending = first.filter(F.col("feature_id").isNull() & F.col("_usable")).select("x", "y")
    level = 0
    while not pending.isEmpty():
        last = level == near_levels
        size = _reach(pending, index) if last else cell_size * (growth ** level)
        cell = [G.cell_index(F.col(c), size).alias(f"c{c}") for c in ("x", "y")]
        near = F.array_min(F.transform("edges", lambda e: F.struct(G.edge_distance(e, F.col("x"), F.col("y")).alias("d"), e["feature_id"].alias("f"))))
        best = pending.select("x", "y", *cell).join(edge_blocks(index, size), ["cx", "cy"], "left").select("x", "y", near.alias("b"))
        searched = checkpoint(best.select(
            "x", "y", F.col("b.f").alias("feature_id"), F.col("b.d").alias("distance"),
            (F.lit(last) | F.coalesce(F.col("b.d") <= size, F.lit(False))).alias("_settled")))
        found.append(searched.filter(F.col("_settled")).drop("_settled"))
        pending = searched.filter(~F.col("_settled")).select("x", "y")
        level += 1
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def _reach(points: DataFrame, index: PolygonIndex) -> float:
    """A cell width at which every polygon lies in the 3x3 block around each of the points."""
    def farthest(df: DataFrame, *columns: str) -> float:
        return df.agg(F.max(F.greatest(*[F.abs(c) for c in columns]))).first()[0] or 0.0

    return 2 * (farthest(points, "x", "y") + farthest(index.boxes, "box.minx", "box.miny", "box.maxx", "box.maxy")) + 1


def ring_checks(layer: DataFrame, id_col: str = "feature_id", geometry: str = "geometry",
                cell_size: float = 100.0) -> DataFrame:
    """Validity of every polygon: (feature_id, not_closed, too_few_points, self_crossing).

    A ring is closed when its last point equals its first, and needs at least 4 points. Crossings are
    found by listing each ring edge in the grid cells it passes through and joining edges of one polygon
    that share a cell: two non-adjacent edges of a ring must not touch, and two rings, of one part or of
    different ones, must not pass through each other. Points are compared exactly.
    """
    rings = (layer.select(F.col(id_col).alias("feature_id"), F.posexplode_outer(geometry).alias("part", "rings"))
             .select("feature_id", "part", F.posexplode_outer("rings").alias("ring", "pts")))
    n = F.size("pts")
    per_ring = rings.select(
        "feature_id",
        F.when(F.col("pts").isNull(), F.lit(False)).otherwise(
            (n == 0) | ~(F.col("pts")[0].eqNullSafe(F.element_at("pts", -1)))).alias("not_closed"),
        (F.coalesce(n, F.lit(0)) < 4).alias("too_few_points"),
    )
    ring_flags = per_ring.groupBy("feature_id").agg(
        F.max(F.col("not_closed").cast("int")).cast("boolean").alias("not_closed"),
        F.max(F.col("too_few_points").cast("int")).cast("boolean").alias("too_few_points"))

    # Edges of closed rings, repeated consecutive points removed, numbered along the ring.
    clean = rings.filter(F.size("pts") >= 2).select(
        "feature_id", "part", "ring",
        F.filter("pts", lambda p, i: (i == 0) | ~p.eqNullSafe(F.col("pts")[F.greatest(i - 1, F.lit(0))])).alias("pts"))
    m = F.size("pts") - 1
    edges = clean.select(
        "feature_id", "part", "ring", m.alias("m"),
        F.posexplode(F.transform(F.sequence(F.lit(0), F.greatest(m - 1, F.lit(0))),
                                 lambda i: F.struct(F.col("pts")[i]["x"].alias("x1"), F.col("pts")[i]["y"].alias("y1"),
                                                    F.col("pts")[i + 1]["x"].alias("x2"),
                                                    F.col("pts")[i + 1]["y"].alias("y2"),
                                                    F.col("pts")[(i + m - 1) % m]["x"].alias("x0"),
                                                    F.col("pts")[(i + m - 1) % m]["y"].alias("y0")))).alias("i", "e"),
    ).filter(F.col("m") >= 1)
    celled = checkpoint(edges.select("*", F.explode(G.segment_cells(F.col("e"), cell_size)).alias("c"))
                        .select("feature_id", "part", "ring", "m", "i", "e", "c.cx", "c.cy"))
    a = celled.alias("a")
    b = celled.alias("b")
    same_ring = (F.col("a.part") == F.col("b.part")) & (F.col("a.ring") == F.col("b.ring"))
    gap = F.col("b.i") - F.col("a.i")
    adjacent = same_ring & ((gap == 1) | ((F.col("a.i") == 0) & (F.col("b.i") == F.col("a.m") - 1)))
    ordered = F.struct("a.part", "a.ring", "a.i") < F.struct("b.part", "b.ring", "b.i")
    pairs = a.join(b, (F.col("a.feature_id") == F.col("b.feature_id"))
                   & (F.col("a.cx") == F.col("b.cx")) & (F.col("a.cy") == F.col("b.cy")) & ordered & ~adjacent)
    wrong = F.when(same_ring, G.segments_intersect(F.col("a.e"), F.col("b.e"))).otherwise(G.rings_cross(F.col("a.e"), F.col("b.e")))
    crossing = (pairs.filter(wrong)
                .select(F.col("a.feature_id").alias("feature_id")).distinct()
                .withColumn("self_crossing", F.lit(True)))
    ids = layer.select(F.col(id_col).alias("feature_id"))
    out = (ids.join(ring_flags, "feature_id", "left").join(crossing, "feature_id", "left")
           .select("feature_id",
                   F.coalesce("not_closed", F.lit(False)).alias("not_closed"),
                   F.coalesce("too_few_points", F.lit(True)).alias("too_few_points"),
                   F.coalesce("self_crossing", F.lit(False)).alias("self_crossing")))
    return out


def validity(layer: DataFrame, id_col: str = "feature_id", geometry: str = "geometry") -> DataFrame:
    """(feature_id, valid, reason): the first failing check among not_closed, too_few_points, self_crossing."""
    checks = ring_checks(layer, id_col, geometry)
    reason = (F.when(F.col("not_closed"), "not_closed").when(F.col("too_few_points"), "too_few_points")
              .when(F.col("self_crossing"), "self_crossing"))
    return checks.select("feature_id", reason.alias("reason")).withColumn("valid", F.col("reason").isNull())
