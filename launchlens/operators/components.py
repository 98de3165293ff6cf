"""Connected groups of points that lie within a distance of each other.

Candidate pairs come from a grid whose cell is the tolerance, so only points in neighbouring cells are
compared. Groups are then found by min-label propagation with pointer jumping over the pair list: every
point takes the least label among its neighbours, then the label of that label. Jumping halves the
remaining distance to the group's least point, so a long chain needs a number of rounds that grows with
the logarithm of its length rather than the length itself. The loop runs until no label changes, with no
round limit, so the groups are exact. Each round is checkpointed, so the loop's lineage stays one step
long; only points that have a neighbour take part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import checkpoint
from ..functions import geometry as G


def near_pairs(points: DataFrame, tolerance: float) -> DataFrame:
    """Ordered pairs (a, b) of distinct points at planar distance <= tolerance, both directions."""
    pts = points.select("x", "y").distinct().filter(G.finite_point(F.col("x"), F.col("y")))
    cells = pts.select("x", "y", G.cell_index(F.col("x"), tolerance).alias("cx"),
                       G.cell_index(F.col("y"), tolerance).alias("cy"))
    around = pts.select(F.col("x").alias("bx"), F.col("y").alias("by"),
                        F.explode(G.neighbour_cells(F.col("x"), F.col("y"), tolerance)).alias("c")).select(
        "bx", "by", "c.cx", "c.cy")
    pairs = cells.join(around, ["cx", "cy"]).filter((F.col("x") != F.col("bx")) | (F.col("y") != F.col("by")))
    dx = F.col("x") - F.col("bx")
    dy = F.col("y") - F.col("by")
    close = pairs.filter(F.sqrt(dx * dx + dy * dy) <= F.lit(tolerance))
    return close.select(F.struct("x", "y").alias("a"), F.struct(F.col("bx").alias("x"), F.col("by").alias("y")).alias("b"))


def components(pairs: DataFrame) -> DataFrame:
    """(v, label): the least vertex of each connected component, for vertices with an edge.

    ``pairs`` lists every edge in both directions. Labels only ever decrease and always name a vertex
    of the same component, so the loop ends, and it ends only when neighbours agree, which makes the
    label of every vertex the least vertex of its component.
    """
    edges = checkpoint(pairs.select("a", "b"))
    labels = checkpoint(edges.groupBy(F.col("a").alias("v")).agg(F.min("b").alias("_m")).select(
        "v", F.least(F.col("v"), F.col("_m")).alias("label")))
    while True:
        # Least label among the neighbours, then the label of that label (read from the previous round).
        hop = (edges.join(labels, edges["a"] == labels["v"])
               .groupBy(F.col("b").alias("v")).agg(F.min("label").alias("_n")))
        step = labels.join(hop, "v", "left").select(
            "v", F.col("label").alias("_old"), F.least(F.col("label"), F.coalesce(F.col("_n"), F.col("label"))).alias("_p"))
        parents = labels.select(F.col("v").alias("_p"), F.col("label").alias("_pl"))
        new = checkpoint(step.join(parents, "_p", "left").select(
            "v", "_old", F.least(F.col("_p"), F.coalesce(F.col("_pl"), F.col("_p"))).alias("label")))
        labels = new.select("v", "label")
        if new.filter(F.col("label") != F.col("_old")).isEmpty():
            return labels


def near_point_groups(points: DataFrame, tolerance: float) -> DataFrame:
    """Every point with the least point of its group (x first) and the group's size."""
    pts = points.select("x", "y").distinct()
    labels = components(near_pairs(pts, tolerance))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    grouped = labels.join(sizes, "label").select(F.col("v.x").alias("x"), F.col("v.y").alias("y"),
                                                 F.col("label.x").alias("group_x"), F.col("label.y").alias("group_y"),
                                                 "group_size")
    return (pts.join(grouped, ["x", "y"], "left")
            .select("x", "y", F.coalesce("group_x", "x").alias("group_x"), F.coalesce("group_y", "y").alias("group_y"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size")))
