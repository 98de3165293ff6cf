"""The nearest points of every point, exactly, within groups.

A point is compared with those in its own and the eight neighbouring cells of a grid. If enough of them lie within a
cell's width, no farther cell can hold a nearer one. The others try again with cells four times as wide. The first cells
follow from how densely points lie, so that they hold few points each, whatever their number. The points around a cell
are gathered in one array, which all points of the cell share, so pairs of points never become rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import checkpoint
from ..functions.geometry import cell_index, finite_point, neighbour_cells

WIDENING = 4
#: Points in a first cell, so that its block mostly holds ten within a cell's width.
CELL_POINTS = 6


def _widths(points: DataFrame, group: str) -> tuple[float, float]:
    """A first cell width, at which a cell of the largest group holds about CELL_POINTS, and one that spans all points."""
    sides = points.groupBy().agg(*[f(c).alias(f"{n}_{c}") for c in ("x", "y") for n, f in (("min", F.min), ("max", F.max))],
                                 *[F.percentile_approx(c, [0.05, 0.95]).alias(c) for c in ("x", "y")]).first()
    most = points.groupBy(group).count().agg(F.max("count")).first()[0]
    if not most:
        return 1.0, 1.0
    reach = max(sides["max_x"] - sides["min_x"], sides["max_y"] - sides["min_y"], 1.0)
    usual = max(sides[c][1] - sides[c][0] for c in ("x", "y"))
    return max(usual * (CELL_POINTS / most) ** 0.5, 1.0), reach


def _first(k: int) -> Column:
    """The ``k`` nearest of the array ``others`` to the row's own point."""
    def measured(other: Column) -> Column:
        dx, dy = F.col("x") - other["x"], F.col("y") - other["y"]
        return F.struct(F.sqrt(dx * dx + dy * dy).alias("distance"), other["id"].alias("id"), other["value"].alias("value"))

    return F.slice(F.sort_array(F.transform(F.filter("others", lambda other: other["id"] != F.col("id")), measured)), 1, k)


def nearest_points(points: DataFrame, others: DataFrame, k: int, group: str) -> DataFrame:
    """``points`` (id, ``group``, x, y) with ``nearest``: the up to ``k`` nearest rows of ``others`` in the same group,
    but for the point itself, as an array of (distance, id, value) in this order; ties go to the lower id.

    ``others`` has a ``value`` besides these columns. A point with an infinite or unknown coordinate has no neighbours.
    """
    located = checkpoint(others.filter(finite_point(F.col("x"), F.col("y"))))
    pending = points.filter(finite_point(F.col("x"), F.col("y")))
    width, reach = _widths(located.unionByName(pending, allowMissingColumns=True), group)
    found = [points.filter(~F.coalesce(finite_point(F.col("x"), F.col("y")), F.lit(False))).withColumn(
        "nearest", F.array().cast(f"array<struct<distance:double,id:bigint,value:double>>"))]
    while True:
        cell = F.struct(cell_index(F.col("x"), width).alias("cx"), cell_index(F.col("y"), width).alias("cy"))
        tried = pending.withColumn("cell", cell)
        spread = located.select(group, F.explode(neighbour_cells(F.col("x"), F.col("y"), width)).alias("cell"), F.struct("id", "x", "y", "value").alias("other"))
        # Merge joins, since Spark takes points spread over nine cells for as small as the points and would broadcast them.
        blocks = spread.join(tried.select(group, "cell").hint("merge"), [group, "cell"], "left_semi").groupBy(group, "cell").agg(F.collect_list("other").alias("others"))
        level = checkpoint(tried.join(blocks.hint("merge"), [group, "cell"], "left").select(*pending.columns, F.coalesce(_first(k), F.array()).alias("nearest")))
        enough = (F.size("nearest") == k) & (F.coalesce(F.get("nearest", F.lit(k - 1))["distance"], F.lit(float("inf"))) <= width)
        if width >= reach:
            return reduce(DataFrame.unionByName, [*found, level])
        found.append(level.filter(enough))
        pending = level.filter(~enough).drop("nearest")
        width *= WIDENING
