"""How late and corrected launch rows revise a report from one year-end snapshot of the feed to the next.

Each delivered version of a launch is current in an interval of snapshots: from the first one after its delivery to
the one before the next version's. One pass over the feed finds these intervals. Launches are then rolled up per
snapshot and location, so the feed is read once however many snapshots there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import broadcast_if_small, checkpoint, sized_for
from ..operators import spatial
from ..operators.dedup import latest_versions
from .developments import RESIDENTIAL, rollup, unit_rows
from .inputs import signature, table
from .launches import located, location_points, nearest_zones, zones_of
from .reports import CORRIDOR_GROUP, SCENARIO_NAMES, SCENARIO_YEAR, scenario_columns


def version_intervals(feed: DataFrame, first: int) -> DataFrame:
    """The feed's latest version per id and snapshot year, current from snapshot ``since`` until before ``until``.

    A snapshot holds what was received up to the end of its year; deliveries before ``first`` count for that one.
    ``until`` is NULL for versions that nothing has replaced. ``conflict`` marks versions that can't be told from a
    different one of the same time: the id is in none of these snapshots.
    """
    since = F.greatest(F.year("received_at"), F.lit(first))
    keyed = feed.withColumn("version", F.struct("id", since.alias("since")))
    latest = latest_versions(keyed, "version", "received_at", with_conflicts=True).withColumn("since", F.col("version.since"))
    following = Window.partitionBy("id").orderBy("since")
    return latest.withColumn("until", F.lead("since").over(following)).drop("version")


def snapshot_developments(feed: DataFrame, first: int, last: int) -> DataFrame:
    """Residential launches rolled up per location and snapshot year from ``first`` to ``last``."""
    versions = version_intervals(feed, first).filter((F.col("origem") == RESIDENTIAL) & ~F.col("conflict"))
    years = F.sequence("since", F.coalesce(F.col("until") - 1, F.lit(last)))
    rows = located(versions).withColumns({"snapshot": F.explode(years), "preco_deflacionado": F.lit(None).cast("double")})
    return rollup(unit_rows(rows, "snapshot"), keys=("snapshot", "x", "y"))


def corridor_points(spark: SparkSession, base_dir: str, points: DataFrame) -> DataFrame:
    """(x, y, copies) of the ``points`` in transit-corridor zones; ``copies`` is the number of development rows that a
    development there has, one for each distinct corridor match.

    Zones of current locations are known already; only points that later versions have moved or dropped are searched.
    """
    moved = checkpoint(points.join(location_points(spark, base_dir), ["x", "y"], "left_anti"))
    zones = nearest_zones(spark, base_dir).select("x", "y", "zoneamento_grupo")
    if not moved.isEmpty():
        zones = zones.unionByName(zones_of(spark, base_dir, moved).select("x", "y", "zoneamento_grupo"))
    inside = checkpoint(zones.filter(F.col("zoneamento_grupo") == CORRIDOR_GROUP).join(points, ["x", "y"], "left_semi").select("x", "y"))
    corridors = table(spark, base_dir, "transit_corridors")
    hits = spatial.matches(inside, spatial.polygon_table(corridors), "intersects")
    axes = broadcast_if_small(corridors.select("feature_id", F.struct("ID_EIXO", "NOMETRANSP", "TIPOTRANSP").alias("axis")))
    matches = hits.join(axes, "feature_id").groupBy("x", "y").agg(F.count_distinct("axis").alias("copies"))
    return inside.join(matches, ["x", "y"], "left").select("x", "y", F.coalesce("copies", F.lit(1)).alias("copies"))


def scenario_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly parking limits in transit-corridor zones under the three rules, as each year-end snapshot since 2019
    shows them, and how much each has changed since the snapshot before.

    ``n`` sums the limits that are known and ``n_unknown`` counts the development rows without one, so that a single
    gap doesn't hide a revision.
    """
    feed = table(spark, base_dir, "launch_records")
    last = feed.agg(F.max(F.year("received_at"))).first()[0] or SCENARIO_YEAR
    rolled = snapshot_developments(feed.filter(F.year("received_at") <= last), SCENARIO_YEAR, max(last, SCENARIO_YEAR))
    recent = rolled.withColumn("ano", F.year("data_lancamento_ult")).filter(F.col("ano") >= SCENARIO_YEAR)
    with sized_for(spark, signature(spark, base_dir, "launch_records")):
        limits = checkpoint(scenario_columns(recent).select("snapshot", "ano", "x", "y", "cenario_1", "cenario_2", "cenario_3"))
    rows = limits.join(corridor_points(spark, base_dir, limits.select("x", "y").distinct()), ["x", "y"])
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.col(f"cenario_{k}").alias("limit")) for k, name in enumerate(SCENARIO_NAMES, 1)])
    each = rows.select("snapshot", "ano", "copies", F.inline(rules))
    sums = each.groupBy("snapshot", "ano", "name").agg(
        F.coalesce(F.sum(F.col("limit") * F.col("copies")), F.lit(0.0)).alias("n"),
        F.sum(F.when(F.col("limit").isNull(), F.col("copies")).otherwise(0)).alias("n_unknown"))
    before = Window.partitionBy("ano", "name").orderBy("snapshot").rangeBetween(-1, -1)
    return sums.select(F.make_date("snapshot", F.lit(12), F.lit(31)).alias("as_of"), "ano", "name", "n", "n_unknown",
                       (F.col("n") - F.first("n").over(before)).alias("change"))
