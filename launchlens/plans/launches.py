"""Launch-level preparation: locations, real prices, nearest zone and the launch table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import broadcast_if_small, memoised
from ..functions.bands import unit_area_band
from ..functions.crs import crs_of
from ..functions.projection import utm_to_lonlat
from ..functions.text import address_key
from ..operators import spatial
from ..operators.numbering import global_row_number
from ..operators.skew import hot_keys, salted_join
from .inputs import current, signature, table
from .zoning import ZONE_COLUMNS, zoning_kept

# Prices are restated in the money of this month, with this index, dividing by the index of the month
# this many months before the launch month.
BASE_MONTH = "2021-12-01"
INDEX_NAME = "igpm"
INDEX_LAG_MONTHS = 1


def with_xy(df: DataFrame) -> DataFrame:
    return df.withColumn("x", F.col("geometry.x")).withColumn("y", F.col("geometry.y"))


def located(df: DataFrame) -> DataFrame:
    """Rows with a usable point, with ``x`` and ``y`` columns."""
    return with_xy(df).filter(F.col("x").isNotNull() & F.col("y").isNotNull())


def build_locations(rows: DataFrame) -> DataFrame:
    """One row per exact (x, y): dense id in (x, y) order, row count and address-conflict flag.

    Addresses are compared upper-cased, NULL counting as one value; a location with two or more
    distinct addresses is flagged.
    """
    pts = located(rows)
    stats = pts.groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(F.upper(F.col("endereco")))).alias("n_addresses"))
    # One row per (x, y) already, so the row number in (x, y) order is the dense rank.
    ids = global_row_number(stats, ["x", "y"], "id_empreendimento")
    return ids.select("id_empreendimento", "x", "y", "n_rows", "n_addresses",
                      (F.col("n_addresses") >= 2).alias("endereco_duplicado"))


def locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return memoised(spark, ("locations", signature(spark, base_dir, "launch_records")),
                    lambda: build_locations(current(spark, base_dir)))


def launch_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Development locations of the current feed with their ids and address-conflict flag."""
    return locations(spark, base_dir)


def location_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return locations(spark, base_dir).select("x", "y")


def index_series(price_index: DataFrame, index_name: str = INDEX_NAME) -> DataFrame:
    """(month, value) of one index, repeated months once."""
    return (price_index.filter(F.col("index_name") == index_name)
            .groupBy("month").agg(F.min("value").alias("value")))


def index_month(launch_date: F.Column, lag_months: int = INDEX_LAG_MONTHS) -> F.Column:
    return F.add_months(F.trunc(launch_date, "month"), -lag_months)


def deflate(rows: DataFrame, price_index: DataFrame, price: str = "preco_unid", date: str = "data_lanca",
            out: str = "preco_deflacionado", base_month: str = BASE_MONTH, index_name: str = INDEX_NAME,
            lag_months: int = INDEX_LAG_MONTHS) -> DataFrame:
    """Add ``index_month`` and ``out`` = price * index(base month) / index(index month).

    The index is a monthly series, a few hundred rows for decades, so it is broadcast. A missing month
    gives NULL rather than a guess.
    """
    series = (price_index.filter(F.col("index_name") == index_name)
              .groupBy("index_name", "month").agg(F.min("value").alias("value")))
    base = series.filter(F.col("month") == F.lit(base_month).cast("date")).select(
        "index_name", F.col("value").alias("_base"))
    months = F.broadcast(series.join(base, "index_name", "left").select(
        F.col("month").alias("index_month"), F.col("value").alias("_v"), "_base"))
    withm = rows.withColumn("index_month", index_month(F.col(date), lag_months))
    joined = withm.join(months, "index_month", "left")
    real = F.col(price) * F.col("_base") / F.col("_v")
    return joined.withColumn(out, F.when(F.col("_v") != 0, real)).drop("_base", "_v")


def deflate_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current launch's price in December 2021 money (igpm, previous month's index)."""
    rows = current(spark, base_dir).select("id", "preco_unid", "data_lanca")
    return deflate(rows, table(spark, base_dir, "price_index")).select("id", "index_month", "preco_deflacionado")


def deflation_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index months that launches need but the igpm series lacks, with how many launches need each."""
    rows = current(spark, base_dir).filter(F.col("data_lanca").isNotNull())
    need = rows.select(index_month(F.col("data_lanca")).alias("index_month"))
    have = F.broadcast(index_series(table(spark, base_dir, "price_index")).select(F.col("month").alias("index_month")))
    return (need.join(have, "index_month", "left_anti")
            .groupBy("index_month").agg(F.count(F.lit(1)).alias("launches")))


def nearest_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location: nearest kept zoning polygon, its distance and zone columns (materialised)."""
    key = ("nearest_zone", signature(spark, base_dir, "launch_records", "zoning_areas", "zone_classes"))
    return memoised(spark, key, lambda: zones_of(spark, base_dir, location_points(spark, base_dir)))


def zones_of(spark: SparkSession, base_dir: str, points: DataFrame) -> DataFrame:
    """The nearest kept zoning polygon of distinct ``points``, its distance and zone columns."""
    zoning = zoning_kept(spark, base_dir)
    polys = spatial.polygon_table(zoning)
    spatial.check_crs(polys.boxes, polys, crs_of(table(spark, base_dir, "launch_records"), "geometry"))
    attrs = broadcast_if_small(zoning.select("feature_id", *ZONE_COLUMNS))
    return spatial.nearest(points, polys).join(attrs, "feature_id", "left")


def nearest_zone_for_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every launch location with its nearest valid zoning polygon and the distance to it."""
    return nearest_zones(spark, base_dir).select(
        "x", "y", "feature_id", F.col("zoneamento_ajust").alias("Zone"), "distance")


def location_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location: id, address flag, row count and nearest-zone columns."""
    def build():
        locs = locations(spark, base_dir)
        zones = nearest_zones(spark, base_dir).select("x", "y", *ZONE_COLUMNS)
        return locs.join(zones, ["x", "y"], "left")
    key = ("location_attributes", signature(spark, base_dir, "launch_records", "zoning_areas", "zone_classes"))
    return memoised(spark, key, build)


def launch_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current launch, all use types, with location id, address flag, real price, year, area band
    and nearest zone columns; the raw columns pass through unchanged."""
    def build():
        rows = with_xy(current(spark, base_dir))
        rows = deflate(rows, table(spark, base_dir, "price_index")).drop("index_month")
        rows = rows.withColumns({
            "endereco_raw": F.col("endereco"),
            "ano": F.year("data_lanca"),
            "fx_area_util": unit_area_band(F.col("area_util")),
        })
        attrs = location_attributes(spark, base_dir)
        hot = hot_keys(attrs, ["x", "y"], "n_rows")
        small = attrs.select("x", "y", "id_empreendimento", "endereco_duplicado", *ZONE_COLUMNS)
        joined = salted_join(rows, small, ["x", "y"], hot, "id", how="left")
        return joined.withColumn("endereco", F.upper(F.col("endereco_raw"))).drop("endereco_raw")
    return memoised(spark, launch_table_key(spark, base_dir), build, partition_by=["ano"])


def launch_table_key(spark: SparkSession, base_dir: str) -> tuple:
    """What the session keeps the launch table under; changes with its input files."""
    return "launches", signature(spark, base_dir, "launch_records", "price_index", "zoning_areas", "zone_classes")


LAUNCH_COLUMNS = ["id", "id_empreendimento", "endereco", "endereco_duplicado", "preco_deflacionado", "ano",
                  "fx_area_util", *ZONE_COLUMNS]


def build_launches(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the launch table with its point, partitioned by launch year, and return its key columns.

    Without ``out_dir`` the table is the session's shared launch stage, which is itself written
    partitioned by year in the shared folder, so it is not written a second time.
    """
    if out_dir is None:
        written = launch_table(spark, base_dir)
    else:
        launch_table(spark, base_dir).drop("x", "y").write.mode("overwrite").partitionBy("ano").parquet(out_dir)
        written = spark.read.parquet(out_dir)
    return written.select(*[F.col(c).cast("int") if c == "ano" else F.col(c) for c in LAUNCH_COLUMNS])


def reproject_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Launch locations converted from UTM 23S metres to SIRGAS 2000 longitude and latitude."""
    return utm_to_lonlat(location_points(spark, base_dir))


def recover_missing_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """A location for launches whose geocoding failed: that of the other launches at the same address.

    Launches with several candidate points, or none, stay unresolved. Points are made distinct per address before they
    are counted, so an address that a large part of the feed shares is reduced where it is read.
    """
    rows = with_xy(current(spark, base_dir)).select("id", "x", "y", address_key(F.col("endereco")).alias("address"))
    has_point = F.col("x").isNotNull() & F.col("y").isNotNull()
    places = rows.filter(has_point & F.col("address").isNotNull()).select("address", "x", "y").distinct()
    known = places.groupBy("address").agg(F.count(F.lit(1)).alias("n_points"), F.min("x").alias("x"), F.min("y").alias("y"))
    found = rows.filter(~has_point).select("id", "address").join(known, "address", "left")
    single = F.col("n_points") == 1
    return found.select("id", F.coalesce("n_points", F.lit(0)).alias("n_points"), F.when(single, F.col("x")).alias("x"), F.when(single, F.col("y")).alias("y"))
