"""Coordinate reference systems carried as column metadata.

Coordinates are never moved by these helpers: a CRS is declared on a geometry column, read back, and
compared before two tables are joined spatially, so that a layer in degrees is never matched against
points in metres.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# The planar system the map layers and launch points are delivered in (UTM zone 23 south, SIRGAS 2000).
UTM_23S = "EPSG:31983"
# Declared on a layer whose features are each in a system of their own; equal to no system of another table.
MIXED = "mixed"


class CrsMismatch(ValueError):
    """Two geometry columns declare different coordinate systems."""


def with_crs(df: DataFrame, column: str, crs: str) -> DataFrame:
    """Declare ``crs`` on ``column`` without changing any value."""
    meta = dict(df.schema[column].metadata or {})
    meta["crs"] = crs
    return df.withMetadata(column, meta)


def crs_of(df: DataFrame, column: str) -> str | None:
    return (df.schema[column].metadata or {}).get("crs")


def require_same_crs(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> str | None:
    """The shared CRS of two geometry columns; fails if both declare one and they differ."""
    a, b = crs_of(left, left_col), crs_of(right, right_col)
    if a is not None and b is not None and a != b:
        raise CrsMismatch(f"{left_col} is in {a} but {right_col} is in {b}")
    return a or b
