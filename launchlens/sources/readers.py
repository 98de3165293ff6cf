"""Readers for the launch feed, the map layers and the lookups.

Every table is read with its declared schema after the file's own schema has been checked against it,
so Catalyst can prune columns and push filters into the Parquet scan from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..functions.crs import UTM_23S, with_crs
from .schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A declared column is missing from an input or has another type."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.StructType) and isinstance(found, T.StructType):
        names = {f.name: f.dataType for f in found.fields}
        return all(f.name in names and _same_type(names[f.name], f.dataType) for f in declared.fields)
    if isinstance(declared, T.ArrayType) and isinstance(found, T.ArrayType):
        return _same_type(found.elementType, declared.elementType)
    if isinstance(declared, T.TimestampType):
        return isinstance(found, (T.TimestampType, T.TimestampNTZType))
    return type(found) is type(declared)


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif not _same_type(have[field.name], field.dataType):
            problems.append(f"column {field.name} is {have[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None,
               crs: str = UTM_23S) -> DataFrame:
    """Read ``base_dir/name.parquet`` with its declared schema, failing on a mismatch; a geometry
    column is declared to be in ``crs``."""
    declared = schema or SCHEMAS[name]
    path = table_path(base_dir, name)
    check_schema(spark.read.parquet(path).schema, declared, name)
    df = spark.read.schema(declared).parquet(path)
    if "geometry" in df.columns:
        df = with_crs(df, "geometry", crs)
    return df
