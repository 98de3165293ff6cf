"""Declared schemas of every input table.

Readers check each file against these before reading, so a missing column or a changed type fails
the job instead of silently turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
# Parts, then rings, then points; the first ring of a part is its outer ring, later rings are holes.
POLYGON = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in pairs])


LAUNCH_RECORDS = _fields(
    ("id", T.LongType()),
    ("nome_empre", T.StringType()),
    ("endereco", T.StringType()),
    ("origem", T.StringType()),
    ("agente", T.StringType()),
    ("data_lanca", T.DateType()),
    ("num_total_", T.LongType()),
    ("vagas", T.DoubleType()),
    ("area_util", T.DoubleType()),
    ("area_total", T.DoubleType()),
    ("area_terre", T.DoubleType()),
    ("preco_unid", T.DoubleType()),
    ("geometry", POINT),
    ("received_at", T.TimestampType()),
)

ZONING_AREAS = _fields(("feature_id", T.LongType()), ("Zone", T.StringType()), ("geometry", POLYGON))

ZONE_CLASSES = _fields(
    ("Zone", T.StringType()), ("ZoneGroup", T.StringType()), ("Use", T.StringType()), ("FARmax", T.DoubleType()),
)

DISTRICT_AREAS = _fields(
    ("feature_id", T.LongType()), ("ds_codigo", T.StringType()), ("ds_nome", T.StringType()), ("geometry", POLYGON),
)

SUBPREFECTURE_AREAS = _fields(
    ("feature_id", T.LongType()), ("sp_id", T.StringType()), ("sp_nome", T.StringType()), ("geometry", POLYGON),
)

MACRO_AREAS = _fields(("feature_id", T.LongType()), ("mc_sigla", T.StringType()), ("geometry", POLYGON))

# The corridor layer keeps the 10-character attribute names of its source format.
TRANSIT_CORRIDORS = _fields(
    ("feature_id", T.LongType()),
    ("CD_PERIMET", T.StringType()),
    ("ID_EIXO", T.LongType()),
    ("NOMETRANSP", T.StringType()),
    ("TIPOEIXO", T.StringType()),
    ("AREAQUADRA", T.DoubleType()),
    ("AREAEIXO", T.DoubleType()),
    ("ID_QUADRA", T.LongType()),
    ("ID_METRO", T.LongType()),
    ("ID_TREM", T.LongType()),
    ("ID_CORREDO", T.LongType()),
    ("TIPOTRANSP", T.StringType()),
    ("EMT_EMPRES", T.StringType()),
    ("EMT_SITUAC", T.StringType()),
    ("EMT_LINHA", T.StringType()),
    ("EMT_NOME", T.StringType()),
    ("ETR_SITUAC", T.StringType()),
    ("ETR_LINHA", T.StringType()),
    ("ETR_NOME", T.StringType()),
    ("ETR_EMPRES", T.StringType()),
    ("CO_KM", T.DoubleType()),
    ("CO_OBS", T.StringType()),
    ("CO_ANO", T.LongType()),
    ("CO_NOME", T.StringType()),
    ("CO_ID", T.LongType()),
    ("geometry", POLYGON),
)

CORRIDOR_LABELS = _fields(("position", T.IntegerType()), ("labels", T.StringType()))

PRICE_INDEX = _fields(("index_name", T.StringType()), ("month", T.DateType()), ("value", T.DoubleType()))

# Areas along planned transit lines; each row names its own coordinate system. Read by the jobs on planned lines only.
PLANNED_CORRIDORS = _fields(
    ("feature_id", T.LongType()), ("nome", T.StringType()), ("publisher", T.StringType()), ("crs", T.StringType()), ("geometry", POLYGON),
)

SCHEMAS: dict[str, T.StructType] = {
    "launch_records": LAUNCH_RECORDS,
    "zoning_areas": ZONING_AREAS,
    "zone_classes": ZONE_CLASSES,
    "district_areas": DISTRICT_AREAS,
    "subprefecture_areas": SUBPREFECTURE_AREAS,
    "macro_areas": MACRO_AREAS,
    "transit_corridors": TRANSIT_CORRIDORS,
    "corridor_labels": CORRIDOR_LABELS,
    "price_index": PRICE_INDEX,
}

POLYGON_LAYERS = ("zoning_areas", "district_areas", "subprefecture_areas", "macro_areas", "transit_corridors")
