"""Band and label columns of the launch and development tables.

Labels are part of the report output and are kept exactly, spacing and accents included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_INFO = "Sem informação"

# Unit-area band of a launch row: below or from 35 m².
UNIT_AREA_SMALL = "Menos que 35m²"
UNIT_AREA_LARGE = "Mais que 35m²"

# Development-level band of the discounted mean unit area ("de" where the launch band has "que").
MEAN_AREA_SMALL = "Menos de 35m²"
MEAN_AREA_LARGE = "Mais de 35m²"

# Closed intervals (low, high, label); high None means no upper bound. Values outside every interval,
# NULL included, get NO_INFO.
PROJECT_SIZE_BANDS = [
    (0, 49, "Até 50 UH's"),
    (50, 199, "Entre 50 e 200 UH's"),
    (200, None, "Mais que 200 UH's"),
]
LAND_AREA_BANDS = [
    (0, 4999.999, "0 a 5000 m²"),
    (5000, 9999.999, "5000 a 10000 m²"),
    (10000, 19999.999, "10000 a 20000m²"),
    (20000, None, "Mais que 20000 m2"),
]
LAND_SHARE_BANDS = [
    (0, 49.999, "0 a 50 m² por UH"),
    (50, 99.999, "50 a 100 m² por UH"),
    (100, 999.999, "100 a 1000 m² por UH"),
    (1000, None, "Mais que 1000 m² por UH"),
]


def band(c: Column, bands) -> Column:
    """Label ``c`` by closed intervals; anything else is ``Sem informação``."""
    out = None
    for low, high, label in bands:
        cond = (c >= low) if high is None else c.between(low, high)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(NO_INFO)


def unit_area_band(area: Column, threshold: float = 35.0) -> Column:
    """Launch-row band of usable area; NULL and NaN stay NULL."""
    a = F.when(~F.isnan(area), area)
    return F.when(a < threshold, UNIT_AREA_SMALL).when(a >= threshold, UNIT_AREA_LARGE)


def mean_unit_area_band(value: Column, threshold: float = 35.0) -> Column:
    return F.when(value < threshold, MEAN_AREA_SMALL).when(value >= threshold, MEAN_AREA_LARGE)


def agent_class(agent: Column) -> Column:
    """'CEF' when the agent name contains CEF (case-sensitive), else 'SFH/SBPE'; NULL stays NULL."""
    has_cef = agent.contains("CEF")
    return F.when(has_cef, "CEF").when(~has_cef, "SFH/SBPE")
