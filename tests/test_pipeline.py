"""Preparation resumes after a stop, exports keep unique short names, and plans stay distributed."""

import json
import os

import pytest
from launchlens.plans import developments, launches, reports
from launchlens.sources.readers import SchemaMismatch, read_table


def test_declared_schema_is_enforced(spark, tmp_path):
    bad = spark.createDataFrame([(1, "a")], "position string, labels string")
    bad.write.parquet(str(tmp_path / "corridor_labels.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "corridor_labels")


@pytest.mark.parametrize("job", [reports.report_scenarios_by_year, reports.report_city_units_by_band,
                                 reports.report_corridor_area_boxplot, reports.scenario_sensitivity,
                                 launches.deflate_prices, launches.deflation_gaps, reports.corridor_axis_summary,
                                 reports.land_band_order, developments.corridor_matches,
                                 developments.corridor_distance_of_developments,
                                 reports.spaces_per_unit_by_corridor_distance])
def test_plans_have_no_cartesian_products_or_python(spark, data_root, job):
    df = job(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_coordinate_systems_are_declared_and_checked(spark, data_root):
    from launchlens.functions.crs import UTM_23S, CrsMismatch, crs_of, with_crs
    from launchlens.operators import spatial
    zoning = read_table(spark, os.path.join(data_root, "sf0.001"), "zoning_areas")
    assert crs_of(zoning, "geometry") == UTM_23S
    index = spatial.polygon_table(zoning.limit(5))
    assert index.crs == UTM_23S
    spatial.check_crs(index.boxes, index, UTM_23S)
    with pytest.raises(CrsMismatch):
        spatial.check_crs(index.boxes, index, "EPSG:4674")
    assert crs_of(with_crs(zoning, "geometry", "EPSG:4674"), "geometry") == "EPSG:4674"
