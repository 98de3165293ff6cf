"""Results do not depend on how the input is partitioned or ordered, or on how the work is split."""

import os

import pytest
from pyspark.sql import functions as F

from launchlens import config
from launchlens.operators.dedup import current_launches
from launchlens.plans import developments
from launchlens.sources.readers import read_table
from .compare import rows_match


def _layouts(df):
    """The same rows in one partition, in many shuffled partitions, and in reverse id order."""
    return [df.repartition(1), df.repartition(7, F.rand(5)), df.orderBy(F.col("id").desc()).repartition(3)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_current_versions_ignore_partitioning(spark, data_root, folder):
    raw = read_table(spark, os.path.join(data_root, folder), "launch_records")
    results = [current_launches(df).collect() for df in _layouts(raw)]
    for other in results[1:]:
        ok, message = rows_match(results[0], other)
        assert ok, message


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rollup_ignores_partitioning(spark, data_root, folder):
    rows = developments.residential_rows(spark, os.path.join(data_root, folder))
    results = [developments.rollup(df).collect() for df in _layouts(rows)]
    for other in results[1:]:
        ok, message = rows_match(results[0], other)
        assert ok, message


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_combined_area_layers_equal_one_layer_at_a_time(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    combined = developments.interior_layers(spark, base)
    singles = {
        "district_areas": (["ds_codigo", "ds_nome"], ["id_distrito", "distrito"]),
        "subprefecture_areas": (["sp_id", "sp_nome"], ["id_regional", "regional"]),
        "macro_areas": (["mc_sigla"], ["macroarea"]),
    }
    for name, (attrs, names) in singles.items():
        one = developments.interior_layer(spark, base, name, attrs).select(
            "x", "y", *[F.col(a).alias(n) for a, n in zip(attrs, names)])
        got = combined.filter(F.col(names[0]).isNotNull()).select("x", "y", *names)
        ok, message = rows_match(got.collect(), one.filter(F.col(names[0]).isNotNull()).collect())
        assert ok, message


def test_prepared_stages_get_more_tasks_for_larger_inputs(spark, tmp_path, monkeypatch):
    path, name = str(tmp_path / "numbers.parquet"), "spark.sql.shuffle.partitions"
    spark.range(1000).write.parquet(path)
    files, before, seen = config.input_files(spark, path), spark.conf.get(name), []
    monkeypatch.setattr(config, "PARTITION_BYTES", files.size // 50)

    def build():
        seen.append(int(spark.conf.get(name)))
        return spark.read.parquet(path)

    assert config.memoised(spark, ("numbers", (files,)), build).count() == 1000
    assert seen[0] >= 50 and spark.conf.get(name) == before
