"""Salted joins and the two-pass weighted spread against plain formulations."""

import math
import random

import pytest
from pyspark.sql import functions as F

from launchlens.operators.skew import hot_keys, salted_join
from launchlens.plans.developments import rollup, weighted_spread


def test_salted_join_equals_plain_join(spark):
    rng = random.Random(3)
    # One key holds most rows, as a crowded location would; None keys must survive a left join.
    big = [(i, 0.0 if rng.random() < 0.6 else float(rng.randint(1, 30)), 1.0) for i in range(3000)]
    big += [(5000 + i, None, 1.0) for i in range(5)]
    small = [(float(k), 1.0, f"attr {k}") for k in range(0, 25)]
    b = spark.createDataFrame(big, "id long, x double, y double")
    s = spark.createDataFrame(small, "x double, y double, a string")
    counts = b.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"))
    hot = hot_keys(counts, ["x", "y"], "n", fraction=0.1)
    # The crowded key is split so that no sub-key holds more than a tenth of all rows.
    crowded = sum(1 for _, x, _ in big if x == 0.0)
    assert [tuple(r) for r in hot.collect()] == [(0.0, 1.0, math.ceil(crowded / (len(big) * 0.1)))]

    for how in ("inner", "left"):
        want = sorted(tuple(r) for r in b.join(s, ["x", "y"], how).select("id", "a").collect())
        for keys in (hot, hot.select("x", "y")):
            got = sorted(tuple(r) for r in salted_join(b, s, ["x", "y"], keys, "id", how=how, salts=7)
                         .select("id", "a").collect())
            assert got == want


@pytest.mark.parametrize("seed", [1, 2])
def test_weighted_spread_equals_repeated_rows(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(400):
        loc = rng.randint(0, 6)
        w = rng.choice([0, 1, 1, 2, 5, 40])
        area = rng.choice([35.0, 35.0, 48.5, float(rng.randint(20, 120))])
        rows.append((i, float(loc), 0.0, w, area))
    df = spark.createDataFrame(rows, "id long, x double, y double, w long, area double")
    full = df.withColumns({"received_at": F.current_timestamp(), "nome_empre": F.lit("a"), "endereco": F.lit("b"),
                           "agente": F.lit(None).cast("string"), "data_lanca": F.current_date(),
                           "vagas": F.lit(1.0), "area_total": F.col("area"), "land": F.lit(1.0),
                           "price": F.lit(1.0), "real_price": F.lit(1.0)})
    got = {(r.x, r.y): r.area_util_dp for r in weighted_spread(full, rollup(full)).collect()}
    repeated = df.filter("w > 0").withColumn("k", F.explode(F.array_repeat(F.lit(1), F.col("w").cast("int"))))
    want = {(r.x, r.y): r.sd for r in repeated.groupBy("x", "y").agg(F.stddev_samp("area").alias("sd")).collect()}
    for key, sd in want.items():
        if sd is not None:
            assert got[key] == pytest.approx(sd, rel=1e-9, abs=1e-9)
