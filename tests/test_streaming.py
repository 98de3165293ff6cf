"""Streaming jobs: the result equals the batch definition whatever the file order, batch size,
restarts and re-deliveries."""

import datetime as dt
import math
from pathlib import Path

from pyspark.sql import functions as F

from launchlens.functions.nulls import nan_to_null, strict_sum
from launchlens.operators.dedup import current_launches
from launchlens.sources.schemas import LAUNCH_RECORDS
from launchlens.streaming import feed


def row(i, received, origem="RESIDENCIAL", units=10, price=100.0, x=1.0, y=2.0, day=1, vagas=1.0):
    point = None if x is None else {"x": x, "y": y}
    return (i, f"name {i}", f"rua {i}", origem, None, dt.date(2020, 1, day), units, vagas, 50.0, 60.0, 100.0,
            price, point, dt.datetime(2021, 1, 1) + dt.timedelta(days=received))


# Made-up deliveries: later corrections, exact repeats, a conflict that a later row settles, a conflict
# that stays, a row that stops being residential, a NULL point, NULL units and a NaN spaces value.
DELIVERIES = [
    [row(1, 0, price=100.0), row(2, 0), row(3, 0, units=None), row(4, 0, x=None)],
    [row(1, 5, price=120.0), row(2, 0), row(5, 1, price=1.0), row(5, 1, price=2.0)],
    [row(1, 3, price=110.0), row(6, 2, price=1.0), row(6, 2, price=3.0), row(2, 9, origem="COMERCIAL")],
    [row(6, 4, price=5.0, x=7.0), row(7, 1, vagas=float("nan"), day=15), row(8, 30, x=1.0, y=2.0)],
]


def write_feed(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, LAUNCH_RECORDS).coalesce(1).write.mode("append").parquet(
            f"{folder}/launch_records.parquet")
    return folder


def expected(spark, batches):
    rows = [r for b in batches for r in b]
    return current_launches(spark.createDataFrame(rows, LAUNCH_RECORDS))


def as_set(df):
    def norm(v):
        if isinstance(v, float) and math.isnan(v):
            return "nan"
        if hasattr(v, "asDict"):
            return tuple(norm(x) for x in v)
        return v
    return {tuple(norm(v) for v in r) for r in df.collect()}


def test_current_table_is_order_and_restart_independent(spark, tmp_path):
    full = expected(spark, DELIVERIES)
    forward = write_feed(spark, str(tmp_path / "forward"), DELIVERIES)
    backward = write_feed(spark, str(tmp_path / "backward"), DELIVERIES[::-1])
    assert as_set(feed.ingest_launch_feed(spark, forward)) == as_set(full)
    assert as_set(feed.ingest_launch_feed(spark, backward)) == as_set(full)
    ids = {r.id for r in full.collect()}
    assert 5 not in ids and 6 in ids


def test_restart_and_redelivery_change_nothing(spark, tmp_path):
    folder = str(tmp_path / "restart")
    write_feed(spark, folder, DELIVERIES[:2])
    feed.ingest_launch_feed(spark, folder)
    write_feed(spark, folder, DELIVERIES[2:] + [DELIVERIES[0]])
    got = feed.ingest_launch_feed(spark, folder)
    assert as_set(got) == as_set(expected(spark, DELIVERIES))
    assert as_set(feed.ingest_launch_feed(spark, folder)) == as_set(got)


def test_monthly_and_location_totals_follow_corrections(spark, tmp_path):
    folder = str(tmp_path / "totals")
    write_feed(spark, folder, DELIVERIES[:1])
    feed.stream_monthly_units(spark, folder)
    feed.upsert_location_totals(spark, folder)
    write_feed(spark, folder, DELIVERIES[1:])
    cur = expected(spark, DELIVERIES)
    res = cur.filter((F.col("origem") == "RESIDENCIAL") & F.col("data_lanca").isNotNull())
    months = res.groupBy(F.trunc("data_lanca", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("launches"), F.coalesce(F.sum("num_total_"), F.lit(0)).alias("n_unidades"),
        F.count(F.when(F.col("num_total_").isNull(), 1)).alias("n_unknown_units"))
    assert as_set(feed.stream_monthly_units(spark, folder)) == as_set(months)
    located = res.filter(F.col("geometry.x").isNotNull())
    totals = located.groupBy(F.col("geometry.x").alias("x"), F.col("geometry.y").alias("y")).agg(
        F.count(F.lit(1)).alias("n_rows"), strict_sum(F.col("num_total_")).alias("n_unidades"),
        strict_sum(nan_to_null(F.col("vagas")) * F.col("num_total_")).alias("vagas"),
        F.max("received_at").alias("last_received"))
    got = feed.upsert_location_totals(spark, folder)
    assert as_set(got) == as_set(totals)
    assert (7.0, 2.0) in {(r.x, r.y) for r in got.collect()}


def test_location_totals_without_residential_launches(spark, tmp_path):
    folder = str(tmp_path / "commercial")
    write_feed(spark, folder, [[row(1, 0, origem="COMERCIAL"), row(2, 0, x=None)]])
    assert feed.upsert_location_totals(spark, folder).count() == 0
    write_feed(spark, folder, [[row(3, 1, units=4)]])
    assert [(r.x, r.y, r.n_unidades) for r in feed.upsert_location_totals(spark, folder).collect()] == [(1.0, 2.0, 4)]


def test_streams_keep_their_folder_in_a_new_session(spark, tmp_path):
    before = feed.stream_root(spark, str(tmp_path), "current")
    # Spark names a new folder for its own checkpoints, as it does when a session starts.
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    assert feed.stream_root(spark, str(tmp_path), "current") == before


def test_a_batch_leaves_older_files_alone(spark, tmp_path):
    folder = write_feed(spark, str(tmp_path / "appended"), DELIVERIES[:3])
    feed.ingest_launch_feed(spark, folder)
    log = Path(feed.stream_root(spark, folder, "current").removeprefix("file:"))
    before = {p: p.stat().st_mtime_ns for part in ("changes", "base") for p in log.glob(f"{part}/**/*.parquet")}
    write_feed(spark, folder, DELIVERIES[3:])
    feed.ingest_launch_feed(spark, folder)
    after = {p: p.stat().st_mtime_ns for part in ("changes", "base") for p in log.glob(f"{part}/**/*.parquet")}
    assert before and before.items() < after.items()


def test_waiting_files_make_one_batch_of_few_files(spark, tmp_path):
    folder = write_feed(spark, str(tmp_path / "waiting"), [[row(i + 100 * k, k, x=float(i)) for i in range(100)] for k in range(3)])
    assert feed.upsert_location_totals(spark, folder).count() == 100
    root = Path(feed.stream_root(spark, folder, "locations").removeprefix("file:"))
    for name in ("changes", "totals"):
        folders = {p.parent for p in root.glob(f"{name}/**/*.parquet")}
        assert len(folders) == len(list(root.glob(f"{name}/**/*.parquet"))) <= feed.PARTS
    assert {p.name for p in root.glob("changes/*/*")} == {"batch=0"}


def test_waiting_files_reach_the_months_in_one_batch(spark, tmp_path):
    folder = write_feed(spark, str(tmp_path / "months"), DELIVERIES)
    assert sum(r.launches for r in feed.stream_monthly_units(spark, folder).collect()) == 6
    root = Path(feed.stream_root(spark, folder, "months").removeprefix("file:"))
    assert {p.name for p in root.glob("changes/*/*")} == {"batch=0"}


def test_waiting_files_enter_the_launch_table_in_one_batch(spark, tmp_path):
    folder = write_feed(spark, str(tmp_path / "launches"), DELIVERIES)
    assert as_set(feed.ingest_launch_feed(spark, folder)) == as_set(expected(spark, DELIVERIES))
    root = Path(feed.stream_root(spark, folder, "current").removeprefix("file:"))
    assert {p.name for p in root.glob("changes/batch=*")} == {"batch=0"}


def test_conflicting_ids_wait_in_quarantine(spark, tmp_path):
    folder = write_feed(spark, str(tmp_path / "conflicts"), DELIVERIES[:3])
    feed.ingest_launch_feed(spark, folder)
    assert {r.id for r in feed.launch_quarantine(spark, folder).collect()} == {5, 6}
    write_feed(spark, folder, DELIVERIES[3:])
    feed.ingest_launch_feed(spark, folder)
    assert {r.id for r in feed.launch_quarantine(spark, folder).collect()} == {5}


def test_a_batch_replaces_only_the_totals_that_it_touches(spark, tmp_path):
    places = [row(i, 0, x=float(i)) for i in range(1, 9)]
    folder = write_feed(spark, str(tmp_path / "touched"), [places])
    feed.upsert_location_totals(spark, folder)
    table = Path(feed.stream_root(spark, folder, "locations").removeprefix("file:")) / "totals"
    before = {p for p in table.glob("part=*/*.parquet")}
    write_feed(spark, folder, [[row(3, 1, x=3.0, origem="COMERCIAL")]])
    got = feed.upsert_location_totals(spark, folder)
    assert sorted(r.x for r in got.collect()) == [1.0, 2.0, 4.0, 5.0, 6.0, 7.0, 8.0]
    gone = {p.parent for p in before - set(table.glob("part=*/*.parquet"))}
    assert len(gone) == 1 < len({p.parent for p in before})


def test_the_state_of_an_id_does_not_grow_with_its_keys(spark, tmp_path):
    folder = write_feed(spark, str(tmp_path / "moving"), [[row(1, k, x=float(k)) for k in range(30)]])
    stream = feed.feed_stream(spark, f"{folder}/launch_records.parquet")
    latest = feed.latest_per_id(stream, {"x": F.col("geometry.x"), "y": F.col("geometry.y")}, {"units": F.col("num_total_")})
    assert dict(latest.dtypes)["parts"] == "bigint"
    assert [(r.x, r.n_rows) for r in feed.upsert_location_totals(spark, folder).collect()] == [(29.0, 1)]
    write_feed(spark, folder, [[row(1, 40, x=3.0)]])
    assert [(r.x, r.n_rows) for r in feed.upsert_location_totals(spark, folder).collect()] == [(3.0, 1)]
