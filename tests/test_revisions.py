"""Year-end snapshots of the feed, worked out by hand. All launches are made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from launchlens.functions.text import address_key
from launchlens.plans import launches, reports, revisions
from launchlens.sources.schemas import LAUNCH_RECORDS


def launch(id_, received, units=10, use="RESIDENCIAL", day=dt.date(2019, 5, 1), point=(1.0, 2.0), address="Rua A, 1"):
    place = None if point is None else {"x": point[0], "y": point[1]}
    return (id_, "Casa", address, use, None, day, units, 1.0, 50.0, 60.0, 100.0, 1000.0, place, dt.datetime(*received))


def test_each_version_counts_until_the_next(spark):
    feed = spark.createDataFrame([
        launch(1, (2018, 3, 1)), launch(1, (2019, 12, 31, 23, 59), 12), launch(1, (2021, 1, 1), 20),  # corrected twice
        launch(2, (2020, 6, 1), 5), launch(2, (2020, 6, 1), 5),  # delivered twice
        launch(3, (2019, 2, 1), 100), launch(3, (2020, 2, 1), 100, "COMERCIAL"),  # no longer residential
        launch(4, (2021, 7, 1), 7), launch(4, (2021, 7, 1), 8), launch(4, (2022, 7, 1), 9),  # ambiguous until 2022
    ], LAUNCH_RECORDS)
    got = {r.snapshot: r.n_unidades for r in revisions.snapshot_developments(feed, 2019, 2022).collect()}
    assert got == {2019: 112, 2020: 17, 2021: 25, 2022: 34}


def test_last_snapshot_equals_the_yearly_report(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    rows = revisions.scenario_revisions(spark, base)
    last = rows.agg(F.max("as_of")).first()[0]
    complete = {(r.ano, r.name): r.n for r in rows.filter((F.col("as_of") == last) & (F.col("n_unknown") == 0)).collect()}
    report = {(r.ano, r.name): r.n for r in reports.report_scenarios_by_year(spark, base).collect()}
    assert complete and complete.items() <= report.items()


def test_addresses_agree_in_letters_and_digits(spark):
    same = ["Rua São João ,12 ", "RUA SÃO JOÃO, 12", "rua sao joao 12", "Rua-São.João 1 2"]
    others = ["Rua São João, 12 - FUNDOS", "Rua São João, 21", "улица Й, 1", "улица Й, 1", "улица Н, 1", " ,-", "", None]
    keys = [r.k for r in spark.createDataFrame([(a,) for a in same + others], "a string").select(address_key(F.col("a")).alias("k")).collect()]
    assert set(keys[:4]) == {"RUASAOJOAO12"} and len(set(keys[4:9])) == 4 and keys[6] == keys[7] and keys[9:] == [None] * 3


def test_missing_locations_come_from_one_shared_address(spark, tmp_path):
    day = (2020, 1, 1)
    rows = [launch(k, day, address="Av. Única, 5", point=(3.0, 4.0)) for k in range(500)]  # one address holds most rows
    rows += [launch(600, day, address="AV UNICA 5", point=None), launch(601, day, address="av. única, 5", point=(None, 4.0)),
             launch(602, day, address="Rua B, 1", point=(1.0, 1.0)), launch(603, day, address="Rua B 1", point=(1.0, 2.0)),
             launch(604, day, address="RUA B 1", point=None), launch(605, day, address="Rua C", point=None), launch(606, day, address=None, point=None),
             launch(607, day, address=None, point=(9.0, 9.0))]
    spark.createDataFrame(rows, LAUNCH_RECORDS).write.parquet(f"{tmp_path}/launch_records.parquet")
    got = {r.id: tuple(r)[1:] for r in launches.recover_missing_locations(spark, str(tmp_path)).collect()}
    assert got == {600: (1, 3.0, 4.0), 601: (1, 3.0, 4.0), 604: (2, None, None), 605: (0, None, None), 606: (0, None, None)}
