"""Saved reports and GeoParquet files: what a later reader finds. Points are made up for the tests."""

import glob
import json
import math
import os
import struct

import pyarrow.parquet as pq
import pytest

from launchlens.plans import launches, publish, reports

from .compare import rows_match


def test_reports_are_computed_once_from_written_tables(spark, data_root, tmp_path, monkeypatch):
    base, out = os.path.join(data_root, "sf0.001"), str(tmp_path / "reports")
    expected = {name: [tuple(r) for r in report(spark, base).collect()] for name, report in publish.REPORTS.items()}
    first = [tuple(r) for r in publish.publish_report_tables(spark, base, out).collect()]
    assert len({r[:4] for r in first}) == len(first) and len({r[0] for r in first}) == 14
    for name, table in publish.read_report_tables(spark, out).items():
        assert rows_match(table.collect(), expected[name])[0], name
    # A later session has nothing prepared, and needs neither the raw inputs nor the reports' code.
    monkeypatch.setattr("launchlens.config._MEMO", {})
    monkeypatch.setattr(publish, "REPORTS", dict.fromkeys(publish.REPORTS))
    assert rows_match(publish.publish_report_tables(spark, base, out).collect(), first)[0]


def test_long_form_keeps_unknown_values(spark):
    table = spark.createDataFrame([(2020, "a", None, 3, "SP"), (2020, None, 1.5, 4, "SP")], "ano int, grupo string, v double, n long, local string")
    got = {tuple(r) for r in publish.long_form("r", table).collect()}
    assert got == {("r", "2020", "a", "v", None), ("r", "2020", "a", "n", 3.0), ("r", "2020", None, "v", 1.5), ("r", "2020", None, "n", 4.0)}
