"""Several tables written in one run: null keys, names that clash across tables, lists as JSON."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from sheetwright.plans.table_reports import TableReport, export_tables
from sheetwright.sources.xlsx_reader import read_workbook


def test_tables_share_one_manifest(spark, tmp_path):
    a = spark.createDataFrame([(2, "x", [1, 2]), (1, "x", None), (3, None, []), (4, "y", [5])], "id int, k string, v array<int>")
    b = spark.createDataFrame([(1, "Y"), (2, "z")], "id int, k string")
    key = [F.col("k")]
    reports = [TableReport("T", a, key, ["id"], F.col("_key_1")), TableReport("t", b, key, ["id"], F.col("_key_1"))]
    found = {(r.report_name, r.key_1): r for r in export_tables(reports, str(tmp_path)).collect()}
    assert {k: (r.n_rows, r.status) for k, r in found.items()} == {
        ("T", "x"): (2, "ok"), ("T", None): (1, "ok"), ("T", "y"): (1, "duplicate_name"),
        ("t", "Y"): (1, "duplicate_name"), ("t", "z"): (1, "ok"),
    }
    files = {f for f in os.listdir(tmp_path) if f.endswith(".xlsx")}
    assert files == {r.file_name for r in found.values() if r.status == "ok"}
    rows = read_workbook((tmp_path / found["T", "x"].file_name).read_bytes())["sheets"][0]["rows"]
    assert [r["cells"][0]["num"] for r in rows[1:]] == [1, 2]
    assert json.loads(rows[2]["cells"][2]["text"]) == [1, 2]
