"""Oversize reports, found and cut into chunks, with the row limit lowered so small tables reach it."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sheetwright.operators import reports
from sheetwright.plans import exports, planning
from sheetwright.sources.tables import SCHEMAS


def _case_rows(spark, counts: dict[tuple[int, str], int]):
    """Detail rows made up for the test: ``n`` rows per (request_id, report_code), one exact repeat each."""
    rows = []
    for (rid, code), n in counts.items():
        for seq in range(1, n + 1):
            rows.append((rid, code, seq) + (None,) * 11)
        rows.append((rid, code, 1) + (None,) * 11)
    return spark.createDataFrame(rows, SCHEMAS["case_rows"])


def test_split_chunks_are_consecutive_and_full(spark):
    # One hot report of 11 rows (10 plus a repeat), one of exactly the limit, one tiny one.
    case = _case_rows(spark, {(1, "A"): 10, (2, "B"): 3, (3, "C"): 1})
    sla = spark.createDataFrame([], SCHEMAS["sla_summary_rows"])
    got = reports.split_oversize_reports({"case_rows": case, "sla_summary_rows": sla}, limit=4).orderBy(
        "request_id", "chunk_no").collect()
    assert [(r.request_id, r.chunk_no, r.first_row_no, r.last_row_no, r.n_rows) for r in got] == [
        (1, 1, 1, 4, 4), (1, 2, 5, 8, 4), (1, 3, 9, 11, 3)]
    # Chunks agree with report_rows' numbering: every row of the report falls in exactly one chunk.
    numbered = reports.report_rows({"case_rows": case, "sla_summary_rows": sla}).where("request_id = 1")
    chunk = F.ceil(F.col("row_no") / F.lit(4)).cast("int")
    per_chunk = {r[0]: r[1] for r in numbered.groupBy(chunk).count().collect()}
    assert per_chunk == {r.chunk_no: r.n_rows for r in got}


def test_oversize_sheets_are_too_large_and_not_written(spark, data_dir, scratch):
    tables = exports.load_tables(spark, os.path.join(data_dir, "sf0.001"))
    sizes = reports.report_sizes(tables).orderBy(F.col("n_rows").desc()).first()
    limit = sizes.n_rows - 1
    big = planning.oversize_reports(tables, limit=limit).collect()
    assert big and all(r.n_rows > limit for r in big)
    out = os.path.join(scratch, "oversize")
    manifest = {r.request_id: r for r in exports.export_requests(tables, out, include_invalid=True, limit=limit).collect()}
    for r in big:
        m = manifest[r.request_id]
        if m.status != "duplicate_name":
            assert m.status == "too_large"
            assert not os.path.exists(os.path.join(out, m.file_name))
