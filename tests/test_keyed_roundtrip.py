"""The customer workbooks written per market segment hold exactly the customer rows, in order."""

from __future__ import annotations

import os

from sheetwright import jobs
from sheetwright.plans.publishing import current_run
from sheetwright.session import job_dir
from sheetwright.sources.tables import read_table
from sheetwright.sources.xlsx_reader import read_workbook


def test_customer_workbooks_round_trip(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    manifest = jobs.customer_segment_reports(spark, base).collect()
    out = current_run(job_dir(spark, "customer_segment_reports", base))
    customers = read_table(spark, base, "customer").collect()
    columns = ["c_custkey", "c_name", "c_nationkey", "c_acctbal", "c_mktsegment"]
    assert sum(r.n_rows for r in manifest) == len(customers)
    for m in manifest:
        assert m.status == "ok"
        with open(os.path.join(out, m.file_name), "rb") as f:
            sheet = read_workbook(f.read())["sheets"][0]
        assert [c["text"] for c in sheet["rows"][0]["cells"]] == columns
        want = sorted((r for r in customers if r.c_mktsegment == m.segment), key=lambda r: r.c_custkey)
        got = sheet["rows"][1:]
        assert len(got) == len(want) == m.n_rows
        for row, src in zip(got, want):
            cells = row["cells"]
            assert cells[0]["num"] == src.c_custkey
            assert cells[1]["text"] == src.c_name
            assert cells[2]["num"] == src.c_nationkey
            assert cells[3]["num"] == src.c_acctbal
            assert cells[4]["text"] == src.c_mktsegment
        assert sheet["table"]["ref"] == f"A1:E{len(want) + 1}"


def _cut(text: str, units: int = 32767) -> str:
    """The longest prefix of whole code points within ``units`` UTF-16 code units."""
    out, used = [], 0
    for ch in text:
        need = 2 if ord(ch) > 0xFFFF else 1
        if used + need > units:
            break
        out.append(ch)
        used += need
    return "".join(out)


def test_document_workbooks_keep_texts_exactly(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    manifest = jobs.document_language_reports(spark, base).collect()
    out = current_run(job_dir(spark, "document_language_reports", base))
    docs = read_table(spark, base, "documents").collect()
    assert sum(r.n_rows for r in manifest) == len(docs)
    for m in manifest:
        with open(os.path.join(out, m.file_name), "rb") as f:
            rows = read_workbook(f.read())["sheets"][0]["rows"][1:]
        want = sorted((d for d in docs if d.lang == m.lang), key=lambda d: d.doc_id)
        assert len(rows) == len(want)
        n_cut = 0
        for row, doc in zip(rows, want):
            text = row["cells"][1]
            if doc.text in (None, ""):
                assert text["kind"] == "blank"
                continue
            assert text["text"] == _cut(doc.text)
            n_cut += _cut(doc.text) != doc.text
            assert (row["height"] == 15.0) == ("\n" in _cut(doc.text))
        assert n_cut == m.n_truncated
