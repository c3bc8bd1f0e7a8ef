"""Reports with columns of their own, written whole or in parts and read back."""

from __future__ import annotations

import os
import tempfile

import pytest

from sheetwright.plans import adhoc_reports, exports, split_exports
from sheetwright.sources.tables import REPORT_COLUMNS, SCHEMAS, read_table
from sheetwright.sources.xlsx_reader import read_workbook

LONG = "z" * 40_000
# All reports and texts are made up for the test: the name, then the header row, then the data rows.
REPORTS = {
    1: ("Open Items", ["name", "note"], [["b", "two\nlines"], ["a", "=1+1"], ["a", "=1+1"]]),
    2: ("Short/Rows", ["a", "b", "c"], [["only"], ["x", None, "_x0041_\r"], []]),
    3: ("Repeated Header", ["Name", "nAME"], [["a", "b"]]),
    4: ("Long Row", ["a"], [["1"], ["1", "2"]]),
    5: ("No Header", None, [["1"]]),
    6: ("Blank Header", ["a", ""], []),
    7: ("Clash", ["a"], [["1"]]),
    8: ("clash", ["a"], [["1"]]),
    9: ("Header Only", ["a", "b"], []),
    10: ("Cut", ["text", "x"], [["1", "1"], [LONG, "2"]]),
    11: ("No Rows At All", None, []),
    12: ("Too Long", ["n", "m"], [[str(k), f"row {k}"] for k in range(1, 8)]),
    13: ("Null Header", ["a", None], []),
}
INVALID = {3, 4, 5, 6, 11, 13}


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    reports = [(i, name, None, None, None) for i, (name, _, _) in REPORTS.items()]
    rows = [(i, 0, header) for i, (_, header, _) in REPORTS.items() if header is not None]
    rows += [(i, k, cells) for i, (_, _, data) in REPORTS.items() for k, cells in enumerate(data, 1)]
    made = {"adhoc_reports": reports, "adhoc_rows": rows[::-1]}
    base = os.path.join(data_dir, "sf0.001")
    return exports.load_tables(spark, base) | {t: spark.createDataFrame(r, SCHEMAS[t]) for t, r in made.items()}


def texts(folder: str, name: str) -> list[list[str | None]]:
    with open(os.path.join(folder, name), "rb") as f:
        (sheet,) = read_workbook(f.read())["sheets"]
    return [[c["text"] for c in row["cells"]] for row in sheet["rows"]]


def filled(header, data):
    """The rows as a sheet shows them: blanks for empty and missing cells, long texts cut."""
    return [header, *([(c or None) and c[:32_767] for c in row] + [None] * (len(header) - len(row)) for row in data)]


def test_every_report_keeps_its_own_columns(tables, scratch):
    out = tempfile.mkdtemp(dir=scratch)
    manifest = {r.report_id: r for r in adhoc_reports.export_adhoc_reports(tables, out, limit=6).collect()}
    assert len(manifest) == len(REPORTS)
    for i, (_, header, data) in REPORTS.items():
        r = manifest[i]
        want = "invalid" if i in INVALID else "duplicate_name" if i in (7, 8) else "too_large" if i == 12 else "ok"
        assert (r.status, r.n_cols, r.n_rows, r.n_truncated) == (want, len(header or []), len(data), int(i == 10)), i
        assert (r.file_name is None) == (want == "invalid")
        if want == "ok":
            assert texts(out, r.file_name) == filled(header, data)
    written = {f for f in os.listdir(out) if f.endswith(".xlsx")}
    assert written == {r.file_name for r in manifest.values() if r.status == "ok"}
    assert manifest[2].file_name == "Short_Rows_02052024.xlsx"


def test_layout_is_that_of_other_single_reports(tables, scratch):
    out = tempfile.mkdtemp(dir=scratch)
    names = {r.report_id: r.file_name for r in adhoc_reports.export_adhoc_reports(tables, out).collect()}
    with open(os.path.join(out, names[1]), "rb") as f:
        (sheet,) = read_workbook(f.read())["sheets"]
    # Two columns of which the first row fills the first: a message by the first-row probe, so that column is widened.
    assert sheet["widths"] == [14, 7]
    assert sheet["rows"][1]["height"] == 15 and sheet["rows"][2].get("height") is None


@pytest.mark.parametrize("max_rows", [3, 20])
def test_parts_hold_every_row_once_in_order(spark, tables, scratch, max_rows):
    out = tempfile.mkdtemp(dir=scratch)
    parts = split_exports.split_oversize_exports(tables, out, max_rows=max_rows).orderBy("source", "id", "part_no").collect()
    by_book: dict[tuple, list] = {}
    for p in parts:
        assert p.status == "ok" and p.file_name.endswith(f"_{p.part_no}.xlsx")
        by_book.setdefault((p.source, p.id), []).append(p)
    status, sheets = exports.plan_statuses(tables, limit=max_rows)
    long = {r.request_id for r in status.where("planned_status = 'too_large'").collect()}
    assert long and {i for source, i in by_book if source == "request"} == long
    assert [i for source, i in by_book if source == "adhoc"] == ([12] if max_rows == 3 else [])

    own = [r for r in sheets.collect() if r.request_id in long]
    sources = {r.request_id: [(s.tab_no, s.source_table, s.report_code, s.n_rows) for s in own if s.request_id == r.request_id] for r in own}
    some = sorted(long)[:: max(1, len(long) // 8)]
    data = {t: read_table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001", t).where(f"request_id in ({','.join(map(str, some))})").collect() for t in REPORT_COLUMNS}
    for request in some:
        books = by_book["request", request]
        tabs = sorted(sources[request])
        assert len(books) == books[0].n_parts == max(-(-n // max_rows) for *_, n in tabs)
        read = []
        for p in books:
            with open(os.path.join(out, p.file_name), "rb") as f:
                read.append(read_workbook(f.read())["sheets"])
            assert p.n_rows == sum(len(s["rows"]) - 1 for s in read[-1])
            assert all(len(s["rows"]) - 1 <= max_rows for s in read[-1])
        for tab_no, table, code, n in tabs:
            rows = [row for book in read for row in book[tab_no - 1]["rows"][1:]]
            assert len(rows) == n
            want = sorted((r for r in data[table] if (r.request_id, r.report_code) == (request, code)), key=lambda r: r.row_seq)
            first = REPORT_COLUMNS[table][0]
            shown = [row["cells"][0]["text"] for row in rows]
            assert sorted(map(str, shown)) == sorted(str(r[first] or None) for r in want)
            seqs = {}
            for r in want:
                seqs.setdefault(r[first] or None, []).append(r.row_seq)
            at = [min(seqs[t]) if len(seqs[t]) == 1 else None for t in shown]
            known = [a for a in at if a is not None]
            assert known == sorted(known)
    if max_rows == 3:
        books = by_book["adhoc", 12]
        assert [b.n_rows for b in books] == [3, 3, 1]
        joined = [row for b in books for row in texts(out, b.file_name)[1:]]
        assert [REPORTS[12][1], *joined] == filled(*REPORTS[12][1:])


def test_limits_of_parts(tables, scratch):
    with pytest.raises(ValueError):
        split_exports.split_oversize_exports(tables, scratch, max_rows=1_048_576)
