"""Late cases: what counts as one case, what is late, and the packs that show them."""

from __future__ import annotations

import datetime as dt
import os

from sheetwright import jobs
from sheetwright.plans.late_cases import late_case_counts
from sheetwright.plans.publishing import current_run
from sheetwright.session import job_dir
from sheetwright.sources.tables import SCHEMAS
from sheetwright.sources.xlsx_reader import read_workbook


def test_copies_count_once_and_the_due_day_is_not_late(spark):
    due, opened = dt.datetime(2024, 3, 10, 9), dt.date(2024, 3, 1)

    def row(request, days, comment, opened=opened, due=due):
        return (request, "R", 1, "c", "a", "n", "Loan", None, opened, due, None, days, None, comment)

    rows = [row(1, 9, "on time"), row(1, 10, "late"), row(2, 10, "late"), row(1, 10, None), row(1, None, "x"),
            row(1, 5, "x", opened=None), row(1, 5, "x", due=None)]
    found = late_case_counts(spark.createDataFrame(rows, SCHEMAS["case_rows"])).collect()
    assert [tuple(r) for r in found] == [(dt.date(2024, 3, 1), "Loan", None, 3, 2)]


def test_packs_show_the_returned_groups(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    rows = jobs.late_case_packs(spark, base).collect()
    out = current_run(job_dir(spark, "late_case_packs", base))
    name = max(r.file_name for r in rows)
    with open(os.path.join(out, name), "rb") as f:
        sheets = read_workbook(f.read())["sheets"]
    assert len(sheets) == 2
    for tab_no, sheet in enumerate(sheets, start=1):
        want = sorted((r for r in rows if r.file_name == name and r.tab_no == tab_no), key=lambda r: (r.group_value is not None, r.group_value or ""))
        got = [(c[0]["text"] or None, c[1]["num"], c[2]["num"]) for c in (r["cells"] for r in sheet["rows"][1:])]
        assert got == [(r.group_value or None, r.n_cases, r.n_late) for r in want]
