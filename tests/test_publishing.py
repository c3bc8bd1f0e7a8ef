"""Runs are published whole: readers see one run's workbooks and none of another."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from sheetwright.plans import exports, publishing
from sheetwright.sources.tables import SCHEMAS


def requests(spark, *rows):
    """Pack requests made up for the test: id and category."""
    at = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, "pack", None, None, None, c, None, at, at) for i, c in rows], SCHEMAS["export_requests"])


def books(folder):
    return {f for f in os.listdir(folder) if f.endswith(".xlsx")}


def test_a_workbook_that_clashes_later_is_not_in_the_current_run(spark, data_dir, scratch):
    tables, store = exports.load_tables(spark, os.path.join(data_dir, "sf0.001")), tempfile.mkdtemp(dir=scratch)
    assert publishing.current_run(store) is None
    first, second = requests(spark, (1, "A B"), (2, "C")), requests(spark, (1, "A B"), (2, "C"), (3, "a_b"))
    rows = publishing.publish_export_runs(tables, store, [first]).collect()
    old = publishing.current_run(store)
    assert books(old) == {r.file_name for r in rows} and len(rows) == 2 and all(r.is_current for r in rows)
    before = {f: os.path.getmtime(os.path.join(old, f)) for f in books(old)}

    rows = publishing.publish_export_runs(tables, store, [first, second]).collect()
    current = publishing.current_run(store)
    assert [(r.run_no, r.request_id, r.is_current) for r in sorted(rows)] == [(1, 1, False), (1, 2, False), (2, 2, True)]
    assert books(current) == {r.file_name for r in rows if r.is_current}
    assert {f: os.path.getmtime(os.path.join(old, f)) for f in books(old)} == before


def test_runs_share_the_layouts_of_report_rows(spark, data_dir, scratch, monkeypatch):
    def again(tables):
        raise AssertionError("a run laid out all report rows again")

    monkeypatch.setattr(exports, "report_layouts", again)
    tables, store = exports.load_tables(spark, os.path.join(data_dir, "sf0.001")), tempfile.mkdtemp(dir=scratch)
    assert publishing.publish_export_runs(tables, store, [requests(spark, (1, "A"))]).count() == 1


def test_a_failed_run_leaves_the_pointer(scratch):
    store = tempfile.mkdtemp(dir=scratch)
    with publishing.new_run(store) as complete:
        pass
    with pytest.raises(KeyError), publishing.new_run(store):
        raise KeyError("the run fails")
    assert publishing.current_run(store) == complete
