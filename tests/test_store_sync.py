"""A store ends up with exactly the last export's workbooks, and files that did not change are left alone."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from sheetwright.plans import exports, store_sync
from sheetwright.sources.tables import SCHEMAS


def test_a_store_follows_its_exports(spark, data_dir, scratch):
    tables = exports.load_tables(spark, os.path.join(data_dir, "sf0.001"))
    catalog = tables["report_catalog"].where("source_table = 'case_rows'").first()
    busy = tables["case_rows"].groupBy("request_id", "report_code").count().orderBy("request_id").limit(2).collect()
    day = dt.datetime(2024, 1, 1)

    def version(days, *rows):
        """Requests made up for the test: id, report code and category."""
        at = day + dt.timedelta(days=days)
        return [(i, "single", code, None, None, c, None, at, at) for i, code, c in rows]

    code = catalog.report_code
    first = version(0, (1, code, "gone"), (2, code, "same %41 é"), (busy[0].request_id, busy[0].report_code, "moved"))
    second = version(1, (1, code, "new"), (busy[1].request_id, busy[1].report_code, "moved"))
    rows = spark.createDataFrame(first + second, SCHEMAS["export_requests"])
    work, folder = tempfile.mkdtemp(dir=scratch), tempfile.mkdtemp(dir=scratch)
    store = f"file://{folder}"
    early = store_sync.first_versions(rows)
    assert {(r.request_id, r.product_category) for r in early.collect()} == {
        (1, "gone"), (2, "same %41 é"), (busy[0].request_id, "moved"), (busy[1].request_id, "moved")}

    early = early.where(f"request_id != {busy[1].request_id}")
    late = rows.where(f"request_id != {busy[0].request_id}")
    store_sync.sync_exports(tables, work, store, [early])
    (same,) = (f for f in os.listdir(folder) if "%41" in f)
    before = os.stat(os.path.join(folder, same))
    actions = {r.file_name: r.action for r in store_sync.sync_exports(tables, work, store, [late]).collect()}
    assert {f.split("_02052024")[0].rsplit("_", 1)[-1]: a for f, a in actions.items()}.items() >= {"gone": "removed", "new": "added", "é": "kept"}.items()
    moved = {a for f, a in actions.items() if "_moved_" in f}
    assert moved == ({"replaced"} if busy[0].report_code == busy[1].report_code else {"added", "removed"})
    assert {f for f in os.listdir(folder) if not f.endswith(".crc")} == {f for f, a in actions.items() if a != "removed"}
    after = os.stat(os.path.join(folder, same))
    assert (after.st_ino, after.st_mtime_ns) == (before.st_ino, before.st_mtime_ns)
    again = store_sync.sync_exports(tables, work, store, [late]).collect()
    assert {r.action for r in again} == {"kept"} and len(again) == 3


def test_versions_share_the_layouts_of_report_rows(spark, data_dir, scratch, monkeypatch):
    def again(tables):
        raise AssertionError("a version laid out all report rows again")

    monkeypatch.setattr(exports, "report_layouts", again)
    tables = exports.load_tables(spark, os.path.join(data_dir, "sf0.001"))
    at = dt.datetime(2024, 1, 1)
    # A pack request made up for the test.
    pack = spark.createDataFrame([(1, "pack", None, None, None, "A", None, at, at)], SCHEMAS["export_requests"])
    work, folder = tempfile.mkdtemp(dir=scratch), tempfile.mkdtemp(dir=scratch)
    assert [r.action for r in store_sync.sync_exports(tables, work, f"file://{folder}", [pack, pack]).collect()] == ["kept"]


def test_an_unknown_scheme_is_refused_before_anything_is_written(scratch):
    work = os.path.join(scratch, "never-made")
    with pytest.raises(ValueError):
        store_sync.sync_exports({}, work, "ftp://host/folder", [])
    assert not os.path.exists(work)
