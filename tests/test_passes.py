"""How often the exports compute their input rows, and that odd keys and ties keep their workbooks."""

from __future__ import annotations

import os
import tempfile

from sheetwright import jobs
from sheetwright.plans import exports


def counted(df):
    """``df`` and a counter of the rows computed from it, which no plan can prune."""
    passed = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            passed.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), passed


def test_a_verified_export_lays_out_its_rows_once(spark, data_dir, monkeypatch):
    load, passed = exports.load_tables, {}

    def load_counted(*where):
        tables = load(*where)
        for name in ("case_rows", "sla_summary_rows"):
            rows, passed[name] = counted(tables[name])
            tables[name] = rows
        return tables

    monkeypatch.setattr(exports, "load_tables", load_counted)
    base = os.path.join(data_dir, "sf0.001")
    checked = jobs.verify_written_workbooks(spark, base).collect()
    assert checked and all(r.exists and r.sheets_ok and r.cells_ok and r.layout_ok for r in checked)
    # Two passes lay out the rows and one writes them; numbering them for the check samples them first.
    assert {name: n.value / load(spark, base)[name].count() for name, n in passed.items()} == {"case_rows": 5, "sla_summary_rows": 5}
