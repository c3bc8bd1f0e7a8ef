"""Plan checks: cells stay in the JVM, scans read only what they need, row numbering and
layouts avoid one-task and sort-based plans."""

from __future__ import annotations

import contextlib
import io
import os

from pyspark.sql import functions as F

from sheetwright import jobs
from sheetwright.plans.workbooks import SheetRows, sheet_layouts
from sheetwright.sources.tables import read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_cells_stay_in_the_jvm(spark, data_dir):
    plan = _plan(jobs.body_cells(spark, os.path.join(data_dir, "sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas"):
        assert python_node not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.period_label(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<request_id:bigint,run_date:timestamp_ntz,run_date2:timestamp_ntz>" in plan


def test_filters_reach_the_scan(spark, data_dir):
    log = read_table(spark, os.path.join(data_dir, "sf0.001"), "export_attempts")
    plan = _plan(log.where(F.col("ended_at").isNull()).select("attempt_id"))
    assert "PushedFilters: [IsNull(ended_at)]" in plan


def test_row_numbers_never_use_one_partition(spark, data_dir):
    numbered = jobs.report_rows(spark, os.path.join(data_dir, "sf0.001"))
    assert "SinglePartition" not in _plan(numbered)
    # The range-partitioned rows are written once, a file for each partition that has rows.
    split = [f for f in numbered.inputFiles() if "numbered_rows" in f]
    assert len(split) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_layouts_use_hash_aggregation(spark, data_dir):
    orders = read_table(spark, os.path.join(data_dir, "sf0.001"), "orders")
    rows = orders.withColumn("year", F.year("o_orderdate"))
    plan = _plan(sheet_layouts(SheetRows("o", rows, ["year"], orders.columns, ["o_orderkey"])))
    blocks = [b for b in plan.split("\n\n") if b.startswith("(")]
    hashed = [b for b in blocks if ") HashAggregate" in b.splitlines()[0]]
    sorted_ = [b for b in blocks if ") SortAggregate" in b.splitlines()[0]]
    # Counts and widths are hash-aggregated; only the first-row struct minimum over tied rows is sort-based.
    assert any("count(" in b and "max(" in b for b in hashed)
    assert sorted_ and all("count(" not in b and "max(" not in b and "min(struct" in b for b in sorted_)


def test_writer_input_is_built_in_the_jvm(spark, data_dir):
    from sheetwright.plans.workbooks import _row_records

    orders = read_table(spark, os.path.join(data_dir, "sf0.001"), "orders")
    rows = orders.withColumn("year", F.year("o_orderdate"))
    src = SheetRows("o", rows, ["year"], orders.columns, ["o_orderkey"])
    sheets = sheet_layouts(src).select("year", F.lit("w.xlsx").alias("wb"), F.lit(1).alias("tab_no"))
    plan = _plan(_row_records(0, src, sheets))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas"):
        assert python_node not in plan
