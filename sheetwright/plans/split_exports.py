"""Write workbooks that are too long for their sheets as several numbered ones.

Rows are numbered in export order, and part ``k`` of a workbook takes the ``k``-th run of ``max_rows`` rows from each
of its sheets. Each part is a workbook of its own, with layouts fitted to its own rows.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwright.functions import cells, naming
from sheetwright.operators.numbering import number_rows
from sheetwright.operators.reports import export_order
from sheetwright.plans import adhoc_reports
from sheetwright.plans.exports import plan_statuses
from sheetwright.plans.workbooks import SheetRows, attach_layout, sheet_layouts, with_outcome, write_workbooks
from sheetwright.session import stage
from sheetwright.sources.tables import REPORT_COLUMNS, REPORT_KEY


def _parts(n_rows: Column, max_rows: int) -> Column:
    return F.ceil(n_rows / F.lit(max_rows)).cast("int")


def _in_parts(rows: DataFrame, wanted: DataFrame, key: list[str], columns: list[str], max_rows: int) -> DataFrame:
    """The rows of the ``wanted`` reports with ``part_no``; no other rows are numbered."""
    numbered = number_rows(rows.join(wanted.select(*key).distinct(), key, "left_semi"), key, export_order(columns))
    return numbered.withColumn("part_no", _parts(F.col("row_no"), max_rows)).drop("row_no")


def _named_parts(workbooks: DataFrame) -> DataFrame:
    """One row per part of each workbook (``wb``, ``stem`` and ``n_parts``), which gets its number in both names."""
    parts = workbooks.select("*", F.explode(F.sequence(F.lit(1), F.col("n_parts"))).alias("part_no"))
    number = F.concat(F.lit("_"), F.col("part_no").cast("string"))
    name = F.concat(F.regexp_replace("wb", r"\.xlsx$", ""), number, F.lit(".xlsx"))
    return parts.withColumn("wb", name).withColumn("stem", F.concat("stem", number))


def _request_parts(tables: dict[str, DataFrame], today, max_rows: int) -> list[tuple[SheetRows, DataFrame]]:
    status, sheets = plan_statuses(tables, today, limit=max_rows)
    long = status.where("planned_status = 'too_large'").select("request_id", "kind", "stem", F.col("safe_name").alias("wb"))
    longest = sheets.groupBy("request_id").agg(_parts(F.max("n_rows"), max_rows).alias("n_parts"))
    workbooks = stage(_named_parts(long.join(longest, "request_id")), "workbook_parts")
    own_name = naming.legal_sheet_name(naming.sheet_name(F.col("stem")))
    planned = sheets.select("request_id", "tab_no", "report_code", "source_table", "sheet_name").join(workbooks, "request_id")
    planned = planned.select(
        F.lit("request").alias("source"), F.col("request_id").alias("id"), "*",
        F.when(F.col("kind") == "single", own_name).otherwise(F.col("sheet_name")).alias("own_name"),
        F.concat(F.lit("Table"), F.col("tab_no").cast("string")).alias("table_name"), (F.col("tab_no") == 1).alias("is_active"),
    ).drop("sheet_name").withColumnRenamed("own_name", "sheet_name")
    found = []
    for name, columns in REPORT_COLUMNS.items():
        own = planned.where(F.col("source_table") == name)
        rows = _in_parts(tables[name], own, REPORT_KEY, columns, max_rows)
        src = SheetRows(name, rows, [*REPORT_KEY, "part_no"], columns, ["row_seq"])
        found.append((src, stage(attach_layout(own, sheet_layouts(src), src.key, columns), "part_layouts")))
    return found


def _adhoc_parts(tables: dict[str, DataFrame], today, max_rows: int) -> list[tuple[SheetRows, DataFrame]]:
    planned = adhoc_reports.plan_reports(tables, today, max_rows)
    long = planned.where((F.col("planned_status") == "too_large") & (F.col("n_cols") <= cells.MAX_COLUMNS))
    workbooks = long.select("report_id", "headers", "wb", F.col("_stem").alias("stem"), _parts(F.col("n_rows"), max_rows).alias("n_parts"))
    sheets = _named_parts(workbooks).select(
        F.lit("adhoc").alias("source"), F.col("report_id").alias("id"), "*", F.lit(1).alias("tab_no"), F.lit("Table1").alias("table_name"),
        F.lit(True).alias("is_active"), naming.legal_sheet_name(naming.sheet_name(F.col("stem"))).alias("sheet_name"),
    )
    rows = _in_parts(adhoc_reports.data_rows(tables, long), long, ["report_id"], ["cells"], max_rows)
    src = adhoc_reports.ListRows("adhoc_rows", rows, ["report_id", "part_no"])
    return [(src, stage(adhoc_reports.lay_out(sheets, src), "part_layouts"))]


def split_oversize_exports(tables: dict[str, DataFrame], out_dir: str, today=naming.DEFAULT_TODAY,
                           max_rows: int = cells.MAX_DATA_ROWS) -> DataFrame:
    """Write every workbook with a sheet of over ``max_rows`` data rows in parts; return one row per part.

    Takes the workbooks of live requests (``source`` is ``request``) and of ad hoc reports (``adhoc``) that would be written but for their
    length. A sheet without rows in a part is there with its header only. Returns ``source``, ``id``, ``part_no``, ``n_parts``,
    ``n_rows``, ``file_name``, ``status`` and ``message``. Read in order, the parts hold every row once.
    """
    if not 0 < max_rows <= cells.MAX_DATA_ROWS:
        raise ValueError(f"a sheet holds 1 to {cells.MAX_DATA_ROWS} data rows")
    parts = _request_parts(tables, today, max_rows) + _adhoc_parts(tables, today, max_rows)
    written = write_workbooks(parts, out_dir, os.path.join(out_dir, "_manifest", "_written"))
    names = ["source", "id", "part_no", "n_parts", "wb"]
    sheets = reduce(DataFrame.unionByName, [sheets.select(*names, "n_rows") for _, sheets in parts])
    workbooks = sheets.groupBy(*names).agg(F.sum("n_rows").alias("n_rows")).withColumn("planned_status", F.lit("ok"))
    path = os.path.join(out_dir, "_manifest", "manifest")
    manifest = with_outcome(workbooks, written).withColumnRenamed("wb", "file_name")
    manifest.write.mode("overwrite").parquet(path)
    return workbooks.sparkSession.read.parquet(path)
