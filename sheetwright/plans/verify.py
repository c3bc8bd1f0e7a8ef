"""Read written workbooks back and check them against what the plan says they hold.

Executors parse every listed file as a stream (``xlsx_reader.read_back``) into
one record per sheet and one per sheet row. Spark then rebuilds what each file
should hold from the source tables (sheet names in tab order, header and body
cells in row order, widths, heights, styles, table range and view) and joins
the two on (file, tab, row). Rows are keyed by their number, so a large
workbook is spread over many tasks by the join; nothing is collected.

Per request the result says whether the file exists and opens, whether its
sheet names and order are right, whether every cell is right, and whether the
layout is right. Files in the folder that the manifest does not list are
written to a side table.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwright.functions import naming
from sheetwright.operators import reports
from sheetwright.plans.exports import plan_statuses, written_files
from sheetwright.plans.workbooks import TABLE_STYLE
from sheetwright.sinks.xlsx import column_letters
from sheetwright.session import stage
from sheetwright.sources.tables import REPORT_COLUMNS, REPORT_KEY
from sheetwright.sources.xlsx_reader import READ_BACK_SCHEMA, read_back

# Style signatures (fill/font colour/bold/vertical alignment) of the three kinds of rows.
HEADER_STYLE = "FF0000/FFFFFF/1/"
DATA_STYLE = "//0/top"
MESSAGE_STYLE = "FFFF00/FF0000/1/top"

META_SCHEMA = (
    "widths array<double>, frozen_rows int, selected string, "
    "table struct<name:string, ref:string, style:string, columns:array<string>>"
)


def _by_source(values: dict[str, Column]) -> Column:
    out = None
    for source, v in values.items():
        out = F.when(F.col("source_table") == source, v) if out is None else out.when(F.col("source_table") == source, v)
    return out


def _headers() -> Column:
    return _by_source({s: F.array(*[F.lit(c) for c in cols]) for s, cols in REPORT_COLUMNS.items()})


def _last_letters() -> Column:
    return _by_source({s: F.lit(column_letters(len(cols))) for s, cols in REPORT_COLUMNS.items()})


def _expected_rows(tables: dict[str, DataFrame], plan: DataFrame) -> DataFrame:
    """(wb, tab_no, row_no, cells, height, styles) every written sheet should hold, header included."""
    header_cells = F.transform(_headers(), lambda h: F.struct(F.lit("text").alias("kind"),
                                                              F.lit(None).cast("double").alias("num"),
                                                              h.alias("text")))
    header = plan.select("wb", "tab_no", F.lit(0).alias("row_no"), header_cells.alias("cells"),
                         F.lit(None).cast("double").alias("height"),
                         F.array_repeat(F.lit(HEADER_STYLE), F.col("n_cols")).alias("styles"))
    frames = [header]
    for source, cols in REPORT_COLUMNS.items():
        df = tables[source]
        targets = plan.where(F.col("source_table") == source).select(*REPORT_KEY, "wb", "tab_no", "is_message")
        rows = df.join(targets.select(*REPORT_KEY), REPORT_KEY, "left_semi")
        n = reports.numbered(rows, source).join(targets, REPORT_KEY)
        tall = reports.tall_flag(df, cols)
        style = F.when((F.col("row_no") == 1) & F.col("is_message"), F.lit(MESSAGE_STYLE)).otherwise(F.lit(DATA_STYLE))
        frames.append(n.select("wb", "tab_no", "row_no", reports.cells_array(df, cols).alias("cells"),
                               F.when(tall, F.lit(15.0)).alias("height"),
                               F.array_repeat(style, len(cols)).alias("styles")))
    return reduce(lambda a, b: a.unionByName(b), frames)


def _names(df: DataFrame) -> DataFrame:
    """Per workbook: its (tab_no, sheet_name) pairs in tab order."""
    return df.groupBy("wb").agg(F.sort_array(F.collect_list(F.struct("tab_no", "sheet_name"))).alias("names"))


def _flag(c: str) -> Column:
    return F.coalesce(F.col(c) == 1, F.lit(False))


def verify_written_workbooks(tables: dict[str, DataFrame], out_dir: str, manifest: DataFrame,
                             unlisted_path: str, today=naming.DEFAULT_TODAY,
                             pack_name: str = naming.DEFAULT_PACK_NAME, sheets: DataFrame | None = None) -> DataFrame:
    """One row per ``ok`` manifest row: request_id, file_name, exists, sheets_ok, cells_ok, layout_ok.

    ``manifest`` is the export's manifest and ``today``/``pack_name`` must be
    the export's. Files present in ``out_dir`` but missing from the manifest
    are written to ``unlisted_path``. ``sheets`` may carry the laid-out sheets
    that ``plan_statuses`` gave for the export.
    """
    from pyspark import cloudpickle

    from sheetwright.sources import xlsx_reader

    # Executors get the reader's code with the task, so they need no installed package.
    cloudpickle.register_pickle_by_value(xlsx_reader)
    spark = manifest.sparkSession
    ok = manifest.where(F.col("status") == "ok").select("request_id", F.col("file_name").alias("wb"))
    ok = stage(ok, "verified_files")
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = ok.select("wb", F.concat(F.lit(out_dir.rstrip("/") + "/"), F.col("wb")).alias("path"))
    recs = stage(files.repartition(n_parts, "wb").mapInArrow(read_back, READ_BACK_SCHEMA), "read_back")

    if sheets is None:
        _, sheets = plan_statuses(tables, today, include_invalid=True, pack_name=pack_name)
    plan = sheets.join(ok, "request_id").select(
        "request_id", "wb", F.col("tab_no").cast("int").alias("tab_no"), "report_code", "source_table",
        "sheet_name", "widths", "n_rows", "is_message", "n_cols")

    # Sheet names and order.
    # The few sheet records lie among those of all rows, so they are picked out once.
    got_sheets = stage(recs.where(F.col("rec") == "sheet").select("wb", "tab_no", "sheet_name", "is_active", "meta"), "read_sheets")
    sheets_ok = _names(plan).alias("w").join(_names(got_sheets).alias("g"), "wb", "left").select(
        "wb", F.coalesce(F.col("w.names") == F.col("g.names"), F.lit(False)).alias("sheets_ok"))

    # Sheet-level layout.
    meta = F.from_json(F.col("meta"), META_SCHEMA)
    g = got_sheets.select("wb", "tab_no", F.col("is_active").alias("g_active"), meta.alias("m"))
    ref = F.concat(F.lit("A1:"), _last_letters(), (F.greatest(F.col("n_rows"), F.lit(1)) + 1).cast("string"))
    sheet_layout = plan.join(g, ["wb", "tab_no"], "left").select(
        "wb",
        F.coalesce(
            (F.col("m.widths") == F.transform("widths", lambda w: w.cast("double")))
            & (F.col("m.table.name") == F.concat(F.lit("Table"), F.col("tab_no").cast("string")))
            & (F.col("m.table.style") == F.lit(TABLE_STYLE))
            & (F.col("m.table.ref") == ref)
            & (F.col("m.table.columns") == _headers())
            & (F.col("m.frozen_rows") == 1)
            & (F.col("m.selected") == "A1")
            & (F.col("g_active") == (F.col("tab_no") == 1)),
            F.lit(False),
        ).alias("ok"),
    ).groupBy("wb").agg(F.min(F.col("ok").cast("int")).alias("sheet_layout_ok"))

    # Rows: cells, heights and styles.
    want = _expected_rows(tables, plan).alias("e")
    got = recs.where(F.col("rec") == "row").select("wb", "tab_no", "row_no", "cells", "height", "styles").alias("g")
    cmp = want.join(got, ["wb", "tab_no", "row_no"], "full_outer").select(
        "wb",
        F.col("e.cells").eqNullSafe(F.col("g.cells")).cast("int").alias("cell_ok"),
        (F.col("e.height").eqNullSafe(F.col("g.height")) & F.col("e.styles").eqNullSafe(F.col("g.styles"))
         & F.col("e.cells").isNotNull() & F.col("g.cells").isNotNull()).cast("int").alias("row_layout_ok"),
    )
    rows_ok = cmp.groupBy("wb").agg(F.min("cell_ok").alias("cells_ok"), F.min("row_layout_ok").alias("row_layout_ok"))

    opened = got_sheets.select("wb", F.lit(1).alias("opened")).distinct()

    unlisted = written_files(spark, out_dir).select("wb").join(
        manifest.select(F.col("file_name").alias("wb")), "wb", "left_anti")
    unlisted.write.mode("overwrite").parquet(unlisted_path)

    return (
        ok.join(opened, "wb", "left").join(sheets_ok, "wb", "left").join(sheet_layout, "wb", "left")
        .join(rows_ok, "wb", "left")
        .select("request_id", F.col("wb").alias("file_name"), _flag("opened").alias("exists"),
                F.coalesce("sheets_ok", F.lit(False)).alias("sheets_ok"), _flag("cells_ok").alias("cells_ok"),
                (_flag("sheet_layout_ok") & _flag("row_layout_ok")).alias("layout_ok"))
    )


def manifest_folder(out_dir: str) -> str:
    """Where an export job keeps its manifest table."""
    return os.path.join(out_dir, "_manifest", "manifest")
