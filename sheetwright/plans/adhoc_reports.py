"""Export reports whose columns come with their data, so that each can have its own.

A report's rows hold their cells as one list of texts. The row with ``row_seq`` 0 names the columns, and
the others are data. Layouts, names and limits are those of all single-sheet reports; only the header
has to be checked first, since no schema vouches for it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetwright.functions import cells, naming
from sheetwright.operators.first_rows import first_in_order
from sheetwright.plans.keyed_reports import with_names, with_planned_status
from sheetwright.plans.workbooks import WIDTH_OVERRIDE, SheetRows, with_outcome, write_workbooks
from sheetwright.session import stage

TEXT = T.StringType()


class ListRows(SheetRows):
    """Rows with all exported values in one list of texts; the sheet plan names the columns in ``headers``."""

    def __init__(self, label: str, rows: DataFrame, key: list[str]):
        super().__init__(label, rows, key, ["cells"], ["row_seq"])

    def headers(self) -> Column:
        return F.col("headers")

    def rendered(self, values: list[Column]) -> tuple[Column, Column, Column]:
        (row,) = values
        tall = F.exists(row, lambda c: cells.has_line_feed(c, TEXT))
        escape = F.concat_ws("", row).rlike(cells.ESCAPE_NEEDED)
        return tall, escape, F.array_join(F.transform(row, lambda c: cells.cell_xml(c, TEXT)), "")


def lay_out(sheets: DataFrame, src: ListRows) -> DataFrame:
    """Add to each sheet (``src.key`` and ``headers``) its layout and ``longest``, the most cells in one of its rows.

    Every column is measured on its own, so neither a wide report nor a long one is gathered in one place.
    """
    rows, key = src.rows, src.key
    sizes = rows.groupBy(*key).agg(F.count("*").alias("n_rows"), F.max(F.size("cells")).alias("longest"))
    texts = rows.select(*key, F.posexplode("cells").alias("at", "text"))
    over = F.coalesce(cells.over_cell_limit(F.col("text")), F.lit(False)).cast("bigint")
    columns = texts.groupBy(*key, "at").agg(
        F.max(cells.longest_line(cells.cut_text(F.col("text")))).alias("line"), F.sum(over).alias("over"),
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(8).cast("long")).alias("size"))
    fitted = columns.groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct("at", "line"))).alias("_fit"), F.sum("over").alias("n_truncated"),
        F.sum("size").alias("est_bytes"))
    first = first_in_order(rows, key, ["row_seq", "cells"], out="_first")
    laid = sheets.join(sizes, key, "left").join(fitted, key, "left").join(first, key, "left")

    probed = F.slice(F.col("_first.cells"), F.lit(1), F.greatest(F.size("headers") - 1, F.lit(0)))
    places = F.transform(probed, lambda c, i: F.when(cells.is_filled(c, TEXT), i + 1).otherwise(0))
    laid = laid.withColumn("_filled", F.coalesce(F.filter(places, lambda i: i > 0), F.array().cast("array<int>")))
    last = F.coalesce(F.array_max("_filled"), F.lit(0))

    def width(header: Column, i: Column) -> Column:
        line = F.coalesce(F.get("_fit", i)["line"], F.lit(0))
        fit = F.least(F.lit(cells.MAX_WIDTH), F.greatest(F.length(header), line) + cells.WIDTH_PADDING)
        return F.when(i + 1 == last, F.lit(WIDTH_OVERRIDE)).otherwise(fit)

    return laid.select(
        *sheets.columns, F.transform("headers", width).alias("widths"), (F.size("_filled") == 1).alias("is_message"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_rows", "longest", "n_truncated", "est_bytes")),
    )


def data_rows(tables: dict[str, DataFrame], planned: DataFrame) -> DataFrame:
    """The data rows of the ``planned`` reports, short ones filled up with blanks."""
    widths = planned.select("report_id", F.size("headers").alias("_n"))
    rows = tables["adhoc_rows"].where("row_seq > 0").join(widths, "report_id")
    missing = F.array_repeat(F.lit(None).cast("string"), F.col("_n") - F.size("cells"))
    full = F.when(F.size("cells") < F.col("_n"), F.concat("cells", missing)).otherwise(F.col("cells"))
    return rows.select("report_id", "row_seq", full.alias("cells"))


def plan_reports(tables: dict[str, DataFrame], today=naming.DEFAULT_TODAY, limit: int = cells.MAX_DATA_ROWS) -> DataFrame:
    """One row per ad hoc report with its names, headers, layout and ``planned_status``.

    A report is ``invalid`` if it has no header row, a header is null, empty or repeated ignoring case, or a data row is longer than
    the header. Invalid reports have no file name and clash with none.
    """
    rows = tables["adhoc_rows"]
    headers = rows.where("row_seq = 0").select("report_id", F.col("cells").alias("headers"))
    sheets = tables["adhoc_reports"].join(headers, "report_id", "left").withColumn(
        "headers", F.coalesce("headers", F.array().cast("array<string>")))
    sheets = lay_out(sheets, ListRows("adhoc_rows", rows.where("row_seq > 0"), ["report_id"]))
    distinct = F.array_distinct(F.transform("headers", F.lower))
    named = F.forall("headers", lambda h: cells.is_filled(h, TEXT)) & (F.size(distinct) == F.size("headers"))
    valid = named & (F.size("headers") > 0) & (F.col("longest") <= F.size("headers"))
    stem = naming.report_file_stem(F.col("report_name"), F.col("run_date"), F.col("run_date2"), F.col("product_category"), today)
    sheets = with_names(sheets.withColumn("n_cols", F.size("headers")), F.when(valid, stem))
    planned = with_planned_status(sheets, limit)
    status = F.when(F.col("wb").isNull(), F.lit("invalid")).otherwise(F.col("planned_status"))
    return stage(planned.withColumn("planned_status", status), "adhoc_reports")


def export_adhoc_reports(tables: dict[str, DataFrame], out_dir: str, today=naming.DEFAULT_TODAY,
                         limit: int = cells.MAX_DATA_ROWS) -> DataFrame:
    """Write one workbook per row of ``adhoc_reports`` with the columns that its own rows name; return the manifest.

    Returns ``report_id``, ``file_name``, ``n_cols``, ``n_rows``, ``n_truncated``, ``status`` and ``message``. Null, empty and
    missing cells are blank, and all others text.
    """
    planned = plan_reports(tables, today, limit)
    ok = planned.where("planned_status = 'ok'")
    src = ListRows("adhoc_rows", data_rows(tables, ok), ["report_id"])
    written = write_workbooks([(src, ok)], out_dir, os.path.join(out_dir, "_manifest", "_written"))
    manifest = with_outcome(planned, written).select(
        "report_id", F.col("wb").alias("file_name"), "n_cols", "n_rows", "n_truncated", "status", "message")
    path = os.path.join(out_dir, "_manifest", "manifest")
    manifest.write.mode("overwrite").parquet(path)
    return planned.sparkSession.read.parquet(path)
