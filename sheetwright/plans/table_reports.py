"""Write several tables in one run, each as one workbook per key, with one manifest for all."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetwright.functions import cells, naming
from sheetwright.plans.keyed_reports import with_names, with_planned_status
from sheetwright.plans.workbooks import SheetRows, sheet_layouts, write_workbooks
from sheetwright.session import stage
from sheetwright.sources.tables import read_table

KEY = ["_key_1", "_key_2"]


@dataclass(frozen=True)
class TableReport:
    """How one table becomes workbooks.

    ``key`` holds one or two expressions over the rows; each of their values, null included, gets a workbook.
    ``day`` (the period's start and end) and ``category`` are expressions over the keys
    as text, ``_key_1`` and ``_key_2``. Rows that tie in ``order`` follow all other columns.
    """

    name: str
    rows: DataFrame
    key: list[Column]
    order: list[str]
    category: Column
    day: Column | None = None

    def sheet_rows(self) -> SheetRows:
        """The rows with their keys as text, and lists as JSON text."""
        keys = [k.cast("string") for k in self.key] + [F.lit(None).cast("string")] * (len(KEY) - len(self.key))
        lists = [f.name for f in self.rows.schema.fields if isinstance(f.dataType, T.ArrayType)]
        rows = self.rows.withColumns(dict(zip(KEY, keys, strict=True)))
        rows = rows.withColumns({c: F.to_json(c) for c in lists}) if lists else rows
        return SheetRows(self.name, rows, KEY, self.rows.columns, self.order)


def export_tables(reports: list[TableReport], out_dir: str, today=naming.DEFAULT_TODAY,
                  limit: int = cells.MAX_DATA_ROWS) -> DataFrame:
    """Write every workbook of ``reports``; return report_name, key_1, key_2, file_name, n_rows and status.

    File names must differ, ignoring case, over all reports; those that don't are ``duplicate_name`` and not
    written, nor are those of more than ``limit`` rows (``too_large``). The manifest is also kept in ``out_dir``.
    """
    none = F.lit(None).cast("timestamp_ntz")
    sources = [r.sheet_rows() for r in reports]
    named = []
    for i, (report, src) in enumerate(zip(reports, sources, strict=True)):
        day = none if report.day is None else report.day
        stem = naming.report_file_stem(F.lit(report.name), day, day, report.category, today)
        named.append(with_names(sheet_layouts(src), stem).withColumns(
            {"report_name": F.lit(report.name), "part": F.lit(i), "n_cols": F.lit(len(src.columns))}))
    sheets = stage(with_planned_status(reduce(DataFrame.unionByName, named), limit), "table_sheets")
    fit = sheets.where(F.col("planned_status") == "ok")
    folder = os.path.join(out_dir, "_manifest")
    parts = [(src, fit.where(F.col("part") == i)) for i, src in enumerate(sources)]
    written = write_workbooks(parts, out_dir, os.path.join(folder, "_written")).select("wb", "status")
    status = F.when(F.col("planned_status") != "ok", F.col("planned_status")).otherwise(
        F.coalesce("status", F.lit("write_error")))
    manifest = sheets.join(written, "wb", "left").select(
        "report_name", F.col("_key_1").alias("key_1"), F.col("_key_2").alias("key_2"), F.col("wb").alias("file_name"),
        "n_rows", status.alias("status"))
    manifest.write.mode("overwrite").parquet(os.path.join(folder, "manifest"))
    return sheets.sparkSession.read.parquet(os.path.join(folder, "manifest"))


def default_reports(spark: SparkSession, base_dir: str) -> list[TableReport]:
    """Events by day and type, parts by brand, suppliers by nation and embeddings by label."""
    table = lambda name: read_table(spark, base_dir, name)
    first, second = F.col("_key_1"), F.col("_key_2")
    return [
        TableReport("Events", table("events"), [F.to_date("ts"), F.col("event_type")], ["ts"], second,
                    F.to_timestamp_ntz(F.to_date(first))),
        TableReport("Parts", table("part"), [F.col("p_brand")], ["p_partkey"], first),
        TableReport("Suppliers", table("supplier"), [F.col("s_nationkey")], ["s_suppkey"], first),
        TableReport("Embeddings", table("embeddings"), [F.col("label")], ["vec_id"], first),
    ]
