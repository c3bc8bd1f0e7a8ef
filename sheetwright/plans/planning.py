"""Plans computed before anything is written: sheets, sizes, names and checks.

All of these work on the small side of the data (requests, catalog, one row per
report) except the per-report summaries, which are grouped aggregations over
the row tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwright.functions import cells, naming
from sheetwright.operators import reports
from sheetwright.operators import requests as req
from sheetwright.plans.exports import clash_groups, packed_tabs, planned_requests, planned_sheets
from sheetwright.sinks.xlsx import column_letters
from sheetwright.session import stage
from sheetwright.sources.tables import REPORT_COLUMNS, REPORT_KEY


def report_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """Per report: source, n_rows and the first row's message flag."""
    frames = []
    for source in REPORT_COLUMNS:
        df = tables[source]
        first = reports.first_rows(df, source)
        prof = reports._profile_of(F.col("first"), df, REPORT_COLUMNS[source])
        frames.append(first.select(F.lit(source).alias("source"), *REPORT_KEY, "n_rows", prof[2], prof[1]))
    return reduce(lambda a, b: a.unionByName(b), frames)


def _n_cols() -> F.Column:
    expr = F.lit(None).cast("int")
    for source, cols in REPORT_COLUMNS.items():
        expr = F.when(F.col("source_table") == source, F.lit(len(cols))).otherwise(expr)
    return expr


def _last_letters() -> F.Column:
    expr = F.lit(None).cast("string")
    for source, cols in REPORT_COLUMNS.items():
        expr = F.when(F.col("source_table") == source, F.lit(column_letters(len(cols)))).otherwise(expr)
    return expr


def sheets_with_profiles(tables: dict[str, DataFrame], today=naming.DEFAULT_TODAY) -> DataFrame:
    """Every sheet of every live valid request, with its report's size and message flag."""
    planned = planned_requests(tables, today)
    sheets = planned_sheets(planned, tables["report_catalog"])
    prof = report_profiles(tables).withColumnRenamed("source", "source_table")
    return sheets.join(prof, ["source_table", *REPORT_KEY], "left").withColumn(
        "n_rows", F.coalesce("n_rows", F.lit(0)).cast("long")).withColumn(
        "is_message", F.coalesce("is_message", F.lit(False)))


def sheet_layout(tables: dict[str, DataFrame], today=naming.DEFAULT_TODAY) -> DataFrame:
    """Layout record of every sheet: size, table range and name, style, frozen row, active tab, message flag."""
    s = sheets_with_profiles(tables, today)
    ref = F.concat(F.lit("A1:"), _last_letters(), (F.greatest(F.col("n_rows"), F.lit(1)) + 1).cast("string"))
    return s.select(
        "request_id", F.col("tab_no").cast("int"), "report_code", "n_rows", _n_cols().alias("n_cols"),
        ref.alias("table_ref"), F.concat(F.lit("Table"), F.col("tab_no").cast("string")).alias("table_name"),
        F.lit("TableStyleMedium17").alias("table_style"), F.lit(1).alias("frozen_rows"),
        (F.col("tab_no") == 1).alias("is_active"), "is_message")


def pack_tab_plan(tables: dict[str, DataFrame], today=naming.DEFAULT_TODAY) -> DataFrame:
    """Tabs of every live pack request in order, with names, table names and row counts."""
    planned = planned_requests(tables, today).where((F.col("kind") == "pack") & F.col("reason").isNull())
    sheets = planned_sheets(planned, tables["report_catalog"])
    sizes = reports.report_sizes(tables).withColumnRenamed("source", "source_table")
    s = sheets.join(sizes, ["source_table", *REPORT_KEY], "left")
    return s.select(
        "request_id", F.col("tab_no").cast("int"), "report_code", "sheet_name",
        F.concat(F.lit("Table"), F.col("tab_no").cast("string")).alias("table_name"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), (F.col("tab_no") == 1).alias("is_active"))


def oversize_reports(tables: dict[str, DataFrame], today=naming.DEFAULT_TODAY,
                     limit: int = cells.MAX_DATA_ROWS) -> DataFrame:
    """Sheets of live valid requests that exceed the row or column limit."""
    planned = planned_requests(tables, today)
    sheets = planned_sheets(planned, tables["report_catalog"])
    sizes = reports.report_sizes(tables).withColumnRenamed("source", "source_table")
    s = sheets.join(sizes, ["source_table", *REPORT_KEY], "left").withColumn("n_cols", _n_cols())
    s = s.withColumn("n_rows", F.coalesce("n_rows", F.lit(0)).cast("long"))
    return s.where((F.col("n_rows") > limit) | (F.col("n_cols") > cells.MAX_COLUMNS)).select(
        "request_id", F.col("tab_no").cast("int"), "report_code", "n_rows", "n_cols")


def empty_reports(tables: dict[str, DataFrame], today=naming.DEFAULT_TODAY) -> DataFrame:
    """Requested sheets whose source table holds no row for them."""
    planned = planned_requests(tables, today)
    sheets = planned_sheets(planned, tables["report_catalog"])
    present = reports.report_sizes(tables).select(F.col("source").alias("source_table"), *REPORT_KEY)
    return sheets.join(present, ["source_table", *REPORT_KEY], "left_anti").select(
        "request_id", F.col("tab_no").cast("int"), "report_code", "source_table")


def orphan_report_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Reports whose request_id appears in no request row at all."""
    known = tables["export_requests"].select("request_id").distinct()
    return reports.report_sizes(tables).join(known, "request_id", "left_anti").select(
        "source", *REPORT_KEY, "n_rows")


def stack_tabs(tables: dict[str, DataFrame], today=naming.DEFAULT_TODAY) -> DataFrame:
    """Rows of every live pack's tabs, tagged with tab_no, cells as typed structs.

    Only rows of packed reports of pack requests are numbered: the rows are
    first reduced with a semi join on the (small) tab plan.
    """
    planned = planned_requests(tables, today).where((F.col("kind") == "pack") & F.col("reason").isNull())
    sheets = stage(planned_sheets(planned, tables["report_catalog"]), "pack_sheets")
    frames = []
    for source, cols in REPORT_COLUMNS.items():
        df = tables[source]
        targets = sheets.where(F.col("source_table") == source).select(*REPORT_KEY, "tab_no")
        rows = df.join(targets.select(*REPORT_KEY), REPORT_KEY, "left_semi")
        n = reports.numbered(rows, source).join(targets, REPORT_KEY)
        frames.append(n.select("request_id", F.col("tab_no").cast("int"), "report_code", "row_no",
                               reports.cells_array(df, cols).alias("cells")))
    return reduce(lambda a, b: a.unionByName(b), frames)


def file_name_clashes(tables: dict[str, DataFrame], today=naming.DEFAULT_TODAY) -> DataFrame:
    """Live valid requests whose safe file name is shared, ignoring case, with another."""
    g = clash_groups(planned_requests(tables, today))
    return g.where(F.col("group_size") > 1).select("request_id", "safe_name", "clash_key", "group_size")


def safe_file_names(tables: dict[str, DataFrame], today=naming.DEFAULT_TODAY) -> DataFrame:
    """Live valid requests with their file name and the name made safe to write."""
    p = planned_requests(tables, today).where(F.col("reason").isNull())
    return p.select("request_id", "kind", "file_name", "safe_name")


def request_file_names(tables: dict[str, DataFrame], kind: str, today=naming.DEFAULT_TODAY,
                       pack_name: str = naming.DEFAULT_PACK_NAME) -> DataFrame:
    """File names of every request row of one kind (all versions, repeats kept)."""
    r = tables["export_requests"]
    if kind == "single":
        cat = req.catalog_codes(tables["report_catalog"].select(F.col("report_code").alias("_c"), "report_name"))
        r = r.where(F.col("kind") == "single").join(cat, r["report_code"] == cat["_c"])
        stem = naming.report_file_stem(F.col("report_name"), F.col("run_date"), F.col("run_date2"),
                                       F.col("product_category"), today)
    else:
        r = r.where(F.col("kind") == "pack")
        stem = naming.pack_file_stem(F.col("run_date"), F.col("run_date2"), F.col("product_category"),
                                     today, pack_name)
    return r.select("request_id", "product_category", stem.alias("stem"),
                    naming.xlsx_name(stem).alias("file_name"))


def tab_names(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("pack_position").isNotNull()).select(
        "report_code", "pack_position", naming.tab_name(F.col("report_name")).alias("tab_name"))


def unique_tab_names(catalog: DataFrame) -> DataFrame:
    return packed_tabs(catalog).select("report_code", "tab_no", "sheet_name")
