"""Export jobs driven by the request table.

For every live request the plan works out the file name, the sheets and their
names; the per-sheet layout comes from one aggregation per row table; status
checks (invalid, duplicate name, too large) happen before anything is written;
then the ``ok`` workbooks are written in one pass and the manifest is returned
with one row per live request.

Statuses, in order of precedence:

* ``invalid``: a single request with a null report code or one not in the catalog;
* ``duplicate_name``: another planned workbook has the same safe file name
  ignoring case (neither is written);
* ``too_large``: a sheet has more than 1,048,575 data rows or 16,384 columns;
* ``ok`` when the writer wrote the file, ``write_error`` when it could not.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwright.functions import cells, naming
from sheetwright.operators import requests as req
from sheetwright.plans.workbooks import SheetRows, attach_layout, sheet_figures, sheet_layouts, write_workbooks
from sheetwright.session import stage
from sheetwright.sources.tables import REPORT_COLUMNS, REPORT_KEY, read_table

MANIFEST_COLUMNS = ["request_id", "kind", "file_name", "n_sheets", "n_rows", "n_truncated", "status", "message"]

MESSAGES = {
    "duplicate_name": "another workbook of this run has the same file name ignoring case",
    "too_large": "a sheet has more than 1,048,575 data rows or 16,384 columns",
}


def load_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    names = ["report_catalog", "export_requests", "case_rows", "sla_summary_rows"]
    return {n: read_table(spark, base_dir, n) for n in names}


def packed_tabs(catalog: DataFrame) -> DataFrame:
    """Tabs of the pack: packed catalog reports in pack_position order, with final sheet names.

    The catalog is a small definitions table, so ranking it in one window is fine.
    """
    from pyspark.sql import Window

    packed = catalog.where(F.col("pack_position").isNotNull()).select(
        "report_code", "report_name", "source_table", "pack_position")
    packed = packed.withColumn("tab_no", F.row_number().over(Window.orderBy("pack_position", "report_code")).cast("int"))
    packed = packed.withColumn("tab_name", naming.tab_name(F.col("report_name")))
    return naming.unique_sheet_names(packed, [], "tab_no", "tab_name")


def planned_requests(tables: dict[str, DataFrame], today=naming.DEFAULT_TODAY,
                     pack_name: str = naming.DEFAULT_PACK_NAME) -> DataFrame:
    """One row per live request: kind, validity reason, file_name (as built) and safe_name."""
    live = req.with_validity(req.live_requests(tables["export_requests"]), tables["report_catalog"])
    single_stem = naming.report_file_stem(F.col("report_name"), F.col("run_date"), F.col("run_date2"),
                                          F.col("product_category"), today)
    pack_stem = naming.pack_file_stem(F.col("run_date"), F.col("run_date2"), F.col("product_category"),
                                      today, pack_name)
    stem = F.when(F.col("reason").isNotNull(), F.lit(None)).when(F.col("kind") == "pack", pack_stem).otherwise(single_stem)
    return live.withColumn("stem", stem).withColumn("file_name", naming.xlsx_name(F.col("stem"))).withColumn(
        "safe_name", naming.safe_file_name(F.col("file_name")))


def planned_sheets(planned: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per sheet of a valid live request: request_id, tab_no, report_code, source_table, sheet_name."""
    valid = planned.where(F.col("reason").isNull())
    singles = valid.where(F.col("kind") == "single").select(
        "request_id", F.lit(1).alias("tab_no"), "report_code", "source_table",
        naming.legal_sheet_name(naming.sheet_name(F.col("stem"))).alias("sheet_name"))
    packs = _expand_packs(valid.where(F.col("kind") == "pack").select("request_id"), catalog)
    return singles.unionByName(packs)


def _expand_packs(pack_requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Give every pack request the pack's tabs.

    The tabs come from the report catalog, a small definitions table; they are
    read once and attached to each pack
    request as a literal array that is exploded, so no join is needed.
    """
    tabs = packed_tabs(catalog).orderBy("tab_no").collect()
    tab_array = F.array(*[
        F.struct(F.lit(t["tab_no"]).cast("int").alias("tab_no"), F.lit(t["report_code"]).alias("report_code"),
                 F.lit(t["source_table"]).alias("source_table"), F.lit(t["sheet_name"]).alias("sheet_name"))
        for t in tabs
    ]) if tabs else F.array().cast("array<struct<tab_no:int,report_code:string,source_table:string,sheet_name:string>>")
    t = pack_requests.select("request_id", F.explode(tab_array).alias("x"))
    return t.select("request_id", "x.tab_no", "x.report_code", "x.source_table", "x.sheet_name")


def clash_groups(planned: DataFrame) -> DataFrame:
    """Valid planned workbooks with the number of workbooks sharing their clash key."""
    valid = planned.where(F.col("reason").isNull()).withColumn("clash_key", naming.clash_key(F.col("safe_name")))
    sizes = valid.groupBy("clash_key").agg(F.count(F.lit(1)).alias("group_size"))
    return valid.join(sizes, "clash_key")


def _sources(tables: dict[str, DataFrame]) -> dict[str, SheetRows]:
    return {
        name: SheetRows(name, tables[name], REPORT_KEY, REPORT_COLUMNS[name], ["row_seq"])
        for name in REPORT_COLUMNS
    }


def report_layouts(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Layout record of every report of each row table (see ``sheet_layouts``)."""
    return {name: sheet_layouts(src, stage(sheet_figures(src), "sheet_figures")) for name, src in _sources(tables).items()}


def plan_statuses(tables: dict[str, DataFrame], today=naming.DEFAULT_TODAY,
                  kinds: tuple[str, ...] = ("single", "pack"), include_invalid: bool = False,
                  pack_name: str = naming.DEFAULT_PACK_NAME,
                  limit: int = cells.MAX_DATA_ROWS,
                  layouts: dict[str, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """The status every live request would get before writing, and the laid-out sheets.

    Returns ``(status, sheets)``: one row per live request of ``kinds`` (plus the
    invalid ones when ``include_invalid``) with ``planned_status``, counts and
    names; and one row per sheet of a valid request with its layout. Both are
    staged as tables, since the writers and the manifest read them again.
    ``layouts`` may carry report layouts computed earlier (``report_layouts``).
    """
    planned = planned_requests(tables, today, pack_name)
    valid = F.col("reason").isNull()
    planned = planned.where((F.col("kind").isin(*kinds) & valid) | (~valid & F.lit(include_invalid)))
    planned = stage(planned, "planned_requests")

    sheets = planned_sheets(planned, tables["report_catalog"])
    layouts = layouts or report_layouts(tables)
    laid = []
    for name, src in _sources(tables).items():
        layout = layouts[name]
        s = sheets.where(F.col("source_table") == name)
        laid.append(attach_layout(s, layout, REPORT_KEY, src.columns).withColumn(
            "n_cols", F.lit(len(src.columns))))
    sheets_laid = stage(reduce(lambda a, b: a.unionByName(b), laid), "sheet_layouts")

    per_request = sheets_laid.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_sheets"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_truncated").alias("n_truncated"),
        F.max(((F.col("n_rows") > limit) | (F.col("n_cols") > cells.MAX_COLUMNS)).cast("int")).alias("_big"),
    )
    clashes = clash_groups(planned).select("request_id", "group_size")
    status = (
        planned.join(per_request, "request_id", "left").join(clashes, "request_id", "left")
        .withColumn("planned_status",
                    F.when(F.col("reason").isNotNull(), F.lit("invalid"))
                    .when(F.col("group_size") > 1, F.lit("duplicate_name"))
                    .when(F.col("_big") == 1, F.lit("too_large"))
                    .otherwise(F.lit("ok")))
    )
    return stage(status, "request_status"), sheets_laid


def export_manifest(status: DataFrame, written: DataFrame) -> DataFrame:
    """One manifest row per request of ``status`` given what the writers reported.

    ``written`` has one row per workbook file the writers handled: ``wb`` (the
    safe file name), ``status`` (``ok`` or ``write_error``) and ``message``.
    A request planned ``ok`` whose file the writers did not report is a
    ``write_error``.
    """
    w = written.select(F.col("wb").alias("_wb"), F.col("status").alias("_ws"), F.col("message").alias("_wm"))
    m = status.join(w, status["safe_name"] == w["_wb"], "left")
    final_status = F.when(F.col("planned_status") != "ok", F.col("planned_status")).otherwise(
        F.coalesce(F.col("_ws"), F.lit("write_error")))
    message = (
        F.when(final_status == "ok", F.lit(None).cast("string"))
        .when(final_status == "invalid", F.col("reason"))
        .when(final_status == "write_error", F.coalesce(F.col("_wm"), F.lit("the writer reported no file")))
        .otherwise(F.create_map(*[x for k, v in MESSAGES.items() for x in (F.lit(k), F.lit(v))])[final_status])
    )
    invalid = F.col("reason").isNotNull()
    return m.select(
        "request_id", "kind",
        F.when(invalid, F.lit(None).cast("string")).otherwise(F.col("safe_name")).alias("file_name"),
        F.when(invalid, F.lit(0)).otherwise(F.coalesce("n_sheets", F.lit(0))).cast("int").alias("n_sheets"),
        F.when(invalid, F.lit(0)).otherwise(F.coalesce("n_rows", F.lit(0))).cast("long").alias("n_rows"),
        F.when(invalid, F.lit(0)).otherwise(F.coalesce("n_truncated", F.lit(0))).cast("long").alias("n_truncated"),
        final_status.alias("status"), message.alias("message"),
    )


def sheets_to_write(status: DataFrame, sheets_laid: DataFrame, tables: dict[str, DataFrame],
                    only: DataFrame | None = None) -> list[tuple[SheetRows, DataFrame]]:
    """Writer input: per row table, the sheets of requests planned ``ok`` (and in ``only`` if given)."""
    to_write = status.where(F.col("planned_status") == "ok").select("request_id", F.col("safe_name").alias("wb"))
    if only is not None:
        to_write = to_write.join(only.select("request_id"), "request_id", "left_semi")
    parts = []
    for name, src in _sources(tables).items():
        s = sheets_laid.where(F.col("source_table") == name).join(to_write, "request_id").withColumn(
            "table_name", F.concat(F.lit("Table"), F.col("tab_no").cast("string"))).withColumn(
            "is_active", F.col("tab_no") == 1)
        parts.append((src, s))
    return parts


def export_requests(tables: dict[str, DataFrame], out_dir: str, today=naming.DEFAULT_TODAY,
                    kinds: tuple[str, ...] = ("single", "pack"), include_invalid: bool = False,
                    manifest_path: str | None = None, pack_name: str = naming.DEFAULT_PACK_NAME,
                    limit: int = cells.MAX_DATA_ROWS, layouts: dict[str, DataFrame] | None = None,
                    plan: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Write one workbook per live valid request of ``kinds``; return the manifest.

    The manifest is written as a Parquet table (``manifest_path``, by default
    ``out_dir/_manifest``) and returned read back. ``layouts`` may carry report
    layouts computed earlier (``report_layouts``), and ``plan`` the result of
    ``plan_statuses`` for the same requests.
    """
    spark = tables["export_requests"].sparkSession
    manifest_path = manifest_path or os.path.join(out_dir, "_manifest")
    status, sheets_laid = plan or plan_statuses(tables, today, kinds, include_invalid, pack_name, limit, layouts)
    written = write_workbooks(sheets_to_write(status, sheets_laid, tables), out_dir,
                              os.path.join(manifest_path, "_written"))
    export_manifest(status, written).write.mode("overwrite").parquet(os.path.join(manifest_path, "manifest"))
    return spark.read.parquet(os.path.join(manifest_path, "manifest"))


def written_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """The workbooks present in ``out_dir``, as writer reports: wb, status 'ok', message null.

    Only file names are listed (the binary file source reads no content when it
    is not selected); hidden temporary files are skipped.
    """
    if not os.path.isdir(out_dir):
        return spark.createDataFrame([], "wb string, status string, message string")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(out_dir)
    return files.select(F.regexp_extract(F.col("path"), "[^/]*$", 0).alias("wb"), F.lit("ok").alias("status"),
                        F.lit(None).cast("string").alias("message"))
