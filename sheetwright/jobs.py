"""One entry point per job, each taking ``(spark, base_dir)``.

``base_dir`` is the folder holding the input tables as ``<name>.parquet``.
Jobs that write workbooks or tables put them under
``<spark.checkpoint.dir>/sheetwright/<job>``; the session must name a folder
all executors share. Every run of a writing job gets a folder of its own there, and
``plans/publishing.current_run`` finds the newest complete one. Every job reads the whole input tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwright.functions import naming
from sheetwright.operators import attempts as att
from sheetwright.operators import reports
from sheetwright.operators import requests as req
from sheetwright.plans import adhoc_reports, exports, keyed_reports, late_cases, planning, split_exports, store_sync, table_reports, verify
from sheetwright.plans.publishing import new_run, publish_export_runs as publish_runs
from sheetwright.session import ensure_checkpoint_dir, job_dir
from sheetwright.sinks.status_table import merge_attempts
from sheetwright.sources.tables import read_report_rows, read_table, table_path
from sheetwright.streaming import attempt_status as attempt_stream
from sheetwright.streaming import export_stream


def _rows(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return read_report_rows(spark, base_dir)


def _tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    ensure_checkpoint_dir(spark)
    return exports.load_tables(spark, base_dir)


# --- naming ---------------------------------------------------------------

def period_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Period label of every request row, from its optional start and end dates."""
    r = read_table(spark, base_dir, "export_requests")
    return r.select("request_id", "run_date", "run_date2",
                    naming.period_label(F.col("run_date"), F.col("run_date2")).alias("label"))


def report_file_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workbook file name of every single-report request row (repeats kept)."""
    return planning.request_file_names(_tables(spark, base_dir), "single")


def pack_file_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workbook file name of every pack request row, with the fixed pack name."""
    return planning.request_file_names(_tables(spark, base_dir), "pack")


def sheet_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sheet name of every single-report request row: the first 31 UTF-16 units of its stem."""
    f = planning.request_file_names(_tables(spark, base_dir), "single")
    return f.select("request_id", "stem", naming.sheet_name(F.col("stem")).alias("sheet_name"))


def tab_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tab name of every packed catalog report: its first 31 units, underscores shown as spaces."""
    return planning.tab_names(read_table(spark, base_dir, "report_catalog"))


def unique_sheet_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack tab names made legal and unique ignoring case, as the writer stores them."""
    return planning.unique_tab_names(read_table(spark, base_dir, "report_catalog"))


def safe_file_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """File name of every live valid request, made safe to write inside the output folder."""
    return planning.safe_file_names(_tables(spark, base_dir))


def file_name_clashes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live valid requests whose safe file names are equal ignoring case; none of them is written."""
    return planning.file_name_clashes(_tables(spark, base_dir))


# --- requests ---------------------------------------------------------------

def quarantined_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live single requests that cannot be exported, with the reason."""
    return req.quarantined_requests(read_table(spark, base_dir, "export_requests"),
                                    read_table(spark, base_dir, "report_catalog"))


def ingest_export_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the clean table of live valid requests and the quarantine table; return the clean one."""
    out = job_dir(spark, "ingest_export_requests", base_dir)
    return req.ingest_export_requests(read_table(spark, base_dir, "export_requests"),
                                      read_table(spark, base_dir, "report_catalog"),
                                      f"{out}/requests", f"{out}/quarantine")


def suspect_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live requests whose period is reversed or lies over a year past submission (not repaired)."""
    return req.suspect_periods(read_table(spark, base_dir, "export_requests"))


def retired_report_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live single requests for reports retired before the day they were submitted."""
    return req.retired_report_requests(read_table(spark, base_dir, "export_requests"),
                                       read_table(spark, base_dir, "report_catalog"))


def request_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per submission day: rows, rows arriving over an hour late, and the largest lag."""
    return req.request_arrival_lag(read_table(spark, base_dir, "export_requests"))


# --- attempts ---------------------------------------------------------------

def retry_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests whose latest attempt failed in a way a rerun can fix and that never succeeded."""
    return att.retry_candidates(read_table(spark, base_dir, "export_attempts"))


def stalled_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts that never finished, and whether a later attempt replaced them."""
    return att.stalled_attempts(read_table(spark, base_dir, "export_attempts"))


def worker_attempt_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per worker: finished attempts, mean and approximate median and 95th percentile seconds."""
    return att.worker_attempt_durations(read_table(spark, base_dir, "export_attempts"))


def upsert_export_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the attempt log into the per-request status table; merging it again changes nothing."""
    table = f"{job_dir(spark, 'upsert_export_status', base_dir)}/status_table"
    return merge_attempts(read_table(spark, base_dir, "export_attempts"), table)


def _stream_path(base_dir: str, name: str) -> str:
    """One input table as the stream reader takes it, be it a file or a folder of files: a pattern that only its path matches."""
    return f"{table_path(base_dir, name)[:-1]}[t]"


def stream_attempt_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the per-request status table current from the attempt log read as a stream."""
    out = job_dir(spark, "stream_attempt_status", base_dir)
    return attempt_stream.stream_attempt_status(spark, _stream_path(base_dir, "export_attempts"), f"{out}/status_table",
                                                f"{out}/_checkpoint")


def stream_export_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the request table read as a stream; a second call resumes from the stream's checkpoint."""
    out = job_dir(spark, "stream_export_requests", base_dir)
    tables = {n: read_table(spark, base_dir, n) for n in ("report_catalog", "case_rows", "sla_summary_rows")}
    return export_stream.stream_export_requests(spark, _stream_path(base_dir, "export_requests"), tables, f"{out}/workbooks",
                                                f"{out}/state", f"{out}/_checkpoint")


def revision_reexports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests revised after their last successful export, whose workbook must be made again."""
    live = req.live_requests(read_table(spark, base_dir, "export_requests"))
    return att.revision_reexports(live, read_table(spark, base_dir, "export_attempts"))


# --- report rows ------------------------------------------------------------

def report_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every report row with its position in export order."""
    return reports.report_rows(_rows(spark, base_dir))


def header_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The header row of every report: its exported column names in order."""
    return reports.header_cells(_rows(spark, base_dir))


def body_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every report row's cells, typed by the cell rules."""
    return reports.body_cells(_rows(spark, base_dir))


def row_styles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill, font colour, bold flag and alignment of every sheet row, message rows highlighted."""
    return reports.row_styles(_rows(spark, base_dir))


def row_heights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every data row, with its height capped at 15 points when its text holds a line feed."""
    return reports.row_heights(_rows(spark, base_dir))


def column_widths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitted width of every report column, before the first-row override."""
    return reports.column_widths(_rows(spark, base_dir))


def first_row_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filled cells of every report's first data row, leaving out the last column."""
    return reports.first_row_profile(_rows(spark, base_dir))


def width_override(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column widths after the probed column of each report is set to 14."""
    return reports.width_override(_rows(spark, base_dir))


def message_row_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports whose first data row is highlighted as a message, with the message."""
    return reports.message_row_sheets(_rows(spark, base_dir))


def truncated_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text cells longer than a cell holds, which the writers cut to 32,767 units."""
    return reports.truncated_cells(_rows(spark, base_dir))


def formula_like_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per report column: text cells a spreadsheet would read as a formula or a number."""
    return reports.formula_like_cells(_rows(spark, base_dir))


def control_char_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per report column: text cells holding characters the sheet format must escape."""
    return reports.control_char_cells(_rows(spark, base_dir))


def lossy_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per report column: non-text values stored as text because a spreadsheet cannot hold them exactly."""
    return reports.lossy_cells(_rows(spark, base_dir))


def cell_kind_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per exported column of each row table: how many cells become each kind."""
    return reports.cell_kind_counts(_rows(spark, base_dir))


def tall_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per report: rows, and rows capped at 15 points."""
    return reports.tall_row_counts(_rows(spark, base_dir))


def largest_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten largest reports and their share of all rows, to plan for skew."""
    return reports.largest_reports(_rows(spark, base_dir))


def split_oversize_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chunks of at most 1,048,575 rows for every report too long for one sheet."""
    return reports.split_oversize_reports(_rows(spark, base_dir))


# --- plans --------------------------------------------------------------------

def sheet_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layout record of every planned sheet: size, table range, name, style, view and message flag."""
    return planning.sheet_layout(_tables(spark, base_dir))


def pack_tab_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tabs of every live pack request in order, with names, table names and row counts."""
    return planning.pack_tab_plan(_tables(spark, base_dir))


def oversize_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned sheets over the row or column limit, reported too_large and never written."""
    return planning.oversize_reports(_tables(spark, base_dir))


def empty_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned sheets with no rows, written header-only."""
    return planning.empty_reports(_tables(spark, base_dir))


def orphan_report_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports whose request id appears in no request row."""
    return planning.orphan_report_rows(_tables(spark, base_dir))


def stack_tabs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of every live pack's tabs as typed cell arrays, tagged by tab number."""
    return planning.stack_tabs(_tables(spark, base_dir))


# --- exports ------------------------------------------------------------------

def export_single_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one workbook per live single-report request; return its manifest."""
    with new_run(job_dir(spark, "export_single_reports", base_dir)) as out:
        return exports.export_requests(_tables(spark, base_dir), out, kinds=("single",))


def export_sla_packs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one multi-tab pack per live pack request; return its manifest."""
    with new_run(job_dir(spark, "export_sla_packs", base_dir)) as out:
        return exports.export_requests(_tables(spark, base_dir), out, kinds=("pack",))


def export_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export all live requests; return the status of each from its plan and what the writers reported."""
    return _exported(spark, base_dir)[2]


def _exported(spark: SparkSession, base_dir: str) -> tuple[dict[str, DataFrame], str, DataFrame, DataFrame]:
    """Tables, folder, manifest and planned sheets of a new export of all live requests, the invalid ones included."""
    tables = _tables(spark, base_dir)
    plan = exports.plan_statuses(tables, include_invalid=True)
    with new_run(job_dir(spark, "export_requested_workbooks", base_dir)) as out:
        return tables, out, exports.export_requests(tables, out, include_invalid=True, plan=plan), plan[1]


def verify_written_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check every workbook the export of all live requests wrote against its source rows and plan."""
    tables, out, manifest, sheets = _exported(spark, base_dir)
    unlisted = f"{job_dir(spark, 'verify_written_workbooks', base_dir)}/unlisted_files"
    return verify.verify_written_workbooks(tables, out, manifest, unlisted, sheets=sheets)


def xlsx_workbook_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every ok workbook of the live requests; report its size and SHA-256 with its counts."""
    with new_run(job_dir(spark, "xlsx_workbook_encoding", base_dir)) as out:
        m = exports.export_requests(_tables(spark, base_dir), out)
    written = spark.read.parquet(os.path.join(out, "_manifest", "_written"))
    return m.where(F.col("status") == "ok").join(written.select("wb", "n_bytes", "sha256"),
                                                 m["file_name"] == written["wb"]).select(
        "request_id", "kind", "file_name", "n_sheets", "n_rows", "n_bytes", "sha256")


def export_requested_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every live request's workbook in one run; return the manifest, invalid requests included."""
    return _exported(spark, base_dir)[2]


def orders_year_priority_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one orders workbook per order year and priority; return one row per workbook."""
    with new_run(job_dir(spark, "orders_year_priority_reports", base_dir)) as out:
        return keyed_reports.orders_year_priority_reports(spark, base_dir, out)


def lineitem_ship_month_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one line-item workbook per ship month; return one row per workbook."""
    with new_run(job_dir(spark, "lineitem_ship_month_reports", base_dir)) as out:
        return keyed_reports.lineitem_ship_month_reports(spark, base_dir, out)


def yearly_order_lineitem_packs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one two-tab pack (orders, line items) per order year; return one row per pack."""
    with new_run(job_dir(spark, "yearly_order_lineitem_packs", base_dir)) as out:
        return keyed_reports.yearly_order_lineitem_packs(spark, base_dir, out)


def document_language_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one documents workbook per language; return one row per workbook."""
    with new_run(job_dir(spark, "document_language_reports", base_dir)) as out:
        return keyed_reports.document_language_reports(spark, base_dir, out)


def customer_segment_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one customer workbook per market segment; return one row per workbook."""
    with new_run(job_dir(spark, "customer_segment_reports", base_dir)) as out:
        return keyed_reports.customer_segment_reports(spark, base_dir, out)


def late_case_packs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one pack on late cases per due month, by product and by status; return one row per group."""
    with new_run(job_dir(spark, "late_case_packs", base_dir)) as out:
        return late_cases.late_case_packs(spark, base_dir, out)


def export_keyed_reports_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write events, parts, suppliers and embeddings as one workbook per key; return one manifest for all."""
    with new_run(job_dir(spark, "export_keyed_reports_manifest", base_dir)) as out:
        return table_reports.export_tables(table_reports.default_reports(spark, base_dir), out)


def _with_adhoc(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    adhoc = ("adhoc_reports", "adhoc_rows")
    return _tables(spark, base_dir) | {name: read_table(spark, base_dir, name) for name in adhoc}


def export_adhoc_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one workbook per ad hoc report, each with its own columns; return its manifest."""
    with new_run(job_dir(spark, "export_adhoc_reports", base_dir)) as out:
        return adhoc_reports.export_adhoc_reports(_with_adhoc(spark, base_dir), out).drop("message")


def split_oversize_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every workbook that is too long for its sheets as several numbered ones; return one row per part."""
    with new_run(job_dir(spark, "split_oversize_exports", base_dir)) as out:
        parts = split_exports.split_oversize_exports(_with_adhoc(spark, base_dir), out)
    return parts.select("source", "id", "part_no", "n_parts", "n_rows", "file_name")


def publish_export_runs(spark: SparkSession, base_dir: str, first_until: str = "2024-01-01") -> DataFrame:
    """Publish two export runs: one of the requests received before ``first_until``, then one of all; return their workbooks."""
    tables = _tables(spark, base_dir)
    requests = tables["export_requests"]
    runs = [requests.where(F.col("received_at") < F.lit(first_until).cast("timestamp_ntz")), requests]
    return publish_runs(tables, job_dir(spark, "publish_export_runs", base_dir), runs)


def sync_exports_to_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sync a new store with the requests' first versions, then with the live ones; return what the second sync did to each file."""
    tables = _tables(spark, base_dir)
    out = f"{job_dir(spark, 'sync_exports_to_store', base_dir)}/{uuid.uuid4().hex[:12]}"
    requests = tables["export_requests"]
    return store_sync.sync_exports(tables, f"{out}/exports", f"file://{out}/store", [store_sync.first_versions(requests), requests])
