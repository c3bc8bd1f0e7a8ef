"""Resume a stopped export run: write only what is missing, then log this run's attempts.

A request counts as done when the attempt log holds an ``ok`` attempt for it
(in any case) and its workbook is present in the output folder; a stopped
attempt (no end time, no status) does not count. Everything else the plan
marks ``ok`` is written again, in one pass, by the same writers as a full run,
so the folder ends with the same files, byte for byte, as one uninterrupted
run. Partial files a killed writer left behind for a planned workbook are
removed first; only the writers' own temporary names are touched. Each
workbook written by this run adds one attempt to the log, appended as new
Parquet files, and the manifest is written as a table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwright.functions import naming
from sheetwright.plans.exports import export_manifest, plan_statuses, sheets_to_write, written_files
from sheetwright.plans.workbooks import write_workbooks
from sheetwright.sinks.status_table import ATTEMPT_COLUMNS
from sheetwright.sources.tables import SCHEMAS

RESUME_COLUMNS = ["request_id", "kind", "file_name", "status", "resumed"]


def read_log(spark, log_dir: str) -> DataFrame:
    """The attempt log: every Parquet file under ``log_dir``, with the declared schema."""
    return spark.read.schema(SCHEMAS["export_attempts"]).option("recursiveFileLookup", "true").parquet(log_dir)


def temp_files_of(spark, out_dir: str, planned: DataFrame) -> list[str]:
    """Writer temporary files (see ``sinks.xlsx.temp_name``) in ``out_dir`` that belong to ``planned`` workbooks.

    The folder listing is the only driver-side step; the match against the
    plan runs in Spark, and only the (few) matching names come back.
    """
    hidden = [n for n in os.listdir(out_dir) if n.startswith(".") and n.endswith(".tmp")] if os.path.isdir(out_dir) else []
    if not hidden:
        return []
    temps = spark.createDataFrame([(n,) for n in hidden], "tmp string")
    target = F.regexp_extract(F.col("tmp"), r"^\.(.*)\.[^.]+\.tmp$", 1)
    owned = temps.join(planned.select(F.explode(F.array("safe_name", F.md5("safe_name"))).alias("_wb")), target == F.col("_wb"), "left_semi")
    return [r["tmp"] for r in owned.collect()]


def resume_exports(tables: dict[str, DataFrame], log_dir: str, out_dir: str, today=naming.DEFAULT_TODAY,
                   pack_name: str = naming.DEFAULT_PACK_NAME, manifest_path: str | None = None) -> DataFrame:
    """Finish the export of every live request into ``out_dir``; return request_id, kind, file_name, status, resumed."""
    spark = tables["export_requests"].sparkSession
    manifest_path = manifest_path or os.path.join(out_dir, "_manifest")
    status, sheets_laid = plan_statuses(tables, today, include_invalid=True, pack_name=pack_name)
    planned_ok = status.where(F.col("planned_status") == "ok")

    log = read_log(spark, log_dir)
    ok_ids = log.where(F.lower("status") == "ok").select("request_id").distinct()
    present = written_files(spark, out_dir).select(F.col("wb").alias("_present"))
    done = (planned_ok.join(ok_ids, "request_id", "left_semi")
            .join(present, F.col("safe_name") == F.col("_present"), "left_semi")
            .select("request_id", "safe_name"))
    todo = planned_ok.join(done, "request_id", "left_anti").select("request_id")

    for name in temp_files_of(spark, out_dir, planned_ok):
        os.remove(os.path.join(out_dir, name))

    written = write_workbooks(sheets_to_write(status, sheets_laid, tables, only=todo), out_dir,
                              os.path.join(manifest_path, f"_written_{uuid.uuid4().hex[:8]}"))
    reported = written.select("wb", "status", "message").unionByName(
        done.select(F.col("safe_name").alias("wb"), F.lit("ok").alias("status"),
                    F.lit(None).cast("string").alias("message")))
    manifest = export_manifest(status, reported)
    manifest.write.mode("overwrite").parquet(os.path.join(manifest_path, "manifest"))

    _append_attempts(log, status, written, log_dir)

    ran = written.where(F.col("status") == "ok").select(F.col("wb").alias("_ran"))
    out = spark.read.parquet(os.path.join(manifest_path, "manifest"))
    return out.join(ran, F.col("file_name") == F.col("_ran"), "left").select(
        *RESUME_COLUMNS[:-1], F.col("_ran").isNotNull().alias("resumed"))


def _append_attempts(log: DataFrame, status: DataFrame, written: DataFrame, log_dir: str) -> None:
    """Log one attempt per workbook this run wrote, numbered after the request's earlier attempts."""
    prior = log.groupBy("request_id").agg(F.max("attempt_no").alias("_prior_no"))
    top_id = log.agg(F.coalesce(F.max("attempt_id"), F.lit(0))).first()[0]
    rows = written.join(status.select("request_id", F.col("safe_name").alias("wb")), "wb")
    rows = rows.join(prior, "request_id", "left")
    # New attempt ids lie above the log's largest; monotonically_increasing_id keeps them unique
    # without ranking all rows in one task.
    attempts = rows.select(
        (F.lit(top_id + 1) + F.monotonically_increasing_id()).cast("long").alias("attempt_id"),
        "request_id",
        (F.coalesce(F.col("_prior_no"), F.lit(0)) + 1).cast("int").alias("attempt_no"),
        "worker", "started_at", "ended_at", "status", "message",
        F.when(F.col("status") == "ok", F.col("n_bytes")).alias("n_bytes"),
        F.col("ended_at").alias("logged_at"),
    ).select(*ATTEMPT_COLUMNS)
    attempts.write.mode("append").parquet(os.path.join(log_dir, f"run={uuid.uuid4().hex[:12]}"))
