"""Merging the attempt log in batches, in any order and more than once, gives one status table."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from sheetwright import jobs
from sheetwright.operators.attempts import STATUS_COLUMNS, status_table
from sheetwright.sources.tables import read_table
from sheetwright.streaming.attempt_status import stream_attempt_status


def _rows(df):
    return sorted(tuple(r) for r in df.select(*STATUS_COLUMNS).collect())


def _land(df, staging: str, landing: str, prefix: str) -> None:
    """Write ``df`` elsewhere, then move its files into the landing folder, as a log shipper would."""
    df.write.parquet(staging)
    for i, f in enumerate(sorted(glob.glob(os.path.join(staging, "*.parquet")))):
        shutil.copy(f, os.path.join(landing, f"{prefix}{i}.parquet"))


def test_stream_restart_gives_same_table(spark, data_dir, scratch):
    log = read_table(spark, os.path.join(data_dir, "sf0.01"), "export_attempts")
    want = _rows(status_table(log))
    landing = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    staging = tempfile.mkdtemp(prefix="staging-", dir=scratch)
    table = tempfile.mkdtemp(prefix="status-", dir=scratch)
    ckpt = os.path.join(tempfile.mkdtemp(prefix="ckpt-", dir=scratch), "stream")
    day = F.to_date("logged_at")
    _land(log.where(day < "2024-01-01"), os.path.join(staging, "1"), landing, "a")
    stream_attempt_status(spark, landing, table, ckpt, file_glob="*.parquet")
    # The rest of the log, late rows included, arrives after the stream stopped; it resumes from its checkpoint.
    _land(log.where(day >= "2024-01-01"), os.path.join(staging, "2"), landing, "b")
    got = stream_attempt_status(spark, landing, table, ckpt, file_glob="*.parquet")
    assert _rows(got) == want



def test_streams_read_tables_of_several_files(spark, data_dir, scratch):
    whole, parts = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="parts-", dir=scratch)
    for name in ("export_attempts", "export_requests", "report_catalog", "case_rows", "sla_summary_rows"):
        read_table(spark, whole, name).repartition(2).write.parquet(os.path.join(parts, f"{name}.parquet"))
    for job in (jobs.stream_attempt_status, jobs.stream_export_requests):
        one, several = (sorted(job(spark, base).collect(), key=repr) for base in (whole, parts))
        assert one and one == several
