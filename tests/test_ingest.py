"""Ingesting requests: a rerun replaces the clean and quarantine tables instead of appending."""

from __future__ import annotations

import os
import tempfile

from sheetwright.sources.tables import read_table


def test_ingest_rerun_replaces(spark, data_dir, scratch):
    from sheetwright.operators.requests import ingest_export_requests, live_requests

    base = os.path.join(data_dir, "odd")
    requests = read_table(spark, base, "export_requests")
    catalog = read_table(spark, base, "report_catalog")
    out = tempfile.mkdtemp(prefix="ingest-", dir=scratch)
    first = ingest_export_requests(requests, catalog, f"{out}/requests", f"{out}/quarantine").count()
    again = ingest_export_requests(requests, catalog, f"{out}/requests", f"{out}/quarantine").count()
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert first == again
    assert first + quarantined == live_requests(requests).count()
