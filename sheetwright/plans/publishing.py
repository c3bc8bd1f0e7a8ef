"""Publish every export run as a folder of its own, with a pointer to the newest complete one.

A store holds ``runs/<run>``, one folder per run that nothing touches once it is complete, and ``current``, a small file
with the name of the run that readers should use. The pointer is replaced in one step after a run has ended without error. So whoever
follows it finds all workbooks of one run and none of another, and a workbook that a later run refuses is not there any more.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwright.functions import naming
from sheetwright.plans.exports import export_requests, report_layouts
from sheetwright.session import stage

POINTER = "current"


@contextmanager
def new_run(store: str) -> Iterator[str]:
    """A new folder for one run. The pointer moves to it when the block ends; after an error it stays where it was."""
    name = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    folder = os.path.join(store, "runs", name)
    os.makedirs(folder)
    yield folder
    pointer = os.path.join(store, f".{POINTER}-{name}")
    with open(pointer, "w", encoding="utf-8") as f:
        f.write(name)
    os.replace(pointer, os.path.join(store, POINTER))


def current_run(store: str) -> str | None:
    """The folder of the newest complete run, or None before the first."""
    pointer = os.path.join(store, POINTER)
    if not os.path.exists(pointer):
        return None
    with open(pointer, encoding="utf-8") as f:
        return os.path.join(store, "runs", f.read())


def publish_export_runs(tables: dict[str, DataFrame], store: str, runs: list[DataFrame],
                        today=naming.DEFAULT_TODAY) -> DataFrame:
    """Export the live requests of each of ``runs`` (rows of ``export_requests``) in turn, each to a folder of its own.

    Live versions and name clashes are worked out among a run's own rows. Returns one row per run and written workbook:
    ``run_no`` from 1, ``request_id``, ``kind``, ``file_name``, ``n_rows`` and ``is_current``, true for the last run.
    """
    if not runs:
        raise ValueError("there is no run to publish")
    # The report rows are the same for all runs, so they are laid out once.
    layouts = {name: stage(df, f"layout_{name}") for name, df in report_layouts(tables).items()}
    written = []
    for run_no, requests in enumerate(runs, 1):
        with new_run(store) as folder:
            manifest = export_requests(tables | {"export_requests": requests}, folder, today, layouts=layouts)
        written.append(manifest.where("status = 'ok'").select(
            F.lit(run_no).alias("run_no"), "request_id", "kind", "file_name", "n_rows", F.lit(run_no == len(runs)).alias("is_current")))
    return reduce(DataFrame.unionByName, written)
