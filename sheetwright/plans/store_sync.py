"""Bring a store of workbooks up to date with an export run: add, replace and remove files.

A store is a folder given as a URI: a mounted disk, HDFS or an object store. Files are compared by content. Executors copy them, and
no step needs a rename where the store has none: an object shows up when it is complete, and on file systems a
copy gets its name when it is. Every step can be repeated, so a lost executor or a stopped sync does no harm.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwright.functions import naming
from sheetwright.plans.exports import export_requests, report_layouts
from sheetwright.plans.publishing import new_run
from sheetwright.session import stage


def open_store(store: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a store's URI or absolute path; an unsupported scheme raises ``ValueError``."""
    try:
        return fs.FileSystem.from_uri(store)
    except pa.ArrowInvalid as e:
        raise ValueError(f"no store can be opened at {store}: {e}") from e


def _copy(source: str, system: fs.FileSystem, folder: str, name: str, token: str) -> None:
    renames = isinstance(system, (fs.LocalFileSystem, fs.HadoopFileSystem))
    target = f"{folder}/{name}"
    first = f"{folder}/.{token}.tmp" if renames else target
    with open(source, "rb") as f, system.open_output_stream(first) as out:
        while block := f.read(1 << 22):
            out.write(block)
    if renames:
        system.move(first, target)


def sync_folder(written: DataFrame, folder: str, store: str) -> DataFrame:
    """Make ``store`` hold exactly the ``ok`` workbooks of ``written`` (``wb``, ``status``, ``sha256``), which lie in ``folder``.

    Returns ``file_name`` and ``action``: ``added``, ``replaced``, ``removed`` or ``kept``. Kept files are not touched. Only
    ``.xlsx`` files right in the store are looked at, and those that the export lacks go.
    """
    spark = written.sparkSession
    system, path = open_store(store)
    system.create_dir(path, recursive=True)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(store)
    there = files.select(F.regexp_extract("path", "[^/]*$", 0).alias("file_name"), F.sha2("content", 256).alias("old"))
    new = written.where("status = 'ok'").select(F.col("wb").alias("file_name"), F.col("sha256").alias("new"))
    action = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.col("old") != F.col("new"), "replaced").otherwise("kept"))
    actions = stage(there.join(new, "file_name", "full").select("file_name", action.alias("action")), "sync_actions")

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        system, path = open_store(store)
        for batch in batches:
            for k, (name, action) in enumerate(zip(*(batch[c].to_pylist() for c in ("file_name", "action")))):
                if action != "removed":
                    _copy(os.path.join(folder, name), system, path, name, f"{TaskContext.get().taskAttemptId()}-{k}")
                elif system.get_file_info(f"{path}/{name}").type != fs.FileType.NotFound:
                    system.delete_file(f"{path}/{name}")
            yield batch

    changes = actions.where("action != 'kept'").repartition("file_name")
    changes.mapInArrow(applied, actions.schema).write.format("noop").mode("overwrite").save()
    return actions


def first_versions(requests: DataFrame) -> DataFrame:
    """The earliest version of every request, by ``submitted_at`` and then ``received_at``."""
    order = ["submitted_at", "received_at"]
    others = [c for c in requests.columns if c not in (*order, "request_id")]
    first = requests.groupBy("request_id").agg(F.min(F.struct(*order, *others)).alias("first"))
    return first.select("request_id", "first.*").select(*requests.columns)


def sync_exports(tables: dict[str, DataFrame], work: str, store: str, versions: list[DataFrame],
                 today=naming.DEFAULT_TODAY) -> DataFrame:
    """Export each of ``versions`` (rows of ``export_requests``) under ``work`` and sync it to ``store``; return the last sync's actions."""
    open_store(store)
    if not versions:
        raise ValueError("there is nothing to export")
    # The report rows are the same for all versions, so they are laid out once.
    layouts = {name: stage(df, f"layout_{name}") for name, df in report_layouts(tables).items()}
    for requests in versions:
        with new_run(work) as folder:
            export_requests(tables | {"export_requests": requests}, folder, today, layouts=layouts)
        written = requests.sparkSession.read.parquet(os.path.join(folder, "_manifest", "_written"))
        actions = sync_folder(written, folder, store)
    return actions
