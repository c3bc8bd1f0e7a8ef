"""Session settings the jobs rely on, and the shared folder for durable scratch data."""

from __future__ import annotations

import hashlib
import itertools
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _strip_scheme(d: str) -> str:
    if d.startswith("file:"):
        d = d[len("file:"):]
        while d.startswith("//"):
            d = d[1:]
    return d.rstrip("/")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or write tables and workbooks put them under it. On a
    cluster whoever starts the session must set it to a folder every executor
    shares. Only a local-mode session without the setting gets a fresh folder
    of its own, created once and then remembered by the SparkContext.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
        d = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(d)
    return _strip_scheme(d)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use the folder named by ``spark.checkpoint.dir``."""
    d = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def job_dir(spark: SparkSession, job: str, base_dir: str | None = None) -> str:
    """Output folder of a writing job: ``<spark.checkpoint.dir>/sheetwright/<job>[/<input folder>]``.

    The input folder is named by its last part and a hash of its full path, so
    the outputs of different input sets never mix.
    """
    root = f"{ensure_checkpoint_dir(spark)}/sheetwright/{job}"
    if base_dir:
        full = base_dir.rstrip("/")
        root = f"{root}/{os.path.basename(full)}-{hashlib.sha256(full.encode()).hexdigest()[:12]}"
    return root


_RUN = uuid.uuid4().hex[:12]
_SEQ = itertools.count(1)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the checkpoint folder and read it back.

    This cuts the lineage of a plan that later steps read several times (the
    request plan, the sheet layouts), so it is computed once and a lost
    executor re-reads the table instead of recomputing the plan. Unlike an
    eager ``checkpoint()``, it runs one job, not two. All tables written this way
    go when the session's JVM ends.
    """
    spark = df.sparkSession
    own = f"{ensure_checkpoint_dir(spark)}/sheetwright/_staged/{_RUN}"
    path = f"{own}/{next(_SEQ):05d}-{label}"
    df.write.mode("overwrite").parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(own)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.parquet(path)
