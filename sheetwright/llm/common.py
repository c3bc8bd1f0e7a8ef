"""What the corpus operators share: reading tables, cutting lineage, hashing ids."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwright.session import ensure_checkpoint_dir, stage

#: Spark's setting to delete a query's shuffle files as soon as it has ended.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table, read through Spark so that any store Spark knows will do."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder, so lost executors cost a re-read only."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as a table in the shared folder; what was shuffled for it is deleted at once, as the table replaces it."""
    settings = df.sparkSession.conf
    before = settings.get(CLEAN_UP)
    settings.set(CLEAN_UP, "true")
    try:
        return stage(df, label)
    finally:
        settings.set(CLEAN_UP, before)


def fold(doc_id: Column, n: int) -> Column:
    """The fold, from 0 to n - 1, of a row: crc32 of its id as text, modulo ``n``.

    A null id falls into the fold of the empty text.
    """
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % n


def text_of(column: str = "text") -> Column:
    """The whole text, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def batch_of(first: tuple[str, pa.Array], rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    """An Arrow batch of one ready column and, for each of ``rows``, the named further values."""
    columns = list(zip(*rows, strict=True)) or [()] * len(types)
    arrays = [pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)]
    return pa.RecordBatch.from_arrays([first[1], *arrays], [first[0], *types])
