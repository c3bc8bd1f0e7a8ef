"""Number the rows of every report in export order, without one task per report.

A plain ``row_number()`` over ``Window.partitionBy(report)`` sends each report
to a single task, so one report holding a third of all rows would be sorted by
one core. Instead the rows are range-partitioned on (report key, export order):
a large report is spread over many consecutive partitions. Each row gets its
position in its partition from ``monotonically_increasing_id``, and the split is
written as a table, so that every later use sees the same partitions; a small table
with one row per (report, partition) gives the row count of the report in
earlier partitions, and row_no = position - first position of the report in
this partition + rows before + 1.

The per-(report, partition) table has at most ``reports + partitions`` rows and
is joined back on (report key, partition id); that join is spread evenly because
the partition id splits any large report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwright.session import stage


def _num_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_rows(
    df: DataFrame,
    key: list[str],
    order: list[Column],
    out: str = "row_no",
    num_partitions: int | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``out`` = 1, 2, ... per distinct ``key`` in ``order``.

    ``order`` must be a total order up to rows that are equal in every column
    (equal rows take consecutive numbers in any order, which gives the same
    result). Key columns may be null; nulls form their own group. With ``keep``,
    only the key and these columns are in the result, and only they are written.
    """
    n = num_partitions or _num_partitions(df)
    sort_cols = [F.col(k).asc_nulls_first() for k in key] + list(order)
    # An explicit partition count keeps the partition ids stable: adaptive
    # execution does not coalesce a repartition with a fixed number.
    ranged = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    if keep is not None:
        ranged = ranged.select(*dict.fromkeys([*key, *keep]))
    # Range bounds come from sampling and differ from run to run, so the split is written
    # once, and both uses below read the same one.
    ranged = stage(
        ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id()),
        "numbered_rows",
    )
    stats = ranged.groupBy(*key, "_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(*key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    stats = stats.select(*[F.col(k).alias(f"_k_{k}") for k in key], F.col("_pid").alias("_k_pid"),
                         "_first", "_before")
    cond = [ranged[k].eqNullSafe(stats[f"_k_{k}"]) for k in key] + [ranged["_pid"] == stats["_k_pid"]]
    joined = ranged.join(stats, cond, "inner")
    row_no = (F.col("_pos") - F.col("_first") + F.col("_before") + 1).cast("int")
    return joined.withColumn(out, row_no).drop(
        "_pid", "_pos", "_first", "_before", *[f"_k_{k}" for k in key], "_k_pid"
    )
