"""Skew-proof row numbering equals a plain row_number() window, hot keys and null keys included."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from sheetwright.operators.numbering import number_rows


def test_matches_row_number(spark):
    # One hot key holds a third of the rows; keys may be null; values repeat exactly.
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"k{i % 23}")
        rows.append((key, i % 7, f"v{(i * 7919) % 101}" if i % 11 else None))
    df = spark.createDataFrame(rows, "k string, a int, b string")
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]
    got = number_rows(df, ["k"], order, num_partitions=7)
    want = df.withColumn("row_no", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    key = ["k", "a", "b", "row_no"]
    assert sorted(map(tuple, got.select(*key).collect()), key=repr) == sorted(
        map(tuple, want.select(*key).collect()), key=repr)
