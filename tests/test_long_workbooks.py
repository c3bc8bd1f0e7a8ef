"""Long workbooks are written in parts by many tasks, and hold the same as ones written whole."""

from __future__ import annotations

import io
import zipfile
import zlib

import pytest
from pyspark.sql import functions as F

from sheetwright.plans import workbooks
from sheetwright.sinks.xlsx import joined_crc

COLUMNS = ["id", "text", "n"]


@pytest.fixture(scope="module")
def rows(spark):
    """A long report, one whose first row is a message, and a short one; ids repeat, and the texts are made up to need escapes."""
    text = F.concat(F.repeat(F.lit("a<b & \U0001F600\r\x01_x0041_\n"), (F.col("id") % 7).cast("int")), F.col("id").cast("string"))
    long = spark.range(900).select(F.lit("long").alias("k"), (F.col("id") / 2).cast("long").alias("id"), text.alias("text"), F.col("id").alias("n"))
    message = long.where("id > 200").withColumn("k", F.lit("message"))
    first = spark.createDataFrame([("message", None, "No records found.", None), ("short", 1, None, 2)], "k string, id long, text string, n long")
    return long.unionByName(message).unionByName(first).repartition(5)


def test_no_task_gets_all_rows_of_a_long_sheet(spark, rows, monkeypatch):
    monkeypatch.setattr(workbooks, "PART_BYTES", 5000)
    src = workbooks.SheetRows("rows", rows, ["k"], COLUMNS, ["id"])
    sheets = workbooks.sheet_layouts(src).where("k = 'long'").withColumns({"wb": F.lit("w.xlsx"), "tab_no": F.lit(1)})
    size = sheets.first().est_bytes
    numbered = workbooks._numbered_parts(0, src, sheets).groupBy("part_no").agg(
        F.count("*").alias("n"), F.min("_s0_0").alias("first"), F.max("_s0_0").alias("last"),
        F.count_distinct("place").alias("places"))
    found = numbered.orderBy("part_no").collect()
    assert len(found) == -(-size // 5000) > 5
    assert {r.places for r in found} == {1}
    assert sum(r.n for r in found) == 900 and max(r.n for r in found) <= 900 / len(found) + 3
    assert all(a.last < b.first for a, b in zip(found, found[1:]))


def test_checksums_join():
    a, b = b"first part" * 9, b"and the second" * 1000
    assert joined_crc(zlib.crc32(a), zlib.crc32(b), len(b)) == zlib.crc32(a + b)
    assert joined_crc(zlib.crc32(a), 0, 0) == zlib.crc32(a)
