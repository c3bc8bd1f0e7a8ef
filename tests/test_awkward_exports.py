"""Exports of awkward input: long names, escapes, maps, many tabs, equal headers, and outputs kept apart."""

from __future__ import annotations

import os
import re
import zipfile

import pytest
from pyspark.sql import functions as F

from sheetwright.functions import naming
from sheetwright.operators.numbering import number_rows
from sheetwright.session import job_dir
from sheetwright.sinks.xlsx import escape_row


def _unescaped(text: str) -> str:
    """What a spreadsheet reads: each ``_xHHHH_`` is one character, taken from the left."""
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), text)


@pytest.mark.parametrize("text", ["_x0041_x0042_", "_x0041\x01", "_x0041_", "__x000D_\r_", "_x005F_x0041_", "plain_x12"])
def test_escapes_read_back_exactly(text):
    assert _unescaped(escape_row(text)) == text


def test_numbers_do_not_depend_on_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(1_000_000).select(
            F.when(F.col("id") % 3 == 0, "hot").otherwise((F.col("id") % 50).cast("string")).alias("k"),
            F.xxhash64("id").alias("a"),
            F.col("id").alias("not_in_order"),
        )
        numbered = number_rows(rows, ["k"], [F.col("a")], num_partitions=13)
        wrong = numbered.groupBy("k").agg(
            F.count("*").alias("n"), F.countDistinct("row_no").alias("d"), F.min("row_no").alias("least"), F.max("row_no").alias("most")
        )
        assert numbered.count() == 1_000_000
        assert wrong.where("d != n or least != 1 or most != n").count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_three_hundred_tabs_get_names_of_their_own(spark):
    tabs = spark.range(1, 301).select(F.lit(1).alias("g"), F.col("id").cast("int").alias("o"), F.lit("Same").alias("n"))
    named = naming.unique_sheet_names(tabs, ["g"], "o", "n").collect()
    assert {r["sheet_name"] for r in named} == {"Same", *(f"Same ({k})" for k in range(2, 301))}


def test_folders_of_one_name_do_not_share_outputs(spark):
    assert job_dir(spark, "job", "/one/tab") != job_dir(spark, "job", "/two/tab")
    assert job_dir(spark, "job", "/one/tab/") == job_dir(spark, "job", "/one/tab")
