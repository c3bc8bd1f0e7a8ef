"""Write small workbooks and read them back: cells, layout, styles, reruns and outcomes."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from sheetwright.plans.workbooks import SheetRows
from sheetwright.sinks.xlsx import column_letters

TODAY = dt.date(2024, 2, 5)


def _no_date():
    return F.lit(None).cast("timestamp_ntz")

CELL_SCHEMA = (
    "report_id int, seq int, s string, b boolean, n long, x double, amount decimal(20,2), d date, "
    "ts timestamp_ntz, raw binary, tags array<string>"
)
CELL_COLUMNS = ["s", "b", "n", "x", "amount", "d", "ts", "raw", "tags"]
LONG = "y" * 40000
EMOJI = "emoji \U0001F600"


def _cell_rows():
    dec = decimal.Decimal
    return [
        (1, 1, None, None, None, None, None, None, None, None, None),
        (1, 2, "", True, 9007199254740993, float("nan"), dec("12.50"), dt.date(2024, 1, 31),
         dt.datetime(2024, 1, 31, 12), b"\x01\xff", ["a", "b"]),
        (1, 3, "=1+1", False, 123, 1e7, dec("-0.05"), dt.date(1899, 1, 1), dt.datetime(1899, 12, 31, 6), None, None),
        (1, 4, "00123", None, 0, float("inf"), None, None, None, None, None),
        (1, 5, "<a & b>", None, None, -1.5, None, None, None, None, None),
        (1, 6, "_x0041_", None, None, None, None, None, None, None, None),
        # A control character, made up for the test.
        (1, 7, "\x01ctl", None, None, None, None, None, None, None, None),
        (1, 8, EMOJI, None, None, None, None, None, None, None, None),
        (1, 9, "  lead", None, None, None, None, None, None, None, None),
        (1, 10, "line1\nline two\r\nthree", None, None, None, None, None, None, None, None),
        (1, 11, LONG, None, None, None, None, None, None, None, None),
    ]


@pytest.fixture(scope="module")
def out_root(scratch):
    return tempfile.mkdtemp(prefix="books-", dir=scratch)


FIRST_ROWS = [
    # key, first row of four probed-and-last columns, n_filled, last_filled, is_message
    (1, ("a", "b", "c", "d"), 3, 3, False),
    (2, ("m", None, None, None), 1, 1, True),
    (3, (None, "m", None, "z"), 1, 2, True),
    (4, (None, None, None, "z"), 0, 0, False),
    (5, ("", "m", "", ""), 1, 2, True),
]


def test_first_row_profile_and_override(spark, out_root):
    rows = []
    for k, first, *_ in FIRST_ROWS:
        rows.append((k, 1, *first))
        rows.append((k, 2, *(["a much longer value here"] * 4)))
    df = spark.createDataFrame(rows, "k int, seq int, c1 string, c2 string, c3 string, c4 string")
    from sheetwright.plans.workbooks import sheet_layouts

    lay = {r["k"]: r for r in sheet_layouts(SheetRows("t", df, ["k"], ["c1", "c2", "c3", "c4"], ["seq"])).collect()}
    for k, _, n_filled, last, msg in FIRST_ROWS:
        assert (lay[k]["n_filled"], lay[k]["last_filled"], lay[k]["is_message"]) == (n_filled, last, msg), k
        fitted = len("a much longer value here") + 2
        assert lay[k]["widths"] == [14 if i == last else fitted for i in range(1, 5)], k
    two = spark.createDataFrame([(1, 1, "a", "b")], "k int, seq int, c1 string, c2 string")
    l2 = sheet_layouts(SheetRows("t", two, ["k"], ["c1", "c2"], ["seq"])).first()
    assert (l2["n_filled"], l2["last_filled"], l2["is_message"]) == (1, 1, True)
    one = spark.createDataFrame([(1, 1, "a")], "k int, seq int, c1 string")
    l1 = sheet_layouts(SheetRows("t", one, ["k"], ["c1"], ["seq"])).first()
    assert (l1["n_filled"], l1["last_filled"], l1["is_message"]) == (0, 0, False)


def test_column_letters():
    assert [column_letters(n) for n in (1, 26, 27, 52, 703, 16384)] == ["A", "Z", "AA", "AZ", "AAA", "XFD"]
