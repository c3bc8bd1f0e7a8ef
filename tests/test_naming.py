"""File, sheet and tab names worked out by hand from the naming rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sheetwright.functions import naming

D = dt.datetime

REQUESTS = [
    # id, start, end, report name, category, expected stem
    (1, D(2024, 1, 31), D(2024, 1, 31), "Orders", "Home Loans", "As_Of_01312024_Orders_Home_Loans_02052024"),
    (2, D(2024, 1, 1), D(2024, 1, 31), "Orders", "Home Loans", "01012024-01312024_Orders_Home_Loans_02052024"),
    (3, D(2024, 1, 1), None, "Orders", "", "01012024-_Orders_02052024"),
    (4, None, D(2024, 1, 31), "Orders", "", "01312024_Orders_02052024"),
    (5, None, None, "Orders", "", "Orders_02052024"),
    (6, D(2024, 1, 31, 8), D(2024, 1, 31, 17), "Orders", "", "01312024-01312024_Orders_02052024"),
    (7, D(2024, 2, 1), D(2024, 1, 1), "Orders", "", "02012024-01012024_Orders_02052024"),
    (8, None, None, "Orders", " ", "Orders___02052024"),
    (9, None, None, None, "A  B", "_A__B_02052024"),
    (10, None, None, "Open Orders", None, "Open Orders_02052024"),
    (11, D(2024, 1, 31), D(2024, 1, 31), "Orders", "a\tb/c", "As_Of_01312024_Orders_a\tb/c_02052024"),
]
SCHEMA = "id int, start_ts timestamp_ntz, end_ts timestamp_ntz, report_name string, category string, want string"


def test_report_file_stems(spark):
    df = spark.createDataFrame(REQUESTS, SCHEMA)
    stem = naming.report_file_stem(F.col("report_name"), F.col("start_ts"), F.col("end_ts"), F.col("category"),
                                   dt.date(2024, 2, 5))
    got = {r["id"]: (r["stem"], r["want"]) for r in df.select("id", "want", stem.alias("stem")).collect()}
    for i, (stem_, want) in got.items():
        assert stem_ == want, i


def test_period_label_both_null_is_empty_not_null(spark):
    df = spark.createDataFrame([(None, None)], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(naming.period_label(F.col("a"), F.col("b"))).first()[0] == ""


def test_pack_stem_ignores_tabs(spark):
    df = spark.createDataFrame([(D(2024, 1, 31), D(2024, 1, 31), "Auto")], "s timestamp_ntz, e timestamp_ntz, c string")
    stem = naming.pack_file_stem(F.col("s"), F.col("e"), F.col("c"), dt.date(2024, 2, 5))
    assert df.select(stem).first()[0] == "As_Of_01312024_SLA_Reports_Auto_02052024"


def test_sheet_name_cuts_in_utf16_units(spark):
    rows = [
        ("As_Of_01312024_Orders_Home_Loans_02052024", "As_Of_01312024_Orders_Home_Loan"),
        ("short", "short"),
        # 30 letters and an emoji (two UTF-16 units) exceed 31 units: the emoji is dropped whole.
        ("a" * 30 + "\U0001F600" + "b", "a" * 30),
        ("a" * 29 + "\U0001F600" + "b", "a" * 29 + "\U0001F600"),
    ]
    df = spark.createDataFrame(rows, "stem string, want string")
    for r in df.select(naming.sheet_name(F.col("stem")).alias("got"), "want").collect():
        assert r["got"] == r["want"]


def test_tab_names_and_uniqueness(spark):
    tabs = spark.createDataFrame(
        [(1, "Open_Orders"), (2, "Orders_Shipped_Late_By_Priority_2023"), (3, "Orders_Shipped_Late_By_Priority_2024"),
         (4, "a/b:c?[d]"), (5, "OPEN ORDERS")],
        "tab_no int, report_name string",
    ).withColumn("tab_name", naming.tab_name(F.col("report_name")))
    named = naming.unique_sheet_names(tabs, [], "tab_no", "tab_name")
    got = {r["tab_no"]: r["sheet_name"] for r in named.collect()}
    assert got == {
        1: "Open Orders",
        2: "Orders Shipped Late By Priority",
        3: "Orders Shipped Late By Prio (2)",
        4: "a_b_c__d_",
        5: "OPEN ORDERS (2)",
    }


def test_safe_file_name_keeps_files_inside(spark):
    df = spark.createDataFrame([("../x.xlsx",), ('a<b>c:d"e|f?g*h\\i\x01.xlsx',), ("Åb c.xlsx",)], "n string")
    got = [r[0] for r in df.select(naming.safe_file_name(F.col("n"))).collect()]
    assert got == [".._x.xlsx", "a_b_c_d_e_f_g_h_i_.xlsx", "Åb c.xlsx"]
