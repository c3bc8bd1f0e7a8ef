"""Packs on cases that ran past their due date: one workbook per due month, by product and by status."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwright.functions import naming
from sheetwright.plans.keyed_reports import export_keyed_packs
from sheetwright.plans.workbooks import SheetRows
from sheetwright.session import stage
from sheetwright.sources.tables import REPORT_COLUMNS, read_table

#: Tabs in order: name and the column that each groups by.
TABS = [("Late_By_Product", "product"), ("Late_By_Status", "status")]
SHOWN = ["group_value", "n_cases", "n_late", "pct_late"]


def late_case_counts(case_rows: DataFrame) -> DataFrame:
    """Cases and late cases per due month, product and status.

    Rows equal in every exported column are one case, whichever reports list it.
    A case without an opening date, due time or number of open days is left out.
    It is late if it was still open after its due date.
    """
    known = case_rows.select(*REPORT_COLUMNS["case_rows"]).dropna(subset=["opened_on", "due_at", "days_open"])
    # Long comments are compared by their hash, so they don't travel.
    cases = known.withColumn("comments", F.sha2("comments", 256)).distinct()
    late = F.date_add("opened_on", F.col("days_open")) > F.to_date("due_at")
    return cases.groupBy(F.trunc("due_at", "month").alias("due_month"), "product", "status").agg(
        F.count("*").alias("n_cases"), F.count_if(late).alias("n_late"))


def late_case_packs(spark: SparkSession, base_dir: str, out_dir: str, today=naming.DEFAULT_TODAY) -> DataFrame:
    """Write one two-tab pack per due month; return one row per month, tab and group, with the pack's file name."""
    counts = stage(late_case_counts(read_table(spark, base_dir, "case_rows")), "late_case_counts")
    groups = [
        counts.groupBy("due_month", F.col(column).alias("group_value"))
        .agg(F.sum("n_cases").alias("n_cases"), F.sum("n_late").alias("n_late"))
        .withColumn("pct_late", 100.0 * F.col("n_late") / F.col("n_cases"))
        for _, column in TABS
    ]
    tabs = [(name, SheetRows(name, rows, ["due_month"], SHOWN, ["group_value"])) for (name, _), rows in zip(TABS, groups)]
    month = F.col("due_month")
    packs = export_keyed_packs(tabs, counts.select("due_month").distinct(), F.to_timestamp_ntz(month),
                               F.to_timestamp_ntz(F.last_day(month)), F.lit(None).cast("string"), out_dir, today)
    shown = reduce(DataFrame.unionByName, [g.withColumn("tab_no", F.lit(i)) for i, g in enumerate(groups, start=1)])
    return shown.join(packs.select("due_month", "file_name"), "due_month").select("due_month", "tab_no", *SHOWN, "file_name")
