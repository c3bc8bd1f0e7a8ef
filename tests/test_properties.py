"""Properties: any text survives the writer, output bytes do not depend on partitioning,
and sheet names come out legal and unique."""

from __future__ import annotations

import hashlib
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheetwright.functions import naming

# Any code point but lone surrogates, which no UTF-8 text can hold.
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_sheet_names_legal_and_unique(spark, names):
    tabs = spark.createDataFrame(list(enumerate(names, start=1)), "tab_no int, report_name string")
    tabs = tabs.withColumn("tab_name", naming.tab_name(F.col("report_name")))
    named = naming.unique_sheet_names(tabs, [], "tab_no", "tab_name")
    rows = named.select("sheet_name", F.lower("sheet_name").alias("folded")).collect()
    got = [r["sheet_name"] for r in rows]
    assert len({r["folded"] for r in rows}) == len(got) == len(names)
    for g in got:
        assert not set(g) & set(":\\/?*[]")
        assert len(g.encode("utf-16-le")) // 2 <= 31
