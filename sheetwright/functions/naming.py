"""Workbook file names and sheet names as Column expressions.

A workbook is named ``[period_]NAME_[category_]MMddyyyy.xlsx``:

* the period label turns two optional dates into ``As_Of_MMddyyyy`` (both set
  and equal, time included), ``start-end``, ``start-`` or ``end``;
* an empty period or category is dropped together with its underscore;
* spaces in the category become underscores, and nothing else changes.

A single-report sheet is named after the first 31 UTF-16 code units of the file
stem; a pack tab after the first 31 of its report name with ``_`` shown as a
space. The writers make names legal and unique (``legal_sheet_name`` and
``unique_sheet_names``) and file names safe (``safe_file_name``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwright.functions.cells import utf16_prefix

DATE_FORMAT = "MMddyyyy"
SHEET_NAME_UNITS = 31
DEFAULT_PACK_NAME = "SLA_Reports"
DEFAULT_TODAY = _dt.date(2024, 2, 5)

# Characters a sheet name may not contain.
SHEET_NAME_ILLEGAL = r"[:\\/?*\[\]]"
# Characters a file name may not contain: < > : " / \ | ? * and U+0000 to U+001F.
FILE_NAME_ILLEGAL = r'[<>:"/\\|?*\x00-\x1F]'


def _fmt(c: Column) -> Column:
    return F.date_format(c, DATE_FORMAT)


def period_label(start: Column, end: Column) -> Column:
    """Label of an optional period; the empty string when both ends are null."""
    same = start.isNotNull() & end.isNotNull() & (start == end)
    head = F.when(start.isNotNull(), F.concat(_fmt(start), F.lit("-"))).otherwise(F.lit(""))
    tail = F.when(end.isNotNull(), _fmt(end)).otherwise(F.lit(""))
    return F.when(same, F.concat(F.lit("As_Of_"), _fmt(end))).otherwise(F.concat(head, tail))


def _today_text(today: _dt.date | str) -> Column:
    if isinstance(today, str):
        today = _dt.date.fromisoformat(today)
    return F.lit(today.strftime("%m%d%Y"))


def file_stem(name: Column, start: Column, end: Column, category: Column,
              today: _dt.date | str = DEFAULT_TODAY) -> Column:
    """``[period_]name_[category_]MMddyyyy`` with spaces in the category as ``_``."""
    label = period_label(start, end)
    cat = F.coalesce(category, F.lit(""))
    return F.concat(
        F.when(label != "", F.concat(label, F.lit("_"))).otherwise(F.lit("")),
        F.coalesce(name, F.lit("")),
        F.lit("_"),
        F.when(cat != "", F.concat(F.replace(cat, F.lit(" "), F.lit("_")), F.lit("_"))).otherwise(F.lit("")),
        _today_text(today),
    )


def report_file_stem(name: Column, start: Column, end: Column, category: Column,
                     today: _dt.date | str = DEFAULT_TODAY) -> Column:
    """Stem of a single-report workbook."""
    return file_stem(name, start, end, category, today)


def pack_file_stem(start: Column, end: Column, category: Column,
                   today: _dt.date | str = DEFAULT_TODAY,
                   pack_name: str = DEFAULT_PACK_NAME) -> Column:
    """Stem of a pack workbook: the fixed pack name; the tabs play no part."""
    return file_stem(F.lit(pack_name), start, end, category, today)


def xlsx_name(stem: Column) -> Column:
    return F.concat(stem, F.lit(".xlsx"))


def sheet_name(stem: Column) -> Column:
    """A single report's sheet: the first 31 UTF-16 code units of the file stem."""
    return utf16_prefix(stem, SHEET_NAME_UNITS)


def tab_name(report_name: Column) -> Column:
    """A pack tab: the first 31 UTF-16 code units of the report name, ``_`` as space."""
    return F.replace(utf16_prefix(report_name, SHEET_NAME_UNITS), F.lit("_"), F.lit(" "))


def legal_sheet_name(name: Column) -> Column:
    """Replace the characters a sheet name may not hold with ``_``."""
    return F.regexp_replace(name, SHEET_NAME_ILLEGAL, "_")


def safe_file_name(name: Column) -> Column:
    """Replace characters illegal in a file name with ``_``.

    Path separators are among them, so a name like ``../x`` stays inside the
    output folder as ``.._x``.
    """
    return F.regexp_replace(name, FILE_NAME_ILLEGAL, "_")


def clash_key(name: Column) -> Column:
    """Names equal ignoring case share a clash key."""
    return F.lower(name)


def unique_sheet_names(tabs: DataFrame, group: list[str], order: str, name: str,
                       out: str = "sheet_name") -> DataFrame:
    """Make the tab names of each group legal and unique ignoring case.

    Going in ``order``, a name equal (ignoring case) to an earlier tab's final
    name gets `` (k)`` with the smallest k from 2 that makes it unique, the base
    cut so the whole name fits in 31 UTF-16 code units.

    The tabs of a group, those of one workbook, are collected into one array.
    The renaming itself is a fold over that array, all in Spark SQL.
    """
    legal = tabs.withColumn("_legal", legal_sheet_name(F.col(name)))
    per_group = legal.groupBy(*group).agg(
        F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col("_legal").alias("n")))).alias("_tabs")
    )
    named = per_group.select(*group, F.explode(unique_in_order(F.col("_tabs"))).alias("_t"))
    named = named.select(*group, F.col("_t.o").alias(order), F.col("_t.n").alias(out))
    return tabs.join(named, on=[*group, order], how="left") if group else tabs.join(named, on=[order], how="left")


def unique_in_order(tabs: Column) -> Column:
    """Fold over an ordered ``array<struct<o, n>>`` of legal names, giving each its final unique name.

    Returns ``array<struct<o:int, n:string>>``: a name equal (ignoring case) to
    an earlier final name gets `` (k)`` with the smallest free k from 2.
    """
    return F.aggregate(
        tabs,
        F.array().cast("array<struct<o:int,n:string>>"),
        lambda acc, t: F.concat(
            acc,
            F.array(F.struct(t["o"].cast("int").alias("o"), _first_free_name(acc, t["n"]).alias("n"))),
        ),
    )


def _first_free_name(done: Column, base: Column) -> Column:
    taken = F.transform(done, lambda d: F.lower(d["n"]))
    candidates = F.transform(
        F.sequence(F.lit(1), F.size(done) + 1),
        lambda k: F.when(k == 1, base).otherwise(
            F.concat(
                utf16_prefix(base, SHEET_NAME_UNITS - (F.length(F.concat(F.lit(" ("), k.cast("string"), F.lit(")"))))),
                F.lit(" ("), k.cast("string"), F.lit(")"),
            )
        ),
    )
    free = F.filter(candidates, lambda n: ~F.array_contains(taken, F.lower(n)))
    return F.element_at(free, 1)
