"""Cell rules as native Spark Column expressions.

Each exported value becomes one spreadsheet cell of a fixed kind:

* null or the empty string -> ``blank``
* strings -> ``text``, always literal, cut to 32,767 UTF-16 code units
* booleans -> ``bool`` (num 1 or 0)
* integers and decimals -> ``number``, or ``text`` above 15 significant digits,
  because a spreadsheet stores numbers as doubles and would change them
* doubles -> ``number``; NaN and infinities -> ``text``
* dates -> ``date``, timestamps -> ``datetime``, as days since 1899-12-30;
  before 1900-03-01 they become ``text`` (the spreadsheet calendar is wrong there)
* anything else (intervals, binary, nested values) -> ``text``

Everything here is a built-in expression, so it stays inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spreadsheet limits.
MAX_CELL_UNITS = 32767          # characters in one cell, counted in UTF-16 code units
MAX_DATA_ROWS = 1048575         # rows below the header row
MAX_COLUMNS = 16384
MAX_SIGNIFICANT_DIGITS = 15     # a double holds 15 significant decimal digits exactly
MAX_WIDTH = 255
WIDTH_PADDING = 2
ROW_HEIGHT_CAP = 15.0

# Day 0 of the spreadsheet date system and the first day it numbers correctly.
EPOCH_DATE = "1899-12-30"
FIRST_EXACT_DATE = "1900-03-01"

_ASTRAL = r"[\x{10000}-\x{10FFFF}]"
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units: code points outside the BMP count twice."""
    return F.length(c) + (F.length(c) - F.length(F.regexp_replace(c, _ASTRAL, "")))


def over_cell_limit(c: Column) -> Column:
    """True when a string is longer than one cell holds (UTF-16 units)."""
    return (F.length(c) > MAX_CELL_UNITS // 2) & (utf16_length(c) > MAX_CELL_UNITS)


def utf16_prefix(c: Column, units: int | Column) -> Column:
    """The longest prefix of whole code points that fits in ``units`` UTF-16 code units.

    Strings that certainly fit are returned untouched; only longer ones are
    encoded. A surrogate pair that would straddle the cut is dropped whole.
    """
    u = units if isinstance(units, Column) else F.lit(units)
    enc = F.encode(c, "UTF-16BE")
    last_high = F.hex(F.substring(enc, u * 2 - 1, F.lit(1))).isin("D8", "D9", "DA", "DB")
    cut = F.decode(F.substring(enc, F.lit(1), u * 2), "UTF-16BE")
    cut_short = F.decode(F.substring(enc, F.lit(1), u * 2 - 2), "UTF-16BE")
    return (
        F.when(F.length(c) * 2 <= u, c)
        .when(utf16_length(c) <= u, c)
        .when(last_high, cut_short)
        .otherwise(cut)
    )


def cut_text(c: Column) -> Column:
    """A string as one cell keeps it: cut to 32,767 UTF-16 code units."""
    return utf16_prefix(c, MAX_CELL_UNITS)


def significant_digits(c: Column) -> Column:
    """Digits from the first to the last non-zero one of an integer or decimal."""
    digits = F.translate(F.abs(c).cast("string"), ".-", "")
    return F.length(F.regexp_replace(F.regexp_replace(digits, "^0+", ""), "0+$", ""))


def too_many_digits(c: Column, dtype: T.DataType) -> Column:
    """An integer or decimal needs more than 15 significant digits.

    Values below 10^(15 - scale) in magnitude cannot, so only larger ones pay for
    the digit count; small integer types and decimals of precision 15 or less
    never do.
    """
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        return F.lit(False)
    if isinstance(dtype, T.LongType):
        bound = 10 ** MAX_SIGNIFICANT_DIGITS
        small = (c > F.lit(-bound)) & (c < F.lit(bound))
        return ~small & (significant_digits(c.cast("decimal(20,0)")) > MAX_SIGNIFICANT_DIGITS)
    if isinstance(dtype, T.DecimalType):
        if dtype.precision <= MAX_SIGNIFICANT_DIGITS:
            return F.lit(False)
        if dtype.scale <= MAX_SIGNIFICANT_DIGITS:
            bound = F.lit(10 ** (MAX_SIGNIFICANT_DIGITS - dtype.scale)).cast(
                T.DecimalType(min(38, MAX_SIGNIFICANT_DIGITS - dtype.scale + 1), 0))
            small = (c > -bound) & (c < bound)
            return ~small & (significant_digits(c) > MAX_SIGNIFICANT_DIGITS)
        return significant_digits(c) > MAX_SIGNIFICANT_DIGITS
    return significant_digits(c) > MAX_SIGNIFICANT_DIGITS


def datetime_serial(c: Column) -> Column:
    """Days since 1899-12-30 with the time as a day fraction."""
    ts = c.cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", F.lit("1899-12-30 00:00:00").cast("timestamp_ntz"), ts)
    return micros.cast("double") / F.lit(86400000000.0)


def date_serial(c: Column) -> Column:
    return F.datediff(c, F.lit(EPOCH_DATE).cast("date")).cast("double")


def is_string(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))


def is_timestamp(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.TimestampType, T.TimestampNTZType))


def cell_kind(c: Column, dtype: T.DataType) -> Column:
    """The kind of cell a value becomes."""
    if is_string(dtype):
        return F.when(c.isNull() | (c == ""), "blank").otherwise("text")
    if isinstance(dtype, T.BooleanType):
        return F.when(c.isNull(), "blank").otherwise("bool")
    if isinstance(dtype, INTEGRAL_TYPES + (T.DecimalType,)):
        return (
            F.when(c.isNull(), "blank")
            .when(too_many_digits(c, dtype), "text")
            .otherwise("number")
        )
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return (
            F.when(c.isNull(), "blank")
            .when(F.isnan(c) | (F.abs(c) == float("inf")), "text")
            .otherwise("number")
        )
    if isinstance(dtype, T.DateType):
        return (
            F.when(c.isNull(), "blank")
            .when(c < F.lit(FIRST_EXACT_DATE).cast("date"), "text")
            .otherwise("date")
        )
    if is_timestamp(dtype):
        return (
            F.when(c.isNull(), "blank")
            .when(c < F.lit(FIRST_EXACT_DATE).cast("timestamp_ntz"), "text")
            .otherwise("datetime")
        )
    return F.when(c.isNull(), "blank").otherwise("text")


def lossy_reason(c: Column, dtype: T.DataType) -> Column | None:
    """Why a non-string value must be stored as text, or null; None for types that never are."""
    if isinstance(dtype, INTEGRAL_TYPES + (T.DecimalType,)):
        return F.when(c.isNotNull() & too_many_digits(c, dtype), "digits")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(c) | (F.abs(c) == float("inf")), "not_finite")
    if isinstance(dtype, T.DateType):
        return F.when(c < F.lit(FIRST_EXACT_DATE).cast("date"), "before_1900")
    if is_timestamp(dtype):
        return F.when(c < F.lit(FIRST_EXACT_DATE).cast("timestamp_ntz"), "before_1900")
    return None


def plain_text(c: Column, dtype: T.DataType) -> Column:
    """A value's plain SQL string form (used for non-string widths and messages)."""
    if is_string(dtype):
        return c
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(c)
    if isinstance(dtype, T.BinaryType):
        return F.hex(c)
    return c.cast("string")


def cell_num(c: Column, dtype: T.DataType) -> Column:
    """The numeric value of number, bool, date and datetime cells; null otherwise."""
    kind = cell_kind(c, dtype)
    if isinstance(dtype, T.BooleanType):
        return F.when(c.isNotNull(), c.cast("int").cast("double"))
    if isinstance(dtype, INTEGRAL_TYPES + (T.DecimalType,) + (T.DoubleType, T.FloatType)):
        return F.when(kind == "number", c.cast("double"))
    if isinstance(dtype, T.DateType):
        return F.when(kind == "date", date_serial(c))
    if is_timestamp(dtype):
        return F.when(kind == "datetime", datetime_serial(c))
    return F.lit(None).cast("double")


def cell_text(c: Column, dtype: T.DataType) -> Column:
    """The text of text cells; null for every other kind."""
    kind = cell_kind(c, dtype)
    if is_string(dtype):
        return F.when(kind == "text", cut_text(c))
    if isinstance(dtype, T.DateType):
        return F.when(kind == "text", F.date_format(c, "yyyy-MM-dd"))
    if is_timestamp(dtype):
        return F.when(kind == "text", F.date_format(c, "yyyy-MM-dd HH:mm:ss"))
    if isinstance(dtype, (T.BooleanType,)):
        return F.lit(None).cast("string")
    return F.when(kind == "text", cut_text(plain_text(c, dtype)))


def cell_struct(c: Column, dtype: T.DataType) -> Column:
    """struct<kind string, num double, text string> for one value."""
    return F.struct(
        cell_kind(c, dtype).alias("kind"),
        cell_num(c, dtype).alias("num"),
        cell_text(c, dtype).alias("text"),
    )


def shown_text(c: Column, dtype: T.DataType) -> Column:
    """The text a cell shows: strings after the cut, other values in plain form."""
    if is_string(dtype):
        return cut_text(c)
    return plain_text(c, dtype)


def longest_line(text: Column) -> Column:
    """Most code points in one line of ``text`` (lines split at line feeds); 0 for null."""
    multi = F.array_max(F.transform(F.split(text, "\n"), lambda s: F.length(s)))
    return F.coalesce(
        F.when(F.instr(text, "\n") > 0, multi).otherwise(F.length(text)), F.lit(0)
    )


def is_filled(c: Column, dtype: T.DataType) -> Column:
    """A cell counts as filled unless it is null or the empty string."""
    if is_string(dtype):
        return c.isNotNull() & (c != "")
    return c.isNotNull()


def has_line_feed(c: Column, dtype: T.DataType) -> Column:
    """The cut text of a string cell holds a line feed; false for other types."""
    if not is_string(dtype):
        return F.lit(False)
    return F.coalesce(F.instr(cut_text(c), "\n") > 0, F.lit(False))


# ---------------------------------------------------------------------------
# XML
# ---------------------------------------------------------------------------

def markup_escape(text: Column) -> Column:
    """Escape the characters that are markup in XML text: & < > and the double quote."""
    s = F.replace(text, F.lit("&"), F.lit("&amp;"))
    s = F.replace(s, F.lit("<"), F.lit("&lt;"))
    s = F.replace(s, F.lit(">"), F.lit("&gt;"))
    return F.replace(s, F.lit('"'), F.lit("&quot;"))


# Cell style indexes in the workbook's style sheet.
STYLE_HEADER = 1
STYLE_TOP = 2
STYLE_MESSAGE = 3
STYLE_DATE = 4
STYLE_DATETIME = 5
STYLE_DATE_MESSAGE = 6
STYLE_DATETIME_MESSAGE = 7


def _number_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, INTEGRAL_TYPES + (T.DecimalType,)):
        return c.cast("string")
    return c.cast("double").cast("string")


_BLANK_XML = '<c s="%d"/>' % STYLE_TOP
_TEXT_OPEN = '<c s="%d" t="inlineStr"><is><t xml:space="preserve">' % STYLE_TOP
_TEXT_CLOSE = "</t></is></c>"


def _text_xml(text: Column) -> Column:
    return F.concat(F.lit(_TEXT_OPEN), markup_escape(text), F.lit(_TEXT_CLOSE))


def _value_xml(style: int, value: Column, kind_attr: str = "") -> Column:
    return F.concat(F.lit('<c s="%d"%s><v>' % (style, kind_attr)), value, F.lit("</v></c>"))


def cell_xml(c: Column, dtype: T.DataType) -> Column:
    """One ``<c>`` element in the data-row style, with no cell reference.

    Cells are written in column order with blanks included, so positions are
    implied; the blank cells carry the row's alignment style. Each type tests
    its own conditions once, in the order of ``cell_kind``, so the cheap common
    case decides first.
    """
    blank = F.lit(_BLANK_XML)
    if is_string(dtype):
        return F.when(c.isNull() | (c == ""), blank).otherwise(_text_xml(cut_text(c)))
    if isinstance(dtype, T.BooleanType):
        return F.when(c.isNull(), blank).otherwise(_value_xml(STYLE_TOP, c.cast("int").cast("string"), ' t="b"'))
    if isinstance(dtype, INTEGRAL_TYPES + (T.DecimalType,)):
        return (F.when(c.isNull(), blank)
                .when(too_many_digits(c, dtype), _text_xml(cut_text(c.cast("string"))))
                .otherwise(_value_xml(STYLE_TOP, _number_text(c, dtype))))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return (F.when(c.isNull(), blank)
                .when(F.isnan(c) | (F.abs(c) == float("inf")), _text_xml(c.cast("double").cast("string")))
                .otherwise(_value_xml(STYLE_TOP, _number_text(c, dtype))))
    if isinstance(dtype, T.DateType):
        return (F.when(c.isNull(), blank)
                .when(c < F.lit(FIRST_EXACT_DATE).cast("date"), _text_xml(F.date_format(c, "yyyy-MM-dd")))
                .otherwise(_value_xml(STYLE_DATE, date_serial(c).cast("long").cast("string"))))
    if is_timestamp(dtype):
        return (F.when(c.isNull(), blank)
                .when(c < F.lit(FIRST_EXACT_DATE).cast("timestamp_ntz"),
                      _text_xml(F.date_format(c, "yyyy-MM-dd HH:mm:ss")))
                .otherwise(_value_xml(STYLE_DATETIME, datetime_serial(c).cast("string"))))
    return F.when(c.isNull(), blank).otherwise(_text_xml(cut_text(plain_text(c, dtype))))


# Text that needs a spreadsheet escape: code points XML 1.0 cannot carry, carriage
# return (which XML parsers would turn into a line feed), and literal _xHHHH_.
ESCAPE_NEEDED = r"[\x00-\x08\x0B\x0C\x0D\x0E-\x1F\x{FFFE}\x{FFFF}]|_x[0-9A-Fa-f]{4}_"


def row_xml(cols: list[tuple[Column, T.DataType]]) -> Column:
    """The cells of one data row, concatenated (without the enclosing ``<row>``).

    Markup is escaped here; the spreadsheet escape of control characters and
    literal ``_xHHHH_`` is left to the writer for the rare rows that
    ``needs_escape`` marks, which keeps this expression small enough to compile.
    """
    return F.concat(*[cell_xml(c, t) for c, t in cols])


def needs_escape(cols: list[tuple[Column, T.DataType]]) -> Column:
    """The row's string values hold something the writer must escape.

    Only string values can: the cell markup and the other types' text hold
    neither control characters nor ``_xHHHH_``. One scan of the raw values decides.
    """
    strings = [c for c, t in cols if is_string(t)]
    if not strings:
        return F.lit(False)
    return F.coalesce(F.concat_ws("", *strings).rlike(ESCAPE_NEEDED), F.lit(False))
