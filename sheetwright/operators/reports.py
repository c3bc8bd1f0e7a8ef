"""Per-report operators over the report row tables.

A report is the rows of one source table that share ``(request_id, report_code)``.
Its export order is ``row_seq`` and then every exported column in sheet order,
each ascending with nulls first; rows equal in all of these are exact repeats
and take consecutive numbers.

Operators that need ``row_no`` use the skew-proof numbering in
``sheetwright.operators.numbering``. Operators that only need per-report
figures (counts, widths, the first row) are aggregations with map-side partial
aggregation, so a report holding a large share of the rows is summed across
many tasks before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetwright.functions import cells
from sheetwright.operators.first_rows import first_in_order
from sheetwright.operators.numbering import number_rows
from sheetwright.sources.tables import REPORT_COLUMNS, REPORT_KEY

SOURCES = list(REPORT_COLUMNS)


def _dtypes(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def export_order(columns: list[str]) -> list[Column]:
    """row_seq, then the exported columns, each ascending with nulls first."""
    return [F.col("row_seq").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in columns]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def numbered(df: DataFrame, source: str, keep: list[str] | None = None) -> DataFrame:
    """The rows of one source table with ``row_no`` in export order, and of their columns those in ``keep`` if given."""
    return number_rows(df, REPORT_KEY, export_order(REPORT_COLUMNS[source]), keep=keep)


def _per_source(tables: dict[str, DataFrame], fn) -> DataFrame:
    return _union([fn(tables[s], s) for s in SOURCES])


# ---------------------------------------------------------------------------
# Rows and cells
# ---------------------------------------------------------------------------

def report_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per report row: its 1-based position in export order."""
    def one(df, source):
        return numbered(df, source, keep=["row_seq"]).select(
            F.lit(source).alias("source"), "request_id", "report_code", "row_no", "row_seq"
        )
    return _per_source(tables, one)


def header_cells(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (report, exported column): the column name as the header."""
    def one(df, source):
        names = REPORT_COLUMNS[source]
        reports = df.select(*REPORT_KEY).distinct()
        return reports.select(
            F.lit(source).alias("source"), *REPORT_KEY,
            F.posexplode(F.array(*[F.lit(n) for n in names])).alias("pos", "header"),
        ).select("source", *REPORT_KEY, (F.col("pos") + 1).cast("int").alias("col_no"), "header")
    return _per_source(tables, one)


def cells_array(df: DataFrame, columns: list[str]) -> Column:
    types = _dtypes(df)
    return F.array(*[cells.cell_struct(F.col(c), types[c]) for c in columns])


def body_cells(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (report row, exported column) with the typed cell."""
    def one(df, source):
        cols = REPORT_COLUMNS[source]
        n = numbered(df, source)
        return n.select(
            F.lit(source).alias("source"), *REPORT_KEY, "row_no",
            F.posexplode(cells_array(df, cols)).alias("pos", "cell"),
        ).select(
            "source", *REPORT_KEY, "row_no", (F.col("pos") + 1).cast("int").alias("col_no"),
            F.col("cell.kind").alias("kind"), F.col("cell.num").alias("num"), F.col("cell.text").alias("text"),
        )
    return _per_source(tables, one)


def tall_flag(df: DataFrame, columns: list[str]) -> Column:
    """Some exported string cell, after the cut, holds a line feed."""
    types = _dtypes(df)
    flags = [cells.has_line_feed(F.col(c), types[c]) for c in columns if cells.is_string(types[c])]
    return reduce(lambda a, b: a | b, flags) if flags else F.lit(False)


def row_heights(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per data row: whether it is capped at 15 points."""
    def one(df, source):
        tall = tall_flag(df, REPORT_COLUMNS[source])
        return numbered(df, source).select(
            F.lit(source).alias("source"), *REPORT_KEY, "row_no", tall.alias("is_tall"),
        ).withColumn("height", F.when(F.col("is_tall"), F.lit(cells.ROW_HEIGHT_CAP)).cast("double"))
    return _per_source(tables, one)


# ---------------------------------------------------------------------------
# First row
# ---------------------------------------------------------------------------

def _profile_of(first: Column, df: DataFrame, columns: list[str]) -> list[Column]:
    """n_filled, last_filled, is_message of a first-row struct (last column left out)."""
    types = _dtypes(df)
    probed = columns[:-1]
    filled = [cells.is_filled(first[c], types[c]) for c in probed]
    n_filled = reduce(lambda a, b: a + b, [f.cast("int") for f in filled]) if filled else F.lit(0)
    last = F.lit(0)
    for i, f in enumerate(filled, start=1):
        last = F.when(f, F.lit(i)).otherwise(last)
    n_filled = F.coalesce(n_filled, F.lit(0))
    return [n_filled.cast("int").alias("n_filled"), last.cast("int").alias("last_filled"),
            (n_filled == 1).alias("is_message")]


def first_rows(df: DataFrame, source: str) -> DataFrame:
    """The first row of each report in export order, as struct column ``first``, with ``n_rows``.

    The export order is row_seq, then the exported columns, nulls first; the
    first row is found without sorting every report (``first_in_order``).
    """
    cols = REPORT_COLUMNS[source]
    sizes = df.groupBy(*REPORT_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    first = first_in_order(df, REPORT_KEY, ["row_seq", *cols])
    return sizes.join(first, REPORT_KEY)


def first_row_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per report: filled cells of data row 1 without the last column, the rightmost, and the message flag."""
    def one(df, source):
        first = first_rows(df, source)
        return first.select(F.lit(source).alias("source"), *REPORT_KEY,
                            *_profile_of(F.col("first"), df, REPORT_COLUMNS[source]))
    return _per_source(tables, one)


def message_row_sheets(tables: dict[str, DataFrame]) -> DataFrame:
    """Reports whose first data row is highlighted as a message, with the message."""
    def one(df, source):
        cols = REPORT_COLUMNS[source]
        types = _dtypes(df)
        first = first_rows(df, source)
        prof = first.select("*", *_profile_of(F.col("first"), df, cols))
        text = F.lit(None).cast("string")
        for i, c in enumerate(cols, start=1):
            text = F.when(F.col("last_filled") == i, cells.plain_text(F.col("first")[c], types[c])).otherwise(text)
        return prof.where("is_message").select(
            F.lit(source).alias("source"), *REPORT_KEY, F.col("last_filled").alias("message_col"),
            text.alias("message_text"), "n_rows",
        )
    return _per_source(tables, one)


def row_styles(tables: dict[str, DataFrame]) -> DataFrame:
    """Fill, font colour, bold and alignment of every sheet row (header is row 0).

    Data row 1 of a message report is yellow with bold red text; its flag is
    computed from that row itself, so no per-report table is joined back.
    """
    def one(df, source):
        cols = REPORT_COLUMNS[source]
        n = numbered(df, source)
        prof = _profile_of(F.struct(*[F.col(c) for c in cols]), df, cols)
        is_message = (F.col("row_no") == 1) & prof[2]
        data = n.select(F.lit(source).alias("source"), *REPORT_KEY, "row_no", is_message.alias("_m")).select(
            "source", *REPORT_KEY, "row_no",
            F.when(F.col("_m"), F.lit("FFFF00")).alias("fill"),
            F.when(F.col("_m"), F.lit("FF0000")).alias("font_color"),
            F.col("_m").alias("bold"),
            F.lit("top").alias("valign"),
        )
        header = df.select(*REPORT_KEY).distinct().select(
            F.lit(source).alias("source"), *REPORT_KEY, F.lit(0).alias("row_no"),
            F.lit("FF0000").alias("fill"), F.lit("FFFFFF").alias("font_color"),
            F.lit(True).alias("bold"), F.lit(None).cast("string").alias("valign"),
        )
        return data.unionByName(header)
    return _per_source(tables, one)


# ---------------------------------------------------------------------------
# Widths
# ---------------------------------------------------------------------------

def line_length(df: DataFrame, c: str) -> Column:
    """Longest line of the text a cell shows.

    Only string values can hold a line feed, so other types take the length of
    their plain text directly.
    """
    dtype = _dtypes(df)[c]
    if not cells.is_string(dtype):
        return F.coalesce(F.length(cells.plain_text(F.col(c), dtype)), F.lit(0))
    return cells.longest_line(cells.shown_text(F.col(c), dtype))


def fitted_widths(df: DataFrame, columns: list[str]) -> list[Column]:
    """Aggregates: the fitted width of each exported column, in order."""
    out = []
    for c in columns:
        longest = F.coalesce(F.max(line_length(df, c)), F.lit(0))
        out.append(F.least(F.lit(cells.MAX_WIDTH),
                           F.greatest(F.lit(len(c)), longest) + cells.WIDTH_PADDING).cast("int"))
    return out


def column_widths(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (report, column): min(255, max(header length, longest line) + 2)."""
    def one(df, source):
        cols = REPORT_COLUMNS[source]
        per_report = df.groupBy(*REPORT_KEY).agg(
            F.array(*[w for w in fitted_widths(df, cols)]).alias("_w")
        )
        return per_report.select(
            F.lit(source).alias("source"), *REPORT_KEY,
            F.posexplode(F.arrays_zip(F.array(*[F.lit(c) for c in cols]).alias("h"), F.col("_w").alias("w"))).alias("pos", "hw"),
        ).select("source", *REPORT_KEY, (F.col("pos") + 1).cast("int").alias("col_no"),
                 F.col("hw.h").alias("header"), F.col("hw.w").alias("width"))
    return _per_source(tables, one)


def width_override(tables: dict[str, DataFrame]) -> DataFrame:
    """Fitted widths with the first row's last filled probed column set to 14."""
    widths = column_widths(tables)
    prof = first_row_profile(tables).select("source", *REPORT_KEY, "last_filled")
    return widths.join(prof, ["source", *REPORT_KEY], "left").select(
        "source", *REPORT_KEY, "col_no",
        F.when((F.col("last_filled") > 0) & (F.col("col_no") == F.col("last_filled")), F.lit(14))
        .otherwise(F.col("width")).cast("int").alias("width"),
    )


# ---------------------------------------------------------------------------
# Checks over cells and reports
# ---------------------------------------------------------------------------

def report_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per report (repeats counted), with the source table."""
    def one(df, source):
        return df.groupBy(*REPORT_KEY).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(source).alias("source"), *REPORT_KEY, "n_rows")
    return _per_source(tables, one)


def _string_columns(df: DataFrame, source: str) -> list[tuple[int, str]]:
    types = _dtypes(df)
    return [(i, c) for i, c in enumerate(REPORT_COLUMNS[source], start=1) if cells.is_string(types[c])]


def truncated_cells(tables: dict[str, DataFrame]) -> DataFrame:
    """Text cells longer than one cell holds, with their full UTF-16 length.

    Long cells are rare: only the reports holding one are numbered, found by a
    filtered scan and kept with a semi join.
    """
    def one(df, source):
        str_cols = _string_columns(df, source)
        over = reduce(lambda a, b: a | b, [cells.over_cell_limit(F.col(c)) for _, c in str_cols])
        hit = df.where(over).select(*REPORT_KEY).distinct()
        n = numbered(df.join(hit, REPORT_KEY, "left_semi"), source).where(over)
        exploded = n.select(
            F.lit(source).alias("source"), *REPORT_KEY, "row_no",
            F.explode(F.array(*[
                F.struct(F.lit(i).alias("col_no"), cells.utf16_length(F.col(c)).cast("long").alias("length_utf16"))
                for i, c in str_cols
            ])).alias("x"),
        )
        return exploded.where(F.col("x.length_utf16") > cells.MAX_CELL_UNITS).select(
            "source", *REPORT_KEY, "row_no", F.col("x.col_no").cast("int").alias("col_no"), "x.length_utf16")
    return _per_source(tables, one)


def formula_like_cells(tables: dict[str, DataFrame]) -> DataFrame:
    """String cells a spreadsheet would read as a formula or a number."""
    def one(df, source):
        parts = []
        for i, c in _string_columns(df, source):
            v = F.col(c)
            looks = (F.when((F.length(v) >= 2) & F.substring(v, 1, 1).isin("=", "+", "-", "@"), "formula")
                     .when(v.rlike(r"^0[0-9]+\z"), "leading_zero"))
            parts.append(F.struct(F.lit(i).alias("col_no"), looks.alias("looks_like")))
        x = df.select(*REPORT_KEY, F.explode(F.array(*parts)).alias("x")).where(F.col("x.looks_like").isNotNull())
        return x.groupBy(*REPORT_KEY, F.col("x.col_no").alias("col_no"), F.col("x.looks_like").alias("looks_like")).agg(
            F.count(F.lit(1)).alias("n_cells")).select(
            F.lit(source).alias("source"), *REPORT_KEY, F.col("col_no").cast("int"), "looks_like", "n_cells")
    return _per_source(tables, one)


CONTROL_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
ESCAPE_LIKE = r"_x[0-9A-Fa-f]{4}_"


def control_char_cells(tables: dict[str, DataFrame]) -> DataFrame:
    """String cells holding code points XML forbids, or literal ``_xHHHH_`` sequences."""
    def one(df, source):
        parts = [
            F.struct(F.lit(i).alias("col_no"),
                     F.coalesce(F.col(c).rlike(CONTROL_CHARS), F.lit(False)).cast("long").alias("ctl"),
                     F.coalesce(F.col(c).rlike(ESCAPE_LIKE), F.lit(False)).cast("long").alias("esc"))
            for i, c in _string_columns(df, source)
        ]
        x = df.select(*REPORT_KEY, F.explode(F.array(*parts)).alias("x")).where("x.ctl + x.esc > 0")
        return x.groupBy(*REPORT_KEY, F.col("x.col_no").alias("col_no")).agg(
            F.sum("x.ctl").alias("n_control"), F.sum("x.esc").alias("n_escape_like")).select(
            F.lit(source).alias("source"), *REPORT_KEY, F.col("col_no").cast("int"), "n_control", "n_escape_like")
    return _per_source(tables, one)


def lossy_cells(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-string values that must be stored as text, by reason."""
    def one(df, source):
        types = _dtypes(df)
        parts = []
        for i, c in enumerate(REPORT_COLUMNS[source], start=1):
            reason = cells.lossy_reason(F.col(c), types[c])
            if reason is not None and not cells.is_string(types[c]):
                parts.append(F.struct(F.lit(i).alias("col_no"), reason.alias("reason")))
        x = df.select(*REPORT_KEY, F.explode(F.array(*parts)).alias("x")).where(F.col("x.reason").isNotNull())
        return x.groupBy(*REPORT_KEY, F.col("x.col_no").alias("col_no"), F.col("x.reason").alias("reason")).agg(
            F.count(F.lit(1)).alias("n_cells")).select(
            F.lit(source).alias("source"), *REPORT_KEY, F.col("col_no").cast("int"), "reason", "n_cells")
    return _per_source(tables, one)


def cell_kind_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """How many cells of each exported column become each kind, over the whole table."""
    def one(df, source):
        types = _dtypes(df)
        parts = [F.struct(F.lit(i).alias("col_no"), F.lit(c).alias("column_name"),
                          cells.cell_kind(F.col(c), types[c]).alias("kind"))
                 for i, c in enumerate(REPORT_COLUMNS[source], start=1)]
        x = df.select(F.explode(F.array(*parts)).alias("x"))
        return x.groupBy("x.col_no", "x.column_name", "x.kind").agg(F.count(F.lit(1)).alias("n_cells")).select(
            F.lit(source).alias("source"), F.col("col_no").cast("int"), "column_name", "kind", "n_cells")
    return _per_source(tables, one)


def tall_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per report: rows, and rows capped at 15 points."""
    def one(df, source):
        tall = tall_flag(df, REPORT_COLUMNS[source])
        return df.groupBy(*REPORT_KEY).agg(
            F.count(F.lit(1)).alias("n_rows"), F.sum(tall.cast("long")).alias("n_tall")).select(
            F.lit(source).alias("source"), *REPORT_KEY, "n_rows", F.coalesce("n_tall", F.lit(0)).alias("n_tall"))
    return _per_source(tables, one)


def largest_reports(tables: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """The k reports with the most rows over both tables, with their share of all rows.

    The per-report counts come from a partial aggregation; the top k is then
    taken with ``orderBy().limit(k)``, which Spark runs as a per-partition
    top-k followed by one small merge.
    """
    sizes = report_sizes(tables)
    order = [F.col("n_rows").desc(), "request_id", "report_code", "source"]
    top = sizes.orderBy(*order).limit(k)
    # k rows: a window without partitioning is fine here.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    # The total of all rows enters as a scalar subquery: one value, no join.
    total = sizes.agg(F.sum("n_rows")).scalar()
    return ranked.select("rank", "source", *REPORT_KEY, "n_rows", (F.col("n_rows") / total).alias("share"))


def split_oversize_reports(tables: dict[str, DataFrame], limit: int = cells.MAX_DATA_ROWS) -> DataFrame:
    """Chunks of at most ``limit`` rows for every report longer than ``limit``.

    Chunk boundaries follow from the row count alone (chunk c holds row_no
    (c-1)*limit+1 .. min(c*limit, n)), so no row is moved to compute them.
    """
    big = report_sizes(tables).where(F.col("n_rows") > limit)
    chunks = big.select(
        "source", *REPORT_KEY, "n_rows",
        F.explode(F.sequence(F.lit(1), F.ceil(F.col("n_rows") / F.lit(limit)).cast("int"))).alias("chunk_no"))
    first = (F.col("chunk_no") - 1) * limit + 1
    last = F.least(F.col("chunk_no") * limit, F.col("n_rows"))
    return chunks.select(
        "source", *REPORT_KEY, F.col("chunk_no").cast("int"), first.cast("int").alias("first_row_no"),
        last.cast("int").alias("last_row_no"), (last - first + 1).cast("long").alias("n_rows"))
