"""Plan and write workbooks: from rows and a sheet plan to files and a written-files table.

``SheetRows`` describes one kind of sheet content: a DataFrame of rows, the
columns that tie a row to its sheet (``key``), the exported columns in sheet
order and the leading sort columns. A sheet plan DataFrame names, for every
sheet to write, its workbook file (``wb``), tab number, sheet name, table name
and active flag, plus the ``key`` values selecting its rows.

:func:`sheet_layouts` reduces the rows to one layout record per key with a
single grouped aggregation (row count, fitted widths, the first row's profile,
truncated cells, tall rows, the bytes of its values). :func:`write_workbooks`
then unions three kinds of records (workbook, sheet, data row), shuffles them
once by workbook, sorts within partitions and hands each partition to the
executor-side writer. Only the writer runs Python; every cell is typed, escaped
and rendered to XML by Spark expressions.

The rows of a workbook of over two times ``PART_BYTES`` do not go to one task.
They are divided, in export order, into parts of about that size, which many
tasks sort, render and compress. The task that writes the workbook then only
copies the compressed parts into it. Parts begin at fixed row numbers, so the
same rows give the same bytes whatever the partitioning.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetwright.functions import cells
from sheetwright.operators import reports
from sheetwright.operators.first_rows import first_in_order, lead_bounds
from sheetwright.operators.numbering import number_rows
from sheetwright.session import stage
from sheetwright.sinks import xlsx

TABLE_STYLE = "TableStyleMedium17"
WIDTH_OVERRIDE = 14

#: Bytes of values in one part of a long workbook, about.
PART_BYTES = 64 << 20
#: Characters of a text that count in deciding where a part begins.
LEADING_CHARACTERS = 100


@dataclass
class SheetRows:
    """Rows of one kind of sheet and how to order and export them."""

    label: str
    rows: DataFrame
    key: list[str]
    columns: list[str]
    order: list[str] = field(default_factory=list)

    def __post_init__(self) -> None:
        """Reject headers a table cannot hold, and show maps, which have no order, as JSON text."""
        names = [c.lower() for c in self.columns]
        if len(set(names)) < len(names):
            raise ValueError(f"column names of {self.label} must differ in more than case")
        maps = [f.name for f in self.rows.schema.fields if isinstance(f.dataType, T.MapType) and f.name in self.columns]
        self.rows = self.rows.withColumns({c: F.to_json(F.col(c)) for c in maps}) if maps else self.rows

    def dtypes(self) -> dict[str, T.DataType]:
        return {f.name: f.dataType for f in self.rows.schema.fields}

    def order_columns(self) -> list[str]:
        """Sort columns: the leading ones, then every exported column to break ties."""
        return list(self.order) + list(self.columns)

    def headers(self) -> Column:
        """The header cells, as an expression over the sheet plan."""
        return F.array(*[F.lit(c) for c in self.columns])

    def rendered(self, values: list[Column]) -> tuple[Column, Column, Column]:
        """Whether a row whose exported columns are ``values`` is tall, whether the writer must escape it, and its cells as XML."""
        types = self.dtypes()
        cols = [(v, types[c]) for v, c in zip(values, self.columns, strict=True)]
        breaks = [cells.has_line_feed(c, t) for c, t in cols if cells.is_string(t)]
        tall = F.coalesce(reduce(lambda a, b: a | b, breaks), F.lit(False)) if breaks else F.lit(False)
        return tall, cells.needs_escape(cols), cells.row_xml(cols)


def sheet_figures(src: SheetRows) -> DataFrame:
    """Per key: row count, fitted widths, truncated cells, tall rows, bytes and leading order value, from one hash aggregation."""
    df = src.rows
    types = src.dtypes()
    strings = [c for c in src.columns if cells.is_string(types[c])]
    n_trunc = reduce(lambda a, b: a + b, [cells.over_cell_limit(F.col(c)).cast("long") for c in strings]) if strings else F.lit(0)
    sized = [c for c in src.columns if isinstance(types[c], (T.StringType, T.BinaryType, T.ArrayType, T.StructType))]
    text_bytes = [F.coalesce(F.octet_length(cells.plain_text(F.col(c), types[c])), F.lit(0)) for c in sized]
    est_bytes = reduce(lambda a, b: a + b, text_bytes, F.lit(8 * len(src.columns)).cast("long"))
    return df.groupBy(*src.key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array(*reports.fitted_widths(df, src.columns)).alias("_fit"),
        F.sum(F.coalesce(n_trunc, F.lit(0))).alias("n_truncated"),
        F.sum(reports.tall_flag(df, src.columns).cast("long")).alias("n_tall"),
        F.sum(est_bytes).alias("est_bytes"),
        *(lead_bounds(df, src.order_columns()) or []),
    )


def sheet_layouts(src: SheetRows, figures: DataFrame | None = None) -> DataFrame:
    """One layout record per key: n_rows, widths, last_filled, is_message, n_truncated, n_tall, est_bytes.

    Counts and widths come from ``sheet_figures``; the first row in export
    order comes from ``first_in_order``; the two per-key tables are joined.
    Both need the figures: given as a staged table, they are worked out once.
    """
    df = src.rows
    order = src.order_columns()
    agg = sheet_figures(src) if figures is None else figures
    first = first_in_order(df, src.key, order, [f"_o{i}" for i in range(len(order))], out="_first", bounds=agg)
    first = first.select(*[F.col(k).alias(f"_fk_{k}") for k in src.key], "_first")
    agg = agg.join(first, [agg[k].eqNullSafe(first[f"_fk_{k}"]) for k in src.key], "left").drop(
        *[f"_fk_{k}" for k in src.key])
    # The first row's exported values sit after the leading sort columns.
    offset = len(src.order)
    first_row = F.struct(*[F.col("_first")[f"_o{offset + j}"].alias(c) for j, c in enumerate(src.columns)])
    prof = reports._profile_of(first_row, df, src.columns)
    agg = agg.select("*", *prof)
    widths = F.transform(
        "_fit",
        lambda w, i: F.when((F.col("last_filled") > 0) & (i + 1 == F.col("last_filled")), F.lit(WIDTH_OVERRIDE)).otherwise(w),
    )
    return agg.select(*src.key, "n_rows", widths.alias("widths"), "n_filled", "last_filled", "is_message",
                      "n_truncated", "n_tall", "est_bytes")


def empty_layout_defaults(columns: list[str]) -> dict[str, Column]:
    """Layout of a sheet with no rows: header-fitted widths, no message, no override."""
    return {
        "n_rows": F.lit(0).cast("long"),
        "widths": F.array(*[F.lit(min(cells.MAX_WIDTH, len(c) + cells.WIDTH_PADDING)) for c in columns]),
        "n_filled": F.lit(0),
        "last_filled": F.lit(0),
        "is_message": F.lit(False),
        "n_truncated": F.lit(0).cast("long"),
        "n_tall": F.lit(0).cast("long"),
        "est_bytes": F.lit(0).cast("long"),
    }


def attach_layout(sheets: DataFrame, layout: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Left-join layouts onto a sheet plan; sheets without rows get the empty layout."""
    lay = layout.select(*[F.col(k).alias(f"_lk_{k}") for k in key],
                        *[F.col(c).alias(f"_l_{c}") for c in empty_layout_defaults(columns)])
    cond = [sheets[k].eqNullSafe(lay[f"_lk_{k}"]) for k in key]
    joined = sheets.join(lay, cond, "left")
    out = joined
    for c, default in empty_layout_defaults(columns).items():
        out = out.withColumn(c, F.when(F.col("_l_n_rows").isNotNull(), F.col(f"_l_{c}")).otherwise(default))
    return out.drop(*[f"_lk_{k}" for k in key], *[f"_l_{c}" for c in empty_layout_defaults(columns)])


def _sheet_records(src: SheetRows, sheets: DataFrame) -> DataFrame:
    meta = F.to_json(F.struct(
        F.col("sheet_name").alias("name"),
        src.headers().alias("headers"),
        F.col("widths").alias("widths"),
        F.col("n_rows").alias("n_rows"),
        F.col("is_message").alias("is_message"),
        F.col("table_name").alias("table_name"),
        F.lit(TABLE_STYLE).alias("table_style"),
        F.col("is_active").alias("is_active"),
        F.col("in_parts").alias("in_parts"),
    ))
    return sheets.select("wb", F.col("tab_no").cast("int").alias("tab_no"), F.lit(0).alias("rec"),
                         F.lit(0).alias("flags"), meta.alias("payload"))


def _workbook_records(all_sheets: DataFrame) -> DataFrame:
    per_wb = all_sheets.groupBy("wb").agg(
        F.sort_array(F.collect_list(F.struct(F.col("tab_no").cast("int").alias("tab_no"),
                                             F.col("sheet_name").alias("name")))).alias("sheets"))
    return per_wb.select("wb", F.lit(0).alias("tab_no"), F.lit(0).alias("rec"), F.lit(0).alias("flags"),
                         F.to_json(F.struct("sheets")).alias("payload"))


def _row_records(si: int, src: SheetRows, sheets: DataFrame) -> DataFrame:
    """The raw values of every row to write; ``rec`` tells which part they come from."""
    targets = sheets.select(*[F.col(k).alias(f"_t_{k}") for k in src.key], "wb", "tab_no")
    cond = [src.rows[k].eqNullSafe(targets[f"_t_{k}"]) for k in src.key]
    joined = src.rows.join(targets, cond, "inner")
    sort_cols = [F.col(c).alias(f"_s{si}_{j}") for j, c in enumerate(src.order_columns())]
    return joined.select("wb", F.col("tab_no").cast("int").alias("tab_no"), F.lit(si + 1).alias("rec"), *sort_cols)


def _rendered(si: int, src: SheetRows) -> tuple[Column, Column]:
    """Writer flags and row XML of a record of :func:`_row_records`, from the raw values it carries."""
    values = [F.col(f"_s{si}_{j}") for j in range(len(src.order), len(src.order_columns()))]
    tall, escape, row = src.rendered(values)
    payload = F.concat(F.when(tall, F.lit(xlsx.TALL_ROW_OPEN)).otherwise(F.lit(xlsx.ROW_OPEN)), row, F.lit("</row>"))
    return tall.cast("int") + escape.cast("int") * xlsx.FLAG_ESCAPE, payload


def _long_workbooks(parts: list[tuple[SheetRows, DataFrame]]) -> tuple[DataFrame, int]:
    """The workbooks (``wb``) to write in parts, and about how many parts they have in all."""
    sizes = reduce(DataFrame.unionByName, [sheets.select("wb", "est_bytes") for _, sheets in parts])
    long = sizes.groupBy("wb").agg(F.sum("est_bytes").alias("n")).where(F.col("n") > 2 * PART_BYTES)
    n_parts = long.agg(F.sum(F.ceil(F.col("n") / PART_BYTES))).first()[0]
    return long.select("wb"), int(n_parts or 0)


def _numbered_parts(si: int, src: SheetRows, sheets: DataFrame) -> DataFrame:
    """The raw values of every row of long ``sheets``, with ``is_message`` of its sheet and its ``part_no``, from 0 in export order.

    ``place`` numbers the parts of all sheets, so that each can have a partition of its own.
    Only the leading sort columns are numbered, to find the first row of each part. Rows equal in them stay together.
    """
    records = _row_records(si, src, F.broadcast(sheets))
    types, lead = src.dtypes(), []
    for j, c in enumerate(src.order or src.columns):
        value = F.col(f"_s{si}_{j}")
        text = cells.is_string(types[c])
        lead.append((F.substring(value, 1, LEADING_CHARACTERS) if text else value).alias(f"_p{j}"))
        if text:  # once a text is cut, later columns would no longer follow the export order
            break
    names = [f"_p{j}" for j in range(len(lead))]
    sheet = ["wb", "tab_no"]
    numbered = number_rows(records.select(*sheet, *lead), sheet, [F.col(c).asc_nulls_first() for c in names])
    n_parts = F.greatest(F.ceil(F.col("est_bytes") / PART_BYTES), F.lit(1))
    # One row per long sheet, so a window over all of them is small.
    earlier = Window.orderBy("wb", "tab_no").rowsBetween(Window.unboundedPreceding, -1)
    plan = sheets.select("wb", F.col("tab_no").cast("int").alias("tab_no"), "is_message",
                         F.coalesce(F.sum(n_parts).over(earlier), F.lit(0)).cast("int").alias("_earlier"),
                         F.greatest(F.ceil(F.col("n_rows") / n_parts), F.lit(1)).alias("_each"))
    first = (F.col("row_no") > 1) & ((F.col("row_no") - 1) % F.col("_each") == 0)
    starts = numbered.join(F.broadcast(plan), sheet).where(first).groupBy(*sheet).agg(
        F.collect_list(F.struct(*names)).alias("_starts"))
    plan = plan.join(starts, sheet, "left").select(*sheet, "is_message", "_earlier", F.coalesce("_starts", F.array()).alias("_starts"))
    begun = F.filter("_starts", lambda start: start <= F.struct(*lead))
    placed = records.join(F.broadcast(plan), sheet).withColumn("part_no", F.size(begun))
    return placed.withColumn("place", F.col("_earlier") + F.col("part_no")).drop("_starts", "_earlier")


def _written_parts(parts: list[tuple[SheetRows, DataFrame]], n_parts: int, writer) -> DataFrame:
    """Compress the rows of long sheets in many tasks; return one record per part for the workbook's writer."""
    written = []
    for si, (src, sheets) in enumerate(parts):
        part = ["wb", "tab_no", "part_no"]
        rows = _numbered_parts(si, src, sheets)
        order = [F.col(c).asc_nulls_first() for c in rows.columns if c.startswith("_s")]
        rows = rows.repartitionById(n_parts, "place").sortWithinPartitions(*part, *order)
        flags, payload = _rendered(si, src)
        marked = F.when(F.col("is_message") & (F.col("part_no") == 0), F.lit(xlsx.FLAG_MESSAGE)).otherwise(F.lit(0))
        written.append(rows.select(*part, (flags + marked).alias("flags"), payload.alias("payload")).mapInArrow(
            writer, xlsx.PART_OUTPUT_SCHEMA))
    found = stage(reduce(DataFrame.unionByName, written), "workbook_parts")
    return found.select("wb", "tab_no", F.lit(xlsx.REC_PART).alias("rec"), F.lit(0).alias("flags"), "payload",
                        F.col("part_no").alias("_s_part"))


def write_workbooks(parts: list[tuple[SheetRows, DataFrame]], out_dir: str, written_path: str,
                    compresslevel: int = 1) -> DataFrame:
    """Write every planned workbook into ``out_dir``; return one row per workbook written.

    ``parts`` pairs each kind of rows with its sheet plan (columns: the key,
    ``wb``, ``tab_no``, ``sheet_name``, ``table_name``, ``is_active`` and the
    layout from :func:`attach_layout`). Sheets of one workbook may come from
    several parts (a pack mixes detail and summary tabs). The writer's result
    (wb, status, message, n_bytes, n_sheets, n_rows) is written to
    ``written_path`` and read back, so the files are written exactly once.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(xlsx)
    if not parts:
        raise ValueError("nothing to write: no sheet sources")
    spark = parts[0][0].rows.sparkSession
    os.makedirs(out_dir, exist_ok=True)
    run_id = uuid.uuid4().hex[:12]
    try:
        records = _records(parts, xlsx.make_part_writer(out_dir, run_id, compresslevel))
        written = records.mapInArrow(xlsx.make_writer(out_dir, run_id, compresslevel), xlsx.WRITER_OUTPUT_SCHEMA)
        written.write.mode("overwrite").parquet(written_path)
    finally:
        _remove_own_temp_files(out_dir, run_id)
    return spark.read.parquet(written_path)


def _records(parts: list[tuple[SheetRows, DataFrame]], part_writer) -> DataFrame:
    """The writer's input: all records, each workbook's in one partition and in order."""
    long, n_parts = _long_workbooks(parts)
    records = []
    if n_parts:
        long = F.broadcast(stage(long, "long_workbooks"))
        records.append(_written_parts([(src, sheets.join(long, "wb", "left_semi")) for src, sheets in parts], n_parts, part_writer))
    sheet_lists = []
    for si, (src, sheets) in enumerate(parts):
        short = sheets.join(long, "wb", "left_anti") if n_parts else sheets
        records.append(_sheet_records(src, short.withColumn("in_parts", F.lit(False))))
        records.append(_row_records(si, src, short))
        if n_parts:
            records.append(_sheet_records(src, sheets.join(long, "wb", "left_semi").withColumn("in_parts", F.lit(True))))
        sheet_lists.append(sheets.select("wb", "tab_no", "sheet_name"))
    records.append(_workbook_records(reduce(lambda a, b: a.unionByName(b), sheet_lists)))
    allrec = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), records)
    sort_cols = [c for c in allrec.columns if c.startswith("_s")]
    ordered = (
        allrec.repartition("wb")
        .sortWithinPartitions("wb", "tab_no", "rec", *[F.col(c).asc_nulls_first() for c in sort_cols])
    )
    # Only raw values are shuffled and sorted; the XML is built on the way to the writer.
    flags, payload = F.col("flags"), F.col("payload")
    for si, (src, _) in enumerate(parts):
        own_flags, own_payload = _rendered(si, src)
        flags = F.when(F.col("rec") == si + 1, own_flags).otherwise(flags)
        payload = F.when(F.col("rec") == si + 1, own_payload).otherwise(payload)
    return ordered.select("wb", "tab_no", "rec", flags.alias("flags"), payload.alias("payload"))


def _remove_own_temp_files(out_dir: str, run_id: str) -> None:
    """Remove temporary files this run left behind (tasks that were killed mid-write)."""
    marker = f".{run_id}-"
    for name in os.listdir(out_dir):
        if name.startswith(".") and name.endswith(".tmp") and marker in name:
            os.remove(os.path.join(out_dir, name))


def with_outcome(planned: DataFrame, written: DataFrame) -> DataFrame:
    """Add ``status`` and ``message`` to planned workbooks (``wb``, ``planned_status``) from what the writers reported."""
    w = written.select(F.col("wb").alias("_wb"), F.col("status").alias("_ws"), F.col("message").alias("_wm"))
    status = F.when(F.col("planned_status") != "ok", F.col("planned_status")).otherwise(F.coalesce("_ws", F.lit("write_error")))
    message = F.when(F.col("status") == "write_error", F.coalesce("_wm", F.lit("the writer reported no file"))).when(
        F.col("status") != "ok", F.col("status"))
    return planned.join(w, planned["wb"] == w["_wb"], "left").withColumn("status", status).withColumn(
        "message", message).drop("_wb", "_ws", "_wm", "planned_status")
