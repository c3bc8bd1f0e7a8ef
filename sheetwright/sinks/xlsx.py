"""Executor-side ``.xlsx`` writer.

The input of :func:`writer` is one stream of records per Spark partition,
sorted by (workbook, tab_no, rec, export order):

* ``tab_no = 0, rec = 0``: the workbook record, JSON with the sheet list;
* ``tab_no = t, rec = 0``: the sheet record of tab t, JSON with its layout
  (headers, widths, table range, message flag);
* ``tab_no = t, rec = 1``: one data row of tab t; ``payload`` holds the whole
  ``<row>`` element, built and markup-escaped by Spark (rows carry no index:
  they follow each other, so the writer only concatenates); ``flags`` bit 0
  marks a row capped at 15 points, bit 1 a row whose text needs the
  spreadsheet escape (``_xHHHH_``), which is applied here;
* ``tab_no = t, rec = REC_PART``: a run of tab t's rows that another task has
  already compressed (see :func:`make_part_writer`), JSON with its file.

A workbook's records are contiguous, so the writer keeps one zip open at a
time and streams each sheet's rows straight into its deflated entry: memory
stays flat however long a sheet is, and a workbook may span many Arrow
batches. Files are written under a temporary name unique to the task attempt
and renamed into place when complete, so readers never see a partial
workbook and a retried task simply writes again. Zip entries carry a fixed
timestamp, so the same input gives the same bytes.

The rows of a long workbook reach :func:`make_part_writer` in parts, spread over
many tasks. Each part is compressed on its own into a temporary file, and the
workbook's own task only copies these files into the sheet's entry.
"""

from __future__ import annotations

import datetime as _dt
import errno
import hashlib
import json
import os
import re
import shutil
import socket
import zipfile
import zlib
from collections.abc import Iterator
from xml.sax.saxutils import escape as _xml_escape

import pyarrow as pa

WRITER_OUTPUT_SCHEMA = (
    "wb string, status string, message string, n_bytes long, sha256 string, n_sheets int, n_rows long, "
    "worker string, started_at timestamp_ntz, ended_at timestamp_ntz"
)

PART_OUTPUT_SCHEMA = "wb string, tab_no int, part_no int, payload string"

_NS_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_NS_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_NS_PKG_REL = "http://schemas.openxmlformats.org/package/2006/relationships"
_CT = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML_DECL = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_FIXED_TIME = (1980, 1, 1, 0, 0, 0)

# Colours of the header (red fill, white bold text) and of a message row
# (yellow fill, red bold text), as ARGB.
RED = "FFFF0000"
WHITE = "FFFFFFFF"
YELLOW = "FFFFFF00"

# Style sheet. cellXfs indexes: 0 default, 1 header, 2 data (top aligned),
# 3 message, 4 date, 5 datetime, 6 date in a message row, 7 datetime in a
# message row. Number formats 14 and 22 are the built-in date and date-time.
STYLES_XML = (
    _XML_DECL
    + f'<styleSheet xmlns="{_NS_MAIN}">'
    '<fonts count="3">'
    '<font><sz val="11"/><name val="Calibri"/><family val="2"/></font>'
    f'<font><b/><sz val="11"/><color rgb="{WHITE}"/><name val="Calibri"/><family val="2"/></font>'
    f'<font><b/><sz val="11"/><color rgb="{RED}"/><name val="Calibri"/><family val="2"/></font>'
    "</fonts>"
    '<fills count="4">'
    '<fill><patternFill patternType="none"/></fill>'
    '<fill><patternFill patternType="gray125"/></fill>'
    f'<fill><patternFill patternType="solid"><fgColor rgb="{RED}"/><bgColor indexed="64"/></patternFill></fill>'
    f'<fill><patternFill patternType="solid"><fgColor rgb="{YELLOW}"/><bgColor indexed="64"/></patternFill></fill>'
    "</fills>"
    '<borders count="1"><border><left/><right/><top/><bottom/><diagonal/></border></borders>'
    '<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>'
    '<cellXfs count="8">'
    '<xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>'
    '<xf numFmtId="0" fontId="1" fillId="2" borderId="0" xfId="0" applyFont="1" applyFill="1"/>'
    '<xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0" applyAlignment="1"><alignment vertical="top"/></xf>'
    '<xf numFmtId="0" fontId="2" fillId="3" borderId="0" xfId="0" applyFont="1" applyFill="1" applyAlignment="1"><alignment vertical="top"/></xf>'
    '<xf numFmtId="14" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1" applyAlignment="1"><alignment vertical="top"/></xf>'
    '<xf numFmtId="22" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1" applyAlignment="1"><alignment vertical="top"/></xf>'
    '<xf numFmtId="14" fontId="2" fillId="3" borderId="0" xfId="0" applyNumberFormat="1" applyFont="1" applyFill="1" applyAlignment="1"><alignment vertical="top"/></xf>'
    '<xf numFmtId="22" fontId="2" fillId="3" borderId="0" xfId="0" applyNumberFormat="1" applyFont="1" applyFill="1" applyAlignment="1"><alignment vertical="top"/></xf>'
    "</cellXfs>"
    '<cellStyles count="1"><cellStyle name="Normal" xfId="0" builtinId="0"/></cellStyles>'
    '<dxfs count="0"/><tableStyles count="0" defaultTableStyle="TableStyleMedium2" defaultPivotStyle="PivotStyleLight16"/>'
    "</styleSheet>"
)

# Data-row cell styles and their message-row counterparts.
_MESSAGE_STYLES = ((' s="2"', ' s="3"'), (' s="4"', ' s="6"'), (' s="5"', ' s="7"'))

ROW_HEIGHT_CAP = 15
# Opening tags of data rows: default height, or capped at ROW_HEIGHT_CAP points.
ROW_OPEN = "<row>"
TALL_ROW_OPEN = f'<row ht="{ROW_HEIGHT_CAP}" customHeight="1">'
FLAG_TALL = 1
FLAG_ESCAPE = 2
# On the rows of a part that begins a sheet whose first row is a message.
FLAG_MESSAGE = 4

# Record kind of a part; those of data rows are small numbers.
REC_PART = 1 << 20

# A literal _xHHHH_ is protected by escaping its underscore; then each code
# point XML 1.0 cannot carry, and CR (which parsers turn into a line feed),
# becomes _xHHHH_, which spreadsheet readers decode.
# The lookahead leaves the closing underscore free to open the next escape, and a code
# point that is to be escaped counts as one, since its escape begins with it.
_UNSTORABLE = re.compile("[\x00-\x08\x0B\x0C\x0D\x0E-\x1F\uFFFE\uFFFF]")
_PROTECT = re.compile(f"_(?=x[0-9A-Fa-f]{{4}}(?:_|{_UNSTORABLE.pattern}))")


def escape_row(xml: str) -> str:
    """Apply the spreadsheet escape to the cell XML of one row."""
    xml = _PROTECT.sub("_x005F_", xml)
    return _UNSTORABLE.sub(lambda m: "_x%04X_" % ord(m.group()), xml)


def column_letters(n: int) -> str:
    """1 -> A, 26 -> Z, 27 -> AA, 703 -> AAA."""
    out = ""
    while n > 0:
        n, r = divmod(n - 1, 26)
        out = chr(65 + r) + out
    return out


# Attribute values: tab, line feed and CR become character references, since a
# parser would turn them into spaces; other code points XML 1.0 cannot carry at
# all become '_'.
_ATTR_ESCAPES = {'"': "&quot;", "\t": "&#9;", "\n": "&#10;", "\r": "&#13;"}
_ATTR_ILLEGAL = re.compile("[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]")


def _attr(s: str) -> str:
    return _xml_escape(_ATTR_ILLEGAL.sub("_", s), _ATTR_ESCAPES)


def _text(s: str) -> str:
    return _xml_escape(s)


def content_types_xml(n_sheets: int) -> str:
    parts = [
        _XML_DECL,
        '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">',
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>',
        '<Default Extension="xml" ContentType="application/xml"/>',
        f'<Override PartName="/xl/workbook.xml" ContentType="{_CT}.sheet.main+xml"/>',
        f'<Override PartName="/xl/styles.xml" ContentType="{_CT}.styles+xml"/>',
    ]
    for i in range(1, n_sheets + 1):
        parts.append(f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="{_CT}.worksheet+xml"/>')
        parts.append(f'<Override PartName="/xl/tables/table{i}.xml" ContentType="{_CT}.table+xml"/>')
    parts.append("</Types>")
    return "".join(parts)


ROOT_RELS_XML = (
    _XML_DECL + f'<Relationships xmlns="{_NS_PKG_REL}">'
    f'<Relationship Id="rId1" Type="{_NS_REL}/officeDocument" Target="xl/workbook.xml"/>'
    "</Relationships>"
)


def workbook_xml(sheet_names: list[str], active: int = 0) -> str:
    sheets = "".join(
        f'<sheet name="{_attr(n)}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheet_names, start=1)
    )
    return (
        _XML_DECL + f'<workbook xmlns="{_NS_MAIN}" xmlns:r="{_NS_REL}">'
        f'<bookViews><workbookView activeTab="{active}"/></bookViews>'
        f"<sheets>{sheets}</sheets></workbook>"
    )


def workbook_rels_xml(n_sheets: int) -> str:
    rels = "".join(
        f'<Relationship Id="rId{i}" Type="{_NS_REL}/worksheet" Target="worksheets/sheet{i}.xml"/>'
        for i in range(1, n_sheets + 1)
    )
    rels += f'<Relationship Id="rId{n_sheets + 1}" Type="{_NS_REL}/styles" Target="styles.xml"/>'
    return _XML_DECL + f'<Relationships xmlns="{_NS_PKG_REL}">{rels}</Relationships>'


def sheet_rels_xml(table_no: int) -> str:
    return (
        _XML_DECL + f'<Relationships xmlns="{_NS_PKG_REL}">'
        f'<Relationship Id="rId1" Type="{_NS_REL}/table" Target="../tables/table{table_no}.xml"/>'
        "</Relationships>"
    )


def table_ref(n_cols: int, n_rows: int) -> str:
    """The table spans the header and the data; a header-only table spans one blank row."""
    return f"A1:{column_letters(max(n_cols, 1))}{max(n_rows, 1) + 1}"


def table_xml(table_no: int, name: str, style: str, headers: list[str], n_rows: int) -> str:
    ref = table_ref(len(headers), n_rows)
    cols = "".join(f'<tableColumn id="{i}" name="{_attr(h)}"/>' for i, h in enumerate(headers, start=1))
    return (
        _XML_DECL + f'<table xmlns="{_NS_MAIN}" id="{table_no}" name="{_attr(name)}" displayName="{_attr(name)}" '
        f'ref="{ref}" totalsRowShown="0"><autoFilter ref="{ref}"/>'
        f'<tableColumns count="{len(headers)}">{cols}</tableColumns>'
        f'<tableStyleInfo name="{_attr(style)}" showFirstColumn="0" showLastColumn="0" '
        'showRowStripes="1" showColumnStripes="0"/></table>'
    )


def sheet_head_xml(sheet: dict) -> str:
    """Everything of a worksheet part before its first data row."""
    headers = sheet["headers"]
    selected = ' tabSelected="1"' if sheet.get("is_active") else ""
    cols = "".join(
        f'<col min="{i}" max="{i}" width="{w}" customWidth="1"/>' for i, w in enumerate(sheet["widths"], start=1)
    )
    header = "".join(
        f'<c s="1" t="inlineStr"><is><t xml:space="preserve">{_text(h)}</t></is></c>' for h in headers
    )
    dim = table_ref(len(headers), sheet["n_rows"])
    return (
        _XML_DECL + f'<worksheet xmlns="{_NS_MAIN}" xmlns:r="{_NS_REL}">'
        f'<dimension ref="{dim}"/>'
        f'<sheetViews><sheetView workbookViewId="0"{selected}>'
        '<pane ySplit="1" topLeftCell="A2" activePane="bottomLeft" state="frozen"/>'
        '<selection pane="bottomLeft" activeCell="A1" sqref="A1"/>'
        "</sheetView></sheetViews>"
        f'<sheetFormatPr defaultRowHeight="{ROW_HEIGHT_CAP}"/>'
        + (f"<cols>{cols}</cols>" if cols else "")
        + f'<sheetData><row r="1">{header}</row>'
    )


SHEET_TAIL_XML = '</sheetData><tableParts count="1"><tablePart r:id="rId1"/></tableParts></worksheet>'


#: Longest file name that common file systems take, and the errors that writing again would not mend.
MAX_NAME_BYTES = 255
_UNFIXABLE = {errno.EISDIR, errno.ENOTDIR, errno.EACCES, errno.EPERM, errno.ENAMETOOLONG}


def _entry(name: str) -> zipfile.ZipInfo:
    zi = zipfile.ZipInfo(name, date_time=_FIXED_TIME)
    zi.compress_type = zipfile.ZIP_DEFLATED
    zi.create_system = 3
    zi.external_attr = 0o644 << 16
    return zi


def temp_name(wb: str, token: str) -> str:
    """Hidden name of a workbook being written; a digest stands for a name too long to be extended."""
    name = f".{wb}.{token}.tmp"
    return name if len(name.encode()) <= MAX_NAME_BYTES else f".{hashlib.md5(wb.encode()).hexdigest()}.{token}.tmp"


def joined_crc(first: int, second: int, size: int) -> int:
    """The CRC-32 of two byte strings in a row, from that of each and the ``size`` of the second."""

    def times(a: int, b: int) -> int:
        """Product of two polynomials over GF(2), modulo that of CRC-32; the highest bit is the constant term."""
        product = 0
        for bit in range(31, -1, -1):
            if a >> bit & 1:
                product ^= b
            b = b >> 1 ^ (0xEDB88320 if b & 1 else 0)
        return product

    shift, power, n = 1 << 31, 1 << 30, 8 * size
    while n:
        if n & 1:
            shift = times(shift, power)
        power, n = times(power, power), n >> 1
    return times(shift, first) ^ second


def row_texts(flags: pa.Array, payloads: pa.Array, is_message: bool) -> str:
    """Complete ``<row>`` elements in a row; only the first one, if it is a message, and flagged ones are touched."""
    import pyarrow.compute as pc

    texts = payloads.to_pylist()
    if texts and is_message:
        for plain, marked in _MESSAGE_STYLES:
            texts[0] = texts[0].replace(plain, marked)
    for k in pc.indices_nonzero(pc.bit_wise_and(flags, FLAG_ESCAPE)).to_pylist():
        texts[k] = escape_row(texts[k])
    return "".join(texts)


class _JoinedEntry:
    """A zip entry made of text and of parts that are compressed already."""

    def __init__(self, archive: zipfile.ZipFile, entry: zipfile.ZipInfo, compresslevel: int):
        self.archive, self.entry, self.file = archive, entry, archive.fp
        self.file.seek(archive.start_dir)
        entry.CRC, entry.header_offset = 0, archive.start_dir
        self.file.write(entry.FileHeader(zip64=True))
        self.start = self.file.tell()
        self.deflate = zlib.compressobj(compresslevel, zlib.DEFLATED, -zlib.MAX_WBITS)

    def write(self, data: bytes) -> None:
        self.entry.CRC = zlib.crc32(data, self.entry.CRC)
        self.entry.file_size += len(data)
        self.file.write(self.deflate.compress(data))

    def join(self, part: dict) -> None:
        """Copy a part; what was written before ends at a byte, and nothing after it refers back."""
        self.file.write(self.deflate.flush(zlib.Z_FULL_FLUSH))
        with open(part["path"], "rb") as f:
            shutil.copyfileobj(f, self.file, 1 << 20)
        self.entry.CRC = joined_crc(self.entry.CRC, part["crc"], part["size"])
        self.entry.file_size += part["size"]

    def close(self) -> None:
        self.file.write(self.deflate.flush())
        end = self.file.tell()
        self.entry.compress_size = end - self.start
        self.file.seek(self.entry.header_offset)
        self.file.write(self.entry.FileHeader(zip64=True))
        self.file.seek(end)
        self.archive.start_dir = end
        self.archive.filelist.append(self.entry)
        self.archive.NameToInfo[self.entry.filename] = self.entry


class _Workbook:
    """One workbook being written to a temporary file."""

    def __init__(self, out_dir: str, wb: str, token: str, compresslevel: int):
        self.wb = wb
        self.compresslevel = compresslevel
        self.final = os.path.join(out_dir, wb)
        self.tmp = os.path.join(out_dir, temp_name(wb, token))
        self.zip = zipfile.ZipFile(self.tmp, "w", compression=zipfile.ZIP_DEFLATED, compresslevel=compresslevel)
        self.stream = None
        self.sheet: dict | None = None
        self.tab_no = 0
        self.row = 0
        self.n_sheets = 0
        self.n_rows = 0
        self.started_at = _now()

    def put(self, name: str, text: str) -> None:
        self.zip.writestr(_entry(name), text.encode("utf-8"))

    def start_workbook(self, meta: dict) -> None:
        names = [s["name"] for s in meta["sheets"]]
        self.put("[Content_Types].xml", content_types_xml(len(names)))
        self.put("_rels/.rels", ROOT_RELS_XML)
        self.put("xl/workbook.xml", workbook_xml(names, 0))
        self.put("xl/_rels/workbook.xml.rels", workbook_rels_xml(len(names)))
        self.put("xl/styles.xml", STYLES_XML)

    def start_sheet(self, tab_no: int, sheet: dict) -> None:
        self.end_sheet()
        self.sheet, self.tab_no, self.row = sheet, tab_no, 1
        entry = _entry(f"xl/worksheets/sheet{tab_no}.xml")
        if sheet.get("in_parts"):
            self.stream = _JoinedEntry(self.zip, entry, self.compresslevel)
        else:
            self.stream = self.zip.open(entry, "w", force_zip64=True)
        self.stream.write(sheet_head_xml(sheet).encode("utf-8"))
        self.n_sheets += 1

    def rows(self, flags: pa.Array, payloads: pa.Array) -> None:
        """Append complete ``<row>`` elements."""
        text = row_texts(flags, payloads, self.row == 1 and self.sheet.get("is_message"))
        self.row += len(payloads)
        self.n_rows += len(payloads)
        self.stream.write(text.encode("utf-8"))

    def parts(self, payloads: pa.Array) -> None:
        """Append rows that are compressed already."""
        for part in map(json.loads, payloads.to_pylist()):
            self.stream.join(part)
            self.row += part["n_rows"]
            self.n_rows += part["n_rows"]

    def end_sheet(self) -> None:
        if self.stream is None:
            return
        if self.sheet.get("in_parts") and self.row - 1 != self.sheet["n_rows"]:
            raise RuntimeError(f"{self.wb}: {self.row - 1} of {self.sheet['n_rows']} rows of sheet {self.tab_no} arrived")
        self.stream.write(SHEET_TAIL_XML.encode("utf-8"))
        self.stream.close()
        self.stream = None
        s, t = self.sheet, self.tab_no
        self.put(f"xl/worksheets/_rels/sheet{t}.xml.rels", sheet_rels_xml(t))
        self.put(f"xl/tables/table{t}.xml",
                 table_xml(t, s["table_name"], s["table_style"], s["headers"], s["n_rows"]))

    def finish(self) -> tuple[str, str | None, int | None, str | None]:
        self.end_sheet()
        self.zip.close()
        digest = hashlib.sha256()
        with open(self.tmp, "rb") as f:
            for chunk in iter(lambda: f.read(1 << 20), b""):
                digest.update(chunk)
        try:
            os.replace(self.tmp, self.final)
        except OSError as e:
            os.remove(self.tmp)
            if e.errno not in _UNFIXABLE:
                raise
            return "write_error", f"{type(e).__name__}: {e}", None, None
        return "ok", None, os.path.getsize(self.final), digest.hexdigest()

    def abandon(self) -> None:
        try:
            if self.stream is not None:
                self.stream.close()
            self.zip.close()
        finally:
            if os.path.exists(self.tmp):
                os.remove(self.tmp)


def _now() -> _dt.datetime:
    """Wall-clock time as a naive UTC timestamp, as the attempt log stores it."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def _run_starts(batch: pa.RecordBatch, kind: str = "rec") -> list[int]:
    """Offsets where workbook, tab or the column ``kind`` changes, found with vectorised compares."""
    import pyarrow.compute as pc

    n = batch.num_rows
    if n <= 1:
        return [0] if n else []
    changed = None
    for name in ("wb", "tab_no", kind):
        col = batch.column(name)
        diff = pc.fill_null(pc.not_equal(col.slice(1), col.slice(0, n - 1)), True)
        changed = diff if changed is None else pc.or_(changed, diff)
    return [0] + [int(i) + 1 for i in pc.indices_nonzero(changed).to_pylist()]


def make_writer(out_dir: str, run_id: str, compresslevel: int = 1):
    """The function to pass to ``mapInArrow``; see the module docstring for its input."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        # Unlike attempt numbers, which start again when a stage is repeated, this id is never given twice.
        token = f"{run_id}-{ctx.taskAttemptId() if ctx else 0}"
        host = socket.gethostname()
        done: list[dict] = []
        cur: _Workbook | None = None
        skip: str | None = None

        def close(wbk: _Workbook) -> None:
            status, message, n_bytes, sha256 = wbk.finish()
            done.append({"wb": wbk.wb, "status": status, "message": message, "n_bytes": n_bytes,
                         "sha256": sha256, "n_sheets": wbk.n_sheets, "n_rows": wbk.n_rows, "worker": host,
                         "started_at": wbk.started_at, "ended_at": _now()})

        try:
            for batch in batches:
                wb_col, tab_col, rec_col = batch.column("wb"), batch.column("tab_no"), batch.column("rec")
                starts = _run_starts(batch)
                for s, e in zip(starts, starts[1:] + [batch.num_rows]):
                    wb = wb_col[s].as_py()
                    if skip == wb:
                        continue
                    if cur is None or cur.wb != wb:
                        if cur is not None:
                            close(cur)
                        cur = None
                        try:
                            cur = _Workbook(out_dir, wb, token, compresslevel)
                        except (PermissionError, IsADirectoryError, NotADirectoryError) as err:
                            now = _now()
                            done.append({"wb": wb, "status": "write_error", "message": f"{type(err).__name__}: {err}",
                                         "n_bytes": None, "sha256": None, "n_sheets": 0, "n_rows": 0,
                                         "worker": host, "started_at": now, "ended_at": now})
                            skip = wb
                            continue
                    if rec_col[s].as_py() == 0:
                        tab = tab_col[s].as_py()
                        for meta in batch.column("payload").slice(s, e - s).to_pylist():
                            if tab == 0:
                                cur.start_workbook(json.loads(meta))
                            else:
                                cur.start_sheet(tab, json.loads(meta))
                        continue
                    if rec_col[s].as_py() == REC_PART:
                        cur.parts(batch.column("payload").slice(s, e - s))
                        continue
                    cur.rows(batch.column("flags").slice(s, e - s), batch.column("payload").slice(s, e - s))
                if len(done) >= 64:
                    yield pa.RecordBatch.from_pylist(done, schema=_OUT_SCHEMA)
                    done = []
            if cur is not None:
                close(cur)
                cur = None
        except BaseException:
            if cur is not None:
                cur.abandon()
            raise
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=_OUT_SCHEMA)

    return write


class _Part:
    """A run of one sheet's rows, compressed into a temporary file that any later entry can take in."""

    def __init__(self, out_dir: str, at: tuple[str, int, int], token: str, compresslevel: int):
        self.at = at
        self.path = os.path.join(out_dir, temp_name(at[0], f"{token}-{at[1]}-{at[2]}"))
        self.file = open(self.path, "wb")
        self.deflate = zlib.compressobj(compresslevel, zlib.DEFLATED, -zlib.MAX_WBITS)
        self.crc = self.size = self.n_rows = 0

    def rows(self, flags: pa.Array, payloads: pa.Array) -> None:
        data = row_texts(flags, payloads, self.n_rows == 0 and bool(flags[0].as_py() & FLAG_MESSAGE)).encode("utf-8")
        self.crc = zlib.crc32(data, self.crc)
        self.size += len(data)
        self.n_rows += len(payloads)
        self.file.write(self.deflate.compress(data))

    def finish(self) -> pa.RecordBatch:
        self.file.write(self.deflate.flush(zlib.Z_FULL_FLUSH))
        self.file.close()
        payload = json.dumps({"path": self.path, "crc": self.crc, "size": self.size, "n_rows": self.n_rows})
        wb, tab_no, part_no = self.at
        return pa.RecordBatch.from_pylist(
            [{"wb": wb, "tab_no": tab_no, "part_no": part_no, "payload": payload}], schema=_PART_SCHEMA)


def make_part_writer(out_dir: str, run_id: str, compresslevel: int = 1):
    """The function to pass to ``mapInArrow`` for the rows of long workbooks, sorted by (workbook, tab_no, part_no, export order).

    It gives one record per part, whose ``payload`` the workbook's writer takes. A folder that cannot be written
    gives none: the workbook's writer meets the same error and reports it.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        token = f"{run_id}-{ctx.taskAttemptId() if ctx else 0}"
        cur: _Part | None = None
        skip: tuple | None = None
        for batch in batches:
            starts = _run_starts(batch, "part_no")
            for s, e in zip(starts, starts[1:] + [batch.num_rows]):
                at = tuple(batch.column(c)[s].as_py() for c in ("wb", "tab_no", "part_no"))
                if skip == at:
                    continue
                if cur is None or cur.at != at:
                    if cur is not None:
                        yield cur.finish()
                    cur = None
                    try:
                        cur = _Part(out_dir, at, token, compresslevel)
                    except (PermissionError, IsADirectoryError, NotADirectoryError):
                        skip = at
                        continue
                cur.rows(batch.column("flags").slice(s, e - s), batch.column("payload").slice(s, e - s))
        if cur is not None:
            yield cur.finish()

    return write


_PART_SCHEMA = pa.schema([
    ("wb", pa.string()), ("tab_no", pa.int32()), ("part_no", pa.int32()), ("payload", pa.string()),
])

_OUT_SCHEMA = pa.schema([
    ("wb", pa.string()), ("status", pa.string()), ("message", pa.string()), ("n_bytes", pa.int64()),
    ("sha256", pa.string()), ("n_sheets", pa.int32()), ("n_rows", pa.int64()), ("worker", pa.string()),
    ("started_at", pa.timestamp("us")), ("ended_at", pa.timestamp("us")),
])
