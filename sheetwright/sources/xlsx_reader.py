"""Read back workbooks written by this library.

This is a reader for checking exports, not a general spreadsheet parser: it
understands the parts the writer produces (inline strings, numbers, booleans,
cell styles, column widths, row heights, one table per sheet, a frozen top
row) and decodes ``_xHHHH_`` escapes. It runs inside executors when a job
verifies written files, and in tests.
"""

from __future__ import annotations

import io
import json
import re
import zipfile
import xml.etree.ElementTree as ET

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_M = "{%s}" % NS["m"]
_R_ID = "{%s}id" % NS["r"]
_ESC = re.compile(r"_x([0-9A-Fa-f]{4})_")


def decode_text(s: str) -> str:
    """Undo the ``_xHHHH_`` escapes of a cell string."""
    return _ESC.sub(lambda m: chr(int(m.group(1), 16)), s)


def _style_kinds(styles: ET.Element) -> list[dict]:
    fonts = styles.find("m:fonts", NS)
    fills = styles.find("m:fills", NS)
    out = []
    for xf in styles.find("m:cellXfs", NS):
        font = fonts[int(xf.get("fontId", "0"))]
        fill = fills[int(xf.get("fillId", "0"))]
        color = font.find("m:color", NS)
        fg = fill.find("m:patternFill/m:fgColor", NS)
        align = xf.find("m:alignment", NS)
        out.append({
            "bold": font.find("m:b", NS) is not None,
            "font_color": color.get("rgb")[2:] if color is not None and color.get("rgb") else None,
            "fill": fg.get("rgb")[2:] if fg is not None and fg.get("rgb") else None,
            "valign": align.get("vertical") if align is not None else None,
            "num_fmt": int(xf.get("numFmtId", "0")),
        })
    return out


def read_workbook(data: bytes) -> dict:
    """Parse a workbook into sheets with names, cells, styles and layout."""
    zf = zipfile.ZipFile(io.BytesIO(data))
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels}
    styles = _style_kinds(ET.fromstring(zf.read("xl/styles.xml")))
    view = wb.find("m:bookViews/m:workbookView", NS)
    active = int(view.get("activeTab", "0")) if view is not None else 0
    sheets = []
    for i, s in enumerate(wb.find("m:sheets", NS)):
        path = "xl/" + targets[s.get(_R_ID)]
        sheet = _read_sheet(zf, path, styles)
        sheet["name"] = s.get("name")
        sheet["is_active"] = i == active
        sheets.append(sheet)
    return {"sheets": sheets}


def _cell_value(c: ET.Element, styles: list[dict]) -> dict:
    t = c.get("t")
    st = styles[int(c.get("s", "0"))]
    if t == "inlineStr":
        node = c.find("m:is/m:t", NS)
        return {"kind": "text", "num": None, "text": decode_text(node.text or "") if node is not None else "", "style": st}
    v = c.find("m:v", NS)
    if v is None:
        return {"kind": "blank", "num": None, "text": None, "style": st}
    if t == "b":
        return {"kind": "bool", "num": float(v.text), "text": None, "style": st}
    kind = {14: "date", 22: "datetime"}.get(st["num_fmt"], "number")
    return {"kind": kind, "num": float(v.text), "text": None, "style": st}


def _read_sheet(zf: zipfile.ZipFile, path: str, styles: list[dict]) -> dict:
    root = ET.fromstring(zf.read(path))
    widths = [float(col.get("width")) for col in root.findall("m:cols/m:col", NS)]
    pane = root.find("m:sheetViews/m:sheetView/m:pane", NS)
    sel = root.find("m:sheetViews/m:sheetView/m:selection", NS)
    rows = []
    for r in root.find("m:sheetData", NS):
        # A row without an index follows the previous one.
        index = int(r.get("r")) if r.get("r") else (rows[-1]["r"] + 1 if rows else 1)
        rows.append({
            "r": index,
            "height": float(r.get("ht")) if r.get("ht") else None,
            "cells": [_cell_value(c, styles) for c in r.findall("m:c", NS)],
        })
    table = None
    part = root.find("m:tableParts/m:tablePart", NS)
    if part is not None:
        srels = ET.fromstring(zf.read(path.replace("worksheets/", "worksheets/_rels/") + ".rels"))
        target = {r.get("Id"): r.get("Target") for r in srels}[part.get(_R_ID)]
        tpath = "xl/" + target.replace("../", "")
        t = ET.fromstring(zf.read(tpath))
        info = t.find("m:tableStyleInfo", NS)
        table = {"name": t.get("name"), "ref": t.get("ref"), "style": info.get("name") if info is not None else None,
                 "columns": [c.get("name") for c in t.findall("m:tableColumns/m:tableColumn", NS)]}
    return {
        "widths": widths,
        "rows": rows,
        "table": table,
        "frozen_rows": int(float(pane.get("ySplit"))) if pane is not None and pane.get("state") == "frozen" else 0,
        "selected": sel.get("activeCell") if sel is not None else None,
    }


# ---------------------------------------------------------------------------
# Streaming read-back on the executors
# ---------------------------------------------------------------------------

READ_BACK_SCHEMA = (
    "wb string, tab_no int, rec string, sheet_name string, is_active boolean, row_no int, height double, "
    "cells array<struct<kind:string,num:double,text:string>>, styles array<string>, meta string"
)

_BATCH_ROWS = 2048


def style_signature(st: dict) -> str:
    """fill/font_color/bold/valign of a cell style, as one comparable string."""
    return f"{st['fill'] or ''}/{st['font_color'] or ''}/{int(st['bold'])}/{st['valign'] or ''}"


def _iter_sheet(zf: zipfile.ZipFile, path: str, styles: list[dict]):
    """Yield ('meta', dict) once and ('row', dict) per sheet row, parsing the part as a stream."""
    widths, frozen, selected, part_id = [], 0, None, None
    sheet_data = None
    last_row = 0
    with zf.open(path) as f:
        for event, el in ET.iterparse(f, events=("start", "end")):
            tag = el.tag
            if event == "start":
                if tag == _M + "sheetData":
                    sheet_data = el
                continue
            if tag == _M + "row":
                cells = [_cell_value(c, styles) for c in el.findall("m:c", NS)]
                # A row without an index follows the previous one.
                last_row = int(el.get("r")) if el.get("r") else last_row + 1
                yield "row", {
                    "row_no": last_row - 1,
                    "height": float(el.get("ht")) if el.get("ht") else None,
                    "cells": [{"kind": c["kind"], "num": c["num"], "text": c["text"]} for c in cells],
                    "styles": [style_signature(c["style"]) for c in cells],
                }
                if sheet_data is not None:
                    sheet_data.remove(el)
            elif tag == _M + "col":
                widths.append(float(el.get("width")))
            elif tag == _M + "pane":
                if el.get("state") == "frozen":
                    frozen = int(float(el.get("ySplit", "0")))
            elif tag == _M + "selection":
                selected = el.get("activeCell")
            elif tag == _M + "tablePart":
                part_id = el.get(_R_ID)
    table = None
    if part_id is not None:
        srels = ET.fromstring(zf.read(path.replace("worksheets/", "worksheets/_rels/") + ".rels"))
        target = {r.get("Id"): r.get("Target") for r in srels}[part_id]
        t = ET.fromstring(zf.read("xl/" + target.replace("../", "")))
        info = t.find("m:tableStyleInfo", NS)
        table = {"name": t.get("name"), "ref": t.get("ref"), "style": info.get("name") if info is not None else None,
                 "columns": [c.get("name") for c in t.findall("m:tableColumns/m:tableColumn", NS)]}
    yield "meta", {"widths": widths, "frozen_rows": frozen, "selected": selected, "table": table}


def _read_back_file(wb: str, path: str):
    """Records of one workbook file: a sheet record per sheet and a row record per sheet row."""
    try:
        zf = zipfile.ZipFile(path)
        book = ET.fromstring(zf.read("xl/workbook.xml"))
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        styles = _style_kinds(ET.fromstring(zf.read("xl/styles.xml")))
    except (OSError, KeyError, zipfile.BadZipFile, ET.ParseError) as e:
        yield {"wb": wb, "rec": "error", "meta": f"{type(e).__name__}: {e}"}
        return
    with zf:
        targets = {r.get("Id"): r.get("Target") for r in rels}
        view = book.find("m:bookViews/m:workbookView", NS)
        active = int(view.get("activeTab", "0")) if view is not None else 0
        for i, s in enumerate(book.find("m:sheets", NS)):
            tab_no = i + 1
            for kind, item in _iter_sheet(zf, "xl/" + targets[s.get(_R_ID)], styles):
                if kind == "row":
                    yield {"wb": wb, "tab_no": tab_no, "rec": "row", **item}
                else:
                    yield {"wb": wb, "tab_no": tab_no, "rec": "sheet", "sheet_name": s.get("name"),
                           "is_active": i == active, "meta": json.dumps(item)}


def read_back(batches):
    """``mapInArrow`` function: input rows (wb, path); output ``READ_BACK_SCHEMA`` records.

    Each file is parsed as a stream, so memory stays flat however long a sheet is.
    """
    import pyarrow as pa

    cell = pa.struct([("kind", pa.string()), ("num", pa.float64()), ("text", pa.string())])
    schema = pa.schema([
        ("wb", pa.string()), ("tab_no", pa.int32()), ("rec", pa.string()), ("sheet_name", pa.string()),
        ("is_active", pa.bool_()), ("row_no", pa.int32()), ("height", pa.float64()), ("cells", pa.list_(cell)),
        ("styles", pa.list_(pa.string())), ("meta", pa.string()),
    ])
    out = []
    for batch in batches:
        for wb, path in zip(batch.column("wb").to_pylist(), batch.column("path").to_pylist()):
            for rec in _read_back_file(wb, path):
                out.append(rec)
                if len(out) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(out, schema=schema)
                    out = []
    if out:
        yield pa.RecordBatch.from_pylist(out, schema=schema)
