"""Read-back verification: a correct export passes; a changed cell or a missing file is caught."""

from __future__ import annotations

import os
import shutil
import tempfile
import zipfile

from sheetwright.plans import exports, verify


def _tamper_first_text(path: str) -> None:
    """Rewrite the workbook with one character added to the first text cell of data row 1."""
    tmp = path + ".edit"
    with zipfile.ZipFile(path) as src, zipfile.ZipFile(tmp, "w", zipfile.ZIP_DEFLATED) as dst:
        for info in src.infolist():
            data = src.read(info.filename)
            if info.filename == "xl/worksheets/sheet1.xml":
                text = data.decode("utf-8")
                row = text.index("<row", text.index("<row") + 1)
                at = text.index('<t xml:space="preserve">', row) + len('<t xml:space="preserve">')
                data = (text[:at] + "X" + text[at:]).encode("utf-8")
            dst.writestr(info, data)
    os.replace(tmp, path)


def test_verify_catches_changes(spark, data_dir, scratch):
    tables = exports.load_tables(spark, os.path.join(data_dir, "sf0.001"))
    out = tempfile.mkdtemp(prefix="export-", dir=scratch)
    manifest = exports.export_requests(tables, out, include_invalid=True)
    ok = [r for r in manifest.where("status = 'ok'").orderBy("request_id").collect()]
    unlisted = os.path.join(tempfile.mkdtemp(prefix="verify-", dir=scratch), "unlisted")

    clean = verify.verify_written_workbooks(tables, out, manifest, unlisted).collect()
    assert len(clean) == len(ok) > 2
    assert all(r.exists and r.sheets_ok and r.cells_ok and r.layout_ok for r in clean)

    with_text = [r for r in ok if r.kind == "single" and r.n_rows > 0]
    changed, gone = with_text[0], with_text[1]
    _tamper_first_text(os.path.join(out, changed.file_name))
    os.remove(os.path.join(out, gone.file_name))
    shutil.copy(os.path.join(out, changed.file_name), os.path.join(out, "stray.xlsx"))

    flags = {r.request_id: r for r in verify.verify_written_workbooks(tables, out, manifest, unlisted).collect()}
    c = flags[changed.request_id]
    assert (c.exists, c.sheets_ok, c.cells_ok, c.layout_ok) == (True, True, False, True)
    g = flags[gone.request_id]
    assert (g.exists, g.sheets_ok, g.cells_ok, g.layout_ok) == (False, False, False, False)
    others = [r for k, r in flags.items() if k not in (changed.request_id, gone.request_id)]
    assert all(r.exists and r.sheets_ok and r.cells_ok and r.layout_ok for r in others)
    assert [r.wb for r in spark.read.parquet(unlisted).collect()] == ["stray.xlsx"]
