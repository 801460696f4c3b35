"""Boundary archives and workbooks are decoded from files that the tests build."""

from __future__ import annotations

import hashlib
import io
import struct
import zipfile

import numpy as np
import pytest
from regionlens.session import run_dir
from regionlens.sources.tables import BOUNDARY_ATTRIBUTES
from regionlens.sources.workbooks import ingest_workbooks

PRJ = 'GEOGCS["GDA2020",DATUM["GDA2020"]]'


def square(x, y, size, clockwise=True):
    ring = [(x, y), (x, y + size), (x + size, y + size), (x + size, y), (x, y)]
    return [(float(a), float(b)) for a, b in (ring if clockwise else ring[::-1])]


def shp(shapes):
    out = b"\0" * 100
    for n, rings in enumerate(shapes, 1):
        if rings is None:
            body = struct.pack("<i", 0)
        else:
            points = [p for r in rings for p in r]
            starts = np.cumsum([0, *map(len, rings)])[:-1]
            body = struct.pack("<i4d2i", 5, 0, 0, 0, 0, len(rings), len(points)) \
                + np.array(starts, "<i4").tobytes() + np.array(points, "<f8").tobytes()
        out += struct.pack(">2i", n, len(body) // 2) + body
    return out


def dbf(rows, columns=BOUNDARY_ATTRIBUTES, encoding="utf-8"):
    width = 20
    head = struct.pack("<4xI2H20x", len(rows), 32 + 32 * len(columns) + 1, 1 + width * len(columns))
    fields = b"".join(c.encode().ljust(11, b"\0") + b"C\0\0\0\0" + bytes([width]) + b"\0" * 15 for c in columns)
    return head + fields + b"\r" + b"".join(
        b" " + b"".join((v or "").encode(encoding).ljust(width) for v in row) for row in rows)


def archive(shapes, rows, prj=PRJ, cpg="UTF-8", name="a/REGIONS", encoding="utf-8", columns=BOUNDARY_ATTRIBUTES):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr(name + ".SHP", shp(shapes))
        z.writestr(name + ".SHX", b"")
        z.writestr(name + ".DBF", dbf(rows, columns, encoding))
        if prj:
            z.writestr(name + ".PRJ", prj)
        if cpg:
            z.writestr(name + ".CPG", cpg)
    return out.getvalue()


def landed(spark, key, contents):
    rows = [(n, f"landing/file_{n}", c, hashlib.sha256(c).hexdigest() if good else "0" * 64) for n, (c, good) in enumerate(contents)]
    return spark.createDataFrame(rows, f"{key} long, path string, content binary, recorded_sha256 string")


def region(code, name="Nord", area="12.5"):
    return [code, name, "1A", "Group", "1", "State", area]


def workbook(sheet_xml, strings="", book=True):
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    kinds = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("_rels/.rels", f'<R><Relationship Id="a" Type="{kinds}/officeDocument" Target="xl/book.xml"/></R>' if book else "<R/>")
        z.writestr("xl/book.xml", f'<workbook {main} xmlns:r="{kinds}"><sheets><sheet name="Shown" state="hidden" r:id="s"/></sheets></workbook>')
        z.writestr("xl/_rels/book.xml.rels", f'<R><Relationship Id="s" Type="{kinds}/worksheet" Target="/xl/other.xml"/>'
                                             f'<Relationship Id="t" Type="{kinds}/sharedStrings" Target="text.xml"/></R>')
        z.writestr("xl/other.xml", f"<worksheet {main}><sheetData>{sheet_xml}</sheetData></worksheet>")
        z.writestr("xl/text.xml", f"<sst {main}>{strings}</sst>")
    return out.getvalue()


def test_workbooks_give_their_cells_or_a_reason(spark):
    cells = ('<row r="3"><c r="B3" t="s"><v>0</v></c><c r="AB3"><v>1.5E3</v></c><c r="AC3" s="1"/></row>'
             '<row r="5"><c r="A5" t="inlineStr"><is><t> 12 </t></is></c><c t="str"><f>A1</f><v>sum</v></c><c r="D5"><f>1+1</f><v>2</v></c></row>')
    good = workbook(cells, "<si><r><t>two </t></r><r><t>runs\nhere</t></r><rPh><t>aid</t></rPh></si>")
    found, rejected = ingest_workbooks(landed(spark, "workbook_id", [
        (good, True), (good, False), (good[:200], True), (workbook("", book=False), True)]), run_dir(spark, "test"))
    assert {tuple(r)[1:] for r in found.collect()} == {
        ("file_0", "Shown", 3, 2, "two runs\nhere", None), ("file_0", "Shown", 3, 28, None, 1500.0),
        ("file_0", "Shown", 5, 1, " 12 ", None), ("file_0", "Shown", 5, 2, "sum", None), ("file_0", "Shown", 5, 4, None, 2.0)}
    assert {r.workbook_id: r.reason for r in rejected.collect()} == {
        1: "checksum differs", 2: "unreadable file", 3: "no workbook part"}


@pytest.mark.parametrize("read, key", [(ingest_workbooks, "workbook_id")])
def test_no_files_and_null_contents(spark, read, key):
    schema = f"{key} long, path string, content binary, recorded_sha256 string"
    found, rejected = read(spark.createDataFrame([], schema), run_dir(spark, "test"))
    assert found.count() == rejected.count() == 0
    found, rejected = read(spark.createDataFrame([(1, None, None, None), (2, "x", b"y", None)], schema), run_dir(spark, "test"))
    assert found.count() == 0 and {r.reason for r in rejected.collect()} == {"no content", "no recorded checksum"}
