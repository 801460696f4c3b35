"""Cells of landed XLSX workbooks."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .archives import zip_members
from .landed_files import UNREADABLE, Rejected, decode_files

SCHEMA = "sheet string, row_num int, col_num int, text_value string, num_value double"
BATCH_CELLS = 50_000


def _relations(z: zipfile.ZipFile, part: str) -> list[tuple[str, str, str]]:
    """Id, kind and target of each part that `part` refers to; '' is the package itself."""
    folder, name = posixpath.split(part)
    found = []
    for r in ElementTree.fromstring(z.read(posixpath.join(folder, "_rels", name + ".rels"))):
        target = posixpath.normpath(posixpath.join("/" + folder, r.get("Target", ""))).lstrip("/")
        found.append((r.get("Id"), r.get("Type", "").rsplit("/", 1)[-1], target))
    return found


def _text(element: ElementTree.Element) -> str:
    """Text of a string item: its runs joined, without reading aids, escapes resolved."""
    runs = [t.text or "" for path in ("{*}t", "{*}r/{*}t") for t in element.findall(path)]
    return _unescaped("".join(runs))


def _unescaped(text: str) -> str:
    """Text with the format's `_xHHHH_` escapes turned into their characters."""
    return re.sub(r"_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), text)


def _column(reference: str) -> int:
    """Column number of a cell reference such as `AB7`."""
    number = 0
    for letter in reference.rstrip("0123456789"):
        number = number * 26 + ord(letter.upper()) - 64
    return number


def _value(cell: ElementTree.Element, strings: list[str]) -> tuple[str | None, float | None]:
    """Text or number of a cell; neither if it has only a format."""
    kind, value = cell.get("t", "n"), cell.find("{*}v")
    if kind == "inlineStr":
        inline = cell.find("{*}is")
        return (None if inline is None else _text(inline)), None
    if value is None or (value.text is None and kind != "str"):
        return None, None
    if kind == "s":
        return strings[int(value.text)], None
    if kind == "n":
        return None, float(value.text)
    if kind == "b":
        return "TRUE" if value.text.strip() == "1" else "FALSE", None
    return _unescaped(value.text or ""), None


def _sheet_cells(data, name: str, strings: list[str]) -> Iterator[dict]:
    """Cells of one sheet. Rows and cells without a reference follow the ones before them."""
    row = column = 0
    for event, element in ElementTree.iterparse(data, ("start", "end")):
        tag = element.tag.rsplit("}", 1)[-1]
        if tag == "row" and event == "start":
            row, column = int(element.get("r", row + 1)), 0
        elif tag == "row":
            element.clear()
        elif tag == "c" and event == "end":
            column = _column(element.get("r")) if element.get("r") else column + 1
            text, number = _value(element, strings)
            if text is not None or number is not None:
                yield {"sheet": name, "row_num": row, "col_num": column, "text_value": text, "num_value": number}


def _cells(content: bytes) -> Iterator[dict]:
    """Cells of every sheet of a workbook, in the order of its sheets."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        book = next((t for _, kind, t in _relations(z, "") if kind == "officeDocument"), None)
        if book is None:
            raise Rejected("no workbook part")
        sheets = ElementTree.fromstring(z.read(book)).findall("{*}sheets/{*}sheet")
        relations = _relations(z, book)
        targets = {i: t for i, kind, t in relations if kind == "worksheet"}
        shared = next((t for _, kind, t in relations if kind == "sharedStrings"), None)
        strings = [_text(s) for s in ElementTree.fromstring(z.read(shared)).findall("{*}si")] if shared else []
        for sheet in sheets:
            target = targets.get(next((v for k, v in sheet.attrib.items() if k.endswith("}id")), None))
            if target:      # charts have sheets of their own, without cells
                with z.open(target) as data:
                    yield from _sheet_cells(data, sheet.get("name"), strings)


def read_workbook(content: bytes) -> Iterator[list[dict]]:
    """Cells of a complete workbook, in lists of bounded length."""
    if zip_members(content) is None:
        raise Rejected("unreadable file")
    try:
        cells = list(_cells(content))
    except UNREADABLE as e:
        raise Rejected(f"unreadable workbook: {e}") from e
    for i in range(0, len(cells), BATCH_CELLS):
        yield cells[i:i + BATCH_CELLS]


def ingest_workbooks(workbooks: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """One row per cell with a value of every workbook that verifies, and the rejected ones with their reasons.

    Both are written under `path`. Numbers are as stored, whatever their
    format; truth values and error values are text.
    """
    cells, rejected = decode_files(workbooks, "workbook_id", SCHEMA, read_workbook, path)
    name = F.element_at(F.split("path", "/"), -1).alias("file_name")
    return cells.select("workbook_id", name, "sheet", "row_num", "col_num", "text_value", "num_value"), rejected
