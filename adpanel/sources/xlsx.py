"""Release workbooks as ``.xlsx`` files, read into the cell grids of ``workbooks``.

A workbook is a zip archive of XML parts.  Spark spreads the files over tasks; one call
reads one file, so memory is bounded by the largest workbook.
"""

from __future__ import annotations

import io
import posixpath
import re
import struct
import zipfile
import zlib
from decimal import Decimal
from xml.etree import ElementTree

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID_ROWS = "array<struct<sheet_idx int, sheet_name string, row_idx int, cells array<string>>>"
UNREADABLE = (zipfile.BadZipFile, zlib.error, struct.error, ElementTree.ParseError, EOFError, LookupError,
              ValueError, NotImplementedError, RuntimeError)


def _links(book: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """The parts that ``part`` refers to: id -> (kind, path)."""
    folder, name = posixpath.split(part)
    tree = ElementTree.fromstring(book.read(posixpath.join(folder, "_rels", f"{name}.rels")))
    return {
        link.get("Id"): (link.get("Type", "").rpartition("/")[2],
                         posixpath.normpath(posixpath.join("/", folder, link.get("Target", ""))).lstrip("/"))
        for link in tree
    }


def _text(node) -> str:
    """The text of a string item, its formatted runs joined."""
    parts = [*node.iterfind("{*}t"), *node.iterfind("{*}r/{*}t")]
    return re.sub(r"_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), "".join(p.text or "" for p in parts))


def plain_number(text: str) -> str:
    """A stored number in plain decimal notation, whole numbers without a point."""
    return format((Decimal(repr(float(text))) + 0).normalize(), "f")


def _value(cell, strings: list[str]) -> str:
    kind, value = cell.get("t", "n"), cell.findtext("{*}v")
    if kind == "inlineStr":
        return "".join(_text(item) for item in cell.iterfind("{*}is"))
    if not value:
        return ""
    if kind == "s":
        return strings[int(value)]
    return plain_number(value) if kind == "n" else value


def _column(reference: str) -> int:
    """Place of a column, from 0: 'A7' -> 0, 'AB7' -> 27."""
    place = 0
    for letter in reference.rstrip("0123456789"):
        place = place * 26 + ord(letter) - ord("A") + 1
    return place - 1


def _sheet_rows(book: zipfile.ZipFile, part: str, strings: list[str]):
    number = 0
    with book.open(part) as source:
        for _, node in ElementTree.iterparse(source):
            if node.tag.rpartition("}")[2] != "row":
                continue
            number = int(node.get("r", number + 1))
            cells: list[str] = []
            for cell in node.iterfind("{*}c"):
                place = _column(cell.get("r")) if cell.get("r") else len(cells)
                cells += [""] * (place - len(cells))
                cells.append(_value(cell, strings))
            yield number - 1, cells
            node.clear()


def grid_rows(content: bytes | None) -> list[tuple[int, str, int, list[str]]]:
    """(sheet_idx, sheet_name, row_idx, cells) of every stored row of a workbook.

    A sheet without rows gives one row without cells; what is no readable workbook gives
    nothing at all."""
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as book:
            main = next(path for kind, path in _links(book, "").values() if kind == "officeDocument")
            links = _links(book, main)
            strings = [_text(item) for kind, path in links.values() if kind == "sharedStrings"
                       for item in ElementTree.fromstring(book.read(path))]
            rows = []
            for index, sheet in enumerate(ElementTree.fromstring(book.read(main)).iterfind("{*}sheets/{*}sheet")):
                link = next(value for key, value in sheet.items() if key.endswith("}id"))
                found = [(index, sheet.get("name", ""), *row) for row in _sheet_rows(book, links[link][1], strings)]
                rows += found or [(index, sheet.get("name", ""), 0, [])]
            return rows
    except (*UNREADABLE, StopIteration):
        return []


def grids(files: DataFrame) -> DataFrame:
    """Files ``(file_name, content)`` as rows ``(file_name, sheet_idx, sheet_name, row_idx, cells)``."""
    return files.select("file_name", F.inline(F.udf(grid_rows, GRID_ROWS, useArrow=False)("content")))
