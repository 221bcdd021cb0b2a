"""Workbooks as cell grids and as files, on small made-up workbooks."""

import datetime as dt
import io
import os
import zipfile

from adpanel.plans.ingest_queries import load_archive
from adpanel.schema import SCHEMAS
from adpanel.sources import xlsx

HEADER = ["Name", " City ", "FY26 ALOS", "Level A", "ICE Threat Level 1", "No ICE Threat Level", "Notes!"]
DAY = dt.date(2025, 11, 3)


def grid(spark):
    def sheet(file, index, name, *rows):
        return [(file, index, name, i, cells) for i, cells in enumerate(rows)]

    rows = [
        *sheet("good", 0, "Cover", ["Name"], ["1/1/2020"]),
        *sheet("good", 1, "FACILITIES FY26", ["As of 11/3/2025, not 12/1/2025"], HEADER,
               [" Oak ", "X", "40.5", "1,234.5", "3", "", "n"], ["", "", "9"], ["Elm", "Y", "", "2", "<5", "4", ""], ["Total", " ", "9"]),
        *sheet("good", 2, "Old facilities", ["1/1/2021"], HEADER, ["Ash", "Z"]),
        *sheet("late date", 0, "Facilities", *[["-"]] * 10, ["11/3/2025"], HEADER),
        *sheet("no date", 0, "Facilities", ["13/45/2025"], HEADER, ["Oak", "X"]),
        *sheet("no date", 1, "More facilities", ["11/3/2025"]),
        *sheet("no header", 0, "facilities", ["11/3/2025"], ["Names"]),
        *sheet("no sheet", 0, "Cover", ["11/3/2025"], HEADER),
    ]
    return spark.createDataFrame(rows, SCHEMAS["sheet_rows"])


def workbook(sheet_rows: str, strings: str = "") -> bytes:
    """A workbook with an empty first sheet and one data sheet."""
    kind = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'

    def links(*targets):
        return "<Relationships>" + "".join(f'<Relationship Id="r{i}" Type="{kind}/{k}" Target="{t}"/>' for i, (k, t) in enumerate(targets)) + "</Relationships>"

    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as book:
        book.writestr("_rels/.rels", links(("officeDocument", "/xl/book.xml")))
        book.writestr("xl/_rels/book.xml.rels", links(("worksheet", "one.xml"), ("worksheet", "/xl/two.xml"), ("sharedStrings", "texts.xml")))
        book.writestr("xl/book.xml", f'<workbook {main} xmlns:r="{kind}"><sheets><sheet name="Cover" r:id="r0"/>'
                                     '<sheet name="Facilities" r:id="r1"/></sheets></workbook>')
        book.writestr("xl/one.xml", f"<worksheet {main}><sheetData/></worksheet>")
        book.writestr("xl/two.xml", f"<worksheet {main}><sheetData>{sheet_rows}</sheetData></worksheet>")
        book.writestr("xl/texts.xml", f"<sst {main}>{strings}</sst>")
    return data.getvalue()


CELLS = ('<row r="2"><c r="A2" t="inlineStr"><is><t>11/3/2025</t></is></c></row>'
         '<row r="4"><c r="A4" t="s"><v>0</v></c><c r="B4" t="inlineStr"><is><t>City</t></is></c><c r="D4" t="inlineStr"><is><t>Zip</t></is></c></row>'
         '<row><c t="s"><v>1</v></c><c t="str"><f>A1</f><v>X</v></c><c r="D5"><v>1.2345E4</v></c></row>')
STRINGS = "<si><t>Name</t></si><si><r><t>Oak </t></r><r><t>Jail_x0021_</t></r><rPh><t>no</t></rPh></si>"


def test_cells_of_a_workbook():
    assert xlsx.grid_rows(workbook(CELLS, STRINGS)) == [
        (0, "Cover", 0, []), (1, "Facilities", 1, ["11/3/2025"]), (1, "Facilities", 3, ["Name", "City", "", "Zip"]),
        (1, "Facilities", 4, ["Oak Jail!", "X", "", "12345"])]
    assert [xlsx.plain_number(n) for n in ("45.0", "0.10000000000000001", "1E-3", "-0", "300")] == ["45", "0.1", "0.001", "0", "300"]


def test_unreadable_workbooks_give_nothing():
    whole = workbook(CELLS, STRINGS)
    for content in (None, b"", b"text", whole[:-40], workbook(CELLS), workbook("<row>")):
        assert xlsx.grid_rows(content) == []


def test_archive_keeps_lines_and_reasons(spark, scratch):
    files = spark.createDataFrame([("a", workbook(CELLS, STRINGS)), ("b", b"cut"), ("c", workbook(CELLS[: CELLS.rindex("<row>")], STRINGS))],
                                  SCHEMAS["workbook_files"])
    lines = load_archive(files, os.path.join(scratch, "out")).collect()
    assert [(r.file_name, r.row_idx, r.pull_date, r.name, r.city, r.zip) for r in lines] == [("a", 4, DAY, "Oak Jail!", "X", "12345")]
    bad = spark.read.parquet(os.path.join(scratch, "out", "quarantine"))
    assert dict(map(tuple, bad.collect())) == {"b": "no_rows", "c": "no_data_rows"}
