"""Spreadsheet reading: a workbook assembled here (made-up rows) reads back as keyed cells."""

import io
import zipfile

from entigraph.sources.workbooks import XLSX_MIME, read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _workbook() -> bytes:
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets><sheet name="List" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PKG}"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}"><si><t>Full Name</t></si><si><r><t>Date of </t></r><r><t>birth</t></r></si><si><t>Ada Vorn</t></si></sst>',
        "xl/worksheets/sheet1.xml": (
            f'<worksheet xmlns="{MAIN}" xmlns:r="{REL}"><sheetData>'
            '<row r="1"><c r="A1" t="inlineStr"><is><t>Sanctions list export</t></is></c></row>'
            '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>1</v></c><c r="C2" t="inlineStr"><is><t> </t></is></c></row>'
            '<row r="3"><c r="A3" t="s"><v>2</v></c><c r="B3"><v>1970</v></c><c r="C3" t="inlineStr"><is><t>x</t></is></c></row>'
            '<row r="5"><c r="A5" t="inlineStr"><is><t>Bo Lint</t></is></c></row>'
            '</sheetData><hyperlinks><hyperlink ref="A3" r:id="rId9"/></hyperlinks></worksheet>'
        ),
        "xl/worksheets/_rels/sheet1.xml.rels": (
            f'<Relationships xmlns="{PKG}"><Relationship Id="rId9" Target="https://example.org/p/1" TargetMode="External"/></Relationships>'
        ),
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, xml in parts.items():
            zf.writestr(name, xml)
    return buf.getvalue()


def test_workbook_round_trip(spark):
    files = spark.createDataFrame(
        [(1, "landed/x/2025-01-01/list.xlsx", XLSX_MIME, bytearray(_workbook())), (2, "landed/x/2025-01-01/bad.xlsx", XLSX_MIME, bytearray(b"not a zip"))],
        "file_id long, path string, mime_type string, content binary",
    )
    out = read_workbooks(files, skiprows=1, header_rows=1)
    got = sorted((r["file_id"], r["row_no"], r["column"], r["value"]) for r in out.rows.collect())
    assert got == [
        (1, 1, "column_3", "x"),
        (1, 1, "date_of_birth", "1970"),
        (1, 1, "full_name", "Ada Vorn"),
        (1, 1, "full_name_url", "https://example.org/p/1"),
        (1, 2, "full_name", "Bo Lint"),
    ]
    assert out.issues.count() == 1
