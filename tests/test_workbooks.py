"""The workbook scan on small workbooks built here, byte by byte, with the awkward cases in them."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile
from decimal import Decimal
from tests.conftest import rows_of

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _xlsx(sheet_xml: str, shared: list[str], other_sheet_first_in_archive: bool = True) -> bytes:
    """A two-sheet workbook whose first listed sheet is ``sheet_xml``."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
            '<sheet name="Data" sheetId="1" r:id="rId7"/><sheet name="Other" sheetId="2" r:id="rId1"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/><Relationship Id="rId7" Target="/xl/worksheets/data.xml"/>'
            "</Relationships>",
        )
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>ignored</t></is></c></row><row r="2"><c r="A2"><v>99</v></c></row></sheetData></worksheet>')
        z.writestr("xl/worksheets/data.xml", sheet_xml)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in shared) + "</sst>")
    return buf.getvalue()


def _sheet(rows: str) -> str:
    return f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>'


def _folder() -> str:
    return tempfile.mkdtemp(prefix="wb-test-")


def test_load_workbooks_into_staging(spark):
    from churnmart.plans.jobs import load_workbooks
    from churnmart.session import scratch_path
    from churnmart.sources.warehouse import Warehouse

    folder = _folder()
    os.makedirs(os.path.join(folder, "2023-02"))
    header = "".join(
        f'<c r="{col}1" t="inlineStr"><is><t>{name}</t></is></c>'
        for col, name in zip("ABCDE", ["Customer ID", "MonthlyCharges", "Total Charges", "tenure", "Churn"])
    )
    # Made-up extract rows: a padded id, junk numbers, a blank label and a churned row.
    body = (
        '<row r="2"><c r="A2" t="inlineStr"><is><t xml:space="preserve"> 0001-AB</t></is></c><c r="B2"><v>29.85</v></c>'
        '<c r="C2" t="inlineStr"><is><t>n/a</t></is></c><c r="D2"><v>12.7</v></c><c r="E2" t="inlineStr"><is><t>Yes</t></is></c></row>'
        '<row r="3"><c r="B3" t="inlineStr"><is><t>-5</t></is></c><c r="D3" t="inlineStr"><is><t>x</t></is></c></row>'
    )
    with open(os.path.join(folder, "2023-02", "e.xlsx"), "wb") as f:
        f.write(_xlsx(_sheet(f'<row r="1">{header}</row>{body}'), []))
    with open(os.path.join(folder, "2023-02", "bad.xlsx"), "wb") as f:
        f.write(b"PK\x03\x04 truncated")  # deliberately corrupt, made up for the test
    # Another layout beside the first, a cell that points to no shared string, and a file outside the month folders.
    other = '<row r="1">%s</row><row r="2"><c r="A2" t="inlineStr"><is><t>0002-CD</t></is></c><c r="B2"%s><v>7</v></c></row>'
    names = "".join(f'<c r="{c}1" t="inlineStr"><is><t>{n}</t></is></c>' for c, n in zip("AB", ["CustomerID", "Monthly Charges"]))
    for name, kind in (("2023-02/other.xlsx", ""), ("2023-02/cell.xlsx", ' t="s"'), ("stray.xlsx", "")):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(_xlsx(_sheet(other % (names, kind)), []))
    wh = Warehouse(spark, scratch_path(spark, "test-wh"))
    report = load_workbooks(wh, folder)
    assert [name for name, _ in report.notes["unreadable"]] == ["2023-02/bad.xlsx", "2023-02/cell.xlsx", "stray.xlsx"]
    rows = rows_of(wh.table("stg_churn").collect())
    assert rows == rows_of(
        [
            (" 0001-AB", Decimal("29.85"), Decimal("0.00"), 12, 1, "Yes", 20230228),
            (None, Decimal("0.00"), Decimal("0.00"), 0, 0, None, 20230228),
            ("0002-CD", Decimal("7.00"), Decimal("0.00"), 0, 0, "Unknown", 20230228),
        ]
    )
