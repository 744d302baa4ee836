"""Tests for reading XLSX workbooks as spreadsheet applications write them. Malformed ones are synthetic."""

from __future__ import annotations

from zipfile import ZipFile

import pytest

from tests.helpers import to_epoch_nanos, collect_sorted_rows
from tillhouse.sources.schemas import raw_columns
from tillhouse.sources.workbooks import land_workbooks, read_workbooks

NAMESPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def write_workbook(
    path, *sheets: list[str], shared: str = "", settings: str = ""
) -> None:
    """Write a minimal XLSX file. Each sheet is a list of rows, and each row is a string of cell XML."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with ZipFile(path, "w") as archive:
        archive.writestr(
            "xl/workbook.xml", f"<workbook {NAMESPACE}>{settings}</workbook>"
        )
        if shared:
            archive.writestr("xl/sharedStrings.xml", f"<sst {NAMESPACE}>{shared}</sst>")
        for sheet_number, rows in enumerate(sheets, start=1):
            rows_xml = "".join(f"<row>{row}</row>" for row in rows)
            sheet_xml = (
                f"<worksheet {NAMESPACE}><sheetData>{rows_xml}</sheetData></worksheet>"
            )
            archive.writestr(f"xl/worksheets/sheet{sheet_number}.xml", sheet_xml)


def make_text_cells(*values: str) -> str:
    return "".join(f'<c t="inlineStr"><is><t>{value}</t></is></c>' for value in values)


def make_numeric_cells(*values) -> str:
    return "".join(f"<c><v>{value}</v></c>" for value in values)


CART_HEADER = make_text_cells(*raw_columns("cart_activity"))


def test_all_cell_types_round_trip(spark, tmp_path):
    shared_strings = (
        "<si><t>add</t></si>"
        "<si><r><t> Grö</t></r><r><t>ße_x000D_\n&amp; 箱</t></r><rPh><t>hako</t></rPh></si>"
    )
    rows = [
        "",
        CART_HEADER,
        make_numeric_cells(1, 2**62 + 1, "1.5E3")
        + '<c t="s"><v>0</v></c>'
        + make_numeric_cells(45361.10416811342),
        '<c r="A4"><v>2</v></c><c r="B4" s="3"/><c r="D4" t="s"><v>1</v></c>',
        '<c r="A5" s="3"/>',
        make_numeric_cells(3, 0, -1)
        + make_text_cells("", " 1969-12-31T23:59:59.999")
        + '<c r="AA6"><v>9</v></c>',
    ]
    write_workbook(tmp_path / "books/cart.xlsx", rows, shared=shared_strings)
    landed_df = land_workbooks(
        spark, str(tmp_path / "books"), "cart_activity", str(tmp_path)
    )
    assert collect_sorted_rows(landed_df) == [
        (1, 2**62 + 1, 1500, "add", to_epoch_nanos("2024-03-10 02:30:00.125")),
        (2, None, None, " Größe\r\n& 箱", None),
        (3, 0, -1, None, -1_000_000),
    ]


def test_reads_all_sheets_and_workbooks_in_1900_and_1904_date_systems(spark, tmp_path):
    columns = raw_columns("campaigns")
    ordered_sheet = [
        make_text_cells(*columns),
        make_numeric_cells(1, 5, 45292.5)
        + make_text_cells("soon")
        + make_numeric_cells(10),
    ]
    reversed_sheet = [
        make_text_cells("note", *reversed(columns)),
        make_text_cells("x") + make_numeric_cells(10, 45293, 45292, 5, 2),
    ]
    write_workbook(tmp_path / "a.xlsx", ordered_sheet, [], reversed_sheet)
    write_workbook(
        tmp_path / "old/B.XLSX", ordered_sheet, settings='<workbookPr date1904="1"/>'
    )
    assert collect_sorted_rows(read_workbooks(spark, str(tmp_path), "campaigns")) == [
        (1, 5, "2024-01-01 12:00:00", "soon", 10),
        (1, 5, "2028-01-02 12:00:00", "soon", 10),
        (2, 5, "2024-01-01 00:00:00", "2024-01-02 00:00:00", 10),
    ]


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([make_text_cells("activity_id"), make_numeric_cells(1)], "lacks customer_id"),
        ([CART_HEADER, make_numeric_cells(7.5)], "activity_id is not an integer: 7.5"),
        ([CART_HEADER, '<c t="e"><v>#N/A</v></c>'], "column 1 holds the error #N/A"),
        (
            [CART_HEADER, make_numeric_cells(1, 2, 3) + '<c t="e"><v>#N/A</v></c>'],
            "4 holds the error #N/A",
        ),
        (
            [CART_HEADER, make_numeric_cells(1, 2, 3) + make_text_cells("add", "noon")],
            "activity_time is not a time",
        ),
    ],
)
def test_sheet_schema_mismatch_raises(spark, tmp_path, rows, message):
    write_workbook(tmp_path / "cart.xlsx", rows)
    with pytest.raises(Exception, match=message):
        read_workbooks(spark, str(tmp_path), "cart_activity").collect()
