import datetime
import io
import os
import tempfile
import zipfile
from decimal import Decimal

import pytest

from cohortkit.sources.workbooks import BadCell, _timestamp, ingest_workbooks, parse_workbook, parse_workbooks

HEADER = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
# Invoice lines made up for the test; the anonymous lines have no CustomerID cell.
LINES = [
    ("A1", "85123A", "WHITE HEART", 6, datetime.datetime(2010, 12, 1, 8, 0), Decimal("2.550"), 1, "United Kingdom"),
    ("A1", "71053", "LANTERN ", 4, datetime.datetime(2010, 12, 1, 8, 0), Decimal("5.000"), 1, "United Kingdom"),
    ("C2", "22633", "hand warmer", -3, datetime.datetime(2011, 1, 20, 10, 0), Decimal("4.000"), 4, "France"),
    ("N1", "POST", "POSTAGE", 10, datetime.datetime(2010, 12, 5, 10, 0), Decimal("50.000"), None, "Unspecified"),
    ("536365", "21730", None, 2, datetime.datetime(2011, 3, 31, 18, 0), Decimal("0.000"), 20017, None),
]


def _col(i):
    return "ABCDEFGH"[i]


def _serial(dt, date1904):
    epoch = datetime.datetime(1904, 1, 1) if date1904 else datetime.datetime(1899, 12, 30)
    return (dt - epoch).total_seconds() / 86400.0


def make_xlsx(rows, shared=True, date1904=False, quirks=False):
    """A small workbook: header, rows, a blank row and a TOTAL row, plus a Notes sheet."""
    strings = []

    def s_cell(ref, text):
        if shared:
            strings.append(text)
            return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'

    def n_cell(ref, num):
        return f'<c r="{ref}"><v>{num!r}</v></c>'

    xml_rows = ['<row r="1">' + "".join(s_cell(f"{_col(i)}1", h) for i, h in enumerate(HEADER)) + "</row>"]
    r = 2
    for k, (inv, code, desc, qty, ts, price, cid, country) in enumerate(rows):
        cells = []
        if inv.isdigit():
            cells.append(n_cell(f"A{r}", float(inv)))
        else:
            cells.append(s_cell(f"A{r}", inv))
        cells.append(s_cell(f"B{r}", code))
        if desc is not None:
            cells.append(s_cell(f"C{r}", desc))
        if quirks and k == 0:
            cells.append(s_cell(f"D{r}", f" {qty}"))
            cells.append(s_cell(f"E{r}", ts.strftime("%Y-%m-%d %H:%M")))
            cells.append(s_cell(f"F{r}", str(price).replace(".", ",")))
            cells.append(s_cell(f"G{r}", f"{cid}.0"))
        else:
            cells.append(n_cell(f"D{r}", qty))
            cells.append(n_cell(f"E{r}", _serial(ts, date1904)))
            cells.append(n_cell(f"F{r}", float(price)))
            if cid is not None:
                cells.append(n_cell(f"G{r}", cid))
        if country is not None:
            cells.append(s_cell(f"H{r}", country))
        xml_rows.append(f'<row r="{r}">' + "".join(cells) + "</row>")
        r += 1
    r += 1  # a blank row
    xml_rows.append(f'<row r="{r}">' + s_cell(f"C{r}", "TOTAL") + n_cell(f"D{r}", 99) + "</row>")
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheet = f'<worksheet {ns}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    notes = f'<worksheet {ns}><sheetData><row r="1">{n_cell("A1", 1.0)}</row></sheetData></worksheet>'
    pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
    wb = (f'<workbook {ns} {rns}>{pr}<sheets><sheet name="Lines" sheetId="1" r:id="rId1"/>'
          f'<sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
    sst = f'<sst {ns}>' + "".join(f"<si><t xml:space=\"preserve\">{t}</t></si>" for t in strings) + "</sst>"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/worksheets/sheet2.xml", notes)
        if shared:
            z.writestr("xl/sharedStrings.xml", sst)
    return buf.getvalue()


def _lines(recs):
    return [
        (r["invoice_no"], r["stock_code"], r["description"], r["quantity"], r["invoice_ts"], r["unit_price"],
         r["customer_id"], r["country"])
        for r in recs if r["kind"] == "line"
    ]


def test_round_trip_both_string_kinds_and_date_systems():
    for shared, d1904 in ((True, False), (False, True)):
        recs = parse_workbook("x/export.xlsx", make_xlsx(LINES, shared=shared, date1904=d1904))
        assert _lines(recs) == LINES
        assert [r["sheet_row"] for r in recs if r["kind"] == "line"] == [2, 3, 4, 5, 6]
        bad = [r for r in recs if r["kind"] == "bad_row"]
        assert len(bad) == 1 and bad[0]["sheet_row"] == 8


def test_text_numbers_dates_and_decimal_comma():
    recs = parse_workbook("x/export.xlsx", make_xlsx(LINES, quirks=True))
    assert _lines(recs) == LINES


def test_unreadable_files_are_quarantined():
    good = make_xlsx(LINES)
    assert parse_workbook("x/~$export.xlsx", b"lock")[0]["kind"] == "bad_file"
    assert parse_workbook("x/export.xlsx", good[: len(good) // 2])[0]["kind"] == "bad_file"
    assert parse_workbook("x/export.xlsx.partial", good)[0]["kind"] == "bad_file"


def test_distributed_parse_and_idempotent_append(spark):
    files = [
        ("file:/in/a.xlsx", datetime.datetime(2024, 1, 1), make_xlsx(LINES[:3])),
        ("file:/in/b.xlsx", datetime.datetime(2024, 1, 2), make_xlsx(LINES[3:], shared=False, date1904=True)),
        ("file:/in/~$a.xlsx", datetime.datetime(2024, 1, 1), b"lock"),
    ]
    df = spark.createDataFrame(
        [(p, t, len(c), bytearray(c)) for p, t, c in files],
        "path string, modification_time timestamp_ntz, length bigint, content binary",
    )
    res = parse_workbooks(df)
    got = sorted(tuple(r)[2:] for r in res.lines.collect())
    assert sorted(got, key=str) == sorted(LINES, key=str)
    assert [r.path for r in res.bad_files.collect()] == ["file:/in/~$a.xlsx"]
    out = tempfile.mkdtemp(prefix="ingest-")
    lines_path, quarantine = os.path.join(out, "lines"), os.path.join(out, "quarantine")
    ingest_workbooks(spark, df, lines_path, quarantine)
    ingest_workbooks(spark, df, lines_path, quarantine)
    table = spark.read.parquet(lines_path)
    assert table.count() == len(LINES)
    assert spark.read.parquet(os.path.join(quarantine, "files")).count() == 1


def test_cells_out_of_range_quarantine_their_row():
    long_id = 12345678901234567
    far = LINES[0][:4] + (datetime.datetime(2010, 12, 1), Decimal("1e26"), 1, "France")
    many = LINES[0][:3] + (10**20,) + LINES[0][4:]
    good = LINES[0][:6] + (long_id, "France")
    recs = parse_workbook("x/export.xlsx", make_xlsx([far, many, good]))
    assert _lines(recs) == [good]
    assert [r["sheet_row"] for r in recs if r["kind"] == "bad_row"] == [2, 3, 6]
    with pytest.raises(BadCell):
        _timestamp(("n", "1e12"), False)


def test_workbook_without_good_rows_is_quarantined_once(spark, tmp_path):
    content = make_xlsx([])
    files = spark.createDataFrame(
        [("file:/in/a.xlsx", datetime.datetime(2024, 1, 1), len(content), bytearray(content))],
        "path string, modification_time timestamp_ntz, length bigint, content binary",
    )
    for _ in range(3):
        ingest_workbooks(spark, files, str(tmp_path / "lines"), str(tmp_path / "quarantine"))
        assert spark.read.parquet(str(tmp_path / "quarantine" / "rows")).count() == 1


def test_malformed_number_in_a_text_column_is_a_bad_cell():
    from cohortkit.sources import workbooks

    for value in ("abc", ""):
        with pytest.raises(workbooks.BadCell):
            workbooks._text(("n", value))
