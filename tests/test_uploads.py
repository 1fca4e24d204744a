"""Decoding uploaded CSV files and workbooks, per-file diagnostics, and merging into the ledger.

All files here are made up for the test.
"""

import datetime as dt
import io
import tracemalloc
import zipfile
from decimal import Decimal

import pytest
from ledgers import ledger
from pyspark.sql import functions as F

from spendgrid.sources import uploads
from spendgrid.sources.tables import UPLOAD_SCHEMA

CSV_ONE = (
    'Project,Expense,Budget Line,Amount,Date,Vendor Name,Start Date,End Date\r\n'
    'Alpha,"Desk, chair",Facilities,12.5,2024-03-15,"  Acme\t",,\r\n'
    '\r\n'
    'Alpha,"Quote ""big"" job",Facilities,"1,234.00",03/15/2024,,2024-01-01,2024-02-31\r\n'
    'Beta,Refund,Travel,-3,2024-03-15 00:00:00,acme,,\r\n'
    ',,Travel,TBD,N/A,Acme,,\r\n'
    'Beta,Padded date,Travel,7, 2024-03-16 ,Acme,,\r\n'
)
CSV_TWO = 'Date,Amount,Budget Line,Project,Expense,Cost Centre\n2024-04-01,100,Legal,Gamma,Review,CC-1\n'
MISSING = 'Project,Expense,Budget Line,Amount\nA,B,C,1\n'
HEADER_ONLY = 'Project,Expense,Budget Line,Amount,Date,Vendor Name\r\n'
LOWER = 'project,Expense,Budget Line,Amount,Date\nA,B,C,1,2024-01-01\n'


def workbook() -> bytes:
    sheet = (
        '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>Expense</t></is></c>'
        '<c r="C1" t="inlineStr"><is><t>Budget Line</t></is></c><c r="D1" t="inlineStr"><is><t>Amount</t></is></c>'
        '<c r="E1" t="inlineStr"><is><t>Date</t></is></c><c r="F1" t="inlineStr"><is><t>Vendor Name</t></is></c></row>'
        '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2" t="inlineStr"><is><t>Servers</t></is></c>'
        '<c r="C2" t="inlineStr"><is><t>Cloud Hosting</t></is></c><c r="D2"><v>250.75</v></c>'
        '<c r="E2" t="inlineStr"><is><t>2024-05-02</t></is></c></row>'
        '<row r="4"><c r="A4" t="s"><v>1</v></c><c r="D4"><v>-10</v></c>'
        '<c r="E4" t="inlineStr"><is><t>05/03/2024</t></is></c><c r="F4" t="inlineStr"><is><t> Zeta </t></is></c></row>'
        '</sheetData></worksheet>')
    shared = ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
              '<si><t>Project</t></si><si><t>Delta</t></si></sst>')
    book = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="Ledger" sheetId="1" r:id="rId1"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", shared)
    return buf.getvalue()


T0 = dt.datetime(2025, 6, 1, 9, 0)
FILES = [
    (1, "in/one.csv", T0, CSV_ONE.encode()),
    (2, "in/TWO.CSV", T0, CSV_TWO.encode()),
    (3, "in/missing.csv", T0, MISSING.encode()),
    (4, "in/header_only.csv", T0, HEADER_ONLY.encode()),
    (5, "in/notes.txt", T0, CSV_ONE.encode()),
    (6, "in/fake.xlsx", T0, CSV_ONE.encode()),
    (7, "in/book.xlsx", T0, workbook()),
    (8, "in/lower.csv", T0, LOWER.encode()),
    (9, "in/one.csv", T0 + dt.timedelta(days=1), CSV_TWO.encode()),
    (10, "in/one.csv", T0 + dt.timedelta(days=2), MISSING.encode()),
]


@pytest.fixture(scope="module")
def raw(spark):
    return uploads.decode_uploads(spark.createDataFrame(FILES, UPLOAD_SCHEMA)).cache()


def test_rows_and_typing(raw):
    rows = {(r.file_id, r.row_num): r for r in uploads.typed_rows(raw).collect()}
    assert sorted(k for k in rows if k[0] == 1) == [(1, n) for n in range(1, 6)]
    one = rows[(1, 1)]
    assert (one.expense, one.amount, one.txn_date, one.vendor) == ("Desk, chair", Decimal("12.50"),
                                                                     dt.date(2024, 3, 15), "Acme")
    two = rows[(1, 2)]
    assert (two.expense, two.amount, two.txn_date, two.vendor) == ('Quote "big" job', Decimal("1234.00"), dt.date(2024, 3, 15), "")
    assert (two.start_date, two.end_date) == (dt.date(2024, 1, 1), None)
    assert (rows[(1, 3)].amount, rows[(1, 3)].txn_date) == (Decimal("-3.00"), dt.date(2024, 3, 15))
    blank = rows[(1, 4)]
    assert (blank.project, blank.expense, blank.amount, blank.txn_date) == (None, None, None, None)
    assert rows[(1, 5)].txn_date == dt.date(2024, 3, 16)
    gamma = rows[(2, 1)]
    assert (gamma.project, gamma.amount, gamma.vendor, gamma.start_date) == ("Gamma", Decimal("100.00"), "", None)
    book = [rows[(7, 1)], rows[(7, 2)]]
    assert [(r.project, r.amount, r.txn_date, r.vendor) for r in book] == [
        ("Delta", Decimal("250.75"), dt.date(2024, 5, 2), ""), ("Delta", Decimal("-10.00"), dt.date(2024, 5, 3), "Zeta")]
    assert not any(k[0] in (3, 4, 5, 6, 8, 10) for k in rows)


def test_diagnostics(raw):
    d = {r.file_id: r for r in uploads.load_diagnostics(raw).collect()}
    assert len(d) == len(FILES)
    assert (d[1].status, d[1].data_rows, d[1].null_amounts, d[1].null_txn_dates) == ("loaded", 5, 1, 1)
    assert (d[1].start_dates_unparsed, d[1].end_dates_unparsed) == (False, True)
    assert d[2].vendor_column_missing and d[2].data_rows == 1
    assert (d[3].reason, d[5].reason, d[6].reason, d[8].reason) == (
        "missing_columns", "unsupported_extension", "unreadable", "missing_columns")
    assert (d[4].status, d[4].data_rows) == ("loaded", 0)
    assert (d[7].status, d[7].data_rows, d[7].vendor_column_missing) == ("loaded", 2, False)
    assert d[3].data_rows == 0 and d[3].vendor_column_missing is False


def test_uploads_without_name_or_content_are_set_aside(spark):
    files = [(1, None, T0, CSV_TWO.encode()), (2, "a.csv", T0, None), (3, "a.xlsx", T0, None), (4, None, T0, None), (5, "b.csv", T0, CSV_TWO.encode())]
    raw = uploads.decode_uploads(spark.createDataFrame(files, UPLOAD_SCHEMA)).cache()
    got = {r.file_id: (r.status, r.reason, r.data_rows) for r in uploads.load_diagnostics(raw).collect()}
    assert got == {1: ("rejected", "unsupported_extension", 0), 2: ("rejected", "unreadable", 0), 3: ("rejected", "unreadable", 0),
                   4: ("rejected", "unsupported_extension", 0), 5: ("loaded", None, 1)}


def test_a_large_workbook_is_read_row_by_row():
    head = "".join(f'<c r="{c}1" t="inlineStr"><is><t>{n}</t></is></c>' for c, n in zip("ABCDE", uploads.REQUIRED))
    row = '<c r="A{0}"><v>7</v></c><c r="D{0}"><v>{0}</v></c>'
    rows = "".join(f'<row r="{i}">{row.format(i)}</row>' for i in range(2, 100_002))
    source = zipfile.ZipFile(io.BytesIO(workbook()))
    start = source.read("xl/worksheets/sheet1.xml").decode().split("<row")[0]

    def book(sheet):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
            for name in source.namelist():
                z.writestr(name, sheet if name.endswith("sheet1.xml") else source.read(name))
        return buf.getvalue()

    whole = book(f'{start}<row r="1">{head}</row>{rows}</sheetData></worksheet>')
    tracemalloc.start()
    reason, header, data = uploads.decode_file("big.xlsx", whole)
    assert (reason, header, sum(int(r[3]) for r in data)) == (None, uploads.REQUIRED, sum(range(2, 100_002)))
    assert tracemalloc.get_traced_memory()[1] < 5_000_000
    tracemalloc.stop()
    # Cut off near its end, the workbook has no rows at all.
    assert uploads.decode_file("big.xlsx", book(f'{start}<row r="1">{head}</row>{rows}'))[0] == uploads.UNREADABLE
    # Without a first row there is no header.
    assert uploads.decode_file("big.xlsx", book(f'{start}<row r="2">{head}</row></sheetData></worksheet>'))[0] == uploads.MISSING


def test_reading_files_from_paths_matches_the_upload_table(spark, raw):
    folder = __import__("tempfile").mkdtemp(prefix="run-", dir="/tmp")
    for file_id, name, _, content in FILES[:8]:
        path = f"{folder}/{file_id}-{name.split('/')[-1]}"
        with open(path, "wb") as fh:
            fh.write(content)
    from_paths = uploads.typed_rows(uploads.read_ledger_files(spark, folder))
    by_name = {}
    for r in from_paths.collect():
        by_name.setdefault(r.file_name.rsplit("/", 1)[-1].split("-", 1)[1], []).append(
            (r.row_num, r.project, r.amount, r.txn_date, r.vendor))
    expected = {}
    for r in uploads.typed_rows(raw).where(F.col("file_id") <= 8).collect():
        expected.setdefault(r.file_name.split("/")[-1], []).append((r.row_num, r.project, r.amount, r.txn_date, r.vendor))
    assert {k: sorted(v) for k, v in by_name.items()} == {k: sorted(v) for k, v in expected.items()}


def test_conform_a_frame_read_with_spark_csv(spark):
    folder = __import__("tempfile").mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/two.csv", "w", encoding="utf-8") as fh:
        fh.write(CSV_TWO)
    read = spark.read.option("header", True).csv(folder)
    got = uploads.conform_ledger(read).collect()
    assert [(r.project, r.amount, r.txn_date, r.vendor, r.start_date) for r in got] == [
        ("Gamma", Decimal("100.00"), dt.date(2024, 4, 1), "", None)]
    with pytest.raises(ValueError):
        uploads.conform_ledger(read.drop("Date"))


def dated_workbook() -> bytes:
    """A workbook whose date cell holds a day number shown as a date."""
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(workbook())) as old, zipfile.ZipFile(buf, "w") as z:
        for name in old.namelist():
            text = old.read(name).decode().replace('<c r="E2" t="inlineStr"><is><t>2024-05-02</t></is></c>', '<c r="E2" s="1"><v>45414</v></c>')
            z.writestr(name, text)
        z.writestr("xl/styles.xml", '<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><numFmts>'
                   '<numFmt numFmtId="170" formatCode="dd/mm/yyyy"/></numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="170"/></cellXfs></styleSheet>')
    return buf.getvalue()


def test_one_bad_file_or_cell_does_not_stop_the_others(spark):
    whole = io.BytesIO()
    with zipfile.ZipFile(whole, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", "x" * 5000)
    damaged = bytearray(whole.getvalue())
    damaged[45:55] = b"\xff" * 10
    head = "Project,Expense,Budget Line,Amount,Date\n"
    files = [("a.xlsx", bytes(damaged)), ("b.csv", (head + 'A,"open quote ' + "x" * 200_000).encode()),
             ("c.csv", (head + f"A,long,B,{'9' * 30},2024-01-01\nA,ok,B,5,2024-01-01\n").encode()), ("d.xlsx", dated_workbook())]
    table = spark.createDataFrame([(i, n, dt.datetime(2024, 1, 1), c) for i, (n, c) in enumerate(files)], UPLOAD_SCHEMA)
    raw = uploads.decode_uploads(table).cache()
    rows = {(r.file_name, r.row_num): r for r in uploads.typed_rows(raw).collect()}
    assert {r.file_name for r in raw.where(F.col("reason") == uploads.UNREADABLE).collect()} == {"a.xlsx"}
    assert len(rows["b.csv", 1].expense) > 200_000
    assert rows["c.csv", 1].amount is None and rows["c.csv", 2].amount == 5
    assert rows["d.xlsx", 1].txn_date == dt.date(2024, 5, 2)


def test_money_is_rounded_once(spark):
    from spendgrid.functions.money import money_text
    row = spark.range(1).select(money_text(F.lit(1.00496)).alias("a"), money_text(F.lit(-2.005).cast("decimal(10,3)")).alias("b")).first()
    assert tuple(row) == ("$1.00", "$-2.01")


def test_csv_files_read_by_spark_equal_decoded_uploads(spark, tmp_path):
    # Files made up for the test, some damaged on purpose.
    header = b"Project,Expense,Budget Line,Amount,Date"
    files = {
        "plain file.csv": header + b"\nA,x,L,1,2024-01-01\n\n,,,,\nB,y,L,2,2024-01-02\n",
        "wide.CSV": b'\xef\xbb\xbfNote,"Two\r\nlines",Date,Vendor Name,Amount,Budget Line,Expense,Project,Start Date\r\n'
                    b'n,m,2024-01-01, V ,"1,000",L,"say ""hi"", then\r\nleave",A,\r\nshort,row\r\n,,,,5,,5" pipe,B,2024-01-01,more,cells\r\n,,,,7,,z,C,"2024-01-02"\r\n',
        "no amount.csv": b"Project,Expense,Budget Line,Date\nA,x,L,2024-01-01\n",
        "headed.csv": header, "empty.csv": b"", "csv": header, "notes.txt": b"text", "book.xlsx": b"no workbook",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    stored = spark.read.format("binaryFile").load(str(tmp_path))
    decoded = uploads.decode_uploads(stored.selectExpr("xxhash64(path) AS file_id", "path AS file_name", "modificationTime AS uploaded_at", "content"))
    read = uploads.read_ledger_files(spark, str(tmp_path))
    assert read.columns == decoded.columns

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert rows(read) == rows(decoded)
    csv_plan = uploads.read_csv_files(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in csv_plan and "MapInPandas" not in csv_plan
