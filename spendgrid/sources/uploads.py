"""Decode uploaded ledger files (CSV or workbook) into typed ledger rows.

An upload is one row ``(file_id, file_name, uploaded_at, content)``.  Decoding
is the only step that needs Python: ``mapInPandas`` turns each file's bytes into
raw text cells, streaming its rows out in batches, and every typing and
validation rule afterwards is a Spark expression.  CSV files that lie in storage
need no Python: Spark's own reader takes them.

Rules:

- the extension, ignoring case, picks the codec: ``.csv`` (UTF-8 text, comma
  separated, double-quote quoting with doubled quotes, LF or CRLF) or ``.xlsx``
  (first sheet, row 1 is the header); any other extension is rejected as
  ``unsupported_extension`` (so is a missing name), and an ``.xlsx`` that is no
  readable workbook, or a file without content, as ``unreadable``;
- the header must hold ``Project``, ``Expense``, ``Budget Line``, ``Amount`` and
  ``Date`` (exact, case-sensitive, any order), else ``missing_columns``;
  ``Vendor Name``, ``Start Date`` and ``End Date`` are optional; other columns
  are ignored;
- wholly empty lines give no row; ``row_num`` counts data rows from 1.

Every file also yields one marker row (``row_num`` null) carrying its status,
so per-file reports need no second pass over the content.
"""

from __future__ import annotations

import csv
import datetime as dt
import functools
import io
import operator
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendgrid.functions.text import strip_edges

# Ship the decoder to Python workers by value, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REQUIRED = ["Project", "Expense", "Budget Line", "Amount", "Date"]
OPTIONAL = ["Vendor Name", "Start Date", "End Date"]
FIELDS = {
    "Project": "project", "Expense": "expense", "Budget Line": "budget_line", "Amount": "amount_text",
    "Date": "date_text", "Vendor Name": "vendor_text", "Start Date": "start_text", "End Date": "end_text",
}

LOADED = "loaded"
REJECTED = "rejected"
UNSUPPORTED = "unsupported_extension"
UNREADABLE = "unreadable"
MISSING = "missing_columns"

RAW_SCHEMA = (
    "file_id long, file_name string, uploaded_at timestamp, status string, reason string, "
    "has_vendor boolean, has_start boolean, has_end boolean, row_num int, "
    "project string, expense string, budget_line string, amount_text string, date_text string, "
    "vendor_text string, start_text string, end_text string"
)

BATCH_ROWS = 10_000

_SHEET_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def extension(file_name: str) -> str:
    base = file_name.rsplit("/", 1)[-1]
    return base.rsplit(".", 1)[-1].lower() if "." in base else ""


def _csv_rows(content: bytes) -> Iterator[list[str]]:
    text = content.decode("utf-8-sig", errors="replace")
    csv.field_size_limit(max(len(text), csv.field_size_limit()))  # an unclosed quote makes one cell of the rest
    yield from csv.reader(io.StringIO(text, newline=""))


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Numbers of the cell styles that show a number of days as a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    styles = ElementTree.fromstring(z.read("xl/styles.xml"))
    # Built-in formats 14 to 17 and 22 are dates; own formats are if they spell out a year or a day.
    dates = {14, 15, 16, 17, 22} | {int(f.get("numFmtId")) for f in styles.iter(f"{_SHEET_NS}numFmt")
                                    if re.search(r"[yd]", re.sub(r'"[^"]*"|\[[^]]*\]|\\.', "", f.get("formatCode", "").lower()))}
    formats = styles.find(f"{_SHEET_NS}cellXfs")
    return {i for i, x in enumerate(formats if formats is not None else []) if int(x.get("numFmtId", "0")) in dates}


def _date_text(days: str) -> str:
    """A stored day number, counted from 1899-12-30, as ``yyyy-MM-dd``; other text stays."""
    try:
        return (dt.date(1899, 12, 30) + dt.timedelta(days=int(float(days)))).isoformat()
    except (ValueError, OverflowError):
        return days


def _cell_text(cell, shared: list[str], dates: set[int]) -> str:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{_SHEET_NS}t"))
    v = cell.find(f"{_SHEET_NS}v")
    raw = v.text if v is not None and v.text is not None else ""
    if kind == "s":
        return shared[int(raw)] if raw.strip().isdigit() and int(raw) < len(shared) else ""
    if kind == "b":
        return "TRUE" if raw == "1" else "FALSE"
    return _date_text(raw) if kind in (None, "n") and int(cell.get("s") or 0) in dates else raw


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find(f"{_SHEET_NS}sheets/{_SHEET_NS}sheet")
    rid = sheet.get(f"{_REL_NS}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL_NS}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise KeyError("first sheet not found")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        with z.open("xl/sharedStrings.xml") as part:
            for _, element in ElementTree.iterparse(part):
                if element.tag == f"{_SHEET_NS}si":
                    shared.append("".join(t.text or "" for t in element.iter(f"{_SHEET_NS}t")))
                    element.clear()
    return shared


def _sheet_rows(z: zipfile.ZipFile, shared: list[str], dates: set[int]) -> Iterator[list[str]]:
    """Rows of the first sheet as text lists, row 1 first, each dropped from memory once it is read."""
    with z.open(_first_sheet_path(z)) as part:
        first, read = True, None
        for event, element in ElementTree.iterparse(part, ("start", "end")):
            if event == "start" and element.tag == f"{_SHEET_NS}sheetData":
                read = element
            elif event == "end" and element.tag == f"{_SHEET_NS}row":
                cells: dict[int, str] = {}
                for i, cell in enumerate(element.iter(f"{_SHEET_NS}c")):
                    m = _CELL_REF.match(cell.get("r") or "")
                    cells[_column_index(m.group(1)) if m else i] = _cell_text(cell, shared, dates)
                if first and int(element.get("r") or 1) > 1:
                    yield []  # an empty first row is left out of the file
                first = False
                yield [cells.get(c, "") for c in range(max(cells, default=-1) + 1)]
                if read is not None:
                    read.clear()


def _xlsx_rows(content: bytes) -> Iterator[list[str]]:
    """Rows of a workbook's first sheet; a workbook that can't be read to its end has none."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared, dates = _shared_strings(z), _date_styles(z)
    for _ in _sheet_rows(z, shared, dates):
        pass
    return _sheet_rows(z, shared, dates)


def decode_file(file_name: str | None, content: bytes | None) -> tuple[str | None, list[str], Iterator[list[str]]]:
    """``(reason, header, data_rows)``; ``reason`` is None when the file is accepted."""
    ext = extension(file_name or "")
    if content is None and ext in ("csv", "xlsx"):
        return UNREADABLE, [], iter(())
    if ext == "csv":
        rows = _csv_rows(content)
    elif ext == "xlsx":
        try:
            rows = _xlsx_rows(content)
        except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError, LookupError, ElementTree.ParseError,
                ValueError, AttributeError, TypeError):
            return UNREADABLE, [], iter(())
    else:
        return UNSUPPORTED, [], iter(())
    header = next(rows, [])
    if not all(name in header for name in REQUIRED):
        return MISSING, header, iter(())
    return None, header, rows


def _frame(records: list[dict], columns: list[str]) -> pd.DataFrame:
    """Records as a frame with fixed dtypes, so all-null columns still convert to Arrow."""
    pdf = pd.DataFrame.from_records(records, columns=columns)
    types = {"file_id": "int64", "row_num": "Int32", "has_vendor": "bool", "has_start": "bool", "has_end": "bool"}
    for c in columns:
        if c not in types and c != "uploaded_at":
            types[c] = "object"
    return pdf.astype(types)


def _decode_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split(" ")[0] for c in RAW_SCHEMA.split(", ")]
    out: list[dict] = []
    for batch in batches:
        for rec in batch.itertuples(index=False):
            reason, header, rows = decode_file(rec.file_name, None if rec.content is None else bytes(rec.content))
            base = {"file_id": rec.file_id, "file_name": rec.file_name, "uploaded_at": rec.uploaded_at,
                    "status": REJECTED if reason else LOADED, "reason": reason,
                    "has_vendor": reason is None and "Vendor Name" in header,
                    "has_start": reason is None and "Start Date" in header,
                    "has_end": reason is None and "End Date" in header}
            out.append({**base, "row_num": None})
            positions = {FIELDS[name]: header.index(name) for name in REQUIRED + OPTIONAL if name in header}
            row_num = 0
            for row in rows:
                if not any(cell != "" for cell in row):
                    continue
                row_num += 1
                values = {f: (row[i] if i < len(row) else "") for f, i in positions.items()}
                out.append({**base, "row_num": row_num, **values})
                if len(out) >= BATCH_ROWS:
                    yield _frame(out, columns)
                    out = []
    if out:
        yield _frame(out, columns)


def decode_uploads(uploads: DataFrame, partitions: int | None = None) -> DataFrame:
    """Raw text cells of every upload, plus one marker row per file (``row_num`` null).

    Files are first spread over ``partitions`` tasks by a hash of ``file_id``
    (default: the shuffle partition count), because decoding is the costly
    Python step and the stored uploads may sit in a few large row groups.
    """
    n = partitions or int(uploads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (uploads.select("file_id", "file_name", "uploaded_at", "content")
            .repartition(n, "file_id")
            .mapInPandas(_decode_partition, RAW_SCHEMA))


CSV_NAMES = "*.[cC][sS][vV]"
#: Every name that doesn't end in ".csv": it is shorter, or differs in one of the last four characters.
OTHER_NAMES = "{?,??,???,*[^vV],*[^sS]?,*[^cC]??,*[^.]???}"


def _csv_lines(spark: SparkSession, paths: str | list[str], columns: list[str]) -> DataFrame:
    """All lines of CSV files as text cells, with their file and their order in it; ``_record`` is the text of a line of another width."""
    reader = (spark.read.schema(", ".join(f"{c} string" for c in [*columns, "_record"]))
              .option("columnNameOfCorruptRecord", "_record").option("columnPruning", False)
              .option("pathGlobFilter", CSV_NAMES).option("multiLine", True).option("lineSep", "\n").option("escape", '"'))
    return reader.csv(paths).select("*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_line"))


def read_csv_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw cells of the CSV files among ``paths``, in any mix of layouts, by Spark's own reader.

    Gives what :func:`decode_uploads` gives for the same files, with two differences: empty lines before the header are
    skipped, and a carriage return at the end of a cell is dropped.  A first pass finds the widest header.
    Quoted cells may hold line breaks, so one task reads a file from start to end; its rows stay together.
    """
    lines = _csv_lines(spark, paths, ["_first"])
    headers = lines.groupBy("_file").agg(F.min_by(F.concat_ws(",", "_first", "_record"), "_line").alias("text"))
    width = headers.agg(F.max(F.length(F.regexp_replace("text", "[^,]", "")))).first()[0] or 0

    names = [f"_c{i}" for i in range(width + 1)]
    cells = F.array(*(F.coalesce(F.regexp_replace(c, r"\r$", ""), F.lit("")) for c in names))
    in_file = Window.partitionBy("_file").orderBy("_line").rowsBetween(Window.unboundedPreceding, 0)
    filled = F.exists("cells", lambda cell: cell != "")
    rows = (_csv_lines(spark, paths, names).select("_file", "_line", cells.alias("cells"))
            .select("*", F.first("cells").over(in_file).alias("header"), F.count(F.lit(1)).over(in_file).alias("_place"),
                    F.count_if(filled).over(in_file).alias("_filled"))
            .where((F.col("_place") == 1) | filled))

    files = (spark.read.format("binaryFile").option("pathGlobFilter", CSV_NAMES).load(paths)
             .select(F.xxhash64("path").alias("file_id"), F.col("path").alias("file_name"),
                     F.col("modificationTime").alias("uploaded_at"), F.col("_metadata.file_path").alias("_file")))
    marker = F.coalesce(F.col("_place"), F.lit(1)) == 1  # the header's line, or a file without lines

    def has(name: str) -> Column:
        return F.coalesce(F.array_contains("header", name), F.lit(False))

    accepted = functools.reduce(operator.and_, map(has, REQUIRED))
    given = {name: F.when(~marker & has(name), F.get("cells", F.array_position("header", name).cast("int") - 1)) for name in FIELDS}
    return files.join(rows, "_file", "left").where(marker | accepted).select(
        "file_id", "file_name", "uploaded_at", F.when(accepted, LOADED).otherwise(REJECTED).alias("status"),
        F.when(~accepted, MISSING).alias("reason"), *((accepted & has(name)).alias(flag) for name, flag in
                                                     zip(OPTIONAL, ("has_vendor", "has_start", "has_end"))),
        F.when(~marker, F.col("_filled") - 1).cast("int").alias("row_num"),
        *(given[name].alias(field) for name, field in FIELDS.items()))


def read_ledger_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw cells of ledger files (CSV or workbooks) read from storage paths or folders.

    CSV files go through :func:`read_csv_files`, all others are decoded exactly like
    uploads; ``file_name`` is the file's path, ``uploaded_at`` its modification
    time and ``file_id`` a stable hash of the path.  Pass the result to
    :func:`typed_rows` and :func:`load_diagnostics`.
    """
    others = spark.read.format("binaryFile").option("pathGlobFilter", OTHER_NAMES).load(paths)
    return read_csv_files(spark, paths).unionByName(decode_uploads(others.select(
        F.xxhash64("path").alias("file_id"), F.col("path").alias("file_name"),
        F.col("modificationTime").alias("uploaded_at"), "content")))


def _blank_to_null(c: str) -> Column:
    return F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c))


AMOUNT_PATTERN = r"^-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{0,2})?$"


def parse_amount(c: str) -> Column:
    """Trimmed text that is a number, plain or grouped in thousands, with at most two decimals, else null."""
    t = strip_edges(F.col(c))
    return F.when(t.rlike(AMOUNT_PATTERN), F.replace(t, F.lit(","), F.lit("")).try_cast("decimal(18,2)"))


def parse_date(c: str) -> Column:
    """Trimmed ``yyyy-MM-dd``, ``MM/dd/yyyy`` or ``yyyy-MM-dd HH:mm:ss``; anything else is null."""
    t = strip_edges(F.col(c))
    return (F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
            .when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(t, "MM/dd/yyyy"))
            .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
                  F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")))))


def typed_rows(raw: DataFrame) -> DataFrame:
    """Typed ledger rows of accepted files (marker rows dropped)."""
    return raw.where(F.col("row_num").isNotNull()).select(
        "file_id", "file_name", "uploaded_at", "row_num",
        _blank_to_null("project").alias("project"),
        _blank_to_null("expense").alias("expense"),
        _blank_to_null("budget_line").alias("budget_line"),
        parse_amount("amount_text").alias("amount"),
        parse_date("date_text").alias("txn_date"),
        F.coalesce(strip_edges(F.col("vendor_text")), F.lit("")).alias("vendor"),
        parse_date("start_text").alias("start_date"),
        parse_date("end_text").alias("end_date"),
        "start_text", "end_text", "date_text", "amount_text",
    )


def conform_ledger(raw: DataFrame) -> DataFrame:
    """Type a DataFrame whose columns carry the ledger headers (for example ``spark.read.csv``
    with ``header=True`` on files of one layout).

    Raises ``ValueError`` when a required header is missing (names are
    case-sensitive).  Absent optional columns become an empty vendor and null
    service dates; other columns are dropped.  Values follow the same rules as
    uploads: blank text is null, vendors are trimmed, amounts and dates must
    parse or become null.
    """
    missing = [name for name in REQUIRED if name not in raw.columns]
    if missing:
        raise ValueError(f"ledger lacks required columns: {missing}")
    cols = []
    for name, field in FIELDS.items():
        c = F.col(f"`{name}`").cast("string") if name in raw.columns else F.lit(None).cast("string")
        cols.append(c.alias(field))
    flat = raw.select(*cols)
    return flat.select(
        _blank_to_null("project").alias("project"),
        _blank_to_null("expense").alias("expense"),
        _blank_to_null("budget_line").alias("budget_line"),
        parse_amount("amount_text").alias("amount"),
        parse_date("date_text").alias("txn_date"),
        F.coalesce(strip_edges(F.col("vendor_text")), F.lit("")).alias("vendor"),
        parse_date("start_text").alias("start_date"),
        parse_date("end_text").alias("end_date"),
    )


INGEST_COLUMNS = ["file_id", "file_name", "row_num", "project", "expense", "budget_line", "amount", "txn_date",
                  "vendor", "start_date", "end_date"]


def load_diagnostics(raw: DataFrame) -> DataFrame:
    """One row per upload: status, reason, rows produced and counts of missing or bad values."""
    typed = typed_rows(raw)
    counts = typed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count_if(F.col("txn_date").isNull()).alias("null_txn_dates"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
        F.count_if(F.coalesce(strip_edges(F.col("start_text")), F.lit("")) != "").alias("_start_given"),
        F.count_if(F.col("start_date").isNotNull()).alias("_start_ok"),
        F.count_if(F.coalesce(strip_edges(F.col("end_text")), F.lit("")) != "").alias("_end_given"),
        F.count_if(F.col("end_date").isNotNull()).alias("_end_ok"),
    )
    files = raw.where(F.col("row_num").isNull()).select(
        "file_id", "file_name", "status", "reason", "has_vendor", "has_start", "has_end")
    j = files.join(counts, "file_id", "left")
    loaded = F.col("status") == LOADED

    def n(c: str) -> Column:
        return F.when(loaded, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("long")

    return j.select(
        "file_id", "file_name", "status", "reason", n("data_rows").alias("data_rows"),
        (loaded & ~F.col("has_vendor")).alias("vendor_column_missing"),
        n("null_txn_dates").alias("null_txn_dates"), n("null_amounts").alias("null_amounts"),
        (loaded & F.col("has_start") & (n("_start_given") > 0) & (n("_start_ok") == 0)).alias("start_dates_unparsed"),
        (loaded & F.col("has_end") & (n("_end_given") > 0) & (n("_end_ok") == 0)).alias("end_dates_unparsed"),
    )


def latest_accepted(raw: DataFrame) -> DataFrame:
    """Per file name, the accepted upload that counts: greatest ``uploaded_at``, then ``file_id``."""
    files = raw.where(F.col("row_num").isNull() & (F.col("status") == LOADED))
    return files.groupBy("file_name").agg(
        F.max_by("file_id", F.struct("uploaded_at", "file_id")).alias("file_id"))
