"""Ingested CSV uploads equal an independent reading with pandas and plain Python typing rules."""

import datetime as dt
import io
import os
import re
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq
import pytest

from spendgrid.plans import loading

REQUIRED = ["Project", "Expense", "Budget Line", "Amount", "Date"]
NUMBER = re.compile(r"-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{0,2})?")


def amount(text):
    t = text.strip()
    return Decimal(t.replace(",", "")).quantize(Decimal("0.01")) if NUMBER.fullmatch(t) else None


def date(text):
    t = text.strip()
    for fmt, pattern in (("%Y-%m-%d", r"\d{4}-\d{2}-\d{2}"), ("%m/%d/%Y", r"\d{2}/\d{2}/\d{4}"),
                         ("%Y-%m-%d %H:%M:%S", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")):
        if re.fullmatch(pattern, t):
            try:
                return dt.datetime.strptime(t, fmt).date()
            except ValueError:
                return None
    return None


def expected_rows(tables_dir):
    files = pq.read_table(os.path.join(tables_dir, "upload_files.parquet")).to_pandas()
    out = {}
    for f in files.itertuples():
        if not f.file_name.lower().endswith(".csv"):
            continue
        frame = pd.read_csv(io.BytesIO(bytes(f.content)), dtype=str, keep_default_na=False,
                            skip_blank_lines=True, encoding="utf-8")
        if not all(c in frame.columns for c in REQUIRED):
            continue
        n = 0
        for _, r in frame.iterrows():
            cells = [r[c] for c in frame.columns]
            if all(c == "" for c in cells):
                continue
            n += 1

            def text(col):
                return (r[col] or None) if col in frame.columns else None
            vendor = r["Vendor Name"].strip() if "Vendor Name" in frame.columns else ""
            out[(f.file_id, n)] = (text("Project"), text("Expense"), text("Budget Line"), amount(r["Amount"]),
                                   date(r["Date"]), vendor,
                                   date(r["Start Date"]) if "Start Date" in frame.columns else None,
                                   date(r["End Date"]) if "End Date" in frame.columns else None)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_csv_uploads_match_pandas(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    want = expected_rows(tables)
    got = {}
    for r in loading.ingest_ledger_uploads(spark, tables).collect():
        if r.file_name.lower().endswith(".csv"):
            got[(r.file_id, r.row_num)] = (r.project, r.expense, r.budget_line, r.amount, r.txn_date, r.vendor,
                                           r.start_date, r.end_date)
    assert len(want) > 0
    assert got.keys() == want.keys()
    diffs = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert diffs == []
