"""Small ledgers built inside tests."""

import datetime as dt
from decimal import Decimal

from spendgrid.sources.tables import LEDGER_SCHEMA

LOADED = dt.datetime(2024, 1, 1, 12, 0, 0)


def ledger(spark, rows):
    """Rows are dicts with any of the ledger columns; the rest get plain values."""
    out = []
    for i, r in enumerate(rows, 1):
        amount = r.get("amount")
        out.append((
            r.get("entry_id", i), r.get("source_file", "made_up.csv"), r.get("row_num", i),
            r.get("project", "P"), r.get("expense", "item"), r.get("budget_line", "Software"),
            None if amount is None else Decimal(str(amount)),
            r.get("txn_date"), r.get("vendor", "Vendor"), r.get("start_date"), r.get("end_date"),
            r.get("loaded_at", LOADED),
        ))
    return spark.createDataFrame(out, LEDGER_SCHEMA)


def quarter_rows(totals, project="P", budget_line="Software", start=(2023, 7)):
    """One row per consecutive fiscal quarter (July start) carrying the given totals."""
    y, m = start
    rows = []
    for t in totals:
        rows.append({"project": project, "budget_line": budget_line, "amount": t, "txn_date": dt.date(y, m, 15)})
        m += 3
        if m > 12:
            y, m = y + 1, m - 12
    return rows


def month_rows(pairs, project="P"):
    """Rows ``((year, month), amount)`` dated on the 10th."""
    return [{"project": project, "amount": a, "txn_date": dt.date(y, m, 10)} for (y, m), a in pairs]
