"""Repeated payments, service costs, vendor selection and the forecast test year, on hand-worked rows."""

import datetime as dt
from decimal import Decimal

import pytest
from ledgers import ledger, month_rows

from spendgrid.operators import payments, service_costs, trends, vendors


def test_payments_chain_by_vendor_amount_and_gap(spark):
    def pay(entry_id, day, vendor="Acme", amount=100, **more):
        return {"entry_id": entry_id, "txn_date": day and dt.date(2024, 1, day), "vendor": vendor, "amount": amount,
                "row_num": 1, **more}

    rows = [pay(1, 1, expense="rent"), pay(2, 8, " ACME\t", expense="Rent"), pay(3, 15, project=None),
            pay(4, 23), pay(4, 23), pay(5, 1, amount=7), pay(6, None), pay(7, 1, vendor=" "), pay(8, 1, vendor=None),
            pay(9, 1, amount=-100), pay(10, 2, amount=-100), pay(11, 31, amount=5), pay(12, 31, amount=5)]
    got = sorted(tuple(r) for r in payments.duplicate_payments(ledger(spark, rows), 7).collect())
    assert got == [
        ("acme", Decimal("5.00"), dt.date(2024, 1, 31), dt.date(2024, 1, 31), 2, 1, 1, Decimal("5.00")),
        ("acme", Decimal("100.00"), dt.date(2024, 1, 1), dt.date(2024, 1, 15), 3, 1, 3, Decimal("200.00"))]


def test_costs_follow_the_service_period(spark):
    rows = [
        # 31 days of January and 29 of February.
        {"amount": 60, "txn_date": dt.date(2023, 12, 5), "start_date": dt.date(2024, 1, 1), "end_date": dt.date(2024, 2, 29)},
        {"amount": 10, "txn_date": dt.date(2024, 1, 9), "start_date": dt.date(2024, 2, 1), "end_date": dt.date(2024, 1, 1)},
        {"amount": 4, "txn_date": None, "start_date": dt.date(2024, 1, 31), "end_date": dt.date(2024, 1, 31)},
        {"amount": 3, "txn_date": None}, {"amount": None, "txn_date": dt.date(2020, 1, 1)},
        {"project": None, "amount": 1, "txn_date": dt.date(2020, 1, 1)},
    ]
    got = {r.month: (r.cost, r.booked) for r in service_costs.spread_service_costs(ledger(spark, rows)).collect()}
    assert got == {"2023-12": (0.0, Decimal(60)), "2024-01": (pytest.approx(45), Decimal(10)),
                   "2024-02": (pytest.approx(29), Decimal(0))}


def test_vendor_needs_project_and_line_in_one_row(spark):
    rows = [{"vendor": "both", "project": "A", "budget_line": "X", "amount": 1},
            {"vendor": "both", "project": "C", "budget_line": "Z", "amount": 9},
            {"vendor": "apart", "project": "A", "budget_line": "Z", "amount": 5},
            {"vendor": "apart", "project": "C", "budget_line": "X", "amount": 5},
            {"vendor": "tied", "project": "A", "budget_line": "X", "amount": 10},
            {"vendor": " ", "project": "A", "budget_line": "X", "amount": 5}]
    got = vendors.vendor_search(ledger(spark, rows), projects=["A"], lines=["X"]).collect()
    assert [(r.vendor, r.total_amount, r.projects, r["rank"]) for r in sorted(got, key=lambda r: r["rank"])] == [
        ("both", 10, 2, 1), ("tied", 10, 1, 2)]


def test_month_spend_takes_the_latest_year_and_counts_rows_without_project(spark):
    rows = month_rows([((2023, 3), 50), ((2024, 3), 30), ((2025, 4), 7)])
    rows.append({"project": None, "amount": 10, "txn_date": dt.date(2024, 3, 1)})
    df = ledger(spark, rows)
    assert [tuple(r) for r in trends.month_spend(df, 3).collect()] == [(2024, 3, 40, "P", 30, 75.0)]
    assert [tuple(r) for r in trends.month_spend(df, 3, 2023).collect()] == [(2023, 3, 50, "P", 50, 100.0)]
    assert trends.month_spend(df, 8).collect() == []


def test_spend_before_and_after_has_a_row_for_the_whole_ledger(spark):
    old = ledger(spark, month_rows([((2024, 1), 10)], "gone") + month_rows([((2024, 1), 1)], "kept"))
    new = ledger(spark, month_rows([((2024, 1), 1), ((2024, 2), 2)], "kept")
                 + [{"project": None, "amount": 5, "txn_date": dt.date(2024, 2, 1)}, {"project": "undated", "amount": None}])
    got = {r.project: tuple(r)[1:] for r in trends.spend_before_and_after(old, new).collect()}
    assert got == {"gone": (10, 0, -10, 1, 0, None, None), "kept": (1, 3, 2, 1, 2, "2024-02", 100.0),
                   "undated": (0, 0, 0, 0, 1, None, None), None: (11, 8, -3, 2, 4, "2024-02", 600.0)}
