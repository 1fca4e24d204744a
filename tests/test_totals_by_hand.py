"""Totals, selectors, drill-downs and orders worked out by hand, on rows with nulls, repeats and ties."""

import datetime as dt

import pytest
from ledgers import ledger
from pyspark.sql import functions as F

from spendgrid.operators import lookups, summaries, trends, vendors

D = dt.date


@pytest.fixture(scope="module")
def rows(spark):
    """Projects A and B have 250 each; A is also a budget line; one expense is repeated."""
    return ledger(spark, [
        {"project": "A", "budget_line": "X", "amount": 100, "txn_date": D(2024, 1, 5)}, {"project": "A", "budget_line": "X", "amount": 100, "txn_date": D(2024, 1, 5)},
        {"project": "A", "budget_line": None, "amount": 50, "txn_date": D(2024, 2, 1)}, {"project": "B", "budget_line": "X", "amount": 250, "txn_date": D(2024, 2, 1)},
        {"project": "C", "budget_line": "A", "amount": None, "txn_date": D(2024, 3, 1)}, {"project": None, "budget_line": "Y", "amount": 30, "txn_date": D(2024, 1, 9)},
        {"project": "B", "budget_line": "Y", "amount": 0, "txn_date": None}]).cache()


CASES = {
    "monthly_spend_stats": (summaries.monthly_spend_stats, [("A", 2, 125, "2024-02", 50, "2024-01", 200), ("B", 1, 250, "2024-02", 250, "2024-02", 250),
                                                            ("C", 1, 0, "2024-03", 0, "2024-03", 0)]),
    "months_above": (lambda df: summaries.months_above(df, 230), [("2024-02", 300)]),  # January has exactly 230
    "top_project_vs_average": (summaries.top_project_vs_average, [("A", 250, pytest.approx(500 / 3), pytest.approx(250 / 3), pytest.approx(50))]),
    "project_spend_stats": (summaries.project_spend_stats, [(pytest.approx(500 / 3), "C", 0, "A", 250)]),
    "dimension_values": (summaries.dimension_values, [("budget_line", "A", 1), ("budget_line", "X", 2), ("budget_line", "Y", 3),
                                                      ("project", "A", 1), ("project", "B", 2), ("project", "C", 3)]),
    "drilldown_items": (summaries.drilldown_items, [("budget_line", "A", 4), ("budget_line", "X", 5), ("budget_line", "Y", 6),
                                                    ("project", "A", 1), ("project", "B", 2), ("project", "C", 3)]),
    "drilldown of a project": (lambda df: lookups.drilldown(df, "A"), [("project", "X", 200, 250, 80)]),
    "drilldown of a line": (lambda df: lookups.drilldown(df, "Y"), [("budget_line", "B", 0, 30, 0)]),
    "drilldown of nothing": (lambda df: lookups.drilldown(df, "a"), []),
    "item_transactions": (lambda df: lookups.item_transactions(df, "A").select("position", "entry_id"), [(1, 3), (2, 1), (3, 2)]),
    "cumulative_spend": (lambda df: trends.cumulative_spend(df, ["A", "B"]), [(D(2024, 1, 5), 200, 200), (D(2024, 2, 1), 300, 500)]),
    "project_line_totals": (summaries.project_line_totals, [("A", "X", 200, 2), ("B", "X", 250, 1), ("B", "Y", 0, 1), ("C", "A", 0, 1)]),
    "vendor_transactions": (lambda df: vendors.vendor_transactions(df, "Vendor").select("position", "entry_id"),
                            [(1, 5), (2, 3), (3, 4), (4, 6), (5, 1), (6, 2), (7, 7)]),
}


@pytest.mark.parametrize("name", CASES)
def test_by_hand(rows, name):
    operator, want = CASES[name]
    assert sorted(map(tuple, operator(rows).collect())) == want
    assert operator(rows.where(F.lit(False))).count() == 0
