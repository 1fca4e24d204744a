"""Filters, vendors, staff costs, trends, searches and the spending graph on one hand-worked ledger."""

import datetime as dt

import pytest
from ledgers import ledger

from spendgrid.operators import filters, lookups, staff, trends, vendors

# Made-up rows: id, project, budget line, vendor, amount, date, description.  "Shared" is a project and a
# budget line; the row with id 3 is stored twice.
ROWS = [
    (1, "Shared", "Travel", "Acme", 100, "2024-01-10", "flight"),
    (2, "Shared", "Contractors", " Acme\t", 50, "2024-02-10", "builder"),
    (3, "Beta", "Shared", "acme", 30, "2024-02-11", "desk (oak)"),
    (3, "Beta", "Shared", "acme", 30, "2024-02-11", "desk (oak)"),
    (4, "Beta", "IT Consultants", None, 100, "2024-03-01", None),
    (5, None, "Travel", "Zeta", 60, "2023-02-01", "train"),
    (6, "Beta", None, "Zeta", -10, None, "refund"),
    (7, "Shared", "Staff wages", "Acme", None, "2024-03-05", "June pay"),
]


@pytest.fixture(scope="module")
def rows(spark):
    names = ["entry_id", "project", "budget_line", "vendor", "amount", "txn_date", "expense"]
    parsed = [dict(zip(names, r)) for r in ROWS]
    return ledger(spark, [r | {"txn_date": r["txn_date"] and dt.date.fromisoformat(r["txn_date"])} for r in parsed]).cache()


def found(df, *columns):
    """Rows as sorted tuples, with amounts and shares as rounded numbers."""
    plain = lambda v: v if v is None or isinstance(v, (str, bool, dt.date)) else round(float(v), 4)
    return sorted((tuple(plain(r[c]) for c in columns) for r in df.collect()), key=repr)


def test_filters_keep_bounds_and_repeats_and_drop_nulls(rows):
    ids = lambda df: sorted(r.entry_id for r in df.collect())
    assert ids(filters.filter_date_range(rows, "2024-02-10", "2024-03-01")) == [2, 3, 3, 4]
    assert ids(filters.filter_amount_range(rows, 30, 60)) == [2, 3, 3, 5]
    assert ids(filters.filter_members(rows, ["Shared"], ["Travel"])) == [1]
    assert ids(filters.filter_members(rows, [], ["Travel"])) == [1, 5]
    assert ids(filters.search_expense(rows, r"\(OAK|^tr")) == [3, 3, 5]
    assert ids(filters.filter_ledger(rows, start="2024-01-01", lo=40, projects=["Shared"], pattern="l")) == [1, 2]
    assert found(filters.filter_counts(rows, hi=0), "matching", "total") == [(1, 8)]
    assert found(filters.non_positive_entries(rows), "entry_id", "project_count") == [(6, 1)]


def test_vendors_compare_without_edges_but_with_case(rows):
    d = dt.date
    assert found(vendors.vendor_metrics(rows), "vendor", "total_amount", "avg_amount", "transactions", "projects", "budget_lines", "first_date", "last_date") == [
        ("Acme", 150, 75, 2, 1, 3, d(2024, 1, 10), d(2024, 3, 5)), ("Zeta", 50, 25, 2, 1, 1, d(2023, 2, 1), d(2023, 2, 1)),
        ("acme", 60, 30, 2, 1, 1, d(2024, 2, 11), d(2024, 2, 11))]
    assert found(vendors.vendor_search(rows, "ACME"), "rank", "vendor", "total_amount") == [(1, "Acme", 150), (2, "acme", 60)]
    assert found(vendors.vendor_search(rows, projects=["Shared"], lines=["Travel"]), "vendor", "total_amount") == [("Acme", 150)]
    assert found(vendors.vendor_search(rows, lo=50, hi=60), "rank", "vendor") == [(1, "acme"), (2, "Zeta")]


def test_staff_costs(rows):
    assert found(staff.staff_by_category(rows), "staff_category", "amount", "share_pct") == [
        ("Consultants", 100, 66.6667), ("Contractors", 50, 33.3333)]
    assert found(staff.staff_by_project(rows), "project", "amount", "transactions") == [("Beta", 100, 1), ("Shared", 50, 1)]
    assert found(staff.staff_by_vendor(rows), "vendor", "amount", "transactions") == [("", 100, 1), ("Acme", 50, 1)]
    assert found(staff.staff_monthly_trend(rows), "month", "staff_category", "amount") == [
        ("2024-02", "All", 50), ("2024-02", "Contractors", 50), ("2024-03", "All", 100), ("2024-03", "Consultants", 100)]


def test_months_and_trends(rows):
    # February last occurs in 2024: Shared 50, Beta twice 30.
    assert found(trends.month_spend(rows, 2), "year", "project", "amount", "month_total", "share_pct") == [
        (2024, "Beta", 60, 110, 54.5455), (2024, "Shared", 50, 110, 45.4545)]
    assert found(trends.month_spend(rows, 2, 2023), "project") == []
    # Beta: 60 in February, 100 in March. Shared: 100 in January, 0 in March.
    assert found(trends.recent_trend(rows), "project", "change_pct") == [("Beta", 66.6667), ("Shared", -100)]


def test_a_search_takes_projects_before_lines_before_descriptions(rows):
    columns = ["tier", "matched", "project", "budget_line", "amount", "total", "share_pct"]
    assert found(lookups.term_lookup(rows, "SHAR"), *columns) == [
        (1, "Shared", "Shared", "Contractors", 50, 150, 33.3333), (1, "Shared", "Shared", "Staff wages", 0, 150, 0),
        (1, "Shared", "Shared", "Travel", 100, 150, 66.6667)]
    # The row without a project counts in the total only.
    assert found(lookups.term_lookup(rows, "trav"), *columns) == [(2, "Travel", "Shared", "Travel", 100, 160, 62.5)]
    assert found(lookups.term_lookup(rows, r"desk|refund"), *columns) == [(3, "desk|refund", "Beta", "Shared", 60, 50, None)]
    assert found(lookups.term_lookup(rows, "nowhere"), *columns) == []


def test_graph_sizes_are_relative_to_their_kind(rows):
    # Projects: Beta 150, Shared 150. Lines: Travel 160, IT Consultants 100, Shared 60, Contractors 50.
    assert found(lookups.network_nodes(rows, ["Beta"]), "kind", "name", "amount", "weight") == [
        ("budget_line", "IT Consultants", 100, 0.625), ("budget_line", "Shared", 60, 0.375),
        ("project", "Beta", 150, 1), ("project", "Shared", 150, 1)]
    assert found(lookups.network_edges(rows, ["Beta"]), "project", "budget_line", "amount", "strength") == [
        ("Beta", "IT Consultants", 100, 1), ("Beta", "Shared", 60, 0.6)]
