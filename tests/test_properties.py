"""Properties that must hold for any ledger, on small generated ones (nulls, repeats, refunds)."""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from ledgers import ledger
from pyspark.sql import functions as F

from spendgrid.operators import forecast as fc
from spendgrid.operators import hierarchy, staff, summaries, trends, vendors

PROJECTS = ["Core", "core", "R&D A/B", "R&D A B", "Marketing", None]
LINES = ["Marketing", "Staff Wages", "External Consultants", "IT CONTRACTORS", " Cloud Hosting\t", None]

row = st.fixed_dictionaries({
    "project": st.sampled_from(PROJECTS),
    "budget_line": st.sampled_from(LINES),
    "amount": st.one_of(st.none(), st.integers(-50_000, 500_000).map(lambda c: Decimal(c) / 100)),
    "txn_date": st.one_of(st.none(), st.dates(dt.date(2021, 1, 1), dt.date(2024, 12, 31))),
    "vendor": st.sampled_from(["Acme", " Acme ", "acme", "", None, "Zeta\t"]),
})
ledgers = st.lists(row, min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _sum(rows, pred=lambda r: True):
    return sum((r["amount"] or 0) for r in rows if pred(r))


@SETTINGS
@given(rows=ledgers)
def test_children_add_up_to_parents(spark, rows):
    tree = hierarchy.budget_tree(ledger(spark, rows)).collect()
    root = [r.value for r in tree if r.level == "root"]
    assert root == [_sum(rows)]
    for p in {r.project for r in tree if r.level == "project"}:
        parent = next(r.value for r in tree if r.level == "project" and r.project == p)
        kids = sum(r.value for r in tree if r.level == "expense" and r.project == p)
        assert parent == kids + _sum(rows, lambda r: r["project"] == p and r["budget_line"] is None)


@SETTINGS
@given(rows=ledgers)
def test_shares_add_up_to_100(spark, rows):
    shares = summaries.budget_line_shares(ledger(spark, rows)).collect()
    total = sum(r.amount for r in shares)
    if shares and total != 0:
        assert sum(r.share_pct for r in shares) == pytest.approx(100.0, abs=1e-6)
    assert sorted(r.rank for r in shares) == list(range(1, len(shares) + 1))


@SETTINGS
@given(rows=ledgers)
def test_running_totals_end_at_the_total(spark, rows):
    df = ledger(spark, rows)
    got = vendors.vendor_cumulative(df).collect()
    for v in {r.vendor for r in got}:
        mine = sorted((r for r in got if r.vendor == v), key=lambda r: r.seq)
        assert [r.seq for r in mine] == list(range(1, len(mine) + 1))
        assert mine[-1].running_amount == sum((r.amount or 0) for r in mine)


@SETTINGS
@given(rows=ledgers)
def test_forecasts_respect_the_floor(spark, rows):
    timeline, series = fc.forecast(ledger(spark, rows), fc.QUARTER, 4, 7)
    floors = {r.project: r.floor for r in series.collect()}
    for r in timeline.where(F.col("kind") == "forecast").collect():
        assert r.amount >= floors[r.project] - 1e-9 and r.amount >= 100


@SETTINGS
@given(rows=ledgers)
def test_repartitioning_changes_nothing(spark, rows):
    df = ledger(spark, rows)
    a = sorted(map(tuple, summaries.kpi_summary(df).collect()))
    b = sorted(map(tuple, summaries.kpi_summary(df.repartition(7)).collect()))
    assert a == b
    c = sorted(map(tuple, staff.staff_monthly_trend(df).collect()))
    d = sorted(map(tuple, staff.staff_monthly_trend(df.repartition(3, "vendor")).collect()))
    assert c == d


@SETTINGS
@given(rows=ledgers)
def test_a_keyed_run_equals_filtering_to_each_key(spark, rows):
    df = ledger(spark, rows)
    keyed = {r.project: r for r in trends.latest_month_change(df).collect()}
    for p in keyed:
        alone = trends.latest_month_change(df.where(F.col("project") == p)).collect()
        assert [tuple(x) for x in alone] == [tuple(keyed[p])]
