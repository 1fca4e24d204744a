"""Empty ledgers and single odd rows: zero totals, null extremes, no rows where nothing is grouped."""

import datetime as dt
from decimal import Decimal

from ledgers import ledger
from pyspark.sql import functions as F

from spendgrid.operators import forecast, staff, summaries
from spendgrid.sources.tables import LEDGER_SCHEMA


def empty(spark):
    return spark.createDataFrame([], LEDGER_SCHEMA)


def test_global_summaries_of_an_empty_ledger(spark):
    k = summaries.kpi_summary(empty(spark)).collect()
    assert len(k) == 1
    assert (k[0].total_amount, k[0].mom_change_pct, k[0].avg_monthly, k[0].peak_month, k[0].project_count) == (
        Decimal("0.00"), 0.0, None, None, 0)
    s = staff.staff_summary(empty(spark)).collect()
    assert len(s) == 1 and s[0].total_amount == 0 and s[0].transactions == 0 and s[0].mom_change_pct is None
    b = summaries.filter_bounds(empty(spark)).first()
    assert (b.min_date, b.max_date, b.min_amount, b.max_amount) == (None, None, None, None)


def test_rows_without_keys_count_only_in_totals(spark):
    rows = [{"project": None, "budget_line": None, "amount": 5, "txn_date": dt.date(2024, 1, 1)},
            {"project": "A", "budget_line": "X", "amount": None, "txn_date": None}]
    df = ledger(spark, rows)
    k = summaries.kpi_summary(df).first()
    assert (k.total_amount, k.project_count, k.peak_month) == (Decimal("5.00"), 2, "2024-01")
    assert [tuple(r) for r in summaries.project_totals(df).collect()] == [("A", Decimal("0.00"), 1, Decimal("0.00"))]
    assert summaries.monthly_totals_report(df).collect()[0].amount == Decimal("5.00")
    assert forecast.forecast(df, forecast.QUARTER, 4, 7)[0].count() == 0


def test_a_single_refund_month(spark):
    df = ledger(spark, [{"project": "A", "amount": -40, "txn_date": dt.date(2024, 3, 3)}])
    timeline, series = forecast.forecast(df, forecast.QUARTER, 2, 7)
    s = series.first()
    assert (s.n, s.S, s.R, s.floor, s.ci) == (1, -40.0, -40.0, 100.0, None)
    assert [r.amount for r in timeline.where(F.col("kind") == "forecast").orderBy("step").collect()] == [100.0, 100.0]
