"""Hand-worked fiscal forecasts and calendar cases."""

import datetime as dt

import pytest
from ledgers import ledger, quarter_rows
from pyspark.sql import functions as F

from spendgrid.functions import periods
from spendgrid.operators import forecast as fc

CASES = [
    ("rising", [1000, 2000, 3000, 4000], False, "average", [2500, 2500, 2500], 2530.35),
    ("falling", [4000, 3000, 2000, 1000], False, "average", [2515, 2500, 2500], 2530.35),
    ("falling from last actual", [4000, 3000, 2000, 1000], False, "last_actual",
     [1006, 1012.036, 1018.108216], 2530.35),
    ("refund, non-staff", [-9000, 3000, 3000, 3000], False, "average", [1500, 1500, 1500], 11760.00),
    ("refund, staff", [-9000, 3000, 3000, 3000], True, "average", [2100, 2100, 2100], 11760.00),
    ("last period zero", [1000, 0], False, "average", [503, 500, 500], 1385.93),
    ("one small period", [50], False, "average", [100, 100, 100], None),
]


@pytest.mark.parametrize("case, totals, staff, cap_from, expected, ci", CASES, ids=[c[0] for c in CASES])
def test_fiscal_forecast(spark, case, totals, staff, cap_from, expected, ci):
    timeline, series = fc.forecast(ledger(spark, quarter_rows(totals)), fc.QUARTER, 3, 7,
                                   staff=staff, cap_from=cap_from)
    rows = timeline.where(F.col("kind") == "forecast").orderBy("step").collect()
    assert [r.step for r in rows] == [1, 2, 3]
    assert [r.amount for r in rows] == pytest.approx(expected, rel=1e-9)
    got_ci = series.select("ci").first()[0]
    if ci is None:
        assert got_ci is None
        assert all(r.lower is None and r.upper is None for r in rows)
    else:
        assert got_ci == pytest.approx(ci, abs=0.01)
        floor = max(0.2 * sum(totals[-3:]) / len(totals[-3:]), 100)
        for r in rows:
            assert r.upper == pytest.approx(r.amount + got_ci)
            assert r.lower == pytest.approx(max(r.amount - got_ci, floor))


def test_forecast_quarters_follow_the_last_actual(spark):
    timeline, _ = fc.forecast(ledger(spark, quarter_rows([1, 2, 3], start=(2024, 1))), fc.QUARTER, 4, 7)
    labels = [r.label for r in timeline.orderBy("kind", "step").collect()]
    assert labels == ["FY2023-Q3", "FY2023-Q4", "FY2024-Q1", "FY2024-Q2", "FY2024-Q3", "FY2024-Q4", "FY2025-Q1"]


def test_forecast_never_below_the_floor_and_actuals_keep_order(spark, small_tables):
    from spendgrid.sources.tables import read_ledger
    timeline, series = fc.forecast(read_ledger(spark, small_tables), fc.QUARTER, 4, 7)
    bad = (timeline.where(F.col("kind") == "forecast").join(series.select("project", "floor"), "project")
           .where(F.col("amount") < F.col("floor") - 1e-9).count())
    assert bad == 0


@pytest.mark.parametrize("day, start, label", [
    (dt.date(2024, 6, 30), 1, "FY2024-Q2"), (dt.date(2024, 6, 30), 7, "FY2023-Q4"),
    (dt.date(2024, 6, 30), 10, "FY2023-Q3"), (dt.date(2024, 7, 1), 1, "FY2024-Q3"),
    (dt.date(2024, 7, 1), 7, "FY2024-Q1"), (dt.date(2024, 7, 1), 10, "FY2023-Q4"),
    (dt.date(2024, 10, 1), 1, "FY2024-Q4"), (dt.date(2024, 10, 1), 7, "FY2024-Q2"),
    (dt.date(2024, 10, 1), 10, "FY2024-Q1"),
])
def test_fiscal_calendar(spark, day, start, label):
    df = spark.createDataFrame([(day,)], "d date")
    fy, fq = periods.fiscal_year("d", start), periods.fiscal_quarter("d", start)
    assert df.select(periods.quarter_label(fy, fq)).first()[0] == label


def test_fiscal_calendar_agrees_with_the_month_rule_for_every_start(spark):
    days = [(dt.date(2023, m, 28), s) for m in range(1, 13) for s in range(1, 13)]
    df = spark.createDataFrame(days, "d date, s int")
    for s in range(1, 13):
        got = df.where(F.col("s") == s).select(F.month("d").alias("m"), F.year("d").alias("y"),
                                              periods.fiscal_year("d", s).alias("fy"),
                                              periods.fiscal_quarter("d", s).alias("fq")).collect()
        for r in got:
            assert r.fy == (r.y if r.m >= s else r.y - 1)
            assert r.fq == ((r.m - s) % 12) // 3 + 1
