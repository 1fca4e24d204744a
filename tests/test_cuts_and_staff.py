"""Budget cuts, cut rankings and staff rules on hand-worked inputs."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from ledgers import ledger
from pyspark.sql import functions as F

from spendgrid.functions.staff import is_staff_related, staff_category
from spendgrid.operators import cuts

SCENARIOS = "scenario_id int, cut_type string, cut_value decimal(18,2), threshold_pct decimal(5,2)"


def test_budget_cut_table(spark):
    series = spark.createDataFrame([("P", 10000.0)], "project string, forecast_total double")
    scen = spark.createDataFrame([(1, "percentage", Decimal("15"), Decimal("15")),
                                  (2, "percentage", Decimal("20"), Decimal("15")),
                                  (3, "fixed", Decimal("50000"), Decimal("15"))], SCENARIOS)
    got = {r.scenario_id: r for r in cuts.apply_scenarios(series, scen, ("project",), 4).collect()}
    assert (got[1].cut, got[1].remaining, got[1].per_period, got[1].risk) == (1500, 8500, 375, "LOW")
    assert (got[2].cut, got[2].remaining, got[2].per_period, got[2].risk) == (2000, 8000, 500, "HIGH")
    assert (got[3].cut, got[3].remaining, got[3].per_period, got[3].risk) == (9000, 1000, 2250, "HIGH")


def test_cut_ranking_and_cuts_needed(spark):
    as_of = dt.date(2025, 1, 1)
    rows = [{"project": "A", "amount": 1000, "txn_date": as_of - dt.timedelta(days=100)},
            {"project": "B", "amount": 4000, "txn_date": as_of - dt.timedelta(days=50)},
            {"project": "C", "amount": 5000, "txn_date": as_of}]
    priority = cuts.cut_priority(ledger(spark, rows), as_of).where(F.col("dimension") == "project")
    got = [(r.name, r.rank, float(r.running_amount), round(r.score, 2)) for r in priority.orderBy("rank").collect()]
    assert got == [("A", 1, 1000.0, 0.9), ("B", 2, 5000.0, 0.35), ("C", 3, 10000.0, 0.0)]
    targets = spark.createDataFrame([(1, 3000.0), (2, 20000.0)], "scenario_id int, target double")
    needed = {r.scenario_id: r for r in cuts.cuts_needed(priority, targets).collect()}
    assert (needed[1].needed, needed[1].target_met) == (2, True)
    assert (needed[2].needed, needed[2].target_met) == (3, False)
    cand = {(r.scenario_id, r.name): r.pct_of_target for r in cuts.cut_candidates(priority, targets).collect()}
    assert cand[(1, "A")] == 33.3 and cand[(1, "B")] == 133.3 and cand[(1, "C")] == 166.7


def test_pairing_gives_every_pair_once(spark):
    left = spark.range(7).withColumnRenamed("id", "x")
    scen = spark.range(5).withColumnRenamed("id", "scenario_id")
    paired = cuts.pair_with_scenarios(left, scen)
    assert sorted((r.x, r.scenario_id) for r in paired.collect()) == [(x, s) for x in range(7) for s in range(5)]


@pytest.mark.parametrize("line, category, staff", [
    ("External Consultants", "Professional Services", True), ("IT CONTRACTORS", "Contractors", True),
    ("Technical Consultants", "Consultants", True), ("Staff Wages", "Other", True),
    ("Professional Development", "Other", False), (None, "Other", False),
    ("Salaries & Benefits", "Other", False), ("  external consultants (EU)", "Professional Services", True),
])
def test_staff_rules(spark, line, category, staff):
    df = spark.createDataFrame([(line,)], "budget_line string")
    r = df.select(staff_category("budget_line").alias("c"), is_staff_related("budget_line").alias("s")).first()
    assert (r.c, r.s) == (category, staff)


def test_items_to_cut_are_counted_the_same_by_blocks_as_one_by_one(spark):
    rng = random.Random(3)
    rows, counts = [], {}
    for dimension in ("project", "budget_line"):
        run = 0
        for rank in range(1, 258):
            run += rng.randint(-60, 100)  # refunds can make the running amount fall
            rows.append((dimension, rank, Decimal(run)))
    wanted = [(i, float(t)) for i, t in enumerate([-500, 0, 1, 777, 2500, 4000, 10**9])] + [(99, None)]
    for dimension in ("project", "budget_line"):
        runs = [r for d, _, r in rows if d == dimension]
        for i, t in wanted:
            needed = min(1 + (0 if t is None else sum(r < t for r in runs)), len(runs))
            counts[i, dimension] = (t, len(runs), needed, None if t is None else runs[needed - 1] >= t)
    priority = spark.createDataFrame(rows, "dimension string, rank int, running_amount decimal(28,2)")
    targets = spark.createDataFrame(wanted, "scenario_id int, target double")
    for block in (10, 1000):
        got = cuts.cuts_needed(priority, targets, block).collect()
        assert {(r.scenario_id, r.dimension): tuple(r[2:]) for r in got} == counts
