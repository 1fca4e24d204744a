"""Budget-cut jobs: scenarios applied to each project's quarterly forecast, and cut rankings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgrid.operators import cuts
from spendgrid.operators import forecast as fc
from spendgrid.sources.tables import read_ledger, read_scenarios

START_MONTH = 7
QUARTERS_AHEAD = 4
AS_OF = dt.date(2025, 7, 1)
CANDIDATES = 5


def project_cuts(ledger: DataFrame, scenarios: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each project's history and four-quarter forecast, and every scenario applied to that forecast."""
    timeline, series = fc.forecast(ledger, fc.QUARTER, QUARTERS_AHEAD, START_MONTH)
    totals = fc.forecast_metrics(series, ("project",), QUARTERS_AHEAD)
    return timeline, cuts.apply_scenarios(totals, scenarios, ("project",), QUARTERS_AHEAD)


def budget_cut_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cut scenario applied to every project's four-quarter forecast."""
    return project_cuts(read_ledger(spark, tables_dir), read_scenarios(spark, tables_dir))[1]


def reduced_forecast_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each project's history and its forecast scaled down under every scenario."""
    timeline, applied = project_cuts(read_ledger(spark, tables_dir), read_scenarios(spark, tables_dir))
    return cuts.reduced_forecast(timeline, applied, ("project",))


def days_since_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cuts.days_since_activity(read_ledger(spark, tables_dir), AS_OF)


def cut_priority_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cuts.cut_priority(read_ledger(spark, tables_dir), AS_OF)


def _targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scenario's cut of the whole ledger's four-quarter forecast (one series, non-staff)."""
    _, series = fc.forecast(read_ledger(spark, tables_dir), fc.QUARTER, QUARTERS_AHEAD, START_MONTH, by=())
    whole = fc.forecast_metrics(series, (), QUARTERS_AHEAD).select(F.col("forecast_total")).scalar()
    return cuts.scenario_targets(whole, read_scenarios(spark, tables_dir))


def cut_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    priority = cuts.cut_priority(read_ledger(spark, tables_dir), AS_OF)
    return cuts.cut_candidates(priority, _targets(spark, tables_dir), CANDIDATES)


def cuts_needed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    priority = cuts.cut_priority(read_ledger(spark, tables_dir), AS_OF)
    return cuts.cuts_needed(priority, _targets(spark, tables_dir))
