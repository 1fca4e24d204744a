"""Row filters over the ledger.

Filters keep repeated rows as often as they occur and leave values unchanged.
Each is a single predicate, so Spark pushes date and amount bounds and
membership lists into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgrid.functions.text import matches


def _date(v) -> Column:
    if isinstance(v, (dt.date, dt.datetime)):
        v = v.isoformat()[:10]
    return F.lit(v).cast("date")


def date_range(start=None, end=None, column: str = "txn_date") -> Column:
    """Inclusive date range; a null date never passes a given bound."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= _date(start))
    if end is not None:
        cond = cond & (F.col(column) <= _date(end))
    return cond


def amount_range(lo=None, hi=None, column: str = "amount") -> Column:
    """Inclusive amount range; a null amount never passes a given bound."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(column) >= F.lit(lo).cast("decimal(20,2)"))
    if hi is not None:
        cond = cond & (F.col(column) <= F.lit(hi).cast("decimal(20,2)"))
    return cond


def members(projects: Sequence[str] | None = None, lines: Sequence[str] | None = None) -> Column:
    """Exact membership; an empty or absent list imposes no condition, null never matches a list."""
    cond = F.lit(True)
    if projects:
        cond = cond & F.col("project").isin(list(projects))
    if lines:
        cond = cond & F.col("budget_line").isin(list(lines))
    return cond


def ledger_predicate(start=None, end=None, lo=None, hi=None, projects=None, lines=None,
                     pattern: str | None = None) -> Column:
    """AND of every filter given; filters not given impose nothing."""
    cond = date_range(start, end) & amount_range(lo, hi) & members(projects, lines)
    if pattern is not None:
        cond = cond & matches("expense", pattern)
    return cond


def _years(ledger: DataFrame, start, end) -> Column:
    """The condition that dates put on the year column of a ledger stored by year, so that other years aren't read."""
    cond = F.lit(True)
    if "txn_year" in ledger.columns:
        if start is not None:
            cond = cond & (F.col("txn_year") >= F.year(_date(start)))
        if end is not None:
            cond = cond & (F.col("txn_year") <= F.year(_date(end)))
    return cond


def filter_date_range(ledger: DataFrame, start, end) -> DataFrame:
    return ledger.where(_years(ledger, start, end) & date_range(start, end))


def filter_amount_range(ledger: DataFrame, lo, hi) -> DataFrame:
    return ledger.where(amount_range(lo, hi))


def filter_members(ledger: DataFrame, projects=(), lines=()) -> DataFrame:
    return ledger.where(members(projects, lines))


def search_expense(ledger: DataFrame, pattern: str) -> DataFrame:
    """Rows whose description matches ``pattern`` anywhere, ignoring case."""
    return ledger.where(matches("expense", pattern))


def filter_ledger(ledger: DataFrame, **filters) -> DataFrame:
    return ledger.where(_years(ledger, filters.get("start"), filters.get("end")) & ledger_predicate(**filters))


def filter_counts(ledger: DataFrame, **filters) -> DataFrame:
    """One row: rows passing the filters, and all rows, in a single scan."""
    return ledger.agg(F.count_if(ledger_predicate(**filters)).alias("matching"),
                      F.count(F.lit(1)).alias("total"))


def non_positive_entries(ledger: DataFrame) -> DataFrame:
    """Zero and negative amounts, with the number of such rows of the same project on each row.

    The per-project count is an aggregate joined back on the project (null
    projects form one group), so a project holding most refunds is not funnelled
    through one window task.
    """
    rows = ledger.where(F.col("amount") <= 0).select(
        "project", "entry_id", "expense", "budget_line", "amount", "txn_date")
    counts = rows.groupBy("project").agg(F.count(F.lit(1)).alias("project_count"))
    joined = rows.join(counts, rows["project"].eqNullSafe(counts["project"]), "inner").drop(counts["project"])
    return joined.select("project", "entry_id", "expense", "budget_line", "amount", "txn_date", "project_count")
