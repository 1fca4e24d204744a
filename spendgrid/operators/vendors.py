"""Vendor analysis.

Vendors are keyed by the name with surrounding white space removed (null is
``''``); case variants stay separate.  The empty key is never reported as a
vendor.  The dominant vendor can hold a large share of all rows, so per-vendor
sums use map-side partial aggregation and per-vendor running totals use the
range-partitioned ranking of :mod:`spendgrid.operators.ranking`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgrid.functions import money
from spendgrid.functions.text import matches, vendor_key
from spendgrid.operators.filters import members
from spendgrid.operators.lookups import newest_first
from spendgrid.operators.ranking import rank_rows

METRIC_COLUMNS = ["vendor", "total_amount", "avg_amount", "transactions", "projects", "budget_lines",
                  "first_date", "last_date"]


def keyed(ledger: DataFrame) -> DataFrame:
    """Ledger rows with the vendor key in place of the raw vendor text."""
    return ledger.withColumn("vendor", vendor_key("vendor"))


def vendor_metrics(ledger: DataFrame) -> DataFrame:
    """Per non-empty vendor: total, mean and count of amounts, distinct projects and lines, dates."""
    return _metrics(keyed(ledger).where(F.col("vendor") != ""), F.lit(True)).select(*METRIC_COLUMNS)


def _metrics(rows: DataFrame, selected: Column) -> DataFrame:
    """Vendor metrics over all ``rows``, and whether ``selected`` holds for any (project, line) of the vendor.

    Rows are first summed per (vendor, project, budget line), so the distinct
    counts run over that small table instead of expanding every ledger row.
    """
    base = rows.groupBy("vendor", "project", "budget_line").agg(
        money.total("amount").alias("total_amount"),
        F.sum(F.col("amount").cast("double")).alias("_dsum"),
        F.count("amount").alias("transactions"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
    )
    return base.groupBy("vendor").agg(
        money.total("total_amount").cast(money.TOTAL_TYPE).alias("total_amount"),
        F.try_divide(F.sum("_dsum"), F.sum("transactions").cast("double")).alias("avg_amount"),
        F.sum("transactions").cast("long").alias("transactions"),
        F.countDistinct("project").alias("projects"),
        F.countDistinct("budget_line").alias("budget_lines"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.bool_or(selected).alias("selected"),
    )


def vendor_search(ledger: DataFrame, pattern: str | None = None, projects: Sequence[str] = (),
                  lines: Sequence[str] = (), lo=None, hi=None) -> DataFrame:
    """Vendors with a row passing name pattern, project and line together, and a total in range.

    Metrics cover all of the vendor's rows, not only the matching ones.  The name is tested before
    anything is summed; project and line are tested on the sums, in the same pass over the ledger.
    """
    rows = keyed(ledger).where(F.col("vendor") != "")
    if pattern is not None:
        rows = rows.where(matches("vendor", pattern))
    found = _metrics(rows, members(projects, lines)).where("selected")
    if lo is not None:
        found = found.where(F.col("total_amount") >= F.lit(lo).cast("decimal(28,2)"))
    if hi is not None:
        found = found.where(F.col("total_amount") <= F.lit(hi).cast("decimal(28,2)"))
    ranked = rank_rows(found, [("total_amount", True), ("vendor", False)], rank_col="rank")
    return ranked.select(*METRIC_COLUMNS, F.col("rank").cast("int").alias("rank"))


def vendor_transactions(ledger: DataFrame, vendor: str) -> DataFrame:
    """All rows of one vendor (exact trimmed key), newest first, numbered.

    The raw text must contain the name, which the Parquet reader can test, so
    the scan skips data before the exact key is compared.
    """
    rows = ledger.where(F.col("vendor").contains(vendor)) if vendor else ledger
    rows = keyed(rows).where(F.col("vendor") == F.lit(vendor)).select(
        "vendor", "entry_id", "project", "budget_line", "amount", "txn_date")
    return rank_rows(rows, newest_first(), rank_col="position")


def vendor_cumulative(ledger: DataFrame) -> DataFrame:
    """Per vendor, dated rows in date order with a running total."""
    rows = keyed(ledger).where((F.col("vendor") != "") & F.col("txn_date").isNotNull()).select(
        "vendor", "entry_id", "txn_date", "amount")
    ranked = rank_rows(rows, [("txn_date", False), ("entry_id", False)], group=["vendor"],
                       rank_col="seq", value="amount", running_col="running_amount")
    return ranked.select("vendor", "seq", "entry_id", "txn_date", "amount", "running_amount")
