"""Staff-cost analysis: consultants, contractors and professional services.

Rows are classified by their budget line (:mod:`spendgrid.functions.staff`);
rows of no staff category are dropped.  All rows count, repeated ones too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendgrid.functions import money, periods
from spendgrid.functions.staff import OTHER, staff_category
from spendgrid.functions.text import vendor_key
from spendgrid.operators.filters import amount_range, date_range
from spendgrid.operators.lookups import newest_first
from spendgrid.operators.ranking import rank_rows
from spendgrid.operators.summaries import month_figures, totals_by


def classify_staff(ledger: DataFrame) -> DataFrame:
    """Staff rows with their ``staff_category``."""
    return ledger.withColumn("staff_category", staff_category("budget_line")).where(
        F.col("staff_category") != OTHER)


def staff_transactions(ledger: DataFrame, category: str | None = None, project: str | None = None,
                       start=None, end=None, lo=None, hi=None) -> DataFrame:
    """Staff rows under optional filters, newest first, numbered."""
    rows = classify_staff(ledger)
    cond = date_range(start, end) & amount_range(lo, hi)
    if category is not None:
        cond = cond & (F.col("staff_category") == F.lit(category))
    if project is not None:
        cond = cond & (F.col("project") == F.lit(project))
    rows = rows.where(cond).select("entry_id", "project", "budget_line", "staff_category",
                                   vendor_key("vendor").alias("vendor"), "amount", "txn_date")
    return rank_rows(rows, newest_first(), rank_col="position")


def staff_summary(ledger: DataFrame) -> DataFrame:
    """One row of headline staff figures; zero totals and null extremes without staff rows.

    Staff rows are summed per month first; the row's figures come from that
    small table (one row per month, bounded by the calendar).
    """
    rows = classify_staff(ledger).withColumn("month_start", periods.month_start("txn_date"))
    by_month = rows.groupBy("month_start").agg(
        money.total("amount").alias("amount"), F.count(F.lit(1)).alias("n"),
        F.sum(F.col("amount").cast("double")).alias("dsum"), F.count("amount").alias("namt"),
        F.max("amount").alias("mx"))
    dated = F.col("month_start").isNotNull()
    one = by_month.agg(
        money.total("amount").alias("total_amount"),
        F.try_divide(F.sum("dsum"), F.sum("namt").cast("double")).alias("avg_transaction"),
        F.max("mx").alias("max_transaction"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("transactions"),
        F.array_sort(F.collect_list(F.when(dated, F.struct("month_start", "amount")))).alias("months"),
    )
    fig = month_figures(F.col("months"))
    return one.select(
        F.col("total_amount").cast(money.TOTAL_TYPE).alias("total_amount"), "avg_transaction",
        "max_transaction", "transactions",
        F.when(F.col("transactions") == 0, F.lit(None).cast("double")).otherwise(fig["mom_change_pct"])
         .alias("mom_change_pct"),
        fig["avg_monthly"].alias("avg_monthly"), fig["peak_month"].alias("peak_month"),
        fig["peak_amount"].alias("peak_amount"))


def staff_by_category(ledger: DataFrame) -> DataFrame:
    cats = totals_by(classify_staff(ledger), "staff_category")
    total = cats.agg(money.total("amount")).scalar()
    return cats.select("staff_category", "amount", money.pct(F.col("amount"), total).alias("share_pct"))


def staff_by_project(ledger: DataFrame) -> DataFrame:
    return totals_by(classify_staff(ledger), "project", entries=True).withColumnRenamed("entries", "transactions")


def staff_by_vendor(ledger: DataFrame) -> DataFrame:
    """Staff spend per vendor key; the blank vendor ``''`` is its own group."""
    rows = classify_staff(ledger).withColumn("vendor", vendor_key("vendor"))
    return totals_by(rows, "vendor", entries=True).withColumnRenamed("entries", "transactions")


def staff_monthly_trend(ledger: DataFrame) -> DataFrame:
    """Staff spend per month and category, plus an ``All`` row per month (one rollup, one shuffle)."""
    rows = classify_staff(ledger).where(F.col("txn_date").isNotNull()).withColumn(
        "month", periods.month_label("txn_date"))
    rolled = rows.rollup("month", "staff_category").agg(
        money.total("amount").alias("amount"), F.grouping_id().alias("_g"))
    return rolled.where(F.col("_g") < 3).select(
        "month", F.when(F.col("_g") == 1, F.lit("All")).otherwise(F.col("staff_category")).alias("staff_category"),
        "amount")


def staff_top(ledger: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest projects and vendors by staff spend (smaller name on ties)."""
    proj = staff_by_project(ledger).select(F.lit("project").alias("dimension"),
                                           F.col("project").alias("name"), "amount")
    vend = staff_by_vendor(ledger).select(F.lit("vendor").alias("dimension"),
                                          F.col("vendor").alias("name"), "amount")
    w = Window.partitionBy("dimension").orderBy(F.col("amount").desc(), F.col("name").asc())
    return (proj.unionByName(vend).withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("dimension", "rank", "name", "amount"))
