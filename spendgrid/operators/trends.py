"""Month-over-month changes, trends, moving averages and running totals.

All windows here run over already aggregated period series (one row per series
and month or quarter), never over raw ledger rows, so their partitions are small
however large the ledger grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendgrid.functions import money, periods
from spendgrid.operators.summaries import monthly_totals, totals_by


def latest_month_change(ledger: DataFrame, by: tuple[str, ...] = ("project",)) -> DataFrame:
    """Per series: latest and previous observed month, and the percent change between them."""
    m = monthly_totals(ledger, by)
    w = Window.partitionBy(*by).orderBy(F.col("month_start").desc())
    top2 = m.withColumn("_d", F.row_number().over(w)).where(F.col("_d") <= 2)

    def pick(d, c):
        return F.max(F.when(F.col("_d") == d, F.col(c)))

    g = top2.groupBy(*by).agg(pick(1, "month_start").alias("lm"), pick(1, "amount").alias("last_amount"),
                              pick(2, "month_start").alias("pm"), pick(2, "amount").alias("previous_amount"))
    return g.select(*by, periods.month_label("lm").alias("last_month"), "last_amount",
                    periods.month_label("pm").alias("previous_month"), "previous_amount",
                    money.change_pct("last_amount", "previous_amount").alias("change_pct"))


def monthly_variance(ledger: DataFrame, by: tuple[str, ...] = ("project",)) -> DataFrame:
    """Per series and observed month after the first: change from the previous observed month."""
    m = monthly_totals(ledger, by)
    w = Window.partitionBy(*by).orderBy("month_start")
    v = (m.withColumn("prev_start", F.lag("month_start").over(w))
          .withColumn("previous_amount", F.lag("amount").over(w))
          .where(F.col("prev_start").isNotNull())
          .withColumn("change_pct", money.change_pct("amount", "previous_amount")))
    direction = (F.when(F.col("change_pct").isNull(), F.lit(None))
                 .when(F.col("change_pct") > 0, F.lit("increase")).otherwise(F.lit("decrease")))
    return v.select(*by, periods.month_label("month_start").alias("month"),
                    periods.month_label("prev_start").alias("previous_month"),
                    "amount", "previous_amount", "change_pct", direction.alias("direction"))


def largest_monthly_swing(ledger: DataFrame, by: tuple[str, ...] = ("project",)) -> DataFrame:
    """Per series: the month with the largest absolute change (earliest on ties)."""
    v = monthly_variance(ledger, by).where(F.col("change_pct").isNotNull())
    best = F.min_by(F.struct("month", "change_pct"), F.struct(-F.abs("change_pct"), F.col("month")))
    return v.groupBy(*by).agg(best.alias("b")).select(
        *by, F.col("b.month").alias("month"), F.col("b.change_pct").alias("change_pct"),
        F.when(F.col("b.change_pct") > 0, "increase").otherwise("decrease").alias("direction"))


def recent_trend(ledger: DataFrame, n: int = 6, by: tuple[str, ...] = ("project",)) -> DataFrame:
    """Per series: change from the first to the last of its latest ``n`` observed months."""
    m = monthly_totals(ledger, by)
    w = Window.partitionBy(*by).orderBy(F.col("month_start").desc())
    recent = m.withColumn("_d", F.row_number().over(w)).where(F.col("_d") <= n)
    st = F.struct("month_start", "amount")
    g = recent.groupBy(*by).agg(F.count(F.lit(1)).cast("int").alias("months"),
                                F.min_by(st, "month_start").alias("f"), F.max_by(st, "month_start").alias("l"))
    chg = money.change_pct("l.amount", "f.amount")
    return g.where(F.col("months") >= 2).select(
        *by, "months", periods.month_label("f.month_start").alias("first_month"),
        F.col("f.amount").alias("first_amount"), periods.month_label("l.month_start").alias("last_month"),
        F.col("l.amount").alias("last_amount"), chg.alias("change_pct"),
        F.when(chg.isNull(), F.lit(None)).when(chg > 0, "increased").otherwise("decreased").alias("direction"))


def cumulative_spend(ledger: DataFrame, projects: list[str]) -> DataFrame:
    """Running total of daily spend of the listed projects, pooled; no rows for an empty list.

    The window runs over one row per day, which the fixed date span bounds.
    """
    if not projects:
        return ledger.sparkSession.createDataFrame(
            [], "txn_date date, day_amount decimal(28,2), running_amount decimal(28,2)")
    days = totals_by(ledger.where(F.col("project").isin(list(projects))), "txn_date")
    w = Window.orderBy("txn_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("txn_date", F.col("amount").alias("day_amount"),
                       F.sum("amount").over(w).cast(money.TOTAL_TYPE).alias("running_amount"))


def month_spend(ledger: DataFrame, month: int, year: int | None = None) -> DataFrame:
    """One month's total and each project's share; without a year, the latest year having it.

    The month is first summed per year and project; the year and its total are picked from those sums.
    """
    rows = ledger.where(F.month("txn_date") == month)
    if year is not None:
        rows = rows.where(F.col("txn_date").between(F.make_date(F.lit(year), F.lit(1), F.lit(1)),
                                                    F.make_date(F.lit(year), F.lit(12), F.lit(31))))
    sums = rows.groupBy(F.year("txn_date").alias("year"), "project").agg(money.total("amount").alias("amount"))
    latest = sums.groupBy("year").agg(money.total("amount").cast(money.TOTAL_TYPE).alias("total")).agg(
        F.max(F.struct("year", "total"))).scalar()
    month_total = latest["total"]
    return sums.where((F.col("year") == latest["year"]) & F.col("project").isNotNull()).select(
        "year", F.lit(month).cast("int").alias("month"), month_total.alias("month_total"), "project", "amount",
        money.pct(F.col("amount"), month_total).alias("share_pct"))


def spend_before_and_after(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per project of either ledger: amounts and rows in both, and the latest month's change in the new one.

    The row without a project is the whole ledger, rows without a project included.
    """
    def sums(ledger: DataFrame, when: str) -> DataFrame:
        return ledger.groupBy("project").agg(money.total("amount").alias(f"amount_{when}"),
                                             F.count(F.lit(1)).alias(f"entries_{when}"))

    figures = ["amount_before", "amount_after", "entries_before", "entries_after"]
    both = sums(old, "before").unionByName(sums(new, "after"), allowMissingColumns=True)
    added = [F.coalesce(F.sum(c), F.lit(0)).cast("long" if c.startswith("entries") else money.TOTAL_TYPE).alias(c)
             for c in figures]
    projects = both.where(F.col("project").isNotNull()).groupBy("project").agg(*added)
    whole = both.agg(*added)
    latest = [F.col("last_month"), F.col("change_pct").alias("month_change_pct")]
    rows = projects.join(latest_month_change(new).select("project", *latest), "project", "left").unionByName(
        whole.join(latest_month_change(new, ()).select(*latest), how="left"), allowMissingColumns=True)
    change = (F.col("amount_after") - F.col("amount_before")).cast(money.TOTAL_TYPE)
    return rows.select("project", "amount_before", "amount_after", change.alias("change"),
                       "entries_before", "entries_after", "last_month", "month_change_pct")
