"""Spending totals and headline figures.

Every operator counts all ledger rows, repeated copies included; sums skip null
amounts and are 0 when every amount is null.  Group keys compare exactly: no
trimming, case folding or Unicode normalisation, and a null key forms no group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgrid.functions import money, periods
from spendgrid.operators.ranking import rank_rows


def count_entries(ledger: DataFrame) -> Column:
    """The number of expenses: rows of a ledger, or what a summary of it counts in ``entries``."""
    return F.sum("entries") if "entries" in ledger.columns else F.count(F.lit(1))


def totals_by(ledger: DataFrame, *keys: str, entries: bool = False) -> DataFrame:
    """Sum of amounts per non-null key combination (map-side partial sums, one shuffle)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    aggs = [money.total("amount").alias("amount")]
    if entries:
        aggs.append(count_entries(ledger).alias("entries"))
    return ledger.where(cond).groupBy(*keys).agg(*aggs)


def project_totals(ledger: DataFrame) -> DataFrame:
    """Per project: amount, rank (largest first, smaller name on ties), all_projects."""
    totals = totals_by(ledger, "project")
    ranked = rank_rows(totals, [("amount", True), ("project", False)], rank_col="rank")
    all_projects = ranked.agg(money.total("amount")).scalar()
    return ranked.select("project", "amount", F.col("rank").cast("int").alias("rank"),
                         all_projects.cast(money.TOTAL_TYPE).alias("all_projects"))


def project_line_totals(ledger: DataFrame) -> DataFrame:
    """Per (project, budget_line): amount and number of rows."""
    return totals_by(ledger, "project", "budget_line", entries=True)


def dated(ledger: DataFrame) -> DataFrame:
    """Rows with a transaction date, with their calendar month (first day) attached."""
    return ledger.where(F.col("txn_date").isNotNull()).withColumn(
        "month_start", periods.month_start("txn_date"))


def monthly_totals(ledger: DataFrame, by: tuple[str, ...] = (), entries: bool = False) -> DataFrame:
    """Sum per observed calendar month (and series keys); ``month_start`` is a date."""
    return totals_by(dated(ledger), *by, "month_start", entries=entries)


def monthly_totals_report(ledger: DataFrame) -> DataFrame:
    """Whole-ledger monthly totals with ``yyyy-MM`` labels and row counts."""
    return monthly_totals(ledger, entries=True).select(
        periods.month_label("month_start").alias("month"), "amount", "entries")


def spend_cube(ledger: DataFrame, groupings: dict[str, list[str]], entries: bool = False) -> DataFrame:
    """Totals for several groupings from a single scan of the ledger.

    The ledger is first summed by every key used in any grouping (map-side
    partial sums, one shuffle), and the grouping sets are then taken over that
    small table.  The ``grouping`` column names the grouping of each row; keys
    outside a row's grouping are null, and null key values form their own row.
    """
    keys: list[str] = []
    for cols in groupings.values():
        for c in cols:
            if c not in keys:
                keys.append(c)
    aggs = [money.total("amount").alias("amount")]
    if entries:
        aggs.append(count_entries(ledger).alias("entries"))
    base = ledger.groupBy(*keys).agg(*aggs)
    sums = ([F.sum("amount").cast(money.TOTAL_TYPE).alias("amount")]
            + ([F.sum("entries").alias("entries")] if entries else []))
    cube = base.groupingSets([list(cols) for cols in groupings.values()], *keys).agg(
        *sums, F.grouping_id().alias("_gid"))
    label = None
    for name, cols in groupings.items():
        gid = sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in cols)
        label = (F.when(F.col("_gid") == gid, F.lit(name)) if label is None
                 else label.when(F.col("_gid") == gid, F.lit(name)))
    return cube.withColumn("grouping", label).drop("_gid")


def month_figures(months: Column) -> dict[str, Column]:
    """Latest change, mean and peak from a sorted array of ``struct(month_start, amount)``."""
    n = F.size(months)
    last = F.element_at(months, -1)["amount"]
    prev = F.element_at(months, -2)["amount"]
    peak = F.element_at(F.array_sort(F.transform(months, lambda m: F.struct(
        (-m["amount"]).alias("k"), m["month_start"].alias("month_start"), m["amount"].alias("amount")))), 1)
    mean = F.aggregate(months, F.lit(0.0), lambda acc, m: acc + m["amount"].cast("double")) / n
    return {
        "months": n,
        "mom_change_pct": F.when(n < 2, F.lit(0.0)).otherwise(money.change_pct(last, prev)),
        "avg_monthly": F.when(n > 0, mean),
        "peak_month": F.when(n > 0, periods.month_label(peak["month_start"])),
        "peak_amount": F.when(n > 0, peak["amount"]).cast(money.TOTAL_TYPE),
    }


def sorted_months() -> Column:
    """Monthly totals of a cube as a sorted array; bounded by the calendar span, not the ledger."""
    is_month = (F.col("grouping") == "month") & F.col("month_start").isNotNull()
    return F.array_sort(F.collect_list(F.when(is_month, F.struct("month_start", "amount"))))


def kpi_summary(ledger: DataFrame) -> DataFrame:
    """One row of headline figures for the dashboard, from one scan of the ledger."""
    cube = spend_cube(ledger.withColumn("month_start", periods.month_start("txn_date")),
                      {"month": ["month_start"], "project": ["project"], "all": []})
    one = cube.agg(
        F.sum(F.when(F.col("grouping") == "all", F.col("amount"))).alias("total_amount"),
        F.count_if(F.col("grouping") == "project").alias("project_count"),
        sorted_months().alias("months"),
    )
    fig = month_figures(F.col("months"))
    total = F.coalesce(F.col("total_amount"), F.lit(0)).cast(money.TOTAL_TYPE)
    return one.select(
        total.alias("total_amount"), fig["mom_change_pct"].alias("mom_change_pct"),
        fig["avg_monthly"].alias("avg_monthly"), fig["peak_month"].alias("peak_month"),
        fig["peak_amount"].alias("peak_amount"), F.col("project_count").cast("long").alias("project_count"),
        money.ratio(total, F.col("project_count")).alias("per_project"),
    )


def project_stats(ledger: DataFrame) -> DataFrame:
    """One row: the top project, mean project total, and extremes (ties to smaller name)."""
    totals = totals_by(ledger, "project")
    return totals.agg(
        F.min_by(F.struct("project", "amount"), F.struct(-F.col("amount"), F.col("project"))).alias("top"),
        F.min_by(F.struct("project", "amount"), F.struct(F.col("amount"), F.col("project"))).alias("low"),
        money.mean("amount").alias("mean_amount"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("n") > 0)


def top_project_vs_average(ledger: DataFrame) -> DataFrame:
    s = project_stats(ledger)
    excess = F.col("top.amount").cast("double") - F.col("mean_amount")
    return s.select(
        F.col("top.project").alias("top_project"), F.col("top.amount").alias("top_amount"),
        "mean_amount", excess.alias("excess_amount"),
        money.pct(excess, "mean_amount").alias("excess_pct"))


def project_spend_stats(ledger: DataFrame) -> DataFrame:
    s = project_stats(ledger)
    return s.select("mean_amount",
                    F.col("low.project").alias("min_project"), F.col("low.amount").alias("min_amount"),
                    F.col("top.project").alias("max_project"), F.col("top.amount").alias("max_amount"))


def monthly_spend_stats(ledger: DataFrame, by: tuple[str, ...] = ("project",)) -> DataFrame:
    """Per series: months observed, mean monthly total, lowest and highest month (earlier on ties)."""
    m = monthly_totals(ledger, by)
    st = F.struct("month_start", "amount")
    return m.groupBy(*by).agg(
        F.count(F.lit(1)).alias("months"),
        money.mean("amount").alias("mean_amount"),
        F.min_by(st, F.struct(F.col("amount"), F.col("month_start"))).alias("low"),
        F.min_by(st, F.struct(-F.col("amount"), F.col("month_start"))).alias("high"),
    ).select(*by, "months", "mean_amount",
             periods.month_label("low.month_start").alias("min_month"), F.col("low.amount").alias("min_amount"),
             periods.month_label("high.month_start").alias("max_month"), F.col("high.amount").alias("max_amount"))


def months_above(ledger: DataFrame, threshold=10000) -> DataFrame:
    """Calendar months whose total is strictly above ``threshold``."""
    m = monthly_totals(ledger)
    return m.where(F.col("amount") > F.lit(threshold)).select(
        periods.month_label("month_start").alias("month"), "amount")


def _both_dimensions(ledger: DataFrame, kind_col: str, name_col: str) -> DataFrame:
    """Distinct non-null projects and budget lines, from a single scan of the ledger."""
    pair = F.array(
        F.struct(F.lit("project").alias(kind_col), F.col("project").alias(name_col)),
        F.struct(F.lit("budget_line").alias(kind_col), F.col("budget_line").alias(name_col)),
    )
    return (ledger.select(F.inline(pair)).where(F.col(name_col).isNotNull())
            .distinct())


def dimension_values(ledger: DataFrame) -> DataFrame:
    """Distinct non-null projects and budget lines with their code-point order."""
    values = _both_dimensions(ledger, "dimension", "value")
    ranked = rank_rows(values, [("value", False)], group=["dimension"], rank_col="position")
    return ranked.select("dimension", "value", F.col("position").cast("int").alias("position"))


def drilldown_items(ledger: DataFrame) -> DataFrame:
    """Projects, then budget lines, each in code-point order, numbered across the list."""
    items = _both_dimensions(ledger, "kind", "name").withColumn(
        "_lines_last", (F.col("kind") == "budget_line").cast("int"))
    ranked = rank_rows(items, [("_lines_last", False), ("name", False)], rank_col="position")
    return ranked.select("kind", "name", F.col("position").cast("int").alias("position"))


def filter_bounds(ledger: DataFrame) -> DataFrame:
    return ledger.agg(F.min("txn_date").alias("min_date"), F.max("txn_date").alias("max_date"),
                      F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"))


def budget_line_shares(ledger: DataFrame) -> DataFrame:
    """Per budget line: amount, percent of all line spend, rank (largest first)."""
    lines = totals_by(ledger, "budget_line")
    ranked = rank_rows(lines, [("amount", True), ("budget_line", False)], rank_col="rank")
    all_lines = ranked.agg(money.total("amount")).scalar()
    return ranked.select("budget_line", "amount", money.pct(F.col("amount"), all_lines).alias("share_pct"),
                         F.col("rank").cast("int").alias("rank"))


def calendar_periods(ledger: DataFrame) -> DataFrame:
    return ledger.select("entry_id", "txn_date", periods.month_label("txn_date").alias("month"),
                         F.quarter("txn_date").alias("quarter"), F.year("txn_date").alias("year"))


def fiscal_periods(ledger: DataFrame, start_month: int = periods.DEFAULT_FISCAL_START) -> DataFrame:
    fy = periods.fiscal_year("txn_date", start_month)
    fq = periods.fiscal_quarter("txn_date", start_month)
    return ledger.select("entry_id", "txn_date", fy.alias("fiscal_year"), fq.alias("fiscal_quarter"),
                         periods.quarter_label(fy, fq).alias("quarter_label"),
                         periods.year_label(fy).alias("year_label"))


def top_projects(ledger: DataFrame, k: int = 7) -> DataFrame:
    """The ``k`` largest projects by total (smaller name on ties), as a distributed top-k."""
    return totals_by(ledger, "project").orderBy(F.col("amount").desc(), F.col("project").asc()).limit(k)


def top_budget_lines(ledger: DataFrame, k: int = 7) -> DataFrame:
    """The ``k`` largest budget lines by total."""
    return totals_by(ledger, "budget_line").orderBy(F.col("amount").desc(), F.col("budget_line").asc()).limit(k)


def top_connections(ledger: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` largest (project, budget line) pairs by total."""
    return (totals_by(ledger, "project", "budget_line")
            .orderBy(F.col("amount").desc(), F.col("project").asc(), F.col("budget_line").asc()).limit(k))


def last_months(ledger: DataFrame, n: int = 6) -> DataFrame:
    """The latest ``n`` monthly totals, labelled ``yyyy-MM``."""
    return (monthly_totals(ledger).orderBy(F.col("month_start").desc()).limit(n)
            .select(periods.month_label("month_start").alias("month"), "amount", "month_start"))
