"""Content of the printable spending report, as formatted text rows.

Each section is a small top-k or summary: ``orderBy(...).limit(k)`` becomes a
distributed top-k (each task keeps its own k best), and numbering happens on
the k rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendgrid.functions import money, periods
from spendgrid.operators.summaries import month_figures, sorted_months, spend_cube

TOP_PROJECTS = 7
LAST_MONTHS = 6
TOP_LINES = 7
TOP_CONNECTIONS = 12
LABEL_WIDTH = 15

COLUMNS = ["section", "position", "label", "detail", "value"]


def _numbered(top: DataFrame, order: list[Column], section: str, label: Column, value: Column,
              detail: Column | None = None) -> DataFrame:
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(F.lit(section).alias("section"), pos.alias("position"), label.alias("label"),
                      (detail if detail is not None else F.lit(None).cast("string")).alias("detail"),
                      value.alias("value"))


def report_tables(ledger: DataFrame) -> DataFrame:
    """Rows ``(section, position, label, detail, value)`` for all report sections.

    All sections come from one :func:`spend_cube` of the ledger (one scan): per
    project, per budget line, per pair, per month and overall.
    """
    cube = spend_cube(ledger.withColumn("month_start", periods.month_start("txn_date")), {
        "project": ["project"], "budget_line": ["budget_line"], "pair": ["project", "budget_line"],
        "month": ["month_start"], "all": [],
    })
    g = F.col("grouping")
    head = cube.agg(
        F.sum(F.when(g == "all", F.col("amount"))).alias("total_amount"),
        F.count_if(g == "project").alias("project_count"),
        sorted_months().alias("months"),
    )
    fig = month_figures(F.col("months"))
    total = F.coalesce(F.col("total_amount"), F.lit(0)).cast(money.TOTAL_TYPE)
    n = F.size("months")
    prev = F.element_at("months", -2)["amount"]
    mom_text = F.when((n < 2) | (prev == 0), F.lit("N/A")).otherwise(money.signed_pct_text(fig["mom_change_pct"]))

    def line(position: int, label: str, value: Column) -> Column:
        return F.struct(F.lit(position).alias("position"), F.lit(label).alias("label"), value.alias("value"))

    summary = head.select(F.inline(F.array(
        line(1, "Total Expenses", money.money_text(total)),
        line(2, "Projects", F.col("project_count").cast("string")),
        line(3, "Avg/Project", money.money_text(money.ratio(total, F.col("project_count")))),
        line(4, "Month-over-Month", mom_text),
    ))).select(F.lit("summary").alias("section"), F.col("position").cast("int"), "label",
               F.lit(None).cast("string").alias("detail"), "value")

    proj_order = [F.col("amount").desc(), F.col("project").asc()]
    projects = cube.where((g == "project") & F.col("project").isNotNull()).orderBy(*proj_order).limit(TOP_PROJECTS)
    line_order = [F.col("amount").desc(), F.col("budget_line").asc()]
    lines = (cube.where((g == "budget_line") & F.col("budget_line").isNotNull())
             .orderBy(*line_order).limit(TOP_LINES))
    pair_order = [F.col("amount").desc(), F.col("project").asc(), F.col("budget_line").asc()]
    pairs = (cube.where((g == "pair") & F.col("project").isNotNull() & F.col("budget_line").isNotNull())
             .orderBy(*pair_order).limit(TOP_CONNECTIONS))
    recent = (cube.where((g == "month") & F.col("month_start").isNotNull())
              .orderBy(F.col("month_start").desc()).limit(LAST_MONTHS))

    return (summary
            .unionByName(_numbered(projects, proj_order, "projects", F.col("project"),
                                   money.money_text("amount")))
            .unionByName(_numbered(recent, [F.col("month_start").asc()], "months",
                                   periods.month_label("month_start"), money.money_text("amount")))
            .unionByName(_numbered(lines, line_order, "budget_lines", F.col("budget_line"),
                                   money.money_text("amount")))
            .unionByName(_numbered(pairs, pair_order, "connections",
                                   money.cut_label(F.col("project"), LABEL_WIDTH), money.money_text("amount"),
                                   money.cut_label(F.col("budget_line"), LABEL_WIDTH))))
