"""Drill-downs, term lookups and the project to budget-line graph.

Single values that steer a query (does the item name a project, which project
matches a term first, the largest node) are scalar subqueries: Spark computes
each once as a one-row aggregate and uses it as a constant, with no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgrid.functions import money
from spendgrid.functions.text import contains_ignore_case, matches
from spendgrid.operators.ranking import rank_rows
from spendgrid.operators.summaries import spend_cube, totals_by


def newest_first() -> list[tuple[str, bool]]:
    """Transaction date descending (undated rows last), then entry id."""
    return [("txn_date", True), ("entry_id", False)]


def _is_project(ledger: DataFrame, item: str) -> Column:
    """True when some project equals ``item`` exactly (the project wins a name clash).

    An ``EXISTS`` subquery: the scan stops at the first match and the equality
    is pushed into the Parquet reader.
    """
    return ledger.where(F.col("project") == F.lit(item)).exists()


def item_rows(ledger: DataFrame, item: str) -> tuple[DataFrame, Column]:
    """The rows of a drill-down item and the mode flag (true for a project).

    The first filter (project or line equals the item) is pushed into the scan;
    the second keeps the side the item names.
    """
    is_project = _is_project(ledger, item)
    either = (F.col("project") == F.lit(item)) | (F.col("budget_line") == F.lit(item))
    rows = ledger.where(either).where(F.when(is_project, F.col("project") == F.lit(item))
                                      .otherwise(F.col("budget_line") == F.lit(item)))
    return rows, is_project


def drilldown(ledger: DataFrame, item: str) -> DataFrame:
    """A project split by budget line, or else a budget line split by project, with shares."""
    rows, is_project = item_rows(ledger, item)
    part = F.when(is_project, F.col("budget_line")).otherwise(F.col("project"))
    parts = rows.groupBy(part.alias("part")).agg(money.total("amount").alias("amount"))
    item_total = parts.agg(money.total("amount")).scalar()
    return parts.where(F.col("part").isNotNull()).select(
        F.when(is_project, "project").otherwise("budget_line").alias("mode"), "part", "amount",
        item_total.cast(money.TOTAL_TYPE).alias("item_total"),
        money.pct(F.col("amount"), item_total).alias("share_pct"))


def item_transactions(ledger: DataFrame, item: str) -> DataFrame:
    """The rows behind a drill-down item, newest first, numbered."""
    rows, _ = item_rows(ledger, item)
    return rank_rows(rows, newest_first(), rank_col="position")


def _file_order() -> Column:
    return F.struct("loaded_at", "source_file", "row_num")


def term_lookup(ledger: DataFrame, term: str) -> DataFrame:
    """Answer a search term from the first tier that matches.

    1. the first project (in file order) containing the term, split by budget line;
    2. else the first budget line containing it, split by project;
    3. else rows whose description matches the term as a regex, split by both.
    """
    in_project, in_line = contains_ignore_case("project", term), contains_ignore_case("budget_line", term)
    cell = ["project", "budget_line"]
    # Every row of a name that contains the term passes this filter, so tiers 1 and 2 need no other scan.
    named = ledger.where(in_project | in_line).groupBy(*cell).agg(
        money.total("amount").alias("amount"), F.min(_file_order()).alias("seen"))
    first = lambda c, found: named.agg(F.min_by(F.when(found, F.col(c)), F.when(found, F.col("seen")))).scalar()
    p, line = first("project", in_project), first("budget_line", in_line)
    tier = F.when(p.isNotNull(), 1).when(line.isNotNull(), 2).otherwise(3)
    described = ledger.where((tier == 3) & matches("expense", term)).groupBy(*cell).agg(money.total("amount").alias("amount"))
    parts = named.where(F.when(tier == 1, F.col("project") == p).otherwise(F.col("budget_line") == line)).drop("seen").union(described)
    total = parts.agg(money.total("amount")).scalar()
    split = parts.where((F.col("project").isNotNull() | (tier == 1)) & (F.col("budget_line").isNotNull() | (tier == 2)))
    return split.select(
        tier.cast("int").alias("tier"),
        F.when(tier == 1, p).when(tier == 2, line).otherwise(F.lit(term)).alias("matched"),
        "project", "budget_line", F.col("amount").cast(money.TOTAL_TYPE).alias("amount"),
        total.cast(money.TOTAL_TYPE).alias("total"),
        F.when(tier == 3, F.lit(None).cast("double")).otherwise(money.pct(F.col("amount"), total)).alias("share_pct"))


def network_nodes(ledger: DataFrame, expanded: Sequence[str]) -> DataFrame:
    """Every project, plus the lines used by expanded projects, sized relative to their kind.

    Project, line and pair totals come from one :func:`spend_cube` (one scan);
    a line's amount covers all projects, not only the expanded ones.
    """
    cube = spend_cube(ledger, {"project": ["project"], "budget_line": ["budget_line"],
                               "pair": ["project", "budget_line"]})
    g = F.col("grouping")
    projects = cube.where((g == "project") & F.col("project").isNotNull())
    lines = cube.where((g == "budget_line") & F.col("budget_line").isNotNull())
    p_max = projects.agg(F.max("amount")).scalar()
    l_max = lines.agg(F.max("amount")).scalar()
    out = projects.select(F.lit("project").alias("kind"), F.col("project").alias("name"), "amount",
                          money.ratio(F.col("amount"), p_max).alias("weight"))
    if expanded:
        used = cube.where((g == "pair") & F.col("project").isin(list(expanded))
                          & F.col("budget_line").isNotNull()).select("budget_line")
        out = out.unionByName(lines.join(used, "budget_line", "left_semi").select(
            F.lit("budget_line").alias("kind"), F.col("budget_line").alias("name"), "amount",
            money.ratio(F.col("amount"), l_max).alias("weight")))
    return out.withColumn("size", F.lit(30.0) + F.lit(20.0) * F.col("weight"))


def network_edges(ledger: DataFrame, expanded: Sequence[str]) -> DataFrame:
    """Project-line sums of expanded projects; strength relative to the largest pair overall."""
    pairs = totals_by(ledger, "project", "budget_line")
    m = pairs.agg(F.max("amount")).scalar()
    return pairs.where(F.col("project").isin(list(expanded))).select(
        "project", "budget_line", "amount",
        F.least(F.lit(1.0), money.ratio(F.col("amount"), m)).alias("strength"))
