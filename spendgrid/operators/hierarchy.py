"""The project to budget-line spending hierarchy, flat and as JSON documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgrid.functions import money

ROOT_NAME = "Budget Overview"


def node_id(*parts: Column) -> Column:
    """``project`` or ``project_line`` with every space and ``/`` turned into ``_`` (ids may collide)."""
    return F.translate(F.concat_ws("_", *parts), " /", "__")


def budget_tree(ledger: DataFrame) -> DataFrame:
    """Totals at three levels in one rollup: root, project and (project, budget line).

    ``level`` is ``root``, ``project`` or ``expense`` (a budget line).  Rows with a
    null project count only towards the root; rows with a null line count
    towards their project but form no line node.
    """
    rolled = ledger.rollup("project", "budget_line").agg(
        money.total("amount").alias("value"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 3, "root").when(F.col("_g") == 1, "project").otherwise("expense")
    keep = ((F.col("_g") == 3)
            | ((F.col("_g") == 1) & F.col("project").isNotNull())
            | ((F.col("_g") == 0) & F.col("project").isNotNull() & F.col("budget_line").isNotNull()))
    return rolled.where(keep).select(level.alias("level"), "project", "budget_line", "value")


def tree_documents(ledger: DataFrame) -> DataFrame:
    """One JSON document per project, plus a root document with a null project.

    Children are the project's budget lines sorted by lower-cased name, then name.
    A project's children come from its line totals, so each document holds at most
    one entry per distinct budget line.
    """
    tree = budget_tree(ledger)
    lines = tree.where(F.col("level") == "expense").groupBy("project").agg(
        F.sort_array(F.collect_list(F.struct(
            F.lower("budget_line").alias("_k1"), F.col("budget_line").alias("_k2"),
            F.col("budget_line").alias("name"), F.lit("expense").alias("type"),
            node_id(F.col("project"), F.col("budget_line")).alias("id"), F.col("value")))).alias("_children"))
    projects = tree.where(F.col("level") == "project").join(lines, "project", "left")
    children = F.transform(F.coalesce(F.col("_children"), F.array()),
                           lambda c: F.struct(c["name"].alias("name"), c["type"].alias("type"),
                                              c["id"].alias("id"), c["value"].alias("value")))
    project_docs = projects.select("project", F.to_json(F.struct(
        F.col("project").alias("name"), F.lit("project").alias("type"), node_id(F.col("project")).alias("id"),
        F.col("value"), children.alias("children"))).alias("doc"))
    root_doc = tree.where(F.col("level") == "root").select(
        F.lit(None).cast("string").alias("project"),
        F.to_json(F.struct(F.lit(ROOT_NAME).alias("name"), F.lit("root").alias("type"),
                           F.lit("root").alias("id"), F.col("value"))).alias("doc"))
    return project_docs.unionByName(root_doc)
