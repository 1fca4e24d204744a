"""Reviews of a ledger before it is relied on: corrected files, late expenses, odd sizes and names."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendgrid import session
from spendgrid.functions import money, periods
from spendgrid.functions.text import vendor_key
from spendgrid.operators.ranking import rank_rows

#: What makes two ledger rows the same expense.
EXPENSE = ["project", "expense", "budget_line", "amount", "txn_date", "vendor", "start_date", "end_date"]
#: Columns whose names are unified.
NAMED = ["project", "budget_line", "vendor"]
#: White space of any kind in Unicode.
BLANKS = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"


def reupload_changes(stored: DataFrame, uploaded: DataFrame, accepted: DataFrame) -> DataFrame:
    """What each corrected file adds to and removes from the version that it replaces.

    ``stored`` is the ledger, once per entry; ``uploaded`` holds the rows of the ``accepted`` uploads (``file_id``,
    ``file_name``, ``uploaded_at``).  A file's first version is its stored rows, if it has any.  Every row counts
    for the version it is in and against the next one, so versions of any size are compared in one aggregate.
    """
    in_ledger = stored.select(F.col("source_file").alias("file_name")).distinct().withColumn("in_ledger", F.lit(True))
    order = Window.partitionBy("file_name").orderBy("uploaded_at", "file_id")
    versions = accepted.withColumns({"before": F.lag("file_id").over(order), "next": F.lead("file_id").over(order)}).join(in_ledger, "file_name", "left")
    replaces = F.col("before").isNotNull() | F.col("in_ledger").isNotNull()
    turn = lambda file_id, before, after: F.struct(file_id.alias("compared"), F.lit(before).alias("was"), F.lit(after).alias("is"))
    own = uploaded.select("file_id", *EXPENSE).join(versions, "file_id").select(
        "file_name", *EXPENSE, F.inline(F.array(turn(F.when(replaces, F.col("file_id")), 0, 1), turn(F.col("next"), 1, 0))))
    # Once written, the table's size is known, so the ledger isn't shuffled to meet the few files that were corrected.
    first = session.stored(versions.where("before is null and in_ledger").select("file_name", F.col("file_id").alias("compared")), "corrected-files")
    old = stored.withColumnRenamed("source_file", "file_name").join(first, "file_name").select(
        "file_name", *EXPENSE, "compared", F.lit(1).alias("was"), F.lit(0).alias("is"))
    rows = own.union(old).where("compared is not null").withColumn("vendor", vendor_key("vendor"))
    counted = rows.groupBy(F.col("compared").alias("file_id"), "file_name", *EXPENSE).agg(F.sum("was").alias("copies_before"), F.sum("is").alias("copies_after"))
    return counted.where("copies_before != copies_after")


def _months_between(later: Column, earlier: Column) -> Column:
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def late_spend_estimate(ledger: DataFrame, as_of: dt.date, limit: int = 24) -> DataFrame:
    """What each project's months will finally cost, if expenses keep coming in as late as they did so far.

    ``as_of`` is the first day of a month; only rows loaded and dated before it count.  For each delay, the
    months old enough tell by what factor spend still grows in the month after.  A month's factor is the
    product of those that it has ahead, up to ``limit`` months.
    """
    day = F.lit(as_of.isoformat()).cast("date")
    loaded = F.to_utc_timestamp("loaded_at", F.current_timezone())
    known = ledger.where((F.to_date(loaded) < day) & (F.col("txn_date") < day) & F.col("amount").isNotNull() & F.col("project").isNotNull())
    cells = known.groupBy("project", periods.month_start("txn_date").alias("month_start"), F.greatest(
        _months_between(loaded, F.col("txn_date")), F.lit(0)).alias("delay")).agg(money.total("amount").alias("amount"))
    cells = cells.withColumn("age", _months_between(day, F.col("month_start")) - 1)
    # One row for each pair of age and delay, whatever the size of the ledger.
    spread = cells.groupBy("age", "delay").agg(F.sum("amount").alias("amount")).withColumn("d", F.explode(F.sequence(F.lit(0), F.lit(limit - 1))))
    upto = lambda delay: F.sum(F.when((F.col("age") > F.col("d")) & (F.col("delay") <= delay), F.col("amount")))
    growth = spread.groupBy("d").agg(upto(F.col("d") + 1).alias("after"), upto(F.col("d")).alias("before"))
    factor = F.when(F.col("before") > 0, F.col("after").cast("double") / F.col("before").cast("double")).otherwise(1.0)
    factors = growth.agg(F.array_sort(F.collect_list(F.struct("d", factor.alias("factor"))))).scalar()
    months = cells.groupBy("project", "month_start", "age").agg(F.sum("amount").cast(money.TOTAL_TYPE).alias("loaded"))
    ahead = F.aggregate(F.filter(F.col("factors"), lambda f: f["d"] >= F.col("age")), F.lit(1.0), lambda product, f: product * f["factor"])
    return months.withColumn("factors", factors).withColumn("factor", ahead).select(
        "project", periods.month_label("month_start").alias("month"), "loaded", "factor", (F.col("loaded").cast("double") * F.col("factor")).alias("expected"))


def unusual_expenses(ledger: DataFrame, factor: float = 20) -> DataFrame:
    """Expenses whose size, without sign, is above ``factor`` times the median size of their budget line.

    The median is exact: sizes are counted first, and their running counts found in slices, so a budget line
    with very many rows is never sorted in one task.
    """
    size = F.abs("amount")
    counted = ledger.where(F.col("budget_line").isNotNull() & (F.col("amount") != 0)).select("*", size.alias("size"))
    sizes = counted.groupBy("budget_line", "size").agg(F.count("*").alias("n"))
    ranked = rank_rows(sizes, [("size", False)], group=["budget_line"], value="n", running_col="upto", running_type="long")
    totals = ranked.groupBy("budget_line").agg(F.max("upto").alias("all"))
    usual = ranked.join(totals, "budget_line").where(2 * F.col("upto") >= F.col("all")).groupBy("budget_line").agg(F.min("size").alias("usual_size"))
    # Once written, the table's size is known, so the ledger isn't shuffled to meet a few budget lines.
    found = counted.join(session.stored(usual, "usual-sizes"), "budget_line").where(F.col("size") > F.lit(factor) * F.col("usual_size"))
    return found.select("entry_id", "source_file", "row_num", "project", "budget_line", "vendor", "amount", "txn_date",
                        F.col("usual_size").cast("decimal(18,2)").alias("usual_size"), money.ratio("size", "usual_size").alias("times"))


def _tidied(names: DataFrame) -> DataFrame:
    """``names`` with each spelling composed and its white space tidied (``tidy``), and that in lower case (``meaning``)."""
    blanks = re.compile(BLANKS)

    @F.pandas_udf("string")
    def tidy(spellings: pd.Series) -> pd.Series:
        return spellings.map(lambda s: blanks.sub(" ", unicodedata.normalize("NFC", s)).strip(" "))

    @F.pandas_udf("string")
    def lower(spellings: pd.Series) -> pd.Series:
        return spellings.map(lambda s: unicodedata.normalize("NFC", s.lower()))

    # Spark moves a filter on a deterministic function of a grouping key below the grouping, to each row of the ledger.
    tidy = tidy.asNondeterministic()
    return names.withColumn("tidy", tidy("spelling")).withColumn("meaning", lower("tidy"))


def name_variants(ledger: DataFrame) -> DataFrame:
    """Spellings of projects, budget lines and vendors that mean the same as another one, and the ``name`` chosen for them.

    Only different spellings are compared, not rows.  The most frequent one gives the name; ties go to the
    smallest by code point.
    """
    pairs = F.array(*(F.struct(F.lit(c).alias("dimension"), F.col(c).alias("spelling")) for c in NAMED))
    spellings = (ledger.select("amount", F.inline(pairs)).where("spelling is not null").groupBy("dimension", "spelling")
                 .agg(F.count("*").alias("entries"), money.total("amount").cast(money.TOTAL_TYPE).alias("amount")))
    known = _tidied(spellings).where("tidy != ''")
    chosen = known.groupBy("dimension", "meaning").agg(
        F.count("*").alias("ways"), F.min_by("tidy", F.struct(-F.col("entries"), "spelling")).alias("name")).where("ways > 1")
    return known.join(chosen, ["dimension", "meaning"]).select("dimension", "spelling", "name", "entries", "amount")


def with_unified_names(ledger: DataFrame, variants: DataFrame) -> DataFrame:
    """``ledger`` with each listed spelling replaced by its name; all else is unchanged."""
    changed = variants.where("spelling != name")

    def rename(rows: DataFrame, column: str) -> DataFrame:
        names = changed.where(F.col("dimension") == column).select(F.col("spelling").alias(column), F.col("name").alias("_name"))
        # Once written, the size of each list is known, so the ledger isn't shuffled to meet a short one.
        return rows.join(session.stored(names, "unified-names"), column, "left").withColumn(column, F.coalesce("_name", column)).drop("_name")

    return reduce(rename, NAMED, ledger).select(ledger.columns)
