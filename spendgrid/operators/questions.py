"""Answer typed spending questions from the figures that the other analyses define.

A question asks for the first topic in ``TOPICS`` whose word it contains.  The ledger
is added up once, by project, budget line and month; all figures come from these
sums.  Search terms meet names through the letters they share.  The other terms are
sought in all descriptions at once, by one automaton; only those that are patterns are
matched one by one.
"""

from __future__ import annotations

import calendar

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgrid.functions import money, periods
from spendgrid.functions.text import strip_edges
from spendgrid.operators.summaries import totals_by
from spendgrid.operators.trends import largest_monthly_swing, recent_trend

#: Topics by precedence. "month" stands for the name of any month.
TOPICS = ["month", "above", "below", "filter", "variance", "trend", "average", "negative", "budget line", "highest", "total"]
MONTHS = [m.lower() for m in calendar.month_name[1:]]
#: "may" is a month only where a preposition says so.
MONTH = r"(?i)\b(" + "|".join(m for m in MONTHS if m != "may") + r")\b|\b(?:in|for)\s+(may)\b"
#: Limit when a question names no amount.
USUAL_LIMIT = 10000.0
#: Patterns that are matched with a description at once, on average.
TERMS_PER_BLOCK = 100
#: Plain search terms in one automaton, on average; more terms take another pass over the descriptions.
TERMS_PER_PASS = 100_000
_FILE_ORDER = ["loaded_at", "source_file", "row_num"]


def _has(text: Column, word: str) -> Column:
    return F.coalesce(text.rlike(MONTH if word == "month" else rf"(?i)\b{word}\b"), F.lit(False))


def understand(questions: DataFrame) -> DataFrame:
    """``questions`` with what each asks for: ``intent``, ``month``, ``year``, ``limit_amount`` and ``term``."""
    q = F.col("question")
    intent = F.coalesce(*(F.when(_has(q, topic), topic) for topic in TOPICS), F.lit("none"))
    named = F.concat(F.regexp_extract(q, MONTH, 1), F.regexp_extract(q, MONTH, 2))
    after = F.when(F.col("intent") == "above", F.regexp_replace(q, r"(?is)^.*?\b(?=above\b)", "")).otherwise(F.regexp_replace(q, r"(?is)^.*?\b(?=below\b)", ""))
    number = lambda part: F.regexp_extract(after, r"(?is)^\w+.*?([0-9][0-9,]*(?:\.[0-9]+)?)(k\b)?", part)
    limit = F.coalesce(F.regexp_replace(number(1), ",", "").try_cast("double") * F.when(number(2) != "", 1000.0).otherwise(1.0), F.lit(USUAL_LIMIT))
    asks = lambda *topics: F.col("intent").isin(*topics)
    return questions.withColumn("intent", intent).withColumns({
        "month": F.when(asks("month"), F.array_position(F.array(*map(F.lit, MONTHS)), F.lower(named)).cast("int")),
        "year": F.when(asks("month"), F.regexp_extract(q, r"\b(20[0-9]{2})\b", 1).try_cast("int")),
        "limit_amount": F.when(asks("above", "below"), limit),
        "term": F.when(asks("filter"), strip_edges(F.regexp_extract(q, r"(?is)\bfilter\b(.*)", 1)))})


def month_cells(ledger: DataFrame) -> DataFrame:
    """The ledger added up by project, budget line and month, with its entries of 0 or less and its first row in file order."""
    return ledger.groupBy("project", "budget_line", periods.month_start("txn_date").alias("txn_date")).agg(
        money.total().alias("amount"), F.count_if(F.col("amount") <= 0).alias("not_positive"), F.min(F.struct(*_FILE_ORDER)).alias("seen"))


def month_splits(ledger: DataFrame) -> DataFrame:
    """Spend of every month by project; ``latest`` marks the last year that has the month."""
    cells = (ledger.where("txn_date is not null").groupBy(F.year("txn_date").alias("year"), F.month("txn_date").alias("month"), "project")
             .agg(money.total().alias("amount")))
    months = cells.groupBy("year", "month").agg(money.total("amount").alias("month_total"))
    last = months.groupBy("month").agg(F.max("year").alias("last_year"))
    return (cells.join(months, ["year", "month"]).join(last, "month")
            .select("year", "month", "month_total", "project", "amount", money.pct("amount", "month_total").alias("share_pct"),
                    (F.col("year") == F.col("last_year")).alias("latest")))


def _grams(text: Column, size: int) -> Column:
    many = F.length(text) - size + 1
    return F.when(many > 0, F.transform(F.sequence(F.lit(1), many), lambda i: F.substring(text, i, F.lit(size))))


def _is_pattern(term: str) -> Column:
    """Whether the text compiles as a regular expression."""
    return F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), F.col(term)).isNotNull()


def term_blocks(terms: DataFrame) -> DataFrame:
    """The distinct terms in rows of about ``TERMS_PER_BLOCK`` each, in the column ``patterns``."""
    blocks = terms.agg(F.ceil(F.count("*") / TERMS_PER_BLOCK).alias("blocks"))  # one row
    return (terms.crossJoin(blocks).groupBy(F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block"))
            .agg(F.collect_set("term").alias("patterns")).select("patterns"))


def _folded(text: str) -> str:
    """Text in which letters are equal if a pattern that ignores case takes them as equal."""
    if text.isascii():
        return text.lower()
    single = lambda c, turned: turned if len(turned) == 1 else c
    return "".join(single(c, single(c, c.upper()).lower()) for c in text)


def _holding_terms(ledger: DataFrame, terms: list[str]) -> DataFrame:
    """The rows whose description holds any of the plain ``terms``, once for each."""
    @F.pandas_udf("array<string>")
    def held(descriptions: pd.Series) -> pd.Series:
        import ahocorasick

        same: dict[str, list[str]] = {}
        for term in terms:
            same.setdefault(_folded(term), []).append(term)
        automaton = ahocorasick.Automaton()
        for word, alike in same.items():
            automaton.add_word(word, alike)
        automaton.make_automaton()
        return descriptions.map(lambda text: sorted({t for _, alike in automaton.iter(_folded(text)) for t in alike}))

    return ledger.where("expense is not null").select(F.explode(held("expense")).alias("term"), "project", "budget_line", "amount")


def _described(ledger: DataFrame, terms: DataFrame) -> DataFrame:
    """For each term the rows whose description matches it as a pattern, ignoring case."""
    plain = ~F.col("term").rlike(r"[\\^$.|?*+()\[\]{}]")
    patterns = terms.where(~plain & _is_pattern("term"))
    matching = F.filter("patterns", lambda t: F.rlike(F.col("expense"), F.concat(F.lit("(?iu)"), t)))
    rows = ledger.where("expense is not null").crossJoin(term_blocks(patterns)).select(F.explode(matching).alias("term"), "project", "budget_line", "amount")
    terms = terms.where(plain)
    few = [r.term for r in terms.limit(TERMS_PER_PASS + 1).collect()]
    if len(few) <= TERMS_PER_PASS:
        return rows.union(_holding_terms(ledger, few)) if few else rows
    passes = -(-terms.count() // TERMS_PER_PASS)
    for number in range(passes):
        part = terms.where(F.pmod(F.xxhash64("term"), F.lit(passes)) == number)
        rows = rows.union(_holding_terms(ledger, [r.term for r in part.collect()]))
    return rows


def term_splits(ledger: DataFrame, terms: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """For each search ``term`` the rows it selects, by project and budget line, as a single search gives them.

    The first project whose name contains the term, else the first budget line, else all rows whose
    description matches it as a pattern.  Terms and names meet on their first three letters, so no term is
    compared with every name.  ``cells`` may hold the result of ``month_cells`` if it exists already.
    """
    cells = month_cells(ledger) if cells is None else cells
    terms = terms.where("term != ''").select("term", F.lower("term").alias("t")).distinct()
    seen = [cells.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("name")).agg(F.min("seen").alias("seen")).withColumn("tier", F.lit(tier))
            for tier, c in ((1, "project"), (2, "budget_line"))]
    low = F.lower("name")
    names = seen[0].union(seen[1]).withColumn("gram", F.explode(F.array_distinct(F.concat(*(
        F.coalesce(_grams(low, n), F.array().cast("array<string>")) for n in (1, 2, 3))))))
    found = (terms.withColumn("gram", F.substring("t", 1, 3)).join(names, "gram").where(low.contains(F.col("t")))
             .groupBy("term").agg(F.min_by(F.struct("tier", "name"), F.struct("tier", "seen")).alias("b")).select("term", "b.tier", "b.name"))
    pairs = cells.groupBy("project", "budget_line").agg(money.total("amount").alias("amount"))
    by_name = [found.where(F.col("tier") == tier).join(pairs, F.col(c) == F.col("name")).select("term", "tier", F.col("name").alias("matched"), "project", "budget_line", "amount")
               for tier, c in ((1, "project"), (2, "budget_line"))]
    by_text = (_described(ledger, terms.join(found, "term", "left_anti").select("term")).groupBy("term", "project", "budget_line").agg(money.total().alias("amount"))
               .select("term", F.lit(3).alias("tier"), F.col("term").alias("matched"), "project", "budget_line", "amount"))
    rows = by_name[0].union(by_name[1]).union(by_text)
    totals = rows.groupBy("term").agg(money.total("amount").alias("total"))
    named = (F.col("project").isNotNull() | (F.col("tier") == 1)) & (F.col("budget_line").isNotNull() | (F.col("tier") == 2))
    return rows.where(named).join(totals, "term").withColumn("share_pct", F.when(F.col("tier") < 3, money.pct("amount", "total")))


def _ledger_figures(cells: DataFrame) -> DataFrame:
    """One row for each topic about the whole ledger, from its ``month_cells``: ``intent``, ``monthly`` (asked per month), ``name`` and ``value``."""
    months = totals_by(cells, "txn_date")
    whole = months.select(F.lit("all").alias("project"), "txn_date", "amount")
    largest = lambda c: totals_by(cells, c).orderBy(F.desc("amount"), c).limit(1).select(F.col(c).alias("name"), F.col("amount").alias("value"))
    no_name = F.lit(None).cast("string").alias("name")
    parts = {
        ("variance", None): largest_monthly_swing(whole).select(F.col("month").alias("name"), F.col("change_pct").alias("value")),
        ("trend", None): recent_trend(whole).select(no_name, F.col("change_pct").alias("value")),
        ("average", True): months.agg(money.mean("amount").alias("value")).select(no_name, "value"),
        ("average", False): totals_by(cells, "project").select(money.mean("amount").alias("value")).select(no_name, "value"),
        ("negative", None): cells.agg(F.coalesce(F.sum("not_positive"), F.lit(0)).alias("value")).select(no_name, "value"),
        ("budget line", None): largest("budget_line"),
        ("highest", None): largest("project"),
        ("total", None): cells.agg(money.total().alias("value")).select(no_name, "value"),
    }
    rows = None
    for (intent, monthly), part in parts.items():
        part = part.select(F.lit(intent).alias("intent"), F.lit(monthly).cast("boolean").alias("monthly"), "name", F.col("value").cast("double").alias("value"))
        rows = part if rows is None else rows.union(part)
    return rows


def answer_questions(questions: DataFrame, ledger: DataFrame, cells: DataFrame | None = None, terms: DataFrame | None = None) -> DataFrame:
    """One row per question: what it asks for and the figure that answers it.

    ``cells`` and ``terms`` may hold the results of ``month_cells`` and ``term_splits`` if these exist already.
    """
    asked = understand(questions)
    cells = month_cells(ledger) if cells is None else cells
    months = month_splits(cells).select("year", "month", "month_total", "latest").distinct()
    terms = (term_splits(ledger, asked.where("term is not null"), cells) if terms is None else terms).select("term", "matched", "total").distinct()
    by_month = months.select(F.col("month").alias("m"), F.col("year").alias("y"), "month_total", "latest")
    totals = months.agg(F.collect_list(F.col("month_total").cast("double")).alias("month_totals"))  # one row
    figures = _ledger_figures(cells).select(F.col("intent").alias("topic"), "monthly", "name", "value")
    per_month = F.when(F.col("intent") == "average", _has(F.col("question"), "monthly"))
    joined = (asked.withColumn("per_month", per_month).crossJoin(totals)
              .join(by_month, (F.col("month") == F.col("m")) & F.when(F.col("year").isNull(), F.col("latest")).otherwise(F.col("year") == F.col("y")), "left")
              .join(terms.withColumnRenamed("term", "searched"), F.col("term") == F.col("searched"), "left")
              .join(figures, (F.col("intent") == F.col("topic")) & F.col("per_month").eqNullSafe(F.col("monthly")), "left"))
    beyond = F.size(F.filter("month_totals", lambda t: F.when(F.col("intent") == "above", t > F.col("limit_amount")).otherwise(t < F.col("limit_amount"))))
    year = F.coalesce("year", "y")
    return joined.select(
        "question_id", "intent",
        F.coalesce("term", F.when(year.isNotNull(), F.format_string("%04d-%02d", year, "month"))).alias("parameter"),
        "limit_amount", F.coalesce("matched", "name").alias("name"),
        F.coalesce(F.col("month_total").cast("double"), F.when(F.col("limit_amount").isNotNull(), beyond.cast("double")), F.col("total").cast("double"), "value").alias("value"))
