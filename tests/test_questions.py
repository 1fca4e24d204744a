"""What questions ask for, and the figures that answer them, on a small hand-worked ledger."""

import datetime as dt
import decimal
import re

import pytest
from pyspark.sql import functions as F

from spendgrid.operators import questions
from spendgrid.operators.questions import TERMS_PER_BLOCK, answer_questions, term_blocks
from spendgrid.sources.tables import read_questions

# Made-up rows: project, budget line, amount, date, description.
ROWS = [("Alpha", "Cloud", "100", "2023-01-05", "servers"), ("Alpha", "Travel", "300", "2023-02-05", "flight (Q3)"), ("Beta", "Cloud", "50", "2024-01-09", "disks"),
        ("Beta", None, "-10", "2024-03-01", "refund"), (None, "Travel", "60", "2024-03-02", "taxi"), ("Alpha", "Cloud", None, "2024-03-03", "pending"), ("Beta", "Cloud", "20", None, "undated")]

# Months: 2023-01 100, 2023-02 300, 2024-01 50, 2024-03 50. Projects: Alpha 400, Beta 60. Lines: Cloud 170, Travel 360.
CASES = [
    ("What did we spend in January?", "month", "2024-01", None, None, 50),
    ("and in january 2023 in total", "month", "2023-01", None, None, 100),
    ("spend in MAY", "month", None, None, None, None),
    ("How much for July 2022?", "month", "2022-07", None, None, None),
    ("maybe the total", "total", None, None, None, 520),
    ("may I see the total", "total", None, None, None, 520),
    ("months above $99", "above", None, 99, None, 2),
    ("months above $50000", "above", None, 50000, None, 0),
    ("above 0.1k", "above", None, 100, None, 1),
    ("in 2023 above 1,000.5 dollars", "above", None, 1000.5, None, 0),
    ("below 100 dollars", "below", None, 100, None, 2),
    ("anything below average", "below", None, 10000, None, 4),
    ("filter alp", "filter", "alp", None, "Alpha", 400),
    ("Filter  TRAVEL ", "filter", "TRAVEL", None, "Travel", 360),
    ("filter (q3)", "filter", "(q3)", None, "(q3)", 300),
    ("filter (q3", "filter", "(q3", None, None, None),
    ("filter [[]", "filter", "[[]", None, None, None),
    ("filter nothing like it", "filter", "nothing like it", None, None, None),
    ("filter", "filter", "", None, None, None),
    ("What is the monthly variance?", "variance", None, None, "2023-02", 200),
    ("Show the trend", "trend", None, None, None, -50),
    ("average monthly spending", "average", None, None, None, 125),
    ("What is the average project spend?", "average", None, None, None, 230),
    ("Any negative amounts?", "negative", None, None, None, 1),
    ("Which budget line is biggest?", "budget line", None, None, "Travel", 360),
    ("Which project has the highest spending?", "highest", None, None, "Alpha", 400),
    ("   WHAT IS THE TOTAL SPEND\t", "total", None, None, None, 520),
    ("totally unclear", "none", None, None, None, None),
    ("hello", "none", None, None, None, None),
    ("", "none", None, None, None, None),
    (None, "none", None, None, None, None),
]


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [(p, b, a and decimal.Decimal(a), d and dt.date.fromisoformat(d), e, dt.datetime(2024, 5, 1), "f.csv", i) for i, (p, b, a, d, e) in enumerate(ROWS)]
    return spark.createDataFrame(rows, "project string, budget_line string, amount decimal(18,2), txn_date date, expense string, loaded_at timestamp, source_file string, row_num int")


def test_many_terms_are_spread_over_rows(spark):
    terms = [f"term {i}" for i in range(2000)]
    blocks = [r.patterns for r in term_blocks(spark.createDataFrame([(t,) for t in terms], "term string")).collect()]
    assert sorted(t for b in blocks for t in b) == sorted(terms)
    assert max(map(len, blocks)) < 2 * TERMS_PER_BLOCK


@pytest.mark.parametrize("per_pass", [100_000, 2])
def test_plain_terms_are_found_in_all_descriptions(spark, ledger, monkeypatch, per_pass):
    monkeypatch.setattr(questions, "TERMS_PER_PASS", per_pass)
    terms = ["DISK", "disks", "fund", "ax", "x", "ÉTÉ", "été", "strasse", "s", "(q3)", "t.xi"]
    extra = ledger.limit(1).withColumns({"expense": F.lit("Été à la Straße"), "amount": F.lit(7).cast("decimal(18,2)"), "project": F.lit(None).cast("string")})
    rows = ledger.union(extra)
    got = {r.term: r.total for r in questions.term_splits(rows, spark.createDataFrame([(t,) for t in terms], "term string")).collect()}
    plain = {t: sum(decimal.Decimal(r.amount or 0) for r in rows.collect() if re.search(t.lower(), r.expense.lower())) for t in terms if t not in ("(q3)", "t.xi")}
    assert {t: v for t, v in got.items() if t in plain} == {t: v for t, v in plain.items() if t in got}
    assert {"disks", "DISK", "(q3)"} <= set(got) and "strasse" not in got


def test_answers(spark, ledger):
    asked = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "question_id long, question string")
    got = {r.question_id: r for r in answer_questions(asked, ledger).collect()}
    assert len(got) == len(CASES)
    for i, (question, intent, parameter, limit, name, value) in enumerate(CASES):
        r = got[i]
        assert (r.intent, r.parameter, r.limit_amount, r.name) == (intent, parameter, limit, name), question
        assert r.value == (None if value is None else pytest.approx(value)), question


def test_a_ledger_without_dates_still_answers(spark, ledger):
    asked = spark.createDataFrame([(1, "total"), (2, "variance"), (3, "in june"), (4, "above 5")], "question_id long, question string")
    got = {r.question_id: r.value for r in answer_questions(asked, ledger.where("txn_date is null")).collect()}
    assert got == {1: 20, 2: None, 3: None, 4: 0}


def test_stored_questions_are_all_answered(spark, small_tables):
    from spendgrid.plans.questions import answer_spend_questions
    answers = answer_spend_questions(spark, small_tables)
    assert answers.columns == ["question_id", "intent", "parameter", "limit_amount", "name", "value"]
    assert answers.count() == read_questions(spark, small_tables).count()
