"""Reviews of the ledger on hand-worked rows. All names, files and amounts are made up for the test."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from ledgers import ledger

from spendgrid.operators import reviews
from spendgrid.plans import reviewing
from spendgrid.sources import uploads
from spendgrid.sources.tables import UPLOAD_SCHEMA

HEAD = "Project,Expense,Budget Line,Amount,Date,Vendor Name\n"
T0 = dt.datetime(2025, 1, 1)


def test_reupload_changes_compare_each_version_with_the_one_before(spark):
    desk, lamp, pen = "P,desk,L,1,2024-01-01, V \n", "P,lamp,L,2,2024-01-02,\n", "P,pen,,,,\n"
    files = [(1, "a.csv", T0, HEAD + desk + lamp + lamp), (2, "a.csv", T0, HEAD + lamp + desk + pen), (3, "a.csv", T0 + dt.timedelta(1), HEAD),
             (4, "b.csv", T0, HEAD + desk), (5, "b.csv", T0 + dt.timedelta(1), HEAD + desk), (6, "b.csv", T0 + dt.timedelta(2), "no ledger"),
             (7, "c.csv", T0, HEAD + desk + desk)]
    raw = uploads.decode_uploads(spark.createDataFrame([(i, n, t, text.encode()) for i, n, t, text in files], UPLOAD_SCHEMA))
    accepted = raw.where("row_num is null and status = 'loaded'").select("file_id", "file_name", "uploaded_at")
    row = {"project": "P", "expense": "desk", "budget_line": "L", "amount": 1, "txn_date": dt.date(2024, 1, 1), "vendor": "V\t"}
    stored = ledger(spark, [{**row, "source_file": "c.csv"}, {**row, "source_file": "c.csv", "vendor": None}, {**row, "source_file": "other.csv"}])
    got = {(r.file_id, r.expense, r.vendor): (r.copies_before, r.copies_after) for r in reviews.reupload_changes(stored, uploads.typed_rows(raw), accepted).collect()}
    assert got == {(2, "lamp", ""): (2, 1), (2, "pen", ""): (0, 1), (3, "lamp", ""): (1, 0), (3, "desk", "V"): (1, 0), (3, "pen", ""): (1, 0),
                   (7, "desk", "V"): (1, 2), (7, "desk", ""): (1, 0)}


def test_late_spend_is_expected_to_grow_as_it_did_before(spark):
    row = lambda amount, day, loaded, project="P": {"amount": amount, "txn_date": dt.date.fromisoformat(day), "project": project,
                                                    "loaded_at": dt.datetime.fromisoformat(loaded)}
    df = ledger(spark, [row(100, "2025-01-05", "2025-01-09"), row(50, "2025-01-06", "2025-02-01"), row(100, "2025-02-01", "2025-02-28"), row(80, "2025-03-01", "2025-03-02"),
                        row(10, "2025-03-02", "2025-03-01", "Q"), row(999, "2025-03-03", "2025-04-01"), row(999, "2025-04-02", "2025-03-01"),
                        row(None, "2025-03-04", "2025-03-05"), row(5, "2025-03-04", "2025-03-05", None)])
    got = {(r.project, r.month): (r.loaded, r.factor, r.expected) for r in reviews.late_spend_estimate(df, dt.date(2025, 4, 1), 3).collect()}
    # Months older than 0: spend grew from 200 to 250 in the next month, and not after that.
    assert got == {("P", "2025-01"): (150, 1, 150), ("P", "2025-02"): (100, 1, 100), ("P", "2025-03"): (80, 1.25, 100), ("Q", "2025-03"): (10, 1.25, 12.5)}
    assert reviews.late_spend_estimate(df.where("false"), dt.date(2025, 4, 1)).count() == 0


@pytest.mark.parametrize("sign", [1, -1])
def test_unusual_expenses_are_judged_by_the_lower_median(spark, sign):
    amounts = {"even": [1, 2, 3, 50, -41, 40], "one": [1000], "none": [0, None], None: [5, 5000]}
    df = ledger(spark, [{"budget_line": line, "amount": a and sign * a, "project": None, "vendor": None} for line, values in amounts.items() for a in values])
    got = {(r.budget_line, abs(r.amount), r.usual_size, r.times) for r in reviews.unusual_expenses(df, 13).collect()}
    assert got == {("even", 50, 3, 50 / 3), ("even", 41, 3, 41 / 3), ("even", 40, 3, 40 / 3)}
    assert reviews.unusual_expenses(df.where("false")).count() == 0


def test_names_are_unified_once_and_for_all(spark):
    spellings = ["Café  Nord", "Café Nord", "CAFÉ NORD ", "R&D A/B", "R&D A B", " ", "", None, "Solo "]
    df = ledger(spark, [{"project": s, "budget_line": "b", "vendor": v, "amount": i} for i, s in enumerate(spellings) for v in ("x", "X")] + [
        {"project": "CAFÉ NORD ", "budget_line": None, "vendor": "X", "amount": None}])
    variants = reviews.name_variants(df)
    got = {(r.dimension, r.spelling): (r.name, r.entries, r.amount) for r in variants.collect()}
    assert got == {("project", "Café  Nord"): ("CAFÉ NORD", 2, 0), ("project", "Café Nord"): ("CAFÉ NORD", 2, 2), ("project", "CAFÉ NORD "): ("CAFÉ NORD", 3, 4),
                   ("vendor", "x"): ("X", 9, Decimal(36)), ("vendor", "X"): ("X", 10, Decimal(36))}
    unified = reviews.with_unified_names(df, variants)
    assert unified.columns == df.columns and unified.count() == df.count() and reviews.name_variants(unified).isEmpty()
    assert {r.project for r in unified.collect()} == {"CAFÉ NORD", "R&D A/B", "R&D A B", " ", "", None, "Solo "}


@pytest.mark.parametrize("job, key", [("unusual_expense_review", "budget_line"), ("reupload_changes", "source_file")])
def test_the_ledger_is_not_shuffled_to_meet_a_small_table(spark, small_tables, job, key):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # small beside this ledger, as it is beside a large one
    try:
        plan = getattr(reviewing, job)(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joined = {"budget_line": r"\[budget_line", "source_file": r"\[file_name"}[key]
    assert re.search(rf"BroadcastHashJoin {joined}[^\n]*Inner", plan) and not re.search(rf"SortMergeJoin[^\n]*{joined}[^\n]*Inner", plan)


def test_names_are_tidied_once_a_spelling_not_once_a_row(spark):
    plan = reviews.name_variants(ledger(spark, [{}]))._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.rindex("ArrowEvalPython") < plan.rindex("Aggregate [dimension")


def test_the_ledger_stays_in_place_to_get_its_unified_names(spark):
    variants = spark.createDataFrame([("vendor", "acme", "Acme"), ("vendor", "Acme", "Acme")], "dimension string, spelling string, name string")
    unified = reviews.with_unified_names(ledger(spark, [{"vendor": v} for v in ("acme", "Acme", "Other", None)]), variants)
    plan = unified._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in plan
    assert sorted(str(r.vendor) for r in unified.collect()) == ["Acme", "Acme", "None", "Other"]
