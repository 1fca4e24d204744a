"""Tree documents, loading laws and question routing, checked against brute force on the tables."""

import json
import os

import pytest
from pyspark.sql import functions as F

from spendgrid.plans import dashboard, loading, streaming_jobs
from spendgrid.sources import uploads
from spendgrid.sources.tables import read_ledger, read_uploads


def test_tree_documents_match_totals(spark, small_tables):
    docs = {r.project: json.loads(r.doc) for r in loading.export_budget_tree_json(spark, small_tables).collect()}
    led = read_ledger(spark, small_tables).toPandas()
    led["amount"] = led["amount"].astype(float)
    root = docs.pop(None)
    assert (root["name"], root["type"], root["id"]) == ("Budget Overview", "root", "root")
    assert root["value"] == pytest.approx(led["amount"].sum(), abs=0.01)
    projects = led[led.project.notna()].groupby("project")["amount"].sum()
    assert set(docs) == set(projects.index)
    for name, doc in docs.items():
        assert doc["type"] == "project" and doc["id"] == name.replace(" ", "_").replace("/", "_")
        assert doc["value"] == pytest.approx(projects[name], abs=0.01)
        rows = led[(led.project == name) & led.budget_line.notna()]
        lines = rows.groupby("budget_line")["amount"].sum()
        kids = doc["children"]
        assert [k["name"] for k in kids] == sorted(lines.index, key=lambda s: (s.lower(), s))
        for k in kids:
            assert k["value"] == pytest.approx(lines[k["name"]], abs=0.01)


def test_ingest_rows_agree_with_the_diagnostics(spark, small_tables):
    ingested = loading.ingest_ledger_uploads(spark, small_tables)
    per_file = {r.file_id: r["count"] for r in ingested.groupBy("file_id").count().collect()}
    diag = loading.upload_load_diagnostics(spark, small_tables).collect()
    assert len(diag) == read_uploads(spark, small_tables).count()
    for d in diag:
        assert per_file.get(d.file_id, 0) == d.data_rows
        if d.status == "rejected":
            assert d.reason in ("unsupported_extension", "unreadable", "missing_columns")
    nums = ingested.groupBy("file_id").agg(F.min("row_num").alias("lo"), F.max("row_num").alias("hi"),
                                           F.count(F.lit(1)).alias("n")).collect()
    assert all(r.lo == 1 and r.hi == r.n for r in nums)


def test_snapshot_laws(spark, small_tables):
    first = loading.refresh_ledger_snapshot(spark, small_tables)
    rows = first.collect()
    names_from_two = (first.where(F.col("origin") == "upload").groupBy("source_file")
                      .agg(F.countDistinct("loaded_at").alias("n")).where(F.col("n") > 1).count())
    assert names_from_two == 0
    ids = [r.entry_id for r in rows]
    assert None not in ids and len(ids) == len(set(ids))
    uploaded = {r.source_file for r in rows if r.origin == "upload"}
    assert not any(r.origin == "stored" and r.source_file in uploaded for r in rows)
    again = loading.refresh_ledger_snapshot(spark, small_tables).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_streamed_uploads_equal_the_latest_accepted_batch(spark, small_tables):
    streamed = streaming_jobs.stream_ledger_uploads(spark, small_tables)
    raw = uploads.decode_uploads(read_uploads(spark, small_tables))
    latest = uploads.latest_accepted(raw).select("file_id")
    batch = uploads.typed_rows(raw).join(latest, "file_id", "left_semi").select(*uploads.INGEST_COLUMNS)
    key = ["file_name", "row_num"]
    assert sorted(map(tuple, streamed.orderBy(*key).collect())) == sorted(map(tuple, batch.orderBy(*key).collect()))


def test_budget_tree_levels_add_up(spark, small_tables):
    tree = dashboard.budget_tree(spark, small_tables)
    totals = {r.level: r.v for r in tree.groupBy("level").agg(F.sum("value").alias("v")).collect()}
    led = read_ledger(spark, small_tables)
    assert totals["root"] == led.agg(F.sum("amount")).first()[0]
    assert totals["project"] == led.where(F.col("project").isNotNull()).agg(F.sum("amount")).first()[0]


def test_top_k_operators_follow_the_report(spark, small_tables):
    from spendgrid.operators import summaries
    led = read_ledger(spark, small_tables)
    report = {(r.section, r.position): r for r in dashboard.spend_report_tables(spark, small_tables).collect()}
    tops = summaries.top_projects(led, 7).collect()
    assert [r.project for r in tops] == [report[("projects", i)].label for i in range(1, len(tops) + 1)]
    lines = summaries.top_budget_lines(led, 7).collect()
    assert [r.budget_line for r in lines] == [report[("budget_lines", i)].label for i in range(1, len(lines) + 1)]
    months = summaries.last_months(led, 6).collect()
    assert sorted(r.month for r in months) == [report[("months", i)].label for i in range(1, 7)]
    assert len(summaries.top_connections(led, 12).collect()) == 12
