"""The saved ledger: uploads change only the files that they touch, and its summary follows.

All uploads here are made up for the test.
"""

import datetime as dt
import re
import tempfile

import pytest
from ledgers import ledger
from pyspark.sql import DataFrameWriter
from rowcompare import compare

from spendgrid.operators import filters, forecast, hierarchy, summaries, trends
from spendgrid.plans import dashboard, loading, streaming_jobs
from spendgrid.sources import ledger_store
from spendgrid.sources.tables import UPLOAD_SCHEMA, read_ledger

HEAD = "Project,Expense,Budget Line,Amount,Date\n"
DAY = dt.datetime(2025, 1, 1)


@pytest.fixture
def tables(spark):
    """A ledger of three files in three years, one loaded twice, and one upload."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [{"entry_id": 10 * y + i, "source_file": f"{y}.csv", "row_num": i, "amount": i, "txn_date": dt.date(2020 + y, 1, i), "project": f"P{i}"}
            for y in range(3) for i in range(1, 4)]
    ledger(spark, rows + rows[:3]).write.parquet(f"{folder}/ledger_entries.parquet")
    add_upload(spark, folder, 1, "1.csv", HEAD + "P1,new,L,100,2021-05-05\n,,L,,\n")
    return folder


def add_upload(spark, tables, file_id, name, text, day=0):
    rows = [(file_id, name, DAY + dt.timedelta(days=day), text.encode())]
    spark.createDataFrame(rows, UPLOAD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tables}/upload_files.parquet")


def contents(df):
    return sorted((r.source_file, r.row_num, r.amount, r.origin) for r in df.collect())


def test_an_upload_changes_only_the_files_it_touches(spark, tables):
    before = loading.saved_ledger(spark, tables)
    assert before.count() == 9
    after = loading.refresh_ledger_snapshot(spark, tables)
    assert contents(after) == [("0.csv", i, i, "stored") for i in (1, 2, 3)] + [("1.csv", 1, 100, "upload"), ("1.csv", 2, None, "upload")] + [
        ("2.csv", i, i, "stored") for i in (1, 2, 3)]
    kept = {f for f in before.inputFiles() if "txn_year=2021" not in f}
    assert kept and kept <= set(after.inputFiles())
    ids = [r.entry_id for r in after.collect()]
    assert len(set(ids)) == len(ids) and None not in ids
    # Readers that opened the old state still see it, and no other job takes back the upload.
    assert before.count() == 9 and loading.dedupe_reloaded_entries(spark, tables).count() == 9
    assert contents(loading.saved_ledger(spark, tables)) == contents(after)
    assert loading.refresh_ledger_snapshot(spark, tables).inputFiles() == after.inputFiles()


def test_later_uploads_win_whatever_order_they_arrive_in(spark, tables):
    loading.refresh_ledger_snapshot(spark, tables)
    add_upload(spark, tables, 5, "1.csv", HEAD, day=5)
    add_upload(spark, tables, 6, "2.csv", "not a ledger", day=5)
    add_upload(spark, tables, 7, "new.csv", HEAD + "Q,z,L,3,2019-01-03\n", day=5)
    files = lambda: {r.source_file for r in loading.refresh_ledger_snapshot(spark, tables).collect()}
    assert files() == {"0.csv", "2.csv", "new.csv"}
    add_upload(spark, tables, 8, "1.csv", HEAD + "P1,late copy,L,9,2021-05-05\n", day=4)
    assert files() == {"0.csv", "2.csv", "new.csv"}


def test_the_summary_follows_uploads_and_serves_totals(spark, tables, monkeypatch):
    monkeypatch.setattr(ledger_store, "SUMMARY_PARTS", 3)
    streamed = streaming_jobs.stream_spend_summary(spark, tables)
    for day in range(1, 5):
        add_upload(spark, tables, 10 + day, f"{day % 3}.csv", HEAD + f"P{day},x,L,{day}.5,2022-01-0{day}\nP1,x,,,\n", day)
        if day != 2:
            streamed = streaming_jobs.stream_spend_summary(spark, tables)
        rows = loading.refresh_ledger_snapshot(spark, tables)
    assert not streamed.isEmpty()
    summary = ledger_store.current_summary(spark, ledger_store.open_ledger(spark, tables))
    plain = ledger_store.summarize(rows)
    assert summary.exceptAll(plain).isEmpty() and plain.exceptAll(summary).isEmpty()


def test_totals_from_the_summary_equal_those_from_the_ledger(spark, small_tables):
    rows = loading.refresh_ledger_snapshot(spark, small_tables)
    summary = ledger_store.current_summary(spark, ledger_store.open_ledger(spark, small_tables))
    quarters = lambda ledger: forecast.period_totals(ledger, forecast.QUARTER, 7)
    for total in (summaries.project_totals, summaries.project_line_totals, summaries.monthly_totals_report, summaries.kpi_summary,
                  summaries.top_project_vs_average, summaries.project_spend_stats, summaries.monthly_spend_stats, summaries.budget_line_shares,
                  hierarchy.budget_tree, trends.latest_month_change, trends.monthly_variance, trends.largest_monthly_swing, trends.recent_trend, quarters):
        assert compare(total(summary).toPandas(), total(rows).toPandas()) is None, total.__name__


def test_date_filters_skip_the_files_of_other_years(spark, tables):
    found = filters.filter_date_range(loading.saved_ledger(spark, tables), dt.date(2021, 1, 2), dt.date(2021, 12, 31))
    assert found.count() == 2
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "txn_year" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert filters.filter_date_range(read_ledger(spark, tables), dt.date(2021, 1, 2), None).columns == read_ledger(spark, tables).columns


def test_jobs_read_the_saved_ledger_if_told_so(spark, tables):
    loading.refresh_ledger_snapshot(spark, tables)
    spark.conf.set("spendgrid.ledger", "saved")
    try:
        found = {(r.project, r.amount) for r in dashboard.project_totals(spark, tables).collect()}
    finally:
        spark.conf.unset("spendgrid.ledger")
    assert found == {("P1", 102), ("P2", 4), ("P3", 6)}


def test_only_entries_that_may_have_copies_are_compared_whole(spark, tables):
    amounts = ledger_store.one_row_per_entry(read_ledger(spark, tables)).agg({"amount": "sum"})
    read = re.findall(r"ReadSchema: (struct<[^>]*>)", amounts._jdf.queryExecution().executedPlan().toString())
    assert "struct<entry_id:bigint,amount:decimal(18,2)>" in read and amounts.first()[0] == 18


@pytest.mark.parametrize("word_bits", [1, 20])
def test_copies_are_dropped_however_many_entries_share_a_bit(spark, monkeypatch, word_bits):
    monkeypatch.setattr(ledger_store, "REPEAT_WORD_BITS", word_bits)
    rows = [{"entry_id": i, "row_num": i, "project": None if i % 7 else "P"} for i in range(1, 400)]
    odd = [{"entry_id": None, "row_num": n} for n in (1, 2, 2)]
    found = ledger_store.one_row_per_entry(ledger(spark, rows + rows[::9] + rows[::90] + odd))
    plain = ledger(spark, rows + odd[:2])
    assert found.exceptAll(plain).isEmpty() and plain.exceptAll(found).isEmpty()


def test_saved_rows_are_not_shuffled_to_load_uploads(spark, small_tables, tmp_path, monkeypatch):
    plans, write = [], ledger_store._write_rows

    def noted(rows, base):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(rows, base)

    monkeypatch.setattr(ledger_store, "_write_rows", noted)
    spark.conf.set("spendgrid.storage.dir", str(tmp_path))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # small beside this ledger, as it is beside a large one
    try:
        loading.refresh_ledger_snapshot(spark, small_tables)
    finally:
        spark.conf.unset("spendgrid.storage.dir")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(plans) == 2 and re.search(r"BroadcastHashJoin \[source_file[^\n]*LeftAnti", plans[1])


def test_a_larger_ledger_takes_more_tasks_to_count_ids(spark, monkeypatch):
    monkeypatch.setattr(ledger_store, "IDS_PER_TASK", 3)
    rows = ledger_store.one_row_per_entry(ledger(spark, [{"entry_id": i} for i in range(13)]))
    assert re.search(r"hashpartitioning\(entry_id#\d+L, 5\)", rows._jdf.queryExecution().executedPlan().toString()) and rows.count() == 13


def test_saved_rows_are_written_without_a_sort_by_year(spark, tables, monkeypatch):
    conf, side_by_side, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet

    def noted(writer, path, *args, **kwargs):
        if "/rows/batch=" in path:
            side_by_side.append(int(spark.conf.get(conf)))
        return write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    before = spark.conf.get(conf)
    loading.refresh_ledger_snapshot(spark, tables)
    assert len(side_by_side) == 2 and min(side_by_side) >= 10 and spark.conf.get(conf) == before


def test_saved_rows_are_packed_tightly(spark, tables):
    files = loading.refresh_ledger_snapshot(spark, tables).inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)


@pytest.mark.parametrize("word_bits", [1, 20])
def test_only_what_uploads_may_change_is_added_up_again(spark, tables, monkeypatch, word_bits):
    monkeypatch.setattr(ledger_store, "REPEAT_WORD_BITS", word_bits)
    rows = loading.refresh_ledger_snapshot(spark, tables)
    summary, plain = ledger_store.current_summary(spark, ledger_store.open_ledger(spark, tables)), ledger_store.summarize(rows)
    assert sorted(map(str, summary.collect())) == sorted(map(str, plain.collect()))
    kept = summary._jdf.queryExecution().optimizedPlan().toString().split("Union")[1].split("Aggregate [project")[0]
    assert "Relation [project" in kept and "Repartition" not in kept


def test_a_larger_ledger_takes_more_tasks_to_sum_up(spark, tables, monkeypatch):
    plans, write = [], ledger_store._write_summary

    def noted(parts, base):
        plans.append(parts._jdf.queryExecution().executedPlan().toString())
        return write(parts, base)

    monkeypatch.setattr(ledger_store, "_write_summary", noted)
    monkeypatch.setattr(ledger_store, "SUMMARY_ROWS_PER_TASK", 2)
    assert loading.dedupe_reloaded_entries(spark, tables).count() == 9
    assert re.search(r"hashpartitioning\(project#\d+, budget_line#\d+, txn_date#\d+, 5\)", plans[0])
