"""CSV export round trip, versioned snapshots, and streams equal to their batch answers."""

import datetime as dt
import os
import glob
import tempfile
import time

from ledgers import ledger
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from spendgrid.plans import streaming_jobs
from spendgrid.sources import exports, snapshot
from spendgrid.sources.tables import LEDGER_COLUMNS
from spendgrid.streaming import ledger_stream


def test_csv_round_trip_keeps_every_value(spark):
    # Made-up text with separators, quotes, line breaks and padding.
    rows = [{"project": 'A, "quoted"', "expense": "two\nlines", "vendor": "  padded\t", "amount": -1234.5,
             "txn_date": dt.date(2024, 2, 29)},
            {"project": None, "expense": "", "vendor": "", "amount": None, "txn_date": None}]
    df = ledger(spark, rows)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    exports.write_csv(df.repartition(2, "entry_id"), path)
    back = {r.entry_id: r for r in exports.read_csv_text(spark, path, LEDGER_COLUMNS).collect()}
    first, second = back["1"], back["2"]
    assert (first.project, first.expense, first.vendor) == ('A, "quoted"', "two\nlines", "  padded\t")
    assert (first.amount, first.txn_date, first.loaded_at) == ("-1234.50", "2024-02-29", "2024-01-01 12:00:00.000000")
    assert (second.project, second.expense, second.vendor, second.amount) == (None, "", "", None)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    header = ",".join(LEDGER_COLUMNS) + "\n"
    assert text.startswith(header) and text.count(header) == 1 and len(back) == 2


def test_snapshot_switches_to_the_newest_committed_version(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    snapshot.write_version(spark.range(3), base)
    spark.range(100).write.parquet(base + "/versions/never-committed")
    snapshot.write_version(spark.range(5), base)
    assert snapshot.read_current(spark, base).count() == 5


def test_streamed_monthly_spend_equals_batch_and_survives_restart(spark, small_tables):
    from spendgrid.sources.tables import read_ledger
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = read_ledger(spark, small_tables)
    src.repartitionByRange(4, "loaded_at").write.parquet(folder + "/landing")
    for _ in range(2):
        stream = ledger_stream.ledger_rows(spark, folder + "/landing")
        q = ledger_stream.run_aggregate(ledger_stream.monthly_spend(stream), folder + "/out", folder + "/ck")
        q.awaitTermination()
    got = {(r.project, r.month): (r.amount, r.entries) for r in snapshot.read_current(spark, folder + "/out").collect()}
    batch = {(r.project, r.month): (r.amount, r.entries) for r in ledger_stream.monthly_spend(src).collect()}
    assert got == batch
    # Rows arriving later are added to the state, never counted twice.
    late = src.limit(10).withColumn("loaded_at", F.lit(dt.datetime(2026, 1, 1)))
    late.write.mode("append").parquet(folder + "/landing")
    q = ledger_stream.run_aggregate(ledger_stream.monthly_spend(ledger_stream.ledger_rows(spark, folder + "/landing")),
                                    folder + "/out", folder + "/ck")
    q.awaitTermination()
    total = snapshot.read_current(spark, folder + "/out").agg(F.sum("entries")).first()[0]
    assert total == sum(v[1] for v in batch.values()) + late.where(
        F.col("project").isNotNull() & F.col("txn_date").isNotNull()).count()


def test_stream_job_goes_on_with_new_files_only(spark):
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = f"{tables}/ledger_entries.parquet"
    rows = [{"amount": i, "txn_date": dt.date(2024, 1, 1), "loaded_at": dt.datetime(2024, 1, 1 + i)} for i in range(6)]
    ledger(spark, rows).write.parquet(path)
    seen = []

    class Listener(StreamingQueryListener):
        def onQueryStarted(self, event): pass
        def onQueryTerminated(self, event): seen.append(None)
        def onQueryIdle(self, event): pass
        def onQueryProgress(self, event): seen.append(event.progress.numInputRows)

    def run():
        seen.clear()
        result = streaming_jobs.stream_monthly_spend(spark, tables)
        while None not in seen:
            time.sleep(0.05)
        return [(r.amount, r.entries) for r in result.collect()], [n for n in seen if n]

    listener = Listener()
    spark.streams.addListener(listener)
    try:
        total, batches = run()
        assert total == [(15, 6)] and sum(batches) == 6 and len(batches) > 1
        assert run() == ([(15, 6)], [])
        ledger(spark, [{"amount": 5, "txn_date": dt.date(2024, 1, 3)}]).write.mode("append").parquet(path)
        assert run() == ([(20, 7)], [1])
        # A replaced file can't be taken back from the totals, so the job starts anew.
        ledger(spark, rows[:3]).write.mode("overwrite").parquet(path)
        total, batches = run()
        assert total == [(3, 3)] and sum(batches) == 3
    finally:
        spark.streams.removeListener(listener)


def test_csv_timestamps_are_utc_whatever_the_session_zone(spark):
    df = ledger(spark, [{"amount": 1, "txn_date": dt.date(2024, 1, 1)}])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        text = exports.as_text(df).first().loaded_at
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert text == "2024-01-01 12:00:00.000000"


def test_upload_stream_keeps_the_latest_accepted_upload_per_name(spark):
    # Made-up uploads: a name loaded, then re-uploaded empty, then an older copy arriving late.
    import datetime as dt2
    from spendgrid.sources.tables import UPLOAD_SCHEMA
    head = "Project,Expense,Budget Line,Amount,Date\n"
    t0 = dt2.datetime(2025, 1, 1)
    batches = [
        [(1, "a.csv", t0, (head + "P,x,L,1,2024-01-01\nP,y,L,2,2024-01-02\n").encode()),
         (2, "b.csv", t0, (head + "Q,z,L,3,2024-01-03\n").encode())],
        [(3, "a.csv", t0 + dt2.timedelta(days=2), head.encode()),
         (4, "b.txt", t0 + dt2.timedelta(days=2), b"not a ledger")],
        [(5, "a.csv", t0 + dt2.timedelta(days=1), (head + "P,old,L,9,2024-01-09\n").encode())],
    ]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, UPLOAD_SCHEMA).write.mode("append").parquet(f"{folder}/landing/part{i}")
        stream = ledger_stream.upload_stream(spark, f"{folder}/landing/*", 10)
        q = ledger_stream.run_uploads(stream, f"{folder}/out", f"{folder}/rejected", f"{folder}/ck")
        q.awaitTermination()
    got = sorted((r.file_name, r.row_num, r.expense) for r in ledger_stream.current_rows(spark, f"{folder}/out").collect())
    assert got == [("b.csv", 1, "z")]
    assert [r.reason for r in spark.read.parquet(f"{folder}/rejected").collect()] == ["unsupported_extension"]
    # The job stopped after its last batch was written but before it was recorded: the replay changes nothing.
    commits = sorted(glob.glob(f"{folder}/ck/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    for path in (commits[-1], f"{folder}/ck/commits/.{os.path.basename(commits[-1])}.crc"):
        os.remove(path)
    ledger_stream.run_uploads(ledger_stream.upload_stream(spark, f"{folder}/landing/*", 10), f"{folder}/out", f"{folder}/rejected", f"{folder}/ck").awaitTermination()
    assert sorted((r.file_name, r.row_num, r.expense) for r in ledger_stream.current_rows(spark, f"{folder}/out").collect()) == got
    assert spark.read.parquet(f"{folder}/rejected").count() == 1


def test_csv_parts_stay_small_and_join_into_one_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "PART_ROWS", 10)
    df = ledger(spark, [{"expense": f"line {i}\nbreak"} for i in range(35)]).coalesce(1)
    exports.write_csv(df, str(tmp_path / "csv"))
    parts = [open(p, encoding="utf-8").read() for p in sorted(glob.glob(str(tmp_path / "csv" / "part-*")))]
    assert max(part.count("line ") for part in parts) == 10
    text = "".join(parts)
    assert text.startswith("entry_id,source_file,") and text.count("entry_id") == 1
    back = exports.read_csv_text(spark, str(tmp_path / "csv"), LEDGER_COLUMNS)
    assert sorted(r.expense for r in back.collect()) == sorted(f"line {i}\nbreak" for i in range(35))
