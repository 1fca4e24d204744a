"""Streaming jobs over the stored tables.

A job lands the rows of its table's files in load (or upload) order, each file once,
and streams what has landed in micro-batches until all is processed.  Its folder stays
the same, so a later run goes on from the saved state and reads only files that are new.
If a file it has read is changed or gone, the job starts anew in a folder of its own.

Whatever the order of files and runs, the result is that of one batch over the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendgrid.plans.loading import decoded_uploads
from spendgrid.session import run_folder, work_dir
from spendgrid.sources import ledger_store, snapshot
from spendgrid.sources.tables import LEDGER_SCHEMA, UPLOAD_SCHEMA, files_stamp, table_files, table_path
from spendgrid.streaming import ledger_stream

#: Slices in load order in which new rows land; a micro-batch takes about one.
SLICES = 3


@dataclass
class Landed:
    """A job's folder, the paths that hold its landed rows, and how many of their files make up a slice."""

    folder: str
    rows: str
    files_per_batch: int


def land_new_files(spark: SparkSession, tables_dir: str, table: str, schema: StructType, order_col: str, job: str) -> Landed:
    """Land the rows of those files of ``table`` that the job hasn't landed yet, earliest ``order_col`` first."""
    home = f"{work_dir(spark)}/spendgrid/{job}/{uuid.uuid5(uuid.NAMESPACE_URL, table_path(tables_dir, table)).hex}"
    present = table_files(spark, tables_dir, table)
    landed = None
    if snapshot.current_version(spark, f"{home}/landed") is not None:
        landed = snapshot.read_current(spark, f"{home}/landed")
        if not landed.join(present, present.columns, "left_anti").isEmpty():
            landed = None
    folder = f"{home}/{uuid.uuid4().hex}" if landed is None else landed.first()["folder"]
    new = present if landed is None else present.join(landed, present.columns, "left_anti")
    paths = [r.path for r in new.select("path").collect()]
    if paths:
        slices = []
        rows = spark.read.schema(schema).parquet(*paths)
        edges = rows.agg(F.percentile_approx(order_col, [i / SLICES for i in range(1, SLICES)])).first()[0] or []
        place = sum((F.when(F.col(order_col) > F.lit(edge), 1).otherwise(0) for edge in edges), F.lit(0))
        for number in range(len(edges) + 1):
            slices.append(uuid.uuid4().hex)
            rows.where(place == number).write.parquet(f"{folder}/landing/{slices[-1]}")
        # Only slices named here are read, so a run stopped before this line leaves no rows behind.
        more = new.withColumns({"folder": F.lit(folder), "slices": F.array(*map(F.lit, slices))})
        snapshot.write_version(more if landed is None else landed.unionByName(more), f"{home}/landed")
        landed = snapshot.read_current(spark, f"{home}/landed")
    names = [r.slice for r in landed.select(F.explode("slices").alias("slice")).distinct().collect()]
    place = f"{folder}/landing/{{{','.join(sorted(names))}}}"
    return Landed(folder, place, max(1, len(spark.read.schema(schema).parquet(place).inputFiles()) // len(names)))


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _maintain(spark: SparkSession, tables_dir: str, job: str, aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
    landed = land_new_files(spark, tables_dir, "ledger_entries", LEDGER_SCHEMA, "loaded_at", job)
    result = aggregate(ledger_stream.ledger_rows(spark, landed.rows, landed.files_per_batch))
    _drain(ledger_stream.run_aggregate(result, f"{landed.folder}/output", f"{landed.folder}/checkpoint"))
    return snapshot.read_current(spark, f"{landed.folder}/output")


def stream_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per project and month, maintained as ledger rows arrive in load order."""
    return _maintain(spark, tables_dir, "stream_monthly_spend", ledger_stream.monthly_spend)


def stream_vendor_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor totals and last activity, maintained as ledger rows arrive in load order."""
    return _maintain(spark, tables_dir, "stream_vendor_totals", ledger_stream.vendor_totals)


def stream_ledger_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows of each uploaded file name, maintained as uploads arrive in upload order."""
    landed = land_new_files(spark, tables_dir, "upload_files", UPLOAD_SCHEMA, "uploaded_at", "stream_uploads")
    stream = ledger_stream.upload_stream(spark, landed.rows, landed.files_per_batch)
    _drain(ledger_stream.run_uploads(stream, f"{landed.folder}/output", f"{landed.folder}/rejected", f"{landed.folder}/checkpoint"))
    return ledger_stream.current_rows(spark, f"{landed.folder}/output")


def stream_spend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per project, budget line and day, updated with the saved ledger as uploads arrive.

    Each micro-batch is loaded like any other uploads: one new state of the saved ledger holds its rows and
    its share of the summary.  The ledger knows the uploads it has loaded, so a batch that is replayed after
    a stop, or was loaded by another job, changes nothing.
    """
    base = ledger_store.open_ledger(spark, tables_dir)
    ledger = files_stamp(spark, tables_dir, "ledger_entries")
    landed = land_new_files(spark, tables_dir, "upload_files", UPLOAD_SCHEMA, "uploaded_at", f"stream_summary/{ledger}")

    def load(batch: DataFrame, batch_id: int) -> None:
        new = ledger_store.new_uploads(batch, base)
        ledger_store.load_decoded(batch.sparkSession, base, decoded_uploads(new, run_folder(spark, "stream-load")))

    stream = ledger_stream.upload_stream(spark, landed.rows, landed.files_per_batch)
    _drain(stream.writeStream.foreachBatch(load).option("checkpointLocation", f"{landed.folder}/checkpoint").trigger(availableNow=True).start())
    return ledger_store.current_summary(spark, base)
