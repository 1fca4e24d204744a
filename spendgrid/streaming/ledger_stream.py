"""Structured Streaming over arriving ledger rows and uploads.

Ledger rows arrive as Parquet files in a landing folder.  The running
aggregates keep their state in the checkpoint folder, so a stopped job resumes
where it left off; no watermark is set because late rows (loaded months after
their transaction) must still count.  State is one row per group, so it grows
with the number of projects, months and vendors, not with the ledger.

Aggregates publish their complete result after each micro-batch as a new
committed version of the output table (:mod:`spendgrid.sources.snapshot`); the
upload stream adds a folder for each batch.  A batch that is replayed after a
failure replaces its own result, so restarts neither lose nor double rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendgrid.functions import money, periods
from spendgrid.functions.text import vendor_key
from spendgrid.sources import snapshot, uploads
from spendgrid.sources.tables import LEDGER_SCHEMA, UPLOAD_SCHEMA


def ledger_rows(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of ledger rows from Parquet files appearing in ``landing``."""
    return (spark.readStream.schema(LEDGER_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def monthly_spend(rows: DataFrame) -> DataFrame:
    """Spend, row count and latest load time per project and calendar month."""
    return (rows.where(F.col("project").isNotNull() & F.col("txn_date").isNotNull())
            .groupBy("project", periods.month_label("txn_date").alias("month"))
            .agg(money.total("amount").alias("amount"), F.count(F.lit(1)).alias("entries"),
                 F.max("loaded_at").alias("last_loaded_at")))


def vendor_totals(rows: DataFrame) -> DataFrame:
    """Total, row count, last transaction date and last load time per non-empty vendor key."""
    keyed = rows.withColumn("vendor", vendor_key("vendor")).where(F.col("vendor") != "")
    return keyed.groupBy("vendor").agg(
        money.total("amount").alias("total_amount"), F.count(F.lit(1)).alias("transactions"),
        F.max("txn_date").alias("last_date"), F.max("loaded_at").alias("last_loaded_at"))


def run_aggregate(result: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Process everything available in micro-batches, publishing the complete result after each."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        snapshot.write_version(batch, output)

    return (result.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def upload_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of upload rows ``(file_id, file_name, uploaded_at, content)`` from Parquet files."""
    return (spark.readStream.schema(UPLOAD_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def current_rows(spark: SparkSession, output: str) -> DataFrame:
    """Data rows of each file name's latest accepted upload, whatever order the uploads arrived in.

    Besides its data rows every accepted upload has one key row (``row_num`` null), so the latest upload
    of a name is known even when it has no data.
    """
    rows = spark.read.parquet(output)
    latest = (rows.where("row_num is null").groupBy("file_name")
              .agg(F.max(F.struct("uploaded_at", "file_id")).alias("latest")).select("file_name", "latest.*"))
    return (rows.where("row_num is not null").join(latest, ["file_name", "uploaded_at", "file_id"], "left_semi")
            .dropDuplicates(["file_id", "file_name", "row_num"]).select(*uploads.INGEST_COLUMNS))


def run_uploads(stream: DataFrame, output: str, rejected: str, checkpoint: str) -> StreamingQuery:
    """Decode each batch of uploads, store its rows, and set rejected files aside.

    Read the rows that count with :func:`current_rows`.

    Every batch has folders of its own, named by its number, and touches no other batch's.  So a job stopped
    at any moment loses nothing: the batch it was writing is replayed and replaces its own folders only.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        raw = uploads.decode_uploads(batch).cache()
        try:
            keys = raw.where("row_num is null")
            accepted = keys.where(F.col("status") == uploads.LOADED).select(
                "file_id", "file_name", "uploaded_at", F.lit(None).cast("int").alias("row_num"))
            rows = uploads.typed_rows(raw).select("file_id", "file_name", "uploaded_at", *uploads.INGEST_COLUMNS[2:])
            rows.unionByName(accepted, allowMissingColumns=True).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
            keys.where(F.col("status") == uploads.REJECTED).select("file_id", "file_name", "uploaded_at", "reason").write.mode(
                "overwrite").parquet(f"{rejected}/batch={batch_id}")
        finally:
            raw.unpersist()

    return (stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
