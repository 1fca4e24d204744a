"""Loading jobs: ingest uploads, report on them, refresh the stored ledger, and export it.

Jobs write below the shared work folder (:func:`spendgrid.session.work_dir`), and the
saved ledger below the storage folder (:func:`spendgrid.session.storage_dir`).
Upload decoding is materialised once per run as a Parquet table, and every
output of that run (typed rows, rejected files, diagnostics) is read from it, so
the Python decoding step never runs twice and lost executors recompute from the
written table rather than from the raw bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgrid.operators import cuts, trends
from spendgrid.operators.hierarchy import tree_documents
from spendgrid.plans.cutting import project_cuts
from spendgrid.session import run_folder, storage_dir
from spendgrid.sources import exports, ledger_store, snapshot, uploads
from spendgrid.sources.tables import LEDGER_COLUMNS, read_ledger, read_scenarios, read_uploads


def decoded_uploads(files: DataFrame, folder: str) -> DataFrame:
    """Decode each upload once into ``folder/raw``, report on it beside that, and read the rows back."""
    uploads.decode_uploads(files).write.mode("errorifexists").parquet(f"{folder}/raw")
    raw = files.sparkSession.read.parquet(f"{folder}/raw")
    raw.where(F.col("row_num").isNull() & (F.col("status") == uploads.REJECTED)).select(
        "file_id", "file_name", "uploaded_at", "reason").write.parquet(f"{folder}/rejected")
    uploads.load_diagnostics(raw).write.parquet(f"{folder}/diagnostics")
    return raw


def load_uploads(spark: SparkSession, tables_dir: str) -> str:
    """Load all uploads into a new folder: ``ledger``, ``rejected`` files with their reason, ``diagnostics``."""
    folder = run_folder(spark, "ingest")
    raw = decoded_uploads(read_uploads(spark, tables_dir), folder)
    uploads.typed_rows(raw).select(*uploads.INGEST_COLUMNS).write.parquet(f"{folder}/ledger")
    return folder


def ingest_ledger_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ledger rows of every accepted upload; rejected files are written aside with their reason."""
    return spark.read.parquet(f"{load_uploads(spark, tables_dir)}/ledger")


def upload_load_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload: loaded or rejected, why, and counts of missing or unparseable values."""
    return spark.read.parquet(f"{load_uploads(spark, tables_dir)}/diagnostics")


def saved_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger with all uploads loaded so far; every operator takes it in place of the stored table."""
    return ledger_store.current_rows(spark, ledger_store.open_ledger(spark, tables_dir))


def load_new_uploads(spark: SparkSession, tables_dir: str) -> str:
    """Load the uploads that the saved ledger doesn't know yet, and return the ledger's folder."""
    base = ledger_store.open_ledger(spark, tables_dir)
    new = ledger_store.new_uploads(read_uploads(spark, tables_dir), base)
    ledger_store.load_decoded(spark, base, decoded_uploads(new, run_folder(spark, "refresh")))
    return base


def refresh_ledger_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load new uploads into the saved ledger; each takes the place of the rows of its name."""
    return ledger_store.current_rows(spark, load_new_uploads(spark, tables_dir)).select(*ledger_store.SAVED_COLUMNS)


def upload_to_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load new uploads, save the ledger, and set each project's spend in it beside its spend before."""
    base = load_new_uploads(spark, tables_dir)
    return trends.spend_before_and_after(ledger_store.first_rows(spark, base), ledger_store.current_rows(spark, base))


def replan_after_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load new uploads and show how they change each project's forecast and its risk under every cut scenario.

    Each project's new quarterly forecast, as reduced by each scenario, is stored as a table.
    """
    base = load_new_uploads(spark, tables_dir)
    scenarios = read_scenarios(spark, tables_dir)
    _, before = project_cuts(ledger_store.first_rows(spark, base), scenarios)
    timeline, after = project_cuts(ledger_store.current_rows(spark, base), scenarios)
    reduced = cuts.reduced_forecast(timeline, after, ("project",)).where("kind = 'forecast'")
    snapshot.write_version(reduced, f"{storage_dir(spark)}/reduced_project_forecast")
    return cuts.compare_cuts(before, after)


def dedupe_reloaded_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ``entry_id`` of the ledger table, as the saved ledger holds it; loaded uploads stay there."""
    return ledger_store.first_rows(spark, ledger_store.open_ledger(spark, tables_dir)).select(*LEDGER_COLUMNS)


def export_ledger_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole ledger as headed CSV and return the written text read back."""
    path = run_folder(spark, "export_csv")
    exports.write_csv(read_ledger(spark, tables_dir), path)
    return exports.read_csv_text(spark, path, LEDGER_COLUMNS)


def export_budget_tree_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON document per project (and a root document), written one per line."""
    path = run_folder(spark, "tree_json")
    docs = tree_documents(read_ledger(spark, tables_dir))
    docs.write.parquet(path + "/table")
    written = spark.read.parquet(path + "/table")
    exports.write_documents(written, path + "/documents")
    return written
