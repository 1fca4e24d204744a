"""Jobs that check the ledger for what would distort totals and forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgrid.operators import reviews
from spendgrid.plans.loading import decoded_uploads
from spendgrid.session import run_folder, storage_dir
from spendgrid.sources import snapshot, uploads
from spendgrid.sources.ledger_store import one_row_per_entry
from spendgrid.sources.tables import read_ledger, read_uploads

AS_OF = dt.date(2025, 7, 1)
LATEST_MONTHS = 24
UNUSUAL_FACTOR = 20


def reupload_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expenses that each corrected file adds to and removes from the version it replaces."""
    raw = decoded_uploads(read_uploads(spark, tables_dir), run_folder(spark, "reupload-changes"))
    accepted = raw.where(F.col("row_num").isNull() & (F.col("status") == uploads.LOADED)).select("file_id", "file_name", "uploaded_at")
    return reviews.reupload_changes(one_row_per_entry(read_ledger(spark, tables_dir)), uploads.typed_rows(raw), accepted)


def late_spend_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each project's recent months will finally cost once late expenses are loaded."""
    return reviews.late_spend_estimate(one_row_per_entry(read_ledger(spark, tables_dir)), AS_OF, LATEST_MONTHS)


def unusual_expense_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expenses over twenty times what their budget line usually costs."""
    return reviews.unusual_expenses(one_row_per_entry(read_ledger(spark, tables_dir)), UNUSUAL_FACTOR)


def unify_ledger_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects, budget lines and vendors written in several ways; the ledger is stored anew with one name for each."""
    ledger = one_row_per_entry(read_ledger(spark, tables_dir))
    variants = snapshot.publish(reviews.name_variants(ledger), f"{storage_dir(spark)}/name_variants")
    snapshot.write_version(reviews.with_unified_names(ledger, variants), f"{storage_dir(spark)}/unified_ledger")
    return variants
