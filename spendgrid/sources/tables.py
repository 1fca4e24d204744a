"""Readers for the stored tables, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_CONF = "spendgrid.ledger"

LEDGER_COLUMNS = [
    "entry_id", "source_file", "row_num", "project", "expense", "budget_line", "amount",
    "txn_date", "vendor", "start_date", "end_date", "loaded_at",
]

LEDGER_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("row_num", T.IntegerType()),
    T.StructField("project", T.StringType()),
    T.StructField("expense", T.StringType()),
    T.StructField("budget_line", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("txn_date", T.DateType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("loaded_at", T.TimestampType()),
])

UPLOAD_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_ledger_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger table, as loaded: every row, repeated copies included."""
    return read_table(spark, tables_dir, "ledger_entries").select(*LEDGER_COLUMNS)


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger that jobs analyse: the ledger table, or the saved ledger if ``spendgrid.ledger`` is ``saved``."""
    if spark.conf.get(LEDGER_CONF, None) == "saved":
        from spendgrid.sources import ledger_store  # it reads the table through this module

        return ledger_store.current_rows(spark, ledger_store.open_ledger(spark, tables_dir)).select(*LEDGER_COLUMNS)
    return read_ledger_table(spark, tables_dir)


def read_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "upload_files")


def read_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cut_scenarios")


def read_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "spend_questions")


def table_files(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The present files of a table: ``path``, ``modificationTime`` and ``length``; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(tables_dir, name))
    return files.select("path", "modificationTime", "length")


def files_stamp(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A name for the present files of a table; it changes when a file is added, replaced or removed."""
    file = F.xxhash64("path", "length", "modificationTime")
    return table_files(spark, tables_dir, name).agg(F.hex(F.bit_xor(file)).alias("stamp")).first()["stamp"] or "empty"
