"""Versioned table folders with an atomic switch to the newest complete version.

A write goes to a fresh ``versions/<id>`` folder.  Only after Spark has
committed it is the version recorded, by appending one small file to
``commits/`` (a Spark job commit, so the record appears whole or not at all).
Readers take the newest recorded version.  A job stopped mid-write leaves an
unrecorded folder that no reader sees, so a rerun yields one copy of every row.
Older versions stay in place for readers that are still using them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _commit_log(base: str) -> str:
    return f"{base.rstrip('/')}/commits"


def version_path(base: str, version: str) -> str:
    return f"{base.rstrip('/')}/versions/{version}"


def write_version(df: DataFrame, base: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``base`` and make it current; returns its id."""
    spark = df.sparkSession
    now = dt.datetime.now(dt.timezone.utc)
    version = now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_path(base, version))
    record = spark.createDataFrame([(version, now.replace(tzinfo=None))], "version string, committed_at timestamp")
    record.coalesce(1).write.mode("append").json(_commit_log(base))
    return version


def current_version(spark: SparkSession, base: str) -> str | None:
    try:
        log = spark.read.schema("version string, committed_at timestamp").json(_commit_log(base))
    except AnalysisException:
        return None
    row = log.agg(F.max_by("version", F.struct("committed_at", "version")).alias("v")).first()
    return row["v"] if row else None


def read_current(spark: SparkSession, base: str) -> DataFrame:
    version = current_version(spark, base)
    if version is None:
        raise FileNotFoundError(f"no committed version under {base}")
    return spark.read.parquet(version_path(base, version))


def publish(df: DataFrame, base: str, partition_by: list[str] | None = None) -> DataFrame:
    """Make ``df`` the current version of the table at ``base`` and return what was written."""
    version = write_version(df, base, partition_by)
    return df.sparkSession.read.parquet(version_path(base, version)).select(df.columns)
