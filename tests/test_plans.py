"""Plan shape: Python runs only to decode uploads, and windows over everything see only small inputs."""

import os
import re

import pytest

from spendgrid.plans.reference_sql import reference_sql

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

# Jobs whose unpartitioned windows see only small inputs: one row per day, month or fiscal quarter
# of the whole ledger (bounded by the calendar), or the few rows left after a top-k.
SMALL_WINDOWS = {"cumulative_spend", "cut_candidates", "cuts_needed_summary",
                 "spend_report_tables"}

BATCH_JOBS = sorted(n for n in reference_sql() if not n.startswith("stream_") and n != "dedupe_reloaded_entries")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ORDER_ONLY = re.compile(r"Window \[.*\], \[[^\[\]]*\b(ASC|DESC)\b[^\[\]]*\]$")
PARTITIONED = re.compile(r"Window \[.*\], \[[^\[\]]*\], \[[^\[\]]*\]$")


def global_windows(plan: str) -> list[str]:
    """Window operators without a partition list (they run in a single task).

    The ranking helper's offset window runs over one row per range slice, a
    table no larger than the partition count, and is not reported.
    """
    lines = [ln.strip() for ln in plan.splitlines()]
    return [ln for ln in lines if ORDER_ONLY.search(ln) and not PARTITIONED.search(ln)
            and not re.search(r"\], \[_slice#\d+ ASC NULLS FIRST\]$", ln)]


@pytest.fixture(scope="module")
def plan_tables(data_root):
    """Tables large enough that every ranked input is cut into several slices."""
    return os.path.join(data_root, "sf0.01")


def test_global_windows_are_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    one = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    keyed = spark.range(5).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    whole = spark.range(5).withColumn("s", F.sum("id").over(Window.partitionBy(F.col("id") % 2)))
    assert len(global_windows(_plan(one))) == 1
    assert global_windows(_plan(keyed)) == []
    assert global_windows(_plan(whole)) == []
