"""Intermediate tables in the folder that all executors share.

A staged table cuts a plan in two: later steps read files that survive the loss
of any executor, read only the columns they need, and give Spark the true size
of the data when it picks a join.  The folder is the one in
``spark.checkpoint.dir``; tables written by this process are removed when it ends.
"""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from spendgrid.session import work_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = f"{work_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    atexit.register(_remove, spark, path)
    return spark.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    """Remove a table this process wrote, if its session still runs."""
    if spark.sparkContext._jsc is not None:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
