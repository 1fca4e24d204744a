"""Session helpers: a local session for development, and the shared work folder."""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

STORAGE_CONF = "spendgrid.storage.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "spendgrid") -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, checkpoints and stream progress.

    It is ``spark.checkpoint.dir`` when the cluster names one, else the context's checkpoint folder.  A
    local session without either uses its warehouse folder; on a cluster that is an error, as executors
    would write to disks that the others can't read.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_spendgrid_work"
    return base.rstrip("/")


def storage_dir(spark: SparkSession) -> str:
    """The folder of tables that are kept: the saved ledger and the forecasts.

    Set ``spendgrid.storage.dir`` to a lasting shared folder; without it they lie in the work folder.
    """
    return (spark.conf.get(STORAGE_CONF, None) or work_dir(spark) + "/spendgrid/tables").rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared work folder."""
    return f"{work_dir(spark)}/spendgrid/{job}/run-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared work folder and read back; the table is removed when this process ends."""
    spark = df.sparkSession
    folder = run_folder(spark, job)
    df.write.option("maxRecordsPerFile", 0).parquet(folder)
    atexit.register(_remove_table, spark, folder)
    return spark.read.schema(df.schema).parquet(folder)


def _remove_table(spark: SparkSession, folder: str) -> None:
    if spark.sparkContext._jsc is not None:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
