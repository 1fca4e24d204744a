"""The saved ledger: data files that are never changed, and a manifest of those that count.

The ledger lies in Parquet files by transaction year.  The manifest tells for each
file which source files it has rows of.  Loading an upload writes anew only the data
files with rows of the same name, adds the upload's rows as new files, and then
publishes a new manifest; until then, and after a stop, readers see the old state.
All other files stay as they are, so a load costs what it changes, not what is stored.

The manifest also names every upload that was loaded or set aside, so none is loaded
twice, and the parts of a daily summary by project and budget line.  Each load adds
the difference it makes to the summary.

The first state is a copy of the ledger table, once per entry.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendgrid.functions import money
from spendgrid.operators.ranking import rank_rows
from spendgrid.session import storage_dir, stored
from spendgrid.sources import snapshot, uploads
from spendgrid.sources.tables import LEDGER_COLUMNS, LEDGER_SCHEMA, files_stamp, read_ledger_table

SAVED_COLUMNS = LEDGER_COLUMNS + ["origin"]
SUMMARY_KEYS = ["project", "budget_line", "txn_date"]
#: Parts of the summary above which they are added up into one.
SUMMARY_PARTS = 20
#: Rows that one task adds up for the summary; more rows take more tasks, not larger ones.
SUMMARY_ROWS_PER_TASK = 500_000
#: Size of the table that tells which keys may occur elsewhere: two to this power, in words of 64 bits.
REPEAT_WORD_BITS = 20
#: Rows whose ids one task counts; a larger ledger takes more tasks, not larger ones.
IDS_PER_TASK = 250_000
#: Years whose files a task writes side by side; only rows of further years are sorted first.
OPEN_YEARS = 20
_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
#: Uploads write many saved rows anew, so the files are packed tighter than by default.
_CODEC = "zstd"

_MANIFEST = ("kind string, path string, source_file string, entries long, last_id long, "
             "upload_id long, uploaded_at timestamp, accepted boolean")
_ROWS, _FIRST, _SUMMARY, _UPLOAD = "rows", "first", "summary", "upload"
_FILE_SCHEMA = T.StructType([*LEDGER_SCHEMA.fields, T.StructField("origin", T.StringType()), T.StructField("txn_year", T.IntegerType())])


def _split(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose key may be among ``keys``, and rows whose key surely isn't; no row is shuffled.

    Each of ``keys`` sets one of 64 million bits.  A bit may stand for other keys too, so some rows of the first
    part have none of ``keys``.  The bits take at most a million words, however many keys there are.
    """
    place = F.xxhash64(*keys.columns)
    word = F.shiftrightunsigned(place, 64 - REPEAT_WORD_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    marks = keys.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    marked = rows.join(F.broadcast(marks), word == F.col("_word"), "left")
    among = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return marked.where(among).select(rows.columns), marked.where(~among).select(rows.columns)


def one_row_per_entry(ledger: DataFrame) -> DataFrame:
    """Drop the copies a rerun load appended.

    Rows sharing an ``entry_id`` are whole copies (same values in every column),
    so removing duplicate rows leaves one row per ``entry_id``.

    Few entries have copies, so whole rows are compared only where an id may occur
    again; the others are passed on as they are read.
    Counting the ids takes no more memory in a task when the ledger grows.
    """
    tasks = ledger.count() // IDS_PER_TASK + 1
    ids = ledger.select("entry_id").repartition(tasks, "entry_id").groupBy("entry_id").agg(F.count("*").alias("_rows"))
    again, once = _split(ledger, ids.where("_rows > 1").select("entry_id"))
    return once.union(again.distinct())


def _files(spark: SparkSession, base: str, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], _FILE_SCHEMA)
    return spark.read.schema(_FILE_SCHEMA).option("basePath", f"{base}/rows").parquet(*paths)


def _paths(manifest: DataFrame, kind: str) -> list[str]:
    return [r.path for r in manifest.where(F.col("kind") == kind).select("path").distinct().collect()]


def _entries(rows: DataFrame, kind: str) -> DataFrame:
    """``rows`` as manifest entries of one kind; columns that they lack are null."""
    schema = T._parse_datatype_string(_MANIFEST)
    have = {"kind": F.lit(kind), **{c: F.col(c) for c in rows.columns}}
    return rows.select(*(have.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields))


def _write_rows(rows: DataFrame, base: str) -> tuple[str, DataFrame]:
    """Write rows as new data files by year, and describe each file.

    Rows that come from files aren't shuffled: those of a source file stay in about as few files as they were in.
    Nor are they sorted by year, which would hold all rows of a task in memory or spill them to disk.
    """
    folder = f"{base}/rows/batch={uuid.uuid4().hex}"
    conf = rows.sparkSession.conf
    before = conf.get(_OPEN_FILES_CONF)
    conf.set(_OPEN_FILES_CONF, OPEN_YEARS)
    try:
        rows.select(*SAVED_COLUMNS, F.year("txn_date").alias("txn_year")).write.partitionBy("txn_year").option(
            "compression", _CODEC).parquet(folder)
    finally:
        conf.set(_OPEN_FILES_CONF, before)
    written = rows.sparkSession.read.schema(_FILE_SCHEMA).parquet(folder)
    described = written.groupBy(F.col("_metadata.file_path").alias("path"), "source_file").agg(
        F.count("*").alias("entries"), F.max("entry_id").alias("last_id"))
    return folder, _entries(described, _ROWS)


def summarize(rows: DataFrame) -> DataFrame:
    """Amount and number of entries per project, budget line and day; null is a value of its own."""
    return rows.groupBy(*SUMMARY_KEYS).agg(money.total("amount").cast(money.TOTAL_TYPE).alias("amount"), F.count("*").alias("entries"))


def _spread(rows: DataFrame, number: int) -> DataFrame:
    """``rows``, about ``number`` of them, in tasks of a bounded size that each have all rows of their summary keys."""
    return rows.repartition(number // SUMMARY_ROWS_PER_TASK + 1, *SUMMARY_KEYS)


def _changes(rows: DataFrame, sign: int) -> DataFrame:
    """What each row adds to the summary, or takes from it."""
    amount = F.coalesce(F.col("amount"), F.lit(0)) * sign
    return rows.select(*SUMMARY_KEYS, amount.cast(money.TOTAL_TYPE).alias("amount"), F.lit(sign).cast("long").alias("entries"))


def _added_up(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*SUMMARY_KEYS).agg(F.sum("amount").cast(money.TOTAL_TYPE).alias("amount"), F.sum("entries").alias("entries"))


def _write_summary(parts: DataFrame, base: str) -> DataFrame:
    path = f"{base}/summary/{uuid.uuid4().hex}"
    parts.write.option("compression", _CODEC).parquet(path)
    size = parts.sparkSession.read.parquet(path).count()
    return _entries(parts.sparkSession.createDataFrame([(path, size)], "path string, entries long"), _SUMMARY)


def _summary_parts(manifest: DataFrame) -> list[str]:
    """The parts of the summary, the largest first; each holds a project, budget line and day once."""
    parts = manifest.where(F.col("kind") == _SUMMARY).select("path", "entries").collect()
    return [p.path for p in sorted(parts, key=lambda p: -(p.entries or 0))]


def _manifest(spark: SparkSession, base: str) -> DataFrame:
    return snapshot.read_current(spark, f"{base}/manifest")


def open_ledger(spark: SparkSession, tables_dir: str) -> str:
    """The folder of the saved ledger that belongs to a ledger table; it is set up if there is none yet."""
    base = f"{storage_dir(spark)}/ledger/{files_stamp(spark, tables_dir, 'ledger_entries')}"
    if snapshot.current_version(spark, f"{base}/manifest") is None:
        entries = one_row_per_entry(read_ledger_table(spark, tables_dir)).withColumn("origin", F.lit("stored"))
        folder, described = _write_rows(entries, base)
        first = _entries(spark.createDataFrame([(folder,)], "path string"), _FIRST)
        saved = spark.read.schema(_FILE_SCHEMA).parquet(folder)
        summary = _write_summary(summarize(_spread(saved, saved.count())), base)
        snapshot.write_version(described.union(first).union(summary), f"{base}/manifest")
    return base


def first_rows(spark: SparkSession, base: str) -> DataFrame:
    """The ledger as it was before any upload: the table it was set up from, once per entry."""
    return _files(spark, base, _paths(_manifest(spark, base), _FIRST)).select(*SAVED_COLUMNS)


def current_rows(spark: SparkSession, base: str) -> DataFrame:
    """The ledger with all uploads loaded so far.

    ``txn_year`` comes last.  Filters on it skip the other years' files.
    """
    return _files(spark, base, _paths(_manifest(spark, base), _ROWS)).select(*SAVED_COLUMNS, "txn_year")


def current_summary(spark: SparkSession, base: str) -> DataFrame:
    """Spend and number of entries per project, budget line and day of the current rows.

    Only what later parts may change is added up; the rest of the largest part is passed on as it is read.
    Operators that only add up amounts take it in place of the ledger and give the same rows.
    """
    largest, *others = _summary_parts(_manifest(spark, base))
    summary = spark.read.parquet(largest)
    if others:
        changes = spark.read.parquet(*others)
        changed, same = _split(summary, changes.select(*SUMMARY_KEYS))
        together = changed.union(changes)
        summary = same.union(_added_up(_spread(together, changes.count())))
    return summary.where("entries > 0")


def new_uploads(files: DataFrame, base: str) -> DataFrame:
    """Those of ``files`` (uploads) that were neither loaded nor set aside yet."""
    seen = _manifest(files.sparkSession, base).where(F.col("kind") == _UPLOAD).select(F.col("upload_id").alias("file_id"))
    return files.join(seen, "file_id", "left_anti")


def load_decoded(spark: SparkSession, base: str, raw: DataFrame) -> None:
    """Load decoded uploads: each name's latest accepted one takes the place of all other rows of that name.

    ``raw`` is a written table of uploads not loaded yet.  Uploads older than the one already loaded under
    their name change nothing.  New rows get ``entry_id`` values above all others: a range for each file, in
    the order of ``file_id``.
    """
    manifest = _manifest(spark, base)
    seen = raw.where("row_num is null").select(F.col("file_id").alias("upload_id"), "uploaded_at", F.col("file_name").alias("source_file"),
                                               (F.col("status") == uploads.LOADED).alias("accepted"))
    if seen.isEmpty():
        return
    order = F.struct("uploaded_at", "upload_id")
    loaded = manifest.where((F.col("kind") == _UPLOAD) & F.col("accepted")).groupBy("source_file").agg(F.max(order).alias("before"))
    latest = (seen.where("accepted").groupBy("source_file").agg(F.max(order).alias("latest")).join(loaded, "source_file", "left")
              .where(F.col("before").isNull() | (F.col("latest") > F.col("before"))).select("source_file", F.col("latest.upload_id").alias("file_id")))

    # Once written, the table's size is known, so the saved rows aren't shuffled to meet the names that are replaced.
    replaced = stored(manifest.where(F.col("kind") == _ROWS).join(latest, "source_file", "left_semi").select("path", "source_file", "entries"), "replaced-files")
    touched, names = replaced.select("path").distinct(), replaced.select("source_file").distinct()
    old = _files(spark, base, [r.path for r in touched.collect()])
    fresh = uploads.typed_rows(raw).join(latest.select("file_id"), "file_id", "left_semi")
    files = rank_rows(fresh.groupBy("file_id").agg(F.max("row_num").alias("_rows")), [("file_id", False)],
                      value="_rows", running_col="_last", running_type="long")
    last_id = manifest.agg(F.coalesce(F.max("last_id"), F.lit(0))).first()[0]
    added = fresh.join(files.select("file_id", (F.col("_last") - F.col("_rows")).alias("_before")), "file_id").select(
        (F.lit(last_id) + F.col("_before") + F.col("row_num")).cast("long").alias("entry_id"), F.col("file_name").alias("source_file"),
        "row_num", "project", "expense", "budget_line", "amount", "txn_date", "vendor", "start_date", "end_date",
        F.col("uploaded_at").alias("loaded_at"), F.lit("upload").alias("origin"))
    together = added.repartitionByRange(F.year("txn_date"), "source_file")
    _, described = _write_rows(old.join(names, "source_file", "left_anti").select(*SAVED_COLUMNS).union(together), base)

    change = _changes(added, 1).union(_changes(old.join(names, "source_file", "left_semi"), -1))
    size = raw.count() + (replaced.agg(F.sum("entries")).first()[0] or 0)
    parts = _summary_parts(manifest)
    if len(parts) >= SUMMARY_PARTS:
        whole = spark.read.parquet(*parts)
        change, size = whole.union(change), size + whole.count()
    summary = _write_summary(_added_up(_spread(change, size)), base)
    kept = manifest.join(touched, "path", "left_anti").select(*manifest.columns)
    if len(parts) >= SUMMARY_PARTS:
        kept = kept.where(F.col("kind") != _SUMMARY)
    snapshot.write_version(kept.union(described).union(summary).union(_entries(seen, _UPLOAD)), f"{base}/manifest")
