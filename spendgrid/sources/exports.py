"""Downloads: the ledger as headed CSV, and the spending tree as JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

#: Rows of a CSV part, at most.
PART_ROWS = 250_000

# Options that keep text exactly as it is: no trimming, quotes doubled, nulls empty.
CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text: decimals plain, dates ``yyyy-MM-dd``, timestamps with microseconds in UTC.

    Timestamps are shifted from the session time zone to UTC before formatting,
    so the text does not depend on the session setting.
    """
    session_tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = F.date_format(F.to_utc_timestamp(c, session_tz), TIMESTAMP_TEXT)
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif not isinstance(f.dataType, T.StringType):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of UTF-8 CSV parts that, joined in name order, are one file with one header line.

    Quoted cells may hold line breaks, so a part is read by one task; parts of ``PART_ROWS`` rows keep that task small.
    """
    text = as_text(df)
    # Spark names the parts by their place in the union, so the header line comes first.
    header = df.sparkSession.createDataFrame([tuple(text.columns)], text.schema)
    header.union(text).write.mode("errorifexists").options(**CSV_OPTIONS).option("maxRecordsPerFile", PART_ROWS).csv(path)


_EMPTY_MARK = "\u0001empty\u0001"


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a folder of :func:`write_csv` back with every column as text (quoted line breaks allowed).

    An empty field is null and a quoted empty field (``""``) is the empty string,
    as they were written.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    raw = (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true")
           .option("emptyValue", _EMPTY_MARK).csv(path))
    raw = raw.where(F.array(*columns) != F.array(*map(F.lit, columns)))  # all but the header line
    return raw.select(*[F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) for c in columns])


def write_documents(docs: DataFrame, path: str, column: str = "doc") -> None:
    """Write one JSON document per line."""
    docs.select(column).write.mode("errorifexists").text(path)
