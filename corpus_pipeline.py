"""From raw documents to packed training sequences, in stages that are written out one by one.

Each stage takes ``(spark, docs, tables_dir)``.  All but the last return the columns of ``docs``.  Texts may have
any length, other columns any value, and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgrid.llm import decontamination, histogram_packing, line_dedup, quality, simhash
from spendgrid.llm.jobs import held_out, read
from spendgrid.llm.staging import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely of poor quality than of good.

    A null text is judged as an empty one.  Rows are judged one by one, so repeated ones go or stay together.
    """
    labels = read(spark, tables_dir, "labels").where(~held_out())
    scored = quality.score_documents(docs, docs, labels, score_col="_quality")
    return scored.where("_quality >= 0.5").select(docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that a source repeats on many of its pages.

    All rows stay, repeated ones too.  Null texts, and texts without a source, are left as they are.
    """
    cleaned = line_dedup.drop_boilerplate(docs, dropped_col="_dropped")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are at most two bits apart: the one with the smallest id.

    Null and empty texts are copies of each other, and repeated rows are copies.  Different texts under one id
    are different documents.  Rows with a null id all stay.
    """
    return simhash.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item.

    Null and empty texts hold none and stay, as do repeated rows.
    """
    return decontamination.drop_leaks(docs, read(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents in gapless sequences of up to 2048.

    A null or empty text is its end token alone.  Repeated rows are packed once each.
    """
    return histogram_packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written and read again by the next stage."""
    docs = read(spark, tables_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
