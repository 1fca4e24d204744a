"""Corpus jobs over stored tables: ``(spark, tables_dir) -> DataFrame``.

Each job applies one operator to its whole table and returns the result as ids,
counts and digests, so two runs can be compared without moving texts.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgrid.llm import (chat_snapshots, decontamination, filter_audit as audit, histogram_packing, lexical_search, line_dedup, main_text as pages,
                           matrix_packing, quality, repeated_passages as passages, simhash, token_counts, vector_codes)

#: Tokens above which a document doesn't fit into one training sequence.
TOKEN_LIMIT = 2048


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def sql(name: str) -> str:
    """A job's result restated as a DuckDB statement over the same tables."""
    return (resources.files("spendgrid.llm") / f"{name}.sql").read_text(encoding="utf-8")


def token_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as training matrices of 2048 token ids a row, packed best fit first."""
    return matrix_packing.pack_matrices(read(spark, tables_dir, "documents"))


def piece_digests(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in gapless sequences of up to 2048 tokens."""
    return piece_digests(histogram_packing.pack_documents(read(spark, tables_dir, "documents")))


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page as plain text, and its length in characters."""
    found = pages.extract_main_text(read(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def site_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages, and how many these were."""
    docs = read(spark, tables_dir, "documents")
    return line_dedup.drop_boilerplate(docs).select("doc_id", "source", "lines_dropped", "text")


def maximal_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged conversation that no longer one continues, as one training text."""
    return chat_snapshots.render_conversations(read(spark, tables_dir, "conversations"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without its words in passages of 35 words that stand elsewhere too."""
    left = passages.remove_repeated_passages(read(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in ten-word windows of benchmark items, and of which items."""
    found = decontamination.find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def held_out() -> Column:
    """Whether a document's label is kept for measuring the quality score: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality, learned from labels that aren't held out."""
    docs = read(spark, tables_dir, "documents")
    labels = read(spark, tables_dir, "labels").where(~held_out())
    scored = quality.score_documents(docs.select("doc_id", "text"), docs, labels)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of each document and the group of near copies it belongs to."""
    groups = simhash.near_copy_groups(read(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each embedding, how many others are nearly parallel to it, and the group that they form."""
    return vector_codes.near_vector_groups(read(spark, tables_dir, "embeddings"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes and tokens each document has, and whether it is too long for one sequence."""
    counted = token_counts.count_tokens(read(spark, tables_dir, "documents"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source in every order, and what of it was good or toxic."""
    return audit.audit_filters(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents whose words match each benchmark item best."""
    return lexical_search.search_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
