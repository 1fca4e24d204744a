"""Near copies of documents by SimHash fingerprints.

Fingerprints of 64 bits that differ in at most two bits are linked.  Candidates
come from the pigeonring principle: cut into a ring of segments, two such
fingerprints have a segment from which the differences, summed over the next
ones, never exceed a budget that grows in proportion to the segments passed.
While the budget is below one, the segments must be equal: these name a bucket.
The later budgets are checked on the pairs of a bucket before the full distance.

A bucket with very many fingerprints is compared through common neighbours
instead: fingerprints differ in at most two bits exactly if flipping at most one
bit in each can make them equal.  At most 65 fingerprints meet at one neighbour,
so no large group of pairs is ever listed, however many near copies lie close
together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendgrid.llm.components import connected_components
from spendgrid.llm.staging import stage

#: Segments in the ring of 64 bits.
SEGMENTS = 7
#: Fingerprints in a bucket up to which its pairs are compared one by one.
BUCKET = 256
#: Shingles whose bits are counted at once.
_BLOCK = 1 << 16


def fingerprint(text: bytes, words_per_shingle: int, seed: int = 42) -> int:
    """The SimHash of a text as an unsigned number: a bit is set if most shingles' XXH64 have it."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _BLOCK):
        ones += np.unpackbits(hashes[i:i + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3) -> DataFrame:
    """The fingerprint of every document, as a signed 64-bit ``fingerprint``; null and empty texts have 0."""
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("fingerprint", T.LongType())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            values = np.array([fingerprint(t.as_py() or b"", words_per_shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(work, schema)


def _ring(start: int, length: int) -> int:
    """The mask of ``length`` segments of the ring from ``start`` on, as a signed number."""
    edges = [64 * i // SEGMENTS for i in range(SEGMENTS + 1)]
    mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in ((start + k) % SEGMENTS for k in range(length)))
    return mask - (1 << 64) if mask >> 63 else mask


def _longest(budget: int, max_bits: int) -> int:
    """The most segments over which summed differences may not exceed ``budget``."""
    return max(n for n in range(1, SEGMENTS + 1) if n * max_bits // SEGMENTS == budget)


def _ring_masks(length: int) -> Column:
    return F.array(*(F.lit(_ring(start, length)) for start in range(SEGMENTS)))


def within_budgets(a: Column, b: Column, start: Column, max_bits: int) -> Column:
    """Whether the differences of two fingerprints stay within every budget on the ring from ``start`` on."""
    differ = a.bitwiseXOR(b)
    checks = [F.bit_count(differ.bitwiseAND(_ring_masks(_longest(n, max_bits))[start])) <= n for n in range(max_bits)]
    return reduce(Column.__and__, checks)


def _common_neighbours(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints ``f`` through values that both come to by flipping one bit or none."""
    flipped = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda b: F.col("f").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), b)))
    # With two bits, fingerprints meet at neighbours of both; with one, at one of the two itself.
    meeting = prints.select("f", F.explode(F.concat(F.array("f"), flipped)).alias("at"))
    groups = meeting.groupBy("at").agg(F.min("f").alias("a"), F.collect_set("f").alias("all")).where(F.size("all") > 1)
    if max_bits == 2:
        return groups.select("a", F.explode("all").alias("b"))
    return groups.select(F.col("at").alias("a"), F.explode("all").alias("b")).join(prints.select(F.col("f").alias("a")), "a", "left_semi")


def link_fingerprints(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links that connect all fingerprints differing in at most ``max_bits`` (1 or 2) bits: columns ``a`` and ``b``.

    ``distinct`` has one column of distinct signed 64-bit numbers.
    """
    if max_bits not in (1, 2):
        raise ValueError("fingerprints can be linked at 1 or 2 differing bits")
    equal = _ring_masks(_longest(0, max_bits))
    keyed = distinct.toDF("f").select("f", F.posexplode(equal).alias("start", "mask")).select("f", "start", F.col("f").bitwiseAND(F.col("mask")).alias("bits"))
    bucket = ["start", "bits"]
    sizes = keyed.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1")
    shared = stage(keyed.join(sizes, bucket), "simhash-buckets")
    few = shared.where(F.col("n") <= BUCKET)
    pairs = (few.select(*bucket, F.col("f").alias("a")).join(few.select(*bucket, F.col("f").alias("b")), bucket)
             .where((F.col("a") < F.col("b")) & within_budgets(F.col("a"), F.col("b"), F.col("start"), max_bits)).select("a", "b"))
    crowded = shared.where(F.col("n") > BUCKET).select("f").distinct()
    pairs = pairs.union(_common_neighbours(crowded, max_bits))
    return pairs.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).distinct()


def _grouped(docs: DataFrame, id_col: str, text_col: str, words_per_shingle: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of every document, and for each fingerprint ``f`` its ``group`` with the smallest id there."""
    prints = stage(fingerprints(docs, id_col, text_col, words_per_shingle), "fingerprints")
    classes = prints.groupBy(F.col("fingerprint").alias("f")).agg(F.min(id_col).alias("first"))
    linked = connected_components(link_fingerprints(classes.select("f"), max_bits))
    named = classes.join(linked, classes["f"] == linked["node"], "left").select("f", "first", F.coalesce("component", "f").alias("group"))
    smallest = named.groupBy("group").agg(F.min("first").alias("component_id"))
    return prints, stage(named.join(smallest, "group").select("f", "group", "component_id"), "simhash-groups")


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3,
                     max_bits: int = 2) -> DataFrame:
    """The group of near copies of every document: its id, ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits; a group holds all that
    links lead to, and is named by its smallest id.  A document without near copies is a group of its own.
    Null and empty texts have fingerprint 0 and are linked like any other.  Repeated rows stay; a row with a
    null id gets its group's smallest id.  Columns other than the two named are ignored.
    """
    prints, groups = _grouped(docs, id_col, text_col, words_per_shingle, max_bits)
    return prints.join(groups, prints["fingerprint"] == groups["f"]).select(id_col, "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id.

    Ties go to the text with the smaller fingerprint, then the smaller hash.  Of rows equal in id and text one
    stays; different texts under one id are different documents.  Null and empty texts are copies of each
    other.  Rows with a null id can't be told apart and all stay.  An empty table gives an empty one.
    """
    # The documents' own columns travel in one column, so that no name can clash.
    known = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("key"), F.xxhash64(text_col).alias("hash"), F.struct("*").alias("doc"))
    texts = known.select(F.struct("key", "hash").alias("row"), F.col(f"doc.{text_col}").alias("text"))
    prints, groups = _grouped(texts, "row", "text", words_per_shingle, max_bits)
    first = (prints.join(groups, prints["fingerprint"] == groups["f"]).groupBy("group")
             .agg(F.min(F.struct("row.key", "fingerprint", "row.hash")).alias("first")).select("first.key", "first.hash"))
    kept = known.join(stage(first, "first-copies"), ["key", "hash"], "left_semi").dropDuplicates(["key", "hash"])
    return kept.select("doc.*").unionByName(docs.where(F.col(id_col).isNull()))
