"""What each of five text filters removes, alone and after the others, in every order.

A document fails some of the filters.  It survives a set of filters if it fails
none of them; with five filters there are 32 sets, so a 32-bit word tells of each
set whether the document survives it.  Counting every bit of these words over a
part of the corpus gives the survivors of all sets at once, and each figure about
an order of filters is a difference of two such counts.

The bits are counted with carry-save adders: three words become a word of sums
and a word of carries, which count double, until one or two words of each weight
are left.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendgrid.llm.staging import stage

#: A: few words. B: few different words. C: many capitals. D: marks of code. E: a copy of another text.
FILTERS = "ABCDE"
#: For each set of failed filters (bit i: filter i), the word whose bit s tells whether set s is survived.
SURVIVED = np.array([sum(1 << kept for kept in range(1 << len(FILTERS)) if not kept & failed) for failed in range(1 << len(FILTERS))], np.uint32)

_CAPITALS = bytes(range(65, 91))
_MARKS = b"#$%&*|"
_CONTINUED = bytes(range(0x80, 0xC0))


def failed_alone(text: bytes) -> int:
    """Which of the filters A to D a text fails, as bits; blanks are space, tab and line breaks."""
    words = text.split()
    length = len(text.translate(None, _CONTINUED))
    few = len(words) < 200
    alike = 100 * len(set(words)) < 50 * len(words)
    loud = 100 * (len(text) - len(text.translate(None, _CAPITALS))) > 2 * length
    marked = len(text.translate(None, _MARKS)) < len(text)
    return few | alike << 1 | loud << 2 | marked << 3


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """In how many of the 32-bit words each bit is set."""
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c, rest = words[:third], words[third:2 * third], words[2 * third:3 * third], words[3 * third:]
            either = a ^ b
            carries.append(a & b | either & c)
            words = np.concatenate([either ^ c, rest])
        counts += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(0, dtype=np.int64)
        words = np.concatenate(carries) if carries else words[:0]
        weight *= 2
    return counts


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t.as_py() or b"" for t in batch.column(2).cast(pa.large_binary())]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), batch.column(1), pa.array([failed_alone(t) for t in texts], pa.int32()),
            pa.array([xxhash.xxh3_128_digest(t) for t in texts], pa.binary())], names=["id", "part", "failed", "digest"])


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per part and set of filters: how many documents of a batch survive, how many good and how many toxic ones."""
    for batch in batches:
        part = batch.column(0).dictionary_encode()
        words = SURVIVED[batch.column(1).to_numpy()]
        order = np.argsort(part.indices.to_numpy(), kind="stable")
        edges = np.searchsorted(part.indices.to_numpy()[order], np.arange(len(part.dictionary) + 1))
        chosen = [np.ones(len(words), bool), *(batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3))]
        counts = [np.concatenate([positional_popcount(words[rows][keep[rows]]) for rows in np.split(order, edges[1:-1])]) for keep in chosen] if len(words) else []
        if counts:
            parts = part.dictionary.take(pa.array(np.repeat(np.arange(len(part.dictionary)), 32)))
            yield pa.RecordBatch.from_arrays([parts, pa.array(np.tile(np.arange(32, dtype=np.int32), len(part.dictionary))), *map(pa.array, counts)],
                                             names=["part", "subset", "documents", "good", "toxic"])


def surviving_subsets(docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How many documents of each ``part`` survive each of the 32 sets of filters, among them ``good`` and ``toxic`` ones."""
    id_type = docs.schema[id_col].dataType
    judged = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text_col).mapInArrow(_judged, T.StructType([
        T.StructField("id", id_type), T.StructField("part", T.StringType()), T.StructField("failed", T.IntegerType()), T.StructField("digest", T.BinaryType())]))
    judged = stage(judged, "judged-texts")
    # One row for each different text, so that a text with very many copies is no hot key in the join below.
    first = judged.where("id is not null").groupBy("digest").agg(F.min("id").alias("id")).select("id", "digest", F.lit(True).alias("first"))
    known = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.col("id").isNotNull() & F.col("first").isNull()
    marked = judged.join(first, ["id", "digest"], "left").join(known, "id", "left").select(
        "part", (F.col("failed") + F.when(copy, 1 << FILTERS.index("E")).otherwise(0)).alias("failed"),
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
    counts = marked.mapInArrow(_survivors, "part string, subset int, documents long, good long, toxic long")
    return counts.groupBy("part", "subset").agg(*(F.sum(c).alias(c) for c in ("documents", "good", "toxic")))


def _orders() -> Column:
    """All orders of the filters, step by step: the filter applied, and the sets of filters before and after it."""
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            steps.append({"filter_order": "".join(order), "step": step, "own": own, "before": before})
            before |= own
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, before int>>")


def audit_filters(docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every part, order of the filters and step: what the step's filter removes and what others would have.

    Returns ``kept`` and ``removed`` documents, ``redundant`` ones (they fail the filter but are gone already),
    ``unique_fails`` (they fail this filter alone), ``good_lost`` and ``toxic_lost`` (removed documents that
    ``labels`` marks with quality 1 or toxic 1), and ``shapley``: what the filter removes, summed over all orders.

    A null text is empty; a null part is the part ''.  A text is a copy if a row with a smaller id has the same
    one, in any part; rows with a null id and repeated rows are no copies of each other.  If labels repeat an id,
    any of them counts.  Other columns are ignored.  No documents give no rows.
    """
    every = (1 << len(FILTERS)) - 1
    survivors = surviving_subsets(docs, labels, part_col, id_col, text_col).groupBy("part").agg(
        F.array_sort(F.collect_list(F.struct("subset", "documents", "good", "toxic"))).alias("left"))
    steps = survivors.select("part", "left", F.explode(_orders()).alias("at")).select("part", "left", "at.*")
    left = lambda subset, label="documents": F.col("left")[subset][label]
    before, own = F.col("before"), F.col("own")
    after = before.bitwiseOR(own)
    removed = left(before) - left(after)
    audited = steps.select(
        "part", "filter_order", "step", left(after).alias("kept"), removed.alias("removed"), (left(F.lit(0)) - left(own) - removed).alias("redundant"),
        (left(F.lit(every) - own) - left(F.lit(every))).alias("unique_fails"), (left(before, "good") - left(after, "good")).alias("good_lost"),
        (left(before, "toxic") - left(after, "toxic")).alias("toxic_lost"), "own")
    return audited.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")
