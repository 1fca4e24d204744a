"""Removal of long passages that stand in the corpus more than once, by recompression.

A document's words are parsed in rounds.  Each round names every run of equal
symbols, then every pair whose first symbol is marked left and second right, by
hashes of what they consist of.  So names are the same throughout the corpus, and
whether symbols join depends on their neighbours alone: a passage that repeats is
parsed alike everywhere, except near its ends.

Every symbol therefore has a zone, the words that its parse depends on.  Each
window of words is represented by one symbol of the highest round whose zone lies
inside the window, always the same for the same words.  Windows whose symbol is
unique are unique.  The others are verified: first by the whole stretch of words
that share a symbol, then, where those differ, window by window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendgrid.llm.staging import stage
from spendgrid.llm.words import Words, byte_table, mix, scan, slices, span_hash

ROUNDS = 3
_TABLE = byte_table(b" \t\n\v\f\r")
_RUN, _PAIR, _ORDER, _SECOND = (np.uint64(x) for x in (0xA24BAED4963EE407, 0x9FB21C651E98DF25, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
_TEXT = ["text_key", "text_bytes"]


@dataclass
class Symbols:
    """Symbols in text order: name, text, and the zone [low, high) of words that each depends on.

    A zone that depends on an end of the text reaches beyond it, so no window holds it.
    """

    name: np.ndarray
    text: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def widened(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each symbol's zone joined with that of the one before (low) and after it (high)."""
        low, high = bounds[self.text] - 1, bounds[self.text + 1] + 1
        same = self.text[1:] == self.text[:-1]
        low[1:][same] = self.low[:-1][same]
        high[:-1][same] = self.high[1:][same]
        return low, high


def join_runs(s: Symbols, bounds: np.ndarray) -> Symbols:
    """Replace every run of equal symbols by one."""
    first = np.flatnonzero(np.append(True, (s.name[1:] != s.name[:-1]) | (s.text[1:] != s.text[:-1])))
    length = np.diff(first, append=len(s.name))
    low, high = s.widened(bounds)
    name = np.where(length > 1, mix(s.name[first] * _RUN + length.astype(np.uint64)), s.name[first])
    return Symbols(name, s.text[first], low[first], high[first + length - 1])


def join_pairs(s: Symbols, bounds: np.ndarray, number: int) -> Symbols:
    """Replace every left symbol and the right one after it by one; ``number`` varies which are left."""
    left = (mix(s.name + np.uint64(number) * _PAIR) & np.uint64(1)).astype(bool)
    joined = np.append(left[:-1] & ~left[1:] & (s.text[1:] == s.text[:-1]), False)
    low, high = s.widened(bounds)
    name = s.name.copy()
    at = np.flatnonzero(joined)
    name[at] = mix(name[at] * _PAIR ^ (name[at + 1] + _RUN))
    # A left symbol can't join the one before, nor a right one the one after, whatever these are.
    low, high = np.where(left, s.low, low), np.where(left, high, s.high)
    keep = np.append(True, ~joined[:-1])
    return Symbols(name[keep], s.text[keep], low[keep], high[keep])


def _smallest(order: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Position of the smallest value in each non-empty range of ``order``, the leftmost of equal ones."""
    level = (order & ~np.uint64(0xFFFFFFFF)) | np.arange(len(order), dtype=np.uint64)
    out = np.zeros(len(first), np.int64)
    width = 1
    many = end - first
    while len(level):
        now = np.flatnonzero((many >= width) & (many < 2 * width))
        out[now] = (np.minimum(level[first[now]], level[end[now] - width]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        if not (many >= 2 * width).any():
            break
        level = np.minimum(level[:-width], level[width:])
        width *= 2
    return out


def window_symbols(found: Words, sums: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of ``size`` words: first word, key of the representing symbol, and that symbol's place."""
    text = found.text_of_word()
    place = np.arange(len(text))
    rounds = [Symbols(found.hashes, text, place, place + 1)]
    for number in range(1, ROUNDS + 1):
        rounds.append(join_pairs(join_runs(rounds[-1], found.bounds), found.bounds, number))
    start = np.flatnonzero(found.bounds[text + 1] - place >= size)
    key, symbol = np.zeros(len(start), np.uint64), np.zeros(len(start), np.int64)
    todo = np.arange(len(start))
    for number in range(ROUNDS, -1, -1):
        s = rounds[number]
        first, end = np.searchsorted(s.low, start[todo]), np.searchsorted(s.high, start[todo] + size, "right")
        has = end > first
        at, now = _smallest(mix(s.name ^ _ORDER), first[has], end[has]), todo[has]
        key[now] = mix(s.name[at] ^ span_hash(sums, s.low[at], s.high[at])) + np.uint64(number)
        symbol[now] = at * (ROUNDS + 1) + number
        todo = todo[~has]
        if not len(todo):
            break
    return start, key, symbol


def _stretches(size: int):
    """Rows for runs of windows with the same key: key, hash of all their words, text, first window, windows, places."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in slices(batch.column(2)):
                found = scan(data, offsets, _TABLE)
                sums = found.rolling()
                start, key, symbol = window_symbols(found, sums, size)
                if not len(start):
                    continue
                begin = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (start[1:] != start[:-1] + 1)))
                many = np.diff(begin, append=len(start))
                first, last = start[begin], start[begin + many - 1]
                moved = np.append(False, symbol[1:] != symbol[:-1])
                moved[begin] = False
                text = np.searchsorted(found.bounds, first, "right") - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array(key[begin].view(np.int64)), pa.array(span_hash(sums, first, last + size).view(np.int64)),
                    batch.column(0).take(pa.array(text + row)), batch.column(1).take(pa.array(text + row)),
                    pa.array((first - found.bounds[text]).astype(np.int32)), pa.array(many.astype(np.int32)),
                    pa.array(1 + np.logical_or.reduceat(moved, begin).astype(np.int32))],
                    names=["key", "stretch", *_TEXT, "first", "many", "places"])
    return work


def _windows(size: int):
    """Two hashes of every window that is to be verified, with its text, place and weight."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            opened = batch.column(3)
            for row, end, data, offsets in slices(batch.column(2)):
                found = scan(data, offsets, _TABLE)
                again = Words(mix(found.hashes ^ _SECOND), found.starts, found.lengths, found.bounds, data)
                part = opened.slice(row, end - row)
                text = np.repeat(np.arange(end - row), np.asarray(part.value_lengths()))
                rows = part.flatten()
                first, many, weight = (rows.field(n).to_numpy() for n in ("first", "many", "weight"))
                of = np.repeat(np.arange(len(rows)), many)
                window = first[of] + np.arange(len(of)) - np.repeat(np.cumsum(many) - many, many)
                begin = found.bounds[text[of]] + window
                yield pa.RecordBatch.from_arrays([
                    pa.array(span_hash(found.rolling(), begin, begin + size).view(np.int64)), pa.array(span_hash(again.rolling(), begin, begin + size).view(np.int64)),
                    batch.column(0).take(pa.array(text[of] + row)), batch.column(1).take(pa.array(text[of] + row)),
                    pa.array(window.astype(np.int32)), pa.array(weight[of].astype(np.int32))], names=["a", "b", *_TEXT, "window", "weight"])
    return work


def _remove(size: int, names: list[str]):
    """Remove repeated words from texts that need no more verification; pass the others on unchanged."""
    def settle(text: bytes, rows: list[dict] | None) -> tuple[int, int, bytes]:
        words = text.split()
        if not rows:
            return len(words), 0, b" ".join(words)
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, [r["first"] for r in rows], 1)
        np.add.at(edge, [r["first"] + r["many"] - 1 + size for r in rows], -1)
        kept = np.cumsum(edge[:-1]) == 0
        return len(words), int(len(words) - kept.sum()), b" ".join(compress(words, kept.tolist()))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, known, opened in zip(batch.column(3).cast(pa.large_binary()), batch.column(4), batch.column(5)):
                text = text.as_py() or b""
                out.append((None, None, text) if opened.is_valid else settle(text, known.as_py()))
            n_words, n_removed, kept = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:3], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()),
                *batch.columns[4:]], names=names)
    return work


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 35) -> DataFrame:
    """Remove every word inside a window of ``size`` words that also starts anywhere else in the corpus.

    Elsewhere may be in the same document, and windows are judged on the texts as given.  Words are what
    white space (ASCII) separates, taken as they are.  Returns for every row: its id, ``n_words``,
    ``n_removed`` and ``kept``, the remaining words joined by single spaces.

    Copies lose all windows, the first one included.  Null and empty texts have no words, and texts of fewer
    than ``size`` words lose none.  Repeated rows are copies of one another.  Other columns are ignored.
    """
    key = [F.xxhash64(text_col).alias("text_key"), F.octet_length(text_col).alias("text_bytes")]
    stretches = stage(docs.where(F.col(text_col).isNotNull()).select(*key, text_col).mapInArrow(
        _stretches(size), "key long, stretch long, text_key long, text_bytes int, first int, many int, places int"), "stretches")
    shared = stretches.groupBy("key").agg(F.sum("places").alias("places")).where("places > 1").select("key")
    stretches = stage(stretches.join(shared, "key", "left_semi").drop("places"), "shared-stretches")

    # A stretch that stands twice needs no more checks. Where one stands once, its windows are compared with
    # those of all stretches that share its symbol, each taken from one text only.
    here = F.struct(*_TEXT, "first")
    equal = stretches.groupBy("key", "stretch").agg(F.count("*").alias("copies"), F.min(here).alias("taken"))
    unsure = equal.groupBy("key").agg((F.min("copies") == 1).alias("unsure"))
    # Written out, the side with one row for each stretch lets Spark split the joins below where very many copies meet.
    judged = stretches.join(stage(equal.join(unsure, "key"), "judged-stretches"), ["key", "stretch"])
    open_here = F.col("unsure") & (F.col("taken") == here)
    by_text = judged.groupBy(*_TEXT).agg(
        F.collect_set(F.when(F.col("copies") > 1, F.struct("first", "many"))).alias("known"),
        F.collect_set(F.when(open_here, F.struct("first", "many", F.least("copies", F.lit(2)).cast("int").alias("weight")))).alias("opened"))
    by_text = by_text.withColumn("opened", F.when(F.size("opened") > 0, F.col("opened")))

    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("text_key", T.LongType()), T.StructField("text_bytes", T.IntegerType()),
        T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType()),
        *(T.StructField(n, by_text.schema[n].dataType) for n in ("known", "opened"))])
    remove = _remove(size, schema.names)
    joined = docs.select(F.col(id_col), *key, F.col(text_col).alias("kept")).join(by_text, _TEXT, "left")
    first = stage(joined.select(id_col, *_TEXT, "kept", "known", "opened").mapInArrow(remove, schema), "passages")

    left = first.where("opened is not null")
    windows = stage(left.select(*_TEXT, "kept", "opened").mapInArrow(
        _windows(size), "a long, b long, text_key long, text_bytes int, window int, weight int"), "windows")
    twice = stage(windows.groupBy("a", "b").agg(F.sum("weight").alias("n")).where("n > 1").select("a", "b"), "repeated-windows")
    repeated = (windows.where("weight = 1").join(twice, ["a", "b"], "left_semi").groupBy(*_TEXT)
                .agg(F.collect_set(F.struct(F.col("window").alias("first"), F.lit(1).alias("many"))).alias("more")))
    all_known = F.concat("known", F.coalesce("more", _none(by_text, "known")))
    second = left.join(repeated, _TEXT, "left").select(
        id_col, *_TEXT, "kept", all_known.alias("known"), _none(by_text, "opened", null=True).alias("opened")).mapInArrow(remove, schema)
    result = [id_col, "n_words", "n_removed", "kept"]
    return first.where("opened is null").select(*result).union(second.select(*result))


def _none(frame: DataFrame, column: str, null: bool = False) -> Column:
    """An empty list, or a null, of a column's type."""
    return (F.lit(None) if null else F.array()).cast(frame.schema[column].dataType)
