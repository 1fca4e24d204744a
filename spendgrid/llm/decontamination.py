"""Benchmark passages in training documents, found by a prefix-filtered join.

Every run of ten benchmark words is a window.  To occur in a document, a window
must occur with all of its shingles, so its rarest one is enough to look for:
shingles are ordered by how often the corpus has them, and only the first of
each window is joined with the documents' shingles.  A match fixes where the
window would lie; if that is inside the document, its words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendgrid.llm.sharing import share
from spendgrid.llm.staging import stage
from spendgrid.llm.words import Words, byte_table, scan, slices, span_hash

#: Words are digits, letters and everything beyond ASCII; capitals A-Z count as small letters.
_SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_FOLD = bytes(0x20 if b in _SEPARATORS else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
#: Memory for the benchmark windows that one pass over the documents compares, in each task and on the driver.
PASS_BYTES = 1 << 27
#: What a window takes besides its words: up to eight shingles with their places.
WINDOW_BYTES = 400
SHINGLE_WORDS = 3


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def benchmark_windows(items: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Every distinct window of the items: ``item`` (id as text) and ``words`` joined by single spaces."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item"], batch["text"]):
                words = plain_words((text or "").encode())
                rows += [(item, b" ".join(words[i:i + size])) for i in range(max(1, len(words) - size + 1)) if words]
            yield pd.DataFrame(rows, columns=["item", "words"])

    return items.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text")).mapInPandas(
        work, "item string, words binary").distinct()


class WindowIndex:
    """Windows by the hash of one shingle each, for lookups from whole batches of document words."""

    def __init__(self, windows: pd.DataFrame, size: int):
        self.words, self.items, self.size = windows["words"].tolist(), windows["item"].tolist(), size
        data = np.frombuffer(b"".join(self.words), np.uint8)
        found = scan(data, np.concatenate([[0], np.cumsum([len(w) for w in self.words])]).astype(np.int64), byte_table(_SEPARATORS, True))
        self.lengths = np.diff(found.bounds)
        sums = found.rolling()
        self.hashes = span_hash(sums, found.bounds[:-1], found.bounds[1:])
        #: All shingles of each window: shingle length, hash, window and place in the window.
        shingle = np.minimum(self.lengths, SHINGLE_WORDS)
        many = self.lengths - shingle + 1
        self.window = np.repeat(np.arange(len(self.words)), many)
        self.place = np.arange(len(self.window)) - np.repeat(np.cumsum(many) - many, many)
        begin = found.bounds[:-1][self.window] + self.place
        self.width = shingle[self.window]
        self.shingles = span_hash(sums, begin, begin + self.width)

    def keep_rarest(self, shingles: np.ndarray, counts: np.ndarray) -> None:
        """Keep one shingle of each window: the one that the corpus has least often, by the counts of sorted ``shingles``."""
        at = np.searchsorted(shingles, self.shingles)
        known = np.append(shingles, 0)[at] == self.shingles
        often = np.where(known & (at < len(shingles)), np.append(counts, 0)[at], 0)
        order = np.lexsort((self.place, often, self.window))
        first = order[np.unique(self.window[order], return_index=True)[1]]
        self.window, self.place, self.width, self.shingles = (x[first] for x in (self.window, self.place, self.width, self.shingles))

    def prepare(self) -> None:
        """Sort for lookups, with a small table of hash beginnings that turns most words away."""
        order = np.argsort(self.shingles, kind="stable")
        self.window, self.place, self.width, self.shingles = (x[order] for x in (self.window, self.place, self.width, self.shingles))
        self.shift = np.uint64(64 - max(16, int(len(order)).bit_length() + 4))
        self.seen = np.zeros(1 << (64 - int(self.shift)), bool)
        self.seen[self.shingles >> self.shift] = True

    def matches(self, found: Words, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexed shingles in the documents: (first word, row of the index), a pair for each row that matches."""
        at, rows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for width in np.unique(self.width).tolist():
            begin = np.arange(max(0, len(found.hashes) - width + 1))
            hashes = span_hash(sums, begin, begin + width)
            begin = np.flatnonzero(self.seen[hashes >> self.shift])
            low, high = (np.searchsorted(self.shingles, hashes[begin], side) for side in ("left", "right"))
            many = high - low
            row = np.repeat(low - (np.cumsum(many) - many), many) + np.arange(many.sum())
            right = self.width[row] == width
            at.append(np.repeat(begin, many)[right])
            rows.append(row[right])
        return np.concatenate(at), np.concatenate(rows)


def _shingle_counts(docs: DataFrame, text_col: str, index: WindowIndex) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of the index that the documents have, sorted, and how often they have each."""
    shared = share(docs.sparkSession, index)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, table = shared(), byte_table(_SEPARATORS, True)
        total = np.zeros(len(index.shingles), np.int64)
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                found = scan(data, offsets, table)
                total += np.bincount(index.matches(found, found.rolling())[1], minlength=len(total))
        # The same shingle of several windows is one entry: rows are sorted by shingle.
        hit = np.flatnonzero((total > 0) & np.append(True, index.shingles[1:] != index.shingles[:-1])[:len(total)])
        yield pa.RecordBatch.from_arrays([pa.array(index.shingles[hit].view(np.int64)), pa.array(total[hit])], names=["shingle", "n"])

    counts = docs.select(text_col).mapInArrow(work, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
    shingles = counts["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], counts["n"].to_numpy()[order]


def _find(docs: DataFrame, id_col: str, text_col: str, index: WindowIndex) -> DataFrame:
    """Per document: id, text key, number of words, merged spans of hit words, and ids of occurring items."""
    shared = share(docs.sparkSession, index)
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("text_key", T.LongType()), T.StructField("n_words", T.LongType()),
        T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))), T.StructField("items", T.ArrayType(T.StringType()))])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, table = shared(), byte_table(_SEPARATORS, True)
        for batch in batches:
            for row, end, data, offsets in slices(batch.column(2)):
                found = scan(data, offsets, table)
                spans, items = [[] for _ in range(end - row)], [set() for _ in range(end - row)]
                sums = found.rolling()
                at, rows = index.matches(found, sums)
                window = index.window[rows]
                start = at - index.place[rows]
                stop = start + index.lengths[window]
                text = np.searchsorted(found.bounds, at, "right") - 1
                inside = (start >= found.bounds[text]) & (stop <= found.bounds[text + 1])
                start, stop, window, text = start[inside], stop[inside], window[inside], text[inside]
                same = span_hash(sums, start, stop) == index.hashes[window]
                for t, a, b, w in sorted(zip(*(x[same].tolist() for x in (text, start, stop, window)))):
                    words = data[found.starts[a]:found.starts[b - 1] + found.lengths[b - 1]].tobytes()
                    if b" ".join(plain_words(words)) != index.words[w]:
                        continue
                    first = int(found.bounds[t])
                    if spans[t] and a - first <= spans[t][-1][1]:
                        spans[t][-1][1] = max(spans[t][-1][1], b - first)
                    else:
                        spans[t].append([a - first, b - first])
                    if index.items[w] is not None:
                        items[t].add(index.items[w])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, end - row), batch.column(1).slice(row, end - row), pa.array(np.diff(found.bounds)),
                    pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array([sorted(i) for i in items], pa.list_(pa.string()))], names=schema.names)

    return docs.select(id_col, F.xxhash64(text_col).alias("text_key"), text_col).mapInArrow(work, schema)


def _merged_length(spans):
    """Words covered by spans that may overlap."""
    step = lambda s, x: F.struct((s["n"] + F.greatest(x[1] - F.greatest(x[0], s["end"]), F.lit(0))).alias("n"), F.greatest(s["end"], x[1]).alias("end"))
    return F.aggregate(F.array_sort(spans), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")), step, lambda s: s["n"])


def _search(docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, item_col: str, item_text_col: str, size: int) -> DataFrame:
    windows = benchmark_windows(benchmark, item_col, item_text_col, size)
    # Each pass takes a bounded share of the windows, so any benchmark fits into the tasks' memory.
    size_in_memory = windows.agg(F.sum(F.octet_length("words") + WINDOW_BYTES)).first()[0] or 0
    passes = max(1, -(-size_in_memory // PASS_BYTES))
    part = F.pmod(F.xxhash64("words"), F.lit(passes))
    found = None
    for number in range(passes):
        index = WindowIndex(windows.where(part == number).toPandas(), size)
        index.prepare()
        index.keep_rarest(*_shingle_counts(docs, text_col, index))
        index.prepare()
        more = _find(docs, id_col, text_col, index)
        if found is None:
            found = more
            continue
        more = more.where(F.size("spans") > 0).groupBy("text_key", "n_words").agg(
            F.first("spans").alias("more_spans"), F.first("items").alias("more_items"))
        found = found.join(more, ["text_key", "n_words"], "left").withColumns({
            "spans": F.concat("spans", F.coalesce("more_spans", F.array().cast("array<array<bigint>>"))),
            "items": F.array_sort(F.array_union("items", F.coalesce("more_items", F.array().cast("array<string>"))))}).drop("more_spans", "more_items")
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", size: int = 10) -> DataFrame:
    """Which words of each document belong to benchmark items.

    Returns for every row of ``docs``: its id, ``n_words``, ``n_hit`` (words inside an occurring window),
    ``spans`` of hit words as [first, end) pairs, ``items`` (sorted ids, as text, of items with occurring
    windows) and ``contaminated``.  A window is ``size`` consecutive words of an item, or the whole of a
    shorter one.  Documents of any length are searched whole.

    Null and empty texts have no words; repeated rows are answered once each.  An item with a null id marks
    words but isn't listed; repeated items count once.  An empty benchmark hits nothing.
    """
    found = _search(docs, benchmark, id_col, text_col, item_col, item_text_col, size)
    n_hit = _merged_length(F.col("spans"))
    return found.select(id_col, "n_words", n_hit.alias("n_hit"), "spans", "items", (F.size("spans") > 0).alias("contaminated"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", size: int = 10) -> DataFrame:
    """``docs`` without the rows that hold a window of a benchmark item; the others stay as they are."""
    found = _search(docs, benchmark, id_col, text_col, item_col, item_text_col, size)
    # Written out, the table has a known size, by which Spark chooses how to join it.
    leaked = stage(found.where(F.size("spans") > 0).select(F.col("text_key").alias("_leaked")).distinct(), "leaked-texts")
    return docs.join(leaked, F.xxhash64(docs[text_col]) == leaked["_leaked"], "left_anti")
