"""The documents that match a text's words best, found from the tops of impact lists.

A word's impact list holds the documents with it, those it counts most for first.
The Best Position Algorithm reads the lists of an item's words from the top.  Each
document met is scored at once, by direct access to its place in all other lists.
These places are remembered too: a list's best position is the end of its unbroken
run of known places, which may lie far below the last one read.  No unknown document
can score more than the sum of the impacts that follow the best positions, so the
search ends once this sum is strictly below the score of the last result wanted.

Documents are searched where they are stored.  A task indexes some of them at a
time, only by the words that items ask for, and keeps the best of all so far for
each item.  These lists are merged at the end.  Statistics cover all documents.

Words are compared by hashes of 64 bits (see ``words``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendgrid.llm.sharing import share
from spendgrid.llm.staging import stage
from spendgrid.llm.words import byte_table, scan, slices

#: Words of items that are searched at once; more items take another pass over the documents.
WORDS_PER_PASS = 1_000_000
#: Entries of the impact lists that a task holds at once.
ENTRIES = 4_000_000
#: Places first read from the top of each list; each further step reads twice as many.
FIRST_READ = 32

#: Everything in ASCII but digits and letters.
_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its length says."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


@dataclass
class Queries:
    """Items as runs of word numbers with their repeats; ``words`` are the sorted hashes that the numbers stand for."""

    keys: pa.Array
    bounds: np.ndarray
    terms: np.ndarray
    repeats: np.ndarray
    words: np.ndarray
    weights: np.ndarray


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = byte_table(_SEPARATORS, True)
    for batch in batches:
        for row, end, data, offsets in slices(batch.column(1)):
            found = scan(data, offsets, table)
            words = pa.ListArray.from_arrays(pa.array(found.bounds.astype(np.int32)), pa.array(found.hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), words], names=["item", "words"])


def _queries(items: DataFrame) -> Queries:
    rows = items.toArrow()
    lists = rows["words"].combine_chunks()
    sizes = np.asarray(lists.value_lengths()).astype(np.int64)
    words, number = np.unique(np.asarray(lists.flatten()).view(np.uint64), return_inverse=True)
    pairs, repeats = np.unique(np.repeat(np.arange(len(sizes)), sizes) * max(1, len(words)) + number, return_counts=True)
    owner, terms = np.divmod(pairs, max(1, len(words)))
    return Queries(rows["item"].combine_chunks(), np.searchsorted(owner, np.arange(len(sizes) + 1)), terms, repeats, words, np.zeros(len(words), np.int64))


def _entries(docs: DataFrame, queries: Queries) -> DataFrame:
    """Per document: ``id``, its number of words ``n``, and which words of the queries it has how often."""
    shared = share(docs.sparkSession, queries)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, table = shared().words, byte_table(_SEPARATORS, True)
        for batch in batches:
            for row, end, data, offsets in slices(batch.column(1)):
                found = scan(data, offsets, table)
                at = np.minimum(np.searchsorted(words, found.hashes), len(words) - 1)
                hit = np.flatnonzero(words[at] == found.hashes)
                pairs, times = np.unique(found.text_of_word()[hit] * len(words) + at[hit], return_counts=True)
                owner, terms = np.divmod(pairs, len(words))
                edges = pa.array(np.searchsorted(owner, np.arange(end - row + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, end - row), pa.array(np.diff(found.bounds)), pa.ListArray.from_arrays(edges, pa.array(terms.astype(np.int32))),
                    pa.ListArray.from_arrays(edges, pa.array(times))], names=["id", "n", "terms", "times"])

    return docs.mapInArrow(work, "id long, n long, terms array<int>, times array<long>")


class ImpactLists:
    """Some documents' entries, by document and by word with the greatest impact first."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        self.ids, self.terms, self.impacts = ids, terms, impacts
        self.doc = np.repeat(np.arange(len(ids)), sizes)
        self.starts, self.sizes = np.cumsum(sizes) - sizes, sizes
        self.order = np.lexsort((-impacts, terms))
        self.lists = np.searchsorted(terms[self.order], np.arange(n_terms + 1))
        self.place = np.empty(len(terms), np.int64)
        self.place[self.order] = np.arange(len(terms))
        self.slot = np.full(n_terms, -1)

    def search(self, terms: np.ndarray, repeats: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores and document ids, best first) with those of these documents that belong among them."""
        begin, end = self.lists[terms], self.lists[terms + 1]
        length = end - begin
        self.slot[terms] = np.arange(len(terms))
        # One more place for each list, never known, marks its end.
        flags = np.cumsum(length + 1) - (length + 1)
        unknown = np.ones(int((length + 1).sum()), bool)
        new = np.ones(len(self.ids), bool)
        position, read, step = np.zeros(len(terms), np.int64), 0, FIRST_READ
        while True:
            entries = self.order[_ranges(begin + np.minimum(read, length), np.clip(length - read, 0, step))]
            docs = np.unique(self.doc[entries])
            docs = docs[new[docs]]
            new[docs] = False
            if len(docs):
                entries = _ranges(self.starts[docs], self.sizes[docs])
                slot = self.slot[self.terms[entries]]
                entries, slot = entries[slot >= 0], slot[slot >= 0]
                unknown[flags[slot] + self.place[entries] - begin[slot]] = False
                first = np.flatnonzero(np.diff(self.doc[entries], prepend=-1))
                scores = np.add.reduceat(self.impacts[entries] * repeats[slot], first)
                good = scores > 0
                scores, ids = np.concatenate([best[0], scores[good]]), np.concatenate([best[1], self.ids[docs[good]]])
                top = np.lexsort((ids, -scores))[:k]
                best = scores[top], ids[top]
            for i, at in enumerate(position.tolist()):
                position[i] = at + unknown[flags[i] + at:flags[i] + length[i] + 1].argmax()
            more = position < length
            bound = (self.impacts[self.order[(begin + position)[more]]] * repeats[more]).sum()
            if not more.any() or len(best[0]) == k and bound < best[0][-1]:
                self.slot[terms] = -1
                return best
            read, step = read + step, 2 * step


def _search(entries: DataFrame, queries: Queries, item_type: T.DataType, n_docs: int, n_words: int, k: int) -> DataFrame:
    """The best documents of each task for each item."""
    shared = share(entries.sparkSession, queries)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared()
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries.keys)

        def add(held: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(held).combine_chunks()
            ids, n = rows["id"].to_numpy(), rows["n"].to_numpy()
            lists = rows["terms"].combine_chunks()
            sizes, terms = np.asarray(lists.value_lengths()).astype(np.int64), np.asarray(lists.flatten())
            times = np.asarray(rows["times"].combine_chunks().flatten())
            length = np.repeat(25 + 75 * n * n_docs // n_words, sizes)
            impacts = queries.weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length))
            index = ImpactLists(ids, sizes, terms, impacts, len(queries.words))
            for i, (a, b) in enumerate(zip(queries.bounds[:-1], queries.bounds[1:])):
                best[i] = index.search(queries.terms[a:b], queries.repeats[a:b], best[i], k)

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column(2).flatten())
            if size >= ENTRIES:
                add(held)
                held, size = [], 0
        if held:
            add(held)
        found = [len(scores) for scores, _ in best]
        yield pa.RecordBatch.from_arrays([
            queries.keys.take(pa.array(np.repeat(np.arange(len(best)), found))), *(pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in ([i for _, i in best], [s for s, _ in best]))],
            names=["item", "id", "score"])

    return entries.select("id", "n", "terms", "times").mapInArrow(work, T.StructType([
        T.StructField("item", item_type), T.StructField("id", T.LongType()), T.StructField("score", T.LongType())]))


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                     item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that match each item best: the item's id, ``rank`` from 1, the document's id and ``score``.

    Words are runs of digits, letters and non-ASCII characters; A to Z equal a to z.  A document scores for each
    word of the item, repeats included: more if few documents have the word, if it stands there often, and if the
    document is short.  Scores are whole numbers; equal ones are ranked by the smaller document id (an integer).

    Only scores above 0 count, so an item may have fewer results or none.  Null and empty texts have no words.
    Repeated documents are ranked one by one; those with a null id count in the statistics only.  An item is
    all different texts under its id; items with a null id are left out.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_col)
    asked = (items.where(F.col(item_col).isNotNull()).groupBy(F.col(item_col).alias("item"))
             .agg(F.array_join(F.array_sort(F.collect_set(item_text_col)), "\n").alias("text")))
    asked = stage(asked.mapInArrow(_item_words, T.StructType([asked.schema["item"], T.StructField("words", T.ArrayType(T.LongType()))])), "search-items")
    passes = max(1, -(-(asked.agg(F.sum(F.size("words"))).first()[0] or 0) // WORDS_PER_PASS))
    result = None
    for number in range(passes):
        queries = _queries(asked.where((F.pmod(F.xxhash64("item"), F.lit(passes)) == number) & (F.size("words") > 0)))
        if not len(queries.keys):
            continue
        entries = stage(_entries(texts, queries), "search-entries")
        n_docs, n_words = entries.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        # At most one row for each word of the items in this pass.
        having = entries.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        frequency = np.zeros(len(queries.words))
        frequency[having["term"].to_numpy()] = having["count"].to_numpy()
        queries.weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * frequency + 1))).astype(np.int64)
        found = _search(entries.where("id is not null and size(terms) > 0"), queries, asked.schema["item"].dataType, n_docs, n_words or 1, k)
        ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))).where(F.col("rank") <= k)
        part = ranked.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
        result = part if result is None else result.union(part)
    if result is None:
        return items.select(item_col, F.lit(0).alias("rank"), F.lit(0).cast("long").alias(id_col), F.lit(0).cast("long").alias("score")).where("false")
    return result
