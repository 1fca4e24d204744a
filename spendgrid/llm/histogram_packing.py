"""Packing of documents into training sequences by their length histogram.

Shortest-pack-first: packs are opened for all tokens at once, lengths are placed
from the longest to the shortest, and each goes to the packs that hold least so
far.  Packs with equal contents are handled as one group with a count, so the
work depends on the number of lengths, not of documents.  Where the emptiest
pack is too full for a length, the document is cut to fill it and its rest is
placed later with the shorter ones.  No sequence is left with a gap.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from spendgrid.llm.tokens import binary_column, default_vocabulary, token_chunks

#: Tokens packed together; bounds a task's memory. Each chunk fills its sequences to the last token.
CHUNK_TOKENS = 4_000_000


def plan_packs(counts: np.ndarray, size: int) -> tuple[np.ndarray, int]:
    """Place ``counts[n]`` documents of each length n into packs of ``size`` tokens.

    Returns rows (length, first rank, documents, start in the document, tokens, first pack, offset in
    the pack) and the number of packs: the i-th document of a row goes to the i-th of its packs.
    What does not fill a whole pack gets packs whose sizes are powers of two.
    """
    total = int((np.arange(len(counts)) * counts).sum())
    sizes = [size] * (total >= size) + [1 << b for b in range(size.bit_length(), -1, -1) if total % size >> b & 1]
    groups, packs = [], 0
    for capacity in sizes:
        many = total // size if capacity == size and not packs else 1
        heapq.heappush(groups, (-capacity, packs, many, capacity))
        packs += many
    waiting: dict[int, list[tuple[int, int, int, int]]] = {n: [(n, 0, int(counts[n]), 0)] for n in np.flatnonzero(counts).tolist() if n}
    rows = []
    for length in range(len(counts) - 1, 0, -1):
        runs = waiting.pop(length, [])
        while runs:
            source, rank, documents, start = runs.pop()
            free, pack, many, capacity = heapq.heappop(groups)
            take, put = min(documents, many), min(length, -free)
            rows.append((source, rank, take, start, put, pack, capacity + free))
            if many > take:
                heapq.heappush(groups, (free, pack + take, many - take, capacity))
            if -free > put:
                heapq.heappush(groups, (free + put, pack, take, capacity))
            if documents > take:
                runs.append((source, rank + take, documents - take, start))
            if length > put:
                waiting.setdefault(length - put, []).append((source, rank, take, start + put))
    return np.array(rows, np.int64).reshape(-1, 7), packs


def place_documents(lengths: np.ndarray, size: int) -> tuple[np.ndarray, int]:
    """Cut and place documents: rows (document, start, tokens, sequence, offset) by document and start."""
    whole, rest = lengths // size, lengths % size
    order = np.argsort(rest, kind="stable")
    counts = np.bincount(rest, minlength=size)
    first = np.concatenate([[0], np.cumsum(counts)])
    counts[0] = 0
    plan, packs = plan_packs(counts, size)
    source, rank, take, start, put, pack, offset = plan.T
    row = np.repeat(np.arange(len(plan)), take)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(take) - take, take)
    document = order[first[source[row]] + rank[row] + nth]
    tails = np.stack([document, whole[document] * size + start[row], put[row], pack[row] + nth, offset[row]])
    document = np.repeat(np.arange(len(lengths)), whole)
    nth = np.arange(len(document)) - np.repeat(np.cumsum(whole) - whole, whole)
    full = np.stack([document, nth * size, np.full_like(nth, size), packs + np.arange(len(nth)), np.zeros_like(nth)])
    pieces = np.concatenate([tails, full], axis=1)
    return pieces[:, np.lexsort((pieces[1], pieces[0]))].T, packs + len(nth)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   size: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``size`` tokens.

    Returns a row per piece of a document: its id, ``start`` and ``length`` in the document's tokens,
    the tokens as unsigned little-endian 32-bit ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset``
    in the sequence.  Every token lies in exactly one piece, and pieces fill a sequence without gaps.

    A null or empty text is the end token alone.  Repeated rows are packed once each.  Rows with a null
    id are packed like others.  No documents give no rows.  Columns other than the two named are ignored.
    """
    path = vocabulary or default_vocabulary()
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 40
        for keys, lengths, tokens in token_chunks(batches, path, end_id, CHUNK_TOKENS):
            pieces, used = place_documents(lengths, size)
            document, start, length, sequence, offset = np.ascontiguousarray(pieces.T)
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(document)), pa.array(start), pa.array(length), binary_column(tokens, length),
                 pa.array(lengths[document]), pa.array(sequence + next_id), pa.array(offset)], names=schema.names)
            next_id += used

    return docs.select(id_col, text_col).mapInArrow(pack, schema)
