"""Best-fit-decreasing packing into fixed-width matrices of token ids.

Pieces of documents are placed from the longest to the shortest, each into the
fullest row that still has room for it.  A segment tree over the free space of
the open rows finds that row in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from spendgrid.llm.tokens import binary_column, default_vocabulary, token_chunks

#: Tokens packed together; bounds a task's memory.
CHUNK_TOKENS = 4_000_000


class FreeSpace:
    """Open rows by free space: a segment tree whose nodes count the rows below them."""

    def __init__(self, width: int):
        self.leaves = 1 << width.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(width + 1)]

    def _add(self, free: int, change: int) -> None:
        node = free + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        self._add(free, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (free space, row) of the fullest row with room for ``length``, if any has."""
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        free = node - self.leaves
        self._add(free, -1)
        return free, self.rows[free].pop()


def best_fit_decreasing(lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The row and the offset in it of each piece, and the number of rows; no piece may exceed ``width``."""
    row_of, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    space, rows = FreeSpace(width), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = space.take(length)
        if found is None:
            found, rows = (width, rows), rows + 1
        free, row = found
        row_of[piece], offset[piece] = row, width - free
        if free > length:
            space.put(free - length, row)
    return row_of, offset, rows


def pack_matrices(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                  width: int = 2048, end_id: int = 1, pad_id: int = 0) -> DataFrame:
    """Pack the tokens of all documents into matrix rows of ``width`` token ids, ready for training.

    Returns a row per sequence:

    - ``sequence_id``;
    - ``input_ids``: ``width`` unsigned little-endian 32-bit ids, padded with ``pad_id``;
    - ``position_ids``: ``width`` unsigned little-endian 16-bit positions, starting anew at 0 in each segment;
    - ``segment_ends``: cumulative segment lengths from 0 up to the number of tokens without padding;
    - ``segments``: for each segment the document's id and the segment's start in the document's tokens.

    A document longer than ``width`` is split into pieces of ``width`` tokens and a rest, so joining a
    document's segments by start gives its tokens back.  A null or empty text is the end token alone.
    Repeated rows are packed once each, rows with a null id like others.  No documents give no rows.
    """
    if width > 1 << 16:
        raise ValueError("positions are stored in 16 bits: width may be 65536 at most")
    path = vocabulary or default_vocabulary()
    id_type = docs.schema[id_col].dataType
    segment = T.StructType([T.StructField(id_col, id_type), T.StructField("start", T.LongType())])
    schema = T.StructType([
        T.StructField("sequence_id", T.LongType()), T.StructField("input_ids", T.BinaryType()),
        T.StructField("position_ids", T.BinaryType()), T.StructField("segment_ends", T.ArrayType(T.IntegerType())),
        T.StructField("segments", T.ArrayType(segment))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 40
        for keys, lengths, tokens in token_chunks(batches, path, end_id, CHUNK_TOKENS):
            many = -(-lengths // width)
            document = np.repeat(np.arange(len(lengths)), many)
            start = (np.arange(len(document)) - np.repeat(np.cumsum(many) - many, many)) * width
            piece = np.minimum(lengths[document] - start, width)
            row, offset, rows = best_fit_decreasing(piece, width)

            # Where each token goes: its piece's place in the matrix, plus its place in the piece.
            inside = np.arange(len(tokens)) - np.repeat(np.cumsum(piece) - piece, piece)
            target = np.repeat(row * width + offset, piece) + inside
            ids, positions = np.full(rows * width, pad_id, np.uint32), np.zeros(rows * width, np.uint16)
            ids[target], positions[target] = tokens, inside

            order = np.lexsort((offset, row))
            per_row = np.bincount(row, minlength=rows)
            edges = np.concatenate([[0], np.cumsum(per_row)])
            ends = np.insert(offset[order] + piece[order], edges[:-1], 0)
            pairs = pa.StructArray.from_arrays([keys.take(pa.array(document[order])), pa.array(start[order])], names=[id_col, "start"])
            for a in range(0, rows, 512):
                b = min(a + 512, rows)
                row_bytes = np.full(b - a, width)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(a, b) + next_id), binary_column(ids[a * width:b * width], row_bytes),
                    binary_column(positions[a * width:b * width], row_bytes),
                    pa.ListArray.from_arrays(pa.array((edges + np.arange(rows + 1))[a:b + 1] - edges[a] - a, pa.int32()),
                                             pa.array(ends[edges[a] + a:edges[b] + b], pa.int32())),
                    pa.ListArray.from_arrays(pa.array(edges[a:b + 1] - edges[a], pa.int32()), pairs.slice(edges[a], edges[b] - edges[a])),
                ], names=schema.names)
            next_id += rows

    return docs.select(id_col, text_col).mapInArrow(pack, schema)
