"""A quality score for documents from word vectors and a small network.

Word vectors come from random indexing: every word has a fixed sparse random
vector, and a word's meaning is the sum of its neighbours' vectors over the whole
corpus.  Words share a table of fixed size by hash, so it stays small enough to
send to every task however large the corpus is.  A document is the mean of its
words' vectors; a two-layer network turns it into the probability of good
quality, and a temperature fitted on rows kept from training calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendgrid.llm.sharing import share
from spendgrid.llm.words import Words, byte_table, scan, slices

#: Rows of the word table, dimensions of a vector, and entries that are not zero in a word's random vector.
ROWS, DIMENSIONS, ENTRIES = 1 << 15, 32, 2
#: Neighbours on each side that count as context.
WINDOW = 2
#: Rows of the word table that are summed together.
_BLOCK = 256
#: Labelled documents that the network is fitted on, at most.
TRAINING_ROWS = 20_000

_TABLE = byte_table(b" \t\n\v\f\r")
_MARKS = np.zeros(256, bool)
_MARKS[[b for b in range(33, 127) if not chr(b).isalnum()]] = True


def _scan(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    found = scan(data, offsets, _TABLE, _MARKS)
    return found, (found.hashes % np.uint64(ROWS)).astype(np.int64)


def _random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the entries of each row's random vector."""
    rng = np.random.default_rng(11)
    return rng.integers(0, DIMENSIONS, (ROWS, ENTRIES)), rng.choice([-1.0, 1.0], (ROWS, ENTRIES))


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place, sign = _random_vectors()
    total = np.zeros(ROWS * DIMENSIONS)
    for batch in batches:
        for _, _, data, offsets in slices(batch.column(0), 1 << 20):
            found, row = _scan(data, offsets)
            text = found.text_of_word()
            cells, signs = [], []
            for step in range(1, WINDOW + 1):
                near = np.flatnonzero(text[step:] == text[:-step])
                for word, neighbour in ((row[near], row[near + step]), (row[near + step], row[near])):
                    cells.append((word[:, None] * DIMENSIONS + place[neighbour]).ravel())
                    signs.append(sign[neighbour].ravel())
            total += np.bincount(np.concatenate(cells), np.concatenate(signs), minlength=len(total))
    parts = total.reshape(-1, _BLOCK * DIMENSIONS)
    used = np.flatnonzero(parts.any(1))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([parts[b].astype(np.float32).tobytes() for b in used], pa.binary())], names=["block", "sums"])


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, part in zip(batch.column(0).to_pylist(), batch.column(1)):
            sums.setdefault(block, np.zeros(_BLOCK * DIMENSIONS))
            sums[block] += np.frombuffer(part.as_buffer(), np.float32)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], names=["block", "sums"])


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Vectors of length one for all rows of the word table, from every document's whole text."""
    schema = "block long, sums binary"
    parts = docs.select(text_col).mapInArrow(_count_contexts, schema).repartition("block").mapInArrow(_add_blocks, schema)
    table = np.zeros((ROWS // _BLOCK, _BLOCK * DIMENSIONS))
    for row in parts.collect():  # ROWS x DIMENSIONS numbers, however large the corpus
        table[row.block] = np.frombuffer(row.sums)
    table = table.reshape(ROWS, DIMENSIONS)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(data: np.ndarray, offsets: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """A row of features for each text.

    The mean of its word vectors, that mean's length, how alike neighbouring words are, and the text's length.
    """
    found, row = _scan(data, offsets)
    many = np.diff(found.bounds)
    mean, alike = np.zeros((len(many), DIMENSIONS)), np.zeros(len(many))
    full = np.flatnonzero(many)
    if len(full):
        words = vectors[row]
        mean[full] = np.add.reduceat(words, found.bounds[full], axis=0) / many[full, None]
        next_word = np.append(np.einsum("ij,ij->i", words[:-1], words[1:]), 0.0)
        next_word[found.bounds[full + 1] - 1] = 0.0  # a text's last word has no neighbour
        alike[full] = np.add.reduceat(next_word, found.bounds[full]) / many[full]
    return np.column_stack([mean, np.linalg.norm(mean, axis=1), alike, np.log1p(many)])


@dataclass
class Network:
    """Two layers over standardised features, and the temperature that divides the output."""

    mean: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float = 1.0

    def _hidden(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.tanh(np.column_stack([x, np.ones(len(x))]) @ self.first), np.ones(len(x))])

    def score(self, features: np.ndarray) -> np.ndarray:
        logits = self._hidden((features - self.mean) / self.scale) @ self.second / self.temperature
        return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def fit(features: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 7) -> Network:
    """Fit the network with Adam, then its temperature on a tenth of the rows kept from training."""
    rng = np.random.default_rng(seed)
    net = Network(features.mean(0) if len(features) else np.zeros(features.shape[1]), features.std(0) + 1e-6 if len(features) else np.ones(features.shape[1]),
                  rng.normal(0, 0.2, (features.shape[1] + 1, hidden)), np.zeros(hidden + 1))
    order = rng.permutation(len(labels))
    kept, used = order[:len(order) // 10], order[len(order) // 10:]
    x, y = (features - net.mean) / net.scale, labels.astype(float)
    weights = [net.first, net.second]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(used), max(1, len(used) // 128)):
            if not len(batch):
                continue
            step += 1
            h = net._hidden(x[batch])
            slope = (1 / (1 + np.exp(-np.clip(h @ net.second, -50, 50))) - y[batch]) / len(batch)
            back = np.outer(slope, net.second[:-1]) * (1 - h[:, :-1] ** 2)
            slopes = [np.column_stack([x[batch], np.ones(len(batch))]).T @ back + 1e-4 * net.first, h.T @ slope + 1e-4 * net.second]
            for w, g, (m, v) in zip(weights, slopes, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.005 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    if len(kept):
        logits = net._hidden(x[kept]) @ net.second
        choices = np.geomspace(0.25, 8, 61)
        net.temperature = float(min(choices, key=lambda t: np.logaddexp(0, np.where(y[kept] > 0.5, -logits, logits) / t).sum()))
    return net


def training_rows(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, limit: int) -> DataFrame:
    """Up to ``limit`` labelled documents, picked by a hash of their id: ``text`` and ``label``.

    A document with contradicting labels has the more frequent one, or is left out on a tie.
    """
    agreed = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("key"))
              .agg(F.avg(F.col(label_col).cast("double")).alias("label")).where("label != 0.5"))
    picked = agreed.orderBy(F.xxhash64("key"), "key").limit(limit)
    # ``limit`` rows of an id and a number: small enough to send to every task.
    return docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).join(F.broadcast(picked), "key").select("text", (F.col("label") > 0.5).alias("label"))


def score_documents(docs: DataFrame, labelled: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "quality", training_limit: int = TRAINING_ROWS, score_col: str = "quality_score") -> DataFrame:
    """``docs`` with the probability of good quality in ``score_col``.

    Word vectors are learned from all of ``docs``.  The network is fitted on documents of ``labelled`` that
    ``labels`` marks with 0 or 1, ``training_limit`` at most.  Scores depend on the text alone.

    All rows and columns stay, repeated rows included; an existing ``score_col`` is replaced.  Null and empty
    texts are scored as texts without words.  Without any labels every score is 0.5.
    """
    spark = docs.sparkSession
    vectors = word_vectors(docs, text_col)
    shared = spark.sparkContext.broadcast(vectors)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in slices(batch.column(0)):
                x = pool(data, offsets, shared.value)
                yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), batch.column(1).slice(row, end - row)], names=["x", "label"])

    rows = training_rows(labelled, labels, id_col, text_col, label_col, training_limit)
    rows = rows.mapInArrow(features, "x array<double>, label boolean").toPandas()
    x = np.stack(rows["x"].to_list()) if len(rows) else np.zeros((0, DIMENSIONS + 3))
    order = np.lexsort(x.T)  # the same network whatever order the rows arrive in
    network = share(spark, fit(x[order], rows["label"].to_numpy(bool)[order]))

    schema = T.StructType([f for f in docs.schema if f.name != score_col] + [T.StructField(score_col, T.DoubleType())])
    names = [f.name for f in schema][:-1]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = network()
        for batch in batches:
            texts = batch.column(names.index(text_col))
            scores = [model.score(pool(data, offsets, shared.value)) for _, _, data, offsets in slices(texts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *scores]))], names=schema.names)

    return docs.select(*names).mapInArrow(score, schema)
