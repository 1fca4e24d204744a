"""Near copies among embeddings, found with binary codes of randomly rotated vectors.

A vector is rotated at random and only the signs are kept, with one correction
factor: the inner product of the vector with its own code.  Dividing by it makes
the inner product of a code with another vector an unbiased estimate of the two
vectors' cosine, whose error has a known bound.  Pairs whose estimate stays below
the threshold by more than that bound are done; the others are computed exactly.

Only vectors that share a bin are compared.  A bin is named by some signs of one
of several further rotations, so close vectors share one with high probability.
A large bin is cut into blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgrid.llm.components import connected_components
from spendgrid.llm.staging import stage

#: Rotations that name bins, and signs in a name: vectors with a cosine of 0.95 share a bin 96 times in 100.
TABLES = 16
BIN_BITS = 16
#: Vectors in a block of a bin.
BLOCK = 2048
#: Groups of fewer vectors are compared many at a time.
SMALL_GROUP = 64
#: Standard errors by which an estimate may be off.
CONFIDENCE = 4.0
_rotations: dict[tuple[int, int], np.ndarray] = {}


def rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every process."""
    if (size, seed) not in _rotations:
        q, r = np.linalg.qr(np.random.default_rng([size, seed]).standard_normal((size, size)))
        _rotations[size, seed] = q * np.sign(np.diag(r))
    return _rotations[size, seed]


def bin_names(unit: np.ndarray) -> np.ndarray:
    """The bin of each unit vector in each table."""
    size, names = unit.shape[1], []
    for table in range(TABLES):
        columns = [rotation(size, 1 + table)]
        while sum(c.shape[1] for c in columns) < BIN_BITS:  # short vectors need more than one rotation
            columns.append(rotation(size, 1 + table + TABLES * len(columns)))
        signs = unit @ np.concatenate(columns, axis=1)[:, :BIN_BITS] > 0
        names.append(signs @ (1 << np.arange(BIN_BITS)))
    return np.stack(names, axis=1).astype(np.int32)


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs of the rotated vectors (+1 or -1, scaled to length one) and their correction factors."""
    turned = unit @ rotation(unit.shape[1], 0)
    code = np.where(turned > 0, 1.0, -1.0) / np.sqrt(unit.shape[1])
    return code, (code * turned).sum(1)


def allowance(factor: np.ndarray, size: int) -> np.ndarray:
    """How far an estimate may lie below the true cosine."""
    return CONFIDENCE * np.sqrt((1 - np.minimum(factor, 1.0) ** 2) / factor ** 2 / max(1, size - 1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps squares from overflowing or vanishing.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors with their bins; vectors with null, non-finite or no non-zero components are left out."""
    for batch in batches:
        ids, copies = batch.column(0), batch.column(1)
        lists = batch.column(2)
        flat, ends = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64), np.asarray(lists.value_lengths().fill_null(0))
        starts = np.cumsum(ends) - ends
        for size in np.unique(ends[ends > 0]).tolist():
            rows = np.flatnonzero(ends == size)
            vectors = flat[starts[rows, None] + np.arange(size)]
            good = np.isfinite(vectors).all(1) & (vectors != 0).any(1)
            rows, vectors = rows[good], vectors[good]
            if len(rows):
                bins = bin_names(_unit(vectors))
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(rows)), copies.take(pa.array(rows)), pa.array(np.full(len(rows), size, np.int32)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * TABLES), pa.array(bins.ravel())),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * size), pa.array(vectors.ravel()))],
                    names=["id", "copies", "size", "bins", "vector"])


def _candidates(rows: dict[str, np.ndarray], edges: np.ndarray, unit: np.ndarray, threshold: float, small_group: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows in the same group whose estimated cosine may reach the threshold; ``edges`` are the groups' bounds.

    A group holds one block of a bin, or two, of which only rows of different blocks make pairs.
    """
    turned = unit @ rotation(unit.shape[1], 0)
    code, factor = encode(unit)
    enough = (threshold - allowance(factor, unit.shape[1])) * factor
    sizes = np.diff(edges)
    together = (sizes < small_group) & (rows["left"][edges[:-1]] == rows["right"][edges[:-1]])
    found = []
    # Small groups together: each row with the next one of its group, then with the one after that, and so on.
    group = np.repeat(np.arange(len(sizes)), sizes)
    i = np.flatnonzero(together[group])
    for step in range(1, small_group):
        i = i[i + step < edges[group[i] + 1]]
        if not len(i):
            break
        may = np.einsum("ij,ij->i", turned[i], code[i + step]) >= enough[i + step]
        found.append((i[may], i[may] + step))
    for p, q in zip(edges[:-1][~together].tolist(), edges[1:][~together].tolist()):
        left, right, block = rows["left"][p], rows["right"][p], rows["block"][p:q]
        a, b = p + np.flatnonzero(block == left), p + np.flatnonzero(block == right)
        i, j = np.nonzero(turned[a] @ code[b].T >= enough[b])
        keep = a[i] < b[j] if left == right else slice(None)
        found.append((a[i][keep], b[j][keep]))
    return tuple(np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _links(rows: dict[str, np.ndarray], edges: np.ndarray, threshold: float, small_group: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row, to how many copies it is linked, and a row that its links lead to, one for all rows linked together."""
    unit = _unit(rows["vector"])
    i, j = _candidates(rows, edges, unit, threshold, small_group)
    # A pair that shares bins in several tables counts in the first of them.
    before = np.arange(TABLES) < rows["table"][i, None]
    new = ~((rows["bins"][i] == rows["bins"][j]) & before).any(1)
    i, j = i[new], j[new]
    close = np.concatenate([np.zeros(0, bool), *(np.einsum("ij,ij->i", unit[i[k:k + 65536]], unit[j[k:k + 65536]]) >= threshold for k in range(0, len(i), 65536))])
    i, j = i[close], j[close]
    links, root = np.zeros(len(unit), np.int64), np.arange(len(unit))
    np.add.at(links, i, rows["copies"][j])
    np.add.at(links, j, rows["copies"][i])
    while True:
        low = np.minimum(root[i], root[j])
        after = root.copy()
        np.minimum.at(after, root[i], low)
        np.minimum.at(after, root[j], low)
        after = after[after]
        if (after == root).all():
            return links, root
        root = after


def _compare(threshold: float, block: int, small_group: int):
    """Compare the vectors of each group; rows arrive sorted by group, with up to about ``block`` in each of its blocks."""
    names = ["table", "name", "size", "left", "right"]

    def answer(table: pa.Table, last: bool) -> tuple[list[pa.RecordBatch], pa.Table]:
        """Links within all groups that are complete, and the rows of the one that isn't."""
        keys = np.stack([table[n].to_numpy() for n in names], axis=1)
        edges = np.array([0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), *[len(keys)] * last])
        out = []
        # Vectors of one length at a time: these are the runs between changes of size.
        alike = edges[:-1][np.append(True, keys[edges[1:-1], 2] != keys[edges[:-2], 2])] if len(edges) > 1 else edges[:0]
        for p, q in zip(alike.tolist(), [*alike[1:].tolist(), int(edges[-1])]):
            own = edges[(edges >= p) & (edges <= q)] - p
            alone = np.repeat(np.diff(own) == 1, np.diff(own))
            part = table.slice(p, q - p).filter(pa.array(~alone)).combine_chunks()
            if not len(part):
                continue
            rows = {n: part[n].to_numpy() for n in ("table", "left", "right", "block", "copies", "id")}
            for n in ("bins", "vector"):
                rows[n] = np.asarray(part[n].combine_chunks().flatten()).reshape(len(part), -1)
            links, root = _links(rows, np.append(0, np.cumsum(np.diff(own)[np.diff(own) > 1])), threshold, small_group)
            linked, ids = np.flatnonzero(links), rows["id"]
            out.append(pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[root[linked]])], names=["id", "links", "near"]))
        return out, table.slice(int(edges[-1]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= 2 * block:
                done, rest = answer(pa.Table.from_batches(held), False)
                yield from done
                held = rest.to_batches()
        if held:
            yield from answer(pa.Table.from_batches(held), True)[0]

    return work


def near_vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """How many other vectors each vector is linked to, and the group that links lead to.

    Vectors are linked if their cosine, in double precision, is at least ``threshold``; none below it is.
    Close vectors are found through shared bins, which misses few: about 4 in 100 at a cosine of 0.95, and
    fewer above.  Returns per row: its id, ``n_links``, ``component_id`` (the smallest id that links reach,
    its own included) and ``kept`` (whether it has that id).

    Equal vectors are linked to one another and compared with others as one.  A vector that is null, empty
    or zero, or holds a null or a non-finite component, has no links; nor have vectors of different length.
    Repeated rows count as vectors of their own.  A row with a null id has no links and a null group.
    """
    key = [F.xxhash64(vector_col).alias("k1"), F.xxhash64(F.lit(1), vector_col).alias("k2")]
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    distinct = rows.where("id is not null and vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    binned = stage(distinct.select("id", "copies", "vector").mapInArrow(
        _binned, "id long, copies long, size int, bins array<int>, vector array<double>"), "vector-bins")

    named = binned.select("id", "copies", "size", "bins", "vector", F.posexplode("bins").alias("table", "name"))
    group = ["table", "name", "size"]
    sizes = named.groupBy(*group).agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = (named.join(sizes, group).withColumn("block", block).withColumn("other", other)
             .withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other"))
             .select(*group, "left", "right", "block", "id", "copies", "bins", "vector"))
    order = [*group, "left", "right"]
    found = stage(pairs.repartition(*order).sortWithinPartitions(*order).mapInArrow(_compare(threshold, BLOCK, SMALL_GROUP), "id long, links long, near long"), "vector-links")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("id", "near"))
    classes = distinct.select(F.xxhash64("vector").alias("k1"), F.xxhash64(F.lit(1), "vector").alias("k2"), "id", "copies").join(
        binned.select("id"), "id", "left_semi").join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    out = vectors.select(F.col(id_col), *key).join(stage(classes, "vector-groups"), ["k1", "k2"], "left")
    own = F.col(id_col).isNotNull()
    return out.select(
        id_col, F.when(own, F.coalesce("links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.when(own, F.coalesce("component", F.col(id_col).cast("long"))).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("component_id") == F.col(id_col), F.lit(False)))
