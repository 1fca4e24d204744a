"""Ranks and running totals that stay parallel when one group is huge.

A window ``partitionBy(group).orderBy(...)`` sends each group to a single task,
and a window without ``partitionBy`` sends everything to one task.  One vendor or
project can hold a third of the ledger, so positions and running totals here come
from sorted files instead:

1. the rows are sorted by ``(group, order)`` over range partitions and written, one
   file per partition; a hot group is spread over many files in a row;
2. a row's place in its file is its Parquet row position; within groups, rows are
   numbered and summed as they are written, since they pass in order anyway;
3. what a group has in earlier files is added when the rows are read.  Files are in
   order, so each holds at most one group that began before it: this table never has
   more rows than there are files, and goes to every task.

The rows are shuffled once and sorted once.  The files lie in the shared work folder,
so a lost executor costs only the tasks that it was running.
"""

from __future__ import annotations

import decimal
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendgrid.session import stored

_FILE = "_slice"
_RN = "_slice_rn"
_RUN = "_slice_run"
_OFF_N = "_before_n"
_OFF_SUM = "_before_sum"


SLICES_CONF = "spendgrid.ranking.slices"


def _partitions(df: DataFrame) -> int:
    """Range slices for ranking: ``spendgrid.ranking.slices`` if set, else the shuffle partition count.

    Size it so one slice (rows ranked / slices) sorts comfortably in one task.
    """
    conf = df.sparkSession.conf
    return int(conf.get(SLICES_CONF, None) or conf.get("spark.sql.shuffle.partitions"))


OrderSpec = Sequence[tuple[str, bool]]


def _sort_col(name: str, descending: bool) -> Column:
    """Spark's default null placement: first when ascending, last when descending."""
    return F.col(name).desc() if descending else F.col(name).asc()


def _numbering(group: list[str], summed: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Numbers the sorted rows of a task within their group; with ``summed``, turns the last column into running sums."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, seen, total = None, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(g) for g in group]
            starts = np.unique(np.concatenate([[0]] + [pc.run_end_encode(c).run_ends.to_numpy()[:-1] for c in columns])).astype(np.int64)
            run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, batch.num_rows)))
            if key != [c[0].as_py() for c in columns]:
                seen, total = 0, 0
            place = np.arange(1, batch.num_rows + 1) - starts[run]
            place[run == 0] += seen
            out = [*batch.columns, pa.array(place, pa.int64())]
            if summed:
                values = batch.column(batch.num_columns - 1)
                with decimal.localcontext(prec=38):
                    sums = np.cumsum(np.array([total, *values.to_pylist()], dtype=object))
                    # sums[i] is what came before row i; a group starts anew from there.
                    before = sums[starts]
                    before[0] = 0
                    running = sums[1:] - before[run]
                out[-2] = pa.array(running.tolist(), values.type)
                total = running[-1]
            key, seen = [c[-1].as_py() for c in columns], int(place[-1])
            yield pa.RecordBatch.from_arrays(out, [*batch.schema.names, _RN])

    return number


def rank_rows(
    df: DataFrame,
    order: OrderSpec,
    group: Sequence[str] = (),
    rank_col: str = "rank",
    value: str | None = None,
    running_col: str | None = None,
    running_type: str = "decimal(28,2)",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based consecutive ``rank_col`` within ``group`` by ``order``.

    ``order`` lists ``(column, descending)`` pairs; nulls come first when
    ascending and last when descending.  With ``value`` and ``running_col``,
    also add the running sum of ``value``
    (nulls count as 0) over the rows ranked up to and including this one.
    A null is a group of its own.  Rows tied on every ``order`` key may come in either order.
    """
    group = list(group)
    keys = [F.col(g).asc_nulls_last() for g in group] + [_sort_col(c, d) for c, d in order]
    rows = df
    if value is not None:
        rows = rows.withColumn(_RUN, F.coalesce(F.col(value).cast(running_type), F.lit(0).cast(running_type)))
    rows = rows.repartitionByRange(partitions or _partitions(df), *keys).sortWithinPartitions(*keys)
    if group or value is not None:
        rows = rows.mapInArrow(_numbering(group, value is not None), T.StructType([*rows.schema, T.StructField(_RN, T.LongType())]))
    files = stored(rows.withColumn(_FILE, F.spark_partition_id()), "ranking")
    if _RN not in files.columns:
        files = files.withColumn(_RN, F.col("_metadata.row_index") + 1)

    # The last number and running sum of a group in a file are its count and its sum there.
    sizes = [F.max(_RN).alias("_n")]
    before = Window.partitionBy(*group).orderBy(_FILE).rowsBetween(Window.unboundedPreceding, -1)
    carried = [F.sum("_n").over(before).alias(_OFF_N)]
    if value is not None:
        sizes.append(F.max_by(_RUN, _RN).alias("_s"))
        carried.append(F.sum("_s").over(before).alias(_OFF_SUM))
    begun = files.groupBy(*group, _FILE).agg(*sizes).select(
        F.col(_FILE).alias("_in"), *(F.col(g).alias(f"_in_{g}") for g in group), *carried).where(F.col(_OFF_N).isNotNull())

    same = F.col(_FILE) == F.col("_in")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_in_{g}"))
    out = files.join(F.broadcast(begun), same, "left").withColumn(
        rank_col, F.col(_RN) + F.coalesce(F.col(_OFF_N), F.lit(0)))
    if value is not None:
        out = out.withColumn(running_col, (F.col(_RUN) + F.coalesce(F.col(_OFF_SUM), F.lit(0))).cast(running_type))
    return out.select(*df.columns, *([rank_col] if rank_col not in df.columns else []),
                      *([running_col] if value is not None and running_col not in df.columns else []))
