"""Distributed ranks and running totals equal a brute-force ordering, also with one hot group."""

import random
from decimal import Decimal

import pytest

from spendgrid.operators.ranking import rank_rows


def test_rank_rows_matches_sorting_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 else f"g{rng.randint(0, 40)}"
        amount = None if i % 97 == 0 else Decimal(rng.randint(-500, 5000)) / 100
        rows.append((g, rng.randint(0, 200), i, amount))
    df = spark.createDataFrame(rows, "g string, day int, id long, amount decimal(18,2)")
    got = rank_rows(df, [("day", False), ("id", False)], group=["g"], rank_col="seq",
                    value="amount", running_col="running", partitions=16).collect()
    by_group = {}
    for g, day, i, amount in rows:
        by_group.setdefault(g, []).append((day, i, amount))
    expected = {}
    for g, items in by_group.items():
        run = Decimal(0)
        for n, (day, i, amount) in enumerate(sorted(items), 1):
            run += amount or 0
            expected[i] = (n, run)
    assert len(got) == len(rows)
    for r in got:
        assert (r.seq, r.running) == expected[r.id]


def test_rank_rows_without_groups_is_one_global_order(spark):
    df = spark.createDataFrame([(i % 5, i) for i in range(100)], "k int, id int")
    got = rank_rows(df, [("k", True), ("id", False)], rank_col="pos", partitions=7).collect()
    order = sorted(range(100), key=lambda i: (-(i % 5), i))
    assert {r.id: r.pos for r in got} == {i: n for n, i in enumerate(order, 1)}


def test_rank_rows_with_nulls_and_mixed_directions(spark):
    import datetime as dt
    rng = random.Random(11)
    rows = []
    for i in range(2000):
        day = None if i % 13 == 0 else dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 30))
        name = None if i % 17 == 0 else rng.choice(["a", "b", "c", "d"])
        rows.append((i, day, name, Decimal(rng.randint(0, 100))))
    df = spark.createDataFrame(rows, "id long, day date, name string, amount decimal(18,2)")
    got = rank_rows(df, [("day", True), ("name", False), ("id", False)], rank_col="pos",
                    value="amount", running_col="run", partitions=9).collect()

    def key(r):
        _, day, name, _ = r
        # Descending date with nulls last, then name ascending with nulls first, then id.
        return (day is None, -(day.toordinal()) if day else 0, name is not None, name or "", r[0])
    expected = {}
    run = Decimal(0)
    for n, r in enumerate(sorted(rows, key=key), 1):
        run += r[3]
        expected[r[0]] = (n, run)
    assert {r.id: (r.pos, r.run) for r in got} == expected


@pytest.mark.parametrize("batch", ["7", "10000"])
def test_rank_rows_carries_counts_over_files_and_batches(spark, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        rows = [(g, line, i, i - 40) for i in range(120) for g, line in ((None, "x"), ("a", None), ("a", "x"), (f"g{i}", "x"))]
        df = spark.createDataFrame(rows, "g string, line string, id long, n int")
        got = rank_rows(df, [("id", False)], group=["g", "line"], value="n", running_col="run", running_type="long", partitions=11).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(rows)
    for r in got:
        alone = r.g is not None and r.g != "a"
        assert (r.rank, r.run) == ((1, r.n) if alone else (r.id + 1, sum(range(-40, r.n + 1))))


def test_ranks_are_read_from_sorted_files_without_another_shuffle_of_the_rows(spark):
    df = spark.range(1000).selectExpr("id", "if(id % 3 = 0, concat('g', id), 'hot') AS g", "cast(id AS decimal(18,2)) AS amount")
    for ranked in (rank_rows(df, [("id", True)]), rank_rows(df, [("id", True)], group=["g"], value="amount", running_col="run")):
        plan = ranked._jdf.queryExecution().executedPlan().toString()
        join = plan.index("BroadcastHashJoin")
        assert plan.count("BroadcastHashJoin") == 1 and "SortMergeJoin" not in plan
        # The side of the rows is the scan alone; shuffles belong to the small table of carried counts.
        rows_side = plan[join:plan.index("BroadcastExchange")]
        assert "FileScan parquet" in rows_side and "Exchange" not in rows_side.replace("BroadcastHashJoin", "")


def test_ranking_an_empty_table_keeps_its_columns(spark):
    df = spark.createDataFrame([], "g string, id long, amount decimal(18,2)")
    got = rank_rows(df, [("id", False)], group=["g"], value="amount", running_col="run")
    assert got.columns == ["g", "id", "amount", "rank", "run"] and got.count() == 0
    assert rank_rows(df, [("id", False)]).count() == 0
