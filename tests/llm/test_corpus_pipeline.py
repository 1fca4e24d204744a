"""The stages together on the smallest tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from spendgrid.llm import simhash
from spendgrid.llm.jobs import read


def test_stages_keep_columns_and_clean_documents(spark, small_tables):
    docs = read(spark, small_tables, "documents").cache()
    left = docs
    for name, function in corpus_pipeline.STAGES[:-1]:
        after = function(spark, left, small_tables).cache()
        assert after.columns == docs.columns, name
        assert 0.5 * left.count() < after.count() <= left.count(), name
        left = after
    tokens = corpus_pipeline.STAGES[-1][1](spark, left, small_tables)
    assert {r.doc_id for r in tokens.select("doc_id").distinct().collect()} == {r.doc_id for r in left.select("doc_id").collect()}


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(200))
    docs = spark.createDataFrame([(4, text, 1), (2, text, 2), (2, text, 2), (9, "other text", 3), (None, text, 4), (None, text, 5)], "doc_id long, text string, _first int")
    assert sorted((r.doc_id or 0, r._first) for r in simhash.drop_near_copies(docs).collect()) == [(0, 4), (0, 5), (2, 2), (9, 3)]


def test_different_texts_under_one_id_stay(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(200)) for x in "abc")
    docs = spark.createDataFrame([(1, a, "x"), (1, b, "x"), (2, a + " end", "y"), (2, c, "y"), (2, c, "y"), (3, None, "z"), (4, "", "z")], "doc_id long, text string, fingerprint string")
    got = sorted(simhash.drop_near_copies(docs, max_bits=2).select("doc_id", "text", "fingerprint").collect(), key=str)
    near = simhash.near_copy_groups(docs.where("text like 'a%'")).select("component_id").distinct().count() == 1
    want = [(1, a, "x"), (1, b, "x"), (2, c, "y"), (3, None, "z")] + [(2, a + " end", "y")] * (not near)
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert simhash.drop_near_copies(docs.where("false")).count() == 0


def test_every_stage_takes_odd_rows_and_empty_tables(spark, small_tables):
    docs = read(spark, small_tables, "documents")
    good = docs.join(read(spark, small_tables, "labels").where("quality = 1"), "doc_id", "left_semi").select(docs.columns).orderBy("doc_id").limit(40)
    leak = read(spark, small_tables, "benchmark").first().text
    long = " ".join(f"w{i}" for i in range(200_000))
    odd = [(9001, None), (9002, ""), (9003, long), (9004, leak), (9005, "two rows"), (9005, "two rows"), (9005, "another text under this id"), (None, "no id")]
    odd = spark.createDataFrame([(i, t, None, None, None) for i, t in odd], docs.schema)
    rows = good.union(odd).cache()
    n = rows.count()
    stages = dict(corpus_pipeline.STAGES)
    assert stages["quality"](spark, rows, small_tables).count() <= n
    unchanged = stages["line dedup"](spark, rows, small_tables)
    assert unchanged.count() == n and unchanged.where("source is null").exceptAll(odd.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))).isEmpty()
    kept = stages["near copies"](spark, odd, small_tables)
    want = [(None, "no id"), (9001, None), (9003, long), (9004, leak), (9005, "two rows"), (9005, "another text under this id")]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(want, key=str)
    clean = stages["benchmark leaks"](spark, odd, small_tables)
    assert clean.count() == 7 and clean.where("doc_id = 9004").isEmpty()
    assert stages["packing"](spark, odd, small_tables).select("doc_id").distinct().count() == 6
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), small_tables).count() == 0, name
