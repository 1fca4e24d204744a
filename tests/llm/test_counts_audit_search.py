"""Token counts, the filter audit and lexical search against plain versions."""

import os
import random

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from rowcompare import compare
from spendgrid.llm import filter_audit, jobs, lexical_search, token_counts


def run_sql(name, tables_dir=None, **frames):
    """Rows of a statement of the library over stored tables, or over frames that a test built."""
    con = duckdb.connect()
    for table in ("documents", "labels", "benchmark"):
        if tables_dir:
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables_dir}/{table}.parquet')")
        elif table in frames:
            con.register(table, frames[table].toArrow())
    return con.sql(jobs.sql(name)).df()


ODD_TEXTS = [None, "", " \t\n", "It's THE end", "<|endoftext|>a<|startoftext|><|endoftext", "Σας ΟΔΟΣ İstanbul é ́x a\xa0b\x1cc\x85 d", "日本語テキスト 12 ½ ² ॐ",
             "😀😀 👨‍👩‍👧 ﬁ Ǆ ẞ", "x" * 5000, "abc" * 3000, "ab " * 20000, "\x00\x01 a\x00b"]


def test_token_counts_match_the_tokenizer(spark, small_tables):
    library = Tokenizer.from_file(token_counts.default_vocabulary())
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()]
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)] + [(3, ODD_TEXTS[3], "y")], "doc_id long, text string, n_tokens string")
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs).collect())
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)]
    assert got == sorted(want + [want[3]])
    assert token_counts.count_tokens(docs.where("false")).count() == 0


def test_counts_stay_right_when_the_memory_is_full(monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 3)
    counter = token_counts.TokenCounter(token_counts.default_vocabulary())
    text = b"one two, three four-five two, six seven three one eight"
    assert [counter.count(text) for _ in range(3)] == [14] * 3 and len(counter) <= 3 and len(counter.words) <= 3


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError):
        token_counts.TokenCounter(os.path.join(os.path.dirname(token_counts.default_vocabulary()), "byte_bpe_50k.json"))


@pytest.mark.parametrize("n", [0, 1, 2, 3, 7, 1000])
def test_positional_popcount(n):
    words = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint64).astype(np.uint32)
    assert filter_audit.positional_popcount(words).tolist() == [int((words >> b & 1).sum()) for b in range(32)]


def test_filter_audit_matches_sql(spark, small_tables):
    assert compare(jobs.filter_audit(spark, small_tables).toPandas(), run_sql("filter_audit", small_tables)) is None


def test_filter_audit_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(50_000))
    texts = [None, "", "a b", "a b", "A B", "a b #", "w " * 300, long, long, "  É\x1c", "A" * 10 + "é" * 490, "A" * 11 + "é" * 490]
    docs = spark.createDataFrame([(i, t, None if i % 5 == 0 else "ab"[i % 2], 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, good int")
    labels = spark.createDataFrame([(i, [0, 1, None][i % 3], [1, None][i % 2]) for i in range(9)] + [(99, 1, 1)], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(docs, labels).toPandas()
    assert len(got) == 3 * 600 and compare(got, run_sql("filter_audit", documents=docs, labels=labels)) is None
    # Rows with a null id and repeated rows are no copies; repeated labels count once.
    rows = spark.createDataFrame([(None, "a", "s"), (None, "a", "s"), (4, "a", "s"), (4, "a", "s"), (5, "a", "s")], "doc_id long, text string, source string")
    marks = spark.createDataFrame([(5, 0, 0), (5, 1, 0)], "doc_id long, quality int, toxic int")
    first = filter_audit.audit_filters(rows, marks).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r.part, r.kept, r.removed, r.good_lost) for r in first] == [("s", 4, 1, 1)]
    assert filter_audit.audit_filters(docs.where("false"), labels).count() == 0


def test_search_matches_sql(spark, small_tables):
    assert compare(jobs.benchmark_search(spark, small_tables).toPandas(), run_sql("lexical_search", small_tables)) is None


@pytest.mark.parametrize("per_pass,entries", [(1_000_000, 4_000_000), (60, 100)])
def test_search_with_ties_and_odd_rows(spark, monkeypatch, per_pass, entries):
    monkeypatch.setattr(lexical_search, "WORDS_PER_PASS", per_pass)
    monkeypatch.setattr(lexical_search, "ENTRIES", entries)
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["the", "The", "of", "Éa", "x9", "rare", "to", "be-all", "_"]) for _ in range(n))
    texts = [text(rng.choice([1, 3, 8, 40])) for _ in range(300)] + [None, "", "?!", "word " * 30_000, "the of", "the of", "The, of"]
    docs = spark.createDataFrame([(i * 7 % 1000, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int").repartition(3)
    items = [(i, text(rng.choice([1, 5, 30]))) for i in range(12)] + [(20, None), (21, "?"), (22, "nowhere"), (23, "word the the the")]
    items = spark.createDataFrame([(i, t, "z") for i, t in items], "item_id long, text string, doc_id string")
    got = lexical_search.search_documents(docs, items).toPandas()
    assert compare(got, run_sql("lexical_search", documents=docs, benchmark=items)) is None
    assert lexical_search.search_documents(docs, items.where("false")).count() == 0
    assert lexical_search.search_documents(docs.where("false"), items).count() == 0
    again = lexical_search.search_documents(docs, items.union(items)).toPandas()
    assert compare(again, got) is None


def test_search_stops_before_the_ends_of_long_lists(monkeypatch):
    # One document stands at the top of both lists; nothing further down can reach it.
    n, touched, ranges = 50_000, [], lexical_search._ranges
    monkeypatch.setattr(lexical_search, "_ranges", lambda starts, lengths: touched.append(lengths.sum()) or ranges(starts, lengths))
    impacts = np.array([[900, 900]] + [[i % 100, 99 - i % 100] for i in range(n - 1)])
    lists = lexical_search.ImpactLists(np.arange(n), np.full(n, 2), np.tile([0, 1], n), impacts.ravel(), 2)
    none = np.zeros(0, np.int64)
    scores, ids = lists.search(np.array([0, 1]), np.array([1, 1]), (none, none), 1)
    assert (scores.tolist(), ids.tolist()) == ([1800], [0]) and sum(touched) < 10 * lexical_search.FIRST_READ
