"""Benchmark leaks and near vectors against brute-force versions."""

import random
import re

import numpy as np
import pytest

from spendgrid.llm import decontamination, vector_codes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_leaks(docs, items, size):
    windows = {}
    for item, text in items:
        words = plain_words(text)
        for i in range(max(1, len(words) - size + 1)):
            if words:
                windows.setdefault(tuple(words[i:i + size]), set()).add(item)
    out = []
    for key, text in docs:
        words, hit, found = plain_words(text), set(), set()
        for i in range(len(words)):
            for n in {len(w) for w in windows}:
                if tuple(words[i:i + n]) in windows and i + n <= len(words):
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(words[i:i + n])]
        out.append((str(key), len(words), len(hit), sorted(str(f) for f in found if f is not None), bool(hit)))
    return sorted(out)


@pytest.mark.parametrize("pass_bytes", [1 << 27, 20_000])
def test_leaks_match_brute_force(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    rng = random.Random(1)
    text = lambda n: " ".join(rng.choice(["the", "of", "Éa", "x9", "Rare", "to", "be"]) for _ in range(n))
    items = [(i, text(rng.choice([10, 12, 25]))) for i in range(12)] + [(90, "short item"), (91, None), (92, "?!"), (None, "no id here"), (0, "solo")]
    texts = [t for _, t in items if t]
    docs = [(i, text(60) + "; " + (rng.choice(texts).replace(" ", ", ") if i % 3 else "") + "\n-" + text(30)) for i in range(60)]
    docs += [(70, None), (71, ""), (72, "short"), (73, "a SHORT item."), (74, "short x item"), (73, "a SHORT item."), (None, "no-id here"), (75, texts[0])]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, n_hit int")
    bench = spark.createDataFrame([(i, t, "z") for i, t in items], "item_id long, text string, doc_id string")
    got = decontamination.find_leaks(frame, bench).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"], r.contaminated) for r in got) == plain_leaks(docs, items, 10)


def test_no_benchmark_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert [r.n_hit for r in decontamination.find_leaks(docs, bench.where("false")).collect()] == [0]
    assert decontamination.find_leaks(docs.where("false"), bench).count() == 0


@pytest.mark.parametrize("block,small", [(16, 4), (2048, 64)])
def test_near_vectors_match_brute_force(spark, monkeypatch, block, small):
    monkeypatch.setattr(vector_codes, "BLOCK", block)
    monkeypatch.setattr(vector_codes, "SMALL_GROUP", small)
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 24))
    rows = [base, base[:20] + 0.05 * rng.standard_normal((20, 24)), np.repeat(base[:1], 5, 0), base[1] + 0.02 * rng.standard_normal((60, 24)), base[2:4] * 1e-30]
    vectors = [list(map(float, v)) for v in np.concatenate(rows)]
    good = len(vectors)
    vectors += [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0], [1.0, 2.0]]
    frame = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)] + [(None, vectors[0], 0)], "vec_id long, embedding array<double>, n_links int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_codes.near_vector_groups(frame).collect()}
    unit = np.array(vectors[:good]) / np.linalg.norm(np.array(vectors[:good]), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    want = close.sum(1) - 1
    have = np.array([got[i][0] for i in range(good)])
    assert (have <= want).all() and have.sum() >= 0.9 * want.sum()
    root = np.arange(good)
    for _ in range(good):
        root = np.array([root[close[i]].min() for i in range(good)])
    assert np.mean([got[i][1] == root[i] for i in range(good)]) > 0.95
    assert all(got[good + k] == (0, good + k, True) for k in range(5))
    assert got[good + 5] == (1, good + 5, True) and got[good + 6] == (1, good + 5, False)
    assert got[None] == (0, None, False)
    assert vector_codes.near_vector_groups(frame.where("false")).count() == 0


def test_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(4)
    a = rng.standard_normal((400, 64))
    b = a + 0.3 * rng.standard_normal((400, 64))
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    code, factor = vector_codes.encode(b)
    estimate = ((a @ vector_codes.rotation(64, 0)) * code).sum(1) / factor
    true = (a * b).sum(1)
    assert abs((estimate - true).mean()) < 0.01
    assert (estimate + vector_codes.allowance(factor, 64) >= true).all()


def test_pairs_near_the_threshold_are_found(spark):
    # Pairs of vectors at a cosine of 0.9505 to 0.96, among others that have no partner.
    rng = np.random.default_rng(6)
    base = rng.standard_normal((1500, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = rng.standard_normal(base.shape)
    aside -= (aside * base).sum(1, keepdims=True) * base
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    cosine = rng.uniform(0.9505, 0.96, (len(base), 1))
    vectors = np.concatenate([base, cosine * base + np.sqrt(1 - cosine ** 2) * aside, rng.standard_normal((1000, 64))])
    frame = spark.createDataFrame([(i, list(map(float, v))) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    linked = {r.vec_id for r in vector_codes.near_vector_groups(frame).where("n_links = 1").collect()}
    assert len(linked) >= 2 * 0.95 * len(base) and max(linked) < 2 * len(base)


def test_the_shingle_that_the_corpus_has_least_often_is_looked_for(spark):
    docs = spark.createDataFrame([("a b c d",)] * 3 + [("b c d e",), ("x a b c",)], "text string")
    windows = decontamination.benchmark_windows(spark.createDataFrame([(1, "a b c d e"), (2, "x a b c d")], "id long, text string"), "id", "text", 5).toPandas()
    index = decontamination.WindowIndex(windows, 5)
    index.prepare()
    shingles, counts = decontamination._shingle_counts(docs, "text", index)
    assert sorted(counts.tolist()) == [1, 1, 4, 4]  # "c d e", "x a b", "a b c" and "b c d"
    index.keep_rarest(shingles, counts)
    assert sorted(zip((windows["words"][w] for w in index.window), index.place)) == [(b"a b c d e", 2), (b"x a b c d", 0)]
