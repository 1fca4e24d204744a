"""Passage removal against a brute-force version."""

import random
from collections import Counter

import pytest

from spendgrid.llm import repeated_passages


def plain_removal(texts, size):
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + size]) for w in split for i in range(len(w) - size + 1))
    out = []
    for words in split:
        gone = {j for i in range(len(words) - size + 1) if seen[tuple(words[i:i + size])] > 1 for j in range(i, i + size)}
        out.append((len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return out


@pytest.mark.parametrize("size,letters,seed", [(6, 3, 1), (12, 40, 2), (35, 2000, 3)])
def test_same_words_go_as_by_brute_force(spark, size, letters, seed):
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(letters)}"
    some = lambda n: [word() for _ in range(n)]
    shared = [some(size + rng.randrange(60)) for _ in range(12)]
    texts = []
    for _ in range(90):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            passage = list(rng.choice(shared))
            if rng.random() < 0.4:
                passage[rng.randrange(len(passage))] = word()
            parts += some(rng.randrange(30)) + passage[rng.randrange(5):]
        texts.append(" ".join(parts))
    # Copies, near copies, runs and periods longer than a window, and odd white space.
    texts += texts[:4] + [texts[5] + " more", "x " * (size + 1), "y " * size, "a b " * size, "\x00 " + "  ".join(some(3)), None, "", "\n \t",
                          " ".join(some(size - 1)), "\v".join(texts[6].split())]
    docs = spark.createDataFrame([(i % 95, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int").repartition(3)
    got = sorted((r.doc_id, r.n_words, r.n_removed, r.kept) for r in repeated_passages.remove_repeated_passages(docs, size=size).collect())
    assert got == sorted((i % 95, *w) for i, w in enumerate(plain_removal(texts, size)))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.remove_repeated_passages(docs).count() == 0
