"""Packing into sequences: every token exactly once, no gaps, and the original documents back."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from spendgrid.llm import histogram_packing, matrix_packing

# Made-up texts: empty, null, repeated, with a special token's string, and longer than a sequence.
ROWS = [(1, "a b c"), (2, None), (3, ""), (4, "word " * 5000), (5, "tail <|endoftext|> end"), (5, "tail <|endoftext|> end"),
        (None, "no id"), (7, "éü 漢字\n\n  x" * 300), *[(100 + i, "line of text " * (i * 7 % 90)) for i in range(60)]]


@pytest.fixture(scope="module")
def docs(spark):
    # A column named like one of the result's must not matter.
    return spark.createDataFrame([(i, t, "x") for i, t in ROWS], "doc_id long, text string, offset string").coalesce(2)


@pytest.fixture(scope="module")
def expected():
    full = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return sorted((str(i), tuple(full.encode(t or "", add_special_tokens=False).ids + [1])) for i, t in ROWS)


def rebuilt(pieces):
    """Documents from (id, start, tokens) pieces; repeated rows follow one another start by start."""
    by_start = defaultdict(list)
    for key, start, ids in pieces:
        by_start[str(key)].append((start, tuple(ids)))
    out = []
    for key, parts in by_start.items():
        copies = sum(s == 0 for s, _ in parts)
        parts.sort()
        out += [(key, sum((p for _, p in parts[c::copies]), ())) for c in range(copies)]
    return sorted(out)


def test_histogram_packing_round_trip(docs, expected):
    rows = histogram_packing.pack_documents(docs, size=256).collect()
    assert rebuilt((r.doc_id, r.start, np.frombuffer(r.ids, np.uint32).tolist()) for r in rows) == expected
    sequences = defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 256 or end & (end - 1) == 0


def test_plan_prefers_emptiest_pack_and_cuts_only_to_fill():
    counts = np.zeros(9, int)
    counts[[2, 3, 5]] = [2, 1, 2]
    plan, packs = histogram_packing.plan_packs(counts, 8)
    # 17 tokens: two packs of 8 and one of 1. Both fives open a pack each; the three fills one of them.
    assert packs == 3
    assert plan[0].tolist() == [5, 0, 2, 0, 5, 0, 0]
    assert plan[1].tolist() == [3, 0, 1, 0, 3, 0, 5]
    assert plan[:, 4] @ plan[:, 2] == 17


def test_matrix_packing_round_trip(docs, expected):
    rows = matrix_packing.pack_matrices(docs, width=256).collect()
    pieces = []
    for r in rows:
        ids, positions = np.frombuffer(r.input_ids, np.uint32), np.frombuffer(r.position_ids, np.uint16)
        assert len(ids) == len(positions) == 256 and r.segment_ends[0] == 0
        assert not ids[r.segment_ends[-1]:].any()
        for segment, a, b in zip(r.segments, r.segment_ends[:-1], r.segment_ends[1:], strict=True):
            pieces.append((segment.doc_id, segment.start, ids[a:b].tolist()))
            assert positions[a:b].tolist() == list(range(b - a))
    assert rebuilt(pieces) == expected
    assert len({r.sequence_id for r in rows}) == len(rows)


def test_best_fit_matches_plain_search():
    rng = np.random.default_rng(5)
    lengths = rng.integers(1, 65, 400)
    rows, offsets, many = matrix_packing.best_fit_decreasing(lengths, 64)
    free = []
    for n in sorted(lengths.tolist(), reverse=True):
        fits = [f for f in free if f >= n]
        if fits:
            free[free.index(min(fits))] -= n
        else:
            free.append(64 - n)
    filled = np.bincount(rows, weights=lengths)
    assert many == len(free) and sorted(64 - filled) == sorted(free)


def test_no_documents(spark, docs):
    none = docs.where("false")
    assert histogram_packing.pack_documents(none).count() == matrix_packing.pack_matrices(none).count() == 0


def test_digests_follow_the_ids(docs):
    from spendgrid.llm.jobs import piece_digests
    pieces = histogram_packing.pack_documents(docs)
    rows = {(r.doc_id, r.start): zlib.crc32(r.ids) for r in pieces.collect()}
    assert {(r.doc_id, r.start): r.ids_crc32 for r in piece_digests(pieces).collect()} == rows
