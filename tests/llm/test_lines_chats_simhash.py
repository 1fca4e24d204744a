"""Line dedup, chat snapshots, components and SimHash groups on small tables."""

import random
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from spendgrid.llm import chat_snapshots, components, line_dedup, simhash


def roots(pairs, nodes):
    """Smallest reachable node of each node, by plain search."""
    near = defaultdict(set)
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    out = {}
    for n in sorted(nodes):
        if n not in out:
            todo = [n]
            while todo:
                x = todo.pop()
                if x not in out:
                    out[x] = n
                    todo += near[x]
    return out


def test_components_match_plain_search(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(1000 + i, 1001 + i) for i in range(40)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(pairs, "x long, y long")).collect()}
    nodes = {n for p in pairs for n in p}
    want = roots(pairs, nodes)
    assert {n: got.get(n, n) for n in nodes} == want


def test_site_boilerplate_is_dropped(spark):
    rows = [(i, "a", f"Menu\nown line {i}\n\n  Menu ") for i in range(10)]
    rows += [(20 + i, "b", "Menu\nshared page") for i in range(9)] + [(40 + i, "b", f"other {i}") for i in range(9)]
    rows += [(60, None, "Menu\nx"), (61, "a", None), (62, "a", ""), (0, "a", "Menu\nown line 0\n\n  Menu ")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, source string, text string, lines_dropped int")
    out = line_dedup.drop_boilerplate(docs, max_ratio=0.3).collect()
    assert len(out) == len(rows)
    texts = {r.doc_id: (r.text, r.lines_dropped) for r in out}
    assert texts[3] == ("own line 3\n", 2)
    # Copies of one page count once, so their lines aren't boilerplate.
    assert texts[25] == ("Menu\nshared page", 0)
    assert texts[60] == ("Menu\nx", 0) and texts[61] == (None, 0) and texts[62] == ("", 0)


def test_rare_headers_go_and_near_copies_stay(spark):
    # Made-up pages: 3 % have a header, 3 % a footer, and 100 are one notice with a few words changed.
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    pages = [[" ".join(words(30)), " ".join(words(12))] for _ in range(900)]
    plain = ["\n".join(p) for p in pages]
    texts = [f"Site news\n{t}" if i % 30 == 0 else f"{t}\nAll rights reserved" if i % 30 == 1 else t for i, t in enumerate(plain)]
    notice = [words(25), words(8), words(40), words(6)]
    for _ in range(100):
        copy = [[w if rng.random() > 0.04 else words(1)[0] for w in line] for line in notice]
        texts.append("\n".join(" ".join(line) for line in copy))
    docs = spark.createDataFrame([(i, "a", t) for i, t in enumerate(texts)], "doc_id long, source string, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs).collect()}
    assert [got[i] for i in range(900)] == plain
    assert [got[i] for i in range(900, 1000)] == texts[900:]


def plain_boilerplate(docs, copies, ratio, least):
    """Lines on more than ``ratio`` of a site's different pages, without pages whose id is in ``copies``."""
    pages, found = defaultdict(set), defaultdict(set)
    for i, site, text in docs:
        if site is not None and text is not None:
            pages[site].add(text)
            if i not in copies:
                for line in text.split("\n"):
                    found[site, line.strip(" \t\r")].add(text)
    return {(site, line) for (site, line), held in found.items() if line and len(held) >= least and len(held) > ratio * len(pages[site])}


def test_menus_go_from_pages_made_up_mostly_of_them(spark):
    # Made-up sites: on "a" every page has 150 words of menu and 30 of its own; on "b" a third of all
    # pages are copies of one notice with a few words changed; "c" has both.
    rng = random.Random(11)
    words = lambda n: [f"w{rng.randrange(9000)}" for _ in range(n)]
    menu = [" ".join(words(n)) for n in (40, 3, 60, 27, 20)]
    page = lambda: "\n".join(menu[:2] + [" ".join(words(18)), " ".join(words(12))] + menu[2:])
    notice = [words(25), words(8), words(40), words(6), words(70)]
    copy = lambda: "\n".join(" ".join(w if rng.random() > 0.03 else words(1)[0] for w in line) for line in notice)
    rows = [(i, "a", page()) for i in range(600)]
    rows += [(1000 + i, "b", " ".join(words(40))) for i in range(400)] + [(2000 + i, "b", copy()) for i in range(200)]
    rows += [(3000 + i, "c", page()) for i in range(400)] + [(4000 + i, "c", copy()) for i in range(200)]
    rows += [(5000, "a", " ".join(words(300_000)) + "\n" + menu[0]), (5001, "a", None), (5002, None, menu[0]), (5003, "a", "")]
    copies = {*range(2000, 2200), *range(4000, 4200)}
    want = plain_boilerplate(rows, copies, 0.01, 3)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: (r.text, r.lines_dropped) for r in line_dedup.drop_boilerplate(docs).collect()}
    for i, site, text in rows:
        kept = None if text is None else "\n".join(line for line in text.split("\n") if (site, line) not in want)
        assert got[i] == (kept, 0 if text is None else text.count("\n") - kept.count("\n") + (kept == "" and text != "")), i
    assert len(want) == 10 and line_dedup.drop_boilerplate(docs.where("false")).count() == 0


def test_only_maximal_conversations_are_rendered(spark):
    # Made-up chats: 1 is a snapshot of 2, 3 repeats 2, 4 shares its first turn only, 5 has a repeated row.
    rows = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (3, 0, "user", "hi"), (3, 1, "assistant", "hello"),
            (4, 0, "user", "hi"), (4, 1, "assistant", "bye"), (5, 3, "user", None), (5, 3, "user", None), (6, 0, None, "user"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, last string")
    got = {r.conv_id: (r.n_turns, r.text) for r in chat_snapshots.render_conversations(turns, "[", "]").collect()}
    assert got == {2: (2, "[user\nhi]\n[assistant\nhello]\n"), 4: (2, "[user\nhi]\n[assistant\nbye]\n"), 5: (1, "[user\n]\n"), 6: (1, "[\nuser]\n")}
    assert chat_snapshots.render_conversations(turns.where("false")).count() == 0


def plain_fingerprint(text, size):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_plain_version():
    for text in ["", "One", "one TWO", "a b c a b c a b c d", "é É x\x0by z w", "long " * 70000 + "end"]:
        if len(text) < 1000:
            assert simhash.fingerprint(text.encode(), 3) == plain_fingerprint(text, 3)
    assert simhash.fingerprint(b"w " * 70000, 3) == xxhash.xxh64_intdigest(b"w w w", seed=42)


@pytest.mark.parametrize("bits,bucket", [(1, 256), (2, 256), (1, 3), (2, 3), (2, 0)])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, bits, bucket):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    rng = random.Random(bits)
    values = [rng.getrandbits(64) for _ in range(40)]
    for v in values[:30]:
        for _ in range(6):
            values.append(v := v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64) if rng.random() < 0.6 else 0))
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    pairs = [(a, b) for i, a in enumerate(values) for b in values[i + 1:] if ((a ^ b) & (1 << 64) - 1).bit_count() <= bits]
    got = [tuple(r) for r in simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values], "v long"), bits).collect()]
    assert set(map(frozenset, got)) <= set(map(frozenset, pairs))
    assert roots(got, values) == roots(pairs, values)


def test_later_budgets_prune_more_than_equal_segments(spark):
    # Pairs that are equal in the first three of seven segments, with 0 to 6 other bits changed.
    rng = random.Random(4)
    pairs = []
    for _ in range(2000):
        a = rng.getrandbits(63)
        b = a
        for bit in rng.sample(range(27, 63), rng.randrange(7)):
            b ^= 1 << bit
        pairs.append((a, b))
    frame = spark.createDataFrame(pairs, "a long, b long")
    left = {tuple(r) for r in frame.where(simhash.within_budgets(F.col("a"), F.col("b"), F.lit(0), 2)).collect()}
    assert left == {(a, b) for a, b in pairs if ((a ^ b) & (1 << 54) - 1).bit_count() <= 1} and len(left) < len(pairs) / 2


def test_groups_of_documents(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base), (3, base), (3, base), (9, base.upper()), (1, "something else entirely here"), (7, None), (8, " "), (None, base)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component_id int")
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_copy_groups(docs).collect())
    assert got == [(0, 3), (1, 1), (3, 3), (3, 3), (5, 3), (7, 7), (8, 7), (9, 3)]
    assert simhash.near_copy_groups(docs.where("false")).count() == 0
