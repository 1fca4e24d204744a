"""Held-out accuracy of the trained models, and exact texts of hand-written pages."""

import numpy as np
import pytest

from spendgrid.llm import main_text, quality
from spendgrid.llm.jobs import held_out, read
from spendgrid.llm.labelled_pages import labelled_pages


@pytest.fixture(scope="module")
def model():
    return main_text.train(labelled_pages())


def test_blocks_of_unseen_layouts_are_labelled_right(model):
    right = total = 0
    for page in labelled_pages(150, seed=77):
        blocks = main_text.page_blocks(page)
        right += sum(bool(a) == b.article for a, b in zip(model.decode(blocks), blocks))
        total += len(blocks)
    assert right > 0.98 * total


def test_viterbi_finds_the_best_of_all_labellings(model):
    for page in labelled_pages(200, seed=5):
        blocks = main_text.page_blocks(page)[:9]
        scores = model.scores(blocks)
        every = [[n >> i & 1 for i in range(len(blocks))] for n in range(1 << len(blocks))]
        worth = lambda y: model.steps[2, y[0]] + sum(s for s, v in zip(scores, y) if v) + sum(model.steps[a, b] for a, b in zip(y, y[1:]))
        assert worth(model.decode(blocks)) == pytest.approx(max(map(worth, every)))


@pytest.mark.parametrize("tag, rest", [("svg", ["After"]), ("object", ["After"]), ("script", []), ("textarea", [])])
def test_only_some_unclosed_elements_hide_the_rest_of_a_page(tag, rest):
    # Made-up broken page: the element is never closed.
    page = f"<p>Before</p><{tag} class='x'><p>After</p>"
    assert [b.text for b in main_text.page_blocks(page)] == ["Before", *rest]


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body class="menu">
<nav><ul><li><a href="/a">Home</a></li></ul></nav><!-- <p>gone</p> --><div class="ad">Buy this now, it is good.</div>
<article><h1>A  title&nbsp;&amp; more</h1><p>First <b>bo</b>ld&#33;
 line<br>goes on.<p>Short.</article><section id="comments"><p>I like this article a lot.</p></section>
<form><label>Mail</label><input value="a>b"></form><footer>&copy; us. All rights reserved.</footer>"""


def test_pages_become_their_articles(spark):
    rows = [(1, PAGE), (2, None), (3, ""), (4, PAGE), (5, "<<< a < b & <p"), (6, "<article><p>" + "long text. " * 50000)]
    pages = spark.createDataFrame([(i, h, "x", 1) for i, h in rows], "page_id long, html string, text string, url int")
    got = {r.page_id: r for r in main_text.extract_main_text(pages).collect()}
    assert got[1].text == got[4].text == "A title & more\nFirst bold! line goes on.\nShort." and got[1].url == 1
    assert got[2].text == got[3].text == "" and len(got[6].text) == 50000 * 11 - 1
    assert set(got) == set(range(1, 7))
    assert main_text.extract_main_text(pages.where("false")).count() == 0


def test_quality_of_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    docs, labels = read(spark, tables, "documents"), read(spark, tables, "labels")
    odd = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(-1, None), (-2, ""), (-3, "! " * 100000), (None, "no id")], "doc_id long, text string"))
    scored = quality.score_documents(odd, docs, labels.where(~held_out())).cache()
    assert scored.count() == docs.count() + 4 and scored.where("quality_score between 0 and 1").count() == scored.count()
    rows = scored.join(labels.where(held_out()), "doc_id").toPandas()
    assert len(rows) > 50 and np.mean((rows.quality_score >= 0.5) == (rows.quality == 1)) > 0.9


def test_quality_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b c", 3)], "doc_id long, text string, label int")
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1)], "doc_id long, quality int")
    assert [r.quality_score for r in quality.score_documents(docs, docs, labels).collect()] == [0.5]
    assert quality.score_documents(docs.where("false"), docs, labels).count() == 0
