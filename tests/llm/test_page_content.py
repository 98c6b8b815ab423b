"""The page model's probabilities equal a sum over all labellings, and it extracts articles it was not trained on."""

import itertools

import numpy as np
import pytest

from riskloom.llm.labelled_pages import labelled_pages
from riskloom.llm.page_content import (
    EDGES,
    FEATURES,
    ContentModel,
    Forest,
    content_blocks,
    extract_content,
    fit_content_model,
    page_tree,
)


@pytest.fixture(scope="module")
def model():
    return fit_content_model(labelled_pages(400))


def test_marginals_equal_a_sum_over_all_labellings():
    rnd = np.random.default_rng(4)
    model = ContentModel(rnd.normal(size=FEATURES), rnd.normal(size=(EDGES, 2, 2)))
    pages = ["<body><nav>a</nav><article><p>b<p>c</article>", "only text", "<ul><li>x<li><b>y</b> z</ul>"]
    forest = Forest([page_tree(p) for p in pages])
    n = len(forest.parent)
    own = np.bincount(forest.node, model.features[forest.feature], n)
    total, one, pairs = 0.0, np.zeros(n), np.zeros((n, 2, 2))
    for labels in itertools.product((0, 1), repeat=n):
        weight = own @ labels + sum(model.edges[forest.edge[c], labels[p], labels[c]]
                                    for c, p in enumerate(forest.parent) if p >= 0)
        weight = np.exp(weight)
        total += weight
        one += weight * np.array(labels)
        for c, p in enumerate(forest.parent):
            if p >= 0:
                pairs[c, labels[p], labels[c]] += weight
    marginals, joint = model.marginals(forest)
    assert np.allclose(marginals, one / total)
    assert np.allclose(joint, pairs / total)


def test_articles_of_unseen_pages(model):
    pages = labelled_pages(300, seed=99)
    trees = [page_tree(p) for p in pages]
    expected = [[x for x, label in zip(t.text, t.label) if x is not None and label] for t in trees]
    right = sum(a == b for a, b in zip(content_blocks(pages, model), expected))
    assert right >= 0.95 * len(pages)


def test_blocks_white_space_and_references(model):
    page = ("<!DOCTYPE html><html><head><title>T</title><script>var t='</p>';</script></head><body><nav><ul><li><a href=/>x</a></ul>"
            "</nav><article><h1>A &amp; B</h1><p>One\n  two&nbsp;<b>three</b>&#33;<br>four<p>Fi<i>ve</i><ul><li>six<li>seven</ul>"
            "<script>no()</script>tail</article><footer>&copy; z</footer>")
    assert content_blocks([page], model) == [["A & B", "One two three! four", "Five", "six", "seven", "tail"]]


def test_long_comment_threads_stay_out(model):
    page = ("<body><main><article><h1>Title here.</h1><p>A short article, of one sentence.</p></article><section class='comments'>"
            + "<div class='comment'><p>I read this. It was short, but it was fine.</p></div>" * 300 + "</section></main></body>")
    assert content_blocks([page], model) == [["Title here.", "A short article, of one sentence."]]


def test_odd_rows(spark, model):
    deep = "<div>" * 3000 + "deep" + "</div>" * 3000
    rows = [(1, None, 0), (2, "", 0), (3, " \n", 0), (4, "<p", 0), (4, "<p", 0), (None, deep, 0), (7, "</p></div>&#0;&bogus;", 0),
            (8, "<article><p>" + "word " * 200_000, 0), (9, "<script>x", 0)]
    got = extract_content(spark.createDataFrame(rows, "page_id int, html string, text int"), model).collect()
    assert len(got) == len(rows)
    assert {r.page_id: r.text for r in got if r.page_id in (1, 2, 3, 9)} == {1: "", 2: "", 3: "", 9: ""}
    assert next(r.text for r in got if r.page_id == 8) == " ".join(["word"] * 200_000)
    assert extract_content(spark.createDataFrame([], "html string"), model).count() == 0
