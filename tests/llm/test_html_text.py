"""Main text of invented pages: held-out layouts for the network, and pages written out by hand."""

from __future__ import annotations

import numpy as np

from weft.llm import html_text
from weft.llm.html_text import main_text, page_blocks, trained_labeller


def test_blocks_of_unseen_layouts_are_labelled_right():
    rng, model = np.random.default_rng(12345), trained_labeller()
    pages = [html_text._layout(rng) for _ in range(200)]
    x, _ = html_text._padded([html_text._vectors([b for b, _ in p]) for p in pages])
    logits, _ = model._forward(x, np.array([len(p) for p in pages]))
    right = [(logits[k, i] > 0) == label for i, p in enumerate(pages) for k, (_, label) in enumerate(p)]
    assert np.mean(right) > 0.98


def test_gradients_match_finite_differences():
    rng, model = np.random.default_rng(2), html_text.BlockLabeller(3)
    model.weights = [w.astype(np.float64) for w in model.weights]
    x, lengths = rng.standard_normal((5, 3, model.weights[0].shape[0])) * 0.1, np.array([5, 2, 4])
    labels, inside = rng.integers(2, size=(5, 3)).astype(float), np.arange(5)[:, None] < lengths

    def loss():
        logits, _ = model._forward(x, lengths)
        return ((np.logaddexp(0, logits) - labels * logits) * inside).sum() / inside.sum()

    for w, g in zip(model.weights, model._gradients(x, lengths, labels)):
        flat, at = w.reshape(-1), rng.integers(w.size)
        flat[at] += 1e-5
        up = loss()
        flat[at] -= 2e-5
        down = loss()
        flat[at] += 1e-5
        assert np.isclose((up - down) / 2e-5, g.reshape(-1)[at], atol=1e-5)


PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{}</style></head><body>
<nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav><div class="ad">Buy now</div>
<article><h1>The &amp; title</h1><p>First <b>bold</b>face
   text<br>goes on<p>Second&nbsp;one &lt;here&gt;</p><script>var t = "</p>";</script></article>
<div class="comments"><p>I disagree</p></div><footer>&copy; someone</footer></body></html>"""


def test_a_page_written_by_hand(spark):
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<nav><a href=x>Only a menu</a></nav>"), (5, PAGE[:PAGE.index("goes on") + 4])]
    df = spark.createDataFrame(rows, "page_id long, html string")
    got = {r.page_id: r.text for r in df.select("page_id", main_text("html").alias("text")).collect()}
    start = "The & title First boldface text goes"
    assert got == {1: f"{start} on Second one <here>", 2: "", 3: "", 4: "", 5: start}
    assert df.limit(0).select(main_text("html")).count() == 0


def test_broken_markup_is_read_as_far_as_it_goes():
    assert [t for _, t, _ in page_blocks("</p></div>a<p>b<b>c<p>d</b>e<div>f &am")] == ["a", "bc", "de", "f &am"]
    assert page_blocks("<p" * 10) is not None


def test_a_head_ends_where_the_page_begins():
    head = "<html><head><meta charset=utf-8><title>Title</title><noscript><img src=x>hidden</noscript><style>p {}</style>\n"
    for rest in ("<p>Shown</p>", "</head><p>Shown", "<body><p>Shown", "<div><p>Shown</div>", "Shown", "<a href=x>Shown</a>"):
        assert [text for _, text, _ in page_blocks(head + rest)] == ["Shown"]
