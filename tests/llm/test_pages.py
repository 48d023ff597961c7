"""Main-text extraction: messages against all labellings, and made-up pages."""

from itertools import product
from math import exp

import pytest

from textsieve.llm.pages import MainTextModel, features, labelled_pages, main_text_column, read_page


@pytest.fixture(scope="module")
def model():
    return MainTextModel().fit(labelled_pages())


def test_messages_sum_over_all_labellings(model):
    elements, _ = read_page("<nav><ul><li><a>Home</a></ul></nav><div class=post><p>Some words.</p><div><p>More</div></div>")
    weights = {}
    for states in product((0, 1), repeat=len(elements)):
        own = sum(model.weights.get(f, 0) for i, s in enumerate(states) if s for f in features(elements, i))
        weights[states] = exp(own + sum(model.pairs[states[e.parent]][s] for e, s in zip(elements[1:], states[1:])))
    total = sum(weights.values())
    expected = [sum(w for states, w in weights.items() if states[i]) / total for i in range(len(elements))]
    assert model.marginals(elements)[0] == pytest.approx(expected)


def test_made_up_page(model):
    html = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="home"><div id="cookieBanner"><p>We use cookies, as all sites do.</p></div>
    <nav><ul><li><a href="/a>b">One</a><li><a>Two</a></ul></nav><article><h1>Caf&eacute; &amp;amp; bar</h1><p>First   line<br>second <b>bold</b>&nbsp;line.
    <p>Next one, with 1 &lt; 2.<script>var x = "<p>no</p>";</script><!-- <p>no</p> --><aside><p>Read also this other story.</p></aside></article>
    <section class="comments"><p>I liked this article very much, thank you for it.</p></section><footer>&copy; Example</footer>"""
    assert model.main_text(html) == "Café &amp; bar\nFirst line second bold line.\nNext one, with 1 < 2."


def test_odd_pages(spark, model):
    rows = [(1, None), (2, ""), (3, "<"), (4, "<div " * 2000), (5, "<div>" * 3000 + "<p>Deep words of an article.</p>"), (6, "<script>never closed"), (7, "<article><p>" + "Long words. " * 50_000)]
    pages = spark.createDataFrame([(i, h, "x") for i, h in rows], "page_id long, html string, text string")
    found = {r.page_id: r.found for r in pages.select("page_id", main_text_column(model).alias("found")).collect()}
    assert found[1] == found[2] == found[6] == "" and all(t is not None for t in found.values())
    assert found[7] == ("Long words. " * 50_000).strip()
