import itertools
import time

import numpy as np
import pytest

from clicktrail.llm import example_pages, html_text


@pytest.fixture(scope="module")
def field():
    return html_text.fit(example_pages.pages(400))


def test_held_out_pages(field):
    pages = [html_text.blocks(p) for p in example_pages.pages(200, seed=99)]
    right = [label == b.main for page in pages for b, label in zip(page, field.labels(page))]
    assert sum(right) / len(right) > 0.99


def test_odd_pages(spark, field):
    page = '<body><nav><a href="/">Home</a></nav><article><h1>A &amp;\n B</h1><p>Some text, and more &lt;p&gt;.<p>Second\xa0 one.</article><footer>&copy; x</footer>'
    rows = [(1, None), (2, ""), (3, page), (3, page), (4, "<script>x"), (5, "<!-- open"), (6, "<p " * 2000)]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, html string, text int")
    got = [(r.page_id, r.text) for r in html_text.main_text(pages, field).collect()]
    want = "A & B\nSome text, and more <p>.\nSecond one."
    assert got[:6] == [(1, ""), (2, ""), (3, want), (3, want), (4, ""), (5, "")] and len(got) == 7
    assert html_text.main_text(pages.limit(0), field).count() == 0


def test_stray_quotes_leak_no_markup():
    page = """<p title=don't>One.<p title="a>b" class='c>d'>Two.<p "x>Three.<p title = 'it"s'>Four.<div title="open>Five.</div>"""
    assert [b.text for b in html_text.blocks(page)] == ["One.", "Two.", "Three.", "Four.", "Five."]


@pytest.mark.parametrize(
    "piece", ["<p ", "<div>a", "<p='", '<a b="', "</script ", "<script", "<!--", "<table><x>", "<p><table><h1>a</b>", "</q><td>a", "<", "&amp"]
)
def test_broken_pages_take_time_in_proportion(piece):
    html_text.blocks(piece * 100)
    began = time.process_time()
    html_text.blocks(piece * (1_000_000 // len(piece)))
    assert time.process_time() - began < 15


def test_labels_are_the_most_probable_of_all(field):
    """Viterbi against every labelling of short pages."""
    for page in map(html_text.blocks, example_pages.pages(20, seed=5)):
        page = page[:9]
        own = [sum(field.weights.get(f, 0.0) for f in b.features) for b in page]

        def value(labels):
            return sum(o for o, main in zip(own, labels) if main) + sum(field.follow[a, b] for a, b in zip(labels, labels[1:]))

        best = max(itertools.product((0, 1), repeat=len(page)), key=value)
        assert np.isclose(value([int(x) for x in field.labels(page)]), value(best))
