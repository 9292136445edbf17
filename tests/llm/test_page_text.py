"""Main text of pages: reading of untidy markup, decisions against all possible ones, and pages of known main text."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from riskweave.llm.page_layouts import training_page
from riskweave.llm.page_nodes import FEATURES, PageNodes
from riskweave.llm.page_text import fit_main_text, kept_nodes, main_text
from riskweave.operators.models import staged_log_odds

BLOG = """<!doctype html><HTML><body class="home has-sidebar comments-open"><div id=wrapper>
<div class="siteHeader"><a href="/">The Daily Letter</a><form action=/s><input name=q><button>Search</button></form></div>
<ul class="main-nav"><li><a href=/a>World news</a><li><a href=/b>Sport</a></ul>
<div class="entry-content"><h1>Bridges &amp; tunnels</h1><p>The first&nbsp;bridge was <i>built</i> in
   1901, and it stood for ninety years.<p>Then came the tunnel &mdash; longer, <a href=x>darker</a> and cheaper.
<div class="advertisement">Buy our umbrellas today. They never break in the rain.</div>
<ul><li>Length: 300 m<li>Cost: unknown</ul><script>document.write("<p>not text</p>")</script>
<p>Nobody has counted the people who cross it every day.</p></div>
<div class="sidebar"><h3>Most read</h3><ul><li><a href=1>Ten soups</a></li><li><a href=2>Rain again</a></li></ul></div>
<div id="comments"><h3>2 comments</h3><div class=comment><p>I crossed it yesterday, and it was closed for repairs.</p></div></div>
<div class="cookie-notice">We use cookies to improve this site.<button>Accept</button></div>
<div class="footer">&copy; 2020 The Daily Letter. All rights reserved.</div></div></body></HTML>"""


@pytest.fixture(scope="module")
def model(spark):
    return fit_main_text(spark)


def blocks(source):
    nodes = PageNodes()
    nodes.read(0, source)
    return [text for text in nodes.text if text]


def test_blocks_of_untidy_markup():
    assert blocks("a<b>b</b>c <br>d<p>e<p>f</div></p>g") == ["abc d", "e", "f", "g"]
    assert blocks("<ul><li>a<ul><li>b</ul>c<li>d</ul>") == ["a", "b", "c", "d"]
    assert blocks("<table><tr><td>a<td><p>b</table><dl><dt>c<dd>d</dl>") == ["a", "b", "c", "d"]
    assert blocks("x<!-- <p>no</p> --><script>'</p>'</script>y<style>z") == ["xy"]
    assert blocks("1 < 2 &lt;p&gt; &amp;amp; &#233;&nbsp;\t<img alt='>'>&eacute") == ["1 < 2 <p> &amp; é é"]
    assert blocks("<p title=\"it's\">a</p><p title='broken>b</p><!-- open") == ["a", "b"]
    assert blocks("") == blocks("<p> </p>") == []


def test_decisions_are_the_likeliest_without_contradictions():
    draw = random.Random(2)
    for _ in range(60):
        nodes = PageNodes()
        nodes.read(0, "".join(draw.choice(["<div>", "</div>", "x<hr>", "<p>y</p>"]) for _ in range(9)))
        odds = np.array([draw.gauss(0, 2) for _ in nodes.parent])
        size = len(odds)
        if size > 12:
            continue
        valid = [c for c in itertools.product([0, 1], repeat=size) if all(not c[i] or p < 0 or c[p] for i, p in enumerate(nodes.parent))]
        best = max(valid, key=lambda c: sum(-np.logaddexp(0, -o if kept else o) for kept, o in zip(c, odds)))
        assert kept_nodes(nodes, odds).tolist() == list(map(bool, best))


def test_pages_that_took_no_part_in_learning(model):
    wrong = total = 0
    for seed in range(10_000, 10_200):
        nodes = PageNodes()
        nodes.read(0, training_page(seed))
        features, main = nodes.features()
        assert features.shape == (len(nodes), len(FEATURES))
        kept = kept_nodes(nodes, np.where(main < 0, 0, staged_log_odds(features, model.arrays())[:, -1]))
        texts = [i for i, text in enumerate(nodes.text) if text]
        wrong += sum(bool(main[i]) != kept[i] for i in texts)
        total += len(texts)
    assert wrong < 0.02 * total


def test_main_text(spark, model):
    """The blog page is made up for the test."""
    long_page = "<nav><a href=1>Home</a></nav><article>" + "<p>One more line of the story.</p>" * 30_000 + "</article>"
    rows = [(1, "u", BLOG, 7), (2, None, None, 7), (3, "u", "", 7), (4, "u", "<nav><a href=1>Home</a></nav>", 7), (5, "u", long_page, 7), (1, "u", BLOG, 7)]
    got = main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int"), model).collect()
    text = {r.page_id: r.text for r in got}
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    assert text[1].split("\n") == [
        "Bridges & tunnels",
        "The first bridge was built in 1901, and it stood for ninety years.",
        "Then came the tunnel — longer, darker and cheaper.",
        "Length: 300 m",
        "Cost: unknown",
        "Nobody has counted the people who cross it every day.",
    ]
    assert (text[2], text[3], text[4]) == ("", "", "") and text[5] == "\n".join(["One more line of the story."] * 30_000)
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string"), model).count() == 0
