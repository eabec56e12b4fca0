"""The block labeller: gradients, held-out layouts, and the text of given and odd pages."""

from __future__ import annotations

import re

import numpy as np
import pytest

from rulebook.llm import page_text


@pytest.fixture(scope="module")
def labeller():
    return page_text.train()


def test_gradients_equal_differences():
    rng, net = np.random.default_rng(0), page_text.Labeller()
    x, mask = rng.normal(size=(3, 5, page_text.INPUT)), np.array([[1, 1, 1, 1, 1], [1, 1, 0, 0, 0], [1, 1, 1, 1, 0.0]])
    wanted = rng.integers(0, 2, (3, 5))

    def loss():
        p = net.chances(x, mask)
        return -(mask * np.where(wanted, np.log(p), np.log(1 - p))).sum() / mask.sum()

    for w, g in zip(net.weights, net.gradients(x, mask, wanted)):
        at = tuple(rng.integers(0, n) for n in w.shape)
        held, w[at] = w[at], w[at] + 1e-5
        above, w[at] = loss(), held - 1e-5
        below, w[at] = loss(), held
        assert abs((above - below) / 2e-5 - g[at]) < 1e-6


def test_held_out_layouts(labeller):
    right = total = 0
    for blocks, labels in page_text.made_up_pages(200, seed=99):
        found = labeller.chances(*page_text.padded([page_text.features(blocks)]))[0] > 0.5
        right, total = right + int((found == np.array(labels, bool)).sum()), total + len(labels)
    assert right / total > 0.98


# Pages written for the test in layouts of their own. What is wanted stands between the signs « and ».
LAYOUTS = {
    "table page": """<table width=760><tr><td colspan=2><a href=/>Home</a> | <a href=/news>News</a> | <a href=/mail>Contact</a></td></tr>
        <tr><td><a href=/a>Archive</a><br><a href=/b>Weather</a><br><a href=/c>Sport</a></td>
        <td><h1>«The old bridge reopens»</h1><p>«After two years of work the bridge over the river is open again. The mayor cut the ribbon on Monday.»</p>
        <p>«Cyclists now have a lane of their own, which many had asked for during the planning of the works.»</p></td></tr>
        <tr><td colspan=2><a href=/i>Imprint</a> <a href=/p>Privacy</a></td></tr></table>""",
    "article with a table": """<header><a href=/>The Daily</a></header><main><h1>«Rain in spring»</h1><p>«The table shows how much rain fell in each month.»</p>
        <table><tr><th>«Month»</th><th>«Rain»</th></tr><tr><td>«March»</td><td>«41 mm»</td></tr><tr><td>«April»</td><td>«38 mm»</td></tr></table>
        <p>«May was drier than in any year since the records began.»</p></main><footer>Copyright The Daily</footer>""",
    "plain blog": """<div id=header><h1><a href=/>My garden</a></h1></div><div class=post><h2>«Planting beans»</h2><p>«Beans like warm soil, so wait until the middle of May.»
        <p>«Water them well in the first weeks.»</div><div class=sidebar><h3>About me</h3><p>I write about plants.</p></div><div id=footer>Powered by a blog</div>""",
    "nested sections": """<nav><ul><li><a href=/1>One</a><li><a href=/2>Two</a></ul></nav><article><section><h2>«First part»</h2><p>«It begins with a long walk along the coast.»</p></section>
        <section><h2>«Second part»</h2><ul><li>«Bring water.»<li>«Bring a hat.»</ul></section></article><section class=comments><p>Great walk!</p></section>""",
    "cookie notice first": """<div class="cookie-consent"><p>We use cookies to make this site better for you.</p><button>Accept</button></div>
        <div class=content><h1>«How bread rises»</h1><p>«Yeast turns sugar into gas, and the gas lifts the dough.»</p><blockquote>«Good bread takes time.»</blockquote></div><footer><p>All rights reserved.</p></footer>""",
    "advert inside": """<main><h1>«A night train»</h1><p>«The train leaves at nine and arrives before breakfast.»</p><div class="ad sponsored"><p>Buy two suitcases and pay for one.</p></div>
        <p>«Berths are narrow but clean, and the conductor brings tea.»</p></main><aside><h3>Related</h3><a href=/x>More trains</a></aside>""",
    "form after": """<div class="site-header top"><a href=/>Shop news</a></div><article><h1>«New opening hours»</h1><p>«From June the shop opens at eight on all days but Sunday.»</p></article>
        <div class="newsletter"><form><label>Your address</label><input><button>Sign up</button></form></div>""",
    "unclosed tags": """<ul class=menu><li><a href=/a>A<li><a href=/b>B</ul><div class="article entry"><h1>«Stars in August»</h1><p>«Look to the east after midnight.<br>The sky is darkest then.»<p>«No telescope is needed.»</div><div class=footer>Contact us""",
    "code and caption": """<nav><a href=/>Docs</a></nav><main><h1>«Counting lines»</h1><p>«Run this command in the folder.»</p><pre>«wc -l notes.txt»</pre><figure><img src=x><figcaption>«The output on a small file.»</figcaption></figure></main><footer><a href=/l>Licence</a></footer>""",
    "three columns of cells": """<table><tr><td><h1>City portal</h1></td></tr></table><table><tr><td><a href=/1>Offices</a><br><a href=/2>Schools</a></td><td><h2>«Water works on Mill Road»</h2>
        <p>«The water will be off on Tuesday morning between eight and eleven. Please fill a few bottles the evening before.»</p></td><td><a href=/3>Calendar</a><br><a href=/4>Map of the city</a></td></tr></table>
        <table><tr><td><a href=/5>Imprint</a></td></tr></table>""",
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_layouts_written_by_hand(labeller, name):
    wanted = " ".join(" ".join(re.sub("<br>", " ", t).split()) for t in re.findall("«(.*?)»", LAYOUTS[name], re.S))
    html = re.sub("[«»]", "", LAYOUTS[name])
    assert page_text.main_texts([html], labeller) == [wanted]


def test_given_pages(spark, any_tables, labeller):
    pages = spark.read.parquet(f"{any_tables}/pages.parquet")
    rows = page_text.extract(pages, labeller).collect()
    assert len(rows) == pages.count()
    html = {r.page_id: r.html or "" for r in pages.collect()}
    for r in rows:
        start, end = html[r.page_id].find("<article>"), html[r.page_id].find("</article>")
        if start >= 0 and end >= 0:
            inside = page_text.Blocks(html[r.page_id][start:end]).blocks
            assert r.text == " ".join(text for _, text, _ in inside)


def test_markup_and_odd_pages(spark, labeller):
    # Pages made up for the test.
    body = "<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One\n <b>t</b>wo&nbsp;three.<script>x</script><p>Four five six.</article><footer>Imprint</footer>"
    pages = [(1, "u", body), (2, None, None), (3, "u", ""), (4, "u", "<<</p>&bogus; <"), (None, "u", body), (5, "u", "<p>" + "word " * 200_000), (1, "u", body), (6, "u", "<div>" * 5000)]
    df = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, text int")
    rows = page_text.extract(df, labeller).collect()
    assert len(rows) == len(pages)
    assert all(r.text == "A & B One two three. Four five six." for r in rows if r.page_id in (1, None))
    assert all(r.text == "" for r in rows if r.page_id in (2, 3, 6))
    assert page_text.extract(df.limit(0), labeller).collect() == []
