"""Main text of made-up pages, and the cut against all labellings."""

from __future__ import annotations

import itertools
import os
import random
import re
from html import unescape

from peerlens.llm.html import content_side, extract_main_text, page_texts, train_block_classifier

PAGE = """<!DOCTYPE html><html><head><title>no</title><style>p{a:b}</style><script>var x="</p><p>no</p>";</script></head>
<body class="with-sidebar"><div id="cookie-notice">We use cookies. <button>no</button></div><header><h2>Site</h2></header><nav><ul><li><a href="/">no</a></ul></nav>
<div class="mainContent"><article><header><h1>A &amp; B</h1></header><p>First <b>bold<br>text</b>  &#233;&nbsp;x<p>Second, <a href="x">a link</a>.<!-- no --><ul><li>one<li>two</ul>
<div class="ad">no</div><table><tr><td>1</td><td>2</td></tr></table><section class="comments"><p>no, says a reader.</p></section></article></div>
<aside>no</aside><form><label>no</label><input></form><footer>&copy; no</footer>"""


def test_only_the_article_is_left(spark):
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, None), (3, "", ""), (4, "<p", ""), (5, "<p>" * 3000 + "x", "")], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert got[1] == "A & B\nFirst bold text é x\nSecond, a link.\none\ntwo\n1 2"
    assert got[2] == got[3] == "" and len(got) == 5
    assert extract_main_text(pages.limit(0)).count() == 0


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(1)
    for _ in range(60):
        n = rng.randrange(1, 8)
        costs = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(*rng.sample(range(n), 2), rng.random() * 2) for _ in range(n if n > 1 else 0)]
        price = lambda kept: sum(abs(c) for c, k in zip(costs, kept) if (c > 0) != k) + sum(w for a, b, w in edges if kept[a] != kept[b])
        assert abs(price(content_side(costs, edges)) - min(map(price, itertools.product([True, False], repeat=n)))) < 1e-6


def test_whole_table(spark, data_root):
    """The tables' pages hold their text in one article; markup in it is paragraphs, bold text and breaks."""
    folder = os.path.join(data_root, "sf0.01")
    for r in page_texts(spark, folder).join(spark.read.parquet(os.path.join(folder, "pages.parquet")).select("page_id", "html"), "page_id").collect():
        article = re.search(r"(?s)<article>(.*?)(</article>|$)", r.html or "")
        blocks = re.split(r"</?(?:p|h1)>", article[1]) if article else []
        texts = [" ".join(unescape(re.sub(r"</?b>", "", x).replace("<br>", " ")).split()) for x in blocks]
        assert r.text == "\n".join(x for x in texts if x) and r.n_chars == len(r.text)


def test_classifier_knows_text_from_links(spark, data_root):
    weights = train_block_classifier(spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet")))
    assert weights[0] > 0 > weights[1]
