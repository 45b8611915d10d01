"""The layout of visible text, on small made-up pages."""

from __future__ import annotations

import random
import re

import pytest

from panelbeam.llm import jobs
from panelbeam.llm.html_text import render_pages, visible_text

PAGES = {
    "<p>a<p>b<div>c</div>d": "a\n\nb\n\nc\nd",
    "<title>no</title><style>x</style>one <b>two</b>\n three<script>var t='</p>'</script>": "one two three",
    "<ul><li>a<li>b<ol start=3><li>x<li>y</ol><li>c</ul>": "- a\n- b\n  3. x\n  4. y\n- c",
    "<table><tr><th>name<th>n<tr><td>apple<td>1<tr><td>fig<td>22</table>": "name   n\napple  1\nfig    22",
    "<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td colspan=2>wide one<td>z</table>": "a  b\n   c\nwide one  z",
    "<table><caption>Results</caption><tr><td>a</table>": "Results\na",
    "<table><caption>Out<tr><td>a<td><table><caption>In<tr><td>b</table><tr><td>c</table>": "Out\na  In\n   b\nc",
    "<svg><title>no</title><defs><text>no</text></defs><g> <text>Jan</text><text>Feb</text></g></svg>": "Jan Feb",
    "<math><semantics><mrow><mi>x</mi> <mo>=</mo> <mn>1</mn></mrow><annotation>no</annotation></semantics></math>": "x=1",
    "a<svg/>b<math/>c<svg><desc/><path/><text>d</text></svg>": "abc d",
    "<div>a<svg><defs><g><p>b</div>c": "a\n\nb\n\nc",
    "x<span hidden>no</span><i style='display: none'>no</i><i style='visibility:hidden'>no</i>y": "xy",
    "<pre>a\n  b</pre>": "a\n  b",
    "a<br>b<br><br>c": "a\nb\n\nc",
    "a &amp; b &lt;c&gt; &eacute;&#33;": "a & b <c> é!",
    "<table>stray<tr><td>in</table>out": "stray\n\nin\n\nout",
    "<td>no table</td> here </div></p> still": "no table here still",
    "<dl><dt>t<dd>d<dt>u</dl>": "t\n  d\nu",
    "<a href=x>link</a><img alt=pic><!-- no --><template>no</template>": "link",
    "<p>open <b>bold": "open bold",
    "<table><tr><td>x<table><ul><li>a<td>b</table></table>": "x\n\n- a\n\nb",
    "<table><tr><td>" + "w" * 50 + "<td>n<tr><td>a<td>b</table>": "w" * 50 + "\n" + " " * 42 + "n\na" + " " * 41 + "b",
    "<p style='visibility:hidden'>no <b style='visibility:visible'>yes</b>": "yes",
    "<details>no<summary>short</summary>no</details><details open><summary>s</summary>long</details>": "short\ns\nlong",
    "": "",
}


@pytest.mark.parametrize("html", PAGES)
def test_layout(html):
    assert visible_text(html) == PAGES[html]


def test_deep_and_long_pages():
    assert visible_text("<div>" * 50_000 + "deep" + "</div>" * 50_000) == "deep"
    assert visible_text("<b>" * 50_000 + "x" + "<p>y" * 20_000).count("y") == 20_000
    assert len(visible_text("<table>" + "<tr><td>" + "a" * 100_000 + "<td>b" + "<tr><td>c<td>d" * 10_000 + "</table>")) < 1_000_000


def test_broken_pages_lose_no_text():
    """Tags in random order: every word shows once, whatever is left open or closed twice."""
    rng = random.Random(5)
    tags = "table table tr td td th tbody caption ul ol li p div dl dt dd blockquote b a h1 pre form span svg math g mi text".split()
    for _ in range(4000):
        words, page = 0, []
        for _ in range(rng.randrange(1, 30)):
            if rng.random() < 0.35:
                page.append(f"w{words}.")
                words += 1
            else:
                page.append(f"<{rng.choice(('', '', '/'))}{rng.choice(tags)}>")
        found = re.findall(r"w\d+\.", visible_text("".join(page)))
        assert sorted(found) == sorted(f"w{i}." for i in range(words)), "".join(page)


def test_pages_table(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    rows = {r["page_id"]: r["html"] for r in pages.collect()}
    found = {r["page_id"]: r["text"] for r in jobs.page_text(spark, small_dir).collect()}
    assert found.keys() == rows.keys() and not any("track(" in t or "<p>" in t for t in found.values())
    odd = spark.createDataFrame([(1, None, "x"), (None, "<p>a", "x"), (2, "", "x"), (2, "", "x")], "page_id long, html string, text string")
    assert sorted(map(tuple, render_pages(odd).collect()), key=str) == [(1, ""), (2, ""), (2, ""), (None, "a")]
    assert render_pages(odd.limit(0)).count() == 0
