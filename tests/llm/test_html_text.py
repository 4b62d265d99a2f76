"""Main text of web pages.  All pages are made up for these tests."""

import time

import pytest

from churnlens.llm import queries
from churnlens.llm.html_text import main_blocks, with_main_text

LONG = "The harbour was quiet when the first boats came in, and nobody on the quay seemed to notice them at all."
NEXT = "By noon the market had filled with people who wanted fish, bread and news from the islands further out."


def test_page_with_an_article():
    page = f"""<!DOCTYPE html><html><head><title>No &amp; title</title><style>p {{margin: 0}}</style>
    <script>var t = "</p><p>not text";</script></head><body class="has-sidebar nav-open">
    <header><a href="/">Home</a> <h2>The Daily</h2></header><nav><ul><li><a href=/a>News</a></li></ul></nav>
    <div class="cookie-notice"><p>{LONG}</p></div>
    <main><div class="ad">{NEXT}</div><article><header><h1>Boats &lt;3 &copy;</h1></header><!-- <p>hidden</p> -->
    <p>{LONG}<br>Line   two<p>No.</p><aside>{NEXT}</aside><ul><li><a href="x">A link</a></li><li>b<b>ol</b>d</ul>
    <form action="/s"><label>Mail</label><p>{LONG}</p><button>Go</button></form>
    <p title="a > b">{NEXT}&nbsp;</p><section id="comments"><article class="comment"><p>{LONG}</p></article></section>
    <footer>Tags</footer></article></main><footer><p>{LONG}</p></footer></body></html>"""
    assert main_blocks(page) == ["Boats <3 ©", f"{LONG} Line two", "No.", "A link", "bold", NEXT]


def test_short_articles_win_over_long_surroundings():
    assert main_blocks(f"<div class=box>{LONG * 9}</div><article><h1>Er.</h1><p>Er.</article><div>{LONG}") == ["Er.", "Er."]


def test_edges_by_text_lengths():
    """Nothing but the distribution of text tells where this page's text is."""
    page = f"""<body><div>Home | About</div><div>Sign in</div><ul>{"<li><a href=#>A menu entry that is quite long</a></li>" * 5}</ul>
    <div>en</div><h1>Boats</h1><p>{LONG}</p><p>Er.</p><p>{NEXT} {LONG}</p><p>Yes.</p><div>Copyright 1999</div>
    <h3>More</h3><ul>{"<li><a href=#>Another story with a long headline</a></li>" * 5}</ul></body>"""
    assert main_blocks(page) == ["Boats", LONG, "Er.", f"{NEXT} {LONG}", "Yes."]


def test_named_blocks():
    page = f"""<form id="aspnetForm"><div id="page-header">{LONG}</div><div class="menu"><div>{NEXT}</div>{LONG}</div><div id="content">
    <div class="entry-header"><h1>Boats</h1></div><p>{LONG}</p><div class="post-comments">{NEXT}</div><p>Bye</p></div></form>"""
    assert main_blocks(page) == []  # all of it is a form
    assert main_blocks(page.replace("form", "div")) == ["Boats", LONG, "Bye"]
    assert main_blocks(page.replace('<div id="content">', "<main>")) == ["Boats", LONG, "Bye"]


@pytest.mark.parametrize("page, want", [
    ("", []), ("  ", []), ("just text", ["just text"]), ("a < b and c > d", ["a < b and c > d"]), ("<p>a<p>b</p>", ["a", "b"]),
    ("<p>x</p><script>never closed <p>y</p>", ["x"]), ('<p>x</p><p class="never closed>y</p>', ["x"]), ("<p>x</p><!-- never closed <p>y</p>", ["x"]),
    ("<nav><ul><li>a</nav><p>x</p></div></ul>", ["x"]), ("<p hidden>a</p><p>x &#x41;&#66;&bogus;</p>", ["x AB&bogus;"])])
def test_broken_and_small_pages(page, want):
    assert main_blocks(page) == want


@pytest.mark.parametrize("part", ["<", "<a ", '<a b="', "<b><i>", "<div>", "</div>", "<!--", "<p>x", "&amp;", "<script>", "<div class=menu>", "= '"])
def test_long_pages_take_time_in_proportion(part):
    start = time.time()
    main_blocks(part * 200_000)
    assert time.time() - start < 10


def test_rows_of_pages(spark):
    rows = [(1, "a", "old", f"<article><p>{LONG}</p><p>é</p></article>"), (1, "a", "old", None), (None, None, None, ""), (2, "b", "old", f"<p>{LONG * 20_000}</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, text string, html string")
    got = {(r.page_id, r.html and len(r.html)): r.text for r in with_main_text(pages).collect()}
    assert sorted(got.values()) == sorted(["", "", f"{LONG}\n\né", LONG * 20_000])
    assert with_main_text(pages.limit(0)).collect() == []


def test_pages_of_a_folder(spark, tmp_path):
    spark.createDataFrame([(1, "u", "<article><h1>A</h1><p>\U0001f600 b</p></article>"), (2, None, None)], "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet")
    assert sorted(map(tuple, queries.page_texts(spark, str(tmp_path)).collect())) == [(1, "u", "A\n\n\U0001f600 b", 6), (2, None, "", 0)]
