"""Main texts of pages made up for the tests."""

import time

import pytest

from sproutline.llm.main_text import extract_main_text, main_text

LONG = "The first frost came early, the valves were open, and the meters went on counting through the night."


def test_article_without_its_surroundings():
    page = f"""<!doctype html><html><head><title>Site | Frost</title><style>p {{}}</style></head><body class="with-sidebar">
      <header><a href="/">Site</a></header><nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav>
      <div id="cookie-notice">We use cookies, as all do, and as you know.</div>
      <div class="wrap"><article class="post"><header class="entry-header"><h1>Early &amp; hard   frost</h1></header>
      <p>{LONG} <b>bo</b>ld<br>line<script>var s = "</p>";</script>
      <div class="ad">Buy, buy, buy, now, today, here.</div>
      <section><h2>Short</h2><p>Yes.</section><ul><li>one<li>two <a href="x">link</a></ul>
      <ul><li><a href="1">Related story</a><li><a href="2">Other story</a></ul>
      <form><p>Your mail, please</p><input></form></article>
      <section id="comments"><article class="comment"><p>{LONG} {LONG}</p></article></section></div>
      <div class="sidebar"><p>{LONG}</p></div><footer>&copy; Site, 2024, all rights</footer></body></html>"""
    assert main_text(page) == f"Early & hard frost {LONG} bold line Short Yes. one two link"


def test_pages_without_semantic_elements():
    menu = "<div><a href=1>one, two, three, four</a> <a href=2>five, six, seven</a></div>"
    assert main_text(f"{menu}<div><h1>Title</h1></div><div><p>{LONG}<p>{LONG}</div><p>Last line.</p>{menu}") == f"Title {LONG} {LONG} Last line."
    assert main_text(f"<table><tr><td>{menu}<td><p>{LONG}<p>Short.</table>") == f"{LONG} Short."
    assert main_text("just, text & more <3") == "just, text & more <3"


@pytest.mark.parametrize("html", [None, "", " ", "<nav>menu</nav>", "<!-- never closed, at all", "<script>x, y, z", "<p class='", "<a href=1>x</a>"])
def test_pages_without_text(html):
    assert main_text(html) == ""


def test_unusual_markup_takes_linear_time():
    start = time.perf_counter()
    for piece in ("<", "<!--", "<a x=\"", "<div>", "<p>", "</div>", "<script>", "&", "<li>x", "<span class=ad>"):
        main_text(piece * 50_000)
    assert time.perf_counter() - start < 30


def test_every_page_is_returned(spark):
    rows = [(1, "u", f"<p>{LONG}</p>", "x"), (1, "u", f"<p>{LONG}</p>", "x"), (None, None, None, None), (2, "v", f"<p>{'é, ' * 300_000}</p>", "")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert [(r.page_id, r.url, r.n_chars) for r in found] == [(1, "u", len(LONG)), (1, "u", len(LONG)), (None, None, 0), (2, "v", 899_999)]
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
