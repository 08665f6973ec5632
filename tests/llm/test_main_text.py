"""Articles in pages of different make; the pages are made up for the test."""

import time

import pytest

from fieldveil.llm.main_text import extract_main_text, main_text

LONG = "Many plain words stand in this paragraph of the article, one after the other, until it ends. " * 3
MENU = '<ul>' + "".join(f'<li><a href="/{i}">Menu entry {i}</a></li>' for i in range(9)) + "</ul>"
CASES = {
    "marked article": (
        f"<html><head><title>T</title><style>p{{}}</style></head><body><nav>{MENU}</nav><!-- x --><div class='ad'>Buy this</div>"
        f"<article><h1>Head &amp; line</h1><p><b>First<br><p>{LONG}</p><p>Second\n  one</p></article>"
        f"<aside>{LONG}</aside><footer>&copy; me</footer></body></html>", f"Head & line First {LONG}Second one"),
    "only divisions": (
        f"<body><div id='top-menu'>{MENU}</div><div>{MENU}</div><div class='post'><h2>Title</h2><p>{LONG}</p><p>{LONG}</p></div>"
        f"<div class='comments'><p>{LONG}</p></div><script>var a = '<p>';</script>", f"Title {LONG}{LONG}"),
    "two sections": (f"<main><section><p>{LONG}</p></section><section><p>Short end</p></section></main>", f"{LONG}Short end"),
    "comments inside": (f"<article><p>{LONG}</p><form>Name <input></form><div class='reader comments'>No!</div></article>", LONG),
    "article header": (f"<article><header><h1>Top</h1></header><p>{LONG}</p></article>", f"Top {LONG}"),
    "inline tags join": (f"<article><p>un<b>brok</b>en {LONG}</article>", f"unbroken {LONG}"),
    "cut short": (f"<article><p>{LONG}</p><p>A &amp", f"{LONG}A &"),
    "sidebar layout": (
        f"<div class='content has-sidebar'><article><p>{LONG}</p></article></div><div class='sidebar'><p>Other</p></div>", LONG),
    "page without comments": (f"<div id='page' class='no-comments'><div><p>{LONG}</p></div></div>", LONG),
    "form around the page": (f"<form><div class='site-footer'>Me</div><div><p>{LONG}</p><p>{LONG}</p></div></form>", LONG * 2),
    "long comments": (f"<div><p>{LONG}</p><p>{LONG}</p></div><div class='comment-list'><article>{LONG * 5}</article></div>", LONG * 2),
    "longer cookie notice": (f"<div class='cookie-notice'>{LONG * 20}</div><div><p>A short post.</p></div>", "A short post."),
    "article and longer notice": (
        f"<div class='cookie-notice'><p>{LONG * 20}</p></div><article><p>A short post.</p></article>", "A short post."),
    "longer footer": (f"<div><p>A short post.</p></div><footer><p>{LONG * 20}</p></footer>", "A short post."),
    "longer aside inside": (f"<article><p>A short post.</p><aside><p>{LONG * 20}</p></aside></article>", "A short post."),
    "many comments inside": (
        "<article><p>A short post.</p>" + f"<div class='comment'><p>{LONG}</p></div>" * 12 + "</article>", "A short post."),
    "plain text": ("Just  words", "Just words"), "empty": ("", ""), "null": (None, ""), "only a menu": (f"<nav>{MENU}</nav>", ""),
}


@pytest.mark.parametrize("case", CASES)
def test_article(case):
    page, text = CASES[case]
    assert main_text(page) == " ".join(text.split())


def test_deep_and_long_pages():
    assert main_text("<div>" * 3000 + f"<p>{LONG}") == LONG.strip()
    assert len(main_text(f"<article>{'<p>' + LONG * 20}" * 50 + "</article>")) > 200_000


def test_time_grows_with_the_page():
    begun = time.perf_counter()
    assert main_text("<div>x" * 100_000) == " ".join("x" * 100_000)
    main_text("<p>x<b>" * 50_000 + "</i></article>" * 50_000)
    assert time.perf_counter() - begun < 30


def test_pages_table(spark):
    rows = [(1, "u", CASES["cut short"][0], "x"), (1, "u", CASES["cut short"][0], "x"), (None, None, None, None)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert len(found) == 3 and all(r.n_chars == len(r.text) for r in found)
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
