"""Extract the main text of web pages by composite text density.

Every element of a page has a density: its characters for each tag inside it,
lowered where many of them belong to links.  The element whose children have the
largest sum of densities holds the article.  Where the page marks an article or
main part around it, that is taken as a whole.  Otherwise parts beside it count
too, if they are as dense as the least dense element on the way up to the body.
Menus, page headers, footers, sidebars, notices, adverts, forms, scripts and
reader comments are left out before, by their tags, classes, ids and roles.  A
form, menu or other such part that holds the page's one article, or nearly all of
its text, is a wrapper and stays.  Comments, adverts, cookie notices, footers and what
stands beside the text inside an article may well be longer than it; they stay only
where no other text is left.

White space becomes single spaces, and blocks are joined by a space.  A null or
empty page gives an empty text.  Broken markup is read as browsers do: unclosed
paragraphs, items and cells end where the next begins.  Repeated rows each give a
row, and an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i img kbd mark q s samp small span strong sub sup time tt u "
                   "var wbr".split())
LEFT_OUT = frozenset("button canvas head iframe noscript object option select script style svg template textarea "
                     "title".split())
#: Parts that are left out unless they turn out to hold the article.
BESIDE = frozenset("aside dialog footer form menu nav".split())
#: Classes, ids and roles that mark such parts, alone or joined with each other and with the words of `PLACES`.
LEFT_OUT_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary "
                           "contentinfo cookie cookies consent footer masthead menu nav navbar navigation newsletter notice "
                           "notices popup promo promoted related replies share sharing sidebar social sponsor sponsored "
                           "subscribe toolbar widget".split())
PLACES = frozenset("area bar bottom buttons global items left links list main primary right secondary section site "
                   "top".split())
#: Parts marked by these are never wrappers.
NO_WRAPPERS = frozenset("ad ads advert adverts advertisement comment comments consent contentinfo cookie cookies footer replies "
                        "sponsor sponsored".split())
#: Another part that holds more than this share of the text outside of links is a wrapper.
NEARLY_ALL = 0.9
WHOLE = ("article", "main")
#: Open elements that a new one ends, and the elements that keep them open.
ENDS = {"li": (("li",), ("ul", "ol")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
        "tr": (("tr", "td", "th"), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table"))}


@lru_cache(4096)
def _marks(names: str) -> frozenset[str]:
    """The words of `LEFT_OUT_NAMES` in those names, separated by white space, that mark a part to leave out."""
    found = set()
    for name in names.lower().split():
        words = set(re.findall(r"[^\W_]+", name))
        if words <= LEFT_OUT_NAMES | PLACES:
            found |= words & LEFT_OUT_NAMES
    return frozenset(found)


class _Element:
    __slots__ = ("tag", "up", "depth", "start", "end", "chars", "tags", "link_chars", "link_tags", "children", "density")

    def __init__(self, tag: str, up: _Element | None, start: int):
        self.tag, self.up, self.start, self.end = tag, up, start, start
        self.depth = up.depth + 1 if up else 0
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.children: list[_Element] = []
        self.density = 0.0


class _Page(HTMLParser):
    """Builds the elements of a page; the text of each is a range of `texts`."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.root = self.at = _Element("body", None, 0)
        self.elements = [self.root]
        self.left_out: list[str] = []  # open elements inside a part that is left out
        self.beside: list[tuple[_Element, bool]] = []  # parts that may be left out, and whether they can be wrappers
        self.articles: list[_Element] = []  # articles and main parts that are not inside another
        self.open: dict[str, list[_Element]] = defaultdict(list)  # by tag, outermost first

    def _close(self, element: _Element) -> None:
        """Close `element` and all that is open inside it."""
        while True:
            at = self.at
            at.end, up = len(self.texts), at.up
            if up is None:
                return
            for count in ("chars", "tags", "link_chars", "link_tags"):
                setattr(up, count, getattr(up, count) + getattr(at, count))
            self.at = up
            self.open[at.tag].pop()
            if at.tag not in INLINE:
                self.texts.append(" ")
            if at is element:
                return

    def _depth(self, tags: tuple[str, ...]) -> int:
        """How deep the innermost open element of `tags` lies; 0 without any."""
        return max((self.open[tag][-1].depth for tag in tags if self.open[tag]), default=0)

    def _open(self, tags: tuple[str, ...], until: tuple[str, ...] = ()) -> _Element | None:
        """The outermost open element of `tags` below the next of `until`."""
        above = self._depth(until)
        found = []
        for tag in tags:
            same = self.open[tag]
            at = bisect_right(same, above, key=lambda e: e.depth)
            found += same[at:at + 1]
        return min(found, key=lambda e: e.depth, default=None)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.left_out:
            if tag not in VOID:
                self.left_out.append(tag)
            return
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            ended = self._open(*ENDS[tag]) if tag in ENDS else None
            ended = ended or (self._open(("p",), ("td", "th", "li")) if tag != "br" else None)
            if ended is not None:
                self._close(ended)
            self.texts.append(" ")
        if tag in VOID:
            self.at.tags += 1
            return
        names = [v for k, v in attrs if v and k in ("class", "id", "role")] if attrs else ()
        marks = _marks(" ".join(names)) if names and tag not in WHOLE else ()
        if tag in LEFT_OUT:
            self.left_out.append(tag)
            return
        self.at.tags += 1
        self.at.link_tags += tag == "a"
        element = _Element(tag, self.at, len(self.texts))
        self.at.children.append(element)
        self.elements.append(element)
        in_article = self._depth(WHOLE) > 0
        if marks or tag in BESIDE or tag == "header" and not in_article:
            self.beside.append((element, not in_article and tag != "footer" and NO_WRAPPERS.isdisjoint(marks)))
        if tag in WHOLE and not in_article:
            self.articles.append(element)
        self.open[tag].append(element)
        self.at = element

    def handle_endtag(self, tag: str) -> None:
        if self.left_out:
            if tag in self.left_out:
                while self.left_out.pop() != tag:
                    pass
            return
        if self.open[tag] and (tag in WHOLE or self.open[tag][-1].depth > self._depth(WHOLE)):
            self._close(self.open[tag][-1])

    def handle_data(self, data: str) -> None:
        if self.left_out:
            return
        self.texts.append(data)
        chars = len(data) - data.count(" ")
        self.at.chars += chars
        if self.open["a"]:
            self.at.link_chars += chars


def _inside(element: _Element) -> Iterator[_Element]:
    """`element` and all elements in it."""
    held = [element]
    while held:
        element = held.pop()
        held += element.children
        yield element


def _leave_out_parts(page: _Page) -> None:
    """Take the parts beside the article out of the page, innermost first."""
    for element, wrapper in reversed(page.beside):
        plain, total = element.chars - element.link_chars, page.root.chars - page.root.link_chars
        if plain == total > 0 or wrapper and plain > NEARLY_ALL * total:
            continue
        if wrapper and len(page.articles) == 1 and element.start <= page.articles[0].start < element.end:
            continue
        element.up.children.remove(element)
        page.texts[element.start:element.end] = [""] * (element.end - element.start)
        up = element.up
        while up is not None:
            up.chars, up.link_chars = up.chars - element.chars, up.link_chars - element.link_chars
            up.tags, up.link_tags = up.tags - element.tags - 1, up.link_tags - element.link_tags - (element.tag == "a")
            up = up.up
    if page.beside:
        page.elements = list(_inside(page.root))


def _density(element: _Element, body: _Element) -> float:
    """Composite text density."""
    if not element.chars:
        return 0.0
    tags, links, link_tags = max(element.tags, 1), max(element.link_chars, 1), max(element.link_tags, 1)
    plain = max(element.chars - element.link_chars, 1)
    base = math.log(element.chars / plain * element.link_chars + body.link_chars / max(body.chars, 1) * element.chars + math.e)
    return element.chars / tags * max(math.log(element.chars / links * tags / link_tags), 0.0) / max(math.log(base), 1.0)


def main_text(html: str | None) -> str:
    """The article of a page as one line."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page._close(page.root)
    _leave_out_parts(page)
    for element in page.elements:
        element.density = _density(element, page.root)
    best = max(page.elements, key=lambda e: sum(child.density for child in e.children))
    if not best.children:
        best = page.root
    path = [best]
    while path[-1].up is not None:
        path.append(path[-1].up)
    whole = [e for e in path if e.tag in WHOLE]
    if whole:
        parts = [whole[-1]]
    else:
        least = min(e.density for e in path)
        parts = [best, *(child for above, below in zip(path[1:], path) for child in above.children
                         if child is not below and child.density >= least > 0)]
    parts.sort(key=lambda e: e.start)
    return " ".join(" ".join("".join(page.texts[e.start:e.end]) for e in parts).split())


@F.pandas_udf(T.StringType())
def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for pages in batches:
        yield pages.map(main_text, na_action=None)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of `pages` (page_id, url, html)."""
    return (pages.select("page_id", "url", extracted("html").alias("text"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every crawled page, as training text."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
