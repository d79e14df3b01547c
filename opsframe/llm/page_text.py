"""Main text of web pages: a minimum cut separates the article from the rest.

A page becomes a row of text blocks. A block's place in the page (article, menu,
footer, class names and so on) and its own look (links, length) are evidence for
or against it. Blocks that follow each other, or that lie in the same element,
are linked, and the links cost more the nearer the blocks are in the page's tree.
The minimum cut then keeps short paragraphs with the article around them and
drops long notices with their menu.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.llm.min_cut import cut_labels
from opsframe.llm.words import batches_of

# Evidence of an element for all blocks inside it.
ELEMENTS = {
    "article": 60, "main": 30,
    "nav": -120, "menu": -120, "footer": -120, "aside": -120, "header": -120, "form": -120,
    "dialog": -120, "button": -120, "select": -120, "address": -40,
}
# Evidence of words in class, id and role. The first kind loses its force where an
# article begins inside: page wrappers are often named after what they hold.
LAYOUT_WORDS = dict.fromkeys(
    "nav navbar navigation menu header masthead footer sidebar topbar toolbar breadcrumb breadcrumbs banner "
    "widget contentinfo complementary pagination pager".split(), -90)
ASIDE_WORDS = dict.fromkeys(
    "ad ads advert advertisement advertising adsense sponsor sponsored promo promotion cookie cookies consent gdpr notice "
    "alert popup modal overlay comment comments disqus reply replies respond related recommended share sharing social "
    "newsletter subscribe signup login search".split(), -150)
CONTENT_WORDS = dict.fromkeys("article content post entry story main".split(), 30)
NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
SILENT = {"script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "textarea", "math", "title"}
# Elements inside a line of text; all others begin and end a block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp "
             "small span strike strong sub sup time tt u var wbr img br input meta link base source track area embed "
             "param".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# An element that starts ends an open one of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
HOLDERS = {"ul", "ol", "dl", "table", "article", "section", "div", "body"}


class _Blocks(HTMLParser):
    """Collects the text blocks of a page with their evidence and their place."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Open elements: name, evidence of elements and asides, evidence of layout names, number.
        self.open: list[tuple[str, int, int, int]] = [("", 0, 0, 0)]
        self.silent = ""
        self.count = 0
        self.in_head = False
        self.link = False
        self.parts: list[str] = []
        self.linked = 0
        self.texts: list[str] = []
        self.evidence: list[int] = []
        self.places: list[tuple[int, ...]] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            name, firm, layout, _ = self.open[-1]
            share = min(self.linked, len(text)) / len(text)
            look = min(len(text).bit_length() * 3, 30) - 12 - int(40 * share)
            if name in HEADINGS:
                look += 10
            self.texts.append(text)
            self.evidence.append(firm + layout + look)
            self.places.append(tuple(e[3] for e in self.open))
        self.parts, self.linked, self.link = [], 0, False

    def _close_down_to(self, at: int) -> None:
        self.end_block()
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs) -> None:
        if self.silent:
            return
        if tag in SILENT:
            self.silent = tag
            return
        if tag == "head":
            self.in_head = True
            return
        if tag in INLINE:
            if tag == "br":
                self.parts.append(" ")
            self.link = self.link or tag == "a"
            return
        self.in_head = False
        self.end_block()
        closed = {"p"} | HEADINGS | ENDS.get(tag, set())
        for at in range(len(self.open) - 1, 0, -1):
            name = self.open[at][0]
            if name in closed:
                del self.open[at:]
            elif name in HOLDERS:
                break
        if tag in VOID:
            return
        _, firm, layout, _ = self.open[-1]
        if tag in ("article", "main"):
            layout = 0
        firm += ELEMENTS.get(tag, 0)
        named = dict(attrs)
        if tag not in ("html", "body", "article", "main"):
            words = {w.lower() for key in ("class", "id", "role") for w in NAME_WORD.findall(named.get(key) or "")}
            firm += min((ASIDE_WORDS[w] for w in words if w in ASIDE_WORDS), default=0)
            layout += min((LAYOUT_WORDS[w] for w in words if w in LAYOUT_WORDS), default=0) or max(
                (CONTENT_WORDS[w] for w in words if w in CONTENT_WORDS), default=0)
        if "hidden" in named or "display:none" in (named.get("style") or "").replace(" ", ""):
            firm -= 200
        if tag == "h1" and self.open[-1][0] == "header" and any(e[0] == "article" for e in self.open):
            firm += 120                                     # the article's own title
        self.count += 1
        self.open.append((tag, firm, layout, self.count))

    def handle_startendtag(self, tag: str, attrs) -> None:
        self.handle_starttag(tag, attrs)                    # a slash does not close an element
        if tag in SILENT and tag == self.silent and tag in ("svg", "math"):
            self.silent = ""

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag == self.silent:
                self.silent = ""
            return
        if tag == "head":
            self.in_head = False
        elif tag == "a":
            self.link = False
        elif tag == "br":
            self.parts.append(" ")
        elif tag not in INLINE:
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] == tag:
                    self._close_down_to(at)
                    return
            self.end_block()

    def handle_data(self, data: str) -> None:
        if self.silent or self.in_head:
            return
        self.parts.append(data)
        if self.link:
            self.linked += len(data)


def _links(places: list[tuple[int, ...]]) -> list[tuple[int, int, int]]:
    """Links of neighbours and of blocks in the same element, dearer if near in the tree."""
    links, last_in = [], {}
    for i, place in enumerate(places):
        if i:
            before = places[i - 1]
            shared = next((k for k, (a, b) in enumerate(zip(before, place)) if a != b), min(len(before), len(place)))
            steps = len(before) + len(place) - 2 * shared
            links.append((i - 1, i, 24 // (1 + steps)))
        holder = place[-2] if len(place) > 1 else 0
        if last_in.get(holder, i - 1) != i - 1:
            links.append((last_in[holder], i, 8))
        last_in[holder] = i
    return links


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block; empty if there is none.

    Character references are decoded, and white space inside a block, line
    breaks included, becomes one space.
    """
    if not html:
        return ""
    page = _Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    labels = cut_labels(page.evidence, _links(page.places))
    return "\n".join(text for text, good in zip(page.texts, labels) if good)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """``(id, url, text, n_chars)`` for every row of ``pages``, read whole.

    NULL, empty and unreadable pages have an empty text. Repeated rows give
    repeated rows; other columns are ignored, and a table without rows gives none.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = batch.column(2).to_pylist()
            for part in batches_of(pages):
                size = part.stop - part.start
                texts = [main_text(html) for html in pages[part]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.start, size), batch.column(1).slice(part.start, size),
                     pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    ["id", "url", "text", "n_chars"])

    return pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.col(html_col).alias("html")).mapInArrow(
        extract, "id long, url string, text string, n_chars long")
