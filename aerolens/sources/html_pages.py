"""Review records from stored listing pages.

A listing page holds up to 100 ``article`` elements with ``itemprop="review"``.
For each such article this source returns the **direct** text nodes (not the
text of descendants) of seven kinds of elements inside it, in document order,
with HTML entities decoded and all whitespace kept:

=================  ==========================================================
column             elements
=================  ==========================================================
header_nodes       ``h2`` whose class list contains ``text_header``
name_nodes         ``span itemprop="name"``
time_nodes         ``time itemprop="datePublished"``
country_nodes      ``h3 class="text_sub_header userStatusWrapper"``; only its
                   2nd, 4th, ... text nodes (the ones between its children)
body_nodes         ``div class="text_content "`` (trailing space included)
rating_nodes       ``span itemprop="ratingValue"``
review_value       ``td class="review-value "`` (trailing space included)
=================  ==========================================================

A tag or a comment ends a text node.  Markup inside ``script``, ``style`` and
comments is not parsed as elements.  Void elements (``br``, ``meta``, ...) hold
no text, and an end tag closes any elements left open inside it.

Spark's ``xpath`` needs well-formed XML, which pages are not, so the parsing
runs in Python inside ``mapInArrow``: each task parses its own pages and returns
the reviews of one page at a time.  Only ``page_id`` and ``html`` are shipped to
Python.
Pages are split into tokens by one regular expression (about 1.6 times faster
than ``html.parser``); the standard parser drives the same collector in
``parse_review_page_stdlib`` and the tests check both agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

NODE_COLUMNS = ("header_nodes", "name_nodes", "time_nodes", "country_nodes",
                "body_nodes", "rating_nodes", "review_value")

PAGE_REVIEW_SCHEMA = StructType(
    [StructField("page_id", LongType(), False),
     StructField("position", IntegerType(), False)]
    + [StructField(c, ArrayType(StringType(), False), False) for c in NODE_COLUMNS])

VOID_TAGS = frozenset((
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr", "keygen", "command", "basefont", "frame"))


@dataclass(frozen=True)
class Selector:
    """Which element feeds which column."""
    column: str
    tag: str
    attr: str
    value: str
    match: str = "exact"      # "exact" or "class-token"
    every_second: bool = False

    def matches(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag != self.tag:
            return False
        got = attrs.get(self.attr)
        if got is None:
            return False
        if self.match == "class-token":
            return self.value in got.split()
        return got == self.value


# The element rules of the review listing markup.
REVIEW_SELECTORS = (
    Selector("header_nodes", "h2", "class", "text_header", "class-token"),
    Selector("name_nodes", "span", "itemprop", "name"),
    Selector("time_nodes", "time", "itemprop", "datePublished"),
    Selector("country_nodes", "h3", "class", "text_sub_header userStatusWrapper",
             every_second=True),
    Selector("body_nodes", "div", "class", "text_content "),
    Selector("rating_nodes", "span", "itemprop", "ratingValue"),
    Selector("review_value", "td", "class", "review-value "),
)
REVIEW_ARTICLE = ("article", "itemprop", "review")


@dataclass
class _Open:
    tag: str
    selector: Selector | None
    is_article: bool
    nodes: int = 0


class _Collector:
    """Builds review records from a stream of tag and text events.

    Text received between two events is one text node; it belongs to the
    innermost open element and is kept when that element is selected.
    """

    def __init__(self, selectors=REVIEW_SELECTORS, article=REVIEW_ARTICLE):
        self.selectors = selectors
        self.article = article
        self.stack: list[_Open] = []
        self.text: list[str] = []
        self.reviews: list[dict[str, list[str]]] = []
        self.current: dict[str, list[str]] | None = None
        self.by_tag: dict[str, list[Selector]] = {}
        for sel in selectors:
            self.by_tag.setdefault(sel.tag, []).append(sel)
        self.selector_tags = frozenset(self.by_tag)

    def data(self, data: str) -> None:
        self.text.append(data)

    def keeps_text(self) -> bool:
        """Whether text arriving now belongs to a selected element."""
        return (self.current is not None and bool(self.stack)
                and self.stack[-1].selector is not None)

    def needs_attributes(self, tag: str) -> bool:
        """Whether a start tag's attributes can change the records."""
        return tag == self.article[0] or (
            self.current is not None and tag in self.selector_tags)

    def boundary(self) -> None:
        """A tag, comment or declaration: the pending text node ends."""
        if not self.text:
            return
        data = "".join(self.text)
        self.text = []
        if data and self.stack and self.stack[-1].selector is not None \
                and self.current is not None:
            top = self.stack[-1]
            top.nodes += 1
            if not top.selector.every_second or top.nodes % 2 == 0:
                self.current[top.selector.column].append(data)

    def start(self, tag: str, attrs: dict[str, str | None]) -> None:
        self.boundary()
        if tag in VOID_TAGS:
            return
        a_tag, a_attr, a_value = self.article
        is_article = (tag == a_tag and attrs.get(a_attr) == a_value
                      and self.current is None)
        if is_article:
            self.current = {c: [] for c in NODE_COLUMNS}
        selector = None
        if self.current is not None:
            for sel in self.by_tag.get(tag, ()):
                if sel.matches(tag, attrs):
                    selector = sel
                    break
        self.stack.append(_Open(tag, selector, is_article))

    def end(self, tag: str) -> None:
        self.boundary()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                while len(self.stack) > i:
                    self._close(self.stack.pop())
                return

    def _close(self, el: _Open) -> None:
        if el.is_article and self.current is not None:
            self.reviews.append(self.current)
            self.current = None

    def finish(self) -> list[dict[str, list[str]]]:
        self.boundary()
        while self.stack:
            self._close(self.stack.pop())
        return self.reviews


class ReviewPageParser(HTMLParser):
    """The standard library's HTML parser driving a :class:`_Collector`."""

    def __init__(self, selectors=REVIEW_SELECTORS, article=REVIEW_ARTICLE):
        super().__init__(convert_charrefs=True)
        self.collector = _Collector(selectors, article)

    def handle_data(self, data):
        self.collector.data(data)

    def handle_comment(self, data):
        self.collector.boundary()

    def handle_decl(self, decl):
        self.collector.boundary()

    def handle_pi(self, data):
        self.collector.boundary()

    def unknown_decl(self, data):
        self.collector.boundary()

    def handle_starttag(self, tag, attrs):
        self.collector.start(tag, dict(attrs))

    def handle_startendtag(self, tag, attrs):
        self.collector.boundary()

    def handle_endtag(self, tag):
        self.collector.end(tag)


def parse_review_page_stdlib(html: str) -> list[dict[str, list[str]]]:
    """The review records of one page, using ``html.parser``."""
    parser = ReviewPageParser()
    parser.feed(html)
    parser.close()
    return parser.collector.finish()


# One markup token: a comment, a raw-text element (script, style) with its
# body, a declaration or processing instruction, an end tag or a start tag.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style)(?P<rawattrs>(?:\s[^>]*)?)>(?P<rawbody>.*?)"
    r"(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|</(?P<end>[a-zA-Z][^\s/>]*)[^>]*>"
    r"|<(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I)
_ATTR = re.compile(
    r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")


def _attributes(text: str) -> dict[str, str | None]:
    out: dict[str, str | None] = {}
    for m in _ATTR.finditer(text):
        name = m.group(1).lower()
        if m.group(2) is not None:
            value = m.group(2)
        elif m.group(3) is not None:
            value = m.group(3)
        else:
            value = m.group(4)
        if name not in out:
            out[name] = unescape(value) if value is not None else None
    return out


def parse_review_page(html: str) -> list[dict[str, list[str]]]:
    """The review records of one page, in document order.

    A single regular-expression pass splits the page into markup tokens and
    text; the tokens drive the same collector as the standard parser.  Text
    is decoded and attributes are read only where they can reach a record.
    """
    col = _Collector()
    pos = 0
    for m in _TOKEN.finditer(html):
        start = m.start()
        if start > pos and col.keeps_text():
            col.data(unescape(html[pos:start]))
        pos = m.end()
        kind = m.lastgroup
        if kind == "attrs":
            attrs = m.group("attrs")
            tag = m.group("tag").lower()
            if attrs.rstrip().endswith("/"):
                col.boundary()
            elif col.needs_attributes(tag):
                col.start(tag, _attributes(attrs))
            else:
                col.start(tag, {})
        elif kind == "end":
            col.end(m.group("end").lower())
        elif kind is not None and kind.startswith("raw"):
            raw = m.group("raw").lower()
            col.start(raw, _attributes(m.group("rawattrs"))
                      if col.needs_attributes(raw) else {})
            col.end(raw)
        else:
            col.boundary()
    if pos < len(html) and col.keeps_text():
        col.data(unescape(html[pos:]))
    return col.finish()


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The reviews of each page as a batch of their own.

    A task thus holds the records of one page at a time, however many pages
    come in together.
    """
    nodes = pa.list_(pa.string())
    for batch in batches:
        for page_id, html in zip(batch["page_id"], batch["html"], strict=True):
            found = parse_review_page(html.as_py())
            if found:
                yield pa.record_batch({
                    "page_id": pa.array([page_id.as_py()] * len(found), pa.int64()),
                    "position": pa.array(range(len(found)), pa.int32()),
                    **{c: pa.array([rec[c] for rec in found], nodes) for c in NODE_COLUMNS}})


def fetched_pages(pages: DataFrame) -> DataFrame:
    """Successful fetches with a page body: ``page_id, html``."""
    return (pages.where((F.col("http_status") == 200)
                        & F.col("html").isNotNull() & (F.col("html") != ""))
            .select("page_id", "html"))


def extract_page_reviews(pages: DataFrame) -> DataFrame:
    """One row per review article of every successfully fetched page.

    Pages are dealt out by id first: parsing them costs far more than moving
    them, and page files are few and uneven.  Spark bounds the bytes of a
    batch that it hands to Python, so long pages come in small batches.
    Works on a batch or a streaming DataFrame.
    """
    return fetched_pages(pages).repartition("page_id").mapInArrow(
        _extract_batches, PAGE_REVIEW_SCHEMA)
