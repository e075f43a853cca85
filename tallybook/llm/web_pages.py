"""Main text of web pages, without what a site repeats around it.

A page is parsed into text blocks, each with the chain of elements it stands
in. The subtree of every block element is hashed, Spark counts on how many
different pages of a host each hash occurs, and frequent ones are deleted
everywhere, inside articles too. Elements whose tag, role or class says that
they are not article text are dropped even where they occur once.

Inside an article only boxes are deleted, so a paragraph may recur in many
articles. Boxes of short texts, headings and quotations may recur and stay, too.
There a name that holds a listed word drops nothing by itself, as it may
describe the content; it makes short boxes count that recur on the host. Only
boxes named as reader comments are dropped, because no two of them are equal.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm import common as C

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img",
}
NOT_TEXT = {
    "script", "style", "noscript", "template", "head", "title", "nav", "footer", "aside", "form", "button", "select",
    "textarea", "iframe", "object", "svg", "canvas", "dialog", "menu", "audio", "video", "datalist",
}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu", "menubar"}
# Words in class or id names that mark adverts, notices, menus and reader comments.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|adsense|banner|sponsor(?:ed)?|promo|cookies?|consent|gdpr|notice|popup|modal"
    r"|newsletter|subscribe|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|masthead|comments?|disqus|respond|replies"
    r"|share|sharing|social|related|recommended|widget|pagination|pager)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Whole names of boxes with reader comments.
COMMENTS = {"comment", "comments", "comments-area", "comment-list", "disqus", "disqus_thread", "respond", "replies"}
ARTICLE = {"article", "main"}
NEVER_SHOWN = {"head", "title", "script", "style", "template"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Text in these may recur in articles.
STANDING = {*HEADINGS, "blockquote", "q", "pre", "code"}
SHORT = 20  # characters; an article may repeat texts under this length
# What a site may repeat inside its articles. Paragraphs that stand in the article itself are its text.
BOXES = {"div", "section", "aside", "header", "footer", "figure", "details", "fieldset", "table", "ul", "ol", "dl"}
# Opening one of these ends an open paragraph.
ENDS_P = {
    "address", "article", "aside", "blockquote", "center", "details", "div", "dl", "fieldset", "figcaption", "figure",
    "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre",
    "section", "table", "ul",
}
# An element of the first kind ends an open one of the second kind beside it.
SIBLINGS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"}, "tbody": {"thead", "tbody", "tr", "td", "th"},
}
SCOPES = {"ul", "ol", "dl", "table", "article", "main", "body", "div", "section", "nav", "footer", "aside"}


class Element:
    """An open element."""

    __slots__ = ("digest", "drop", "first", "inside", "length", "named", "standing", "tag")

    def __init__(self, tag: str, name: str, above: Element | None, drop: bool, first: int):
        self.tag = tag
        self.digest = xxhash.xxh3_64(name)
        self.drop = drop
        self.first = first  # block
        self.inside = above is not None and (above.inside or above.tag in ARTICLE)
        self.standing = tag in STANDING or (above is not None and above.standing)
        self.length = 0  # of the text that is not standing
        self.named = False  # as a box that is seldom article text


class Page(HTMLParser):
    """Text blocks of one page in order, and a hash of every block element.

    ``hashes`` has an element's hash, the hash of what holds it, and whether
    that is an article: the outermost one around it, or else the page. Pages and
    articles hold themselves.
    """

    def __init__(self, html: str, repeated: set[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.repeated = repeated
        self.blocks: list[list[str]] = [[]]
        self.open: list[Element] = []
        self.page = xxhash.xxh3_64_intdigest(html.encode("utf-8", "surrogatepass")) - (1 << 63)
        self.hashes: set[tuple[int, int, bool]] = {(self.page, self.page, False)}
        self.in_article: set[int] = set()
        self.feed(html)
        self.close()
        while self.open:
            self._end()

    def _break(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS_P:
            self._close_to({"p"}, SCOPES)
        if tag in SIBLINGS:
            self._close_to(SIBLINGS[tag], SCOPES)
        if tag == "br":
            self.handle_data(" ")
        if tag not in INLINE and tag != "br":
            self._break()
        if tag in VOID:
            return
        above = self.open[-1] if self.open else None
        named = dict(attrs)
        kind = named.get("class") or ""
        inside = above is not None and (above.inside or above.tag in ARTICLE)
        # Ids of headings and sections are often made from their words.
        names = f"{kind} {named.get('id') or ''}"
        marks = kind if inside else names
        box = tag not in ("html", "body", *ARTICLE, *HEADINGS) and not (inside and tag == "p") and bool(MARKS.search(marks))
        drop = (
            (above is not None and above.drop)
            or tag in NOT_TEXT
            or (tag == "header" and not inside)
            or (named.get("role") or "").lower() in ROLES
            or "hidden" in named
            or (box and not inside)
            or (inside and tag not in (*ARTICLE, *HEADINGS, "p") and not COMMENTS.isdisjoint(names.lower().split()))
        )
        self.open.append(Element(tag, f"<{tag} {kind}>", above, drop, len(self.blocks) - 1))
        self.open[-1].named = box

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._break()
        if any(x.tag == tag for x in self.open):
            while self._end() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self.open:
            element = self.open[-1]
            element.digest.update(data)
            if not element.standing:
                element.length += len(data.strip())
            if element.drop:
                return
        self.blocks[-1].append(data)

    def _close_to(self, tags: set[str], scopes: set[str]) -> None:
        """End the nearest open element of ``tags``, unless a scope begins in between."""
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth].tag in tags:
                while len(self.open) > depth:
                    self._end()
                return
            if self.open[depth].tag in scopes:
                return

    def _end(self) -> str:
        element = self.open.pop()
        tag = element.tag
        if tag not in INLINE:
            self._break()
        value = element.digest.intdigest() - (1 << 63)
        if self.open:
            self.open[-1].digest.update(value.to_bytes(8, "little", signed=True))
            self.open[-1].length += element.length
        if tag in INLINE or tag in NEVER_SHOWN or tag in ("html", "body"):
            return tag
        if element.inside:
            if tag not in BOXES or element.length < (1 if element.named else SHORT):
                return tag
            self.in_article.add(value)
        elif tag in ARTICLE:
            self.hashes.update((x, value, True) for x in (value, *self.in_article))
            self.in_article = set()
            return tag
        else:
            self.hashes.add((value, self.page, False))
        if value in self.repeated:
            self.blocks[element.first :] = [[]]
        return tag

    def text(self) -> str:
        return " ".join(filter(None, (" ".join("".join(b).split()) for b in self.blocks)))


def host(url: Column) -> Column:
    """The host part of an address in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in C.pieces(batches, "html"):
        found = [[] if h is None else sorted(Page(h).hashes) for h in batch.column("html").to_pylist()]
        rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
        yield pa.record_batch(
            {
                "host": batch.column("host").take(pa.array(rows)),
                "subtree": pa.array([h[0] for x in found for h in x], pa.int64()),
                "holder": pa.array([h[1] for x in found for h in x], pa.int64()),
                "inside": pa.array([h[2] for x in found for h in x], pa.bool_()),
            }
        )


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in C.pieces(batches, "html"):
        pages = zip(batch.column("html").to_pylist(), batch.column("repeated").to_pylist(), strict=True)
        texts = ["" if html is None else Page(html, set(repeated or ())).text() for html, repeated in pages]
        yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())})


def main_text(pages: DataFrame, min_pages: int = 5, max_share: float = 0.2) -> DataFrame:
    """The article text of every page: page_id, url, text.

    Character references are decoded, white space in a block becomes one space,
    and blocks are joined by one space in page order. A block element is deleted
    if an equal one stands on at least ``min_pages`` pages and more than
    ``max_share`` of the pages of its host. Equal pages count as one, and so do
    equal articles for what stands inside them. A null or empty page has an empty
    text; pages without a host form one group.
    """
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    keyed = pages.withColumn("host", host(F.col("url")))
    schema = "host string, subtree bigint, holder bigint, inside boolean"
    subtrees = C.stored(keyed.select("host", "html").mapInArrow(_subtrees, schema), "subtrees")
    held = subtrees.distinct()
    sizes = held.filter("subtree = holder").groupBy("host", "inside").agg(F.count(F.lit(1)).alias("n_holders"))
    frequent = (
        held.filter("subtree <> holder")
        .groupBy("host", "subtree", "inside")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= min_pages)
        .join(sizes, ["host", "inside"])
        .filter(F.col("n") > max_share * F.col("n_holders"))
    )
    # A host has few of them, so this table is small enough to leave the pages where they are.
    repeated = C.stored(frequent.groupBy("host").agg(F.collect_set("subtree").alias("repeated")), "repeated-subtrees")
    return keyed.join(repeated, "host", "left").select("page_id", "url", "html", "repeated").mapInArrow(_texts, "page_id bigint, url string, text string")
