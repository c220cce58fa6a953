"""Main text of web pages, without the parts that a site repeats on its pages.

Every element is hashed with all it contains. Spark counts on how many
different pages of a host each such subtree occurs, and those that recur on most of
them are deleted, along with elements that are navigation, advertising and the like by
their tag or name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import materialize, row_key

#: A subtree is part of the site's template if it occurs on so many pages of the host that differ in their text.
TEMPLATE_PAGES = 10
#: It must also occur on this share of them, since short blocks of main text recur on any large host.
TEMPLATE_SHARE = 0.5

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr br".split()
)
#: Elements that never hold main text, and those that do not unless they stand inside the article.
NEVER = frozenset(
    "head title script style noscript template nav footer aside form button select option textarea input iframe object embed "
    "svg canvas audio video menu dialog".split()
)
OUTSIDE = frozenset(["header"])
#: Words in class, id or role that mark an element as something other than main text.
NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs cookie cookies consent gdpr notice popup modal overlay comment comments disqus reply replies related "
    "recommended share sharing social subscribe newsletter signup login search widget pagination pager footer copyright contentinfo "
    "complementary masthead toolbar".split()
)
#: Words that say nothing about what an element holds, only how it is laid out.
LAYOUT = frozenset("site page main top bottom left right container wrapper wrap inner outer box bar list item section block area links buttons icons panel group slot unit".split())
CLOSED_BY = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}


def telling(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a class, id or role names something other than main text.

    All words of one name must agree: ``cookie-banner`` and ``site-footer`` do, ``has-sidebar`` and ``share-price`` do not.
    """
    names = [set(re.split(r"[^a-z]+", name)) - {""} for k, v in attrs if k in ("class", "id", "role") and v for name in v.lower().split()]
    return any(name <= NAMES | LAYOUT and name & NAMES for name in names)


class Element:
    """An element with its content in order; ``digest`` covers the whole subtree once the element is closed."""

    __slots__ = ("tag", "junk", "content", "digest")

    def __init__(self, tag: str, junk: bool = False):
        self.tag, self.junk, self.content, self.digest = tag, junk, [], 0

    def close(self) -> None:
        parts = [c if isinstance(c, str) else f"\x00{c.digest:x}" for c in self.content]
        self.digest = xxhash.xxh64_intdigest(f"{self.tag}\x01{' '.join(''.join(parts).split())}".encode("utf-8", "surrogatepass"))


class Page(HTMLParser):
    """The element tree of a page; unclosed and misplaced tags are mended in the way browsers do for common cases."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        self.feed(html)
        self.close()
        self._leave(0)

    def _leave(self, depth: int) -> None:
        while len(self.open) > depth:
            self.open.pop().close()

    def _inside(self, tags: set[str], stop: set[str]) -> int:
        """Depth of the innermost open element in ``tags``, if no element in ``stop`` lies between; else 0."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in stop:
                return 0
        return 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.open[-1].content.append("\n")
        if tag in VOID or tag == "html":
            return
        if tag not in INLINE and (depth := self._inside({"p"}, {"table", "button", "object"})):
            self._leave(depth)
        if tag in CLOSED_BY and (depth := self._inside({"dt", "dd"} if tag in ("dt", "dd") else {"td", "th"} if tag in ("td", "th") else {tag}, CLOSED_BY[tag])):
            self._leave(depth)
        named = telling(attrs)
        hidden = any(k == "hidden" for k, _ in attrs)
        element = Element(tag, tag in NEVER or tag not in ("body", "main", "article") and (hidden or named) or tag == "article" and any("comment" in (v or "").lower() for k, v in attrs if k == "class"))
        self.open[-1].content.append(element)
        self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body") and (depth := self._inside({tag}, set() if tag not in INLINE else {"article", "main", "section", "div"})):
            self._leave(depth)

    def handle_data(self, data: str) -> None:
        self.open[-1].content.append(data)


def blocks(page: Page, start: list[Element], template: frozenset[int] = frozenset(), outside: bool = True) -> list[str]:
    """Text blocks below the elements ``start`` in page order, white space collapsed, without junk and template subtrees."""
    found, text = [], []

    def end_block() -> None:
        if line := " ".join("".join(text).split()):
            found.append(line)
        text.clear()

    waiting: list = list(reversed(start))
    while waiting:
        item = waiting.pop()
        if item is None:
            end_block()
        elif isinstance(item, str):
            text.append(item)
        elif not (item.junk or outside and item.tag in OUTSIDE or item.digest in template):
            if item.tag not in INLINE:
                end_block()
                waiting.append(None)
            waiting += reversed(item.content)
    end_block()
    return found


def articles(page: Page) -> list[Element]:
    """The outermost ``article`` elements with text, or else ``main`` ones; none if the page marks no content.

    Only if all of them stand in elements with telling names, such a name does not count.
    """
    for trusted in (True, False):
        for tag in ("article", "main"):
            found, waiting = [], [page.root]
            while waiting:
                element = waiting.pop()
                if element.tag == tag and not element.junk:
                    found.append(element)
                elif not element.junk or not trusted and element.tag not in NEVER:
                    waiting += [c for c in reversed(element.content) if isinstance(c, Element)]
            if found and blocks(page, found, outside=False):
                return found
    return []


def main_text(html: str, template: frozenset[int] = frozenset()) -> str:
    """The main text of a page: its article, or all that is left without junk, and without ``template`` subtrees in both."""
    page = Page(html)
    found = articles(page)
    return "\n\n".join(blocks(page, found or [page.root], template - {a.digest for a in found}, outside=not found))


def subtrees_of(html: str) -> tuple[int, list[int]]:
    """A digest of the page's text, and those of the subtrees that may belong to the site's template.

    The text is the article's, or all text outside junk if the page marks none. Only subtrees of that text are
    returned, since the rest is left out anyway. The article itself is never template.
    """
    page = Page(html)
    kept = articles(page)
    text = xxhash.xxh64_intdigest("\n".join(blocks(page, kept or [page.root], outside=not kept)).encode("utf-8", "surrogatepass"))
    found, waiting = set(), kept or [page.root]
    while waiting:
        inner = [c for c in waiting.pop().content if isinstance(c, Element) and not c.junk]
        found.update(c.digest for c in inner if c.tag not in INLINE and c.tag != "body" and c.content)
        waiting += inner
    return text, sorted(found)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row; blocks are separated by an empty line.

    Null or empty html gives an empty text. Copies of one page count once for the
    template, as do pages with the same text. Pages without a host are one site.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
        row_key(id_col, html_col).alias("row_key"), F.xxhash64(host).alias("host"),
    )

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], []]
            for key, site, html in zip(batch["row_key"], batch["host"], batch["html"], strict=True):
                text, found = subtrees_of(html.as_py() or "")
                for column, value in zip(columns, (key.as_py(), site.as_py(), text - (1 << 63)), strict=False):
                    column += [value] * (len(found) + 1)
                columns[3] += [None, *(x - (1 << 63) for x in found)]  # null stands for the page itself
            types = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["row_key", "host", "text", "subtree"])

    seen = materialize(rows.select("row_key", "host", "html").mapInArrow(subtrees, "row_key binary, host long, text long, subtree long"), "subtrees")
    recurring = seen.select("host", "subtree", "text").distinct().groupBy("host", "subtree").agg(F.count("*").alias("n"))
    recurring = materialize(recurring.where(F.col("n") >= TEMPLATE_PAGES), "recurring-subtrees")
    sizes = recurring.where("subtree is null").select("host", F.col("n").alias("pages"))
    recurring = recurring.join(sizes, "host").where(F.col("subtree").isNotNull() & (F.col("n") >= TEMPLATE_SHARE * F.col("pages")))
    recurring = materialize(recurring.select("host", "subtree"), "site-templates")
    template = seen.join(recurring, ["host", "subtree"]).groupBy("row_key").agg(F.collect_set("subtree").alias("template"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                main_text(html.as_py() or "", frozenset(x + (1 << 63) for x in template.as_py() or ()))
                for html, template in zip(batch["html"], batch["template"], strict=True)
            ]
            texts = pa.array([t.encode("utf-8", "replace").decode() for t in texts], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    marked = rows.join(materialize(template, "page-templates"), "row_key", "left").select("page_id", "url", "html", "template")
    types = dict(rows.dtypes)
    return marked.mapInArrow(extract, f"page_id {types['page_id']}, url string, text string")
