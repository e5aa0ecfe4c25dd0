"""Main text of web pages: what a site repeats on many of its pages is template, not content.

Each page is parsed into a tree. Its subtrees, inside the article as well as
outside, are hashed and counted per host; those that recur on many pages of the
host are deleted, as are elements that say what they are: menus, forms, adverts,
comments and the like. What remains of the article, or of the page if it marks
none, is its text. Pages with the same article count once, so that copies of a
page don't make a template of its own text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.workspace import reliable_checkpoint

#: A subtree is template if it is on this many pages of a host with different articles.
TEMPLATE_PAGES = 5

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold main text.
DROPPED = frozenset(
    "head title script style noscript template iframe object svg math canvas audio video nav aside footer form button select textarea dialog menu".split()
)
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
#: Words in a class or id that mark an element as not belonging to the main text.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo|banner|cookies?|consent|gdpr|notice|notification|alert|popup|modal|overlay"
    r"|nav|navbar|navigation|menu|breadcrumbs?|sidebar|side|widget|masthead|site-?header|footer|comments?|commentlist|disqus|replies|respond"
    r"|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|search|pagination|pager|toolbar|skip)(?:$|[\s_-])",
    re.I,
)
CONTENT = frozenset({"article", "main"})
#: What can be template inside an article; a paragraph or heading of its own text never is.
CONTAINERS = CONTENT | frozenset("div section ul ol dl table details fieldset figure blockquote".split())
_SUBTREES = "struct<article: bigint, subtrees: array<bigint>>"
#: An opened element of the first kind ends an open one of the second.
CLOSES = {t: {"p"} for t in "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()} | {
    "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}, "body": {"head"},
}
#: Elements that an unclosed element inside them can't reach out of.
SCOPES = frozenset("html body article main section div table td th ul ol dl nav aside footer header form".split())


class Element:
    __slots__ = ("tag", "dropped", "content", "parts")

    def __init__(self, tag: str, dropped: bool, content: bool):
        self.tag, self.dropped, self.content = tag, dropped, content
        self.parts: list[Element | str] = []


class Tree(HTMLParser):
    """Builds elements from tags, whether or not they are closed.

    A class or id never drops an article, nor what holds the page's articles:
    there its words speak of the layout, as in ``has-sidebar``. Articles that lie in more
    such elements than others do, like comments below a post, are not the page's.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", False, False)
        self.open = [self.root]
        self.marked: set[Element] = set()
        self.articles: list[tuple[str, set[Element]]] = []
        self.feed(html)
        self.close()
        around = [marked for tag, marked in self.articles if tag == "article"] or [marked for _, marked in self.articles]
        least = min(map(len, around), default=0)
        for element in self.marked.difference(*(marked for marked in around if len(marked) == least)):
            element.dropped = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        ends = CLOSES.get(tag, ())
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in ends:
                del self.open[at:]
                break
            if self.open[at].tag in SCOPES:
                break
        inside = self.open[-1]
        own = dict(attrs)
        named = f"{own.get('class') or ''} {own.get('id') or ''}"
        dropped = (
            tag in DROPPED
            or tag == "header" and not inside.content
            or tag not in ("html", "body") and ((own.get("role") or "").lower() in ROLES or "hidden" in own)
        )
        element = Element(tag, dropped, inside.content or tag in CONTENT and not dropped)
        if tag in CONTENT:
            if not dropped and not any(e.dropped for e in self.open):
                self.articles.append((tag, self.marked.intersection(self.open)))
        elif tag not in ("html", "body") and MARKS.search(named):
            self.marked.add(element)
        inside.parts.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash doesn't close an HTML element

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                return
            if self.open[at].tag in SCOPES and tag not in SCOPES:
                return

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def _text(root: Element, templates: frozenset[int], hashes: dict[int, int]) -> str:
    """Text without dropped elements and templates, a space around each block."""
    out, todo = [], [root]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            out.append(part)
        elif not part.dropped and hashes.get(id(part)) not in templates:
            edge = [] if part.tag in INLINE else [" "]
            todo += [*edge, *reversed(part.parts), *edge]
    return " ".join("".join(out).split())


def _worded(parts: list[Element | str]) -> bool:
    return any(c.isalnum() for p in parts if isinstance(p, str) for c in p)


def _hashes(root: Element) -> tuple[int, dict[int, int]]:
    """A hash of the page's article, and one for each subtree that can be a template, by the element's identity.

    A subtree's hash is of its tags and text. It can be a template if it holds a
    word but no article, and isn't a phrase within running text; inside an
    article it must be a container. Of several
    articles the longest is the page's; a page without any is one as a whole.
    """
    found: dict[int, int] = {}
    whole: dict[int, tuple[str, int, bool, bool]] = {}
    longest = (-1, 0)
    todo = [(root, False, False)]
    while todo:
        element, phrase, ready = todo.pop()
        inner = [p for p in element.parts if not isinstance(p, str) and not p.dropped]
        if not ready:
            running = element.content or element.tag in INLINE or _worded(element.parts)
            todo += [(element, phrase, True), *((p, running and p.tag in INLINE, False) for p in inner)]
            continue
        parts = [p if isinstance(p, str) else whole[id(p)][0] for p in element.parts if isinstance(p, str) or not p.dropped]
        text = " ".join("\x00".join(parts).split())
        digest = xxhash.xxh64_intdigest(f"{element.tag}\x01{text}") - (1 << 63)
        size = sum(len(p) if isinstance(p, str) else whole[id(p)][1] for p in element.parts if isinstance(p, str) or not p.dropped)
        worded = _worded(element.parts) or any(whole[id(p)][2] for p in inner)
        holds = any(whole[id(p)][3] for p in inner)
        article = element.tag in CONTENT
        whole[id(element)] = f"\x02{digest}", size, worded, holds or article
        if not holds and (article or element is root):
            longest = max(longest, (size, digest))
        if worded and not holds and not phrase and element.tag not in ("html", "body") and (element.tag in CONTAINERS or not element.content):
            found[id(element)] = digest
    return longest[1], found


def main_text(html: str | None, templates: frozenset[int] = frozenset()) -> str:
    """The page's articles without templates and boilerplate; without any article, the page's."""
    root = Tree(html or "").root
    hashes = _hashes(root)[1] if templates else {}
    articles, todo = [], [root]
    while todo:
        element = todo.pop()
        if element.dropped:
            continue
        if element.content:
            articles.append(element)
        else:
            todo += [p for p in reversed(element.parts) if not isinstance(p, str)]
    text = " ".join(filter(None, (_text(a, templates, hashes) for a in articles)))
    if text or any(_text(a, frozenset(), {}) for a in articles):
        return text
    return _text(root, templates, hashes)


def _subtrees(pages: pa.Array) -> pa.Array:
    rows = [_hashes(Tree(p.as_py() or "").root) for p in pages]
    return pa.array([{"article": a, "subtrees": sorted(set(found.values()))} for a, found in rows], pa.struct([("article", pa.int64()), ("subtrees", pa.list_(pa.int64()))]))


def _extracted(pages: pa.Array, templates: pa.Array) -> pa.Array:
    return pa.array([main_text(p.as_py(), frozenset(t.as_py() or ())) for p, t in zip(pages, templates)], pa.string())


def host(url: Column) -> Column:
    """Lower-case host of a URL, null where there is none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def site_templates(pages: DataFrame) -> DataFrame:
    """``(page_id, templates)``: hashes of each page's own subtrees that recur on its host."""
    rows = pages.select("page_id", host(F.col("url")).alias("host"), "html").where(F.col("host").isNotNull())
    hashed = reliable_checkpoint(rows.select("page_id", "host", F.arrow_udf(_subtrees, _SUBTREES)("html").alias("s")))
    own = hashed.select("page_id", "host", "s.article", F.explode("s.subtrees").alias("subtree"))
    own = own.select("page_id", "article", "subtree", F.xxhash64("host", "subtree").alias("block"))
    recurring = own.groupBy("block").agg(F.count_distinct("article").alias("n")).where(F.col("n") >= TEMPLATE_PAGES).select("block")
    return own.join(recurring, "block").groupBy("page_id").agg(F.collect_list("subtree").alias("templates"))


def extract(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` of every page; null and empty pages give an empty text.

    Pages without a host have no templates; only what their elements say counts.
    ``page_id`` is unique and not null.
    """
    known = pages.select("page_id", "url", "html").join(site_templates(pages), "page_id", "left")
    return known.select("page_id", "url", F.arrow_udf(_extracted, "string")("html", "templates").alias("text"))
