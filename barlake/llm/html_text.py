"""Main text of web pages by composite text density.

A page's elements form a tree. Each block gets a density: its characters per
tag, lowered where links hold much of the text. Headings, paragraphs and
other parts of an article are dense siblings, so the block whose children
have the largest summed density is the article's body, whatever its tag. An
``article`` or ``main`` around it adds its short parts. Without one, the
smallest density on the path from the body up to the page is the threshold
that any further section must reach. Menus, adverts, comments and the like are cut
from the tree beforehand, but not what wraps the page's own text, such as a
form around the whole page: there, only the parts inside are judged.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var".split()
)
# These may stand inside a paragraph, though their content is no part of it.
EMBEDDED = frozenset("script style noscript template iframe object svg canvas audio video map button select textarea".split())
# Elements that never hold the article's own text.
CUT_TAGS = frozenset(
    "head title script style noscript template iframe object svg canvas audio video map nav footer aside form button"
    " select textarea input dialog menu".split()
)
CUT_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
# Words of class and id attributes that mark parts around an article.
CUT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination"
    " popup promo promoted related share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
WHOLE = frozenset(["article", "main"])
# What is below these is never shown as text of the page.
UNSEEN = EMBEDDED | {"title"}
# How an element is marked: a wrapper of the page's text may bear the first mark, but hardly the second.
LOOSE, FIRM = 1, 2
HEADINGS = frozenset("h1 h2 h3".split())
# An opening tag ends an open element of these kinds in the same container.
ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}
CONTAINERS = frozenset("ul ol dl table tbody thead tfoot select div section article main body html".split())
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element:
    __slots__ = (
        *("tag", "parent", "mark", "cut", "parts", "own", "free", "chars", "tags", "link_chars", "link_tags"),
        *("line_chars", "line_links", "line_link_tags", "density", "density_sum"),
    )

    def __init__(self, tag: str, parent: Element | None, mark: int):
        self.tag, self.parent, self.mark, self.cut = tag, parent, mark, False
        self.parts: list[Element | str] = []
        self.own = self.free = self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.line_chars = self.line_links = self.line_link_tags = 0
        self.density = self.density_sum = 0.0


class PageTree(HTMLParser):
    """Builds the element tree; ``elements`` lists it in page order, the root first."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html", None, 0)
        self.elements = [self.root]
        self.open = [self.root]

    def _mark(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        if tag in CUT_TAGS and tag not in ("head", "form"):  # a head without an end tag holds the body
            return FIRM
        if tag == "header":  # an article's own header holds its title
            return 0 if any(e.tag in WHOLE for e in self.open) else FIRM
        if tag in ("html", "body") or tag in WHOLE:
            return 0
        mark = LOOSE if tag in CUT_TAGS else 0
        for name, value in attrs:
            if name == "hidden" or name == "role" and value in CUT_ROLES and value != "form":
                return FIRM
            if name == "role" and value == "form":
                mark = LOOSE
            elif name in ("class", "id") and value and not mark:
                if any(w.lower() in CUT_WORDS for w in NAME_WORD.findall(value)) or value.lower() in ("header", "site-header"):
                    mark = LOOSE
        return mark

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE and tag not in VOID and tag not in EMBEDDED or tag == "hr":
            self._close_within({"p"}, INLINE)
        if tag in ENDS:
            self._close_within(ENDS[tag], None)
        parent = self.open[-1]
        if tag == "html" or tag == "body" and any(e.tag == "body" for e in self.open):
            return
        element = Element(tag, parent, self._mark(tag, attrs))
        parent.parts.append(element)
        self.elements.append(element)
        if tag not in VOID:
            self.open.append(element)

    def _close_within(self, tags: set[str], through: frozenset[str] | None) -> None:
        """Close the innermost open element of ``tags``, unless another container lies between."""
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.open[i].tag
            if tag in tags:
                del self.open[i:]
                return
            if tag not in through if through is not None else tag in CONTAINERS:
                return

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in ("html", "body"):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if tag in INLINE and self.open[i].tag not in INLINE:
                return  # a stray end of inline markup closes no block

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def _cut(elements: list[Element]) -> None:
    """Cut the marked elements with all below them, except those around the page's own text."""
    for e in reversed(elements):
        e.own = sum(len("".join(p.split())) for p in e.parts if isinstance(p, str))
        e.free = 0 if e.tag == "a" or e.tag in UNSEEN else e.free + e.own
        if e.parent is not None:
            e.parent.free += e.free
    left = elements[0].free  # outside links and marked elements
    within: set[int] = set()
    wholes = []
    for e in elements[1:]:
        e.cut = e.parent.cut or e.mark > 0
        if e.cut and not e.parent.cut:
            left -= e.free
        if id(e.parent) in within or e.tag in UNSEEN:
            within.add(id(e))
        elif e.tag in WHOLE:  # the outermost only: comments may be articles within one
            within.add(id(e))
            if e.free:
                wholes.append(e)
    if left == elements[0].free:
        return
    # An article may also be a teaser beside the text, so it must outweigh what is left without it.
    lost = [e for e in wholes if e.cut and (e.tag == "main" or e.free > left)]
    spared: set[int] = set()
    if lost:
        e = max(lost, key=lambda e: (e.tag == "main", e.free))
        while e is not None:
            spared.add(id(e))
            e = e.parent
    elif all(e.cut for e in wholes):
        spared = {id(e) for e in elements if e.mark == LOOSE and 2 * e.free > elements[0].free}
    if spared:
        for e in elements[1:]:
            e.cut = e.parent.cut or e.mark > 0 and id(e) not in spared


def _measure(elements: list[Element]) -> None:
    """Set every element's counts and densities, leaves first.

    Markup within a line is no structure: its text belongs to the block around
    it, and only links count as tags. The text that a block holds itself
    counts as one more child.
    """
    for e in reversed(elements):
        if e.cut:
            continue
        e.chars += e.own
        e.line_chars += e.own
        if e.tag == "a":
            e.link_chars, e.link_tags = e.chars, e.link_tags + 1
            e.line_links, e.line_link_tags = e.line_chars, e.line_link_tags + 1
        up = e.parent
        if up is not None:
            up.chars += e.chars
            up.tags += e.tags + (e.tag == "a" or e.tag not in INLINE and e.tag not in VOID)
            up.link_chars += e.link_chars
            up.link_tags += e.link_tags
            if e.tag in INLINE:
                up.line_chars += e.line_chars
                up.line_links += e.line_links
                up.line_link_tags += e.line_link_tags
    page = elements[0]
    page_links = page.link_chars / max(1, page.chars)

    def density(chars: int, tags: int, link_chars: int, link_tags: int) -> float:
        if not chars:
            return 0.0
        tags, free = max(1, tags), max(1, chars - link_chars)
        link_chars, link_tags = max(1, link_chars), max(1, link_tags)
        base = math.log(chars * link_chars / free + page_links * chars + math.e)
        return chars / tags * math.log(max(1.0, chars * tags / (link_chars * link_tags)) + 1) / math.log(base + 1)

    for e in elements:
        if e.cut or e.tag in INLINE:
            continue
        e.density = density(e.chars, e.tags, e.link_chars, e.link_tags)
        e.density_sum += density(e.line_chars, e.line_link_tags, e.line_links, e.line_link_tags)
        up = e.parent
        while up is not None and up.tag in INLINE:
            up = up.parent
        if up is not None:
            up.density_sum += e.density


def _content(elements: list[Element]) -> list[Element]:
    """The elements whose subtrees are the main text, in page order."""
    best = max(elements, key=lambda e: e.density_sum)
    if not best.density_sum:
        return elements[:1]
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    whole = next((e for e in path if e.tag in WHOLE), None)
    if whole is not None:  # short parts, such as a lead beside a nested body, belong to it too
        return [whole]
    threshold = min(e.density for e in path)
    above = set(map(id, path))
    inside = {id(best)}
    found = []
    for e in elements:
        if e.parent is not None and id(e.parent) in inside:
            inside.add(id(e))
        elif e is best or id(e) not in above and not e.cut and e.tag not in INLINE and e.density >= threshold > 0:
            inside.add(id(e))
            found.append(e)
        elif e.tag in HEADINGS and not e.cut and id(e.parent) in above:  # short, yet the title of what follows
            inside.add(id(e))
            found.append(e)
    return found


def _blocks(element: Element) -> list[str]:
    """The text blocks below an element, white space collapsed."""
    blocks: list[str] = []
    run: list[str] = []

    def end_block() -> None:
        text = " ".join("".join(run).split())
        if text:
            blocks.append(text)
        run.clear()

    stack: list[Element | str | None] = [element]
    while stack:
        part = stack.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            run.append(part)
        elif part.tag in ("br", "wbr"):
            run.append(" " if part.tag == "br" else "")
        elif not part.cut:
            if part.tag not in INLINE:
                end_block()
                stack.append(None)
            stack.extend(reversed(part.parts))
    end_block()
    return blocks


def main_text(html: str | None) -> str:
    """The main text of one page: blocks in page order, joined by an empty line."""
    if not html:
        return ""
    tree = PageTree()
    tree.feed(html)
    tree.close()
    _cut(tree.elements)
    _measure(tree.elements)
    return "\n\n".join(block for e in _content(tree.elements) for block in _blocks(e))


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``text`` and ``n_chars`` (code points) of every page beside the page's other columns but ``html``.

    A page without html or without text gets an empty ``text``. Columns named
    ``text`` or ``n_chars`` are replaced; repeated pages stay repeated.
    """
    extract = F.udf(main_text, "string", useArrow=True)
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (html, "text", "n_chars")]
    return pages.select(*kept, extract(F.col(f"`{html}`")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page, as the source of training documents."""
    return with_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
