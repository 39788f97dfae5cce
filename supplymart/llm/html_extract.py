"""Main text of web pages by scoring their element tree.

Every paragraph passes points to the elements around it: one, one more per
comma, up to three for its length, all lessened by the share of its text inside
links. The parent gets them whole, the next ancestors a half, a third and so
on. The element with the most points, or the outermost article or main element
around it, is kept whole. Around that, headings and every text that isn't mostly
links are kept too, since titles, leads and short sections often stand outside.

Parts that are never article text are left out before scoring: menus, headers,
footers, asides, forms, scripts, styles, and elements whose class or id names
an advert, a notice, a sidebar, a menu or reader comments.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = frozenset("aside button canvas datalist dialog footer form head header iframe menu nav noscript object "
                    "script select style svg template textarea title".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
# An opening tag of these ends an open paragraph.
BLOCKS = frozenset("address article blockquote details div dl fieldset figure h1 h2 h3 h4 h5 h6 hr main ol p pre "
                   "section table ul".split()) | DROPPED - {"button", "script", "style", "svg", "template", "noscript"}
# An opening tag that ends an open one of the same kind, up to the container named.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"})}
LANDMARKS = frozenset("alert banner complementary contentinfo dialog navigation search".split())
ASIDE_NAMES = re.compile(
    r"(?:^|[-_ ])(?:ads?|advert\w*|adsense|banner|breadcrumbs?|comments?|commentlist|respond|replies|disqus|cookies?|consent|"
    r"gdpr|notice|disclaimer|popup|modal|overlay|footer|header|masthead|menu|navbar|nav|navigation|newsletter|subscribe|"
    r"signup|login|promo\w*|sponsor\w*|related|recommended|share|sharing|social|sidebar|side|skip|toolbar|widget)(?:$|[-_ ])")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class _Element:
    __slots__ = ("tag", "parent", "children", "score", "dropped")

    def __init__(self, tag: str, parent: _Element | None, dropped: bool):
        self.tag, self.parent, self.children = tag, parent, []
        self.score, self.dropped = 0.0, dropped


class _Tree(HTMLParser):
    """Elements with their text; closing tags that match nothing are passed over."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.here = _Element("html", None, False)

    def _end_open(self, tags: frozenset | set, within: frozenset | set) -> None:
        at = self.here
        while at.parent and at.tag not in within:
            if at.tag in tags:
                self.here = at.parent
                return
            at = at.parent

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self._end_open({"p"}, BLOCKS - {"p"} | {"li", "td", "th", "dd", "dt", "button"})
        elif tag in CLOSES:
            self._end_open(*CLOSES[tag])
        if tag in ("html", "body"):
            return
        if tag in VOID:
            self.here.children.append(" " if tag == "br" else _Element(tag, self.here, True))
            return
        self.here.children.append(element := _Element(tag, self.here, tag in DROPPED or _is_aside(tag, attrs)))
        self.here = element

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("svg", "script", "iframe"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        at = self.here
        while at.parent and at.tag != tag:
            at = at.parent
        if at.parent:
            self.here = at.parent

    def handle_data(self, data):
        self.here.children.append(data)


def _is_aside(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    for name, value in attrs:
        value = (value or "").lower()
        if name in ("class", "id") and tag not in ("article", "main") and ASIDE_NAMES.search(value):
            return True
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in LANDMARKS:
            return True
        if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
            return True
    return False


class _Block:
    """Text of one element between its inner blocks."""

    __slots__ = ("element", "parts", "linked")

    def __init__(self, element: _Element):
        self.element, self.parts, self.linked = element, [], 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def _blocks(root: _Element) -> list[tuple[_Block, str]]:
    """All blocks with text outside dropped elements, in page order."""
    blocks = [_Block(root)]
    stack = [(root, iter(root.children), False, root)]  # element, rest, inside a link, its block's element
    while stack:
        element, rest, linked, owner = stack[-1]
        child = next(rest, None)
        if child is None:
            stack.pop()
            if element.tag not in INLINE and stack:
                blocks.append(_Block(stack[-1][3]))
        elif isinstance(child, str):
            blocks[-1].parts.append(child)
            if linked:
                blocks[-1].linked += len(child)
        elif not child.dropped:
            if child.tag not in INLINE:
                blocks.append(_Block(child))
                owner = child
            stack.append((child, iter(child.children), linked or child.tag == "a", owner))
        elif child.tag not in INLINE and child.tag not in ("script", "style", "noscript", "template"):
            blocks.append(_Block(owner))
    return [(b, text) for b in blocks if (text := b.text())]


def _within(element: _Element | None, outer: _Element) -> bool:
    while element and element is not outer:
        element = element.parent
    return element is outer


def main_text(html: str | None) -> str:
    """The article of a page, a line per block; empty if the page has no text."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    blocks = _blocks(tree.root)
    scored: dict[int, _Element] = {}
    for block, text in blocks:
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(1, block.linked / len(text)))
        # A paragraph's own element holds nothing else, so its parent is the first to gain.
        at, depth = block.element.parent or block.element, 1
        while at:
            at.score += points / depth
            scored[id(at)] = at
            at, depth = at.parent, depth + 1
    if not scored:
        return ""
    best = max(scored.values(), key=lambda e: e.score)
    article, at = best, best
    while at:
        article, at = at if at.tag in ("article", "main") else article, at.parent
    return "\n".join(text for block, text in blocks if block.element.tag in HEADINGS or 2 * block.linked <= len(text)
                     or _within(block.element, article))


def extract_text(html: Column) -> Column:
    """Main text of each page; a null page gives an empty text."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text, na_action=None).astype(object)

    return extract(html)


def extract_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars`` to every page; columns with these names are replaced."""
    return pages.withColumn("text", extract_text(F.col(html))).withColumn("n_chars", F.length("text").cast("long"))
