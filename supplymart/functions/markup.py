"""Elements of HTML markup, each ending at its own closing tag.

Regular expressions can't count nested tags, so markup is read by this small
scanner, in Arrow batches. It is pickled by value: executors need not have the
package installed.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from html import unescape

from pyspark import cloudpickle

# Elements that have no content and no closing tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z) | <(?P<raw>script|style)\b.*?(?:</(?P=raw)\s*>|\Z) | <[!?][^>]*> |
                        <(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>""",
                    re.IGNORECASE | re.DOTALL | re.VERBOSE)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")


class Element:
    """One element of ``markup``, which it spans from ``start`` to ``end``."""

    def __init__(self, markup: str, token: re.Match):
        self._markup, self._attributes = markup, token["attributes"]
        self.tag = token["tag"].lower()
        self.start, self._inner = token.span()
        self.close(self._inner, self._inner)

    def close(self, inner_end: int, end: int) -> None:
        self._inner_end, self.end = inner_end, end

    def attribute(self, name: str) -> str | None:
        """The decoded value; an attribute without one is empty, a missing one None."""
        for found, *values in _ATTRIBUTE.findall(self._attributes):
            if found.lower() == name:
                return unescape("".join(values))
        return None

    def has_class(self, token: str) -> bool:
        return token in (self.attribute("class") or "").split()

    def text(self) -> str:
        """All text inside, decoded and trimmed; a line break counts as a space."""
        inner = self._markup[self._inner:self._inner_end]
        return unescape(_TOKEN.sub(lambda t: " " if (t["tag"] or "").lower() == "br" else "", inner)).strip()


def elements(markup: str) -> list[Element]:
    """All elements in document order, comments and scripts left out.

    An element without a closing tag ends where its parent does. A closing tag
    that nothing is open for is ignored.
    """
    found, opened, counts = [], [], Counter()
    for token in _TOKEN.finditer(markup):
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if not token["close"]:
            found.append(Element(markup, token))
            if tag not in VOID:
                opened.append(found[-1])
                counts[tag] += 1
        elif counts[tag]:
            while opened[-1].tag != tag:
                counts[opened[-1].tag] -= 1
                opened.pop().close(token.start(), token.start())
            counts[tag] -= 1
            opened.pop().close(*token.span())
    for element in opened:
        element.close(len(markup), len(markup))
    return found


cloudpickle.register_pickle_by_value(sys.modules[__name__])
