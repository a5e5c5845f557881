"""A lenient, linear-time parser that splits HTML into text blocks and their enclosing elements."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start a new block of text.
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Tags, and words in a class, id or role attribute, that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sidebar social sponsor
    sponsored subscribe toolbar widget""".split()
)
# The open elements that each start tag implicitly closes, because their end tags are optional.
IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|noscript|template|textarea|select|iframe|svg)(?=[\s/>])
             (?:[^<>]*/> | .*?(?:</\1\s*>|\Z))
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Used to truncate long numeric character references: only the leading digits matter, and Python
# refuses to parse integers with thousands of digits.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element enclosing the blocks with indices in [`first`, `end`)."""

    tag: str
    parent: Element | None
    is_furniture: bool
    first: int
    end: int = 0


class Block(NamedTuple):
    text: str
    element: Element
    linked_share: float


class Page:
    """A parsed page, with its `blocks` in document order and its `elements` in start tag order."""

    def __init__(self, source: str) -> None:
        self.blocks: list[Block] = []
        self.elements = [Element("body", None, False, 0)]
        self._current = self.elements[0]
        self._open = Counter()
        self._pieces = []
        self._linked = 0
        self._in_link = False

        parts = _MARKUP.split(source.removeprefix("\ufeff"))
        self._add(parts[0])
        for is_end_tag, tag, attributes, text in zip(
            *(parts[group::5] for group in (2, 3, 4, 5))
        ):
            if tag:
                self._meet(tag.lower(), bool(is_end_tag), attributes)
            if text:
                self._add(text)
        self._end_block()
        while self._current:
            self._close()

    def _meet(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "br":
            self._add(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in BLOCK_TAGS:
            self._end_block()
            if is_end_tag:
                while self._open[tag] and self._close() != tag:
                    pass
                return
            while self._current.tag in IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close()
            is_boilerplate = tag in BOILERPLATE_TAGS or _has_boilerplate_attribute(
                attributes
            )
            self._current = Element(
                tag, self._current, is_boilerplate, len(self.blocks)
            )
            self.elements.append(self._current)
            self._open[tag] += 1

    def _add(self, text: str) -> None:
        self._pieces.append(html.unescape(_LONG_REFERENCE.sub(r"&#\1", text)))
        if self._in_link:
            self._linked += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, self._current, min(self._linked / len(text), 1))
                )
            self._pieces, self._linked = [], 0

    def _close(self) -> str:
        closed = self._current
        closed.end, self._current, self._in_link = (
            len(self.blocks),
            closed.parent,
            False,
        )
        self._open[closed.tag] -= 1
        return closed.tag


@lru_cache(maxsize=1024)
def _has_boilerplate_attribute(attributes: str) -> bool:
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        return True
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    return any(word.lower() in BOILERPLATE_WORDS for word in _NAME_WORD.findall(names))
