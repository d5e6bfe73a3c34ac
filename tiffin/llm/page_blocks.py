"""Parse an HTML page into text blocks, each with its containing element."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Inline elements. Every other element starts and ends a block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q"
    " rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)

# Elements whose content is not rendered as body text.
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noembed noframes noscript object script select style svg template"
    " textarea title video".split()
)

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(eq=False)
class Element:
    """An HTML element. `names` holds the lowercased words of its class, id, role and itemprop."""

    tag: str
    names: frozenset[str] = frozenset()
    parent: Element | None = None
    depth: int = 0
    hidden: bool = False


@dataclass
class Block:
    """The text between block-level tags, with the number of its characters inside links."""

    text: str
    link_chars: int
    element: Element


class _BlockParser(HTMLParser):
    def __init__(self, block_level_names: frozenset[str]):
        super().__init__()
        self.elements, self.blocks = [Element("")], []
        self._boxed_names = block_level_names
        # Stack of open tags, each paired with the block-level element that contains its text.
        self._open = [("", self.elements[0])]
        self._open_tags = Counter()
        self._parts, self._link_chars = [], 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            container = next(
                element for _, element in reversed(self._open) if not element.hidden
            )
            self.blocks.append(Block(text, min(self._link_chars, len(text)), container))
        self._parts, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self.end_block()
            return
        self._end_implied(tag)
        attributes = {name: value or "" for name, value in attrs}
        element = self._open[-1][1]
        if tag == "a" and "href" not in attributes:
            return
        raw_names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        names = frozenset(map(str.lower, _NAME_WORD.findall(raw_names)))
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        if (
            element.hidden
            or tag in _HIDDEN_TAGS
            or (is_hidden and tag not in ("html", "body"))
        ):
            element = Element(tag, hidden=True)
        elif tag not in _INLINE_TAGS or (
            names & self._boxed_names and element.tag not in ("p", "pre")
        ):
            self.end_block()
            element = Element(tag, names, element, element.depth + 1)
            self.elements.append(element)
        self._open.append((tag, element))
        self._open_tags[tag] += 1

    def _end_implied(self, tag: str) -> None:
        if tag == "a":
            self.handle_endtag("a")
        elif tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS:
            if self._open[-1][1].tag in ("p", "head"):
                self.handle_endtag(self._open[-1][1].tag)
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1][1].tag, ()):
                self.handle_endtag(self._open[-1][1].tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and not self._open_tags[tag] and not self._open[-1][1].hidden:
            self.end_block()
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag, element = self._open[-1]
            if element is not self._open[-2][1] and not element.hidden:
                self.end_block()
            self._open.pop()
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1][1].hidden:
            self._parts.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)


def parse_blocks(
    html: str, block_level_names: frozenset[str]
) -> tuple[list[Element], list[Block]]:
    """Return a page's block-level elements (parents first) and visible blocks in document order.

    Character references are decoded, whitespace is collapsed and malformed markup is tolerated.
    Outside paragraphs, inline elements with a name in `block_level_names` are treated as blocks.
    """
    parser = _BlockParser(block_level_names)
    # Python rejects integer strings with thousands of digits, and no code point is that large.
    parser.feed(re.sub(r"&#[0-9]{100,};?", "\ufffd", html.removeprefix("\ufeff")))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks
