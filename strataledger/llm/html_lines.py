"""Strip HTML markup from a page and split its text into lines."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Layout container tags, and the other block-level tags that start a new line.
_SECTION_TAGS = frozenset("article body center div form main section td".split())
_BLOCK_TAGS = _SECTION_TAGS | frozenset(
    """address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer
    h1 h2 h3 h4 h5 h6 header hgroup hr html legend li menu nav ol p pre summary table tbody tfoot th
    thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())

# Tags, and keywords in class, id and role attributes, that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer label menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer discussion disqus foot footer gdpr login masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo recommended related replies
    reply respond search share sharing side sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)

_MARKUP_RE = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
      | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_TOKEN_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_DECIMAL_CHARREF_RE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning lines ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    parent: Element | None
    first: int
    end: int = 0
    is_furniture: bool = False
    seems_furniture: bool = False
    is_content: bool = False
    in_content: bool = False
    in_link: bool = False
    has_title: bool = False
    length: int = 0


@dataclass(slots=True)
class Line:
    """The text of one block and its link density (the fraction of the text inside links)."""

    text: str
    linked: float
    element: Element


def strip_markup(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's lines and elements in document order. Tolerates malformed markup."""
    parser, position = _PageParser(), 0
    for match in _MARKUP_RE.finditer(html):
        parser.add_text(html[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if tag and closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(html[position:])
    parser.finish()
    return parser.lines, parser.elements


class _PageParser:
    def __init__(self) -> None:
        self.lines: list[Line] = []
        self.elements = [Element("", None, 0)]
        self._current = self.elements[0]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._muted_by: Element | None = None

    def add_text(self, text: str) -> None:
        if not text or self._muted_by:
            return
        if "&" in text:
            text = unescape(_DECIMAL_CHARREF_RE.sub(r"&#\1", text))
        self._pieces.append(text)
        if self._current.in_link:
            self._linked += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            if tag != "br" and self._open_tags["p"]:
                self.close("p")
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        if tag in _IMPLICITLY_CLOSED_TAGS and self._current.tag == tag:
            self._pop()
        element = _classify_element(
            Element(tag, self._current, len(self.lines)), attributes
        )
        if tag not in _BLOCK_TAGS and element.is_furniture and not self._muted_by:
            self._muted_by = element
        self.elements.append(element)
        self._open_tags[tag] += 1
        self._current = element

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open_tags[tag]:
            while self._pop().tag != tag:
                pass

    def finish(self) -> None:
        self._end_line()
        while self._current.parent:
            self._pop()
        self._current.end = len(self.lines)

    def _pop(self) -> Element:
        element = self._current
        if element.tag in _BLOCK_TAGS:
            self._end_line()
        if element is self._muted_by:
            self._muted_by = None
        element.end = len(self.lines)
        self._open_tags[element.tag] -= 1
        self._current = element.parent
        self._current.length += element.length
        self._current.has_title |= element.has_title
        return element

    def _end_line(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        if text:
            self.lines.append(Line(text, self._linked / len(text), self._current))
            self._current.length += len(text)
        self._pieces, self._linked = [], 0


def is_section(element: Element) -> bool:
    """Return whether an element is marked as content or is a multi-line layout container."""
    return element.is_content or (
        element.tag in _SECTION_TAGS and element.end - element.first > 1
    )


def _classify_element(element: Element, attributes: str) -> Element:
    """Set an element's content, link, title and boilerplate flags from its tag and attributes."""
    tag, parent = element.tag, element.parent
    attr_map = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attributes)
    }
    element.is_content = (
        tag in ("article", "main")
        or attr_map.get("role") in ("article", "main")
        or attr_map.get("itemprop") == "articleBody"
    )
    element.in_content = element.is_content or parent.in_content
    element.in_link = parent.in_link or (tag == "a" and "href" in attr_map)
    element.has_title = tag in ("h1", "main")
    element.is_furniture = (
        tag in _BOILERPLATE_TAGS
        or (tag == "header" and not parent.in_content)
        or "hidden" in attr_map
        or attr_map.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_RE.search(attr_map.get("style", "")))
    )
    element.seems_furniture = tag == "form"
    if attr_map and tag in _BLOCK_TAGS and tag not in ("html", "body", "main"):
        identifiers = " ".join(
            attr_map.get(name, "") for name in ("class", "id", "role")
        )
        tokens = {token.lower() for token in _NAME_TOKEN_RE.findall(identifiers)}
        element.seems_furniture |= not tokens.isdisjoint(_BOILERPLATE_KEYWORDS)
        element.seems_furniture |= "header" in tokens and not parent.in_content
    return element
