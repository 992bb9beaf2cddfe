"""Parse HTML into a sequence of text blocks, each with its position in the element tree."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Tags grouped by how they affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Inline elements with these names are treated as block boundaries.
_INLINE_ADVERTS = frozenset("ad ads advert advertisement sponsored".split())

_NAMING_ATTRIBUTES = ("class", "id", "itemprop", "role")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python cannot parse integers with thousands of digits. Eight already exceed every code point.
_OVERLONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """A block element. ``names`` holds class, id and role tokens; ``parent`` is an element index."""

    tag: str
    names: frozenset[str]
    parent: int


class Block(NamedTuple):
    """A run of text between block boundaries, with the index of its containing element."""

    text: str
    link_chars: int
    element: int


class Page(NamedTuple):
    """A parsed page: block elements (root first, parents before children) and blocks in order."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse possibly malformed HTML, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    parser.feed(
        _OVERLONG_REFERENCE.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    parser.close()
    return parser.page


class _OpenTag(NamedTuple):
    """An open tag and the parser state that applies to its text."""

    tag: str
    element: int
    is_boundary: bool
    is_link: bool
    is_unseen: bool


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page([Element("", frozenset(), 0)], [])
        self._stack = [_OpenTag("", 0, True, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._texts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._end_implied(("p", *_IMPLIED_END_TAGS.get(tag, ())))
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._depths[tag]:
            depth = self._depths[tag][-1]
            while len(self._stack) > depth:
                if self._stack[-1].is_boundary:
                    self._end_block()
                self._depths[self._stack.pop().tag].pop()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_unseen:
            self._texts.append(data)
            if self._stack[-1].is_link:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown sections."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        self._stack = [entry for entry in self._stack if not entry.is_unseen]
        self._end_block()

    def _end_implied(self, tags: tuple[str, ...]) -> None:
        """Close the innermost block elements in ``tags``, without crossing out of hidden markup."""
        while (
            enclosing_tag := self.page.elements[self._stack[-1].element].tag
        ) in tags:
            if (
                self._stack[self._depths[enclosing_tag][-1]].is_unseen
                != self._stack[-1].is_unseen
            ):
                return
            self.handle_endtag(enclosing_tag)

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._stack[-1]
        attribute_text = " ".join(
            attributes[name] for name in _NAMING_ATTRIBUTES if name in attributes
        )
        names = frozenset(word.lower() for word in _NAME_WORD.findall(attribute_text))
        # Treat body and html as visible: a whole page is hidden only until its scripts load.
        is_hidden = tag not in ("body", "html") and (
            "hidden" in attributes or _HIDING_STYLE.search(attributes.get("style", ""))
        )
        is_boundary = tag in _BLOCK_TAGS or not names.isdisjoint(_INLINE_ADVERTS)
        element_index = parent.element
        if is_boundary:
            self._end_block()
            element_index = len(self.page.elements)
            self.page.elements.append(Element(tag, names, parent.element))
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        is_invisible = parent.is_unseen or tag in _HIDDEN_TAGS or bool(is_hidden)
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            _OpenTag(tag, element_index, is_boundary, is_link, is_invisible)
        )

    def _end_block(self) -> None:
        if self._texts and not self._stack[-1].is_unseen:
            if text := " ".join("".join(self._texts).split()):
                self.page.blocks.append(
                    Block(text, self._link_chars, self._stack[-1].element)
                )
            self._texts, self._link_chars = [], 0
