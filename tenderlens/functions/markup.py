"""Extract raw text from a single HTML page. The text is interpreted downstream, in Spark.

Pages are saved from a browser, so their elements are closed and properly nested, and one regular
expression tokenises them several times faster than ``html.parser``. Malformed input never raises:
unmatched end tags are ignored and unclosed elements extend to the end of the page.

This module runs on executors and is pickled by value, so it must import only the standard
library.
"""

import re
from html import unescape

_ATTRIBUTES = r"""(?:[^<>"']++|"[^"]*+"|'[^']*+'|["'])*+"""
_MARKUP = re.compile(
    rf"""<(?: ((?i:script|style))(?=[\s/>]){_ATTRIBUTES}> .*? (?:</(?i:\1)\s*>|\Z)
            | (/?[a-zA-Z][^\s/<>]*+) ({_ATTRIBUTES}) >
              (?:([^<]*+)</\2>)?  # most elements hold only text, and are taken in one step
            | !-- .*? (?:-->|\Z)
            | [!?][^<>]*+>
          )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)

# HTML void elements, which have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


def _decode_entities(text: str) -> str:
    """Decode HTML entities; return the text unchanged if one has too many digits to parse."""
    try:
        return unescape(text)
    except ValueError:
        return text


class Element:
    """An HTML element, stored as index ranges of its descendant elements and text nodes."""

    __slots__ = ("tag", "markup", "start", "end", "text_start", "text_end")

    def __init__(self, tag: str, markup: str, start: int, text_start: int):
        self.tag = tag
        self.markup = markup
        self.start = start
        self.text_start = text_start
        self.end = self.text_end = None

    def attribute(self, name: str) -> str | None:
        """Return the decoded value of an attribute, or None if it is missing."""
        for key, *value_groups in _ATTRIBUTE.findall(self.markup):
            if key.lower() == name:
                return _decode_entities("".join(value_groups))
        return None


class Page:
    """A page's elements and text nodes in document order, without comments, scripts or styles."""

    def __init__(self, html: str):
        self.source = html
        tokens = _MARKUP.split(html)
        self.root = Element("", "", 0, 0)
        self.elements = elements = []
        self.texts = texts = [_decode_entities(tokens[0])]
        open_elements = [self.root]
        for tag, markup, content, text in zip(
            *(tokens[offset::5] for offset in range(2, 6))
        ):
            if tag and tag[0] != "/":
                element = Element(tag.lower(), markup, len(elements) + 1, len(texts))
                elements.append(element)
                if content:
                    texts.append(
                        _decode_entities(content) if "&" in content else content
                    )
                if (
                    content is not None
                    or element.tag in _VOID_TAGS
                    or markup.endswith("/")
                ):
                    element.end, element.text_end = element.start, len(texts)
                else:
                    open_elements.append(element)
            elif tag and tag[1:].lower() == open_elements[-1].tag:
                element = open_elements.pop()
                element.end, element.text_end = len(elements), len(texts)
            if text:
                texts.append(_decode_entities(text) if "&" in text else text)

    def tagged(self, scope: Element, *tags: str) -> list[Element]:
        """Return the descendants of ``scope`` that have one of the given tags."""
        return [
            element
            for element in self.elements[scope.start : scope.end]
            if element.tag in tags
        ]

    def of_class(self, scope: Element, name: str) -> list[Element]:
        """Return the descendants of ``scope`` that have the given CSS class."""
        return [
            element
            for element in self.elements[scope.start : scope.end]
            if name in element.markup
            and name in (element.attribute("class") or "").split()
        ]

    def select(self, scope: Element, selector: str) -> list[Element]:
        """Return the elements in ``scope`` that match a descendant selector like '.bid_no a'."""
        matches = [scope]
        for step in selector.split():
            find, name = (
                (self.of_class, step[1:]) if step[0] == "." else (self.tagged, step)
            )
            matches = list(
                {
                    element: None
                    for ancestor in matches
                    for element in find(ancestor, name)
                }
            )
        return matches

    def text_nodes(self, element: Element) -> list[str]:
        """Return the text nodes inside the element."""
        return self.texts[element.text_start : element.text_end]

    def tables(self) -> list[list[list[str]]]:
        """Return whitespace-normalised text by table, row and cell; tables include nested ones."""

        def extract_cells(row: Element) -> list[str]:
            texts = map("".join, map(self.text_nodes, self.tagged(row, "td", "th")))
            return [" ".join(text.split()) for text in texts]

        tables = self.tagged(self.root, "table")
        return [
            [extract_cells(row) for row in self.tagged(table, "tr")] for table in tables
        ]

    def block(self, heading: str, required: tuple[str, ...]) -> list[str]:
        """Return the text nodes of the nearest ancestor of ``heading`` with all ``required`` text.

        Only the heading's first occurrence and elements below ``body`` are considered.
        """
        heading_index = next(
            (i for i, text in enumerate(self.texts) if heading in text), -1
        )
        ancestors = [
            element
            for element in self.elements
            if element.text_start <= heading_index
            and (element.text_end is None or heading_index < element.text_end)
        ]
        if all(element.tag != "head" for element in ancestors):
            for element in reversed(ancestors):
                if element.tag in ("body", "html"):
                    break
                if all(text in "".join(self.text_nodes(element)) for text in required):
                    return self.text_nodes(element)
        return []

    def cards(
        self, card: str, selectors: tuple[str, ...], attributes: tuple[str, ...]
    ) -> list:
        """Extract the text nodes and link attributes of every match, per card and selector.

        An empty selector matches the card itself.
        """

        def extract_text_and_links(element: Element) -> tuple:
            links = self.tagged(element, "a")
            attribute_values = [
                [link.attribute(name) for link in links] for name in attributes
            ]
            return self.text_nodes(element), *attribute_values

        return [
            tuple(
                [
                    extract_text_and_links(match)
                    for match in self.select(scope, selector)
                ]
                for selector in selectors
            )
            for scope in self.select(self.root, card)
        ]
