"""Tests for the ``Page`` HTML parser."""

import time
from html import escape
from html.parser import HTMLParser

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tenderlens.functions.markup import Page

LEAVES = st.text("ab &<>\"'\xa0", max_size=4).map(escape) | st.sampled_from(
    [
        "<br>",
        "&nbsp;",
        "<!-- <td>x</td> -->",
        "<script>a='<td>'</script>",
        "<style>b>i{}</style>",
    ]
)
FRAGMENTS = st.recursive(
    LEAVES,
    lambda children: st.builds(
        lambda tag, attributes, content: f"<{tag}{attributes}>{''.join(content)}</{tag}>",
        st.sampled_from(["div", "TD", "tr", "table", "styled"]),
        st.sampled_from(["", ' title="a > b"', " id='<'", " hidden", " class=card"]),
        st.lists(children, max_size=4),
    ),
)


class ReferenceHTMLParser(HTMLParser):
    """Collect each element's tag and text using the standard library parser."""

    def __init__(self, html):
        super().__init__()
        self.elements, self.unclosed = [], []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = [tag, ""]
        if tag not in ("script", "style"):
            self.elements.append(element)
        if tag != "br":
            self.unclosed.append(element)

    def handle_endtag(self, tag):
        self.unclosed.pop()

    def handle_data(self, data):
        if all(tag not in ("script", "style") for tag, _ in self.unclosed):
            for element in self.unclosed:
                element[1] += data


@given(FRAGMENTS)
@examples(max_examples=300, derandomize=True, database=None)
def test_matches_standard_library_parser(html):
    page = Page(html)
    actual = [
        [element.tag, "".join(page.text_nodes(element))] for element in page.elements
    ]
    assert actual == ReferenceHTMLParser(html).elements


@given(st.lists(st.sampled_from('< > </td> <td <tr> <table> " <!-- &# x'.split())))
@examples(max_examples=300, derandomize=True, database=None)
def test_malformed_markup_does_not_raise(fragments):
    page = Page("".join(fragments))
    assert isinstance(page.tables(), list)
    assert isinstance(page.block("x", ("x",)), list)


@pytest.mark.parametrize(
    "junk", ["<a ", '<a "', "<a x='", "<!--", "<script>", "<div>", "&#9"]
)
def test_malformed_markup_parses_in_linear_time(junk):
    start = time.process_time()
    Page(junk * 50_000 + "9" * 5000)
    assert time.process_time() - start < 5


def test_selectors_match_exact_class_names_without_duplicates():
    page = Page(
        '<p class="a"><i class="b a"><b class="b">1</b></i><b class="bb">2</b></p>'
    )
    assert [element.tag for element in page.select(page.root, ".a .b")] == ["i", "b"]
