"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import itertools
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenderlens.llm import queries
from tenderlens.llm.html.blocks import parse_page
from tenderlens.llm.html.classifier import PRIOR_WEIGHTS, BlockClassifier
from tenderlens.llm.html.extraction import (
    extract_main_text,
    extract_page_text,
    train_classifier,
)
from tenderlens.llm.html.mincut import find_min_cut_source_side
from tests.llm.corpus import generate_text, sample_rows, with_clashing_columns
from tests.support import assert_same_rows, create_df, to_sorted_tuples

ONE, TWO, CHATTER = (
    f"{generate_text(seed, 70)}." for seed in ("one", "two", "chatter")
)
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><h2>Part</h2><p>{TWO}</p><p>End</p>"
ARTICLE_TEXT = f"Title {ONE} Part {TWO} End"
LINKS = "<ul>" + "<li><a href='/'>Some other page</a>" * 6 + "</ul>"

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1>{LINKS}</header><main><article>{ARTICLE_HTML}
        <footer>Tags</footer></article><aside><p>{CHATTER}</aside></main><footer>Legal</footer>""",
    "class names": f"""<div id=cookieNotice><p>{CHATTER}</div><div class="page with-sidebar">
        <div class=post-body>{ARTICLE_HTML}</div><div class=sidebar><p>{CHATTER}</div></div>""",
    "long comments": f"""<article>{ARTICLE_HTML}<section id=comments><h3>Comments</h3>
        {f"<article><div class=content><p>{CHATTER}</div></article>" * 9}</section></article>""",
    "no marks": f"""<div>{LINKS}</div><div><p>We use cookies here.</div><div>{ARTICLE_HTML}</div>
        <div>{LINKS}<p>All rights reserved.</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td>Made by us</table>",
    "page in a form": f"<body class=has-nav><form><nav>{LINKS}</nav><div>{ARTICLE_HTML}</div></form>",
    "inserts": f"""<article><header><h1>Title</h1></header><div class=ad>{CHATTER}</div><p>{ONE}
        <span class=sponsored>Buy</span></p><h2>Part</h2>{LINKS}<p hidden>No</p><p>{TWO}
        <form><label>Mail</label><button>Go</button></form><p>End</article>""",
}


@pytest.fixture(scope="module")
def trained(spark, sample_dir):
    return train_classifier(
        queries.read_corpus_table(spark, sample_dir, "pages"), sample_pages=100
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(trained, layout):
    assert trained.weights != PRIOR_WEIGHTS
    assert extract_page_text(LAYOUTS[layout], trained) == ARTICLE_TEXT
    assert extract_page_text(LAYOUTS[layout], BlockClassifier()) == ARTICLE_TEXT


def test_strips_markup_decodes_entities_and_normalizes_whitespace():
    page = """<title>No</title><article><p>a<b>b</b>\n&nbsp;&lt;p&gt;&amp;amp;<br>&#x1F600;
        <!-- c --><script>"</p>"</script><style>p{}</style><![odd]> 1 < 2<p><b>open<p>last"""
    assert (
        extract_page_text(page, BlockClassifier()) == "ab <p>&amp; 😀 1 < 2 open last"
    )


def test_keeps_article_with_boilerplate_attributes():
    page = f"<body hidden><nav>{LINKS}</nav><article class='has-comments'><p>{ONE}</article>"
    assert extract_page_text(page, BlockClassifier()) == ONE


def test_keeps_low_scoring_block_between_content_blocks():
    page = f"<div><p>{ONE}<p><a href=/>Source</a><p>{TWO}</div>"
    assert BlockClassifier().log_odds(parse_page(page))[1] < 0
    assert extract_page_text(page, BlockClassifier()) == f"{ONE} Source {TWO}"


def test_fit_moves_weights_towards_labels():
    weights = BlockClassifier.fit(
        [(["item"], True, 5), (["heading"], False, 5)]
    ).weights
    assert weights["item"] > PRIOR_WEIGHTS["item"] and weights["heading"] < 0


@settings(max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(1, 6)), max_size=14
    ),
)
def test_min_cut_finds_minimum_cost_labelling(terminals, edges):
    def cost(labels):
        unary_cost = sum(
            abs(weight)
            for weight, label in zip(terminals, labels)
            if label != (weight > 0)
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        ), sum(labels)

    expected = min(itertools.product([False, True], repeat=7), key=cost)
    assert tuple(find_min_cut_source_side(terminals, edges)) == expected


TAGS = [
    "<p>",
    "</p>",
    "<li>",
    "<td>",
    "<svg>",
    "</svg>",
    "<b hidden>",
    "</b>",
    "<p hidden>",
    "<a",
]
HTML_FRAGMENTS = [*"<>&x", "<![", "<!--", "&#", "<i class=ad>", "9" * 5000]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(TAGS + HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert isinstance(extract_page_text("".join(fragments), BlockClassifier()), str)


def test_handles_edge_case_pages(spark):
    expected_texts = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav>": "",
        ONE: ONE,
        "<div>" * 20_000 + ONE: ONE,
        "<article>"
        + "<p>Word.</p><div class=ad>Buy</div>" * 20_000: " ".join(["Word."] * 20_000),
    }
    rows = [(page_id, "u", page) for page_id, page in enumerate(expected_texts)] + [
        (None, None, ONE)
    ] * 2
    pages_df = with_clashing_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )
    expected = [
        (page_id, url, expected_texts[page], len(expected_texts[page]))
        for page_id, url, page in rows
    ]
    assert_same_rows(to_sorted_tuples(extract_main_text(pages_df)), expected)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    rows = sample_rows(sample_dir, "pages", "page_id", "html")
    actual = to_sorted_tuples(queries.page_texts(spark, sample_dir), "page_id", "text")
    assert_same_rows(
        actual, [(page_id, extract_article_text(page)) for page_id, page in rows]
    )
