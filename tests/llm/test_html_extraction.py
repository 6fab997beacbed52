"""Test minimum cuts against brute-force labelling, and text extraction on synthetic pages with varied layouts."""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cashtide.llm import html_extraction
from cashtide.llm.html_extraction import extract_main_text, extract_page_text
from cashtide.llm.min_cut import find_source_partition
from tests.llm.corpus import create_documents
from tests.llm.pages import STYLES, PageGenerator
from tests.support import sort_rows, collect_sorted_rows

FIRST_PARAGRAPH = "The harbour opened again on Monday after a winter of repairs, and the first boats left before dawn."
SECOND_PARAGRAPH = (
    "Nobody expects the catch to be large, but the town has waited a long time for it."
)
ARTICLE_TEXT = f"Harbour opens {FIRST_PARAGRAPH} Yes. {SECOND_PARAGRAPH}"
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_HTML = f"<h1>Harbour opens</h1>{BODY_HTML}"
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">All the news</a></ul>'
USER_COMMENT_HTML = "<p>I have lived here for years and I never thought that I would see the day, well done to all.</p>"
FRAGMENTS = [
    " ",
    *"< </ > /> p div li td h1 a nav main article form svg hidden = \" ' &#1 x".split(),
]

LAYOUTS = {
    "landmarks": f"<header><h1>The Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><article>{USER_COMMENT_HTML * 9}</article></section></main><aside>{USER_COMMENT_HTML}</aside><footer>© Us",
    "classes": f'<body class="sidebar"><div class="cookie-banner">{USER_COMMENT_HTML}</div><div id="header">Us</div><div class='
    f'"page has-sidebar"><div class="post tag-social">{ARTICLE_HTML}</div><div class="sideBar">{USER_COMMENT_HTML * 5}</div></div>',
    "no names": f"<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{f'<div><b>Kim</b>{USER_COMMENT_HTML}</div>' * 4}</div></div>",
    "tables": f"<table><tr><td>{NAV_LINKS_HTML}<td><h1>Harbour opens</h1>{FIRST_PARAGRAPH}<br><br>Yes.<br>{SECOND_PARAGRAPH}<tr><td>© Us</table>",
    "divs": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>We use cookies.</div>",
    "no title": f"<div>{NAV_LINKS_HTML}</div><div><h2>Harbour opens</h2>{BODY_HTML}</div><div>Write to us any time.</div>",
    "title apart": f"<div>{NAV_LINKS_HTML}</div><div><div><h1>Harbour opens</h1></div><div>{BODY_HTML}</div><div>{USER_COMMENT_HTML}</div>",
    "site name": f"<div><h1>Us</h1></div>{NAV_LINKS_HTML}<div><h2>Harbour opens</h2>{BODY_HTML}</div><div>{USER_COMMENT_HTML}</div>",
    "announced comments": f"<article>{ARTICLE_HTML}<section><h3>12 Comments</h3>{USER_COMMENT_HTML * 12}</section></article>",
    "inserts": f'<article><header><h1>Harbour opens</h1></header><p>{FIRST_PARAGRAPH}<div class="ad-slot">{USER_COMMENT_HTML}</div><p>Yes. '
    f'<span class="ad">Buy</span><form>Your mail <button>Go</button></form>{NAV_LINKS_HTML}<p>{SECOND_PARAGRAPH}<footer>Share</article>',
    "page in a form": f'<form id="all"><div role="navigation">Back</div><div>{ARTICLE_HTML}</div></form>',
    "unclosed menu": f"<nav>{NAV_LINKS_HTML}<article>{ARTICLE_HTML}</article>",
    "teasers": f"<div><article><h2>Other</h2>{USER_COMMENT_HTML}</article></div><article>{ARTICLE_HTML}</article>",
    "named sections": f'<section class="a">{ARTICLE_HTML}</section><section class="b">{USER_COMMENT_HTML}</section>',
    "plain sections": f"<section><h1>Harbour opens</h1><p>{FIRST_PARAGRAPH}</section><section><p>Yes.<p>{SECOND_PARAGRAPH}</section>",
    "sections of main": f'<main><section class="a"><h1>Harbour opens</h1><p>{FIRST_PARAGRAPH}</section><section class="b"><p>Yes.'
    f'<p>{SECOND_PARAGRAPH}</section><section class="c"><div>{USER_COMMENT_HTML}</div></section></main>',
    "long thread": f"<div><h2>Harbour opens</h2>{BODY_HTML}</div><div>{f'<div><b>Kim</b>{USER_COMMENT_HTML}</div>' * 12}</div>",
    "loose comments": f"<article>{ARTICLE_HTML}<h2>Comments</h2><h3>Kim</h3>{USER_COMMENT_HTML * 3}</article>",
    "text after teasers": f"<article><h1>Harbour opens</h1><p>{FIRST_PARAGRAPH}<h2>Related stories</h2>{USER_COMMENT_HTML}<h2>Yes.</h2>"
    f"<p>{SECOND_PARAGRAPH}</article>",
    "labelled advert": f"<article>{ARTICLE_HTML}<div><p>Advertisement</p><p>Buy our nets today.</p></div></article>",
    "loose label": f"<article><h1>Harbour opens</h1><div><p>Advertisement</p>{BODY_HTML}</div></article>",
    "boxed link": f'<article>{ARTICLE_HTML}<div><p><a href="/buy">Buy our nets today, they last.</a></p></div></article>',
}


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), min_size=6, max_size=6),
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 5), st.integers(0, 6)), max_size=12
    ),
)
def test_min_cut_matches_lowest_cost_labelling(terminals, edges):
    def compute_cost(labels: tuple[bool, ...]) -> tuple[int, int]:
        cut_capacity = sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        )
        return cut_capacity + sum(
            node_costs[label] for node_costs, label in zip(terminals, labels)
        ), sum(labels)

    assert tuple(find_source_partition(*zip(*terminals), edges)) == min(
        product([False, True], repeat=6), key=compute_cost
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    assert (
        extract_page_text(
            f"<!DOCTYPE html><html><head><title>Us</title></head>{LAYOUTS[layout]}"
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize("style", STYLES)
def test_exact_match_rate_on_generated_pages(style):
    generator = PageGenerator(random.Random(31), style)
    pages = [generator.page() for _ in range(300)]
    assert sum(extract_page_text(page) == text for page, text in pages) >= 0.98 * len(
        pages
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a&amp;b &lt;p&gt; &#233;&#x1F600;&nbsp;&amp;amp;", "a&b <p> é😀 &amp;"),
        ("<p> un<b>brok</b>en\n\ttwo<br>lines </p><P>next", "unbroken two lines next"),
        (
            '<p title="a > b">1 < 2<script>x = "</p>"</script><!-- <p>no --><style>p {}</STYLE>!',
            "1 < 2!",
        ),
        (
            "<p>seen<span hidden>no</span><i style='display: none'>no</i><svg><text>no</text></svg>",
            "seen",
        ),
        ("just text", "just text"),
        (f"<nav>{NAV_LINKS_HTML}</nav><footer>{USER_COMMENT_HTML}</footer>", ""),
        ("<p>cut off <a href='", "cut off"),
        ("<p>before<script>never closed", "before"),
    ],
)
def test_converts_markup_to_plain_text(page, text):
    assert extract_page_text(page) == text


def test_adjacency_cost_keeps_link_between_content_blocks(monkeypatch):
    page = f'<article><p>{FIRST_PARAGRAPH}</p><div><a href="/map">See the map</a></div><p>{SECOND_PARAGRAPH}</p></article>'
    assert "See the map" in extract_page_text(page)
    monkeypatch.setattr(html_extraction, "ADJACENCY_COST", 0)
    assert "See the map" not in extract_page_text(page)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_normalizes_whitespace_in_malformed_html(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert extract_page_text(f"<article>{BODY_HTML * 5000}</article>") == " ".join(
        [f"{FIRST_PARAGRAPH} Yes. {SECOND_PARAGRAPH}"] * 5000
    )
    assert (
        extract_page_text("<div>" * 20_000 + ARTICLE_HTML + "</b>" * 20_000)
        == ARTICLE_TEXT
    )
    assert extract_page_text(f"<p>a&#{'9' * 5000};") == "a�"


def test_handles_duplicates_nulls_and_empty_input(spark):
    cases = [
        (1, ARTICLE_HTML, ARTICLE_TEXT),
        (1, ARTICLE_HTML, ARTICLE_TEXT),
        (None, ARTICLE_HTML, ARTICLE_TEXT),
        (2, None, ""),
        (3, "", ""),
    ]
    pages_df = create_documents(spark, cases, "page_id", "html").withColumn(
        "text", lit(0)
    )
    assert collect_sorted_rows(
        extract_main_text(pages_df), "page_id", "text"
    ) == sort_rows((row[0], row[2]) for row in cases)
    assert collect_sorted_rows(extract_main_text(pages_df.limit(0))) == []
