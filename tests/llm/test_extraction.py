"""Test main-text extraction on synthetic HTML pages with different layouts."""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from tiffin.llm.extraction import (
    BLOCK_WEIGHTS,
    extract_page,
    fit_block_weights,
    extract_main_text,
    minimum_cut,
)
from tiffin.llm.queries import main_texts

TITLE = "A title"
FIRST = f"{generate_text(1)}."
SECOND = f"{generate_text(2)}."
NOISE = f"{generate_text(3, 40)}."
LINKS = "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a>' for n in range(6))
BODY = f"<h1>{TITLE}</h1><p>{FIRST}<p>Short.</p><p>{SECOND}</p>"
ARTICLE = f"{TITLE}\n\n{FIRST}\n\nShort.\n\n{SECOND}"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav>
        <main><article>{BODY}</article><section id="comments">
        {f"<article><p>{NOISE}</p></article>" * 9}</section></main>
        <aside><p>{NOISE}</aside><footer>{NOISE}</footer>""",
    "named divisions": f"""<body class="nav-open"><div class="page with-sidebar">
        <div id="topMenu">{LINKS}</div><div class="cookie-notice"><p>{NOISE}</p></div>
        <div class="post">{BODY}<div class="share">Share this</div></div>
        <div class="sidebar"><p>{NOISE}</p></div></div></body>""",
    "bare divisions": f"""<div><ul>{LINKS}</ul></div><div>{BODY}</div>
        <div><h3>More</h3><ul>{LINKS}</ul></div><div>© Example. All rights reserved.</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td><a href=/>Imprint</a> | 2024</table>",
    "page-wide form": f"<form><div>{BODY}</div></form><form><p>{NOISE}</p></form>",
    "interruptions": f"""<article><header><h1>{TITLE}</h1></header><p>{FIRST}</p>
        <div class="ad">{NOISE}</div><p>Short.</p><ins class="adsbygoogle">{NOISE}</ins>
        <script>var s = "</p><p>{NOISE}";</script><p hidden>{NOISE}</p><!-- <p>{NOISE} -->
        <p>{SECOND}<button>Like</button></p><footer>Tags</footer></article><div>{NOISE}</div>""",
    "meaningless names": f"""<div class="x1"><p>{generate_text(4, 20)}.</p></div><a name="top">
        <div class="x2">{BODY}</div>
        <div class="x3">{f"<div><p>{generate_text(5, 25)}.</p></div>" * 3}</div>""",
    "teasers": f"""<article class="tag-social comments-open">{BODY}</article>
        {f"<article><h2>Next</h2><p>{NOISE}</p></article>" * 4}""",
    "unclosed": f"<html><head><title>{NOISE}</title><body><article><b>{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page(LAYOUTS[layout]) == ARTICLE


def test_decodes_html_entities_and_merges_inline_elements():
    page = "<article><p> caf&eacute; &lt;b&gt;\n &#x1F600; in<i>line</i><br>next <a href=x>link</a>"
    assert extract_page(page) == "café <b> 😀 inline next link"


def test_preserves_article_lists_tables_and_headings():
    page = f"""<article><div>{BODY}</div><h2 id="related-work">Work</h2><ul><li>a<li>b</ul>
        <table><tr><td>1<td>2</table><p><a href="/source">Source</a></p><p>{NOISE}</article>"""
    assert extract_page(page).split("\n\n")[4:] == [
        "Work",
        "a",
        "b",
        "1",
        "2",
        "Source",
        NOISE,
    ]


def test_smoothing_labels_ambiguous_block_from_neighbours():
    page = f"<div><p>{FIRST}</p><div>Aside</div><p>{SECOND}</p></div>"
    assert "Aside" in extract_page(page) and "Aside" not in extract_page(
        page, smoothness=0
    )


def test_boilerplate_only_page_returns_empty_text():
    assert extract_page(f"<header><h1>{NOISE}</h1></header><ul>{LINKS}</ul>") == ""


MARKUP = [
    *"<>&;/ x",
    "<p>",
    "</p>",
    "<a>",
    "<li>",
    "<![",
    "<!--",
    "<svg>",
    "<p hidden>",
    "&#",
]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*MARKUP, "<head>", "<td>", "<tr>", "<b class=ad>", "9" * 5000])
    )
)
def test_handles_malformed_html(fragments):
    assert isinstance(extract_page("".join(fragments)), str)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_minimum_cut_finds_lowest_cost_labelling(terminals, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(t) for t, label in zip(terminals, labels) if (t > 0) != label
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        )

    assert compute_cost(minimum_cut(terminals, edges)) == min(
        map(compute_cost, product([False, True], repeat=7))
    )


@pytest.mark.concurrent
def test_fitted_weights_generalize_to_held_out_pages_with_unusual_layout(spark):
    def make_labelled_page(n):
        titles = [generate_text(10 * n + i, 5 + i) for i in range(3)]
        title_links = "".join(f"<p><a href=/>{title}</a>" for title in titles)
        return (
            f"<nav>{LINKS}</nav><div>{title_links}</div><div>{generate_text(n)}.</div>",
            "\n\n".join(titles),
        )

    train_df = spark.createDataFrame(
        [*map(make_labelled_page, range(60)), (None, "")], "html STRING, text STRING"
    )
    weights = fit_block_weights(train_df, sample_pages=40)
    for html_text, text in map(make_labelled_page, range(60, 80)):
        assert extract_page(html_text, weights) == text != extract_page(html_text)
    assert fit_block_weights(train_df.limit(0)) == BLOCK_WEIGHTS


@pytest.mark.concurrent
def test_edge_case_pages(spark):
    nested_page = "<div>" * 20_000 + BODY
    long_page = "<article>" + f"<p>{FIRST}" * 5000
    pages = [
        (1, None),
        (2, ""),
        (None, BODY),
        (3, nested_page),
        (3, nested_page),
        (4, long_page),
    ]
    expected_texts = ["", "", ARTICLE, ARTICLE, ARTICLE, "\n\n".join([FIRST] * 5000)]
    extracted_df = make_documents_df(spark, pages).select(
        "doc_id", extract_main_text("text")
    )
    assert to_multiset(extracted_df) == Counter(
        (page[0], text) for page, text in zip(pages, expected_texts)
    )
    assert (
        make_documents_df(spark, []).select(extract_main_text("text")).collect() == []
    )


@pytest.mark.concurrent
def test_query_returns_text_of_each_article_element(spark, sample_dir):
    expected = Counter()
    for page_id, url, page in read_table_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        article_html = re.sub(
            "<b>|<br>", " ", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("</?(?:p|h1)>", article_html)
        )
        text = "\n\n".join(filter(None, blocks))
        expected[page_id, url, text, len(text)] += 1
    assert to_multiset(main_texts(spark, sample_dir)) == expected
