"""Tests for HTML main-text extraction. All pages in this file are synthetic."""

import html
import itertools
import random
import re

import pytest

from tests.comparison import assert_rows_equal
from tests.llm.texts import prose, read_table_rows, table, add_conflicting_columns
from viewmart.llm import queries
from viewmart.llm.extraction import BlockModel, extract_main_text, fit_block_model
from viewmart.llm.html_blocks import Page
from viewmart.llm.min_cut import find_min_cut_source_side

ONE, TWO, OTHER = (f"{prose(seed, 40)}, {prose(seed + 9, 9)}." for seed in range(3))
LINKS_HTML = "<ul>" + "<li><a href='/x'>Another story</a>" * 5 + "</ul>"
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}<p>Yes.<p>{TWO}</p>"
PAGES_SCHEMA = "page_id long, html string, text string"
LAYOUTS = [
    f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article><aside><p>{OTHER}</aside></main>",
    f"<div class='cookie-notice'>{OTHER}</div><div id=mainContent>{ARTICLE_HTML}</div><div class=footer><p>{OTHER}</div>",
    f"<article>{ARTICLE_HTML}<section class=comments>{f'<article><p>{OTHER}</article>' * 9}</section></article>",
    f"<article>{ARTICLE_HTML}<article><p>{OTHER}</article><form><p>{OTHER}<input></form></article><div><p>{OTHER}</div>",
    f"<article><header><h1>Title</h1>By us</header><p>{ONE}<div class=ad>{OTHER}</div><p>Yes.<p>{TWO}{LINKS_HTML}</article>",
    f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}</div></div><div>All rights reserved</div>",
    f"<form><div class='page has-sidebar'><table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}</table></div></form>",
    f"<div class='content-sidebar-wrap'><main>{ARTICLE_HTML}</main><div class=sidebar><p>{OTHER}</div></div>",
    f"<nav>{LINKS_HTML}</nav><h1>Title</h1><div class='entry-content'><p>{ONE}<p>Yes.<p>{TWO}</div>",
    f"<div><p>{OTHER}</div><div><div>{ARTICLE_HTML}</div><div>{f'<div><b>A reader</b><p>{OTHER}</div>' * 4}</div></div>",
    f"<div id=topnav>{OTHER}</div><div><h1>Title</h1><section><p>{ONE}<p>Yes.</section><section><p>{TWO}</div>",
]


def test_min_cut_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        node_scores = [rng.randint(-9, 9) for _ in range(7)]
        edges = [
            (*rng.sample(range(7), 2), rng.randint(0, 7))
            for _ in range(rng.randint(0, 12))
        ]

        def cost(labels):
            unary_cost = sum(
                abs(score)
                for score, label in zip(node_scores, labels)
                if (score > 0) != label
            )
            return unary_cost + sum(
                capacity for a, b, capacity in edges if labels[a] != labels[b]
            ), sum(labels)

        assert tuple(find_min_cut_source_side(node_scores, edges)) == min(
            itertools.product([False, True], repeat=7), key=cost
        )


@pytest.mark.parametrize("source", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_from_each_layout(source):
    assert BlockModel().main_text(source) == f"Title\n\n{ONE}\n\nYes.\n\n{TWO}"


def test_smoothness_keeps_ambiguous_block_between_paragraphs():
    source = f"<div><p>{ONE}<p><a href=/x>The source</a><p>{TWO}</div>"
    assert BlockModel().main_text(source) == f"{ONE}\n\nThe source\n\n{TWO}"
    assert BlockModel(smoothness=0).main_text(source) == f"{ONE}\n\n{TWO}"


@pytest.mark.parametrize(
    "source, blocks",
    [
        ("<P>a &amp;lt; b&#x21; &copy;\n\t c<br>d<b>e</P>f", ["a &lt; b! © c de", "f"]),
        (
            "<title>t</title><script>x='</p><p>'</SCRIPT><style>p{}</style><!-- <p>no -->1 < 2",
            ["1 < 2"],
        ),
        (
            "<a title='>' href=\"/a>b\">x</a></div></span><svg/><p hidden>no<p style='display: none'>no<p>y",
            ["x", "y"],
        ),
        ("<ul><li>a<ul><li>b</ul><li>c</ul><p>cut <a href=", ["a", "b", "c", "cut"]),
    ],
)
def test_html_parsing_matches_browser_behaviour(source, blocks):
    assert [block.text for block in Page(source).blocks] == blocks


def test_handles_long_and_deeply_nested_pages():
    assert (
        BlockModel()
        .main_text("<article>" + "<p>Word.<div class=ad>x</div>" * 20_000)
        .count("Word.")
        == 20_000
    )
    assert (
        BlockModel()
        .main_text("<div><b>" * 20_000 + ARTICLE_HTML + "</i>" * 20_000)
        .endswith(TWO)
    )


def test_fitted_model_generalises_to_pages_without_semantic_tags(spark):
    semantic_html = (
        "<article>"
        + "<div>a verse</div>" * 40
        + "</article><footer>"
        + f"<p>{OTHER}" * 40
    )
    model = fit_block_model(
        table(
            spark,
            PAGES_SCHEMA,
            [(page_id, f"{semantic_html}{page_id}", None) for page_id in range(30)],
        )
    )
    plain_html = "<div>one verse</div><div>two verses</div>"
    assert model.main_text(f"<div>{plain_html * 60}</div><p>{ONE}") == "\n\n".join(
        ["one verse", "two verses"] * 60
    )
    assert model.weights != BlockModel().weights


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, "old"),
        (2, "", "old"),
        (None, "<nav>menu</nav>", "old"),
        *[(3, "<main>Kept.</main>", "old")] * 2,
    ]
    pages = add_conflicting_columns(table(spark, PAGES_SCHEMA, rows))
    extracted_df = extract_main_text(pages, fit_block_model(pages)).select(
        "page_id", "text"
    )
    assert_rows_equal(
        extracted_df, [(1, ""), (2, ""), (None, ""), (3, "Kept."), (3, "Kept.")]
    )
    empty_df = table(spark, PAGES_SCHEMA, [])
    assert (
        fit_block_model(empty_df) == BlockModel()
        and extract_main_text(empty_df).isEmpty()
    )


def test_extracts_exact_article_text_from_stored_pages(spark, medium_data):
    def extract_article(source):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*?)(</article>|$)", source, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = read_table_rows(medium_data, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(source), len(extract_article(source)))
        for page_id, url, source in pages
    ]
    assert_rows_equal(queries.extract_page_texts(spark, medium_data), expected)
