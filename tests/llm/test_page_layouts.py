"""Tests for main text extraction across page layouts. All pages are synthetic."""

import random

import pytest

from tests.llm.texts import prose
from viewmart.llm.extraction import BlockModel

A, B, C, OTHER = (f"{prose(seed, 40)}, {prose(seed + 9, 9)}." for seed in range(4))
LINKS_HTML = "<ul>" + "<li><a href='/x'>Another story</a>" * 5 + "</ul>"
LOGO_HTML = "<div><h1><a href=/>Site</a></h1></div>"
COMMENT_HTML = f"<div><b>A reader</b><p>{OTHER}</p><a href=#>Reply</a></div>"
BODY_HTML = f"<p>{A}</p><p>{B}</p>"
STORY = f"<h1>Title</h1>{BODY_HTML}"
LESSER_STORY = f"<h2>Title</h2>{BODY_HTML}"

EQUIVALENT_LAYOUTS = {
    "lead in the header": f"<article><header><h1>Title</h1><p>{A}</p>By us</header><p>{B}</article>",
    "inline adverts": f"<article><h1>Title</h1><p>{A}<span class=ad>Buy</span></p><ins class=adsbygoogle>x</ins><p>{B}",
    "share link": f"<article><h1>Title</h1><p>{A}</p><a class=share href=x>Share</a><p>{B}</article>",
    "custom elements": f"<main>{STORY}<cookie-banner>{OTHER}</cookie-banner><amp-ad>{OTHER}</amp-ad></main>",
    "aria": f"<article>{STORY}<div aria-hidden=true>{OTHER}</div><div aria-label=Advertisement>{OTHER}</div></article>",
    "split": f"<h1>Title</h1><div class=story><p>{A}</div><div class=ad>{OTHER}</div><div class=story><p>{B}</div>",
    "teaser": f"<div id=content>{STORY}</div><div><article><h3><a href=x>More</a></h3><p>{OTHER}</article></div>",
    "commentary": f"<nav>{LINKS_HTML}</nav><h1>Title</h1><article class=commentary>{BODY_HTML}</article>",
    "comments open": f"<article class='post comments-open'>{LESSER_STORY}</article><footer>{OTHER}</footer>",
    "page in a form": f"<form><div>{LINKS_HTML}</div><div>{LESSER_STORY}</div></form>",
    "layout wrapper": f"<div class=layout-sidebar><article>{LESSER_STORY}</article><div class=sidebar><p>{OTHER}</div>",
    "outweighed": f"<div class=sidebar-right><article>{STORY}</article></div><footer>{f'<p>{OTHER}' * 9}</footer>",
    "unnamed comments": f"<main><div>{STORY}</div><div><h3>Your views</h3>{COMMENT_HTML * 3}</div></main>",
    "many unnamed comments": f"<div>{LINKS_HTML}</div><div><div>{STORY}</div><div>{COMMENT_HTML * 12}</div></div>",
    "comments under a heading": f"<article>{STORY}<h2>2 Comments</h2><h3>A reader</h3><p>{OTHER}<p>{OTHER}</article>",
    "logo": f"{LOGO_HTML}<div>{LINKS_HTML}</div><div>{STORY}</div>",
    "logo and no headline": f"{LOGO_HTML}<article>{LESSER_STORY}</article>",
    "headline of an aside": f"<article><h1>Title</h1><p>{A}<aside><h1>Also</h1><p>{OTHER}</aside><p>{B}</article>",
    "no containers": f"<div>{LINKS_HTML}</div>{STORY}<div><a href=a>About</a> | <a href=b>Terms</a> | © 2020</div>",
}
INSERTS = {
    "<section><header><h2>Part</h2></header></section>": ["Part"],
    "<h2 class=section-header>Part</h2>": ["Part"],
    "<h2 id=legal-history>Legal history</h2>": ["Legal history"],
    f"<section id=side-effects><h2>Side effects</h2><p>{C}</section>": [
        "Side effects",
        C,
    ],
    "<ul><li>one<li>two<li>three</ul>": ["one", "two", "three"],
    f"<ol><li><b>First</b><p>{C}</p><li><b>Second</b><p>{C}</p></ol>": [
        "First",
        C,
        "Second",
        C,
    ],
    "<table><tr><td>1<td>2<tr><td>3<td>4</table>": ["1", "2", "3", "4"],
    "<pre>x <span class=hljs-comment># why</span></pre>": ["x # why"],
    f"<blockquote><p>{C}</p></blockquote>": [C],
    f"<div class=advert><p>{OTHER}</p></div>": [],
    f"<aside><p>{OTHER}</p></aside>": [],
    f"<form><p>{OTHER}</p><input></form>": [],
}
BOILERPLATE = [
    f"<header>{LOGO_HTML}<nav>{LINKS_HTML}</nav></header>",
    f"<div>{LINKS_HTML}</div>",
    f"<div id=cookie-bar><p>{OTHER}</p><button>OK</button></div>",
    f"<div class=sidebar><h3>About</h3><p>{OTHER}</p><p>{OTHER}</p></div>",
    f"<aside><article><h2>Elsewhere</h2><p>{OTHER}</p><p>{OTHER}</p></article></aside>",
    f"<form><h3>Sign up</h3><p>{OTHER}</p><input></form>",
    f"<footer><p>{OTHER}</p></footer>",
]
CONTAINERS = [
    "<article>{}</article>",
    "<main>{}</main>",
    "<main><article>{}</article></main>",
    "<div class=post-content>{}</div>",
    "<div><div>{}</div></div>",
    "<table><tr><td>{}</td></tr></table>",
]


def extract_blocks(html):
    return BlockModel().main_text(html).split("\n\n")


@pytest.mark.parametrize("layout", EQUIVALENT_LAYOUTS)
def test_extracts_exact_article_text_despite_misleading_markup(layout):
    assert extract_blocks(EQUIVALENT_LAYOUTS[layout]) == ["Title", A, B]


@pytest.mark.parametrize("container", CONTAINERS)
def test_extracts_article_text_from_random_layouts(container):
    rng = random.Random(0)
    for _ in range(300):
        inserts = rng.sample(list(INSERTS), rng.randint(0, 4))
        article = container.format(
            f"<h1>Title</h1><p>{A}</p>{''.join(inserts)}<p>{B}</p>"
        )
        before, after = (
            "".join(rng.sample(BOILERPLATE, rng.randint(0, 4))) for _ in range(2)
        )
        html = (
            f"{before}{article}<div>{COMMENT_HTML * rng.choice([0, 2, 9])}</div>{after}"
        )
        assert extract_blocks(html) == [
            "Title",
            A,
            *[text for insert in inserts for text in INSERTS[insert]],
            B,
        ], html


def test_boilerplate_only_page_returns_empty_text():
    assert BlockModel().main_text("".join(BOILERPLATE)) == ""
