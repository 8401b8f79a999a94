"""Test main text extraction on synthetic HTML pages, many of them deliberately malformed."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import words
from tests.support.building import create_df
from tests.support.comparing import assert_rows
from tierline.llm import queries
from tierline.llm.datasets import read_pages
from tierline.llm.main_text import composite_density, extract, main_text

FIRST, SECOND, THIRD, CHATTER = (" ".join(words(60, seed)) for seed in range(4))
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\nShort.\n{SECOND}"
LINKS = "".join(f'<li><a href="/{n}">Another page {n}</a>' for n in range(12))
MARKUP = [
    *'<>/!-[]&#;= "ap1',
    "<li>",
    "<td>",
    "<div>",
    "<h1>",
    "</p>",
    "<script>",
    "<![x",
]
COMMENT_THREAD_HTML = f"<div class=c><span>Ann, 2 May</span><p>{CHATTER}</p></div>" * 12


def test_composite_density_matches_formula():
    base = math.log(200 / 150 * 50 + 0.25 * 200 + math.e)
    assert composite_density(200, 50, 4, 2, 0.25) == pytest.approx(
        50 * math.log(4 * 2, base)
    )
    assert (
        composite_density(0, 0, 3, 0, 0.25)
        == composite_density(50, 50, 2, 2, 0.25)
        == 0
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div><ul>{LINKS}</ul></div><div>Buy now</div><div>{ARTICLE_HTML}</div><div>© Someone</div>",
        f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<td><ul>{LINKS}</ul></table>",
        f"<div>{ARTICLE_HTML}<div><b>See also</b><ul>{LINKS}</ul></div></div><p><a href=/>Home</a>",
        f"<div>{ARTICLE_HTML}</div><div id=readerComments>{f'<p>{CHATTER}</p>' * 9}</div>",
        f"<header><h1>Site</h1></header><main>{ARTICLE_HTML}</main><aside>{CHATTER}</aside>",
        f"<form class=sidebar-left><div>{ARTICLE_HTML}<form>Sign up<input></form></div></form>",
        f"<article>{ARTICLE_HTML}<div class='box ad'>Buy</div><footer>Share</footer></article>{CHATTER}",
        f"<title>T</title><script>a='</p>'</script><div>{ARTICLE_HTML}<p hidden>x</p><!-- y --></div>",
        f"<div><h1>Title</h1><p>{FIRST}</p><div><p>Short.<p>{SECOND}</div></div><ul>{LINKS}</ul>",
        f"<ul>{LINKS}</ul><div>{ARTICLE_HTML}</div><div><h3>12 remarks</h3>{COMMENT_THREAD_HTML}</div>",
        f"<ul>{LINKS}</ul><div class=a>{ARTICLE_HTML}</div><div class=b><p>{CHATTER}</p></div>",
        f"""<div class=header><h1>Site</h1></div><div><div><h1>Title</h1></div>
            <section><p>{FIRST}<p>Short.</section><section><p>{SECOND}</section></div>""",
    ],
    ids="bare table links comments tags forms adverts unseen nested thread notice sections".split(),
)
def test_removes_boilerplate(page):
    assert main_text(page) == ARTICLE_TEXT


def test_extracts_article_split_across_containers():
    page = f"<div><p>{FIRST}<p>{SECOND}</div><div><ul>{LINKS}</ul></div><div><p>{THIRD}</div>"
    assert main_text(page) == f"{FIRST}\n{SECOND}\n{THIRD}"


def test_extracts_content_extending_beyond_article_element():
    opening_paragraphs = [FIRST, SECOND] * 3
    menu = f"<ul>{LINKS}</ul>"
    body = f"<article><p>{'<p>'.join(opening_paragraphs)}</article>"
    unrelated_article = f"<article><h2>Another story</h2><p>{CHATTER}</article>"
    page = f"{body}{menu}<article><p>{THIRD}<p>{THIRD}</article>{unrelated_article}"
    assert main_text(page).splitlines() == [*opening_paragraphs, THIRD, THIRD]
    assert main_text(f"{menu}<h1>Title</h1>{body}").splitlines() == [
        "Title",
        *opening_paragraphs,
    ]


def test_handles_block_elements_whitespace_and_html_entities():
    page = """<article><header><h1> A &amp;amp;\n B </h1></header>loose<p>in<b>line</b>
        <a href=x>link</a>&#233;&lt;p&gt;<br>next<ul><li>one<li>one</ul><pre>x\n\ty</pre>tail"""
    assert (
        main_text(page)
        == "A &amp; B\nloose\ninline linké<p>\nnext\none\none\nx y\ntail"
    )


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert main_text("<div>" * 5000 + FIRST + "</span>" * 5000) == FIRST
    assert main_text(f"<p><b>{FIRST}" * 3000) == "\n".join([FIRST] * 3000)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(MARKUP)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert all(
        line and line == " ".join(line.split()) for line in text.split("\n") if text
    )


def test_handles_edge_case_rows(spark):
    oversized_entity_html = f"<p>a&#{'9' * 5000};</p>"
    pages = [
        None,
        "",
        "<nav>menu</nav>",
        "plain 😀",
        oversized_entity_html,
        ARTICLE_HTML,
        ARTICLE_HTML,
    ]
    expected_texts = ["", "", "", "plain 😀", "a\ufffd", ARTICLE_TEXT, ARTICLE_TEXT]
    pages_df = create_df(
        spark, "html string, text int, n_chars string", [(p, 1, None) for p in pages]
    )
    assert_rows(
        extract(pages_df),
        [(page, text, len(text)) for page, text in zip(pages, expected_texts)],
    )
    assert extract(pages_df.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def build_expected_row(page):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        block_words = (
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        text = "\n".join(" ".join(block) for block in block_words if block)
        return page.page_id, page.url, text, len(text)

    expected = map(build_expected_row, read_pages(spark, sample_dir).collect())
    assert_rows(queries.page_texts(spark, sample_dir), expected)
