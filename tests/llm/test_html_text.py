"""Test main-text extraction on sample pages and synthetic pages with different layouts."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.llm import jobs
from ordermart.llm.html_text import extract_main_text, with_main_text
from tests.llm.corpus import generate_prose, read_table_rows
from tests.support import assert_rows_equal, make_df

ONE = generate_prose(70, 1)
TWO = generate_prose(50, 2)
OTHER = generate_prose(12, 3)
MENU_HTML = "<ul>" + "<li><a href='/x'>Section name</a>" * 9 + "</ul>"
ARTICLE_HTML = (
    f"<h1>Title</h1><p>{ONE}</p><h2>Part</h2><ul><li>a<li>b</ul><p>{TWO}<p>End.</p>"
)
ARTICLE_TEXT = f"Title\n{ONE}\nPart\na\nb\n{TWO}\nEnd."
LONG_COMMENTS_HTML = (
    f"<div class='commentList'>{f'<article><p>{ONE}</p></article>' * 9}</div>"
)

MARKUP_FRAGMENTS = [
    *"<>/&;!-[ x",
    "<p>",
    "</p>",
    "<li>",
    "<td>",
    "<svg>",
    "<a",
    "<div>",
    "</div>",
]

LAYOUTS = {
    "marked": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{ONE}</aside><footer>{TWO}</footer>",
    "no names at all": f"<div>{MENU_HTML}</div><div><div><p>{OTHER}</div>"
    f"<div class=q>{ARTICLE_HTML}</div></div><div class=z>{OTHER}</div>",
    "table": f"<table><tr><td class=a>{MENU_HTML}<p>{OTHER}<td class=b>{ARTICLE_HTML}<tr><td>{OTHER}</table>",
    "bare body": f"<div>{OTHER}</div>{ARTICLE_HTML}{MENU_HTML}",
    "longer comments": f"<main><article>{ARTICLE_HTML}</article>{LONG_COMMENTS_HTML}</main>",
    "unnamed comments": f"<div><div class=a>{ARTICLE_HTML}</div><div class=b><p>{TWO}</div>"
    f"<div class=c>{f'<div><b>Ann</b><p>{TWO}</div>' * 9}</div></div>",
    "title apart": f"<div class=a><div class=b>{ARTICLE_HTML.replace('</h1>', '</h1></div><div class=c>')}"
    f"</div></div><div class=d><p>{ONE}</div>",
    "furniture inside": f"<article>{ARTICLE_HTML}<div class=ad-slot>{ONE}</div>{MENU_HTML}"
    f"<form><p>{TWO}</form><p hidden>x</p><span class=share>Share</span></article>",
    "in a form": f"<form><div class='page-sidebar-wrap'><div class=q>{ARTICLE_HTML}</div></div></form>",
    "unclosed menu": f"<nav>{MENU_HTML}<article>{ARTICLE_HTML}",
    "own header": f"<article>{ARTICLE_HTML.replace('<h1>Title</h1>', '<header><h1>Title</h1></header>')}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<head><title>T</title><style>p{}</style><script>var t='</p><p>x';</script></head>"
    assert (
        extract_main_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a&amp;b\n <b>c</b>d<br>e&#233;&lt;p&gt; </p><!-- <p>no -->",
            "a&b cd eé<p>",
        ),
        (f"<div class=ad>{ONE}</div><article><p>Hi</article><footer>{TWO}", "Hi"),
        (f"<nav>{MENU_HTML}</nav><footer>{ONE}</footer>", ""),
        ("<div class=a>tied.</div><div class=b>tied.</div>", "tied.\ntied."),
        ("plain, 1 < 2 &amp", "plain, 1 < 2 &"),
        ("<p>cut <![odd]>off<a href='x", "cut off"),
        ("<p>see <a href=x>this</a><p><a href=y>and this</a>", "see this\nand this"),
    ],
)
def test_extracts_text_from_small_pages(page, text):
    assert extract_main_text(page) == text


def test_decodes_character_references_of_any_length():
    page = f"<p title='&#{'7' * 5000};'>a&#{'0' * 5000}233; b&#{'9' * 5000}; c&#{'0' * 5000};"
    assert extract_main_text(page) == "aé b\ufffd c\ufffd"


@settings(deadline=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_page_texts_match_article_content(spark, sample_dir):
    expected = []
    for page_id, url, page in read_table_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(jobs.page_texts(spark, sample_dir), expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    pages = {None: "", "": "", "<div>" * 20_000 + "deep": "deep"}
    pages[f"<p>{ONE}" * 5000] = "\n".join([ONE] * 5000)
    df = make_df(spark, "html string, text int", [(page, 1) for page in pages] * 2)
    assert_rows_equal(with_main_text(df), [*pages.items()] * 2)
    assert_rows_equal(with_main_text(df.limit(0)), [])
