"""Test article extraction and boilerplate removal on pages with and without semantic markup."""

from __future__ import annotations

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strataledger.llm.html_extraction import extract_main_text, extract_page_text
from tests.llm.corpus import with_clashing_columns
from tests.support import frame, collect_sorted_rows

# All pages are synthetic test data.
FIRST_PARAGRAPH = "The lift in the east wing will be out of order for most of March, for its new cables."
SECOND_PARAGRAPH = "Residents of the upper floors can ask the caretaker for help with any heavy shopping."
ARTICLE = f"Lift works {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} Thanks."
BODY = f"<h1>Lift works</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>Thanks."
NOISE = "Buy three buckets now and get a fourth one free, but only for as long as our stocks last."
MENU = "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(9))
PAGES = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><article>{BODY}</article>
        <aside>{NOISE * 5}</aside><footer>{NOISE}</footer>""",
    "named": f"""<div id="cookie-notice">{NOISE}</div><div class="post">{BODY}</div>
        <div class="userComments"><article><p>{NOISE * 9}</article></div>""",
    "nameless": f"""<div><ul>{MENU}</ul></div><div>{NOISE}</div><div>{BODY}</div>
        <div><p>{NOISE}<p>{NOISE}<p>{NOISE}</div><div>Imprint</div>""",
    "table": f"<table><tr><td>{MENU}<td>{BODY}</td><td>{NOISE}<br>Call us</td></tr></table>",
    "breaks": f"<div>{NOISE}</div><div>Lift works<br>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<br>Thanks.</div>",
    "divs": f"""<div>{MENU}</div><div><div>Lift works</div><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div>
        <div>Thanks.</div></div>""",
    "interrupted": f"""<main><p>{NOISE}<article><header><h1>Lift works</h1></header><p>{FIRST_PARAGRAPH}
        <div class="ad">{NOISE}</div><ul>{MENU}</ul><form>Your name <input></form>
        <section><p>{SECOND_PARAGRAPH}<span hidden>{NOISE}</span><p>Thanks.</section></article></main>""",
    "wrapped": f'<body class="has-sidebar"><form><div class="with-sidebar">{BODY}</div></form>',
    "sections": f"""<div>{NOISE}</div><div><h1>Lift works</h1><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>
        <p>Thanks.</div><div>Imprint</div>""",
    "scripts": f"""<title>{NOISE}</title><script>a = "</p>{NOISE}";</script><STYLE>p {{}}</STYLE>
        <!-- <p>{NOISE} --><div title="a > b">{BODY}""",
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(PAGES[layout]) == ARTICLE


def test_decodes_entities_and_normalizes_whitespace():
    page = f"<p> a&amp;amp;\n\t<b>b</b>c &lt;p&gt; &#233;&#xE9;&eacute; 1 < 2 &#{'9' * 5_000};"
    assert extract_page_text(page) == "a&amp; bc <p> ééé 1 < 2 \ufffd"


def test_selects_first_content_block_on_tie():
    assert (
        extract_page_text("<div><p>one<p>two</div><div><p>six<p>ten</div>") == "one two"
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from(re.findall("<[^>]*>|[^<]{1,90}", "".join(PAGES.values()))))
)
def test_malformed_markup_yields_normalized_text(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "unit", ["<div>x", "<", "<a ", '<a b="', "<!--", "<script ", "</p>", "<b>x<p>"]
)
def test_pathological_pages_parse_in_linear_time(unit):
    start = time.process_time()
    extract_page_text(unit * 50_000)
    assert time.process_time() - start < 5


def test_extracts_article_element_from_sample_pages(spark, small_tables):
    pages = spark.read.parquet(f"{small_tables}/pages.parquet")
    articles = [
        (
            key,
            re.sub(
                "<[^>]*>", " ", re.search("<article>.*</article>", page, re.DOTALL)[0]
            ),
        )
        for key, page in collect_sorted_rows(pages, "page_id", "html")
    ]
    expected = [(key, " ".join(html.unescape(text).split())) for key, text in articles]
    assert collect_sorted_rows(extract_main_text(pages), "page_id", "text") == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, None, "<p>𓀀"),
        (1, "u", None),
        (2, "u", f"<nav>{MENU}</nav>"),
        *[(3, "u", "plain")] * 2,
        (4, "u", f"<p>{FIRST_PARAGRAPH}" * 40_000),
    ]
    pages = with_clashing_columns(
        frame(spark, "page_id long, url string, html string", rows)
    )
    long_text = " ".join([FIRST_PARAGRAPH] * 40_000)
    assert collect_sorted_rows(extract_main_text(pages)) == [
        (None, None, "𓀀", 1),
        (1, "u", "", 0),
        (2, "u", "", 0),
        *[(3, "u", "plain", 5)] * 2,
        (4, "u", long_text, len(long_text)),
    ]
    assert extract_main_text(pages.limit(0)).count() == 0
