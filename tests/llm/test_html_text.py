"""Tests for article extraction from HTML. The pages and their reader comments are synthetic."""

import pytest

from martwright.llm.html_text import extract_main_text, main_text
from martwright.operators.frames import create_small_df
from tests.llm.support import get_executed_plan

PAGES_SCHEMA = "page_id long, url string, html string, text string"
FIRST_PARAGRAPH = "The river rose overnight, flooding the lower fields, the mill and the road to the station."
SECOND_PARAGRAPH = "By noon the water had fallen, and the farmers, tired but relieved, began to count the cost."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
STORY = f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
LINKS = (
    '<p><a href="/other">Another story, with commas, that is long enough, number one</a></p>'
    * 9
)
BOILERPLATE = """<header><h1>The Daily</h1><p>All the news</p></header><nav><a href="/">Home</a></nav>
<div id="cookieNotice"><p>We use cookies, pixels, and more.</p></div><div class="ad">Buy now</div>
<aside><p>About us, at length.</p></aside><form><label>Search</label><button>Go</button></form>
<script>var t = "</p>";</script><style>p { margin: 0 }</style><footer>&copy; The Daily</footer>"""
REPLY = f"<article><p>{SECOND_PARAGRAPH} Well, well.</p></article>"
COMMENTS = f'<section class="comments"><h2>Replies</h2>{REPLY * 9}</section>'


@pytest.mark.parametrize(
    "html",
    [
        f"<html><head><title>Flood</title></head><body>{BOILERPLATE}<article>{BODY}</article>{COMMENTS}",
        f"{BOILERPLATE}<div>{LINKS}</div><div>{BODY}</div><div>Posted in news</div>{COMMENTS}",
        f"<article>{BODY}<div class='share-bar'>Share</div>{COMMENTS}<ul><li><a href='/'>Next</a></ul></article>",
        f"<div><p>{FIRST_PARAGRAPH}</p><div class='entry'><p>{SECOND_PARAGRAPH}</p></div></div>",
        f"<table><tr><td>{LINKS}<td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td>Contact</table>",
        f"<form><div class='sidebar-left'><main>{BODY}</main><div class='sidebar'>Tags</div></div></form>",
        f"<div class='has-sidebar'><p><b>{FIRST_PARAGRAPH}<br><p hidden>Secret<p style='display: none'>Secret<p>{SECOND_PARAGRAPH}",
        "<div>" * 5000 + BODY,
    ],
    ids="semantic plain nested lead table wrapped unclosed deep".split(),
)
def test_extracts_article_text(html):
    assert main_text(html) == STORY


def test_preserves_block_order_and_words_and_decodes_entities():
    html = """<article><header><h1>Fish &amp; chips</h1></header><p>un<i>believ</i>able,\n\t <a href="/x">really</a>
    &#8364;5 &lt;b&gt;<span class="ad">Sale</span></p>
    <ul><li>one<li>two</ul><pre>a\n  b</pre><!-- note --><p>Hi</article>"""
    assert main_text(html) == "Fish & chips unbelievable, really €5 <b> one two a b Hi"


def test_keeps_similar_or_high_scoring_siblings():
    html = f"<div class='part'>{BODY * 3}</div><div>Advert</div><div class='part'>More.</div><div>{BODY}</div>"
    assert main_text(html) == f"{STORY} {STORY} {STORY} More. {STORY}"


def test_selects_first_container_on_tie():
    assert (
        main_text("<article><p>one</p></article><article><p>two</p></article>") == "one"
    )


@pytest.mark.parametrize(
    "html",
    ["", BOILERPLATE, LINKS, "<![if !IE]><![x", "<p", "</div></p></b>", "<script>x"],
)
def test_page_without_article_returns_empty_text(html):
    assert main_text(html) == ""


def test_unmatched_end_tags_in_deep_nesting_avoid_ancestor_traversal():
    assert (
        main_text("<i><article>" + "<b>" * 100_000 + "x</i>" * 100_000) == "x" * 100_000
    )


def test_edge_case_rows(spark):
    malformed_html = f"<p>&#{'9' * 5000};"
    rows = [(1, None, None, "old"), (2, "u", BODY, "old"), (2, "u", BODY, "old")]
    rows += [(None, "u", BODY * 5000 + malformed_html, "old")]
    extracted = extract_main_text(
        create_small_df(spark, rows, PAGES_SCHEMA), ["page_id", "url", "text"]
    )
    assert extracted.columns == [
        "page_id",
        "url",
        "text",
    ] and "Exchange" not in get_executed_plan(extracted)
    long_text = " ".join([*[STORY] * 5000, "\N{REPLACEMENT CHARACTER}"])
    assert [row.text for row in extracted.collect()] == ["", STORY, STORY, long_text]
    assert extract_main_text(create_small_df(spark, [], PAGES_SCHEMA)).collect() == []
