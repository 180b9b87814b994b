"""Test that HTML extraction returns the full article without boilerplate. All pages are synthetic."""

from __future__ import annotations

import html
import random
import re

import pandas as pd
import pytest

from leadsmith.llm import queries
from leadsmith.llm.html_extraction import extract_main_text, html_to_main_text
from leadsmith.runtime import create_small_dataframe
from tests.llm.corpora import sort_rows, prose

FIRST, SECOND, THIRD, CHATTER = (
    " ".join(prose(random.Random(seed), 60).split()) for seed in range(4)
)
LINKS = (
    "<ul>"
    + "<li><a href='/other'>Another story, quite long, that you may like</a>" * 9
    + "</ul>"
)
BODY = f"<h1>Title</h1><p>{FIRST}<p>Short.<p>{SECOND}</p>"
ARTICLE = f"Title\n{FIRST}\nShort.\n{SECOND}"

LAYOUTS = {
    "semantic": (
        f"<header>Site</header><nav>{LINKS}</nav><main><article>{BODY}</article></main><footer>{CHATTER}</footer>"
    ),
    "named": f"<div id=menu>{LINKS}</div><div class='post-body'>{BODY}</div><div class=sidebar><p>{CHATTER}</div>",
    "nameless": f"<div>{LINKS}</div><div><div>{BODY}</div></div><div><p>Copyright, of course.</p></div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td colspan=2>Imprint</table>",
    "long comments": f"<div>{BODY}</div><div id=comments>{f'<div class=text><p>{CHATTER}</div>' * 30}</div>",
    "meaningless names": (
        f"<div class=a>{CHATTER}</div><div class=b><div class=c>{BODY}</div>"
        f"<div class=d>{f'<div class=e><b>Guest</b><p>{CHATTER}</div>' * 9}</div></div><div class=f>{CHATTER}</div>"
    ),
    "divisions as paragraphs": f"<div><h1>Title</h1><div>{FIRST}</div><div>Short.</div><div>{SECOND}</div></div>",
    "comments as articles": f"<article>{BODY}<section>{f'<article><p>{CHATTER}</article>' * 4}</section></article>",
    "wrapped in a form": f"<form action=/><div>{LINKS}</div><div>{BODY}</div></form>",
    "odd wrapper": f"<div class='page has-sidebar'><div class=content>{BODY}</div><aside>{CHATTER}</aside></div>",
    "clutter inside": (
        f"<article><h1>Title</h1><p>{FIRST}</p><div class=adSlot>{CHATTER}</div><script>x='<p>no</p>'</script>"
        f"<p>Short.<!-- no --></p><form><label>Mail</label><input></form><p hidden>no</p>"
        f"<p>{SECOND}</p>{LINKS}</article>"
    ),
    "own header": f"<article><header><h1>Title</h1></header><p>{FIRST}<p>Short.<p>{SECOND}</article>",
    "unclosed": f"<html><head><title>Site</title><body><article><h1>Title</h2><p><b>{FIRST}<br><p>Short.<p><i>{SECOND}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert html_to_main_text(LAYOUTS[layout]) == ARTICLE


def test_keeps_sibling_elements_that_continue_the_article():
    page = f"<div><p>{FIRST}<p>{SECOND}</div><div class=ad>{CHATTER}</div><div><p>{THIRD}</div><div>{LINKS}</div>"
    assert html_to_main_text(page) == f"{FIRST}\n{SECOND}\n{THIRD}"


def test_code_comments_and_section_headings_are_not_treated_as_boilerplate():
    page = f"""<article>{BODY}<h2 id=related-work>Related work</h2><h2><span id=Side_effects>Side effects</span></h2>
        <pre>x = 1 <span class="token comment"># why</span></pre><p>Use <code><i class=comment>// this</i></code>.
        <h3 class=share-title>Share</h3><p><span class=comment-count>3 replies</span></article>"""
    assert (
        html_to_main_text(page)
        == f"{ARTICLE}\nRelated work\nSide effects\nx = 1 # why\nUse // this."
    )


def test_splits_blocks_decodes_entities_and_normalizes_whitespace():
    page = """<article><h2> A&nbsp;&amp; B &#8211; &#x43; </h2>loose <em>te</em>xt<p>one<br>two \n\t three
        <ul><li>x &lt;b&gt;<li><a href=/>y</a> and more</ul><blockquote><p>quote</blockquote><pre>a\n  b</pre>
        <table><tr><th>k<td>v</table>last<br><br>lines</article>"""
    expected_blocks = (
        "A & B – C|loose text|one two three|x <b>|y and more|quote|a b|k|v|last|lines"
    )
    assert html_to_main_text(page).split("\n") == expected_blocks.split("|")


@pytest.mark.parametrize(
    "page",
    [
        None,
        "",
        " ",
        f"<nav>{LINKS}</nav>",
        LINKS,
        "<script>unclosed",
        "<![if x]><!-- -",
    ],
)
def test_returns_empty_text_for_pages_without_an_article(page):
    assert html_to_main_text(page) == ""


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert html_to_main_text(f"<div>{f'<p>{FIRST}' * 5000}</div>") == "\n".join(
        [FIRST] * 5000
    )
    assert html_to_main_text("<div><span>" * 20_000 + BODY + "</b>" * 20_000) == ARTICLE


def test_preserves_all_rows_and_passthrough_columns(spark):
    rows = [(1, "mine", LAYOUTS["named"])] * 2 + [
        (None, None, None),
        (3, "mine", "plain words"),
    ]
    pages_df = create_small_dataframe(
        spark, rows, "page_id long, text string, html string"
    )
    assert sort_rows(extract_main_text(pages_df)) == [
        (1, ARTICLE),
        (1, ARTICLE),
        (3, "plain words"),
        (None, ""),
    ]
    assert extract_main_text(pages_df.where("page_id < 0")).collect() == []


def test_query_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in pd.read_parquet(f"{sample_dir}/pages.parquet").itertuples():
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert sort_rows(queries.page_texts(spark, sample_dir)) == sort_rows(expected)
