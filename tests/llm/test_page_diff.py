"""Tests for main-text extraction, using synthetic sites."""

import html
import re
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from switchcast.llm import queries
from switchcast.llm.html_lines import extract_outline
from switchcast.llm.page_diff import longest_common_subsequence, extract_main_text
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import assert_same_rows, make_df

SCHEMA = "page_id long, url string, html string"
LEGAL = generate_text(300, 1000)
SHARED = generate_text(12, 1001)
MENU = '<a href="/">Home</a> | <a href="/news">News</a>'

# Page templates with placeholders for the headline, paragraphs and page-specific non-article text.
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{{title}}{{body}}"
    '<form>Write to us</form><section id="comments"><article>{noise}</article></section>'
    f"</article></main><aside>{{noise}}</aside><footer>{LEGAL}</footer>",
    "named": '<div class="cookie-notice">{noise}</div><div class="page has-sidebar">'
    '<div class="post">{title}{body}</div><div class="sideBar"><p>{noise}</p></div></div>',
    "unnamed": f'<div class="x1"><h1>Site</h1>{MENU}</div><div class="x2"><p>{LEGAL}</p></div>'
    '{title}<div class="x3">{body}<div class="x4">Tell a friend</div></div>'
    '<div class="x5"><div><p>{noise}</p></div></div>',
    "table": f"<table><tr><td>{MENU}<td>{{title}}{{body}}<td>{{noise}}<tr><td>{LEGAL}</table>",
    "plug": '<article>{title}{body}<p class="z">Follow us for more</p></article>',
    "split": '<div class="with-ads">{title}<p>{parts[0]}</p><div><p>{parts[1]} {parts[2]}</p></div>'
    "<div><p>{parts[3]}</p></div></div><div><p>{noise}</p></div>",
    "titled": '<article><div class="post-header">{title}<p>By {noise}</p></div>{body}</article>',
    "wrapped": f"<form><div>{MENU}</div><div>{{title}}{{body}}</div></form>",
}
# Layouts where the markup alone identifies the article, so no second page is needed to diff against.
HINTED_LAYOUTS = {
    "teasers": "<main><article>{title}{body}</article><article><p>{noise}</article></main>",
    "role": "<div><p>{noise} {noise} {noise} {noise} {noise} {noise} {noise}</div>"
    '<div role="main">{title}{body}</div>',
    "microdata": '<div><p>{noise}</div>{title}<div itemprop="articleBody">{body}</div>',
    "topics": '<div class="post category-social tag-ads"><h2>{name}</h2>{body}</div>'
    '<div class="category-menu">{noise}</div>',
    "columns": '<div class="content-sidebar-wrap"><div><h2>{name}</h2>{body}</div>'
    '<div class="sidebar">{noise}</div></div>',
    "beside": '<div class="sidebar-left"><article><h2>{name}</h2>{body}</article>'
    '<div class="sidebar">{noise}</div></div>',
    "unclosed": f"<nav>{MENU}<main>{{title}}{{body}}</main>",
    "nested": "<article><article>{title}{body}</article><article><p>{noise}</article></article>",
    "above": "<main>{title}<article>{body}</article></main>",
    "headed": "<div><header>{title}<p>By {noise}</header>{body}</div>",
    "captions": "<article>{title}<div><span>Advertisement</span><p>{noise}</div>{body}"
    "<section><h2>3 Comments</h2><div><p>{noise}</div></section></article>",
    "compounds": '<article>{title}{body}<ol class="commentlist"><li>{noise}</ol>'
    '<div class="adbox">{noise}</div><div aria-hidden="true">{noise}</div></article>',
    "anchors": '<article><h1 id="social-media">{name}</h1><video>{noise}</video>'
    '<section id="the-side-effects-of-sharing">{body}</section></article>',
    "outweighed": "<div>{title}{body}</div><div>" + "<p>{noise}" * 9 + "</div>",
}


def extract(spark, rows):
    return extract_main_text(
        add_conflicting_columns(make_df(spark, SCHEMA, rows).repartition(3))
    )


@pytest.mark.parametrize(
    ("layouts", "pages_a_site"), [(LAYOUTS | HINTED_LAYOUTS, 3), (HINTED_LAYOUTS, 1)]
)
def test_extracts_article_from_every_layout(spark, layouts, pages_a_site):
    rows, expected = [], []
    for site, layout in layouts.items():
        for path in range(pages_a_site):
            n = len(rows)
            title, paragraphs = generate_text(5, n), [
                generate_text(40, 100 + n),
                SHARED,
                generate_text(30, 200 + n),
            ]
            paragraphs.append(generate_text(50, 400 + n))
            body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
            noise = generate_text(25, 300 + n)
            page = layout.format(
                title=f"<h1>{title}</h1>",
                name=title,
                body=body,
                noise=noise,
                parts=paragraphs,
            )
            if site in HINTED_LAYOUTS:
                page = f"<title>{title} | News</title>{page}"
            rows.append((n, f"https://{site}.example/news/{path}", page))
            expected.append((n, " ".join([title, *paragraphs])))
    assert_same_rows(extract(spark, rows).select("page_id", "text"), expected)


def test_diffs_pages_against_nearest_path_on_same_host(spark, nothing_is_small):
    def make_page(section: str, content: str) -> str:
        return f"<p>Welcome to {section}<p>{content}<p>Bye from {section}"

    rows = [
        (1, "http://a.example/blog/1", make_page("the blog", "one")),
        (2, "https://A.example:8080/blog/2#top", make_page("the blog", "two")),
        *[(3, "http://a.example/shop/1", make_page("the shop", "three"))] * 5,
        (4, "http://a.example/shop/2", make_page("the shop", "four")),
        (5, "http://b.example/shop/3", make_page("the shop", "five")),
    ]
    expected = [(1, "one", 2), (2, "two", 1), *[(3, "three", 4)] * 5, (4, "four", 3)]
    expected.append((5, "Welcome to the shop five Bye from the shop", None))
    assert_same_rows(extract(spark, rows).drop("url"), expected)


def test_handles_duplicate_pages_and_edge_case_rows(spark):
    paragraphs = [generate_text(8, seed) for seed in range(5000)]
    rows = [
        (1, "http://a.example/1", "<title>T</title><p>Same text"),
        (2, "http://a.example/1?ref=feed", "<title>T</title><p>Same text"),
        (3, "http://b.example/1", None),
        (4, "http://b.example/2", ""),
        (None, None, "no markup"),
        (5, "not a url", "<p>".join(paragraphs)),
    ]
    texts = ["Same text", "Same text", "", "", "no markup", " ".join(paragraphs)]
    expected = [(*row[:2], text) for row, text in zip(rows, texts)]
    assert_same_rows(extract(spark, rows).drop("partner_id"), expected)
    assert extract(spark, []).isEmpty()


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        ("<p>a &amp;lt; b&nbsp;&#x1F600;\n c&copy</p>", ["a &lt; b 😀 c©"]),
        (
            "<P>un<B>bro</b>ken<br/>next<p><i>open<p>last",
            ["unbroken", "next", "open", "last"],
        ),
        ('<script>x = "</p><p>no"</script><style>p{}</style>a<!-- <p>no -->b', ["ab"]),
        (
            '<p title="a > b">1 < 2 <span hidden>no</span><span class="ad">no</span>',
            ["1 < 2"],
        ),
        (
            '<ul><li>one<li><a href="/x">link</a><li>two</ul><p>cut <a href="',
            ["one", "two", "cut"],
        ),
        ("<div>" * 5000 + "deep" + "</span>" * 5000, ["deep"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
        (
            '<div class="ad">no</div><article></article><div id="comments"><p>no</div>',
            [],
        ),
        (
            "<title>Site</title><header><h1>Site</h1></header><article><p>text</article>",
            ["text"],
        ),
        (
            "<div><div>Advertisement</div><div><h2>Title</h2><p>text</div></div>",
            ["Title", "text"],
        ),
    ],
    ids=range(10),
)
def test_parses_markup_into_visible_text_lines(markup, lines):
    assert [line.text for line in extract_outline(markup).lines] == lines


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 4), max_size=14)
)
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        matched = (left[i] == right[j]) + lcs_length(i + 1, j + 1)
        return max(matched, lcs_length(i + 1, j), lcs_length(i, j + 1))

    positions = longest_common_subsequence(np.array(left), np.array(right))
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lcs_length(0, 0)
    assert all(left[position] in right_iter for position in positions)


def test_query_extracts_articles_from_sample_data(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.main_text(spark, sample_dir).drop("partner_id"), expected)
