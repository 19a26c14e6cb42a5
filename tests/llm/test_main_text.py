"""Tests for main text extraction on synthetic pages with different layouts."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.main_text import extract_main_text, extract_page_text
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

FIRST_PARAGRAPH = "The river rose overnight, flooding the mill, the bakery, and most of the lower town."
SECOND_PARAGRAPH = "By noon, however, the water had fallen, and people began to carry their chairs outside."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
COMMENT_HTML = (
    "<p>"
    + "Well, I, for one, think, on balance, that this is wrong, sadly. " * 12
    + "</p>"
)
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another story, with commas, number {n}</a>' for n in range(30)
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><main>{ARTICLE_HTML}</main><aside>{COMMENT_HTML}</aside><footer>c",
        f'<div id="a"><ul>{LINKS_HTML}</ul></div><div id="b">{ARTICLE_HTML}</div><div id="c">All mine.</div>',
        f'<article>{ARTICLE_HTML}<section id="readerComments"><article>{COMMENT_HTML}</article></section>',
        f'<div><p>{FIRST_PARAGRAPH}<div class="ad-slot">Buy, now</div><form>Sign up</form><p>{SECOND_PARAGRAPH}</div>',
        f'<div class="x"><p>{FIRST_PARAGRAPH}</div><div><ul>{LINKS_HTML}</ul></div><div class="x"><p>{SECOND_PARAGRAPH}',
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td>Small print</table>",
        f'<form><div class="has-sidebar"><article>{ARTICLE_HTML}</article></div></form><p>We use cookies',
        f"<article><section><p>{FIRST_PARAGRAPH}</section><ul>{LINKS_HTML}</ul><div><p>{SECOND_PARAGRAPH}</div></article>",
        f'<div><script>w("<p>no</p>")</script><!-- <p>no --><p hidden>no</p>{ARTICLE_HTML}<style>p{{}}',
        f'<div role="dialog">{COMMENT_HTML}</div><div>{ARTICLE_HTML}<div style="display: none">no</div></div>',
    ],
    ids=range(10),
)
def test_extracts_article_and_removes_boilerplate(page):
    assert extract_page_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "page",
    [
        f'<nav>Home</nav><article class="post has-comments">{ARTICLE_HTML}</article>',
        f'<div class="post tag-social category-cookies">{ARTICLE_HTML}</div><div id="comments">{COMMENT_HTML}',
        f'<div class="with-sidebar"><article>{ARTICLE_HTML}</article></div><div id="comments">{COMMENT_HTML}',
        f'<div class="page comments-open"><main>{ARTICLE_HTML}</main></div>',
        f'<div id="content-sidebar"><div class="entry">{ARTICLE_HTML}</div><div id="sidebar">{COMMENT_HTML}',
        f'<div class="sidebar-left"><article>{ARTICLE_HTML}</article></div>',
        f'<form id="page"><div>{ARTICLE_HTML}</div></form>',
        f'<article>{ARTICLE_HTML}<div class="tags"><a href=a>one</a> <a href=b>two</a></div></article>',
        f'<div id="content">{ARTICLE_HTML}</div><div id="comments"><h1>Comments</h1>{COMMENT_HTML * 2}</div>',
        f"<main><article>{ARTICLE_HTML}</article><section><h2>2 comments</h2><div>{COMMENT_HTML * 2}</main>",
        f'<div id="post">{ARTICLE_HTML}</div><div id="sidebar-content"><div class="text">{COMMENT_HTML}',
        f'<div>{ARTICLE_HTML}</div><div id="category-sidebar">{COMMENT_HTML}</div><form>{COMMENT_HTML * 2}</form>',
    ],
    ids=range(12),
)
def test_extracts_only_article_despite_misleading_markup(page):
    assert extract_page_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_keeps_comments_headline_and_discussion_section():
    page = f"<article><h1>Comments</h1><p>{FIRST_PARAGRAPH}<section><h2>Discussion</h2><p>{SECOND_PARAGRAPH}</article>"
    assert (
        extract_page_text(page)
        == f"Comments\n{FIRST_PARAGRAPH}\nDiscussion\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    ("part", "text"),
    [
        ('<h2 id="social-media">Social media</h2>', "Social media"),
        ('<h2 id="related-work">Related work</h2>', "Related work"),
        (
            '<section id="side-effects"><h2>Side effects</h2><p>Mud.</section>',
            "Side effects\nMud.",
        ),
        (
            '<pre><code>x = 1 <span class="token comment"># one</span></code></pre>',
            "x = 1 # one",
        ),
        ('<table><tr class="header"><th>Year<tr><td>1910</table>', "Year\n1910"),
        ('<h2 class="section-header">Later</h2>', "Later"),
        (
            '<h2>Later</h2><section id="newsletter"><h2>Newsletter</h2><p>Join.</section>',
            "Later",
        ),
        ('<h2>Later</h2><h3 id="share-title">Tell a friend</h3>', "Later"),
    ],
    ids=range(8),
)
@pytest.mark.parametrize("opening", ["<article>", '<div class="story">'])
def test_keeps_article_content_with_boilerplate_like_attributes(opening, part, text):
    assert (
        extract_page_text(
            f"{opening}<p>{FIRST_PARAGRAPH}</p>{part}<p>{SECOND_PARAGRAPH}"
        )
        == f"{FIRST_PARAGRAPH}\n{text}\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "post",
    [
        f"<header><h1>Flood</h1><p>By me</header>{ARTICLE_HTML}",
        f'<div class="post-header"><h1>Flood</h1></div><div class="post-body">{ARTICLE_HTML}</div>',
    ],
    ids=range(2),
)
def test_keeps_post_headline_and_drops_site_header(post):
    page = f'<div id="main"><header><h1>Site</h1></header><div class="post">{post}</div></div>'
    assert extract_page_text(page) == f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_keeps_article_blocks_and_decodes_html_entities():
    page = """<title>no</title><article><header><h1>Caf&eacute; &amp; bar</h1><p>By me</header>
        <p><b>One&nbsp;&#x41;\n  t<i>w</i>o<p><a href=x>A link</a></p></b><ul><li>a<li>b</ul>
        loose &lt;p&gt;<blockquote>Said.</blockquote><table><tr><td>1<td>2</table></article>"""
    lines = [
        "Café & bar",
        "One A two",
        "A link",
        "a",
        "b",
        "loose <p>",
        "Said.",
        "1",
        "2",
    ]
    assert extract_page_text(page) == "\n".join(lines)


def test_prefers_article_tag_over_longer_text_and_breaks_ties_by_position():
    assert (
        extract_page_text(f"<div>{FIRST_PARAGRAPH}</div><article><p>Of.</article>")
        == "Of."
    )
    assert (
        extract_page_text("<div id=a><div><p>One</div></div><div id=b><div><p>Two")
        == "One"
    )


def test_handles_very_long_and_deeply_nested_pages():
    assert (
        extract_page_text("<article>" + "<p><b>word" * 30_000).count("word") == 30_000
    )
    assert (
        extract_page_text("<div>" * 20_000 + FIRST_PARAGRAPH + "</span>" * 20_000)
        == FIRST_PARAGRAPH
    )
    assert (
        extract_page_text("<p>Cut" + "<a " * 50_000)
        == extract_page_text("<p>Cut" + "<!--<b>" * 50_000)
        == "Cut"
    )
    assert extract_page_text(f"<p>&#{'9' * 5000};") == "�"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("<p> </p> <a href> <li> </div> <div> <![ <!-- < & x".split())
    )
)
def test_malformed_html_yields_non_empty_trimmed_lines(fragments):
    text = extract_page_text(" ".join(fragments))
    assert all(line and line == line.strip() for line in text.splitlines())


def test_preserves_rows_and_overwrites_conflicting_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<nav>Home</nav>"),
        (None, "<p>😀 é"),
        (None, "<p>😀 é"),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id bigint, html string", rows), "text"
    )
    expected = [
        (None, "😀 é", 3),
        (None, "😀 é", 3),
        (1, "", 0),
        (2, "", 0),
        (3, "", 0),
    ]
    assert (
        collect_sorted_rows(extract_main_text(pages_df), "page_id", "text", "n_chars")
        == expected
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0
