"""Tests for main text extraction, using synthetic HTML pages and URLs."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from airlens.llm.html_extraction import (
    extract_main_text,
    extract_page_text,
    find_consensus_paths,
)
from tests.helpers import collect_rows, collect_sorted_rows
from tests.llm.corpora import make_prose

HTML_WITH_BOILERPLATE = """<!DOCTYPE html><html><head><title>Title</title><style>p{color:red}</style>
<script>if (a < b) document.write("</p><p>script")</script></head>
<body class="has-sidebar comments-open"><header><h1>Site</h1></header>
<nav><a href="/">Home</a></nav>
<div id="cookieNotice">We use cookies</div><div class="page with-sidebar">
<article class="post tag-social"><header><h1>Head<i>line</i></h1></header>
<p title="a > b">Fish &amp; chips&nbsp;cost\n &pound;5 &lt;b&gt; &#233;&#xE9;<!-- <p>hidden</p> -->
<div class="ad-slot"><div>Buy</div> now</div><p><b>Bold<br>break<p>See <a href="/x">this</a>.</b>
<ul><li>One<li>Two</ul><table><tr><td>A<td>B</table><form><label>Email</label><input></form>
<div><a href=1>More</a> <a href=2>like</a> <a href=3>this</a></div>
<p style="display: none">Unseen</p>
<section><p>1 < 2 and the end</p></section><footer>Posted in News</footer>
<section id="comments"><article><p>A very long comment {comment}</p></article></section></article>
<aside>Sidebar {comment}</aside></div><footer>&copy; Site</footer></body></html>"""


def make_pages(spark, rows):
    return spark.createDataFrame(rows, "url string, html string").coalesce(2)


def make_two_column_html(page_number: int, article: str, sidebar: str) -> str:
    return f'<div class="a n{page_number}"><p>{article}</p></div><div class="b"><p>{sidebar}</p></div>'


def test_removes_boilerplate_and_preserves_article_order():
    assert extract_page_text(
        HTML_WITH_BOILERPLATE.replace("{comment}", make_prose(500, 1))
    ) == (
        "Headline Fish & chips cost £5 <b> éé Bold break See this. One Two A B 1 < 2 and the end"
    )


@pytest.mark.parametrize(
    "html, text",
    [
        ("just text", "just text"),
        ("<nav>Menu</nav><footer>End</footer>", ""),
        ("<form><div>Search</div><main><p>Story</p></main></form>", "Story"),
        ("<ARTICLE><P>Loud</ARTICLE><p>x", "Loud"),
        ("<p>Cut off <a href='", "Cut off"),
        ("<p>Kept</p><script>never closed", "Kept"),
        ("</div></p><p>Stray ends</p>", "Stray ends"),
        pytest.param("<p>&#" + "9" * 5000 + ";</p>", "�", id="huge reference"),
        pytest.param("<div><b>" * 50_000 + "Deep", "Deep", id="deep nesting"),
        pytest.param("Start" + "<a b='" * 100_000, "Start", id="open quotes"),
    ],
)
def test_handles_malformed_and_minimal_html(html, text):
    assert extract_page_text(html) == text


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<div class=t>{long}</div><div class=ad>Buy</div><div class=t>End</div>",
            "{long} End",
        ),
        (
            "<section id=s1>Start</section><section id=s2>{long}</section>",
            "Start {long}",
        ),
        ("<div class=col-8>{long}</div><div class=col-4>Side</div>", "{long}"),
        ("<div>{long}</div><div>Side</div>", "{long}"),
    ],
)
def test_article_includes_matching_sibling_elements(html, text):
    long_text = make_prose(200, 1)
    assert extract_page_text(html.format(long=long_text)) == text.format(long=long_text)


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<form><nav>Menu</nav><article>Story<form>Email</form></article></form>",
            "Story",
        ),
        (
            "<a href=#a>Skip</a><div class=content-sidebar-wrap><article>Story</article>",
            "Story",
        ),
        ("<article class='post comments-open'>Story</article>", "Story"),
        ("<form><p>Subscribe</p></form><div class=page-footer>End</div>", ""),
        ("<aside class=content><article>Teaser</article></aside>", ""),
        ("<div class=comments-wrap><article>First!</article></div>", ""),
    ],
)
def test_distinguishes_article_wrappers_from_boilerplate(html, text):
    assert extract_page_text(html) == text


@pytest.mark.parametrize(
    "inner, text",
    [
        ("<h2 id=related-work>Related work</h2>", "Related work"),
        ("<section id=social-impact><p>Impact</p></section>", "Impact"),
        ("<p aria-label='Baking cookies'>Recipe</p>", "Recipe"),
        (
            "<pre><code>x = 1 <span class=hljs-comment># one</span></code></pre>",
            "x = 1 # one",
        ),
        ("<table><tr class=header><th>Name<tr><td>A</table>", "Name A"),
        ("<div class='comments-closed ad-free'>More</div>", "More"),
        ("<div id=part-12ad34>More</div>", "More"),
        ("<ul><li>{long}</ul>", "{long}"),
        ("<blockquote>{long}</blockquote>", "{long}"),
    ],
)
def test_keeps_nested_content_and_surrounding_article_text(inner, text):
    html = f"<div class=post><p>The story begins.</p>{inner}<p>End.</p></div>"
    long_text = make_prose(200, 1)
    assert extract_page_text(
        html.format(long=long_text)
    ) == f"The story begins. {text} End.".format(long=long_text)


@pytest.mark.parametrize(
    "inner",
    [
        "<section id=related-posts>Teaser</section>",
        "<section id=reader-comments>First!</section>",
        "<ol class=commentlist><li>First!</ol>",
        "<div itemprop=comment>First!</div>",
        "<ins class=adsbygoogle>Buy</ins>",
        "<div aria-label=Advertisement>Buy</div>",
        "<code><div class=ad>Buy</div>",
    ],
)
def test_removes_boilerplate_inside_article(inner):
    assert (
        extract_page_text(f"<article><p>Start.</p>{inner}<p>End.</p></article>")
        == "Start. End."
    )


@pytest.mark.parametrize(
    "html, winner, text",
    [
        (make_two_column_html(1, "", "Side"), "body>div.a.n", ""),
        ("<article></article><div>Side</div>", "body>article", ""),
        ("<div class=a></div><div class=a>Story</div>", "body>div.a", "Story"),
        ("<div class=a></div><article>Story</article>", "body>div.a", "Story"),
        ("<div></div><main>Story</main>", "body>div", "Story"),
    ],
)
def test_empty_article_does_not_fall_back_to_sidebar(html, winner, text):
    assert extract_page_text(html, [winner]) == text


def test_consensus_path_ignores_hashes_in_element_ids(spark):
    post_ids = ["9f3ab2", "00c4de71", "123e4567-e89b-12d3-a456-426614174000", "42"]
    pages_df = make_pages(
        spark,
        [
            ("//site.example", f"<div id=post-{post_id}>Story</div>")
            for post_id in post_ids
        ],
    )
    assert collect_rows(find_consensus_paths(pages_df, min_share=1), "paths") == [
        (["body>div.post-"],)
    ]


@given(st.lists(st.sampled_from(HTML_WITH_BOILERPLATE.replace(">", ">\0").split("\0"))))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_host_consensus_selects_article_over_longer_sidebar(spark):
    articles = [make_prose(200, seed) for seed in range(5)] + ["Brief."]
    html = [
        make_two_column_html(i, article, make_prose(30, 9))
        for i, article in enumerate(articles)
    ]
    assert extract_page_text(html[-1]) != "Brief."
    pages_df = make_pages(
        spark, [(f"https://News.example:80/{i}", page) for i, page in enumerate(html)]
    )
    assert collect_rows(find_consensus_paths(pages_df)) == [
        ("news.example", ["body>div.a.n"])
    ]
    assert collect_rows(extract_main_text(pages_df), "text") == list(zip(articles))


def test_handles_multiple_templates_and_unmatched_pages_per_host(spark):
    html = ["<main>Main</main>", "<article>Article</article>"] * 3 + [
        "<div>Other</div>"
    ]
    pages_df = make_pages(spark, [("http://site.example", page) for page in html])
    assert collect_rows(find_consensus_paths(pages_df), "paths") == [
        (["body>article", "body>main"],)
    ]
    expected = ["Main", "Article"] * 3 + ["Other"]
    assert collect_rows(extract_main_text(pages_df), "text") == list(zip(expected))


def test_null_empty_and_very_long_pages(spark):
    long_text = make_prose(250_000, 1)
    long_html = "<article><p>" + long_text.replace(". ", ".<p>")
    rows = [
        (None, None),
        ("//a.example", ""),
        ("no address", "<p>é🙂</p>"),
        (None, long_html),
    ]
    result = collect_sorted_rows(
        extract_main_text(make_pages(spark, rows)), "n_chars", "text"
    )
    assert result == [(0, ""), (0, ""), (2, "é🙂"), (len(long_text), long_text)]
