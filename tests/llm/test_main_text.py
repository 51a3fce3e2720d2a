"""Test article extraction on synthetic HTML pages with a variety of layouts."""

import pytest

from playledger.llm.main_text import extract_main_text, main_text
from tests.builders import row_multiset, make_df
from tests.llm.samples import make_text

LINES = [
    "A headline",
    f"{make_text(1, 40)}, {make_text(2, 9)}.",
    "Short.",
    f"{make_text(3, 60)}, and so on.",
]
HEADLINE = f"<h1>{LINES[0]}</h1>"
BODY = "".join(f"<p>{line}</p>" for line in LINES[1:])
ARTICLE = HEADLINE + BODY
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{make_text(n, 4)}</a>' for n in range(8))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><p>{make_text(n, 30)}, {make_text(n + 1, 30)}, really.</p></div>"
    for n in range(9)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{ARTICLE}</article>"
    f"<aside>{COMMENTS_HTML}</aside><footer>{make_text(5)}</footer>",
    "classes": f'<div id="topMenu">{LINKS}</div><div class="cookie-notice"><p>{make_text(6)}</p></div>'
    f'<div class="post">{ARTICLE}</div><div class="sidebar">{COMMENTS_HTML}</div>',
    "unlabelled": f"<div>{LINKS}</div><div>{ARTICLE}</div><div>{LINKS}<p>More</p></div><div>Bye</div>",
    "long comments": f'<main>{ARTICLE}<section id="comments"><article>{COMMENTS_HTML}</article></section>',
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>{LINKS}</table>",
    "headline beside the body": f"<div>{LINKS}</div><div>{HEADLINE}<div>{BODY}</div></div>",
    "header in the article": f"<article><header>{HEADLINE}<p>By someone</p></header>"
    f"<div><div>{BODY}</div></div><footer>Filed under</footer></article>",
    "split body": f'<div class="c">{HEADLINE}<p>{LINES[1]}</p></div><div class="ad">{make_text(7)}</div>'
    f'<div class="c"><p>{LINES[2]}<p>{LINES[3]}</div>',
    "clutter inside": f'<article>{HEADLINE}<div class="ad">Buy</div><form><p>Join</p></form>{BODY}'
    f'{LINKS}<p hidden>no</p><p style="display: none">no</p><script>a="</p>"</script><!-- no -->',
    "form around all": f'<form><div class="has-sidebar"><nav>{LINKS}</nav><div>{ARTICLE}</div></form>',
    "line breaks": f"<div>{LINKS}</div><div>{'<br><br>'.join(LINES)}</div><div>Bye</div>",
    "paragraphs as divs": f"<div>{LINKS}</div><div><div>{'</div><div>'.join(LINES)}</div></div>",
    "unclosed": f"<ARTICLE><H1>{LINES[0]}<P><b>{LINES[1]}<br><p><i>{LINES[2]}</span><p>{LINES[3]}",
    "bare": ARTICLE,
    "header of a post": f'<div><div class="post-header">{HEADLINE}<p>By someone</p></div>{BODY}</div>',
    "inline adverts": f'<article>{HEADLINE}<ins class="adsbygoogle">Buy</ins><p>{LINES[1]}'
    f'<span class="small ad-label">Buy now</span><p>{LINES[2]}<p>{LINES[3]}</article>',
    "comments known by their heading": f"<div>{ARTICLE}</div><div><h3>9 Comments</h3>{COMMENTS_HTML}</div>",
    "layout named after its sidebar": f'<div class="sidebar-layout"><main>{ARTICLE}</main>'
    f"<aside>{COMMENTS_HTML}</aside></div><footer>{COMMENTS_HTML}{COMMENTS_HTML}</footer>",
    "article open for comments": f'<article class="comments-open">{ARTICLE}</article>'
    f'<div class="comments">{COMMENTS_HTML}</div>',
    "teaser in a sidebar": f"<div><h2>{LINES[0]}</h2>{BODY}</div>"
    f"<aside><article><h1>Teaser</h1><p>{make_text(8, 20)}</article></aside>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = (
        "<!DOCTYPE html><html><head><title>Title</title><style>p{}</style></head><body>"
    )
    assert main_text(head + LAYOUTS[layout]).split("\n") == LINES


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<article><p> a &amp;\n\tb&nbsp;&#233;&#x41; <b>c</b><a href=x>d</a> &lt;p&gt; 1 < 2</p>"
    assert main_text(page) == "a & b éA cd <p> 1 < 2"


def test_treats_lists_quotes_and_tables_as_block_elements():
    page = f"<article>{ARTICLE}<ul><li>a<li>b</ul><blockquote>c</blockquote><table><tr><td>d<td>e"
    assert main_text(page).split("\n") == [*LINES, *"abcde"]


def test_keeps_content_that_resembles_boilerplate():
    code = '<pre><span class="comment"># a</span> <span class="address">b</span></pre>'
    page = (
        f"<article>{ARTICLE}{code}<h2>Comments</h2><p>c<div><h2>Comments on d</h2><p>e"
    )
    assert main_text(page).split("\n") == [
        *LINES,
        "# a b",
        "Comments",
        "c",
        "Comments on d",
        "e",
    ]


def test_prefers_one_word_article_over_long_boilerplate():
    page = f'<div class="ad">{make_text(1)}</div><article><p>Hi</article><footer>{make_text(2)}</footer>'
    assert main_text(page) == "Hi"


@pytest.mark.parametrize(
    "page",
    [
        "",
        " ",
        f"<nav>{LINKS}</nav><footer>x</footer>",
        LINKS,
        "<script>x",
        "<![x[",
        "<!--",
    ],
)
def test_returns_empty_string_for_page_without_article(page):
    assert main_text(page) == ""


def test_handles_deeply_nested_and_very_long_pages():
    assert main_text("<div><span>" * 20_000 + "deep" + "</b>" * 20_000) == "deep"
    assert main_text("<article>" + "<p>again" * 30_000).count("\n") == 29_999
    assert main_text("a" + "<a b='" * 50_000) == "a"
    assert main_text("&#" + "9" * 5000 + ";") == "\N{REPLACEMENT CHARACTER}"


def test_returns_one_output_row_per_input_row(spark):
    rows = [
        (1, "u", "<p>one"),
        (1, "u", "<p>one"),
        (None, None, None),
        (3, "v", "plain text"),
    ]
    pages_df = make_df(spark, "page_id long, url string, html string", rows).selectExpr(
        "*", "1 AS text"
    )
    expected = {(1, "u", "one"): 2, (None, None, ""): 1, (3, "v", "plain text"): 1}
    assert row_multiset(extract_main_text(pages_df)) == expected
    assert row_multiset(extract_main_text(pages_df.limit(0))) == {}
