import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmetrics.llm.html_extraction import (
    extract_main_text,
    html_extraction,
    rank_content_paths,
)
from feedmetrics.llm.html_page import Page, ContentLocator
from feedmetrics.llm.tables import SCHEMAS, read_corpus_table
from feedmetrics.sources.tables import create_small_dataframe
from tests.llm.support import collect_by_id, with_dirty_data

LONG_TEXT = "Words of a reader that go on and on. " * 20
MENU_HTML = "<ul>" + '<li><a href="/x">Some section</a>' * 5 + "</ul>"
FRAGMENT_PATTERN = r"</?(p|b|a|li|td|h1|div|nav|svg|table|article)/?>|[<&!\[x-]"

EXTRACTION_CASES = {
    "": "",
    "plain &lt;text&gt;": "plain <text>",
    f"<nav>{LONG_TEXT}</nav><div class=ad>Buy</div><footer>{LONG_TEXT}": "",
    "<title>T</title><p>a &amp;amp; b&nbsp;\n c<br>d<b>e</b>&#233;<p>f": "a &amp; b c deé\n\nf",
    '<script>var t="</p><p>x";</script><style>p{}</style><!-- <p>y --><p>z<![odd]>': "z",
    "<article><h1>T</h1><p><b>Open<br><p>x</p>tail</article><p>other": "T\n\nOpen\n\nx\n\ntail",
    "<main><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>": "a\n\nb\n\nc\n\nd\n\ne",
    f"<div>{MENU_HTML}</div><div><p>Story with <a href=/>a link</a>.{MENU_HTML}</div>": "Story with a link.",
    "<header><h1>Site</h1></header><article><header><h1>Title</h1>by Ann</header><p>Text": (
        "Title\n\nText"
    ),
    f"""<article><p>One<aside>Also</aside><div class="ad-slot">Buy</div><p hidden>No</p>
        <form><label>Mail</label><input></form><p>Two <span class=share>Share</span>
        <section id=comments><article><p>{LONG_TEXT}</article></section></article>""": "One\n\nTwo",
    '<form><div class="layout has-sidebar"><div class=content>Text</div></div></form>': "Text",
    f"<article><h1>T</h1><section><p>{LONG_TEXT}</section><section>End</section></article>": (
        f"T\n\n{LONG_TEXT.strip()}\n\nEnd"
    ),
    f"<div class=k1><p>{LONG_TEXT}</div><div class=k2><p>{LONG_TEXT[:300]}</div>": LONG_TEXT.strip(),
    f"<div class=post><div><div class=a>Lead</div><div class=b>{LONG_TEXT}": f"Lead\n\n{LONG_TEXT.strip()}",
    "<section id=one>First part</section><section id=two>Last part": "First part\n\nLast part",
    "<article><p>Text<div class=ad1>Buy</div><div id=comment12>Hi</div><p id=ad12-f3ad>More": (
        "Text\n\nMore"
    ),
    "<article class=hasSidebar><p>Text<div class=userComment>Hi</div><p id=cookieNotice>No": "Text",
    f"<main><article>{LONG_TEXT}</article><section><article>{LONG_TEXT[:300]}</article>": LONG_TEXT.strip(),
    "<p>a<!-->b<!-- c --!>d <": "abd <",
    "<p>cut short" + "<a " * 200_000: "cut short",
    "<p>cut short" + "<!-- >" * 200_000: "cut short",
    f"<p>&#{'0' * 5000}65;&#{'9' * 5000};": "A\ufffd",
    "<div>" * 20_000 + "deep": "deep",
}


def make_blog_page(page_id, article, comments):
    return f"""<body class="post-{page_id}"><div class="wrap w{page_id}">
        <div class="txt" id="t{page_id}"><p>{article}</div><div class="talk"><p>{comments}</div></div>"""


@pytest.mark.parametrize(
    ("html", "text"), EXTRACTION_CASES.items(), ids=range(len(EXTRACTION_CASES))
)
def test_extracts_main_text_from_single_page(html, text):
    assert Page(html).main_text() == text


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.from_regex(FRAGMENT_PATTERN, fullmatch=True)))
def test_handles_malformed_html(fragments):
    text = Page("".join(fragments)).main_text(
        [ContentLocator("/div"), ContentLocator("/")]
    )
    assert text == text.strip()


def test_host_content_paths_override_page_heuristic(spark, as_if_large):
    misleading_html = make_blog_page(99, "Short news.", LONG_TEXT)
    rows = [
        (i, f"https://Blog.example.com/{i}", make_blog_page(i, LONG_TEXT, "Nice"))
        for i in range(60)
    ]
    rows += [
        (i, "//blog.example.com/v", "<article>Video</article>") for i in range(60, 80)
    ]
    rows += [
        (80, "http://me@blog.example.com:80/?q", misleading_html),
        (81, "https://other.example.com", misleading_html),
        (82, "https://blog.example.com/about", "<main>About us</main>"),
        (83, "https://blog.example.com/empty", make_blog_page(83, "", "First!")),
    ]
    pages = create_small_dataframe(spark, rows, SCHEMAS["pages"])
    (ranked_paths,) = rank_content_paths(pages).collect()
    assert ranked_paths[:2] == ("blog.example.com", ["/div.wrap/div.txt", "/article"])
    assert ranked_paths.marks == [["1:wrap", "2:txt"], []]
    texts = collect_by_id(extract_main_text(pages), "text", key="page_id")
    expected = ["Video", "Short news.", LONG_TEXT.strip(), "About us", ""]
    assert [texts[i] for i in range(79, 84)] == expected


def test_host_content_paths_distinguish_classes_by_numeric_suffix(spark, as_if_large):
    def make_grid_page(page_id, article):
        return f"""<div class="row r{page_id}"><div class="col col-4"><p>{LONG_TEXT[:300]}</div>
            <div class="col col-8"><h1>Title</h1><p>{article}</div></div>"""

    articles = {
        i: "Short news." if i % 3 == 0 else LONG_TEXT.strip() for i in range(30)
    }
    rows = [
        (i, "https://grid.example.com", make_grid_page(i, text))
        for i, text in articles.items()
    ]
    pages = create_small_dataframe(spark, rows, SCHEMAS["pages"])
    (ranked_paths,) = rank_content_paths(pages).collect()
    assert ranked_paths[1:] == (["/div.row/div.col"], [["1:row", "2:col", "2:col-8"]])
    texts = collect_by_id(extract_main_text(pages), "text", key="page_id")
    assert texts == {i: f"Title\n\n{article}" for i, article in articles.items()}


def test_returns_one_result_per_input_row(spark):
    rows = [
        (1, None, "<p>é🙂"),
        (2, "no url", None),
        (3, "http://a.example", "<p>word" * 100_000),
    ]
    result = extract_main_text(
        with_dirty_data(
            create_small_dataframe(spark, rows, SCHEMAS["pages"]), "page_id"
        )
    )
    assert result.columns == ["page_id", "url", "text", "n_chars"]
    assert (
        sorted(row.n_chars for row in result.collect())
        == [0] * 3 + [2] * 3 + [599_998] * 3
    )


def test_path_voting_scales_to_deeply_nested_unclosed_containers(spark):
    html = '<div class="row wide">' * 30_000 + "<p>The only words."
    rows = [(i, "http://a.example", html) for i in (1, 2)]
    pages = create_small_dataframe(spark, rows, SCHEMAS["pages"])
    texts = collect_by_id(extract_main_text(pages), "text", key="page_id")
    assert texts == {1: "The only words.", 2: "The only words."}


def test_handles_empty_table(spark):
    assert (
        extract_main_text(create_small_dataframe(spark, [], SCHEMAS["pages"])).collect()
        == []
    )


def test_extracts_articles_from_sample_pages(spark, data_dir):
    def extract_article(html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        texts = (
            unescape(re.sub("<.*?>", "", block.replace("<br>", " ")))
            for block in blocks
        )
        return "\n\n".join(filter(None, (" ".join(text.split()) for text in texts)))

    html_by_id = collect_by_id(
        read_corpus_table(spark, data_dir, "pages"), "html", key="page_id"
    )
    actual = collect_by_id(html_extraction(spark, data_dir), "text", key="page_id")
    assert actual == {
        page_id: extract_article(html) for page_id, html in html_by_id.items()
    }
