"""Test main-text extraction on synthetic pages with and without semantic markup."""

import html
import re

import pytest
from pyspark.sql.functions import col

from sectorpulse.llm.html_extraction import extract_article, extract_main_text
from sectorpulse.llm.queries import page_articles
from tests.compare import get_physical_plan, collect_rows
from tests.llm.builders import make_documents_df, generate_text, read_table_rows

FIRST, SECOND, THIRD = (
    f"{generate_text(25, seed)}, {generate_text(15, seed + 10)}. {generate_text(9, seed + 20)}."
    for seed in range(3)
)
BODY = f"<p>{FIRST}</p><h2>Part two</h2><p>Yes.<ul><li>one<li>two</ul><p>{SECOND}<blockquote><p>Quoted</blockquote>"
ARTICLE = "\n".join(
    ["Title", FIRST, "Part two", "Yes.", "one", "two", SECOND, "Quoted"]
)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_text(2, i)}</a>' for i in range(30))
    + "</ul>"
)
COMMENTS = "".join(f"<div><b>Reader</b><p>{THIRD}</p></div>" for _ in range(12))

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header><h1>Title</h1></header>{BODY}"
        f'<div class="ad-slot">{THIRD}</div></article><section id="comments">{COMMENTS}</section></main>'
        f"<aside><p>{THIRD}</aside><form><p>{THIRD}<button>Go</button></form><footer>{THIRD}</footer>"
    ),
    "meaningless names": (
        f'<div class="x">{MENU}</div><div class="k">We use biscuits, sorry.</div><div class="y"><h1>Title</h1>'
        f'<div class="t">{BODY}<div class="q">Buy now, pay later!</div>{MENU}</div></div>'
        f'<div class="c"><div><p>{generate_text(12, 7)}.</div><div><p>Nice, thanks!</div></div><p class="z">© Nobody, 2020.'
    ),
    "unnamed comments beside an article": f"<article><h1>Title</h1>{BODY}</article><div>{COMMENTS}</div>",
    "long unnamed thread": f"<div><h1>Title</h1><div>{BODY}</div></div><div><h3>Views</h3>{COMMENTS * 20}</div>",
    "thread inside the article": f"<article><h1>Title</h1>{BODY}<section><h3>Views</h3>{COMMENTS}</section></article>",
    "comments marked as articles": f"<div><h1>Title</h1>{BODY}</div><div>{COMMENTS.replace('div', 'article')}</div>",
    "comments in a list": f"<main><div><h1>Title</h1>{BODY}</div><ol>{COMMENTS.replace('div', 'li')}</ol></main>",
    "unsigned comments": f"<div><h1>Title</h1>{BODY}</div><div>{f'<div><p>{THIRD}</div>' * 50}</div>",
    "no names at all": f"<div><p>We use biscuits.</div><div><h1>Title</h1>{BODY}</div><div><p>{THIRD}</div>",
    "numbered columns": f'<div><h1>Title</h1><div class="c-8">{BODY}</div><div class="c-4"><p>{THIRD}</div></div>',
    "table": f'<table><tr><td class="l">{MENU}<td class="m"><h1>Title</h1>{BODY}<tr><td>Small print.</table>',
    "in a form": f'<form><div class="with-sidebar"><h1>Title</h1>{BODY}<div class="sidebar">{THIRD}</div></form>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate(layout):
    head = "<head><title>Tab</title><style>p {}</style><script>var x = '<p>no</p>';</script></head>"
    assert (
        extract_article(
            f"<!DOCTYPE html><html>{head}<body><!-- <p>no</p> -->{LAYOUTS[layout]}</body></html>"
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="s"><h1>Title</h1><p>{FIRST}<p>{SECOND}</div><div class="s"><p>The end.</div>',
        f"<div><h1>Title</h1><p>{FIRST}<p>{SECOND}</div><div><h2>More</h2><p>The end.</div>",
        f"<div><h1>Title</h1>{''.join(f'<div class=p{n}>{generate_text(9**n, n)}.</div>' for n in range(3))}</div>",
        f"<div><h1>Title</h1>{f'<div><p>{FIRST}</div>' * 5}</div>",
        f"<article><h1>Title</h1><p>{FIRST}{f'<div><b>Question</b><p>{THIRD}</div>' * 3}<p>{SECOND}</article>",
        f"<article><h1>Title</h1><p>{FIRST}<h2>Steps</h2><ol>{f'<li><b>Step</b><p>{THIRD}' * 3}</ol></article>",
    ],
    ids=[
        "named parts",
        "headed parts",
        "numbered paragraphs",
        "wrapped paragraphs",
        "interview",
        "instructions",
    ],
)
def test_preserves_repeated_article_sections(page):
    assert extract_article(page).split("\n") == [
        text for text in re.split("<.*?>", page) if text
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a &amp; b&#33;\n\t&lt;c&gt; &amp;lt; </p>", "a & b! <c> &lt;"),
        ("<P>un<b>bro</b>ken <a href=x title='a>b'>link</a>.", "unbroken link."),
        ("<p><b>open<br><p>next<br>line<br> <br>block", "open\nnext line\nblock"),
        (
            '<p>Seen<span hidden>no</span><span style="display: none">no</span>.</div></p>',
            "Seen.",
        ),
        ("plain text", "plain text"),
        (f"<nav>{MENU}</nav><footer>Small print.</footer>", ""),
        (MENU, ""),
        (
            "<article><h1>Hi</h1><p>Hi</article><div>A long advert, with commas. And stops!</div>",
            "Hi\nHi",
        ),
        (
            '<div class="x">Same, text.</div><div class="x">Same, text.</div>',
            "Same, text.\nSame, text.",
        ),
    ],
)
def test_text_extraction_rules(page, text):
    assert extract_article(page) == text


# This markup is deliberately corrupted.
MALFORMED_HTML_CASES = {
    "unknown section": (
        "<p>One.<![odd[ x ]]><![endif]><![CDATA[ a > b ]]><?pi?><p>Two.",
        "One.\nTwo.",
    ),
    "endless numbers": (f"<p>a&#{'9' * 5000};b&#{'0' * 5000}33;", "a\ufffdb!"),
    "cut in a tag": ('<p>One.<a href="/cu', "One."),
    "cut in a script": ("<p>One.<SCRIPT>if (a<b) '<p>no'", "One."),
    "unclosed tags": ("<p>One." + "<a " * 500_000, "One."),
    "unclosed comments": ("<p>One." + "<!-- " * 500_000, "One."),
    "empty comments": ("<p>O<!-->n<!--->e.", "One."),
    "stray quote": (
        "<p title=it's>One, it's so.<p class='x>Two.",
        "One, it's so.\nTwo.",
    ),
    "closed by itself": ('<script src="x"/><svg/><p>1 < 2.', "1 < 2."),
}


@pytest.mark.parametrize("fault", MALFORMED_HTML_CASES)
def test_handles_malformed_html_without_leaking_markup(fault):
    page, expected = MALFORMED_HTML_CASES[fault]
    assert extract_article(page) == expected


@pytest.mark.parametrize(
    "names",
    ["post tag-social category-ads", "entry hasComments", "content-with-sidebar"],
)
def test_keeps_article_with_incidental_boilerplate_keyword_in_class(names):
    boilerplate = f'<p aria-hidden="true">{THIRD}</p></div><div class="comments-with-votes">{COMMENTS}</div>'
    assert (
        extract_article(f'<div class="{names}"><h1>Title</h1>{BODY}{boilerplate}')
        == ARTICLE
    )


def test_edge_case_pages(spark):
    pages = [
        None,
        "",
        "<",
        "<!bad>",
        "<div>" * 50_000 + "Deep.",
        f"<p>{FIRST}" * 10_000,
    ]
    result = (
        make_documents_df(spark, enumerate(pages))
        .select("doc_id", extract_main_text(col("text")))
        .collect()
    )
    assert [text for _, text in sorted(result)] == [
        "",
        "",
        "<",
        "",
        "Deep.",
        "\n".join([FIRST] * 10_000),
    ]
    assert (
        make_documents_df(spark, []).select(extract_main_text(col("text"))).collect()
        == []
    )


def test_extracts_article_elements_from_sample_pages(spark, sample_data):
    articles = page_articles(spark, sample_data)
    assert "Exchange" not in get_physical_plan(articles)
    articles_by_id = {
        row["page_id"]: (row["text"], row["n_chars"]) for row in collect_rows(articles)
    }
    for page in read_table_rows(sample_data, "pages"):
        inner_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        expected = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<.*?>", inner_html)
                ),
            )
        )
        assert articles_by_id[page["page_id"]] == (expected, len(expected))
