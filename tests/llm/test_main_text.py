"""Test main text extraction on synthetic sites with known article content."""

import html
import re
import time

import pytest

from tallymill.llm import jobs
from tallymill.llm.html_blocks import FRAME, extract_text_lines
from tallymill.llm.main_text import extract_main_text
from tests.llm.corpus import text, add_conflicting_columns
from tests.support import assert_rows_equal, create_df


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        create_df(spark, rows, "page_id bigint, url string, html string")
    )


def make_article(seed):
    return [text(6, seed), text(40, seed + 1000), text(30, seed + 2000)]


def make_non_semantic_page(lines, template_seed):
    """Build a page whose markup does not distinguish boilerplate from article content."""
    top, middle, bottom = (text(8, template_seed + n) for n in (5000, 6000, 7000))
    return "".join(
        f"<div>{line}</div>" for line in [top, *lines[:2], middle, *lines[2:], bottom]
    )


def test_extracts_article_text_from_sample_pages(spark, sample_data):
    expected = []
    for page in spark.read.parquet(f"{sample_data}/pages.parquet").collect():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        article_text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page.page_id, page.url, article_text, len(article_text)))
    assert_rows_equal(jobs.page_texts(spark, sample_data), expected)


@pytest.mark.parametrize("use_markup", [True, False])
def test_removes_boilerplate_per_site_section(spark, use_markup):
    sections = [
        "http://a.example/blog/",
        "https://A.example/shop/",
        "http://b.example/blog/",
    ]
    rows = [
        (n, f"{sections[n % 3]}{n}", make_non_semantic_page(make_article(n), n % 3))
        for n in range(60)
    ]
    texts = extract_main_text(make_pages_df(spark, rows), use_markup).drop("url")
    assert_rows_equal(texts, [(n, "\n".join(make_article(n))) for n in range(60)])


def test_removes_varying_teasers_and_comments_without_class_name_hints(spark):
    def make_lines(n):
        return [*make_article(n), "A closing line that every article has."]

    def make_page(n):
        headline, *paragraphs = make_lines(n)
        return (
            f"<div class=a>{text(5, 900)}</div><div class=b><p>{text(9, n + 100)}</div>"
            f"<h1>{headline}</h1><div class=c><div>Print this</div>"
            f"<p>{'<p>'.join(paragraphs)}</div><div class=d><p>{text(12, n + 200)}</div>"
        )

    rows = [(n, f"http://a.example/{n}", make_page(n)) for n in range(5)]
    texts = extract_main_text(make_pages_df(spark, rows)).drop("url")
    assert_rows_equal(texts, [(n, "\n".join(make_lines(n))) for n in range(5)])


@pytest.mark.parametrize(
    "layout",
    [
        "<main>{}<section id=a>{}</section><section id=b>{}</section><section id=c>{}</main>",
        "{}<main><div id=a>{}</div><div id=b>{}</div><div id=c><div id=d>{}</div></div></main>",
        "{}<section id=a>{}</section><section id=b>{}</section><section id=c>{}</section>",
        "{}<div id=part1>{}</div><div id=part2>{}</div><div id=part3>{}</div>",
        "<div><div id=t>{}</div><div id=a>{}</div><div id=b>{}</div><div id=c>{}</div></div>",
        "{}<div id=a>{}{}<div id=b><div id=c>{}</div></div></div>",
    ],
)
def test_preserves_article_split_across_containers(spark, layout):
    def make_lines(n):
        lengths = enumerate([6, 20, 80, 30])
        return [
            *(text(count, 10 * n + part) for part, count in lengths),
            "A shared closing line.",
        ]

    def make_page(n):
        headline, start, longest, end, closing = make_lines(n)
        ending = f"<p>{end}<div>Print this</div><p>{closing}"
        body = layout.format(
            f"<h1>{headline}</h1>", f"<p>{start}", f"<p>{longest}", ending
        )
        return f"<div class=x>{text(5, 900)}</div>{body}<div class=y><p>{text(12, n + 200)}</div>"

    rows = [(n, f"http://a.example/{n}", make_page(n)) for n in range(3)]
    texts = extract_main_text(make_pages_df(spark, rows)).drop("url")
    assert_rows_equal(texts, [(n, "\n".join(make_lines(n))) for n in range(3)])


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    edited = [
        make_article(1)[0],
        make_article(1)[1].replace(" ", " new ", 1),
        make_article(1)[2],
    ]
    articles = [
        make_article(0),
        make_article(1),
        make_article(1),
        make_article(1),
        edited,
        make_article(2),
    ]
    rows = [
        (n, f"http://a.example/{n}", make_non_semantic_page(lines, 0))
        for n, lines in enumerate(articles)
    ]
    texts = extract_main_text(make_pages_df(spark, rows)).drop("url")
    assert_rows_equal(
        texts, [(n, "\n".join(lines)) for n, lines in enumerate(articles)]
    )


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<title>t</title><script>a='</p>'</script><P>a &amp;lt;\n <b>b</b>c<!-- <p>x -->d",
            ["a &lt; bcd"],
        ),
        ('<p title="a>b">1 < 2&#x21;<br>next<style>p{}', ["1 < 2!", "next"]),
        (
            "<header>site</header><p class='cookie-notice'>ok?<p>text<button>Like</button> on",
            ["text on"],
        ),
        (
            "<ul><li class=ad>buy<li>item</ul><div><a href=/>Home</a> | <a href=/a>Up</a></div>",
            ["item"],
        ),
        (
            "<body class=sidebar><div>hi</div><article><header><h1>T</h1></header><p>body</p>"
            "<aside>more</aside><div id=comments><article><p>first!</article></div></article>",
            ["T", "body"],
        ),
        (
            "<h1>Site</h1><div class=sidebar-left><article><h1>T</h1><nav>up</nav>x",
            ["T", "x"],
        ),
        ("<form><nav>menu</nav><main>text</span><p hidden>no</main></form>", ["text"]),
    ],
)
def test_extracts_content_using_markup_only(page, expected):
    assert [
        line.text for line in extract_text_lines(page) if line.standing != FRAME
    ] == expected


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a b="', "<!--", "<div>", "</b>", "<script", "&#1", "1"]
)
def test_parses_pathological_markup_in_linear_time(piece):
    start = time.process_time()
    extract_text_lines("&#" + piece * 100_000)
    assert time.process_time() - start < 10


def test_handles_edge_case_rows(spark):
    long_articles = [
        [f"line {n} of page {page}" for n in range(20_000)] for page in "ab"
    ]
    rows = [
        (None, None, "<p>alone"),
        (1, "not a url", None),
        (2, "http://a.example", ""),
        *[(3, "http://a.example/a", make_non_semantic_page(long_articles[0], 0))] * 2,
        (3, "http://a.example/b", make_non_semantic_page(long_articles[1], 0)),
    ]
    expected = [
        (None, "alone"),
        (1, ""),
        (2, ""),
        *((3, "\n".join(long_articles[n])) for n in (0, 0, 1)),
    ]
    assert_rows_equal(
        extract_main_text(make_pages_df(spark, rows)).drop("url"), expected
    )
    assert_rows_equal(extract_main_text(make_pages_df(spark, [])), [])
