"""Tests for main-text extraction from HTML. All pages and hosts are synthetic."""

import pytest
from pyspark.sql import functions as F

from feedworks.llm.extraction import extract_main_text, extract_host
from feedworks.llm.outlines import Outline
from tests.llm.corpora import generate_text
from tests.support import to_row_multiset, rows

PAGE_SCHEMA = "page_id long, url string, html string"


def best_text(html):
    return max(Outline(html).containers, key=lambda container: container.score).text()


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a<b>b</b>c<br>d</p><p> e\n\tf </p>", "abc d e f"),
        ("<p>&lt;p&gt; &amp;amp; &#233;&#xE9; &eacute 1 < 2", "<p> &amp; éé é 1 < 2"),
        (
            '<script>var t="</p>";</script><style>p{}</style><title>no</title><!-- <p>no --><P TITLE="a>b">yes',
            "yes",
        ),
        (
            "<nav>no</nav><header>no</header><p>yes<aside>no</aside><form>no</form><footer>no",
            "yes",
        ),
        (
            '<article><header><h1>Title</h1></header><p>text<div class="adBox">no</div><p>more',
            "Title text more",
        ),
        (
            '<div class="post has-sidebar"><p>yes</p><p hidden>no</p><div role="dialog">no</div></div>',
            "yes",
        ),
        (
            '<article>text<ul><li><a href="a">one</a><li><a href="b">two</a></ul><ul><li>item</ul>',
            "text item",
        ),
        ('<article><pre><span class="comment"># kept</span></pre></article>', "# kept"),
        (
            "<form><div><p>inside a page-wide form</p></div></form>",
            "inside a page-wide form",
        ),
        (
            "<article><h1>T</h1><section><p>one</section><section><p>two</section></article><div>x</div>",
            "T one two",
        ),
        ('<p>cut off <a href="x', "cut off"),
        ("</div></p>stray &#" + "9" * 5000 + ";", "stray \N{REPLACEMENT CHARACTER}"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_from_single_page(page, text):
    assert best_text(page) == text


def make_site_page(page_id, article, comment):
    """Build a page whose class names do not distinguish content from boilerplate."""
    return (
        f'<body class="page-{page_id}"><div class="k1"><a href="/">Home</a> <a href="/x">News</a></div>'
        f'<div class="k2 item-{page_id}"><p>{article}</p><div class="k3">Please support this site.</div></div>'
        f'<div class="k4"><p>{comment}</p></div>'
    )


def test_host_consensus_excludes_long_comments_and_boilerplate(spark, at_any_size):
    articles = [generate_text(page_id, 60) for page_id in range(6)] + ["Short.", ""]
    pages = [
        (
            page_id,
            f"https://{'www.' * (page_id % 2)}Site.example/{page_id}",
            make_site_page(page_id, text, generate_text(-page_id, 20)),
        )
        for page_id, text in enumerate(articles)
    ]
    other_layout_pages = [
        (20 + i, "http://site.example/", f"<div id=b>{generate_text(i)}</div><p>x</p>")
        for i in range(3)
    ]
    assert best_text(pages[6][2]) != "Short."
    result_df = extract_main_text(
        spark.createDataFrame(pages + other_layout_pages, PAGE_SCHEMA)
    )
    expected = [*enumerate(articles), *((20 + i, generate_text(i)) for i in range(3))]
    assert rows(
        result_df.filter("by_consensus").select("page_id", "text")
    ) == to_row_multiset(*expected)


def test_consensus_applies_to_every_layout_of_a_host(spark, at_any_size):
    pages, expected = [], []
    for page_id in range(40 * 4):
        article = generate_text(page_id, 60) if page_id % 4 else "Short."
        html = f'<div class="theme{page_id // 4}"><p>{article}</div><div class="k4"><p>{generate_text(-page_id, 20)}</div>'
        pages.append((page_id, "http://blogs.example/", html))
        expected.append((page_id, article, True))
    result_df = extract_main_text(spark.createDataFrame(pages, PAGE_SCHEMA))
    assert rows(result_df.select("page_id", "text", "by_consensus")) == to_row_multiset(
        *expected
    )


def test_removes_all_boilerplate_containers_of_a_host(spark):
    site_boilerplate = "".join(f'<div class="box{i}">Fixed.</div>' for i in range(40))
    layout = (
        site_boilerplate
        + '<div class="part{}"><p>{}</p><div class="k3">Please support this section.</div></div>'
    )
    pages = [
        (
            page_id,
            "http://news.example/",
            layout.format(page_id // 5, generate_text(page_id)),
        )
        for page_id in range(10)
    ]
    result_df = extract_main_text(spark.createDataFrame(pages, PAGE_SCHEMA))
    assert rows(result_df.select("page_id", "text")) == to_row_multiset(
        *[(page_id, generate_text(page_id)) for page_id in range(10)]
    )


def test_empty_pages_use_consensus_path_without_affecting_it(spark):
    html_pages = [
        f'<div class="k2">{generate_text(page_id)}</div>' for page_id in range(2)
    ] + ['<div class="k2"></div><div>'] * 9
    pages_df = spark.createDataFrame(
        [(page_id, "http://h/", html) for page_id, html in enumerate(html_pages)],
        PAGE_SCHEMA,
    )
    assert rows(
        extract_main_text(pages_df).select("path", "by_consensus")
    ) == to_row_multiset(*[("body>div.k2", True)] * 11)


def test_content_container_in_one_layout_can_be_wrapper_in_another(spark):
    flat_pages = [
        f'<main><p>{generate_text(page_id)}<p class="k5">Printed from our site.</main>'
        for page_id in range(5)
    ]
    nested_pages = [
        f"<main><article>{generate_text(page_id)}</article><p>{generate_text(-page_id, 9)}</main>"
        for page_id in range(5, 9)
    ]
    pages_df = spark.createDataFrame(
        [
            (page_id, "http://h/", html)
            for page_id, html in enumerate(flat_pages + nested_pages)
        ],
        PAGE_SCHEMA,
    )
    assert rows(
        extract_main_text(pages_df).select("page_id", "text")
    ) == to_row_multiset(*[(page_id, generate_text(page_id)) for page_id in range(9)])


def test_preserves_article_when_all_host_pages_are_duplicates(spark):
    pages = [
        (page_id, "http://mirror.example/", '<div class="k2">the same</div>')
        for page_id in range(6)
    ]
    assert rows(
        extract_main_text(spark.createDataFrame(pages, PAGE_SCHEMA)).select("text")
    ) == to_row_multiset(*[("the same",)] * 6)


def test_handles_edge_case_pages(spark):
    long_page = "<article>" + "<p>some words</p>" * 80_000
    pages = [
        (1, None, "<p>a"),
        (2, "junk", None),
        (None, "http://h/", ""),
        *[(3, "http://h/", "b")] * 2,
    ]
    pages_df = spark.createDataFrame(
        [*pages, (4, "http://long/", long_page)], PAGE_SCHEMA
    )
    pages_df = pages_df.withColumns(
        {name: F.lit(0) for name in ("text", "host", "path", "winners", "ballots")}
    )
    expected = to_row_multiset(
        (1, "a"),
        (2, ""),
        (None, ""),
        (3, "b"),
        (3, "b"),
        (4, " ".join(["some words"] * 80_000)),
    )
    assert rows(extract_main_text(pages_df).select("page_id", "text")) == expected
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_normalised_host_from_url(spark):
    expected_hosts = {
        "HTTP://user@WWW.A.example:80/x?u=//b": "a.example",
        "//b.example#c": "b.example",
        "no/host": None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_hosts], "url string")
    assert (
        dict(urls_df.select("url", extract_host(F.col("url"))).collect())
        == expected_hosts
    )
