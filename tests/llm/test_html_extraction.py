"""Tests for main text extraction, using synthetic pages, some deliberately malformed."""

import html
import marshal
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordersentry.llm import batches, html_extraction, queries
from ordersentry.llm.html_extraction import extract_main_text
from ordersentry.llm.markup import extract_blocks
from ordersentry.llm.urls import url_host
from tests.llm.corpora import sort_rows, generate_text, sample_rows, table
from tests.support import assert_same_rows, collect_by_key, get_sample_dir

PAGES_SCHEMA = "page_id long, url string, html string"


def extract_texts(spark, pages):
    rows = [(i, f"https://{host}/{i}", page) for i, (host, page) in enumerate(pages)]
    rows_by_id = collect_by_key(
        extract_main_text(table(spark, rows, PAGES_SCHEMA)), "page_id"
    )
    return [rows_by_id[page_id].text for page_id in range(len(pages))]


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f", ["a bc d", "e", "f"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x1F600; &copy", ["<p> &amp; é😀 ©"]),
        ('<script>x="</p>"</script><STYLE>p{}</STYLE>a<!-- <p>b -->', ["a"]),
        ('<a title="1 > 0">x</a> < y', ["x < y"]),
        ("<p hidden>a<p>b<svg/>c<button>d</button>", ["bc"]),
        ("a<script>never closed", ["a"]),
        ("a" + "<b " * 50_000, ["a"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_extract_blocks(page, expected):
    assert [block.text for block in extract_blocks(page)] == expected


def test_detects_template_by_frequency_without_semantic_markup(spark, any_layout):
    header, footer, common, rare = (
        generate_text(name, 15) for name in ("top", "bottom", "half", "fewer")
    )
    articles = [
        [generate_text(i, 30), generate_text(-i, 3)] + [rare] * (i > 11)
        for i in range(1, 21)
    ]
    bodies = [
        [header, *lines, *[common] * (i < 10), f"{footer} {i}"]
        for i, lines in enumerate(articles)
    ]
    pages = [("big", "".join(f"<div>{line}</div>" for line in body)) for body in bodies]
    pages.append(("other", f"<div>{header}</div>"))
    assert extract_texts(spark, pages) == [*map("\n".join, articles), header]


def test_removes_rotating_ads_and_keeps_republished_articles(spark):
    articles = [generate_text(i % 27, 40) for i in range(30)]
    pages = [
        (
            "a",
            f"<div class=k1>{generate_text(f'advert {i % 8}', 9)}</div><div class=k2>{article}</div>",
        )
        for i, article in enumerate(articles)
    ]
    assert extract_texts(spark, pages) == articles


def test_removes_large_ad_pool_regardless_of_host_partitioning(spark, monkeypatch):
    articles = [generate_text(i % 115, 40) for i in range(120)]
    pages = [
        (
            "a",
            f"<div class=k1>{generate_text(f'advert {i % 40}', 9)}</div><div class=k2>{article}</div>",
        )
        for i, article in enumerate(articles)
    ]
    single_partition_texts = extract_texts(spark, pages)
    monkeypatch.setattr(html_extraction, "PART_BYTES", 1)
    monkeypatch.setattr(html_extraction, "PART_PAGES", 5)
    assert extract_texts(spark, pages) == single_partition_texts == articles


def test_removes_template_of_each_layout(spark, any_layout):
    articles = [generate_text(i % 84, 40) for i in range(90)]
    pages = []
    for i, article in enumerate(articles):
        menu, notice, footer = (
            generate_text(f"{name} {i % 3}", 12) for name in ("menu", "notice", "end")
        )
        blocks = [menu, notice, generate_text(f"advert {i % 15}", 9), article, footer]
        body = "".join(
            f"<div class=k{k}>{block}</div>" for k, block in enumerate(blocks)
        )
        pages.append(("a", f"<div class=edition{i % 3}>{body}</div>"))
    assert extract_texts(spark, pages) == articles


def test_removes_template_longer_than_articles(spark):
    articles = [generate_text(i, 20) for i in range(45)]
    pages = []
    for i, article in enumerate(articles):
        blocks = [
            generate_text(f"advert {i % 15}", 9),
            article,
            generate_text(f"terms {i % 3}", 60),
        ]
        body = "".join(
            f"<div class=k{k}>{block}</div>" for k, block in enumerate(blocks)
        )
        pages.append(("a", f"<div class=edition{i % 3}>{body}</div>"))
    assert extract_texts(spark, pages) == articles


def test_removes_in_article_notice_only_if_on_nearly_all_pages_of_layout(spark):
    pages, expected = [], []
    for i in range(30):
        article = generate_text(i, 60)
        notice = generate_text(f"n{i % 3}", 10)
        aside = generate_text(f"a{i % 3}", 10)
        lines = [aside] * (i < 18) + [article]
        pages.append(
            (
                "a",
                f"<article class=s{i % 3}><p>{'<p>'.join(lines)}<p>{notice}</article>",
            )
        )
        expected.append("\n".join(lines))
    assert extract_texts(spark, pages) == expected


@pytest.mark.parametrize("tag", ["article", "div"])
def test_duplicate_articles_are_not_treated_as_layout(spark, tag):
    duplicate = generate_text("copied", 40)
    quotation = generate_text("quotation", 12)
    bodies = [f"<p>{generate_text(i, 40)}</p>" for i in range(20)]
    bodies += [f"<p>{duplicate}</p><blockquote>{quotation}</blockquote>"] * 7
    pages = [
        ("a", f"<div class=k>{generate_text('top', 9)}</div><{tag}>{body}</{tag}>")
        for body in bodies
    ]
    expected = [generate_text(i, 40) for i in range(20)] + [
        f"{duplicate}\n{quotation}"
    ] * 7
    assert extract_texts(spark, pages) == expected


def test_frequency_alone_removes_boilerplate_on_largest_sample_host(spark):
    pages = spark.read.parquet(f"{get_sample_dir('sf0.1')}/pages.parquet")
    largest_host = (
        pages.groupBy(url_host("url")).count().orderBy(F.desc("count")).first()[0]
    )
    pages = pages.filter(url_host("url") == largest_host)
    start_tags_replaced = F.regexp_replace(
        "html", "<(nav|article|footer|h1)>", "<div class=x$1>"
    )
    tags_replaced = F.regexp_replace(
        start_tags_replaced, "</(nav|article|footer|h1)>", "</div>"
    )
    non_semantic_pages = pages.withColumn(
        "html", F.regexp_replace(tags_replaced, ' class="ad"| href=', " x")
    )
    assert_same_rows(
        *(
            extract_main_text(df).select("page_id", "text")
            for df in (non_semantic_pages, pages)
        )
    )


def test_removes_shared_notice_and_keeps_duplicate_articles(spark):
    notice = generate_text("notice", 10)
    duplicate = generate_text("copied", 40)
    pages = [
        ("a", f"<article><p>{generate_text(i, 40)}<p>{notice}</article>")
        for i in range(6)
    ]
    pages += [("b", f"<article>{duplicate}</article>")] * 6 + [
        ("c", f"<div>{duplicate}</div>")
    ] * 2
    assert (
        extract_texts(spark, pages)
        == [generate_text(i, 40) for i in range(6)] + [duplicate] * 8
    )


def test_uses_markup_heuristics_for_single_page_hosts(spark):
    body = generate_text("body", 40)
    layouts = [
        f"<header><h1>Site</h1></header><nav>Home</nav><article><header><h1>Title</h1><p>By me"
        f"</header><p>{body}<span class='ad'>Buy</span><aside>More</aside></article>"
        "<section id=comments><article>Nice</article></section><form>Mail</form><p>Stray",
        f"<body class=sidebar><div class='cookie-notice'>Accept</div><div class='has-sidebar'>"
        f"<h1 id=related>Title</h1><div class='post-content'>{body}</div></div><p class=footer>End",
        f"<div><a href=/>Home</a></div><div><h1>Title</h1><p>{body}</div><div><p>First!</div>",
        f"<form><div class=sticky-header><nav>Home</nav><h1>Title</h1><a name=top><p>{body}",
    ]
    assert extract_texts(spark, list(enumerate(layouts))) == [f"Title\n{body}"] * len(
        layouts
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 200_000)
    rows = [
        (1, None, None),
        (None, "", ""),
        (2, "x://a", "<nav>only</nav>"),
        (3, "x://b", long_text),
    ]
    rows += [(4, "x://c", "<p>😀")] * 2
    actual_df = extract_main_text(table(spark, rows, PAGES_SCHEMA)).select(
        "page_id", "text", "n_chars"
    )
    expected = [
        (1, "", 0),
        (None, "", 0),
        (2, "", 0),
        (3, long_text, len(long_text)),
        *[(4, "😀", 1)] * 2,
    ]
    assert sort_rows(actual_df.collect()) == sort_rows(expected)
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).count() == 0


def test_query_returns_article_text_for_each_page(spark):
    rows_by_id = collect_by_key(
        queries.page_main_text(spark, get_sample_dir("sf0.1")), "page_id"
    )
    for page in sample_rows("pages", "sf0.1"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        lines = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert rows_by_id[page["page_id"]].text == "\n".join(filter(None, lines))


def test_counting_passes_partition_substrings_without_loss():
    blocks = tuple(zip(*extract_blocks("<p>" + " ".join(f"w{i}" for i in range(3000)))))
    page = {
        "host": "a",
        "part": 0,
        "parts": 6,
        "blocks": batches.compress_bytes(marshal.dumps(blocks)),
    }
    part_batches = html_extraction._serialise_part(
        pa.Table.from_pylist([page])
    ).to_batches()
    keys_by_pass = []
    for pass_index in range(html_extraction.COUNTING_PASSES):
        (partial_counts,) = html_extraction._partial_counts_for_pass(
            part_batches, pass_index, html_extraction.TemplateConfig()
        )
        keys_by_pass.append(
            batches.flatten_bytes(partial_counts["keys"])[0].view("u8").tolist()
        )
    num_windows, num_slots = 3002 - 5, 1
    assert (
        len(set().union(*keys_by_pass))
        == sum(map(len, keys_by_pass))
        == num_windows + num_slots
    )
    assert max(map(len, keys_by_pass)) < 0.4 * num_windows
