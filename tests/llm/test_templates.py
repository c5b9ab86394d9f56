"""Tests for main text extraction from synthetic sites, with and without semantic markup."""

import html
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.llm.article import main_blocks
from playledger.llm.outline import outline_page
from playledger.llm.queries import page_texts
from playledger.llm.templates import extract_main_text
from tests.llm.corpus import (
    collect_by_id,
    generate_text,
    collect_records,
    create_df_from_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset

PAGES_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = '< > </ <![ <!-- <? &# &#x ; " = p li td a svg article 9'.split()


def extract_blocks(page):
    return main_blocks(outline_page(page, "example.org"), (), ())[0]


def test_extracts_exact_article_text_from_stored_pages(spark, data_dir):
    expected = []
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(x).split()) for x in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    actual_df = page_texts(spark, data_dir).select("page_id", "url", "text", "n_chars")
    assert to_multiset(actual_df) == to_multiset(expected)


def test_removes_recurring_subtrees_without_semantic_markup(spark, large_lookups):
    def build_page(n, paragraphs):
        article = "".join(f"<p>{text}</p>" for text in paragraphs)
        return (
            f"<div class=a{n}>The Daily Example</div><div>Offer {n % 3} of the week</div>"
            f"<div>{article}<div>Tell a friend</div></div><div>All rights reserved</div>"
        )

    articles = [
        [generate_text(n, 30), *["A popular quotation"] * (n % 2)] for n in range(12)
    ]
    articles[0].append("All rights reserved")
    articles[2] = articles[4] = articles[6]
    rows = [
        (n, f"https://A.example:8080/{n}", build_page(n, article))
        for n, article in enumerate(articles)
    ]
    rows += [
        (n, "http://b.example/copied", build_page(0, articles[1]))
        for n in range(20, 40)
    ]
    actual = collect_by_id(
        extract_main_text(create_df_from_rows(spark, PAGES_SCHEMA, rows)), "page_id"
    )
    assert [actual[n]["text"].split("\n") for n in range(12)] == articles
    assert {actual[n]["n_template_blocks"] for n in range(12)} == {4}
    # Duplicates of a single page yield no template, and another host's template does not apply.
    assert actual[20]["text"].startswith("The Daily Example\nOffer 0")


def test_removes_content_of_non_article_template_slots(spark):
    def build_page(n):
        comments = "".join(
            f"<div class=q><p>{generate_text(100 * n + k, 30)}</div>" for k in range(4)
        )
        return (
            f"<div class=w><div class=k>The Daily Example</div><h1>Title {n}</h1>"
            f"<div class=z><p>{generate_text(n, 40)}<div class=j>Offer {n % 3}</div><ul><li>a{n}</ul></div>"
            f"<div class=z><p>The end of {n}</div><div class=y>{comments}</div></div>"
        )

    rows = [(n, "http://a.example/", build_page(n)) for n in range(1, 13)]
    for n, row in collect_by_id(
        extract_main_text(create_df_from_rows(spark, PAGES_SCHEMA, rows)), "page_id"
    ).items():
        assert row["text"].split("\n") == [
            f"Title {n}",
            generate_text(n, 40),
            f"a{n}",
            f"The end of {n}",
        ]


def test_preserves_text_shared_by_versions_of_one_article(spark):
    body = f"<article><p>{generate_text(1, 30)}</p><p>Edition %d</p></article>"
    rows = [(n, "http://a.example/", body % n) for n in range(12)]
    actual = collect_by_id(
        extract_main_text(create_df_from_rows(spark, PAGES_SCHEMA, rows)), "page_id"
    )
    assert all(
        row["text"] == f"{generate_text(1, 30)}\nEdition {n}"
        for n, row in actual.items()
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a&amp;b &lt;i&gt;&#233;&nbsp;\n c<b>d</b>e<br>f<p>g",
            ["a&b <i>é cde", "f", "g"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->text',
            ["text"],
        ),
        (
            "<header><h1>Site</h1></header><nav>n</nav><p>text<form>f</form><aside>a",
            ["text"],
        ),
        (
            "<ul><li>one<li>two<ul><li>three</ul></ul><table><tr><td>4<td>5",
            "one two three 4 5",
        ),
        (
            "<div><a href=/>Home</a></div><div><p>See <a>this</a> text</div>",
            ["See this text"],
        ),
        (
            "<form><nav>n</nav><div class=has-sidebar><h1>Title</h1><p>text</div>",
            "Title text",
        ),
        (
            "<div id=cookieNotice>c</div><main><article><header><h1>Title</h1></header>"
            "<p>The whole story</p><p hidden>h</p><div class='ad-slot'>a</div>"
            "<section id=comments><article>A very, very long comment</article></section>"
            "</article><article>More</article></main>",
            ["Title", "The whole story"],
        ),
        ("<div>" * 5_000 + "deep", ["deep"]),
        ("<div>a<noscript><div>n</div>m</noscript><button>left open</div>b", "a b"),
    ],
    ids=[
        "text",
        "silent",
        "tags",
        "implied ends",
        "menu",
        "wrappers",
        "names",
        "deep",
        "open",
    ],
)
def test_extracts_blocks_from_single_page(page, expected):
    assert extract_blocks(page) == (
        expected.split() if isinstance(expected, str) else expected
    )


def test_removes_hidden_inline_elements_from_blocks():
    page = (
        '<p>one <span style="display: none">a <span>b</span> c</span>two<img hidden> three</p>'
        "<p>four<a hidden>left open</p><p><span style='color: red'>five</span>"
    )
    assert extract_blocks(page) == ["one two three", "four", "five"]


@pytest.mark.parametrize(
    "rest", ["<a href='x", "</di", "<!-- old <p>draft</p>", "<?php echo"]
)
def test_ignores_truncated_markup_at_end_of_page(rest):
    assert outline_page(f"<p>one</p><p>1 < 2 &amp{rest}", "host").blocks == [
        "one",
        "1 < 2 &",
    ]


def test_decodes_character_references_of_any_length():
    zeros, nines = "0" * 5_000, "9" * 5_000
    page = f"<p class='&#{nines};'>&#{zeros}65; &#{nines}; &#{zeros}; &#128512;</p>"
    assert outline_page(page, "host").blocks == ["A \ufffd \ufffd 😀"]


def test_parses_deep_nesting_in_linear_time():
    nested_divs = "<div>" * 20_000
    page = f"<svg>{nested_divs}{'</b>' * 20_000}</svg><tr><table>{nested_divs}{'<tr>x</tr>' * 20_000}"
    start = time.process_time()
    assert outline_page(page, "host").blocks == ["x"] * 20_000
    assert time.process_time() - start < 10


def test_unmatched_closing_paragraph_tag_splits_blocks():
    assert extract_blocks("<p>one<div>two</div>three</p>four") == [
        "one",
        "two",
        "three",
        "four",
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_non_empty_blocks(fragments):
    assert all(
        block == block.strip() != "" for block in extract_blocks("".join(fragments))
    )


def test_edge_cases_and_empty_table(spark):
    long_text = generate_text(1, 200_000)
    url = "http://a.example/"
    cases = [(1, None, None, ""), (2, url, "", ""), (None, "::", "plain", "plain")]
    cases += [
        (4, url, f"<p>{long_text}", long_text),
        *[(5, url, "<p>twice", "twice")] * 3,
    ]
    cases += [(n, url, f"<!-- {n} --><p>all alike", "all alike") for n in (6, 7, 8)]
    pages_df = with_conflicting_columns(
        create_df_from_rows(spark, PAGES_SCHEMA, (case[:3] for case in cases))
    )
    actual_df = extract_main_text(pages_df).select("page_id", "url", "text")
    assert to_multiset(actual_df) == to_multiset(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert (
        collect_records(extract_main_text(create_df_from_rows(spark, PAGES_SCHEMA, [])))
        == []
    )
