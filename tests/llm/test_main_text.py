"""Test main-text extraction on synthetic pages with known article text."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    prose,
    read_input_rows,
    with_conflicting_columns,
)
from yearbook.llm import queries
from yearbook.llm.dom import SubtreeCounts, DomTree
from yearbook.llm.main_text import (
    compute_text_densities,
    compute_density_sums,
    extract_main_text,
    main_text,
)
from yearbook.sources.scratch import create_local_df

PARAGRAPHS = [prose(1, 60), "Short.", prose(2, 90), prose(3, 40)]
ARTICLE_HTML = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
LINKS_HTML = "".join(f'<li><a href="/{i}">{prose(i, 2)}</a></li>' for i in range(8))
COMMENTS_HTML = "".join(
    f"<div><b>reader</b><p>{prose(50 + i, 120)}</p></div>" for i in range(6)
)
ARTICLE_COMMENTS_HTML = "".join(
    f"<article><footer>By a reader</footer><p>{prose(60 + i, 120)}</p></article>"
    for i in range(6)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS_HTML}</ul></nav></header><div class="cookie-bar">{prose(4)}</div>
        <main><article><header><h1>Title</h1></header>{ARTICLE_HTML}<div class="shareButtons">Share this</div>
        <form><label>{prose(5)}</label><input></form></article><section id="comments">{COMMENTS_HTML}</section></main>
        <aside>{prose(6, 300)}</aside><footer>{prose(7)}</footer>""",
    "unmarked": f"""<div><ul>{LINKS_HTML}</ul></div><div><div><h1>Title</h1><div>{ARTICLE_HTML}<ul>{LINKS_HTML}</ul></div></div>
        <div><ul>{LINKS_HTML}</ul></div></div><div><a href="/">Home</a> <a href="/i">Imprint</a> Some years</div>""",
    "table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td><h1>Title</h1>{ARTICLE_HTML}<tr><td><a href=/>Home</a></table>",
    "split": f"""<ul>{LINKS_HTML}</ul><div><h1>Title</h1><div><p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}</div>
        <div class="ad-slot">{prose(8)}</div><div><p>{PARAGRAPHS[2]}<p>{PARAGRAPHS[3]}</div></div>""",
    "wrapped": f"""<form><div class="page has-sidebar"><h1>Title</h1>{ARTICLE_HTML}
        <div class=sidebar>{prose(9)}</div></div></form>""",
    "line breaks": f"<ul>{LINKS_HTML}</ul><div><h1>Title</h1>{'<br>'.join(PARAGRAPHS)}</div>",
    "tagged": f'<nav>{LINKS_HTML}</nav><main><article class="post tag-cookies"><h2>Title</h2>{ARTICLE_HTML}</article></main>',
    "misnamed": f'<ul>{LINKS_HTML}</ul><div class="content-sidebar-wrap"><h2>Title</h2>{ARTICLE_HTML}</div><div>Some years</div>',
    "all in a sidebar": f"<ul>{LINKS_HTML}</ul><div class=sidebar><h2>Title</h2>{ARTICLE_HTML}</div><div>Some years</div>",
    "scholarly": f"""<article><h1>Title</h1><p>{PARAGRAPHS[0]}<section id="related-work"><h2>Short.</h2>
        <p>{PARAGRAPHS[2]}</section><p>{PARAGRAPHS[3]}<div id="related-reading"><h2>More</h2><ul>{LINKS_HTML}</ul></div>""",
    "uneven sections": f"""<ul>{LINKS_HTML}</ul><main><section><p>Title</section><section><p>{PARAGRAPHS[0]}<p>Short.
        <p>{PARAGRAPHS[2]}</section><section><p>{PARAGRAPHS[3]}</section></main>""",
    "own header": f"<header><h1>Site</h1></header><div class=post><header><h1>Title</h1></header><div>{ARTICLE_HTML}</div>",
    "titled asides": f"""<div><div><h1>Title</h1>{ARTICLE_HTML}</div><section id="comments"><h1>Replies</h1>{COMMENTS_HTML}
        </section><div class=sidebar><h1>About</h1><p>{prose(4, 400)}</div></div>""",
    **{
        f"thread in {wrapper}": f"<main><article><h1>Title</h1>{ARTICLE_HTML}</article><{wrapper}>{COMMENTS_HTML * 9}</main>"
        for wrapper in ("ol class=commentlist", "div id=responses", "section")
    },
    **{
        f"{heading} inside": f"<article><h1>Title</h1>{ARTICLE_HTML}<section><h2>{heading}</h2>{COMMENTS_HTML * 9}</article>"
        for heading in ("Comments (54)", "<b>54</b> replies", "54 responses to Title")
    },
    "nested articles": f"<article><h1>Title</h1>{ARTICLE_HTML}<section>{ARTICLE_COMMENTS_HTML}</section></article>",
    "unmarked thread": f"<div><h1>Title</h1><div>{ARTICLE_HTML}</div><div><h3>54 replies</h3>{COMMENTS_HTML * 9}</div></div>",
    "named sections": f"""<article><h2>Title</h2><p>{PARAGRAPHS[0]}<section id="social-impact"><p>Short.</section>
        <p>{PARAGRAPHS[2]}<div class="ad-leaderboard"><p>{prose(8)}</div><p>{PARAGRAPHS[3]}</article>""",
    "bare comments": f"<article><h2>Title</h2>{ARTICLE_HTML}</article><section>{f'<p>{prose(9, 400)}' * 30}</section>",
    "title above": f"<main><header><h1>Title</h1></header><article>{ARTICLE_HTML}</article><div><p>{prose(9)}</div></main>",
    "no wrapper": f"<nav>{LINKS_HTML}</nav><h1>Title</h1>{ARTICLE_HTML}<div>Some years</div>",
    "no title": f"""<div><ul>{LINKS_HTML}</ul></div><div><p>Title<p>{PARAGRAPHS[0]}<p>Short.<p>{PARAGRAPHS[2]}</div>
        <div><p>{PARAGRAPHS[3]}</div><div><p>By <a href=/>us</a></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f"<!DOCTYPE html><html><head><title>Tab</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}</body>"
    assert main_text(page).split("\n") == ["Title", *PARAGRAPHS]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("bare  text", "bare text"),
        (
            "<P>a &amp;lt; &#233;&#xE9;&nbsp;\n b<b>ol</b>d 1 < 2</P>",
            "a &lt; éé bold 1 < 2",
        ),
        ('<p title="a > b">one<p><b>two<p>three</b>', "one\ntwo\nthree"),
        ('<p>a<script>x = "</p><p>no"</script>b<!-- <p>no -->c</p>', "abc"),
        (
            "<article><p>see <a href=/>this</a></p><p hidden>no</p><ul><li>x<li>y</ul>z</article>",
            "see this\nx\ny\nz",
        ),
        (
            "<article><p>a</p><div class=ad>no</div>b<span class=promo>no</span>c</article>",
            "a\nbc",
        ),
        (
            "<div><p>a<div><div><h4>b</h4><p>c</div><div><h4>d</h4><p>e</div></div><p>f</div>",
            "a\nb\nc\nd\ne\nf",
        ),
        ("<p>cut <a href='", "cut"),
        ("<p>kept<!-- never closed <p>no", "kept"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        (f"<nav>{LINKS_HTML}</nav><footer>only</footer>", ""),
    ],
)
def test_markup_edge_cases(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("heading", ["Questions", "Responses to the treatment"])
def test_keeps_trailing_article_sections_that_resemble_comments(heading):
    page = f"<article><h1>Title</h1>{ARTICLE_HTML}<section><h2>{heading}</h2>{COMMENTS_HTML}</section></article>"
    section_blocks = [text for i in range(6) for text in ("reader", prose(50 + i, 120))]
    assert main_text(page).split("\n") == [
        "Title",
        *PARAGRAPHS,
        heading,
        *section_blocks,
    ]


@pytest.mark.parametrize(
    "repeated", ["<div>", "<b>", "</b>", "<a ", "<!--", "<", '<i a="', "<div><i></i>"]
)
def test_deeply_nested_and_malformed_pages_take_linear_time(repeated):
    assert main_text("<p>start</p>" + repeated * 100_000 + "end").startswith("start")


def test_extracts_deeply_nested_article_with_many_sibling_link_lists():
    menus = "<ul><a href=/>one</a><a href=/>two</a></ul>" * 30_000
    assert (
        main_text("<div>" * 30_000 + f"<article>{ARTICLE_HTML}</article>{menus}").split(
            "\n"
        )
        == PARAGRAPHS
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^>]*>", "".join(LAYOUTS.values())) + list("<>&\"'/ a\n")
        )
    ).map("".join)
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(page):
    text = main_text(page)
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


def test_edge_case_rows(spark):
    many_paragraphs = [prose(i, 50) for i in range(10_000)]
    rows = [
        (None, None),
        (1, ""),
        (2, "<p>é😀"),
        (2, "<p>é😀"),
        (3, "<p>" + "<p>".join(many_paragraphs)),
    ]
    pages = with_conflicting_columns(
        create_local_df(spark, rows, {"page_id": "bigint", "html": "string"})
    )
    result = extract_main_text(pages)
    expected = [
        (text, len(text)) for text in ("", "", "é😀", "é😀", "\n".join(many_paragraphs))
    ]
    assert list(map(tuple, result.select("text", "n_chars").collect())) == expected
    assert_conflicting_columns_preserved(result)
    assert extract_main_text(pages.limit(0)).collect() == []


@pytest.mark.parametrize("layout", LAYOUTS)
def test_densities_and_density_sums_match_recursive_reference(layout):
    tree = DomTree(LAYOUTS[layout])

    def descendants(node: int) -> list[int]:
        return [
            n for child in tree.children(node) for n in (child, *descendants(child))
        ]

    def count_chars(node: int) -> int:
        return sum(
            len(tree.contents[n].strip())
            for n in (node, *descendants(node))
            if tree.names[n] is None
        )

    def count_link_chars(node: int) -> int:
        return sum(
            count_chars(n) for n in (node, *descendants(node)) if tree.names[n] == "a"
        )

    def density(node: int) -> float:
        n_chars = count_chars(node)
        n_link_chars = count_link_chars(node)
        names = [tree.names[n] for n in descendants(node)]
        n_tags = max(len(names) - names.count(None), 1)
        n_links = max(names.count("a"), 1)
        base = math.log(
            n_chars / max(n_chars - n_link_chars, 1) * n_link_chars
            + page_link_ratio * n_chars
            + math.e
        )
        return n_chars and n_chars / n_tags * math.log(
            n_chars / max(n_link_chars, 1) * n_tags / n_links, max(base, 2)
        )

    page_link_ratio = max(count_link_chars(0), 1) / count_chars(0)
    nodes = range(len(tree.names))
    actual = compute_text_densities(SubtreeCounts(tree))
    assert actual == pytest.approx(list(map(density, nodes)))
    expected_sums = [sum(map(density, tree.children(node))) for node in nodes]
    assert compute_density_sums(tree, actual, [1.0] * len(actual)) == pytest.approx(
        expected_sums
    )


def test_text_density_identifies_article_without_markup_hints():
    teasers = "".join(
        f"<p>{prose(i, 3)} <a href=/>{prose(i, 30)}</a></p>" for i in range(20)
    )
    for page in (
        f"<div>{teasers}</div><div>{ARTICLE_HTML}</div>",
        f"<div>{ARTICLE_HTML}</div><div>{teasers}</div>",
    ):
        assert main_text(page).split("\n") == PARAGRAPHS


@pytest.fixture(scope="module")
def articles(sample_dir):
    """Return the id, HTML and ``article`` element text of each sample page."""
    pages = []
    for page in read_input_rows(sample_dir, "pages"):
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search(r"<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub(r"</?b>", "", block)).split())
            for block in blocks
        )
        pages.append((page["page_id"], page["html"], "\n".join(filter(None, lines))))
    return pages


def test_extracts_sample_articles_without_semantic_tags_or_classes(articles):
    for _, page, text in articles:
        assert (
            main_text(
                re.sub(r"<(/?)(?:article|nav|footer|div)\b[^>]*>", r"<\1div>", page)
            )
            == text
        )


def test_query_extracts_all_articles(spark, sample_dir, articles):
    actual = {
        row.page_id: row.text for row in queries.page_texts(spark, sample_dir).collect()
    }
    assert actual == {page_id: text for page_id, _, text in articles}
