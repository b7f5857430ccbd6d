"""Tests for main text extraction on synthetic pages with various layouts."""

import html
import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reviewflow.llm.corpus import SCHEMAS
from reviewflow.llm.html_extraction import (
    SubtreeStats,
    composite_density,
    extract_article,
)
from reviewflow.llm.queries import page_main_texts
from tests.llm.support import (
    make_df,
    prose,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import sorted_rows


def make_line(seed, length):
    return " ".join(prose(seed, length).split())


BLOCKS = ["The headline", make_line(1, 60), make_line(2, 5), make_line(3, 90)]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
BODY_IN_DIVS = BODY.replace("<p>", "<div>").replace("</p>", "</div>")
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{make_line(n, 3)}</a>' for n in range(12))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>reader</b><p>{make_line(n, 150)}</p></div>" for n in range(20, 24)
)

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>{TITLE}</header>"
        f"{BODY}<footer>Filed under tests</footer></article><aside>{COMMENTS_HTML}</aside></main>"
    ),
    "nameless boxes": (
        f"<div>{LINKS}</div><div><div>{TITLE}{BODY}</div><div><h3>More</h3>{LINKS}</div></div>"
        '<div>Copyright, <a href="/terms">terms</a></div>'
    ),
    "boxes for paragraphs": f"<div>{LINKS}</div><div>{TITLE}{BODY_IN_DIVS}</div><div>Bye</div>",
    "layout table": (
        f"<table><tr><td>{LINKS}<td>{TITLE}{'<br><br>'.join(BLOCKS[1:])}<tr><td>Imprint</table>"
    ),
    "comments longer than the article": (
        f'<div class="cookieNotice">{make_line(9, 80)}</div><div>{TITLE}{BODY}</div>'
        f'<div id="comments"><div class="content">{COMMENTS_HTML}</div></div>'
    ),
    "nameless comments beside an article": f"<article>{TITLE}{BODY}</article><div>{COMMENTS_HTML}</div>",
    "nameless comments beside a headline": f"<div>{TITLE}{BODY}</div><div>{COMMENTS_HTML}</div>",
    "a post with a header of its own": (
        f'<div class="site-header">Site</div><div class="post"><div class="header">{TITLE}</div>'
        f'<div>{BODY}</div></div><div class="comment-list">{COMMENTS_HTML}</div>'
    ),
    "an article that mentions its comments": (
        f'<article class="has-comments">{TITLE}{BODY}</article><div id="comments">{COMMENTS_HTML}</div>'
    ),
    "a lead outside the main box": (
        f"<div>{LINKS}</div><div><div>{TITLE}</div><p>{BLOCKS[1]}"
        f"<div><p>{BLOCKS[2]}<p>{BLOCKS[3]}{'<p>' * 20}</div></div>"
    ),
    "page-wide wrappers": (
        f'<form><div class="has-sidebar"><div>{TITLE}{BODY}</div>'
        f'<div class="sidebar">{make_line(8, 40)}</div></div></form>'
    ),
    "clutter inside the article": (
        f'<article>{TITLE}<div class="ad">{make_line(7, 30)}</div><script>let a = "<p>x</p>";</script>'
        f"<p hidden>unseen</p><!-- note -->{BODY}{LINKS}<form><p>Your mail</p></form></article>"
    ),
    "headline apart": f"<div>{LINKS}</div><div>{TITLE}</div><div><div>{BODY}</div></div>",
    "nothing around it": f"<title>Tab</title>{TITLE}{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_article(LAYOUTS[layout]).split("\n") == BLOCKS


def test_split_article_preserves_block_order():
    first = [make_line(n, 70) for n in range(3)]
    second = [make_line(n, 60) for n in range(3, 6)]
    parts = ["<div><p>" + "<p>".join(blocks) + "</div>" for blocks in (first, second)]
    assert (
        extract_article(f"<div>{LINKS}</div>".join(parts)).split("\n") == first + second
    )


def test_decodes_entities_once_and_collapses_whitespace():
    page = (
        "<p> a&nbsp;&amp;lt;\n\t<i>b</i>c &#x1F600; <a href=x>&eacute;</a> <p><b>d<br>e"
    )
    assert extract_article(page) == "a &lt; bc 😀 é\nd\ne"


def test_composite_density_matches_published_formula():
    stats = SubtreeStats(chars=200, link_chars=40, tags=10, link_tags=2)
    log_base = math.log(200 / 160 * 40 + 0.25 * 200 + math.e)
    assert composite_density(stats, 0.25) == pytest.approx(
        20 * math.log(5 * 5, log_base)
    )


@pytest.mark.parametrize(
    "page", ["", " ", LINKS, "<nav>Home</nav><footer>Bye</footer>", "<!--"]
)
def test_page_without_article_returns_empty_string(page):
    assert extract_article(page) == ""


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_article("<div>" * 20_000 + TITLE + BODY).split("\n") == BLOCKS
    assert (
        extract_article("<article>" + BODY * 10_000).split("\n") == BLOCKS[1:] * 10_000
    )


TAG_SOUP = "<|>|</|<p>|</p>|<div>|</div>|<a href>|<td>|<li>|<![x|<!--|&#|;|<h1>|<main>|<svg/>|a| "


@given(st.lists(st.sampled_from(TAG_SOUP.split("|"))).map("".join))
def test_malformed_html_yields_trimmed_non_empty_blocks(page):
    assert all(
        block == block.strip() != "" for block in extract_article(page).splitlines()
    )


def test_sample_page_text_matches_article_element(spark, sample_dir):
    expected = []
    for page in read_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            html.unescape(block).split() for block in re.split(r"</?\w+>", article)
        ]
        text = "\n".join(" ".join(words) for words in blocks if words)
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted_rows(page_main_texts(spark, sample_dir)) == sorted(expected)


def test_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<p>😀"),
        (3, "u", "<p>😀"),
        (None, "u", "a"),
    ]
    pages_df = with_conflicting_columns(make_df(spark, rows, SCHEMAS["pages"]))
    pages_df = pages_df.withColumns({"text": pages_df.url, "n_chars": pages_df.url})
    assert sorted_rows(
        page_main_texts(spark, write_corpus(tmp_path, pages=pages_df))
    ) == [
        (1, None, "", 0),
        (2, "u", "", 0),
        (3, "u", "😀", 1),
        (3, "u", "😀", 1),
        (None, "u", "a", 1),
    ]
    assert (
        page_main_texts(
            spark, write_corpus(tmp_path, pages=pages_df.limit(0))
        ).collect()
        == []
    )
