"""Tests for HTML main text extraction. All pages are synthetic, some with deliberately malformed markup."""

from __future__ import annotations

import html
import re

import pytest

from tests.llm.corpora import add_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan, collect_rows
from tieout.llm.html_text import extract_main_text, extract_page_texts
from tieout.llm.tables import read_corpus
from tieout.operators.frames import create_literal_df

LONG_PARAGRAPH = "A paragraph that runs on for long enough to make the curve surge well above its threshold."
LINKS = "".join(
    f'<li><a href="/{n}">A rather long link to another page, number {n}</a></li>'
    for n in range(5)
)
LINK_BLOCK = f"<div><ul>{LINKS}</ul></div>"

CASES = {
    "furniture": (
        f"""<html><head><title>{LONG_PARAGRAPH}</title><style>p{{margin:0}}</style><script>var t="</p>";</script></head>
        <body class="with-sidebar"><header>{LONG_PARAGRAPH}</header><nav>{LINKS}</nav><div id="cookie-banner">{LONG_PARAGRAPH}</div>
        <!-- <p>{LONG_PARAGRAPH}</p> --><article><h1>Title</h1><p>{LONG_PARAGRAPH}</p><div class="x ad"><div>Buy</div>now</div>
        <form><label>{LONG_PARAGRAPH}</label><input value="a>b"></form><p>End.</p><p hidden>{LONG_PARAGRAPH}</p>
        <section class="comments"><article>{LONG_PARAGRAPH}</article></section></article>
        <div>{LONG_PARAGRAPH}</div><aside>{LONG_PARAGRAPH}</aside><footer>{LONG_PARAGRAPH}</footer></body></html>""",
        f"Title\n\n{LONG_PARAGRAPH}\n\nEnd.",
    ),
    "only the curve tells": (
        f"<div>Log in</div><div><ul>{LINKS}</ul></div>"
        f"<div><h2>Title</h2><p>{LONG_PARAGRAPH}</p><p>Short.</p></div><div>© us</div>",
        f"Title\n\n{LONG_PARAGRAPH}\n\nShort.",
    ),
    "two surges": (
        f"<div>{LONG_PARAGRAPH}</div>{LINK_BLOCK}<div>Print</div>{LINK_BLOCK}<div>{LONG_PARAGRAPH}</div>",
        f"{LONG_PARAGRAPH}\n\n{LONG_PARAGRAPH}",
    ),
    "tied peaks of a short page": (
        f"<div>abcd</div>{LINK_BLOCK}<div>x</div>{LINK_BLOCK}<div>efgh</div>",
        "abcd\n\nefgh",
    ),
    "a word between long blocks": (
        f"<div>{LONG_PARAGRAPH}</div><div>Print</div><div>{LONG_PARAGRAPH}</div>",
        f"{LONG_PARAGRAPH}\n\nPrint\n\n{LONG_PARAGRAPH}",
    ),
    "a page of short blocks": (
        "<div>abcd</div><div>x</div><div>efgh</div>",
        "abcd\n\nx\n\nefgh",
    ),
    "a div for every block": (
        f"<div><h1>Title</h1></div><div><a href=/us>By us</a></div><div>{LONG_PARAGRAPH}</div><div class=ad>Buy</div>"
        f"<section><div><p>Short.</p></div></section><div>{LONG_PARAGRAPH}</div><div>End.</div>",
        f"Title\n\n{LONG_PARAGRAPH}\n\nShort.\n\n{LONG_PARAGRAPH}\n\nEnd.",
    ),
    "a window over two divs": (
        f"<div>{LONG_PARAGRAPH}</div>{LINK_BLOCK}<div>{'a' * 40}</div><div>{'b' * 40}</div>",
        f"{LONG_PARAGRAPH}\n\n{'a' * 40}\n\n{'b' * 40}",
    ),
    "running text outside the article": (
        "<article><h1>Title</h1></article><div>"
        + f"<p>{LONG_PARAGRAPH} {LONG_PARAGRAPH}</p>" * 2
        + "</div>",
        f"Title\n\n{LONG_PARAGRAPH} {LONG_PARAGRAPH}\n\n{LONG_PARAGRAPH} {LONG_PARAGRAPH}",
    ),
    "short article": (
        f"<div>{LONG_PARAGRAPH}</div><article><p>Yes.</p></article>",
        "Yes.",
    ),
    "the article's own header": (
        f"<header><h1>Site</h1></header><article><header><h1>A <i>title</i></h1>By us</header><p>{LONG_PARAGRAPH}</p>"
        '<h2 class="section-header">Next</h2></article>',
        f"A title\n\n{LONG_PARAGRAPH}\n\nNext",
    ),
    "unmarked replies": (
        f"<main><article>{LONG_PARAGRAPH}</article><div>I agree. {LONG_PARAGRAPH}</div></main>",
        LONG_PARAGRAPH,
    ),
    "a card in the main text": (
        f"<main><p>{LONG_PARAGRAPH}</p><article>Card.</article></main>",
        f"{LONG_PARAGRAPH}\n\nCard.",
    ),
    "camel case and hidden styles": (
        f'<div class="cookieBanner">{LONG_PARAGRAPH}</div><div ID="SideBar">{LONG_PARAGRAPH}</div><div style="display: none">{LONG_PARAGRAPH}</div>'
        f'<div class="hasSidebar">Kept. {LONG_PARAGRAPH}</div>',
        f"Kept. {LONG_PARAGRAPH}",
    ),
    "misleading wrapper": (
        '<div class="content-sidebar-wrap"><main>Kept.</main><p>Not.</p></div>',
        "Kept.",
    ),
    "page in a form": (
        f"<form><div>{LONG_PARAGRAPH}</div><main>Kept.</main></form>",
        "Kept.",
    ),
    "references and spaces": (
        "<P>\n a &amp;amp;\t<B>b</B>old&nbsp;&#233;&#x1F600; &lt;p&gt; 1 < 2<br>next <a href=x>link</a></P>",
        "a &amp; bold é\U0001f600 <p> 1 < 2 next link",
    ),
    "unclosed elements": (
        "<article><p><b>one<br><p class=ad>x<p>two</i><li>a<li>a</article>x",
        "one\n\ntwo\n\na\n\na",
    ),
    "cut off in a tag": ("<article><p>kept</p><p class='x", "kept"),
    "cut off in a script": ("<p>kept</p><script>var lost", "kept"),
    "no markup": ("plain text", "plain text"),
    "nothing but furniture": (f"<nav>{LONG_PARAGRAPH}</nav>", ""),
    "very long and deep": (
        "<div>" * 20_000 + f"<p>{LONG_PARAGRAPH}</p>" * 20_000,
        "\n\n".join([LONG_PARAGRAPH] * 20_000),
    ),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(name, page_html) for name, (page_html, _) in CASES.items()]
    pages = add_conflicting_columns(
        create_literal_df(spark, rows * 2, "url string, html string"), "text", "n_chars"
    )
    return collect_rows(extract_main_text(pages).select("url", "text", "n_chars"))


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(extracted, name):
    expected_text = CASES[name][1]
    assert [row[1:] for row in extracted if row[0] == name] == [
        (expected_text, len(expected_text))
    ] * 2


def test_handles_empty_input(spark):
    assert (
        collect_rows(extract_main_text(create_literal_df(spark, [], "html string")))
        == []
    )


def test_extracts_sample_articles_without_shuffle(spark, sample_dir):
    def extract_article(page_html):
        blocks = re.split(
            "</?(?:h1|p)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    result = extract_page_texts(spark, sample_dir)
    pages = collect_rows(read_corpus(spark, sample_dir, "pages"))
    assert_same_rows(
        collect_rows(result),
        [
            (i, url, extract_article(page), len(extract_article(page)))
            for i, url, page in pages
        ],
    )
    assert "Exchange" not in get_executed_plan(result)
