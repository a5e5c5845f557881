"""Tests for main-text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faresift.llm import queries
from faresift.llm.extraction import (
    BlockClassifier,
    extract_main_text,
    extract_page_text,
)
from faresift.llm.mincut import find_min_cut_source_side
from faresift.runtime import create_small_dataframe
from faresift.sources.tables import read_table
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.llm.pages import random_page
from tests.tables import read

ONE, TWO, CHATTER = (f"{random_text(40, seed)}." for seed in range(3))
MENU_HTML = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in ("Home", "News", "About us")
)
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}<p>Short<ul><li>first<li>second</ul><h2>Next</h2><p>{TWO}</p>"
EXPECTED_TEXT = "\n".join(["Title", ONE, "Short", "first", "second", "Next", TWO])
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{MENU_HTML}</ul></nav><main><article>{ARTICLE_HTML}
        <div class="share-bar">Share</div><section id="comments"><article><p>{CHATTER * 9}</article>
        </section></article></main><aside><p>{CHATTER}</aside><footer>{CHATTER}</footer>""",
    "classes": f"""<div class="page has-sidebar"><div class="cookieNotice">We use cookies.</div>
        <div id="story">{ARTICLE_HTML}<div class=ad>Buy now.</div></div>
        <div class='sidebar'><p>{CHATTER}</div><form><label>Mail</label><input></form></div>""",
    "bare": f"""<div><ul>{MENU_HTML}</ul></div><div>{ARTICLE_HTML}</div>
        <div><div><b>Ann</b><p>Nice post.</div></div><div><a href=/x>Terms</a> 2020</div>""",
    "table": f"<table><tr><td><ul>{MENU_HTML}</ul><td>{ARTICLE_HTML}<tr><td><a href=/>Imprint</a></table>",
    "cut off": f'<script>a = "<p>" < 1</script><!-- <p>no --><article>{ARTICLE_HTML}<div class="ad',
}


@pytest.fixture(scope="module")
def fitted(spark, medium):
    return BlockClassifier.fit(read_table(spark, medium, "pages"))


@settings(deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_matches_exhaustive_search(gains, edges):
    def objective(labels):
        cut_weight = sum(weight for u, v, weight in edges if labels[u] != labels[v])
        return sum(
            gain for gain, label in zip(gains, labels) if label
        ) - cut_weight, -sum(labels)

    assert tuple(find_min_cut_source_side(gains, edges)) == max(
        product((False, True), repeat=7), key=objective
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(fitted, layout):
    assert fitted != BlockClassifier()
    assert [
        extract_page_text(LAYOUTS[layout], classifier)
        for classifier in (fitted, BlockClassifier())
    ] == [EXPECTED_TEXT] * 2


@pytest.mark.parametrize(
    "marking, least", [("tags", 1), ("classes", 1), ("nothing", 0.98)]
)
def test_extracts_exact_main_text_from_random_layouts(fitted, marking, least):
    pages = [random_page(seed, marking) for seed in range(1000, 1400)]
    assert sum(
        extract_page_text(page_html, fitted) == expected
        for page_html, expected in pages
    ) >= least * len(pages)


def test_ambiguous_block_is_classified_by_its_neighbours(fitted):
    link = '<p><a href="/s">Source</a></p>'
    assert "Source" in extract_page_text(
        f"<article><p>{ONE}</p>{link}<p>{TWO}</p></article>", fitted
    )
    assert (
        extract_page_text(
            f"<article><p>{ONE}</p><div>{link * 3}</div></article>", fitted
        )
        == ONE
    )


def test_extracts_articles_from_sample_pages(spark, medium):
    results = queries.page_texts(spark, medium).toPandas().merge(read(medium, "pages"))
    assert len(results) == 250 and (results.n_chars == results.text.str.len()).all()
    for text, page_html in zip(results.text, results.html):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        assert text == "\n".join(
            " ".join(html.unescape(x).split()) for x in blocks if x.strip()
        )


def test_handles_malformed_large_duplicate_and_empty_input(spark):
    expected = {
        None: "",
        "": "",
        "<nav>Menu</nav>": "",
        "<article>a &amp;lt; <b>b</b>c\n&nbsp;&#x1F686;<br>1 < 2": "a &lt; bc \U0001f686 1 < 2",
        f"<article>a &#{'9' * 5000}; b": "a \ufffd b",
        "<article>" + f"<p>{ONE}" * 20_000: "\n".join([ONE] * 20_000),
        "<div>" * 50_000 + f"<p>{ONE}" + "</span><a x='" * 20_000: ONE,
    }
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, enumerate([*expected] * 2), "no int, html string")
    )
    results = sorted(
        extract_main_text(pages_df, BlockClassifier.fit(pages_df))
        .drop("html")
        .collect()
    )
    assert [(r.text, r.n_chars) for r in results] == [
        (x, len(x)) for x in expected.values()
    ] * 2
    assert results[0].result == "theirs"
    assert (
        extract_main_text(
            pages_df.limit(0), BlockClassifier.fit(pages_df.limit(0))
        ).collect()
        == []
    )
