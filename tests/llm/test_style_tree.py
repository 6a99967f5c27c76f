"""Tests for main-text extraction on synthetic sites."""

import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsegrid.llm import style_tree
from pulsegrid.llm.dom import parse_html
from pulsegrid.llm.style_tree import extract_main_text, learn_style_trees
from tests.llm.made_up import prose, table

MARKED_PAGE = """<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style>
<script>var t="</p>";</script><body class="menu-open"><div class="has-sidebar"><header>Site</header>
<nav><a href=/>Home</a></nav><div id=cookieNotice>Cookies!</div><!-- a note -->
<article><h1>Fish &amp;\n chips</h1><p><b>Un</b>broken<br>caf&eacute;&#33; &lt;p&gt;<p>Second
 paragraph of the story, which is rather long.<div class="ad">Buy</div><ul><li>One<li>Two</ul>
<pre><span class="comment"># Code</span></pre>
<span hidden>Unseen</span><form><button>Send</button></form></article><aside>More</aside>
<section class=comments><article>First!</article></section><footer>&copy;</footer></div>"""
MARKED_TEXT = (
    "Fish & chips Unbroken café! <p> Second paragraph of the story, which is rather long. One Two"
    " # Code"
)


def pages(spark, rows):
    return table(spark, rows, "page_id bigint, url string, html string")


def extract_texts(spark, rows, **options) -> list[str]:
    return [
        row.text
        for row in sorted(extract_main_text(pages(spark, rows), **options).collect())
    ]


def make_unmarked_site(
    host: str, n_pages: int, first_id: int
) -> tuple[list[tuple], list[str]]:
    """Return page rows without semantic markup and their expected main texts.

    Boilerplate is detectable only by its repetition across pages. A third of the pages are duplicates.
    """
    rng = random.Random(host)
    header, sidebar, share_widget, footer = (prose(rng, 30) for _ in range(4))
    articles = [
        [prose(rng, 12) for _ in range(rng.randint(2, 12))] for _ in range(n_pages)
    ]
    articles[::3] = [articles[0]] * len(articles[::3])
    rows = [
        (
            first_id + i,
            f"https://{host.upper() if i % 2 else host}:8080/{i}",
            f"<div>{header}</div><div><div><h2>{article[0]}</h2><p>{'<p>'.join(article[1:])}"
            f"<div>{share_widget}</div></div><div><p>{sidebar}</p></div></div><div>{footer}</div>",
        )
        for i, article in enumerate(articles)
    ]
    return rows, list(map(" ".join, articles))


@pytest.mark.parametrize("is_large", [False, True])
def test_removes_site_boilerplate_using_entropy_alone(spark, request, is_large):
    if is_large:
        request.getfixturevalue("nothing_is_small")
    (large_site, large_site_texts), (small_site, small_site_texts) = make_unmarked_site(
        "a.test", 60, 0
    ), make_unmarked_site("b.test", 3, 100)
    assert (
        extract_texts(spark, large_site + small_site, use_markup=False)
        == large_site_texts + small_site_texts
    )


def test_removes_boilerplate_from_small_section_of_large_host(spark):
    section_rows, expected = make_unmarked_site("a.test", 9, 0)
    other_rows = [(i, "//a.test", f"<p>Story {i}") for i in range(9, 1200)]
    assert (
        extract_texts(spark, section_rows + other_rows, use_markup=False)[:9]
        == expected
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_looks_up_nodes_per_page_for_large_trees(spark, request, monkeypatch, is_large):
    if is_large:
        request.getfixturevalue("nothing_is_small")
    monkeypatch.setattr(style_tree, "_WHOLE_TREE_NODES", 3)
    rows, expected = make_unmarked_site("a.test", 30, 0)
    rows += [(i, "//b.test", f"<div>Home</div><p>Story {i}") for i in range(30, 35)]
    rows.append((35, None, "Story 35"))
    expected += [f"Story {i}" for i in range(30, 36)]
    assert extract_texts(spark, rows, use_markup=False) == expected


def test_removes_rotating_ads_without_semantic_markup(spark):
    rows, expected = make_unmarked_site("a.test", 90, 0)
    rows = [
        (i, url, f"{html}<div>Made-up advert number {i % 10}</div>")
        for i, url, html in rows
    ]
    assert extract_texts(spark, rows) == expected


def test_learned_tree_applies_to_unseen_pages(spark):
    rows, expected = make_unmarked_site("a.test", 11, 0)
    trees_df = learn_style_trees(pages(spark, rows[:10]))
    assert (
        extract_texts(spark, rows[10:], trees=trees_df)
        == expected[10:]
        != extract_texts(spark, rows[10:])
    )


def test_node_importance_equals_entropy_across_host_pages(spark):
    bodies = ["<p>aa", "<p>aa", "<p><b>bb", "<p><i>cc"]
    nodes = learn_style_trees(
        pages(spark, [(0, "//a.test", body) for body in bodies])
    ).collect()
    root, paragraph = sorted(nodes)
    entropy = -sum(p * math.log(p, 4) for p in (0.5, 0.25, 0.25))
    assert (root.n_styles, root.presentation) == (1, 0)
    assert paragraph[2:] == (
        3,
        pytest.approx(entropy),
        pytest.approx((3 - 1) / (4 - 1)),
    )


def test_falls_back_to_markup_without_distinct_pages_to_compare(spark):
    standalone_rows = [(1, "http://a.test", MARKED_PAGE), (2, None, MARKED_PAGE)]
    duplicate_rows = [(i, "http://b.test", MARKED_PAGE) for i in range(3, 8)]
    nav_link_rows = [
        (
            9,
            "no url",
            "<div><a href=/>Home</a> <a href=/b>News</a></div><div>Story</div>",
        )
    ]
    assert extract_texts(spark, standalone_rows + duplicate_rows + nav_link_rows) == [
        MARKED_TEXT
    ] * 7 + ["Story"]


def test_handles_edge_cases_and_empty_input(spark):
    long_text = prose(random.Random(1), 100_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "::", "plain"),
        *[(3, "//a", "<p>x")] * 2,
    ]
    rows += [
        (4, "//b", "<div>" * 5000 + "deep"),
        (5, "//c", f"<![odd[ <p>{long_text}</i></p>"),
    ]
    actual = Counter(map(tuple, extract_main_text(pages(spark, rows)).collect()))
    expected_texts = ["", "", "plain", "x", "x", "deep", long_text]
    assert actual == Counter(
        (*row[:2], text) for row, text in zip(rows, expected_texts)
    )
    assert extract_texts(spark, []) == []


@given(
    st.lists(
        st.sampled_from(
            [*"<>/!&#;[-= x", "p", "li", "td", "script", "&#x110000;", "<b>"]
        )
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_parser_handles_malformed_html(parts):
    assert all(
        text == " ".join(text.split()) != ""
        for _, text in parse_html("".join(parts)).blocks
    )
