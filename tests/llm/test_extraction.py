"""Tests for main text extraction. All pages, articles and reader comments defined here are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from instep.llm import jobs
from instep.llm.extraction import (
    extract_main_text,
    fit_extractor,
    generated_examples,
    marked_up_examples,
)
from instep.llm.extraction.boosting import BoostedTrees
from instep.llm.extraction.dom import DomForest
from instep.llm.extraction.extractor import select_content_nodes, extract_main_texts
from instep.llm.extraction.layouts import generate_page
from instep.session import create_local_df
from tests.helpers import assert_rows_equal, explain_plan
from tests.llm.corpora import random_text, read_stored_rows, with_conflicting_columns

TITLE, FIRST, SECOND, THIRD = BLOCKS = [
    "A day at the harbour",
    *(random_text(n, 30 + 20 * n) + "." for n in range(3)),
]
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ["Home", "World news", "Sport", "Contact"]
)
COMMENT_TEXT = random_text(7, 45) + "."

HANDWRITTEN_PAGES = {
    "semantic": f"""
        <header><h1><a href="/">The Gazette</a></h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header>
        <main><article>{ARTICLE_HTML}<footer>Filed under <a href="/sea">sea</a></footer></article>
        <section id="comments"><h2>2 comments</h2><article><p>{COMMENT_TEXT}</p></article><article><p>{COMMENT_TEXT}</p></article>
        </section></main><aside><h3>About us</h3><p>{COMMENT_TEXT}</p></aside><footer><p>&copy; The Gazette</p></footer>
    """,
    "classes": f"""
        <div id="cookie-banner"><p>{COMMENT_TEXT}</p><button>Accept</button></div><div class="topMenu"><ul>{NAV_LINKS_HTML}</ul></div>
        <div class="wrap"><div class="post-body"><h1>{TITLE}</h1><p>{FIRST}</p><div class="ad-slot">{COMMENT_TEXT}</div>
        <p>{SECOND}</p><p>{THIRD}</p><div class="share"><a href="#">Share</a> <a href="#">Print</a></div></div>
        <div class="comment-list"><div class="comment"><b>reader</b><p>{COMMENT_TEXT} {COMMENT_TEXT}</p></div></div></div>
        <div class="site-footer">All rights reserved.</div>
    """,
    "bare": f"""
        <div class="x1"><ul>{NAV_LINKS_HTML}</ul></div><div class="x2"><div class="x3">{ARTICLE_HTML}</div>
        <div class="x4"><h3>More</h3><ul>{NAV_LINKS_HTML}</ul></div></div>
        <div class="x5">&copy; 2024 <a href="/">Imprint</a></div>
    """,
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td><a href='/'>Home</a> | <a href='/a'>About</a></table>",
    "in a form": f"<form><nav><ul>{NAV_LINKS_HTML}</ul></nav><div id=content>{ARTICLE_HTML}</div><footer>Bye</footer></form>",
    "flat": f"<nav><ul>{NAV_LINKS_HTML}</ul></nav>{ARTICLE_HTML}<form><p>Get our letter.</p><input></form><footer>{COMMENT_TEXT}</footer>",
    "only the story": ARTICLE_HTML,
}

MISLEADING_PAGES = {
    "state of the page": f'<div class="layout with-sidebar comments-open"><div>{ARTICLE_HTML}</div><ul>{NAV_LINKS_HTML}</ul></div>',
    "named after its sidebar": f'<div class="sidebar-left"><ul>{NAV_LINKS_HTML}</ul><div>{ARTICLE_HTML}</div></div>',
    "topics of the post": f'<article class="post category-social tag-ads author-jo">{ARTICLE_HTML}</article>',
    "joined names": f"<div id=maincontent>{ARTICLE_HTML}<div class=commentlist><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT}</p></div></div>",
    "prose in a form": f"<article>{ARTICLE_HTML}<form><p>{COMMENT_TEXT} {COMMENT_TEXT}</p><input></form></article>",
}


@pytest.fixture(scope="module")
def model(spark):
    """Return an extractor trained only on generated layouts."""
    return fit_extractor(generated_examples(spark))


def extract_text_blocks(page):
    forest = DomForest.parse([page])
    return forest.page_texts(forest.has("text"))[0].split("\n\n")


def extract_article_text(page):
    inner_html = re.search(
        "<article>(.*)</article>", page or "<article></article>", re.DOTALL
    )[1]
    blocks = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
        for part in re.split("<p>", inner_html)
    )
    return "\n\n".join(filter(None, blocks))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p> a\n\t<b>b</b>c<br>d&nbsp;&amp;lt; &#x41;&copy<p>e</div>f",
            ["a bc d &lt; A©", "ef"],
        ),
        ("a<div>b<hr>c</div>d</p>e<br> <br>f", ["a", "b", "c", "d", "e", "f"]),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>c --><svg><text>s</text></svg>x",
            ["x"],
        ),
        (
            "<p>a<span hidden><span>b</span>c</span>d<p style='display: none'>e<p>f<button>g",
            ["ad", "f"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><td>f",
            ["a", "b", "c", "d", "e", "f"],
        ),
        ("<![bad]>a < b &#" + "9" * 5000 + ";", ["a < b \ufffd"]),
        ("<p>a" + "<a " * 50_000, ["a"]),
        ("<p>a" + "<!--" * 50_000, ["a"]),
        ("<p>a &amp", ["a &"]),
    ],
    ids=[
        "inline",
        "runs",
        "unread",
        "hidden",
        "implied ends",
        "hostile",
        "open tags",
        "open comments",
        "cut off",
    ],
)
def test_extracts_blocks_from_malformed_html(page, blocks):
    assert extract_text_blocks(page) == blocks


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).random((5, 6000), np.float32)
    labels = (features[0] > 0.5) ^ (features[1] > 0.25)
    trees = BoostedTrees.fit(
        np.ascontiguousarray(features[:, :5000]),
        labels[:5000],
        trees=60,
        depth=3,
        seed=0,
    )
    assert np.mean((trees.log_odds(features[:, 5000:]) > 0) == labels[5000:]) > 0.97


@settings(deadline=None, max_examples=30)
@given(st.integers(0, 2**32))
def test_selects_highest_scoring_consistent_node_set(seed):
    forest = DomForest.parse(["<div><p>a</p>b<ul><li>c<li></ul></div><p>d"])
    scores = np.random.default_rng(seed).normal(size=len(forest.texts))
    is_child = forest.depth > 0

    def is_consistent(mask):
        has_child = np.bincount(forest.parent, mask & is_child, len(mask)) > 0
        return np.array_equal(has_child, mask & ~forest.has("text"))

    candidates = filter(
        is_consistent, map(np.array, product([False, True], repeat=len(scores)))
    )
    assert (
        select_content_nodes(forest, scores).tolist()
        == max(candidates, key=lambda mask: scores[mask].sum()).tolist()
    )


def test_accuracy_on_held_out_layouts(model):
    pages, expected_texts = zip(*(generate_page(f"held out/{i}") for i in range(400)))
    pairs = [
        (set(a.split("\n\n")), set(b.split("\n\n")))
        for a, b in zip(extract_main_texts(list(pages), model), expected_texts)
    ]
    correct_chars, extracted_chars, expected_chars = np.sum(
        [[len("".join(blocks)) for blocks in (a & b, a, b)] for a, b in pairs], axis=0
    )
    assert (
        correct_chars / extracted_chars > 0.97 and correct_chars / expected_chars > 0.97
    )


@pytest.mark.parametrize("layout", HANDWRITTEN_PAGES)
def test_handwritten_layouts(model, layout):
    assert (
        extract_main_texts([HANDWRITTEN_PAGES[layout]], model)[0].split("\n\n")
        == BLOCKS
    )


@pytest.mark.parametrize("layout", MISLEADING_PAGES)
def test_misleading_markup(model, layout):
    page = f"<nav><ul>{NAV_LINKS_HTML}</ul></nav>{MISLEADING_PAGES[layout]}<footer>All rights reserved.</footer>"
    assert extract_main_texts([page], model)[0].split("\n\n") == BLOCKS


def test_boilerplate_only_page_has_no_main_text(model):
    page = f"<nav><ul>{NAV_LINKS_HTML}</ul></nav><div class=cookie-notice><p>{COMMENT_TEXT}</p></div><aside><p>{FIRST}</p></aside>"
    assert extract_main_texts([page], model) == [""]


def test_accuracy_on_unseen_crawl(model, corpus_dir):
    pages = [page or "" for (page,) in read_stored_rows(corpus_dir, "pages", ["html"])]
    assert (
        np.mean(
            [
                text == extract_article_text(page)
                for text, page in zip(extract_main_texts(pages, model), pages)
            ]
        )
        > 0.97
    )


def test_handles_edge_case_pages(spark, model):
    long_blocks = [random_text(n, 40) for n in range(6000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav><ul>{NAV_LINKS_HTML}</ul></nav>", ""),
        ("<div>" * 20_000 + ARTICLE_HTML, "\n\n".join(BLOCKS)),
        ("<article><p>" + "<p>".join(long_blocks), "\n\n".join(long_blocks)),
    ] * 2
    pages_df = with_conflicting_columns(
        create_local_df(
            spark, "html string, text int", [(page, None) for page, _ in cases]
        )
    )
    extracted_df = extract_main_text(pages_df, model)
    assert_rows_equal(extracted_df.select("html", "text"), cases)
    assert extracted_df.columns == pages_df.columns and "Exchange" not in explain_plan(
        extracted_df
    )
    assert (
        extract_main_text(pages_df.limit(0), model).isEmpty()
        and marked_up_examples(pages_df.limit(0)).isEmpty()
    )


def test_only_single_article_pages_become_training_examples(spark):
    article_page = f"<article>{ARTICLE_HTML}<div class=ad>Buy</div></article>Bye"
    pages_df = create_local_df(
        spark,
        "html string",
        [(article_page,), (None,), *((page,) for page in HANDWRITTEN_PAGES.values())],
    )
    assert_rows_equal(
        marked_up_examples(pages_df), [(article_page, "\n\n".join(BLOCKS))]
    )
    with pytest.raises(ValueError, match="no examples"):
        fit_extractor(marked_up_examples(pages_df.where("html IS NULL")))


def test_job_extracts_every_article(spark, corpus_dir):
    pages = read_stored_rows(corpus_dir, "pages", ["page_id", "url", "html"])
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert_rows_equal(jobs.extract_articles(spark, corpus_dir), expected)
