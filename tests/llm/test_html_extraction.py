"""Tests for HTML extraction, using synthetic pages written independently of the extractor's training layouts."""

import html
import re
from itertools import pairwise, product

import numpy as np
import pytest

from riskloom.llm.chain_crf import ChainCrf, compute_marginals
from riskloom.llm.html_blocks import Page
from riskloom.llm.html_extraction import (
    extract_main_text,
    build_layout_examples,
    train_extractor,
)
from riskloom.llm.html_layouts import generate_seed_pages
from riskloom.llm.queries import html_extraction, read_table
from tests.llm.support import collect_column, documents

FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower town had moved what it could to the school."
SECOND_PARAGRAPH = "Engineers expect the water to fall on Friday, although the bridge will stay closed for at least a month."
READER_COMMENT = "I have lived here for forty years and never seen anything like it, and I blame the new dam entirely."
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"Flood\n{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}"
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/sport">Sport</a></ul>'

PAGES = {
    f"<header><h1>Gazette</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f'<section id="comments"><h2>2 comments</h2><article><p>{READER_COMMENT}</p></article></section></main>'
    f"<aside><p>{READER_COMMENT}</p></aside><footer><p>{READER_COMMENT}</p></footer>": ARTICLE_TEXT,
    f'<div class="page has-sidebar"><div id="cookieNotice">{READER_COMMENT}</div><div class="site-menu">{MENU_HTML}</div>'
    f'<div class="entry-content">{ARTICLE_HTML}</div><div class="comment-list"><p>{READER_COMMENT}</p></div></div>': ARTICLE_TEXT,
    f'<div class="x1">{MENU_HTML}</div><div class="x2">{ARTICLE_HTML}</div><div class="x3">&copy; 2020 Gazette</div>': ARTICLE_TEXT,
    f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><h3>Readers</h3><div><p>{READER_COMMENT}</p></div></div>": ARTICLE_TEXT,
    f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>Copyright 2020</table>": ARTICLE_TEXT,
    f'<form id="all"><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article></form>': ARTICLE_TEXT,
    f'<article class="post category-social comments-open">{ARTICLE_HTML}</article><footer>{READER_COMMENT}</footer>': ARTICLE_TEXT,
    f'<nav>{MENU_HTML}</nav><div class="with-sidebar"><article>{ARTICLE_HTML}</article><aside>{READER_COMMENT}</aside></div>': ARTICLE_TEXT,
    f'<article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}</p><div class="ad-slot"><p>{READER_COMMENT}</p></div><p>Yes.'
    f"<p>{SECOND_PARAGRAPH}<form><label>Your address</label><button>Send</button></form></article>": ARTICLE_TEXT,
    f"<main><p>{FIRST_PARAGRAPH}</p><h2>Roads</h2><ul><li>North<li>South</ul><table><tr><td>A1<td>shut</table>"
    f'<blockquote>{SECOND_PARAGRAPH}</blockquote><p>See <a href="/map">the map of closures</a>.</p></main>': (
        f"{FIRST_PARAGRAPH}\nRoads\nNorth\nSouth\nA1\nshut\n{SECOND_PARAGRAPH}\nSee the map of closures."
    ),
    f"<article>{f'<p>{FIRST_PARAGRAPH}' * 5000}</article>": "\n".join(
        [FIRST_PARAGRAPH] * 5000
    ),
    **{
        f"<nav>{MENU_HTML}</nav>{wrapper.format(ARTICLE_HTML)}<footer>{READER_COMMENT}</footer>": ARTICLE_TEXT
        for wrapper in (
            '<div class="content-sidebar-wrap"><main><article>{}</article></main></div>',
            '<div class="layout sidebar-right"><article>{}</article></div>',
            f"<form><nav>{MENU_HTML}</nav><article>{{}}</article></form>",
            f'<div id="ad-supported"><div class="post">{{}}</div><aside><article>{READER_COMMENT * 4}</article></aside></div>',
            '<div class="under-header"><div class="search-hit">{}</div></div>',
            '<article class="story sponsor-free">{}</article>',
        )
    },
    **{
        f'<nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}<{tag} id="{element_id}"><h2>{title}</h2><p>{SECOND_PARAGRAPH}</p></{tag}></article>': (
            f"{ARTICLE_TEXT}\n{title}\n{SECOND_PARAGRAPH}"
            if element_id != "comments"
            else ARTICLE_TEXT
        )
        for tag, element_id, title in (
            ("section", "discussion", "Discussion"),
            ("section", "side-effects", "What else may happen"),
            ("section", "legal-background", "Legal background"),
            ("section", "search-methods", "Methods"),
            ("div", "ad-hoc-committee", "The ad hoc committee"),
            ("section", "comments", "Comments"),
        )
    },
    f'<article>{ARTICLE_HTML}<pre>x = 1 <span class="comment"># the level of the river</span></pre></article>': (
        f"{ARTICLE_TEXT}\nx = 1 # the level of the river"
    ),
    f'<article><h1>Flood</h1><p>{FIRST_PARAGRAPH} <span class="ad">Buy boots</span></p><p>Yes.<p>{SECOND_PARAGRAPH}</article>': ARTICLE_TEXT,
    f"<p>{FIRST_PARAGRAPH}</p>": FIRST_PARAGRAPH,
    "<article><p>Hi</p></article>": "Hi",
    f"<nav>{MENU_HTML}</nav><footer>{READER_COMMENT}</footer>": "",
    f"<nav>{MENU_HTML}</nav>": "",
    None: "",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(build_layout_examples(spark))


def test_extracts_article_from_unseen_layouts(spark, model):
    assert collect_column(
        extract_main_text(documents(spark, list(PAGES)), model, "text"), "text"
    ) == list(PAGES.values())


def test_extracts_article_blocks_from_sample_pages(spark, sample_dir):
    def extract_article_text(source):
        article = re.search("<article.*?</article>", source, re.DOTALL)[0]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("<p>|<br>", article)
        )
        return "\n".join(" ".join(words) for words in blocks if words)

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in read_table(spark, sample_dir, "pages").collect()
    }
    assert {
        row.page_id: row.text for row in html_extraction(spark, sample_dir).collect()
    } == expected


def test_exact_match_rate_on_held_out_pages(spark, model):
    pages, expected = zip(*generate_seed_pages(300, seed=1), strict=True)
    actual = collect_column(
        extract_main_text(documents(spark, pages), model, "text"), "text"
    )
    assert (
        np.mean(
            [
                text == expected_text
                for text, expected_text in zip(actual, expected, strict=True)
            ]
        )
        > 0.9
    )


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a &amp;lt; b&nbsp;&#x41;\n\t c<B>d</B>e", ["a &lt; b A cde"]),
        (
            '<script>x = "</p><p>no"</script><!-- <p>no --><a title="1 > 0">yes</a><br>1 < 2',
            ["yes", "1 < 2"],
        ),
        (
            '<p hidden>no</p><div style="display: none"><p>no</div><p class="not hidden">yes<svg/>!',
            ["yes!"],
        ),
        ("</div><p><b>one<p>two</i></p><a href='", ["one", "two"]),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, ["deep"]),
        (f"<p>&#{'9' * 5000};", ["�"]),
    ],
    ids=["references", "scripts", "hidden", "unclosed", "deep", "huge number"],
)
def test_parses_blocks_from_edge_case_markup(source, blocks):
    assert [block.text for block in Page(source).blocks] == blocks


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(15)
    bounds = np.array([0, 5, 5, 6, 10])
    emissions = rng.normal(size=(10, 3))
    transitions = rng.normal(size=(3, 3))
    decoded = ChainCrf(np.eye(3), transitions).decode(emissions, bounds)
    marginals, transition_counts = compute_marginals(emissions, transitions, bounds)
    for start, end in ((0, 5), (5, 6), (6, 10)):
        paths = np.array(list(product(range(3), repeat=end - start)))
        scores = emissions[np.arange(start, end), paths].sum(1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        path_probabilities = np.exp(scores) / np.exp(scores).sum()
        assert list(decoded[start:end]) == list(paths[scores.argmax()])
        np.testing.assert_allclose(
            marginals[start:end], np.tensordot(path_probabilities, np.eye(3)[paths], 1)
        )
        for prev_states, next_states in pairwise(paths.T):
            np.subtract.at(
                transition_counts, (prev_states, next_states), path_probabilities
            )
    np.testing.assert_allclose(transition_counts, 0, atol=1e-9)
