"""Tests for main text extraction on synthetic pages outside the decision tree's training set."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowguard.llm.decision_tree import DecisionTree
from flowguard.llm.html_blocks import FEATURE_NAMES, extract_blocks
from flowguard.llm.layout_examples import ARTICLE_WORD, generate_example_pages
from flowguard.llm.main_text import TextExtractor
from tests.llm.corpus import evaluate_on_texts, random_prose, make_rng

RNG = make_rng()
FIRST, SECOND, CHATTER = (
    " ".join(random_prose(RNG, count).split()) for count in (70, 45, 30)
)
BODY_HTML = f"<h1>Tides</h1><p>{FIRST}</p><h2>Ebb</h2><p>Yes.</p><ul><li>Low water</ul><p>{SECOND}</p>"
EXPECTED_TEXT = f"Tides\n{FIRST}\nEbb\nYes.\nLow water\n{SECOND}"
MENU_HTML = "<ul>" + "<li><a href='/x'>Some link</a></li>" * 5 + "</ul>"
MARKUP_PARTS = [" ", *"< > </ /> <!-- --> p li a svg div body script = ' & x".split()]

LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><html><head><title>Tides</title><style>p {{margin: 0}}</style>
        <script>document.write("</p><p>no")</script></head><body class="has-sidebar">
        <header><h1>The Daily</h1><p>{CHATTER}</p></header><nav>{MENU_HTML}</nav>
        <main><article>{BODY_HTML}<footer>Filed under sea</footer></article>
        <section id="comments"><h2>Comments</h2><article><p>{CHATTER}</p></article></section></main>
        <aside><div class="content"><p>{CHATTER}</p></div></aside>
        <form><label>Mail</label><input name=a><button>Send</button>{CHATTER}</form>
        <footer>&copy; {CHATTER}</footer></body></html>""",
    "class names": f"""<div id="cookieBanner">{CHATTER}</div><div class="top-menu">{MENU_HTML}</div>
        <div class="post category-social">{BODY_HTML}<div class="ad-slot">{CHATTER}</div></div>
        <div class="reader_comments"><p>{CHATTER * 9}</p></div><div id=footer>{CHATTER}</div>""",
    "no hints": f"""<div class="x1">{MENU_HTML}</div><div class="x2">{BODY_HTML}</div>
        <div class="x3"><p>{CHATTER}</p></div><div>Imprint 2020</div>""",
    "table": f"<table><tr><td>{MENU_HTML}<td>{BODY_HTML}<tr><td>Imprint 2020</table>",
    "inside one form": f"<form><div class=nav>{MENU_HTML}</div><div id=content>{BODY_HTML}</div></form>",
    "header in the article": BODY_HTML.replace(
        "<h1>Tides</h1>", "<article><header><h1>Tides</h1></header>"
    ),
    "wrapper named after its sidebar": f"""<div class="content-sidebar-wrap">{BODY_HTML}
        <div class="sidebar">{CHATTER}</div></div><div>Imprint 2020</div>""",
    "article in a widget": f"""<div class="layout sidebar-left">{MENU_HTML}<div class="widget">
        <article class="post comments-open">{BODY_HTML}</article></div>
        <div class="widget"><h3>About</h3>{CHATTER * 9}</div></div>""",
    "menu left open": f"<nav>{MENU_HTML}<article>{BODY_HTML}</article><footer>{CHATTER}</footer>",
    "teasers beside the main part": f"""<main><article>{BODY_HTML}</article></main>
        <div><article><h3>More</h3><p>{CHATTER}</p></article></div>""",
    "titled comments": f"""<div>{BODY_HTML}</div>
        <div id=comments><article><h3>Ann</h3><p>{CHATTER * 9}</p></article></div>""",
    "links in the article": f"<article>{BODY_HTML}{MENU_HTML}</article>",
    "hidden parts": f"<article>{BODY_HTML}<p hidden>a</p><p style='display: none'>b</p><!-- <p>c -->",
}


@pytest.fixture(scope="module")
def extractor():
    return TextExtractor.default()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(extractor, layout):
    assert extractor.extract([LAYOUTS[layout]]) == [EXPECTED_TEXT]


def test_classifies_unstructured_blocks_by_text_and_neighbour_features(extractor):
    article_lines = ["Tides", FIRST, "Low water", SECOND]
    lines = [
        "Welcome back",
        "<a href=/>Home</a>",
        *article_lines,
        "Imprint 2020",
        "<a href=/>Top</a>",
    ]
    html = "".join(f"<div>{line}</div>" for line in lines)
    assert extractor.extract([html]) == ["\n".join(article_lines)]


def test_classifies_blocks_from_unseen_layouts(extractor):
    blocks = [extract_blocks(html) for html in generate_example_pages(620)[320:]]
    labels = [text.startswith(ARTICLE_WORD) for texts, _ in blocks for text in texts]
    assert (
        np.mean(
            extractor.tree.predict(np.vstack([features for _, features in blocks]))
            == labels
        )
        > 0.99
    )


def test_extract_blocks_decodes_entities_and_computes_neighbour_features():
    html = "<P title='a>b'>A &amp;amp; <B>b</B>&#x63;\n\t&lt;d&gt; 1 < 2<br>"
    html += "<a href=x>e f</a> g h<p>i"
    texts, features = extract_blocks(html)
    assert texts == ["A &amp; bc <d> 1 < 2", "e f g h", "i"]
    assert dict(zip(FEATURE_NAMES[:6], features[1])) == {
        "words": 4,
        "link_density": 0.5,
        "previous_words": 7,
        "previous_link_density": 0,
        "next_words": 1,
        "next_link_density": 0,
    }


def test_handles_edge_case_pages_and_empty_input(spark, extractor):
    # Most of these pages are deliberately malformed.
    expected = {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}</nav>": "",
        f"<article><div id=comments><h3>Comments</h3><p>{CHATTER}": "",
        "<div class=widget>" * 20_000 + f"<article>{BODY_HTML}": EXPECTED_TEXT,
        "<article>" + "<p>same" * 20_000: "\n".join(["same"] * 20_000),
        "<article>" + "<div><b>" * 20_000 + "deep" + "</i>" * 20_000: "deep",
        "<article>kept<script>never closed <p>lost": "kept",
        "<article>kept" + "<a x='" * 50_000: "kept",
        "<article>&#" + "9" * 5000 + ";": "�",
    }
    assert evaluate_on_texts(
        spark, list(expected), extractor.main_text("text")
    ) == list(expected.values())
    assert evaluate_on_texts(spark, [], extractor.main_text("text")) == []


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(MARKUP_PARTS)))
def test_arbitrary_markup_yields_non_empty_trimmed_blocks(parts):
    texts, features = extract_blocks("".join(parts))
    assert len(texts) == len(features) and all(
        text == " ".join(text.split()) != "" for text in texts
    )


def test_extractor_fits_labelled_pages(spark):
    def make_labelled_page(rng):
        short_text, long_text = (
            " ".join(random_prose(rng, rng.randint(*bounds)).split())
            for bounds in ((1, 6), (30, 60))
        )
        return (
            "".join(rng.sample([f"<p>{short_text}", f"<p>{long_text}"], 2)),
            short_text,
        )

    rng = make_rng()
    training_rows = [make_labelled_page(rng) for _ in range(30)] + [
        (None, "x"),
        ("<p>x", None),
    ]
    fitted_extractor = TextExtractor.fit(
        spark.createDataFrame(training_rows, "html string, text string")
    )
    html, text = make_labelled_page(rng)
    assert fitted_extractor.extract([html]) == [text]


def test_decision_tree_combines_features_and_handles_empty_training_set():
    features = np.random.default_rng(0).random((500, 3))
    labels = (features[:, 0] > 0.3) & (features[:, 2] <= 0.6)
    assert np.array_equal(
        DecisionTree.grow(features, labels, 2, 1).predict(features), labels
    )
    assert DecisionTree.grow(features[:0], labels[:0], 2, 1).predict(features).all()
